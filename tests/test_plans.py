"""Physical plan checks: no Python workers or cartesian products, and filters reach the scans."""

import contextlib
import io

from pricepanel import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_plan_is_jvm_only_and_pushes_period_filter(spark, sf_dir):
    plan = _plan(jobs.price_report_by_tags_job(spark, sf_dir))
    for bad in FORBIDDEN:
        assert bad not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "record_type" in line]
    assert pushed, "the observation scan has no pushed filters"
    assert "EqualTo(grain,W)" in pushed[0] and "In(period_id, [202446," in pushed[0]


def test_whole_table_jobs_avoid_python_and_nested_loops(spark, sf_dir):
    for name in ("benchmark_match", "expanded_totals_by_channel", "overlapping_suffix_ranges", "panel_continuity",
                 "market_lists", "node_tags", "conversion_factor_mismatch", "apply_record_corrections"):
        plan = _plan(getattr(jobs, f"{name}_job")(spark, sf_dir))
        for bad in FORBIDDEN:
            assert bad not in plan, (name, bad)

"""Properties of the report: modes agree, periods compose, partitioning does not matter."""

import dataclasses

from pyspark.sql import functions as F

from pricepanel.plans.report import REPORT_COLUMNS, build_report, write_report
from pricepanel.plans.requests import WEEKLY_TAG_REQUEST
from pricepanel.sources import sinks
from pricepanel.sources.catalog import PanelCatalog


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_item_mode_equals_tag_mode_apart_from_tags(spark, sf_dir):
    cat = PanelCatalog(spark, sf_dir)
    tagged = build_report(cat, WEEKLY_TAG_REQUEST)
    item_ids = sorted(r["item_id"] for r in tagged.tag_mapping.select("item_id").distinct().collect())
    by_items = dataclasses.replace(WEEKLY_TAG_REQUEST, tags=(), hierarchy_ids=(), item_ids=tuple(item_ids))
    listed = build_report(cat, by_items)
    cols = [c for c in REPORT_COLUMNS if c != "tags"]
    assert _same(tagged.data.select(*cols), listed.data.select(*cols))
    assert listed.data.where(F.col("tags") != F.array(F.lit("-1"))).count() == 0


def test_report_is_union_of_single_period_reports(spark, sf_dir):
    cat = PanelCatalog(spark, sf_dir)
    req = dataclasses.replace(WEEKLY_TAG_REQUEST, periods_back=3)
    whole = build_report(cat, req).data
    ids = sorted(r["period_id"] for r in whole.select("period_id").distinct().collect())
    assert len(ids) == 3
    parts = None
    for p in (202504, 202503, 202502):
        one = build_report(cat, dataclasses.replace(req, period_to=p, periods_back=1)).data
        parts = one if parts is None else parts.unionByName(one)
    assert _same(whole, parts)


def test_report_does_not_depend_on_input_partitioning(spark, sf_dir):
    cat = PanelCatalog(spark, sf_dir)
    shuffled = cat.with_table("observations", cat.observations.repartition(7, "item_id"))
    assert _same(build_report(cat, WEEKLY_TAG_REQUEST).data, build_report(shuffled, WEEKLY_TAG_REQUEST).data)


def test_empty_match_gives_empty_report_with_full_schema(spark, sf_dir):
    cat = PanelCatalog(spark, sf_dir)
    req = dataclasses.replace(WEEKLY_TAG_REQUEST, period_to=190001)
    data = build_report(cat, req).data
    assert data.columns == list(REPORT_COLUMNS) and data.count() == 0


def test_csv_output_joins_tags(spark, sf_dir, tmp_path):
    cat = PanelCatalog(spark, sf_dir)
    written = write_report(build_report(cat, WEEKLY_TAG_REQUEST), str(tmp_path / "out"), fmt="csv")
    back = sinks.read_table(spark, written.data_path, fmt="csv")
    assert back.count() == build_report(cat, WEEKLY_TAG_REQUEST).data.count()
    assert back.where(F.col("tags").contains("[")).count() == 0


def test_report_summary_equals_pandas(spark, sf_dir):
    from pricepanel.plans.report import report_summary

    data = build_report(PanelCatalog(spark, sf_dir), WEEKLY_TAG_REQUEST).data
    got = {(r["period_id"], r["channel"]): tuple(r)[2:] for r in report_summary(data).collect()}
    pdf = data.select("period_id", "channel", "shop_id", "item_id", "mean_price", "fact_price", "min_mean_price",
                      "max_mean_price", "sample_weight", "expanded_value").toPandas()
    for (period, channel), g in pdf.groupby(["period_id", "channel"]):
        outside = ((g.fact_price < g.min_mean_price) | (g.fact_price > g.max_mean_price)).sum()
        rows, shops, items, bench, out, weighted, value = got[(period, channel)]
        assert (rows, shops, items, bench, out, weighted) == (
            len(g), g.shop_id.nunique(), g.item_id.nunique(), g.mean_price.notna().sum(), outside, g.sample_weight.notna().sum()
        )
        assert abs(value - g.expanded_value.sum()) < 1e-6 * max(1.0, abs(value))
    assert len(got) == pdf.groupby(["period_id", "channel"]).ngroups


def test_attribute_mapping_drives_filter_and_columns(spark, sf_dir):
    cat = PanelCatalog(spark, sf_dir)
    req = dataclasses.replace(WEEKLY_TAG_REQUEST, attributes={"brand": 1318, "other": 2107})
    data = build_report(cat, req).data
    assert data.columns[25:27] == ["brand", "other"] and len(data.columns) == 46
    default = build_report(cat, WEEKLY_TAG_REQUEST).data
    assert data.count() > 0 and default.count() > 0

"""Incremental report refresh: recompute only periods whose records changed.

Each grain has its own folder with the two outputs. The data is a published
table, and with each version it notes the request that the report was built for
and, for each period, the number of its records and a sum of their hashes. A
refresh compares these with the records as they are now, so it notices records
that came late, were corrected or went away, whatever arrival time they carry.
Only changed periods are built and written; the partitions of unchanged ones
are carried over as they are, and periods that the request no longer covers
leave the report. Another request builds everything.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import periods
from pricepanel.plans import report
from pricepanel.plans.request import ReportRequest
from pricepanel.sources import sinks
from pricepanel.sources.catalog import PanelCatalog
from pricepanel.sources.versions import PublishedTable


@dataclass
class RefreshResult:
    data_path: str
    refreshed_periods: list[int]


def _request_text(request: ReportRequest) -> str:
    """The request without its period window."""
    window = {"period_to", "periods_back"}

    def content(value):
        if not isinstance(value, DataFrame):
            return value
        # Rows may repeat, so sums of hashes tell tables apart.
        return tuple(value.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*value.columns).cast("decimal(38,0)"))).first())

    return repr([(f.name, content(getattr(request, f.name))) for f in fields(request) if f.name not in window])


def refresh_report(catalog: PanelCatalog, request: ReportRequest, folder: str) -> RefreshResult:
    """Bring the report in ``folder`` up to date with the records in ``catalog``.

    A run that breaks off leaves the last report, and is simply repeated. The
    tag mapping is rewritten on each run since it does not depend on records.
    """
    spark, grain = catalog.spark, request.grain_code
    table = PublishedTable(spark, f"{folder}/{grain}/data")
    selected = periods.period_ids(periods.last_periods(catalog.calendar, grain, request.period_to, request.periods_back))
    obs = catalog.observations.where((F.col("grain") == grain) & F.col("period_id").isin(selected or [-1]))
    digest = F.sum(F.xxhash64(*obs.columns).cast("decimal(38,0)")).cast("string")
    # One row per requested period.
    counted = {str(r["period_id"]): [r["records"], r["digest"]] for r in obs.groupBy("period_id").agg(F.count(F.lit(1)).alias("records"), digest.alias("digest")).collect()}
    now = {"request": _request_text(request), "periods": {str(p): counted.get(str(p), [0, None]) for p in selected}}
    current = table.current()
    before = current.notes["periods"] if current and current.notes["request"] == now["request"] else {}
    todo = sorted(p for p in selected if before.get(str(p)) != now["periods"][str(p)])
    kept = {str(p) for p in selected if p not in todo}

    outputs = report.build_report(catalog, request)
    sinks.write_table(outputs.tag_mapping, f"{folder}/{grain}/tag_mapping")
    if current is None or current.notes != now:
        changed = outputs.data.where(F.col("period_id").isin(todo or [-1]))
        table.publish(changed, ("period_id",), keep=lambda p: p["period_id"] in kept, notes=now)
    return RefreshResult(table.path, todo)


def read_report_data(spark: SparkSession, result: RefreshResult) -> DataFrame:
    return PublishedTable(spark, result.data_path).read().select(*report.REPORT_COLUMNS)

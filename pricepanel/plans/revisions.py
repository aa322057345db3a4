"""What changed in the weekly price check between two publications."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.periods import last_periods, period_ids
from pricepanel.operators.records import apply_record_corrections, dedupe_resent_records
from pricepanel.plans import report
from pricepanel.plans.request import ReportRequest
from pricepanel.sources.catalog import PanelCatalog
from pricepanel.sources.versions import PublishedTable, Version


def publish_price_check(catalog: PanelCatalog, request: ReportRequest, path: str) -> Version:
    """Publish the price check of the current records (copies removed, corrections applied) as the next version."""
    wanted = period_ids(last_periods(catalog.calendar, request.grain, request.period_to, request.periods_back))
    # Grain and period identify a record, so other periods can't hold corrections of these.
    recent = catalog.observations.where((F.col("grain") == request.grain_code) & F.col("period_id").isin(wanted or [-1]))
    current = catalog.with_table("observations", apply_record_corrections(dedupe_resent_records(recent)))
    rows = report.price_check_rows(report.build_report(current, request).data)
    return PublishedTable(catalog.spark, path).publish(rows, ("period_id",))


def price_check_revisions(table: PublishedTable, earlier: Version, current: Version) -> DataFrame:
    """Distinct rows that two versions don't hold equally often, with how often each does.

    NULL equals NULL. Both versions are counted in one grouping, so equal rows
    shrink before they are shuffled.
    """
    sides = [
        table.read(version).select(*report.PRICE_CHECK_COLUMNS, *[F.lit(int(v is version)).alias(name) for name, v in (("earlier_rows", earlier), ("current_rows", current))])
        for version in (earlier, current)
    ]
    counted = reduce(DataFrame.unionByName, sides).groupBy(*report.PRICE_CHECK_COLUMNS).agg(
        F.sum("earlier_rows").alias("earlier_rows"), F.sum("current_rows").alias("current_rows")
    )
    return counted.where("earlier_rows <> current_rows")

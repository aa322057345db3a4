"""Loading shop records into the partitioned record table.

The record table is Parquet partitioned by ``grain`` and ``period_id``, so
report runs read only the periods they need. Loading checks the declared
schema, keeps rows of known calendar periods and known shops, and sends the
rest to a quarantine table with the reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators.records import (
    PIECE,
    apply_record_corrections,
    corrected_partitions,
    dealt_by_period,
    merge_marked_records,
)
from pricepanel.sources import sinks
from pricepanel.sources.catalog import check_schema
from pricepanel.sources.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from pricepanel.sources.versions import PublishedTable

PARTITION_COLUMNS = ("grain", "period_id")
# Note of a published table of current records: by period, how many records are merged and how many wait for it.
PERIODS = "periods"


def period_key(partition: Mapping[str, object]) -> str:
    return f"{partition['grain']}/{partition['period_id']}"


def write_records(df: DataFrame, path: str) -> str:
    """Write records as the table partitioned by grain and period, replacing earlier output."""
    return sinks.write_table(df.select(*OBSERVATION_COLUMNS), path, PARTITION_COLUMNS, clustered=PIECE in df.columns)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned record table, published in versions or not, with its declared column types and order.

    In a table of current records, periods with waiting records are merged as they are read.
    """
    published = PublishedTable(spark, path)
    version = published.current()
    if version:
        waiting = {k: sum(counts) for k, counts in version.notes.get(PERIODS, {}).items() if counts[1]}
        rows = published.read(version, only=lambda p: period_key(p) not in waiting).select(*OBSERVATION_COLUMNS)
        if not waiting:
            return rows
        unmerged = published.read(version, only=lambda p: period_key(p) in waiting)
        merged = merge_marked_records(dealt_by_period(unmerged, sum(waiting.values())))
        return rows.unionByName(merged.select(*OBSERVATION_COLUMNS))
    return spark.read.schema(OBSERVATIONS).parquet(path).select(*OBSERVATION_COLUMNS)


def classify_records(records: DataFrame, calendar: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid record, else ``unknown_period`` or ``unknown_shop``.

    The period test comes first. Shop ids must match exactly (case and spaces).
    """
    periods = calendar.select("grain", "period_id").distinct().withColumn("_period_ok", F.lit(True))
    shop_ids = shops.select("shop_id").distinct().withColumn("_shop_ok", F.lit(True))
    flagged = records.join(periods, ["grain", "period_id"], "left").join(shop_ids, "shop_id", "left")
    reason = F.when(F.col("_period_ok").isNull(), F.lit("unknown_period")).when(
        F.col("_shop_ok").isNull(), F.lit("unknown_shop")
    )
    return flagged.select(*OBSERVATION_COLUMNS, reason.alias("reason"))


@dataclass
class IngestResult:
    records_path: str
    quarantine_path: str


def ingest_observations(
    spark: SparkSession,
    source_path: str,
    calendar: DataFrame,
    shops: DataFrame,
    records_path: str,
    quarantine_path: str,
) -> IngestResult:
    """Load ``source_path`` into the record table and the quarantine table.

    The source must carry the declared 18 columns with their types, or the load
    is rejected before anything is written. Each output is replaced as a whole,
    so a rerun gives the same tables. Valid and quarantined rows together are
    exactly the input rows. The source is scanned once per output rather than
    held in memory, since a load can be far larger than the cluster's memory.
    """
    source = check_schema(spark.read.parquet(source_path), OBSERVATIONS, "observations")
    classified = classify_records(source, calendar, shops)
    write_records(classified.where(F.col("reason").isNull()), records_path)
    sinks.write_table(classified.where(F.col("reason").isNotNull()), quarantine_path, ("reason",))
    return IngestResult(records_path, quarantine_path)


def partition_filter(partitions: list[tuple[str, int]]) -> F.Column:
    """A predicate on the partition columns that selects exactly ``partitions``.

    Written as literal ``grain = g AND period_id IN (...)`` terms so the scan
    lists only those partition folders.
    """
    by_grain: dict[str, list[int]] = {}
    for grain, period in partitions:
        by_grain.setdefault(grain, []).append(period)
    cond = F.lit(False)
    for grain, ids in sorted(by_grain.items()):
        cond = cond | ((F.col("grain") == F.lit(grain)) & F.col("period_id").isin(sorted(ids)))
    return cond


def merge_corrections(spark: SparkSession, records_path: str) -> list[tuple[str, int]]:
    """Apply corrections in place, rewriting only the partitions that hold a corrected record.

    The corrected partitions are written in full before they take the place of
    the old ones, which are moved aside and not deleted (see
    :func:`pricepanel.sources.sinks.replace_partitions`).
    Returns the rewritten (grain, period_id) partitions; running it again
    rewrites them to the same content.
    """
    current = read_records(spark, records_path)
    # Only the flag and partition columns are read to find affected partitions;
    # the list is bounded by the calendar, not by the data.
    affected = corrected_partitions(current)
    touched = sorted((r["grain"], int(r["period_id"])) for r in affected.collect())
    if not touched:
        return []
    rows = dealt_by_period(current.where(partition_filter(touched)))
    sinks.replace_partitions(apply_record_corrections(rows), records_path, PARTITION_COLUMNS, clustered=True)
    return touched

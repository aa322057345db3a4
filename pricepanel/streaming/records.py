"""Streaming ingestion, running channel totals and late-arrival alerts.

Shop records land as Parquet files with the declared record schema. Each job
reads the landing folder as a file stream in arrival order and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped:

* ingestion appends valid records to the published table partitioned by grain
  and period, and quarantined ones to a side table through a file sink;
* current records are kept in a published table. A period's new records wait
  beside it until they are as many as its merged ones, and are merged then. Readers
  merge what waits, so re-sent copies and corrections take effect as they arrive;
* channel totals keep running counts and sums per (grain, period, channel)
  in checkpointed state and rewrite the small totals table on every batch,
  so a replayed batch rewrites the same content;
* late alerts append every record that arrives more than 28 days after its
  period ended, exactly once.

Both published tables note the last micro-batch they hold together with its
rows, so a batch that is replayed after a stop lands exactly once.

No watermark drops anything: late records are accepted and update their
period, as a panel must count them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricepanel.functions.measures import fact_sales, value
from pricepanel.operators.observations import known_records
from pricepanel.operators.records import PIECE, dealt_by_period, mark_corrected, merge_marked_records
from pricepanel.operators.quality import LATE_AFTER_DAYS, with_delay
from pricepanel.sources import sinks
from pricepanel.sources.ingest import PARTITION_COLUMNS, PERIODS, classify_records, period_key
from pricepanel.sources.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from pricepanel.sources.versions import PublishedTable, Version

# Turns valid records, and the version before them, into what is published and how.
Step = Callable[[DataFrame, Version | None], tuple[DataFrame, dict[str, object]]]
ALERT_COLUMNS = ("grain", "period_id", "shop_id", "item_id", "code_ref", "record_type", "received_at", "delay_days")


def record_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of records with the declared schema, oldest files first."""
    reader = spark.readStream.schema(OBSERVATIONS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).select(*OBSERVATION_COLUMNS)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@dataclass
class IngestStreams:
    records: StreamingQuery
    quarantine: StreamingQuery

    def await_drained(self) -> None:
        for q in (self.records, self.quarantine):
            q.awaitTermination()

    def stop(self) -> None:
        for q in (self.records, self.quarantine):
            q.stop()


def start_observation_ingest(
    spark: SparkSession,
    landing_dir: str,
    calendar: DataFrame,
    shops: DataFrame,
    records_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> IngestStreams:
    """Append valid records to the partitioned table and the rest to quarantine, exactly once.

    The checks are those of batch ingestion: a known (grain, period) first,
    then an exactly matching shop id. Calendar and shops are static tables
    joined to every micro-batch.
    """
    def append(batch: DataFrame, before: Version | None) -> tuple[DataFrame, dict[str, object]]:
        return batch, {"keep": lambda partition: True}

    stream = record_stream(spark, landing_dir, max_files_per_trigger)
    return _start_ingest(stream, calendar, shops, append, records_path, quarantine_path, checkpoint_dir, available_now)


def start_current_records(
    spark: SparkSession,
    landing_dir: str,
    calendar: DataFrame,
    shops: DataFrame,
    records_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> IngestStreams:
    """Keep one table of current records: copies stand once, corrections replace what they correct.

    Checks and quarantine are those of :func:`start_observation_ingest`. A
    period is rewritten only when its records have doubled since the last time,
    so all rewriting together grows with the records and not with the number of
    micro-batches. Read the table with :func:`pricepanel.sources.ingest.read_records`.
    """
    table = PublishedTable(spark, records_path)

    def merge(batch: DataFrame, before: Version | None) -> tuple[DataFrame, dict[str, object]]:
        # Bounded by the calendar.
        arrived = {period_key(r): r["count"] for r in batch.groupBy(*PARTITION_COLUMNS).count().collect()}
        periods = dict(before.notes.get(PERIODS, {})) if before else {}
        full = set()
        rows = sum(arrived.values())
        for key, count in arrived.items():
            merged, waiting = periods.get(key, (0, 0))
            periods[key] = (merged, waiting + count)
            if waiting + count >= merged:
                full.add(key)
                rows += merged + waiting
                periods[key] = (merged + waiting + count, 0)
        marked = mark_corrected(batch)
        if before:
            marked = table.read(before, only=lambda p: period_key(p) in full).unionByName(marked)
        current = merge_marked_records(dealt_by_period(marked, rows)).drop(PIECE)
        return current, {"keep": lambda p: period_key(p) not in full, "notes": {PERIODS: periods}, "clustered": True}

    stream = record_stream(spark, landing_dir, max_files_per_trigger)
    return _start_ingest(stream, calendar, shops, merge, records_path, quarantine_path, checkpoint_dir, available_now, reread=True)


def _start_ingest(
    stream: DataFrame, calendar: DataFrame, shops: DataFrame, step: Step,
    records_path: str, quarantine_path: str, checkpoint_dir: str, available_now: bool, *, reread: bool = False,
) -> IngestStreams:
    """``step`` turns a batch of valid records into new partitions and tells which old ones stay and what to note.

    A batch is held in memory only if the step has to ``reread`` it.
    """
    table = PublishedTable(stream.sparkSession, records_path)

    def land(batch: DataFrame, batch_id: int) -> None:
        before = table.current()
        if before and before.notes["batch"] >= batch_id:
            return
        if reread:
            batch.persist()
        try:
            rows, how = step(batch, before)
            table.publish(rows, PARTITION_COLUMNS, **how | {"notes": {"batch": batch_id, **how.get("notes", {})}})
        finally:
            if reread:
                batch.unpersist()

    classified = classify_records(stream, calendar, shops)
    valid = (
        classified.where(F.col("reason").isNull())
        .select(*OBSERVATION_COLUMNS)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{checkpoint_dir}/records")
    )
    rejected = (
        classified.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("reason")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    return IngestStreams(_run(valid, available_now), _run(rejected, available_now))


def compact_records(spark: SparkSession, records_path: str) -> None:
    """Rewrite a streamed record table with few files per period, each holding a narrow range of items.

    Parquet keeps the lowest and highest item of every row group, so reading few
    items skips most of the table. The rows stay the same, and the stream goes on
    from where it was; it must not run meanwhile, or one of the two fails.
    """
    table = PublishedTable(spark, records_path)
    current = table.current()
    if current is None:
        return
    rows = table.read(current).repartitionByRange(*PARTITION_COLUMNS, "item_id").sortWithinPartitions(*PARTITION_COLUMNS, "item_id")
    table.publish(rows, PARTITION_COLUMNS, notes=current.notes, clustered=True)


def channel_totals(records: DataFrame, shops: DataFrame) -> DataFrame:
    """Record count, fact sales and value per (grain, period, channel) of known records and shops."""
    rows = known_records(records).join(shops.select("shop_id", "channel"), "shop_id", "inner")
    return rows.groupBy("grain", "period_id", "channel").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(fact_sales().cast("double")).alias("fact_sales"),
        F.sum(value().cast("double")).alias("value"),
    )


# The totals are few, and every part of their state costs each micro-batch a task and some files.
TOTALS_PARTS = 4


def start_channel_totals(
    spark: SparkSession,
    landing_dir: str,
    shops: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running channel totals in checkpointed state; rewrite the totals table each batch.

    The state holds one row per (grain, period, channel), bounded by the
    calendar and the channel list, so complete output stays small.
    """
    totals = channel_totals(record_stream(spark, landing_dir, max_files_per_trigger), shops)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(batch, output_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    # A stream takes this setting when it first starts, and keeps it in its checkpoint.
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", TOTALS_PARTS)
    try:
        return _run(writer, available_now)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def late_alerts(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Records of calendar periods arriving more than 28 days after the period ended."""
    delayed = with_delay(records, calendar)
    return delayed.where(F.col("delay_days") > LATE_AFTER_DAYS).select(*ALERT_COLUMNS)


def start_late_alerts(
    spark: SparkSession,
    landing_dir: str,
    calendar: DataFrame,
    alerts_path: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append late-arrival alerts to a Parquet table exactly once."""
    alerts = late_alerts(record_stream(spark, landing_dir, max_files_per_trigger), calendar)
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)

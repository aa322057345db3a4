"""Record hygiene: re-sent copies and corrections.

Shops re-send records unchanged (exact copies, arrival time included) and send
corrections (the same record flagged as modified, arriving later with a new
value). Both steps keep values unchanged and only choose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.sources.schemas import OBSERVATION_COLUMNS

# Columns a correction may change; the rest identify the record.
CORRECTABLE_COLUMNS = ("slot2", "modified_flag", "received_at")
IDENTITY_COLUMNS = tuple(c for c in OBSERVATION_COLUMNS if c not in CORRECTABLE_COLUMNS)
# Enough of the identity to deal records out evenly.
RECORD_KEY = ("grain", "period_id", "shop_id", "item_id", "code_ref")


# Rows of all periods for each piece that a period is dealt out in.
PIECE_ROWS = 10_000_000
PIECE = "_piece"


# Records that one task compares at once, about.
TASK_ROWS = 300_000


def task_count(records: DataFrame, rows: int | None = None) -> int:
    """How many tasks to deal ``records`` out to, so that a task's memory doesn't grow with the table.

    ``rows`` is the number of records, if known; else they are counted.
    """
    rows = records.count() if rows is None else rows
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def dealt_by_period(records: DataFrame, rows: int | None = None) -> DataFrame:
    """``records`` moved once, so that each period lies in few tasks and all versions of a record in one.

    The column ``_piece`` tells the functions below that they need not move the
    rows again, and a table partitioned by period can be written from the result.
    Large tables have several pieces a period, so tasks stay small.
    ``rows`` is the number of records, if known; else they are counted.
    """
    rows = records.count() if rows is None else rows
    pieces = 1 + rows // PIECE_ROWS
    piece = F.pmod(F.xxhash64("shop_id", "item_id", "code_ref"), F.lit(pieces))
    return records.withColumn(PIECE, piece).repartition(task_count(records, rows), "grain", "period_id", PIECE)


def _with_piece(records: DataFrame, columns: tuple[str, ...]) -> list[str]:
    return [*columns, PIECE] if PIECE in records.columns else [*columns]


def dedupe_resent_records(observations: DataFrame) -> DataFrame:
    """Keep one row per distinct combination of all columns (NULL equals NULL).

    Copies are rare, so rows are brought together before they are compared:
    looking for copies in each part of the input first would hold it in memory
    for nothing.
    """
    rows = observations.select(*_with_piece(observations, OBSERVATION_COLUMNS))
    return (rows if PIECE in rows.columns else rows.repartition(*RECORD_KEY)).dropDuplicates()


def _latest_of_corrected(records: DataFrame, corrected: F.Column) -> DataFrame:
    """Only the latest version(s) of each identity with a ``corrected`` row, all rows of others; ``_latest`` tells them apart."""
    # A window spans the versions of one record.
    versions = Window.partitionBy(*_with_piece(records, IDENTITY_COLUMNS))
    latest = F.when(F.max(F.coalesce(corrected, F.lit(False))).over(versions), F.max("received_at").over(versions))
    return records.withColumn("_latest", latest).where(F.col("_latest").isNull() | (F.col("received_at") == F.col("_latest")))


def apply_record_corrections(records: DataFrame) -> DataFrame:
    """Current state: for a corrected identity keep only its latest version(s); others untouched.

    Identities compare NULL-safe on every column except slot2, modified_flag and
    received_at. Rows tied at the latest arrival are all kept. Records that come
    from :func:`dedupe_resent_records` lie together already and are not moved again.
    """
    return _latest_of_corrected(records, F.col("modified_flag") == 1).select(*OBSERVATION_COLUMNS)


# Marks rows of an identity that was corrected once, though the correction itself has been replaced since.
CORRECTED = "corrected"


def mark_corrected(arrived: DataFrame) -> DataFrame:
    """``arrived`` records with the column ``corrected``, as :func:`merge_marked_records` needs them."""
    return arrived.select(*OBSERVATION_COLUMNS, F.coalesce(F.col("modified_flag") == 1, F.lit(False)).alias(CORRECTED))


def merge_marked_records(marked: DataFrame) -> DataFrame:
    """Current records among ``marked`` ones, marked themselves.

    Merging in any portions and order, also merging what was merged before,
    gives the same rows as :func:`apply_record_corrections` over all distinct
    records at once. Records from :func:`dealt_by_period` are not moved again.
    """
    merged = _latest_of_corrected(marked, F.col(CORRECTED))
    return merged.select(*_with_piece(marked, OBSERVATION_COLUMNS), F.col("_latest").isNotNull().alias(CORRECTED)).dropDuplicates()


def merge_current_records(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """Current records, marked with ``corrected``, after ``arrived`` records came in."""
    return merge_marked_records(current.select(*OBSERVATION_COLUMNS, CORRECTED).unionByName(mark_corrected(arrived)))


def corrected_partitions(records: DataFrame) -> DataFrame:
    """(grain, period_id) partitions holding at least one corrected record identity."""
    return records.where(F.col("modified_flag") == 1).select("grain", "period_id").distinct()

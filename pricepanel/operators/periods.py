"""Period selection on the calendar.

Period ids are ``yyyyww`` or ``yyyymm`` and jump at year ends, so "the last N
periods" counts calendar rows instead of subtracting from the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.sources.catalog import grain_code


def last_periods(calendar: DataFrame, grain: str, period_to: int, periods_back: int) -> DataFrame:
    """The ``periods_back`` most recent calendar periods of ``grain`` at or before ``period_to``.

    The calendar holds one row per (grain, period), so the top-n runs as a
    single ``TakeOrderedAndProject`` over a table that does not grow with data.
    """
    if periods_back < 1:
        raise ValueError("periods_back must be at least 1")
    g = grain_code(grain)
    return (
        calendar.where((F.col("grain") == F.lit(g)) & (F.col("period_id") <= F.lit(period_to)))
        .select("period_id", "period_label")
        .orderBy(F.col("period_id").desc())
        .limit(periods_back)
    )


def period_ids(periods: DataFrame) -> list[int]:
    """Collect a selected period list; it holds at most ``periods_back`` rows.

    The ids become an ``IN`` filter on the fact tables, which Parquet uses for
    row-group skipping and partitioned tables for partition pruning.
    """
    return sorted(int(r["period_id"]) for r in periods.select("period_id").collect())


def period_sequence(calendar: DataFrame) -> DataFrame:
    """Calendar periods per grain numbered in id order, with the preceding period.

    Columns: grain, period_id, seq, prev_period_id. The window spans one grain
    of a calendar that does not grow with the data.
    """
    w = Window.partitionBy("grain").orderBy("period_id")
    return (
        calendar.select("grain", "period_id")
        .withColumn("seq", F.row_number().over(w))
        .withColumn("prev_period_id", F.lag("period_id").over(w))
    )

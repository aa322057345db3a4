"""Reading panel tables from a relational database over JDBC.

A fact table is read with one predicate per requested period, so each period
becomes its own partition read by its own task and the database only returns
the selected periods. Other large tables are read in ranges of a key, split so
that each holds about as many rows (:func:`read_ranges`). Serve the result through ``PanelCatalog.with_table``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.sources import schemas
from pricepanel.sources.catalog import check_schema


def period_predicates(period_ids: Iterable[int], grain: str | None = None, column: str = "period_id") -> list[str]:
    """One ``WHERE`` fragment per period id (and grain, when the table holds both)."""
    ids = sorted({int(p) for p in period_ids})
    if not ids:
        raise ValueError("the period list is empty")
    if grain is not None and grain not in ("W", "M"):
        raise ValueError(f"unknown grain {grain!r}")
    prefix = f"grain = '{grain}' AND " if grain else ""
    return [f"{prefix}{column} = {p}" for p in ids]


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: Mapping[str, str] | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read ``table`` and check it against the declared schema of panel table ``name``."""
    df = spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))
    return check_schema(df, schemas.TABLES[name], name)


# The sketch's rank error, a small part of a range's share.
_SPLIT_ACCURACY = 10_000


def read_ranges(table: DataFrame, name: str, column: str = "item_id", ranges: int = 64) -> DataFrame:
    """``(table_name, range_no, lower_bound, upper_bound, rows)``: at most ``ranges`` of ``column`` with about equally many rows.

    Lower bounds are inclusive, upper ones exclusive, NULL ones open; together
    the ranges hold every row once, and rows without a key are in the first. A key
    is never split, so a frequent one makes its range longer. The split points
    come from a quantile sketch over all rows, the counts are exact. An empty
    table has one open range.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    row = table.agg(F.min(column).alias("low"), F.percentile_approx(column, shares, _SPLIT_ACCURACY).alias("cuts")).first()
    cuts = sorted({int(c) for c in row["cuts"] or []} - {row["low"]}) if ranges > 1 else []
    # At most ``ranges`` numbers, so they travel with the plan.
    starts = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    number = F.coalesce(F.size(F.filter(starts, lambda c: c <= F.col(column))) + 1, F.lit(1))
    counted = table.groupBy(F.when(F.col(column).isNull(), 1).otherwise(number).alias("range_no")).agg(F.count(F.lit(1)).alias("rows"))
    bounds = list(zip([None, *cuts], [*cuts, None]))
    planned = table.sparkSession.createDataFrame([(name, i + 1, a, b) for i, (a, b) in enumerate(bounds)], "table_name string, range_no int, lower_bound long, upper_bound long")
    return planned.join(counted, "range_no", "left").select("table_name", "range_no", "lower_bound", "upper_bound", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def range_predicates(ranges: DataFrame, column: str = "item_id") -> list[str]:
    """One ``WHERE`` fragment per row of :func:`read_ranges`, for ``jdbc_table(predicates=...)``; together they fetch every row once."""
    out = []
    for r in ranges.orderBy("range_no").collect():
        bounds = [f"{column} {sign} {value}" for sign, value in ((">=", r["lower_bound"]), ("<", r["upper_bound"])) if value is not None]
        text = " AND ".join(bounds) or "1 = 1"
        out.append(f"({text} OR {column} IS NULL)" if r["lower_bound"] is None and bounds else text)
    return out

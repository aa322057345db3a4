"""Checks of what the panel tables promise: filled columns, unique keys, no repeated rows.

Each check is one aggregate over one table, so a whole-table check costs one
scan (null counts for all columns of a table share it) plus, for keys, one
grouped aggregate that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.sources.catalog import PanelCatalog

# Columns each table promises to fill.
FILLED = {
    "observations": ["code_ref", "grain", "item_id", "period_id", "received_at", "record_type", "shop_id"],
    "calendar": ["first_day", "grain", "last_day", "period_id", "period_label"],
    "shops": ["shop_id"],
    "descriptions": ["code_ref", "signature"],
    "description_suffixes": ["code_group", "code_ref", "signature", "valid_from"],
    "shop_markets": ["grain", "market_id", "period_id", "projection_id", "shop_id"],
    "markets": ["grain", "market_id", "projection_id", "valid_from", "valid_to"],
    "shop_samples": ["grain", "period_id", "sample_id", "shop_id"],
    "products": ["codes", "item_id", "item_name", "item_type"],
    "item_attributes": ["attribute_id", "item_id", "value_id", "value_text"],
    "price_benchmarks": ["item_key", "key_type", "mean_price"],
    "hierarchy": ["hierarchy_id", "item_id", "node_id"],
}

# Keys whose equal rows must be copies of one row (a key held by two different rows breaks it).
KEYS = {
    "calendar": ["grain", "period_id"],
    "shops": ["shop_id"],
    "description_suffixes": ["code_ref", "signature", "valid_from"],
    "markets": ["grain", "market_id", "projection_id", "valid_from"],
    "shop_samples": ["grain", "period_id", "sample_id", "shop_id"],
    "products": ["item_id"],
    "price_benchmarks": ["item_key", "key_type", "store_group"],
}

# Tables that hold no row twice.
NO_REPEATS = ["calendar", "shops", "description_suffixes", "markets", "shop_samples", "products", "price_benchmarks"]

OUTPUT = "table string, rule string, columns string, violations bigint"


def _null_counts(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (columns, violations)").select(
        F.lit(name).alias("table"), F.lit("filled").alias("rule"), "columns", F.col("violations").cast("long")
    )


def _key_conflicts(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    # Distinct rows first: copies of one row are allowed, two different rows per key are not.
    per_key = df.dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias("violations")).select(
        F.lit(name).alias("table"), F.lit("key").alias("rule"), F.lit(", ".join(keys)).alias("columns"), "violations"
    )


def _repeats(name: str, df: DataFrame) -> DataFrame:
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
        F.lit(name).alias("table"), F.lit("no_repeats").alias("rule"), F.lit("*").alias("columns"),
        F.col("violations").cast("long"),
    )


def promise_violations(catalog: PanelCatalog) -> DataFrame:
    """One row per check: the table, the rule, its columns and how many rows or keys break it."""
    parts = []
    for name, cols in FILLED.items():
        parts.append(_null_counts(name, catalog.table(name), cols))
    for name, keys in KEYS.items():
        parts.append(_key_conflicts(name, catalog.table(name), keys))
    for name in NO_REPEATS:
        parts.append(_repeats(name, catalog.table(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

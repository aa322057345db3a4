"""Market membership and sample weights per period and shop.

A shop contributes to market breakdowns (versioned labels) and belongs to
samples with an expansion weight. Both collapse to one row per (period, shop)
before they meet the shop records, so the fact side never multiplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.lists import ordered_join
from pricepanel.sources.catalog import grain_code


def market_entries(shop_markets: DataFrame, markets: DataFrame, grain: str | None = None) -> DataFrame:
    """Each membership row with each valid label version: ``'<market>: <label>'``.

    Bounds are inclusive and a NULL bound never matches. A NULL or empty label
    leaves ``'<market>: '``; labels are not trimmed.
    """
    m = shop_markets
    labels = markets
    if grain is not None:
        g = grain_code(grain)
        m = m.where(F.col("grain") == F.lit(g))
        labels = labels.where(F.col("grain") == F.lit(g))
    labels = labels.select(
        F.col("market_id").alias("l_market_id"),
        F.col("projection_id").alias("l_projection_id"),
        F.col("grain").alias("l_grain"),
        "valid_from",
        "valid_to",
        "market_label",
    )
    joined = m.join(
        labels,
        (m["market_id"] == labels["l_market_id"])
        & (m["projection_id"] == labels["l_projection_id"])
        & (m["grain"] == labels["l_grain"])
        & (m["period_id"] >= labels["valid_from"])
        & (m["period_id"] <= labels["valid_to"]),
        "inner",
    )
    entry = F.concat(F.col("market_id"), F.lit(": "), F.coalesce(F.col("market_label"), F.lit("")))
    return joined.select("grain", "period_id", "shop_id", "market_id", entry.alias("entry"))


def market_lists(shop_markets: DataFrame, markets: DataFrame, grain: str | None = None) -> DataFrame:
    """Per (grain, period, shop): entries ordered by market then text, joined with ``', '``."""
    entries = market_entries(shop_markets, markets, grain)
    return entries.groupBy("grain", "period_id", "shop_id").agg(
        ordered_join([F.col("market_id")], F.col("entry")).alias("markets"),
        F.count(F.lit(1)).alias("entries"),
    )


def sample_rollup(shop_samples: DataFrame, grain: str) -> DataFrame:
    """Per (period, shop): sample ids in numeric order as text and the largest weight, rounded."""
    g = grain_code(grain)
    s = shop_samples.where(F.col("grain") == F.lit(g))
    return s.groupBy("period_id", "shop_id").agg(
        ordered_join([F.col("sample_id")], F.col("sample_id").cast("string")).alias("samples"),
        F.round(F.max("sample_weight"), 2).cast("double").alias("sample_weight"),
    )


def sample_profile(shop_markets: DataFrame, markets: DataFrame, shop_samples: DataFrame, grain: str) -> DataFrame:
    """Per (period, shop) with a valid market entry and a sample row: markets, samples, weight.

    Both sides are reduced to one row per key before the join.
    """
    lists = market_lists(shop_markets, markets, grain).select("period_id", "shop_id", "markets")
    rollup = sample_rollup(shop_samples, grain)
    return lists.join(rollup, ["period_id", "shop_id"], "inner").select(
        "period_id", "shop_id", "markets", "samples", "sample_weight"
    )


def sample_weight_totals(shop_samples: DataFrame) -> DataFrame:
    """Per (grain, period, sample): distinct shops, rows, weight sum and NULL weights."""
    return shop_samples.groupBy("grain", "period_id", "sample_id").agg(
        F.countDistinct("shop_id").alias("shops"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("sample_weight").cast("double").alias("total_weight"),
        F.count_if(F.col("sample_weight").isNull()).alias("null_weights"),
    )


def market_membership_changes(shop_markets: DataFrame, sequence: DataFrame) -> DataFrame:
    """Shops whose market set differs from the one in the calendar period just before.

    ``sequence`` is :func:`~pricepanel.operators.periods.period_sequence`. A
    period without rows for the shop breaks the chain.
    """
    sets = shop_markets.groupBy("grain", "shop_id", "period_id").agg(
        F.array_sort(F.collect_set("market_id")).alias("markets_now")
    )
    now = sets.join(sequence.select("grain", "period_id", "prev_period_id"), ["grain", "period_id"], "inner")
    prev = sets.select(
        "grain",
        "shop_id",
        F.col("period_id").alias("prev_period_id"),
        F.col("markets_now").alias("markets_prev"),
    )
    pairs = now.join(prev, ["grain", "shop_id", "prev_period_id"], "inner")
    return pairs.where(F.col("markets_prev") != F.col("markets_now")).select(
        "grain", "shop_id", "period_id", "prev_period_id", "markets_prev", "markets_now"
    )

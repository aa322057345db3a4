"""Price checks summed up per tag, to decide which reports are worth running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.benchmarks import attach_benchmarks, benchmark_ranges
from pricepanel.operators.tags import tag_mapping


def item_price_checks(records: DataFrame, price_benchmarks: DataFrame) -> DataFrame:
    """Per item: records, those with a benchmark range and a price, those outside, and what the latter are worth.

    ``records`` carry ``item_id``, ``store_group``, ``fact_price`` and
    ``expanded_value``. An item can have several ranges for a store group (keys
    with leading zeros). A price is outside one of them if it is under the
    highest lower end or over the lowest upper end, so one row per item and group
    decides, and a record counts once.
    """
    ends = benchmark_ranges(price_benchmarks).groupBy("item_id", "store_group").agg(
        F.max("min_mean_price").alias("min_mean_price"), F.min("max_mean_price").alias("max_mean_price"), F.lit(None).cast("double").alias("mean_price")
    )
    matched = attach_benchmarks(records, ends)
    price = F.col("fact_price")
    checked = price.isNotNull() & F.col("min_mean_price").isNotNull()
    outside = F.coalesce((price < F.col("min_mean_price")) | (price > F.col("max_mean_price")), F.lit(False))
    return matched.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(checked).alias("checked_records"),
        F.count_if(outside).alias("outside_records"),
        F.sum(F.when(outside, F.col("expanded_value").cast("decimal(28,2)"))).alias("outside_value"),
    )


def tag_price_check_overview(hierarchy: DataFrame, tags: DataFrame, item_checks: DataFrame) -> DataFrame:
    """Per hierarchy and tag with an item: the sums of :func:`item_price_checks` over its items.

    ``tags`` (column ``tag``) may have any length. Records are summed per item
    once, however many tags lead to it.
    """
    items = tag_mapping(hierarchy, tags.distinct(), None).select("hierarchy_id", "tag", "item_id").distinct()
    counts = ("records", "checked_records", "outside_records")
    return items.join(item_checks, "item_id", "left").groupBy("hierarchy_id", "tag").agg(
        F.count(F.lit(1)).alias("items"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.sum("outside_value").cast("double").alias("outside_value"),
    )

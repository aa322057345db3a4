"""Market estimates: shop records weighted up to the market.

The weight of a record is its shop's rounded largest sample weight in that
period, or the shop's own fallback weight when there is none. The product is
taken in double precision and rounded half to even at the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.measures import round_half_even_2
from pricepanel.operators.records import task_count


def effective_weight() -> F.Column:
    """Sample weight when present (zero included), else the shop's fallback weight."""
    return F.coalesce(F.col("sample_weight").cast("double"), F.col("shop_weight").cast("double"))


def with_expansion(records: DataFrame) -> DataFrame:
    """Add ``weight``, ``expanded_sales`` and ``expanded_value`` to records with both weights."""
    return (
        records.withColumn("weight", effective_weight())
        .withColumn("expanded_sales", round_half_even_2(F.col("fact_sales").cast("double") * F.col("weight")))
        .withColumn("expanded_value", round_half_even_2(F.col("value").cast("double") * F.col("weight")))
    )


def attach_sample_weights(records: DataFrame, profile: DataFrame) -> DataFrame:
    """Left-join the per (period, shop) sample profile; at most one row per key."""
    return records.join(profile.select("period_id", "shop_id", "sample_weight"), ["period_id", "shop_id"], "left")


EXPANDED_COLUMNS = (
    "period_id", "shop_id", "item_id", "code_ref", "record_type",
    "fact_sales", "value", "weight", "expanded_sales", "expanded_value",
)


def expanded_measures(measures: DataFrame, shops: DataFrame, profile: DataFrame, extra_shop_columns=()) -> DataFrame:
    """Weighted fact sales and value per record of a known shop.

    ``measures`` holds one grain; ``profile`` is the sample profile of that grain.
    """
    records = measures.join(shops.select("shop_id", "shop_weight", *extra_shop_columns), "shop_id", "inner")
    expanded = with_expansion(attach_sample_weights(records, profile))
    return expanded.select(*EXPANDED_COLUMNS, *extra_shop_columns)


def weight_fallbacks(records: DataFrame, shops: DataFrame, profile: DataFrame) -> DataFrame:
    """(period, shop) pairs of records whose expansion falls back to the shop's own weight.

    ``no_profile``: the shop has no sample profile row in the period;
    ``null_weight``: it has one, without a usable weight. Records are reduced
    to distinct (period, shop) pairs before meeting the profile.
    """
    active = (
        records.select("period_id", "shop_id")
        .distinct()
        .join(shops.select("shop_id", F.col("shop_weight").cast("double").alias("shop_weight")), "shop_id")
    )
    prof = profile.select("period_id", "shop_id", "sample_weight", F.lit(True).alias("_has_profile"))
    joined = active.join(prof, ["period_id", "shop_id"], "left")
    reason = F.when(F.col("_has_profile").isNull(), F.lit("no_profile")).when(
        F.col("sample_weight").isNull(), F.lit("null_weight")
    )
    return joined.select("period_id", "shop_id", reason.alias("reason"), "shop_weight").where(
        F.col("reason").isNotNull()
    )


def expanded_totals_by_channel(expanded_with_channel: DataFrame) -> DataFrame:
    """Per (period, channel): records, distinct shops and summed expanded measures."""
    return expanded_with_channel.groupBy("period_id", "channel").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("shop_id").alias("shops"),
        F.sum("expanded_sales").alias("expanded_sales"),
        F.sum("expanded_value").alias("expanded_value"),
    )


def with_modules(expanded: DataFrame, products: DataFrame) -> DataFrame:
    return expanded.join(products.select("item_id", "module_id"), "item_id", "inner")


def expanded_totals_by_module(expanded: DataFrame, products: DataFrame) -> DataFrame:
    """Per (period, module): records, distinct items and summed expanded measures."""
    return with_modules(expanded, products).groupBy("period_id", "module_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("item_id").alias("items"),
        F.sum("expanded_sales").alias("expanded_sales"),
        F.sum("expanded_value").alias("expanded_value"),
    )


def top_items_by_expanded_value(expanded: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the largest expanded value per (period, module).

    Items are summed first; ``row_number() <= k`` lets Spark keep only the
    top ``k`` per group before the window's shuffle.
    """
    per_item = (
        with_modules(expanded, products)
        .groupBy("period_id", "module_id", "item_id")
        .agg(F.sum("expanded_value").alias("expanded_value"))
        .where(F.col("expanded_value").isNotNull())
    )
    w = Window.partitionBy("period_id", "module_id").orderBy(F.col("expanded_value").desc(), F.col("item_id").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("period_id", "module_id", "rank", "item_id", "expanded_value")


def _cents(column: str) -> F.Column:
    """Expanded values are whole cents, so their sums can be exact."""
    return F.col(column).cast("decimal(28,2)")


def item_distribution(expanded: DataFrame, products: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per (period, item): selling shops, their weighted share, and their share of the module's value.

    A shop sells an item if a record of it has fact sales above 0. Records are
    reduced to one row per (period, shop, item), beside which a window puts the
    shop's value of the whole module. Most of these groups are small, so rows are
    dealt out to ``tasks`` tasks first (by default by the number of records),
    which bounds a task's memory.
    """
    tasks = tasks or task_count(expanded)
    sold = F.coalesce(F.col("fact_sales") > 0, F.lit(False))
    value = F.coalesce(F.sum(_cents("expanded_value")), F.lit(0))
    weight = F.coalesce(F.max(F.col("weight").cast("decimal(18,4)")), F.lit(0))
    known = with_modules(expanded, products)
    period_totals = known.groupBy("period_id", "shop_id").agg(weight.alias("weight")).groupBy("period_id").agg(F.sum("weight").alias("all_weights"))
    module_totals = known.groupBy("period_id", "module_id").agg(value.alias("all_values"))

    by_shop = known.select("period_id", "shop_id", "module_id", "item_id", "fact_sales", "expanded_value", "weight").repartition(tasks, "period_id", "shop_id")
    by_item = by_shop.groupBy("period_id", "shop_id", "module_id", "item_id").agg(
        F.bool_or(sold).alias("sold"), value.alias("value"), weight.alias("weight")
    )
    # A window spans the items of one module in one shop.
    module = Window.partitionBy("period_id", "shop_id", "module_id")
    selling = by_item.withColumn("module_value", F.sum("value").over(module)).where("sold")
    items = (
        selling.select("period_id", "item_id", "module_id", "weight", "module_value").repartition(tasks, "period_id", "item_id")
        .groupBy("period_id", "item_id", "module_id")
        .agg(F.count(F.lit(1)).alias("shops"), F.sum("weight").alias("weight"), F.sum("module_value").alias("module_value"))
    )
    totals = module_totals.join(period_totals, "period_id").withColumnsRenamed({"period_id": "t_period_id", "module_id": "t_module_id"})
    same = (F.col("period_id") == F.col("t_period_id")) & F.col("module_id").eqNullSafe(F.col("t_module_id"))
    return items.join(totals, same).select(
        "period_id", "item_id", "shops",
        F.try_divide(F.col("weight").cast("double"), F.col("all_weights").cast("double")).alias("numeric_distribution"),
        F.try_divide(F.col("module_value").cast("double"), F.col("all_values").cast("double")).alias("weighted_distribution"),
    )


def brand_market_shares(
    expanded: DataFrame, products: DataFrame, brands: DataFrame, market_entries: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Per (period, market, module, brand): items, expanded value and its share of the module's value there.

    A record counts once in each market of its shop. Records are summed per
    (period, shop, item) before they are spread over markets, and per item there
    before items meet their brands. NULL modules and brands are groups of their own.
    Most of these sums are of few records, so the records are dealt out to
    ``tasks`` tasks first (by default by their number), which bounds a task's memory.
    """
    tasks = tasks or task_count(expanded)
    memberships = market_entries.select("period_id", "shop_id", "market_id").distinct()
    value = _cents("expanded_value")
    by_shop = expanded.select("period_id", "shop_id", "item_id", "expanded_value").repartition(tasks, "period_id", "shop_id")
    per_shop = by_shop.groupBy("period_id", "shop_id", "item_id").agg(F.sum(value).alias("value"))
    by_item = per_shop.join(memberships, ["period_id", "shop_id"]).repartition(tasks, "period_id", "item_id")
    per_market = by_item.groupBy("period_id", "market_id", "item_id").agg(F.sum("value").alias("value"))
    per_brand = (
        with_modules(per_market, products).join(brands, "item_id", "left").groupBy("period_id", "market_id", "module_id", "brand")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("value").alias("value"))
    )
    # A window spans the brands of one module.
    module = F.sum("value").over(Window.partitionBy("period_id", "market_id", "module_id"))
    doubles = per_brand.withColumn("module_value", module.cast("double")).withColumn("expanded_value", F.col("value").cast("double"))
    return doubles.select(
        "period_id", "market_id", "module_id", "brand", "items", "expanded_value", "module_value",
        F.try_divide("expanded_value", "module_value").alias("share"),
    )

"""Benchmark prices per item and store group, and how shop prices compare.

The benchmark table keys items by text. Only plain digit keys of key type
``_NAN_`` identify items; the range over store groups is taken per key text,
so a zero-padded key has its own range but joins to the same item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.measures import VOLUMETRIC, fact_price, store_group, unit_price
from pricepanel.operators.items import registered_factors

ITEM_KEY_TYPE = "_NAN_"
DIGITS = r"^[0-9]+\z"


def item_benchmarks(price_benchmarks: DataFrame) -> DataFrame:
    return price_benchmarks.where(F.col("key_type") == F.lit(ITEM_KEY_TYPE))


def benchmark_ranges(price_benchmarks: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Rounded mean price per (item key, store group) with the key's lowest and highest.

    With ``items`` (column ``item_id``), only their benchmarks are ranged; all
    rows of a key belong to one item, so its range stays the same.

    The window partitions by key text; a key spans at most the number of
    store groups, so no partition grows with the data.
    """
    rows = item_benchmarks(price_benchmarks).where(F.col("item_key").rlike(DIGITS))
    rows = rows.withColumn("item_id", F.col("item_key").try_cast("decimal(38,0)").try_cast("bigint"))
    if items is not None:
        rows = rows.join(items, "item_id", "left_semi")
    rounded = F.round(F.col("mean_price"), 2)
    w = Window.partitionBy("item_key")
    return rows.select(
        "item_key",
        "item_id",
        "store_group",
        rounded.cast("double").alias("mean_price"),
        F.min(rounded).over(w).cast("double").alias("min_mean_price"),
        F.max(rounded).over(w).cast("double").alias("max_mean_price"),
    )


def irregular_benchmark_keys(price_benchmarks: DataFrame) -> DataFrame:
    """Item benchmark rows whose key is not a plain number (lost) or is zero-padded (own range)."""
    key = F.col("item_key")
    issue = F.when(~key.rlike(DIGITS), F.lit("not_numeric")).when(
        (F.length(key) > 1) & key.startswith("0"), F.lit("zero_padded")
    )
    return (
        item_benchmarks(price_benchmarks)
        .select("item_key", "store_group", "mean_price", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def priced_records(measures: DataFrame, shops: DataFrame) -> DataFrame:
    """Measured records of known shops with their store group (NULL part gives NULL)."""
    shop_groups = shops.select("shop_id", store_group().alias("store_group"))
    return measures.join(shop_groups, "shop_id", "inner")


def attach_benchmarks(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Left-join benchmark ranges on item and store group, NULL group matching NULL.

    A plain and a zero-padded key of one item both match, giving two rows.
    """
    b = ranges.select(
        F.col("item_id").alias("b_item_id"),
        F.col("store_group").alias("b_store_group"),
        "mean_price",
        "min_mean_price",
        "max_mean_price",
    )
    cond = (records["item_id"] == b["b_item_id"]) & records["store_group"].eqNullSafe(b["b_store_group"])
    return records.join(b, cond, "left").drop("b_item_id", "b_store_group")


BENCHMARK_MATCH_COLUMNS = (
    "grain", "period_id", "shop_id", "item_id", "code_ref", "store_group",
    "fact_price", "mean_price", "min_mean_price", "max_mean_price",
)


def benchmark_match(measures: DataFrame, shops: DataFrame, price_benchmarks: DataFrame) -> DataFrame:
    """Each record's fact price beside its item's benchmark for the shop's store group."""
    records = priced_records(measures, shops)
    return attach_benchmarks(records, benchmark_ranges(price_benchmarks)).select(*BENCHMARK_MATCH_COLUMNS)


def price_outside_benchmark_range(matched: DataFrame) -> DataFrame:
    """Matched records priced below the item's lowest or above its highest benchmark."""
    flag = F.when(F.col("fact_price") < F.col("min_mean_price"), F.lit("below")).when(
        F.col("fact_price") > F.col("max_mean_price"), F.lit("above")
    )
    complete = matched.where(
        F.col("fact_price").isNotNull() & F.col("min_mean_price").isNotNull() & F.col("max_mean_price").isNotNull()
    )
    return complete.withColumn("flag", flag).where(F.col("flag").isNotNull())


def benchmark_coverage(measures: DataFrame, shops: DataFrame, price_benchmarks: DataFrame) -> DataFrame:
    """Per (period, store group): records and how many find a benchmark.

    Matching is an existence test on the distinct (item, group) keys, so a
    zero-padded duplicate key does not double-count a record.
    """
    records = priced_records(measures, shops)
    keys = (
        benchmark_ranges(price_benchmarks)
        .select(F.col("item_id").alias("b_item_id"), F.col("store_group").alias("b_store_group"))
        .distinct()
        .withColumn("matched", F.lit(1))
    )
    cond = (records["item_id"] == keys["b_item_id"]) & records["store_group"].eqNullSafe(keys["b_store_group"])
    flagged = records.join(keys, cond, "left")
    out = flagged.groupBy("period_id", "store_group").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("matched").alias("matched_records"),
    )
    return out.withColumn("share", F.col("matched_records") / F.col("records"))


def benchmark_recompute(priced: DataFrame) -> DataFrame:
    """Mean, lowest and highest fact price per (item, store group) from shop records."""
    rows = priced.where(F.col("fact_price").isNotNull())
    return rows.groupBy("item_id", "store_group").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("fact_price").cast("double").alias("mean_price"),
        F.min("fact_price").cast("double").alias("min_price"),
        F.max("fact_price").cast("double").alias("max_price"),
    )


def approx_price_quantiles(priced: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of fact price per (item, store group).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a hot group costs no more memory than a small one; each
    result is an actual value whose rank is within ``1/accuracy`` (0.1 %) of
    the group size from the exact rank, inside a 1 % allowance.
    """
    rows = priced.where(F.col("fact_price").isNotNull())
    q = F.percentile_approx(F.col("fact_price").cast("double"), [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("item_id", "store_group").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return out.select(
        "item_id", "store_group", "records",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


def shop_price_index(records: DataFrame, price_benchmarks: DataFrame) -> DataFrame:
    """Per (grain, period, shop): how the shop's prices sit against the benchmarks of its group.

    ``price_index`` is the geometric mean of fact price over benchmark mean
    price across the shop's matched records (1.0 = at benchmark), so one
    expensive item cannot dominate. An item with several keys (plain and
    zero-padded) is held against the average of their mean prices, so each
    record counts once. Records without a positive price or
    benchmark count in ``records`` only. A sum of logs aggregates map-side,
    so a shop holding many records costs no more than a small one.
    """
    per_item = benchmark_ranges(price_benchmarks).groupBy("item_id", "store_group").agg(
        F.avg("mean_price").alias("mean_price"),
        F.min("min_mean_price").alias("min_mean_price"),
        F.max("max_mean_price").alias("max_mean_price"),
    )
    matched = attach_benchmarks(records, per_item)
    ratio = F.when(
        (F.col("fact_price") > 0) & (F.col("mean_price") > 0), F.log(F.col("fact_price") / F.col("mean_price"))
    )
    out = matched.withColumn("_lr", ratio).groupBy("grain", "period_id", "shop_id", "store_group").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_lr").alias("matched_records"),
        F.avg("_lr").alias("_mean_log"),
    )
    return out.select(
        "grain", "period_id", "shop_id", "store_group", "records", "matched_records",
        F.exp(F.col("_mean_log")).alias("price_index"),
    )


SUGGESTION_COLUMNS = (
    "grain", "period_id", "shop_id", "item_id", "code_ref", "store_group", "conv_factor",
    "fact_price", "mean_price", "min_mean_price", "max_mean_price", "suggested_factor", "suggested_price",
)


def conversion_factor_suggestions(observations: DataFrame, shops: DataFrame, price_benchmarks: DataFrame, products: DataFrame) -> DataFrame:
    """For volumetric records priced outside their range: the conversion factor that brings the price inside.

    The item's registered positive factors and 1 (no conversion) are tried. Of
    those whose price lies in the range, the one closest to the benchmark mean
    wins, ties to the smaller factor; prices are compared as exact decimals.
    Records that no factor explains are left out. An item's factors come as one
    list, so the search happens within each record and multiplies none.
    """
    records = observations.where(F.col("record_type") == VOLUMETRIC).withColumn("exact_price", fact_price())
    records = priced_records(records.withColumn("fact_price", F.col("exact_price").cast("double")), shops)
    outside = price_outside_benchmark_range(attach_benchmarks(records, benchmark_ranges(price_benchmarks)))
    factors = registered_factors(products).where("conv_factor > 0").groupBy("item_id").agg(F.collect_set("conv_factor").alias("factors"))
    one = F.array(F.lit(1).cast("decimal(10,4)"))
    low, mean, high = (F.col(c).cast("decimal(38,2)") for c in ("min_mean_price", "mean_price", "max_mean_price"))
    tried = F.transform(
        F.array_union(F.coalesce("factors", one), one),
        lambda f: F.struct(F.abs(unit_price(f) - mean).alias("away"), f.alias("factor"), unit_price(f).alias("price")),
    )
    best = F.array_min(F.filter(tried, lambda t: t["price"].between(low, high)))
    found = outside.join(factors, "item_id", "left").withColumn("best", best).where(F.col("best").isNotNull())
    return found.withColumns({
        "conv_factor": F.col("conv_factor").cast("double"),
        "suggested_factor": F.col("best.factor").cast("double"),
        "suggested_price": F.col("best.price").cast("double"),
    }).select(*SUGGESTION_COLUMNS)

"""Estimates for shops that did not report, so that market totals don't dip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.measures import store_group
from pricepanel.session import run_folder


def _stored(rows: DataFrame) -> DataFrame:
    path = f"{run_folder(rows.sparkSession, 'item_values')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _trends(by_shop: DataFrame, groups: DataFrame, weeks: int) -> DataFrame:
    """``(store_group, seq, rise)``: the logarithm of each store group's growth since the first week.

    A week's growth compares the shops that reported in it and in the week before.
    """
    before = by_shop.select("shop_id", (F.col("seq") + 1).alias("seq"), F.col("value").alias("value_before"))
    both = by_shop.join(before, ["shop_id", "seq"]).groupBy("store_group", "seq").agg(F.sum("value").alias("now"), F.sum("value_before").alias("before"))
    growth = F.when((F.col("now") > 0) & (F.col("before") > 0), F.log(F.col("now").cast("double")) - F.log(F.col("before").cast("double")))
    # One row per week of the calendar and store group.
    grid = groups.select(F.col("store_group").alias("g"), F.explode(F.sequence(F.lit(1), F.lit(max(weeks, 1)))).alias("s"))
    filled = grid.join(both, F.col("g").eqNullSafe(F.col("store_group")) & (F.col("s") == F.col("seq")), "left")
    so_far = Window.partitionBy("g").orderBy("s")
    return filled.select(F.col("g").alias("store_group"), F.col("s").alias("seq"), F.sum(F.coalesce(growth, F.lit(0.0))).over(so_far).alias("rise"))


def missing_shop_estimates(measures: DataFrame, shops: DataFrame, sequence: DataFrame, profile: DataFrame, products: DataFrame) -> DataFrame:
    """Per sampled shop without records in a week, and module: its last value, carried on by its store group's trend.

    ``measures`` are exact measures of current weekly records, ``sequence`` the
    numbered weeks (:func:`~pricepanel.operators.periods.period_sequence`) and
    ``profile`` the weekly sample profile. The trend is that of shops of the same
    store group which reported in both of two neighbouring weeks.
    """
    weeks = sequence.select("period_id", "seq")
    groups = shops.select("shop_id", store_group().alias("store_group"))
    records = measures.join(weeks, "period_id").join(groups, "shop_id")
    # Stored, as shops, modules and trends are all summed from it.
    per_item = _stored(records.groupBy("seq", "shop_id", "store_group", "item_id").agg(F.sum("value").alias("value")))
    by_shop = per_item.groupBy("seq", "shop_id", "store_group").agg(F.sum("value").alias("value"))
    by_module = per_item.join(products.select("item_id", "module_id"), "item_id").groupBy("shop_id", F.col("seq").alias("last_seq"), "module_id").agg(F.sum("value").alias("last_value"))

    listed = profile.select("period_id", "shop_id").join(weeks, "period_id").select("shop_id", "seq", F.lit(True).alias("listed"))
    reported = by_shop.select("shop_id", "seq", F.lit(True).alias("reported"))
    # At most one row per week of the calendar for a shop.
    earlier = Window.partitionBy("shop_id").orderBy("seq")
    seen = listed.join(reported, ["shop_id", "seq"], "full").withColumn("last_seq", F.max(F.when(F.col("reported"), F.col("seq"))).over(earlier))
    missing = seen.where("listed and reported is null and last_seq is not null").select("shop_id", "seq", "last_seq")

    # One number: the length of the calendar.
    trends = _trends(by_shop, groups.select("store_group").distinct(), weeks.agg(F.max("seq")).first()[0] or 0)

    def rise(rows: DataFrame, week: str, name: str) -> DataFrame:
        t = trends.select(F.col("store_group").alias("t_group"), F.col("seq").alias(f"t_{week}"), F.col("rise").alias(name))
        return rows.join(t, F.col("store_group").eqNullSafe(F.col("t_group")) & (F.col(week) == F.col(f"t_{week}"))).drop("t_group", f"t_{week}")

    carried = rise(rise(missing.join(groups, "shop_id"), "seq", "rise"), "last_seq", "last_rise").join(by_module.where("last_value is not null"), ["shop_id", "last_seq"])
    return (
        carried.join(weeks, "seq").join(weeks.select(F.col("seq").alias("last_seq"), F.col("period_id").alias("last_period")), "last_seq")
        .withColumn("last_value", F.col("last_value").cast("double"))
        .select("period_id", "shop_id", "module_id", "last_period", "last_value", (F.col("last_value") * F.exp(F.col("rise") - F.col("last_rise"))).alias("estimated_value"))
    )

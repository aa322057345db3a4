"""Price promotions: how deep discounts are and how much more shops sell during them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.measures import raw_price, regular_price, sales


def promotion_effects(records: DataFrame, shops: DataFrame) -> DataFrame:
    """Per item and channel: records, promoted ones, their mean discount and the uplift in sales.

    ``records`` are current volumetric records. One is promoted if its price is at
    least a tenth under the regular one, compared as exact decimals. The uplift
    sets promoted sales against the average unpromoted sales of the same shop,
    item and code, as far as there are any. These averages, like all sums, come
    from one row per shop, item and code, so records are grouped once.
    """
    priced = records.select("shop_id", "item_id", "code_ref", raw_price().alias("price"), regular_price().alias("regular"), sales().alias("sales"))
    priced = priced.where("price > 0 and regular > 0 and sales > 0")
    promoted = F.col("price") * 10 <= F.col("regular") * 9
    discount = 1 - F.col("price").cast("double") / F.col("regular").cast("double")
    codes = priced.groupBy("shop_id", "item_id", "code_ref").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(promoted).alias("promoted"),
        F.sum(F.when(promoted, discount)).alias("discounts"),
        F.sum(F.when(promoted, F.col("sales"))).cast("double").alias("promoted_sales"),
        F.avg(F.when(~promoted, F.col("sales").cast("double"))).alias("usual"),
    )
    comparable = F.col("usual").isNotNull() & (F.col("promoted") > 0)
    return codes.join(shops.select("shop_id", "channel"), "shop_id").groupBy("item_id", "channel").agg(
        F.sum("records").alias("records"),
        F.sum("promoted").alias("promoted_records"),
        F.try_divide(F.sum("discounts"), F.sum("promoted")).alias("mean_discount"),
        (F.try_divide(F.sum(F.when(comparable, F.col("promoted_sales"))), F.sum(F.when(comparable, F.col("usual") * F.col("promoted")))) - 1).alias("uplift"),
    )

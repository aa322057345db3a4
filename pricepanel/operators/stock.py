"""Stock carried from one period to the next in audited shops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.measures import AUDIT, purchase, sales, stock

GROUP = ("grain", "shop_id", "item_id", "code_ref")


def audit_stock_reconciliation(records: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per audited item with a group in the calendar period before: does its stock follow from the last one?

    ``records`` are current records (copies removed, corrections applied) and
    ``sequence`` is :func:`~pricepanel.operators.periods.period_sequence`. All is
    exact until output, so a balanced group has a difference of exactly 0. A
    missing part leaves what follows from it NULL.
    """
    sums = records.where(F.col("record_type") == AUDIT).groupBy(*GROUP, "period_id").agg(
        F.sum(stock()).alias("stock"), F.sum(purchase()).alias("purchase"), F.sum(sales()).alias("sales")
    )
    before = sums.select(*GROUP, F.col("period_id").alias("prev_period_id"), F.col("stock").alias("opening_stock"))
    pairs = sums.join(sequence.select("grain", "period_id", "prev_period_id"), ["grain", "period_id"]).join(before, [*GROUP, "prev_period_id"])
    expected = F.col("opening_stock") + F.col("purchase") - F.col("sales")
    figures = {
        "opening_stock": F.col("opening_stock"), "purchase": F.col("purchase"), "sales": F.col("sales"), "stock": F.col("stock"),
        "expected_stock": expected, "difference": F.col("stock") - expected,
    }
    return pairs.select("grain", "period_id", "prev_period_id", "shop_id", "item_id", "code_ref", *[v.cast("double").alias(k) for k, v in figures.items()])

"""Price inflation per product module, free of shifts in the items sold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.estimates import with_modules

# Parts that a module's items are dealt into, so a large module is not one task's work.
ITEM_PARTS = 16


def _equations(prices: pd.DataFrame) -> pd.DataFrame:
    """The part that some items have in their module's equations for the period effects.

    With each item's level eliminated, the effects solve (D - A) e = r, where D
    holds the periods' weights, A what items share between periods, and r how far
    prices lie from their items' averages. Column ``other`` is -1 for r.
    """
    periods, at = np.unique(prices["period_id"], return_inverse=True)
    items, item = np.unique(prices["item_id"], return_inverse=True)
    share, price = prices["share"].to_numpy(), np.log(prices["price"].to_numpy())
    total = np.bincount(item, share)
    mean = np.bincount(item, share * price) / total
    matrix = np.diag(np.bincount(at, share, minlength=len(periods)))
    order = np.argsort(item, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
        matrix[np.ix_(at[part], at[part])] -= np.outer(share[part], share[part]) / total[item[part[0]]]
    right = np.bincount(at, share * (price - mean[item]), minlength=len(periods))
    row, column = np.nonzero(matrix)
    return pd.DataFrame({
        "module": prices["module"].iloc[0], "period_id": np.concatenate([periods[row], periods]),
        "other": np.concatenate([periods[column], np.full(len(periods), -1)]), "value": np.concatenate([matrix[row, column], right]),
    })


def _effects(equations: pd.DataFrame) -> pd.DataFrame:
    """The effect of each period of one module; NaN where no shared items lead to the first period."""
    periods = np.unique(equations["period_id"])
    matrix, right = np.zeros((len(periods), len(periods))), np.zeros(len(periods))
    at, other = np.searchsorted(periods, equations["period_id"]), equations["other"].to_numpy()
    own = other >= 0
    matrix[at[own], np.searchsorted(periods, other[own])] = equations["value"][own]
    right[at[~own]] = equations["value"][~own]
    tied, todo = {0}, [0]
    while todo:
        new = set(np.flatnonzero(matrix[todo.pop()] < 0).tolist()) - tied
        tied |= new
        todo.extend(new)
    rest = sorted(tied - {0})
    effect = np.full(len(periods), np.nan)
    effect[0] = 0.0
    if rest:
        effect[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], right[rest])
    return pd.DataFrame({"module": equations["module"].iloc[0], "period_id": periods, "effect": effect})


def module_price_index(expanded: DataFrame, products: DataFrame) -> DataFrame:
    """Per (period, module): items priced and a price index with 100 in the module's first period.

    Each item has a level and each period an effect, fitted to the log prices
    with the items' shares of the module's value as weights, so only price changes
    of the same items move the index. It is NULL for periods that no chain of
    shared items ties to the first one. Spark sums the equations over all items;
    what is solved at a time is one module's, with a row per period.
    """
    sold = with_modules(expanded.where("expanded_sales > 0 and expanded_value > 0"), products)
    per_item = sold.groupBy("period_id", "module_id", "item_id").agg(F.sum("expanded_value").alias("value"), F.sum("expanded_sales").alias("sales"))
    module = F.coalesce(F.col("module_id").cast("string"), F.lit(""))
    totals = per_item.groupBy("period_id", module.alias("module")).agg(F.sum("value").alias("module_value"), F.count(F.lit(1)).alias("items"))
    prices = per_item.withColumn("module", module).join(totals, ["period_id", "module"]).select(
        "module", "period_id", "item_id", (F.col("value") / F.col("sales")).alias("price"), (F.col("value") / F.col("module_value")).alias("share"),
        F.pmod(F.xxhash64("item_id"), F.lit(ITEM_PARTS)).alias("part"),
    )
    parts = prices.groupBy("module", "part").applyInPandas(_equations, "module string, period_id int, other int, value double")
    equations = parts.groupBy("module", "period_id", "other").agg(F.sum("value").alias("value"))
    effects = equations.groupBy("module").applyInPandas(_effects, "module string, period_id int, effect double")
    return totals.join(effects, ["module", "period_id"]).select(
        "period_id", F.nullif("module", F.lit("")).cast("int").alias("module_id"), "items", F.nanvl(100 * F.exp("effect"), F.lit(None).cast("double")).alias("price_index")
    )

"""Sample weights brought onto the scale of the shops' own weights."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.measures import store_group

# Far below the millionth within which the sums have to agree.
TOLERANCE = 1e-10
MOST_ROUNDS = 100_000


def fitted_factors(weights: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray) -> np.ndarray:
    """What to multiply each cell of ``weights`` by, as a factor per row times one per column, to meet both sums.

    Rows and columns are scaled in turn (iterative proportional fitting) until
    all sums agree. Sums that agree from the start leave all factors at 1.
    """
    rows, columns = np.ones(len(row_sums)), np.ones(len(column_sums))
    for _ in range(MOST_ROUNDS):
        off = row_sums / (weights @ columns) / rows
        rows = rows * off
        across = column_sums / (rows @ weights) / columns
        columns = columns * across
        if max(np.abs(off - 1).max(), np.abs(across - 1).max()) < TOLERANCE:
            break
    return np.outer(rows, columns)


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    """The factors of one period; it has a cell per channel and store group."""
    row, channels = pd.factorize(cells["channel"], use_na_sentinel=False)
    column, groups = pd.factorize(cells["store_group"], use_na_sentinel=False)
    weights, targets = np.zeros((len(channels), len(groups))), np.zeros((len(channels), len(groups)))
    weights[row, column], targets[row, column] = cells["sampled"], cells["own"]
    factors = fitted_factors(weights, targets.sum(1), targets.sum(0))
    return pd.DataFrame({"f_period_id": cells["period_id"], "f_channel": cells["channel"], "f_store_group": cells["store_group"], "factor": factors[row, column]})


def calibrated_sample_weights(profile: DataFrame, shops: DataFrame) -> DataFrame:
    """Sample weights such that each channel and each store group adds up to its shops' own weights.

    One row per (period, shop) of the sample profile with both weights above 0.
    Within a period a weight changes by a factor of its channel and one of its
    store group; NULL is a group of its own. Only the sums per channel and store
    group are gathered, one small table per period.
    """
    own = shops.select("shop_id", "channel", store_group().alias("store_group"), F.col("shop_weight").cast("double").alias("shop_weight"))
    rows = profile.select("period_id", "shop_id", "sample_weight").join(own, "shop_id").where("sample_weight > 0 and shop_weight > 0")
    cells = rows.groupBy("period_id", "channel", "store_group").agg(F.sum("sample_weight").alias("sampled"), F.sum("shop_weight").alias("own"))
    factors = cells.groupBy("period_id").applyInPandas(_fit, "f_period_id int, f_channel string, f_store_group string, factor double")
    same = (
        (F.col("period_id") == F.col("f_period_id")) & F.col("channel").eqNullSafe(F.col("f_channel")) & F.col("store_group").eqNullSafe(F.col("f_store_group"))
    )
    return rows.join(factors, same).select(
        "period_id", "shop_id", "channel", "store_group", "sample_weight", "shop_weight", (F.col("sample_weight") * F.col("factor")).alias("calibrated_weight")
    )

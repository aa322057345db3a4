"""Weight calibration, the price index and gap estimates against plain calculations on made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.operators import calibration, gaps, inflation, observations as obs, periods
from tests.helpers import observations, table


def test_calibrated_weights_meet_both_sums(spark):
    rng = np.random.default_rng(6)
    channels, groups = ["GROC", "LCON", None], [("C", "T"), ("C", "U"), (None, "T")]
    shops = [(f"S{i}", channels[i % 3], "R", groups[i // 2 % 3][1], groups[i // 2 % 3][0], "A", "OPEN", round(float(rng.uniform(1, 9)), 2), "SCAN") for i in range(40)]
    shops += [("Z0", "GROC", "R", "T", "C", "A", "OPEN", 0, "SCAN"), ("Z1", "GROC", "R", "T", "C", "A", "OPEN", None, "SCAN")]
    rows = [(p, s[0], float(s[7] or 1) if p == 2 else float(rng.uniform(0.5, 50))) for p in (1, 2) for s in shops] + [(1, "unknown", 2.0), (3, "S0", None)]
    got = calibration.calibrated_sample_weights(spark.createDataFrame(rows, "period_id int, shop_id string, sample_weight double"), table(spark, "shops", shops)).toPandas()
    assert len(got) == 80
    for side in ("channel", "store_group"):
        sums = got.groupby(["period_id", side], dropna=False)[["calibrated_weight", "shop_weight"]].sum()
        assert np.allclose(sums["calibrated_weight"], sums["shop_weight"], rtol=1e-7)
    same = got[got.period_id == 2]
    assert np.allclose(same.calibrated_weight, same.sample_weight, rtol=1e-9)
    first = got[got.period_id == 1].assign(f=lambda d: np.log(d.calibrated_weight / d.sample_weight)).pivot_table(index="channel", columns="store_group", values="f")
    assert np.allclose(first.diff().dropna().std(axis=1), 0, atol=1e-9)  # a factor per channel times one per group


def test_price_index_is_the_weighted_fit(spark):
    rng = np.random.default_rng(7)
    rows = [(p, "S", i, float(rng.uniform(1, 9)), float(rng.uniform(1, 9))) for i in range(12) for p in range(1, 7) if rng.random() < 0.6]
    rows += [(1, "S", 50, 1.0, 2.0), (2, "S", 50, 1.0, 4.0), (3, "S", 51, 1.0, 5.0), (4, "S", 51, 1.0, 1.0), (2, "S", 50, None, 9.0), (5, "S", 0, 1.0, -1.0)]
    products = table(spark, "products", [(i, "I", "n", 7 if i < 50 else None, "M", 1, "G", []) for i in [*range(12), 50, 51]])
    expanded = spark.createDataFrame(rows, "period_id int, shop_id string, item_id long, expanded_sales double, expanded_value double")
    got = {(r.module_id, r.period_id): (r["items"], r.price_index) for r in inflation.module_price_index(expanded, products).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] is None} == {1: (1, 100.0), 2: (1, pytest.approx(200)), 3: (1, None), 4: (1, None)}
    sold = [(p, i, v / s, v) for p, _, i, s, v in rows if i < 50 and s and v > 0]
    share = np.array([v / sum(w for q, _, _, w in sold if q == p) for p, _, _, v in sold])
    x = np.zeros((len(sold), 12 + 6))
    for n, (p, i, _, _) in enumerate(sold):
        x[n, i] = 1
        x[n, 11 + p] = p > 1
    fit = np.linalg.lstsq(x * np.sqrt(share)[:, None], np.log([price for _, _, price, _ in sold]) * np.sqrt(share), rcond=None)[0]
    for p in {p for p, *_ in sold}:
        assert got[(7, p)] == (sum(q == p for q, *_ in sold), pytest.approx(100 * np.exp(fit[11 + p] if p > 1 else 0)))


def test_missing_shops_follow_their_peers(spark):
    day = dt.date(2025, 1, 1)
    weeks = [202451, 202452, 202501, 202502]
    sequence = periods.period_sequence(table(spark, "calendar", [(p, "W", "WK", day, day) for p in weeks]))
    shops = table(spark, "shops", [(s, "GROC", "R", "T", "C", "A", "OPEN", 1, "SCAN") for s in ("A", "B", "N")] + [("O", "GROC", "R", "X", "C", "A", "OPEN", 1, "SCAN")])
    products = table(spark, "products", [(1, "I", "n", 7, "M", 1, "G", []), (2, "I", "n", None, "M", 1, "G", [])])
    values = {("A", 202451): 10, ("B", 202451): 100, ("B", 202452): 150, ("B", 202501): 300, ("B", 202502): 0, ("O", 202452): 8}
    sent = [dict(shop_id=s, period_id=p, slot1=1, slot2=v) for (s, p), v in values.items()] + [
        dict(shop_id="A", period_id=202451, item_id=2, slot1=1, slot2=4), dict(shop_id="A", period_id=202451, item_id=99, slot1=1, slot2=5)]
    profile = spark.createDataFrame([(p, s) for p in weeks for s in ("A", "B", "N", "O")], "period_id int, shop_id string")
    measures = obs.with_measures(observations(spark, sent), as_double=False)
    got = gaps.missing_shop_estimates(measures, shops, sequence, profile, products).collect()
    want = {(p, "A", m, 202451): v * rise for p, rise in ((202452, 1.5), (202501, 3.0), (202502, 3.0)) for m, v in ((7, 10.0), (None, 4.0))}
    want |= {(p, "O", 7, 202452): 8.0 for p in (202501, 202502)}
    assert {(r.period_id, r.shop_id, r.module_id, r.last_period): pytest.approx(r.estimated_value) for r in got} == want and len(got) == len(want)
    assert measures.where(F.lit(False)).isEmpty() and gaps.missing_shop_estimates(measures.where("1 = 0"), shops, sequence, profile, products).collect() == []


def test_missing_shops_are_estimated_from_stored_item_values(spark, sf_dir):
    files = jobs.missing_shop_estimates_job(spark, sf_dir).inputFiles()
    assert any("item_values" in f for f in files) and not any("observations.parquet" in f for f in files)

"""Common measures and market expansion on hand-computed records."""

from pyspark.sql import functions as F

from pricepanel.functions.measures import decimal_text, round_half_even_2, store_group
from pricepanel.operators.estimates import with_expansion
from pricepanel.operators.observations import observation_measures
from tests.helpers import observations

V, A = "VOLUMETRIC", "AUDIT_DTYPE"
# type, slot1..slot5, factor -> raw, fact, regular, sales, fact_sales, value, stock, purchase
CASES = [
    ((V, 4, 10, None, None, 2.675, 2), (2.50, 1.25, 2.68, 4, 8, 10, None, None)),
    ((V, 4, 10, None, None, None, 0), (2.50, 2.50, None, 4, 0, 10, None, None)),
    ((V, 4, 10, None, None, None, None), (2.50, 2.50, None, 4, 4, 10, None, None)),
    ((V, 2, 2.01, None, None, None, 1), (1.01, 1.01, None, 2, 2, 2.01, None, None)),
    ((V, 0, 10, None, None, None, 1), (None, None, None, 0, 0, 10, None, None)),
    ((V, None, 10, None, None, None, 1), (None, None, None, None, None, 10, None, None)),
    ((A, 7, 3, 1.995, 3, 9, 6), (1.995, 1.995, None, 3, 3, 5.99, 7, 3)),
    ((A, 7, 3, None, 3, None, 1), (0, 0, None, 3, 3, None, 7, 3)),
    ((A, 7, 3, 2, None, None, 1), (2, 2, None, None, None, 0, 7, 3)),
]


def test_measures_match_hand_computed_values(spark):
    rows = []
    for i, ((t, s1, s2, s3, s4, s5, f), _) in enumerate(CASES):
        rows.append(dict(record_type=t, slot1=s1, slot2=s2, slot3=s3, slot4=s4, slot5=s5, conv_factor=f, item_id=i))
    rows.append(dict(record_type="volumetric", slot1=1, slot2=1, item_id=99))
    rows.append(dict(record_type="OTHER", slot1=1, slot2=1, item_id=98))
    got = observation_measures(observations(spark, rows)).orderBy("item_id").collect()
    assert len(got) == len(CASES)
    cols = ["raw_price", "fact_price", "regular_price", "sales", "fact_sales", "value", "stock", "purchase"]
    for row, (_, expected) in zip(got, CASES):
        assert tuple(row[c] for c in cols) == tuple(None if e is None else float(e) for e in expected), row


def test_strict_mode_raises_on_zero_units(spark):
    import pytest

    df = observation_measures(observations(spark, [dict(slot1=0, slot2=10)]), strict=True)
    with pytest.raises(Exception):
        df.collect()


def test_expansion_rounds_weight_then_product_half_even(spark):
    # fact_sales, rounded sample weight, shop weight -> expanded_sales
    rows = [(1.0, 1.13, 9.0), (1.0, None, 1.125), (1.0, None, 1.015), (8.0, 0.0, 2.0), (8.0, None, None)]
    df = spark.createDataFrame(rows, "fact_sales double, sample_weight double, shop_weight double")
    df = df.withColumn("value", F.col("fact_sales"))
    got = [r["expanded_sales"] for r in with_expansion(df).collect()]
    assert got == [1.13, 1.12, 1.01, 0.0, None]


def test_round_half_even_on_scaled_doubles(spark):
    df = spark.createDataFrame([(1.015,), (0.545,), (2.675,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()]
    assert got == [round(1.015 * 100) / 100, round(0.545 * 100) / 100, round(2.675 * 100) / 100, round(-1.005 * 100) / 100]


def test_store_group_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("C1", "HYP"), (None, "HYP"), ("C1", None)], "country string, shop_type string")
    assert [r[0] for r in df.select(store_group()).collect()] == ["C1:HYP", None, None]


def test_decimal_text_trims_trailing_zeros(spark):
    df = spark.createDataFrame([("0.5000",), ("2.0000",), ("10.0000",), ("100.2500",)], "x string")
    got = [r[0] for r in df.select(decimal_text(F.col("x").cast("decimal(10,4)"))).collect()]
    assert got == ["0.5", "2", "10", "100.25"]

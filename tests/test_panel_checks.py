"""Market, stock and code checks on a few records worked out by hand, and read ranges on made-up keys."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.operators import benchmarks, estimates, items, periods, stock
from pricepanel.plans import report
from pricepanel.plans.requests import WEEKLY_ITEM_REQUEST
from pricepanel.sources import jdbc
from tests.helpers import d, observations, table

SHOPS = [("S1", "GROC", "R", "T", "C", "A", "OPEN", 2, "SCAN"), ("S2", "GROC", "R", "T", "C", "A", "OPEN", 3, "SCAN")]


def product(item, module=7, *codes):
    return (item, "I", f"item {item}", module, "M", 1, "G", [(k, d(f)) for k, f in codes])


def test_suggested_factor_brings_the_price_inside(spark):
    prices = [("_NAN_", "1", "C:T", 2), ("_NAN_", "1", "X:Y", 3)]
    products = table(spark, "products", [product(1, 7, (-1, 4), (0, 5), (9, 4.5), (-2, -3), (-3, None), (-4, 4))])
    sent = observations(spark, [
        dict(slot1=1, slot2=10),                    # 10.00; by 4: 2.50, by 5: 2.00, the mean
        dict(slot1=1, slot2=10),
        dict(slot1=1, slot2=9, conv_factor=5),      # 1.80; by 4: 2.25, by 1: 9.00
        dict(slot1=1, slot2=10, conv_factor=4),     # 2.50 is inside
        dict(slot1=1, slot2=100),                   # nothing helps
        dict(slot1=0, slot2=10),
        dict(record_type="AUDIT_DTYPE", slot3=10),
        dict(item_id=2, slot1=1, slot2=10),
    ])
    found = benchmarks.conversion_factor_suggestions(sent, table(spark, "shops", SHOPS), table(spark, "price_benchmarks", prices), products)
    assert sorted((r.fact_price, r.conv_factor, r.suggested_factor, r.suggested_price) for r in found.collect()) == [
        (1.8, 5.0, 4.0, 2.25), (10.0, None, 5.0, 2.0), (10.0, None, 5.0, 2.0)]


def test_votes_for_unknown_items(spark):
    sent = observations(spark, [dict(item_id=i, signature=s, code_ref=c) for i, s, c in
                                [(99, 1, "a"), (99, 1, "a"), (5, 1, "a"), (4, 1, "a"), (99, None, "a"), (5, None, "a"), (98, 1, "b"), (99, 1, "A"), (6, 2, "z")]])
    got = items.unknown_item_suggestions(sent, table(spark, "products", [product(4), product(5), product(6)]))
    assert {tuple(r) for r in got.collect()} == {(99, 1, "a", 2, 4, 1), (99, None, "a", 1, None, 0), (98, 1, "b", 1, None, 0), (99, 1, "A", 1, None, 0)}


EXPANDED = "period_id int, shop_id string, item_id long, fact_sales double, weight double, expanded_value double"


def test_distribution_and_shares(spark):
    # Shop S1 (weight 2) sells items 1 and 2, S2 (weight 3) item 2; item 3 has no sales.
    rows = [(1, "S1", 1, 1.0, 2.0, 10.0), (1, "S1", 1, 1.0, 2.0, 10.0), (1, "S1", 2, 1.0, 2.0, 20.0), (1, "S2", 2, 1.0, 3.0, 60.0), (1, "S2", 3, 0.0, 3.0, None)]
    expanded = spark.createDataFrame(rows, EXPANDED)
    products = table(spark, "products", [product(1), product(2), product(3, None)])
    got = {r.item_id: (r.shops, r.numeric_distribution, r.weighted_distribution) for r in estimates.item_distribution(expanded, products).collect()}
    assert got == {1: (1, 0.4, 0.4), 2: (2, 1.0, 1.0)}
    attributes = table(spark, "item_attributes", [(1, 1318, 1, " Acme\t"), (1, 1318, 2, "ACME"), (2, 1318, 3, "Best"), (3, 1318, 4, "  ")])
    entries = spark.createDataFrame([(1, "S1", "A"), (1, "S1", "A"), (1, "S1", "B"), (1, "S2", "B")], "period_id int, shop_id string, market_id string")
    shares = estimates.brand_market_shares(expanded, products, items.item_brands(attributes), entries)
    assert {(r.market_id, r.module_id, r.brand, r["items"], r.expanded_value, r.module_value, r.share) for r in shares.collect()} == {
        ("A", 7, "acme", 1, 20.0, 40.0, 0.5), ("A", 7, "best", 1, 20.0, 40.0, 0.5),
        ("B", 7, "acme", 1, 20.0, 100.0, 0.2), ("B", 7, "best", 1, 80.0, 100.0, 0.8), ("B", None, None, 1, None, None, None)}


def test_stock_follows_from_the_last_period(spark):
    week = dt.date(2025, 1, 1)
    calendar = table(spark, "calendar", [(p, "W", "WK", week, week) for p in (202452, 202501, 202502)])
    audit = dict(record_type="AUDIT_DTYPE")
    sent = observations(spark, [
        audit | dict(period_id=202452, slot1=5, slot2=1, slot4=1), audit | dict(period_id=202452, slot1=0.3),
        audit | dict(period_id=202501, slot1=6.2, slot2=1.1, slot4=0.2), audit | dict(period_id=202502, slot1=6, slot2=None, slot4=1),
        audit | dict(item_id=2, period_id=202452, slot1=1), audit | dict(item_id=2, period_id=202502, slot1=1), dict(period_id=202501, slot1=1),
    ])
    got = stock.audit_stock_reconciliation(sent, periods.period_sequence(calendar)).collect()
    assert {(r.period_id, r.prev_period_id, r.opening_stock, r.expected_stock, r.difference) for r in got} == {(202501, 202452, 5.3, 6.2, 0.0), (202502, 202501, 6.2, None, None)}


@pytest.mark.parametrize("keys", [[], [5] * 9, [None, 3, None], [*range(500), *[77] * 300, None], [-(2**60), 2**60, 0, 1]])
def test_read_ranges_hold_every_row_once(spark, keys):
    ranges = jdbc.read_ranges(spark.createDataFrame([(k,) for k in keys], "item_id long"), "t", ranges=16)
    got = sorted(ranges.collect(), key=lambda r: r.range_no)
    assert [r.range_no for r in got] == list(range(1, len(got) + 1)) and len(got) <= 16
    assert got[0].lower_bound is None and got[-1].upper_bound is None
    assert all(a.upper_bound == b.lower_bound for a, b in zip(got, got[1:]))
    assert sum(r.rows for r in got) == len(keys)
    assert all(r.rows for r in got) or not keys
    assert max(r.rows for r in got) <= 1.2 * len(keys) / 16 + max(Counter(keys).values(), default=0) + 1
    table_ = spark.createDataFrame([(k,) for k in keys], "item_id long")
    assert [table_.where(p).count() for p in jdbc.range_predicates(ranges)] == [r.rows for r in got]


def test_items_as_a_table(spark, sf_dir):
    catalog = jobs.PanelCatalog(spark, sf_dir)
    listed = report.build_report(catalog, WEEKLY_ITEM_REQUEST)
    ids = spark.createDataFrame([(i,) for i in (*WEEKLY_ITEM_REQUEST.item_ids, WEEKLY_ITEM_REQUEST.item_ids[0], None)], "item_id long")
    as_table = report.build_report(catalog, jobs.replace(WEEKLY_ITEM_REQUEST, item_ids=ids))
    for a, b in ((listed.data, as_table.data), (listed.tag_mapping, as_table.tag_mapping)):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    with pytest.raises(ValueError, match="empty"):
        report.build_report(catalog, jobs.replace(WEEKLY_ITEM_REQUEST, item_ids=ids.where(F.lit(False))))


def dealt_to(df, tasks):
    """How many times the plan of ``df`` deals rows out to this many tasks."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(f", {tasks}\n")


def test_shares_deal_records_out_before_summing_them(spark):
    expanded = spark.createDataFrame([(1, "S1", 1, 1.0, 2.0, 10.0)], EXPANDED)
    brands = spark.createDataFrame([(1, "acme")], "item_id long, brand string")
    entries = spark.createDataFrame([(1, "S1", "A")], "period_id int, shop_id string, market_id string")
    shares = estimates.brand_market_shares(expanded, table(spark, "products", [product(1)]), brands, entries, 37)
    assert dealt_to(shares, 37) == 2 and [r.share for r in shares.collect()] == [1.0]


def test_distribution_deals_records_out_before_summing_them(spark):
    expanded = spark.createDataFrame([(1, "S1", 1, 1.0, 2.0, 10.0)], EXPANDED)
    found = estimates.item_distribution(expanded, table(spark, "products", [product(1)]), 37)
    assert dealt_to(found, 37) == 2 and [r.shops for r in found.collect()] == [1]

"""Periods, range joins, market and sample lists, attributes, benchmarks and factors on built rows."""

import datetime as dt
from decimal import Decimal


from pricepanel.operators import benchmarks, items, observations, periods, quality, samples
from tests.helpers import observations as obs_rows
from tests.helpers import table


def _calendar(spark, ids, grain="W"):
    day = dt.date(2024, 1, 1)
    return table(spark, "calendar", [(p, grain, f"P{p}", day, day) for p in ids])


def test_last_periods_counts_rows_across_year_end(spark):
    cal = _calendar(spark, [199752, 199753, 199801, 199802])
    got = [r["period_id"] for r in periods.last_periods(cal, "W", 199801, 2).collect()]
    assert got == [199801, 199753]
    import pytest

    with pytest.raises(ValueError):
        periods.last_periods(cal, "W", 199801, 0)


def test_suffix_ranges_multiply_and_description_repeats(spark):
    recs = obs_rows(spark, [dict(period_id=p, item_id=p) for p in (1, 5, 10)])
    desc = table(spark, "descriptions", [(10, "C1", "one"), (10, "C1", "")])
    suf = table(spark, "description_suffixes", [(10, "G1", "C1", 1, 5, "a"), (10, "G1", "C1", 5, 9, "b"), (10, "G1", "C1", 9, None, "c")])
    got = observations.observation_descriptions(recs, desc, suf).groupBy("period_id").count().orderBy("period_id").collect()
    assert [(r[0], r[1]) for r in got] == [(1, 2), (5, 4), (10, 2)]
    texts = observations.observation_descriptions(recs, desc, suf).where("period_id = 10").select("description").collect()
    assert sorted(r[0] or "" for r in texts) == ["", "one"]


def test_market_list_text_and_sample_rollup(spark):
    sm = table(spark, "shop_markets", [("W", 1, "S1", "M4", 0), ("W", 1, "S1", "M1", 1)])
    mk = table(spark, "markets", [("M4", 0, "W", 1, 9, None), ("M1", 1, "W", 1, 9, "North")])
    ss = table(spark, "shop_samples", [("W", 1, "S1", 10, Decimal("1.125")), ("W", 1, "S1", 2, None), ("W", 1, "S2", 2, Decimal("3"))])
    prof = samples.sample_profile(sm, mk, ss, "W").collect()
    assert [(r["markets"], r["samples"], r["sample_weight"]) for r in prof] == [("M1: North, M4: ", "2, 10", 1.13)]


def test_overlapping_ranges_each_pair_once(spark):
    suf = table(
        spark,
        "description_suffixes",
        [(1, "G", "C", 202301, 202310, "a"), (1, "G", "C", 202305, 202402, "b"), (1, "G", "C", 202401, 202553, "c"),
         (1, "G", "C", 202601, 202602, "d"), (1, "G", "C", 202302, None, "e")],
    )
    got = sorted(tuple(r)[3:] for r in quality.overlapping_suffix_ranges(suf).collect())
    assert got == [(202301, 202310, 202305, 202402), (202305, 202402, 202401, 202553)]


def test_attribute_pivot_keeps_largest_text(spark):
    attrs = table(spark, "item_attributes", [(1, 1016, 1, "9"), (1, 1016, 2, "10"), (1, 1318, 3, "Brand "), (2, 2107, 4, "x")])
    prods = table(spark, "products", [(1, "R", "n1", 1, "m", 1, "s", []), (2, "R", "n2", 1, "m", 1, "s", []), (3, "R", "n3", None, None, 1, "s", [])])
    prof = items.item_profile(prods, attrs).collect()
    assert [(r["item_id"], r["pnu"], r["brand"], r["wtu"]) for r in prof] == [(1, "9", "Brand ", None)]
    missing = {r["item_id"]: r["reason"] for r in items.items_without_profile(prods, attrs).collect()}
    assert missing == {2: "no_attribute", 3: "no_category"}
    conflicts = items.attribute_value_conflicts(attrs).collect()
    assert [(r["values"], r["chosen"]) for r in conflicts] == [(["10", "9"], "9")]


def test_factor_text_orders_numbers(spark):
    codes = [(0, Decimal("10")), (-1, Decimal("2")), (-2, Decimal("2.0000")), (-3, Decimal("0.5")), (-4, None), (7, Decimal("99"))]
    prods = table(spark, "products", [(1, "R", "n", 1, "m", 1, "s", [{"code_key": k, "conv_factor": f} for k, f in codes])])
    assert items.conversion_factors(prods).collect()[0]["factors"] == "0.5, 2, 10"


def test_benchmark_range_spans_groups_and_null_group_matches(spark):
    pb = table(
        spark,
        "price_benchmarks",
        [("_NAN_", "7", "A", Decimal("1.005")), ("_NAN_", "7", "B", Decimal("3")), ("_NAN_", "07", None, Decimal("5")),
         ("_NAN_", "7x", "A", Decimal("9")), ("OTHER", "7", "A", Decimal("8"))],
    )
    ranges = {(r["item_key"], r["store_group"]): tuple(r)[3:] for r in benchmarks.benchmark_ranges(pb).collect()}
    assert ranges == {("7", "A"): (1.01, 1.01, 3.0), ("7", "B"): (3.0, 1.01, 3.0), ("07", None): (5.0, 5.0, 5.0)}
    recs = spark.createDataFrame([(7, "A"), (7, "C"), (7, None)], "item_id long, store_group string")
    got = sorted((r["store_group"] or "-", r["mean_price"]) for r in benchmarks.attach_benchmarks(recs, benchmarks.benchmark_ranges(pb)).collect())
    assert got == [("-", 5.0), ("A", 1.01), ("C", None)]


def test_panel_continuity_runs(spark):
    cal = _calendar(spark, [1, 2, 3, 4, 5, 6])
    recs = obs_rows(spark, [dict(period_id=p, shop_id="S1") for p in (1, 2, 2, 4, 5, 7)])
    runs = sorted(tuple(r)[2:] for r in quality.panel_continuity(recs, periods.period_sequence(cal)).collect())
    assert runs == [(1, 2, 2), (4, 5, 2)]


def test_late_arrival_uses_utc_date(spark):
    cal = table(spark, "calendar", [(202501, "W", "x", dt.date(2025, 1, 1), dt.date(2025, 1, 7))])
    recs = obs_rows(spark, [dict(period_id=202501, received_at=dt.datetime(2025, 2, 4, 23, 59)), dict(period_id=202501, received_at=dt.datetime(2025, 2, 5, 0, 1))])
    row = quality.late_arrival_profile(recs, cal).collect()[0]
    assert (row["rows"], row["late_rows"], row["max_delay_days"]) == (2, 1, 29)


def test_market_membership_changes_skip_gaps(spark):
    cal = _calendar(spark, [1, 2, 3, 4, 5])
    sm = table(
        spark,
        "shop_markets",
        [("W", 1, "S1", "M1", 0), ("W", 2, "S1", "M1", 0), ("W", 2, "S1", "M2", 0), ("W", 2, "S1", "M2", 1),
         ("W", 3, "S1", "M2", 0), ("W", 5, "S1", "M3", 0), ("W", 1, "S2", "M1", 0), ("W", 2, "S2", "M1", 0)],
    )
    got = sorted(tuple(r) for r in samples.market_membership_changes(sm, periods.period_sequence(cal)).collect())
    assert got == [("W", "S1", 2, 1, ["M1"], ["M1", "M2"]), ("W", "S1", 3, 2, ["M1", "M2"], ["M2"])]


def test_overlapping_ranges_match_brute_force(spark):
    import itertools
    import random

    rng = random.Random(7)
    rows = []
    for code in range(6):
        starts = rng.sample(range(2020, 2030), 5)
        for s in starts:
            start = s * 100 + rng.randint(1, 52)
            end = start + rng.randint(0, 300) if rng.random() < 0.9 else 999999
            rows.append((1, "G", f"C{code}", start, end, f"t{start}"))
    suf = table(spark, "description_suffixes", rows)
    got = sorted(tuple(r) for r in quality.overlapping_suffix_ranges(suf).collect())
    expected = []
    for (_, g, c, s1, e1, t1), (_, _, c2, s2, e2, t2) in itertools.combinations(sorted(rows, key=lambda r: (r[2], r[3], r[4])), 2):
        if c == c2 and s1 <= e2 and s2 <= e1:
            a, b = sorted([(s1, e1, t1), (s2, e2, t2)])
            expected.append((1, g, c, a[0], a[1], b[0], b[1]))
    assert got == sorted(expected)


def test_delays_do_not_depend_on_session_time_zone(spark):
    cal = table(spark, "calendar", [(202501, "W", "x", dt.date(2025, 1, 1), dt.date(2025, 1, 7))])
    recs = obs_rows(spark, [dict(period_id=202501, received_at=dt.datetime(2025, 2, 5, 3, 0))])
    before = quality.late_arrival_profile(recs, cal).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = quality.late_arrival_profile(recs, cal).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after

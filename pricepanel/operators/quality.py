"""Data-quality views over the panel tables.

Each one surfaces rows the report drops or multiplies silently: unknown
layouts, shops and items, duplicate records and dimension keys, overlapping
validity ranges, late arrivals and gaps in reporting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.measures import KNOWN_RECORD_TYPES, VOLUMETRIC, utc_date
from pricepanel.operators.records import RECORD_KEY
from pricepanel.sources.schemas import OBSERVATION_COLUMNS

LATE_AFTER_DAYS = 28


def record_type_profile(observations: DataFrame) -> DataFrame:
    """Records and shops per stored record type, and whether the report reads that type."""
    out = observations.groupBy("record_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("shop_id").alias("shops")
    )
    return out.withColumn("known", F.coalesce(F.col("record_type").isin(*KNOWN_RECORD_TYPES), F.lit(False)))


def _normalised_id(c: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_shop_records(observations: DataFrame, shops: DataFrame) -> DataFrame:
    """Shop ids matching no shop exactly, with counts, arrival span and a near-match hint."""
    unknown = observations.join(shops.select("shop_id"), "shop_id", "left_anti")
    per_id = unknown.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    known = shops.select(F.col("shop_id").alias("known_id")).distinct()
    # Shop ids are unique, so the hint join adds at most one row per id.
    hinted = per_id.join(known, _normalised_id(per_id["shop_id"]) == known["known_id"], "left")
    return hinted.select(
        "shop_id", "rows", "first_received", "last_received", F.col("known_id").isNotNull().alias("near_match")
    )


def zero_unit_records(observations: DataFrame) -> DataFrame:
    """Per (grain, period, shop): volumetric records with zero or missing units."""
    v = observations.where(F.col("record_type") == F.lit(VOLUMETRIC))
    out = v.groupBy("grain", "period_id", "shop_id").agg(
        F.count_if(F.col("slot1") == 0).alias("zero_units"),
        F.count_if(F.col("slot1").isNull()).alias("null_units"),
        F.count(F.lit(1)).alias("records"),
    )
    return out.where((F.col("zero_units") + F.col("null_units")) > 0)


def exact_duplicate_records(observations: DataFrame) -> DataFrame:
    """Records stored more than once, identical in every column, with their copy count.

    Copies are rare, so rows are brought together before they are counted.
    """
    return (
        observations.repartition(*RECORD_KEY).groupBy(*OBSERVATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_description_keys(descriptions: DataFrame) -> DataFrame:
    """Description keys with more than one row, and how many distinct texts they hold."""
    return (
        descriptions.groupBy("signature", "code_ref")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("description").alias("texts"))
        .where(F.col("rows") >= 2)
    )


def overlapping_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[F.Column], start: str = "valid_from", end: str = "valid_to"
) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose inclusive ranges overlap, each pair once.

    Row ``a`` is the one that sorts first by ``order``. Two ranges overlap when
    each starts at or before the other's end, which for ``a`` sorting first
    means ``b`` starts inside ``a``. To avoid comparing every pair of versions
    of a key, each range is listed under the start-year buckets it covers and
    joined to the bucket of the other row's start: an equi-join on (keys,
    bucket) plus the exact test. Only years in which some range starts are
    buckets (one number collected for each), so neither an open-ended range
    nor a stray start in year 9999 lists years without a partner.
    """
    valid = rows.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    ranked = valid.withColumn("_ord", F.struct(*order))
    lo_expr = F.floor(F.least(F.col(start), F.col(end)) / 100)
    years = F.array(*[F.lit(r["year"]) for r in valid.select(lo_expr.alias("year")).distinct().collect()]).cast("array<bigint>")
    year_hi = F.floor(F.greatest(F.col(start), F.col(end)) / 100)
    a = ranked.select(
        *[F.col(k) for k in keys],
        F.col(start).alias("a_start"),
        F.col(end).alias("a_end"),
        F.col("_ord").alias("a_ord"),
        F.explode(F.filter(years, lambda y: y.between(lo_expr, year_hi))).alias("_year"),
    )
    b = ranked.select(
        *[F.col(k).alias(f"b_{k}") for k in keys],
        F.col(start).alias("b_start"),
        F.col(end).alias("b_end"),
        F.col("_ord").alias("b_ord"),
        lo_expr.alias("b_year"),
    )
    cond = [a[k] == b[f"b_{k}"] for k in keys] + [
        a["_year"] == b["b_year"],
        a["a_ord"] < b["b_ord"],
        a["a_start"] <= b["b_end"],
        b["b_start"] <= a["a_end"],
    ]
    # Each a row lists a year at most once and b has one bucket, so a pair meets once.
    joined = a.join(b, cond, "inner")
    return joined.select(
        *[F.col(k) for k in keys],
        F.col("a_start").alias(f"{start}_a"),
        F.col("a_end").alias(f"{end}_a"),
        F.col("b_start").alias(f"{start}_b"),
        F.col("b_end").alias(f"{end}_b"),
    )


def overlapping_suffix_ranges(suffixes: DataFrame) -> DataFrame:
    """Suffix versions of one code whose validity ranges overlap."""
    order = [F.col("valid_from"), F.col("valid_to"), F.col("description_suffix")]
    return overlapping_ranges(suffixes, ["signature", "code_group", "code_ref"], order)


def overlapping_market_ranges(markets: DataFrame) -> DataFrame:
    """Market label versions whose validity ranges overlap."""
    order = [F.col("valid_from"), F.col("valid_to"), F.col("market_label")]
    return overlapping_ranges(markets, ["market_id", "projection_id", "grain"], order)


def with_delay(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Records of calendar periods with ``delay_days`` from period end to the UTC arrival date."""
    cal = calendar.select("grain", "period_id", "last_day")
    joined = observations.join(cal, ["grain", "period_id"], "inner")
    return joined.withColumn("delay_days", F.datediff(utc_date(F.col("received_at")), F.col("last_day")))


def late_arrival_profile(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (grain, period): records, records later than 28 days, and the longest delay."""
    delayed = with_delay(observations.select("grain", "period_id", "received_at"), calendar)
    return delayed.groupBy("grain", "period_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_days") > LATE_AFTER_DAYS).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"),
    )


def panel_continuity(observations: DataFrame, sequence: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar periods in which a shop has records.

    Gaps and islands: within a shop, calendar position minus the rank of the
    period is constant along a run. Records are reduced to distinct (grain,
    period, shop) first, so the window per shop is bounded by the calendar.
    """
    active = observations.select("grain", "period_id", "shop_id").distinct()
    numbered = active.join(sequence.select("grain", "period_id", "seq"), ["grain", "period_id"], "inner")
    w = Window.partitionBy("grain", "shop_id").orderBy("seq")
    runs = numbered.withColumn("_run", F.col("seq") - F.row_number().over(w))
    return runs.groupBy("grain", "shop_id", "_run").agg(
        F.min("period_id").alias("first_period"),
        F.max("period_id").alias("last_period"),
        F.count(F.lit(1)).alias("periods"),
    ).drop("_run")


def item_shop_coverage(known: DataFrame) -> DataFrame:
    """Per (grain, period, item): distinct shops and records."""
    return known.groupBy("grain", "period_id", "item_id").agg(
        F.countDistinct("shop_id").alias("shops"), F.count(F.lit(1)).alias("records")
    )


def approx_item_shop_coverage(known: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As :func:`item_shop_coverage` with a HyperLogLog shop count.

    A sketch is as small as its shops are few and has at most 4096 registers at
    ``rsd`` 0.02. Its relative standard error is then about 1.6 %, so a 5 % error
    bound holds for well over 99 % of groups; small groups are counted almost
    exactly. Spark sorts the records by group and keeps one sketch at a time, so
    many groups need no more memory than few.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    # Hashed here, since sketches leave out empty texts.
    shop = F.when(F.col("shop_id").isNotNull(), F.xxhash64("shop_id"))
    out = known.groupBy("grain", "period_id", "item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(shop, registers)).alias("shops_approx"), F.count(F.lit(1)).alias("records")
    )
    return out.withColumn("shops_approx", F.greatest(F.col("shops_approx"), F.lit(1)))


def price_changes_between_periods(measures: DataFrame, sequence: DataFrame) -> DataFrame:
    """Average fact price per (shop, item, code, period) against the calendar period before."""
    priced = measures.where(F.col("fact_price").isNotNull())
    per_period = priced.groupBy("shop_id", "item_id", "code_ref", "period_id").agg(
        F.avg("fact_price").alias("price")
    )
    seq = sequence.select("period_id", "prev_period_id")
    now = per_period.join(seq, "period_id", "inner")
    prev = per_period.select(
        "shop_id", "item_id", "code_ref", F.col("period_id").alias("prev_period_id"), F.col("price").alias("prev_price")
    )
    pairs = now.join(prev, ["shop_id", "item_id", "code_ref", "prev_period_id"], "inner")
    change = F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1)
    return pairs.select(
        "shop_id", "item_id", "code_ref", "period_id", "prev_period_id", "price", "prev_price", change.alias("change")
    )

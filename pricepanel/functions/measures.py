"""Common measures derived from the two shop record layouts.

A ``VOLUMETRIC`` record carries units sold (slot1), value sold (slot2) and the
regular shelf price (slot5). An ``AUDIT_DTYPE`` record carries stock (slot1),
purchases (slot2), the audited price (slot3) and units sold (slot4). These
expressions map both layouts onto one set of measures. Prices stay exact
decimals and round half away from zero; only the market expansion switches to
doubles and rounds half to even, so sums of expanded cents stay unbiased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOLUMETRIC = "VOLUMETRIC"
AUDIT = "AUDIT_DTYPE"
KNOWN_RECORD_TYPES = (VOLUMETRIC, AUDIT)

MEASURE_COLUMNS = (
    "raw_price",
    "fact_price",
    "regular_price",
    "sales",
    "fact_sales",
    "value",
    "stock",
    "purchase",
)


def _is_volumetric() -> Column:
    return F.col("record_type") == F.lit(VOLUMETRIC)


def _divide(numerator: Column, denominator: Column, strict: bool) -> Column:
    # A zero or missing unit count has no price. ``strict`` keeps the ANSI
    # division error instead, for callers that want bad records to stop a run.
    if strict:
        return numerator / denominator
    return F.try_divide(numerator, denominator)


def price_factor(factor: Column | None = None) -> Column:
    """Conversion factor used for prices: a missing or zero factor counts as 1."""
    return F.coalesce(F.nullif(F.col("conv_factor") if factor is None else factor, F.lit(0)), F.lit(1))


def raw_price(strict: bool = False) -> Column:
    audited = F.coalesce(F.col("slot3"), F.lit(0))
    return F.when(_is_volumetric(), F.round(_divide(F.col("slot2"), F.col("slot1"), strict), 2)).otherwise(audited)


def unit_price(factor: Column | None = None, strict: bool = False) -> Column:
    """A volumetric record's price per standard unit, by its own conversion factor or by ``factor``."""
    return F.round(_divide(F.col("slot2"), F.col("slot1") * price_factor(factor), strict), 2)


def fact_price(strict: bool = False) -> Column:
    audited = F.coalesce(F.col("slot3"), F.lit(0))
    return F.when(_is_volumetric(), unit_price(strict=strict)).otherwise(audited)


def regular_price() -> Column:
    return F.when(_is_volumetric(), F.round(F.col("slot5"), 2))


def sales() -> Column:
    return F.when(_is_volumetric(), F.col("slot1")).otherwise(F.col("slot4"))


def fact_sales() -> Column:
    # A zero factor zeroes the standard units; only a missing factor counts as 1.
    return F.when(_is_volumetric(), F.col("slot1") * F.coalesce(F.col("conv_factor"), F.lit(1))).otherwise(
        F.col("slot4")
    )


def value() -> Column:
    audited = F.round(F.col("slot3") * F.coalesce(F.col("slot4"), F.lit(0)), 2)
    return F.when(_is_volumetric(), F.col("slot2")).otherwise(audited)


def stock() -> Column:
    return F.when(F.col("record_type") == F.lit(AUDIT), F.col("slot1"))


def purchase() -> Column:
    return F.when(F.col("record_type") == F.lit(AUDIT), F.col("slot2"))


def measure_columns(strict: bool = False) -> dict[str, Column]:
    """All eight measures, keyed by output name, as exact decimals."""
    return {
        "raw_price": raw_price(strict),
        "fact_price": fact_price(strict),
        "regular_price": regular_price(),
        "sales": sales(),
        "fact_sales": fact_sales(),
        "value": value(),
        "stock": stock(),
        "purchase": purchase(),
    }


def round_half_even_2(x: Column) -> Column:
    """Round a double to two places with ties to even, on the scaled binary value.

    ``bround`` decides ties on the exact decimal expansion, so it rounds 1.015
    (stored as 1.01499999...) differently from ``rint(x * 100) / 100``.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def store_group() -> Column:
    """Benchmark peer group ``country:shop_type``; NULL when either part is NULL."""
    return F.concat(F.col("country"), F.lit(":"), F.col("shop_type"))


def decimal_text(x: Column) -> Column:
    """Plain decimal text with trailing zeros and a trailing point removed (``2.5000`` -> ``2.5``)."""
    text = x.cast("string")
    return F.when(F.instr(text, ".") > 0, F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))

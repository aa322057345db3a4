"""Shop records: common measures, descriptions and the report's fact extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.measures import KNOWN_RECORD_TYPES, MEASURE_COLUMNS, measure_columns, store_group
from pricepanel.sources.catalog import grain_code


def known_records(observations: DataFrame) -> DataFrame:
    """Records of the two known layouts; other or miscased types are dropped."""
    return observations.where(F.col("record_type").isin(*KNOWN_RECORD_TYPES))


def with_measures(records: DataFrame, strict: bool = False, as_double: bool = True) -> DataFrame:
    """Add the eight measures; exact decimals unless ``as_double``."""
    cols = measure_columns(strict)
    if as_double:
        cols = {k: v.cast("double") for k, v in cols.items()}
    return records.withColumns(cols)


def observation_measures(observations: DataFrame, strict: bool = False) -> DataFrame:
    """Known-layout records with raw, fact and regular price, sales, value, stock and purchases."""
    base = known_records(observations).select(
        "grain", "period_id", "shop_id", "item_id", "code_ref", "record_type", "received_at",
        "signature", "code_group", "conv_factor", "slot1", "slot2", "slot3", "slot4", "slot5",
    )
    return with_measures(base, strict).select(
        "grain", "period_id", "shop_id", "item_id", "code_ref", "record_type", "received_at", *MEASURE_COLUMNS
    )


def attach_descriptions(records: DataFrame, descriptions: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``description`` and the period-valid ``description_suffix``.

    Every matching description row and every suffix version whose inclusive
    range holds the period adds a row; no match keeps one row with NULL. An
    empty stored text reads as NULL. The suffix range stays in the join
    condition, so Spark plans an equi-join on the code keys with a range filter.
    """
    d = descriptions.select(
        F.col("signature").alias("d_signature"),
        F.col("code_ref").alias("d_code_ref"),
        F.nullif(F.col("description"), F.lit("")).alias("description"),
    )
    s = suffixes.select(
        F.col("signature").alias("s_signature"),
        F.col("code_group").alias("s_code_group"),
        F.col("code_ref").alias("s_code_ref"),
        F.col("valid_from").alias("s_valid_from"),
        F.col("valid_to").alias("s_valid_to"),
        F.nullif(F.col("description_suffix"), F.lit("")).alias("description_suffix"),
    )
    with_desc = records.join(
        d,
        (records["signature"] == d["d_signature"]) & (records["code_ref"] == d["d_code_ref"]),
        "left",
    )
    with_suffix = with_desc.join(
        s,
        (with_desc["signature"] == s["s_signature"])
        & (with_desc["code_group"] == s["s_code_group"])
        & (with_desc["code_ref"] == s["s_code_ref"])
        & (with_desc["period_id"] >= s["s_valid_from"])
        & (with_desc["period_id"] <= s["s_valid_to"]),
        "left",
    )
    return with_suffix.drop("d_signature", "d_code_ref", "s_signature", "s_code_group", "s_code_ref", "s_valid_from", "s_valid_to")


def observation_descriptions(observations: DataFrame, descriptions: DataFrame, suffixes: DataFrame) -> DataFrame:
    """All records with their description and valid suffix, multiplied by duplicate matches."""
    base = observations.select(
        "grain", "period_id", "shop_id", "item_id", "signature", "code_group", "code_ref", "received_at"
    )
    return attach_descriptions(base, descriptions, suffixes).select(
        "grain", "period_id", "shop_id", "item_id", "signature", "code_group", "code_ref", "received_at",
        "description", "description_suffix",
    )


def shops_in_channels(shops: DataFrame, channels: Sequence[str] | None) -> DataFrame:
    if channels is None:
        return shops
    if not channels:
        raise ValueError("the channel list is empty")
    return shops.where(F.col("channel").isin(list(channels)))


EXTRACT_COLUMNS = (
    "period_id", "channel", "retailer", "shop_type", "country", "area", "shop_status", "shop_weight",
    "shop_id", "record_type", "signature", "description_suffix", "code_group", "code_ref", "description",
    "item_id", "code_group_match", "code_suffix", "conv_factor", "modified_flag", *MEASURE_COLUMNS,
)


def extract_observations(
    observations: DataFrame,
    shops: DataFrame,
    descriptions: DataFrame,
    suffixes: DataFrame,
    *,
    grain: str,
    period_ids: Sequence[int],
    items: DataFrame,
    channels: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Request-filtered records with shop data, texts and the eight measures.

    The grain and period list are literal filters, so they reach the Parquet
    scan (and prune partitions of a table partitioned by grain and period).
    Items are a semi-join because a tag can select most of the catalogue.
    Measures stay exact decimals here; the report casts at the end.
    """
    if not period_ids:
        raise ValueError("the period list is empty")
    g = grain_code(grain)
    records = known_records(observations).where(
        (F.col("grain") == F.lit(g)) & F.col("period_id").isin([int(p) for p in period_ids])
    )
    records = records.join(items.select("item_id"), "item_id", "left_semi")
    shop_cols = shops_in_channels(shops, channels).select(
        "shop_id", "channel", "retailer", "shop_type", "country", "area", "shop_status", "shop_weight"
    )
    joined = records.join(shop_cols, "shop_id", "inner")
    described = attach_descriptions(joined, descriptions, suffixes)
    return with_measures(described, strict, as_double=False).select(*EXTRACT_COLUMNS)


def extract_as_doubles(extract: DataFrame) -> DataFrame:
    """The extract with measures, factors and weights as doubles."""
    doubles = {c: F.col(c).cast("double") for c in ("shop_weight", "conv_factor", *MEASURE_COLUMNS)}
    return extract.withColumns(doubles).select(*EXTRACT_COLUMNS)


def with_store_group(df: DataFrame) -> DataFrame:
    return df.withColumn("store_group", store_group())


def records_with_shops(observations: DataFrame, shops: DataFrame, shop_columns: Sequence[str]) -> DataFrame:
    """Records whose shop id exactly equals a shop, with the chosen shop columns."""
    return observations.join(shops.select("shop_id", *shop_columns), "shop_id", "inner")

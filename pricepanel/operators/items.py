"""Item master: category path, pivoted attributes and conversion factors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.lists import ordered_join
from pricepanel.functions.measures import decimal_text

# Report column name and attribute id of the five item attributes it shows.
DEFAULT_ATTRIBUTES: dict[str, int] = {
    "pnu": 1016,
    "wtu": 1015,
    "piece": 1043,
    "brand": 1318,
    "packaging": 1332,
}

PROFILE_COLUMNS = (
    "supergroup_id", "supergroup_name", "module_id", "module_name", "item_id", "item_type", "item_name",
)


def wanted_attributes(item_attributes: DataFrame, attributes: Mapping[str, int] = DEFAULT_ATTRIBUTES) -> DataFrame:
    return item_attributes.where(F.col("attribute_id").isin(list(attributes.values())))


def pivot_attributes(item_attributes: DataFrame, attributes: Mapping[str, int] = DEFAULT_ATTRIBUTES) -> DataFrame:
    """One row per item with any wanted attribute; each column is the largest text (binary order).

    Conditional ``max`` per attribute is the pivot with its values fixed up
    front, so no extra job discovers them.
    """
    rows = wanted_attributes(item_attributes, attributes)
    aggs = [
        F.max(F.when(F.col("attribute_id") == F.lit(attr_id), F.col("value_text"))).alias(name)
        for name, attr_id in attributes.items()
    ]
    return rows.groupBy("item_id").agg(*aggs)


def categorised_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("module_id").isNotNull() & F.col("supergroup_id").isNotNull())


def item_profile(
    products: DataFrame, item_attributes: DataFrame, attributes: Mapping[str, int] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Category path and attribute columns for items with a category and a wanted attribute.

    An item lacking either leaves the report (an inner join), which
    :func:`items_without_profile` makes visible.
    """
    pivoted = pivot_attributes(item_attributes, attributes)
    cats = categorised_products(products).select(*PROFILE_COLUMNS)
    return cats.join(pivoted, "item_id", "inner").select(*PROFILE_COLUMNS, *attributes.keys())


def items_without_profile(
    products: DataFrame, item_attributes: DataFrame, attributes: Mapping[str, int] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Products with no profile row: ``no_category`` first, else ``no_attribute``."""
    has_attr = wanted_attributes(item_attributes, attributes).select("item_id").distinct()
    flagged = products.select("item_id", "module_id", "supergroup_id").join(
        has_attr.withColumn("has_attr", F.lit(True)), "item_id", "left"
    )
    reason = F.when(F.col("module_id").isNull() | F.col("supergroup_id").isNull(), F.lit("no_category")).when(
        F.col("has_attr").isNull(), F.lit("no_attribute")
    )
    return flagged.select("item_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def attribute_value_conflicts(
    item_attributes: DataFrame, attributes: Mapping[str, int] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """(item, attribute) pairs holding two or more distinct texts, and the one the report keeps."""
    grouped = wanted_attributes(item_attributes, attributes).groupBy("item_id", "attribute_id").agg(
        F.array_sort(F.collect_set("value_text")).alias("values")
    )
    return grouped.where(F.size("values") >= 2).select(
        "item_id", "attribute_id", "values", F.array_max("values").alias("chosen")
    )


def registered_factors(products: DataFrame) -> DataFrame:
    """Distinct (item, factor) pairs of internal codes (code key at most 0), NULL factors dropped."""
    codes = products.select("item_id", F.explode("codes").alias("code"))
    return (
        codes.where((F.col("code.code_key") <= 0) & F.col("code.conv_factor").isNotNull())
        .select("item_id", F.col("code.conv_factor").alias("conv_factor"))
        .distinct()
    )


def conversion_factors(products: DataFrame) -> DataFrame:
    """Per item: distinct internal factors in numeric order as text, e.g. ``'0.5, 2, 10'``."""
    factors = registered_factors(products)
    return factors.groupBy("item_id").agg(
        ordered_join([F.col("conv_factor")], decimal_text(F.col("conv_factor"))).alias("factors")
    )


def unknown_item_records(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Item ids in shop records missing from the product master, with record and shop counts."""
    unknown = observations.join(products.select("item_id"), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("shop_id").alias("shops")
    )


def conversion_factor_mismatch(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Volumetric records whose factor is not registered for their item."""
    records = observations.where(
        (F.col("record_type") == F.lit("VOLUMETRIC")) & F.col("conv_factor").isNotNull()
    )
    known = registered_factors(products)
    mismatched = records.join(known, ["item_id", "conv_factor"], "left_anti")
    with_text = mismatched.join(conversion_factors(products), "item_id", "left")
    return with_text.select(
        "grain", "period_id", "shop_id", "item_id", "code_ref",
        F.col("conv_factor").cast("double").alias("conv_factor"), "factors",
    )


def unknown_item_suggestions(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Per unknown item and code: the known item that most records of the same code carry.

    Records are counted per (item, code) first and the vote is held on these
    counts, so a code that many records share is never gathered whole. Ties go to
    the smaller item id. A NULL signature matches no other record.
    """
    code = ["signature", "code_ref"]
    counts = observations.groupBy("item_id", *code).agg(F.count(F.lit(1)).alias("records"))
    known = counts.join(products.select("item_id"), "item_id", "left_semi").where(F.col("signature").isNotNull())
    votes = known.groupBy(*code).agg(F.min(F.struct((-F.col("records")).alias("fewer"), "item_id")).alias("best"))
    unknown = counts.join(products.select("item_id"), "item_id", "left_anti")
    return unknown.join(votes, code, "left").select(
        "item_id", *code, "records",
        F.col("best.item_id").alias("suggested_item_id"),
        F.coalesce(-F.col("best.fewer"), F.lit(0)).cast("long").alias("suggested_records"),
    )


def item_brands(item_attributes: DataFrame, brand_attribute: int = DEFAULT_ATTRIBUTES["brand"]) -> DataFrame:
    """Per item its brand in lower case without outer white space, the largest in binary order if several; none if empty."""
    text = F.nullif(F.regexp_replace(F.lower("value_text"), r"(?U)^\s+|\s+$", ""), F.lit(""))
    brands = item_attributes.where(F.col("attribute_id") == brand_attribute).groupBy("item_id").agg(F.max(text).alias("brand"))
    return brands.where(F.col("brand").isNotNull())

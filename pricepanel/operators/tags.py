"""Resolve tags to items through the flattened product hierarchy.

The hierarchy stores every (hierarchy, node, item) triple with the item under
each of its ancestor nodes, so resolution is one equi-join on the node key:
no traversal. Node ids are joined as integer text, which is why keys that
start with 0 (tags without an ``L`` or ``P`` prefix) never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.radix import DEFAULT_ALPHABET, node_tag, tag_node_key

TAG_MAPPING_COLUMNS = ("hierarchy_id", "node_id", "item_id", "tag")


def tag_table(spark: SparkSession, tags: Sequence[str] | DataFrame) -> DataFrame:
    """One row per requested tag occurrence (repeats kept), as column ``tag``."""
    if isinstance(tags, DataFrame):
        return tags.select(F.col("tag").cast("string"))
    if not tags:
        raise ValueError("the tag list is empty")
    literals = F.array(*[F.lit(t).cast("string") for t in tags])
    return spark.range(1).select(F.explode(literals).alias("tag"))


def keyed_request(spark: SparkSession, tags: DataFrame, alphabet: str = DEFAULT_ALPHABET) -> tuple[DataFrame, list[str]]:
    """Decode a requested tag table once and return it as literal (tag, node_key) rows plus the keys.

    Only for tag tables built from a request list, whose length bounds the
    collected rows. The literal table keeps the report's plan small (the
    decoding expression is not repeated in every use of the mapping) and the
    keys filter the hierarchy scan directly.
    """
    rows = with_node_keys(tags, alphabet).select("tag", "node_key").collect()
    pairs = F.array(
        *[F.struct(F.lit(r["tag"]).cast("string").alias("tag"), F.lit(r["node_key"]).cast("string").alias("node_key")) for r in rows]
    )
    table = spark.range(1).select(F.explode(pairs).alias("p")).select("p.tag", "p.node_key")
    keys = sorted({r["node_key"] for r in rows if r["node_key"] is not None})
    return table, keys


def with_node_keys(tags: DataFrame, alphabet: str = DEFAULT_ALPHABET) -> DataFrame:
    """Add ``node_key``: the hierarchy node id (as text) a tag stands for."""
    return tags.withColumn("node_key", tag_node_key(F.col("tag"), alphabet))


def hierarchy_nodes(hierarchy: DataFrame, hierarchy_ids: Sequence[int] | None) -> DataFrame:
    """Rows of the listed hierarchies, or of all, with the node id as integer text."""
    if hierarchy_ids is not None:
        if not hierarchy_ids:
            raise ValueError("the hierarchy list is empty")
        hierarchy = hierarchy.where(F.col("hierarchy_id").isin([int(h) for h in hierarchy_ids]))
    return hierarchy.select(
        "hierarchy_id", F.col("node_id").cast("string").alias("node_id"), "item_id"
    )


def tag_mapping(
    hierarchy: DataFrame,
    tags: DataFrame,
    hierarchy_ids: Sequence[int] | None,
    alphabet: str = DEFAULT_ALPHABET,
    node_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Every (requested tag occurrence, hierarchy row) pair joined on the node key.

    Nothing is deduplicated: a tag requested twice, a node in two hierarchies or
    a repeated hierarchy row each add rows, as the report's tag lists expect.
    ``tags`` may already carry ``node_key`` (see :func:`keyed_request`).
    Given the requested ``node_keys``, the hierarchy scan is first narrowed to
    those node ids, a filter Parquet evaluates on row-group statistics; the
    join on the key text still decides, so keys with leading zeros never match.
    """
    keyed = tags if "node_key" in tags.columns else with_node_keys(tags, alphabet)
    keyed = keyed.where(F.col("node_key").isNotNull())
    if node_keys is not None:
        numeric = [Decimal(k) for k in node_keys if len(k.lstrip("0")) <= 38]
        hierarchy = hierarchy.where(F.col("node_id").isin(numeric) if numeric else F.lit(False))
    nodes = hierarchy_nodes(hierarchy, hierarchy_ids)
    joined = nodes.join(keyed, nodes["node_id"] == keyed["node_key"], "inner")
    return joined.select(*TAG_MAPPING_COLUMNS)


def item_mode_mapping(spark: SparkSession, item_ids: Sequence[int] | DataFrame) -> DataFrame:
    """Tag mapping for an explicit item list: one placeholder row per distinct item; NULL ids are ignored."""
    if isinstance(item_ids, DataFrame):
        items = item_ids.select(F.col("item_id").cast("long")).where(F.col("item_id").isNotNull())
        if items.isEmpty():
            raise ValueError("the item table is empty")
    else:
        if not item_ids:
            raise ValueError("the item list is empty")
        # One text literal: planning takes the same time for one item or a hundred thousand.
        listed = F.split(F.lit(",".join(str(int(i)) for i in item_ids)), ",").cast("array<bigint>")
        items = spark.range(1).select(F.explode(listed).alias("item_id"))
    return items.distinct().select(
        F.lit(-1).cast("long").alias("hierarchy_id"),
        F.lit("-1").alias("node_id"),
        "item_id",
        F.lit("-1").alias("tag"),
    )


def selected_items(mapping: DataFrame) -> DataFrame:
    """Distinct item ids of a tag mapping: the item filter of the report."""
    return mapping.select("item_id").distinct()


def item_tag_lists(mapping: DataFrame) -> DataFrame:
    """Per item, the tags that selected it, sorted, repeats kept."""
    return mapping.groupBy("item_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))


def unresolved_tags(mapping: DataFrame, tags: DataFrame, alphabet: str = DEFAULT_ALPHABET) -> DataFrame:
    """Requested tags that select nothing, with the reason.

    ``undecodable``: no node key; ``bad_prefix``: the key starts with 0 and can
    never match; ``no_node``: a valid key that no listed hierarchy holds.
    """
    requested = with_node_keys(tags.select("tag").distinct(), alphabet)
    resolved = mapping.select("tag").distinct()
    missing = requested.join(resolved, "tag", "left_anti")
    reason = (
        F.when(F.col("node_key").isNull(), F.lit("undecodable"))
        .when(F.col("node_key").startswith("0"), F.lit("bad_prefix"))
        .otherwise(F.lit("no_node"))
    )
    return missing.select("tag", "node_key", reason.alias("reason"))


def node_tags(hierarchy: DataFrame, alphabet: str = DEFAULT_ALPHABET) -> DataFrame:
    """Every node with its tag and how many hierarchies and items it covers.

    The distinct counts aggregate map-side on (node, hierarchy) and (node,
    item) before the per-node step, so a root node over most items stays cheap.
    """
    nodes = hierarchy.select("hierarchy_id", F.col("node_id").cast("string").alias("node_id"), "item_id")
    counts = nodes.groupBy("node_id").agg(
        F.countDistinct("hierarchy_id").alias("hierarchies"),
        F.countDistinct("item_id").alias("items"),
    )
    return counts.select("node_id", node_tag(F.col("node_id"), alphabet).alias("tag"), "hierarchies", "items")


def duplicate_hierarchy_rows(hierarchy: DataFrame) -> DataFrame:
    """(hierarchy, node, item) triples stored more than once, with their copy count."""
    return (
        hierarchy.groupBy("hierarchy_id", F.col("node_id").cast("string").alias("node_id"), "item_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )

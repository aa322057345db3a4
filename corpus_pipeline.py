"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: it gets the documents
that the stage before it kept, and its result is written and read again before
the next one starts. All but the last return the columns of ``documents``.

Ids may be missing or repeated, so each stage decides on rows by a key of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.decontaminate import benchmark_hits
from pricepanel.llm.jobs import TOKENIZER
from pricepanel.llm.language import UNKNOWN, identify_languages, train_language_model
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.scratch import Scratch
from pricepanel.llm.simhash import near_duplicates
from pricepanel.llm.substring import remove_repeats


ROW = "row_key"


def _keyed(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a unique ``row_key`` in the order of their ids.

    Ids that are all there and unique are the keys themselves. Otherwise the key
    is the id, followed by the row's number in its last 19 digits; rows without
    an id come last. Such rows are stored with their keys, which needs no sort.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    after_all = F.lit(str(1 << 63)).cast("decimal(19,0)")
    key = F.coalesce(F.col("doc_id").cast("decimal(19,0)"), after_all) * F.lit(str(10**19)).cast("decimal(20,0)") + F.monotonically_increasing_id()
    return Scratch(docs.sparkSession, name).save(docs.withColumn(ROW, key.cast("decimal(38,0)")), "rows")


def _without(rows: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``rows`` without the keys in ``rejected``; a short list reaches the documents without moving them."""
    return rows.join(Scratch(rows.sparkSession, name).save(rejected.select(ROW), "rejected"), ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: null, empty, or without a single letter."""
    rows = _keyed(docs, "languages")
    languages = identify_languages(rows, train_language_model(rows, id_col=ROW), id_col=ROW)
    return _without(rows, languages.where(F.col("lang_pred") == UNKNOWN), "languages")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, and one row of it."""
    rows = _keyed(docs, "near-copies")
    groups = near_duplicates(rows, shingle_words=3, max_distance=2, id_col=ROW)
    return _without(rows, groups.where(F.col(ROW) != F.col("component_id")), "near-copies")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 20 words that also start earlier; documents without any keep their text as it is.

    A document that consists of such passages alone is dropped.
    """
    rows = _keyed(docs, "passages")
    kept = remove_repeats(rows, min_words=20, id_col=ROW).where("n_removed > 0").select(ROW, "kept_text")
    cut = Scratch(spark, "passages").save(kept, "cut")
    text = F.coalesce("kept_text", "text")
    changed = F.col("kept_text").isNotNull()
    return (
        rows.join(cut, ROW, "left").where("kept_text is null or kept_text <> ''")
        .withColumn("n_chars", F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))).withColumn("text", text)
        .select(docs.columns)
    )


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten consecutive words with a benchmark item."""
    rows = _keyed(docs, "benchmark")
    hits = benchmark_hits(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10, id_col=ROW)
    return _without(rows, hits.where("n_hit > 0"), "benchmark")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs, scratch = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

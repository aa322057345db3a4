"""Corpus jobs: each applies one operation to a whole table of a folder and returns one row per input row or piece.

Every job is a function of ``(spark, tables_dir)`` and reads ``<table>.parquet``
from that folder. Texts themselves are summed up by lengths and digests, so
results can be compared between runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.centroids import cluster_vectors
from pricepanel.llm.decontaminate import benchmark_hits
from pricepanel.llm.language import identify_languages, train_language_model
from pricepanel.llm.licences import scan_licences
from pricepanel.llm.nearest import nearest
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.shards import shard_of, write_shards
from pricepanel.llm.simhash import near_duplicates
from pricepanel.llm.substring import remove_repeats
from pricepanel.llm.urls import ALLOW, BLOCK, judge_urls, page_links
from pricepanel.llm.warc import GAP, read_archives, write_archives
from pricepanel.session import run_folder

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
URL_RULES = (("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK), ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many stand in passages that also start earlier, and a digest of the rest."""
    kept = remove_repeats(_table(spark, tables_dir, "documents"), min_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def shuffled_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of each document after a full shuffle, and its shard if there were one more."""
    stored = write_shards(_table(spark, tables_dir, "documents"), run_folder(spark, "shards"), SHARDS)
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return stored.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def page_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to: payload size, digest and kind of record."""
    archives = run_folder(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), archives)
    records = read_archives(spark, archives).where(F.col("record_type") != GAP)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors to every fiftieth vector."""
    return nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for each page's url."""
    pages = _table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, page_links(pages))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which language models don't learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows of up to 2048 tokens."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window_tokens", "step"
    )


def benchmark_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, and a digest of the items concerned."""
    hits = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector, how far it lies from the centroid, and how tight the clusters are."""
    found = cluster_vectors(_table(spark, tables_dir, "embeddings"), k=16, rounds=3, size=64, steps=64)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids.tolist())]
    # One row per cluster.
    sums = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    total = found.members.agg(F.sum("distance")).first()[0]
    return found.members.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )


def document_licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in each document."""
    scanned = scan_licences(_table(spark, tables_dir, "documents"))
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union("named", "found")), ",").alias("labels"), "score",
    )

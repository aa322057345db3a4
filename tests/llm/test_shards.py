"""Shards of rows that are repeated or lack an id. All rows are made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from pricepanel.llm.shards import write_shards


def test_repeated_rows_and_missing_ids_fill_bounded_buckets(spark, tmp_path):
    rows = [(7, "the same text " * 5)] * 3000 + [(None, f"text {i}") for i in range(500)] + [(None, None)] * 40 + [(i, f"text {i} " * 9) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy", F.lit("clash")).repartition(5)
    got = write_shards(docs, str(tmp_path / "s"), 4, bucket_bytes=10_000).toPandas()
    key = lambda i, t: (None if i != i or i is None else int(i), t)
    assert Counter(key(*r) for r in zip(got.doc_id, got.text)) == Counter(rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = got.assign(size=got.text.fillna("").str.len() + 64).groupby("bucket")["size"].sum()
    assert sizes.max() < 20_000
    assert got.groupby("doc_id", dropna=False).shard.nunique().max() == 1


def test_one_shard_can_be_read_alone(spark, tmp_path):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    whole = write_shards(docs, str(tmp_path / "s"), 3)
    alone = spark.read.parquet(str(tmp_path / "s" / "shard=1"))
    assert {r.doc_id for r in alone.collect()} == {r.doc_id for r in whole.where("shard = 1").collect()}

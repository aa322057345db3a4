"""Shuffling a corpus into shards with a two-pass external shuffle.

The first pass scatters rows uniformly into buckets that fit in memory; the
second one gives each bucket a Fisher-Yates shuffle and writes it. Buckets one
after the other make up a shard whose order is a uniform random one.

A row's shard is the one with the largest seeded hash of (id, shard), so it
depends on the id and the number of shards alone, and one more shard takes
rows from the others without moving any between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.scratch import Scratch, shuffles_removed

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, of a key."""
    ranks = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)).alias("rank"), s.alias("shard")))
    return F.array_max(ranks).getField("shard")


def _shuffle_buckets(seed: int):
    """Rows that arrive bucket by bucket, each bucket in a random order, with their place in it."""

    def shuffled(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        order = np.arange(table.num_rows)
        np.random.default_rng([seed, table["bucket"][0].as_py()]).shuffle(order)  # Fisher-Yates
        table = table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order), dtype=np.int64)))
        yield from table.to_batches(max_chunksize=2000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and b > a and held[-1].column("bucket")[0].as_py() != buckets[a]:
                    yield from shuffled(held)
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield from shuffled(held)

    return run


def _numbered_copies(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``rows`` with a number in ``copy`` that tells rows of equal id and text apart; 0 where there is only one.

    The numbers are stored with their rows, so a task that runs again finds the same ones.
    """
    digest = F.xxhash64(text_col)
    repeated = rows.groupBy(F.col(id_col).alias("same_id"), digest.alias("same_text")).count().where("count > 1").drop("count")
    scratch = Scratch(rows.sparkSession, "shard-copies")
    repeated = scratch.save(repeated, "repeated")
    if repeated.isEmpty():
        return rows.withColumn("copy", F.lit(0).cast("long"))
    same = F.col(id_col).eqNullSafe(F.col("same_id")) & (digest == F.col("same_text"))
    copies = scratch.save(rows.join(repeated, same, "left_semi").withColumn("copy", F.monotonically_increasing_id()), "copies")
    return rows.join(repeated, same, "left_anti").withColumn("copy", F.lit(0).cast("long")).unionByName(copies)


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` as shuffled shards under the new folder ``path`` and return them with their order.

    Adds ``shard``, ``bucket`` and ``slot``, the row's place in its shard from
    0 without gaps; input columns of these names (and ``place``, ``copy``) are
    replaced. Each shard has a folder of its own (``shard=3``), so it can be
    read alone. All rows are kept: null texts, repeated rows and rows without an
    id, which share one shard. A shard has as many buckets as its size asks
    for, and rows of equal id and text spread over them. The same rows, shards
    and seed give the same order; only among rows of equal id and text it
    depends on how the input is split. An empty table gives empty shards.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "bucket", "slot", "place", "copy")
    placed = _numbered_copies(rows, id_col, text_col).withColumn("shard", shard_of(F.col(id_col), shards, seed))
    # One row per shard.
    sizes = dict(placed.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).collect())
    buckets = [max(1, -(-sizes.get(i, 0) // bucket_bytes)) for i in range(shards)]
    first = [sum(buckets[:i]) for i in range(shards)]
    of_shard = lambda numbers: F.get(F.lit(numbers).cast("array<bigint>"), F.col("shard"))
    spread = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed + 1), F.col("copy")), of_shard(buckets))
    scattered = placed.withColumn("bucket", of_shard(first) + spread)
    # Neighbouring buckets share a task, so each task writes to few shards.
    tasks = min(sum(buckets), int(spark.conf.get("spark.sql.shuffle.partitions")) * 4)
    task = F.floor(F.col("bucket") * tasks / sum(buckets)).cast("int")
    ordered = scattered.repartitionById(tasks, task).sortWithinPartitions("bucket", id_col, F.xxhash64(text_col), "copy").drop("copy")
    written = ordered.mapInArrow(_shuffle_buckets(seed), ordered.withColumn("place", F.lit(0).cast("long")).schema)
    with shuffles_removed(spark):
        written.write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(written.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("shard", "bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    # Stored, so that its size is known and a short list reaches the rows without moving them again.
    offsets = Scratch(spark, "shard-offsets").save(offsets, "offsets")
    return stored.join(offsets, "bucket").withColumn("slot", F.col("place") + F.col("offset")).drop("place", "offset")

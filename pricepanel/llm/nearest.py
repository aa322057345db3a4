"""Exact nearest-vector search by a Voronoi join.

Data vectors are grouped by their closest pivot. The groups' radii, and the k-th
best score that a query is sure to reach among the pivots, tell which groups can
hold a result for it. Each query is sent to those groups only, while the data
stays in blocks that fit in memory; every block's best rows are then merged.

The score is the integer inner product of the vectors' components in steps of
1/256. For a query q and data x with pivot c it is at most <q,c> + |q| |x-c|.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.scratch import Scratch

PIVOTS = 64
DATA_BLOCK = 16_384
QUERY_BLOCK = 16_384
STEPS = 256


def _scaled(vector: Column) -> Column:
    """The components in whole steps; null for a vector that is null or holds a null or non-finite one."""
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _assign(pivots: np.ndarray, pivot_ids: np.ndarray, k: int):
    """Each vector's closest pivot, its distance, and for queries a score that at least k rows reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, ids = _matrix(batch.column("vector")), batch.column("id").to_numpy()
            scores = x @ pivots.T
            square = (x**2).sum(1)[:, None] - 2 * scores + (pivots**2).sum(1)
            cell = square.argmin(1)
            others = np.where(ids[:, None] == pivot_ids, -np.inf, scores)
            sure = np.sort(others, axis=1)[:, -k] if len(pivots) >= k else np.full(len(x), -np.inf)
            yield pa.record_batch(
                [batch.column("id"), batch.column("query"), batch.column("vector"), pa.array(cell.astype(np.int32)),
                 pa.array(np.sqrt(np.maximum(square[np.arange(len(x)), cell], 0))), pa.array(sure)],
                ["id", "query", "vector", "cell", "away", "sure"],
            )

    return run


def groups_to_search(queries: np.ndarray, pivots: np.ndarray, radius: np.ndarray, sure: np.ndarray) -> np.ndarray:
    """For each query and group, whether the group can hold one of its best scores; an empty group has radius -1."""
    most = queries @ pivots.T + np.linalg.norm(queries, axis=1)[:, None] * radius
    return (most * (1 + np.sign(most) * 1e-9) + 1e-6 >= sure[:, None]) & (radius >= 0)


def _send(pivots: np.ndarray, radius: np.ndarray):
    """Each query with the groups it has to meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                meets = groups_to_search(_matrix(batch.column("vector")), pivots, radius, batch.column("sure").to_numpy())
                ends = np.concatenate([[0], np.cumsum(meets.sum(1))]).astype(np.int32)
                cells = pa.ListArray.from_arrays(ends, np.nonzero(meets)[1].astype(np.int32))
                yield pa.record_batch([batch.column("id"), batch.column("vector"), cells], ["id", "vector", "cells"])

    return run


def _solve(k: int):
    """The k best ids of one data block for each query of another, ties to the smaller id; repeated ids count once."""

    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or data.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        data = data.sort_values("id")
        ids, first = np.unique(data["id"].to_numpy(), return_index=True)
        x, out = _matrix(data["vector"]), []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            scores = np.rint(_matrix(part["vector"]) @ x.T).astype(np.int64)
            if len(ids) < len(x):
                scores = np.maximum.reduceat(scores, first, axis=1)
            for query, row in zip(part["id"].to_numpy(), scores):
                floor = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min()
                near = np.flatnonzero(row >= floor)
                near = near[ids[near] != query]
                best = near[np.argsort(-row[near], kind="stable")[:k]]
                out.append(np.stack([np.full(len(best), query), ids[best], row[best]]))
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=columns)

    return run


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    pivots: int = PIVOTS, data_block: int = DATA_BLOCK, query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other ids for each query's id, all if there are fewer.

    Equal scores rank by the smaller id. Vectors that are null, or hold a null or
    non-finite component, and rows without an id take no part; all others have
    the same number of components. Rows that repeat an id count as one, with the
    best score that any of their vectors reaches. An empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), _scaled(F.col(vector_col)).alias("vector"))
    rows = rows.where("id is not null and vector is not null")
    # Distinct rows, so that k pivots are k possible results; a bounded number of them.
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("id", "vector").toPandas().drop_duplicates("id")
    if chosen.empty:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.col("id").alias("score"))
    points = _matrix(chosen["vector"])
    cells = scratch.save(
        rows.mapInArrow(_assign(points, chosen["id"].to_numpy(), k), "id bigint, query boolean, vector array<bigint>, cell int, away double, sure double"),
        "cells",
    )
    # At most one row per pivot.
    groups = cells.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).toPandas()
    radius = np.full(len(points), -1.0)
    radius[groups["cell"]] = groups["radius"]
    query_blocks = -(-cells.where("query").count() // query_block) or 1
    blocks = F.create_map(*[F.lit(v) for r in groups.itertuples() for v in (int(r.cell), -(-int(r.n) // data_block))])

    def own(count: Column | int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count) if isinstance(count, int) else count).cast("int")

    # A data row moves once per block of queries, a query once per block of each group that it has to meet.
    place = ["cell", "data_block", "query_block"]
    left = (
        cells.where("query").select("id", "vector", "sure").mapInArrow(_send(points, radius), "id bigint, vector array<bigint>, cells array<int>")
        .withColumn("query_block", own(query_blocks, 1)).select("id", "vector", "query_block", F.explode("cells").alias("cell"))
        .withColumn("data_block", F.explode(F.sequence(F.lit(0), blocks[F.col("cell")] - 1))).select(*place, "id", "vector")
    )
    right = (
        cells.withColumn("data_block", own(blocks[F.col("cell")], 2)).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        .select(*[F.col(c).alias(c) for c in (*place, "id", "vector")])  # new columns, as both sides come from one table
    )
    found = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(_solve(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""K-means over vectors of whole numbers, with most centroids ruled out early.

The vectors are rotated so that their first coordinates carry most of the
spread. Stored beside each vector are these leading coordinates and the length
of the rest. For a vector x and a centroid c, the distance of the leading
coordinates plus the squared difference of the two rests is never more than the
full squared distance, so a centroid whose bound exceeds a known distance can't
be the nearest. The few that remain are compared in whole numbers, which makes
the result exact and the same on any number of machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.scratch import Scratch

ROWS_AT_ONCE = 4_096
# Steps from zero up to which squared distances of thousands of components fit in 64 bits.
FARTHEST = 1 << 24


@dataclass
class Clusters:
    """``members``: ``(id_col, cluster, distance)``; ``centroids``: one row of whole numbers per cluster."""

    members: DataFrame
    centroids: np.ndarray


@dataclass
class Rotation:
    """Coordinates along the main directions of spread around the mean."""

    mean: np.ndarray
    leading: np.ndarray
    rest: np.ndarray

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates and the length of the other ones."""
        centred = x - self.mean
        return centred @ self.leading, np.linalg.norm(centred @ self.rest, axis=1)


def whole_steps(vector: Column, size: int, steps: int) -> Column:
    """Components as ``floor(steps * x)``; null unless there are ``size`` finite ones within reach."""
    scaled = F.transform(vector, lambda x: x.cast("double") * steps)
    usable = (F.size(vector) == size) & F.forall(scaled, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < FARTHEST), F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _cells(values: np.ndarray) -> pa.RecordBatch:
    flat = values.ravel()
    return pa.record_batch([pa.array(np.arange(len(flat), dtype=np.int64)), pa.array(flat)], ["cell", "value"])


def _summed(cells: DataFrame, shape: tuple[int, int], kind: type) -> np.ndarray:
    """The sum of the matrices that tasks have sent as ``(cell, value)`` rows."""
    out = np.zeros(shape[0] * shape[1], dtype=kind)
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row["cell"]] = row["value"]
    return out.reshape(shape)


def find_rotation(vectors: DataFrame, size: int, leading: int) -> Rotation:
    """The main directions of all ``vectors``; a task sends a matrix of products, never rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in _batches(batches):
            x = np.column_stack([_matrix(batch.column("vector"), np.float64), np.ones(batch.num_rows)])
            total += x.T @ x
        yield _cells(total)

    total = _summed(vectors.select("vector").mapInArrow(products, "cell bigint, value double"), (size + 1, size + 1), np.float64)
    count = max(total[-1, -1], 1)
    mean = total[-1, :-1] / count
    _, directions = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))
    return Rotation(mean, directions[:, ::-1][:, :leading], directions[:, ::-1][:, leading:])


def nearest_centroid(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid (the smallest of equals) and its squared distance."""
    c_lead, c_rest = rotation(centroids.astype(np.float64))
    bound = ((lead[:, None, :] - c_lead[None]) ** 2).sum(2) + (rest[:, None] - c_rest) ** 2
    first = bound.argmin(1)
    known = ((x - centroids[first]) ** 2).sum(1)
    # Room for rounding in the bounds; what passes is compared exactly.
    rows, columns = np.nonzero(bound * (1 - 1e-9) - 1e-3 <= known[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[rows, columns] = ((x[rows] - centroids[columns]) ** 2).sum(1)
    return exact.argmin(1), exact.min(1)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = _matrix(batch.column("vector"), np.int64)
    rest = batch.column("rest").to_numpy(zero_copy_only=False)
    return x, *nearest_centroid(x, _matrix(batch.column("lead"), np.float64), rest, centroids, rotation)


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, steps: int = 64, leading: int = 12,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> Clusters:
    """Cluster ``vectors`` by squared distance between components in steps of ``1/steps``.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``1:<id>``; each of the ``rounds`` moves every centroid to the rounded-down
    mean of its vectors, and one without any stays. Equal distances go to the
    smaller number. Vectors that are null, don't have ``size`` components, or
    hold a null, non-finite or very large one (2^24 steps) take no part. Rows
    that repeat an id count each; rows without an id are clustered but start no
    centroid while others can. Fewer than ``k`` vectors give fewer clusters, an
    empty table none. Other columns are not read.
    """
    scratch = Scratch(vectors.sparkSession, "centroids")
    steps_of = vectors.select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), size, steps).alias("vector")).where("vector is not null")
    order = F.asc_nulls_last(F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256))
    centroids = np.array([r["vector"] for r in steps_of.orderBy(order, "vector").limit(k).collect()], dtype=np.int64).reshape(-1, size)
    rotation = find_rotation(steps_of, size, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            lead, rest = rotation(_matrix(batch.column("vector"), np.float64))
            lists = pa.ListArray.from_arrays(np.arange(0, lead.size + 1, lead.shape[1], dtype=np.int32), lead.ravel())
            yield pa.record_batch([batch.column("id"), batch.column("vector"), lists, pa.array(rest)], ["id", "vector", "lead", "rest"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    stored = scratch.save(steps_of.mapInArrow(rotate, f"id {id_type}, vector array<int>, lead array<double>, rest double"), "rotated")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for batch in _batches(batches):
            x, cluster, _ = _assigned(batch, centroids, rotation)
            for j in np.unique(cluster):
                own = x[cluster == j]
                total[j] += [*own.sum(0), len(own)]
        yield _cells(total)

    for _ in range(rounds if len(centroids) else 0):
        total = _summed(stored.select("vector", "lead", "rest").mapInArrow(add_up, "cell bigint, value bigint"), (len(centroids), size + 1), np.int64)
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            _, cluster, distance = _assigned(batch, centroids, rotation)
            yield pa.record_batch([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    members = scratch.save(stored.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"), "members")
    return Clusters(members.withColumnRenamed("id", id_col), centroids)

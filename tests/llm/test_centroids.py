"""Clustering against plain k-means in whole numbers, on vectors made up for the test."""

import hashlib

import numpy as np

from pricepanel.llm.centroids import cluster_vectors, find_rotation, nearest_centroid

# "cluster", "distance" and "id" clash with result names on purpose.
SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int, id int"


def rows_of(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, 2) for i, v in vectors]


def made_up_vectors(size):
    rng = np.random.default_rng(4)
    points = [(i, rng.normal(size=size) * 0.2 + rng.choice([-1, 0, 2])) for i in range(400)]
    copies = [(500 + i, points[7][1]) for i in range(50)]
    odd = [(600, None), (601, []), (602, [1.0] * (size + 1)), (603, [None, *[1.0] * (size - 1)]), (604, [float("nan")] * size), (605, [float("inf")] * size), (606, [1e30] * size)]
    return points + copies + [(7, points[9][1])] + odd


def plain(vectors, size, k, rounds, steps):
    kept = [(i, np.floor(np.asarray(v, dtype=np.float32).astype(float) * steps).astype(np.int64)) for i, v in vectors
            if v is not None and len(v) == size and None not in list(v) and np.isfinite(np.asarray(v, dtype=float)).all() and np.abs(v).max() < 1e6]
    x = np.stack([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest(), kept[i][1].tolist()))
    c = x[order[:k]].copy()
    for last in [False] * rounds + [True]:
        d = ((x[:, None] - c) ** 2).sum(2)
        near = d.argmin(1)
        for j in set(near) if not last else ():
            c[j] = x[near == j].sum(0) // (near == j).sum()
    return sorted(zip((i for i, _ in kept), near.tolist(), d.min(1).tolist())), c.tolist()


def test_equals_plain_k_means(spark):
    vectors = made_up_vectors(8)
    found = cluster_vectors(spark.createDataFrame(rows_of(vectors), SCHEMA).repartition(3), k=9, rounds=3, size=8, steps=64, leading=3)
    assert (sorted(tuple(r) for r in found.members.collect()), found.centroids.tolist()) == plain(vectors, 8, 9, 3, 64)


def test_fewer_vectors_than_clusters_and_none(spark):
    few = [(1, [0.5, 0.5]), (None, [0.0, 1.0]), (1, [0.5, 0.5])]
    found = cluster_vectors(spark.createDataFrame(rows_of(few), SCHEMA), k=5, size=2, leading=1)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.members.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    none = cluster_vectors(spark.createDataFrame([], SCHEMA), k=5, size=2, leading=1)
    assert none.members.collect() == [] and len(none.centroids) == 0


def test_bounds_rule_out_most_centroids(spark):
    rng = np.random.default_rng(1)
    x = np.floor(64 * (rng.normal(size=(2000, 2)) @ rng.normal(size=(2, 16)) + 0.01 * rng.normal(size=(2000, 16)))).astype(np.int64)
    rotation = find_rotation(spark.createDataFrame([(v.tolist(),) for v in x], "vector array<int>"), 16, 2)
    lead, rest = rotation(x.astype(float))
    c_lead, c_rest = rotation(x[:20].astype(float))
    bound = ((lead[:, None] - c_lead) ** 2).sum(2) + (rest[:, None] - c_rest) ** 2
    exact = ((x[:, None] - x[:20]) ** 2).sum(2)
    assert (bound <= exact * (1 + 1e-9) + 1e-3).all()
    assert (bound <= exact.min(1)[:, None]).mean() < 0.1  # one in twenty is the nearest itself
    assert nearest_centroid(x, lead, rest, x[:20], rotation)[0].tolist() == exact.argmin(1).tolist()

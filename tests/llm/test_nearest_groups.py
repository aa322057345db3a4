"""Vector search sends queries only where a result can lie."""

import numpy as np
from pyspark.sql import functions as F

from pricepanel.llm.nearest import groups_to_search, nearest


def clustered(seed=3, groups=20, each=40, size=24):
    """Made-up vectors in tight groups that point in different directions."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, size)) * 3
    return centres, np.concatenate([c + 0.05 * rng.normal(size=(each, size)) for c in centres])


def test_most_groups_are_left_out_and_none_with_a_result():
    centres, x = clustered()
    group = np.repeat(np.arange(20), 40)
    radius = np.array([np.linalg.norm(x[group == g] - centres[g], axis=1).max() for g in range(20)])
    scores = x @ x.T
    sure = np.sort(scores, axis=1)[:, -6]
    meets = groups_to_search(x, centres, radius, sure)
    for g in range(20):
        assert (meets[:, g] | (scores[:, group == g].max(1) < sure)).all()
    assert meets.mean() < 0.15
    assert not groups_to_search(x, centres, np.full(20, -1.0), sure).any()


def test_equals_all_comparisons_in_any_blocks(spark):
    _, x = clustered(each=12)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    whole = np.floor(x * 256).astype(np.int64)
    scores = whole @ whole.T
    want = set()
    for q in range(0, len(x), 7):
        best = sorted((-scores[q, i], i) for i in range(len(x)) if i != q)[:4]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    for sizes in ({}, {"data_block": 5, "query_block": 3, "pivots": 6}):
        got = nearest(table, F.col("vec_id") % 7 == 0, k=4, **sizes)
        assert {tuple(r) for r in got.collect()} == want

"""Stages of the corpus pipeline on documents, made up for the test, whose ids are missing or repeated."""

import random

import pytest

import corpus_pipeline as pipeline
from pricepanel.llm.simhash import near_duplicates


def some_words(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


@pytest.fixture
def stage(spark, tmp_path):
    spark.createDataFrame([("1", some_words(1, 12))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def run(name: str, rows: list[tuple]) -> list[tuple]:
        docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
        kept = dict(pipeline.STAGES)[name](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)

    return run


def test_letterless_rows_go_whatever_their_id(stage):
    a, b = some_words(2), some_words(3)
    assert stage("language", [(None, "12 %"), (None, a), (7, "3"), (7, b)]) == [(7, b), (None, a)]


def test_one_row_of_near_copies_stays(stage):
    a, b = some_words(2), some_words(3)
    assert stage("near copies", [(None, a), (5, a), (5, a), (9, a), (None, b), (None, b)]) == [(5, a), (None, b)]


def test_groups_of_near_copies_are_never_broadcast(spark):
    docs = spark.createDataFrame([(i, some_words(i)) for i in range(5)], "doc_id long, text string")
    plan = near_duplicates(docs)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repeated_passages_are_cut_once_per_row(stage):
    a, b, c = some_words(2), some_words(3), some_words(4)
    rows = [(None, f"{a} {c}"), (1, a), (4, f"{a} {b}"), (4, f"{a} last words")]
    assert stage("repeated passages", rows) == [(1, a), (4, b), (4, "last words"), (None, c)]


def test_benchmark_copies_go_whatever_their_id(stage):
    leak, a = some_words(1, 12), some_words(2)
    assert stage("benchmark copies", [(None, leak), (None, a), (3, leak), (3, a)]) == [(3, a), (None, a)]


def test_all_stages_over_documents_with_missing_and_repeated_ids(spark, tmp_path):
    """Made-up documents: copies, a benchmark passage, a shared passage, letterless and empty texts."""
    shared, own = some_words(5, 30), [some_words(10 + i) for i in range(6)]
    rows = [(1, own[0]), (1, own[1]), (2, own[0]), (None, own[2]), (None, own[2]), (3, f"{own[3]} {shared}"), (4, f"{shared} {own[4]}"),
            (5, f"{own[5]} {some_words(1, 12)}"), (6, "123"), (7, None), (8, "")]
    spark.createDataFrame([("1", some_words(1, 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    documents = {(p.doc_id, p.doc_tokens) for p in pieces}
    assert sorted((i for i, _ in documents), key=str) == [1, 1, 3, 4, None]
    assert sum(p.length for p in pieces) == sum(n for _, n in documents)


def test_empty_documents_pass_all_stages(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []

"""Re-sent copies, corrections and partitioned ingestion."""

import datetime as dt
import os
import tempfile

import pytest

from pricepanel.operators import records
from pricepanel.operators.quality import exact_duplicate_records
from pricepanel.sources import ingest
from pricepanel.sources.catalog import SchemaMismatch
from tests.helpers import observations, table

T1 = dt.datetime(2025, 1, 10)
T2 = dt.datetime(2025, 2, 10)


def _rows(spark):
    # made-up records: a re-sent copy, a corrected record, a tie and an untouched one
    return observations(
        spark,
        [
            dict(item_id=1, slot2=5, received_at=T1),
            dict(item_id=1, slot2=5, received_at=T1),
            dict(item_id=1, slot2=6, modified_flag=1, received_at=T2),
            dict(item_id=2, slot2=5, received_at=T1, code_suffix=None),
            dict(item_id=2, slot2=7, received_at=T1, code_suffix=None),
            dict(item_id=3, slot2=1, received_at=T1, period_id=202502),
            dict(item_id=4, slot2=1, received_at=T1, modified_flag=1, shop_id=None),
            dict(item_id=4, slot2=2, received_at=T2, modified_flag=0, shop_id=None),
        ],
    )


def test_dedupe_is_idempotent_and_counts_distinct(spark):
    df = _rows(spark)
    once = records.dedupe_resent_records(df)
    assert once.count() == df.distinct().count() == 7
    assert records.dedupe_resent_records(once).exceptAll(once).count() == 0


def test_corrections_keep_latest_version(spark):
    cur = records.apply_record_corrections(records.dedupe_resent_records(_rows(spark)))
    got = sorted((r["item_id"], float(r["slot2"])) for r in cur.collect())
    assert got == [(1, 6.0), (2, 5.0), (2, 7.0), (3, 1.0), (4, 2.0)]
    again = records.apply_record_corrections(cur)
    assert again.exceptAll(cur).count() == 0 and cur.exceptAll(again).count() == 0


def test_copies_and_corrections_move_the_records_once(spark):
    for rows in (_rows(spark), records.dealt_by_period(_rows(spark))):
        current = records.apply_record_corrections(records.dedupe_resent_records(rows))
        assert current._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        assert current.count() == 5


def test_duplicates_are_counted_after_the_records_are_brought_together(spark):
    found = exact_duplicate_records(_rows(spark))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan.split("Exchange ")[0] and "HashAggregate" not in plan.split("Exchange ")[1]
    assert [(r["item_id"], r["copies"]) for r in found.collect()] == [(1, 2)]


def test_merge_rewrites_only_corrected_partitions(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    path = ingest.write_records(records.dedupe_resent_records(_rows(spark)), f"{folder}/records")
    untouched = f"{path}/grain=W/period_id=202502"
    before = {f: os.stat(f"{untouched}/{f}").st_mtime_ns for f in os.listdir(untouched)}
    touched = ingest.merge_corrections(spark, path)
    assert touched == [("W", 202501)]
    after = {f: os.stat(f"{untouched}/{f}").st_mtime_ns for f in os.listdir(untouched)}
    assert before == after
    assert ingest.read_records(spark, path).count() == 5


def test_ingest_quarantines_and_rejects_bad_schema(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    src = f"{folder}/src"
    _rows(spark).write.parquet(src)
    cal = table(spark, "calendar", [(202501, "W", "x", dt.date(2025, 1, 1), dt.date(2025, 1, 7))])
    shops = table(spark, "shops", [("S1", "GROC", "R", "T", "C", "A", "OPEN", None, "SCAN")])
    res = ingest.ingest_observations(spark, src, cal, shops, f"{folder}/ok", f"{folder}/bad")
    assert ingest.read_records(spark, res.records_path).count() == 5
    reasons = sorted(r["reason"] for r in spark.read.parquet(res.quarantine_path).collect())
    assert reasons == ["unknown_period", "unknown_shop", "unknown_shop"]
    bad = f"{folder}/bad_src"
    _rows(spark).drop("slot5").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        ingest.ingest_observations(spark, bad, cal, shops, f"{folder}/ok2", f"{folder}/bad2")


def test_more_records_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(records, "TASK_ROWS", 1)
    many = observations(spark, [dict(item_id=i) for i in range(40)])
    assert records.dealt_by_period(many).rdd.getNumPartitions() == 40
    assert records.dedupe_resent_records(records.dealt_by_period(many.union(many))).count() == 40

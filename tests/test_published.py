"""Published tables stay whole wherever a run stops, and streamed records are the same however they arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricepanel.operators.records import apply_record_corrections
from pricepanel.sources import versions
from pricepanel.sources.ingest import read_records
from pricepanel.sources.versions import PublishedTable, PublishConflict
from pricepanel.streaming import records as streams
from tests.helpers import observations, table


def rows(df):
    return sorted(map(str, df.collect()))


def part(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id long, part int")


def test_a_stop_at_any_step_leaves_the_last_version(spark, tmp_path, monkeypatch):
    published = PublishedTable(spark, str(tmp_path / "t"))
    published.publish(part(spark, (1, 1), (2, 2)), ["part"])
    before = rows(published.read())
    broken = part(spark, (3, 3)).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"), "part")
    with pytest.raises(Exception, match="made to fail"):
        published.publish(broken, ["part"])
    for step in ("_leaves", "_list"):
        with monkeypatch.context() as stopped:
            stopped.setattr(PublishedTable, step, lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                published.publish(part(spark, (9, 9)), ["part"])
        assert rows(PublishedTable(spark, published.path).read()) == before
    published.publish(part(spark, (4, 2), (5, 5)), ["part"], keep=lambda p: p["part"] != "2", notes={"batch": 3})
    assert rows(published.read()) == rows(part(spark, (1, 1), (4, 2), (5, 5)))
    assert published.current().notes == {"batch": 3}


def test_own_old_versions_go_and_others_are_named(spark, tmp_path, monkeypatch):
    published = PublishedTable(spark, str(tmp_path / "t"))
    for i in range(4):
        published.publish(part(spark, (i, 1)), ["part"])
    assert published.numbers() == [3, 4] and published.superseded() == []
    assert rows(published.read(published.version(3))) == rows(part(spark, (2, 1)))
    monkeypatch.setattr(versions, "_written_here", {})  # as after a restart
    published.publish(part(spark, (8, 1)), ["part"])
    left = published.superseded()
    assert len(left) == 2 and published.numbers() == [3, 4, 5]
    assert not {f"{published.path}/{f}" for n in (4, 5) for f in published.version(n).folders} & set(left)


def test_two_writers_and_empty_tables(spark, tmp_path, monkeypatch):
    published = PublishedTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        published.read()
    published.publish(part(spark).limit(0), ["part"])
    assert published.read().collect() == [] and published.read().columns == ["id", "part"]
    with monkeypatch.context() as late:
        late.setattr(PublishedTable, "current", lambda self: None)
        with pytest.raises(PublishConflict):
            published.publish(part(spark, (1, 1)), ["part"])
    assert published.read().collect() == []


def arrivals(spark):
    """Made-up records: copies, a correction, later and earlier rows after it, ties, an unknown shop."""
    day = lambda n: dt.datetime(2025, 1, n)
    sent = [
        dict(slot1=2, slot2=4, received_at=day(8)), dict(slot1=2, slot2=4, received_at=day(8)),
        dict(slot1=2, slot2=5, modified_flag=1, received_at=day(10)),
        dict(slot1=2, slot2=6, received_at=day(12)),
        dict(slot1=2, slot2=3, received_at=day(5)),
        dict(slot1=2, slot2=7, received_at=day(14)), dict(slot1=2, slot2=8, received_at=day(14)),
        dict(item_id=2, slot1=1, slot2=1, received_at=day(8)), dict(item_id=2, slot1=1, slot2=2, received_at=day(9)),
        dict(item_id=3, period_id=202502, slot1=1, slot2=2, received_at=day(9)), dict(item_id=3, period_id=202502, slot1=1, slot2=2, received_at=day(9)),
        dict(shop_id="nowhere", slot1=1, slot2=1, received_at=day(9)),
    ]
    return [observations(spark, [r]) for r in sent]


@pytest.mark.parametrize("cuts", [(12,), (3, 4, 5), (1, 2, 6, 3)])
def test_current_records_do_not_depend_on_how_they_arrive(spark, tmp_path, monkeypatch, cuts):
    sent = arrivals(spark)
    calendar = table(spark, "calendar", [(p, "W", "WK", dt.date(2025, 1, 1), dt.date(2025, 1, 7)) for p in (202501, 202502)])
    shops = table(spark, "shops", [("S1", "GROC", "R", "T", "C", "A", "OPEN", None, "SCAN")])

    def drain():
        streams.start_current_records(spark, *[f"{tmp_path}/in", calendar, shops, f"{tmp_path}/t", f"{tmp_path}/bad", f"{tmp_path}/ck"]).await_drained()

    at, together = 0, sent[0]
    for df in sent[1:]:
        together = together.unionByName(df)
    for number, size in enumerate(cuts):
        batch = sent[at]
        for df in sent[at + 1 : at + size]:
            batch = batch.unionByName(df)
        batch.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        at += size
        if number == 1:  # the first try stops after the version is published, before the stream notes it
            with monkeypatch.context() as stopped:
                stopped.setattr(PublishedTable, "_clean_up", lambda self: (_ for _ in ()).throw(RuntimeError("made to stop")))
                with pytest.raises(Exception):
                    drain()
        drain()
    want = apply_record_corrections(together.where("shop_id = 'S1'").distinct())
    assert rows(read_records(spark, f"{tmp_path}/t")) == rows(want) and want.count() == 5
    assert [(r.shop_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [("nowhere", "unknown_shop")]


def test_compacting_keeps_rows_and_lets_the_stream_go_on(spark, tmp_path):
    path = f"{tmp_path}/t"
    published = PublishedTable(spark, path)
    many = [observations(spark, [dict(item_id=i, slot1=1, slot2=i) for i in range(k, 2000, 4)]) for k in range(4)]
    for number, df in enumerate(many):
        published.publish(df, ["grain", "period_id"], keep=lambda p: True, notes={"batch": number})
    before = rows(published.read())
    assert len(published.read().inputFiles()) >= 4
    streams.compact_records(spark, path)
    assert rows(published.read()) == before and published.current().notes == {"batch": 3}
    files = published.read().inputFiles()
    assert len(files) <= 4
    streams.compact_records(spark, path)
    assert rows(published.read()) == before


def test_few_late_records_wait_instead_of_rewriting_their_period(spark, tmp_path):
    calendar = table(spark, "calendar", [(202501, "W", "WK", dt.date(2025, 1, 1), dt.date(2025, 1, 7))])
    shops = table(spark, "shops", [("S1", "GROC", "R", "T", "C", "A", "OPEN", None, "SCAN")])
    # made-up records: ten at first, then a correction, a copy and a new one by themselves
    first = [dict(item_id=i, slot1=1, slot2=1) for i in range(10)]
    later = [dict(item_id=1, slot1=1, slot2=2, modified_flag=1, received_at=dt.datetime(2025, 2, 1)), dict(item_id=2, slot1=1, slot2=1), dict(item_id=10, slot1=1, slot2=1)]
    published, kept = PublishedTable(spark, f"{tmp_path}/t"), set()
    for sent in (first, *[[r] for r in later]):
        observations(spark, sent).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        streams.start_current_records(spark, *[f"{tmp_path}/in", calendar, shops, f"{tmp_path}/t", f"{tmp_path}/bad", f"{tmp_path}/ck"]).await_drained()
        assert kept <= set(published.current().folders)
        kept = set(published.current().folders)
    want = apply_record_corrections(observations(spark, first + later).distinct())
    assert rows(read_records(spark, published.path)) == rows(want) and want.count() == 11

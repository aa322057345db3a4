"""Streaming jobs over landing files, with a stop and restart between two drops."""

import datetime as dt
import os
import tempfile

from pricepanel.sources.ingest import read_records
from pricepanel.streaming import records as streams
from tests.helpers import observations, table

LAST_DAY = dt.date(2025, 1, 7)


def _drops(spark):
    # made-up records: one on time, one 40 days late, one unknown shop, one unknown period, one re-sent copy
    first = observations(
        spark,
        [
            dict(shop_id="S1", slot1=2, slot2=4, received_at=dt.datetime(2025, 1, 8)),
            dict(shop_id="S1", slot1=2, slot2=4, received_at=dt.datetime(2025, 1, 8)),
            dict(shop_id="s1 ", slot1=1, slot2=1, received_at=dt.datetime(2025, 1, 9)),
        ],
    )
    second = observations(
        spark,
        [
            dict(shop_id="S2", record_type="AUDIT_DTYPE", slot3=2, slot4=3, received_at=dt.datetime(2025, 2, 16)),
            dict(shop_id="S1", period_id=209901, slot1=1, slot2=1, received_at=dt.datetime(2025, 2, 20)),
        ],
    )
    return first, second


def _dims(spark):
    cal = table(spark, "calendar", [(202501, "W", "WK 01/2025", dt.date(2025, 1, 1), LAST_DAY)])
    shops = table(
        spark,
        "shops",
        [("S1", "GROC", "R", "T", "C", "A", "OPEN", None, "SCAN"), ("S2", None, "R", "T", "C", "A", "OPEN", None, "AUDIT")],
    )
    return cal, shops


def _run_twice(spark, start):
    folder = tempfile.mkdtemp(prefix="stream-")
    first, second = _drops(spark)
    first.write.parquet(f"{folder}/landing", mode="append")
    start(folder).awaitTermination()
    second.write.parquet(f"{folder}/landing", mode="append")
    start(folder).awaitTermination()
    return folder


def test_ingest_stream_is_exactly_once_across_restart(spark):
    cal, shops = _dims(spark)

    class Both:
        def __init__(self, s):
            self.s = s

        def awaitTermination(self):
            self.s.await_drained()

    def start(folder):
        return Both(
            streams.start_observation_ingest(
                spark, f"{folder}/landing", cal, shops, f"{folder}/rec", f"{folder}/bad", f"{folder}/ck", max_files_per_trigger=1
            )
        )

    folder = _run_twice(spark, start)
    assert sorted(r["shop_id"] for r in read_records(spark, f"{folder}/rec").collect()) == ["S1", "S1", "S2"]
    bad = sorted((r["shop_id"], r["reason"]) for r in spark.read.parquet(f"{folder}/bad").collect())
    assert bad == [("S1", "unknown_period"), ("s1 ", "unknown_shop")]


def test_channel_totals_and_late_alerts(spark):
    cal, shops = _dims(spark)
    folder = _run_twice(
        spark, lambda f: streams.start_channel_totals(spark, f"{f}/landing", shops, f"{f}/totals", f"{f}/ck")
    )
    totals = sorted((r["period_id"], r["channel"] or "-", r["records"], r["fact_sales"], r["value"])
                    for r in spark.read.parquet(f"{folder}/totals").collect())
    assert totals == [(202501, "-", 1, 3.0, 6.0), (202501, "GROC", 2, 4.0, 8.0), (209901, "GROC", 1, 1.0, 1.0)]
    folder = _run_twice(
        spark, lambda f: streams.start_late_alerts(spark, f"{f}/landing", cal, f"{f}/alerts", f"{f}/ck")
    )
    alerts = [(r["shop_id"], r["delay_days"]) for r in spark.read.parquet(f"{folder}/alerts").collect()]
    assert alerts == [("S2", 40)]


def test_channel_totals_keep_their_small_state_in_few_parts(spark):
    _, shops = _dims(spark)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    try:
        folder = _run_twice(
            spark, lambda f: streams.start_channel_totals(spark, f"{f}/landing", shops, f"{f}/totals", f"{f}/ck")
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert len([n for n in os.listdir(f"{folder}/ck/state/0") if n.isdigit()]) == streams.TOTALS_PARTS

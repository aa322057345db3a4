"""Replacing output must never cost the old output, and a refresh must equal a full rebuild."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.plans.refresh import read_report_data, refresh_report
from pricepanel.plans.report import build_report
from pricepanel.plans.requests import MONTHLY_TAG_REQUEST, WEEKLY_TAG_REQUEST
from pricepanel.sources import sinks
from pricepanel.sources.catalog import PanelCatalog


def test_failed_write_keeps_old_output(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.write_table(spark.range(3), path)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.write_table(broken, path)
    assert spark.read.parquet(path).count() == 3
    sinks.write_table(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7
    assert [p.name for p in tmp_path.iterdir()] == ["table"]


def test_output_of_an_earlier_run_is_kept_aside(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.write_table(spark.range(3), path)
    sinks._written_here.discard(path)
    sinks.write_table(spark.range(4), path)
    aside = [p for p in tmp_path.iterdir() if ".replaced-" in p.name]
    assert len(aside) == 1 and spark.read.parquet(str(aside[0])).count() == 3


def test_replacing_partitions_leaves_the_others(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(6).select("id", (F.col("id") % 3).alias("part"))
    sinks.write_table(rows, path, ("part",))
    sinks.replace_partitions(spark.createDataFrame([(9, 1), (8, 5)], "id long, part long"), path, ("part",))
    assert sorted((r.part, r.id) for r in spark.read.parquet(path).collect()) == [(0, 0), (0, 3), (1, 9), (2, 2), (2, 5), (5, 8)]


def _same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_refresh_equals_rebuild_after_every_change(spark, data_root, tmp_path):
    full = PanelCatalog(spark, str(data_root / "sf0.001"))
    folder, week = str(tmp_path / "report"), WEEKLY_TAG_REQUEST
    last = build_report(full, week).data.agg(F.max("period_id")).first()[0]
    fewer = full.with_table("observations", full.observations.where((F.col("period_id") != last) | (F.hash("code_ref", "shop_id") % 2 == 0)))
    refresh_report(fewer, week, folder)
    landed = refresh_report(full, week, folder)  # the new records carry old arrival times
    assert landed.refreshed_periods == [last]
    assert _same(read_report_data(spark, landed), build_report(full, week).data)
    for request in (replace(week, channels=week.channels[:1]), replace(week, periods_back=week.periods_back - 2), MONTHLY_TAG_REQUEST, week):
        assert _same(read_report_data(spark, refresh_report(full, request, folder)), build_report(full, request).data)


def test_job_rerun_replaces_its_output(spark, sf_dir):
    first = jobs.price_check_rows_job(spark, sf_dir)
    rows = sorted(map(str, first.collect()))
    again = jobs.price_check_rows_job(spark, sf_dir)
    folders = [{f.rsplit("/", 1)[0].split("/period_id=")[0] for f in df.inputFiles()} for df in (first, again)]
    assert rows and sorted(map(str, again.collect())) == rows
    assert folders[0] == folders[1]

"""Sources: declared schemas, JDBC predicates and reports over the partitioned record table."""

import contextlib
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from pricepanel.plans.report import build_report
from pricepanel.plans.requests import WEEKLY_TAG_REQUEST
from pricepanel.sources import ingest
from pricepanel.sources.catalog import PanelCatalog, SchemaMismatch
from pricepanel.sources.jdbc import period_predicates


def test_period_predicates():
    assert period_predicates([202502, 202501, 202501], grain="W") == [
        "grain = 'W' AND period_id = 202501",
        "grain = 'W' AND period_id = 202502",
    ]
    with pytest.raises(ValueError):
        period_predicates([])


def test_with_table_checks_schema(spark, sf_dir):
    cat = PanelCatalog(spark, sf_dir)
    with pytest.raises(SchemaMismatch):
        cat.with_table("shops", cat.shops.withColumn("shop_weight", F.col("shop_weight").cast("double")))
    assert cat.grain_table("calendar", "monthly").where(F.col("grain") != "M").count() == 0


def test_report_over_partitioned_records_prunes_and_matches(spark, sf_dir):
    cat = PanelCatalog(spark, sf_dir)
    folder = tempfile.mkdtemp(prefix="records-")
    res = ingest.ingest_observations(spark, cat.path("observations"), cat.calendar, cat.shops, f"{folder}/r", f"{folder}/q")
    stored = cat.with_table("observations", ingest.read_records(spark, res.records_path))
    direct = build_report(cat, WEEKLY_TAG_REQUEST).data
    pruned = build_report(stored, WEEKLY_TAG_REQUEST).data
    assert direct.exceptAll(pruned).count() == 0 and pruned.exceptAll(direct).count() == 0
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        pruned.explain("formatted")
    filters = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters") and "period_id" in line]
    assert filters and "INSET 202446," in filters[0]


def test_writers_refuse_foreign_folders(spark):
    from pricepanel.sources import sinks

    folder = tempfile.mkdtemp(prefix="foreign-")
    foreign = f"{folder}/data"
    spark.range(3).write.parquet(foreign)
    with pytest.raises(sinks.RefusedOverwrite):
        sinks.write_table(spark.range(2), foreign)
    assert spark.read.parquet(foreign).count() == 3
    ours = sinks.write_table(spark.range(2), f"{folder}/ours")
    sinks.write_table(spark.range(5), ours)
    assert spark.read.parquet(ours).count() == 5


def test_scale_settings_size_partitions():
    from pricepanel.session import scale_settings

    big = scale_settings(100 * (1 << 40), total_cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    mid = scale_settings(5 * (1 << 40), total_cores=8000)
    assert mid["spark.sql.shuffle.partitions"] == str(5 * (1 << 40) // (256 << 20))
    small = scale_settings(1 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    with pytest.raises(ValueError):
        scale_settings(1, total_cores=0)


def test_apply_settings_sets_session_conf(spark):
    from pricepanel.session import apply_settings, scale_settings

    settings = scale_settings(10 << 30, total_cores=4)
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        apply_settings(spark, settings)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

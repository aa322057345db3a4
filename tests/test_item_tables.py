import dataclasses

from pricepanel.operators.quality import overlapping_market_ranges
from pricepanel.plans.refresh import _request_text
from pricepanel.plans.report import request_mapping
from pricepanel.plans.requests import WEEKLY_ITEM_REQUEST
from pricepanel.sources.catalog import PanelCatalog


def test_long_item_lists_and_item_tables_select_the_same_items(spark, sf_dir):
    catalog = PanelCatalog(spark, sf_dir)
    as_list = dataclasses.replace(WEEKLY_ITEM_REQUEST, item_ids=range(100_000))
    as_table = dataclasses.replace(WEEKLY_ITEM_REQUEST, item_ids=spark.range(100_000).withColumnRenamed("id", "item_id"))
    listed, stored = request_mapping(catalog, as_list), request_mapping(catalog, as_table)
    assert listed.dtypes == stored.dtypes
    assert listed.count() == stored.count() == 100_000
    assert listed.exceptAll(stored).isEmpty()


def test_refresh_notices_other_items_in_a_table(spark):
    def text(n):
        return _request_text(dataclasses.replace(WEEKLY_ITEM_REQUEST, item_ids=spark.range(n).withColumnRenamed("id", "item_id")))

    assert text(3) == text(3) != text(4)


def test_ranges_overlap_beside_a_stray_start_year(spark):
    rows = [("m", 1, "W", 202301, 999952, "a"), ("m", 1, "W", 202410, 202420, "b"), ("m", 1, "W", 999901, 999902, "c"), ("n", 1, "W", 202301, 202302, "d")]
    kind = "market_id string, projection_id int, grain string, valid_from int, valid_to int, market_label string"
    found = overlapping_market_ranges(spark.createDataFrame(rows, kind))
    assert sorted((r["valid_from_a"], r["valid_from_b"]) for r in found.collect()) == [(202301, 202410), (202301, 999901)]
    assert overlapping_market_ranges(spark.createDataFrame([], kind)).isEmpty()

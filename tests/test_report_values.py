"""One made-up shop record, followed by hand into every column of the report."""

import datetime as dt
from decimal import Decimal

from pricepanel.plans.report import REPORT_COLUMNS, build_report
from pricepanel.plans.request import ReportRequest
from pricepanel.sources.catalog import PanelCatalog
from tests.helpers import observations, table

NODE = "100000000000000000010"  # the node of tag LA

TABLES = {
    "calendar": [(202501, "W", "WK 01/2025", dt.date(2025, 1, 1), dt.date(2025, 1, 7))],
    "shops": [("S1", "GROC", "Corner", "SUP", "C1", "North", "Open", 9, "SCAN")],
    "descriptions": [(10, "C1", " Oat milk ")],
    "description_suffixes": [(10, "G1", "C1", 202401, 202501, "1l"), (10, "G1", "C1", 202502, 202552, "2l")],
    "shop_markets": [("W", 202501, "S1", "M2", 1), ("W", 202501, "S1", "M1", 1)],
    "markets": [("M1", 1, "W", 202401, 202552, "All"), ("M2", 1, "W", 202401, 202552, None)],
    "shop_samples": [("W", 202501, "S1", 12, 1.25), ("W", 202501, "S1", 4, 0.5)],
    "products": [(1, "T", "Oat Milk", 7, "Milks", 3, "Drinks", [(-1, 10), (-2, 2.5), (5, 4)])],
    "item_attributes": [(1, 1016, 1, "p"), (1, 1015, 2, "w"), (1, 1043, 3, "6"), (1, 1318, 4, "Acme"), (1, 1332, 5, "box")],
    "price_benchmarks": [("_NAN_", "1", "C1:SUP", 1.304), ("_NAN_", "1", "C2:SUP", 2), ("_NAN_", "1", None, 1.1)],
    "hierarchy": [(11, NODE, 1), (12, NODE, 1)],
}

WANT = dict(
    period_label="WK 01/2025", period_id=202501, channel="GROC", retailer="Corner", store_group="C1:SUP", shop_id="S1", area="North",
    markets="M1: All, M2: ", shop_status="Open", samples="4, 12", sample_weight=1.25, record_type="VOLUMETRIC", signature=10,
    description_suffix="1l", code_group="G1", code_ref="C1", description=" Oat milk ", supergroup_id=3, supergroup_name="Drinks",
    module_id=7, module_name="Milks", tags=["LA", "LA"], item_id=1, item_type="T", item_name="Oat Milk", pnu="p", wtu="w", piece="6",
    brand="Acme", packaging="box", raw_price=2.5, fact_price=1.25, regular_price=3.01, mean_price=1.3, comments="", code_group_match="G2",
    code_suffix="x", conv_factor=2.0, modified_flag=0, sales=10.0, fact_sales=20.0, value=25.0, stock=None, purchase=None,
    factors="2.5, 10", min_mean_price=1.1, max_mean_price=2.0, expanded_sales=25.0, expanded_value=31.25,
)


def test_every_column_of_one_record(spark):
    catalog = PanelCatalog(spark, "unused").with_table("observations", observations(spark, [
        dict(slot1=10, slot2=25, slot5=3.005, conv_factor=2, code_group_match="G2", code_suffix="x"), dict(item_id=2, slot1=1, slot2=1)]))
    for name, rows in TABLES.items():
        if name == "products":
            rows = [(*r[:-1], [(k, Decimal(str(f))) for k, f in r[-1]]) for r in rows]
        catalog = catalog.with_table(name, table(spark, name, rows))
    request = dict(channels=["GROC"], grain="W", period_to=202501, periods_back=3, hierarchy_ids=[11, 12])
    for tags in (["LA"], spark.createDataFrame([("LA",), (None,), ("zz",)], "tag string")):
        rows = build_report(catalog, ReportRequest(tags=tags, **request)).data.collect()
        assert [r.asDict() for r in rows] == [{c: WANT[c] for c in REPORT_COLUMNS}]

"""Table promise checks on built tables with known violations, and on the stored tables."""

import datetime as dt
import tempfile

from pricepanel.operators.promises import promise_violations
from pricepanel.sources.catalog import PanelCatalog
from tests.helpers import table


def test_promises_hold_on_stored_tables(spark, sf_dir):
    bad = [tuple(r) for r in promise_violations(PanelCatalog(spark, sf_dir)).where("violations > 0").collect()]
    assert bad == []


def test_violations_are_counted(spark, sf_dir):
    day = dt.date(2025, 1, 1)
    cal = table(spark, "calendar", [(1, "W", "a", day, day), (1, "W", "a", day, day), (1, "W", "b", day, day), (2, "W", None, day, day)])
    shops = table(spark, "shops", [("S1", "GROC", "R", "T", "C", "A", "OPEN", None, "SCAN"), (None, "GROC", "R", "T", "C", "A", "OPEN", None, "SCAN")])
    folder = tempfile.mkdtemp(prefix="promises-")
    cal.write.parquet(f"{folder}/calendar.parquet")
    shops.write.parquet(f"{folder}/shops.parquet")
    base = PanelCatalog(spark, sf_dir)
    cat = base.with_table("calendar", PanelCatalog(spark, folder).calendar).with_table("shops", PanelCatalog(spark, folder).shops)
    got = {(r["table"], r["rule"], r["columns"]): r["violations"] for r in promise_violations(cat).collect()}
    assert got[("calendar", "filled", "period_label")] == 1
    assert got[("calendar", "key", "grain, period_id")] == 1
    assert got[("calendar", "no_repeats", "*")] == 1
    assert got[("shops", "filled", "shop_id")] == 1
    assert got[("shops", "key", "shop_id")] == 0

"""Reports and flags on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiosklake.plans import order_facts, reports
from kiosklake.plans.common import placed_orders
from kiosklake.plans.event_facts import valid_json


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a":1}', True), ('{"a":1} x', False), ('{"a":1,"a":2}', True), ("[1,2]", True), ("1,2", False), ("null", True), (' "x" ', True), ("{'a':1}", False),
        ('{"a":', False), ("x", False), ("", False), ("NaN", False), ("{}", True), ("1},{", False), ('{"a":1}{"b":2}', False), ("-1.5e3", True), (None, False),
    ],
)
def test_only_one_whole_value_is_valid_json(spark, text, valid):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(F.coalesce(valid_json("t"), F.lit(False))).first()[0] == valid


def test_sales_report_adds_up(spark, small):
    docs = placed_orders(spark.read.parquet(f"{small}/order_docs.parquet"), exclude_test=True).filter("businessDate between '2024-12-01' and '2025-03-31'")
    total = docs.agg(F.count("*"), F.sum("totals.total"), F.count("loyaltyUser.id"), F.sum(F.when(F.col("loyaltyUser.id").isNotNull(), F.col("totals.total")))).first()
    found = reports.sales_report(spark, small)
    assert tuple(found.agg(F.sum("orders"), F.sum("sales"), F.sum("loyaltyorders"), F.sum("loyaltysales")).first()) == tuple(total) and total[2] > 0
    assert all(r.meanticket == pytest.approx(float(r.sales) / r.orders) for r in found.collect())


def test_a_combo_is_upgraded_when_its_session_chose_a_size(spark):
    lines = spark.sql("""select * from values ('L', 'o1', 's1', 'item', false), ('L', 'o1', 's1', 'combo', false), ('L', 'o2', 's2', 'combo', true), ('L', 'o3', null, 'combo', false)
        t(locationid, transactionheaderid, ordersessionid, itemtype, customize)""")
    kind = "module string, category string, type string, instant string, token string"
    events = [("Kiosk", "insight", "ComboSizeSelected", "2025-01-01T10:00:00Z", "s1"), ("kiosk", "Item", "Selected", "2025-01-01T10:00:00Z", "s1"), ("kiosk", "insight", "ItemAddedToCart", "2025-01-01T10:00:07.5Z", "s1")]
    found = order_facts.item_fact(lines, order_facts.session_choices(spark.createDataFrame(events, kind))).collect()
    assert {(r.transactionheaderid, r.itemtype): (r.upgrade, r.asis, r.selecttocart and float(r.selecttocart)) for r in found} == {
        ("o1", "item"): (False, True, 7.5), ("o1", "combo"): (True, False, 7.5), ("o2", "combo"): (False, False, None), ("o3", "combo"): (False, True, None),
    }

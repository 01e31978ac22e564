"""Dimension refresh: rerunning with the same input changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from kiosklake.plans import features, loads, order_facts


def test_dimension_refresh_is_idempotent(spark, small, tmp_path):
    wh = str(tmp_path / "warehouse")
    first = {r.dimension: r.rowcount for r in loads.refresh_dimensions(spark, small, wh, "2025-04-01 00:00:00").collect()}
    assert len(first) == 10 and all(v > 0 for v in first.values())
    second = {r.dimension: r.rowcount for r in loads.refresh_dimensions(spark, small, wh, "2025-04-02 00:00:00").collect()}
    assert second == first
    kiosk = loads.read_latest(spark, f"{wh}/dim_kiosk")
    keys = sorted(r.id for r in kiosk.collect())
    assert keys == list(range(1, len(keys) + 1))
    # Nothing changed, so nothing carries the second run's stamp.
    assert kiosk.filter(F.col("updatedat") > F.lit("2025-04-01 12:00:00").cast("timestamp")).count() == 0


def test_rollback_writes_a_new_version(spark, tmp_path):
    path = str(tmp_path / "events")
    rows = spark.createDataFrame([("e1", "L1", 10), ("e2", "L1", 20), ("e3", "L2", 30)], "id string, location string, _ts long")
    loads.write_version(spark, rows, path)
    report = {r.location: (r.kept, r.removed) for r in loads.rollback_table(spark, path, 20).collect()}
    assert report == {"L1": (1, 1), "L2": (0, 1)}
    assert sorted(r.id for r in loads.read_latest(spark, path).collect()) == ["e1"]
    assert spark.read.parquet(f"{path}/v=0").count() == 3


def test_refunds_loaded_apart_from_their_payments_count(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/order_docs.parquet")
    warehouse = str(tmp_path / "warehouse")
    refund = docs["type"] != "order-placed"
    for batch in (docs.filter(refund & (docs["_ts"] % 2 == 0)), docs.filter(~refund), docs.filter(refund & (docs["_ts"] % 2 == 1)), docs):
        loads.store_order_facts(spark, batch, warehouse)
    found = {(r.locationid, r.orderid): r.refunds for r in loads.stored_refund_status(spark, warehouse).collect()}
    assert found and found == {(r.locationid, r.orderid): r.refunds for r in order_facts.refund_status(docs).collect()}


def test_an_interrupted_version_is_skipped_and_its_number_not_reused(spark, tmp_path):
    path = str(tmp_path / "state")
    loads.write_version(spark, spark.range(1), path)
    (tmp_path / "state" / "v=1").mkdir()
    assert loads.read_latest(spark, path).count() == 1
    loads.write_version(spark, spark.range(5), path)
    assert loads.read_latest(spark, path).count() == 5 and (tmp_path / "state" / "v=2").exists()


def test_restating_keeps_rows_without_a_date(spark):
    old = spark.sql("select * from values (1, date'2025-01-01'), (2, date'2025-01-02'), (3, null) t(id, day)")
    fresh = spark.sql("select * from values (1, date'2025-01-01'), (4, date'2025-01-02'), (3, null), (5, date'2025-01-03') t(id, day)")
    assert sorted(r.id for r in features.refresh_from_date(old, fresh, "day").collect()) == [1, 3, 4, 5]


def test_split_and_repeated_loads_store_the_same_lines_and_recommendations(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/order_docs.parquet")
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    loads.store_order_facts(spark, docs, whole)
    for part in (docs.filter("_ts % 2 = 1"), docs.filter("_ts % 2 = 0"), docs):
        loads.store_order_facts(spark, part, split)
    found = [sorted(map(str, loads.stored_recommendations(spark, w).collect())) for w in (whole, split)]
    assert found[0] and found[0] == found[1]
    lines = [loads.stored_orders(spark, w, "transaction_item") for w in (whole, split)]
    assert {r.itemtype for r in lines[0].select("itemtype").distinct().collect()} == {"item", "combo", "combocomponent"}
    assert lines[0].exceptAll(lines[1]).isEmpty() and lines[1].exceptAll(lines[0]).isEmpty()


def test_a_converted_recommendation_stays_as_it_is(spark):
    versions = spark.sql("""select 'L' locationid, 'o' transactionheaderid, p recommendationid, t arrived, o offereditems, s selecteditems from values
        ('a', 1, array('x'), null), ('a', 2, array('y'), array('x')), ('a', 3, array('x'), array()),
        ('b', 1, array('x'), array()), ('b', 2, array('z'), null) v(p, t, o, s)""")
    found = {r.recommendationid: (r.offereditems, r.selecteditems, r.isconverted) for r in order_facts.settled_recommendations(versions).collect()}
    assert found == {"a": (["x"], ["x"], True), "b": (["x"], None, False)}


def test_training_sets_are_exported_for_every_organization_and_week(spark, medium, tmp_path):
    report = loads.export_training_sets(spark, medium, str(tmp_path / "export")).collect()
    links = spark.read.parquet(f"{medium}/org_links.parquet").filter("organizationtype = 0").select("organizationid", "locationid").distinct()
    owners = {r.organizationid for r in links.collect()}
    assert len(owners) > 1 and len(loads.TRAINING_SETS) == 10 and sum(loads.TRAINING_SETS.values()) == 7
    for name, weekly in loads.TRAINING_SETS.items():
        rows = [r for r in report if r.dataset == name and r.rows]
        # The weather table covers one organisation only.
        assert name == "ml_weather" or {r.organizationid for r in rows} >= owners, name
        assert not weekly or len({(r.yyyy, r.ww) for r in rows}) > 10, name
        stored = spark.read.parquet(str(tmp_path / "export" / name))
        assert stored.count() == sum(r.rows for r in rows)
        if name != "customer_profiles":
            assert stored.filter("organizationid is not null").join(links, ["organizationid", "locationid"], "left_anti").isEmpty(), name
    items = spark.read.parquet(str(tmp_path / "export" / "ml_transactions"))
    assert items.count() == features.ml_transactions(spark, medium).count()
    profiles = spark.read.parquet(str(tmp_path / "export" / "customer_profiles")).selectExpr("organizationid", "explode(locationfavourites.locationid) locationid")
    assert profiles.join(links, ["organizationid", "locationid"], "left_anti").isEmpty()

"""Keyed selection, merges and load state on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiosklake.operators import merge, quality
from kiosklake.operators.keys import assign_keys, insert_missing, latest_per_key


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_latest_per_key_is_idempotent(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "y"), ("b", None, "z"), ("b", 2, "w"), (None, 5, "n")],
        "k string, ts int, v string",
    )
    once = latest_per_key(df, ["k"], [F.col("ts").desc_nulls_last(), F.col("v").asc()])
    assert rows(once) == [(None, 5, "n"), ("a", 3, "y"), ("b", 2, "w")]
    twice = latest_per_key(once, ["k"], [F.col("ts").desc_nulls_last(), F.col("v").asc()])
    assert rows(twice) == rows(once)


def test_insert_missing_twice_appends_nothing(spark):
    target = spark.createDataFrame([("1", "L1"), ("2", None)], "id string, loc string")
    delta = spark.createDataFrame([("1", "L1"), ("2", None), ("3", "L1"), ("1", "L2")], "id string, loc string")
    new = insert_missing(target, delta, ["id", "loc"])
    assert rows(new) == [("1", "L2"), ("3", "L1")]
    again = insert_missing(target.unionByName(new), delta, ["id", "loc"])
    assert again.count() == 0


def test_assign_keys_dense_and_ordered(spark):
    import datetime as dt

    data = [(f"k{i:03d}", dt.datetime(2024, 1, 1 + i % 5) if i % 7 else None) for i in range(40)]
    df = spark.createDataFrame(data, "k string, t timestamp").repartition(5)
    order = [F.col("t").asc_nulls_last(), F.col("k").asc()]
    keyed = assign_keys(df, 10, order, "key").collect()
    keys = sorted(r.key for r in keyed)
    assert keys == list(range(11, 51))
    expected = sorted(data, key=lambda x: (x[1] is None, x[1] or dt.datetime.min, x[0]))
    by_key = {r.key: r.k for r in keyed}
    assert [by_key[11 + i] for i in range(40)] == [k for k, _ in expected]


def test_scd1_merge_cases(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", None), ("c", "z", 3), ("d", "w", 4)], "k string, name string, p int")
    stage = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", "z", None), ("e", "v", 5)], "k string, name string, p int")
    out = {r.k: (r.name, r.p, r.action) for r in merge.scd1_merge(target, stage, ["k"], ["name", "p"]).collect()}
    assert out == {
        "a": ("x", 1, "unchanged"),
        "b": ("y", 2, "update"),
        "c": ("z", None, "update"),
        "d": ("w", 4, "kept"),
        "e": ("v", 5, "insert"),
    }
    # The same batch merged twice changes nothing the second time.
    merged = merge.scd1_merge(target, stage, ["k"], ["name", "p"]).drop("action")
    again = merge.scd1_merge(merged, stage, ["k"], ["name", "p"])
    assert {r.action for r in again.filter(F.col("k").isin("a", "b", "c", "e")).collect()} == {"unchanged"}


def test_scd1_merge_stamps(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([("a", 1, t0, t0), ("b", 2, t0, t0)], "k string, p int, ins timestamp, upd timestamp")
    stage = spark.createDataFrame([("a", 9), ("b", 2), ("c", 3)], "k string, p int")
    now = F.lit("2025-01-01 00:00:00").cast("timestamp")
    out = {r.k: r for r in merge.scd1_merge(target, stage, ["k"], ["p"], as_of=now, stamps=("ins", "upd")).collect()}
    assert out["a"].ins == t0 and out["a"].upd == dt.datetime(2025, 1, 1)
    assert out["b"].ins == t0 and out["b"].upd == t0
    assert out["c"].ins == dt.datetime(2025, 1, 1)


def test_upsert_policies(spark):
    target = spark.createDataFrame([("a", 1, None, "x", 5), ("b", 2, 7, None, 9)], "k string, total int, guests int, label string, ts int")
    incoming = spark.createDataFrame([("a", 3, 4, "y", 2), ("c", 5, None, None, 1), ("b", None, None, "z", 10)], "k string, total int, guests int, label string, ts int")
    pol = {"total": merge.OVERWRITE, "guests": merge.PREFER_INCOMING, "label": merge.KEEP_EXISTING, "ts": merge.GREATEST}
    out = {r.k: tuple(r)[1:] for r in merge.upsert(target, incoming, ["k"], pol).collect()}
    assert out == {"a": (3, 4, "x", 5, True), "b": (None, 7, "z", 10, True), "c": (5, None, None, 1, False)}


def test_change_log(spark):
    before = spark.createDataFrame([("k1", "a", 1), ("k2", "b", None), ("k3", "c", 3)], "id string, name string, mode int")
    after = spark.createDataFrame([("k1", "a", 1), ("k2", "b", 2), ("k4", "d", 4)], "id string, name string, mode int")
    out = {r.id: r for r in merge.change_log(before, after, ["id"], ["name", "mode"]).collect()}
    assert set(out) == {"k2", "k3"}
    assert out["k2"].operation == "UPDATE" and out["k2"].oldrow == '{"name":"b","mode":null}' and out["k2"].newrow == '{"name":"b","mode":2}'
    assert out["k3"].operation == "DELETE" and out["k3"].newrow is None and out["k3"].actor == "system"


def test_duplicate_report_counts_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    r = quality.duplicate_report(df, ["k"], "t").first()
    assert (r.duplicatekeys, r.surplusrows, r.worstcopies) == (2, 3, 3)
    r1 = quality.duplicate_report(spark.createDataFrame([("x",)], "k string"), ["k"], "t").first()
    assert (r1.duplicatekeys, r1.surplusrows, r1.worstcopies) == (0, 0, 1)


def test_merges_match_null_key_parts(spark):
    target = spark.createDataFrame([("a", None, 1), ("b", "x", None)], "k string, d string, v int")
    incoming = spark.createDataFrame([("a", None, 5), ("b", "x", 7), ("c", None, 9)], "k string, d string, v int")
    filled = merge.fill_missing(target, incoming, ["k", "d"], ["v"])
    assert rows(filled) == [("a", None, 1), ("b", "x", 7), ("c", None, 9)]
    merged = merge.scd1_merge(target, incoming, ["k", "d"], ["v"])
    assert sorted(r.action for r in merged.collect()) == ["insert", "update", "update"]


def test_names_keep_their_keys_and_new_ones_get_the_next(spark, tmp_path):
    from kiosklake.plans.stored_facts import lasting_keys

    def named(*found):
        return spark.createDataFrame(found, "element string, sourceelementid string")

    path = str(tmp_path / "names")
    first = {tuple(r)[:2]: r.elementkey for r in lasting_keys(spark, path, named(("Menu", "1"), ("Add", None)), "elementkey").collect()}
    assert sorted(first.values()) == [1, 2]
    second = {tuple(r)[:2]: r.elementkey for r in lasting_keys(spark, path, named(("Add", None), ("add", "1"), ("Menu", "2"), ("Menu", "2")), "elementkey").collect()}
    assert first.items() < second.items() and sorted(second.values()) == [1, 2, 3, 4]
    assert lasting_keys(spark, path, named(("Menu", "1")), "elementkey").count() == 4


def test_replace_scope_swaps_only_the_organisation(spark):
    from kiosklake.plans.incremental import replace_scope

    links = spark.createDataFrame([("org-a", "loc-1", 0), ("org-a", "loc-2", 0), ("org-b", "loc-3", 0), ("org-b", "loc-1", 1)], "organizationid string, locationid string, organizationtype int")
    target = spark.createDataFrame([("loc-1", 1), ("loc-2", 2), ("loc-3", 3)], "locationid string, n int")
    fresh = spark.createDataFrame([("loc-1", 10), ("loc-3", 30), ("loc-9", 90)], "locationid string, n int")
    got = rows(replace_scope(target, fresh, links, "org-a"))
    assert got == [("loc-1", 10, True), ("loc-3", 3, False)]
    by_location = rows(replace_scope(target, fresh, links, "loc-3"))
    assert by_location == [("loc-1", 1, False), ("loc-2", 2, False), ("loc-3", 30, True)]

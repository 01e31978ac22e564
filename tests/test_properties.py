"""Load properties: split loads equal one load, row order does not matter."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kiosklake.operators.keys import latest_per_key
from kiosklake.streaming.streams import batch_milestones, settle_milestones

EVENT_DDL = "location string, token string, device string, module string, category string, type string, instant string, folder string"


def made_up_events():
    # Made-up kiosk events across three landing folders, with NULL devices,
    # blank tokens and a session whose milestones span folders.
    rows = []
    for i in range(60):
        folder = f"2025/01/01/{10 + i % 3:02d}"
        token = "" if i % 17 == 0 else f"t{i % 5}"
        device = None if i % 4 == 0 else f"ksk-{i % 2}"
        cat, typ = [("Session", "Started"), ("checkout", "viewed"), ("Order", "PaidInFull"), ("session", "closed")][i % 4]
        rows.append(("L1", token, device, "kiosk", cat, typ, f"2025-01-01T{10 + i % 3:02d}:{i % 60:02d}:00.{i:03d}Z", folder))
    return rows


def merged_in_batches(spark, rows, groups):
    stored = None
    for group in groups:
        part = spark.createDataFrame([r for r in rows if r[-1] in group], EVENT_DDL)
        incoming = batch_milestones(part, F.col("folder"))
        stored = incoming if stored is None else settle_milestones(stored.unionByName(incoming))
    return stored


def as_set(df):
    return {tuple(r) for r in df.select("location", "token", "device", "sessionstart", "checkoutstart", "paymentend", "orderend").collect()}


def test_split_loads_equal_one_load(spark):
    rows = made_up_events()
    folders = sorted({r[-1] for r in rows})
    once = merged_in_batches(spark, rows, [set(folders)])
    by_folder = merged_in_batches(spark, rows, [{f} for f in folders])
    reversed_order = merged_in_batches(spark, rows, [{f} for f in reversed(folders)])
    replayed = merged_in_batches(spark, rows, [{folders[0]}, {folders[0], folders[1]}, {folders[2]}, {folders[1]}])
    assert as_set(once) == as_set(by_folder) == as_set(reversed_order) == as_set(replayed)


def test_latest_per_key_ignores_row_order(spark):
    rows = [(f"k{i % 7}", i % 11, f"v{i}") for i in range(80)] + [("k1", 10, "v-copy")] * 3
    order = [F.col("ts").desc(), F.col("v").asc()]
    base = {tuple(r) for r in latest_per_key(spark.createDataFrame(rows, "k string, ts int, v string"), ["k"], order).collect()}
    for seed in (1, 2):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k string, ts int, v string").repartition(5)
        assert {tuple(r) for r in latest_per_key(df, ["k"], order).collect()} == base


def test_approx_sessions_within_five_percent(spark, medium):
    from kiosklake.functions.columns import is_blank
    from kiosklake.functions.times import iso_utc
    from kiosklake.plans.reports import approx_daily_sessions
    from kiosklake.sources.tables import Tables

    ev = Tables(spark, medium).kiosk_events().filter((F.lower("module") == "kiosk") & ~is_blank("token")).withColumn("t", iso_utc("instant"))
    exact = {
        (r.location, r.date): r.n
        for r in ev.filter(F.col("t").isNotNull()).groupBy("location", F.to_date("t").alias("date")).agg(F.countDistinct("token").alias("n")).collect()
    }
    approx = {(r.location, r.date): r.sessions for r in approx_daily_sessions(spark, medium).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

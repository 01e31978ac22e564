"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from kiosklake.functions import text, times


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_iso_parsing_truncates_and_ignores_offsets(spark):
    rows = one_col(
        spark,
        [
            "2024-12-06T21:08:14.5138849Z",
            "2025-01-21T18:48:09",
            "2025-02-28T16:44:49.9+00:00",
            "2025-02-28T16:44:49.12Z",
            "infinity",
            "2025-02-30T01:00:00Z",
            None,
        ],
    ).select(times.iso_ntz("s").alias("t")).collect()
    got = [r.t for r in rows]
    assert got == [
        dt.datetime(2024, 12, 6, 21, 8, 14, 513000),
        dt.datetime(2025, 1, 21, 18, 48, 9),
        dt.datetime(2025, 2, 28, 16, 44, 49, 900000),
        dt.datetime(2025, 2, 28, 16, 44, 49, 120000),
        None,
        None,
        None,
    ]


def test_iso_utc_is_an_instant(spark):
    r = one_col(spark, ["2025-01-01T05:06:07.1239Z"]).select(F.unix_micros(times.iso_utc("s")).alias("u")).first()
    assert r.u == int(dt.datetime(2025, 1, 1, 5, 6, 7, 123000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_us_ampm_text(spark):
    rows = one_col(spark, ["1/5/2025 1:02:03 PM", "12/31/2024 12:00:00 AM", "bad"]).select(times.us_ampm_utc("s").cast("timestamp_ntz").alias("t")).collect()
    assert [r.t for r in rows] == [dt.datetime(2025, 1, 5, 13, 2, 3), dt.datetime(2024, 12, 31, 0, 0, 0), None]


def test_local_time_follows_daylight_saving(spark):
    df = spark.createDataFrame([("2025-03-09T06:30:00Z", "America/New_York"), ("2025-03-09T07:30:00Z", "America/New_York")], "s string, z string")
    rows = df.select(times.to_local(times.iso_ntz("s"), F.col("z")).alias("t")).collect()
    assert [r.t for r in rows] == [dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30)]


def test_unknown_or_blank_zone_falls_back(spark):
    df = spark.createDataFrame([("a", "America/Chicago"), ("b", ""), ("c", None), ("d", "Mars/Base")], "k string, tz string")
    got = {r.k: r.zone for r in times.with_zone(df, "tz").collect()}
    assert got == {"a": "America/Chicago", "b": "America/New_York", "c": "America/New_York", "d": "America/New_York"}


def test_date_id_and_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 23, 59),)], "t timestamp_ntz")
    r = df.select(
        times.date_id("t").alias("id"),
        times.calendar_week(F.to_date("t")).alias("week"),
        times.sunday_weekday(F.to_date("t")).alias("wd"),
        times.iso_year(F.to_date("t")).alias("iy"),
        F.weekofyear("t").alias("iw"),
    ).first()
    assert r.id == 2024123023
    assert r.wd == 1  # a Monday
    assert (r.iy, r.iw) == (2025, 1)
    days = (dt.date(2024, 12, 30) - dt.date(2023, 1, 1)).days
    assert r.week == (days // 7) % 52 + 1


def test_daypart_edges(spark):
    hours = list(range(24)) + [None]
    rows = spark.createDataFrame([(h,) for h in hours], "h int").select(
        "h", times.preference_daypart("h").alias("p"), times.sales_daypart("h").alias("s"), times.calendar_daypart("h").alias("c")
    ).collect()
    got = {r.h: (r.p, r.s, r.c) for r in rows}
    assert got[5] == ("Late Night", "Overnight_0_5", "Breakfast")
    assert got[6] == ("Breakfast", "Breakfast_6_9", "Breakfast")
    assert got[10] == ("Breakfast", "Lunch_10_13", "Breakfast")
    assert got[11] == ("Lunch", "Lunch_10_13", "Breakfast")
    assert got[14] == ("Afternoon/Snack", "Afternoon_Snack_14_15", "Lunch")
    assert got[17] == ("Dinner", "Dinner_16_21", "Dinner")
    assert got[21] == ("Late Night", "Dinner_16_21", "Dinner")
    assert got[22] == ("Late Night", "Late_Night_22_23", "Dinner")
    assert got[None] == (None, None, None)


def test_uuid5_equals_python(spark):
    names = ["loc-1:burger", "loc-ä:crème brûlée", ""]
    rows = one_col(spark, names).select("s", text.uuid5("s").alias("u")).collect()
    for r in rows:
        assert r.u == str(uuid.uuid5(uuid.NAMESPACE_DNS, r.s))


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_name_normalisation_and_score(spark):
    df = one_col(spark, ["  Chicken 6pc!! ", "12 oz Cola", "Slaw", "coleslaw", "No Onion", "Fries, Large", ""])
    rows = df.select("s", text.normalize_name("s").alias("n"), text.token_sort(text.normalize_name("s")).alias("k")).collect()
    got = {r.s: (r.n, r.k) for r in rows}
    assert got["  Chicken 6pc!! "] == ("chicken 6 piece", "6 chicken piece")
    assert got["12 oz Cola"] == ("12 ounce cola", "12 cola ounce")
    assert got["Slaw"] == ("coleslaw", "coleslaw")
    assert got["No Onion"][0] == "no onion"
    assert got["Fries, Large"][1] == "fries large"
    assert got[""] == ("", "")
    pairs = spark.createDataFrame([("fries large", "large fries"), ("cola", "colas"), ("ab", "cb")], "a string, b string")
    for r in pairs.select("a", "b", text.token_sort_ratio("a", "b").alias("s")).collect():
        expect = 100 if r.a == r.b else round(100 * (1 - _lev(r.a, r.b) / (len(r.a) + len(r.b))), 2)
        assert r.s == Decimal(str(expect)).quantize(Decimal("0.01"))


def test_trigram_similarity(spark):
    df = spark.createDataFrame([("cheese burger", "burger")], "a string, b string")
    r = df.select(text.word_trigrams("a").alias("ta"), text.word_trigrams("b").alias("tb")).select(
        "ta", "tb", text.trigram_similarity("ta", "tb").alias("s")
    ).first()

    def grams(s):
        out = set()
        for w in s.split():
            p = "  " + w + " "
            out |= {p[i : i + 3] for i in range(len(p) - 2)}
        return out

    assert set(r.ta) == grams("cheese burger")
    ga, gb = grams("cheese burger"), grams("burger")
    assert abs(r.s - len(ga & gb) / len(ga | gb)) < 1e-12


def test_array_to_text_title_cases_words(spark):
    df = one_col(spark, ['["gluten-free bun","EXTRA cheese"]', '["1st choice"]', "[]", "not json", None])
    got = [r.t for r in df.select(text.array_to_text("s").alias("t")).collect()]
    assert got == ["Gluten-Free Bun, Extra Cheese", "1st Choice", "", None, None]


def test_upsell_labels(spark):
    df = one_col(spark, ["item", "AI_Item", "ai-order", "Order ", "other", None])
    got = [(r.l, r.t) for r in df.select(text.upsell_level("s").alias("l"), text.upsell_type("s").alias("t")).collect()]
    assert got == [("item", "Item"), ("aiitem", "AI-Item"), ("aiorder", "AI-Order"), ("order", "Order"), (None, None), (None, None)]


def test_calendar_and_prior_year(spark):
    from kiosklake.plans.dimensions import calendar, prior_year_calendar

    cal = calendar(spark, "2023-01-01 00:00:00", "2025-01-06 23:00:00")
    assert cal.count() == (365 + 366 + 6) * 24
    r = cal.filter(F.col("dateid") == 2024123023).first()
    assert (r.weekday, r.isoweek, r.quarter, r.daypart) == (1, 1, 4, "Dinner")
    pairs = prior_year_calendar(cal, 2024)
    match = pairs.filter(F.col("dateid") == 2024061512).first()
    assert match.prioryeardateid is not None
    prior = cal.filter(F.col("dateid") == match.prioryeardateid).first()
    now = cal.filter(F.col("dateid") == 2024061512).first()
    assert (prior.week, prior.weekday, prior.hour, prior.year) == (now.week, now.weekday, now.hour, 2023)


def test_decode_codes(spark):
    from kiosklake.functions.codes import CHANNELS, decode

    got = [r.l for r in spark.createDataFrame([(0,), (2,), (7,), (None,)], "c int").select(decode("c", CHANNELS).alias("l")).collect()]
    assert got == ["Kiosk", "External", None, None]


def test_plain_ai_is_an_ai_order(spark):
    from kiosklake.functions.text import upsell_type

    assert [r.l for r in one_col(spark, ["ai", "AI-Item", "x", None]).select(upsell_type("s").alias("l")).collect()] == ["AI-Order", "AI-Item", None, None]

"""Fuzzy matching against a brute-force comparison of every name pair."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kiosklake.plans.matching import best_name_match_from, match_modifiers_to_items_from


def norm(s: str) -> str:
    s = s.strip().lower()
    s = re.sub(r"[^\w\s]", " ", s)
    s = re.sub(r"(?<!\w)(\d+)pc(?!\w)", r"\1 piece", s)
    s = re.sub(r"(?<!\w)oz(?!\w)", "ounce", s)
    s = re.sub(r"(?<!\w)slaw(?!\w)", "coleslaw", s)
    return re.sub(r"\s+", " ", s).strip()


def key(s: str) -> str:
    n = norm(s)
    return " ".join(sorted(n.split(" "))) if n else ""


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def score(a: str, b: str) -> Decimal:
    if a == b:
        return Decimal("100.00")
    raw = Decimal(100) * (1 - Decimal(lev(a, b)) / Decimal(len(a) + len(b)))
    return raw.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force(mods: list[tuple[str, str]], items: list[tuple[str, str]]) -> dict:
    out = {}
    for cat, m in set(mods):
        n = norm(m)
        if not n or n.startswith("no "):
            continue
        best = None
        for icat, it in sorted(set(items)):
            if icat != cat:
                continue
            s = score(key(m), key(it))
            if s >= 70 and (best is None or s > best[1] or (s == best[1] and it < best[0])):
                best = (it, s)
        if best:
            out[(cat, m)] = best
    return out


def run(spark, mods, items):
    m = spark.createDataFrame(mods, "catalogid string, modifiername string")
    i = spark.createDataFrame(items, "catalogid string, menuitemname string")
    return {(r.catalogid, r.modifiername): (r.itemname, r.score) for r in best_name_match_from(m, i).collect()}


def test_best_match_equals_brute_force_on_edge_names(spark):
    # Made-up menu and modifier names covering the normalisation rules.
    items = [
        ("c1", "Chicken 6 Piece"),
        ("c1", "Cole Slaw Large"),
        ("c1", "Coleslaw"),
        ("c1", "Large Fries"),
        ("c1", "Sweet Tea 12 Ounce"),
        ("c1", "cb"),
        ("c1", ""),
        ("c2", "Onion Rings"),
        ("c2", "Fries Large"),
    ]
    mods = [
        ("c1", "6pc Chicken"),
        ("c1", "Slaw"),
        ("c1", "Fries, Large"),
        ("c1", "Sweet tea 12oz"),
        ("c1", "12 oz sweet tea"),
        ("c1", "ab"),
        ("c1", "No Onion"),
        ("c1", "   "),
        ("c1", "Fry Lrg"),
        ("c2", "Onion Ring"),
        ("c2", "no onion"),
        ("c2", "xyz"),
    ]
    assert run(spark, mods, items) == brute_force(mods, items)


def test_best_match_equals_brute_force_on_tables(spark, small):
    mods = pq.read_table(os.path.join(small, "modifier_entries.parquet"), columns=["catalogid", "modifiername"]).to_pylist()
    items = pq.read_table(os.path.join(small, "menu_entries.parquet"), columns=["catalogid", "menuitemname"]).to_pylist()
    mods = [(r["catalogid"], r["modifiername"]) for r in mods if r["modifiername"] is not None]
    items = [(r["catalogid"], r["menuitemname"]) for r in items]
    assert run(spark, mods, items) == brute_force(mods, items)


def test_nearest_items_ranked_and_tiered(spark):
    # Made-up catalog rows.
    mods = spark.createDataFrame(
        [
            ("m1", "Large Fries", "g1", "Sides", "c1", "i0", 0, 1, False, Decimal("1.500"), True),
            ("m2", "No Onion", "g2", "Toppings", "c1", "i0", 0, 1, False, Decimal("0.000"), True),
            ("m3", "Mild Level", "g3", "Spice Level", "c1", "i0", 0, 1, False, Decimal("0.000"), True),
            ("m4", "Coke Small", "g1", "Sides", "c1", "i0", 0, 1, False, Decimal("1.000"), False),
        ],
        "modifierid string, modifiername string, modifiergroupid string, modifiergroupname string, catalogid string, menuitemid string, "
        "min_selection int, max_selection int, isdefault boolean, price decimal(12,3), isactive boolean",
    ).withColumn("mapping_modified_on", F.lit("2025-01-01").cast("timestamp"))
    menu = spark.createDataFrame(
        [("i1", "c1", "Fries Large", 250), ("i2", "c1", "Fries Small", 200), ("i3", "c1", "Onion Rings", 300)],
        "menuitemid string, catalogid string, menuitemname string, pricecents long",
    ).withColumn("mapping_modified_on", F.lit("2025-01-01").cast("timestamp"))
    out = {r.modifierid: r for r in match_modifiers_to_items_from(mods, menu).collect()}
    assert set(out) == {"m1"}
    r = out["m1"]
    assert (r.menuitemid, r.score, r.tier, r.direction, r.sizeflag) == ("i1", Decimal("100.00"), "high", "overlap", True)
    assert r.pricedifference == Decimal("-1.000")

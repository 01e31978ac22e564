"""Stored facts: appends read only their days, merged tables do not depend on how loads were split."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kiosklake.operators import merge
from kiosklake.plans import event_facts, features, incremental, loads, order_facts, stored_facts
from kiosklake.plans.common import placed_orders
from kiosklake.sources.stored import MergedTable, insert_by_day, newest, replace_partitions


def bag(df, *columns):
    return sorted(str(tuple(r)) for r in (df.select(*columns) if columns else df).collect())


def files(path) -> dict[str, float]:
    return {str(f): f.stat().st_mtime for f in Path(path).rglob("*.parquet")}


def test_an_append_reads_only_the_days_of_its_batch(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "facts")
    day = dt.date(2025, 1, 1)
    rows = spark.createDataFrame([(i, None if i % 4 == 3 else day + dt.timedelta(i % 4), "x") for i in range(12)], "id int, day date, v string")
    assert insert_by_day(spark, rows, path, ["id"], "day") == 12
    assert insert_by_day(spark, rows, path, ["id"], "day") == 0
    # A file of another day that nobody can read shows that the append leaves it alone.
    for file in (tmp_path / "facts" / "day=2025-01-03").glob("*.parquet"):
        file.write_bytes(b"not a table; made up for the test")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    batch = spark.createDataFrame([(0, day, "again"), (50, day, "new"), (3, None, "again"), (51, None, "new")], "id int, day date, v string")
    assert insert_by_day(spark, batch, path, ["id"], "day") == 2
    assert spark.read.parquet(path).filter(F.col("day") == day).count() == 4


def test_merged_tables_do_not_depend_on_order_repeats_or_compaction(spark, tmp_path):
    rows = [("a", 1, "x"), ("a", 3, "z"), ("a", 2, "y"), ("b", 5, None), (None, 1, "n")]
    keep = newest(["k"], F.col("t").desc())
    results = set()
    for number, order in enumerate(itertools.islice(itertools.permutations(rows), 0, None, 40)):
        table = MergedTable(spark, str(tmp_path / f"t{number}"), keep)
        for i, row in enumerate([*order, order[0]]):
            table.add(spark.createDataFrame([row], "k string, t int, v string"))
            if i == 3:
                assert table.compact(4) and not table.compact(1)
        results.add(tuple(bag(table.read())))
    assert results == {tuple(sorted(str(r) for r in [("a", 3, "z"), ("b", 5, None), (None, 1, "n")]))}


def test_an_interrupted_delta_or_base_is_passed_over(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), newest(["k"], F.col("t").desc()))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.createDataFrame([("a", 1)], "k string, t int"))
    for folder in ("delta=1", "base=0"):
        (tmp_path / "t" / folder).mkdir()
    table.add(spark.createDataFrame([("a", 2)], "k string, t int"))
    assert bag(table.read()) == ["('a', 2)"] and (tmp_path / "t" / "delta=2").exists()


def test_replacing_partitions_leaves_other_files_untouched(spark, tmp_path):
    path = str(tmp_path / "weeks")
    replace_partitions(spark.createDataFrame([(1, 5, "old"), (2, 5, "old"), (3, 6, "old")], "id int, week int, v string"), path, ["week"])
    other = files(tmp_path / "weeks" / "week=6")
    replace_partitions(spark.createDataFrame([(1, 5, "new")], "id int, week int, v string"), path, ["week"])
    assert files(tmp_path / "weeks" / "week=6") == other
    assert bag(spark.read.parquet(path), "id", "v") == ["(1, 'new')", "(3, 'old')"]


def test_a_guard_refuses_updates_row_by_row(spark):
    stored = spark.createDataFrame([(1, "2", "good"), (2, "1", "open"), (3, None, None)], "id int, status string, answer string")
    batch = spark.createDataFrame([(1, "1", "changed"), (2, "2", "done"), (3, "1", "x"), (4, "2", "new")], "id int, status string, answer string")
    policies = {"status": merge.OVERWRITE, "answer": merge.OVERWRITE}
    found = merge.upsert(stored, batch, ["id"], policies, keep=F.col("status") == "2")
    assert bag(found, "id", "status", "answer") == ["(1, '2', 'good')", "(2, '2', 'done')", "(3, '1', 'x')", "(4, '2', 'new')"]


@pytest.fixture(scope="module")
def order_docs(spark, small):
    return spark.read.parquet(f"{small}/order_docs.parquet")


def test_order_loads_in_any_portions_store_the_same_facts(spark, order_docs, tmp_path):
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    loads.store_order_facts(spark, order_docs, whole)
    for part in (order_docs.filter("_ts % 3 = 1"), order_docs.filter("_ts % 3 <> 1"), order_docs.filter("_ts % 3 = 1")):
        loads.store_order_facts(spark, part, split)
    for fact in loads.order_tables(spark, whole):
        found = [bag(loads.stored_orders(spark, wh, fact)) for wh in (whole, split)]
        assert found[0] and found[0] == found[1], fact
    assert bag(loads.payment_status(spark, whole)) == bag(loads.payment_status(spark, split))
    assert bag(loads.stored_orders(spark, split, "transaction_header").drop("arrived")) == bag(order_facts.header_fact(order_docs))


def test_lines_that_a_later_version_lacks_are_gone(spark, order_docs, tmp_path):
    wh = str(tmp_path / "wh")
    doc = placed_orders(order_docs).filter("size(items) > 1").orderBy("id").limit(1)
    loads.store_order_facts(spark, doc, wh)
    lines = loads.stored_orders(spark, wh, "transaction_item")
    assert lines.filter("itemtype = 'item'").count() > 1
    first = doc.withColumns({"items": F.slice("items", 1, 1), "combos": F.lit(None).cast(doc.schema["combos"].dataType), "_ts": F.col("_ts") + 10})
    loads.store_order_facts(spark, first, wh)
    assert loads.stored_orders(spark, wh, "transaction_item").count() == 1
    loads.store_order_facts(spark, first.withColumns({"items": F.lit(None).cast(doc.schema["items"].dataType), "_ts": F.col("_ts") + 10}), wh)
    assert loads.stored_orders(spark, wh, "transaction_item").count() == 0
    assert loads.stored_orders(spark, wh, "transaction_item_modifier").count() == 0
    assert loads.stored_orders(spark, wh, "transaction_header").count() == 1


def test_event_loads_in_any_portions_store_the_same_facts(spark, small, tmp_path):
    events, links, kiosks = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("kiosk_events", "org_links", "kiosks"))
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    added = loads.store_event_facts(spark, events, whole, links, kiosks)
    parts = [loads.store_event_facts(spark, part, split, links, kiosks) for part in (events.filter("_ts % 2 = 1"), events.filter("_ts % 2 = 0"), events)]
    assert added == sum(parts) and parts[2] == 0
    assert bag(loads.stored_order_timing(spark, split)) == bag(event_facts.order_timing_from(events.filter("lower(trim(application)) = 'nge'")))
    for read in (loads.stored_order_timing, lambda s, w: loads.stored_aborted_orders(s, w)[0], lambda s, w: loads.stored_aborted_orders(s, w)[1]):
        assert bag(read(spark, whole)) == bag(read(spark, split))
    headers = loads.stored_aborted_orders(spark, split)[0]
    assert headers.count() == headers.select("location", "token").distinct().count() > 0
    use = [stored_facts.element_use(spark, wh) for wh in (whole, split)]
    assert bag(use[0].drop("viewkey", "elementkey")) == bag(use[1].drop("viewkey", "elementkey"))


def test_view_and_element_keys_never_change(spark, small, tmp_path):
    events, wh = spark.read.parquet(f"{small}/kiosk_events.parquet"), str(tmp_path)
    stored_facts.load_behaviour(spark, wh, events.filter("_ts % 5 = 1"))
    before = {name: set(bag(spark.read.parquet(f"{wh}/dim_{name}"))) for name in ("view", "element")}
    stored_facts.load_behaviour(spark, wh, events)
    for name, rows in before.items():
        table = spark.read.parquet(f"{wh}/dim_{name}")
        assert rows and rows <= set(bag(table))
        names = [c for c in table.columns if not c.endswith("key")]
        assert table.count() == table.select(*names).distinct().count() == table.select(f"{name}key").distinct().count()
    stored = stored_facts.behaviour(spark, wh).read()
    assert stored.filter("(view is null) <> (viewkey is null) or (element is null) <> (elementkey is null)").isEmpty()
    fact = event_facts.user_behaviour_fact(events)
    assert bag(stored, *fact.columns) == bag(fact)


def test_answered_surveys_never_change(spark, tmp_path):
    def at(day):
        return dt.datetime(2025, 1, day)

    kind = "surveytransid long, locationid string, orderid string, surveyid string, itemid string, rating string, surveytype int, surveytransstatus string, modifiedon timestamp"
    versions = [(1, "L", "o", "s", "i", "5", 1, "2", at(2)), (1, "L", "o", "s", "i", "1", 1, "2", at(3)), (1, "L", "o", "s", "i", None, 1, "1", at(4)), (2, "L", "o", "s", "i", None, 1, "1", at(1)), (2, "L", "p", "s", "i", "4", 1, None, at(5))]
    links = spark.createDataFrame([("org-b", "L", 0), ("org-a", "L", 0), ("org-0", "L", 1)], "organizationid string, locationid string, organizationtype int")
    for number, order in enumerate(itertools.islice(itertools.permutations(versions), 0, None, 37)):
        wh = str(tmp_path / str(number))
        for part in (order[:2], order[2:], order[1:3]):
            stored_facts.load_surveys(spark, wh, spark.createDataFrame(part, kind))
        found = {r.surveytransid: (r.organizationid, r.orderid, r.rating, r.isresponded, r.completedon and r.completedon.day) for r in stored_facts.survey_fact(spark, wh, links).collect()}
        assert found == {1: ("org-a", "o", "5", True, 2), 2: ("org-a", "p", "4", False, None)}
        assert [(r.itemid, r.ratingcount) for r in loads.read_latest(spark, f"{wh}/menu_item_rating").collect()] == [("i", 1)]


def test_survey_keys_stay_when_surveys_are_refreshed(spark, small, tmp_path):
    responses, links = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("survey_responses", "org_links"))
    wh = str(tmp_path)
    first = {tuple(r[:2]): r.surveykey for r in stored_facts.refresh_surveys(spark, wh, responses.filter("surveytransid % 9 = 0"), links).collect()}
    whole = stored_facts.refresh_surveys(spark, wh, responses, links)
    again = stored_facts.refresh_surveys(spark, wh, responses, links)
    keys = {tuple(r[:2]): r.surveykey for r in whole.collect()}
    assert first and first.items() <= keys.items() and sorted(keys.values()) == list(range(1, len(keys) + 1))
    assert bag(whole) == bag(again)
    once = stored_facts.refresh_surveys(spark, str(tmp_path / "other"), responses, links)
    assert bag(once.drop("surveykey")) == bag(whole.drop("surveykey"))


def test_staging_twice_writes_nothing_new(spark, small, tmp_path):
    events, wh = spark.read.parquet(f"{small}/kiosk_events.parquet"), str(tmp_path)
    half = stored_facts.stage_events(spark, wh, events.filter("_ts % 2 = 0"))
    rest = stored_facts.stage_events(spark, wh, events)
    before = files(tmp_path)
    assert half > 0 and stored_facts.stage_events(spark, wh, events) == 0 and files(tmp_path) == before
    assert half + rest == event_facts.routed_copies(events).count()
    assert {p.name for p in (tmp_path / "staged").iterdir() if p.is_dir()} == {"route=kiosk", "route=incident"}


def test_cleaned_events_replace_the_stored_ones(spark, small, tmp_path):
    path = str(tmp_path / "events")
    loads.write_version(spark, spark.read.parquet(f"{small}/kiosk_events.parquet"), path)
    report = loads.clean_events(spark, loads.read_latest(spark, path), path).agg(F.sum("after"), F.sum("removed")).first()
    assert report[1] > 0 and loads.read_latest(spark, path).count() == report[0]
    assert loads.clean_events(spark, loads.read_latest(spark, path), path).agg(F.sum("removed")).first()[0] == 0


def test_device_loads_in_any_portions_store_the_same_facts(spark, small, tmp_path):
    health, readings, events, kiosks, orgs = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("device_health", "device_readings", "kiosk_events", "kiosks", "organizations"))
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    stored_facts.load_devices(spark, whole, health, readings, events)
    for n in (1, 0):
        stored_facts.load_devices(spark, split, health.filter(f"_ts % 2 = {n}"), readings.filter(f"readingid % 2 = {n}"), events.filter(f"_ts % 2 = {n}"))
    assert stored_facts.load_devices(spark, split, health, readings, events) == 0
    assert bag(stored_facts.kiosk_states(spark, whole, kiosks, orgs)) == bag(stored_facts.kiosk_states(spark, split, kiosks, orgs))
    for read in (stored_facts.incidents, lambda s, w: stored_facts.telemetry(s, w).read(), lambda s, w: stored_facts.notifications(s, w).read()):
        assert bag(read(spark, whole)) == bag(read(spark, split))


def test_transactions_restated_from_later_documents_equal_a_full_build(spark, small, order_docs, tmp_path):
    orgs, weather = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("organizations", "weather_days"))
    path = str(tmp_path / "lines")
    middle = order_docs.approxQuantile("_ts", [0.5], 0.0)[0]
    for batch in (order_docs.filter(F.col("_ts") <= middle), order_docs.filter(F.col("_ts") > middle), order_docs.filter(F.col("_ts") > middle)):
        features.add_transactions(spark, path, batch, orgs)
    full = features.ml_transactions_from(order_docs, orgs, weather)
    assert bag(features.stored_transactions(spark, path, weather), *full.columns) == bag(full)


def test_a_refreshed_week_and_organisation_leave_other_files_untouched(spark, medium, tmp_path):
    docs, links, menu, mods = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("order_docs", "org_links", "menu_entries", "modifier_entries"))
    counts, weeks = incremental.daily_order_counts(docs), tmp_path / "weeks"
    incremental.store_week(spark, str(weeks), counts.filter("orders > 1"), 2025, 5)
    before = {k: v for k, v in files(weeks).items() if "yyyy=2025/ww=5/" not in k}
    stored = incremental.store_week(spark, str(weeks), counts, 2025, 5)
    assert before and before.items() <= files(weeks).items()
    week = F.col("businessdate").between("2025-01-27", "2025-02-02")
    assert bag(stored.filter("fromfresh"), *counts.columns) == bag(counts.filter(week))
    assert bag(stored.filter("not fromfresh"), *counts.columns) == bag(counts.filter(~week & (F.col("orders") > 1)))

    owners = sorted(r[0] for r in links.filter("organizationtype = 0").select("organizationid").distinct().collect())[:2]
    mapping = tmp_path / "mapping"
    for owner in owners:
        features.replace_mapping(spark, str(mapping), owner, links, menu, mods)
    before = files(mapping / f"organizationid={owners[0]}")
    features.replace_mapping(spark, str(mapping), owners[1], links, menu.filter("locationid <> ''"), mods)
    assert before and files(mapping / f"organizationid={owners[0]}") == before


def test_upsell_loads_in_any_portions_store_the_same_facts(spark, small, order_docs, tmp_path):
    menu, mods, orgs = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("menu_entries", "modifier_entries", "organizations"))
    wh = str(tmp_path)
    for part in (order_docs.filter("_ts % 2 = 1"), order_docs.filter("_ts % 2 = 0"), order_docs.filter("_ts % 2 = 1")):
        loads.store_upsell_facts(spark, part, wh, menu, mods, orgs)
    recorded, inferred = order_facts.interaction_facts(spark, small), order_facts.inferred_interactions(spark, small)
    wanted = {
        "offer": order_facts.offer_analysis(spark, small),
        "modifier_recommendation": order_facts.modifier_recommendations(spark, small),
        "modifier_impression": order_facts.impression_facts(spark, small),
        "modifier_interaction": recorded.unionByName(inferred, allowMissingColumns=True),
    }
    for fact, rows in wanted.items():
        found = bag(loads.stored_upsell_fact(spark, wh, fact), *rows.columns)
        assert found and found == bag(rows), fact
    groups = spark.read.parquet(f"{wh}/dim_upsell_group")
    assert bag(groups, "upsellgroupid") == bag(order_facts.upsell_groups(spark, small), "upsellgroupid")

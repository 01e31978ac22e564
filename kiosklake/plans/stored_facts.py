"""Hourly loads into stored facts whose rows may still change: surveys, payments, behaviour, kiosks and staged events.

Each ``load_*`` writes what one batch of landed rows brings and then moves its source's mark; nothing stored is rewritten.
Each reader merges the stored rows into the current ones.  Batches of any size, repeated after a stop or delivered out
of order, lead to the same facts.

The jobs named like the loads take ``(spark, tables_root)``: they load the rows that arrived since the last mark into a new
warehouse folder and return the stored fact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.columns import not_true
from kiosklake.functions.times import iso_utc
from kiosklake.operators.keys import assign_keys, insert_missing, latest_per_key
from kiosklake.operators.merge import scd1_merge
from kiosklake.plans import devices, event_facts
from kiosklake.plans.common import latest_organizations, owner_org
from kiosklake.session import checkpoint_dir
from kiosklake.sources.stored import MergedTable, insert_by_day, move_mark, newest, newest_group, path_exists, read_latest, write_version
from kiosklake.sources.tables import Tables


def new_warehouse(spark: SparkSession, name: str) -> str:
    """A new warehouse folder for one run, in the shared folder that ``spark.checkpoint.dir`` names."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
    return f"{folder.rstrip('/')}/warehouse-{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------
# Surveys
# ---------------------------------------------------------------------------

def is_answered() -> Column:
    return F.coalesce(F.col("surveytransstatus") == "2", F.lit(False))


def surveys(spark: SparkSession, warehouse: str) -> MergedTable:
    """Survey responses: an answered one never changes again, others follow their newest version."""
    first_answer = F.when(is_answered(), F.unix_micros("modifiedon")).asc()
    return MergedTable(spark, f"{warehouse}/survey", newest(["surveytransid"], is_answered().desc(), first_answer, F.col("modifiedon").desc()))


def sent_surveys(spark: SparkSession, warehouse: str) -> MergedTable:
    """The last survey sent in each session, one row per survey and rated item."""
    order = [F.col("sent").desc_nulls_last(), F.col("arrived").desc(), F.col("eventid").desc()]
    return MergedTable(spark, f"{warehouse}/sent_survey", newest_group(["location", "token"], *order))


def skipped_surveys(spark: SparkSession, warehouse: str) -> MergedTable:
    return MergedTable(spark, f"{warehouse}/skipped_survey", DataFrame.distinct)


def load_survey_events(spark: SparkSession, warehouse: str, events: DataFrame) -> None:
    """Store the surveys that a batch of kiosk events sent or skipped."""
    ids = {name: event_facts.id_list(event_facts.json_field("data", f"$.{field}")) for name, field in (("surveyids", "surveyIds"), ("itemids", "itemId"))}
    sent = event_facts.sent_survey_events(events).select(
        "location", "token", F.col("t").alias("sent"), F.col("_ts").alias("arrived"), F.col("id").alias("eventid"), event_facts.json_field("data", "$.orderId").alias("orderid"), *[c.alias(n) for n, c in ids.items()]
    )
    pairs = sent.withColumn("surveyid", F.explode_outer("surveyids")).withColumn("itemid", F.explode_outer("itemids")).drop("surveyids", "itemids")
    for table, rows in ((sent_surveys(spark, warehouse), pairs), (skipped_surveys(spark, warehouse), event_facts.skipped_survey_events(events))):
        table.add(rows)
        table.compact()
    move_mark(spark, warehouse, "sent_survey", "events", events, F.col("_ts"))


def load_surveys(spark: SparkSession, warehouse: str, responses: DataFrame) -> None:
    """Store a batch of survey responses, then the ratings of all menu items."""
    stored = surveys(spark, warehouse)
    stored.add(responses.select("surveytransid", "locationid", "orderid", "surveyid", "itemid", "rating", "surveytype", "surveytransstatus", "modifiedon"))
    stored.compact()
    write_version(spark, event_facts.item_ratings(stored.read()), f"{warehouse}/menu_item_rating")
    move_mark(spark, warehouse, "survey", "responses", responses, F.unix_micros("modifiedon"))


def stored_occasion_surveys(spark: SparkSession, warehouse: str, placed: DataFrame) -> DataFrame:
    """Stored responses without an item and the skipped surveys of ``placed`` orders (orderid)."""
    return event_facts.occasion_survey_fact(surveys(spark, warehouse).read(), skipped_surveys(spark, warehouse).read(), placed)


def survey_fact(spark: SparkSession, warehouse: str, links: DataFrame) -> DataFrame:
    """The current row of every survey, with the organisation that owns its location."""
    stored = surveys(spark, warehouse).read().join(owner_org(links), "locationid", "left")
    return stored.select(
        "surveytransid", "organizationid", "locationid", "orderid", "surveyid", "itemid", is_answered().alias("isresponded"), "rating", F.when(is_answered(), F.col("modifiedon")).alias("completedon")
    )


def load_survey_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load survey responses and events; returns the survey fact, in which an answered survey never changes."""
    t, warehouse = Tables(spark, root), new_warehouse(spark, "surveys")
    load_survey_events(spark, warehouse, t.kiosk_events())
    load_surveys(spark, warehouse, t.survey_responses())
    stored_occasion_surveys(spark, warehouse, event_facts.placed_order_ids(t.order_docs())).write.parquet(f"{warehouse}/occasion_survey")
    return survey_fact(spark, warehouse, t.org_links())


def refresh_surveys(spark: SparkSession, warehouse: str, responses: DataFrame, links: DataFrame) -> DataFrame:
    """Type 1 refresh of the stored survey dimension: new surveys get the next keys, changed ones new values, none goes."""
    owned = links.filter(F.col("organizationtype") == 0).select("organizationid", "locationid").distinct()
    typed = F.when(F.col("surveytype").isNotNull(), F.struct("modifiedon", "surveytransid"))
    fresh = responses.join(owned, "locationid").groupBy("organizationid", "surveyid").agg(
        F.max_by("surveytype", typed).alias("surveytype"), F.min("modifiedon").alias("createdon"), F.max("modifiedon").alias("modifiedon"), F.max(typed).alias("typed")
    )
    keys, values, path = ["organizationid", "surveyid"], ["surveytype", "createdon", "modifiedon", "typed"], f"{warehouse}/dim_survey"
    stored = read_latest(spark, path)
    if stored is None:
        stored = fresh.limit(0).withColumn("surveykey", F.lit(0).cast("long"))
    # A batch may hold older or newer versions than those stored.
    both = fresh.unionByName(stored.drop("surveykey")).groupBy(*keys).agg(
        F.max_by("surveytype", "typed").alias("surveytype"), F.min("createdon").alias("createdon"), F.max("modifiedon").alias("modifiedon"), F.max("typed").alias("typed")
    )
    merged = scd1_merge(stored, both, keys, values)
    old = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], "surveykey")
    merged = merged.join(old, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").select(*keys, "surveykey", *values)
    top = stored.agg(F.coalesce(F.max("surveykey"), F.lit(0))).first()[0]
    added = assign_keys(merged.filter("surveykey is null").drop("surveykey"), top, [F.col(k).asc_nulls_last() for k in keys], "surveykey")
    return write_version(spark, merged.filter("surveykey is not null").unionByName(added), path)


def refresh_survey_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The survey dimension: one row per organisation and survey with a surrogate key."""
    t = Tables(spark, root)
    return refresh_surveys(spark, new_warehouse(spark, "dimensions"), t.survey_responses(), t.org_links()).drop("typed")


# ---------------------------------------------------------------------------
# Behaviour with lasting keys
# ---------------------------------------------------------------------------


def lasting_keys(spark: SparkSession, path: str, names: DataFrame, key: str) -> DataFrame:
    """All stored names with their keys, after the new ones of ``names`` got keys beyond the greatest.

    A key once given never changes.  Names are compared as stored, NULLs included.
    """
    columns = names.columns
    stored = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], names.schema.add(key, "long"))
    top = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = assign_keys(insert_missing(stored, names.distinct(), columns), top, [F.col(c).asc_nulls_first() for c in columns], key)
    new.select(*columns, key).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def behaviour(spark: SparkSession, warehouse: str) -> MergedTable:
    """Kiosk UI events as last delivered, with the keys of their view and element."""
    order = [F.col("arrived").desc(), F.col("eventid").desc(), F.col("bronze_path").desc()]
    return MergedTable(spark, f"{warehouse}/behaviour", newest(["location", "session", "category", "type", "eventtime"], *order))


def load_behaviour(spark: SparkSession, warehouse: str, events: DataFrame) -> None:
    """Store a batch of kiosk UI events; views and elements seen for the first time get their keys before."""
    versions = [F.col("_ts").alias("arrived"), F.col("id").alias("eventid"), F.col("bronze_path")]
    rows = event_facts.user_behaviour_fact(events, *versions).persist()
    views = lasting_keys(spark, f"{warehouse}/dim_view", rows.select("view").filter("view is not null"), "viewkey")
    elements = lasting_keys(spark, f"{warehouse}/dim_element", rows.select("element", "sourceelementid").filter("element is not null"), "elementkey")
    behaviour(spark, warehouse).add(rows.join(views, "view", "left").join(elements, ["element", "sourceelementid"], "left"))
    behaviour(spark, warehouse).compact()
    rows.unpersist()
    move_mark(spark, warehouse, "behaviour", "events", events, F.col("_ts"))


def element_use(spark: SparkSession, warehouse: str) -> DataFrame:
    """How often each element of each view was used, in how many sessions, and when first and last."""
    return behaviour(spark, warehouse).read().groupBy("view", "element", "sourceelementid").agg(
        F.max("viewkey").alias("viewkey"),
        F.max("elementkey").alias("elementkey"),
        F.count("*").alias("events"),
        F.count_distinct(F.struct("location", "session")).alias("sessions"),
        F.min("eventtime").alias("firstused"),
        F.max("eventtime").alias("lastused"),
    )


def load_behaviour_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load kiosk UI behaviour; returns the use of every element of every view."""
    warehouse = new_warehouse(spark, "behaviour")
    load_behaviour(spark, warehouse, Tables(spark, root).kiosk_events())
    return element_use(spark, warehouse)


# ---------------------------------------------------------------------------
# Kiosk health, telemetry and incidents
# ---------------------------------------------------------------------------

SNAPSHOT = ["locationid", "deviceid", "healthdatatime", "statuschangetime", "status", "_ts"]


def telemetry(spark: SparkSession, warehouse: str) -> MergedTable:
    """Hourly peaks: a peak from a later load replaces the stored one if it is higher; a missing one changes nothing."""
    keys, peaks = ["deviceid", "locationid", "dateid"], ["cpu", "memory"]
    return MergedTable(spark, f"{warehouse}/telemetry", lambda rows: rows.groupBy(*keys).agg(*[F.max(p).alias(p) for p in peaks]))


def notifications(spark: SparkSession, warehouse: str) -> MergedTable:
    """Failed-order notifications as first stored, one per incident and session."""
    order = [F.col("_ts").asc(), F.col("bronze_path").asc()]
    return MergedTable(spark, f"{warehouse}/failed_order_notification", newest(["id", "token"], *order))


def load_devices(spark: SparkSession, warehouse: str, health: DataFrame, readings: DataFrame, events: DataFrame) -> int:
    """Store a batch of health snapshots, readings and failed orders; returns how many snapshots are new."""
    snapshots = health.select(*SNAPSHOT).distinct().withColumn("day", F.to_date("healthdatatime"))
    added = insert_by_day(spark, snapshots, f"{warehouse}/device_state", SNAPSHOT, "day")
    peaks = devices.readings_peaks(readings)
    telemetry(spark, warehouse).add(
        peaks.select("deviceid", "locationid", "dateid", *[F.when(F.col(f"{p}value").isNotNull(), F.struct(F.col(f"{p}value").alias("value"), F.col(f"{p}time").alias("time"))).alias(p) for p in ("cpu", "memory")])
    )
    failed = event_facts.order_submit_incidents(events)
    failed = failed.withColumns({"orderid": event_facts.json_field("data", "$.orderId"), "error": event_facts.json_field("data", "$.error"), "seen": iso_utc("instant")})
    notifications(spark, warehouse).add(failed.select("id", "token", "location", "orderid", "error", "seen", "_ts", "bronze_path"))
    move_mark(spark, warehouse, "device_state", "health", health, F.col("_ts"))
    move_mark(spark, warehouse, "telemetry", "readings", readings, F.unix_micros("readingtime"))
    move_mark(spark, warehouse, "failed_order_notification", "events", events, F.col("_ts"))
    return added


def incidents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored failed orders per location and order."""
    return notifications(spark, warehouse).read().groupBy("location", "orderid").agg(
        F.count_distinct("id").alias("occurrences"), F.min("seen").alias("firstseen"), F.max("seen").alias("lastseen"), F.max_by("error", F.struct("seen", "id")).alias("lasterror")
    )


def kiosk_states(spark: SparkSession, warehouse: str, kiosks: DataFrame, orgs: DataFrame) -> DataFrame:
    """The last known state of every live kiosk, also of those without a snapshot."""
    newest_kiosks = latest_per_key(kiosks, ["kioskid"], [F.col("modifiedon").desc(), F.col("locationid").asc()])
    open_ = latest_organizations(orgs).filter((F.col("status") == 2) & F.col("isactive")).select(F.col("id").alias("locationid"))
    live = newest_kiosks.filter((F.col("status") == 2) & not_true("istest")).select("locationid", "kioskid").join(open_, "locationid", "left_semi")
    order = F.struct("healthdatatime", "statuschangetime", "_ts", "status")
    # NULLs come last in each place: max prefers any value to none.
    last = spark.read.parquet(f"{warehouse}/device_state").groupBy("locationid", F.col("deviceid").alias("kioskid")).agg(
        F.count_distinct("healthdatatime").alias("snapshots"), F.max(order).alias("s")
    )
    minutes = (F.unix_micros("s.healthdatatime") - F.unix_micros("s.statuschangetime")) / F.lit(60_000_000.0)
    return live.join(last, ["locationid", "kioskid"], "left").select(
        "locationid",
        "kioskid",
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.col("s.healthdatatime").alias("lastseen"),
        F.when(F.col("s").isNotNull(), devices.health_state("s.status")).alias("state"),
        F.when(F.col("s.statuschangetime").isNotNull(), F.greatest(F.lit(0.0), minutes)).alias("minutes"),
    )


def load_device_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load kiosk health, telemetry and failed orders; returns the current state of every live kiosk."""
    t, warehouse = Tables(spark, root), new_warehouse(spark, "devices")
    load_devices(spark, warehouse, t.device_health(), t.device_readings(), t.kiosk_events())
    return kiosk_states(spark, warehouse, t.kiosks(), t.organizations())


# ---------------------------------------------------------------------------
# Staged events
# ---------------------------------------------------------------------------


def stage_events(spark: SparkSession, warehouse: str, events: DataFrame) -> int:
    """Write new kiosk events and order-submit incidents to a staging table each; returns how many there were.

    One pass writes both tables (``staged/route=kiosk`` and ``staged/route=incident``).  An (id, location) that is staged
    already is not staged again.
    """
    path = f"{warehouse}/staged"
    routed = events.filter(F.lower("application") == "nge").withColumn("route", event_facts.route_of()).filter("route is not null")
    fresh = latest_per_key(routed, ["route", "id", "location"], [F.col("_ts").asc(), F.col("bronze_path").asc()])
    if path_exists(spark, path):
        fresh = insert_missing(spark.read.schema(fresh.schema).parquet(path), fresh, ["route", "id", "location"])
    fresh = fresh.persist()
    count = fresh.count()
    if count:
        fresh.write.partitionBy("route").mode("append").parquet(path)
    fresh.unpersist()
    return count


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Stage raw events by route; returns each staged event with its first arrival and its number of copies."""
    events, warehouse = Tables(spark, root).kiosk_events(), new_warehouse(spark, "staging")
    stage_events(spark, warehouse, events)
    staged = spark.read.parquet(f"{warehouse}/staged").select("route", "id", "location", F.col("_ts").alias("firstts"))
    copies = event_facts.routed_copies(events).drop("firstts")
    return staged.join(copies, ["route", "id", "location"]).select("route", "id", "location", "firstts", "copies")

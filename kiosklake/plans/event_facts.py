"""Kiosk event facts: device events, behaviour, timing, aborts, check-ins, surveys.

Events are the largest table and one location may hold a third of them, so
every keyed step here partitions by a fine key (session, event time, id),
never by location alone, and payloads are parsed once per row with
``from_json`` / ``get_json_object`` inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.columns import blank_to_null, blank_to_null_raw, int_text, is_blank, session_key
from kiosklake.functions.times import date_id, iso_utc, to_local, us_ampm_utc, utc_ntz, with_zone
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import PLACED, latest_organizations, owner_org
from kiosklake.plans.order_facts import seconds_between
from kiosklake.sources.tables import Tables


def valid_json(c) -> Column:
    """True when the whole text is one JSON value; keys may repeat."""
    # The value stands before a known field, which is reached only if the text is one value and nothing else.
    text = F.concat(F.lit('{"value":'), F.col(c) if isinstance(c, str) else c, F.lit(',"end":0}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(text, "struct<value:string,end:int>", strict)["end"].isNotNull()


def json_field(c, path: str) -> Column:
    """Field of a JSON payload as text (objects and arrays as JSON text)."""
    return F.get_json_object(F.col(c) if isinstance(c, str) else c, path)


# ---------------------------------------------------------------------------
# Device events
# ---------------------------------------------------------------------------


def known_pairs(links: DataFrame) -> DataFrame:
    """Distinct (company, location) pairs of the organisation bridge."""
    return links.select(F.col("organizationid").alias("company"), F.col("locationid").alias("location")).distinct()


def keyed_events(events: DataFrame, links: DataFrame) -> DataFrame:
    """Kiosk events of known company/location pairs with their device-event key."""
    ev = events.filter(F.lower("module") == "kiosk").join(F.broadcast(known_pairs(links)), ["company", "location"], "left_semi")
    return (
        ev.withColumn("session", session_key())
        .withColumn("lcategory", F.lower("category"))
        .withColumn("ltype", F.lower("type"))
        .withColumn("eventtime", iso_utc("instant"))
        .filter(F.col("eventtime").isNotNull())
    )


DEVICE_EVENT_KEY = ["location", "session", "lcategory", "ltype", "eventtime"]


def device_event_fact(events: DataFrame, links: DataFrame) -> DataFrame:
    """One row per device-event key from its newest arrival (greatest ``_ts``, then id)."""
    ev = keyed_events(events, links)
    latest = latest_per_key(ev, DEVICE_EVENT_KEY, [F.col("_ts").desc(), F.col("id").desc(), F.col("bronze_path").desc()])
    return latest.select(
        "location",
        "session",
        F.col("lcategory").alias("category"),
        F.col("ltype").alias("type"),
        "eventtime",
        date_id(utc_ntz("eventtime")).alias("dateid"),
        F.col("id").alias("eventid"),
        "data",
        F.col("_ts").alias("lastarrival"),
    )


def device_events(spark: SparkSession, root: str) -> DataFrame:
    """Device event fact keyed by location, session, category, type and instant."""
    t = Tables(spark, root)
    return device_event_fact(t.kiosk_events(), t.org_links()).drop("lastarrival")


def load_event_facts(spark: SparkSession, root: str) -> DataFrame:
    """Device events of an hourly event load (see ``plans.loads`` for the writer)."""
    t = Tables(spark, root)
    ev = t.kiosk_events().filter(F.lower(F.trim("application")) == "nge")
    fact = device_event_fact(ev, t.org_links())
    return fact.select("location", "session", "category", "type", "eventtime", "eventid", "lastarrival")


def dedup_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove duplicate device events in one pass.

    Returns (survivors, per-location report of before, after and removed).
    The survivor of a key is its newest arrival.  The report is an
    aggregation of per-key counts, so no location is processed on its own.
    """
    ev = (
        events.withColumn("session", session_key())
        .withColumn("lcategory", F.lower("category"))
        .withColumn("ltype", F.lower("type"))
    )
    key = ["location", "session", "lcategory", "ltype", "instant"]
    survivors = latest_per_key(ev, key, [F.col("_ts").desc(), F.col("id").desc(), F.col("bronze_path").desc()])
    per_key = ev.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    report = per_key.groupBy("location").agg(F.sum("n").cast("long").alias("before"), F.count(F.lit(1)).alias("after"))
    report = report.withColumn("removed", F.col("before") - F.col("after"))
    return survivors.drop("session", "lcategory", "ltype"), report


# ---------------------------------------------------------------------------
# Behaviour and UI dimensions
# ---------------------------------------------------------------------------

BEHAVIOUR_CATEGORIES = ["insight", "Order", "StoreTiming", "BusinessHours", "Session"]
UI_PAYLOAD = "struct<view:string,element:string,elementId:string,quantity:string,itemSessionId:string>"


def none_if_blank(c) -> Column:
    t = F.trim(c)
    return F.when(t.isNull() | (t == ""), F.lit("None")).otherwise(t)


def user_behaviour_fact(events: DataFrame, *keep: Column) -> DataFrame:
    """Kiosk UI events as last delivered, with the parsed payload and the columns to ``keep``."""
    ev = events.filter(
        (F.lower("module") == "kiosk") & F.col("category").isin(*BEHAVIOUR_CATEGORIES) & F.col("data").isNotNull() & (F.col("data") != "")
    )
    ev = ev.withColumn("session", session_key()).withColumn("eventtime", iso_utc("instant"))
    latest = latest_per_key(
        ev, ["location", "session", "category", "type", "eventtime"], [F.col("_ts").desc(), F.col("id").desc(), F.col("bronze_path").desc()]
    )
    p = latest.withColumn("_ok", valid_json("data")).withColumn("_p", F.from_json("data", UI_PAYLOAD))
    ok = F.col("_ok")
    return p.select(
        "location",
        "session",
        "category",
        "type",
        "eventtime",
        F.when(ok, blank_to_null(F.col("_p.view"))).alias("view"),
        F.when(ok, none_if_blank(F.col("_p.element"))).alias("element"),
        F.when(ok, none_if_blank(F.col("_p.elementId"))).alias("sourceelementid"),
        F.when(ok, int_text(F.col("_p.quantity"))).alias("quantity"),
        F.when(ok, blank_to_null(F.col("_p.itemSessionId"))).alias("itemsessionid"),
        *keep,
    )


def user_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Kiosk UI events of five categories with parsed view, element and quantity."""
    return user_behaviour_fact(Tables(spark, root).kiosk_events())


def ui_names(events: DataFrame) -> DataFrame:
    """View and element names discovered in payloads, with first sighting."""
    ev = events.filter(F.trim("data").startswith("{") & valid_json("data"))
    p = ev.select(F.from_json("data", "struct<view:string,element:string>").alias("p"), iso_utc("instant").alias("t"))
    p = p.select(blank_to_null(F.col("p.view")).alias("view"), none_if_blank(F.col("p.element")).alias("element"), "t").filter(
        F.col("view").isNotNull()
    )
    named = p.select(
        F.explode(
            F.array(
                F.struct(F.lit("view").alias("kind"), F.col("view").alias("name")),
                F.struct(F.lit("element").alias("kind"), F.concat_ws("/", "view", "element").alias("name")),
            )
        ).alias("k"),
        "t",
    )
    return named.groupBy(F.col("k.kind").alias("kind"), F.col("k.name").alias("name")).agg(F.min("t").alias("firstseen"))


def ui_elements_views(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only view and element dimensions discovered in event payloads."""
    return ui_names(Tables(spark, root).kiosk_events())


# ---------------------------------------------------------------------------
# Session timing
# ---------------------------------------------------------------------------

# Funnel milestones of order timing: column, lower-case category/type, first or last.
TIMING_MILESTONES = [
    ("sessionstart", "session", "started", "min"),
    ("menustart", "service", "select", "min"),
    ("itemstart", "item", "selected", "min"),
    ("checkoutstart", "checkout", "viewed", "max"),
    ("paymentstart", "payment", "create", "min"),
    ("paymentend", "order", "paidinfull", "max"),
    ("orderend", "session", "closed", "max"),
]

# Durations between milestones: column, from, to.
TIMING_DURATIONS = [
    ("starttomenu", "sessionstart", "menustart"),
    ("menutoitem", "menustart", "itemstart"),
    ("itemtocheckout", "itemstart", "checkoutstart"),
    ("checkouttopayment", "checkoutstart", "paymentstart"),
    ("paytopaid", "paymentstart", "paymentend"),
    ("payendtoend", "paymentend", "orderend"),
    ("starttocheckout", "sessionstart", "checkoutstart"),
    ("checkouttoend", "checkoutstart", "orderend"),
    ("totalordertime", "sessionstart", "orderend"),
]


def timed_kiosk_events(events: DataFrame) -> DataFrame:
    ev = events.filter((F.lower("module") == "kiosk") & ~is_blank("token")).withColumn("t", iso_utc("instant"))
    return ev.filter(F.col("t").isNotNull())


def milestone_aggs(milestones=TIMING_MILESTONES) -> list[Column]:
    cat, typ = F.lower("category"), F.lower("type")
    out = []
    for name, c, ty, how in milestones:
        hit = F.when((cat == c) & (typ == ty), F.col("t"))
        out.append((F.min(hit) if how == "min" else F.max(hit)).alias(name))
    return out


def timing_milestones(events: DataFrame) -> DataFrame:
    """The seven milestones of each location, token and device."""
    return timed_kiosk_events(events).groupBy("location", "token", "device").agg(*milestone_aggs())


def with_durations(milestones: DataFrame) -> DataFrame:
    """Milestones with the nine durations between them, 0 where an end is missing."""
    zero = F.lit(0).cast("decimal(12,3)")
    return milestones.withColumns({name: F.coalesce(seconds_between(a, b), zero) for name, a, b in TIMING_DURATIONS})


def order_timing_from(events: DataFrame) -> DataFrame:
    return with_durations(timing_milestones(events))


def order_timing(spark: SparkSession, root: str) -> DataFrame:
    """Seven funnel milestones and nine durations per location, token and device."""
    return order_timing_from(Tables(spark, root).kiosk_events())


def first_event_time(
    spark: SparkSession, root: str, category: str = "Item", type_: str = "Selected", module: str = "kiosk", application: str = "nge"
) -> DataFrame:
    """Earliest matching event per session, device and UTC hour."""
    ev = Tables(spark, root).kiosk_events()
    ev = ev.filter((F.col("category") == category) & (F.col("type") == type_) & (F.col("module") == module) & (F.col("application") == application))
    ev = ev.withColumn("t", iso_utc("instant")).filter(F.col("t").isNotNull())
    return ev.groupBy("token", "device", date_id(utc_ntz("t")).alias("dateid")).agg(F.min("t").alias("firsttime"))


# ---------------------------------------------------------------------------
# Aborted orders
# ---------------------------------------------------------------------------

ABORT_TYPES = ["Cancelled", "OrderCancelled", "Abandoned", "Exception"]


def non_test_kiosks(kiosks: DataFrame) -> DataFrame:
    latest = latest_per_key(kiosks, ["kioskid"], [F.col("modifiedon").desc(), F.col("locationid").desc()])
    return latest.filter(~F.coalesce("istest", F.lit(False))).select(F.col("kioskid").alias("device"))


def aborted_orders_from(events: DataFrame, kiosks: DataFrame, *keep: Column) -> DataFrame:
    ev = events.filter(F.col("category").isin("Order", "insight") & F.col("type").isin(*ABORT_TYPES) & ~is_blank("token"))
    ev = ev.join(F.broadcast(non_test_kiosks(kiosks)), "device", "left_semi").withColumn("t", iso_utc("instant"))
    latest = latest_per_key(ev, ["location", "token"], [F.col("t").desc_nulls_last(), F.col("_ts").desc(), F.col("id").desc()])
    session = blank_to_null_raw(json_field("data", "$.order.sessionId"))
    data = F.coalesce(F.col("data"), F.lit(""))
    channel = F.when(data.contains('"channel":1'), "OnlineOrdering").when(data.contains('"channel":2'), "External").otherwise("Kiosk")
    return latest.select(
        F.concat(F.lit("abort-"), F.col("id")).alias("transactionheaderid"),
        "location",
        "token",
        F.when(session.isNotNull(), F.concat(F.lit("ord-"), session)).alias("orderid"),
        F.when(F.col("type").isin("Abandoned", "Exception"), "Abandoned").otherwise("Cancelled").alias("orderstatus"),
        channel.alias("channel"),
        F.lit(0).cast("decimal(12,3)").alias("total"),
        *keep,
    )


def aborted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest cancel, abandon or exception per session as a zero-value abort header."""
    t = Tables(spark, root)
    return aborted_orders_from(t.kiosk_events(), t.kiosks())


def abort_placeholder_items(aborts: DataFrame) -> DataFrame:
    """One placeholder item line per abort header, so item facts stay complete."""
    return aborts.select(
        "transactionheaderid",
        F.lit("abort-item").alias("itemid"),
        F.lit("Aborted order").alias("itemname"),
        F.lit(0).alias("itemquantity"),
        F.lit(0).cast("decimal(12,3)").alias("itemunitprice"),
    )


# ---------------------------------------------------------------------------
# Check-ins, incidents
# ---------------------------------------------------------------------------


def checkins_from(events: DataFrame, *keep: Column) -> DataFrame:
    ev = events.filter((F.lower("category") == "order") & (F.lower("type") == "usercheckedin") & valid_json("data"))
    p = F.coalesce(json_field("data", "$.request"), F.col("data"))
    ev = ev.withColumn("p", p).withColumn("orderid", json_field("p", "$.OrderId")).filter(~is_blank("orderid"))
    latest = latest_per_key(ev, ["location", "orderid"], [F.col("_ts").desc(), F.col("id").desc()])
    unpaid = F.json_array_length(json_field("p", "$.Payments")) == 0

    def cents(path: str) -> Column:
        return json_field("p", path).try_cast("decimal(20,0)")

    paid = (cents("$.Payments[0].TotalPaid") / 100).cast("decimal(14,2)")
    total = ((cents("$.Payments[0].PreTipTotal") + cents("$.Payments[0].TipAmount")) / 100).cast("decimal(14,2)")
    return latest.select(
        "location",
        "orderid",
        json_field("p", "$.Order.OrderIdentity.Name").alias("customername"),
        F.when(F.coalesce(unpaid, F.lit(False)), "unpaid").otherwise("paid").alias("paymentstatus"),
        F.when(~F.coalesce(unpaid, F.lit(False)), paid).alias("amountpaid"),
        F.when(~F.coalesce(unpaid, F.lit(False)), total).alias("ordertotal"),
        *keep,
    )


def user_checkins(spark: SparkSession, root: str) -> DataFrame:
    """Check-in fact: one row per order from check-in events."""
    return checkins_from(Tables(spark, root).kiosk_events())


def order_submit_incidents(events: DataFrame) -> DataFrame:
    """Critical order-submit responses from the connector (case-insensitive)."""
    return events.filter(
        (F.lower("module") == "connector")
        & (F.lower("severity") == "critical")
        & (F.lower("category") == "order")
        & (F.lower("type") == "ordersubmitresponse")
    )


def failed_order_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Latest notification per failed-order incident and session."""
    ev = order_submit_incidents(Tables(spark, root).kiosk_events())
    latest = latest_per_key(ev, ["id", "token"], [F.col("_ts").desc(), F.col("bronze_path").desc()])
    return latest.select(
        "id", "token", "location", json_field("data", "$.orderId").alias("orderid"), json_field("data", "$.error").alias("error"), "_ts"
    )


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """Critical order-submit events per location and order, with first and last times."""
    ev = order_submit_incidents(Tables(spark, root).kiosk_events())
    ev = ev.withColumn("t", F.coalesce(iso_utc("instant"), us_ampm_utc("instant")))
    ev = ev.withColumn("orderid", json_field("data", "$.orderId")).withColumn("error", json_field("data", "$.error"))
    return ev.groupBy("location", "orderid").agg(
        F.countDistinct("id").alias("occurrences"),
        F.min("t").alias("firstseen"),
        F.max("t").alias("lastseen"),
        F.max_by("error", F.struct("t", "id")).alias("lasterror"),
    )


# ---------------------------------------------------------------------------
# Surveys
# ---------------------------------------------------------------------------


def sent_survey_events(events: DataFrame) -> DataFrame:
    """Latest survey-sent event per (location, session)."""
    ev = events.filter((F.col("category") == "Survey") & (F.col("type") == "Sent") & ~is_blank("token"))
    ev = ev.withColumn("t", iso_utc("instant"))
    return latest_per_key(ev, ["location", "token"], [F.col("t").desc_nulls_last(), F.col("_ts").desc(), F.col("id").desc()])


def sent_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Latest survey-sent event per session with its payload lists as text."""
    s = sent_survey_events(Tables(spark, root).kiosk_events())
    return s.select(
        "location",
        "token",
        F.col("id").alias("eventid"),
        json_field("data", "$.orderId").alias("orderid"),
        json_field("data", "$.surveyIds").alias("surveyids"),
        json_field("data", "$.itemId").alias("itemids"),
    )


def id_list(text) -> Column:
    """A JSON array of strings or comma-separated text as trimmed, non-blank ids."""
    arr = F.when(F.trim(text).startswith("["), F.from_json(text, "array<string>")).otherwise(F.split(text, ","))
    return F.filter(F.transform(arr, lambda x: F.trim(x)), lambda x: x.isNotNull() & (x != ""))


def item_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Survey id by item id pairs of each sent survey."""
    s = sent_survey_events(Tables(spark, root).kiosk_events())
    x = s.select(
        "location",
        "token",
        json_field("data", "$.orderId").alias("orderid"),
        id_list(json_field("data", "$.surveyIds")).alias("s"),
        id_list(json_field("data", "$.itemId")).alias("i"),
    )
    x = x.select("location", "token", "orderid", F.explode("s").alias("surveyid"), "i").select(
        "location", "token", "orderid", "surveyid", F.explode("i").alias("itemid")
    )
    return x.distinct()


def latest_responses(responses: DataFrame) -> DataFrame:
    return latest_per_key(responses, ["surveytransid"], [F.col("modifiedon").desc()])


def item_ratings(responses: DataFrame) -> DataFrame:
    """Per item: responded rating count and mean rounded half up to 2 places."""
    r = latest_responses(responses).filter((F.col("surveytransstatus") == "2") & F.col("itemid").isNotNull())
    r = r.withColumn("_r", int_text("rating")).filter(F.col("_r").isNotNull())
    agg = r.groupBy("itemid").agg(F.count(F.lit(1)).alias("ratingcount"), F.sum("_r").cast("decimal(38,0)").alias("_s"))
    return agg.select("itemid", "ratingcount", F.round(F.col("_s") / F.col("ratingcount"), 2).cast("decimal(10,2)").alias("ratingmean"))


def apply_item_responses(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed rating count and mean per menu item from responded item surveys."""
    return item_ratings(Tables(spark, root).survey_responses())


def skipped_survey_events(events: DataFrame) -> DataFrame:
    """Location and order of every survey that a guest skipped."""
    skipped = events.filter((F.col("category") == "Survey") & (F.col("type") == "SurveySkipped"))
    return skipped.select(F.col("location").alias("locationid"), json_field("data", "$.orderId").alias("orderid"))


def occasion_survey_fact(responses: DataFrame, skipped: DataFrame, placed: DataFrame) -> DataFrame:
    """Responses without an item, and the skipped surveys of ``placed`` orders (orderid)."""
    r = responses.filter(F.col("itemid").isNull())
    numeric = F.trim("rating").rlike(r"^[+-]?[0-9]+([.][0-9]+)?$")
    answers = r.select(
        F.lit("response").alias("source"),
        "locationid",
        "orderid",
        "surveyid",
        "rating",
        F.coalesce(F.col("surveytype"), F.when(F.coalesce(numeric, F.lit(False)), 1).otherwise(2)).cast("int").alias("surveytype"),
    )
    passed_over = (
        skipped.join(placed, "orderid", "left_semi")
        .distinct()
        .select(
            F.lit("skipped").alias("source"),
            "locationid",
            "orderid",
            F.lit(None).cast("string").alias("surveyid"),
            F.lit(None).cast("string").alias("rating"),
            F.lit(None).cast("int").alias("surveytype"),
        )
    )
    return answers.unionByName(passed_over)


def placed_order_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("type") == PLACED).select(F.col("orderId").alias("orderid")).filter(F.col("orderid").isNotNull()).distinct()


def occasion_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Occasion survey responses plus skipped surveys of placed orders."""
    t = Tables(spark, root)
    return occasion_survey_fact(latest_responses(t.survey_responses()), skipped_survey_events(t.kiosk_events()), placed_order_ids(t.order_docs()))


def repair_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Survey responses with organisation, local completion time and hour id."""
    t = Tables(spark, root)
    r = latest_responses(t.survey_responses())
    menu = t.menu_entries().select(F.col("locationid").alias("_l"), F.col("menuitemid").alias("_i")).distinct()
    with_item = r.filter(F.col("itemid").isNotNull()).join(
        menu, (F.col("locationid") == F.col("_l")) & (F.col("itemid") == F.col("_i")), "left_semi"
    )
    r = r.filter(F.col("itemid").isNull()).unionByName(with_item)
    zones = with_zone(latest_organizations(t.organizations()).select(F.col("id").alias("locationid"), "timezone"), "timezone")
    r = r.join(zones.select("locationid", "zone"), "locationid", "left").join(owner_org(t.org_links()), "locationid", "left")
    local = to_local(utc_ntz("modifiedon"), F.coalesce("zone", F.lit("America/New_York")))
    return r.select("surveytransid", "locationid", "organizationid", "itemid", local.alias("completedlocal"), date_id(local).alias("dateid"))


# ---------------------------------------------------------------------------
# Routing
# ---------------------------------------------------------------------------


def route_of() -> Column:
    """Route of a raw event: ``kiosk``, ``incident`` or NULL (not routed)."""
    kiosk = F.lower("module") == "kiosk"
    incident = (
        (F.lower("module") == "connector")
        & (F.lower("severity") == "critical")
        & (F.lower("category") == "order")
        & (F.lower("type") == "ordersubmitresponse")
    )
    return F.when(kiosk, "kiosk").when(incident, "incident")


def routed_copies(events: DataFrame) -> DataFrame:
    """First arrival and number of copies of every raw nge event that has a route."""
    routed = events.filter(F.lower("application") == "nge").withColumn("route", route_of()).filter(F.col("route").isNotNull())
    return routed.groupBy("route", "id", "location").agg(F.min("_ts").alias("firstts"), F.count(F.lit(1)).alias("copies"))

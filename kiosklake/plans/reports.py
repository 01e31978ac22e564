"""Marts and reports over placed orders, sessions, loyalty and surveys.

Each public job takes ``(spark, root)`` where ``root`` holds the warehouse
tables; the transforms underneath take and return DataFrames.  Aggregations
run map-side first (partial aggregation) and keyed windows run on
aggregated rows, so a hot location only contributes one partial row per key
per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.functions.columns import blank_to_null, is_blank, not_true
from kiosklake.functions.text import upsell_level
from kiosklake.functions.times import (
    calendar_daypart,
    calendar_week,
    iso_date,
    iso_utc,
    preference_daypart,
    sales_daypart,
    sunday_weekday,
)
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import latest_organizations, locations, owner_org, placed_orders, with_local_time
from kiosklake.sources.tables import Tables

DEC = "decimal(22,3)"


# ---------------------------------------------------------------------------
# Menu preferences (top items per daypart)
# ---------------------------------------------------------------------------


def order_lines_for_ranking(orders: DataFrame, *keep: str) -> DataFrame:
    """Item lines (by menu item) and combo lines (by combo id) of orders."""
    items = (
        orders.select(*keep, F.explode("items").alias("x"))
        .filter(F.col("x.menuItemId").isNotNull())
        .select(*keep, F.col("x.menuItemId").alias("itemid"), F.lit("item").alias("itemtype"))
    )
    combos = orders.select(*keep, F.explode("combos").alias("x")).select(
        *keep, F.col("x.comboId").alias("itemid"), F.lit("combo").alias("itemtype")
    )
    return items.unionByName(combos)


def top_items_by_daypart(lines: DataFrame, group: list[str], k: int = 10) -> DataFrame:
    """Rank items by line count per group and daypart, plus ``All Day``.

    ``lines`` carries ``group`` columns, ``orderlocal``, ``itemid`` and
    ``itemtype``.  Lines without a local time count only under All Day.
    """
    dayparts = F.array_compact(F.array(F.lit("All Day"), preference_daypart(F.hour("orderlocal"))))
    counted = (
        lines.select(*group, "itemid", "itemtype", F.explode(dayparts).alias("daypart"))
        .groupBy(*group, "daypart", "itemid", "itemtype")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    w = Window.partitionBy(*group, "daypart").orderBy(
        F.col("frequency").desc(), F.col("itemid").asc_nulls_last(), F.col("itemtype").asc()
    )
    ranked = counted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*group, "daypart", F.col("rank").cast("int"), "itemid", "itemtype", "frequency")


def location_menu_preferences_from(docs: DataFrame, orgs: DataFrame, k: int = 10) -> DataFrame:
    orders = with_local_time(placed_orders(docs, exclude_test=True), orgs)
    lines = order_lines_for_ranking(orders, F.col("locationId").alias("locationid"), "orderlocal")
    return top_items_by_daypart(lines, ["locationid"], k)


def location_menu_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 menu items by line count per location and daypart, plus All Day."""
    t = Tables(spark, root)
    return location_menu_preferences_from(t.order_docs(), t.organizations())


def customer_menu_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 menu items per known loyalty customer, location and daypart."""
    t = Tables(spark, root)
    customers = t.loyalty_customers().select(F.col("frequentcustomerid"))
    orders = placed_orders(t.order_docs(), exclude_test=True).withColumn("frequentcustomerid", F.col("loyaltyUser.id"))
    orders = orders.join(customers, "frequentcustomerid", "left_semi")
    orders = with_local_time(orders, t.organizations())
    lines = order_lines_for_ranking(orders, "frequentcustomerid", F.col("locationId").alias("locationid"), "orderlocal")
    return top_items_by_daypart(lines, ["frequentcustomerid", "locationid"], 10)


# ---------------------------------------------------------------------------
# Location statistics and sales
# ---------------------------------------------------------------------------


def location_statistics(spark: SparkSession, root: str, top_rank: int = 20) -> DataFrame:
    """Per location: orders, sales, mean ticket, loyalty orders, labels, top items."""
    t = Tables(spark, root)
    orders = placed_orders(t.order_docs(), exclude_test=True)
    per_loc = orders.groupBy(F.col("locationId").alias("locationid")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totals.total").cast(DEC).alias("sales"),
        F.count("loyaltyUser.id").alias("loyaltyorders"),
        F.array_sort(F.collect_set(blank_to_null("orderTypeLabel"))).alias("ordertypelabels"),
    )
    lines = (
        orders.select(F.col("locationId").alias("locationid"), F.explode("items").alias("x"))
        .filter(F.col("x.menuItemId").isNotNull())
        .groupBy("locationid", F.col("x.menuItemId").alias("itemid"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    by_loc = Window.partitionBy("locationid")
    ranked = (
        lines.withColumn("_total", F.sum("lines").over(by_loc))
        .withColumn("_dr", F.dense_rank().over(by_loc.orderBy(F.col("lines").desc())))
        .filter(F.col("_dr") <= top_rank)
        .withColumn("share", F.col("lines") / F.col("_total"))
    )
    top = ranked.groupBy("locationid").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("lines")).alias("k"), "itemid", "lines", "share"))).alias("_top")
    )
    top = top.select(
        "locationid",
        F.transform("_top", lambda x: F.struct(x["itemid"].alias("itemid"), x["lines"].alias("lines"), x["share"].alias("share"))).alias("topitems"),
    )
    out = per_loc.join(top, "locationid", "left")
    return out.select(
        "locationid",
        "orders",
        "sales",
        (F.col("sales").cast("double") / F.col("orders")).alias("meanticket"),
        "loyaltyorders",
        "ordertypelabels",
        F.coalesce("topitems", F.array().cast("array<struct<itemid:string,lines:bigint,share:double>>")).alias("topitems"),
    )


def location_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per location: order count, spend, mean spend, first and last order time."""
    t = Tables(spark, root)
    orders = placed_orders(t.order_docs(), exclude_test=True).withColumn("orderutc", iso_utc("orderDate"))
    agg = orders.groupBy(F.col("locationId").alias("locationid")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totals.total").cast(DEC).alias("spend"),
        F.min("orderutc").alias("firstorder"),
        F.max("orderutc").alias("lastorder"),
    )
    return agg.select(
        "locationid", "orders", "spend", (F.col("spend").cast("double") / F.col("orders")).alias("meanspend"), "firstorder", "lastorder"
    )


def _local_orders(t: Tables) -> DataFrame:
    return with_local_time(placed_orders(t.order_docs(), exclude_test=True), t.organizations())


def sales_by_daypart(spark: SparkSession, root: str) -> DataFrame:
    """Orders and spend in six local-time dayparts across all locations."""
    t = Tables(spark, root)
    orders = _local_orders(t).withColumn("daypart", sales_daypart(F.hour("orderlocal")))
    return orders.groupBy("daypart").agg(F.count(F.lit(1)).alias("orders"), F.sum("totals.total").cast(DEC).alias("spend"))


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders and spend for each of the 24 local hours, zero-filled."""
    t = Tables(spark, root)
    orders = _local_orders(t).filter(F.col("orderlocal").isNotNull())
    agg = orders.groupBy(F.hour("orderlocal").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totals.total").cast(DEC).alias("spend")
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(agg, "hour", "left").select(
        "hour", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("spend", F.lit(0)).cast(DEC).alias("spend")
    )


def upsell_scorecard(spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2025-02-01") -> DataFrame:
    """Per location over ``[start, end)``: orders, gross sales and upsell revenue."""
    t = Tables(spark, root)
    orders = placed_orders(t.order_docs(), exclude_test=True).withColumn("orderutc", iso_utc("orderDate"))
    orders = orders.filter(
        (F.col("orderutc") >= F.lit(start).cast("timestamp")) & (F.col("orderutc") < F.lit(end).cast("timestamp"))
    )
    zero = f"cast(0 as {DEC})"
    upsell = F.expr(
        f"aggregate(filter(coalesce(items, array()), x -> x.upsellSource is not null), {zero},"
        f" (acc, x) -> cast(acc + coalesce(x.totalPrice, {zero}) as {DEC}))"
    )
    modifiers = F.expr(
        f"aggregate(coalesce(items, array()), {zero}, (acc, x) -> cast(acc + aggregate("
        f"filter(coalesce(x.options, array()), o -> o.price > 0), {zero},"
        f" (a, o) -> cast(a + coalesce(o.totalPrice, {zero}) as {DEC})) as {DEC}))"
    )
    per_loc = orders.groupBy(F.col("locationId").alias("locationid")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("totals.subTotal"), F.lit(0)).cast(DEC).alias("grosssales"),
        F.sum(upsell).cast(DEC).alias("upsellrevenue"),
        F.sum(modifiers).cast(DEC).alias("modifierrevenue"),
    )
    return per_loc.withColumn("totalupsell", (F.col("upsellrevenue") + F.col("modifierrevenue")).cast("decimal(23,3)"))


def live_locations(orgs: DataFrame) -> DataFrame:
    """Live, active, non-test locations (newest staged row per id)."""
    latest = latest_organizations(orgs)
    return latest.filter(
        (F.col("organizationkind") == 1) & (F.col("status") == 2) & F.coalesce("isactive", F.lit(False)) & not_true("istest")
    ).select(F.col("id").alias("locationid"))


def daily_location_report(spark: SparkSession, root: str, day: str = "2025-02-14") -> DataFrame:
    """One business day's money totals and upsell-level counts per live location."""
    t = Tables(spark, root)
    live = live_locations(t.organizations())
    orders = placed_orders(t.order_docs(), exclude_test=True).filter(iso_date("businessDate") == F.lit(day).cast("date"))
    money = orders.groupBy(F.col("locationId").alias("locationid")).agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(f"totals.{f}").cast(DEC).alias(a) for f, a in [("total", "total"), ("subTotal", "subtotal"), ("tax", "tax"), ("tip", "tip"), ("discount", "discount")]],
    )
    levels = (
        orders.select(F.col("locationId").alias("locationid"), F.explode("items").alias("x"))
        .select("locationid", upsell_level(F.col("x.upsellSource.upsellLevelType")).alias("lvl"))
        .groupBy("locationid")
        .agg(*[F.count_if(F.col("lvl") == v).alias(f"{v}level") for v in ("item", "order", "aiitem", "aiorder")])
    )
    out = live.join(money, "locationid", "left").join(levels, "locationid", "left")
    money_cols = [F.coalesce(c, F.lit(0)).cast(DEC).alias(c) for c in ("total", "subtotal", "tax", "tip", "discount")]
    count_cols = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "itemlevel", "orderlevel", "aiitemlevel", "aiorderlevel")]
    return out.select("locationid", count_cols[0], *money_cols, *count_cols[1:])


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised order lines with location, category, item, type, kiosk, customer."""
    t = Tables(spark, root)
    orders = placed_orders(t.order_docs())
    names = locations(t.organizations()).select("locationid", "locationname")
    lines = orders.select(
        F.col("id").alias("transactionheaderid"),
        F.col("locationId").alias("locationid"),
        F.col("orderTypeLabel").alias("ordertypelabel"),
        F.col("kioskSource.name").alias("kioskname"),
        F.col("loyaltyUser.id").alias("frequentcustomerid"),
        F.explode("items").alias("x"),
    )
    return lines.join(names, "locationid", "left").select(
        "transactionheaderid",
        F.col("x.orderItemId").alias("orderitemid"),
        "locationid",
        "locationname",
        F.col("x.categoryName").alias("categoryname"),
        F.col("x.name").alias("itemname"),
        F.col("x.quantity").alias("quantity"),
        F.col("x.totalPrice").alias("totalprice"),
        "ordertypelabel",
        "kioskname",
        "frequentcustomerid",
    )


def sales_report(spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2025-03-31") -> DataFrame:
    """Organisation sales over business dates ``[start, end]``.

    Count, sales, mean ticket, guests (sum of ``guestCount``), sales per
    guest and guests per order per owning organisation, and the orders and
    sales of loyalty customers among them.
    """
    t = Tables(spark, root)
    orders = placed_orders(t.order_docs(), exclude_test=True).withColumn("bdate", iso_date("businessDate"))
    orders = orders.filter(F.col("bdate").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    owners = owner_org(t.org_links())
    loyal = F.col("loyaltyUser.id").isNotNull()
    per_loc = orders.groupBy(F.col("locationId").alias("locationid")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totals.total").cast(DEC).alias("sales"),
        F.sum(F.coalesce("guestCount", F.lit(0))).cast("long").alias("guests"),
        F.count_if(loyal).alias("loyaltyorders"),
        F.sum(F.when(loyal, F.coalesce("totals.total", F.lit(0))).otherwise(0)).cast(DEC).alias("loyaltysales"),
    )
    per_org = per_loc.join(owners, "locationid", "left").groupBy("organizationid").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("orders", "guests", "loyaltyorders")], *[F.sum(c).cast(DEC).alias(c) for c in ("sales", "loyaltysales")]
    )
    return per_org.select(
        "organizationid",
        "orders",
        "sales",
        F.try_divide(F.col("sales").cast("double"), F.col("orders").cast("double")).alias("meanticket"),
        "guests",
        F.try_divide(F.col("sales").cast("double"), F.col("guests").cast("double")).alias("salesperguest"),
        F.try_divide(F.col("guests").cast("double"), F.col("orders").cast("double")).alias("guestsperorder"),
        "loyaltyorders",
        "loyaltysales",
    )


# ---------------------------------------------------------------------------
# Loyalty
# ---------------------------------------------------------------------------


def customer_totals_from(customers: DataFrame, docs: DataFrame) -> DataFrame:
    orders = placed_orders(docs, by_location=False, exclude_test=True)
    per_customer = orders.groupBy(F.col("loyaltyUser.id").alias("frequentcustomerid")).agg(
        F.count(F.lit(1)).alias("ordercount"), F.sum("totals.total").cast(DEC).alias("amountspent")
    )
    return customers.select("frequentcustomerid").join(per_customer, "frequentcustomerid", "left").select(
        "frequentcustomerid",
        F.coalesce("ordercount", F.lit(0)).cast("long").alias("ordercount"),
        F.coalesce("amountspent", F.lit(0)).cast(DEC).alias("amountspent"),
    )


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime order count and spend of each loyalty customer."""
    t = Tables(spark, root)
    return customer_totals_from(t.loyalty_customers(), t.order_docs())


def loyalty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per organisation: customers, active, inactive, orders, spend, mean spend."""
    t = Tables(spark, root)
    agg = t.loyalty_customers().groupBy("organizationid").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("isactive")).alias("active"),
        F.count_if(~F.col("isactive")).alias("inactive"),
        F.sum("ordercount").cast("long").alias("orders"),
        F.sum("amountspent").cast(DEC).alias("spend"),
    )
    return agg.withColumn(
        "meanspend", F.when(F.col("orders") != 0, F.col("spend").cast("double") / F.col("orders"))
    )


# ---------------------------------------------------------------------------
# Upsell conversion
# ---------------------------------------------------------------------------


def offered_quantity(c) -> F.Column:
    """Selected quantity text: ``true`` counts 1, an integer counts itself, else 0."""
    t = F.trim(c)
    return F.when(F.lower(t) == "true", 1).when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int")).otherwise(0)


def latest_menu_prices(menu: DataFrame) -> DataFrame:
    """Newest menu row per item: ``menuitemid`` and ``price`` in currency."""
    latest = latest_per_key(
        menu,
        ["menuitemid"],
        [F.col("gms_modified_on").desc_nulls_last(), F.col("mapping_modified_on").desc_nulls_last(), F.col("locationid").asc()],
    )
    return latest.select("menuitemid", (F.col("pricecents").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("price"))


def upsell_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per offered menu item: times offered, selected and quantity selected."""
    t = Tables(spark, root)
    orders = placed_orders(t.order_docs(), by_location=False)
    prompts = orders.select(F.explode("upsellInformation.upsellPrompt").alias("p"))
    offers = prompts.select(F.col("p.selectedItems").alias("sel"), F.explode("p.offeredItems").alias("o")).filter(
        F.col("o.itemId").startswith("itm-")
    )
    match = F.try_element_at(F.filter(F.coalesce("sel", F.array()), lambda s: s["itemId"] == F.col("o.itemId")), F.lit(1))
    offers = offers.select(F.col("o.itemId").alias("itemid"), match.alias("m"))
    agg = offers.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("offered"),
        F.count("m").alias("selected"),
        F.coalesce(F.sum(F.when(F.col("m").isNotNull(), offered_quantity(F.col("m.quantity")))), F.lit(0)).cast("long").alias("quantity"),
    )
    prices = latest_menu_prices(t.menu_entries()).withColumnRenamed("menuitemid", "itemid")
    return agg.join(prices, "itemid", "left")


# ---------------------------------------------------------------------------
# Surveys
# ---------------------------------------------------------------------------


def latest_responses(responses: DataFrame) -> DataFrame:
    """Newest version of each survey response (by ``modifiedon``)."""
    return latest_per_key(responses, ["surveytransid"], [F.col("modifiedon").desc()])


def survey_report(spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2025-02-01") -> DataFrame:
    """Completed survey responses in ``[start, end)`` with calendar attributes."""
    t = Tables(spark, root)
    r = latest_responses(t.survey_responses()).filter(F.col("surveytransstatus") == "2")
    r = r.filter((F.col("modifiedon") >= F.lit(start).cast("timestamp")) & (F.col("modifiedon") < F.lit(end).cast("timestamp")))
    d = F.to_date("modifiedon")
    return r.select(
        "surveytransid",
        "locationid",
        "surveyid",
        "itemid",
        "rating",
        d.alias("date"),
        F.hour("modifiedon").alias("hour"),
        sunday_weekday(d).alias("weekday"),
        calendar_week(d).alias("week"),
        calendar_daypart(F.hour("modifiedon")).alias("daypart"),
    )


# ---------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------

# The kiosk funnel: output column and lower-case category/type of the step.
FUNNEL_STEPS = [
    ("started", "session", "started"),
    ("menu", "service", "select"),
    ("item", "item", "selected"),
    ("checkout", "checkout", "viewed"),
    ("payment", "payment", "create"),
    ("paid", "order", "paidinfull"),
    ("closed", "session", "closed"),
]


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per location, how many kiosk sessions reach each funnel step."""
    t = Tables(spark, root)
    ev = t.kiosk_events().filter((F.lower("module") == "kiosk") & ~is_blank("token"))
    cat, typ = F.lower("category"), F.lower("type")
    per_session = ev.groupBy("location", "token").agg(
        *[F.max(((cat == c) & (typ == ty)).cast("int")).alias(name) for name, c, ty in FUNNEL_STEPS]
    )
    per_loc = per_session.groupBy("location").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(name).cast("long").alias(name) for name, _, _ in FUNNEL_STEPS]
    )
    return per_loc.withColumn("paidrate", F.col("paid") / F.col("sessions"))


def approx_daily_sessions(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct kiosk sessions per location and UTC day.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): small days stay
    exact coupon lists, large ones use 2^lg_config_k buckets (about 0.8%
    standard error at 14), and the sketches combine map-side before the
    shuffle, so a busy location never gathers its tokens in one task.
    """
    t = Tables(spark, root)
    ev = t.kiosk_events().filter((F.lower("module") == "kiosk") & ~is_blank("token")).withColumn("eventtime", iso_utc("instant"))
    ev = ev.filter(F.col("eventtime").isNotNull())
    daily = ev.groupBy("location", F.to_date("eventtime").alias("date")).agg(F.hll_sketch_agg("token", lg_config_k).alias("sketch"))
    return daily.select("location", "date", F.hll_sketch_estimate("sketch").cast("double").alias("sessions"))

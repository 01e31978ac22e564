"""Feature tables for model training: transactions, weather, menus, modifiers.

Each feature job is a star join of a fact with small dimensions followed by
date parts.  Incremental refreshes restate from the last loaded date (see
``refresh_from_date``); an empty target means a full load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.functions.columns import not_true
from kiosklake.functions.times import iso_date, iso_weekday, iso_year
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import owner_org, placed_orders, with_local_time
from kiosklake.plans.dimensions import classify, hierarchy, latest_menu_items
from kiosklake.plans.event_facts import item_ratings
from kiosklake.plans.order_facts import labelled_options
from kiosklake.plans.silver import latest_weather_days
from kiosklake.operators.flatten import hourly_weather
from kiosklake.sources.stored import MergedTable, newest_group, number_copies, replace_partitions
from kiosklake.sources.tables import Tables


def weather_hours(days: DataFrame) -> DataFrame:
    """One row per (location, date, hour) of the latest valid weather sync."""
    hours = hourly_weather(latest_weather_days(days))
    return latest_per_key(hours, ["locationid", "weatherdate", "hour"], [F.col("temperature").asc_nulls_last(), F.col("condition").asc_nulls_last()])


def date_parts(ts: Column, prefix: str = "") -> list[Column]:
    return [
        F.year(ts).alias(f"{prefix}year"),
        F.month(ts).alias(f"{prefix}month"),
        F.dayofmonth(ts).alias(f"{prefix}day"),
        F.hour(ts).alias(f"{prefix}hour"),
        F.weekofyear(ts).alias(f"{prefix}isoweek"),
        iso_weekday(ts).alias(f"{prefix}weekday"),
    ]


def refresh_from_date(target: DataFrame, fresh: DataFrame, date_col: str) -> DataFrame:
    """Restate a feature table from its last loaded date; empty target = full load."""
    if target.isEmpty():
        return fresh
    last = target.agg(F.max(date_col)).first()[0]
    if last is None:
        return fresh
    # A literal date prunes partitions.  Rows without a date belong to no period and come from the fresh side.
    return target.filter(F.col(date_col) < F.lit(last)).unionByName(fresh.filter((F.col(date_col) >= F.lit(last)) | F.col(date_col).isNull()))


def transaction_lines(orders: DataFrame, orgs: DataFrame, *also: str) -> DataFrame:
    """The item lines of placed orders with their local time and the columns named ``also``."""
    return with_local_time(orders, orgs).select(
        F.col("id").alias("transactionheaderid"),
        F.col("locationId").alias("locationid"),
        "orderlocal",
        *also,
        F.explode("items").alias("i"),
    ).select("transactionheaderid", "locationid", "orderlocal", *also, F.col("i.orderItemId").alias("orderitemid"), F.col("i.menuItemId").alias("itemid"), "i.quantity", F.col("i.totalPrice").alias("totalprice"))


def with_weather(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Feature rows of item lines: local date parts and the weather of that hour."""
    w = weather_hours(days).select(
        F.col("locationid").alias("_wl"), F.col("weatherdate").alias("_wd"), F.col("hour").alias("_wh"), "temperature", "humidity", "condition"
    )
    cond = (F.col("locationid") == F.col("_wl")) & (F.to_date("orderlocal") == F.col("_wd")) & (F.hour("orderlocal") == F.col("_wh"))
    return lines.join(w, cond, "left").select(
        "transactionheaderid", "orderitemid", "locationid", "itemid", "quantity", "totalprice", *date_parts(F.col("orderlocal")), "temperature", "humidity", "condition"
    )


def ml_transactions_from(docs: DataFrame, orgs: DataFrame, days: DataFrame) -> DataFrame:
    return with_weather(transaction_lines(placed_orders(docs, exclude_test=True), orgs), days)


def stored_lines(spark: SparkSession, path: str) -> MergedTable:
    """Item lines of all orders stored so far; an order's lines are those of its newest version."""
    return MergedTable(spark, path, newest_group(["locationid", "transactionheaderid"], F.col("arrived").desc()))


def add_transactions(spark: SparkSession, path: str, docs: DataFrame, orgs: DataFrame) -> None:
    """Restate the stored item lines of the orders in a batch of documents; earlier documents are not read."""
    orders = placed_orders(docs.withColumn("arrived", F.col("_ts")))
    # A version that is a test or has no items leaves a marker row, so that the lines of earlier versions go.
    markers = orders.select(F.col("id").alias("transactionheaderid"), F.col("locationId").alias("locationid"), "arrived")
    lines = transaction_lines(orders.filter(not_true("isTestOrder")), orgs, "arrived")
    table = stored_lines(spark, path)
    table.add(number_copies(lines).withColumn("isline", F.lit(True)).unionByName(markers, allowMissingColumns=True))
    table.compact()


def stored_transactions(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """The transaction features of all stored orders, with the weather as it is known now."""
    return with_weather(stored_lines(spark, path).read().filter("isline"), days)


def ml_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per placed order item line with local date parts and weather."""
    t = Tables(spark, root)
    return ml_transactions_from(t.order_docs(), t.organizations(), t.weather_days())


def ml_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather features with the owning organisation and date parts."""
    t = Tables(spark, root)
    w = hourly_weather(latest_weather_days(t.weather_days())).join(owner_org(t.org_links()), "locationid", "left")
    d = F.col("weatherdate")
    return w.select(
        "locationid",
        "organizationid",
        "weatherdate",
        "hour",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("isoweek"),
        iso_weekday(d).alias("weekday"),
        "temperature",
        "humidity",
        "condition",
        "precipitationmm",
    )


def ml_menu_entities(spark: SparkSession, root: str) -> DataFrame:
    """Menu item attributes with rating count and mean per location and category."""
    t = Tables(spark, root)
    h = hierarchy(t.menu_entries())
    r = item_ratings(t.survey_responses()).withColumnRenamed("itemid", "menuitemid")
    j = h.join(r, "menuitemid", "left")
    return j.select(
        "locationid",
        "categoryid",
        "categoryname",
        "menuitemid",
        "menuitemname",
        "itemtype",
        "pricecents",
        "isactive",
        F.coalesce("ratingcount", F.lit(0)).cast("long").alias("ratingcount"),
        "ratingmean",
    )


def latest_modifiers(mods: DataFrame) -> DataFrame:
    """Newest modifier row per modifier id (name and price)."""
    return latest_per_key(
        mods,
        ["modifierid"],
        [F.col("modifier_modified_on").desc_nulls_last(), F.col("mapping_modified_on").desc_nulls_last(), F.col("menuitemid").asc(), F.col("modifiergroupid").asc()],
    )


def ml_modifier_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Modifier impressions with modifier and item attributes."""
    t = Tables(spark, root)
    h = placed_orders(t.order_docs(), by_location=False)
    x = h.select("id", "locationId", F.explode("upsellInformation.modifierImpressions").alias("m")).select(
        "id", "locationId", F.col("m.itemId").alias("itemid"), F.col("m.strategy").alias("strategy"), F.explode("m.recommendations").alias("r")
    )
    mods = latest_modifiers(t.modifier_entries()).select(F.col("modifierid").alias("_mid"), "modifiername", "price")
    items = latest_menu_items(t.menu_entries()).select(F.col("menuitemid").alias("_iid"), F.col("menuitemname").alias("itemname"), "catalogid")
    j = x.join(mods, F.col("r.modifierId") == F.col("_mid"), "left").join(items, F.col("itemid") == F.col("_iid"), "left")
    return j.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        "itemid",
        "itemname",
        "catalogid",
        F.col("r.modifierId").alias("modifierid"),
        "modifiername",
        "price",
        F.col("r.position").alias("position"),
        F.col("r.selected").alias("selected"),
        "strategy",
    )


def ml_modifier_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Purchased modifiers of placed orders labelled with selection type and action."""
    t = Tables(spark, root)
    h = placed_orders(t.order_docs(), by_location=False, exclude_test=True)
    x = labelled_options(h, t.modifier_entries())
    return x.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        "orderitemid",
        "itemid",
        "modifierid",
        "modifiergroupid",
        F.col("_q").alias("quantity"),
        "selectiontype",
        "action",
        iso_date("businessDate").alias("businessdate"),
    )


def largest_owner(links: DataFrame) -> DataFrame:
    """The organisation owning the most locations (ties: smallest id)."""
    owned = links.filter(F.col("organizationtype") == 0).groupBy("organizationid").agg(F.countDistinct("locationid").alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("organizationid").asc())
    return owned.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select("organizationid")


def modifier_mapping_for(scope_orgs: DataFrame, links: DataFrame, menu: DataFrame, mods: DataFrame) -> DataFrame:
    """Item × group × modifier rows for every location of the scope organisations."""
    locs = links.filter(F.col("organizationtype") == 0).join(scope_orgs, "organizationid", "left_semi").select("locationid").distinct()
    return modifier_mapping_at(menu.join(locs, "locationid", "left_semi"), mods)


def modifier_mapping_at(menu: DataFrame, mods: DataFrame) -> DataFrame:
    """Item × group × modifier rows for every location of ``menu``."""
    catalogs = menu.select("locationid", "catalogid").distinct()
    mapping = latest_per_key(
        mods, ["menuitemid", "modifiergroupid", "modifierid"], [F.col("mapping_modified_on").desc(), F.col("catalogid").asc()]
    )
    j = catalogs.join(mapping, "catalogid")
    return j.select(
        "locationid",
        "menuitemid",
        "modifiergroupid",
        "modifierid",
        "modifiergroupname",
        "modifiername",
        "min_selection",
        "max_selection",
        "isdefault",
        "price",
    ).distinct()


def replace_mapping(spark: SparkSession, path: str, organization: str, links: DataFrame, menu: DataFrame, mods: DataFrame) -> None:
    """Write the modifier mapping of one organisation in place of its stored one; others keep their files."""
    rows = modifier_mapping_for(spark.createDataFrame([(organization,)], "organizationid string"), links, menu, mods)
    replace_partitions(rows.withColumn("organizationid", F.lit(organization)), path, ["organizationid"])


def ml_modifier_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Modifier mapping features for every location of the largest organisation."""
    t = Tables(spark, root)
    links = t.org_links()
    return modifier_mapping_for(largest_owner(links), links, t.menu_entries(), t.modifier_entries())


def ml_upsell_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Upsell offer features with date parts and item class.

    Item offers use the offered item; category offers use the selected
    item.  The class comes from the keyword rules on the item's category.
    """
    from kiosklake.plans.order_facts import offer_analysis_from

    t = Tables(spark, root)
    offers = offer_analysis_from(t.order_docs(), t.menu_entries())
    h = with_local_time(placed_orders(t.order_docs(), by_location=False), t.organizations()).select(
        F.col("id").alias("transactionheaderid"), F.col("locationId").alias("locationid"), "orderlocal"
    )
    item = F.when(F.col("offertype") == "item", F.col("offeredid")).otherwise(F.col("selecteditemid"))
    cats = latest_menu_items(t.menu_entries()).select(F.col("menuitemid").alias("_iid"), F.col("categoryname").alias("_cn"))
    j = offers.join(h, "transactionheaderid", "left").withColumn("itemid", item).join(cats, F.col("itemid") == F.col("_iid"), "left")
    cls, typ = classify("_cn")
    return j.select(
        "transactionheaderid",
        "locationid",
        "promptid",
        "offeredid",
        "offertype",
        "itemid",
        (F.col("selecteditemid").isNotNull()).alias("converted"),
        "quantity",
        *date_parts(F.col("orderlocal")),
        cls.alias("itemclass"),
        typ.cast("int").alias("itemclasstype"),
    )


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per loyalty customer: orders, mean spend, favourite items and upsell counts."""
    t = Tables(spark, root)
    customers = t.loyalty_customers().select("frequentcustomerid")
    o = placed_orders(t.order_docs(), exclude_test=True).withColumn("frequentcustomerid", F.col("loyaltyUser.id"))
    return profiles_of(o.join(customers, "frequentcustomerid", "left_semi"), ["frequentcustomerid"])


def organization_customer_profiles(orders: DataFrame, customers: DataFrame, owners: DataFrame) -> DataFrame:
    """Profiles per organisation, from its customers' orders at its own locations."""
    places = owners.select("organizationid", F.col("locationid").alias("_loc"))
    o = orders.withColumn("frequentcustomerid", F.col("loyaltyUser.id")).join(F.broadcast(places), F.col("locationId") == F.col("_loc"))
    keys = ["organizationid", "frequentcustomerid"]
    return profiles_of(o.join(customers.select(keys), keys, "left_semi"), keys)


def profiles_of(o: DataFrame, keys: list[str]) -> DataFrame:
    """Order count, mean spend, favourite items and upsell counts of the orders ``o`` per ``keys``."""
    prompts = F.coalesce(F.col("upsellInformation.upsellPrompt"), F.array())
    n_offered = F.aggregate(prompts, F.lit(0).cast("long"), lambda acc, p: acc + F.coalesce(F.size(p["offeredItems"]), F.lit(0)).cast("long"))
    n_taken = F.aggregate(prompts, F.lit(0).cast("long"), lambda acc, p: acc + F.coalesce(F.size(p["selectedItems"]), F.lit(0)).cast("long"))
    base = o.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("totals.total").cast("double")).alias("meanspend"),
        F.sum(n_offered).cast("long").alias("offered"),
        F.sum(n_taken).cast("long").alias("taken"),
    )
    lines = (
        o.select(*keys, F.col("locationId").alias("locationid"), F.explode("items.menuItemId").alias("itemid"))
        .filter(F.col("itemid").isNotNull())
        .groupBy(*keys, "locationid", "itemid")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def ranked(df: DataFrame, group: list[str]) -> DataFrame:
        s = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), "itemid")))
        return df.groupBy(*group).agg(F.transform(s, lambda x: x["itemid"]).alias("items"))

    overall = ranked(lines.groupBy(*keys, "itemid").agg(F.sum("n").alias("n")), keys).withColumnRenamed("items", "favourites")
    per_loc = ranked(lines, [*keys, "locationid"])
    per_loc = per_loc.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("locationid", "items"))).alias("locationfavourites")
    )
    out = base.join(overall, keys, "left").join(per_loc, keys, "left")
    return out.select(
        *keys,
        "orders",
        "meanspend",
        F.coalesce("favourites", F.array().cast("array<string>")).alias("favourites"),
        F.coalesce("locationfavourites", F.array().cast("array<struct<locationid:string,items:array<string>>>")).alias("locationfavourites"),
        "offered",
        "taken",
    )


def weekly_modifier_adds(docs: DataFrame) -> DataFrame:
    """How often each modifier is added to each item, per location, ISO year and week."""
    o = placed_orders(docs, exclude_test=True).withColumn("bdate", iso_date("businessDate"))
    lines = (
        o.select(F.col("locationId").alias("locationid"), iso_year(F.col("bdate")).alias("yyyy"), F.weekofyear("bdate").alias("ww"), F.explode("items").alias("i"))
        .filter(F.col("i.menuItemId").isNotNull())
        .select("locationid", "yyyy", "ww", F.col("i.menuItemId").alias("itemid"), F.explode("i.options.modifierId").alias("modifierid"))
        .filter(F.col("modifierid").isNotNull())
    )
    return lines.groupBy("locationid", "yyyy", "ww", "modifierid", "itemid").agg(F.count(F.lit(1)).alias("adds"))


def modifier_popularity(spark: SparkSession, root: str, year: int = 2025, week: int = 5) -> DataFrame:
    """Items each modifier is added to in one ISO week, per location and organisation."""
    t = Tables(spark, root)
    per_loc = weekly_modifier_adds(t.order_docs()).filter((F.col("yyyy") == year) & (F.col("ww") == week)).drop("yyyy", "ww")
    loc_level = per_loc.select(F.lit("location").alias("level"), F.col("locationid").alias("scope"), "modifierid", "itemid", "adds")
    org_level = (
        per_loc.join(owner_org(t.org_links()), "locationid")
        .groupBy(F.col("organizationid").alias("scope"), "modifierid", "itemid")
        .agg(F.sum("adds").cast("long").alias("adds"))
        .select(F.lit("organization").alias("level"), "scope", "modifierid", "itemid", "adds")
    )
    both = loc_level.unionByName(org_level)
    g = Window.partitionBy("level", "scope", "modifierid")
    return both.select(
        "level",
        "scope",
        "modifierid",
        "itemid",
        "adds",
        F.floor(F.col("adds") * 100 / F.sum("adds").over(g)).cast("long").alias("pct"),
        F.row_number().over(g.orderBy(F.col("adds").desc(), F.col("itemid").asc())).alias("rank"),
    )

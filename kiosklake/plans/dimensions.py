"""Dimension jobs: type 1 refreshes of staged reference data.

Reference tables (organisations, kiosks, menus, modifiers) are small next to
the facts; their refreshes are keyed windows and joins that Spark runs in
parallel without special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.functions.columns import blank_to_null_raw
from kiosklake.functions.text import uuid5
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import PLACED, latest_organizations
from kiosklake.sources.tables import Tables

# ---------------------------------------------------------------------------
# Dimension specs: natural key and ordering column of each staged dimension.
# ---------------------------------------------------------------------------

# name, source table, natural key, newest-first ordering column
DIMENSION_SPECS = [
    ("catalog", "menu_entries", ["catalogid"], "mapping_modified_on"),
    ("category_hierarchy", "menu_entries", ["locationid", "categoryid", "menuitemid"], "mapping_modified_on"),
    ("itemcategory", "menu_entries", ["locationid", "categoryid"], "mapping_modified_on"),
    ("menuitem", "menu_entries", ["menuitemid"], "gms_modified_on"),
    ("kiosk", "kiosks", ["locationid", "kioskid"], "devicecreatedon"),
    ("modifier", "modifier_entries", ["modifierid"], "modifier_modified_on"),
    ("modifier_group", "modifier_entries", ["modifiergroupid"], "mapping_modified_on"),
    ("modifier_group_mapping", "modifier_entries", ["modifiergroupid", "modifierid"], "mapping_modified_on"),
    ("organizationlocation", "org_links", ["organizationid", "locationid"], "sysinserttime"),
    ("frequentcustomer", "loyalty_customers", ["frequentcustomerid"], "syscosmosts"),
]


def refresh_dimension(stage: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per non-null natural key: the newest staged row (NULLs last)."""
    rows = stage.filter(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)) if len(keys) > 1 else stage.filter(F.col(keys[0]).isNotNull())
    tie = [F.col(c).asc_nulls_last() for c in stage.columns if c not in keys and c != order]
    return latest_per_key(rows, keys, [F.col(order).desc_nulls_last(), *tie])


def refresh_all_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each refreshed dimension (exactly ten rows)."""
    t = Tables(spark, root)
    counts = None
    for name, table, keys, _ in DIMENSION_SPECS:
        src = t.read(table).select(*keys)
        nonnull = src.filter(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)) if len(keys) > 1 else src.filter(F.col(keys[0]).isNotNull())
        one = nonnull.distinct().agg(F.count(F.lit(1)).alias("rowcount")).select(F.lit(name).alias("dimension"), "rowcount")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def refresh_modifier_dimension_from(mods: DataFrame) -> DataFrame:
    latest = latest_per_key(
        mods,
        ["modifierid"],
        [
            F.col("modifier_modified_on").desc_nulls_last(),
            F.col("mapping_modified_on").desc_nulls_last(),
            F.col("menuitemid").asc(),
            F.col("modifiergroupid").asc(),
        ],
    )
    return latest.select("modifierid", "modifiername", "price", "isactive", "isdefault", "modifier_modified_on")


def refresh_modifier_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 modifier dimension: newest staged version of each modifier."""
    return refresh_modifier_dimension_from(Tables(spark, root).modifier_entries())


def latest_menu_items(menu: DataFrame) -> DataFrame:
    """Newest menu row per item id (by item change time, then mapping time)."""
    return latest_per_key(
        menu,
        ["menuitemid"],
        [F.col("gms_modified_on").desc_nulls_last(), F.col("mapping_modified_on").desc_nulls_last(), F.col("locationid").asc()],
    )


def menu_with_prices(spark: SparkSession, root: str) -> DataFrame:
    """Active menu items and combos with their latest price in currency."""
    m = latest_menu_items(Tables(spark, root).menu_entries()).filter(F.col("isactive"))
    return m.select(
        "menuitemid",
        "menuitemname",
        F.col("itemtype").alias("entitytype"),
        "catalogid",
        (F.col("pricecents").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("price"),
    )


def catalog_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Category → item → modifier group → modifier bridge per catalog."""
    t = Tables(spark, root)
    items = t.menu_entries().select("catalogid", "categoryid", "menuitemid").distinct()
    mods = t.modifier_entries().select("catalogid", "menuitemid", "modifiergroupid", "modifierid").distinct()
    return items.join(mods, ["catalogid", "menuitemid"]).select(
        "catalogid", "categoryid", "menuitemid", "modifiergroupid", "modifierid"
    ).distinct()


def hierarchy(menu: DataFrame) -> DataFrame:
    """Newest menu row per (location, category, item)."""
    return latest_per_key(menu, ["locationid", "categoryid", "menuitemid"], [F.col("mapping_modified_on").desc(), F.col("catalogid").asc()])


def master_items(spark: SparkSession, root: str) -> DataFrame:
    """One master key for menu entries sharing a location and normalised name."""
    t = Tables(spark, root)
    h = hierarchy(t.menu_entries()).withColumn("n", F.trim(F.lower("menuitemname")))
    h = h.withColumn("_dups", F.count(F.lit(1)).over(Window.partitionBy("locationid", "n"))).filter(F.col("_dups") > 1)
    sold = (
        t.order_docs()
        .filter(F.col("type") == PLACED)
        .select(F.col("locationId").alias("locationid"), F.explode("items.menuItemId").alias("menuitemid"))
        .groupBy("locationid", "menuitemid")
        .agg(F.count(F.lit(1)).alias("instancecount"))
    )
    out = h.join(sold, ["locationid", "menuitemid"], "left")
    return out.select(
        "locationid",
        "categoryid",
        "menuitemid",
        "menuitemname",
        F.concat(F.lit("mstritm-"), uuid5(F.concat_ws(":", "locationid", "n"))).alias("masteritemid"),
        "instancecount",
    )


# Feature setting ids and the flag column each becomes.
FEATURE_FLAGS = [
    ("feature-loyalty", "loyalty"),
    ("feature-upsell-ai", "upsellai"),
    ("feature-surveys", "surveys"),
    ("feature-charity", "charity"),
    ("feature-tips", "tips"),
    ("feature-table-tent", "tabletent"),
]


def settings_flags(spark: SparkSession, root: str) -> DataFrame:
    """One boolean column per feature from key/value organisation settings."""
    orgs = latest_organizations(Tables(spark, root).organizations())
    s = orgs.select("id", F.from_json("settings", "array<struct<id:string,value:boolean>>").alias("s"))
    cols = []
    for fid, name in FEATURE_FLAGS:
        hits = F.filter("s", lambda e: e["id"] == F.lit(fid))
        flag = F.when(F.size(hits) > 0, F.exists(hits, lambda e: F.coalesce(e["value"], F.lit(False))))
        cols.append(flag.alias(name))
    return s.select("id", *cols)


def refresh_organization(spark: SparkSession, root: str) -> DataFrame:
    """Newest staged organisation and location rows with their kiosk counts."""
    t = Tables(spark, root)
    o = latest_per_key(t.organizations(), ["id"], [F.col("modifiedon").desc()])
    k = t.kiosks().groupBy(F.col("locationid").alias("id")).agg(F.countDistinct("kioskid").alias("kiosks"))
    o = o.join(k, "id", "left")
    return o.select(
        "id",
        "name",
        "organizationkind",
        "parentorganizationid",
        "status",
        "isactive",
        "istest",
        blank_to_null_raw("timezone").alias("timezone"),
        blank_to_null_raw("subscriptionplan").alias("subscriptionplan"),
        F.coalesce("kiosks", F.lit(0)).cast("long").alias("kiosks"),
    )


_COORDS = r"^\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s*,\s*(-?[0-9]+(?:\.[0-9]+)?)\s*\)$"


def refresh_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension with coordinates split and the organisation's charity flag."""
    locs = latest_organizations(Tables(spark, root).organizations()).filter(F.col("organizationkind") == 1)
    ok = F.coalesce(F.col("coordinates").rlike(_COORDS), F.lit(False))
    by_org = Window.partitionBy("parentorganizationid")
    any_true = F.max(F.col("ischarityenabled").cast("int")).over(by_org) == 1
    any_null = F.max(F.col("ischarityenabled").isNull().cast("int")).over(by_org) == 1
    return locs.select(
        F.col("id").alias("locationid"),
        F.col("parentorganizationid").alias("organizationid"),
        F.when(ok, F.regexp_extract("coordinates", _COORDS, 1).cast("double")).alias("latitude"),
        F.when(ok, F.regexp_extract("coordinates", _COORDS, 2).cast("double")).alias("longitude"),
        "ischarityenabled",
        F.when(F.coalesce(any_true, F.lit(False)), True).when(~any_null, False).alias("orgcharity"),
    )


def kiosk_details(spark: SparkSession, root: str) -> DataFrame:
    """Per location: kiosk count, order-type configuration and payment providers."""
    t = Tables(spark, root)
    locs = latest_organizations(t.organizations()).filter(F.col("organizationkind") == 1)
    k = t.kiosks().groupBy("locationid").agg(F.countDistinct("kioskid").alias("kiosks"))
    pays = (
        t.order_docs()
        .filter(F.col("type") == PLACED)
        .select(F.col("locationId").alias("locationid"), F.explode("paymentDetails.paymentIntegrationId").alias("p"))
        .filter(F.col("p").isNotNull())
        .groupBy("locationid")
        .agg(F.array_sort(F.collect_set(F.regexp_replace("p", r"^payment-integration-", ""))).alias("paymentproviders"))
    )
    out = locs.select(F.col("id").alias("locationid"), "ordertypes").join(k, "locationid", "left").join(pays, "locationid", "left")
    return out.select(
        "locationid",
        F.coalesce("kiosks", F.lit(0)).cast("long").alias("kiosks"),
        "ordertypes",
        F.coalesce("paymentproviders", F.array().cast("array<string>")).alias("paymentproviders"),
    )


ORDER_TYPES_JSON = "struct<options:map<string,struct<label:string,enabled:boolean>>>"


def install_base(spark: SparkSession, root: str, live_only: bool = False) -> DataFrame:
    """One wide row per kiosk with location, organisation, live flag and order types."""
    t = Tables(spark, root)
    k = latest_per_key(t.kiosks(), ["kioskid"], [F.col("modifiedon").desc(), F.col("locationid").desc()])
    loc = latest_organizations(t.organizations()).select(
        F.col("id").alias("locationid"),
        F.col("parentorganizationid").alias("organizationid"),
        F.col("status").alias("_status"),
        F.col("isactive").alias("_active"),
        F.when(F.try_parse_json("ordertypes").isNotNull(), F.from_json("ordertypes", ORDER_TYPES_JSON)).alias("_ot"),
    )
    x = k.join(loc, "locationid", "left")
    live = F.coalesce((F.col("_status") == 2) & F.col("_active") & (F.col("kioskmode") == 1), F.lit(False))
    entries = F.map_entries("_ot.options")
    types = F.array_sort(
        F.transform(entries, lambda e: F.struct(e["key"].alias("id"), e["value"]["label"].alias("label"), e["value"]["enabled"].alias("enabled")))
    )
    out = x.select("kioskid", "locationid", "organizationid", "kioskname", "kioskmode", live.alias("live"), types.alias("ordertypes"))
    return out.filter(F.col("live")) if live_only else out


# Ordered keyword rules on the lower-case category name: pattern, class, class type.
ITEM_CLASS_RULES = [
    ("%beverage%", "Drink", 3),
    ("%sauce%", "Other", 6),
    ("%extra%", "Other", 6),
    ("%fixin%", "Side", 2),
    ("%sweet%", "Dessert", 4),
    ("%biscuit%meal%", "Meal", 5),
    ("%boneless%chicken%", "Meal", 5),
    ("%family%meal%", "Meal", 5),
    ("%dinner%", "Meal", 5),
    ("%tender%platter%", "Meal", 5),
    ("%kid%meal%", "Meal", 5),
    ("%limited%time%menu%", "Main", 1),
    ("%bo%favorites%", "Main", 1),
    ("%sandwich%", "Main", 1),
    ("%biscuits%", "Main", 1),
    ("%individual%", "Main", 1),
    ("%regional%favorites%", "Main", 1),
    ("%salad%", "Main", 1),
]


def classify(category_name, rules=ITEM_CLASS_RULES) -> tuple[Column, Column]:
    """Item class and class type from ordered keyword rules; blank is Undefined."""
    c = F.lower(F.col(category_name) if isinstance(category_name, str) else category_name)
    blank = c.isNull() | (c == "")
    cls = F.when(blank, F.lit("Undefined"))
    typ = F.when(blank, F.lit(0))
    for pattern, name, code in rules:
        cls = cls.when(c.like(pattern), F.lit(name))
        typ = typ.when(c.like(pattern), F.lit(code))
    return cls, typ


def classify_items(spark: SparkSession, root: str) -> DataFrame:
    """Menu entries classified by keyword rules on their category name."""
    m = Tables(spark, root).menu_entries().select("locationid", "categoryid", "menuitemid", "categoryname").distinct()
    cls, typ = classify("categoryname")
    return m.select("locationid", "categoryid", "menuitemid", "categoryname", cls.alias("itemclass"), typ.cast("int").alias("itemclasstype"))



def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Hourly calendar from ``start`` to ``end`` with day, week, month, quarter and daypart.

    ``dateid`` is the ``yyyyMMddHH`` hour id; the week counts Sundays from
    2023-01-01 and wraps at 52, with Sunday as weekday 0.  Join a holiday list
    on ``date``.
    """
    from kiosklake.functions.times import calendar_daypart, calendar_week, date_id, iso_weekday, sunday_weekday
    from kiosklake.operators.state import hour_calendar

    h = hour_calendar(spark, start, end)
    d = F.to_date("hourstart")
    return h.select(
        date_id("hourstart").alias("dateid"),
        "hourstart",
        d.alias("date"),
        F.hour("hourstart").alias("hour"),
        sunday_weekday(d).alias("weekday"),
        calendar_week(d).alias("week"),
        F.weekofyear(d).alias("isoweek"),
        iso_weekday(d).alias("isoweekday"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        calendar_daypart(F.hour("hourstart")).alias("daypart"),
    )


def prior_year_calendar(cal: DataFrame, as_of_year: int) -> DataFrame:
    """This year's hours, each with last year's hour of the same week, weekday and hour.

    Returns the distinct (dateid, prioryeardateid) pairs; hours without a
    match keep a NULL prior hour.
    """
    this = cal.filter(F.col("year") == as_of_year).select("dateid", "week", "weekday", "hour")
    last = cal.filter(F.col("year") == as_of_year - 1).select(
        F.col("dateid").alias("prioryeardateid"), F.col("week").alias("_w"), F.col("weekday").alias("_d"), F.col("hour").alias("_h")
    )
    cond = (F.col("week") == F.col("_w")) & (F.col("weekday") == F.col("_d")) & (F.col("hour") == F.col("_h"))
    return this.join(last, cond, "left").select("dateid", "prioryeardateid").distinct()

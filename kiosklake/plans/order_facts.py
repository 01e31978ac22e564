"""Order fact jobs: headers, items, payments, refunds, modifiers, upsell facts.

Facts load from the newest version of each placed order document.  Child
facts are built from the same header rows, so every child has its header.
Lookups against small dimensions (menus, modifier rules, zones) are plain
joins; adaptive execution broadcasts them after measuring their size and
falls back to a sort-merge join when they are large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.columns import blank_to_null, int_text, not_true
from kiosklake.functions.times import date_id, iso_date, iso_utc
from kiosklake.operators.flatten import n_or_zero
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import PLACED, REFUND_TYPES, placed_orders, with_local_time
from kiosklake.sources.tables import Tables

# ---------------------------------------------------------------------------
# Shared expressions
# ---------------------------------------------------------------------------


def repair_order_id(order_id="orderId", session="kioskSessionId", header="id") -> Column:
    """Keep a real order id; a bare ``ord-`` or NULL takes the session id, else the header id."""
    o, s, h = F.col(order_id), F.col(session), F.col(header)
    fallback = F.when(s.isNotNull(), F.concat(F.lit("ord-"), s)).otherwise(
        F.concat(F.lit("ord-"), F.regexp_replace(h, r"^ordevt-", ""))
    )
    return F.when(F.length(o) > 4, o).otherwise(fallback)


def item_count(items="items", combos="combos") -> Column:
    n = n_or_zero(items)
    return F.when(n == 0, n_or_zero(combos)).otherwise(n)


# ---------------------------------------------------------------------------
# Header fact
# ---------------------------------------------------------------------------


def header_fact(docs: DataFrame, *keep: Column) -> DataFrame:
    """One header per (location, header id) from the newest placed version, with the document's columns to ``keep``."""
    h = placed_orders(docs)
    return h.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        repair_order_id().alias("orderid"),
        F.col("kioskSessionId").alias("ordersessionid"),
        F.col("kioskSource.kioskId").alias("kioskid"),
        iso_utc("orderDate").alias("orderdateutc"),
        F.col("totals.total").alias("total"),
        F.col("totals.subTotal").alias("subtotal"),
        item_count().alias("itemcount"),
        (n_or_zero("paymentDetails") > 0).alias("ispaid"),
        F.coalesce("isTestOrder", F.lit(False)).alias("istest"),
        *keep,
    )


def load_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Header fact of an hourly order load (see ``plans.loads`` for the writer)."""
    return header_fact(Tables(spark, root).order_docs())


def localize(headers: DataFrame, orgs: DataFrame) -> DataFrame:
    h = with_local_time(headers, orgs)
    return h.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        F.col("zone").alias("timezone"),
        F.col("orderlocal").alias("orderdatelocal"),
        date_id("orderlocal").alias("dateid"),
        F.coalesce(iso_date("businessDate"), F.to_date("orderlocal")).alias("businessdate"),
    )


def localize_facts(spark: SparkSession, root: str) -> DataFrame:
    """Local order time, local hour id and business date of each header."""
    t = Tables(spark, root)
    return localize(placed_orders(t.order_docs()), t.organizations())


# Session milestones read from kiosk events for the header fact:
# output column, lower-case category, lower-case type, first or last.
HEADER_MILESTONES = [
    ("sessionstart", "session", "started", "min"),
    ("menustart", "service", "select", "min"),
    ("revieworder", "insight", "revieworderclicked", "min"),
    ("checkoutclick", "insight", "checkoutclicked", "min"),
    ("paymentstart", "payment", "create", "min"),
    ("paymentend", "order", "paidinfull", "max"),
]


def session_milestones(events: DataFrame, milestones=HEADER_MILESTONES) -> DataFrame:
    """One row per session token with the first or last time of each milestone."""
    ev = events.filter(F.col("token").isNotNull() & (F.trim("token") != "")).withColumn("t", iso_utc("instant"))
    cat, typ = F.lower("category"), F.lower("type")
    aggs = []
    for name, c, ty, how in milestones:
        hit = F.when((cat == c) & (typ == ty), F.col("t"))
        aggs.append((F.min(hit) if how == "min" else F.max(hit)).alias(name))
    return ev.groupBy(F.col("token").alias("ordersessionid")).agg(*aggs)


def seconds_between(a, b) -> Column:
    """Seconds from ``a`` to ``b`` (exact, millisecond inputs), as decimal(12,3)."""
    micros = F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))
    return F.round(micros.cast("decimal(20,0)") / F.lit(1000000), 3).cast("decimal(12,3)")


def transaction_header(spark: SparkSession, root: str) -> DataFrame:
    """Header fact with order type, local time, session milestones and page times.

    Milestones come from the kiosk events of the order's session; page
    durations are NULL when an end is missing.
    """
    t = Tables(spark, root)
    docs = placed_orders(t.order_docs())
    base = header_fact(t.order_docs())
    local = localize(docs, t.organizations())
    otype = docs.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        F.coalesce(blank_to_null("orderType"), blank_to_null("orderTypeLabel")).alias("ordertypeid"),
        F.coalesce(blank_to_null("orderTypeLabel"), blank_to_null("orderType")).alias("ordertypelabel"),
        F.col("loyaltyUser.id").alias("frequentcustomerid"),
    )
    ms = session_milestones(t.kiosk_events().filter(F.lower("module") == "kiosk"))
    h = base.join(otype, ["locationid", "transactionheaderid"], "left").join(local, ["locationid", "transactionheaderid"], "left")
    h = h.join(ms, "ordersessionid", "left")
    pages = [
        ("welcometime", "sessionstart", "menustart"),
        ("menutime", "menustart", "revieworder"),
        ("reviewtime", "revieworder", "checkoutclick"),
        ("checkouttime", "checkoutclick", "paymentstart"),
        ("paymenttime", "paymentstart", "paymentend"),
        ("totaltime", "sessionstart", "paymentend"),
    ]
    for name, a, b in pages:
        h = h.withColumn(name, seconds_between(a, b))
    return h


# ---------------------------------------------------------------------------
# Items, payments, refunds, modifiers
# ---------------------------------------------------------------------------


def order_lines(h: DataFrame, *also: str) -> DataFrame:
    """Items, combos (cents / 100) and combo components of header rows, one row per line, with the columns named ``also``."""
    ids = ["locationid", "transactionheaderid", "ordersessionid", *also]
    keep = [F.col("locationId").alias("locationid"), F.col("id").alias("transactionheaderid"), F.col("kioskSessionId").alias("ordersessionid"), *also]
    items = h.select(*keep, F.explode("items").alias("i")).select(
        *ids,
        F.col("i.orderItemId").alias("itemid"),
        F.col("i.name").alias("itemname"),
        F.lit("item").alias("itemtype"),
        F.col("i.menuItemId").alias("dimmenuitemid"),
        F.lit(None).cast("string").alias("comboid"),
        F.col("i.quantity").alias("itemquantity"),
        F.col("i.unitPrice").alias("itemunitprice"),
        F.col("i.upsellSource.upsellLevelType").alias("upselllevel"),
        F.exists(F.coalesce("i.options", F.array()), lambda o: ~F.coalesce(o["isDefault"], F.lit(False))).alias("customize"),
    )
    combos = h.select(*keep, F.explode("combos").alias("c"))
    combo_lines = combos.select(
        *ids,
        F.col("c.orderItemId").alias("itemid"),
        F.col("c.name").alias("itemname"),
        F.lit("combo").alias("itemtype"),
        F.col("c.comboId").alias("dimmenuitemid"),
        F.col("c.comboId").alias("comboid"),
        F.col("c.quantity").alias("itemquantity"),
        (F.col("c.unitPriceCents").cast("decimal(20,0)") / 100).cast("decimal(12,3)").alias("itemunitprice"),
        F.lit(None).cast("string").alias("upselllevel"),
        F.lit(False).alias("customize"),
    )
    components = combos.select(*ids, "c", F.explode("c.componentSelections").alias("s")).select(
        *ids,
        F.col("s.item.orderItemId").alias("itemid"),
        F.col("s.item.name").alias("itemname"),
        F.lit("combocomponent").alias("itemtype"),
        F.col("s.item.menuItemId").alias("dimmenuitemid"),
        F.col("c.comboId").alias("comboid"),
        F.col("s.item.quantity").alias("itemquantity"),
        F.col("s.item.unitPrice").alias("itemunitprice"),
        F.lit(None).cast("string").alias("upselllevel"),
        F.exists(F.coalesce("s.item.options", F.array()), lambda o: ~F.coalesce(o["isDefault"], F.lit(False))).alias("customize"),
    )
    return items.unionByName(combo_lines).unionByName(components)


def session_choices(events: DataFrame) -> DataFrame:
    """Per kiosk session: seconds from the first item selection to the first add-to-cart, and whether a combo size was chosen."""
    kiosk = events.filter(F.lower("module") == "kiosk")
    steps = [("firstselect", "item", "selected", "min"), ("firstcart", "insight", "itemaddedtocart", "min"), ("sizechosen", "insight", "combosizeselected", "min")]
    timing = session_milestones(kiosk, steps)
    return timing.select("ordersessionid", F.abs(seconds_between("firstselect", "firstcart")).alias("selecttocart"), F.col("sizechosen").isNotNull().alias("upgrade"))


def item_fact(lines: DataFrame, choices: DataFrame) -> DataFrame:
    """Order lines with their flags and select-to-cart time."""
    # Orders without a session get a key of their own, so that they do not meet in one task.
    session = F.coalesce("ordersessionid", F.concat(F.lit("none-"), "transactionheaderid"))
    joined = lines.withColumn("ordersessionid", session).join(choices, "ordersessionid", "left").drop("ordersessionid")
    upgrade = F.coalesce("upgrade", F.lit(False)) & (F.col("itemtype") != "item")
    return joined.withColumn("upgrade", upgrade).withColumn("asis", ~F.col("customize") & ~F.col("upgrade"))


def transaction_items(spark: SparkSession, root: str) -> DataFrame:
    """Items, combos and combo components in one line fact.

    Flags per line: ``customize`` when a non-default option was chosen,
    ``upgrade`` when the line belongs to a combo and its session chose a combo size, ``asis`` otherwise.
    ``selecttocart`` is the seconds from the session's first item selection
    to its first add-to-cart, shared by all lines of the order.
    """
    t = Tables(spark, root)
    return item_fact(order_lines(placed_orders(t.order_docs())), session_choices(t.kiosk_events()))


def payments_fact(docs: DataFrame, *keep: Column) -> DataFrame:
    placed = docs.filter(F.col("type") == PLACED)
    p = placed.select("id", "locationId", "_ts", F.posexplode("paymentDetails").alias("pos", "p")).filter(F.col("p.transactionId").isNotNull())
    latest = latest_per_key(p, [F.col("p.transactionId")], [F.col("_ts").desc(), F.col("id").desc(), F.col("pos").asc()])
    return latest.select(
        F.col("p.transactionId").alias("transactionid"),
        F.col("id").alias("transactionheaderid"),
        F.col("locationId").alias("locationid"),
        F.col("p.paymentIntegrationId").alias("paymentintegrationid"),
        F.col("p.paymentMethod").alias("paymentmethod"),
        F.col("p.status").alias("status"),
        F.col("p.amount").alias("amount"),
        *keep,
    )


def transaction_payments(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each payment transaction, keyed by transaction id."""
    return payments_fact(Tables(spark, root).order_docs())


def paid_transaction_ids(docs: DataFrame) -> DataFrame:
    """Distinct payment transaction ids of placed order documents."""
    return (
        docs.filter(F.col("type") == PLACED)
        .select(F.explode("paymentDetails.transactionId").alias("transactionid"))
        .filter(F.col("transactionid").isNotNull())
        .distinct()
    )


def refund_lines(docs: DataFrame) -> DataFrame:
    """The newest version of every refund, one row per refund document."""
    refunds = latest_per_key(docs.filter(F.col("type").isin(*REFUND_TYPES)), ["id"], [F.col("_ts").desc()])
    return refunds.select(
        F.col("id").alias("refundid"),
        F.col("locationId").alias("locationid"),
        F.col("orderId").alias("orderid"),
        F.col("originalTransactionId").alias("originaltransactionid"),
        F.col("refundType").alias("refundtype"),
        F.col("refundedAmount").alias("refundedamount"),
        F.col("_ts").alias("arrived"),
    )


def refund_totals(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Refunds whose payment is known, summed per order with the order's refund status."""
    kept = refunds.join(payments.select("transactionid"), F.col("originaltransactionid") == F.col("transactionid"), "left_semi")
    agg = kept.groupBy("locationid", "orderid").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("refundedamount").cast("decimal(22,3)").alias("refundedtotal"),
        F.max_by("refundtype", F.struct("arrived", "refundid")).alias("_last"),
    )
    status = F.when(F.lower("_last") == "fullrefund", "Fully refunded").otherwise("Partially refunded")
    return agg.select("locationid", "orderid", "refunds", "refundedtotal", status.alias("refundstatus"))


def refund_status(docs: DataFrame) -> DataFrame:
    """Refund totals and status per order, within one set of documents."""
    return refund_totals(refund_lines(docs), paid_transaction_ids(docs))


def apply_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds with a matching payment, summarised per order with its status."""
    return refund_status(Tables(spark, root).order_docs())


def item_modifier_fact(docs: DataFrame, *also: str) -> DataFrame:
    h = placed_orders(docs, by_location=False)
    x = h.select("id", "locationId", *also, F.posexplode("items").alias("ip", "i")).filter(F.col("i.orderItemId").isNotNull())
    x = x.select("id", "locationId", *also, "ip", F.col("i.orderItemId").alias("orderitemid"), F.posexplode("i.options").alias("op", "o"))
    x = x.filter(F.col("o.modifierId").isNotNull())
    keys = ["id", "orderitemid", F.col("o.modifierGroupId"), F.col("o.modifierId")]
    x = latest_per_key(x, keys, [F.col("ip").asc(), F.col("op").asc()])
    return x.select(
        F.col("id").alias("transactionheaderid"),
        "orderitemid",
        F.col("o.modifierGroupId").alias("modifiergroupid"),
        F.col("o.modifierId").alias("modifierid"),
        F.col("locationId").alias("locationid"),
        F.coalesce("o.quantity", F.lit(1)).cast("int").alias("quantity"),
        F.col("o.freeQuantity").alias("freequantity"),
        F.col("o.price").alias("price"),
        F.col("o.totalPrice").alias("totalprice"),
        *also,
    )


def item_modifier_facts(spark: SparkSession, root: str) -> DataFrame:
    """Item modifier fact keyed by header, item line, group and modifier."""
    return item_modifier_fact(Tables(spark, root).order_docs())


def backfill_from_parent(child: DataFrame, header: DataFrame, key: str, fills: dict[str, Column]) -> DataFrame:
    """Fill NULL child columns from the parent row joined on ``key``.

    ``fills`` maps a child column to the parent expression that fills it;
    values already on the child are kept.
    """
    parent = header.select(F.col(key).alias("_pk"), *[expr.alias(f"_p_{c}") for c, expr in fills.items()])
    joined = child.join(parent, child[key] == F.col("_pk"), "left")
    for c in fills:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_p_{c}")))
    return joined.drop("_pk", *[f"_p_{c}" for c in fills])


def header_backfill_values() -> dict[str, Column]:
    """Header columns that fill missing values on item fact rows."""
    return {
        "locationid": F.col("locationId"),
        "businessdate": iso_date("businessDate"),
        "frequentcustomerid": F.col("loyaltyUser.id"),
        "kioskid": F.col("kioskSource.kioskId"),
    }


# ---------------------------------------------------------------------------
# Upsell prompts and modifier recommendations
# ---------------------------------------------------------------------------


def recommendations_fact(docs: DataFrame) -> DataFrame:
    h = placed_orders(docs, by_location=False)
    p = h.select("id", "locationId", F.posexplode("upsellInformation.upsellPrompt").alias("pos", "p"))
    p = latest_per_key(p, ["locationId", "id", F.col("p.promptId")], [F.col("pos").asc()])
    return p.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        F.col("p.promptId").alias("recommendationid"),
        F.transform("p.offeredItems", lambda o: o["itemId"]).alias("offereditems"),
        F.transform("p.selectedItems", lambda o: o["itemId"]).alias("selecteditems"),
        (n_or_zero("p.selectedItems") > 0).alias("isconverted"),
    )


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """One recommendation row per upsell prompt of each order."""
    return recommendations_fact(Tables(spark, root).order_docs())


def prompt_versions(docs: DataFrame) -> DataFrame:
    """Every version of each upsell prompt: what was offered and selected when a document arrived.

    Test orders and prompts without an id or offers are left out; an id repeated within a document keeps its first prompt.
    """
    placed = docs.filter((F.col("type") == PLACED) & ~F.coalesce("isTestOrder", F.lit(False)))
    prompts = placed.select("locationId", "id", "_ts", F.posexplode("upsellInformation.upsellPrompt").alias("pos", "p")).filter("p.promptId is not null and p.offeredItems is not null")
    first = latest_per_key(prompts, ["locationId", "id", F.col("p.promptId"), "_ts"], [F.col("pos").asc()])
    return first.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        F.col("p.promptId").alias("recommendationid"),
        F.col("_ts").alias("arrived"),
        F.col("p.offeredItems.itemId").alias("offereditems"),
        F.col("p.selectedItems.itemId").alias("selecteditems"),
    )


def settled_recommendations(versions: DataFrame) -> DataFrame:
    """One row per prompt: the first offers, and the selection that converted it, or else the newest one.

    A converted recommendation never changes again, in whichever loads its versions arrived.
    """
    converted = F.when(n_or_zero("selecteditems") > 0, F.col("arrived"))
    chosen = F.struct("selecteditems")
    settled = versions.groupBy("locationid", "transactionheaderid", "recommendationid").agg(
        F.min_by("offereditems", "arrived").alias("offereditems"),
        F.coalesce(F.min_by(chosen, converted), F.max_by(chosen, "arrived")).alias("s"),
    )
    return settled.select("locationid", "transactionheaderid", "recommendationid", "offereditems", "s.selecteditems", (n_or_zero("s.selecteditems") > 0).alias("isconverted"))


def selected_quantity(c) -> Column:
    """Selected quantity text as int: ``true`` is 1, other text NULL."""
    return F.when(F.lower(F.trim(c)) == "true", F.lit(1)).otherwise(int_text(c))


def offer_analysis_from(docs: DataFrame, menu: DataFrame) -> DataFrame:
    h = placed_orders(docs, by_location=False)
    prompts = h.select("id", "locationId", F.explode("upsellInformation.upsellPrompt").alias("p")).select(
        "id", "locationId", F.col("p.promptId").alias("promptid"), F.col("p.selectedItems").alias("sel"), F.explode("p.offeredItems").alias("o")
    )
    base = prompts.select(
        F.col("id").alias("transactionheaderid"), "promptid", "locationId", "sel", F.col("o.itemId").alias("offeredid")
    )
    # Item offers: selected when some selected element names the same item.
    item_offers = base.filter(F.col("offeredid").startswith("itm-"))
    match = F.try_element_at(F.filter(F.coalesce("sel", F.array()), lambda s: s["itemId"] == F.col("offeredid")), F.lit(1))
    item_rows = item_offers.select(
        "transactionheaderid", "promptid", "offeredid", F.lit("item").alias("offertype"), match["itemId"].alias("selecteditemid"), selected_quantity(match["quantity"]).alias("quantity")
    )
    # Category offers: each selected element that belongs to the category at the location.
    cat_offers = base.filter(F.col("offeredid").startswith("cat-"))
    members = menu.select(F.col("locationid").alias("_loc"), F.col("categoryid").alias("_cat"), F.col("menuitemid").alias("_item")).distinct()
    selected = cat_offers.select("transactionheaderid", "promptid", "locationId", "offeredid", F.explode("sel").alias("s"))
    cat_rows = selected.join(
        members,
        (F.col("locationId") == F.col("_loc")) & (F.col("offeredid") == F.col("_cat")) & (F.col("s.itemId") == F.col("_item")),
        "inner",
    ).select("transactionheaderid", "promptid", "offeredid", F.lit("category").alias("offertype"), F.col("s.itemId").alias("selecteditemid"), selected_quantity(F.col("s.quantity")).alias("quantity"))
    # Category offers of prompts that selected nothing.
    empty_rows = cat_offers.filter(n_or_zero("sel") == 0).select(
        "transactionheaderid", "promptid", "offeredid", F.lit("category").alias("offertype"), F.lit(None).cast("string").alias("selecteditemid"), F.lit(None).cast("int").alias("quantity")
    )
    return item_rows.unionByName(cat_rows).unionByName(empty_rows).distinct()


def offer_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Offered versus selected items per prompt: item, category and unselected branches."""
    t = Tables(spark, root)
    return offer_analysis_from(t.order_docs(), t.menu_entries())


def modifier_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a header and at least one modifier impression."""
    return modifier_recommendations_from(Tables(spark, root).order_docs())


def modifier_recommendations_from(docs: DataFrame) -> DataFrame:
    h = placed_orders(docs, by_location=False)
    imps = F.col("upsellInformation.modifierImpressions")
    h = h.filter(n_or_zero(imps) > 0)
    nrec = F.aggregate(imps, F.lit(0).cast("long"), lambda acc, m: acc + F.coalesce(F.size(m["recommendations"]), F.lit(0)).cast("long"))
    return h.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        n_or_zero(imps).alias("nimpressions"),
        nrec.alias("nrecommendations"),
    )


def impression_facts(spark: SparkSession, root: str) -> DataFrame:
    """Modifier impression fact with the order's local time."""
    t = Tables(spark, root)
    return impressions_from(t.order_docs(), t.organizations())


def impressions_from(docs: DataFrame, orgs: DataFrame) -> DataFrame:
    h = with_local_time(placed_orders(docs, by_location=False), orgs)
    x = h.select("id", "locationId", "orderlocal", F.posexplode("upsellInformation.modifierImpressions").alias("mp", "m")).select(
        "id", "locationId", "orderlocal", "mp", F.col("m.itemId").alias("itemid"), F.posexplode("m.recommendations").alias("rp", "r")
    )
    x = x.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        "itemid",
        F.col("r.modifierId").alias("modifierid"),
        F.col("r.position").alias("position"),
        F.col("r.score").alias("score"),
        F.col("r.selected").alias("selected"),
        F.col("orderlocal").alias("orderdatelocal"),
        "mp",
        "rp",
    )
    x = latest_per_key(x, ["locationid", "transactionheaderid", "itemid", "modifierid", "position"], [F.col("mp").asc(), F.col("rp").asc()])
    return x.drop("mp", "rp")


def interaction_facts(spark: SparkSession, root: str) -> DataFrame:
    """Recorded modifier actions enriched with their item line (source 5)."""
    return interactions_from(Tables(spark, root).order_docs())


def interactions_from(docs: DataFrame) -> DataFrame:
    h = placed_orders(docs, by_location=False)
    x = h.select("id", "locationId", "items", F.explode("upsellInformation.modifierInteractions").alias("a"))
    item = F.try_element_at(
        F.filter(
            F.coalesce("items", F.array()),
            lambda i: (i["menuItemId"] == F.col("a.itemId")) & F.exists(F.coalesce(i["options"], F.array()), lambda o: o["modifierId"] == F.col("a.modifierId")),
        ),
        F.lit(1),
    )
    x = x.withColumn("_item", item)
    opt = F.try_element_at(F.filter(F.col("_item.options"), lambda o: o["modifierId"] == F.col("a.modifierId")), F.lit(1))
    return x.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        F.col("a.itemId").alias("itemid"),
        F.col("a.modifierId").alias("modifierid"),
        F.col("a.modifierGroupId").alias("modifiergroupid"),
        F.col("a.action").alias("action"),
        F.col("_item.orderItemId").alias("orderitemid"),
        opt["quantity"].alias("modifierquantity"),
        opt["price"].alias("modifierprice"),
        F.lit(5).alias("sourceid"),
    )


def modifier_rules(mods: DataFrame) -> DataFrame:
    """Newest default flag and group limits per (group, modifier)."""
    latest = latest_per_key(
        mods,
        ["modifiergroupid", "modifierid"],
        [F.col("mapping_modified_on").desc(), F.col("menuitemid").asc(), F.col("catalogid").asc()],
    )
    return latest.select(
        F.col("modifiergroupid").alias("_g"),
        F.col("modifierid").alias("_m"),
        F.col("isdefault").alias("_d"),
        F.col("min_selection").alias("_mn"),
        F.col("max_selection").alias("_mx"),
    )


def label_selection(d="_d", mn="_mn", mx="_mx", q="_q") -> tuple[Column, Column]:
    """Selection type and action inferred from default flag, limits and quantity.

    A rule whose inputs are NULL does not fire.
    """
    d, mn, mx, q = F.col(d), F.col(mn), F.col(mx), F.col(q)
    optional = (d == F.lit(False)) & (mn == 0) & (mx >= 0)
    required = (d == F.lit(False)) & (mn >= 1) & (mx >= 1)
    default = d == F.lit(True)
    seltype = F.when(optional, "optional").when(required, "required").when(default, "default")
    kept_rule = default & (mn >= 1) & (mx >= 1)
    action = (
        F.when(F.coalesce(optional, F.lit(False)) & (q >= 1), "added")
        .when(F.coalesce(required, F.lit(False)) & (q >= 1), "selected")
        .when(kept_rule & (q >= 1), "kept")
        .when(kept_rule & (q == 0), "removed")
    )
    return seltype, action


def order_options(h: DataFrame) -> DataFrame:
    """One row per option of the items of header rows."""
    x = h.select("id", "locationId", "businessDate", F.explode("items").alias("i")).select(
        "id", "locationId", "businessDate", F.col("i.orderItemId").alias("orderitemid"), F.col("i.menuItemId").alias("itemid"), F.explode("i.options").alias("o")
    )
    return x.select(
        "id",
        "locationId",
        "businessDate",
        "orderitemid",
        "itemid",
        F.col("o.modifierId").alias("modifierid"),
        F.col("o.modifierGroupId").alias("modifiergroupid"),
        F.col("o.quantity").alias("_q"),
    )


def labelled_options(h: DataFrame, mods: DataFrame) -> DataFrame:
    rules = modifier_rules(mods)
    x = order_options(h).join(rules, (F.col("modifiergroupid") == F.col("_g")) & (F.col("modifierid") == F.col("_m")), "left")
    seltype, action = label_selection()
    return x.withColumn("selectiontype", seltype).withColumn("action", action)


def inferred_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Inferred modifier actions for orders with no recorded action (source 6)."""
    t = Tables(spark, root)
    return inferred_interactions_from(t.order_docs(), t.modifier_entries())


def inferred_interactions_from(docs: DataFrame, mods: DataFrame) -> DataFrame:
    h = placed_orders(docs, by_location=False)
    h = h.filter(n_or_zero("upsellInformation.modifierInteractions") == 0)
    x = labelled_options(h, mods)
    return x.select(
        F.col("locationId").alias("locationid"),
        F.col("id").alias("transactionheaderid"),
        "orderitemid",
        "modifiergroupid",
        "modifierid",
        "selectiontype",
        "action",
        F.lit(6).alias("sourceid"),
    )


def order_types_dim(docs: DataFrame) -> DataFrame:
    placed = docs.filter(F.col("type") == PLACED)
    t, l = blank_to_null("orderType"), blank_to_null("orderTypeLabel")
    x = placed.select(
        F.col("locationId").alias("locationid"),
        F.col("kioskSource.kioskId").alias("kioskid"),
        F.coalesce(t, l).alias("ordertypeid"),
        F.coalesce(l, t).alias("label"),
        "id",
        "_ts",
    ).filter(F.col("ordertypeid").isNotNull())
    return x.groupBy("locationid", "kioskid", "ordertypeid").agg(
        F.max_by("label", F.struct("_ts", "id")).alias("label"), F.countDistinct("id").alias("orders")
    )


def order_types(spark: SparkSession, root: str) -> DataFrame:
    """Order-type dimension per location and kiosk; the newest label wins."""
    return order_types_dim(Tables(spark, root).order_docs())


def decode_channel(c) -> Column:
    """Order channel code to label: 0 Kiosk, 1 OnlineOrdering, 2 External."""
    from kiosklake.functions.codes import CHANNELS, decode

    return decode(c, CHANNELS)


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Placed orders per channel label."""
    h = placed_orders(Tables(spark, root).order_docs(), by_location=False)
    return h.groupBy(decode_channel("channel").alias("channellabel")).agg(F.count(F.lit(1)).alias("orders"))


def upsell_groups(spark: SparkSession, root: str) -> DataFrame:
    """Upsell groups seen in offers, with how many offered elements name each."""
    return upsell_groups_from(Tables(spark, root).order_docs())


def upsell_groups_from(docs: DataFrame) -> DataFrame:
    x = docs.filter(F.col("type") == PLACED).select(F.explode("upsellInformation.upsellPrompt").alias("p")).select(F.explode("p.offeredItems").alias("o"))
    x = x.filter(F.col("o.upsellGroupId").isNotNull())
    return x.groupBy(F.col("o.upsellGroupId").alias("upsellgroupid")).agg(F.count(F.lit(1)).alias("offers"))


def exclude_test_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order documents whose test flag is false or missing."""
    docs = Tables(spark, root).order_docs()
    return docs.filter(not_true("isTestOrder")).select("id", "_ts", "isTestOrder")


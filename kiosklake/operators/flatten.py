"""Flatten nested order documents into silver entity rows.

Each function takes order documents (already filtered to the wanted type)
and returns one row per nested element; ``carry`` names document columns to
keep on every row (for example the order time that partitions the output).
``explode`` is a narrow, per-row operation: no shuffle, and nested-field
pruning means the Parquet scan only reads the struct fields a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiosklake.functions.times import iso_utc


def n_or_zero(c) -> F.Column:
    """Array length with a NULL array counting as 0."""
    return F.coalesce(F.array_size(c), F.lit(0)).cast("int")


def order_headers(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One header row per document: kiosk, identity and totals."""
    n_items = n_or_zero("items")
    return docs.select(
        *carry,
        "id",
        "orderId",
        "locationId",
        "kioskSessionId",
        "_ts",
        F.col("kioskSource.kioskId").alias("kioskid"),
        F.col("kioskSource.name").alias("kioskname"),
        F.col("orderIdentity.name").alias("customername"),
        F.col("totals.total").alias("total"),
        F.col("totals.subTotal").alias("subtotal"),
        F.col("totals.tax").alias("tax"),
        F.col("totals.tip").alias("tip"),
        F.col("totalsCents.total").alias("totalcents"),
        F.when(n_items == 0, n_or_zero("combos")).otherwise(n_items).alias("itemcount"),
    )


def order_payments(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per payment element, with card details."""
    x = docs.select(*carry, "id", "locationId", "_ts", F.explode("paymentDetails").alias("p"))
    return x.select(
        *carry,
        "id",
        "locationId",
        "_ts",
        F.col("p.transactionId").alias("transactionid"),
        F.col("p.paymentIntegrationId").alias("paymentintegrationid"),
        F.col("p.paymentMethod").alias("paymentmethod"),
        F.col("p.status").alias("status"),
        F.col("p.amount").alias("amount"),
        F.col("p.tenderInfo.cardInfo.cardType").alias("cardtype"),
        F.col("p.tenderInfo.cardInfo.lastFour").alias("lastfour"),
    )


def order_items(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per item element (combos excluded)."""
    x = docs.select(*carry, "id", "locationId", "_ts", F.explode("items").alias("i"))
    return x.select(
        *carry,
        "id",
        "locationId",
        "_ts",
        F.col("i.orderItemId").alias("orderitemid"),
        F.col("i.itemSessionId").alias("itemsessionid"),
        F.col("i.menuItemId").alias("menuitemid"),
        F.col("i.name").alias("name"),
        F.col("i.categoryId").alias("categoryid"),
        F.col("i.categoryName").alias("categoryname"),
        F.col("i.quantity").alias("quantity"),
        F.col("i.unitPrice").alias("unitprice"),
        F.col("i.totalPrice").alias("totalprice"),
        F.col("i.unitPriceCents").alias("unitpricecents"),
        F.col("i.totalPriceCents").alias("totalpricecents"),
        F.col("i.upsellSource.upsellId").alias("upsellid"),
        F.col("i.upsellSource.upsellLevelType").alias("upselllevel"),
        n_or_zero("i.options").alias("noptions"),
    )


def item_modifiers(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per option of each item; combo components are not expanded."""
    x = docs.select(*carry, "id", "locationId", F.explode("items").alias("i")).select(
        *carry, "id", "locationId", "i.orderItemId", "i.menuItemId", F.explode("i.options").alias("o")
    )
    return x.select(
        *carry,
        "id",
        "locationId",
        F.col("orderItemId").alias("orderitemid"),
        F.col("menuItemId").alias("menuitemid"),
        F.col("o.modifierId").alias("modifierid"),
        F.col("o.modifierGroupId").alias("modifiergroupid"),
        F.col("o.modifierGroupName").alias("modifiergroupname"),
        F.col("o.name").alias("name"),
        F.col("o.quantity").alias("quantity"),
        F.col("o.freeQuantity").alias("freequantity"),
        F.col("o.price").alias("price"),
        F.col("o.totalPrice").alias("totalprice"),
        F.col("o.isDefault").alias("isdefault"),
    )


def combo_items(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per combo component selection; component cents from its price."""
    x = docs.select(*carry, "id", "locationId", F.explode("combos").alias("c")).select(
        *carry, "id", "locationId", "c", F.explode("c.componentSelections").alias("s")
    )
    return x.select(
        *carry,
        "id",
        "locationId",
        F.col("c.comboId").alias("comboid"),
        F.col("c.orderItemId").alias("combolineid"),
        F.col("c.quantity").alias("comboquantity"),
        F.col("s.componentId").alias("componentid"),
        F.col("s.name").alias("componentname"),
        F.col("s.item.menuItemId").alias("itemid"),
        F.col("s.item.name").alias("itemname"),
        # Decimal rounding is half away from zero.
        F.round(F.col("s.item.totalPrice") * 100, 0).cast("long").alias("componentpricecents"),
    )


def upsell_prompts(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per upsell prompt, keeping offered and selected item ids."""
    x = docs.select(*carry, "id", "locationId", F.explode("upsellInformation.upsellPrompt").alias("p"))
    return x.select(
        *carry,
        "id",
        "locationId",
        F.col("p.promptId").alias("promptid"),
        F.col("p.promptTime").alias("prompttime"),
        F.size("p.offeredItems").cast("int").alias("noffered"),
        n_or_zero("p.selectedItems").alias("nselected"),
        F.transform("p.offeredItems", lambda o: o["itemId"]).alias("offereditems"),
        F.transform("p.selectedItems", lambda o: o["itemId"]).alias("selecteditems"),
    )


def modifier_sessions(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its impression and interaction arrays."""
    x = docs.filter(F.col("upsellInformation").isNotNull())
    imps = F.col("upsellInformation.modifierImpressions")
    return x.select(
        *carry,
        "id",
        "locationId",
        "_ts",
        n_or_zero(imps).alias("nimpressions"),
        n_or_zero("upsellInformation.modifierInteractions").alias("ninteractions"),
        F.coalesce(F.transform(imps, lambda i: i["itemId"]), F.array().cast("array<string>")).alias("impressionitems"),
    )


def modifier_impressions(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per recommended modifier of each modifier impression."""
    x = docs.select(*carry, "id", "locationId", F.explode("upsellInformation.modifierImpressions").alias("m")).select(
        *carry, "id", "locationId", "m.itemId", "m.strategy", F.explode("m.recommendations").alias("r")
    )
    return x.select(
        *carry,
        "id",
        "locationId",
        F.col("itemId").alias("itemid"),
        "strategy",
        F.col("r.modifierId").alias("modifierid"),
        F.col("r.position").alias("position"),
        F.col("r.score").alias("score"),
        F.col("r.selected").alias("selected"),
        F.col("r.preSelected").alias("preselected"),
        F.col("r.preDeselected").alias("predeselected"),
        F.col("r.confirmedRemoved").alias("confirmedremoved"),
    )


def modifier_interactions(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per recorded modifier action."""
    x = docs.select(*carry, "id", "locationId", F.explode("upsellInformation.modifierInteractions").alias("a"))
    return x.select(
        *carry,
        "id",
        "locationId",
        F.col("a.itemId").alias("itemid"),
        F.col("a.modifierId").alias("modifierid"),
        F.col("a.modifierGroupId").alias("modifiergroupid"),
        F.col("a.action").alias("action"),
        iso_utc(F.col("a.recordedAt")).alias("recordedat"),
    )


def order_refunds(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Refund documents with their original and refund transaction ids."""
    return docs.select(
        *carry,
        "id",
        "type",
        "orderId",
        "locationId",
        "_ts",
        F.col("originalTransactionId").alias("originaltransactionid"),
        F.col("refundTransactionId").alias("refundtransactionid"),
        F.col("refundType").alias("refundtype"),
        F.col("refundedAmount").alias("refundedamount"),
    )


# Schema of one synced weather document; Hours is keyed by the hour as text.
WEATHER_HOUR = (
    "struct<Hour:int,TemperatureInCelcius:double,FeelsLikeInCelcius:double,Humidity:int,Condition:string,"
    "WindKph:int,PrecipitationMm:double,CloudCover:int,UvIndex:int,VisibilityKm:int,PressureMb:int,IsDay:boolean>"
)
WEATHER_DOC = f"struct<Date:string,LocationName:string,Hours:map<string,{WEATHER_HOUR}>>"


def hourly_weather(days: DataFrame) -> DataFrame:
    """Expand each weather day's ``Hours`` object into one typed row per hour.

    ``days`` holds one row per (location, date); text that is not valid JSON
    yields no hours.
    """
    parsed = days.select("locationid", "weatherdate", F.from_json("weatherinfo", WEATHER_DOC).alias("w"))
    hours = parsed.select("locationid", "weatherdate", F.explode("w.Hours").alias("k", "h"))
    hour = F.col("h.Hour")
    return hours.select(
        "locationid",
        "weatherdate",
        hour.alias("hour"),
        (F.year("weatherdate") * 1000000 + F.month("weatherdate") * 10000 + F.dayofmonth("weatherdate") * 100 + hour).cast("int").alias("dateid"),
        F.col("h.TemperatureInCelcius").alias("temperature"),
        F.col("h.FeelsLikeInCelcius").alias("feelslike"),
        F.col("h.Humidity").alias("humidity"),
        F.col("h.Condition").alias("condition"),
        F.col("h.WindKph").alias("windkph"),
        F.col("h.PrecipitationMm").alias("precipitationmm"),
        F.col("h.CloudCover").alias("cloudcover"),
        F.col("h.UvIndex").alias("uvindex"),
        F.col("h.IsDay").alias("isday"),
    )

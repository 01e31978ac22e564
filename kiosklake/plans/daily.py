"""Daily, weekly and hourly figures over placed orders: calendar, settlement and item popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.times import date_id, iso_date
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import PLACED, placed_orders, with_local_time
from kiosklake.plans.dimensions import calendar
from kiosklake.plans.order_facts import refund_lines
from kiosklake.sources.tables import Tables

CALENDAR_START, CALENDAR_END = "2023-01-01 00:00:00", "2026-12-31 23:00:00"


def order_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of the calendar with the hour 52 weeks before and the orders placed in it, by local time."""
    t = Tables(spark, root)
    placed = with_local_time(placed_orders(t.order_docs(), exclude_test=True), t.organizations())
    orders = placed.groupBy(date_id("orderlocal").alias("dateid")).agg(F.count(F.lit(1)).alias("orders"))
    prior = F.col("hourstart") - F.expr("interval 364 days")
    hours = calendar(spark, CALENDAR_START, CALENDAR_END).withColumn(
        "priordateid", F.when(prior >= F.lit(CALENDAR_START).cast("timestamp_ntz"), date_id(prior))
    )
    return hours.join(orders, "dateid", "left").select(
        "dateid", "date", "hour", "weekday", "week", "month", "quarter", "year", F.dayofyear("date").alias("dayofyear"), "daypart", "priordateid", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )


def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders and active locations per business date; orders without a readable date form one row."""
    placed = placed_orders(Tables(spark, root).order_docs(), exclude_test=True)
    # Counted per location first, so that a busy day is spread over its locations.
    per_location = placed.groupBy(iso_date("businessDate").alias("businessdate"), "locationId").agg(F.count(F.lit(1)).alias("n"))
    return per_location.groupBy("businessdate").agg(F.count("locationId").alias("locations"), F.sum("n").cast("long").alias("orders"))


def payment_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Payments taken, refunds given back and the net amount per location, business date, provider and status.

    A refund counts with the payment that it returns, wherever and whenever it was given.
    """
    docs = Tables(spark, root).order_docs()
    placed = docs.filter((F.col("type") == PLACED) & ~F.coalesce("isTestOrder", F.lit(False)))
    elements = placed.select("id", "locationId", "businessDate", "_ts", F.posexplode("paymentDetails").alias("pos", "p")).filter("p.transactionId is not null")
    payments = latest_per_key(elements, [F.col("p.transactionId")], [F.col("_ts").desc(), F.col("id").desc(), F.col("pos").asc()])
    # Refunds are summed before the join, so a payment with many refunds still is one row.
    refunds = refund_lines(docs).groupBy("originaltransactionid").agg(F.count(F.lit(1)).alias("n"), F.sum("refundedamount").alias("back"))
    amount, back = (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,3)") for c in ("p.amount", "back"))
    settled = (
        payments.join(refunds, F.col("p.transactionId") == F.col("originaltransactionid"), "left")
        .groupBy(F.col("locationId").alias("locationid"), iso_date("businessDate").alias("businessdate"), F.col("p.paymentIntegrationId").alias("paymentintegrationid"), F.lower("p.status").alias("status"))
        .agg(F.count(F.lit(1)).alias("payments"), amount.alias("amount"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("refunds"), back.alias("refunded"))
    )
    return settled.withColumn("net", (F.col("amount") - F.col("refunded")).cast("decimal(23,3)"))


def weekly_item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Share of each menu item in a week's order lines, at its location and over all locations of each owner."""
    t = Tables(spark, root)
    placed = placed_orders(t.order_docs(), exclude_test=True).withColumn("day", iso_date("businessDate")).filter("day is not null")
    lines = placed.select(F.col("locationId").alias("locationid"), F.year("day").alias("year"), F.weekofyear("day").alias("week"), F.explode("items").alias("i")).filter("i.menuItemId is not null")
    period, item = ["year", "week"], F.col("i.menuItemId").alias("menuitemid")
    local = lines.groupBy("locationid", *period, item).agg(F.max("i.unitPrice").cast("decimal(12,3)").alias("unitprice"), F.count(F.lit(1)).alias("locationlines"))
    owners = t.org_links().filter("organizationtype = 0").select("organizationid", "locationid").distinct()
    owned = local.join(owners, "locationid")

    def total(keys: list[str], name: str) -> DataFrame:
        return owned.groupBy(*keys).agg(F.sum("locationlines").cast("long").alias(name))

    at_location, at_owner = ["organizationid", "locationid", *period], ["organizationid", *period]
    return (
        owned.join(total(at_location, "alllocal"), at_location)
        .join(total([*at_owner, "menuitemid"], "organizationlines"), [*at_owner, "menuitemid"])
        .join(total(at_owner, "allowned"), at_owner)
        .select(
            *at_location, "menuitemid", "unitprice",
            "locationlines", (F.lit(100.0) * F.col("locationlines") / F.col("alllocal")).alias("locationpct"),
            "organizationlines", (F.lit(100.0) * F.col("organizationlines") / F.col("allowned")).alias("organizationpct"),
        )
    )

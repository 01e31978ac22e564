"""Building blocks shared by the fact, report and feature jobs.

Reference tables (organisations, locations, links, kiosks, menus, modifier
rules) are bounded by the number of restaurants, not by activity, so joins
of activity rows against them broadcast the reference side.  Tables that
grow with activity (loyalty accounts, orders, events) are never broadcast
by hand; adaptive execution decides from measured sizes.

* ``placed_orders``: newest version of each placed order document.
* ``locations``: newest organisations row per location with a usable zone.
* ``with_local_time``: UTC order time and its local wall clock per location.
* ``item_lines`` / ``combo_lines``: one row per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiosklake.functions.columns import not_true
from kiosklake.functions.times import iso_ntz, iso_utc, to_local, with_zone
from kiosklake.operators.keys import latest_per_key

PLACED = "order-placed"
REFUND_TYPES = ("order-refund-amount", "order-refund-transaction")


def placed_orders(docs: DataFrame, by_location: bool = True, exclude_test: bool = False) -> DataFrame:
    """Newest version (greatest ``_ts``) of each placed order document.

    Rows equal in ``id`` and ``_ts`` are copies, so ``id`` ends the order only
    to make the survivor independent of partitioning.
    """
    keys = ["locationId", "id"] if by_location else ["id"]
    placed = docs.filter(F.col("type") == PLACED)
    latest = latest_per_key(placed, keys, [F.col("_ts").desc(), F.col("locationId").asc()])
    if exclude_test:
        latest = latest.filter(not_true("isTestOrder"))
    return latest


def latest_organizations(orgs: DataFrame) -> DataFrame:
    """Newest staged row per organisation or location id (by ``modifiedon``)."""
    return latest_per_key(orgs, ["id"], [F.col("modifiedon").desc_nulls_last()])


def locations(orgs: DataFrame) -> DataFrame:
    """``locationid`` with its ``zone`` (default zone when unknown) and name."""
    latest = latest_organizations(orgs).select(
        F.col("id").alias("locationid"), "timezone", F.col("name").alias("locationname")
    )
    return with_zone(latest, "timezone")


def with_local_time(orders: DataFrame, orgs: DataFrame, loc_col: str = "locationId") -> DataFrame:
    """Add ``orderutc`` (instant), ``utcwall`` and ``orderlocal`` (wall clocks).

    Orders at a location without a usable zone use the default zone.
    """
    locs = locations(orgs).select(F.col("locationid").alias("_loc"), F.col("zone").alias("_zone"))
    # One row per location: reference data bounded by the number of restaurants,
    # so it is broadcast and a busy location's orders are never shuffled together.
    joined = orders.join(F.broadcast(locs), F.col(loc_col) == F.col("_loc"), "left")
    zone = F.coalesce(F.col("_zone"), F.lit("America/New_York"))
    return (
        joined.withColumn("orderutc", iso_utc("orderDate"))
        .withColumn("utcwall", iso_ntz("orderDate"))
        .withColumn("orderlocal", to_local(F.col("utcwall"), zone))
        .withColumn("zone", zone)
        .drop("_loc", "_zone")
    )


def item_lines(orders: DataFrame, *keep: str) -> DataFrame:
    """One row per ``items`` element (as ``item``) with the listed order columns."""
    return orders.select(*keep, F.posexplode("items").alias("itempos", "item"))


def combo_lines(orders: DataFrame, *keep: str) -> DataFrame:
    """One row per ``combos`` element (as ``combo``) with the listed order columns."""
    return orders.select(*keep, F.posexplode("combos").alias("combopos", "combo"))


def owner_org(links: DataFrame) -> DataFrame:
    """Smallest organisation owning each location (``organizationtype`` 0)."""
    return (
        links.filter(F.col("organizationtype") == 0)
        .groupBy("locationid")
        .agg(F.min("organizationid").alias("organizationid"))
    )

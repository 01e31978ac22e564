"""Incremental-load jobs: newest versions, watermarks, staging tails, rollbacks.

The reusable pieces live in ``operators.keys``, ``operators.merge`` and
``operators.state``; these jobs apply them to the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.functions.columns import not_true
from kiosklake.functions.times import iso_date, iso_year
from kiosklake.operators import state
from kiosklake.operators.keys import insert_missing, latest_per_key
from kiosklake.plans.common import PLACED
from kiosklake.sources.stored import path_exists, replace_partitions
from kiosklake.sources.tables import Tables


def newest_documents(docs: DataFrame) -> DataFrame:
    """The newest version of every order document by arrival (``_ts``)."""
    return latest_per_key(docs, ["id"], [F.col("_ts").desc(), F.col("bronze_path").asc()])


def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every order document by arrival time."""
    d = newest_documents(Tables(spark, root).order_docs())
    return d.select("id", "_ts", "type", "locationId", "guestCount", "bronze_path")


def since_watermark(spark: SparkSession, root: str, mark: int | None = 1740787200, overlap_s: int = 600) -> DataFrame:
    """Events that arrived after the stored event watermark minus the overlap."""
    ev = Tables(spark, root).kiosk_events()
    return state.since_watermark(ev, mark, overlap_s).select("id", "location", "_ts", "bronze_path", "newmark")


def prune_staging(spark: SparkSession, root: str, mark: int = 1740787200, keep_s: int = 600) -> DataFrame:
    """Staged order documents kept as the tail after a load (test orders dropped)."""
    d = Tables(spark, root).order_docs().filter((F.col("_ts") >= mark - keep_s) & not_true("isTestOrder"))
    return d.select("id", "_ts", "type", F.col("isTestOrder").alias("istest"))


def rollback_since(spark: SparkSession, root: str, cutoff: int = 1740787200) -> DataFrame:
    """Per-location kept and removed counts of a rollback of late-loaded events."""
    _, report = state.rollback_since(Tables(spark, root).kiosk_events(), cutoff)
    return report


def append_new_events(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Delta events whose (id, location) is not in the target, first arrival each."""
    new = insert_missing(target, delta, ["id", "location"])
    return latest_per_key(new, ["id", "location"], [F.col("_ts").asc(), F.col("bronze_path").asc()])


def scope_locations(links: DataFrame, scope_ids: DataFrame) -> DataFrame:
    """Locations selected by each scope id.

    An id starting ``loc-`` selects that location; any other id selects every
    location its organisation owns (``organizationtype`` 0).
    """
    owned = links.filter(F.col("organizationtype") == 0).select(F.col("organizationid").alias("scopeid"), "locationid").distinct()
    loc_scopes = scope_ids.filter(F.col("scopeid").startswith("loc-")).select("scopeid", F.col("scopeid").alias("locationid"))
    org_scopes = scope_ids.filter(~F.col("scopeid").startswith("loc-")).join(owned, "scopeid")
    return loc_scopes.unionByName(org_scopes)


def scope_to(df: DataFrame, links: DataFrame, scope_id: str, loc_col: str = "locationid") -> DataFrame:
    """Rows of ``df`` whose location falls in the scope (semi join on location)."""
    ids = df.sparkSession.createDataFrame([(scope_id,)], "scopeid string")
    locs = scope_locations(links, ids).select(F.col("locationid").alias("_scope_loc"))
    return df.join(locs, F.col(loc_col) == F.col("_scope_loc"), "left_semi")


def scope_to_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders per location for two scopes: the busiest location and its owner.

    Both scope ids are derived from the data: the location with the most
    orders and the smallest organisation owning it.
    """
    t = Tables(spark, root)
    docs, links = t.order_docs(), t.org_links()
    per_loc = docs.groupBy(F.col("locationId").alias("locationid")).agg(F.countDistinct("id").alias("orders"))
    busiest = per_loc.withColumn("_r", F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("locationid").asc()))).filter(
        F.col("_r") == 1
    )
    loc_id = busiest.select(F.col("locationid").alias("scopeid"))
    owner = (
        busiest.join(links.filter(F.col("organizationtype") == 0), "locationid")
        .agg(F.min("organizationid").alias("scopeid"))
        .filter(F.col("scopeid").isNotNull())
    )
    scopes = scope_locations(links, loc_id.unionByName(owner))
    return scopes.join(per_loc, "locationid", "left").select("scopeid", "locationid", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


def daily_order_counts(docs: DataFrame) -> DataFrame:
    """Distinct placed orders per location and business date (bad dates dropped)."""
    placed = docs.filter(F.col("type") == PLACED).withColumn("businessdate", iso_date("businessDate")).filter(F.col("businessdate").isNotNull())
    return placed.groupBy(F.col("locationId").alias("locationid"), "businessdate").agg(F.countDistinct("id").alias("orders"))


def store_week(spark: SparkSession, path: str, counts: DataFrame, iso_year_: int, week: int) -> DataFrame:
    """Write one ISO week of daily ``counts`` in place of the stored one; a table that is not there yet is loaded in full.

    Files of other weeks stay as they are.  Returns the stored table, ``fromfresh`` telling the rows of the last refresh
    that touched their week.
    """
    parts = {"yyyy": iso_year("businessdate"), "ww": F.weekofyear("businessdate")}
    fresh = counts.withColumns(parts | {"fromfresh": F.lit(path_exists(spark, path))})
    if path_exists(spark, path):
        fresh = fresh.filter((F.col("yyyy") == iso_year_) & (F.col("ww") == week))
    replace_partitions(fresh, path, list(parts))
    return spark.read.parquet(path).drop(*parts)


def replace_scope(target: DataFrame, fresh: DataFrame, links: DataFrame, scope_id: str, loc_col: str = "locationid") -> DataFrame:
    """Replace the rows of one scope (a location or an organisation's locations).

    Rows of other scopes are kept; the scope's rows come from ``fresh``
    (``fromfresh`` true).  The scope's locations are a small broadcast list.
    """
    ids = target.sparkSession.createDataFrame([(scope_id,)], "scopeid string")
    locs = F.broadcast(scope_locations(links, ids).select(F.col("locationid").alias("_scope_loc")).distinct())
    kept = target.join(locs, F.col(loc_col) == F.col("_scope_loc"), "left_anti").withColumn("fromfresh", F.lit(False))
    new = fresh.join(locs, F.col(loc_col) == F.col("_scope_loc"), "left_semi").withColumn("fromfresh", F.lit(True))
    return kept.unionByName(new)

"""Data-quality jobs over the landed tables.

Every check is an aggregation or an anti join that runs on the cluster; the
only rows that ever leave it are the (small) check results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.functions.times import iso_date, iso_utc
from kiosklake.operators import quality
from kiosklake.operators.flatten import n_or_zero
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import PLACED, REFUND_TYPES, placed_orders
from kiosklake.plans.event_facts import valid_json
from kiosklake.plans.order_facts import paid_transaction_ids
from kiosklake.sources.tables import Tables

# Natural keys checked for duplicates: table and key columns.
CHECKED_KEYS = [
    ("order_docs", ["id"]),
    ("kiosk_events", ["id", "location"]),
    ("survey_responses", ["surveytransid"]),
    ("org_links", ["organizationid", "locationid", "organizationtype"]),
]


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate natural keys per checked table."""
    t = Tables(spark, root)
    out = None
    for table, keys in CHECKED_KEYS:
        one = quality.duplicate_report(t.read(table).select(*keys), keys, table)
        out = one if out is None else out.unionByName(one)
    return out


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Survey responses without a placed order, and refunds without a payment."""
    t = Tables(spark, root)
    docs = t.order_docs()
    placed = docs.filter(F.col("type") == PLACED).select(F.col("locationId").alias("_l"), F.col("orderId").alias("_o")).distinct()
    r = t.survey_responses()
    surveys = quality.orphan_rows(r, placed, (F.col("locationid") == F.col("_l")) & (F.col("orderid") == F.col("_o")))
    surveys = surveys.groupBy(F.col("surveytransid").cast("string").alias("rowid")).agg(F.min("locationid").alias("locationid"))
    refunds = docs.filter(F.col("type").isin(*REFUND_TYPES))
    no_pay = quality.orphan_rows(refunds, paid_transaction_ids(docs), F.col("originalTransactionId") == F.col("transactionid"))
    no_pay = no_pay.groupBy(F.col("id").alias("rowid")).agg(F.min("locationId").alias("locationid"))
    return surveys.select(F.lit("survey_without_order").alias("check"), "rowid", "locationid").unionByName(
        no_pay.select(F.lit("refund_without_payment").alias("check"), "rowid", "locationid")
    )


def reconcile_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per location, orders whose amounts do not reconcile and the net difference."""
    h = placed_orders(Tables(spark, root).order_docs()).filter(quality.all_amounts_present())
    left, right = quality.amount_sides()
    h = h.withColumn("_diff", left - right)
    return h.groupBy(F.col("locationId").alias("locationid")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_diff") != 0).alias("mismatches"),
        F.sum("_diff").cast("decimal(22,3)").alias("netdifference"),
    )


HOUR_FOLDER = r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})"


def hour_folder(path) -> F.Column:
    """The ``yyyy/mm/dd/hh`` folder of a landing path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, HOUR_FOLDER, 1)


def partition_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour: event-time span and gap to the previous hour's latest event.

    The window runs over one row per hour folder (the aggregated result),
    not over events.
    """
    ev = Tables(spark, root).kiosk_events().select(hour_folder("bronze_path").alias("hour"), iso_utc("instant").alias("t"))
    per_hour = ev.groupBy("hour").agg(F.min("t").alias("mintime"), F.max("t").alias("maxtime"))
    prev = F.lag("maxtime").over(Window.orderBy("hour"))
    gap = (F.unix_micros("mintime") - F.unix_micros(prev)) / F.lit(60_000_000.0)
    return per_hour.select("hour", "mintime", "maxtime", gap.alias("gapminutes"))


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty accounts sharing organisation, phone and source."""
    c = Tables(spark, root).loyalty_customers().filter(F.col("phone").isNotNull())
    g = Window.partitionBy("organizationid", "phone", "source")
    c = c.withColumn("groupsize", F.count(F.lit(1)).over(g)).filter(F.col("groupsize") > 1)
    return c.select(
        "frequentcustomerid",
        "organizationid",
        "phone",
        "source",
        "groupsize",
        F.count_if(F.col("isactive")).over(g).alias("activecount"),
        F.row_number().over(g.orderBy(F.col("createdon").asc(), F.col("frequentcustomerid").asc())).alias("agerank"),
    )


def audit_change() -> dict[str, F.Column]:
    """Change time of each audited table."""
    return {
        "order_docs": F.timestamp_seconds(F.col("_ts")),
        "kiosk_events": F.timestamp_seconds(F.col("_ts")),
        "device_health": F.timestamp_seconds(F.col("_ts")),
        "device_readings": F.col("readingtime"),
        "weather_days": F.col("syncedat"),
        "organizations": F.col("modifiedon"),
        "org_links": F.col("sysinserttime"),
        "kiosks": F.col("modifiedon"),
        "menu_entries": F.col("mapping_modified_on"),
        "modifier_entries": F.col("mapping_modified_on"),
        "loyalty_customers": F.timestamp_seconds(F.col("syscosmosts")),
        "survey_responses": F.col("modifiedon"),
    }


def audit_tables(tables: dict[str, DataFrame], change: dict[str, F.Column]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = quality.table_audit(df, name, change[name])
        out = one if out is None else out.unionByName(one)
    return out


def table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, greatest first-column value and latest change time."""
    t = Tables(spark, root)
    change = audit_change()
    return audit_tables({name: t.read(name) for name in change}, change)


def arrival_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Audit of arrival-stamped tables: rows, greatest first column, last ``_ts``."""
    out = None
    for name, df in tables.items():
        one = df.agg(
            F.count(F.lit(1)).alias("rows"), F.max(F.col(df.columns[0]).cast("string")).alias("maxkey"), F.max("_ts").alias("lastchange")
        ).select(F.lit(name).alias("tablename"), "rows", "maxkey", "lastchange")
        out = one if out is None else out.unionByName(one)
    return out


def anomaly_report(spark: SparkSession, root: str, as_of: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """One row of anomaly counts over orders and events."""
    t = Tables(spark, root)
    orders = placed_orders(t.order_docs()).agg(F.count_if(iso_date("businessDate").isNull()).alias("nullbusinessdate"))
    ev = t.kiosk_events().select("_ts", iso_utc("instant").alias("t"))
    events = ev.agg(
        F.count_if(F.col("t").isNull()).alias("badinstants"),
        F.count_if(F.col("t") > F.lit(as_of).cast("timestamp")).alias("futureevents"),
        F.count_if(F.col("_ts") < F.floor(F.unix_micros("t") / 1_000_000)).alias("earlyarrivals"),
    )
    # Both sides are single-row aggregates: stack them and keep each count.
    cols = ["nullbusinessdate", "badinstants", "futureevents", "earlyarrivals"]
    stacked = orders.unionByName(events, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def validation_reasons() -> F.Column:
    """Sorted reasons an order document version fails the basic rules."""
    placed = F.col("type") == PLACED
    left, right = quality.amount_sides()
    reasons = F.array(
        F.when(~F.coalesce(F.col("type").isin(PLACED, *REFUND_TYPES), F.lit(False)), F.lit("unknown_type")),
        F.when(iso_utc("orderDate").isNull(), F.lit("bad_order_date")),
        F.when(placed & ((n_or_zero("items") + n_or_zero("combos")) == 0), F.lit("no_lines")),
        F.when(placed & quality.all_amounts_present() & (left != right), F.lit("amount_mismatch")),
    )
    return F.array_sort(F.array_compact(reasons))


def invalid_order_documents(docs: DataFrame) -> DataFrame:
    v = latest_per_key(docs, ["id", "_ts"], [F.col("bronze_path").asc()]).withColumn("reasons", validation_reasons())
    return v.filter(F.size("reasons") > 0)


def validate_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Order document versions failing basic rules, with their reasons."""
    return invalid_order_documents(Tables(spark, root).order_docs()).select("id", "_ts", "reasons")


def bad_payload(data="data") -> F.Column:
    """True when a payload is present but is not valid JSON."""
    d = F.col(data)
    return d.isNotNull() & (d != "") & ~valid_json(d)


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Kiosk event rows whose payload is not valid JSON."""
    ev = Tables(spark, root).kiosk_events().filter(bad_payload())
    return ev.select("id", "location", "bronze_path", "_ts", F.lit("invalid json").alias("reason"))

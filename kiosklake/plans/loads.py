"""Hourly load pipelines: bronze files → facts, with load state.

A run reads the landed hours it is given, builds the facts as DataFrames,
adds them to the stored facts, and only then advances
its load state (watermark or registry).  A run stopped half way therefore
repeats the unfinished hours; rows that were added before merge into the same facts.

Tables live under a warehouse folder as ``<warehouse>/<table>``; load
state lives in ``<warehouse>/_state``.  Facts only grow: loads add to them and
readers merge (``sources.stored``).  Small tables that change as a whole (state,
dimensions, features) are written as a new version folder ``v=<n>``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.times import iso_date, iso_year
from kiosklake.operators import flatten, state
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans import event_facts, features, order_facts
from kiosklake.plans.common import PLACED, REFUND_TYPES, placed_orders
from kiosklake.plans.stored_facts import lasting_keys, load_behaviour, load_survey_events, new_warehouse
from kiosklake.session import cut_lineage
from kiosklake.sources import bronze
from kiosklake.sources.stored import MergedTable, insert_by_day, move_mark, newest, newest_group, number_copies, read_latest, write_version
from kiosklake.sources.tables import Tables


def order_tables(spark: SparkSession, warehouse: str) -> dict[str, MergedTable]:
    """The stored order facts.

    An order's items and modifiers are those of its newest document version.  A version without any leaves a marker row, so
    that lines which it no longer has go.
    """
    arrived = F.col("arrived").desc()
    merges = {
        "transaction_header": newest(["locationid", "transactionheaderid"], arrived),
        "transaction_item": newest_group(["locationid", "transactionheaderid"], arrived),
        "transaction_item_modifier": newest_group(["transactionheaderid"], arrived),
        "transaction_payment": newest(["transactionid"], arrived, F.col("transactionheaderid").desc(), F.col("place").asc()),
        "transaction_refund": newest(["refundid"], arrived),
        "recommendation_version": newest(["locationid", "transactionheaderid", "recommendationid", "arrived"], F.col("offereditems").asc()),
    }
    return {name: MergedTable(spark, f"{warehouse.rstrip('/')}/{name}", merge) for name, merge in merges.items()}


def order_facts_of(docs: DataFrame) -> dict[str, DataFrame]:
    """All order facts of a set of order documents, each with the arrival of its document."""
    arrived = F.col("_ts").alias("arrived")
    timed = docs.withColumn("arrived", F.col("_ts"))
    headers = placed_orders(timed)
    markers = headers.select(F.col("locationId").alias("locationid"), F.col("id").alias("transactionheaderid"), "arrived")
    lines = order_facts.order_lines(headers, "arrived")
    # Repeated lines of one document count once.
    keys = ["locationid", "transactionheaderid", "itemtype", "itemid"]
    lines = latest_per_key(lines, keys, [F.col("dimmenuitemid").asc_nulls_last(), F.col("comboid").asc_nulls_last(), F.col("itemquantity").desc_nulls_last()])
    return {
        "transaction_header": order_facts.header_fact(docs, arrived),
        "transaction_payment": order_facts.payments_fact(docs, arrived, F.col("pos").alias("place")),
        "transaction_item_modifier": order_facts.item_modifier_fact(timed, "arrived").unionByName(markers, allowMissingColumns=True),
        "transaction_refund": order_facts.refund_lines(docs),
        "transaction_item": lines.unionByName(markers, allowMissingColumns=True),
        "recommendation_version": order_facts.prompt_versions(docs),
    }


def load_order_hours(spark: SparkSession, landing: str, warehouse: str, hours: Iterable[str], source: str = "nge") -> None:
    """Load landed order hours into the order facts, then advance the watermark."""
    store_order_facts(spark, bronze.read_bronze_orders(spark, landing, hours), warehouse, source)


def store_order_facts(spark: SparkSession, docs: DataFrame, warehouse: str, source: str = "nge", only: Sequence[str] | None = None) -> None:
    """Add what the order documents bring to the stored order facts (or ``only`` some of them), then advance the watermark.

    Nothing stored is read or rewritten, but for a merge of all deltas once in a while.
    """
    docs = docs.persist()
    facts = order_facts_of(docs)
    for name, table in order_tables(spark, warehouse).items():
        if only is None or name in only:
            table.add(facts[name])
            table.compact()
    move_mark(spark, warehouse.rstrip("/"), "transaction_header", source, docs, F.col("_ts"))
    docs.unpersist()


def stored_orders(spark: SparkSession, warehouse: str, fact: str) -> DataFrame:
    """The current rows of an order fact."""
    rows = order_tables(spark, warehouse)[fact].read()
    marker = {"transaction_item": "itemtype", "transaction_item_modifier": "modifierid"}.get(fact)
    return rows.filter(F.col(marker).isNotNull()) if marker else rows


def stored_refund_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refund totals and status per order, from all refunds and payments stored so far.

    Refunds are stored one by one, whether or not their payment has been loaded, so the result does not depend on how
    documents were split into loads.
    """
    return order_facts.refund_totals(stored_orders(spark, warehouse, "transaction_refund"), stored_orders(spark, warehouse, "transaction_payment"))


def payment_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Payments, refunds and payment status of every stored order that is no test."""
    order = ["locationid", "transactionheaderid"]
    paid = stored_orders(spark, warehouse, "transaction_payment")
    refunds = stored_orders(spark, warehouse, "transaction_refund").select(
        F.col("originaltransactionid").alias("transactionid"), "refundid", "refundtype", "refundedamount", F.col("arrived").alias("refundedat")
    )

    def money(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,3)")

    taken = paid.groupBy(*order).agg(F.count("*").alias("payments"), money("amount").alias("amount"))
    back = refunds.join(paid.select(*order, "transactionid"), "transactionid").groupBy(*order).agg(
        F.count("*").alias("refunds"), money("refundedamount").alias("refunded"), F.max_by(F.struct("refundtype"), F.struct("refundedat", "refundid")).alias("last")
    )
    refunded = F.when(F.lower("last.refundtype") == "fullrefund", "Fully refunded").otherwise("Partially refunded")
    status = F.when(F.col("last").isNotNull(), refunded).when(F.col("payments") > 0, "paid")
    orders = stored_orders(spark, warehouse, "transaction_header").filter("not istest").select(*order)
    joined = orders.join(taken, order, "left").join(back, order, "left").withColumn("paymentstatus", status).fillna({"payments": 0, "refunds": 0})
    zero = F.lit(0).cast("decimal(22,3)")
    return joined.select(*order, "payments", F.coalesce("amount", zero).alias("amount"), "refunds", F.coalesce("refunded", zero).alias("refunded"), "paymentstatus")


def load_payment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load payments and refunds; returns the current payment status of every order."""
    warehouse = new_warehouse(spark, "payments")
    store_order_facts(spark, Tables(spark, root).order_docs(), warehouse, only=("transaction_header", "transaction_payment", "transaction_refund"))
    return payment_status(spark, warehouse)


def stored_recommendations(spark: SparkSession, warehouse: str) -> DataFrame:
    """The recommendation fact from all prompt versions stored so far; converted ones never change again."""
    return order_facts.settled_recommendations(stored_orders(spark, warehouse, "recommendation_version"))


#: Facts about upsell offers and modifiers, with a column that every row of theirs fills.
UPSELL_FACTS = {"offer": "offeredid", "modifier_recommendation": "nimpressions", "modifier_impression": "locationid", "modifier_interaction": "sourceid"}


def upsell_table(spark: SparkSession, warehouse: str, fact: str) -> MergedTable:
    """An order's rows are those of its newest document version."""
    return MergedTable(spark, f"{warehouse.rstrip('/')}/{fact}", newest_group(["transactionheaderid"], F.col("arrived").desc()))


def store_upsell_facts(spark: SparkSession, docs: DataFrame, warehouse: str, menu: DataFrame, mods: DataFrame, orgs: DataFrame) -> None:
    """Add what the order documents tell about offers, modifiers and upsell groups; then store their recommendations."""
    docs = docs.persist()
    recorded = order_facts.interactions_from(docs)
    facts = {
        "offer": order_facts.offer_analysis_from(docs, menu),
        "modifier_recommendation": order_facts.modifier_recommendations_from(docs),
        "modifier_impression": order_facts.impressions_from(docs, orgs),
        "modifier_interaction": recorded.unionByName(order_facts.inferred_interactions_from(docs, mods), allowMissingColumns=True),
    }
    # The left join leaves one row for a version without any, so that rows of earlier versions go.
    versions = placed_orders(docs, by_location=False).select(F.col("id").alias("transactionheaderid"), F.col("_ts").alias("arrived"))
    for fact, rows in facts.items():
        table = upsell_table(spark, warehouse, fact)
        table.add(versions.join(number_copies(rows), "transactionheaderid", "left"))
        table.compact()
    lasting_keys(spark, f"{warehouse.rstrip('/')}/dim_upsell_group", order_facts.upsell_groups_from(docs).select("upsellgroupid"), "upsellgroupkey")
    store_order_facts(spark, docs, warehouse, only=("recommendation_version",))
    docs.unpersist()


def stored_upsell_fact(spark: SparkSession, warehouse: str, fact: str) -> DataFrame:
    """The current rows of one of the ``UPSELL_FACTS``."""
    return upsell_table(spark, warehouse, fact).read().filter(F.col(UPSELL_FACTS[fact]).isNotNull()).drop("arrived", "copy")


def load_upsell_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load offers, modifier facts and recommendations; returns the recommendations, which never change once converted."""
    t, warehouse = Tables(spark, root), new_warehouse(spark, "upsell")
    store_upsell_facts(spark, t.order_docs(), warehouse, t.menu_entries(), t.modifier_entries(), t.organizations())
    return stored_recommendations(spark, warehouse)


def event_tables(spark: SparkSession, warehouse: str) -> dict[str, MergedTable]:
    """The stored event facts whose rows may still change."""
    last = [F.col("happened").desc_nulls_last(), F.col("arrived").desc(), F.col("eventid").desc()]
    session = ["location", "token", "device"]
    milestones = [(F.min if how == "min" else F.max)(name).alias(name) for name, _, _, how in event_facts.TIMING_MILESTONES]
    merges = {
        "order_timing": lambda rows: rows.groupBy(*session).agg(*milestones),
        "aborted_order": newest(["location", "token"], *last),
        "user_checkin": newest(["location", "orderid"], F.col("arrived").desc(), F.col("eventid").desc()),
    }
    return {name: MergedTable(spark, f"{warehouse.rstrip('/')}/{name}", merge) for name, merge in merges.items()}


def load_event_hours(spark: SparkSession, landing: str, warehouse: str, hours: Iterable[str], links: DataFrame, kiosks: DataFrame, source: str = "gem") -> int:
    """Load landed event hours into the event facts, then advance the watermark."""
    return store_event_facts(spark, bronze.read_bronze_events(spark, landing, hours), warehouse, links, kiosks, source)


def store_event_facts(spark: SparkSession, events: DataFrame, warehouse: str, links: DataFrame, kiosks: DataFrame, source: str = "gem") -> int:
    """Add what the events bring to the stored event facts; returns how many device events are new.

    A device event's key holds its time, so only the days of the batch are read to leave out known ones.  All other facts
    are added to without reading them.
    """
    events, wh = events.persist(), warehouse.rstrip("/")
    nge = events.filter(F.lower(F.trim("application")) == "nge")
    keys = ["location", "session", "category", "type", "eventtime"]
    added = insert_by_day(spark, event_facts.device_event_fact(nge, links).withColumn("day", F.to_date("eventtime")), f"{wh}/device_event", keys, "day")
    versions = [F.col("_ts").alias("arrived"), F.col("id").alias("eventid")]
    facts = {
        "order_timing": event_facts.timing_milestones(nge),
        "aborted_order": event_facts.aborted_orders_from(nge, kiosks, F.col("t").alias("happened"), *versions),
        "user_checkin": event_facts.checkins_from(events, *versions),
    }
    for name, table in event_tables(spark, wh).items():
        table.add(facts[name])
        table.compact()
    load_behaviour(spark, wh, nge)
    load_survey_events(spark, wh, events)
    move_mark(spark, wh, "device_event", source, events, F.col("_ts"))
    events.unpersist()
    return added


def stored_order_timing(spark: SparkSession, warehouse: str) -> DataFrame:
    """Milestones and durations of all sessions stored so far."""
    return event_facts.with_durations(event_tables(spark, warehouse)["order_timing"].read())


def stored_aborted_orders(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """One abort header per session, from its last abort, and the placeholder item line of each."""
    headers = event_tables(spark, warehouse)["aborted_order"].read().drop("happened", "arrived", "eventid")
    return headers, event_facts.abort_placeholder_items(headers)


def refresh_dimensions(spark: SparkSession, root: str, warehouse: str, as_of: str) -> DataFrame:
    """Type 1 refresh of every staged dimension into ``<warehouse>/dim_<name>``.

    Each dimension keeps the newest staged row per natural key; changed rows
    get a new update stamp, new keys an insert stamp, and rows are never
    deleted.  Dimensions with surrogate keys number new keys after the stored
    maximum.  Returns each dimension's row count.
    """
    from kiosklake.operators.keys import assign_keys
    from kiosklake.operators.merge import scd1_merge
    from kiosklake.plans.dimensions import DIMENSION_SPECS, refresh_dimension

    t = Tables(spark, root)
    keyed = {"menuitem": "id", "itemcategory": "id", "kiosk": "id", "frequentcustomer": "customerkey"}
    now = F.lit(as_of).cast("timestamp")
    wh = warehouse.rstrip("/")
    counts = []
    for name, table, keys, order in DIMENSION_SPECS:
        stage = refresh_dimension(t.read(table), keys, order)
        tracked = [c for c in stage.columns if c not in keys]
        path = f"{wh}/dim_{name}"
        prior = read_latest(spark, path)
        if prior is None:
            empty = stage.limit(0).withColumn("insertedat", now).withColumn("updatedat", now)
            prior = empty if name not in keyed else empty.withColumn(keyed[name], F.lit(0).cast("long"))
        merged = scd1_merge(prior, stage, keys, tracked, as_of=now, stamps=("insertedat", "updatedat"))
        if name in keyed:
            key = keyed[name]
            old = prior.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col(key))
            merged = merged.join(old, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys], "left").drop(*[f"_o_{k}" for k in keys])
            top = prior.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()["m"]
            fresh = merged.filter(F.col(key).isNull()).drop(key)
            numbered = assign_keys(fresh, int(top), [F.col(k).asc_nulls_last() for k in keys], key)
            merged = merged.filter(F.col(key).isNotNull()).unionByName(numbered)
        written = write_version(spark, merged.drop("action"), path)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "dimension string, rowcount bigint")


def clean_events(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Write device events without their duplicates as the next version of the table at ``path``.

    ``events`` may be that table's newest version.  Readers see either the old version or the clean one; a run that is
    stopped changes nothing.  Returns the rows before, after and removed per location.
    """
    survivors, report = event_facts.dedup_events(events)
    write_version(spark, survivors, path)
    return report


def dedup_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the device events without duplicates; returns the removed rows per location."""
    return clean_events(spark, Tables(spark, root).kiosk_events(), f"{new_warehouse(spark, 'events')}/kiosk_event")


def rollback_table(spark: SparkSession, path: str, cutoff: int) -> DataFrame:
    """Write the newest version of a versioned table without rows arrived at or after ``cutoff``.

    The rows are rewritten as a new version (never in place), so the removed
    rows can be replayed; returns the per-location kept and removed counts.
    """
    rows = read_latest(spark, path)
    if rows is None:
        raise FileNotFoundError(path)
    kept, report = state.rollback_since(rows, cutoff)
    write_version(spark, kept, path)
    return report


# ---------------------------------------------------------------------------
# Registry-driven hourly run
# ---------------------------------------------------------------------------


def landed_hours(spark: SparkSession, landing: str, entity: str, hours: Iterable[str] | None = None) -> DataFrame:
    """Distinct files per landed hour of an entity, of all hours or the given ones (a listing, no file contents)."""
    paths = bronze._existing(spark, bronze.hour_paths(landing, entity, hours))
    if not paths:
        return spark.createDataFrame([], "hour string, files bigint")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select(F.col("path"))
    return files.select(F.regexp_extract("path", bronze.HOUR_PATTERN, 1).alias("hour"), "path").groupBy("hour").agg(
        F.countDistinct("path").alias("files")
    )


def hourly_bronze_run(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    start: str,
    end: str,
    cutoff_hour_id: int,
    entities: tuple[str, ...] = ("orders", "events"),
    links: DataFrame | None = None,
    kiosks: DataFrame | None = None,
    batch_hours: int = 24 * 31,
) -> DataFrame:
    """One registry-driven run: mark pending hours started, load them, mark the outcome.

    The registry lives at ``<warehouse>/_state/registry``; it is created
    pending for every hour of ``[start, end]`` on the first run.  Hours
    before ``cutoff_hour_id`` (the hour of as_of − 1h) are picked after each
    entity's last finished hour, ``batch_hours`` at a time, until none are
    left.  Rerunning with the same cutoff changes nothing.
    """
    wh = warehouse.rstrip("/")
    reg_path = f"{wh}/_state/registry"
    registry = read_latest(spark, reg_path)
    if registry is None:
        registry = state.partition_registry(state.hour_calendar(spark, start, end), list(entities)).withColumn("files", F.lit(0).cast("long"))
        registry = write_version(spark, registry, reg_path)
    while True:
        picked = state.pending_partitions(registry, cutoff_hour_id, batch_hours).persist()
        if picked.isEmpty():
            picked.unpersist()
            break
        registry = write_version(spark, state.mark_partitions(registry, picked.withColumn("status", F.lit("started"))), reg_path)
        outcome = None
        for entity in entities:
            rows = picked.filter(F.col("entity") == entity).drop("files")
            hours = [r["partition_path"].split("/raw/")[1].rstrip("/") for r in rows.select("partition_path").collect()]
            if not hours:
                continue
            # Listed before the load: an hour never counts as complete with files that came too late for it.
            listing = landed_hours(spark, landing, entity, hours).persist()
            listing.count()
            if entity == "orders":
                load_order_hours(spark, landing, wh, hours)
            else:
                load_event_hours(spark, landing, wh, hours, links, kiosks)
            done = rows.withColumn("hour", F.regexp_extract("partition_path", bronze.HOUR_PATTERN, 1)).join(listing, "hour", "left")
            done = done.select(
                "entity", "dateid", F.when(F.coalesce("files", F.lit(0)) > 0, "completed").otherwise("not found").alias("status"), F.coalesce("files", F.lit(0)).cast("long").alias("files")
            )
            outcome = done if outcome is None else outcome.unionByName(done)
        if outcome is not None:
            marked = state.mark_partitions(registry.drop("files"), outcome.drop("files"))
            files = registry.select("entity", "dateid", F.col("files").alias("_old")).join(outcome.select("entity", "dateid", "files"), ["entity", "dateid"], "left")
            marked = marked.join(files.select("entity", "dateid", F.coalesce("files", "_old").alias("files")), ["entity", "dateid"])
            registry = write_version(spark, marked, reg_path)
        picked.unpersist()
    return registry


# ---------------------------------------------------------------------------
# Silver fan-out, feature refresh and training exports
# ---------------------------------------------------------------------------


def silver_entities(docs: DataFrame, carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The ten silver entity tables of a set of order documents."""
    placed = docs.filter(F.col("type") == PLACED)
    return {
        "order_header": flatten.order_headers(placed, carry),
        "order_payment": flatten.order_payments(placed, carry),
        "order_item": flatten.order_items(placed, carry),
        "item_modifier": flatten.item_modifiers(placed, carry),
        "combo_item": flatten.combo_items(placed, carry),
        "upsell_prompt": flatten.upsell_prompts(placed, carry),
        "modifier_session": flatten.modifier_sessions(placed, carry),
        "modifier_impression": flatten.modifier_impressions(placed, carry),
        "modifier_interaction": flatten.modifier_interactions(placed, carry),
        "order_refund": flatten.order_refunds(docs.filter(F.col("type").isin(*REFUND_TYPES)), carry),
    }


def silver_fan_out(docs: DataFrame, silver_root: str) -> DataFrame:
    """Write the ten silver tables partitioned by UTC order date and hour.

    The documents are read once for all tables, and each row carries its
    document's order time through the flattening (no join back).  Each table's touched partitions are replaced (dynamic
    overwrite), so rerunning an hour is idempotent.  Returns rows per table
    and partition.
    """
    from kiosklake.functions.times import iso_utc

    timed = docs.withColumn("orderutc", iso_utc("orderDate")).persist()
    report = None
    for name, df in silver_entities(timed, ("orderutc",)).items():
        r = bronze.write_silver(df, f"{silver_root.rstrip('/')}/{name}").withColumn("entity", F.lit(name))
        report = r if report is None else report.unionByName(r)
    timed.unpersist()
    return report.select("entity", "date", "hour", "rows")


def feature_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The feature tables in dependency order (weather before transactions)."""
    return {
        "ml_weather": features.ml_weather(spark, root),
        "ml_transactions": features.ml_transactions(spark, root),
        "ml_upsell_analysis": features.ml_upsell_analysis(spark, root),
        "ml_menu_entities": features.ml_menu_entities(spark, root),
        "ml_modifier_mapping": features.ml_modifier_mapping(spark, root),
        "ml_modifier_impressions": features.ml_modifier_impressions(spark, root),
        "ml_modifier_interactions": features.ml_modifier_interactions(spark, root),
    }


# Restatement date column of each date-driven feature table.
FEATURE_DATES = {"ml_transactions": None, "ml_weather": "weatherdate", "ml_modifier_interactions": "businessdate"}


def refresh_feature_tables(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Refresh every feature table; date-driven tables restate from their last date.

    Returns one row per table with its refreshed row count.
    """
    wh = warehouse.rstrip("/")
    report = []
    for name, fresh in feature_tables(spark, root).items():
        path = f"{wh}/{name}"
        date_col = FEATURE_DATES.get(name)
        prior = read_latest(spark, path)
        nxt = features.refresh_from_date(prior, fresh, date_col) if (date_col and prior is not None) else fresh
        report.append((name, write_version(spark, nxt, path).count()))
    return spark.createDataFrame(report, "tablename string, rows bigint")


# Training datasets: name, whether it is exported per ISO year and week.
TRAINING_SETS = {
    "ml_transactions": True,
    "ml_weather": True,
    "ml_upsell_analysis": True,
    "ml_modifier_impressions": True,
    "ml_modifier_interactions": True,
    "ml_menu_entities": True,
    "ml_modifier_mapping": True,
    "location_statistics": False,
    "customer_profiles": False,
    "master_items": False,
}


def training_sets(spark: SparkSession, root: str, weeks: DataFrame, owners: DataFrame) -> dict[str, DataFrame]:
    """The ten training datasets with ``organizationid`` and, if weekly, ISO ``yyyy`` and ``ww``.

    Rows about orders belong to the week of the order's business date.  Menus and modifier mappings are repeated for
    each week in which their location has orders; the mapping counts the week's additions of each modifier.  Customers
    belong to their organisation, all other rows to the owners of their location (NULL if it has none).
    """
    from kiosklake.plans import dimensions, reports

    t = Tables(spark, root)
    sets = feature_tables(spark, root)
    order = ["locationid", "transactionheaderid"]
    for name in ("ml_transactions", "ml_upsell_analysis", "ml_modifier_impressions", "ml_modifier_interactions"):
        sets[name] = sets[name].join(weeks, order, "left")
    day = F.col("weatherdate")
    sets["ml_weather"] = sets["ml_weather"].drop("organizationid").withColumns({"yyyy": iso_year(day), "ww": F.weekofyear(day)})
    open_weeks = weeks.select("locationid", "yyyy", "ww").distinct()
    sets["ml_menu_entities"] = sets["ml_menu_entities"].join(open_weeks, "locationid")
    adds = features.weekly_modifier_adds(t.order_docs()).withColumnRenamed("itemid", "menuitemid")
    mapping = features.modifier_mapping_at(t.menu_entries(), t.modifier_entries()).join(open_weeks, "locationid")
    sets["ml_modifier_mapping"] = mapping.join(adds, ["locationid", "yyyy", "ww", "menuitemid", "modifierid"], "full")
    sets["location_statistics"] = reports.location_statistics(spark, root)
    sets["master_items"] = dimensions.master_items(spark, root)
    sets = {name: df.join(F.broadcast(owners), "locationid", "left") for name, df in sets.items()}
    orders = placed_orders(t.order_docs(), exclude_test=True)
    return sets | {"customer_profiles": features.organization_customer_profiles(orders, t.loyalty_customers(), owners)}


def export_training_sets(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Export ten training datasets for every organisation, seven of them for every ISO week.

    Each dataset is one Parquet table under ``out``, partitioned by organisation and, if weekly, year and week; a
    location's rows are found by ``locationid``.  ``out`` must not hold an export yet.  Returns the exported rows per
    dataset, organisation and week, and whether the organisation has orders then.
    """

    t = Tables(spark, root)
    owners = t.org_links().filter(F.col("organizationtype") == 0).select("organizationid", "locationid").distinct()
    day = iso_date("businessDate")
    weeks = cut_lineage(
        placed_orders(t.order_docs()).select(
            F.col("locationId").alias("locationid"), F.col("id").alias("transactionheaderid"), iso_year(day).alias("yyyy"), F.weekofyear(day).alias("ww")
        )
    )
    sold = weeks.join(F.broadcast(owners), "locationid", "left").select("organizationid", "yyyy", "ww").distinct()
    report = []
    for name, df in training_sets(spark, root, weeks, owners).items():
        parts = ["organizationid", "yyyy", "ww"] if TRAINING_SETS[name] else ["organizationid"]
        target = f"{out.rstrip('/')}/{name}"
        # Rebalancing gives each partition few files, yet splits a large organisation's rows among tasks.
        df.hint("rebalance", *parts).write.partitionBy(*parts).mode("errorifexists").parquet(target)
        written = spark.read.schema(df.schema).parquet(target).groupBy(*parts).agg(F.count(F.lit(1)).alias("rows"))
        known = sold.select(*parts).distinct().withColumns({"rows": F.lit(0).cast("long"), "hasdata": F.lit(True)})
        both = known.unionByName(written.withColumn("hasdata", F.lit(False)))
        counts = both.groupBy(*parts).agg(F.sum("rows").alias("rows"), F.max("hasdata").alias("hasdata"))
        report.append(counts.withColumn("dataset", F.lit(name)))
    columns = ["dataset", "organizationid", "yyyy", "ww", "rows", "hasdata"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), report).select(*columns)

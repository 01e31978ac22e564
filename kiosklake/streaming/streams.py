"""Structured Streaming versions of the hourly loads.

* ``count_landed_files``: each landed event file processed exactly once
  across restarts (file source + checkpoint + idempotent Parquet sink).
* ``dedup_device_events``: drops redelivered device events within a
  lateness bound (``dropDuplicatesWithinWatermark``).
* ``hourly_peaks_stream``: tumbling one-hour CPU and memory peaks; late
  readings are combined on reading, so no state is kept and none is dropped.
* ``session_milestones_stream``: session milestones per token across hour
  boundaries with 10 minutes of lateness (session windows).
* ``merge_milestones_stream``: per micro-batch, add milestones to the
  stored table; late events fill gaps but never replace stored values.

Every query runs with ``trigger(availableNow=True)`` so a scheduled run
processes what has landed and stops; state lives in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.columns import is_blank, session_key
from kiosklake.functions.times import iso_utc
from kiosklake.plans.devices import readings_peaks
from kiosklake.sources.schemas import DEVICE_READING, KIOSK_EVENT
from kiosklake.sources.stored import MergedTable


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def event_stream(spark: SparkSession, path: str, max_files: int = 100) -> DataFrame:
    """Newline-delimited kiosk event files under ``path`` as a stream."""
    return spark.readStream.schema(KIOSK_EVENT).option("maxFilesPerTrigger", max_files).json(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams started here list the files of a micro-batch in a few tasks per core, not one per file (up to 10,000)."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.conf.set(key, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def landed_stream(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Like :func:`event_stream` for very many small files: micro-batches are bounded by their data, not by their files.

    Each micro-batch has a fixed cost, so their number should follow the amount of data, and each should keep all cores busy.
    """
    return spark.readStream.schema(KIOSK_EVENT).option("maxBytesPerTrigger", max_bytes).json(path)


def count_landed_files(spark: SparkSession, landing: str, checkpoint: str, sink: str, max_bytes: int = 1 << 32) -> None:
    """Process each new event file once: append its rows' path and arrival to ``sink``."""
    rows = landed_stream(spark, f"{landing.rstrip('/')}/events/raw/*/*/*/*", max_bytes).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"(events/raw/.*)$", 1).alias("bronze_path"), "_ts"
    )
    with few_listing_tasks(spark):
        q = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink).trigger(availableNow=True).start()
    _run(q)


def file_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Per landed file: rows, first and last arrival, from the stream's sink."""
    return spark.read.parquet(sink).groupBy("bronze_path").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_ts").alias("firstts"), F.max("_ts").alias("lastts")
    )


def device_event_keys(events: DataFrame, links: DataFrame) -> DataFrame:
    """Kiosk events of known company/location pairs with the device-event key."""
    pairs = links.select(F.col("organizationid").alias("company"), F.col("locationid").alias("location")).distinct()
    ev = events.filter(F.lower("module") == "kiosk").join(F.broadcast(pairs), ["company", "location"], "left_semi")
    return ev.select(
        "location",
        session_key().alias("session"),
        F.lower("category").alias("category"),
        F.lower("type").alias("type"),
        iso_utc("instant").alias("eventtime"),
        F.col("id").alias("eventid"),
    ).filter(F.col("eventtime").isNotNull())


def dedup_device_events(
    spark: SparkSession, path: str, links: DataFrame, checkpoint: str, sink: str, lateness: str = "24 hours", max_files: int = 100
) -> None:
    """Append each device-event key once; state is kept only within ``lateness``."""
    keyed = device_event_keys(event_stream(spark, path, max_files), links)
    deduped = keyed.withWatermark("eventtime", lateness).dropDuplicatesWithinWatermark(["location", "session", "category", "type", "eventtime"])
    q = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink).trigger(availableNow=True).start()
    _run(q)


def stored_peaks(spark: SparkSession, sink: str) -> MergedTable:
    """Hourly peaks per device: the higher of all stored readings counts."""
    keys = ["deviceid", "locationid", "dateid"]
    return MergedTable(spark, sink, lambda rows: rows.groupBy(*keys).agg(F.max("cpu").alias("cpu"), F.max("memory").alias("memory")))


def hourly_peaks_stream(spark: SparkSession, path: str, checkpoint: str, sink: str, max_files: int = 100) -> None:
    """Tumbling one-hour peaks per device, added to ``sink`` by each micro-batch.

    A micro-batch stores the peaks of its own readings and the stream keeps no state, however late readings are; they are
    combined when the table is read.  A replayed batch adds the same peaks again, which changes nothing.
    """
    readings = spark.readStream.schema(DEVICE_READING).option("maxFilesPerTrigger", max_files).json(path)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        peaks = readings_peaks(batch)
        both = [F.when(F.col(f"{p}value").isNotNull(), F.struct(F.col(f"{p}value").alias("value"), F.col(f"{p}time").alias("time"))).alias(p) for p in ("cpu", "memory")]
        table = stored_peaks(spark, sink)
        table.add(peaks.select("deviceid", "locationid", "dateid", *both))
        table.compact()

    q = readings.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def latest_peaks(spark: SparkSession, sink: str) -> DataFrame:
    """Current peaks of every device and hour."""
    parts = [F.col(f"{p}.{part}").alias(f"{p}{part}") for p in ("cpu", "memory") for part in ("value", "time")]
    return stored_peaks(spark, sink).read().select("deviceid", "locationid", "dateid", *parts)


# Milestones merged per micro-batch: column, lower-case category/type, first or last.
MERGED_MILESTONES = [
    ("sessionstart", "session", "started", "min"),
    ("checkoutstart", "checkout", "viewed", "max"),
    ("paymentend", "order", "paidinfull", "max"),
    ("orderend", "session", "closed", "max"),
]


def batch_milestones(events: DataFrame, folder: Column, milestones=MERGED_MILESTONES) -> DataFrame:
    """Per key, each milestone from the earliest landing folder that has it.

    Events of one landing folder form one load; within a load a milestone
    is the first or last time seen.  ``<name>_from`` records the folder.
    """
    ev = events.filter((F.lower("module") == "kiosk") & ~is_blank("token")).withColumn("t", iso_utc("instant")).withColumn("_folder", folder)
    cat, typ = F.lower("category"), F.lower("type")
    aggs = []
    for name, c, ty, how in milestones:
        hit = F.when((cat == c) & (typ == ty), F.col("t"))
        aggs.append((F.min(hit) if how == "min" else F.max(hit)).alias(name))
    per_folder = ev.groupBy("location", "token", "device", "_folder").agg(*aggs)
    out = []
    for name, *_ in milestones:
        first = F.min(F.when(F.col(name).isNotNull(), F.struct(F.col("_folder").alias("f"), F.col(name).alias("v"))))
        out.append(first.alias(f"_{name}"))
    merged = per_folder.groupBy("location", "token", "device").agg(*out)
    cols = []
    for name, *_ in milestones:
        cols += [F.col(f"_{name}.v").alias(name), F.col(f"_{name}.f").alias(f"{name}_from")]
    return merged.select("location", "token", "device", *cols)


def settle_milestones(rows: DataFrame, milestones=MERGED_MILESTONES) -> DataFrame:
    """One row per key from any number of stored ones: values are kept, missing ones filled from the earliest load.

    Each value carries its landing folder.  A value from an earlier folder
    wins; values from the same folder (a folder split over micro-batches)
    combine as first or last time.  The result therefore does not depend on
    how folders are grouped into micro-batches, and replaying a batch
    changes nothing.
    """
    found = []
    for name, _, _, how in milestones:
        # The smallest pair is the earliest folder with its first or, by the turned sign, its last time.
        time = F.unix_micros(name) * (1 if how == "min" else -1)
        found.append(F.min(F.when(F.col(name).isNotNull(), F.struct(F.col(f"{name}_from").alias("f"), time.alias("t")))).alias(name))
    merged = rows.groupBy("location", "token", "device").agg(*found)
    columns = []
    for name, _, _, how in milestones:
        columns += [F.timestamp_micros(F.col(f"{name}.t") * (1 if how == "min" else -1)).alias(name), F.col(f"{name}.f").alias(f"{name}_from")]
    return merged.select("location", "token", "device", *columns)


def merge_milestones_stream(spark: SparkSession, path: str, checkpoint: str, table: str, max_bytes: int = 1 << 32) -> None:
    """Add each micro-batch's milestones to the stored table at ``table``; stored rows are neither read nor rewritten."""
    src = landed_stream(spark, path, max_bytes).withColumn("_path", F.col("_metadata.file_path"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stored = MergedTable(spark, table, settle_milestones)
        stored.add(batch_milestones(batch, F.regexp_extract("_path", r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})", 1)))
        stored.compact()

    with few_listing_tasks(spark):
        q = src.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)


def stored_milestones(spark: SparkSession, table: str) -> DataFrame:
    """The merged milestones (without source folders)."""
    return MergedTable(spark, table, settle_milestones).read().select("location", "token", "device", *[name for name, *_ in MERGED_MILESTONES])


def session_milestones_stream(
    spark: SparkSession, path: str, checkpoint: str, sink: str, lateness: str = "10 minutes", gap: str = "30 minutes", max_files: int = 100
) -> None:
    """Session milestones per token across hour boundaries, emitted when a session closes.

    A session is a run of a token's events with gaps below ``gap``; events
    up to ``lateness`` behind the newest event time still count.
    """
    ev = event_stream(spark, path, max_files).filter((F.lower("module") == "kiosk") & ~is_blank("token"))
    ev = ev.withColumn("t", iso_utc("instant")).filter(F.col("t").isNotNull()).withWatermark("t", lateness)
    cat, typ = F.lower("category"), F.lower("type")
    aggs = [F.min("t").alias("firstevent"), F.max("t").alias("lastevent")]
    for name, c, ty, how in MERGED_MILESTONES:
        hit = F.when((cat == c) & (typ == ty), F.col("t"))
        aggs.append((F.min(hit) if how == "min" else F.max(hit)).alias(name))
    sessions = ev.groupBy("location", "token", "device", F.session_window("t", gap).alias("s")).agg(*aggs)
    out = sessions.select(
        "location", "token", "device", F.col("s.start").alias("sessionfrom"), F.col("s.end").alias("sessionto"), *[F.col(a) for a in ["firstevent", "lastevent"] + [m[0] for m in MERGED_MILESTONES]]
    )
    q = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", sink).trigger(availableNow=True).start()
    _run(q)


"""Device jobs: live kiosks, health state and hourly telemetry peaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.columns import decimal_text, not_true
from kiosklake.functions.times import date_id, utc_ntz
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import latest_organizations
from kiosklake.sources.tables import Tables


def live_devices_from(kiosks: DataFrame, orgs: DataFrame) -> DataFrame:
    k = latest_per_key(kiosks, ["locationid", "kioskid"], [F.col("modifiedon").desc()])
    locs = latest_organizations(orgs).filter((F.col("organizationkind") == 1) & F.coalesce("isactive", F.lit(False)))
    k = k.filter((F.col("status") == 2) & not_true("istest"))
    return k.join(locs.select(F.col("id").alias("locationid")), "locationid", "left_semi").select("locationid", "kioskid")


def live_devices(spark: SparkSession, root: str) -> DataFrame:
    """Non-test kiosks with status 2 at active locations."""
    t = Tables(spark, root)
    return live_devices_from(t.kiosks(), t.organizations())


def health_state(status) -> Column:
    """Health status to state: Ok Up, Dormant Caution, Unknown Down, else PartialUp."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "Ok", "Up").when(s == "Dormant", "Caution").when(s == "Unknown", "Down").otherwise("PartialUp")


def device_state(spark: SparkSession, root: str) -> DataFrame:
    """Health snapshots of live kiosks mapped to a state, with minutes since the change."""
    t = Tables(spark, root)
    kiosks = latest_per_key(t.kiosks(), ["kioskid"], [F.col("modifiedon").desc(), F.col("locationid").desc()]).filter(F.col("status") == 2)
    live_locs = latest_organizations(t.organizations()).filter(F.col("status") == 2).select(F.col("id").alias("locationid"))
    live = kiosks.join(live_locs, "locationid", "left_semi").select(F.col("kioskid").alias("deviceid"))
    snaps = t.device_health().join(F.broadcast(live), "deviceid", "left_semi")
    snaps = latest_per_key(
        snaps,
        ["locationid", "deviceid", "healthdatatime"],
        [F.col("statuschangetime").desc_nulls_last(), F.col("_ts").desc(), F.col("status").asc_nulls_last()],
    )
    minutes = (F.unix_micros("healthdatatime") - F.unix_micros("statuschangetime")) / F.lit(60_000_000.0)
    return snaps.select(
        "locationid", "deviceid", "healthdatatime", "status", health_state("status").alias("state"),
        F.when(F.col("statuschangetime").isNotNull(), F.greatest(F.lit(0.0), minutes)).alias("minutes"),
    )


def readings_peaks(readings: DataFrame) -> DataFrame:
    """Highest CPU and memory reading per device and UTC hour, with its time."""
    r = readings.filter(F.col("serialnumber").isNotNull() & (F.col("serialnumber") != "no-serial"))
    r = r.withColumn("v", decimal_text("value")).filter(F.col("v").isNotNull())
    r = r.withColumn("dateid", date_id(utc_ntz("readingtime")))

    def peak(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.struct("v", "readingtime")))

    agg = r.groupBy("deviceid", "locationid", "dateid").agg(peak("CpuUsage").alias("c"), peak("MemoryUsage").alias("m"))
    return agg.select(
        "deviceid",
        "locationid",
        "dateid",
        F.col("c.v").alias("cpuvalue"),
        F.col("c.readingtime").alias("cputime"),
        F.col("m.v").alias("memoryvalue"),
        F.col("m.readingtime").alias("memorytime"),
    )


def hourly_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Highest CPU and memory reading per device and UTC hour."""
    return readings_peaks(Tables(spark, root).device_readings())


def rescale(v, device) -> Column:
    """Percent readings (> 1) become fractions; fractions survive only on kiosk devices."""
    v = F.col(v)
    return F.when(v > 1, v / 100).when((v <= 1) & F.col(device).startswith("ksk-"), v)


def device_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Hourly telemetry of known kiosks with readings rescaled to fractions."""
    t = Tables(spark, root)
    peaks = readings_peaks(t.device_readings())
    kiosk_ids = t.kiosks().select(F.col("kioskid").alias("deviceid")).distinct()
    peaks = peaks.join(F.broadcast(kiosk_ids), "deviceid", "left_semi")
    return peaks.select(
        "deviceid", "locationid", "dateid", rescale("cpuvalue", "deviceid").alias("cpuvalue"), rescale("memoryvalue", "deviceid").alias("memoryvalue")
    )

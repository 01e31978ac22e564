"""Access to the landed warehouse tables (one Parquet dataset per table).

``Tables(spark, root)`` resolves ``<root>/<name>.parquet``.  Reads are lazy,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklake.session import use_utc


class Tables:
    """Lazy reader for the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # Named accessors for the kiosk tables keep call sites readable.
    def order_docs(self) -> DataFrame:
        return self.read("order_docs")

    def kiosk_events(self) -> DataFrame:
        return self.read("kiosk_events")

    def device_health(self) -> DataFrame:
        return self.read("device_health")

    def device_readings(self) -> DataFrame:
        return self.read("device_readings")

    def weather_days(self) -> DataFrame:
        return self.read("weather_days")

    def organizations(self) -> DataFrame:
        return self.read("organizations")

    def org_links(self) -> DataFrame:
        return self.read("org_links")

    def kiosks(self) -> DataFrame:
        return self.read("kiosks")

    def menu_entries(self) -> DataFrame:
        return self.read("menu_entries")

    def modifier_entries(self) -> DataFrame:
        return self.read("modifier_entries")

    def loyalty_customers(self) -> DataFrame:
        return self.read("loyalty_customers")

    def survey_responses(self) -> DataFrame:
        return self.read("survey_responses")

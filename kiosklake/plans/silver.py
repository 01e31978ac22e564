"""Silver entity jobs: bronze documents fanned out into flat tables.

Every job keeps all document versions (deduplication happens when facts are
loaded) and restricts order documents to the relevant type first, so the
Parquet scan skips row groups by the ``type`` statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.operators import flatten
from kiosklake.operators.keys import latest_per_key
from kiosklake.plans.common import PLACED, REFUND_TYPES
from kiosklake.sources.tables import Tables


def _placed(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).order_docs().filter(F.col("type") == PLACED)


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header row per placed order document version."""
    return flatten.order_headers(_placed(spark, root))


def order_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment element of placed order documents."""
    return flatten.order_payments(_placed(spark, root))


def order_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of placed order documents."""
    return flatten.order_items(_placed(spark, root))


def item_modifiers(spark: SparkSession, root: str) -> DataFrame:
    """One row per option of each item of placed order documents."""
    return flatten.item_modifiers(_placed(spark, root))


def combo_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per combo component selection of placed order documents."""
    return flatten.combo_items(_placed(spark, root))


def upsell_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One row per upsell prompt of placed order documents."""
    return flatten.upsell_prompts(_placed(spark, root))


def modifier_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per placed order document with modifier impressions and actions."""
    return flatten.modifier_sessions(_placed(spark, root))


def modifier_impressions(spark: SparkSession, root: str) -> DataFrame:
    """One row per recommended modifier shown to the guest."""
    return flatten.modifier_impressions(_placed(spark, root))


def modifier_interactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per recorded modifier action."""
    return flatten.modifier_interactions(_placed(spark, root))


def order_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refund documents (all versions)."""
    docs = Tables(spark, root).order_docs().filter(F.col("type").isin(*REFUND_TYPES))
    return flatten.order_refunds(docs)


def latest_weather_days(days: DataFrame) -> DataFrame:
    """The last sync of each (location, day)."""
    return latest_per_key(days, ["locationid", "weatherdate"], [F.col("syncedat").desc()])


def hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    """One typed weather row per location, day and hour."""
    return flatten.hourly_weather(latest_weather_days(Tables(spark, root).weather_days()))

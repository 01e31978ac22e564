"""Session settings the jobs rely on.

All jobs interpret naive times as UTC, so the session time zone is pinned to
UTC.  Lineage is cut with ``checkpoint()`` into the shared folder named by
``spark.checkpoint.dir``; the cluster supplies that setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later stages never recompute it.

    Uses a reliable checkpoint in the configured shared folder.  Without such
    a folder the frame is persisted to memory and disk instead; the inputs are
    deterministic, so a lost block is recomputed to the same rows.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)

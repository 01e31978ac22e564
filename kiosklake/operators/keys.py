"""Keyed row selection: newest version per key, append-missing, dense keys.

``latest_per_key`` is the warehouse's ``DISTINCT ON``.  It is written as a
``row_number() = 1`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so each task already keeps only the
top row per key it has seen and redelivered copies never cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiosklake.functions.columns import col_of
from kiosklake.session import cut_lineage


def _cols(xs) -> list[Column]:
    return [col_of(x) for x in xs]


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (sort expressions).

    Callers pass a total order (ending in a unique tie-break) wherever rows
    can tie, so the survivor does not depend on partitioning.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def insert_missing(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``delta`` whose key is absent from ``target`` (``NOT EXISTS``).

    Key columns are compared null-safely, as a unique index would.
    """
    cond = [delta[k].eqNullSafe(target[k]) for k in keys]
    return delta.join(target.select(*keys).distinct(), cond, "left_anti")


def assign_keys(
    new: DataFrame,
    existing_max: Column | int,
    order: Sequence[Column],
    key: str = "key",
) -> DataFrame:
    """Dense surrogate keys ``existing_max + 1 ..`` following ``order``.

    A global ``row_number`` would funnel every row through one task.  Instead
    the rows are range-partitioned by ``order`` and materialised, each
    partition is counted, and a key is the partition's offset (a running sum
    over one small row per partition) plus the row's position within it.
    ``order`` must be a total order so the numbering is deterministic.
    """
    ranged = cut_lineage(new.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    within = Window.partitionBy("_part").orderBy(*order)
    base = existing_max if isinstance(existing_max, Column) else F.lit(existing_max)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(key, (base + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_part", "_offset")
    )

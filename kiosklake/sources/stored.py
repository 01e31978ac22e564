"""Stored facts: tables that grow by appending and are never rewritten by a load.

* :func:`insert_by_day` adds rows whose key is new to a table partitioned by day.  The key fixes the day, so only the
  days of the batch are read.
* :class:`MergedTable` keeps what loads bring as deltas and merges them when it is read.  Rows may change later, arrive
  twice or in any order.  Now and then :meth:`MergedTable.compact` merges all deltas into a new base.
* :func:`replace_partitions` exchanges the partitions that the new rows lie in and leaves all other files alone.
* :func:`write_version` and :func:`read_latest` hold small tables that change as a whole, such as load state and
  dimensions: each write is a new folder ``v=<n>``, and readers take the newest.

A write that was stopped leaves no ``_SUCCESS`` mark, and readers pass over it; the load is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.operators import state
from kiosklake.operators.keys import insert_missing, latest_per_key


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def numbered_folders(spark: SparkSession, path: str, prefix: str, finished: bool = True) -> list[int]:
    """Numbers n of the folders ``<path>/<prefix>=<n>``, ascending; ``finished`` leaves out interrupted writes."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    p = hadoop(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    folders = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith(f"{prefix}=")]
    return sorted(int(f.getName().split("=")[1]) for f in folders if not finished or fs.exists(hadoop(f, "_SUCCESS")))


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """Newest version of a versioned table (``<path>/v=<n>``), or None."""
    versions = numbered_folders(spark, path, "v")
    return spark.read.parquet(f"{path}/v={versions[-1]}") if versions else None


def write_version(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and read it back.

    Earlier versions stay untouched, so a reader of the old version is never
    disturbed and a failed write leaves the previous version current.
    """
    versions = numbered_folders(spark, path, "v", finished=False)
    target = f"{path}/v={versions[-1] + 1 if versions else 0}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def advance(spark: SparkSession, warehouse: str, table: str, source: str, mark: int) -> None:
    """Store the new watermark of (table, source) as a new version of the state."""
    path = f"{warehouse}/_state/watermarks"
    empty = spark.createDataFrame([], "watermarktablename string, source string, ts bigint")
    marks = read_latest(spark, path)
    marks = empty if marks is None else marks
    write_version(spark, state.advance_watermark(marks, table, source, F.lit(mark).cast("long")).coalesce(1), path)


def move_mark(spark: SparkSession, warehouse: str, table: str, source: str, rows: DataFrame, arrival: Column) -> None:
    """Move the mark of (table, source) to the batch's latest arrival; called after all writes."""
    top = rows.agg(F.max(arrival).cast("long")).first()[0]
    if top is not None:
        advance(spark, warehouse, table, source, top)


def newest(keys: Sequence[str], *order: Column) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps the first row of each key by ``order``."""
    return lambda rows: latest_per_key(rows, keys, order)


def newest_group(keys: Sequence[str], *order: Column) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, for each key, all distinct rows that share the first place by ``order``."""
    place = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return lambda rows: rows.withColumn("_place", place).filter("_place = 1").drop("_place").distinct()


def number_copies(rows: DataFrame) -> DataFrame:
    """Rows with ``copy`` counting equal ones from 1, so that a merge which drops repeated loads keeps them apart."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*rows.columns).orderBy(F.lit(0))))


def insert_by_day(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], day: str) -> int:
    """Append the rows whose key is not stored yet to a table partitioned by ``day``; returns how many they were.

    Rows with equal keys must have equal days.  Only the partitions of the batch's days are read.  Keys are compared
    null-safely, rows without a day have a partition of their own, and a batch may not repeat a key.
    """
    rows = rows.persist()
    days = [r[0] for r in rows.select(day).distinct().collect()]
    fresh = rows
    if path_exists(spark, path):
        same_days = F.col(day).isin([d for d in days if d is not None])
        stored = spark.read.schema(rows.schema).parquet(path).filter(same_days | F.col(day).isNull() if None in days else same_days)
        fresh = insert_missing(stored, rows, keys).persist()
    count = fresh.count()
    if count:
        fresh.hint("rebalance", day).write.partitionBy(day).mode("append").parquet(path)
    fresh.unpersist()
    rows.unpersist()
    return count


class MergedTable:
    """A table of deltas under ``path`` that ``merge`` brings to its current rows.

    ``merge`` takes and returns rows of the same columns.  It must not matter in which order or how often rows are
    merged, nor whether some were merged before: then neither the size of loads nor repeated loads change the table.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path.rstrip("/"), merge

    def add(self, rows: DataFrame) -> None:
        """Write the rows of one load; nothing stored is read."""
        numbers = numbered_folders(self.spark, self.path, "delta", finished=False)
        self.merge(rows).write.mode("errorifexists").parquet(f"{self.path}/delta={numbers[-1] + 1 if numbers else 0}")

    def _parts(self) -> tuple[list[str], list[int]]:
        """Folders that make up the table, and the numbers of the deltas among them."""
        bases = numbered_folders(self.spark, self.path, "base")
        deltas = [n for n in numbered_folders(self.spark, self.path, "delta") if not bases or n > bases[-1]]
        return [f"{self.path}/base={n}" for n in bases[-1:]] + [f"{self.path}/delta={n}" for n in deltas], deltas

    def stored(self) -> DataFrame | None:
        """All stored rows, not merged; None before the first load."""
        folders, _ = self._parts()
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame:
        """The current rows."""
        rows = self.stored()
        if rows is None:
            raise FileNotFoundError(self.path)
        return self.merge(rows)

    def compact(self, deltas: int = 24) -> bool:
        """Merge everything into a new base once at least ``deltas`` deltas have come together; tells whether it did.

        Earlier files stay, so readers are not disturbed.
        """
        _, waiting = self._parts()
        if not waiting or len(waiting) < deltas:
            return False
        self.read().write.mode("errorifexists").parquet(f"{self.path}/base={waiting[-1]}")
        return True


def replace_partitions(rows: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Write ``rows`` partitioned by ``parts``, in place of what those partitions held; other partitions keep their files."""
    rows.hint("rebalance", *parts).write.partitionBy(*parts).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

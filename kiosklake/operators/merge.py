"""Merges on immutable tables: type 1 merge, per-column upsert, change log.

Parquet tables cannot be updated in place, so a merge is a pure function of
the stored table and the incoming batch that returns the next version of
the table; writers replace only the partitions it touches.  Each merge is
one full outer join on the key, which Spark runs as a sort-merge join
partitioned by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-column upsert policies.
OVERWRITE = "overwrite"  # incoming row's value whenever the key is in the batch
KEEP_EXISTING = "keep_existing"  # stored non-NULL value wins
PREFER_INCOMING = "prefer_incoming"  # incoming non-NULL value wins
GREATEST = "greatest"  # the greater of both


def _sides(target: DataFrame, incoming: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Full outer join of both sides on ``keys``, matched null-safely.

    Stored and incoming values appear as ``_t_<col>`` and ``_s_<col>``;
    ``_in_t`` / ``_in_s`` tell which side a key came from.
    """
    t = target.select(*[F.col(k).alias(f"_tk_{k}") for k in keys], *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = incoming.select(*[F.col(k).alias(f"_sk_{k}") for k in keys], *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    j = t.join(s, [F.col(f"_tk_{k}").eqNullSafe(F.col(f"_sk_{k}")) for k in keys], "full_outer")
    j = j.withColumn("_in_t", F.coalesce("_in_t", F.lit(False))).withColumn("_in_s", F.coalesce("_in_s", F.lit(False)))
    key_cols = [F.when(F.col("_in_t"), F.col(f"_tk_{k}")).otherwise(F.col(f"_sk_{k}")).alias(k) for k in keys]
    rest = [c for c in j.columns if not c.startswith("_tk_") and not c.startswith("_sk_")]
    return j.select(*key_cols, *rest)


def scd1_merge(
    target: DataFrame,
    stage: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: Column | None = None,
    stamps: tuple[str, str] | None = None,
) -> DataFrame:
    """Type 1 merge: insert new keys, update rows whose tracked columns differ.

    Rows are never deleted.  Returns the merged table with ``action`` one of
    ``insert``, ``update``, ``unchanged`` or ``kept`` (not in the batch).
    Tracked columns are compared null-safely and exactly.  With ``stamps``
    = (inserted, updated) column names present on ``target``, inserts get
    ``as_of`` in both and updates get it in the second.
    """
    cols = list(tracked) + (list(stamps) if stamps else [])
    stage_cols = stage.select(*keys, *tracked, *[F.lit(None).cast("timestamp").alias(c) for c in (stamps or [])])
    j = _sides(target.select(*keys, *cols), stage_cols, keys, cols)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
    action = F.when(~F.col("_in_t"), "insert").when(~F.col("_in_s"), "kept").when(changed, "update").otherwise("unchanged")
    j = j.withColumn("action", action)
    take_stage = F.col("action").isin("insert", "update")
    out = [F.when(take_stage, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in tracked]
    if stamps:
        ins, upd = stamps
        now = as_of if as_of is not None else F.current_timestamp()
        out.append(F.when(F.col("action") == "insert", now).otherwise(F.col(f"_t_{ins}")).alias(ins))
        out.append(F.when(take_stage, now).otherwise(F.col(f"_t_{upd}")).alias(upd))
    return j.select(*keys, *out, "action")


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str], policies: dict[str, str], keep: Column | None = None) -> DataFrame:
    """Merge ``incoming`` into ``target`` with a policy per column.

    Stored rows for which ``keep`` (a condition on the columns of ``target``) is true refuse the update and stay as they
    are.  Adds ``inboth``: the key was in both inputs.
    """
    cols = list(policies)
    if keep is not None:
        target = target.withColumn("_keep", F.coalesce(keep, F.lit(False)))
        incoming = incoming.withColumn("_keep", F.lit(False))
    j = _sides(target, incoming, keys, cols if keep is None else [*cols, "_keep"])
    kept = F.lit(False) if keep is None else F.coalesce("_t__keep", F.lit(False))
    out = []
    for c, policy in policies.items():
        t, s = F.col(f"_t_{c}"), F.col(f"_s_{c}")
        if policy == OVERWRITE:
            v = F.when(F.col("_in_s"), s).otherwise(t)
        elif policy == KEEP_EXISTING:
            v = F.coalesce(t, s)
        elif policy == PREFER_INCOMING:
            v = F.coalesce(s, t)
        elif policy == GREATEST:
            v = F.greatest(t, s)
        else:
            raise ValueError(f"unknown upsert policy {policy!r}")
        out.append(F.when(kept, t).otherwise(v).alias(c))
    return j.select(*keys, *out, (F.col("_in_t") & F.col("_in_s")).alias("inboth"))


def fill_missing(target: DataFrame, incoming: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Merge where stored non-NULL values are kept and NULLs take incoming values."""
    return upsert(target, incoming, keys, {c: KEEP_EXISTING for c in cols}).drop("inboth")


def change_log(before: DataFrame, after: DataFrame, keys: Sequence[str], cols: Sequence[str], actor: str = "system") -> DataFrame:
    """UPDATE and DELETE records between two snapshots, with old and new row images.

    Row images are JSON objects of ``cols`` with NULL fields included.  Keys
    new in ``after`` produce no record.
    """
    j = _sides(before, after, keys, cols).filter(F.col("_in_t"))
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
    op = F.when(~F.col("_in_s"), "DELETE").when(changed, "UPDATE")
    image = {"ignoreNullFields": "false"}
    old = F.to_json(F.struct(*[F.col(f"_t_{c}").alias(c) for c in cols]), image)
    new = F.when(F.col("_in_s"), F.to_json(F.struct(*[F.col(f"_s_{c}").alias(c) for c in cols]), image))
    j = j.withColumn("operation", op).filter(F.col("operation").isNotNull())
    return j.select(*keys, "operation", old.alias("oldrow"), new.alias("newrow"), F.lit(actor).alias("actor"))

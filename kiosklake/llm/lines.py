"""Cross-site boilerplate: lines that stand on many distinct sites stay in one place only.

Site spread is estimated with one HyperLogLog sketch per line hash, built map-side and merged by the aggregation, so a
line that a third of all documents carry costs one sketch per task.  Lines whose estimate lies near the threshold get
an exact distinct count before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables

#: log2 of the sketch's registers; the estimate's standard error is about 1.04 / 2 ** (LOG_K / 2).
LOG_K = 12


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, site, pos and hash of every line that holds more than white space."""
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .filter(F.btrim("line") != "")
        .select("doc_id", "text_key", "site", "pos", F.xxhash64("line").alias("line_hash"))
    )


def widespread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """line_hash and first place (doc_id, pos) of each line found on at least ``min_sites`` distinct sites.

    A NULL site counts as no site.  The first place is the smallest (doc_id, pos), NULL ids first.
    """
    lines = _lines(docs)
    margin = max(1.0, 4 * min_sites * 1.04 / 2 ** (LOG_K / 2))
    spread = cut_lineage(
        lines.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_K))).alias("sites"), F.min(F.struct("doc_id", "pos")).alias("first"))
        .filter(F.col("sites") >= min_sites - margin)
    )
    near = spread.filter(F.col("sites") <= min_sites + margin)
    exact = lines.join(near.select("line_hash"), "line_hash").groupBy("line_hash").agg(F.countDistinct("site").alias("exact"))
    return (
        spread.join(exact, "line_hash", "left")
        .filter(F.coalesce("exact", "sites") >= min_sites)
        .select("line_hash", "first")
    )


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Return ``doc`` (the input row as a struct), ``n_lines``, ``n_removed`` and the remaining ``text``.

    A line on ``min_sites`` or more distinct sites is removed from every document but the first that has it, so its
    content stays in the corpus once.  Blank lines stay.  NULL texts stay NULL with no lines; rows that repeat both id
    and text are treated alike.  Every input row gives one output row.
    """
    common = widespread_lines(docs, min_sites)
    removed = (
        _lines(docs)
        .join(common, "line_hash")
        .filter(~F.struct("doc_id", "pos").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("pos").alias("removed"))
        .withColumnRenamed("doc_id", "removed_id")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("row_key"))
    joined = rows.join(removed, F.col("doc.doc_id").eqNullSafe(F.col("removed_id")) & (F.col("row_key") == F.col("text_key")), "left")
    kept = F.expr(r"array_join(filter(split(doc.text, '\n'), (x, i) -> not array_contains(removed, i)), '\n')")
    return joined.select(
        "doc",
        F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(kept).alias("text"),
    )


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat across sites."""
    return remove_boilerplate(Tables(spark, root).read("documents")).select("doc.doc_id", "n_lines", "n_removed", "text")

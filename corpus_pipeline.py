"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_root) and returns a DataFrame; its result is written as Parquet in the shared
folder and read again as the next stage's documents.  All stages but the last keep the columns of ``documents``.

Rows without text or with an empty one go with the quality rules, exactly repeated rows stay once, and of a passage that many
documents share one place stays.  An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.llm import lines, matches, pack, quality, similar
from kiosklake.llm.tokens import tokenizer_file
from kiosklake.session import checkpoint_dir


#: Length from which a repeated passage is cut; fifty words of any of the languages are longer.
PASSAGE_BYTES = 240


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the new ``text``; documents that lost all their text go."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    emptied = (F.col("n_removed") > 0) & (F.btrim("text") == "")
    return changed.filter(~F.coalesce(emptied, F.lit(False))).select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def reject_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat across many sites."""
    return _with_text(lines.remove_boilerplate(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of about 40 words or more that an earlier document, or an earlier place of the same one, has too."""
    return _with_text(matches.remove_repeats(docs, PASSAGE_BYTES, keep_first=True), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack.pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", reject_poor_text),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last stage's."""
    if not checkpoint_dir(spark):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Quality rules: a threshold table compiled into one projection of text measures.

Everything is a built-in SQL function over the row's own text, so documents are judged where they are read: no
shuffle, no user functions.  Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.sources.tables import Tables

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec ce dans de du elle en est et la le les pas pour que qui sur un une "
    "al con del el las lo los no por se su y"
).split()

#: measure, least and greatest accepted value (None: open)
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("mean_word_length", 3.0, 10.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.04, None),
    ("duplicate_line_share", None, 0.5),
]

_SPACE = " \t\n\x0b\f\r"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compile_rules(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """One boolean expression that holds when every measure lies within its thresholds."""
    accepted = F.lit(True)
    for measure, least, greatest in thresholds:
        if least is not None:
            accepted &= F.col(measure) >= least
        if greatest is not None:
            accepted &= F.col(measure) <= greatest
    return accepted


def measure_quality(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """Return ``doc`` (the whole input row as a struct) with its measures and verdicts.

    ``base_failed``: under 50 words, or more than half of the words stand in three-word windows that occur at least
    twice.  ``kept``: not ``base_failed`` and within all ``thresholds``.  A NULL or blank text has no words and fails.
    Input columns stay inside ``doc``, so their names cannot clash with the measures.  Repeated rows are judged alike.
    """
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    split = (
        docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
        .withColumn("trimmed", F.btrim("body", F.lit(_SPACE)))
        .withColumn("words", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", r"[ \t-\r]+")))
        .withColumn("lines", F.expr(r"filter(split(body, '\n'), x -> btrim(x, ' \t\n\u000b\f\r') <> '')"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("bits", F.length(F.bin("n_words")))
    )
    # A window is a hash with its position in the low bits: sorting the plain longs brings equal windows together.
    windows = split.withColumn(
        "windows",
        F.expr(
            "sort_array(if(n_words < 3, cast(array() as array<bigint>), transform(sequence(0, int(n_words) - 3), "
            "i -> shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i)))"
        ),
    ).withColumn(
        "repeats",
        F.expr(
            "sort_array(transform(filter(windows, (x, i) -> coalesce(shiftright(x, bits) = shiftright(get(windows, i + 1), bits), false)"
            " or coalesce(shiftright(x, bits) = shiftright(get(windows, i - 1), bits), false)), x -> x & (shiftleft(1L, bits) - 1)))"
        ),
    )
    measured = windows.select(
        "doc",
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(transform(repeats, (p, i) -> least(3L, coalesce(get(repeats, i + 1) - p, 3L))), 0L, (a, x) -> a + x)").alias("n_repeat_words"),
        F.expr(f"size(filter(words, w -> lower(w) in ({stop})))").alias("n_stop_words"),
    )
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return (
        measured.withColumns(
            {
                "mean_word_length": F.col("word_chars") / words,
                "symbols_per_word": F.col("n_symbols") / words,
                "stop_word_share": F.col("n_stop_words") / words,
                "duplicate_line_share": F.col("n_dup_lines") / lines,
                "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & compile_rules(thresholds))
        .select("doc", *_MEASURES, *[m for m, _, _ in THRESHOLDS], "base_failed", "kept")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, columns unchanged."""
    # A filter on plain columns would be moved below the projections, with every measure written out again for each use.
    judged = measure_quality(docs).select("doc", "kept", F.monotonically_increasing_id().alias("row"))
    return judged.filter("kept and row >= 0").select("doc.*")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measure_quality(Tables(spark, root).read("documents")).select("doc.doc_id", *_MEASURES, "base_failed", "kept")

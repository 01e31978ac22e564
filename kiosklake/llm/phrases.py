"""Phrases whose words stand together more often than apart, mined with stripes.

A stripe is one prefix with a counter of the words that follow it.  Tasks build stripes over whole blocks of text, the
shuffle brings stripes of equal prefixes together, and their counters are added element by element.  The merged stripes of
one length hold all that the next steps need: their entries are the longer phrases, the entry a prefix once was holds its
own total, and their largest entries tell which phrases are mere parts of longer ones.

A phrase is frequent only if the phrases without its first and without its last word are, so each length counts only
places that the length before leaves open.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.llm.ship import ship_package
from kiosklake.llm.tokens import text_batches
from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables

MOST_WORDS = 4
BLOCK_CHARS = 16_000_000
#: Bits of the filter of frequent phrases: 16 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 27
_BITMAP_ROW = 1 << 15
#: Each word's factor in a phrase's filter place.
_FACTORS = (1, 1_000_003, 15_485_863)
#: Stripes of a prefix with more than this share of all words are cut into parts of about this share.
HOT_SHARE = 0.001

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Whether a byte parts words, and whether it ends a piece of text.
_PARTS, _ENDS = (np.isin(np.arange(256), np.frombuffer(marks, np.uint8)) for marks in (b" \t.,;:!?\n\x0b\x0c\r", b".,;:!?\n\x0b\x0c\r"))


def number_words(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The distinct words of all texts in order, and the number of the word at every place; -1 where a piece of text ends.

    A to Z are lower-cased.  Pieces end at ``. , ; : ! ?`` and line ends; words are parted by spaces and tabs.
    """
    data = np.frombuffer("\n".join(["", *texts, ""]).encode().translate(_LOWER), np.uint8)
    parts = _PARTS[data]
    starts, stops = np.flatnonzero(parts[:-1] & ~parts[1:]) + 1, np.flatnonzero(~parts[:-1] & parts[1:]) + 1
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~parts])).dictionary_encode()
    ended = np.cumsum(_ENDS[data])[starts]
    shift = np.cumsum(np.diff(ended, prepend=0) > 0)
    at = np.full(len(starts) + (int(shift[-1]) if len(shift) else 0), -1, np.int64)
    order = pc.sort_indices(found.dictionary)
    numbers = np.empty(len(order), np.int64)
    numbers[order.to_numpy()] = np.arange(len(order))
    at[np.arange(len(starts)) + shift] = numbers[found.indices.to_numpy()]
    return found.dictionary.take(order), at


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time, as many together as ``BLOCK_CHARS`` allows."""
    held: dict[str, list[str]] = {}
    size = 0
    for batch in text_batches(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            held.setdefault(lang, []).append(text)
            size += len(text)
        if size > BLOCK_CHARS:
            yield from held.items()
            held, size = {}, 0
    yield from held.items()


def count_stripes(docs: DataFrame, size: int, frequent: np.ndarray | None, hot: dict[tuple[str, str], int]) -> DataFrame:
    """lang, prefix, next and times: how often each word follows each prefix of ``size`` words within a piece.

    ``frequent`` is the filter of phrases of ``size`` words; an entry is counted if its prefix and its last ``size`` words
    pass.  ``hot`` tells into how many parts the stripes of very common prefixes are cut.  The empty prefix is followed by
    every word, and by the empty word as often as there are words.
    """
    filters = docs.sparkSession.sparkContext.broadcast(frequent)

    def stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _blocks(batches):
            words, at = number_words(texts)
            start = np.flatnonzero(at >= 0) if size == 0 else np.arange(max(0, len(at) - size))
            codes = np.fromiter((zlib.crc32(word.encode()) for word in words.to_pylist()), np.int64, len(words))
            prefix = np.zeros(len(start), np.int64)
            if size:
                open_ = np.ones(len(at) - size + 1 if len(at) >= size else 0, bool)
                places = np.zeros(len(open_), np.int64)
                for k in range(size):
                    there = at[k : len(at) - size + 1 + k]
                    open_ &= there >= 0
                    places += codes[there] * _FACTORS[k]
                places %= FILTER_BITS
                open_ &= (filters.value[places >> 3] >> (places & 7) & 1).astype(bool)
                start = np.flatnonzero(open_[:-1] & open_[1:])
                prefix = at[start]
                for k in range(1, size):
                    prefix = pd.factorize(prefix * len(words) + at[start + k])[0]
            if not len(start):
                continue
            entries, first, times = np.unique(prefix * len(words) + at[start + size], return_index=True, return_counts=True)
            follower, prefix, first = entries % len(words), entries // len(words), start[first]
            heads = np.concatenate([[0], np.flatnonzero(np.diff(prefix)) + 1])
            names = pc.binary_join_element_wise(*[words.take(pa.array(at[first[heads] + k])) for k in range(size)], " ") if size else pa.array([""])
            common = {name: parts for (of, name), parts in hot.items() if of == lang} if size else {"": math.ceil(1 / HOT_SHARE)}
            known = pc.index_in(names, pa.array([*common], pa.string())).fill_null(len(common)).to_numpy()
            parts = np.array([*common.values(), 1])[known]
            part = codes[follower] % np.repeat(parts, np.diff([*heads, len(entries)]))
            order = np.lexsort((part, prefix))
            edges = np.concatenate([[0], np.flatnonzero(np.diff(prefix[order]) | np.diff(part[order])) + 1, [len(order)]])
            offsets, of = pa.array(edges, pa.int32()), np.searchsorted(heads, order[edges[:-1]], "right") - 1
            columns = [
                pa.array([lang] * len(of)),
                names.take(pa.array(of)),
                pa.array(part[order][edges[:-1]], pa.int32()),
                pc.binary_join(pa.ListArray.from_arrays(offsets, words.take(pa.array(follower[order]))), " "),
                pa.ListArray.from_arrays(offsets, pa.array(times[order], pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "part", "next", "times"])
            if size == 0:
                total = [pa.array([x], t) for x, t in zip((lang, "", 0, "", [len(start)]), (c.type for c in columns), strict=True)]
                yield pa.RecordBatch.from_arrays(total, ["lang", "prefix", "part", "next", "times"])

    texts = docs.filter(F.col("text") != "").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    made = texts.mapInArrow(stripes, "lang string, prefix string, part int, next string, times array<int>")
    # Stripes travel whole, their words in order and as one text, which packs well; equal ones meet and are added up where they arrive.
    met = made.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.inline(F.arrays_zip(F.split("next", " ").alias("next"), "times")))
    return met.groupBy("lang", "prefix", "part", "next").agg(F.sum("times").alias("times")).drop("part")


def frequency_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap in which every phrase's place is set; phrases of ``size`` words that are not in it may share a place."""
    words = F.split("phrase", " ")
    place = sum((F.crc32(words[k]) * _FACTORS[k] for k in range(1, size)), F.crc32(words[0])) % FILTER_BITS
    rows = phrases.select(place.alias("place")).groupBy(F.expr(f"place div {_BITMAP_ROW}").alias("row")).agg(F.bitmap_construct_agg(F.col("place") % _BITMAP_ROW).alias("bits"))
    bits = np.zeros((FILTER_BITS // _BITMAP_ROW, _BITMAP_ROW // 8), np.uint8)
    for row in rows.collect():
        bits[row.row] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _big(number: Column) -> Column:
    return number.cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, min_count: int = 30, part_percent: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words for each lang: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase (``min_count`` at least) and ``n`` all words of the lang.  Each cut of the phrase in two has
    l, r (how often its parts stand) and the score floor(2000000 * a / (l + r)); the weakest cut counts, ties to the
    shortest first part.  Phrases of which ``part_percent`` of all places lie in one longer phrase are left out.

    NULL and empty texts hold no words, and a NULL lang is ``und``.  Repeated rows count as often as they stand.  Equal
    scores are ranked by ``a``, then by the phrase's bytes.  Of ``docs``, only lang and text are read.
    """
    ship_package(docs.sparkSession)
    merged = cut_lineage(count_stripes(docs, 0, None, {}).filter((F.col("times") >= min_count) | (F.col("next") == "")))
    words = merged.filter("next = ''").select("lang", F.col("times").alias("n"))
    # lefts[k] and rights[k] count the parts that a cut after k + 1 words makes.
    none = F.array().cast("array<bigint>")
    level = merged.filter("next <> ''").select("lang", F.col("next").alias("phrase"), F.col("times").alias("a"), none.alias("lefts"), none.alias("rights"))
    total = words.agg(F.sum("n")).first()[0] or 0
    levels = []
    for size in range(1, MOST_WORDS):
        hot = {(r.lang, r.phrase): math.ceil(r.a / total / HOT_SHARE) for r in level.filter(F.col("a") > HOT_SHARE * total).select("lang", "phrase", "a").collect()}
        grown = count_stripes(docs, size, frequency_filter(level, size), hot).filter(F.col("times") >= min_count)
        prefix = level.select("lang", F.col("phrase").alias("prefix"), F.array_append("lefts", F.col("a")).alias("lefts"))
        rest = level.select("lang", F.col("phrase").alias("rest"), F.array_prepend("rights", F.col("a")).alias("rights"))
        phrase = F.concat_ws(" ", "prefix", "next")
        found = grown.select("lang", "prefix", phrase.alias("phrase"), F.expr("substring(concat_ws(' ', prefix, next), locate(' ', prefix || ' ') + 1)").alias("rest"), F.col("times").alias("a"))
        longer = cut_lineage(found.join(prefix, ["lang", "prefix"]).join(rest, ["lang", "rest"]))
        if size > 1:
            within = longer.select("lang", F.explode(F.array("prefix", "rest")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
            levels.append(level.join(within, ["lang", "phrase"], "left"))
        level = longer.select("lang", "phrase", "a", "lefts", "rights")
    levels.append(level.withColumn("within", F.lit(None).cast("long")))
    found = levels[0]
    for more in levels[1:]:
        found = found.unionByName(more)
    found = found.filter(F.col("within").isNull() | (100 * _big(F.col("within")) < part_percent * _big(F.col("a"))))
    weakest = F.expr(
        """array_min(transform(arrays_zip(lefts, rights), (cut, k) ->
            struct(2000000 * cast(a as decimal(20,0)) div (cast(cut.lefts as decimal(20,0)) + cut.rights) as score, k, cut.lefts as l, cut.rights as r)))"""
    )
    scored = found.withColumn("cut", weakest)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of the documents in each language."""
    return mine_phrases(Tables(spark, root).read("documents"))

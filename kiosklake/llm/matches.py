"""Removal of long passages that stand elsewhere too, byte for byte.

A string of a given length counts as repeated if it starts at any other place of the corpus.

1. Every document picks anchors: of all strings of half that length in each window, the one with the smallest hash.
   Equal windows pick the same anchor at the same place, so every repeated window holds an anchor that is shared.
2. Only shared anchors send their surroundings to a common task.  There, a run-length index finds what is repeated among
   them.  Very common anchors are split into blocks that meet two by two.
3. The runs found are united per document.  Documents with equal texts send one copy only and are repeated entirely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiosklake.llm.hashes import BYTE_VALUES, mix
from kiosklake.llm.runs import repeated_runs
from kiosklake.llm.ship import ship_package
from kiosklake.llm.similar import in_blocks, whole_groups
from kiosklake.llm.tokens import long_powers, text_batches
from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables

LENGTH = 400
_PLACE_BITS = np.uint64(31)


def span_of(length: int) -> int:
    """Bytes of a window that can lie before its anchor."""
    return length - length // 2


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the smallest gram in each window, ties to the first; none if the text is shorter than a window."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gram, span = length // 2, span_of(length)
    up, down = long_powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    hashes = mix((sums[gram:] - sums[:-gram]) * down[: len(sums) - gram])
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = span + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[: len(ranked) - span], forward[span : len(ranked)])
    places = np.unique(least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return hashes[places], places


def _anchors(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        found = [find_anchors(np.frombuffer((t or "").encode(), np.uint8), length) for t in batch.column(2).to_pylist()]
        firsts = [np.isin(np.arange(len(x[0])), np.unique(x[0], return_index=True)[1]) for x in found]
        columns = [pa.array([x[0].view(np.int64) for x in found], pa.list_(pa.int64())), pa.array([x[1] for x in found], pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.bool_()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "text_key", "anchors", "places", "firsts"])


_AROUND = pa.schema({"anchor": pa.int64(), "members": pa.int64(), "node": pa.int64(), "text_key": pa.int64(), "places": pa.list_(pa.int64()), "around": pa.binary()}.items())


def surroundings(data: bytes, places: list[int], length: int) -> dict[bytes, list[int]]:
    """The bytes that windows with an anchor at one of the ascending ``places`` cover, and where each such stretch starts.

    Stretches that overlap are one, so no byte is sent twice for an anchor; equal stretches travel once, with all their starts.
    """
    runs: list[tuple[int, int]] = []
    for place in places:
        start, stop = max(0, place - span_of(length)), place + length
        if runs and start <= runs[-1][1]:
            start = runs.pop()[0]
        runs.append((start, stop))
    found: dict[bytes, list[int]] = {}
    for start, stop in runs:
        found.setdefault(data[start:stop], []).append(start)
    return found


def _surroundings(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, 64):
        rows = []
        for node, key, text, shared in zip(*(batch.column(c).to_pylist() for c in ("id", "text_key", "text", "shared")), strict=True):
            data, anchors = text.encode(), {}
            for found in sorted(shared, key=lambda found: found["place"]):
                anchors.setdefault((found["anchor"], found["members"]), []).append(found["place"])
            rows += [(*anchor, node, key, starts, around) for anchor, places in anchors.items() for around, starts in surroundings(data, places, length).items()]
        yield pa.RecordBatch.from_pylist([dict(zip(_AROUND.names, r, strict=True)) for r in rows], _AROUND)


def _spans(batches: Iterable[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    for (_, _, _, nodes, keys, places, around), edges in whole_groups(text_batches(batches, 2048), 3):
        groups = np.repeat(np.arange(len(edges)), np.diff([*edges, len(nodes)]))
        # In the order of their first places, so that earlier texts in the index are earlier in the corpus.
        order = np.lexsort((np.fromiter((p[0] for p in places), np.int64, len(places)), keys, nodes, groups))
        nodes, keys, places, around = nodes[order], keys[order], places[order], around[order]
        counts = np.fromiter(map(len, places), np.int64, len(places))
        # Equal stretches of a group stand in the index once; being there twice, they are repeated from end to end.
        numbers: dict[tuple[int, bytes], int] = {}
        text = np.fromiter((numbers.setdefault(key, len(numbers)) for key in zip(groups.tolist(), around, strict=True)), np.int64, len(around))
        texts, group = [t for _, t in numbers], np.fromiter((g for g, _ in numbers), np.int64, len(numbers))
        twice = np.bincount(text, counts) > 1
        several = np.flatnonzero((keep_first | ~twice) | (np.bincount(group)[group] > 1))
        row, place = np.repeat(np.arange(len(places)), counts), np.concatenate(places)
        # Places that repeat a whole stretch: all of them, or all but the first.
        whole = twice[text[row]]
        if keep_first:
            whole[np.unique(text[row], return_index=True)[1]] = False
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        found = [(row[whole], place[whole], place[whole] + sizes[text[row[whole]]])]
        if len(several):
            run, start, stop = repeated_runs([texts[i] for i in several], group[several], length, keep_first)
            run = several[run]
            # Every other place of a text has all runs of that text.
            runs = np.bincount(run, minlength=len(texts))
            row, place = row[~whole], place[~whole]
            times = runs[text[row]]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            hit = np.repeat((np.cumsum(runs) - runs)[text[row]], times) + nth
            row, place = np.repeat(row, times), np.repeat(place, times)
            found.append((row, place + start[hit], place + stop[hit]))
        row, start, stop = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (nodes[row], keys[row], start, stop)], ["id", "text_key", "start", "stop"])


def unite(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs that overlapping or adjoining spans cover."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers, in all places where it stands.

    With ``keep_first`` the first place stays: that of the document with the smallest id, and there the one furthest ahead.

    Returns ``doc`` (the input row as a struct), n_bytes, n_removed, n_spans, kept_sha256 of the remaining bytes, and
    ``text``: those bytes without characters that a cut has split.  Strings are judged on the input and never cross
    documents.  NULL texts count as empty and stay NULL in ``text``; rows that repeat a text of ``length`` bytes or more
    lose it all (with ``keep_first``, those of the smallest id do not).
    """
    ship_package(docs.sparkSession)
    identity = [F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("text_key")]
    anchored = cut_lineage(docs.select(*identity, "text").filter(F.octet_length("text") >= length).mapInArrow(lambda batches: _anchors(batches, length), "id long, text_key long, anchors array<long>, places array<long>, firsts array<boolean>"))
    texts = anchored.groupBy("text_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    copies = anchored.select("id", "text_key").join(texts.filter("copies > 1").select("text_key", F.col("id").alias("first")), "text_key")
    copied = copies.filter((F.col("id") > F.col("first")) | (not keep_first)).select("id", "text_key", F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("stop"))
    single = anchored.join(texts.select("text_key", "id"), ["text_key", "id"]).dropDuplicates(["text_key", "id"])
    places = single.select("id", "text_key", F.inline(F.arrays_zip("anchors", "places", "firsts")).alias("anchor", "place", "first"))
    # A group's members are documents: equal surroundings within one travel together.
    shared = places.groupBy("anchor").agg(F.count("*").alias("found"), F.count_if("first").alias("members")).filter("found > 1").drop("found")
    wanted = places.join(shared, "anchor").groupBy("id", "text_key").agg(F.collect_list(F.struct("anchor", "place", "members")).alias("shared"))
    # Both joins read these same columns, so that texts are shuffled once.
    rows = docs.select(*identity, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    around = rows.join(wanted, ["id", "text_key"]).mapInArrow(lambda batches: _surroundings(batches, length), "anchor long, members long, node long, text_key long, places array<long>, around binary")
    tiles = in_blocks(around).select("anchor", "i", "j", "node", "text_key", "places", "around")
    keys = ["anchor", "i", "j"]
    spans = tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda batches: _spans(batches, length, keep_first), "id long, text_key long, start long, stop long")
    removed = spans.union(copied).groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = (text or "").encode()
                runs = [(a, min(b, len(data))) for a, b in unite(spans)]
                kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), None if text is None else kept.decode("utf-8", "ignore")))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    schema = T.StructType([T.StructField("doc", rows.schema["doc"].dataType)]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string").add("text", "string")
    return rows.join(removed, ["id", "text_key"], "left").select("doc", "text", "spans").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages that stand elsewhere too, and the text that is left."""
    return remove_repeats(Tables(spark, root).read("documents")).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")

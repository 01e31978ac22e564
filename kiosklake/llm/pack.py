"""Best-fit packing of token sequences after a dominance reduction.

Which documents share a sequence depends on lengths alone, and there are at most ``capacity`` distinct lengths.  So the
tasks encode, cut and count; the plan is made on that small histogram; and every piece finds its place by its running
number among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.llm.ship import ship_package
from kiosklake.llm.tokens import WordCodec, text_batches, tokenizer_file
from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables

#: Pieces of one length are numbered in this many parts, so that a very common length is no single task.
PARTS = 64

#: A pattern: how many sequences, and the lengths in each as (length, times)
Pattern = tuple[int, list[tuple[int, int]]]


def reduce_by_dominance(counts: list[int], capacity: int) -> list[Pattern]:
    """Fix sets of pieces that dominate every alternative, and take them out of ``counts``.

    A piece and its exact complement fill a sequence, so no other company of that piece can be better.  If the longest
    piece can have no company it stands alone, and if it can have one piece at most, the longest that fits is best.
    """
    fixed: list[Pattern] = []

    def fix(times: int, *lengths: int) -> None:
        for x in lengths:
            counts[x] -= times
        fixed.append((times, [(lengths[0], len(lengths))] if len(set(lengths)) == 1 else [(x, 1) for x in lengths]))

    if counts[capacity]:
        fix(counts[capacity], capacity)
    for x in range(1, capacity // 2 + 1):
        pairs = counts[x] // 2 if 2 * x == capacity else min(counts[x], counts[capacity - x])
        if pairs:
            fix(pairs, x, capacity - x)
    longest = capacity
    while longest:
        if not counts[longest]:
            longest -= 1
            continue
        counts[longest] -= 1
        smallest = next((x for x in range(1, capacity + 1) if counts[x]), capacity)
        second = smallest if smallest <= capacity and counts[smallest] > 1 else next((x for x in range(smallest + 1, capacity + 1) if counts[x]), capacity)
        partner = next((x for x in range(capacity - longest, 0, -1) if counts[x]), 0)
        counts[longest] += 1
        if longest + smallest > capacity:
            fix(counts[longest], longest)
        elif longest + smallest + second > capacity and partner != longest:
            # Each round takes one of the two smallest away at most, so the rule is tested again after each.
            fix(1 if partner in (smallest, second) else min(counts[longest], counts[partner]), longest, partner)
        else:
            break
    return fixed


def best_fit(counts: list[int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that has room; equal sequences are handled together."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for x in range(capacity, 0, -1):
        left = counts[x]
        for room in range(x, capacity + 1):
            while left and by_room.get(room):
                times, lengths = by_room[room].pop()
                each = room // x
                full, rest = min(times, left // each), 0
                if full < times:
                    rest = left - full * each if full == left // each else 0
                if full:
                    by_room[room - each * x].append((full, [*lengths, (x, each)]))
                if rest:
                    by_room[room - rest * x].append((1, [*lengths, (x, rest)]))
                if times - full - bool(rest):
                    by_room[room].append((times - full - bool(rest), lengths))
                left -= full * each + rest
            if not left:
                break
        each = capacity // x
        if left >= each:
            by_room[capacity - each * x].append((left // each, [(x, each)]))
        if left % each:
            by_room[capacity - left % each * x].append((1, [(x, left % each)]))
    return [pattern for patterns in by_room.values() for pattern in patterns]


def plan_places(counts: list[int], capacity: int) -> np.ndarray:
    """Rows (length, first number, times, first sequence, offset), ascending: where the pieces of each length go."""
    counts = [*counts]
    rows, taken, sequence = [], defaultdict(int), 0
    for times, lengths in reduce_by_dominance(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for length, each in lengths:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's pieces; ``end_id`` closes every document.

    Only documents over ``capacity`` are cut, into whole sequences; their first piece takes what is left over.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec(tokenizer)
        for batch in text_batches(batches):
            docs_, rows = batch.column(0).to_pylist(), []
            for doc, ids in zip(docs_, codec.encode(batch.column(1).to_pylist()), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, as few as can be found.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.  NULL texts are empty documents
    of one token; repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int").alias("part")
    pieces = cut_lineage(cut_documents(docs, tokenizer, capacity).select("*", part))
    # At most capacity * PARTS rows, whatever the size of the corpus.
    sizes = np.zeros((capacity + 1, PARTS), np.int64)
    for r in pieces.groupBy("length", "part").count().collect():
        sizes[r["length"], r["part"]] = r["count"]
    before = np.cumsum(sizes, axis=1) - sizes
    plan = plan_places(sizes.sum(axis=1).tolist(), capacity)
    numbered = pieces.withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy() for c in ("length", "part", "number"))
            number = before[length, part] + number - 1
            row = plan[np.searchsorted(keys, length << 44 | number, "right") - 1]
            inside = number - row[:, 1]
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            found = [pa.array(row[:, 3] + inside // row[:, 2]), pa.array(row[:, 4] + inside % row[:, 2] * length)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *found], [*kept.schema.names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(Tables(spark, root).read("documents"), tokenizer_file())

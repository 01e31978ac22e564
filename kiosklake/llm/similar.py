"""Near duplicates: an exact Jaccard join on word shingles.

1. Every document becomes a sorted array of shingle hashes.  Documents with equal sets are one class from then on.
2. Classes meet in tiles: per size band, those that share one of their ``ROUTES`` smallest hashes.  Two sets of
   similarity J miss each other with probability (1 - J) ** ROUTES (under 1e-11 at 0.8).
3. In a tile, hashed bitmaps decide which pairs can be similar at all: set bits of their exclusive or never exceed the
   sets' difference.  What hangs together by that bound forms small candidate groups.
4. Within each group, pairs that pass the bitmap bound are compared by exact intersection of the sorted arrays.

Tiles and groups with more than ``TILE_ROWS`` rows are split into blocks that meet two by two, so no task holds an unbounded
group, and no pair is left out.  Pairs that are connected already are not compared again, and only each member's link
to its component leaves a task, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.llm.components import connected_components
from kiosklake.llm.hashes import BYTE_VALUES, mix
from kiosklake.llm.ship import ship_package
from kiosklake.llm.tokens import text_batches
from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables

SHINGLE_WORDS = 5
#: Similarity as a fraction: intersection / union >= 4 / 5.
PART, WHOLE = 4, 5
ROUTES = 16
TILE_ROWS = 8192


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle, a blank one has none.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash sums its bytes' values, each turned by its place in the word.
    places = np.arange(len(data)) - np.repeat([0, *starts[1:]], np.diff([0, *starts[1:], len(data)]))
    places[: ends[0]] -= starts[0]
    values = mix(BYTE_VALUES[data] + places.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    words = mix(sums[ends] - sums[starts])
    size = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mix(shingles + words[i : len(words) - size + 1 + i])
    return np.unique(shingles)


def parity_bits(hashes: np.ndarray, width: int) -> np.ndarray:
    """A bitmap of ``width`` bits (a power of two); each hash flips one bit, so equal parts of two sets cancel out."""
    return np.packbits(np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1, bitorder="little")


def bitmap_width(size: int) -> int:
    return max(64, 1 << (size - 1).bit_length())


def fold(bits: np.ndarray, width: int) -> np.ndarray:
    """The bitmap that the same set has at a smaller width."""
    return np.bitwise_xor.reduce(bits.reshape(-1, width // 8), axis=0)


def link(sizes: np.ndarray, bitmaps: list[np.ndarray], sets: list[np.ndarray] | None = None) -> np.ndarray:
    """Label rows so that similar ones share a label; rows linked through others are not compared again.

    Without ``sets``, every pair that the bitmaps cannot rule out counts as similar.
    """
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order].astype(np.int64)
    width = bitmap_width(int(sizes[0]))
    bits = np.stack([fold(bitmaps[i], width) for i in order]).view(np.uint64)
    labels = np.arange(len(sizes))
    for i in range(len(sizes) - 1):
        upto = np.searchsorted(sizes, sizes[i] * WHOLE // PART, "right")
        rest = i + 1 + np.flatnonzero(labels[i + 1 : upto] != labels[i])
        if not len(rest):
            continue
        both = sizes[i] + sizes[rest]
        needed = -(-PART * both // (PART + WHOLE))
        rest = rest[np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64) <= both - 2 * needed]
        if sets is not None and len(rest):
            own, others = sets[order[i]], [sets[j] for j in order[rest]]
            values = np.concatenate(others)
            hits = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            common = np.add.reduceat(hits, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)
            rest = rest[WHOLE * common >= PART * (sizes[i] + sizes[rest] - common)]
        if len(rest):
            labels[np.isin(labels, labels[rest])] = labels[i]
    out = np.empty_like(labels)
    out[order] = labels
    return out


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns of sorted rows in portions that cut no group, and where each group (equal first ``keys`` columns) starts."""
    held: list[np.ndarray] | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        if held is None or not len(held[0]):
            continue
        edges = np.concatenate([[0], np.flatnonzero(np.any([c[1:] != c[:-1] for c in held[:keys]], axis=0)) + 1])
        if batch is None:
            yield held, edges
        elif len(edges) > 1:
            yield [c[: edges[-1]] for c in held], edges[:-1]
            held = [c[edges[-1] :] for c in held]


def in_blocks(rows: DataFrame) -> DataFrame:
    """The blocks (i, j) of every tile that a row belongs to, when its group has ``members`` rows."""
    blocks = F.ceil(F.col("members") / TILE_ROWS).cast("int")
    return (
        rows.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .drop("members", "own", "other")
    )


def with_company(rows: DataFrame, key: str) -> DataFrame:
    """Rows that are not alone with their ``key``, with the number of ``members`` that have it."""
    return rows.join(rows.groupBy(key).agg(F.count("*").alias("members")).filter("members > 1"), key)


def _linked(tiles: DataFrame, keys: list[str], compare: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Edges (a, b) from every row to the first of its component, found tile by tile."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for columns, starts in whole_groups(batches, len(keys)):
            nodes, *columns = columns[len(keys) :]
            for a, b in zip(starts, [*starts[1:], len(nodes)]):
                if b - a > 1:
                    labels = compare([c[a:b] for c in columns])
                    _, first, order = np.unique(labels, return_index=True, return_inverse=True)
                    pairs = np.stack([nodes[a:b], nodes[a:b][first[order]]])
                    found.append(pairs[:, pairs[0] != pairs[1]])
            yield edges(found)

    def edges(found: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.unique(np.sort(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=0), axis=1)
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, "a long, b long").distinct()


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
        columns = [
            batch.column(0),
            batch.column(2),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([s[:ROUTES].view(np.int64) for s in sets], pa.list_(pa.int64())),
            pa.array([parity_bits(s, bitmap_width(len(s))).tobytes() if len(s) else None for s in sets], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "digest", "routes", "bits"])


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        sets = [shingle_set(text).tobytes() for text in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary()), batch.column(3)], ["root", "node", "hashes", "members"])


def _compare_bitmaps(columns: list[np.ndarray]) -> np.ndarray:
    sizes, bits = columns
    return link(sizes, [np.frombuffer(b, np.uint8) for b in bits])


def _compare_sets(columns: list[np.ndarray]) -> np.ndarray:
    sets = [np.frombuffer(h, np.uint64) for h in columns[0]]
    return link(np.fromiter(map(len, sets), np.int64, len(sets)), [parity_bits(s, bitmap_width(len(s))) for s in sets], sets)


def _components(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (a hash of the text), n_shingles and component_id of every row."""
    ship_package(docs.sparkSession)
    sketches = cut_lineage(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(_sketch, "doc_id long, text_key long, n_shingles long, digest binary, routes array<long>, bits binary"))
    classes = cut_lineage(
        sketches.filter("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("routes").alias("routes"), F.first("bits").alias("bits"))
    )
    # Sizes of similar sets differ by one band at most; each class stands in its own band and the next.
    band = F.floor(F.log("size") / F.log(F.lit(WHOLE / PART)) + 1e-9).cast("int")
    routed = in_blocks(with_company(classes.select("node", band.alias("band"), F.explode("routes").alias("route")), "route"))
    banded = routed.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    tiles = banded.join(classes.select("node", "size", "bits"), "node").select("route", "band", "i", "j", "node", "size", "bits")
    groups = connected_components(_linked(tiles, ["route", "band", "i", "j"], _compare_bitmaps))
    members = groups.union(groups.select("root", "root")).distinct()
    texts = docs.join(with_company(members, "root"), docs["doc_id"] == members["node"]).select("root", "node", "text", "members")
    sets = in_blocks(texts.mapInArrow(_full_sets, "root long, node long, hashes binary, members long"))
    links = connected_components(_linked(sets.select("root", "i", "j", "node", "hashes"), ["root", "i", "j"], _compare_sets))
    found = classes.select("digest", "node").join(links.select("node", "root"), "node", "left").select("digest", F.coalesce("root", "node").alias("component"))
    return sketches.select("doc_id", "text_key", "n_shingles", "digest").join(found, "digest", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two documents link when 100 * intersection >= 80 * union of their shingle sets; component_id is the smallest doc_id
    reachable by links.  NULL and blank texts link with nothing.  Rows without an id have no component, and repeated rows
    repeat; rows that share an id but not their text are told apart by text.
    """
    return _components(docs).drop("text_key")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for near duplicates: each component keeps the document with the smallest id.

    Columns stay as they are.  Rows without id or text all stay; exactly repeated rows stay once.  Rows that share an id
    but not their text are told apart; if they are near duplicates of each other, one of them stays.
    """
    found = _components(docs).filter("n_shingles > 0 and doc_id is not null")
    key = ["doc_id", "text_key"]
    others = found.filter("doc_id <> component_id").select(*key)
    rows = found.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("text_key").alias("first")).filter("n > 1")
    again = found.filter("doc_id = component_id").join(rows, "doc_id")
    gone = others.union(again.filter("text_key <> first").select(*key)).distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    left = keyed.join(gone, (keyed["id"] == gone["doc_id"]) & (keyed["key"] == gone["text_key"]), "left_anti")
    repeated = rows.select(F.col("doc_id").alias("id"), F.col("first").alias("key"))
    once = left.join(repeated, ["id", "key"], "left_semi").dropDuplicates(["id", "key"])
    return left.join(repeated, ["id", "key"], "left_anti").select("row").union(once.select("row")).select("row.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(Tables(spark, root).read("documents"))

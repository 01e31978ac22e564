"""Exact top-k inner products with vector-approximation files.

Vectors are packed in tiles.  When a tile meets a block of queries, a coarse copy is made of it: every component as one of
16 cells.  The cells bound each inner product from above; exact products are then computed in the order of their bounds
until no bound can reach the k-th score found.  Nothing is approximate in the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiosklake.llm.ship import ship_package
from kiosklake.sources.tables import Tables

CELLS = 16
TILE_ROWS = 4096
QUERY_ROWS = 1024


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every component, and each dimension's CELLS + 1 cell borders (lower ones included)."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    borders = low + (high - low) * np.arange(CELLS + 1)[:, None] / CELLS
    borders[-1] = high
    cells = np.zeros(vectors.shape, np.uint8)
    for border in borders[1:-1]:
        cells += vectors >= border
    return cells, borders


def search_tile(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of one query's best ``k`` vectors of a tile, ties to the smaller id; ``own`` is left out."""
    order = np.argsort(-bounds, kind="stable")
    order = order[ids[order] != own]
    read, scores = 0, np.zeros(0, np.int64)
    while read < len(order):
        # Certain once k scores are above every bound that is left.
        if read >= k and np.partition(scores, -k)[-k] > bounds[order[read]]:
            break
        upto = max(64, 2 * read)
        scores = np.concatenate([scores, vectors[order[read:upto]] @ query])
        read = min(upto, len(order))
    best = np.lexsort((ids[order[:read]], -scores))[:k]
    return ids[order[best]], scores[best]


def _tiles(rows: int, scale: float):
    """Task code that packs valid vectors of equal dimension into tiles of ``rows``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def tile(size: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(size), strict=True)
            columns = [pa.array([size], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()]), pa.array([np.stack(vectors).astype("<i8").tobytes()])]
            return pa.RecordBatch.from_arrays(columns, ["size", "ids", "vectors"])

        for batch in batches:
            for number, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if number is None or not vector.is_valid or vector.values.null_count:
                    continue
                vector = np.floor(scale * vector.values.to_numpy().astype(np.float64))
                if len(vector) and np.isfinite(vector).all():
                    waiting.setdefault(len(vector), []).append((number, vector))
                    if len(waiting[len(vector)]) == rows:
                        yield tile(len(vector))
        for size in [*waiting]:
            yield tile(size)

    return pack


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best vectors for each query.

    Components become floor(scale * x), and scores are exact integers; scaled components must stay under 2 ** 24.
    Rows with a NULL id or with a NULL, empty or non-finite vector take no part, as query or as candidate; a query meets
    vectors of its own dimension only and never rows with its own id.  Repeated queries are answered once.  Queries are
    a stated set that travels in blocks to every tile of candidates; each meeting returns k rows a query at most.
    """
    ship_package(vectors.sparkSession)
    kind = "size int, ids binary, vectors binary"
    asked = queries.select("vec_id", "embedding").dropDuplicates(["vec_id"])
    blocks = asked.repartition(max(1, -(-asked.count() // QUERY_ROWS)), "vec_id").mapInArrow(_tiles(QUERY_ROWS, scale), kind)
    tiles = vectors.select("vec_id", "embedding").mapInArrow(_tiles(TILE_ROWS, scale), kind)
    pairs = tiles.crossJoin(blocks.select(*[F.col(c).alias(f"q_{c}") for c in ("size", "ids", "vectors")]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, ids, stored, q_size, q_ids, q_stored = (batch.column(c)[i].as_py() for c in range(6))
                if size != q_size:
                    continue
                ids, q_ids = np.frombuffer(ids, "<i8"), np.frombuffer(q_ids, "<i8")
                exact, asked = (np.frombuffer(x, "<i8").reshape(-1, size) for x in (stored, q_stored))
                cells, borders = approximate(exact)
                columns = np.arange(size)
                least, most = borders[cells, columns], borders[cells + 1, columns]
                found = []
                for start in range(0, len(asked), 64):
                    part = asked[start : start + 64].astype(np.float64)
                    # A margin over rounding keeps the bounds safe.
                    bounds = np.maximum(part, 0) @ most.T + np.minimum(part, 0) @ least.T
                    bounds += 1 + 1e-9 * np.abs(bounds)
                    for j in range(len(part)):
                        best, scores = search_tile(ids, exact, q_ids[start + j], asked[start + j], bounds[j], k)
                        found.append((np.full(len(best), q_ids[start + j]), best, scores))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    scored = pairs.mapInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
    return scored.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every embedding whose id is divisible by 100, against all others."""
    vectors = Tables(spark, root).read("embeddings")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))

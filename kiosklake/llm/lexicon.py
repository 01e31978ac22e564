"""BPE encoding with a memory-mapped word lexicon.

The corpus' most frequent words are compiled, with their ids, into a minimal acyclic automaton: words share beginnings
and endings, and every word's number, summed along its path, points to its ids.  The automaton is one array that each
executor fetches once and all its workers map into memory.  Words outside it are merged exactly, so the lexicon sets
speed only, never results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.llm.ship import share_file, ship_package
from kiosklake.llm.tokens import WordCodec, text_batches, tokenizer_file
from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables


def build_automaton(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Compile words and their ids into one int32 array: five section sizes, then the sections.

    The sections are the transitions' keys (state * 256 + byte, ascending), their targets (state * 2, plus 1 where a
    word ends), the number of words passed over when a transition is taken, where each word's ids begin, and all ids.
    State 0 is the start.
    """
    words = sorted(entries)
    register: dict[tuple, int] = {}
    nodes: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[list] = [[False, []]]  # of the last word: [ends here, transitions]

    def close(depth: int) -> None:
        """Replace the finished states below ``depth`` by equal registered ones."""
        while len(path) > depth + 1:
            ends, edges = path.pop()
            node = (ends, tuple(edges))
            if node not in register:
                register[node] = len(nodes)
                nodes.append(node)
            path[-1][1][-1] = (path[-1][1][-1][0], register[node])

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    nodes.append((path[0][0], tuple(path[0][1])))
    below = []  # words that can be completed from each state; targets always come first
    for ends, edges in nodes:
        below.append(int(ends) + sum(below[target] for _, target in edges))
    start = len(nodes) - 1
    keys, targets, skips = [], [], []
    for state in range(start, -1, -1):
        ends, edges = nodes[state]
        skipped = int(ends)
        for byte, target in edges:
            keys.append((start - state) << 8 | byte)
            targets.append((start - target) << 1 | int(nodes[target][0]))
            skips.append(skipped)
            skipped += below[target]
    ids = [entries[w] for w in words]
    ends_at = np.cumsum([0, *map(len, ids)])
    sections = [keys, targets, skips, ends_at, [i for x in ids for i in x]]
    return np.concatenate([[len(s) for s in sections], *sections]).astype(np.int32)


class Lexicon:
    """Looks many words up at once in an automaton array, in memory or mapped from a file."""

    def __init__(self, array: np.ndarray):
        bounds = np.cumsum([5, *array[:5]])
        self._keys, self._targets, self._skips, self._ends, self._ids = (array[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for unknown ones: all words step through the automaton together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(sizes) - sizes
        states, numbers, ended = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        going, step = np.flatnonzero(sizes > 0), 0
        numbers[sizes == 0] = -1
        while len(going) and len(self._keys):
            wanted = states[going] << 8 | text[starts[going] + step]
            at = np.minimum(np.searchsorted(self._keys, wanted.astype(np.int32)), len(self._keys) - 1)
            found = self._keys[at] == wanted
            numbers[going[~found]] = -1
            going, at = going[found], at[found]
            numbers[going] += self._skips[at]
            states[going], ended[going] = self._targets[at] >> 1, self._targets[at] & 1
            step += 1
            done = sizes[going] == step
            stopped = going[done]
            numbers[stopped[~ended[stopped]]] = -1
            going = going[~done]
        return numbers if len(self._keys) else np.full(len(words), -1)

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words end to end, and how many each has."""
        begin = self._ends[numbers].astype(np.int64)
        sizes = self._ends[numbers + 1] - begin
        shift = begin - (np.cumsum(sizes) - sizes)
        return self._ids[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


def lexicon_codec(tokenizer: str, array: np.ndarray) -> WordCodec:
    """A codec that asks the lexicon first and merges the rest."""
    lexicon = Lexicon(array)

    def lookup(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        numbers = lexicon.find([w.encode() for w in words])
        known = numbers >= 0
        found, found_sizes = lexicon.ids(numbers[known])
        merged, merged_sizes = codec.merge([w for w, k in zip(words, known, strict=True) if not k])
        sizes = np.empty(len(words), np.int64)
        sizes[known], sizes[~known] = found_sizes, merged_sizes
        ids, from_lexicon = np.empty(sizes.sum(), np.int32), np.repeat(known, sizes)
        ids[from_lexicon], ids[~from_lexicon] = found, merged
        return ids, sizes

    codec = WordCodec(tokenizer, lookup)
    return codec


def frequent_words(docs: DataFrame, tokenizer: str, size: int) -> list[str]:
    """The most frequent words of all texts, ``size`` at most, in order.

    Counts are combined per task before they are shuffled.  A histogram of the counts, in steps of a ninth, tells from which
    count on the words are few enough, so that only those reach the driver.  Words that stand once save nothing.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec(tokenizer)
        for words, counts in codec.count_words(t for b in text_batches(batches) for t in b.column(0).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    stepped = cut_lineage(counted.filter("n > 1").select("word", F.floor(8 * F.log2("n")).alias("step")))
    steps, least, found = {r.step: r["count"] for r in stepped.groupBy("step").count().collect()}, None, 0
    for step in sorted(steps, reverse=True):
        found += steps[step]
        if found > size:
            break
        least = step
    return [] if least is None else sorted(r.word for r in stepped.filter(F.col("step") >= least).select("word").collect())


def share_array(spark: SparkSession, array: np.ndarray) -> str:
    """Hand an array to all executors as a file; returns the name that :func:`mapped_array` takes."""
    name = f"lexicon-{uuid.uuid4().hex}.i32"
    spark.sparkContext.addFile(share_file(spark, name, array.tobytes()))
    return name


def mapped_array(name: str) -> np.ndarray:
    return np.memmap(SparkFiles.get(name), np.int32, "r")


def encode_documents(docs: DataFrame, tokenizer: str, lexicon_words: int = 65_536) -> DataFrame:
    """doc_id, ids and decoded text of every row; a NULL text is encoded as an empty one, repeated rows repeat."""
    ship_package(docs.sparkSession)
    words = frequent_words(docs, tokenizer, lexicon_words)
    ids, sizes = WordCodec(tokenizer).merge(words)
    entries = dict(zip((w.encode() for w in words), (x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])), strict=True)) if words else {}
    name = share_array(docs.sparkSession, build_automaton(entries))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = lexicon_codec(tokenizer, mapped_array(name))
        for batch in text_batches(batches):
            rows = list(codec.encode(batch.column(1).to_pylist()))
            offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(np.int32)))
            decoded = pa.array([codec.decode(r.tolist()) for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoded_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and of the decoded text, for every document."""
    encoded = encode_documents(Tables(spark, root).read("documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

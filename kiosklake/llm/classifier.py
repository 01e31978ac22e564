"""A quality classifier: a linear support vector machine on n-grams scaled by Naive Bayes.

A text is the set of its n-grams: single words and pairs, and runs of up to three word shapes (how a word is written, the
mark it ends in, whether it repeats the word before).  Each n-gram counts as much as the logarithm of how much more often
good texts hold it than poor ones.  Dual coordinate descent fits the hinge loss on a bounded sample; texts that the fit has
not seen turn its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.llm.hashes import BYTE_VALUES, mix
from kiosklake.llm.ship import ship_package
from kiosklake.llm.tokens import text_batches
from kiosklake.sources.tables import Tables

#: N-grams share this many places by their hash.
PLACES = 1 << 18
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGITS = np.isin(np.arange(256), range(48, 58))


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and place of the n-gram, once for each distinct n-gram of each text, in order."""
    data = np.frombuffer("\n".join(["", *(t or "" for t in texts), ""]).encode("utf-8", "surrogatepass"), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts, stops = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.fromiter((len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts), np.int64, len(texts))
    text = np.searchsorted(np.cumsum(sizes), starts - 1, "right")

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
        return sums[stops] - sums[starts]

    lower = np.where(_UPPER[data], data + 32, data)
    at = (np.arange(len(data)) - np.repeat([0, *starts], np.diff([0, *starts, len(data)]))).astype(np.uint64)
    words = mix(within(mix(BYTE_VALUES[lower] + at * np.uint64(0xD1B54A32D192ED03))))
    capitals, letters, digits = (within(kind[data].astype(np.int64)) for kind in (_UPPER, _LETTERS, _DIGITS))
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    last = data[stops - 1]
    shape = np.where(_LETTERS[last] | _DIGITS[last], 0, last.astype(np.int64))
    written = np.minimum(capitals, 2) + 3 * (letters == 0) + 6 * (digits > 0) + 12 * same
    shapes = mix((shape * 32 + written + 1).astype(np.uint64))

    found = []
    for kind, (units, longest) in enumerate(((words, 2), (shapes, 3))):
        gram = np.full(len(units), kind + 1, np.uint64)
        for k in range(min(longest, len(units))):
            gram = mix(gram[: len(units) - k] + units[k:])
            whole = text[k:] == text[: len(units) - k]
            found.append((text[k:] * PLACES + (gram % np.uint64(PLACES)).astype(np.int64))[whole])
    return np.divmod(np.unique(np.concatenate(found)), PLACES)


def log_count_ratios(rows: np.ndarray, places: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How much more often good texts hold each n-gram than poor ones; 0 for n-grams in fewer than three texts."""
    each = [np.bincount(places[good[rows] == side], minlength=PLACES) for side in (False, True)]
    poor, fine = ((count + 1) / (np.sum(good == side) + 2) for side, count in enumerate(each))
    return np.where(each[0] + each[1] > 2, np.log(fine / poor), 0.0)


def fit_hinge_loss(rows: np.ndarray, places: np.ndarray, values: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent; the last place is the constant.

    ``rows`` ascend.  Each step solves one text's dual variable exactly, which stays between 0 and ``cost``, and a pass takes the texts in random order.
    """
    weights, sides = np.zeros(PLACES + 1), np.where(good, 1.0, -1.0)
    edges = np.searchsorted(rows, np.arange(len(good) + 1))
    columns = [np.append(places[a:b], PLACES) for a, b in zip(edges, edges[1:])]
    entries = [np.append(values[a:b], 1.0) for a, b in zip(edges, edges[1:])]
    squares = [float(x @ x) for x in entries]
    duals, random = np.zeros(len(good)), np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(len(good)):
            slope = sides[i] * (weights[columns[i]] @ entries[i]) - 1
            new = min(max(duals[i] - slope / squares[i], 0.0), cost)
            if new != duals[i]:
                weights[columns[i]] += (new - duals[i]) * sides[i] * entries[i]
                moved = max(moved, abs(new - duals[i]))
                duals[i] = new
        if moved < 1e-3 * cost:
            break
    return weights


def _scaled(rows: np.ndarray, places: np.ndarray, ratios: np.ndarray, texts: int) -> np.ndarray:
    """Each n-gram's ratio, with every text brought to length one so that long texts do not outweigh short ones."""
    values = ratios[places]
    lengths = np.sqrt(np.bincount(rows, values**2, minlength=texts))
    return values / np.maximum(lengths, 1e-9)[rows]


def _margins(rows: np.ndarray, places: np.ndarray, ratios: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(rows, _scaled(rows, places, ratios, texts) * weights[places], minlength=texts) + weights[-1]


def fit_probabilities(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and constant that turn margins into the probability of a good text (logistic, Newton steps)."""
    slope, constant = 1.0, 0.0
    # Targets short of 0 and 1 keep the slope finite when the sides are parted cleanly.
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ [slope, constant], -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - wanted))
        slope, constant = slope - step[0], constant - step[1]
        if np.abs(step).max() < 1e-9:
            break
    return max(float(slope), 0.0), float(constant)


class Model:
    """Scores texts: the ratios and weights of all n-grams, and the way from margins to probabilities."""

    def __init__(self, rows: np.ndarray, places: np.ndarray, good: np.ndarray):
        """Fit on texts given as :func:`ngrams`; every fourth text is kept for the probabilities."""
        seen = np.arange(len(good)) % 4 != 3
        self.ratios, self.weights, self.slope, self.constant = np.zeros(PLACES), np.zeros(PLACES + 1), 0.0, 0.0
        if 0 < good[seen].sum() < seen.sum():
            number = np.cumsum(seen) - 1
            mine = seen[rows]
            part = number[rows[mine]], places[mine]
            self.ratios = log_count_ratios(*part, good[seen])
            self.weights = fit_hinge_loss(*part, _scaled(*part, self.ratios, int(seen.sum())), good[seen])
        margins = _margins(rows, places, self.ratios, self.weights, len(good))
        if len(good):
            self.slope, self.constant = fit_probabilities(margins[~seen] if (~seen).any() else margins, good[~seen] if (~seen).any() else good)

    def score(self, texts: list[str | None]) -> np.ndarray:
        margins = _margins(*ngrams(texts), self.ratios, self.weights, len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.constant, -30, 30)))


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        rows, places = ngrams(batch.column(1).to_pylist())
        edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(places, pa.int32()))], ["good", "places"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> Model:
    """Fit a model on at most ``sample_rows`` labelled texts, spread by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1; other rows are left out) and holds only rows that may be learnt from.
    Without labels every text scores one half, and with labels of one kind only all texts score alike.
    """
    ship_package(docs.sparkSession)
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    chosen = usable.groupBy("doc_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # The sample's ids are at most ``sample_rows`` small rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    drawn = sample.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).select("good", "text").mapInArrow(_places, "good boolean, places array<int>").toArrow()
    lists = drawn.column("places").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return Model(rows, lists.flatten().to_numpy().astype(np.int64), drawn.column("good").to_numpy().astype(bool))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher for good texts) of every row; NULL and empty texts get the score of a text without n-grams."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1).to_pylist()))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction of every document; a fifth of the ids, told by a checksum, is held out from training."""
    tables = Tables(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = tables.read("documents")
    model = train(docs, tables.read("labels").filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

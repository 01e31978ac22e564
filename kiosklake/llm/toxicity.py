"""Toxicity scores from weak supervision.

Many voters (a lexicon of insults, and word and word-beginning patterns that stand out in labelled texts) fire on a
bounded sample.  A generative label model estimates how often each fires on toxic and on clean texts, and how strongly
voters repeat each other, and gives every sampled text a posterior label.  A linear classifier trained on those labels
then scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.llm.ship import ship_package
from kiosklake.llm.tokens import text_batches
from kiosklake.session import cut_lineage
from kiosklake.sources.tables import Tables

#: Common insults in English, German, French and Spanish.
INSULTS = (
    "bastard bitch clown cretin disgusting dumbass filth freak garbage idiot idiots imbecile jerk loser losers moron morons "
    "pathetic pig scum stupid trash ugly useless vermin worthless "
    "abschaum arschloch dummkopf idioten missgeburt schwachkopf verlierer vollidiot wertlos "
    "abruti connard crétin débile imbécile minable ordure salaud stupide "
    "asqueroso basura estúpida estúpido idiota imbécil inútil patético payaso"
).split()
BEGINNINGS = range(4, 13)
_WORD = re.compile(r"\w+")


def patterns_of(word: str) -> list[str]:
    """The patterns that a word matches: itself and, marked with a star, its beginnings."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


class Voters:
    """Finds which voters fire on a text; words are looked up once."""

    def __init__(self, patterns: list[str]):
        self._index = {p: i for i, p in enumerate(patterns)}
        self._known: dict[str, tuple[int, ...]] = {}

    def fired(self, text: str | None) -> set[int]:
        out: set[int] = set()
        if len(self._known) > 300_000:
            self._known.clear()
        for word in set(_WORD.findall((text or "").lower())):
            hits = self._known.get(word)
            if hits is None:
                hits = self._known[word] = tuple(self._index[p] for p in patterns_of(word) if p in self._index)
            if hits:
                out.update(hits)
        return out


def find_voters(sample: DataFrame, most: int = 256) -> list[str]:
    """The lexicon and the patterns whose share of toxic texts is far beyond chance, strongest first.

    ``sample`` has text and toxic.  Each pattern is held against the sample's toxic rate; the needed evidence grows with
    the number of patterns tried, so that small samples yield few patterns, not random ones.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in text_batches(batches):
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update({p for word in set(_WORD.findall((text or "").lower())) for p in patterns_of(word)})
            if len(seen[0]) + len(seen[1]) > 1_000_000:
                yield from portion(seen)
        yield from portion(seen)

    def portion(seen: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        patterns = list(seen[0] | seen[1])
        columns = [patterns, [seen[0][p] for p in patterns], [seen[1][p] for p in patterns]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["pattern", "clean", "toxic"])
        seen[0].clear()
        seen[1].clear()

    rate = sample.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return INSULTS[:most]
    counts = sample.select("text", "toxic").mapInArrow(count, "pattern string, clean long, toxic long").groupBy("pattern").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.filter(F.col("toxic") > 2)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    strong = counts.withColumn("evidence", evidence).filter((share > 2 * rate) & (F.col("evidence") > 15)).orderBy(F.desc("evidence"), "pattern").limit(most)
    return list(dict.fromkeys([*INSULTS, *(r.pattern for r in strong.collect())]))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability that each text is toxic, from its votes (texts x voters, 0 or 1) and its given label.

    Expectation maximisation over each voter's firing rates on toxic and clean texts; the given label is one more voter
    with errors of its own.  A voter that fires together with others beyond what the class explains counts for less.
    """
    posterior = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        rate = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        on_toxic = (posterior @ votes + 0.05) / (toxic + 1)
        on_clean = ((1 - posterior) @ votes + 0.005) / (clean + 1)
        right_toxic = (posterior @ (labels == 1) + 9) / (toxic + 10)
        right_clean = ((1 - posterior) @ (labels == 0) + 9) / (clean + 10)
        rest = votes - (posterior[:, None] * on_toxic + (1 - posterior)[:, None] * on_clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = (rest.T @ rest) / np.outer(spread, spread)
        weight = 1 / np.maximum(1, np.where(together > 0.3, together, 0).sum(axis=0))  # weaker ties are chance
        fires, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        odds = np.log(rate / (1 - rate)) + votes @ (weight * fires) + (1 - votes) @ (weight * silent)
        odds += np.where(labels == 1, np.log(right_toxic / (1 - right_clean)), np.log((1 - right_toxic) / right_clean))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_classifier(votes: np.ndarray, posterior: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one its constant (Newton steps, squared penalty)."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - posterior) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> tuple[list[str], np.ndarray]:
    """Patterns and weights of the classifier, from at most ``sample_rows`` labelled texts.

    ``labels`` has doc_id and toxic (0 or 1; other rows are left out) and holds only rows that may be learnt from.  The
    sample is spread by a hash of the id.  Without usable labels the lexicon alone decides.
    """
    ship_package(docs.sparkSession)
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # The sample's ids are at most ``sample_rows`` small rows.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    patterns = find_voters(sample)

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(patterns)
        for batch in text_batches(batches):
            fired = [sorted(voters.fired(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(fired, pa.list_(pa.int32()))], ["toxic", "fired"])

    rows = sample.mapInArrow(vote, "toxic int, fired array<int>").collect()
    votes = np.zeros((len(rows), len(patterns)))
    for i, row in enumerate(rows):
        votes[i, row.fired] = 1
    if len({r.toxic for r in rows}) < 2:
        return patterns, np.array([3.0] * len(patterns) + [-4.0])
    return patterns, fit_classifier(votes, label_model(votes, np.array([r.toxic for r in rows])))


def score(docs: DataFrame, patterns: list[str], weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a NULL or empty text gets the score of a text on which no voter fires."""
    ship_package(docs.sparkSession)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(patterns)
        for batch in text_batches(batches):
            odds = np.array([weights[-1] + weights[sorted(voters.fired(text))].sum() for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction of every document; a quarter of the ids, told by a checksum, is held out from training."""
    tables = Tables(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = tables.read("documents")
    patterns, weights = train(docs, tables.read("labels").filter(~held_out))
    return score(docs, patterns, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

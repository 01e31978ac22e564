"""The quality classifier on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kiosklake.llm import classifier


def made_up(seed: int, words: int, poor: bool) -> str:
    rng = random.Random(seed)
    found = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w.upper() + "!!" if poor and rng.random() < 0.5 else w for w in found)


def test_ngrams_are_distinct_and_stay_within_their_text():
    texts = ["one two", None, "", "ONE two", "x", "two one two one", " one\n\ttwo "]
    rows, places = classifier.ngrams(texts)
    found = [places[rows == i].tolist() for i in range(len(texts))]
    assert all(x == sorted(set(x)) for x in found) and found[1] == found[2] == []
    # Two words, their pair, one shape and a pair of shapes.
    assert len(found[0]) == 5 and found[0] == found[6]
    assert found == [classifier.ngrams([t])[1].tolist() for t in texts]


def test_descent_reaches_the_smallest_hinge_loss():
    rng = np.random.default_rng(0)
    x, good = rng.normal(size=(60, 2)), rng.random(60) < 0.5
    x[good] += 0.7
    rows, places = np.repeat(np.arange(60), 2), np.tile([3, 8], 60)
    weights = classifier.fit_hinge_loss(rows, places, x.ravel(), good, passes=3000)

    def loss(a, b, c):
        margins = np.where(good, 1, -1) * (x @ [a, b] + c)
        return (a * a + b * b + c * c) / 2 + np.maximum(0, 1 - margins).sum()

    least = loss(weights[3], weights[8], weights[-1])
    assert np.count_nonzero(weights) == 3
    assert all(loss(*(weights[[3, 8, -1]] + step)) >= least - 1e-2 for step in rng.normal(scale=0.1, size=(500, 3)))


def test_quality_of_texts_held_out(spark):
    rows = [(i, made_up(i, 5 + i % 90, i % 4 == 0), int(i % 4 != 0), "x") for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, 1, "x"), (601, "", 0, "x"), (602, "word " * 50_000, 1, "x"), (None, "a", 1, "x")], "doc_id long, text string, quality int, score string").repartition(3)
    labels = table.filter("doc_id < 450").select("doc_id", "quality").union(spark.createDataFrame([(500, None), (500, 7), (None, 1), (3, 1), (9999, 0)], "doc_id long, quality int"))
    model = classifier.train(table.select("doc_id", "text", "score"), labels)
    found = {r.doc_id: r.score for r in classifier.score(table, model).collect()}
    assert len(found) == 604 and all(0 <= s <= 1 for s in found.values()) and found[600] == found[601]
    assert np.mean([(found[i] >= 0.3) == bool(good) for i, _, good, _ in rows[450:]]) > 0.97


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_without_both_kinds_of_labels_all_texts_score_alike(spark, quality):
    table = spark.createDataFrame([(i, made_up(i, 20, i % 2 == 0), quality) for i in range(20)], "doc_id long, text string, quality int")
    scores = {r.score for r in classifier.score(table, classifier.train(table, table)).collect()}
    assert len(scores) == 1 and (scores == {0.5}) == (quality is None)
    assert classifier.score(table.limit(0), classifier.train(table.limit(0), table)).count() == 0

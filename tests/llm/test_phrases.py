"""Phrase mining against plain counting on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kiosklake.llm import phrases


def count_everything(rows, min_count, best):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        within = Counter()
        for phrase, a in frequent.items():
            for part in {phrase[i : i + k] for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1)}:
                within[part] = max(within[part], a)
        ranked = []
        for phrase, a in frequent.items():
            if 100 * within[phrase] < 80 * a:
                score, k = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:best])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    bits = ["new York city", "new york", "hot dog stand", "the", "dog", "a", "é\x00ß", "Ünd", "x\ty", "the the the", "=", ". Off", "\r\n", ";", "one two three four five"]
    made = [(rng.choice(["en", "de", None]), " ".join(rng.choice(bits) for _ in range(rng.randint(1, 60)))) for _ in range(200)]
    return [*made, ("en", None), (None, ""), ("fr", " . "), ("en", made[0][1]), ("en", made[0][1]), ("en", "long words " * 5000)]


@pytest.mark.parametrize(("hot_share", "bits"), [(0.001, 1 << 27), (0.2, 1 << 15)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, hot_share, bits):
    monkeypatch.setattr(phrases, "HOT_SHARE", hot_share)
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = {tuple(r) for r in phrases.mine_phrases(docs, min_count=30, best=15).collect()}
    assert found == count_everything(rows, 30, 15)
    assert len(found) > 20


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0

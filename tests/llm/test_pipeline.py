"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from kiosklake.llm.tokens import WordCodec, tokenizer_file

COMMON = "the of and to in is it that for with as".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    sentence = lambda: " ".join(rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(10)).capitalize() + "."
    return "\n".join(sentence() for _ in range(words // 10))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = prose(999, 60).replace("\n", " ")
    rows = [(i, prose(i, 120) + (f"\n{passage}" if i % 10 == 0 else ""), "en", f"site{i % 12}") for i in range(60)]
    rows += [(100 + i, prose(i, 120) + " indeed", "en", "site1") for i in range(1, 5)] + [(200, None, None, None), (201, "", "en", "site2"), (202, "### $$$ " * 80, "en", "site3"), (1, rows[1][1], "en", "site1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    return folder, passage


def test_each_stage_does_its_part(spark, tables):
    folder, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = after
    found = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(found) and set(found) == set(range(60))
    assert [i for i, text in found.items() if passage in text] == [0]
    for i, text in found.items():
        own = prose(i, 120)
        if i % 10:
            assert text == own
        elif i:
            # Bytes before the passage that two documents happen to share go with it.
            assert own.startswith(text) and len(own) - len(text) < 16


def test_packed_sequences_hold_every_kept_document(spark, tables):
    folder, _ = tables
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(range(60))
    text = prose(7, 120)
    assert sum(r.length for r in pieces if r.doc_id == 7) == len(next(iter(WordCodec(tokenizer_file()).encode([text])))) + 1
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0

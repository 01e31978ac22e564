"""The run-length index against a count of all strings, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from kiosklake.llm.runs import repeated_runs


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("seed", range(12))
def test_repeated_runs_equal_a_count_of_all_strings(seed, keep_first):
    rng = random.Random(seed)
    parts = [bytes(rng.choice(b"ab\0\xff") for _ in range(rng.choice([5, 300, 420, 900]))) for _ in range(4)] + [b"ab" * 500, b"c" * 450]
    texts = [b"".join(rng.choice(parts) + bytes(rng.choices(b"xyz", k=rng.randint(0, 3))) for _ in range(rng.randint(0, 4))) for _ in range(12)]
    groups, length = np.sort([rng.randint(0, 2) for _ in texts]), rng.choice([7, 240, 384, 400, 800])
    places = Counter((g, t[k : k + length]) for g, t in zip(groups, texts) for k in range(len(t) - length + 1))
    wanted, seen = [], set()
    for i, (g, t) in enumerate(zip(groups, texts)):
        gone = np.zeros(len(t) + 2, int)
        for k in range(len(t) - length + 1):
            string = (g, t[k : k + length])
            if string in seen if keep_first else places[string] > 1:
                gone[k + 1 : k + 1 + length] = 1
            seen.add(string)
        wanted += [(i, int(a), int(b)) for a, b in zip(np.flatnonzero(np.diff(gone) == 1), np.flatnonzero(np.diff(gone) == -1))]
    assert list(zip(*(x.tolist() for x in repeated_runs(texts, groups, length, keep_first)))) == wanted

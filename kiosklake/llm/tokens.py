"""Byte-level BPE on a tokenizer file: exact ids, fast on repeated words.

Whole groups of texts are cut into words by the vocabulary's split rule with array operations; each distinct word is
encoded once per worker and its ids are copied to every place where it stands.  Ids equal those of the ``tokenizers``
library for the same file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken

OTHER, LETTER, NUMBER, SPACE = range(4)
GROUP_CHARS = 1_000_000


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _character_classes() -> np.ndarray:
    """The class of every code point in the split rule."""
    classes = np.full(0x110000, OTHER, np.uint8)
    below = "".join(map(chr, range(0xD800)))
    above = "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for first, characters in ((0, below), (0xE000, above)):
            for found in regex.finditer(pattern, characters):
                classes[first + found.start() : first + found.end()] = kind
    return classes


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(GROUP_CHARS + 1, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def split_points(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Start of every word in ``points`` (code points of texts set end to end).

    The rule: 's 't 're 've 'm 'll 'd after no space; else runs of letters, of numbers or of other marks, each with one
    leading space; white space that is left over stays together.
    """
    kinds = _character_classes()[points]
    starts = np.ones(len(points) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:-1])
    first = np.zeros(len(points) + 1, bool)
    first[text_starts] = True
    starts |= first
    # The last white-space character before a run leaves its group; a plain space joins the run.
    runs = np.flatnonzero(starts[1:-1] & ~first[1:-1] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    starts[runs - 1] = True
    starts[runs[points[runs - 1] == 32]] = False
    marks = np.flatnonzero((points == 39) & starts[:-1])
    if len(marks):
        padded = np.concatenate([points, np.zeros(3, points.dtype)])
        ended = np.concatenate([first, np.ones(3, bool)])
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~ended[marks + 1]
        pairs = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        pairs &= ~ended[marks + 1] & ~ended[marks + 2]
        starts[marks[short | pairs] + 1] = False
        starts[marks[short] + 2] = True
        starts[marks[pairs] + 3] = True
    return np.flatnonzero(starts[:-1])


class _HashNumbers:
    """Numbers of 64-bit hashes, looked up and added in whole arrays (open addressing)."""

    def __init__(self, bits: int = 21):
        self.size, self._shift = 0, np.uint64(64 - bits)
        self._keys, self._values = np.zeros((1 << bits) + 64, np.uint64), np.zeros((1 << bits) + 64, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        slots = (hashes >> self._shift).astype(np.int64)
        keys = self._keys[slots]
        out = np.where(keys == hashes, self._values[slots], -1)
        open_ = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            keys = self._keys[slots[open_]]
            hit = keys == hashes[open_]
            out[open_[hit]] = self._values[slots[open_[hit]]]
            open_ = open_[~hit & (keys != 0)]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Number new distinct hashes in order."""
        slots = (hashes >> self._shift).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self._keys[slots[left]] == 0]
            self._keys[slots[free]] = hashes[free]
            placed = self._keys[slots[left]] == hashes[left]
            self._values[slots[left[placed]]] = self.size + left[placed]
            left = left[~placed]
            slots[left] = (slots[left] + 1) % len(self._keys)
        self.size += len(hashes)


class WordCodec:
    """Encodes and decodes with one vocabulary.

    ``lookup`` may replace :meth:`merge` as the source of ids for words not met before.  Words are told apart by 64-bit
    hashes.  At most ``remembered`` distinct words are kept (more only where one group of texts has more).
    """

    def __init__(self, path: str, lookup: Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None = None, remembered: int = 1_200_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self._special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of merges")
        self._merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})
        self._separator = ranks[b"\0"]
        self.pieces = [b""] * (max([*ranks.values(), *self._special.values()]) + 1)
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in self._special.items())]:
            self.pieces[i] = piece
        self._markers = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")")
        self._lookup, self._remembered = lookup, remembered
        self._forget()

    def _forget(self, expected: int = 0) -> None:
        self._numbers = _HashNumbers(max(21, (2 * expected).bit_length()))
        self._ids, self._starts = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words by their merges alone, end to end, and how many each word has."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if (joined := "\0".join(words)).count("\0") >= len(words):
            each = [self._special_or_merged(w) for w in words]
            return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))
        ids = np.append(self._merges.encode_to_numpy(joined).astype(np.int32), self._separator)
        ends = np.flatnonzero(ids == self._separator)
        return ids[ids != self._separator], np.diff(ends, prepend=-1) - 1

    def _special_or_merged(self, word: str) -> np.ndarray:
        if word in self._special:
            return np.array([self._special[word]], np.int32)
        return self._merges.encode_to_numpy(word).astype(np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if any(s in words for s in self._special):
            each = [self._special_or_merged(w) for w in words]
            ids, sizes = np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))
        else:
            ids, sizes = (self._lookup or self.merge)(words)
        first, filled = self._numbers.size, int(self._starts[self._numbers.size])
        while filled + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while first + len(words) >= len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        self._ids[filled : filled + len(ids)] = ids
        self._starts[first + 1 : first + len(words) + 1] = filled + np.cumsum(sizes)
        self._numbers.add(hashes)

    def _words(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts, every word's start and hash, and the index of each text's first word (and of the end)."""
        joined = "".join(texts)
        text_starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        special = [m.span() for m in self._markers.finditer(joined)] if self._special and any(s in joined for s in self._special) else []
        special = [(a, b) for a, b in special if np.searchsorted(text_starts, a, "right") == np.searchsorted(text_starts, b, "left")]
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = split_points(points, np.concatenate([text_starts, np.array(special, np.int64).ravel()]) if special else text_starts)
        if special:
            inside = np.zeros(len(points) + 1, np.int8)
            for a, b in special:
                inside[a + 1 : b] = 1
            starts = starts[inside[starts] == 0]
        up, down = long_powers(len(points))
        mixed = points.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed | np.uint64(1)) * up[: len(points)])])
        ends = np.append(starts[1:], len(points))
        return joined, starts, (sums[ends] - sums[starts]) * down[starts] | np.uint64(1), np.searchsorted(starts, text_starts)

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        joined, starts, hashes, firsts = self._words(texts)
        words = self._numbers.find(hashes)
        unknown = np.flatnonzero(words < 0)
        if len(unknown):
            order, fresh = pd.factorize(hashes[unknown])
            if self._numbers.size + len(fresh) > self._remembered:
                unknown = np.arange(len(hashes))
                order, fresh = pd.factorize(hashes)
                self._forget(len(fresh))
            places = np.empty(len(fresh), np.int64)
            places[order] = unknown
            first = self._numbers.size
            ends = np.append(starts, len(joined))[places + 1].tolist()
            self._learn(fresh, [joined[a:b] for a, b in zip(starts[places].tolist(), ends, strict=True)])
            words[unknown] = first + order
        begin = self._starts[words]
        sizes = self._starts[words + 1] - begin
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[firsts[1:-1]]) if len(texts) > 1 else [ids]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text in turn (None as empty); the strings of special tokens become those tokens."""
        for group in _grouped(texts):
            yield from self._encode_group(group)

    def count_words(self, texts: Iterable[str | None]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Distinct words with their counts, in portions of one vocabulary's size; a word may come in several portions."""
        counts = np.zeros(0, np.int64)
        words: list[str] = []
        for group in _grouped(texts):
            joined, starts, hashes, _ = self._words(group)
            if self._numbers.size > self._remembered // 2:
                yield words, counts
                self._forget()
                words, counts = [], np.zeros(0, np.int64)
            order, distinct = pd.factorize(hashes)
            numbers = self._numbers.find(distinct)
            fresh = np.flatnonzero(numbers < 0)
            places = np.empty(len(distinct), np.int64)
            places[order] = np.arange(len(order))
            numbers[fresh] = self._numbers.size + np.arange(len(fresh))
            self._numbers.add(distinct[fresh])
            ends = np.append(starts, len(joined))[places[fresh] + 1].tolist()
            words += [joined[a:b] for a, b in zip(starts[places[fresh]].tolist(), ends, strict=True)]
            counts = np.concatenate([counts, np.zeros(len(fresh), np.int64)])
            counts[numbers] += np.bincount(order, minlength=len(distinct))
        if words:
            yield words, counts

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _grouped(texts: Iterable[str | None]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def text_batches(batches: Iterable, rows: int = 512) -> Iterator:
    """The same Arrow batches in smaller pieces, so that a worker holds few long texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def long_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64, for texts of at least ``length``."""
    up, down = _powers()
    while len(up) < length:
        up, down = (np.concatenate([p, p[1:] * p[-1]]) for p in (up, down))
    return up, down

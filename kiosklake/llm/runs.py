"""A run-length index: finds long strings that stand more than once in a set of texts.

The suffixes of all texts are sorted, which gives their Burrows-Wheeler transform: the byte before each suffix, in sorted
order.  In repetitive texts this transform is made of few long runs.  Inside a run, the longest match of a suffix is
known from that of its neighbour in the text: one byte less for each step to the right.  So match lengths are measured at the
ends of runs only, and one pass over the text streams them to every other place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Symbols that the first sorting key holds, at 9 bits each.
_KEY = 6


def measure_of(length: int) -> int:
    """The longest prefix within ``length`` whose order comes up while suffixes are sorted; it is over half of ``length``."""
    return _KEY << (length // _KEY).bit_length() - 1


def sort_suffixes(symbols: np.ndarray, ends: np.ndarray, groups: np.ndarray, measure: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, group by group, and a number for each place's first ``measure`` symbols.

    Every text ends in a 0 at ``ends``; these differ from each other and are sorted by place.
    """
    size = len(symbols)
    at = np.arange(size)
    key = symbols.astype(np.int64)
    for i in range(1, _KEY):
        ahead = np.zeros(size, np.int64)
        ahead[: size - i] = symbols[i:]
        key = key << 9 | np.where(at + i <= ends, ahead, 0)
    order = np.argsort(key, kind="stable")
    order = order[np.argsort(groups[order], kind="stable")]
    new = np.ones(size + 1, bool)
    new[1:-1] = (key[order[1:]] != key[order[:-1]]) | (groups[order[1:]] != groups[order[:-1]])
    new[:-1] |= order + _KEY > ends[order]
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new[:-1], at, 0))
    open_slots = np.flatnonzero(~(new[:-1] & new[1:]))
    depth, measured = _KEY, None
    while len(open_slots):
        if depth == measure:
            measured = rank.copy()
        places = order[open_slots]
        key = rank[places] << 32 | rank[places + depth]
        turn = np.argsort(key, kind="stable")
        places, key = places[turn], key[turn]
        order[open_slots] = places
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[places] = open_slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(key)), 0))]
        open_slots = open_slots[~(new[:-1] & new[1:])]
        depth *= 2
    return order, rank if measured is None else measured


def repeated_runs(texts: Sequence[bytes], groups: np.ndarray, length: int, keep_first: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and stop of every maximal run of bytes that repeated strings of ``length`` bytes cover.

    A string is repeated if it also starts at another place of a text of the same group; with ``keep_first``, only if it
    does so earlier, in an earlier text or further ahead in its own.  ``groups`` ascend, and ``length`` is at least 6.
    """
    measure = measure_of(length)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    stops = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int16) + 1
    symbols[stops - 1] = 0
    ends = np.repeat(stops - 1, sizes)
    order, measured = sort_suffixes(symbols, ends, np.repeat(groups, sizes), measure)

    before = symbols[order - 1]
    heads = 1 + np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
    tails, heads = order[heads - 1], order[heads]
    alike = measured[tails] == measured[heads]
    tails, heads = tails[alike], heads[alike]
    shift = np.zeros(len(heads), np.int64)

    def step(by: int) -> bool:
        same = measured[np.minimum(tails + shift + by, ends[tails])] == measured[np.minimum(heads + shift + by, ends[heads])]
        shift[same] += by
        return bool(same.any())

    while step(measure):
        pass
    for bit in reversed(range(measure.bit_length())):
        step(1 << bit)

    # Where the match of each place ends: never before the end of the match to its left.
    reach = np.zeros(len(symbols), np.int64)
    for sampled in (tails, heads):
        np.maximum.at(reach, sampled, sampled + shift + measure)
    reach = np.maximum.accumulate(reach)
    starts = np.flatnonzero(reach - np.arange(len(reach)) >= length)
    if keep_first:
        # Two overlapping prefixes tell which strings are equal; the first of each kind stays.
        kind = measured[starts] * len(symbols) + measured[starts + length - measure]
        starts = np.delete(starts, np.unique(kind, return_index=True)[1])
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = starts[1:] > starts[:-1] + length
    first, last = starts[new[:-1]], starts[new[1:]] + length
    text = np.searchsorted(stops, first, "right")
    begin = stops[text] - sizes[text]
    return text, first - begin, last - begin

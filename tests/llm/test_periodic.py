"""Periodic runs against plain searches on small made-up word sequences."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from arrecon.llm import periodic


def plain_lyndon(symbols):
    """Up to the next smaller suffix."""
    s = list(symbols)
    return [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]


def plain_runs(s, least, repeats):
    found = set()
    for period in range(1, len(s) // repeats + 1):
        i = 0
        while i + period < len(s):
            j = i
            while j + period < len(s) and s[j] == s[j + period]:
                j += 1
            length = j + period - i
            smaller = any(s[i : i + length - q] == s[i + q : i + length] for q in range(1, period))
            if j > i and length >= max(least, repeats * period) and not smaller:
                found.add((i, length, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_arrays_and_runs():
    chance = np.random.default_rng(3)
    for _ in range(800):
        symbols = chance.integers(0, chance.integers(1, 5), chance.integers(0, 40))
        assert periodic.lyndon_lengths(symbols).tolist() == plain_lyndon(symbols)
        words = [b"%d" % x for x in symbols]
        texts = [words, words[:1] * int(chance.integers(0, 9)), (words[:3] * 12)[: chance.integers(0, 30)], []]
        for repeats in (2, 4):
            want = [plain_runs(t, repeats + 2, repeats) for t in texts]
            assert periodic.runs_of_texts(texts, repeats + 2, repeats) == want


def test_hashes_that_agree_by_chance_are_checked():
    symbols = np.array([5, 1, 2, 1, 2, 1, 2, 1, 2, 7])
    assert periodic.Extender(symbols).checked(0, 10, 2, 3) == (1, 8, 2)

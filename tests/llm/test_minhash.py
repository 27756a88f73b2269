"""Near-duplicate groups against comparing all pairs of small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from arrecon.llm import minhash


def variants():
    """Made-up texts of 60 to 90 words, and copies of each with a growing number of changed words."""
    chance, rows = np.random.default_rng(8), []
    for _ in range(8):
        text = [f"w{x}" for x in chance.integers(0, 400, chance.integers(60, 90))]
        for changes in range(14):
            other = list(text)
            for at in chance.integers(0, len(text), changes // 2):
                other[at] = f"new{chance.integers(0, 1 << 30)}"
            rows.append((len(rows) + 2000, " ".join(other), *[None] * 5))
    return rows


def test_tensored_keys_find_similar_sets():
    """Of sets with a similarity of just 0.8, all share a key."""
    chance, missed = np.random.default_rng(9), 0
    for _ in range(2000):
        both = chance.integers(1, 1 << 63, 100).astype(np.uint64)
        one, other = minhash.half_keys([both[:90], both[10:]])
        same = one == other
        missed += not (same[: minhash.HALVES].any() and same[minhash.HALVES :].any())
    assert missed == 0

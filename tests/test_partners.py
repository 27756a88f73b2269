"""Similar partner names, against comparing all pairs of rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from arrecon.operators.partners import plain_name, similar_names
from arrecon.plans import jobs


def made_up():
    """Invented names with slips; null, blank and short names, equal ones, and ids that come twice."""
    chance = np.random.default_rng(5)
    bases = ["".join(chance.choice([*"abcde "], 18)) for _ in range(12)]
    names = [b[:k] + x + b[k + 1 :] for b in bases for k, x in zip(chance.integers(0, 18, 8), "abcdexyz")]
    names += [None, "", " \t ", "ab", "AB ", "b", "aaaaaaa", "aaa", "É  u", "é U", *bases[:3], *bases[:3]]
    rows = [*enumerate(names)]
    return [*rows, rows[0], rows[1], rows[-1]]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_every_similar_pair_is_found_once(spark, percent):
    rows, wanted = made_up(), Counter()
    pieces = [{n[k : k + 3] for k in range(max(1, len(n) - 2))} if (n := plain_name(name)) else None for _, name in rows]
    for (a, (i, _)), (b, (j, _)) in combinations(enumerate(rows), 2):
        if i != j and pieces[a] and pieces[b]:
            shared, either = len(pieces[a] & pieces[b]), len(pieces[a] | pieces[b])
            if 100 * shared >= percent * either:
                wanted[min(i, j), max(i, j), shared / either] += 1
    found = similar_names(spark.createDataFrame(rows, "account_id long, account_name string"), percent)
    assert Counter(tuple(r) for r in found.collect()) == wanted and wanted


def test_equal_and_similar_names_share_their_scans(spark, small_dir):
    leaves = jobs.similar_partner_names(spark, small_dir)._jdf.queryExecution().sparkPlan().collectLeaves().mkString("\n")
    assert 0 < leaves.count("accounts.parquet") <= 6

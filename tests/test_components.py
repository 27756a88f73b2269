"""Connected components against a plain search, and how often a round shuffles the links."""

from __future__ import annotations

import numpy as np

from arrecon.operators import components as module


def plain_roots(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        found = [] if start in roots else [start]
        for node in found:
            if node not in roots:
                roots[node] = start
                found += near[node]
    return roots


def test_components_equal_a_plain_search(spark):
    """Chains, a hub, random links, repeated and empty ones."""
    chance = np.random.default_rng(4)
    links = [(k, k + 1) for k in range(40)] + [(100, 200 + k) for k in range(50)] + [(300, 301), (301, 300), (300, 301), (302, 302), (None, 303)]
    links += [(int(a), int(b)) for a, b in chance.integers(1000, 1200, (110, 2))]
    found = module.components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == plain_roots(links)
    assert module.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_round_shuffles_the_links_twice(spark, monkeypatch):
    shuffles, kept = [], module.kept

    def counted(df, name):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return kept(df, name)

    monkeypatch.setattr(module, "kept", counted)
    module.components(spark.createDataFrame([(k, k + 1) for k in range(9)], "a long, b long")).count()
    assert max(shuffles) <= 2

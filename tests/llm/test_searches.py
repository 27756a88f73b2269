"""Vector searches and url reputation, against brute force on small made-up tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from arrecon.llm import inner_products, neighbours, reputation

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(8)
    x = chance.normal(size=(3000, 12)).astype("float32") * chance.exponential(size=(3000, 1)).astype("float32")
    x[100:400] = x[100]  # a large group of copies: ties
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5050, [None] * 12, 0), (5100, [float("nan")] * 12, 0), (5150, [1.0], 0), (None, [1.0] * 12, 0), rows[50]]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(4)


def best(score, ids, k=5):
    return [int(i) for i in np.lexsort((ids, -score))[:k]]


def test_largest_inner_products_are_exact(table, vectors):
    whole = np.floor(vectors.astype(float) * 256)
    found = {}
    for r in inner_products.largest_inner_products(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    for query, rows in found.items():
        score = whole @ whole[query]
        score[query] = -np.inf
        assert rows == [(i, int(score[i])) for i in best(score, np.arange(3000))]


def test_neighbours_are_found(spark, table, vectors):
    """Also when lists lie in several partitions, which small tables otherwise share."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    rows = neighbours.nearest_neighbours(table).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 60 * 5
    met = 0
    for query in range(0, 3000, 50):
        score = unit @ unit[query]
        score[query] = -np.inf
        least = np.sort(score)[-5]
        met += sum(r.score >= least - 1e-9 for r in rows if r.query_id == query)
    assert met / len(rows) >= 0.9


@pytest.mark.parametrize("search", [inner_products.largest_inner_products, neighbours.nearest_neighbours])
def test_few_or_no_vectors(spark, search):
    assert search(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(0, [1.0, 2.0], 0), (1, [2.0, 1.0], 0), (2, [0.5, 0.0], 0)]
    assert [r.vec_id for r in search(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()] == [1, 2]


def test_urls(spark):
    urls = {
        1: ("http://A.Example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("https://example.org/en/12?x#y", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        4: ("x://badexample.org", "badexample.org", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("no host", "", "", None, "allow"),
    }
    rows = [(i, u[0], "") for i, u in urls.items()]
    rows += [(100 + i, f"http://bad.com/de/{i}", "") for i in range(60)] + [(500, "http://bad.com/en/", "")]
    rows += [(200 + i, f"http://good.com/fr/{i}", "") for i in range(60)] + [(501, "http://good.com/en/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: r for r in reputation.judge_urls(pages).collect()}
    for i, (_, *want) in urls.items():
        assert list(found[i][1:5]) == want
    assert (found[500].verdict, found[501].verdict) == ("block", "allow")
    assert reputation.judge_urls(pages.where("false")).count() == 0


def test_sites_below_a_shared_suffix_have_their_own_reputation(spark):
    rows = [("www.good.co.uk", "allow")] * 20 + [("www.bad.co.uk", "block")] * 20 + [("new.good.co.uk", None), ("new.bad.co.uk", None), ("co.uk", None), ("", None)]
    found = {r.host: r for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, verdict string")).collect()}
    assert (found["new.good.co.uk"].domain, found["new.good.co.uk"].suffix) == ("good.co.uk", "co.uk")
    assert found["new.good.co.uk"].mean > 0.8 and found["new.bad.co.uk"].mean < 0.2 and len(found) == 6


def plain_reputation(outcomes):
    """Posterior mean of each host, level by level, for hosts such as a.b1.com."""

    def shrink(groups, prior):
        chance = {g: prior(g) * (1 - prior(g)) for g in groups}
        seen = {g: (sum(v), len(v)) for g, v in groups.items() if v}
        spread = sum(n * (good / n - prior(g)) ** 2 for g, (good, n) in seen.items())
        alike = (spread - sum(chance[g] for g in seen)) / sum(chance[g] * (n - 1) for g, (_, n) in seen.items())
        weight = 1 / min(max(alike, 0.001), 0.9) - 1
        return {g: (prior(g) * weight + sum(v)) / (weight + len(v)) for g, v in groups.items()}

    def level(labels):
        groups = defaultdict(list)
        for host, good in outcomes:
            groups[".".join(host.split(".")[-labels:])] += [] if good is None else [good]
        return groups

    known = [good for _, good in outcomes if good is not None]
    root = (sum(known) + 1) / (len(known) + 2)
    suffixes = shrink(level(1), lambda g: root)
    domains = shrink(level(2), lambda g: suffixes[g.split(".")[-1]])
    return shrink(level(3), lambda g: domains[g.split(".", 1)[1]])


def test_reputation_equals_a_plain_calculation(spark):
    chance = np.random.default_rng(3)
    outcomes = []
    for suffix, domain in ((s, f"b{d}") for s in ("com", "org", "net") for d in range(6)):
        share = chance.random()
        for host in "acd":
            seen = chance.integers(0, 12)
            outcomes += [(f"{host}.{domain}.{suffix}", None)] + [(f"{host}.{domain}.{suffix}", bool(chance.random() < share)) for _ in range(seen)]
    rows = [(h, None if good is None else "allow" if good else "block") for h, good in outcomes]
    found = {r.host: r.mean for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, verdict string")).collect()}
    assert found == pytest.approx(plain_reputation(outcomes))

"""Approximate nearest neighbours by cosine: inverted lists scanned with adaptive dimensions.

Every vector belongs to the list of its nearest centre.  A query looks into its nearest lists only.
There vectors are compared in a random rotation, a block of coordinates at a time: the distance
over the first coordinates estimates the whole, and a candidate is given up as soon as a test says
that it is almost surely farther than the neighbours already found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.llm.vectors import HITS, Best, clean, hits, is_query, matrix, ranked
from arrecon.session import kept

#: Vectors that the centres are fitted on, at most.
SAMPLE = 20_000
#: Vectors of a list that one task scans together; longer lists are split.
PART = 8_192
#: Queries that one task scans a part for, on average at most.
ASKED = 16_384
#: How surely a candidate must be farther before it is given up.
DOUBT = 2.1
#: Candidates compared at once, and how many of a list are first compared whole to set the bar.
STEP, FIRST = 512, 128
#: Once fewer than one pair in this many is still in question, only those are followed up.
FEW = 16


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of ``lists`` groups of unit vectors (spherical k-means)."""
    chance = np.random.default_rng(11)
    centres = sample[chance.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        near = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        empty = ~sums.any(axis=1)
        sums[empty] = sample[chance.choice(len(sample), empty.sum())]
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, aim: float, queries: int = 400) -> int:
    """How many of its nearest lists a query must see to find ``aim`` of its neighbours.

    Measured on the sample, some of whose vectors ask all others.  Neighbours in the whole table
    are nearer than those in a sample of it, and so no harder to find.
    """
    asked = sample[:queries]
    alike = asked @ sample.T
    np.fill_diagonal(alike, -2)
    true = np.argsort(-alike, axis=1, kind="stable")[:, :k]
    home = (sample @ centres.T).argmax(axis=1)
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1, kind="stable"), axis=1)
    return int(np.quantile(np.take_along_axis(place, home[true], axis=1), aim, method="higher")) + 1


def _scan(rotation: np.ndarray, k: int, block: int = 16):
    """Search one part of a list for the neighbours of the queries that look into it."""
    width = rotation.shape[0]

    def scan(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return hits(*[np.zeros(0, t) for t in (np.int64, np.int64, np.float64)])
        x, ids = matrix(vectors, "v"), vectors["vec_id"].to_numpy()
        q, query_ids = matrix(queries, "q"), queries["query_id"].to_numpy()
        long, far = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
        turned, asked = (x / long[:, None]) @ rotation, (q / far[:, None]) @ rotation
        whole = asked @ turned[:FIRST].T
        whole[query_ids[:, None] == ids[:FIRST]] = -np.inf
        bars = -np.partition(-whole, k - 1, axis=1)[:, k - 1] if whole.shape[1] >= k else None
        best = Best(len(q), k, bars)
        for start in range(0, len(x), STEP):
            part = turned[start : start + STEP]
            bar = 2 - 2 * best.bar  # as a squared distance between unit vectors
            apart, row = np.zeros((len(q), len(part))), None
            for end in range(block, width + block, block):
                done, seen = slice(end - block, min(end, width)), min(end, width)
                allowed = bar * seen / width * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < width else bar + 1e-9
                if row is None:  # all pairs at once, while many are in question
                    a, b = asked[:, done], part[:, done]
                    apart += (a * a).sum(axis=1)[:, None]
                    apart += (b * b).sum(axis=1)
                    apart -= 2 * a @ b.T
                    near = apart <= allowed[:, None]
                    if seen == width or np.count_nonzero(near) * FEW < near.size:
                        row, column = np.nonzero(near)
                        gone = apart[row, column]
                else:
                    gone = gone + ((asked[row, done] - part[column, done]) ** 2).sum(axis=1)
                    near = gone <= allowed[row]
                    row, column, gone = row[near], column[near], gone[near]
            column = column + start
            other = query_ids[row] != ids[column]
            row, column = row[other], column[other]
            cosine = (q[row] * x[column]).sum(axis=1) / (far[row] * long[column])
            best.add(row, ids[column], cosine)
        return hits(query_ids[best.query], best.vec, best.score)

    return scan


def nearest_neighbours(embeddings: DataFrame, k: int = 5, aim: float = 0.96) -> DataFrame:
    """Each query's ``k`` nearest vectors found, by cosine over the original vectors.

    There is a list for about 500 vectors, though no more than a tenth of the sample.  A query
    looks into as many of its nearest lists as a sample needed to find ``aim`` of the neighbours,
    and into further ones until they hold ``k`` others.
    Ties go to the smaller id.  Zero vectors take no part; see :func:`vectors.clean` for odd rows.
    """
    vectors = kept(clean(embeddings).filter(F.exists("v", lambda x: x != 0)), "neighbours-vectors")
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["v"]
    if not total:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    sample = np.stack(sample.to_numpy())
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = fit_centres(sample, max(1, min(total // 500, len(sample) // 10)))

    @F.pandas_udf("int")
    def own_list(v: pd.Series) -> pd.Series:
        return pd.Series((np.stack(v.to_numpy()) @ centres.T).argmax(axis=1) if len(v) else [], dtype="int32")

    listed = kept(vectors.withColumn("list", own_list("v")), "neighbours-lists")
    sizes = listed.groupBy("list").count().toPandas().set_index("list")["count"].reindex(range(len(centres)), fill_value=0).to_numpy()
    parts = np.maximum(1, -(-sizes // PART))
    least = probes_needed(sample, centres, k, aim)

    @F.pandas_udf("array<int>")
    def near_lists(v: pd.Series) -> pd.Series:
        order = np.argsort(-(np.stack(v.to_numpy()) @ centres.T), axis=1, kind="stable") if len(v) else np.zeros((0, 1), int)
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([row[: max(least, n)].astype("int32") for row, n in zip(order, enough)], dtype=object)

    split = listed.sparkSession.createDataFrame(
        pd.DataFrame({"list": np.arange(len(parts), dtype="int32"), "parts": parts.astype("int32")})
    )
    placed = listed.join(split, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    asked = (
        listed.filter(is_query(F.col("vec_id")))
        .select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.explode(near_lists("v")).alias("list"))
        .join(split, "list")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    shares = max(1, -(-listed.filter(is_query(F.col("vec_id"))).count() // ASKED))
    placed = placed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    asked = asked.withColumn("share", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int"))
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(sample.shape[1],) * 2))[0]
    cell = (F.col("list") * F.lit(1 << 52) + F.col("part") * F.lit(1 << 26) + F.col("share")).alias("cell")
    placed, asked = placed.select(cell, "vec_id", "v"), asked.select(cell, "query_id", "q")
    found = placed.groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(_scan(rotation, k), HITS)
    return ranked(found, k)

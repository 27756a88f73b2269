"""Exact search for the largest inner products, longest vectors first.

Vectors are dealt into slabs by descending length.  The first slab gives every query a bar that a
hit must reach; a slab whose longest vector cannot reach it (Cauchy-Schwarz) is never sent to the
query.  Inside a slab vectors are rotated onto the principal axes of all vectors, so that a few
coordinates hold most of a product, and the lengths of the rest bound what is missing.  Only what
may still reach the bar is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.llm.vectors import HITS, Best, clean, hits, is_query, matrix, ranked
from arrecon.session import kept

SLAB = 16_384
QUERIES = 4_096
STEP = 512


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The right singular vectors of all vectors, the strongest first, as columns."""

    def products(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in rows:
            if batch.num_rows:
                x = matrix(batch, "v")
                total = total + x.T @ x
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("v").mapInArrow(products, "cell long, value double")
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()
    side = int(len(cells) ** 0.5)
    return np.linalg.eigh(cells.reshape(side, side))[1][:, ::-1]


def _search(axes: np.ndarray, k: int):
    lead = max(1, axes.shape[0] // 4)

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return hits(*[np.zeros(0, t) for t in (np.int64, np.int64, np.float64)])
        x, ids = matrix(vectors, "v"), vectors["vec_id"].to_numpy()
        order = np.lexsort((ids, -(x * x).sum(axis=1)))
        x, ids = x[order], ids[order]
        q, query_ids = matrix(queries, "v"), queries["query_id"].to_numpy()
        best = Best(len(q), k, queries["bar"].to_numpy())
        rotated, turned = x @ axes, q @ axes
        rest, left = np.linalg.norm(rotated[:, lead:], axis=1), np.linalg.norm(turned[:, lead:], axis=1)
        long, far = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
        for start in range(0, len(x), STEP):
            part = slice(start, start + STEP)
            slack = 1e-9 * (1 + far * long[start])  # more than rounding can take away
            live = np.flatnonzero(far * long[start] + slack >= best.bar)
            if not len(live):
                break
            most = turned[live, :lead] @ rotated[part, :lead].T + np.outer(left[live], rest[part])
            row, column = np.nonzero(most + slack[live, None] >= best.bar[live, None])
            row, column = live[row], column + start
            other = query_ids[row] != ids[column]
            row, column = row[other], column[other]
            score = np.concatenate(
                [np.zeros(0), *((q[row[i : i + 65536]] * x[column[i : i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536))]
            )
            reach = score >= best.bar[row]
            best.add(row[reach], ids[column[reach]], score[reach])
        return hits(query_ids[best.query], best.vec, best.score)

    return search


def largest_inner_products(embeddings: DataFrame, scale: int = 256, k: int = 5) -> DataFrame:
    """Each query's ``k`` largest inner products with all other vectors, as whole numbers.

    Components are first turned into floor(scale * x).  Ties go to the smaller id.  Products are
    exact while they stay below 2 to the power of 53.  See :func:`vectors.clean` for odd rows.
    """
    whole = clean(embeddings).withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    whole = whole.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    vectors = kept(whole, "products-vectors")
    total = vectors.agg(F.count("*").alias("n"), F.count(F.when(is_query(F.col("vec_id")), 1)).alias("q")).first()
    slabs = vectors.repartitionByRange(-(-total.n // SLAB) or 1, F.desc("length"), "vec_id")
    slabs = kept(slabs.withColumn("slab", F.spark_partition_id()), "products-slabs")
    blocks = -(-total.q // QUERIES) or 1
    queries = vectors.filter(is_query(F.col("vec_id"))).select(
        F.col("vec_id").alias("query_id"), "v", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    )
    search = _search(principal_axes(vectors) if total.n else np.eye(1), k)

    def against(chosen: DataFrame, asked: DataFrame) -> DataFrame:
        spread = chosen.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("slab", "block", "vec_id", "v")
        asked = asked.select("slab", F.col("block").cast("int"), "query_id", "v", "bar")
        return spread.groupBy("slab", "block").cogroup(asked.groupBy("slab", "block")).applyInArrow(search, HITS)

    longest = kept(slabs.groupBy("slab").agg(F.max("length").alias("longest")), "products-lengths")
    first = longest.agg(F.min("slab")).first()[0] or 0
    top = against(slabs.filter(F.col("slab") == first), queries.withColumns({"slab": F.lit(first), "bar": F.lit(float("-inf"))}))
    top = kept(top, "products-first")
    bars = top.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("bar"))
    asked = queries.join(bars, "query_id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    can_reach = F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("bar")
    asked = asked.join(longest.filter(F.col("slab") != first), can_reach)  # one row per slab, not per vector
    found = top.union(against(slabs.filter(F.col("slab") != first), asked))
    return ranked(found, k).withColumn("score", F.col("score").cast("long"))

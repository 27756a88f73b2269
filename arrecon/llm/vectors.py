"""What the vector searches share: clean vectors, matrices of Arrow columns, and best lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every how many ids one is a query.
QUERY_STEP = 50

HITS = "query_id long, vec_id long, score double"
_HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def clean(embeddings: DataFrame) -> DataFrame:
    """Ids with their vectors as doubles, in column ``v``.

    Rows with a null id, a null vector, or a null or non-finite component take no part, nor do
    vectors of another dimension than most.  An id on several rows is one vector, the smallest.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.select(F.col("vec_id").cast("long"), v.alias("v")).filter("vec_id is not null and size(v) > 0")
    rows = rows.filter(finite)
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (usual.n if usual else 0)).groupBy("vec_id").agg(F.min("v").alias("v"))


def is_query(vec_id: Column) -> Column:
    return vec_id % QUERY_STEP == 0


def matrix(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    column = table[name].combine_chunks() if isinstance(table, pa.Table) else table[name]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hits(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.Table.from_arrays([pa.array(query), pa.array(vec), pa.array(score)], schema=_HITS)


class Best:
    """The ``k`` best hits of each of ``n`` queries so far: highest score, then smallest id."""

    def __init__(self, n: int, k: int, least: np.ndarray | None = None):
        self.k = k
        self.query, self.vec, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        #: What a hit must reach to matter.
        self.bar = np.full(n, -np.inf) if least is None else least.copy()

    def add(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = (np.concatenate(x) for x in ((self.query, query), (self.vec, vec), (self.score, score)))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.bar[query[last]] = np.maximum(self.bar[query[last]], score[last])
        self.query, self.vec, self.score = (x[place < self.k] for x in (query, vec, score))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits of each query with their rank; a query has at most ``k`` from each block."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecon.session import kept


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, as ``node`` and ``root``.

    ``links`` has columns a and b.  Every round hangs the larger neighbours of each node, then the
    smaller ones, below its smallest neighbour; the number of rounds grows with the logarithm of
    the longest chain.  A round shuffles the links twice, once for either half, and also tells whether
    the links it began with were final: each node then has only larger neighbours or a single smaller one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    around = Window.partitionBy("a")
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        both = both.select("a", "b", F.min("b").over(around).alias("least"), F.max("b").over(around).alias("most"))
        large = both.filter("b > a or b = least").select(
            F.greatest("a", "b").alias("a"), F.least("a", "least").alias("b"), F.expr("least < a and least < most").alias("moves")
        )
        large = large.repartition("a").groupBy("a", "b").agg(F.max("moves").alias("moves"))
        small = large.withColumn("least", F.min("b").over(around))
        links = kept(small.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"), "moves"), "components")
        if links.filter("moves").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())

"""One current row per transaction id, the most recent change winning.

Ledger extracts re-send lines as exact copies and as later corrections.
The current ledger keeps, for every id, the row with the greatest
``modified_at``.  Rows are compared as a whole after ``modified_at``, so when
two different rows of an id share the latest time the same one wins every
time: merging batches in any order, or merging a result into itself, gives
the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMN = "modified_at"


def latest_rows(df: DataFrame, key: str = "id", version: str = VERSION_COLUMN) -> DataFrame:
    """Keep the newest row per ``key``; exact repeats collapse to one row.

    One shuffle on ``key``: each id's rows meet in one task and the maximum
    of (version, rest of the row) is taken, with partial maxima computed
    before the shuffle.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    newest = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_newest")
    return df.groupBy(key).agg(newest).select(
        key, *[F.col(f"_newest.{c}").alias(c) for c in (version, *rest)]
    ).select(*df.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "id") -> DataFrame:
    """Merge ``batch`` into ``current``: the newer row of each id wins, ties broken as above."""
    merged = batch if current is None else current.unionByName(batch)
    return latest_rows(merged, key)


def line_history(df: DataFrame, key: str = "id", version: str = VERSION_COLUMN) -> DataFrame:
    """Every state of every ``key`` with ``valid_to``: when the next state replaced it, null for the last.

    Of different rows that share key and version the greatest counts, comparing columns in table order.
    One shuffle on ``key`` serves both windows.
    """
    states = Window.partitionBy(key, version).orderBy(F.struct(*df.columns).desc())
    one = df.repartition(key).withColumn("_place", F.row_number().over(states)).where("_place = 1").drop("_place")
    return one.withColumn("valid_to", F.lead(version).over(Window.partitionBy(key).orderBy(version)))


def known_at(history: DataFrame, moment: dt.datetime, version: str = VERSION_COLUMN) -> DataFrame:
    """The rows of a history that held at ``moment``, at most one of each key, without ``valid_to``."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col(version) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_to")

"""Partner rows that are probably the same company, by their names."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: str | None) -> str | None:
    """Lower case, composed accents, single spaces; none for a blank name."""
    return unicodedata.normalize("NFC", " ".join((name or "").lower().split())) or None


def similar_names(accounts: DataFrame, percent: int = 80) -> DataFrame:
    """All pairs of partner rows whose names share at least ``percent`` per cent of their pieces.

    The pieces of a name are its different strings of three characters.  The rarest piece that two
    similar names share is among the rarest few of either, so only those are joined, and frequent pieces
    pair nothing.  The shorter name needs fewer of them, as the longer one has at least as many pieces.
    Each name is also paired with itself, which joins the rows whose names are equal.
    """

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        return pa.array(map(plain_name, names.to_pylist()), pa.string())

    rows = accounts.select("account_id", plain("account_name").alias("name")).where("name IS NOT NULL")
    places = F.sequence(F.lit(1), F.greatest(F.length("name") - 2, F.lit(1)))
    pieces = rows.select("name").distinct().select(
        "name", F.explode(F.array_distinct(F.transform(places, lambda k: F.substring("name", k, F.lit(3))))).alias("piece")
    )
    common = pieces.groupBy("piece").agg(F.count("*").alias("names"))
    names = pieces.join(common, "piece").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("names", "piece")))["piece"].alias("pieces"))
    size, other_size = F.size("pieces"), F.size("other_pieces")

    def by_rarest(least_shared: Column) -> DataFrame:
        few = F.slice("pieces", F.lit(1), size - F.ceil(least_shared).cast("int") + 1)
        return names.select("name", "pieces", F.explode(few).alias("piece"))

    longer = by_rarest(size * percent / 100)
    shorter = by_rarest(size * 2 * percent / (100 + percent)).toDF("other", "other_pieces", "piece")
    in_order = (size > other_size) | ((size == other_size) & (F.col("name") <= F.col("other")))
    shared = F.array_intersect("pieces", "other_pieces")  # the rarest first
    similar = (100 + percent) * F.size(shared) >= percent * (size + other_size)
    once = F.get(shared, F.lit(0)) == F.col("piece")
    pairs = longer.join(shorter, "piece").where(in_order & (100 * other_size >= percent * size) & similar & once)
    pairs = pairs.select("name", "other", (F.size(shared) / (size + other_size - F.size(shared))).alias("similarity"))

    mates = rows.toDF("its_id", "other")
    return rows.join(pairs, "name").join(mates, "other").where("name <> other OR account_id < its_id").select(
        F.least("account_id", "its_id").alias("account_id_1"), F.greatest("account_id", "its_id").alias("account_id_2"), "similarity"
    )

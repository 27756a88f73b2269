"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document's expected number of copies follows from
its source's target and its own weight; the whole part is taken for certain, and the fraction is
an inclusion probability p.  Documents are then ranked by their random odds divided by their
inclusion odds, u/(1-u) : p/(1-p), and the lowest ranks are taken until the source's target is
filled, so the size of the sample is fixed and not left to chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrecon.llm.common import WORD, uniform
from arrecon.session import kept

#: Ranks are first summed by this many classes per source; only one class is ordered row by row.
RANK_CLASSES = 1 << 16


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weigh sources in code-point order, null last, by ``cycle`` repeated.

    The numbering is one window over one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int")))


def _level(total: Column, cap: Column, weight: Column, by: list[str]) -> Column:
    """The level L at which the sum of min(cap, L * weight) over a group reaches ``total``.

    Parts fill up in the order of cap / weight.  While the full ones are taken out, the level of
    the rest only rises, so the highest level met is the one that holds.
    """
    order = Window.partitionBy(*by).orderBy(cap / weight)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(weight).over(onward)
    return F.max(level).over(Window.partitionBy(*by))


def sized(documents: DataFrame) -> DataFrame:
    """Documents with ``size``, their number of words, and ``draw``, a hash that decides chance.

    A null text has no words.  Rows that repeat an id and its text share one draw and one fate.
    """
    return documents.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long")),
            "draw": F.xxhash64(F.lit("mix"), "doc_id", "text"),
        }
    )


def _expected(level: Column, size: Column, most: float) -> Column:
    return F.least(F.lit(most), level * _importance(size))


def _importance(size: Column) -> Column:
    """A document's weight within its source: the binary digits of its size, so that longer
    documents, which bring more text for one document boundary, are likelier to be kept."""
    return F.floor(F.log2(size + 0.5)) + 2


def _rank(copies: Column, draw: Column) -> Column:
    """Random odds over inclusion odds, mapped from 0..infinity to 0..1 in the same order."""
    p, u = copies - F.floor(copies), uniform(draw)
    odds = u / (1 - u) * (1 - p) / p
    return F.when(p > 0, odds / (1 + odds))


def mixing_plan(
    documents: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source: its size, its target, and which ranks its sample takes.

    ``documents`` has source, size and draw (see :func:`sized`).  The targets share ``share`` times
    all words by weight; none exceeds ``most`` times its source, and what is cut off is shared
    again among the others.  One further document, the one whose size fits best, closes the gap
    that the lowest ranks leave before the target; what is taken then misses it by half of the
    source's largest document at most.
    """
    words = documents.filter("size > 0").select("source", "size", "draw")

    classes = documents.groupBy("source", _importance(F.col("size")).alias("importance")).agg(
        F.sum("size").cast("double").alias("words")
    )
    classes = kept(classes, "mixing-classes")
    sources = cyclic_weights(classes.groupBy("source").agg(F.sum("words").alias("source_words")), cycle)
    total = F.sum("source_words").over(Window.partitionBy()) * share
    cap = F.col("source_words") * most
    sources = sources.withColumn("target", F.least(cap, _level(total, cap, F.col("weight"), []) * F.col("weight")))
    drawn = F.col("words") * F.col("importance")
    filled = classes.filter("words > 0").withColumnRenamed("source", "of")
    levels = (
        sources.join(filled, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("level", _level(F.col("target"), F.col("words") * most, drawn, ["source"]))
        .withColumn("certain", F.floor(F.least(F.lit(most), F.col("level") * F.col("importance"))) * F.col("words"))
        .groupBy("source", "source_words", "target")
        .agg(F.max("level").alias("level"), (F.first("target") - F.sum("certain")).alias("open"))
    )
    levels = kept(levels, "mixing-levels")

    other = levels.select(F.col("source").alias("of"), "level", "open")
    ranked = (
        words.join(other, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", _rank(_expected(F.col("level"), F.col("size"), most), F.col("draw")))
        .filter("rank is not null")
        .withColumn("class", F.floor(F.col("rank") * RANK_CLASSES))
    )
    upto = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        ranked.groupBy("source", "class", "open").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .filter("before <= open and before + words > open")
        .select(F.col("source").alias("at"), F.col("class").alias("edge"), "before")
    )
    edge = kept(edge, "mixing-edge")
    within = Window.partitionBy("source").orderBy("rank", "draw")
    cut = (
        ranked.join(edge, F.col("source").eqNullSafe(F.col("at")) & (F.col("class") == F.col("edge")))
        .withColumn("reached", F.col("before") + F.sum("size").over(within))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("reached") <= F.col("open"), F.struct("rank", "draw"))).alias("last"),
            F.max(F.when(F.col("reached") <= F.col("open"), F.col("reached"))).alias("reached"),
            F.first("before").alias("before"),
            F.first("edge").alias("edge"),
        )
        .select(
            F.col("source").alias("at"),
            F.coalesce("last", F.struct((F.col("edge") / RANK_CLASSES).alias("rank"), F.lit(-(1 << 63)).alias("draw"))).alias("last"),
            F.coalesce("reached", "before").alias("reached"),
        )
    )
    cut = kept(cut, "mixing-cut")
    gap = F.col("open") - F.col("reached")
    closing = (
        ranked.join(cut, F.col("source").eqNullSafe(F.col("at")))
        .filter((F.struct("rank", "draw") > F.col("last")) & (F.col("size") < 2 * gap))
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(F.col("size") - gap).alias("miss"), "rank", "draw")).alias("best"))
        .select(F.col("source").alias("for"), F.col("best.draw").alias("closing"))
    )
    plan = levels.join(cut, F.col("source").eqNullSafe(F.col("at")), "left")
    plan = plan.join(closing, F.col("source").eqNullSafe(F.col("for")), "left")
    return kept(plan.select("source", "source_words", "target", "level", "last", "closing"), "mixing-plan")


def with_copies(documents: DataFrame, plan: DataFrame, most: float = 2.0) -> DataFrame:
    """Add source_size, target and ``copies``, how often the mix takes each document.

    A source whose target lies at the cap is taken whole; a document without words never is.
    The plan is one row per source, which Spark sends to all tasks while it is small and joins by
    shuffle, splitting large sources, when it is not.
    """
    plan = plan.select(*[F.col(c).alias(f"plan_{c}") for c in plan.columns])
    copies = _expected(F.col("plan_level"), F.col("size"), most)
    mark = F.struct(_rank(copies, F.col("draw")).alias("rank"), F.col("draw"))
    # Without a cut, the open ranks of the source never filled its target: all are taken.
    taken = (F.col("plan_last").isNull() | (mark <= F.col("plan_last")) | (F.col("draw") == F.col("plan_closing")))
    extra = F.when(_rank(copies, F.col("draw")).isNotNull() & F.coalesce(taken, F.lit(False)), 1).otherwise(0)
    return documents.join(plan, documents["source"].eqNullSafe(F.col("plan_source")), "left").select(
        *[documents[c] for c in documents.columns],
        F.col("plan_source_words").cast("long").alias("source_size"),
        F.col("plan_target").alias("target"),
        F.when(F.col("size") > 0, F.floor(copies) + extra).otherwise(0).cast("int").alias("copies"),
    )


def mix_report(documents: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and how many words the mix takes."""
    sizes = kept(sized(documents.select("doc_id", "text", "source")).drop("text"), "mixing-sizes")
    mixed = with_copies(sizes, mixing_plan(sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mix(documents: DataFrame) -> DataFrame:
    """The mix itself: rows of ``documents``, repeated as often as the mix takes them."""
    columns = documents.columns
    sizes = kept(sized(documents.select("doc_id", "text", "source")).drop("text"), "mixing-sizes")
    plan = mixing_plan(sizes)
    marked = with_copies(sized(documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "doc_id", "text", "source")), plan)
    repeats = F.expr("explode(array_repeat(0, copies))")
    return marked.select("row", repeats.alias("copy")).select("row.*")

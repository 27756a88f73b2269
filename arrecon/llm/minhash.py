"""Near-duplicates by MinHash, with the keys of many hash tables made from few minhashes.

Documents are compared by their sets of word shingles.  Usually each hash table takes minhashes of
its own.  Here two collections hold :data:`HALVES` half keys each, of two minhashes, and every half
key of the one is combined with every one of the other (tensoring): 144 tables for 48 minhashes
instead of 576.  Two sets with a similarity of 0.8 miss each other in all tables about once in a
hundred thousand times.

What shares a key is only a candidate; links are confirmed on the whole sets.  First, every document of a
bucket is compared with one of its documents, which joins most of a large group of copies.  The
documents of buckets that are still apart are then compared in blocks of bounded size, which return
only links that join something new, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecon.llm.common import broadcast_if_few
from arrecon.llm.tokens import batches
from arrecon.operators.components import components
from arrecon.session import kept

#: Half keys in each of the two collections.
HALVES = 12
#: Shingles that a block of documents holds, about, so that a task can compare two blocks.
BLOCK = 1_000_000
#: Shingles of compared documents that a task remembers.
_REMEMBERED = 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, 4 * HALVES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, words: int = 4) -> np.ndarray:
    """Hashes of the distinct shingles of a text, sorted; a shorter text is one shingle.  A-Z count as lower case."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.ones(max(words, len(found)), np.uint64)
    hashes[: len(found)] = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    count = len(hashes) - words + 1
    joined = hashes[:count]
    for k in range(1, words):
        joined = joined * _FACTOR + hashes[k : k + count]
    return np.unique(joined)


def half_keys(sets: Sequence[np.ndarray]) -> np.ndarray:
    """The half keys of non-empty sets, those of both collections side by side."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat((hashes ^ a) * b, starts) for a, b in _SEEDS.T], axis=1)
    return (least[:, ::2] * _FACTOR ^ least[:, 1::2]).view(np.int64)


def _signed(words: int):
    """Number of shingles, a hash of the set (0: empty) and its half keys."""

    def sign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for some in batches(texts):
                sets = [shingles(text or b"", words) for text in texts[some]]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                prints = np.fromiter((xxhash.xxh64_intdigest(s.tobytes()) or 1 if len(s) else 0 for s in sets), np.uint64, len(sets))
                halves = np.zeros((len(sets), 2 * HALVES), np.int64)
                if sizes.any():
                    halves[sizes > 0] = half_keys([s for s in sets if len(s)])
                part = batch.slice(some.start, some.stop - some.start)
                lists = [pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * HALVES, h.ravel()) for h in np.split(halves, 2, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["row"], pa.array(sizes), pa.array(prints.view(np.int64)), *lists],
                    ["doc_id", "row", "size", "node", "left", "right"],
                )

    return sign


def _similar(words: int, percent: int):
    """Those pairs of texts whose sets are similar enough."""

    def similar(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        held = 0
        for batch in rows:
            good = []
            sides = [batch[c].to_pylist() for c in ("a", "b")]
            for a, b, x, y in zip(*sides, batch["text_a"], batch["text_b"]):
                for node, text in ((a, x), (b, y)):
                    if node not in known:
                        if held > _REMEMBERED:
                            known, held = {k: known[k] for k in (a,) if k in known}, 0
                        known[node] = shingles(text.cast(pa.large_binary()).as_py(), words)
                        held += len(known[node])
                both = np.sort(np.concatenate([known[a], known[b]]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                good.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([pa.array(s, pa.int64()).filter(pa.array(good, pa.bool_())) for s in sides], ["a", "b"])

    return similar


def joining_links(sets: Sequence[np.ndarray], roots: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places of similar sets whose roots differ, no more than it takes to join all such roots."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(sizes)
    _, names, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(names, kind="stable")]
    starts = np.cumsum(held) - held
    _, roots, members = np.unique(roots, return_inverse=True, return_counts=True)
    out = []
    for one in np.flatnonzero(roots != np.argmax(members)):  # of two roots, one is not the most frequent
        own = names[ends[one] - sizes[one] : ends[one]]
        each = np.arange(held[own].sum()) + np.repeat(starts[own] - np.cumsum(held[own]) + held[own], held[own])
        shared = np.bincount(holders[each], minlength=len(sets))
        for other in np.flatnonzero(100 * shared >= percent * (sizes + sizes[one] - shared)):
            if roots[other] != roots[one]:
                roots[roots == roots[other]] = roots[one]
                out.append((int(one), int(other)))
    return out


def _in_blocks(rest: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the sets of ``rest`` (node, size, root, cluster) that join different roots of a cluster.

    Only sets of similar size can link, so a cluster is split by size, each set standing in two
    neighbouring classes, and large classes further into blocks, any two of which meet in some task.
    """
    step = 1.001 * F.log(F.lit(100 / percent))
    rows = rest.withColumn("class", F.explode(F.array(*[F.floor(F.log("size") / step) + k for k in (0, 1)])))
    blocks = rows.groupBy("cluster", "class").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"), F.min("root").alias("least"), F.max("root").alias("most"))
    rows = rows.join(blocks.filter("least < most").drop("least", "most"), ["cluster", "class"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("blocks = 1 or with <> block")
    rows = rows.join(texts, "node").select("cluster", "class", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "node", "root", "text")

    def compare(table: pa.Table) -> pa.Table:
        sets = [shingles(text.cast(pa.large_binary()).as_py(), words) for text in table["text"]]
        found = np.array(joining_links(sets, table["root"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table(dict(zip("ab", table["node"].to_numpy()[found].T)))

    return rows.groupBy("cluster", "class", "i", "j").applyInArrow(compare, "a long, b long")


def links(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links a and b that join all sets which near-duplicates connect.

    ``nodes`` has a row per distinct set: node, size, row, left and right; ``texts`` has row and text.
    """
    keys = nodes.select("node", F.posexplode("left").alias("i", "x"), "right").select("node", "i", "x", F.posexplode("right").alias("j", "y"))
    bucket = Window.partitionBy("key").orderBy("node")
    alone = F.lag("node").over(bucket).isNull() & F.lead("node").over(bucket).isNull()
    members = keys.select(F.xxhash64("i", "j", "x", "y").alias("key"), "node").withColumn("alone", alone).filter("not alone").drop("alone")
    members = kept(members, "minhash-buckets")
    sizes = kept(members.select("node").distinct().join(nodes.select("node", "size", "row"), "node"), "minhash-candidates")
    texts = kept(texts.join(broadcast_if_few(sizes.select("node", "row")), "row").select("node", "text").dropDuplicates(["node"]), "minhash-texts")

    first = members.groupBy("key").agg(F.min("node").alias("first"))
    pairs = members.join(first, "key").filter("node <> first").select("node", "first").distinct()
    for side in ("first", "node"):
        pairs = pairs.join(sizes.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size")), side)
    pairs = pairs.filter(100 * F.least("first_size", "node_size") >= percent * F.greatest("first_size", "node_size"))
    pairs = pairs.select(F.col("first").alias("a"), F.col("node").alias("b"))
    for side in "ba":
        pairs = pairs.join(texts.toDF(side, f"text_{side}"), side)
    found = kept(pairs.mapInArrow(_similar(words, percent), "a long, b long"), "minhash-links")

    roots = sizes.join(components(found), "node", "left").select("node", "size", F.coalesce("root", "node").alias("root"))
    roots = kept(roots, "minhash-roots")
    rows = members.join(roots, "node")
    apart = rows.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least < most")
    apart = kept(rows.join(apart, "key").select("node", "size", "root", "least").distinct(), "minhash-apart")
    clusters = components(apart.select(F.col("root").alias("a"), F.col("least").alias("b")))
    rest = apart.select("node", "size", "root").distinct().join(clusters.toDF("of", "cluster"), F.col("root") == F.col("of"))
    joined = roots.filter("node <> root").select("node", "root")
    return joined.union(kept(_in_blocks(rest.drop("of"), texts, words, percent), "minhash-links")).toDF("a", "b")


def near_duplicates(documents: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """Per document: how many distinct shingles it has, and the smallest id that it reaches over links.

    Documents link when their sets share at least ``percent`` per cent of the shingles in either.
    Those without words, null texts too, have no shingles and link with nothing, so they only reach
    themselves.  ``kept`` marks the document that stays of each group: the one with the smallest id.
    Repeated rows are linked like any others; a group without ids has none.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")
    schema = "doc_id long, row long, size long, node long, left array<long>, right array<long>"
    sets = kept(texts.mapInArrow(_signed(words), schema), "minhash-sets")
    nodes = sets.filter("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("row", "size", "left", "right")])
    nodes = kept(nodes, "minhash-nodes")
    found = components(links(nodes, texts.select("row", "text"), words, percent)).toDF("of", "root")
    nodes = nodes.select("node", "doc_id").join(found, F.col("node") == F.col("of"), "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = nodes.join(least, "root").select(F.col("node").alias("known"), "component_id")
    rows = sets.join(groups, F.col("node") == F.col("known"), "left")
    first = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", F.col("size").alias("n_shingles"), first.alias("component_id"), F.coalesce(first == F.col("doc_id"), F.lit(False)).alias("kept"))

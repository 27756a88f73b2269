"""Rank documents by the terms of given items, read straight from the texts.

No index of the documents is made.  The terms of all items form one Aho-Corasick automaton, each with
a blank on either side, so that it is found as a whole term only.  Every task runs its texts through
the automaton, which tells all terms and how often they occur; a table leads from them to the items.
A first scan counts documents and terms, on which the weights depend; a second one ranks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.llm.common import ascii_lower
from arrecon.llm.tokens import batches
from arrecon.session import kept

#: A term: a run of ASCII letters and digits and of anything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms of items that one automaton holds, each counted once an item; more items take more scans.
MOST_TERMS = 200_000

#: Lower-cases A-Z and turns all other ASCII signs but a-z and 0-9 into blanks.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Scanner:
    """Finds the given terms in texts."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", number)
        if terms:
            self.automaton.make_automaton()

    def count(self, text: str | None) -> tuple[int, Counter]:
        """How many terms the text has, and how often each known one occurs."""
        plain = (text or "").encode("utf-8", "replace").translate(_PLAIN)
        size = len(plain.split())
        if not size or not len(self.automaton):
            return size, Counter()
        return size, Counter(map(itemgetter(1), self.automaton.iter(f" {plain.decode()} ")))


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item, as item_id and term; rows that share an id are one item."""
    found = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), 0)
    return items.select("item_id", F.explode(found).alias("term")).distinct()


def count_terms(documents: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have, and how many documents hold each given one."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, held = Scanner(terms), np.zeros(len(terms) + 2, np.int64)
        for batch in rows:
            for text in batch["text"]:
                size, found = scanner.count(text.as_py())
                held[[*found]] += 1
                held[-2:] += (size > 0, size)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["number", "held"])

    rows = documents.select("text").mapInArrow(count, "number long, held long").groupBy("number").agg(F.sum("held").alias("held")).collect()
    held = np.zeros(len(terms) + 2, np.int64)
    held[[r.number for r in rows]] = [r.held for r in rows]
    return int(held[-2]), int(held[-1]), held[:-2]


class Best:
    """The highest-scoring documents of each item among those seen, equal ones by ascending id."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.ones(items, np.int64)
        self.rows = np.zeros((0, 3), np.int64)

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of documents (rows) for items (columns)."""
        document, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, np.stack([item, -scores[document, item], doc_ids[document]], axis=1)])
        rows = rows[np.lexsort(rows.T[::-1])]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[rank < self.most]
        last = self.rows[rank[rank < self.most] == self.most - 1]
        self.least[last[:, 0]] = -last[:, 1]


def _rank(documents: DataFrame, terms: DataFrame, most: int) -> DataFrame:
    """The best documents for the items of ``terms``, a table that fits one automaton."""
    rows = terms.collect()
    names, items = sorted({r.term for r in rows}), list(dict.fromkeys(r.item_id for r in rows))
    number, place = {t: i for i, t in enumerate(names)}, {r: i for i, r in enumerate(items)}
    documents_held, all_terms, held = count_terms(documents, names)
    weights = [math.floor(1000 * math.log((2 * documents_held + 2) / (2 * int(n) + 1))) for n in held]
    pairs = np.array(sorted((number[r.term], place[r.item_id]) for r in rows), np.int64).reshape(-1, 2)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(names) + 1))
    of_term = pairs[:, 1]

    def rank(batches_of_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, best = Scanner(names), Best(len(items), most)
        at_once = max(1, 4_000_000 // max(1, len(items)))
        for batch in batches_of_rows:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_numpy()
            for some in batches(texts):
                for first in range(some.start, some.stop, at_once):
                    last = min(some.stop, first + at_once)
                    best.add(ids[first:last], scores(scanner, texts[first:last]))
        item, score, doc_id = best.rows.T
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(-score), pa.array(doc_id)], ["item", "score", "doc_id"])

    def scores(scanner: Scanner, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(items)), np.int64)
        for row, text in zip(out, texts):
            size, found = scanner.count(text)
            length = 8 * (10 + 90 * size * documents_held // all_terms) if found else 0
            known = np.fromiter(found, np.int64, len(found))
            value = np.fromiter((weights[k] * (1_000_000_000 * n // (1000 * n + length)) for k, n in found.items()), np.int64, len(found))
            spread = starts[known + 1] - starts[known]
            each = np.arange(spread.sum()) + np.repeat(starts[known] - np.cumsum(spread) + spread, spread)
            np.add.at(row, of_term[each], np.repeat(value, spread))
        return out

    known = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    found = known.mapInArrow(rank, "item long, score long, doc_id long")
    return found.join(F.broadcast(_names(terms, items)), "item").select("item_id", "doc_id", "score")


def _names(terms: DataFrame, items: list) -> DataFrame:
    """The ids of numbered items, of the type they came in."""
    schema = f"item long, item_id {terms.schema['item_id'].dataType.simpleString()}"
    return terms.sparkSession.createDataFrame(list(enumerate(items)), schema)


def best_documents(items: DataFrame, documents: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score.

    A score adds up over the item's distinct terms: the weight of a term, which falls with the
    documents that hold it, times a share that grows with its occurrences and shrinks in longer
    documents.  Weights and shares are whole numbers.  Equal scores rank by doc_id.  Only scores
    above 0 count, so items without terms, or whose terms no document holds, are missing.  Null texts have no
    terms.  Documents without an id are counted but never returned; repeated rows each rank.
    """
    terms = kept(item_terms(items), "lexical-terms")
    parts = max(1, -(-terms.count() // MOST_TERMS))
    if parts > 1:  # items stay whole
        part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
        ranked = [_rank(documents, terms.filter(part == k), most) for k in range(parts)]
    else:
        ranked = [_rank(documents, terms, most)]
    found = reduce(DataFrame.unionAll, ranked)
    place = F.expr("row_number() over (partition by item_id order by score desc, doc_id)")
    return found.withColumn("rank", place).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")

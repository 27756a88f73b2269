"""Periodic runs of words: stretches that repeat one sequence of words over and over.

The runs come from Lyndon words.  A Lyndon array tells, for every place, how long the longest
Lyndon word is that starts there.  The first phase of Baier's suffix sorter yields it directly: it
groups suffixes by exactly those words.  Every run holds the root of its repetition as the longest
Lyndon word at some place, under the usual order of the words or under the reverse order.  So both
arrays are made, and each root is extended to both sides as far as its period holds.

A word in a run that repeats four times occurs four times in it.  So texts are first cut at the
words that occur too seldom, again and again, and only what stays is searched.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.llm.tokens import batches

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Places are grouped by their symbol, and groups taken from the greatest down.  Each place of a
    group points to the nearest place before it in a lower group, whose Lyndon word goes on with
    the group's own.  Places that are pointed to move into a new group right above their old one,
    those pointed to most often ending up highest.
    """
    count = len(symbols)
    names, group = np.unique(symbols, return_inverse=True)
    order = np.argsort(group, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(group))[:-1])] if count else []
    group = group.tolist()
    size = [1] * len(names)  # of the Lyndon word that a group's places share
    below, above = list(range(-1, len(names) - 1)), list(range(1, len(names) + 1))
    above[-1:] = [-1] * bool(count)
    lower = list(range(count + 1))  # leads to the nearest place before that is in a lower group, shifted by one
    at = len(names) - 1
    while at >= 0:
        live = [i for i in members[at] if group[i] == at]
        for i in live:
            lower[i + 1] = i
        pointed: dict[int, int] = {}
        for i in live:
            j = i
            while lower[j] != j:
                lower[j] = j = lower[lower[j]]
            if j:
                pointed[j - 1] = pointed.get(j - 1, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):
            new, places = len(members), moves[times, old]
            members.append(places)
            size.append(size[old] + times * size[at])
            for j in places:
                group[j] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        at = below[at]
    return np.array(size, np.int64)[group] if count else np.zeros(0, np.int64)


class Extender:
    """Finds how far a sequence agrees with itself from two places on, or up to them."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        count = len(symbols)
        powers, self.back = (np.full(count + 1, f, np.uint64) for f in (_FACTOR, _INVERSE))
        for table in (powers, self.back):
            table[0] = 1
            np.cumprod(table, out=table)
        value = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xCA5A826395121157)
        self.sums = np.zeros(count + 1, np.uint64)
        np.cumsum(value * powers[:count], out=self.sums[1:])

    def _same(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        hashes = [(self.sums[x + size] - self.sums[x]) * self.back[x] for x in (a, b)]
        return hashes[0] == hashes[1]

    def runs(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Start, length and period of the longest stretch with the period around each place."""
        fits = start + period < len(self.symbols)
        start, period = start[fits], period[fits]
        other, count = start + period, len(self.symbols)
        after, before = np.zeros_like(start), np.zeros_like(start)
        for bit in range(count.bit_length() - 1, -1, -1):
            step = 1 << bit
            ask = np.flatnonzero(other + after + step <= count)
            after[ask] += step * self._same((start + after)[ask], (other + after)[ask], step)
            ask = np.flatnonzero(start - before >= step)
            before[ask] += step * self._same((start - before)[ask] - step, (other - before)[ask] - step, step)
        return np.stack([start - before, before + period + after, period, start], axis=1)

    def checked(self, first: int, length: int, period: int, inner: int) -> tuple[int, int, int]:
        """A run found by hashes, cut to where the symbols themselves agree."""
        last = first + length - period
        differ = first + np.flatnonzero(self.symbols[first:last] != self.symbols[first + period : last + period])
        k = int(np.searchsorted(differ, inner))
        first = int(differ[k - 1]) + 1 if k else first
        return first, (int(differ[k]) if k < len(differ) else last) + period - first, period


def find_runs(symbols: np.ndarray, least_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least that length and that many periods."""
    extender, found = Extender(symbols), []
    for order in (symbols, symbols.max(initial=0) - symbols):
        found.append(extender.runs(np.arange(len(symbols)), lyndon_lengths(order)))
    found = np.concatenate(found)
    found = found[found[:, 1] >= np.maximum(least_length, repeats * found[:, 2])]
    _, one = np.unique(found[:, :3], axis=0, return_index=True)
    runs = {extender.checked(*run) for run in found[one].tolist()}
    return sorted(r for r in runs if r[1] >= max(least_length, repeats * r[2]))


def repetitive(symbols: np.ndarray, part: np.ndarray, least_length: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that a run may cover, and the stretch that each belongs to.

    A run stays within one ``part``, and every word of it occurs ``repeats`` times in its stretch.
    """
    place = np.arange(len(symbols))
    while len(place):
        _, word, counts = np.unique(part * (int(symbols.max()) + 1) + symbols[place], return_inverse=True, return_counts=True)
        keep = (counts[word] >= repeats) & (np.bincount(part)[part] >= least_length)
        if keep.all():
            break
        place, part = place[keep], part[keep]
        new = np.append(False, (np.diff(place) > 1) | (np.diff(part) > 0))[: len(place)]
        part = np.cumsum(new)
    return place, part


def runs_of_texts(texts: Sequence[list[bytes]], least_length: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start and period."""
    numbers: dict[bytes, int] = {}
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    symbols = np.fromiter((numbers.setdefault(w, len(numbers)) for w in itertools.chain.from_iterable(texts)), np.int64, sizes.sum())
    place, part = repetitive(symbols, np.repeat(np.arange(len(texts)), sizes), least_length, repeats)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(place):
        # One sequence of all stretches, with a symbol of its own, below all words, before each.
        stretches = int(part[-1]) + 1
        where = np.arange(len(place)) + part + 1
        joined = np.zeros(len(place) + stretches, np.int64)
        joined[where] = symbols[place] + stretches
        marks = where[np.searchsorted(part, np.arange(stretches))] - 1
        joined[marks] = np.arange(stretches)
        ends = np.cumsum(sizes)
        for start, length, period in find_runs(joined, least_length, repeats):
            first = int(place[np.searchsorted(where, start)])
            text = int(np.searchsorted(ends, first, "right"))
            out[text].append((first - int(ends[text] - sizes[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, less what each run repeats after its first period."""
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~gone)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, least_length: int = 6, repeats: int = 4) -> DataFrame:
    """Per document (column ``text``) its doc_id, its ``runs`` and its text with runs ``collapsed``.

    A run is a stretch of at least ``least_length`` words that repeats its first words (``period``)
    at least ``repeats`` times and that no neighbouring word continues.  ``start`` numbers words
    from 0.  Runs are sorted by start and period; they may overlap.  A text without words, a null
    one too, has no runs and collapses to the empty text.  Repeated rows each get their own result.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        column = texts.cast(pa.large_binary()).to_pylist()
        for some in batches(column):
            words = [(text or b"").split() for text in column[some]]
            runs = runs_of_texts(words, least_length, repeats)
            found += runs
            collapsed += map(collapse, words, runs)
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        columns = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3).T
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(offsets, runs)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    rows = documents.select("doc_id", find("text").alias("found"))
    return rows.select("doc_id", "found.runs", "found.collapsed")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.  Without any run
    its four columns are null.
    """
    rows = periodic_runs(documents)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    rows = rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed")
    length, period = -F.col("longest.less"), F.col("longest.period")
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

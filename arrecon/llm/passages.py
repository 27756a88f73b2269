"""Remove passages that repeat across documents.

Lines, and long lines further at their sentence ends, are the pieces of a text.  A rolling hash over
the words of successive pieces gives each boundary a value, and the least value within any few words
chooses where a chunk of several pieces begins.  So the choice depends on the words around it alone,
and texts that share a passage choose the same chunks in it wherever it stands.  Where a text has no boundary
for long, chunks begin amid a piece by the same rule.

Documents that share a chunk are then compared piece by piece: from every piece on, and up to every piece,
the shortest run of several pieces with enough words is looked up, which extends a match to its first
and last piece.  Runs that occur again are compared byte by byte with the first occurrence, which
stays; the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from arrecon.llm.common import broadcast_if_few
from arrecon.llm.tokens import batches
from arrecon.session import kept


#: A shared passage of this many words is found even if it has no line or sentence end.
SURE = 50
#: Words of a window; one in every ``SURE - WINDOW + 1`` successive windows is hashed.
WINDOW = 26
#: Of the boundaries within so many words, the one with the least hash begins a chunk.
SPREAD = 16
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


_tables = [_powers(f, 1) for f in (_FACTOR, _INVERSE)]


def _factors(count: int) -> list[np.ndarray]:
    """Powers of the factor and of its inverse, ``count`` at least, kept for the next text."""
    if len(_tables[0]) < count:
        _tables[:] = [_powers(f, 2 * count) for f in (_FACTOR, _INVERSE)]
    return _tables


def _least_of(value: np.ndarray, width: int, within: np.ndarray) -> np.ndarray:
    """Where the least of ``width`` successive values stands, for those stretches that ``within`` marks."""
    place = np.uint64((1 << 24) - 1)  # the low bits tell where a value stands
    value, reach = value & ~place | np.arange(len(value), dtype=np.uint64) & place, 1
    while reach < width:
        step = min(reach, width - reach)
        value, reach = np.minimum(value[:-step], value[step:]), reach + step
    least = (value[within] & place).astype(np.int64)
    return least[np.append(True, least[1:] != least[:-1])[: len(least)]]


def _edges(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text, where its words begin and where they end."""
    signs = np.frombuffer(data, np.uint8)
    blank = np.ones(len(signs) + 2, bool)
    blank[1:-1] = (signs == 32) | (signs - np.uint8(9) < 5)
    turns = np.flatnonzero(blank[1:] != blank[:-1])
    return signs, turns[::2], turns[1::2]


def _digests(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word; Arrow tells the different words apart, so each is hashed once."""
    edges = np.append(np.column_stack([starts, stops]).ravel(), len(data))
    both = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    words = both.take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()
    different = words.dictionary.to_numpy(zero_copy_only=False)
    digests = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different))
    return digests[words.indices.to_numpy()]


class Words:
    """The words of a text and where they begin."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "replace")
        self.words = self.data.split()
        self.signs, self.starts, self.stops = _edges(self.data)

    def places(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first character of runs of words and the one after their last, white space behind them included."""
        characters = np.concatenate([[0], np.cumsum((self.signs & 0xC0) != 0x80)])
        edges = characters[np.concatenate([[0], self.starts[1:], [len(self.signs)]])]
        return edges[first], edges[last]


class Runs:
    """The runs of words by which some texts are compared.

    Each has the number of its ``text``, its ``first`` and ``last`` (exclusive) word there, and ``hash``,
    which depends on the words alone.  With ``only_chunks`` there are just the runs that are chosen.
    All texts are worked on at once, as one row of words in which no run reaches from one text into the next.
    """

    def __init__(self, texts: Sequence[str | None], least_words: int, only_chunks: bool = False):
        coded = [(text or "").encode("utf-8", "replace") for text in texts]
        data = b"\n".join(coded)
        signs, starts, stops = _edges(data)
        count = len(starts)
        ends = np.cumsum([len(text) + 1 for text in coded])
        self._bounds = np.concatenate([[0], np.searchsorted(starts, ends)])  # the first word of each text
        self._owner = np.repeat(np.arange(len(coded)), np.diff(self._bounds))

        edge = np.zeros(count + 1, bool)
        edge[1:-1] = (signs[stops[:-1] - 1] == ord(".")) & (signs[stops[:-1]] == 32)
        edge[np.searchsorted(starts, np.flatnonzero(signs == 10))] = True
        edge[[0, -1]] = True
        pieces = np.flatnonzero(edge)

        powers, self._back = _factors(count + 1)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(_digests(data, starts, stops) * powers[:count], out=self._sums[1:])

        numbers, most = np.arange(len(pieces)), len(pieces) - 1
        after = np.maximum(numbers + 2, np.searchsorted(pieces, pieces + least_words))[:-1]
        reach = pieces[np.minimum(after, most)]
        fits = (after <= most) & (reach <= self._bounds[self._owner[pieces[:-1]] + 1])
        windows = self._windows(pieces, np.append(np.where(fits, reach, count + WINDOW), count + WINDOW))
        first, last = pieces[:-1][fits], reach[fits]
        if only_chunks:
            chosen = self._chosen(first, last)
            first, last = np.append(first[chosen], windows), np.append(last[chosen], windows + WINDOW)
        else:
            before = np.minimum(numbers - 2, np.searchsorted(pieces, pieces - least_words, "right") - 1)[1:]
            since = pieces[np.maximum(before, 0)]
            reaches = (before >= 0) & (since >= self._bounds[self._owner[pieces[1:] - 1]])
            long = np.flatnonzero(np.diff(pieces) >= SURE)
            first = np.concatenate([first, since[reaches], pieces[long], windows])
            last = np.concatenate([last, pieces[1:][reaches], pieces[long + 1], windows + WINDOW])
            both = np.sort(first * (count + 1) + last)
            first, last = np.divmod(both[np.append(True, both[1:] != both[:-1])[: len(both)]], count + 1)
        self.hash = self._hash(first, last).view(np.int64)
        self.text = self._owner[first]
        self.first, self.last = first - self._bounds[self.text], last - self._bounds[self.text]

    def _hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self._sums[last] - self._sums[first]) * self._back[first]

    def _windows(self, pieces: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """First words of the chosen windows; ``reach`` is where the run from each piece on ends."""
        start, several = np.arange(len(self._owner) - WINDOW + 1), SURE - WINDOW + 1
        if len(start) < several:
            return np.zeros(0, np.int64)
        held = np.append(reach[0], np.repeat(reach[1:], np.diff(pieces)))[: len(start)] <= start + WINDOW
        value = np.where(held, ~np.uint64(0), (self._sums[WINDOW:] - self._sums[:-WINDOW]) * self._back[: len(start)])
        within = self._owner[: len(start) - several + 1] == self._owner[SURE - 1 :]
        least = _least_of(value, several, within)
        return least[~held[least]]

    def _chosen(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which runs begin chunks.

        Runs too long to end within :data:`SURE` words of every boundary that they compete with are all
        chosen, so any shared :data:`SURE` words with a run in them hold a chosen one.
        """
        short = last - first <= SURE - SPREAD
        places = np.arange(len(self._owner)) + SPREAD * self._owner  # with room behind each text
        begins = places[first[short]]
        value = np.full(len(places) + SPREAD * len(self._bounds), ~np.uint64(0))
        value[begins] = self._hash(first[short], last[short])
        within = np.zeros(len(value) - SPREAD + 1, bool)
        within[places] = True
        run = np.full(len(value), -1)
        run[begins] = np.flatnonzero(short)
        least = run[_least_of(value, SPREAD, within)]
        chosen = ~short
        chosen[least[least >= 0]] = True
        return chosen


def _chunks(least_words: int):
    """The hashes of the chosen chunks of each text."""

    def chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch["text"].to_pylist()
            for part in batches(texts):
                found = Runs(texts[part], least_words, True)
                order = np.lexsort((found.hash, found.text))
                text, hashes = found.text[order], found.hash[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
                marks = batch["mark"].take(pa.array(part.start + text[new]))
                again = np.diff(np.append(new, len(text))) > 1
                yield pa.RecordBatch.from_arrays([marks, pa.array(hashes[new]), pa.array(again)], ["mark", "hash", "again"])

    return chunks


def _runs(least_words: int):
    """The different runs of each text, with the first words of all their occurrences and their length."""

    def runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch["text"].to_pylist()
            for part in batches(texts):  # the words of a whole batch would take hundreds of megabytes
                found = Runs(texts[part], least_words)
                order = np.lexsort((found.first, found.hash, found.text))
                text, first, last, hashes = (x[order] for x in (found.text, found.first, found.last, found.hash))
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
                firsts = pa.ListArray.from_arrays(pa.array(np.append(new, len(text)), pa.int32()), pa.array(first))
                columns = [batch[c].take(pa.array(part.start + text[new])) for c in ("doc_id", "mark")]
                columns += [pa.array(hashes[new]), firsts, pa.array((last - first)[new])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "hash", "firsts", "length"])

    return runs


def _bodies(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and place of the runs listed in ``wanted``."""
    schema = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("first", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("hash", pa.int64()), ("body", pa.binary())])
    for batch in rows:
        out = []
        for doc_id, mark, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "mark", "text", "wanted"))):
            words = Words(text)
            first = np.array([w["first"] for w in wanted])
            last = first + [w["length"] for w in wanted]
            starts, ends = words.places(first, last)
            for w, a, b, start, end in zip(wanted, first.tolist(), last.tolist(), starts.tolist(), ends.tolist()):
                out.append((doc_id, mark, a, start, end, w["hash"], b" ".join(words.words[a:b])))
        columns = zip(*out) if out else [[] for _ in schema]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def covering(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places of few runs that cover all words which any of the runs covers."""
    chosen: list[int] = []
    farthest, reached = None, -1
    for k in np.argsort(first, kind="stable").tolist():
        if first[k] > reached and farthest is not None:
            chosen.append(farthest)
            farthest, reached = None, last[farthest]
        if first[k] > reached:  # a gap
            reached = first[k]
        if last[k] > (reached if farthest is None else last[farthest]):
            farthest = k
    return np.array(chosen if farthest is None else [*chosen, farthest], np.int64)


@F.pandas_udf(ArrayType(LongType()))
def _few(first: pd.Series, length: pd.Series) -> pd.Series:
    return pd.Series([covering(f, f + n) for f, n in zip(first, length)], dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def _joined(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Overlapping and touching spans as one: its start and end, one after another."""

    def one(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(start[1:] > end[:-1]) + 1
        return np.stack([start[np.append(0, new)], end[np.append(new - 1, len(end) - 1)]], axis=1).ravel()

    return pd.Series([one(s, e) for s, e in zip(starts, ends)], dtype=object)


def marked(documents: DataFrame) -> DataFrame:
    """Add ``mark``, by which a document is found again; rows that repeat id and text share it."""
    return documents.withColumn("mark", F.xxhash64("doc_id", "text"))


def repeated_passages(documents: DataFrame, least_words: int = 10) -> DataFrame:
    """Per document with something to remove: its mark and ``spans``, the first character and the
    one after the last of each removed passage, one after another.

    The first occurrence, by document id and place, stays, and so does what overlaps it.  So do all
    where the hash is the same but the bytes differ.
    """
    texts = marked(documents.select(F.col("doc_id").cast("long"), "text"))
    chunks = texts.select("mark", "text").mapInArrow(_chunks(least_words), "mark long, hash long, again boolean")
    same = Window.partitionBy("hash").orderBy("mark")
    again = F.col("again") | F.lag("mark").over(same).isNotNull() | F.lead("mark").over(same).isNotNull()
    sharing = kept(chunks.withColumn("again", again).filter("again").select("mark").distinct(), "passages-sharing")
    texts = texts.join(broadcast_if_few(sharing), "mark")

    runs = texts.select("doc_id", "mark", "text").mapInArrow(_runs(least_words), "doc_id long, mark long, hash long, firsts array<long>, length long")
    place = Window.partitionBy("hash").orderBy(F.col("doc_id").isNull(), "doc_id", "mark")
    runs = runs.withColumn("its", F.first(F.struct("mark", F.col("firsts")[0].alias("first"))).over(place))
    apart = F.filter("firsts", lambda first: (F.col("mark") != F.col("its.mark")) | (first >= F.col("its.first") + F.col("length")))
    later = runs.select("mark", "hash", "length", "its", F.explode(apart).alias("first"))
    later = later.groupBy("mark").agg(F.collect_list(F.struct("first", "length", "hash", "its")).alias("runs"))
    few = F.transform(_few("runs.first", "runs.length"), lambda k: F.get("runs", k.cast("int")))
    later = kept(later.select("mark", F.explode(few).alias("run")).select("mark", "run.*"), "passages-later")

    wanted = later.select("mark", "first", "length", "hash").union(later.select("its.mark", "its.first", "length", "hash"))
    wanted = wanted.groupBy("mark").agg(F.collect_set(F.struct("first", "length", "hash")).alias("wanted"))
    bodies = texts.join(wanted, "mark").select("doc_id", "mark", "text", "wanted")
    bodies = bodies.mapInArrow(_bodies, "doc_id long, mark long, first long, start long, end long, hash long, body binary")
    place = Window.partitionBy("hash").orderBy(F.col("doc_id").isNull(), "doc_id", "mark", "first")
    bodies = bodies.withColumn("its", F.first(F.struct("mark", "first", "body")).over(place))
    spans = bodies.filter((F.col("body") == F.col("its.body")) & ((F.col("mark") != F.col("its.mark")) | (F.col("first") != F.col("its.first"))))
    spans = spans.groupBy("mark").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    return kept(spans.select("mark", _joined("found.start", "found.end").alias("spans")), "passages-spans")


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: the spans to remove, none for most, and how many characters they hold."""
    spans = repeated_passages(documents).withColumnRenamed("mark", "of")
    rows = marked(documents.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "mark")
    held = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)  # ends less starts
    return rows.join(spans, F.col("mark") == F.col("of"), "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<long>")).alias("spans"), F.coalesce(held, F.lit(0).cast("long")).alias("removed_chars")
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """All documents, less their repeated passages; ``n_chars``, if there, follows the text."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, gone):
            if gone is None:
                return text
            edges = [0, *gone, len(text)]
            return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = repeated_passages(documents)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("of"))
    rows = rows.join(spans, F.col("of") == F.col("mark"), "left").withColumn("new", cut("row.text", "spans"))
    new = {"text": F.col("new"), "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("new"))} if "n_chars" in documents.columns else {"text": F.col("new")}
    return rows.select(*[new[c].cast(documents.schema[c].dataType).alias(c) if c in new else F.col(f"row.`{c}`") for c in documents.columns])

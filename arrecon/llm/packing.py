"""Pack tokenized documents into sequences of fixed length with as little empty room as possible.

Pieces above a third of a sequence are large: two at most fit together, so the largest is matched
with the largest partner that still fits.  The smaller ones then go, longest first, where they
leave the least room.  All this is decided on the number of pieces of each length, a table no
longer than a sequence; the pieces themselves are numbered and placed by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecon.llm.tokens import batches, tokenizer_file, word_encoder
from arrecon.session import kept

#: Pieces of one length are numbered in this many groups.
SALTS = 1024


def fill(counts: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Kinds of sequences: how many there are, and the lengths of the pieces in each.

    ``counts`` has the number of pieces by length, from 1 to ``room``.
    """
    left = [0] * (room + 1)
    for length, count in counts.items():
        left[length] = count
    open_: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(room + 1)]  # by the room left
    gaps = 0  # bit g: some sequences have room g left

    def put(count: int, pieces: tuple[int, ...], gap: int) -> None:
        nonlocal gaps
        if count:
            open_[gap].append((count, pieces))
            gaps |= 1 << gap

    least_large = room // 3 + 1
    for length in range(room, least_large - 1, -1):
        partner = min(length, room - length)
        while left[length]:
            while partner >= least_large and left[partner] < 1 + (partner == length):
                partner -= 1
            if partner < least_large:
                put(left[length], (length,), room - length)
                left[length] = 0
            else:
                pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
                left[length] -= pairs
                left[partner] -= pairs
                put(pairs, (length, partner), room - length - partner)
    for length in range(least_large - 1, 0, -1):
        while left[length]:
            fitting = gaps >> length
            gap = length + (fitting & -fitting).bit_length() - 1 if fitting else room
            count, pieces = open_[gap].pop() if fitting else (left[length], ())
            if fitting and not open_[gap]:
                gaps ^= 1 << gap
            each = min(gap // length, left[length])
            used = min(count, left[length] // each)
            put(count - used if fitting else 0, pieces, gap)
            put(used, pieces + (length,) * each, gap - each * length)
            left[length] -= used * each
    return [kind for kinds in open_ for kind in kinds]


def seats(kinds: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Where the pieces of each length go: from the ``first``-th on, into sequences from ``sequence``
    on, one each, at ``offset``."""
    rows, taken, sequence = [], {}, 0
    for count, pieces in kinds:
        offset = 0
        for length in pieces:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def _cut(room: int, path: str | None):
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path or tokenizer_file())
        for batch in rows:
            doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for part in batches(texts, 2_000_000):
                out = []
                for doc_id, ids in zip(doc_ids[part], encoder.encode([t or "" for t in texts[part]])):
                    ids = np.append(ids, 0).astype("<u4")
                    start, end = 0, (len(ids) - 1) % room + 1
                    for piece in range((len(ids) + room - 1) // room):
                        out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                        start, end = end, end + room
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return cut


def pack(documents: DataFrame, room: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: its place in its document, its length, and its sequence and offset there.

    A document is its token ids and a final 0; a null text has only that.  Documents longer than a
    sequence are cut into full pieces, of which the first may be shorter.  Rows that repeat a
    document are packed each.
    """
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(room, tokenizer), "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    salt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS))
    pieces = kept(pieces.withColumn("salt", salt), "packing-pieces")

    groups = pieces.groupBy("length", "salt").count()
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    plan = seats(fill(counts, room))
    reach = 1 << 44
    keys = (plan["length"] * reach + plan["first"]).to_numpy()
    first, sequence, offset = (plan[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length * reach + number).to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32", "start")
    numbered = pieces.withColumn("number", F.row_number().over(own) - 1).join(groups, ["length", "salt"])
    numbered = numbered.withColumn("seat", seat(F.col("length"), F.col("number") + F.col("before")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "seat.sequence_id", "seat.offset")

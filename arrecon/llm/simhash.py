"""Near-duplicates by SimHash fingerprints, found through Golay-code fuzzy hashing.

Fingerprints link when few of their 64 bits differ.  The bits are cut into three segments, of 23,
23 and 18 bits.  Of three differing bits at most one falls into each of some two segments
(pigeonhole), so it is enough to find, for every pair of segments, the fingerprints that differ by
at most one bit in either.  The binary Golay code does that without comparing them: every 23-bit
word lies within distance 3 of exactly one codeword.  If two words differ by one bit, the codeword
of the one lies within distance 4 of the other.  So each fingerprint is filed under the codewords
of its segments and looked up under all codewords within distance 4, and what meets is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.operators.components import components
from arrecon.session import kept

#: Places and widths of the segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: The generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
_SHINGLES = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a whole text over its ``words``-word shingles, repeats included.

    A-Z count as lower case.  A shorter text is one shingle; without words the fingerprint is 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, count = b" ".join(found), max(1, len(found) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    ends = ends[len(found) - count :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, count, _SHINGLES):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[i : i + _SHINGLES], ends[i : i + _SHINGLES])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _remainders() -> np.ndarray:
    """The remainder of every 23-bit word by the generator, which only depends on its errors."""
    table = np.zeros(1 << 23, np.uint16)
    for bit in range(23):
        left = 1 << bit
        for high in range(bit, 10, -1):
            if left >> high & 1:
                left ^= GENERATOR << (high - 11)
        table[1 << bit : 2 << bit] = table[: 1 << bit] ^ left
    return table


class Golay:
    """Finds the codewords near 23-bit words; a codeword is named by its upper 12 bits."""

    def __init__(self):
        self.remainder = _remainders()
        self.nearest = np.zeros(1 << 11, np.int64)  # the errors, up to three, of each remainder
        self.fourth = np.full((1 << 11, 5), -1, np.int64)  # the sets of four errors with that remainder
        for weight in range(1, 5):
            errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
            left = self.remainder[errors]
            if weight < 4:
                self.nearest[left] = errors
            else:
                order = np.argsort(left, kind="stable")
                left, errors = left[order], errors[order]
                self.fourth[left, np.arange(len(left)) - np.searchsorted(left, left)] = errors

    def own(self, words: np.ndarray) -> np.ndarray:
        """The codeword within distance 3."""
        return (words ^ self.nearest[self.remainder[words]]) >> 11

    def near(self, words: np.ndarray) -> np.ndarray:
        """The codewords within distance 4, one or six of them, padded with -1."""
        fourth = self.fourth[self.remainder[words]]
        return np.column_stack([self.own(words), np.where(fourth < 0, -1, (words[:, None] ^ fourth) >> 11)])


def _filed(look_up: bool):
    """Keys of fingerprints: one for each pair of segments, or all that a near one may be filed under."""
    schema = pa.schema([("key", pa.int64()), ("print", pa.int64())])

    def file(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Golay()
        for batch in rows:
            prints = batch["print"].to_numpy()
            cut = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
            names = [code.near(c) if look_up else code.own(c)[:, None] for c in cut]
            for number, (a, b) in enumerate(combinations(names, 2)):
                keys = (number << 24) + (a[:, :, None] << 12) + b[:, None, :]
                row, i, j = np.nonzero((a[:, :, None] >= 0) & (b[:, None, :] >= 0))
                yield pa.RecordBatch.from_arrays([pa.array(keys[row, i, j]), pa.array(prints[row])], schema=schema)

    return file


def links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column ``print``) that differ in at most ``bits`` bits.

    Every fingerprint is looked up under tens of keys, which Spark's size estimates leave out, so the join is
    told to sort: broadcast, the keys of a few hundred thousand fingerprints would overfill the driver.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the segments find up to 3 differing bits")
    filed = prints.mapInArrow(_filed(False), "key long, print long").withColumnRenamed("print", "a")
    asked = prints.mapInArrow(_filed(True), "key long, print long").withColumnRenamed("print", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)
    return filed.hint("merge").join(asked.withColumnRenamed("key", "asked").hint("merge"), (F.col("key") == F.col("asked")) & near).select("a", "b").distinct()


def with_prints(documents: DataFrame, words: int) -> DataFrame:
    """Add ``print``, the fingerprint as a signed number."""

    @F.pandas_udf("long")
    def of(texts):
        return texts.map(lambda t: int(np.uint64(fingerprint(t, words)).astype(np.int64))).astype("int64")

    return documents.withColumn("print", of("text"))


def groups(prints: DataFrame, bits: int) -> DataFrame:
    """Per distinct fingerprint, the smallest document id of all that it reaches, and the first of
    those documents (``first``: id and a hash of its text).  ``prints`` has doc_id, mark and print."""
    own = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("first"))
    own = kept(own, "simhash-prints")
    found = components(links(own.select("print"), bits))
    own = own.join(found, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    least = own.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min("first").alias("first"))
    return kept(own.select("print", "root").join(least, "root"), "simhash-groups").select(
        F.col("print").alias("known"), "component_id", "first", "root"
    )


def near_duplicates(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Per document: its fingerprint in 16 hex digits, and the smallest id among all documents it
    reaches over links of at most ``bits`` differing bits, its own included.

    Texts without words, null ones too, share the fingerprint 0.  Repeated rows are linked like
    any others; a group without ids has none.
    """
    prints = with_prints(documents.select(F.col("doc_id").cast("long"), "text"), words)
    prints = kept(prints.select("doc_id", F.lit(0).alias("mark"), "print"), "simhash-documents")
    found = prints.join(groups(prints, bits), F.col("print") == F.col("known"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, unchanged: the one with the smallest id."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(F.struct(*columns).alias("row"), "doc_id", "text", F.xxhash64("text").alias("mark"))
    rows = with_prints(rows, words).drop("text")
    found = groups(kept(rows.select("doc_id", "mark", "print"), "simhash-documents"), bits)
    first = found.groupBy("root").agg(F.first("first").alias("first"))
    first = kept(first.select("first.doc_id", "first.mark", "root"), "simhash-first").toDF("of", "its", "root")
    chosen = rows.join(first, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("its")))
    return chosen.dropDuplicates(["root"]).select("row.*")

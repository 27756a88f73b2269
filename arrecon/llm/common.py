"""What several operators share: word and number expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A word: a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from learning: CRC-32 of its id as text divides by ``folds``.

    A document without an id is not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def uniform(key: Column) -> Column:
    """A number strictly between 0 and 1 from a 64-bit hash."""
    return (F.pmod(key, F.lit(1 << 52)) + 0.5) / float(1 << 52)


def broadcast_if_few(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark a written table of one or two numbers a row for broadcast, unless it has more than ``most`` rows.

    Joined to whole texts, it then saves shuffling them all; a longer table is joined as Spark sees fit.
    """
    return F.broadcast(keys) if keys.count() <= most else keys

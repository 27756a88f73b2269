"""A quality classifier learned from pairs: Bradley-Terry ranking.

Each pair of a good and a poor document says that the first should score higher.  A linear score
is fitted by logistic loss on the difference of the two documents' features; where to cut between
good and poor is then read off the quantiles of the scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrecon.llm.common import held_out
from arrecon.session import kept

#: The score at which a document counts as good.
CUT = 0.3

_BYTES = np.arange(256)
_KINDS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),  # capitals
        (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),  # other letters
        (_BYTES >= 48) & (_BYTES <= 57),  # digits
        np.isin(_BYTES, [9, 11, 12, 13, 32]),  # spaces
        _BYTES == 10,  # line ends
        np.isin(_BYTES, [ord(c) for c in ".,;:?!'\"-"]),  # punctuation of prose
        (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, [ord(c) for c in ".,;:?!'\"-"])
        & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~((_BYTES >= 65) & (_BYTES <= 90))
        & ~((_BYTES >= 97) & (_BYTES <= 122)),  # other signs
    ],
    axis=1,
).astype(float)
_BLOCK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Shares of the kinds of characters, signs per word, and how far the text compresses.

    Works through the whole text in blocks.  A null text counts as empty: all zeros.
    """
    data = (text or "").encode("utf-8", "replace")
    counts, packed, squeeze = np.zeros(256), 0, zlib.compressobj(1)
    for start in range(0, len(data), _BLOCK):
        block = data[start : start + _BLOCK]
        counts += np.bincount(np.frombuffer(block, np.uint8), minlength=256)
        packed += len(squeeze.compress(block))
    packed += len(squeeze.flush())
    kinds, size = counts @ _KINDS, len(data)
    words = kinds[3] + kinds[4] + 1
    return np.concatenate(
        [kinds / max(size, 1), [kinds[5] / words, kinds[6] / words, np.log1p((kinds[0] + kinds[1]) / words), min(1.0, packed / (size + 20)), np.log1p(size) / 10 if size else 0.0]]
    )


@dataclass(frozen=True)
class Ranker:
    """A fitted linear score: ``weights`` on the features, cut at ``threshold``."""

    weights: np.ndarray
    threshold: float

    def score(self, matrix: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the threshold lies at :data:`CUT`."""
        shifted = matrix @ self.weights - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


#: Labelled documents that find their partners among one another, about.
TOGETHER = 4096


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The features of a batch of rows."""
    return batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a short list of numbers that ``of`` gives for each batch of features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    found = rows.select("features").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return found.toArrow().sort_by("cell")["value"].to_numpy()


def _gaps(rows: DataFrame, good: int, poor: int, pairs_each: int) -> DataFrame:
    """Differences of the features of good and poor documents; each document meets ``pairs_each`` of the other label.

    Documents are dealt to parts and meet others of their part.  Those of the rarer label go to several
    parts if there are too few for all.
    """
    parts, rarer = -(-(good + poor) // TOGETHER), min(good, poor)
    copies = min(parts, -(-64 * parts // rarer))
    copies = F.when(F.col("good") == F.lit(good <= poor), copies).otherwise(1)
    dealt = rows.withColumn("part", F.explode(F.sequence(F.lit(0), copies - 1)))
    dealt = dealt.withColumn("part", F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) + F.col("part"), F.lit(parts)))

    def pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("good", "ascending")]).combine_chunks()
        x, label = _matrix(table.to_batches()[0]), table["good"].to_numpy()
        ones, zeros, chance = np.flatnonzero(label), np.flatnonzero(~label), np.random.default_rng(7)
        if not len(ones) or not len(zeros):
            return pa.table({"features": pa.array([], pa.list_(pa.float64()))})
        left = np.concatenate([np.repeat(ones, pairs_each), chance.choice(ones, len(zeros) * pairs_each)])
        right = np.concatenate([chance.choice(zeros, len(ones) * pairs_each), np.repeat(zeros, pairs_each)])
        ends = np.arange(len(left) + 1, dtype=np.int32) * x.shape[1]
        return pa.table({"features": pa.ListArray.from_arrays(pa.array(ends), pa.array((x[left] - x[right]).ravel()))})

    return kept(dealt.groupBy("part").applyInArrow(pair, "features array<double>"), "quality-pairs")


def fit_ranker(rows: DataFrame, pairs_each: int = 8, ridge: float = 1e-3, steps: int = 30) -> Ranker:
    """Fit on labelled rows: ``doc_id``, ``good`` and ``features``.

    Every document meets ``pairs_each`` random ones of the other label.  The threshold is the
    quantile of the scores at the share of poor documents, half way to the next score; above 100,000
    documents its rank may be off by one in 100,000.  With one label only there are no pairs; all documents
    then score alike, as good.
    """
    width = len(features(""))
    found = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")).first()
    if not found.good or not found.poor:
        return Ranker(np.zeros(width), -1.0)
    count = found.good + found.poor
    mean = _summed(rows, lambda x: x.sum(axis=0)) / count
    scale = np.sqrt(_summed(rows, lambda x: ((x - mean) ** 2).sum(axis=0)) / count) + 1e-6
    gaps, w = _gaps(rows, found.good, found.poor, pairs_each), np.zeros(width)
    for _ in range(steps):  # Newton steps on the mean logistic loss

        def slopes(x: np.ndarray) -> np.ndarray:
            x = x / scale
            lost = 1 / (1 + np.exp(np.clip(x @ w, -500, 500)))
            return np.concatenate([x.T @ lost, ((x * (lost * (1 - lost))[:, None]).T @ x).ravel(), [len(x)]])

        total = _summed(gaps, slopes)
        slope, bend = ridge * w - total[:width] / total[-1], total[width:-1].reshape(width, width) / total[-1] + ridge * np.eye(width)
        step = np.linalg.solve(bend, slope)
        w = w - step
        if np.abs(step).max() < 1e-10:
            break
    w = w / scale
    score = sum(F.col("features")[k] * float(w[k]) for k in range(width))
    ranks = [(found.poor - 0.5) / count, (found.poor + 0.5) / count]
    return Ranker(w, float(np.mean(rows.agg(F.percentile_approx(score, ranks, 100_000)).first()[0])))


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    return of(text)


def train(documents: DataFrame, labels: DataFrame, folds: int = 5) -> Ranker:
    """Learn from all labelled documents outside the held-out fold.

    Only sums come to the driver.  Rows without id or label teach nothing.
    """
    judged = labels.select("doc_id", (F.col("quality") == 1).alias("good"), "quality").dropna().distinct().drop("quality")
    rows = documents.filter(~held_out(F.col("doc_id"), folds)).select("doc_id", _features(F.col("text")).alias("features"))
    return fit_ranker(kept(rows.join(judged, "doc_id"), "quality-labelled"))


def quality_score(text: Column, ranker: Ranker) -> Column:
    """The ranker's score of a text, between 0 and 1; null and empty texts have one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        return pd.Series(ranker.score(np.stack([features(t) for t in texts])))

    return score(text)


def quality_report(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Per document: whether it was held out of learning, its score, and whether it counts as good."""
    ranker = train(documents, labels, folds)
    return documents.select(
        "doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), quality_score(F.col("text"), ranker).alias("score")
    ).withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The documents that count as good, unchanged."""
    ranker = train(documents, labels, folds)
    return documents.filter(quality_score(F.col("text"), ranker) >= CUT)

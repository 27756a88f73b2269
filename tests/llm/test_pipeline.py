"""Each stage of the corpus pipeline does its part on all that the one before has kept."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from arrecon.llm import mixing, ranking, simhash
from arrecon.session import kept


@pytest.fixture(scope="module")
def results(spark, data_root):
    """The documents, then what each stage makes of them."""
    folder = f"{data_root}/sf0.001"
    found = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        found.append(kept(stage(spark, found[-1], folder), "pipeline-test"))
    return folder, found


def ids(documents):
    return Counter(r.doc_id for r in documents.select("doc_id").collect())


def test_stages(spark, results):
    folder, (documents, good, cut, single, mixed, packed) = results
    assert all(d.columns == documents.columns for d in (good, cut, single, mixed))

    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert ids(good) == ids(ranking.quality_report(documents, labels).where("predicted = 1"))

    assert ids(cut) == ids(good)
    texts = {r.doc_id: r.text for r in good.collect()}
    for r in cut.collect():
        left = iter(texts[r.doc_id] or "")
        assert all(c in left for c in r.text or "")  # only cuts, in order

    groups = defaultdict(set)
    for r in simhash.near_duplicates(cut).collect():
        groups[r.component_id].add(r.doc_id)
    assert ids(single) == Counter(min(group) for group in groups.values())

    want = {r.doc_id: r.copies for r in mixing.mix_report(single).where("copies > 0").collect()}
    assert ids(mixed) == want

    pieces = packed.groupBy("doc_id", "piece").count().where("piece = 0").collect()
    assert {r.doc_id: r["count"] for r in pieces} == want
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_run_applies_all_stages(spark, results):
    folder, found = results
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    rows = [Counter(map(tuple, d.select(*columns).collect())) for d in (corpus_pipeline.run(spark, folder), found[-1])]
    assert rows[0] == rows[1] and rows[0]

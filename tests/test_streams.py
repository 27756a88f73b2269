"""Stream jobs end with the batch jobs' results, whatever the batching, order and restarts."""

from __future__ import annotations

import os
import posixpath

import pytest
from pyspark.sql import functions as F
from arrecon.plans import jobs
from arrecon.sources.scan import Ledger
from tests.compare import canonical_rows


@pytest.fixture(scope="module")
def ledger(spark, small_dir):
    return Ledger.load(spark, small_dir)


def _slices(ledger, n):
    """The raw ledger cut into ``n`` disjoint slices that together hold every row."""
    return _slices_of(ledger.raw_tx, n)


def _slices_of(rows, n):
    """``rows`` cut into ``n`` disjoint slices that together hold every row."""
    keyed = rows.withColumn("_slice", F.pmod(F.xxhash64("id", "modified_at", "status"), F.lit(n)))
    return [keyed.where(F.col("_slice") == i).drop("_slice") for i in range(n)]


def _arrive(folder, part):
    part.write.mode("append").parquet(folder)


def _rows(df):
    return canonical_rows(tuple(r) for r in df.collect())


def test_checkpoint_folder_comes_from_the_session(spark, small_dir):
    from arrecon.session import job_dir

    path = job_dir(spark, "some_job", small_dir)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert path.startswith(root.rstrip("/"))
    assert path == job_dir(spark, "some_job", small_dir)
    assert os.path.basename(path) != os.path.basename(job_dir(spark, "some_job", small_dir + "x"))


def test_stream_jobs_read_a_folder_of_part_files(spark, small_dir, scratch):
    """Part files that arrive between two runs are read; the results are the batch jobs'."""
    base, target = os.path.join(scratch, "extract"), os.path.join(scratch, "extract", "bank_transactions.parquet")
    for name in ("accounts", "ledger_accounts"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(base, f"{name}.parquet"))
    first, second = spark.read.parquet(os.path.join(small_dir, "bank_transactions.parquet")).randomSplit([0.5, 0.5], 1)
    for part in (first, second):
        part.write.mode("append").parquet(target)
        for name in ("matched_totals", "active_debtors", "receivables_fact"):
            stream, batch = (getattr(jobs, f"{name}{end}")(spark, base) for end in ("_stream", ""))
            assert sorted(map(str, stream.select(*batch.columns).collect())) == sorted(map(str, batch.collect())), name
        assert jobs.ledger_upsert_stream(spark, base).count() == spark.read.parquet(target).select("id").distinct().count()

"""Written-table jobs: the typed load, the ledger merge and the scheduled report run."""

from __future__ import annotations

import os
import posixpath

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from arrecon.plans import jobs
from arrecon.sources.load import ledger_load
from arrecon.sources.scan import SchemaMismatch
from tests.compare import canonical_rows


def _rows(df):
    return canonical_rows(tuple(r) for r in df.collect())


def test_ledger_load_copies_every_row(spark, small_dir, scratch):
    out = ledger_load(spark, small_dir, scratch)
    rows = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in out.collect()}
    assert set(rows) == {"bank_transactions", "accounts", "ledger_accounts"}
    for name, (read, written) in rows.items():
        stored = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).count()
        assert read == written == stored
    with pytest.raises(AnalysisException):
        ledger_load(spark, small_dir, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "bank_transactions.parquet")).count()
    assert stored == rows["bank_transactions"][1], "a load into a used folder leaves its tables as they were"


def test_ledger_load_stops_on_a_schema_mismatch(spark, small_dir, scratch):
    source = posixpath.join(scratch, "source")
    for name in ("accounts", "ledger_accounts"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(
            posixpath.join(source, f"{name}.parquet")
        )
    retyped = spark.read.parquet(os.path.join(small_dir, "bank_transactions.parquet")).withColumn(
        "amount_dc", F.col("amount_dc").cast("double")
    )
    retyped.write.parquet(posixpath.join(source, "bank_transactions.parquet"))
    target = posixpath.join(scratch, "target")
    with pytest.raises(SchemaMismatch, match="amount_dc"):
        ledger_load(spark, source, target)
    assert not os.path.exists(target)

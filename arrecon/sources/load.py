"""Load the three ledger extracts into typed tables.

Every extract is checked against its declared schema before anything is
written, so a renamed or retyped column stops the load with nothing
changed.  Tables are written only into a folder that does not exist yet:
a load never replaces or appends to tables already there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrecon.sources.scan import scan_source, table_path
from arrecon.sources.schemas import LEDGER_SCHEMAS

LOAD_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)


def load_tables(spark: SparkSession, source_dir: str, target: Callable[[str], str]) -> DataFrame:
    """Check, copy and count the ledger extracts of ``source_dir``; ``target`` gives each table's new folder.

    Returns one row per table with the rows read, counted while the write
    streams through them, and the rows found in the written table.  Rows
    pass unchanged, repeats included.
    """
    frames = {
        name: scan_source(spark, table_path(source_dir, name), declared, name)
        for name, declared in LEDGER_SCHEMAS.items()
    }
    counts = []
    for name, df in frames.items():
        seen = Observation(f"load_{name}")
        rows = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("errorifexists").parquet(target(name))
        counts.append((name.lower(), seen.get["rows"], spark.read.parquet(target(name)).count()))
    return spark.createDataFrame(counts, LOAD_RESULT_SCHEMA)


def ledger_load(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load the extracts into ``target_dir``; a table already present there stops the load with an error."""
    return load_tables(spark, source_dir, lambda name: table_path(target_dir, name))

"""Where jobs keep their working tables.

Jobs that cut lineage or keep state (stream checkpoints, merged ledger
tables) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session and never
invented here: a machine-local folder would not survive the loss of the
executor that wrote it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when it is unset."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable working folder for ``job`` over ``inputs``.

    The same job over the same inputs gets the same folder, so a restarted
    run resumes from its own checkpoint instead of starting over.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return posixpath.join(work_root(spark), "arrecon", job, digest)


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of ``job`` over ``inputs``, below its stable job folder.

    Runs never share a folder, so no run replaces another's tables; the name
    starts with the UTC start time, so runs list in order.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return posixpath.join(job_dir(spark, job, *inputs), f"run={stamp}-{uuid.uuid4().hex[:12]}")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared checkpoint folder and read it back.

    Cuts the lineage, so later jobs neither recompute it nor depend on the executors that made
    it, and tells the optimizer the table's true size.  Every call writes a new folder.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

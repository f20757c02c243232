"""Session-level helpers: where jobs keep their state and intermediate tables.

Jobs never invent a machine-local folder.  Streaming checkpoints, sink tables
and lineage cuts live under the shared folder named by ``spark.checkpoint.dir``.
Only when that setting is absent *and* Spark runs in local mode (tests, a
laptop) do we create a private temporary folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, created for local sessions only."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder"
        )
    local = tempfile.mkdtemp(prefix="eventide-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of one job under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/eventide/{name}/{uuid.uuid4().hex}"
    if "://" not in base or base.startswith("file:"):
        os.makedirs(_strip_scheme(path), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return a read of it.

    Used after iterative steps, so a lost executor reads again instead of
    replaying the whole loop.  Unlike after ``checkpoint()``, Spark plans the next
    step with the true size of the table.
    """
    path = f"{new_run_dir(df.sparkSession, 'steps')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Intermediate tables in the cluster's shared folder, sizes of Arrow batches, fresh column names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide.session import shared_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return a read of it.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The tables belong to the run; the cluster empties ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python in batches of ``size`` from now on.

    Spark's own bound is 64 MB, of which the executor and each Python worker
    hold several copies.  A size that the session has set already stays.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, size)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

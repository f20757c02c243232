"""Values carried from one micro-batch to the next, and partial-result logs.

Order-dependent operators on a stream need a little state that is not keyed:
the largest event time seen so far, how many tokens came before, the last
rows of an unfinished count window.  ``BatchCarry`` keeps it as one small
row per micro-batch in the shared folder.  Batch ``k`` reads the row of the
latest batch before ``k`` and writes its own row as batch ``k``, so a
retried batch reads the same seed and rewrites the same row.

``PartialLog`` stores per-batch partial aggregates (also one partition per
batch, replaced on retry); the result is their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.tables import overwrite_partitions


class BatchCarry:
    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema

    def read(self, spark: SparkSession, batch_id: int) -> dict | None:
        from pyspark.errors import AnalysisException

        try:
            rows = spark.read.schema(self.schema + ", batch_id BIGINT").parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise
        last = rows.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return last[0].asDict() if last else None

    def write(self, spark: SparkSession, batch_id: int, values: dict) -> None:
        row = spark.createDataFrame([values], self.schema).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite_partitions(row.coalesce(1), self.path, ["batch_id"])


class PartialLog:
    """Per-batch partial aggregates whose sum is the result."""

    def __init__(self, path: str, keys: list[str], measures: list[str]):
        self.path = path
        self.keys = keys
        self.measures = measures

    def write(self, partial: DataFrame, batch_id: int) -> None:
        overwrite_partitions(partial.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.path, ["batch_id"])

    def total(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path)
        return rows.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])

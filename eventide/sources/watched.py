"""Files that are edited while a stream runs.

Spark's file streams read each file once.  ``WatchedTable`` looks at a folder
again for every micro-batch, compares when each file was written and how long it
is with what it knew, and reads the lines that new and edited files have more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.tables import overwrite_partitions

FILES = "file STRING, written TIMESTAMP, length BIGINT"


class WatchedTable:
    """All lines that the Parquet files at ``path`` have had so far, by micro-batch.

    ``path`` may be a pattern.  What a batch found is kept in the folder ``run``,
    so a retried batch sees the same lines, whatever was edited meanwhile.  Lines
    that go from a file stay known.
    """

    def __init__(self, path: str, schema: str, run: str):
        self.path, self.schema, self.run = path, schema, run

    def _kept(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = f"{self.run}/{name}"
        spark.createDataFrame([], f"{schema}, batch_id BIGINT").write.mode("ignore").partitionBy("batch_id").parquet(path)
        return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)

    def poll(self, spark: SparkSession, batch_id: int) -> None:
        """Look for new and edited files, unless this batch has done so already."""
        known = self._kept(spark, "files", FILES)
        if not known.where(F.col("batch_id") == batch_id).isEmpty():
            return
        # Only the names, times and lengths are read, not the content.
        now = spark.read.format("binaryFile").load(self.path).select(F.col("path").alias("file"), F.col("modificationTime").alias("written"), "length")
        before = known.where(F.col("batch_id") < batch_id).where("file IS NOT NULL")
        last = before.groupBy("file").agg(F.max_by(F.struct("written", "length"), "batch_id").alias("was"))
        changed = now.join(last, "file", "left").where(~F.col("was").eqNullSafe(F.struct("written", "length"))).select(now.columns).collect()
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        if changed:  # a row a file
            lines = spark.read.schema(self.schema).parquet(*[r.file for r in changed]).select("*", F.col("_metadata.file_path").alias("file"))
            earlier = self._kept(spark, "lines", f"{self.schema}, file STRING").where(F.col("batch_id") < batch_id).drop("batch_id")
            overwrite_partitions(lines.exceptAll(earlier).select("*", number), f"{self.run}/lines", ["batch_id"])
        # Written last, so that a poll which broke off is done again; a null row says that nothing changed.
        rows = spark.createDataFrame([tuple(r) for r in changed] or [(None, None, None)], FILES)
        overwrite_partitions(rows.select("*", number), f"{self.run}/files", ["batch_id"])

    def lines(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All lines known to a batch; ``batch_id`` says which batch met them first."""
        return self._kept(spark, "lines", f"{self.schema}, file STRING").where(F.col("batch_id") <= batch_id).drop("file")

"""Parquet tables written idempotently, by batch or by source.

A rerun of the same batch or source replaces exactly the partitions it wrote
before (dynamic partition overwrite), so retries and restarts never
duplicate rows and never touch other batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def ddl(df: DataFrame) -> str:
    """The columns of ``df`` as a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


class Outputs:
    """Several outputs of one stream, each a table in a folder of its own.

    One job writes a micro-batch to all of them, and only then the batch counts
    for readers.  So they see all outputs of a batch or none, and a retried batch
    replaces its own rows in each.
    """

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path, schema

    def write(self, batch: DataFrame, output: Column, batch_id: int) -> None:
        """Write every row to the output that ``output`` names."""
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        overwrite_partitions(batch.withColumn("output", output).select("*", number), f"{self.path}/rows", ["output", "batch_id"])
        batch.sparkSession.range(1).select(number).coalesce(1).write.mode("append").parquet(f"{self.path}/done")

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """The rows of one output from all batches that are complete."""
        last = spark.read.schema("batch_id BIGINT").parquet(f"{self.path}/done").agg(F.max("batch_id")).first()[0]
        rows = spark.read.schema(f"{self.schema}, output STRING, batch_id BIGINT").parquet(f"{self.path}/rows")
        return rows.where((F.col("output") == output) & (F.col("batch_id") <= last)).drop("output", "batch_id")


class KeyedTable:
    """A table with one current row per key, updated by upserts.

    Each upsert batch is written to its own partition; writing a batch again
    replaces that partition, so a retried micro-batch leaves the same table.  The
    current row of a key is the one from its latest batch (then the largest
    ``order`` within a batch).  Nothing is ever deleted.

    Every ``MERGED`` batches are merged into a partition of the next level, as many
    of those into one of the level above, and so on.  A reader takes the highest
    levels first and then only what is newer, so it reads few partitions however
    many batches there were.  Merged batches stay: a reader may still be using them.
    """

    MERGED = 16

    def __init__(self, path: str, keys: Sequence[str], order: str | None = None):
        self.path = path
        self.keys = list(keys)
        self.order = order

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch; all earlier ones must be complete, as they may be merged now."""
        self._merge(df.sparkSession, batch_id)
        self.upsert_all(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def upsert_all(self, df: DataFrame) -> None:
        """Write several batches at once, told apart by ``batch_id``."""
        self._write(df, 0)

    def batch(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The rows that one batch wrote."""
        return self._read(spark, [(0, b) for b in self._parts(spark, 0) if b == batch_id], schema).drop("batch_id")

    def current(self, spark: SparkSession, schema: str | None = None, before: int | None = None) -> DataFrame:
        """The current row of every key; a table that may be empty needs ``schema``.

        ``before`` leaves out that batch and later ones.
        """
        return self._latest(self._read(spark, self.parts(spark, before), schema)).drop("batch_id")

    def parts(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, int]]:
        """Level and last batch of the partitions that hold all current rows."""
        levels = []
        while found := self._parts(spark, len(levels)):
            levels.append(found)
        parts, upto = [], None
        for level in reversed(range(len(levels))):
            new = [b for b in levels[level] if (upto is None or b > upto) and (before is None or b < before)]
            parts += [(level, b) for b in new]
            upto = new[-1] if new else upto
        return parts

    def _parts(self, spark: SparkSession, level: int) -> list[int]:
        """Last batches of a level's partitions, in order; a partition appears when it is complete."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/level={level}")
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))

    def _read(self, spark: SparkSession, parts: list[tuple[int, int]], schema: str | None) -> DataFrame:
        if not parts:
            if not schema:
                raise ValueError("a table without batches needs a schema")
            return spark.createDataFrame([], f"{schema}, batch_id BIGINT")
        reader = spark.read.option("basePath", self.path)
        if schema:
            reader = reader.schema(f"{schema}, level INT, batch_id BIGINT")
        return reader.parquet(*[f"{self.path}/level={level}/batch_id={b}" for level, b in parts]).drop("level")

    def _write(self, df: DataFrame, level: int) -> None:
        overwrite_partitions(df.withColumn("level", F.lit(level)), self.path, ["level", "batch_id"])

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        order = F.struct("batch_id", F.col(self.order)) if self.order else F.col("batch_id")
        g = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), order).alias("_ev_v"))
        return g.select(*self.keys, *[F.col(f"_ev_v.{v}").alias(v) for v in values])

    def _merge(self, spark: SparkSession, before: int) -> None:
        level = 0
        while True:
            merged = self._parts(spark, level + 1)
            new = [b for b in self._parts(spark, level) if b < before and (not merged or b > merged[-1])]
            if len(new) < self.MERGED:
                return
            rows = self._latest(self._read(spark, [(level, b) for b in new], None))
            self._write(rows.withColumn("batch_id", F.lit(new[-1]).cast("bigint")), level + 1)
            level += 1

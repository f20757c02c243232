"""File, literal and line-stream sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Bounded scan of text files: one row per line in column ``value``."""
    return spark.read.text(path)


def watch_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Unbounded scan of a folder: lines of every new file, each file once.

    Pair with a processing-time trigger (``runner.start(..., interval=...)``)
    to poll the folder on an interval.  A file edited in place is not read
    again; land changed content as a new file.
    """
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def line_stream(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Unbounded text lines from any streaming source, as column ``value``.

    ``fmt`` is e.g. ``"text"`` (a landing folder), ``"kafka"`` or
    ``"socket"``; options pass through.
    """
    df = spark.readStream.format(fmt).options(**options).load()
    if fmt == "kafka":
        return df.selectExpr("CAST(value AS STRING) AS value")
    return df


def from_rows(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """Longs from ``first`` to ``last``, both ends included, in column ``value``."""
    return spark.range(first, last + 1, 1, partitions).withColumnRenamed("id", "value")


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False) -> DataFrame:
    """Delimited text with a declared schema (nothing inferred)."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)

"""Input preparation shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import java_trim
from eventide.operators import ordered
from eventide.sources.tables import load


def distinct_passes(spark: SparkSession, data_dir: str, keep: Column | None = None) -> DataFrame:
    """Vehicle passes with replayed copies removed.

    A replay re-delivers records as exact copies with the same ``seq``, so one
    row per ``seq`` is the record.  The shuffle is on ``seq``, which is evenly
    spread whatever the skew of monitors or cars.  Copies have equal values, so
    ``keep`` filters before the shuffle, down to the file scan.
    """
    passes = load(spark, data_dir, "car_passes")
    return (passes if keep is None else passes.where(keep)).dropDuplicates(["seq"])


def seq_width(spark: SparkSession, data_dir: str, table: str) -> int:
    """Width of the ranges that split ``seq``, found from that column of the stored table alone."""
    return ordered.bucket_width(load(spark, data_dir, table), "seq")


def trimmed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records without white space around text fields, as the line parser does."""
    calls = load(spark, data_dir, "station_calls")
    return calls.select(
        java_trim("sid").alias("sid"),
        java_trim("call_out").alias("call_out"),
        java_trim("call_in").alias("call_in"),
        java_trim("call_type").alias("call_type"),
        "call_time",
        "duration",
    )

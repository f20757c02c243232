"""Connector jobs: a custom partitioned source, the flow topic, console output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.camera import camera_lines_to_records
from eventide.plans.words import number_side_output
from eventide.sinks.text import print_sink
from eventide.sources import custom
from eventide.sources.tables import SCHEMAS, table_path
from eventide.sources.topic import COLUMNS, Offsets, topic_table


def custom_source_read(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Socket lines read through the partitioned, replayable custom source."""
    custom.register(spark)
    return (
        spark.read.format("seq_table")
        .option("path", table_path(data_dir, "word_lines"))
        .option("schema", SCHEMAS["word_lines"])
        .option("partitions", partitions)
        .load()
    )


CUSTOM_SOURCE_READ_SQL = "SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at, line FROM word_lines"


def flow_topic_read(spark: SparkSession, data_dir: str, servers: str | None = None, start: Offsets = "earliest", end: Offsets = "latest") -> DataFrame:
    """The flow records as text pairs, the monitor as key, with partition, offset and time.

    With ``servers`` they are read from the Kafka topic ``flow`` between two
    offsets of each partition.  Without, they are those that
    ``camera_lines_to_records`` would publish, which have no place in a topic yet.
    """
    if servers:
        return topic_table(spark, "flow", servers, start, end)
    records = camera_lines_to_records(spark, data_dir)
    unpublished = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split(" ") for c in COLUMNS.split(", ")[2:])]
    return records.select(F.split_part("value", F.lit("\t"), F.lit(1)).alias("key"), "value", *unpublished)


def labelled_console_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and side outputs of the number router rendered as labelled lines.

    On a stream ``print_sink`` returns a console writer; on a table it
    returns the lines it would print.
    """
    routed = number_side_output(spark, data_dir)
    main = print_sink(routed.where(F.col("out") == "main").select("seq", "line"), "main")
    side = print_sink(routed.where(F.col("out") == "side").select("seq", "line"), "side")
    return main.withColumn("output", F.lit("main")).unionByName(side.withColumn("output", F.lit("side")))

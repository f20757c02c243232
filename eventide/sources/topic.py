"""Kafka topics as streams and as tables, with offsets by partition.

A record is known by its partition and offset.  A stream keeps in its checkpoint
where it stopped; a job that reads tables keeps ``next_offsets`` itself and hands
them to its next run as ``start``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where to begin or to end: ``earliest``, ``latest``, or an offset for each partition.
Offsets = str | Mapping[int, int]
COLUMNS = "key STRING, value STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def offsets_option(topic: str, offsets: Offsets) -> str:
    """Offsets as Spark's Kafka source takes them."""
    return offsets if isinstance(offsets, str) else json.dumps({topic: {str(p): o for p, o in sorted(offsets.items())}})


def topic_stream(spark: SparkSession, topic: str, servers: str, start: Offsets = "latest", group: str | None = None) -> DataFrame:
    """Unbounded text pairs of a topic with their partition, offset and time.

    ``start`` counts for the first run only; later ones go on from the
    checkpoint.  ``group`` names the consumer group towards the brokers.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if group:
        reader = reader.option("kafka.group.id", group)
    return text_pairs(reader.option("startingOffsets", offsets_option(topic, start)).load())


def topic_table(spark: SparkSession, topic: str, servers: str, start: Offsets = "earliest", end: Offsets = "latest") -> DataFrame:
    """The text pairs of a topic from ``start`` on and before ``end``."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", offsets_option(topic, start)).option("endingOffsets", offsets_option(topic, end))
    return text_pairs(reader.load())


def text_pairs(records: DataFrame) -> DataFrame:
    """Key and value as text; a null key stays null."""
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"), "partition", "offset", "timestamp")


def next_offsets(records: DataFrame, before: Mapping[int, int] | None = None) -> dict[int, int]:
    """The offset after the last record of each partition, for the next read.

    Partitions without a record keep their offset of ``before``.
    """
    ends = records.groupBy("partition").agg(F.max("offset").alias("last")).collect()  # a row a partition
    return {**(before or {}), **{r.partition: max(r.last + 1, (before or {}).get(r.partition, 0)) for r in ends}}


def not_before(offsets: Mapping[int, int]) -> Column:
    """Whether a record is new to a reader that has come to ``offsets``; new partitions are new from 0."""
    if not offsets:
        return F.lit(True)
    known = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])
    return F.col("offset") >= F.coalesce(F.try_element_at(known, F.col("partition")), F.lit(0))

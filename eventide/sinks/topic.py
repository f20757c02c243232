"""Publishing to Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def messages(rows: DataFrame) -> DataFrame:
    """The ``key`` and ``value`` of every row as a topic stores them; rows without a key have none."""
    key = F.col("key") if "key" in rows.columns else F.lit(None).cast("string")
    return rows.select(key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(rows: DataFrame, topic: str, servers: str) -> None:
    """Send every row to ``topic``.  A repeated job sends them again."""
    messages(rows).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def kafka_sink(rows: DataFrame, topic: str, servers: str) -> DataStreamWriter:
    """Stream writer that sends to ``topic``.

    A replayed micro-batch may publish again, so values should be absolute, such
    as totals, which makes repeats harmless.
    """
    return messages(rows).writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)

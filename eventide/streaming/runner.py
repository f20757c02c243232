"""Start streaming queries with durable checkpoints and run them to the end.

Every query gets a checkpoint folder under the shared checkpoint directory,
so a restarted query resumes from its offsets and state: no input is lost
or counted twice.  ``availableNow`` processes all input present at start (in
as many micro-batches as the source limits allow) and then stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: The time of the row that ends an input, in seconds: the year 2200, after every timer.
END = 7_258_118_400
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk; needed for
    ``transformWithStateInPandas``), unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``interval`` sets a polling trigger."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    return w.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query over all available input, then stop; re-raise its failure."""
    q = start(writer, checkpoint, available_now=True)
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    err = q.exception()
    if err is not None:
        raise RuntimeError(str(err))


def with_end(rows: DataFrame, folder: str) -> DataFrame:
    """A stream and, once ``run_timers`` has written it to ``folder``, a last row at ``END``.

    It moves the watermark past every timer.  Rows are joined before the
    watermark is set, so there is only one.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(folder)
    return rows.unionByName(spark.readStream.schema(rows.schema).parquet(folder))


def before_end(time: str) -> Column:
    """Whether a row is one of the input, not its end.

    The condition names the time column, so Spark doesn't test it before the
    watermark has seen the row.
    """
    return F.col(time) < F.timestamp_seconds(F.lit(END))


def run_timers(writer: DataStreamWriter, checkpoint: str, rows: DataFrame, time: str, folder: str, finish: bool) -> None:
    """Run a query over all input; ``finish`` then ends the input, so that all timers fire.

    ``rows`` and ``folder`` are those of ``with_end``; ``time`` is the column that
    the watermark comes from, a timestamp or seconds.  An ended input takes no
    more rows: they would all be late.
    """
    use_rocksdb_state(rows.sparkSession)
    run_to_end(writer, checkpoint)
    if finish:
        last = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema}
        last[time] = F.timestamp_seconds(F.lit(END)).cast(rows.schema[time].dataType).alias(time)
        rows.sparkSession.range(1).select(*last.values()).write.mode("append").parquet(folder)
        run_to_end(writer, checkpoint)

import pytest
from pyspark.sql import functions as F

from eventide.streaming.process import GROUPS, keyed_process
from eventide.streaming.runner import run_to_end, start


class Visits:
    """Counts a key's rows until none came for 10 seconds; every third row goes to an output of its own."""

    state = "rows BIGINT, last BIGINT"

    def on_row(self, context, row):
        rows, last = context.state or (0, None)
        if last is not None:
            context.delete_timer(last + 10_000)
        context.state = rows + 1, row["t"]
        context.set_timer(row["t"] + 10_000)
        if (rows + 1) % 3 == 0:
            context.emit(row["t"], rows + 1, output="thirds")

    def on_timer(self, context, time):
        context.emit(time, context.state[0])
        context.state = None


@pytest.mark.parametrize("files", [1, 4])
def test_rows_and_timers_come_in_order_of_time(spark, tmp_path, files):
    times = [("a", s) for s in (0, 4, 9, 18, 28, 29, 60)] + [("b", s) for s in (1, 50)] + [(None, 30)] + [("end", 10_000), ("end", 10_001)]
    times.sort(key=lambda r: r[1])
    for i in range(files):
        part = times[i * len(times) // files : (i + 1) * len(times) // files]
        rows = spark.createDataFrame([(k, (s + 100) * 1000) for k, s in part], "k string, t long")
        rows.coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    stream = spark.readStream.schema("k string, t long").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    stream = stream.withColumn("ts", F.timestamp_millis("t")).withWatermark("ts", "0 seconds")
    out = keyed_process(stream, "k", "t", [], Visits(), "at BIGINT, n BIGINT")
    found = f"{tmp_path}/out"
    run_to_end(out.writeStream.foreachBatch(lambda b, i: b.write.mode("append").parquet(found)), f"{tmp_path}/checkpoint")
    got = spark.read.parquet(found).where("k IS NULL OR k <> 'end'").collect()
    assert sorted((r.k or "", r.output, r["at"] // 1000 - 100, r.n) for r in got) == [
        ("", "main", 40, 1),
        ("a", "main", 28, 4), ("a", "main", 39, 2), ("a", "main", 70, 1), ("a", "thirds", 9, 3),
        ("b", "main", 11, 1), ("b", "main", 60, 1),
    ]


@pytest.mark.parametrize("kind", ["bigint", "date", "timestamp"])
def test_keys_share_timers_of_spark(spark, tmp_path, kind):
    """Every key waits in one batch and is found again in the next, with fewer timers than keys."""
    keys, end = 3 * GROUPS, 10_000_000
    key = {"bigint": "id", "date": "date_add(DATE '2020-01-01', int(id))", "timestamp": "timestamp_seconds(id)"}[kind]
    spark.range(keys).selectExpr(f"{key} AS k", "1000L AS t").coalesce(1).write.parquet(f"{tmp_path}/in/0")
    last = f"if(id < {keys}, 5000L, {end}L) AS t"
    spark.range(keys + 1).selectExpr(f"{key} AS k", last).coalesce(1).write.parquet(f"{tmp_path}/in/1")
    stream = spark.readStream.schema(f"k {kind}, t bigint").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    stream = stream.withColumn("ts", F.timestamp_millis("t")).withWatermark("ts", "0 seconds")
    out = keyed_process(stream, "k", "t", [], Visits(), "at BIGINT, n BIGINT")
    found = f"{tmp_path}/out"
    query = start(out.writeStream.foreachBatch(lambda b, i: b.write.mode("append").parquet(found)), f"{tmp_path}/checkpoint")
    query.awaitTermination()
    timers = [p.stateOperators[0].customMetrics["numRegisteredTimers"] for p in query.recentProgress if p.stateOperators]
    assert 0 < max(timers) <= GROUPS
    got = spark.read.parquet(found)
    assert got.select("k").distinct().count() == keys
    assert [tuple(r) for r in got.groupBy("output", "at", "n").count().collect()] == [("main", 15_000, 2, keys)]

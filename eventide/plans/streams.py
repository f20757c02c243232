"""Streaming jobs: running totals into tables, stores and topics; file ingest.

Each job reads its table folder as a stream of files, runs to the end of the
available input (``availableNow``) with a durable checkpoint, and returns
what its sink holds afterwards.  Sinks are idempotent per micro-batch, so a
retried batch or a restarted query leaves the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.functions.time import epoch_millis
from eventide.operators import joins, ordered
from eventide.operators.rows import number_route
from eventide.plans import camera
from eventide.plans.lookups import NOT_FOUND_NAME
from eventide.plans.words import word_tokens
from eventide.session import new_run_dir
from eventide.sinks import jdbc, kv, tables, text, topic
from eventide.sources.tables import SCHEMAS, stream
from eventide.sources.topic import topic_stream
from eventide.sources.watched import WatchedTable
from eventide.streaming.process import keyed_process
from eventide.streaming.processors import CountFirstSeen, DelayedAlert, FirstSeen, FollowedOrTimeout, RunningCount
from eventide.streaming.runner import before_end, run_timers, run_to_end, start, use_rocksdb_state, with_end

#: Opens a connection to a database or store, once in every task.
Connect = Callable[[], object]
#: Offsets whose seen ranges make up one row of state.
BLOCK = 1 << 16
#: A ``seq`` before that of any line.
BEFORE_ALL = -(1 << 62)


def monitor_totals_stream(records: DataFrame) -> DataFrame:
    """Running number of distinct records per monitor.

    ``records`` has ``monitor_id``, and ``partition`` and ``offset`` that say
    where a record lies in its feed; a replayed record has the same.  The state
    is one row of seen ranges for every ``BLOCK`` offsets, so it stays small
    whatever the replays and their distance.
    """
    use_rocksdb_state(records.sparkSession)
    some = records.where(F.col("monitor_id").isNotNull()).select("partition", F.expr(f"offset div {BLOCK}").alias("block"), "offset", "monitor_id")
    new = some.groupBy("partition", "block").transformWithStateInPandas(
        statefulProcessor=CountFirstSeen("offset", ["monitor_id"]), outputStructType="monitor_id STRING, new BIGINT", outputMode="Update", timeMode="None"
    )
    return new.groupBy("monitor_id").agg(F.sum("new").alias("flow"))


def once(records: DataFrame, number: str) -> DataFrame:
    """Every record of a stream the first time that it comes, known by its number."""
    use_rocksdb_state(records.sparkSession)
    blocks = records.withColumn("block", F.expr(f"{number} div {BLOCK}")).groupBy("block")
    return blocks.transformWithStateInPandas(
        statefulProcessor=FirstSeen(number, records.columns), outputStructType=records.schema, outputMode="Append", timeMode="None"
    )


def pass_records(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, servers: str | None = None) -> DataFrame:
    """Monitor and place of every record of the pass feed.

    With ``servers`` the feed is the Kafka topic ``flow``, whose records begin
    with the monitor; otherwise it is the table of passes, numbered by ``seq``.
    """
    if servers:
        flow = topic_stream(spark, "flow", servers, start="earliest")
        return flow.select(F.split_part("value", F.lit("\t"), F.lit(1)).alias("monitor_id"), "partition", "offset")
    passes = stream(spark, data_dir, "car_passes", files_per_batch)
    return passes.select("monitor_id", F.lit(0).alias("partition"), F.col("seq").alias("offset"))


def _run_keyed(
    spark: SparkSession, totals: DataFrame, name: str, keys: list[str], send: Callable[[DataFrame], None] | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Keep the newest total of every key in a table and return it.

    ``send`` also gets the changed totals of each micro-batch, read back from
    the table so that the batch is computed once.  A job that is called again
    with the same ``run_dir`` goes on where it stopped.
    """
    run = run_dir or new_run_dir(spark, name)
    table = tables.KeyedTable(f"{run}/table", keys)
    schema = tables.ddl(totals)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
        if send:
            send(table.batch(batch.sparkSession, batch_id, schema))

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(write), f"{run}/checkpoint")
    return table.current(spark, schema)


def monitor_running_flow(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, servers: str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Current total passes per monitor; ``servers`` as in ``pass_records``.

    Started again with the same ``run_dir``, it reads on and counts nothing twice.
    """
    totals = monitor_totals_stream(pass_records(spark, data_dir, files_per_batch, servers))
    return _run_keyed(spark, totals, "monitor_running_flow", ["monitor_id"], run_dir=run_dir).select("monitor_id", "flow")


MONITOR_RUNNING_FLOW_SQL = """
SELECT monitor_id, count(DISTINCT seq) AS flow FROM car_passes WHERE monitor_id IS NOT NULL GROUP BY 1
"""


def _upsert_into(connect: Connect | None, table: str, keys: list[str], style: str) -> Callable[[DataFrame], None] | None:
    return connect and (lambda rows: jdbc.jdbc_upsert(rows, connect, table, keys, style))


def monitor_flow_upsert(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, connect: Connect | None = None, style: str = "%s",
    run_dir: str | None = None,
) -> DataFrame:
    """Table of total passes per monitor kept current by upsert per micro-batch.

    ``connect`` opens a DB-API connection to the database whose table
    ``monitor_flow`` is kept current too; ``style`` is its parameter mark.
    """
    totals = monitor_totals_stream(pass_records(spark, data_dir, files_per_batch))
    send = _upsert_into(connect, "monitor_flow", ["monitor_id"], style)
    return _run_keyed(spark, totals, "monitor_flow_upsert", ["monitor_id"], send, run_dir).select("monitor_id", "flow")


def word_totals_stream(lines: DataFrame, drop: str | None = None) -> DataFrame:
    """Running total per token of a line stream (optionally without one token)."""
    t = word_tokens(lines).select("word")
    if drop is not None:
        t = t.where(F.col("word") != drop)
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_total_upsert(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, connect: Connect | None = None, style: str = "%s",
    run_dir: str | None = None,
) -> DataFrame:
    """Running word totals upserted into a table keyed by word.

    ``connect`` and ``style`` as in ``monitor_flow_upsert``; the database table
    is ``word_totals``.
    """
    totals = word_totals_stream(stream(spark, data_dir, "word_lines", files_per_batch))
    send = _upsert_into(connect, "word_totals", ["word"], style)
    return _run_keyed(spark, totals, "word_total_upsert", ["word"], send, run_dir).select("word", "count")


def resumable_word_count(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None
) -> DataFrame:
    """Word totals without the token 'asd' that survive stop and restart.

    State lives in the checkpoint under ``run_dir``; starting again with the
    same ``run_dir`` resumes where the previous run stopped.
    """
    run = run_dir or new_run_dir(spark, "resumable_word_count")
    totals = word_totals_stream(stream(spark, data_dir, "word_lines", files_per_batch), drop="asd")
    table = tables.KeyedTable(f"{run}/table", ["word"])
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda b, i: table.upsert(b, i))
    run_to_end(writer, f"{run}/checkpoint")
    return table.current(spark, tables.ddl(totals)).select("word", "count")


def _word_values(spark: SparkSession, data_dir: str, files_per_batch: int | None, key: str) -> DataFrame:
    """Running word counts as text, the word in a column named ``key``."""
    totals = word_totals_stream(stream(spark, data_dir, "word_lines", files_per_batch))
    return totals.select(F.col("word").alias(key), F.col("count").cast("string").alias("value"))


def word_count_to_topic(
    spark: SparkSession, data_dir: str, servers: str | None = None, files_per_batch: int | None = None, run_dir: str | None = None
) -> DataFrame:
    """Publish running word counts (key = word, value = count as text).

    With ``servers`` the messages go to the Kafka topic ``word_counts``.
    Returns the last message of every key.
    """
    send = servers and (lambda rows: topic.publish(rows, "word_counts", servers))
    messages = _word_values(spark, data_dir, files_per_batch, "key")
    return _run_keyed(spark, messages, "word_count_to_topic", ["key"], send, run_dir)


def word_count_hash_sink(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, connect: Connect | None = None, run_dir: str | None = None
) -> DataFrame:
    """Running word counts in the hash 'wc': field = word, value = count.

    ``connect`` opens a store client (``kv.redis_connection``).  Returns the
    newest value of every field, also without a store.
    """
    send = connect and (lambda rows: kv.hash_sink(rows, "wc", "field", "value", connect))
    return _run_keyed(spark, _word_values(spark, data_dir, files_per_batch, "field"), "word_count_hash_sink", ["field"], send, run_dir)


def word_count_kv_sink(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, connect: Connect | None = None, run_dir: str | None = None
) -> DataFrame:
    """Running word counts as plain keys of a store.

    ``connect`` opens a store client, for instance
    ``kv.redis_connection(host, db=3)``.  Returns the newest value of every key,
    also without a store.
    """
    send = connect and (lambda rows: kv.kv_sink(rows, "key", "value", connect))
    return _run_keyed(spark, _word_values(spark, data_dir, files_per_batch, "key"), "word_count_kv_sink", ["key"], send, run_dir)


def pass_dedup_ingest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Land the pass feed exactly once in a table partitioned by event day.

    Each micro-batch drops copies within itself, anti-joins against every
    row already landed (read only for the batch's days, by partition
    pruning) and appends the rest.  A write job commits all its files or
    none, so a retried batch, a restart, or a re-read of old input under a
    new checkpoint adds nothing twice and loses nothing.
    """
    run = run_dir or new_run_dir(spark, "pass_dedup_ingest")
    path = f"{run}/passes"
    columns = ["seq", "monitor_id", "camera_id", "car_id", "event_time", "speed", "road_id", "area_id", "arrival_time"]
    landed_schema = SCHEMAS["car_passes"] + ", day DATE"

    def merge(batch, batch_id):
        from eventide.functions.time import utc_day

        b = batch.dropDuplicates(["seq"]).withColumn("day", utc_day("event_time"))
        landed = _existing(batch.sparkSession, path, landed_schema)
        if landed is not None:
            days = [r.day for r in b.select("day").distinct().collect()]
            b = b.join(landed.where(F.col("day").isin(days)).select("seq"), "seq", "left_anti")
        b.select(*columns, "day").write.mode("append").partitionBy("day").parquet(path)

    run_to_end(stream(spark, data_dir, "car_passes", files_per_batch).writeStream.foreachBatch(merge), f"{run}/checkpoint")
    return spark.read.schema(landed_schema).parquet(path).select(*columns)


def _existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write (any file system)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


PASS_DEDUP_INGEST_SQL = """
SELECT DISTINCT ON (seq) seq, monitor_id, camera_id, car_id, event_time AT TIME ZONE 'UTC' AS event_time, speed,
       road_id, area_id, arrival_time AT TIME ZONE 'UTC' AS arrival_time
FROM car_passes
"""


def camera_folder_watch(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Ingest each new camera export file in the watched folder exactly once.

    The file source remembers processed files in its checkpoint; each
    micro-batch is validated and written under its own source partition, so
    a retried batch replaces itself.
    """
    run = run_dir or new_run_dir(spark, "camera_folder_watch")
    passes, quarantine = f"{run}/passes", f"{run}/quarantine"

    def land(batch, batch_id):
        camera.ingest(batch, passes, quarantine, f"batch-{batch_id}")

    run_to_end(stream(spark, data_dir, "camera_lines", files_per_batch).writeStream.foreachBatch(land), f"{run}/checkpoint")
    return spark.read.schema(camera.GOOD_SCHEMA + ", source STRING, day DATE").parquet(passes).select(*camera.GOOD_COLUMNS)


def rolling_line_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, max_bytes: int = text.MAX_BYTES, run_dir: str | None = None
) -> DataFrame:
    """Lines written to a folder per hour, read back from the files alone.

    Lines end at a line feed only, so a text that holds one comes back as
    several lines; all else in it, carriage returns included, stays.  Called again
    with the same ``run_dir``, the job adds the lines that are new.
    """
    run = run_dir or new_run_dir(spark, "rolling_line_files")
    lines = stream(spark, data_dir, "word_lines", files_per_batch)
    writer = text.rolling_files(lines, "line", "received_at", max_bytes).option("path", f"{run}/files")
    run_to_end(writer, f"{run}/checkpoint")
    return text.read_rolled(spark, f"{run}/files")


ROLLING_LINE_FILES_SQL = """
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket, unnest(string_split(line, chr(10))) AS line
FROM word_lines
"""


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Streaming running count per token: one row per token occurrence.

    The count of each word lives in keyed state; a micro-batch's tokens of a
    word are numbered in (seq, position) order after the stored count.
    """
    tokens = word_tokens(lines).select("seq", F.col("position").cast("int").alias("position"), "word")
    return tokens.groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningCount(["seq", "position"], ["seq", "position", "word", "count"]),
        outputStructType="seq BIGINT, position INT, word STRING, count BIGINT",
        outputMode="Append",
        timeMode="None",
    )


def running_word_count(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Running word count read as an unbounded stream, one row per token.

    A micro-batch numbers its tokens by (seq, position); the totals of the
    batches before it enter as one earlier row per word, so a frequent word is
    split over many tasks.  Both tables are written by batch, and a retried
    batch replaces its own rows.
    """
    run = run_dir or new_run_dir(spark, "running_word_count")
    counted = f"{run}/table"
    totals = tables.KeyedTable(f"{run}/totals", ["word"])
    columns, total = "seq BIGINT, position INT, word STRING, count BIGINT", "word STRING, total BIGINT"

    def count(batch: DataFrame, batch_id: int) -> None:
        tokens = word_tokens(batch).select("seq", F.col("position").cast("int").alias("position"), "word")
        tokens = tokens.withColumn("total", F.lit(None).cast("bigint"))
        if batch_id:
            known = totals.current(batch.sparkSession, total, before=batch_id)
            tokens = tokens.unionByName(known.withColumns({"seq": F.lit(BEFORE_ALL), "position": F.lit(-1)}))
        numbered = ordered.keyed_running_sum(tokens, ["word"], ["seq", "position"], {"count": F.coalesce("total", F.lit(1))})
        numbered = numbered.where("position >= 0").select("seq", "position", "word", "count", F.lit(batch_id).cast("bigint").alias("batch_id"))
        tables.overwrite_partitions(numbered, counted, ["batch_id"])
        new = batch.sparkSession.read.schema(f"{columns}, batch_id BIGINT").parquet(counted).where(F.col("batch_id") == batch_id)
        totals.upsert(new.groupBy("word").agg(F.max("count").alias("total")), batch_id)

    run_to_end(stream(spark, data_dir, "word_lines", files_per_batch).writeStream.foreachBatch(count), f"{run}/checkpoint")
    return spark.read.schema(f"{columns}, batch_id BIGINT").parquet(counted).drop("batch_id")


def overspeed_alert_stream(passes: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """Streaming overspeed alerts fired by event-time timers on arrival time."""
    p = passes.withWatermark("arrival_time", "0 seconds")
    fast = F.when(before_end("arrival_time") & (F.col("speed") > 100), F.col("car_id"))
    p = p.select(fast.alias("car_id"), "arrival_time", epoch_millis("arrival_time").alias("t_ms")).where("car_id IS NOT NULL")
    fired = p.groupBy("car_id").transformWithState(
        statefulProcessor=DelayedAlert("t_ms", delay_ms, "car_id"),
        outputStructType="car_id STRING, alert_ms BIGINT",
        outputMode="Append",
        timeMode="EventTime",
    )
    return fired.select("car_id", F.timestamp_millis("alert_ms").alias("alert_time"))


def overspeed_delayed_alert(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None, finish: bool = True
) -> DataFrame:
    """Alert each overspeeding car two seconds after the pass, by a timer of the car.

    Equal timers fire once.  ``finish`` ends the input, so that the last timers
    fire too; without it the job can be started again with the same ``run_dir``.
    """
    run = run_dir or new_run_dir(spark, "overspeed_delayed_alert")
    passes = stream(spark, data_dir, "car_passes", files_per_batch).select("car_id", "speed", "arrival_time")
    alerts = tables.Outputs(f"{run}/alerts", "car_id STRING, alert_time TIMESTAMP")
    writer = overspeed_alert_stream(with_end(passes, f"{run}/end")).writeStream.foreachBatch(lambda b, i: alerts.write(b, F.lit("alert"), i))
    run_timers(writer, f"{run}/checkpoint", passes, "arrival_time", f"{run}/end", finish)
    return alerts.read(spark, "alert")


def order_outcome_stream(orders: DataFrame, timeout: int = 900, delay: str = "0 seconds") -> DataFrame:
    """Streaming order outcomes; deadlines expire through event-time timers."""
    o = orders.withColumn("ts", F.timestamp_seconds("action_time")).withWatermark("ts", delay)
    kind = F.when(F.col("status") == "create", 0).when(F.col("status") == "pay", 1)
    o = o.select("oid", "ts", (F.col("action_time") * 1000).alias("t_ms"), F.when(before_end("ts"), kind).alias("k"))
    return keyed_process(
        o.where("k IS NOT NULL"), "oid", "t_ms", ["k"], FollowedOrTimeout(timeout), "msg STRING, create_time BIGINT, pay_time BIGINT"
    )


def order_outputs(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None, finish: bool = True,
    delay: str = "0 seconds",
) -> tuple[DataFrame, DataFrame]:
    """Orders paid within 15 minutes, and on an output of their own those that timed out.

    Every order waits for its payment with a timer.  Rows that come more than
    ``delay`` after a later one of an earlier batch are dropped.  ``finish`` as in
    ``overspeed_delayed_alert``.
    """
    run = run_dir or new_run_dir(spark, "order_payment_timeout")
    orders = stream(spark, data_dir, "order_log", files_per_batch)
    outputs = tables.Outputs(f"{run}/outcomes", "oid STRING, msg STRING, create_time BIGINT, pay_time BIGINT")
    outcomes = order_outcome_stream(with_end(orders, f"{run}/end"), delay=delay)
    writer = outcomes.writeStream.foreachBatch(lambda b, i: outputs.write(b, F.col("output"), i))
    run_timers(writer, f"{run}/checkpoint", orders, "action_time", f"{run}/end", finish)
    return outputs.read(spark, "main"), outputs.read(spark, "side")


def order_payment_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outputs of ``order_outputs`` together, told apart by ``msg``."""
    paid, timed_out = order_outputs(spark, data_dir)
    return paid.unionByName(timed_out)


def number_outputs(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Lines that are whole numbers above 100, and on an output of their own all others."""
    run = run_dir or new_run_dir(spark, "number_side_output")
    outputs = tables.Outputs(f"{run}/lines", "seq BIGINT, line STRING")
    lines = stream(spark, data_dir, "word_lines", files_per_batch).select("seq", "line")
    run_to_end(lines.writeStream.foreachBatch(lambda b, i: outputs.write(b, number_route("line", 100), i)), f"{run}/checkpoint")
    return outputs.read(spark, "main"), outputs.read(spark, "side")


def number_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outputs of ``number_outputs`` together, with the name of each line's output."""
    main, side = number_outputs(spark, data_dir)
    return main.withColumn("out", F.lit("main")).unionByName(side.withColumn("out", F.lit("side")))


def _owner_files(data_dir: str, run: str) -> WatchedTable:
    return WatchedTable(f"{data_dir.rstrip('/')}/car_owners*.parquet", SCHEMAS["car_owners"], f"{run}/owners")


def _first_passes(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    """Car and arrival (in microseconds) of each pass, without copies."""
    passes = stream(spark, data_dir, "car_passes", files_per_batch)
    return once(passes.select("seq", "car_id", F.unix_micros("arrival_time").alias("arrival")), "seq")


def _with_names(passes: DataFrame, owners: DataFrame) -> DataFrame:
    """Passes with the name that the latest owner line of the car gives by the time it arrives."""
    named = joins.asof_lookup(
        passes.withColumn("arrival_time", F.timestamp_micros("arrival")), owners, "car_id", "arrival_time", "snapshot_time", "name", "name",
        NOT_FOUND_NAME, update_order="batch_id", strictly_before=False,
    )
    return named.select("seq", "car_id", "name")


def owner_connected_lookup(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None
) -> DataFrame:
    """Passes connected with the watched owner files.

    A ``fact`` has the name that its car's latest owner line gives by the time it
    arrives; a ``load`` acknowledges a new line.  The files are looked at for
    every micro-batch, and an edited line counts for all passes after it.
    """
    run = run_dir or new_run_dir(spark, "owner_connected_lookup")
    owners = _owner_files(data_dir, run)

    def connect(batch: DataFrame, batch_id: int) -> None:
        owners.poll(batch.sparkSession, batch_id)
        known = owners.lines(batch.sparkSession, batch_id)
        facts = _with_names(batch, known).select(F.lit("fact").alias("kind"), F.col("seq").alias("ref"), "car_id", "name")
        new = known.where(F.col("batch_id") == batch_id)
        loads = new.select(F.lit("load").alias("kind"), F.lit(None).cast("bigint").alias("ref"), "car_id", "name")
        tables.overwrite_partitions(facts.unionByName(loads).withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{run}/table", ["batch_id"])

    run_to_end(_first_passes(spark, data_dir, files_per_batch).writeStream.foreachBatch(connect), f"{run}/checkpoint")
    return spark.read.schema("kind STRING, ref BIGINT, car_id STRING, name STRING, batch_id BIGINT").parquet(f"{run}/table").drop("batch_id")


def _naming(passes: DataFrame, data_dir: str, run: str) -> DataStreamWriter:
    """Writer that reloads the owners for each micro-batch and names the owner of each pass."""
    owners = _owner_files(data_dir, run)

    def name(batch: DataFrame, batch_id: int) -> None:
        owners.poll(batch.sparkSession, batch_id)
        named = _with_names(batch.where("seq IS NOT NULL"), owners.lines(batch.sparkSession, batch_id))
        tables.overwrite_partitions(named.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{run}/table", ["batch_id"])

    return passes.writeStream.foreachBatch(name)


def named_passes(spark: SparkSession, run: str) -> DataFrame:
    """What ``owner_refreshing_lookup`` or ``keep_naming`` has written to ``run``."""
    return spark.read.schema("seq BIGINT, car_id STRING, name STRING, batch_id BIGINT").parquet(f"{run}/table").drop("batch_id")


def owner_refreshing_lookup(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None
) -> DataFrame:
    """Passes with owner names from a dimension that is reloaded for every micro-batch.

    Reloads only add: a car that is no longer listed keeps its last name.
    """
    run = run_dir or new_run_dir(spark, "owner_refreshing_lookup")
    run_to_end(_naming(_first_passes(spark, data_dir, files_per_batch), data_dir, run), f"{run}/checkpoint")
    return named_passes(spark, run)


def keep_naming(spark: SparkSession, data_dir: str, run: str, every: str = "2 seconds") -> StreamingQuery:
    """``owner_refreshing_lookup`` as a query that runs on and reloads the owners ``every`` so often.

    A clock among its sources makes it reload while no passes arrive too.
    """
    passes = _first_passes(spark, data_dir, None)
    clock = spark.readStream.format("rate").load().select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in passes.schema])
    return start(_naming(passes.unionByName(clock), data_dir, run), f"{run}/checkpoint", available_now=False, interval=every)

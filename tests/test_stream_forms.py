"""Streaming forms against their batch jobs, with input split into files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.plans import event_time, lookups, words
from eventide.plans.words import word_tokens
from eventide.sources.tables import stream
from eventide.streaming import jobs
from eventide.streaming.runner import run_to_end, use_rocksdb_state
from tests.oracle import assert_same, normalized
from tests.test_streams import land


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])


def test_event_time_counts_stream(spark, odd, tmp_path):
    land(odd, str(tmp_path / "in"), "stamped_lines", 5, order="seq")
    lines = stream(spark, str(tmp_path / "in"), "stamped_lines", 1)
    writer, log = jobs.event_time_counts_writer(lines, str(tmp_path / "run"), 3000, 1)
    run_to_end(writer, str(tmp_path / "ck"))
    got = log.total(spark).select("window_start", "window_end", "word", "count")
    assert_same(got, event_time.EVENT_TIME_WORD_COUNT_SQL, odd)


def test_bounded_watermark_counts_stream(spark, odd, tmp_path):
    land(odd, str(tmp_path / "in"), "stamped_lines", 4, order="seq")
    lines = stream(spark, str(tmp_path / "in"), "stamped_lines", 1)
    writer, log = jobs.event_time_counts_writer(lines, str(tmp_path / "run"), 10000, 3000)
    run_to_end(writer, str(tmp_path / "ck"))
    got = log.total(spark).select("window_start", "window_end", "word", "count")
    assert_same(got, event_time.BOUNDED_WATERMARK_WORD_COUNT_SQL, odd)


def test_global_count_windows_stream(spark, odd, tmp_path):
    land(odd, str(tmp_path / "in"), "word_lines", 5, order="seq")
    tokens = word_tokens(stream(spark, str(tmp_path / "in"), "word_lines", 1)).select("seq", "position", "word")
    writer, path = jobs.global_count_windows_writer(tokens, str(tmp_path / "run"), 5, ["seq", "position"], "word")
    run_to_end(writer, str(tmp_path / "ck"))
    got = spark.read.parquet(path).select("window_no", "words", "count")
    assert_same(got, words.COUNT_WINDOW_ALL_CONCAT_SQL, odd)


def test_count_window_word_sum_and_changelog_stream(spark, odd, tmp_path):
    use_rocksdb_state(spark)
    land(odd, str(tmp_path / "in"), "word_lines", 3, order="seq")
    out = jobs.count_window_word_sum_stream(stream(spark, str(tmp_path / "in"), "word_lines", 1))
    run_to_end(out.writeStream.format("parquet").option("path", str(tmp_path / "a")), str(tmp_path / "ck1"))
    assert_same(spark.read.parquet(str(tmp_path / "a")), words.COUNT_WINDOW_WORD_SUM_SQL, odd)
    out = jobs.word_count_changelog_stream(stream(spark, str(tmp_path / "in"), "word_lines", 1))
    run_to_end(out.writeStream.format("parquet").option("path", str(tmp_path / "b")), str(tmp_path / "ck2"))
    assert_same(spark.read.parquet(str(tmp_path / "b")), words.WORD_COUNT_CHANGELOG_SQL, odd)


def test_asof_lookup_stream(spark, odd, tmp_path):
    use_rocksdb_state(spark)
    land(odd, str(tmp_path / "p"), "car_passes", 3, order="seq")
    land(odd, str(tmp_path / "u"), "city_updates", 1, order="seq")
    facts = stream(spark, str(tmp_path / "p"), "car_passes", 1).dropDuplicates(["seq"])
    updates = stream(spark, str(tmp_path / "u"), "city_updates")
    out = jobs.asof_lookup_stream(facts, updates, "area_id", "arrival_time", "update_time", "city",
                                  "not found city", update_key="id", update_order="seq")
    run_to_end(out.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "ck"))
    assert_same(spark.read.parquet(str(tmp_path / "out")), lookups.CITY_ASOF_LOOKUP_SQL, odd)


def test_refreshing_lookup_keeps_removed_keys(spark, tmp_path):
    snapshots = [[("1", "x"), ("2", "y")], [("1", "z")]]
    state = {"i": 0}

    def load():
        rows = snapshots[min(state["i"], 1)]
        state["i"] += 1
        return spark.createDataFrame(rows, "car_id string, name string")

    lk = jobs.RefreshingLookup(load, "car_id", "name", str(tmp_path / "dim"), every_s=0, default="not found name")
    facts = spark.createDataFrame([("1",), ("2",), ("3",)], "car_id string")
    first = {r.car_id: r.name for r in lk.enrich(facts, 0, "car_id").collect()}
    second = {r.car_id: r.name for r in lk.enrich(facts, 1, "car_id").collect()}
    assert first == {"1": "x", "2": "y", "3": "not found name"}
    assert second == {"1": "z", "2": "y", "3": "not found name"}


def test_allowed_lateness_stream(spark, odd, tmp_path):
    land(odd, str(tmp_path / "in"), "stamped_lines", 5, order="seq")
    job = jobs.LatenessStream(str(tmp_path / "run"), 5000, 2000, 3000)
    lines = stream(spark, str(tmp_path / "in"), "stamped_lines", 1)
    run_to_end(lines.writeStream.foreachBatch(job.process), str(tmp_path / "ck"))
    job.flush(spark, 1_000_000)
    assert_same(job.firings(spark).select("window_start", "window_end", "firing_no", "seq", "ts", "payload"),
                event_time.ALLOWED_LATENESS_REFIRE_SQL, odd)
    assert_same(job.late(spark).select("seq", "ts", "payload", "window_start"), event_time.LATE_ROWS_SIDE_OUTPUT_SQL, odd)


def test_login_bursts_stream(spark, odd, tmp_path):
    from eventide.plans import alerts

    land(odd, str(tmp_path / "in"), "login_events", 6, order="id")
    job = jobs.BurstStream(str(tmp_path / "run"))
    events = stream(spark, str(tmp_path / "in"), "login_events", 1)
    q = events.writeStream.foreachBatch(job.process).option("checkpointLocation", str(tmp_path / "ck"))
    q = q.trigger(availableNow=True).start()
    q.awaitTermination()
    last = q.lastProgress["batchId"]
    job.flush(spark, last)
    got = job.matches(spark).select("username", "first_id", "last_id", "ids", "first_time", "last_time")
    assert_same(got, alerts.FAILED_LOGIN_BURSTS_SQL, odd)


def test_marker_watermarks_stream(spark, odd, tmp_path):
    land(odd, str(tmp_path / "in"), "car_passes", 5, order="seq")
    for punctuated, size, sql in [(True, 10000, event_time.PUNCTUATED_WATERMARK_MONITOR_COUNT_SQL),
                                  (False, 5000, event_time.MARKER_WATERMARK_WINDOW_SQL)]:
        run = str(tmp_path / f"run{punctuated}")
        passes = stream(spark, str(tmp_path / "in"), "car_passes", 1).dropDuplicates(["seq"])
        writer, log = jobs.marker_watermark_counts_writer(passes, run, size, 3000, "0001", punctuated)
        run_to_end(writer, str(tmp_path / f"ck{punctuated}"))
        total = log.total(spark)
        if punctuated:
            got = total.select("window_start", "window_end", "monitor_id", "flow")
        else:
            got = total.select("window_start", "window_end", "monitor_id",
                               F.array_join(F.array_repeat("monitor_id", F.col("flow").cast("int")), ",").alias("keys"),
                               "ts_sum")
        assert_same(got, sql, odd)


def _passes_with_sentinel(odd, folder):
    import datetime as dt

    far = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    land(odd, folder, "car_passes", 3, order="seq")
    t = pq.read_table(os.path.join(odd, "car_passes.parquet"))
    # A made-up far-future pass that only closes every open window.
    row = {"seq": -1, "monitor_id": "sentinel", "camera_id": "x", "car_id": "x", "event_time": far,
           "speed": 0, "road_id": "x", "area_id": "x", "arrival_time": far}
    pq.write_table(pa.table({f.name: pa.array([row[f.name]], type=f.type) for f in t.schema}),
                   os.path.join(folder, "car_passes-999.parquet"))


def test_global_sliding_max_stream(spark, odd, tmp_path):
    land(odd, str(tmp_path / "in"), "word_lines", 5, order="seq")
    tokens = word_tokens(stream(spark, str(tmp_path / "in"), "word_lines", 1)).select("seq", "position", "word")
    writer, path = jobs.global_sliding_max_writer(tokens, str(tmp_path / "run"), 5, 2, ["seq", "position"], "word")
    run_to_end(writer, str(tmp_path / "ck"))
    assert_same(spark.read.parquet(path).select("n", "max_word"), words.COUNT_WINDOW_ALL_MAX_WORD_SQL, odd)


def test_connected_lookup_stream(spark, odd, tmp_path):
    use_rocksdb_state(spark)
    land(odd, str(tmp_path / "p"), "car_passes", 3, order="seq")
    land(odd, str(tmp_path / "o"), "car_owners", 1)
    facts = stream(spark, str(tmp_path / "p"), "car_passes", 1).dropDuplicates(["seq"])
    owners = stream(spark, str(tmp_path / "o"), "car_owners")
    out = jobs.connected_lookup_stream(facts, owners)
    run_to_end(out.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "ck"))
    assert_same(spark.read.parquet(str(tmp_path / "out")), lookups.OWNER_CONNECTED_LOOKUP_SQL, odd)


def test_windowed_sql_on_a_stream(spark, odd, tmp_path):
    """The call-record SQL runs unchanged on a streaming table with a watermark."""
    from eventide.operators.tables import as_table
    from eventide.plans import calls

    land(odd, str(tmp_path / "in"), "station_calls", 3, order="call_time")
    t = pq.read_table(os.path.join(odd, "station_calls.parquet"))
    # A made-up far-future call that only closes every open window.  It must
    # pass the job's filter, which runs before the watermark.
    row = {"sid": "sentinel", "call_out": "0", "call_in": "0", "call_type": "success", "call_time": 4_000_000_000_000,
           "duration": 0}
    pq.write_table(pa.table({f.name: pa.array([row[f.name]], type=f.type) for f in t.schema}),
                   os.path.join(str(tmp_path / "in"), "station_calls-999.parquet"))
    s = stream(spark, str(tmp_path / "in"), "station_calls", 1).select(
        *[F.trim(c).alias(c) for c in ["sid", "call_out", "call_in", "call_type"]], "call_time", "duration")
    view = as_table(s, rowtime=("call_ts", F.timestamp_millis("call_time")), delay="2 hours")
    out = spark.sql(f"""SELECT sid, sum(duration) AS total_duration, window.start AS window_start,
                               window.end AS window_end FROM {view} WHERE call_type = 'success'
                        GROUP BY window(call_ts, '10 seconds', '5 seconds'), sid""")
    run_to_end(out.writeStream.outputMode("append").format("parquet").option("path", str(tmp_path / "o")),
               str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "o")).where("sid <> 'sentinel'")
    assert_same(got, calls.HOP_CALL_DURATION_SQL, odd)

import datetime as dt
import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import camera, lookups, streams, words
from eventide.sinks import tables, text
from eventide.sources.watched import WatchedTable
from tests.oracle import assert_same, duckdb_rows, normalized


def land(src_dir, dst_dir, table, parts, order=None, first=None):
    """Split ``table`` into ``parts`` files in ``dst_dir`` (optionally only the first ones)."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order:
        t = t.sort_by(order)
    n = t.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(parts if first is None else first):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(dst_dir, f"{table}-{i:03d}.parquet"))
        time.sleep(0.01)


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])


def test_monitor_running_flow_in_batches(spark, odd, tmp_path):
    land(odd, str(tmp_path), "car_passes", 5, order="seq")
    got = streams.monitor_running_flow(spark, str(tmp_path), files_per_batch=1)
    assert_same(got, streams.MONITOR_RUNNING_FLOW_SQL, odd)


def test_monitor_flow_upsert(spark, odd):
    assert_same(streams.monitor_flow_upsert(spark, odd), streams.MONITOR_RUNNING_FLOW_SQL, odd)


@pytest.mark.parametrize("job", [streams.word_total_upsert, streams.word_count_to_topic])
def test_word_totals_in_batches(spark, odd, tmp_path, job):
    land(odd, str(tmp_path), "word_lines", 4, order="seq")
    got = job(spark, str(tmp_path), files_per_batch=1)
    expected = duckdb_rows(words.BATCH_WORD_COUNT_SQL, odd)[1]
    if job is streams.word_count_to_topic:
        expected = [(w, str(c)) for w, c in expected]
    assert rows_of(got) == normalized(expected)


@pytest.mark.parametrize("job", [streams.word_count_hash_sink, streams.word_count_kv_sink])
def test_store_sinks(spark, odd, tmp_path, job):
    land(odd, str(tmp_path), "word_lines", 3, order="seq")
    got = job(spark, str(tmp_path), files_per_batch=1)
    expected = [(w, str(c)) for w, c in duckdb_rows(words.BATCH_WORD_COUNT_SQL, odd)[1]]
    assert rows_of(got) == normalized(expected)


def test_resumable_word_count_survives_restart(spark, odd, tmp_path):
    landing, run = str(tmp_path / "in"), str(tmp_path / "run")
    land(odd, landing, "word_lines", 6, order="seq", first=2)
    streams.resumable_word_count(spark, landing, files_per_batch=1, run_dir=run)
    land(odd, landing, "word_lines", 6, order="seq")
    got = streams.resumable_word_count(spark, landing, files_per_batch=1, run_dir=run)
    streams.resumable_word_count(spark, landing, files_per_batch=1, run_dir=run)
    expected = [r for r in duckdb_rows(words.BATCH_WORD_COUNT_SQL, odd)[1] if r[0] != "asd"]
    assert rows_of(got) == normalized(expected)


def test_pass_dedup_ingest_rerun_and_restart(spark, odd, tmp_path):
    landing, run = str(tmp_path / "in"), str(tmp_path / "run")
    land(odd, landing, "car_passes", 4, first=2)
    streams.pass_dedup_ingest(spark, landing, files_per_batch=1, run_dir=run)
    land(odd, landing, "car_passes", 4)
    got = streams.pass_dedup_ingest(spark, landing, files_per_batch=1, run_dir=run)
    assert_same(got, streams.PASS_DEDUP_INGEST_SQL, odd)
    # Re-reading all files again under a new checkpoint adds nothing.
    import shutil

    shutil.rmtree(os.path.join(run, "checkpoint"))
    again = streams.pass_dedup_ingest(spark, landing, files_per_batch=2, run_dir=run)
    assert_same(again, streams.PASS_DEDUP_INGEST_SQL, odd)


def test_camera_folder_watch_restart(spark, odd, tmp_path):
    landing, run = str(tmp_path / "in"), str(tmp_path / "run")
    land(odd, landing, "camera_lines", 5, first=3)
    streams.camera_folder_watch(spark, landing, files_per_batch=1, run_dir=run)
    land(odd, landing, "camera_lines", 5)
    got = streams.camera_folder_watch(spark, landing, files_per_batch=1, run_dir=run)
    assert_same(got, camera.CAMERA_LINES_INGEST_SQL, odd)


def test_rolling_line_files_over_a_restart(spark, odd, tmp_path):
    landing, run = str(tmp_path / "in"), str(tmp_path / "run")
    land(odd, landing, "word_lines", 4, first=2)
    streams.rolling_line_files(spark, landing, files_per_batch=1, max_bytes=300, run_dir=run)
    land(odd, landing, "word_lines", 4)
    got = streams.rolling_line_files(spark, landing, files_per_batch=1, max_bytes=300, run_dir=run)
    assert_same(got, streams.ROLLING_LINE_FILES_SQL, odd)
    files = [f.read_bytes() for f in (tmp_path / "run/files").rglob("part-*.txt")]
    assert all(len(f) <= 300 or f.count(b"\n") == 1 for f in files)


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 5, 6]])
def test_lines_fill_files_up_to_their_size(cuts):
    sizes, state, got = [4, 6, 1, 25, 5, 5, 1, 10], (0, 0), []
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        numbers, state = text.file_numbers(np.array(sizes[a:b]), 10, *state)
        got += numbers.tolist()
    assert got == [0, 0, 1, 2, 3, 3, 4, 5] and state == (5, 10)


def test_rolling_line_files_part_at_line_feeds_only(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a\r"), (2, ""), (3, "b\nc"), (4, "a\r"), (5, " x\r\ny ")], "seq bigint, line string")
    lines.selectExpr("seq", "timestamp_seconds(0) AS received_at", "line").write.parquet(f"{tmp_path}/word_lines.parquet")
    got = streams.rolling_line_files(spark, str(tmp_path)).collect()
    assert sorted(r.line for r in got) == sorted(["a\r", "", "b", "c", "a\r", " x\r", "y "])
    assert {r.bucket for r in got} == {"1970-01-01--00"}


def test_running_word_count_stream_matches_batch(spark, odd, tmp_path):
    land(odd, str(tmp_path), "word_lines", 4, order="seq")
    got = streams.running_word_count(spark, str(tmp_path), files_per_batch=1)
    assert_same(got, words.RUNNING_WORD_COUNT_SQL, odd)


def test_numbers_and_other_lines_go_to_two_outputs(spark, odd, tmp_path):
    land(odd, str(tmp_path), "word_lines", 3, order="seq")
    main, side = streams.number_outputs(spark, str(tmp_path), files_per_batch=1)
    want = words.number_side_output(spark, odd)
    assert rows_of(main) == rows_of(want.where("out = 'main'").drop("out"))
    assert rows_of(side) == rows_of(want.where("out = 'side'").drop("out"))


def test_a_batch_counts_for_all_outputs_or_none(spark, tmp_path):
    outputs = tables.Outputs(str(tmp_path / "o"), "id BIGINT")
    output = F.when(F.col("id") % 3 == 0, "main").otherwise("side")
    for batch_id in (0, 1, 1):  # the second batch comes twice
        outputs.write(spark.range(10 * batch_id, 10 * batch_id + 10), output, batch_id)
    # A batch that broke off after its rows were written.
    tables.overwrite_partitions(spark.range(20, 30).select("id", output.alias("output"), F.lit(2).alias("batch_id")), f"{tmp_path}/o/rows", ["output", "batch_id"])
    assert sorted(r.id for r in outputs.read(spark, "main").collect()) == list(range(0, 20, 3))
    assert outputs.read(spark, "side").count() == 13
    outputs.write(spark.range(20, 30), output, 2)
    assert outputs.read(spark, "main").count() + outputs.read(spark, "side").count() == 30


def test_restarts_and_replays_change_no_flow(spark, odd, tmp_path):
    landing, run = str(tmp_path / "in"), str(tmp_path / "run")
    land(odd, landing, "car_passes", 4, order="seq", first=2)
    streams.monitor_running_flow(spark, landing, 1, run_dir=run)
    land(odd, landing, "car_passes", 4, order="seq")
    passes = pq.read_table(os.path.join(odd, "car_passes.parquet"))
    pq.write_table(passes, os.path.join(landing, "car_passes-replay.parquet"))
    assert_same(streams.monitor_running_flow(spark, landing, 1, run_dir=run), streams.MONITOR_RUNNING_FLOW_SQL, odd)
    state = spark.read.format("statestore").option("operatorId", 1).option("stateVarName", "seen").load(f"{run}/checkpoint")
    held = state.selectExpr("value.ranges").collect()
    # All passes but those without a monitor, as ranges in one or two rows.
    blocks = {s // streams.BLOCK for s in passes["seq"].to_pylist()}
    assert len(held) == len(blocks) and sum(len(r.ranges) for r in held) < 2 * passes["monitor_id"].null_count + 2 * len(blocks) + 2


def test_connected_lookup_matches_sql(spark, odd, tmp_path):
    land(odd, str(tmp_path), "car_passes", 3, order="seq")
    land(odd, str(tmp_path), "car_owners", 1)
    assert_same(streams.owner_connected_lookup(spark, str(tmp_path), files_per_batch=1), lookups.OWNER_CONNECTED_LOOKUP_SQL, odd)


def test_refreshing_lookup_matches_sql(spark, odd, tmp_path):
    land(odd, str(tmp_path), "car_passes", 2, order="seq")
    land(odd, str(tmp_path), "car_owners", 1)
    assert_same(streams.owner_refreshing_lookup(spark, str(tmp_path), files_per_batch=1), lookups.OWNER_REFRESHING_LOOKUP_SQL, odd)


def test_owners_are_reloaded_by_the_clock(spark, tmp_path):
    landing, run = str(tmp_path / "in"), str(tmp_path / "run")
    os.makedirs(landing)
    days = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (1, 2)]

    def owners(cars, name):
        rows = {"snapshot_time": [days[0]] * len(cars), "car_id": cars, "name": [name] * len(cars)}
        pq.write_table(pa.table(rows), f"{landing}/car_owners.parquet")

    def wait(done):
        until = time.time() + 120
        while not done():
            assert query.isActive and time.time() < until
            time.sleep(0.5)

    def known():
        return {r.name for r in WatchedTable("", "name STRING", f"{run}/owners").lines(spark, 1 << 40).select("name").collect()}

    owners(["A", "B"], "old")
    pq.write_table(pa.table({"seq": [1], "car_id": ["A"], "arrival_time": [days[1]]}), f"{landing}/car_passes-0.parquet")
    query = streams.keep_naming(spark, landing, run, every="1 second")
    try:
        wait(lambda: os.path.exists(f"{run}/table") and streams.named_passes(spark, run).count() == 1)
        owners(["A"], "newer")
        wait(lambda: "newer" in known())  # no pass has come since
        pq.write_table(pa.table({"seq": [2, 3], "car_id": ["A", "B"], "arrival_time": [days[1]] * 2}), f"{landing}/car_passes-1.parquet")
        wait(lambda: streams.named_passes(spark, run).count() == 3)
    finally:
        query.stop()
    assert {tuple(r) for r in streams.named_passes(spark, run).collect()} == {(1, "A", "old"), (2, "A", "newer"), (3, "B", "old")}


def test_an_edited_owner_file_counts_for_later_passes(spark, tmp_path):
    landing, run = str(tmp_path / "in"), str(tmp_path / "run")
    os.makedirs(landing)
    day = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]

    def write(name, rows, columns):
        pq.write_table(pa.table(dict(zip(columns, zip(*rows)))), f"{landing}/{name}.parquet")

    def owners(*rows):
        write("car_owners", rows, ["snapshot_time", "car_id", "name"])

    def passes(number, *rows):
        write(f"car_passes-{number}", rows, ["seq", "car_id", "arrival_time"])
        return {(r.kind, r.ref, r.car_id, r.name) for r in streams.owner_connected_lookup(spark, landing, run_dir=run).collect()}

    owners((day[0], "A", "Ann"), (day[0], "B", "Bob"))
    first = passes(0, (1, "A", day[1]), (2, "C", day[1]))
    assert first == {("fact", 1, "A", "Ann"), ("fact", 2, "C", "not found name"), ("load", None, "A", "Ann"), ("load", None, "B", "Bob")}
    assert passes(1, (3, "B", day[2])) == first | {("fact", 3, "B", "Bob")}
    # The same file with one name changed and one line less; a pass comes again.
    owners((day[0], "A", "Amy"))
    later = passes(2, (4, "A", day[3]), (5, "B", day[3]), (1, "A", day[1]))
    assert later - first == {("fact", 3, "B", "Bob"), ("fact", 4, "A", "Amy"), ("fact", 5, "B", "Bob"), ("load", None, "A", "Amy")}


def test_a_retried_batch_sees_the_files_as_before(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    watched = WatchedTable(path, "v BIGINT", f"{tmp_path}/run")
    for batch_id, values in ((0, [1, 2, 2]), (0, [1, 2, 2, 3]), (1, [1, 2, 2, 3]), (2, [1, 2, 2, 3])):
        if values != [1, 2, 2] or not os.path.exists(path):
            pq.write_table(pa.table({"v": values}), path)
        watched.poll(spark, batch_id)
    found = {i: sorted(r.v for r in watched.lines(spark, i).collect()) for i in range(3)}
    assert found == {0: [1, 2, 2], 1: [1, 2, 2, 3], 2: [1, 2, 2, 3]}

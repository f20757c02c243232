import pytest
from pyspark.sql import functions as F

from eventide.operators import watermarks as wmk
from eventide.plans import event_time as et
from tests.oracle import assert_same

CASES = [
    (et.event_time_word_count, et.EVENT_TIME_WORD_COUNT_SQL),
    (et.bounded_watermark_word_count, et.BOUNDED_WATERMARK_WORD_COUNT_SQL),
    (et.allowed_lateness_refire, et.ALLOWED_LATENESS_REFIRE_SQL),
    (et.late_rows_side_output, et.LATE_ROWS_SIDE_OUTPUT_SQL),
    (et.window_apply_monitor_count, et.WINDOW_APPLY_MONITOR_COUNT_SQL),
    (et.punctuated_watermark_monitor_count, et.PUNCTUATED_WATERMARK_MONITOR_COUNT_SQL),
    (et.marker_watermark_window, et.MARKER_WATERMARK_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_buckets(spark, sf001, job, sql):
    """Buckets of 5 arrivals: the prefix crosses many bucket boundaries."""
    assert_same(job(spark, sf001, width=5), sql, sf001)


def test_allowed_lateness_example(spark):
    rows = [(1, 1000, "a"), (2, 4000, "b"), (3, 7000, "c"), (4, 2000, "d"), (5, 10000, "e"), (6, 3000, "f")]
    df = spark.createDataFrame(rows, "seq bigint, ts_ms bigint, payload string")
    firings, late = wmk.allowed_lateness(df, "ts_ms", "seq", 5000, 2000, 3000, width=2)
    got = sorted((r.win_start_ms, r.firing_no, r.payload) for r in firings.collect())
    assert got == [(0, 1, "a"), (0, 1, "b"), (0, 2, "a"), (0, 2, "b"), (0, 2, "d"), (5000, 1, "c"), (10000, 1, "e")]
    assert [r.payload for r in late.collect()] == ["f"]


def test_punctuated_and_marker_examples(spark):
    rows = [(1, 1000, "001"), (2, 20000, "002"), (3, 2000, "001"), (4, 3000, "002")]
    df = spark.createDataFrame(rows, "seq bigint, ts_ms bigint, m string")
    p = wmk.punctuated_watermark(df, "ts_ms", "seq", F.col("m") == "001", 3000, width=1)
    wm = {r.seq: r.wm for r in p.collect()}
    assert wm[4] == 17000
    kept = wmk.event_window(p, "ts_ms", 10000).where(wmk.on_time())
    assert sorted(r.seq for r in kept.collect()) == [1, 2, 3]
    m = wmk.marker_watermark(df, "ts_ms", "seq", F.col("m") == "001", 3000, width=1)
    assert {r.seq: r.wm for r in m.collect()}[4] == -1000
    kept = wmk.event_window(m, "ts_ms", 5000).where(wmk.on_time())
    assert sorted(r.seq for r in kept.collect()) == [1, 2, 3, 4]


def test_heads_beyond_any_timestamp_are_malformed(spark):
    lines = spark.createDataFrame([(1, "9223372036854775807 late"), (2, "1772409600000 fine")], "seq long, line string")
    assert [r.seq for r in et.parse_stamped(lines).collect()] == [2]

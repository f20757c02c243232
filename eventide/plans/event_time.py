"""Event-time jobs with watermarks over stamped lines and vehicle passes.

Stamped lines are '<epoch ms> word word ...'.  The head must be a base-10
64-bit integer, else the line is skipped.  Arrival order is ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import java_split, parse_java_long
from eventide.functions.time import epoch_millis
from eventide.operators import watermarks as wmk
from eventide.plans.common import distinct_passes, seq_width
from eventide.sources.tables import load


#: Milliseconds that a timestamp of microseconds can hold.
LATEST_MS = ((1 << 63) - 1) // 1000


def parse_stamped(lines: DataFrame) -> DataFrame:
    """Well-formed stamped lines with ``ts_ms``, ``ts``, ``payload`` and ``words``."""
    parts = java_split("line")
    head = F.split_part(F.col("line"), F.lit(" "), F.lit(1))
    space = F.instr("line", " ")
    payload = F.when(space > 0, F.expr("substring(line, instr(line, ' ') + 1)")).otherwise(F.lit(""))
    d = lines.select(
        "seq",
        "line",
        parse_java_long(head).alias("ts_ms"),
        payload.alias("payload"),
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))).alias("words"),
    )
    return d.where(F.col("ts_ms").between(-LATEST_MS, LATEST_MS)).withColumn("ts", F.timestamp_millis("ts_ms"))


def _window_word_counts(kept: DataFrame) -> DataFrame:
    tokens = kept.select("window_start", "window_end", F.explode("words").alias("word"))
    return tokens.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count"))


def event_time_word_count(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """3-second event-time word counts with an ascending watermark."""
    d = parse_stamped(load(spark, data_dir, "stamped_lines"))
    d = wmk.ascending_watermark(d, "ts_ms", "seq", width=width or seq_width(spark, data_dir, "stamped_lines"))
    d = wmk.event_window(d, "ts_ms", 3000)
    return _window_word_counts(d.where(wmk.on_time()))


# DuckDB helper: well-formed stamped lines with their words and watermark base.
STAMPED_SQL = """
WITH s AS (SELECT seq, line, split_part(line, ' ', 1) AS head, regexp_replace(line, ' +$', '') AS r FROM stamped_lines),
p AS (SELECT seq, line, TRY_CAST(head AS BIGINT) AS ts_ms,
             CASE WHEN position(' ' IN line) > 0 THEN substr(line, position(' ' IN line) + 1) ELSE '' END AS payload,
             (CASE WHEN line = '' THEN [''] WHEN r = '' THEN []::VARCHAR[] ELSE string_split(r, ' ') END)[2:] AS words
      FROM s WHERE regexp_matches(head, '^[+-]?[0-9]+$')),
q AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM p)
"""

EVENT_TIME_WORD_COUNT_SQL = STAMPED_SQL + """,
k AS (SELECT *, ts_ms - (ts_ms % 3000 + 3000) % 3000 AS ws FROM q),
t AS (SELECT ws, unnest(words) AS word FROM k WHERE prev_max IS NULL OR prev_max - 1 < ws + 3000 - 1)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end, word,
       count(*) AS count
FROM t GROUP BY ws, word
"""


def bounded_watermark_word_count(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """10-second event-time word counts, watermark 3 s behind the largest time."""
    d = parse_stamped(load(spark, data_dir, "stamped_lines"))
    d = wmk.bounded_watermark(d, "ts_ms", "seq", 3000, width=width or seq_width(spark, data_dir, "stamped_lines"))
    d = wmk.event_window(d, "ts_ms", 10000)
    return _window_word_counts(d.where(wmk.on_time()))


BOUNDED_WATERMARK_WORD_COUNT_SQL = STAMPED_SQL + """,
k AS (SELECT *, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM q),
t AS (SELECT ws, unnest(words) AS word FROM k WHERE prev_max IS NULL OR prev_max - 3000 < ws + 10000 - 1)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, word,
       count(*) AS count
FROM t GROUP BY ws, word
"""


def _lateness(spark: SparkSession, data_dir: str, width: int | None):
    d = parse_stamped(load(spark, data_dir, "stamped_lines")).select("seq", "ts_ms", "ts", "payload")
    width = width or seq_width(spark, data_dir, "stamped_lines")
    return wmk.allowed_lateness(d, "ts_ms", "seq", 5000, 2000, 3000, width=width)


def allowed_lateness_refire(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """5-second windows, 2 s delay, 3 s lateness: every firing with its lines."""
    firings, _ = _lateness(spark, data_dir, width)
    return firings.select(
        "window_start", "window_end", F.col("firing_no").cast("int").alias("firing_no"), "seq", "ts", "payload"
    )


LATENESS_SQL = STAMPED_SQL + """,
k AS (SELECT *, ts_ms - (ts_ms % 5000 + 5000) % 5000 AS ws, prev_max - 2000 AS wm FROM q),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5000 - 1 THEN 'first'
                     WHEN wm < ws + 5000 - 1 + 3000 THEN 'refire' ELSE 'late' END AS cls FROM k)
"""

ALLOWED_LATENESS_REFIRE_SQL = LATENESS_SQL + """,
tr AS (SELECT ws, max(seq) AS trig FROM c WHERE cls = 'first' GROUP BY ws
       UNION ALL SELECT ws, seq AS trig FROM c WHERE cls = 'refire'),
f AS (SELECT ws, trig, row_number() OVER (PARTITION BY ws ORDER BY trig)::INTEGER AS firing_no FROM tr)
SELECT make_timestamp(c.ws * 1000) AS window_start, make_timestamp((c.ws + 5000) * 1000) AS window_end,
       f.firing_no, c.seq, make_timestamp(c.ts_ms * 1000) AS ts, c.payload
FROM c JOIN f ON c.ws = f.ws AND c.seq <= f.trig WHERE c.cls <> 'late'
"""


def late_rows_side_output(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Lines too late even for the allowed lateness, kept on a side output."""
    _, late = _lateness(spark, data_dir, width)
    return late.select("seq", "ts", "payload", "window_start")


LATE_ROWS_SIDE_OUTPUT_SQL = LATENESS_SQL + """
SELECT seq, make_timestamp(ts_ms * 1000) AS ts, payload, make_timestamp(ws * 1000) AS window_start
FROM c WHERE cls = 'late'
"""


def _monitor_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    return p.select("seq", "monitor_id", epoch_millis("event_time").alias("ts_ms"))


def window_apply_monitor_count(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """10-second event-time windows per monitor, watermark 3 s behind, counted
    by a window function that sees every row of the window."""
    from eventide.operators.windows import window_apply

    width = width or seq_width(spark, data_dir, "car_passes")
    d = wmk.bounded_watermark(_monitor_passes(spark, data_dir), "ts_ms", "seq", 3000, width=width)
    d = wmk.event_window(d, "ts_ms", 10000).where(wmk.on_time())
    d = d.withColumn("ts", F.timestamp_millis("ts_ms"))

    def count_rows(key, start, end, rows):
        return [(start, end, key[0], len(rows))]

    return window_apply(
        d.select("monitor_id", "ts", "seq"),
        ["monitor_id"],
        "ts",
        "10 seconds",
        count_rows,
        "window_start timestamp, window_end timestamp, monitor_id string, flow bigint",
        columns=["seq"],
    )


# DuckDB helper: distinct passes with a known monitor, in ms, with the max before.
PASSES_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, monitor_id, epoch_ms(event_time) AS ts_ms FROM car_passes
           WHERE monitor_id IS NOT NULL),
q AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
             max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS all_max FROM p)
"""

WINDOW_APPLY_MONITOR_COUNT_SQL = PASSES_SQL + """,
k AS (SELECT *, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM q)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       monitor_id, count(*) AS flow
FROM k WHERE prev_max IS NULL OR prev_max - 3000 < ws + 10000 - 1 GROUP BY ws, monitor_id
"""


def punctuated_watermark_monitor_count(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """10-second counts per monitor; only marker-monitor passes move the
    watermark, to the largest time of all passes so far minus 3 s."""
    d = wmk.punctuated_watermark(
        _monitor_passes(spark, data_dir), "ts_ms", "seq", F.col("monitor_id") == "0001", 3000,
        width=width or seq_width(spark, data_dir, "car_passes"),
    )
    d = wmk.event_window(d, "ts_ms", 10000).where(wmk.on_time())
    return d.groupBy("window_start", "window_end", "monitor_id").agg(F.count(F.lit(1)).alias("flow"))


PUNCTUATED_WATERMARK_MONITOR_COUNT_SQL = PASSES_SQL + """,
m AS (SELECT *, max(CASE WHEN monitor_id = '0001' THEN all_max END)
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm FROM q),
k AS (SELECT *, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM m)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       monitor_id, count(*) AS flow
FROM k WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY ws, monitor_id
"""


def marker_watermark_window(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """5-second windows per monitor joining the keys and summing the times;
    the watermark comes from marker-monitor passes only."""
    d = wmk.marker_watermark(
        _monitor_passes(spark, data_dir), "ts_ms", "seq", F.col("monitor_id") == "0001", 3000,
        width=width or seq_width(spark, data_dir, "car_passes"),
    )
    d = wmk.event_window(d, "ts_ms", 5000).where(wmk.on_time())
    g = d.groupBy("window_start", "window_end", "monitor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ts_ms").alias("ts_sum")
    )
    return g.select(
        "window_start",
        "window_end",
        "monitor_id",
        F.array_join(F.array_repeat("monitor_id", F.col("_n").cast("int")), ",").alias("keys"),
        "ts_sum",
    )


MARKER_WATERMARK_WINDOW_SQL = PASSES_SQL + """,
m AS (SELECT *, max(CASE WHEN monitor_id = '0001' THEN ts_ms END)
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm FROM q),
k AS (SELECT *, ts_ms - (ts_ms % 5000 + 5000) % 5000 AS ws FROM m)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       monitor_id, string_agg(monitor_id, ',') AS keys, sum(ts_ms)::BIGINT AS ts_sum
FROM k WHERE wm IS NULL OR wm < ws + 5000 - 1 GROUP BY ws, monitor_id
"""

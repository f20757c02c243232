"""Call records from base stations: filters, counts and windowed SQL.

Fields are trimmed first, as the line parser of the call log does.  Event
time is ``call_time`` (epoch milliseconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_day, utc_hour_start
from eventide.operators import tables
from eventide.plans.common import trimmed_calls


def _call_table(spark: SparkSession, data_dir: str) -> str:
    """Register the trimmed call log with row time ``call_ts`` (2 s bound)."""
    return tables.as_table(
        trimmed_calls(spark, data_dir),
        rowtime=("call_ts", F.timestamp_millis("call_time")),
        delay="2 seconds",
    )


def station_success_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls (type exactly 'success') with station and numbers."""
    calls = spark.table(_call_table(spark, data_dir))
    return tables.table_filter(calls, F.col("call_type") == "success", ["sid", "call_out", "call_in", "call_type"])


STATION_SUCCESS_CALLS_SQL = """
SELECT trim(sid) AS sid, trim(call_out) AS call_out, trim(call_in) AS call_in, trim(call_type) AS call_type
FROM station_calls WHERE trim(call_type) = 'success'
"""


def station_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT count(*)`` over the call table: every row, duplicates included."""
    return tables.sql_count(spark, _call_table(spark, data_dir))


STATION_CALL_COUNT_SQL = "SELECT count(*) AS cnt FROM station_calls"


def calls_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and successful calls per station."""
    view = _call_table(spark, data_dir)
    return spark.sql(
        f"SELECT sid, count(*) AS calls, count_if(call_type = 'success') AS success_calls FROM {view} GROUP BY sid"
    )


CALLS_PER_STATION_SQL = """
SELECT trim(sid) AS sid, count(*) AS calls, count(*) FILTER (WHERE trim(call_type) = 'success') AS success_calls
FROM station_calls GROUP BY 1
"""


def tumble_success_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls per station per 5-second event-time window."""
    calls = spark.table(_call_table(spark, data_dir)).where(F.col("call_type") == "success")
    g = calls.groupBy(F.window("call_ts", "5 seconds").alias("w"), "sid").agg(F.count(F.lit(1)).alias("cnt"))
    return g.select("sid", "cnt", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


TUMBLE_SUCCESS_CALLS_SQL = """
SELECT trim(sid) AS sid, count(*) AS cnt,
       make_timestamp(floor(call_time / 5000)::BIGINT * 5000000) AS window_start,
       make_timestamp((floor(call_time / 5000)::BIGINT + 1) * 5000000) AS window_end
FROM station_calls WHERE trim(call_type) = 'success' GROUP BY 1, 3, 4
"""


def tumble_call_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total successful duration per station per 5-second window, in SQL."""
    view = _call_table(spark, data_dir)
    return spark.sql(
        f"""SELECT sid, sum(duration) AS total_duration,
                   window.start AS window_start, window.end AS window_end
            FROM {view} WHERE call_type = 'success'
            GROUP BY window(call_ts, '5 seconds'), sid"""
    )


TUMBLE_CALL_DURATION_SQL = """
SELECT trim(sid) AS sid, sum(duration) AS total_duration,
       make_timestamp(floor(call_time / 5000)::BIGINT * 5000000) AS window_start,
       make_timestamp((floor(call_time / 5000)::BIGINT + 1) * 5000000) AS window_end
FROM station_calls WHERE trim(call_type) = 'success' GROUP BY 1, 3, 4
"""


def hop_call_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s, successful duration per station over the last 10 s, in SQL.

    A hopping window is ``window(ts, size, slide)``: size first, then slide.
    """
    view = _call_table(spark, data_dir)
    return spark.sql(
        f"""SELECT sid, sum(duration) AS total_duration,
                   window.start AS window_start, window.end AS window_end
            FROM {view} WHERE call_type = 'success'
            GROUP BY window(call_ts, '10 seconds', '5 seconds'), sid"""
    )


HOP_CALL_DURATION_SQL = """
SELECT trim(sid) AS sid, sum(duration) AS total_duration,
       make_timestamp(w * 5000000) AS window_start, make_timestamp(w * 5000000 + 10000000) AS window_end
FROM (SELECT *, floor(call_time / 5000)::BIGINT - i AS w FROM station_calls, range(0, 2) r(i))
WHERE trim(call_type) = 'success' GROUP BY 1, w
"""


def station_hourly_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour: calls by outcome and the success rate."""
    calls = trimmed_calls(spark, data_dir).withColumn("_t", F.lower("call_type"))
    g = calls.groupBy("sid", utc_hour_start(F.timestamp_millis("call_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("_t") == "success").alias("success"),
        F.count_if(F.col("_t") == "fail").alias("fail"),
        F.count_if(F.col("_t") == "busy").alias("busy"),
        F.count_if(F.col("_t") == "barring").alias("barring"),
    )
    return g.withColumn("success_rate", F.col("success") / F.col("calls"))


STATION_HOURLY_SUCCESS_RATE_SQL = """
SELECT trim(sid) AS sid, make_timestamp(floor(call_time / 3600000)::BIGINT * 3600000000) AS hour_start,
       count(*) AS calls,
       count(*) FILTER (WHERE lower(trim(call_type)) = 'success') AS success,
       count(*) FILTER (WHERE lower(trim(call_type)) = 'fail') AS fail,
       count(*) FILTER (WHERE lower(trim(call_type)) = 'busy') AS busy,
       count(*) FILTER (WHERE lower(trim(call_type)) = 'barring') AS barring,
       (count(*) FILTER (WHERE lower(trim(call_type)) = 'success'))::DOUBLE / count(*) AS success_rate
FROM station_calls GROUP BY 1, 2
"""


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calling numbers per station per day.

    The count is exact: a HyperLogLog sketch misses by one on small groups
    when two numbers share a register, which is more than the 5% allowed.
    The exact count costs one shuffle of distinct (station, day, caller)
    triples, de-duplicated map-side first.
    """
    calls = trimmed_calls(spark, data_dir)
    return calls.groupBy("sid", utc_day(F.timestamp_millis("call_time")).alias("day")).agg(
        F.count_distinct("call_out").alias("callers")
    )


def call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of successful call duration."""
    calls = trimmed_calls(spark, data_dir).where(F.col("call_type") == "success")
    return calls.groupBy("sid").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("duration", 0.5, 1000).alias("p50"),
        F.percentile_approx("duration", 0.95, 1000).alias("p95"),
    )


def station_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calling sessions per caller: calls at most 5 minutes apart form one
    session; per session the number of calls and their total duration.

    A session window keyed by the calling number; the session ends 5 minutes
    after its last call.
    """
    calls = trimmed_calls(spark, data_dir).withColumn("call_ts", F.timestamp_millis("call_time"))
    g = calls.groupBy("call_out", F.session_window("call_ts", "5 minutes").alias("s")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration")
    )
    return g.select(
        "call_out", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "calls", "total_duration"
    )


STATION_CALL_SESSIONS_SQL = """
WITH c AS (SELECT trim(call_out) AS call_out, call_time, duration FROM station_calls),
g AS (SELECT *, CASE WHEN call_time - lag(call_time) OVER (PARTITION BY call_out ORDER BY call_time) <= 300000
                     THEN 0 ELSE 1 END AS brk FROM c),
s AS (SELECT *, sum(brk) OVER (PARTITION BY call_out ORDER BY call_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT call_out, make_timestamp(min(call_time) * 1000) AS session_start,
       make_timestamp((max(call_time) + 300000) * 1000) AS session_end, count(*) AS calls,
       sum(duration)::BIGINT AS total_duration
FROM s GROUP BY call_out, sid
"""

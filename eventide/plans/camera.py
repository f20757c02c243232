"""Camera export files: parsing, validation, quarantine and publishing.

An export line is comma-separated: 0 monitor_id, 1 camera number, 2 plate,
3 day, 4 pass time 'yyyy-MM-dd HH:mm:ss', 5 road_id, 6 speed, 7 area_id.
Fields 0, 2 and 4 may be wrapped in single quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import parse_local_time, utc_day
from eventide.session import new_run_dir
from eventide.sinks import topic
from eventide.sinks.tables import overwrite_partitions
from eventide.sources.tables import load

GOOD_COLUMNS = ["line_no", "monitor_id", "camera_no", "car_id", "event_time", "speed", "road_id", "area_id"]
GOOD_SCHEMA = (
    "line_no BIGINT, monitor_id STRING, camera_no STRING, car_id STRING, event_time TIMESTAMP, "
    "speed BIGINT, road_id STRING, area_id STRING"
)


def flow_records(lines: DataFrame) -> DataFrame:
    """Tab-separated flow records (monitor, plate, time, speed) from export lines.

    Lines with fewer than 7 fields and header lines are skipped; quotes are
    removed from fields 0, 2 and 4 and nothing else is changed.  Empty fields at
    the end of a line count.
    """
    f = F.split("line", ",", -1)
    d = lines.select("line_no", f.alias("_f")).where((F.size("_f") >= 7) & (F.get("_f", 0) != "monitor_id"))
    f = F.col("_f")
    return d.select(
        "line_no",
        F.concat_ws("\t", F.regexp_replace(f[0], "'", ""), F.regexp_replace(f[2], "'", ""),
                    F.regexp_replace(f[4], "'", ""), f[6]).alias("value"),
    )


def camera_lines_to_records(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    """Flow records with their line number; with ``servers`` they are published to the topic ``flow``."""
    records = flow_records(load(spark, data_dir, "camera_lines"))
    if servers:
        topic.publish(records.select("value"), "flow", servers)
    return records


CAMERA_LINES_TO_RECORDS_SQL = """
WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM camera_lines)
SELECT line_no, replace(f[1], '''', '') || chr(9) || replace(f[3], '''', '') || chr(9) || replace(f[5], '''', '')
       || chr(9) || f[7] AS value
FROM s WHERE len(f) >= 7 AND f[1] <> 'monitor_id'
"""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when good)."""
    text = F.regexp_replace("line", "\r\\z", "")
    d = lines.select("line_no", "line", F.split(text, ",", -1).alias("_f"))
    f = F.col("_f")

    def unq(i: int) -> Column:
        return F.regexp_replace(F.get(f, i), "'", "")

    d = d.select(
        "line_no",
        "line",
        F.size(f).alias("_n"),
        unq(0).alias("monitor_id"),
        F.get(f, 1).alias("camera_no"),
        unq(2).alias("car_id"),
        parse_local_time(unq(4)).alias("event_time"),
        F.get(f, 6).alias("_speed"),
        F.get(f, 5).alias("road_id"),
        F.get(f, 7).alias("area_id"),
    )
    speed = F.when(F.col("_speed").rlike("^[0-9]+\\z"), F.col("_speed").try_cast("bigint"))
    reason: Column = (
        F.when(F.col("_n") < 8, F.lit("fewer than 8 fields"))
        .when(F.col("monitor_id") == "monitor_id", F.lit("header"))
        .when(F.col("car_id") == "", F.lit("empty plate"))
        .when(F.col("event_time").isNull(), F.lit("bad pass time"))
        .when(speed.isNull(), F.lit("bad speed"))
    )
    return d.withColumn("speed", speed).withColumn("reason", reason).drop("_n", "_speed")


def ingest(lines: DataFrame, pass_table: str, quarantine_table: str, source: str) -> None:
    """Write good rows to the pass table (by day) and bad lines to quarantine.

    Both tables are partitioned by ``source`` (and the pass table by day);
    rerunning the same source replaces its own partitions only, so the
    tables do not change on a rerun.
    """
    checked = validate_lines(lines).withColumn("source", F.lit(source))
    good = checked.where(F.col("reason").isNull()).select(*GOOD_COLUMNS, "source", utc_day("event_time").alias("day"))
    bad = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason", "source")
    overwrite_partitions(good, pass_table, ["source", "day"])
    overwrite_partitions(bad, quarantine_table, ["source"])


def camera_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the export file; return the pass table as written."""
    lines = load(spark, data_dir, "camera_lines")
    run = new_run_dir(spark, "camera_lines_ingest")
    ingest(lines, f"{run}/passes", f"{run}/quarantine", "camera_lines")
    return spark.read.schema(GOOD_SCHEMA + ", source STRING, day DATE").parquet(f"{run}/passes").select(*GOOD_COLUMNS)


CAMERA_LINES_INGEST_SQL = """
WITH s AS (SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM camera_lines),
p AS (SELECT line_no, len(f) AS n, replace(f[1], '''', '') AS monitor_id, f[2] AS camera_no,
             replace(f[3], '''', '') AS car_id, replace(f[5], '''', '') AS t, f[7] AS sp, f[6] AS road_id,
             f[8] AS area_id FROM s)
SELECT line_no, monitor_id, camera_no, car_id,
       strptime(t, '%Y-%m-%d %H:%M:%S') AS event_time, TRY_CAST(sp AS BIGINT) AS speed, road_id, area_id
FROM p
WHERE n >= 8 AND monitor_id <> 'monitor_id' AND car_id <> ''
  AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_matches(sp, '^[0-9]+$') AND TRY_CAST(sp AS BIGINT) IS NOT NULL
"""

"""Declared schemas of the event tables and a loader that uses them.

Readers take an explicit schema, so nothing is inferred from the data and a
changed file layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "car_passes": (
        "seq BIGINT, monitor_id STRING, camera_id STRING, car_id STRING, "
        "event_time TIMESTAMP, speed BIGINT, road_id STRING, area_id STRING, "
        "arrival_time TIMESTAMP"
    ),
    "camera_lines": "line_no BIGINT, line STRING",
    "word_lines": "seq BIGINT, received_at TIMESTAMP, line STRING",
    "stamped_lines": "seq BIGINT, line STRING",
    "login_events": "id BIGINT, username STRING, login_type STRING, login_time BIGINT",
    "order_log": "oid STRING, status STRING, pay_id STRING, action_time BIGINT",
    "station_calls": (
        "sid STRING, call_out STRING, call_in STRING, call_type STRING, "
        "call_time BIGINT, duration BIGINT"
    ),
    "car_owners": "snapshot_time TIMESTAMP, car_id STRING, name STRING",
    "city_names": "line_no BIGINT, id STRING, city STRING",
    "monitor_info": "monitor_id STRING, road_id STRING, area_id STRING, cameras INT",
    "city_updates": "seq BIGINT, update_time TIMESTAMP, id STRING, city STRING",
    "monitor_cells": "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the files landing in ``data_dir``.

    Every file (or folder of part files) named ``<name>*.parquet`` is read
    once, in the order the files appear; ``files_per_batch`` bounds the size
    of a micro-batch.  Offsets (the files already read) live in the query's
    checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")

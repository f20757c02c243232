"""How cars move between areas and monitors: trips, routes and impossible sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_hour_start
from eventide.operators import graphs, windows
from eventide.plans.common import distinct_passes
from eventide.plans.traffic import segment_travel_times

TEN_SECONDS_US = 10_000_000


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_passes(spark, data_dir, F.col("car_id").isNotNull() & (F.col("car_id") != ""))


def cloned_plate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of records of one plate in two areas, at most 10 seconds apart.

    A car can't be in both places, so the plate has probably been copied.
    Records are matched within 10-second slots of a plate: the earlier record
    in its own slot, the later one in its own and the slot before.
    """
    seen = _sightings(spark, data_dir).select("seq", "car_id", "monitor_id", "area_id", "event_time")
    slot = F.floor(F.unix_micros("event_time") / TEN_SECONDS_US)
    first = seen.select("car_id", slot.alias("slot"), *[F.col(c).alias(f"a_{c}") for c in seen.columns if c != "car_id"])
    second = seen.select(
        "car_id", F.explode(F.array(slot - 1, slot)).alias("slot"), *[F.col(c).alias(f"b_{c}") for c in seen.columns if c != "car_id"]
    )
    apart = F.unix_micros("b_event_time") - F.unix_micros("a_event_time")
    in_order = (apart > 0) | ((apart == 0) & (F.col("b_seq") > F.col("a_seq")))
    pairs = first.join(second, ["car_id", "slot"]).where(
        in_order & (apart <= TEN_SECONDS_US) & (F.col("a_area_id") != F.col("b_area_id"))
    )
    return pairs.select(
        F.col("a_seq").alias("first_seq"),
        F.col("b_seq").alias("second_seq"),
        "car_id",
        F.col("a_monitor_id").alias("first_monitor"),
        F.col("b_monitor_id").alias("second_monitor"),
        F.col("a_area_id").alias("first_area"),
        F.col("b_area_id").alias("second_area"),
        F.col("a_event_time").alias("first_time"),
        F.col("b_event_time").alias("second_time"),
    )


CLONED_PLATE_SUSPECTS_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes)
SELECT a.seq AS first_seq, b.seq AS second_seq, a.car_id, a.monitor_id AS first_monitor, b.monitor_id AS second_monitor,
       a.area_id AS first_area, b.area_id AS second_area,
       a.event_time AT TIME ZONE 'UTC' AS first_time, b.event_time AT TIME ZONE 'UTC' AS second_time
FROM p a JOIN p b ON a.car_id = b.car_id AND a.area_id <> b.area_id AND a.car_id <> ''
 AND (a.event_time, a.seq) < (b.event_time, b.seq) AND epoch_us(b.event_time) - epoch_us(a.event_time) <= 10000000
"""


def area_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour from area to area, and their mean length.

    A trip goes on while the car is seen again within 30 minutes.  Its hour is
    that of its first record; a single record is no trip.
    """
    place = F.struct(F.unix_micros("event_time").alias("t"), "seq", "area_id")
    trips = windows.sessions(
        _sightings(spark, data_dir), ["car_id"], "event_time", 1800,
        {"records": (F.count(F.lit(1)), F.sum), "begin": (F.min(place), F.min), "finish": (F.max(place), F.max)},
    ).where(F.col("records") > 1)
    hour = utc_hour_start(F.timestamp_micros("begin.t")).alias("hour_start")
    return trips.groupBy(hour, F.col("begin.area_id").alias("from_area"), F.col("finish.area_id").alias("to_area")).agg(
        F.count(F.lit(1)).alias("trips"), (F.avg(F.col("finish.t") - F.col("begin.t")) / 1_000_000).alias("avg_seconds")
    )


AREA_TRIP_MATRIX_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, car_id, area_id, epoch_us(event_time) AS t FROM car_passes),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY car_id ORDER BY t, seq) <= 1800000000 THEN 0 ELSE 1 END AS new
      FROM p WHERE car_id <> ''),
n AS (SELECT *, sum(new) OVER (PARTITION BY car_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS trip FROM g),
trips AS (SELECT min(t) AS t0, max(t) AS t1, arg_min(area_id, (t, seq)) AS from_area, arg_max(area_id, (t, seq)) AS to_area
          FROM n GROUP BY car_id, trip HAVING count(*) > 1)
SELECT make_timestamp(t0 - t0 % 3600000000) AS hour_start, from_area, to_area, count(*) AS trips,
       avg(t1 - t0) / 1000000 AS avg_seconds
FROM trips GROUP BY ALL
"""


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickest chain of observed road segments between every two monitors.

    A segment takes the mean time of all cars that went straight from one
    monitor to the other.
    """
    segments = segment_travel_times(spark, data_dir).select("from_monitor", "to_monitor", F.col("avg_seconds").alias("seconds"))
    return graphs.shortest_paths(segments, "from_monitor", "to_monitor", "seconds", "route")

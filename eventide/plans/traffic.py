"""Road-traffic statistics over vehicle passes recorded by road monitors.

Processing-time jobs use ``arrival_time`` (when the record reached the feed);
event-time jobs use ``event_time`` (when the car passed).  All keys and
windows are in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_millis, utc_day, utc_hour_start, utc_minute_key
from eventide.operators import ordered, ranks, rows, windows
from eventide.plans.common import distinct_passes
from eventide.session import cut_lineage
from eventide.sources.tables import load


def monitor_flow_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per monitor per 10-second processing-time window (the flagship).

    Counting distinct ``seq`` per (window, monitor) removes replayed copies in
    the same aggregation: one shuffle on the group key, with the copies
    removed map-side first.
    """
    passes = load(spark, data_dir, "car_passes").where(F.col("monitor_id").isNotNull())
    g = passes.groupBy(F.window("arrival_time", "10 seconds").alias("w"), "monitor_id").agg(
        F.count_distinct("seq").alias("flow")
    )
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "monitor_id", "flow"
    )


MONITOR_FLOW_TUMBLING_SQL = """
SELECT make_timestamp(w * 10000000) AS window_start,
       make_timestamp((w + 1) * 10000000) AS window_end,
       monitor_id, count(DISTINCT seq) AS flow
FROM (SELECT *, floor(epoch_us(arrival_time) / 10000000)::BIGINT AS w
      FROM car_passes WHERE monitor_id IS NOT NULL)
GROUP BY w, monitor_id
"""


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_passes(spark, data_dir, F.col("car_id").isNotNull() & F.col("speed").isNotNull())


def car_speed_avg_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed of each car per 10-second processing-time window."""
    return windows.tumbling_avg(_speeds(spark, data_dir), ["car_id"], "arrival_time", "speed", "10 seconds")


CAR_SPEED_AVG_TUMBLING_SQL = """
SELECT make_timestamp(w * 10000000) AS window_start,
       make_timestamp((w + 1) * 10000000) AS window_end,
       car_id, sum(speed)::DOUBLE / count(*) AS avg_speed
FROM (SELECT DISTINCT ON (seq) *, floor(epoch_us(arrival_time) / 10000000)::BIGINT AS w
      FROM car_passes) p
WHERE car_id IS NOT NULL AND speed IS NOT NULL
GROUP BY w, car_id
"""


def car_speed_avg_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed of each car over 30-minute windows sliding every 10 seconds."""
    return windows.sliding_avg(
        _speeds(spark, data_dir), ["car_id"], "arrival_time", "speed", "30 minutes", "10 seconds"
    )


CAR_SPEED_AVG_SLIDING_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes),
k AS (SELECT car_id, speed, floor(epoch_us(arrival_time) / 10000000)::BIGINT - i AS w
      FROM p, range(0, 180) t(i)
      WHERE car_id IS NOT NULL AND speed IS NOT NULL)
SELECT make_timestamp(w * 10000000) AS window_start,
       make_timestamp(w * 10000000 + 1800000000) AS window_end,
       car_id, sum(speed)::DOUBLE / count(*) AS avg_speed
FROM k GROUP BY w, car_id
"""


def _ranked_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_passes(spark, data_dir, F.col("speed").isNotNull()).select(
        "seq", "car_id", "speed", "arrival_time"
    )


def window_speed_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cars of each 10-second processing-time window ranked by speed."""
    d = ranks.window_sort(_ranked_input(spark, data_dir), "arrival_time", "seq", "speed", "10 seconds")
    return d.select("window_start", "window_end", "rank", "seq", "car_id", "speed")


WINDOW_SPEED_SORT_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes WHERE speed IS NOT NULL),
k AS (SELECT *, floor(epoch_us(arrival_time) / 10000000)::BIGINT AS w FROM p)
SELECT make_timestamp(w * 10000000) AS window_start,
       make_timestamp((w + 1) * 10000000) AS window_end,
       row_number() OVER (PARTITION BY w ORDER BY speed, seq)::INTEGER AS rank,
       seq, car_id, speed
FROM k
"""


def window_speed_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowest and fastest car with their speeds per 10-second window."""
    return windows.window_extremes(
        _ranked_input(spark, data_dir), "arrival_time", "seq", "speed", "10 seconds", "car_id"
    )


WINDOW_SPEED_EXTREMES_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes WHERE speed IS NOT NULL),
k AS (SELECT *, floor(epoch_us(arrival_time) / 10000000)::BIGINT AS w FROM p)
SELECT make_timestamp(w * 10000000) AS window_start,
       make_timestamp((w + 1) * 10000000) AS window_end,
       arg_min_null(car_id, (speed, seq)) AS min_car_id, min(speed) AS min_speed,
       arg_max_null(car_id, (speed, seq)) AS max_car_id, max(speed) AS max_speed
FROM k GROUP BY w
"""


def sliding_speed_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed ranking plus slowest and fastest car, 30-minute windows every 5 s.

    Each record lies in 360 windows, so the output is 360 rows per record.
    No task holds a whole window: its records are ranked in parts by ``seq``.
    Replayed copies are removed there too.
    """
    passes = load(spark, data_dir, "car_passes").select("seq", "car_id", "speed", "arrival_time")
    d = ranks.sliding_sort(passes, "arrival_time", "seq", "speed", "car_id", "30 minutes", "5 seconds")
    return d.select("window_start", "window_end", "rank", "seq", "car_id", "speed", "min_car_id", "max_car_id")


def monitor_minute_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle count per monitor and event minute ``yyyyMMddHHmm``."""
    passes = load(spark, data_dir, "car_passes").where(F.col("monitor_id").isNotNull())
    return passes.groupBy("monitor_id", utc_minute_key("event_time").alias("minute")).agg(
        F.count_distinct("seq").alias("flow")
    )


MONITOR_MINUTE_FLOW_SQL = """
SELECT monitor_id, strftime(event_time AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS minute,
       count(DISTINCT seq) AS flow
FROM car_passes WHERE monitor_id IS NOT NULL
GROUP BY ALL
"""


def monitor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly profile per monitor: passes, distinct cars, mean and top speed."""
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    car = F.when(F.col("car_id") != "", F.col("car_id"))
    return p.groupBy("monitor_id", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("flow"),
        F.count_distinct(car).alias("cars"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
    )


MONITOR_HOURLY_STATS_SQL = """
SELECT monitor_id, make_timestamp(floor(epoch_us(event_time) / 3600000000)::BIGINT * 3600000000) AS hour_start,
       count(*) AS flow,
       count(DISTINCT CASE WHEN car_id <> '' THEN car_id END) AS cars,
       avg(speed)::DOUBLE AS avg_speed, max(speed) AS max_speed
FROM (SELECT DISTINCT ON (seq) * FROM car_passes) p
WHERE monitor_id IS NOT NULL
GROUP BY ALL
"""


def top_monitors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest monitors of each event hour."""
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    g = p.groupBy(utc_hour_start("event_time").alias("hour_start"), "monitor_id").agg(
        F.count(F.lit(1)).alias("flow")
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("flow").desc(), F.col("monitor_id"))
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 10)
        .select("hour_start", "rank", "monitor_id", "flow")
    )


TOP_MONITORS_PER_HOUR_SQL = """
WITH g AS (
  SELECT make_timestamp(floor(epoch_us(event_time) / 3600000000)::BIGINT * 3600000000) AS hour_start,
         monitor_id, count(*) AS flow
  FROM (SELECT DISTINCT ON (seq) * FROM car_passes) p
  WHERE monitor_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY flow DESC, monitor_id)::INTEGER AS rank FROM g)
SELECT hour_start, rank, monitor_id, flow FROM r WHERE rank <= 10
"""


def late_pass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed health per monitor and arrival hour: records, late records, worst delay."""
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    delay_ms = epoch_millis("arrival_time") - epoch_millis("event_time")
    return p.groupBy("monitor_id", utc_hour_start("arrival_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay_ms > 60_000, True)).alias("late"),
        F.max(delay_ms).alias("max_delay_ms"),
    )


LATE_PASS_REPORT_SQL = """
SELECT monitor_id, make_timestamp(floor(epoch_us(arrival_time) / 3600000000)::BIGINT * 3600000000) AS hour_start,
       count(*) AS records,
       count(*) FILTER (WHERE epoch_ms(arrival_time) - epoch_ms(event_time) > 60000) AS late,
       max(epoch_ms(arrival_time) - epoch_ms(event_time)) AS max_delay_ms
FROM (SELECT DISTINCT ON (seq) * FROM car_passes) p
WHERE monitor_id IS NOT NULL
GROUP BY ALL
"""


def _known_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_passes(spark, data_dir, F.col("car_id").isNotNull() & (F.col("car_id") != ""))


def car_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car and day: passes, distinct monitors, first and last pass, top speed."""
    p = _known_cars(spark, data_dir)
    return p.groupBy("car_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_distinct("monitor_id").alias("monitors"),
        F.min("event_time").alias("first_pass"),
        F.max("event_time").alias("last_pass"),
        F.max("speed").alias("max_speed"),
    )


CAR_DAILY_SUMMARY_SQL = """
SELECT car_id, (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS passes,
       count(DISTINCT monitor_id) AS monitors,
       min(event_time AT TIME ZONE 'UTC') AS first_pass, max(event_time AT TIME ZONE 'UTC') AS last_pass,
       max(speed) AS max_speed
FROM (SELECT DISTINCT ON (seq) * FROM car_passes) p
WHERE car_id IS NOT NULL AND car_id <> ''
GROUP BY ALL
"""


def top_cars_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty cars with the most passes each day."""
    p = _known_cars(spark, data_dir)
    g = p.groupBy(utc_day("event_time").alias("day"), "car_id").agg(F.count(F.lit(1)).alias("passes"))
    w = Window.partitionBy("day").orderBy(F.col("passes").desc(), F.col("car_id"))
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 20)
        .select("day", "rank", "car_id", "passes")
    )


TOP_CARS_PER_DAY_SQL = """
WITH g AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, car_id, count(*) AS passes
           FROM (SELECT DISTINCT ON (seq) * FROM car_passes) p
           WHERE car_id IS NOT NULL AND car_id <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY passes DESC, car_id)::INTEGER AS rank FROM g)
SELECT day, rank, car_id, passes FROM r WHERE rank <= 20
"""


def approx_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cars per monitor per day, for dashboards over the full feed.

    Copies of a record carry the same car, so no de-duplication pass is
    needed.  The count is exact (see ``approx_distinct_callers`` for why a
    sketch is not used): one shuffle of distinct (monitor, day, car) triples,
    de-duplicated map-side.
    """
    p = load(spark, data_dir, "car_passes").where(
        F.col("monitor_id").isNotNull() & F.col("car_id").isNotNull() & (F.col("car_id") != "")
    )
    return p.groupBy("monitor_id", utc_day("event_time").alias("day")).agg(
        F.count_distinct("car_id").alias("cars")
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 85th percentile speed per monitor (rank error 0.1%)."""
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull() & F.col("speed").isNotNull())
    return p.groupBy("monitor_id").agg(
        F.count("speed").alias("n"),
        F.percentile_approx("speed", 0.5, 1000).alias("p50"),
        F.percentile_approx("speed", 0.85, 1000).alias("p85"),
    )


def segment_travel_times(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Direct transitions between monitors per car: count and mean travel time.

    The previous record of each car is found per (car, time range), so a car
    that passes very often is split over many tasks.
    """
    p = _known_cars(spark, data_dir).where(F.col("monitor_id").isNotNull())
    p = p.select(
        "car_id",
        "seq",
        F.unix_micros("event_time").alias("t_us"),
        F.struct(F.col("monitor_id").alias("m"), F.unix_micros("event_time").alias("t")).alias("here"),
    )
    p = ordered.keyed_previous(p, ["car_id"], ["t_us", "seq"], "here", "prev", width=width or ordered.HOUR_US)
    moves = p.where(F.col("prev").isNotNull() & (F.col("prev.m") != F.col("here.m")))
    return moves.groupBy(F.col("prev.m").alias("from_monitor"), F.col("here.m").alias("to_monitor")).agg(
        F.count(F.lit(1)).alias("transitions"),
        (F.avg(F.col("here.t") - F.col("prev.t")) / 1_000_000).alias("avg_seconds"),
    )


SEGMENT_TRAVEL_TIMES_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes),
q AS (SELECT car_id, monitor_id, epoch_us(event_time) AS t,
             lag(monitor_id) OVER (PARTITION BY car_id ORDER BY event_time, seq) AS pm,
             lag(epoch_us(event_time)) OVER (PARTITION BY car_id ORDER BY event_time, seq) AS pt
      FROM p WHERE car_id IS NOT NULL AND car_id <> '' AND monitor_id IS NOT NULL)
SELECT pm AS from_monitor, monitor_id AS to_monitor, count(*) AS transitions,
       avg(t - pt)::DOUBLE / 1000000 AS avg_seconds
FROM q WHERE pm IS NOT NULL AND pm <> monitor_id
GROUP BY ALL
"""


def monitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time traffic sessions per monitor, closed by 10 s without a pass."""
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    return windows.session_count(p, ["monitor_id"], "event_time", 10)


MONITOR_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) monitor_id, epoch_us(event_time) AS t FROM car_passes WHERE monitor_id IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY monitor_id ORDER BY t) <= 10000000 THEN 0 ELSE 1 END AS brk FROM p),
s AS (SELECT *, sum(brk) OVER (PARTITION BY monitor_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT monitor_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 10000000) AS session_end,
       count(*) AS flow
FROM s GROUP BY monitor_id, sid
"""


def rebalance_passes(spark: SparkSession, data_dir: str, partitions: int = 80) -> DataFrame:
    """Every pass record, spread evenly over ``partitions`` partitions."""
    return rows.rebalance(load(spark, data_dir, "car_passes"), partitions, order_col="seq")


def split_select_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even record numbers routed to 'first', odd to 'second'; select 'first'."""
    keys = load(spark, data_dir, "car_passes").select("seq").distinct()
    routed = rows.split_select(keys, {"first": F.col("seq") % 2 == 0, "second": F.col("seq") % 2 != 0})
    return rows.select_route(routed, "first").select("seq", "routes")


SPLIT_SELECT_PARITY_SQL = """
SELECT DISTINCT seq, ['first'] AS routes FROM car_passes WHERE seq % 2 = 0
"""


def monitor_dimension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality: passes whose road or area disagree with the monitor table.

    Each monitor is fixed to one road and one area; a record carrying
    another road or area points to a misconfigured camera or a corrupted
    record.  One row per (monitor, field, recorded value) with the expected
    value and the number of distinct records.  The monitor table is
    broadcast after its size is checked.
    """
    from eventide.operators.joins import sized_broadcast

    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    info = load(spark, data_dir, "monitor_info").select(
        "monitor_id", F.col("road_id").alias("_road"), F.col("area_id").alias("_area")
    )
    j = p.join(sized_broadcast(info), "monitor_id", "left")
    checks = F.array(
        F.struct(F.lit("road_id").alias("field"), F.col("road_id").alias("recorded"), F.col("_road").alias("expected")),
        F.struct(F.lit("area_id").alias("field"), F.col("area_id").alias("recorded"), F.col("_area").alias("expected")),
    )
    bad = j.select("monitor_id", F.explode(checks).alias("c")).where(
        ~F.col("c.recorded").eqNullSafe(F.col("c.expected"))
    )
    return bad.groupBy("monitor_id", F.col("c.field").alias("field"), F.col("c.recorded").alias("recorded"),
                       F.col("c.expected").alias("expected")).agg(F.count(F.lit(1)).alias("records"))


MONITOR_DIMENSION_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes WHERE monitor_id IS NOT NULL),
j AS (SELECT p.monitor_id, p.road_id, p.area_id, m.road_id AS er, m.area_id AS ea
      FROM p LEFT JOIN monitor_info m USING (monitor_id))
SELECT monitor_id, 'road_id' AS field, road_id AS recorded, er AS expected, count(*) AS records
FROM j WHERE road_id IS DISTINCT FROM er GROUP BY ALL
UNION ALL
SELECT monitor_id, 'area_id' AS field, area_id AS recorded, ea AS expected, count(*) AS records
FROM j WHERE area_id IS DISTINCT FROM ea GROUP BY ALL
"""


def camera_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes per camera and event hour, with the monitor's camera count and
    the camera's share of its monitor's passes in that hour, to spot
    cameras that stopped sending or carry a monitor alone."""
    from eventide.operators.joins import sized_broadcast

    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    g = p.groupBy("monitor_id", "camera_id", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("passes")
    )
    w = Window.partitionBy("monitor_id", "hour_start")
    g = g.withColumn("share", F.col("passes") / F.sum("passes").over(w))
    info = load(spark, data_dir, "monitor_info").select("monitor_id", "cameras")
    return g.join(sized_broadcast(info), "monitor_id", "left").select(
        "monitor_id", "camera_id", "hour_start", "passes", "cameras", "share"
    )


CAMERA_HOURLY_LOAD_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes WHERE monitor_id IS NOT NULL),
g AS (SELECT monitor_id, camera_id,
             make_timestamp(floor(epoch_us(event_time) / 3600000000)::BIGINT * 3600000000) AS hour_start,
             count(*) AS passes FROM p GROUP BY ALL)
SELECT g.monitor_id, camera_id, hour_start, passes, m.cameras,
       passes / sum(passes) OVER (PARTITION BY g.monitor_id, hour_start) AS share
FROM g LEFT JOIN monitor_info m USING (monitor_id)
"""


def monitor_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes whose speed is more than three standard deviations from their
    monitor's mean for that event hour (sentinel speeds included), for
    camera calibration.

    Mean and deviation come from one aggregation per (monitor, hour), joined
    back; hours with fewer than two speeds have no deviation and no outliers.
    """
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull() & F.col("speed").isNotNull())
    p = p.withColumn("hour_start", utc_hour_start("event_time"))
    stats = p.groupBy("monitor_id", "hour_start").agg(
        F.avg("speed").alias("mean_speed"), F.stddev_samp("speed").alias("stddev_speed")
    )
    j = p.join(stats, ["monitor_id", "hour_start"])
    out = j.where(F.abs(F.col("speed") - F.col("mean_speed")) > 3 * F.col("stddev_speed"))
    return out.select("monitor_id", "hour_start", "seq", "speed", "mean_speed", "stddev_speed")


MONITOR_SPEED_OUTLIERS_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, monitor_id, speed,
                  make_timestamp(floor(epoch_us(event_time) / 3600000000)::BIGINT * 3600000000) AS hour_start
           FROM car_passes WHERE monitor_id IS NOT NULL AND speed IS NOT NULL),
s AS (SELECT monitor_id, hour_start, avg(speed)::DOUBLE AS mean_speed, stddev_samp(speed) AS stddev_speed
      FROM p GROUP BY ALL)
SELECT p.monitor_id, p.hour_start, p.seq, p.speed, s.mean_speed, s.stddev_speed
FROM p JOIN s USING (monitor_id, hour_start)
WHERE abs(p.speed - s.mean_speed) > 3 * s.stddev_speed
"""


def monitor_daily_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed percentiles per monitor, day of week (1 is Monday) and hour.

    Rows are counted per speed first, so the percentiles are found among few
    rows however many cars passed.
    """
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull() & F.col("speed").isNotNull())
    group = ["monitor_id", "day_of_week", "hour"]
    hour = F.pmod(F.floor(F.unix_micros("event_time") / ordered.HOUR_US), F.lit(24)).cast("int")
    speeds = p.groupBy(
        "monitor_id", (F.weekday(utc_day("event_time")) + 1).alias("day_of_week"), hour.alias("hour"), "speed"
    ).agg(F.count(F.lit(1)).alias("n"))
    speeds = speeds.withColumns({
        "upto": F.sum("n").over(Window.partitionBy(*group).orderBy("speed")),
        "passes": F.sum("n").over(Window.partitionBy(*group)),
    })
    percentiles = [F.min(F.when(F.col("upto") * 100 >= F.col("passes") * k, F.col("speed"))).alias(f"p{k}") for k in (15, 50, 85)]
    found = speeds.groupBy(*group).agg(F.sum("n").alias("passes"), *percentiles)
    return found.select(*group, (F.col("day_of_week") > 5).alias("weekend"), "passes", "p15", "p50", "p85")


MONITOR_DAILY_SPEED_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) monitor_id, speed, event_time AT TIME ZONE 'UTC' AS t FROM car_passes),
r AS (SELECT monitor_id, isodow(t)::INT AS day_of_week, hour(t)::INT AS hour, speed,
             row_number() OVER g AS k, count(*) OVER (PARTITION BY monitor_id, isodow(t), hour(t)) AS n
      FROM p WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
      WINDOW g AS (PARTITION BY monitor_id, isodow(t), hour(t) ORDER BY speed))
SELECT monitor_id, day_of_week, hour, day_of_week > 5 AS weekend, count(*) AS passes,
       min(speed) FILTER (100 * k >= 15 * n) AS p15, min(speed) FILTER (100 * k >= 50 * n) AS p50,
       min(speed) FILTER (100 * k >= 85 * n) AS p85
FROM r GROUP BY ALL
"""


def monitor_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected passes per monitor and hour of the latest day, next to those that came.

    The days before are counted per monitor and hour of day.  Single counts are
    noisy, so they are drawn towards what the monitor's daily traffic and the
    hour's share of all traffic suggest: the mean of a Gamma prior after Poisson
    counts, whose strength comes from how far all counts lie from that.
    """
    p = distinct_passes(spark, data_dir, F.col("monitor_id").isNotNull())
    hour = F.floor(F.unix_micros("event_time") / ordered.HOUR_US)
    hours = cut_lineage(p.groupBy("monitor_id", hour.alias("h")).agg(F.count(F.lit(1)).alias("n")))
    first, last = hours.agg(F.floor(F.min("h") / 24), F.floor(F.max("h") / 24)).first()
    days, test = (last - first, last * 24) if last is not None else (0, 0)
    past = F.coalesce(F.sum(F.when(F.col("h") < test, F.col("n"))), F.lit(0)).alias("past")
    actual = F.coalesce(F.sum(F.when(F.col("h") >= test, F.col("n"))), F.lit(0)).alias("actual")
    counts = hours.groupBy("monitor_id", F.pmod("h", F.lit(24)).alias("hour")).agg(past, actual)
    monitors = hours.where(F.col("h") < test).groupBy("monitor_id").agg(F.sum("n").alias("monitor_past"))
    grid = monitors.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))))
    shares = counts.groupBy("hour").agg(F.sum("past").alias("hour_past"))
    shares = shares.withColumn("share", F.col("hour_past") / F.sum("hour_past").over(Window.partitionBy()))
    grid = grid.join(counts, ["monitor_id", "hour"], "left").join(F.broadcast(shares.select("hour", "share")), "hour", "left")
    grid = grid.fillna(0, ["past", "actual", "share"]).withColumn("usual", F.col("monitor_past") * F.col("share"))
    usual, past = F.col("usual"), F.col("past")
    square, excess = grid.agg(F.sum(usual * usual), F.sum((past - usual) * (past - usual) - usual)).first()
    # The prior counts as many passes as this; without excess spread, only the usual number counts.
    strength = square / excess if excess and excess > 0 else None
    expected = usual if strength is None else F.when(usual > 0, usual * (past + strength) / (usual + strength)).otherwise(0.0)
    return grid.select(
        "monitor_id",
        F.timestamp_seconds((F.col("hour") + test) * 3600).alias("hour_start"),
        (expected / max(days, 1)).alias("forecast"),
        "actual",
    )

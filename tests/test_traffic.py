import pytest
from eventide.plans import traffic
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (traffic.monitor_flow_tumbling, traffic.MONITOR_FLOW_TUMBLING_SQL),
    (traffic.car_speed_avg_tumbling, traffic.CAR_SPEED_AVG_TUMBLING_SQL),
    
    (traffic.window_speed_sort, traffic.WINDOW_SPEED_SORT_SQL),
    (traffic.window_speed_extremes, traffic.WINDOW_SPEED_EXTREMES_SQL),
    (traffic.monitor_minute_flow, traffic.MONITOR_MINUTE_FLOW_SQL),
    (traffic.monitor_hourly_stats, traffic.MONITOR_HOURLY_STATS_SQL),
    (traffic.top_monitors_per_hour, traffic.TOP_MONITORS_PER_HOUR_SQL),
    (traffic.late_pass_report, traffic.LATE_PASS_REPORT_SQL),
    (traffic.car_daily_summary, traffic.CAR_DAILY_SUMMARY_SQL),
    (traffic.top_cars_per_day, traffic.TOP_CARS_PER_DAY_SQL),
    (traffic.segment_travel_times, traffic.SEGMENT_TRAVEL_TIMES_SQL),
    (traffic.monitor_daily_speed_profile, traffic.MONITOR_DAILY_SPEED_PROFILE_SQL),
    (traffic.monitor_sessions, traffic.MONITOR_SESSIONS_SQL),
    (traffic.split_select_parity, traffic.SPLIT_SELECT_PARITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_segment_travel_times_split_buckets(spark, odd):
    """Small time buckets split every car; the result must not change."""
    df = traffic.segment_travel_times(spark, odd, width=3_600_000_000)
    assert_same(df, traffic.SEGMENT_TRAVEL_TIMES_SQL, odd)


def test_approx_distinct_cars_within_error(spark, odd):
    got = {(r.monitor_id, r.day): r.cars for r in traffic.approx_distinct_cars(spark, odd).collect()}
    _, exact = duckdb_rows(
        """SELECT monitor_id, (event_time AT TIME ZONE 'UTC')::DATE, count(DISTINCT car_id)
           FROM car_passes WHERE monitor_id IS NOT NULL AND car_id IS NOT NULL AND car_id <> ''
           GROUP BY ALL""",
        odd,
    )
    assert len(got) == len(exact)
    for m, d, n in exact:
        assert abs(got[(m, d)] - n) <= 0.05 * n


def test_approx_speed_quantiles_rank_error(spark, odd):
    got = {r.monitor_id: r for r in traffic.approx_speed_quantiles(spark, odd).collect()}
    _, speeds = duckdb_rows(
        """SELECT monitor_id, list(speed ORDER BY speed) FROM
           (SELECT DISTINCT ON (seq) * FROM car_passes) WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
           GROUP BY 1""",
        odd,
    )
    assert len(got) == len(speeds)
    for m, values in speeds:
        r = got[m]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.85, r.p85)):
            lo = max(0, int(q * n - 0.01 * n) - 1)
            hi = min(n - 1, int(q * n + 0.01 * n) + 1)
            assert values[lo] <= v <= values[hi]


def test_sliding_speed_sort_against_brute_force(spark, sf001):
    df = traffic.sliding_speed_sort(spark, sf001)
    assert_same(
        df,
        """WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes WHERE speed IS NOT NULL),
        k AS (SELECT seq, car_id, speed, floor(epoch_us(arrival_time) / 5000000)::BIGINT - i AS w
              FROM p, range(0, 360) t(i)),
        r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY speed, seq)::INTEGER AS rank,
                     arg_min_null(car_id, (speed, seq)) OVER (PARTITION BY w) AS min_car_id,
                     arg_max_null(car_id, (speed, seq)) OVER (PARTITION BY w) AS max_car_id FROM k)
        SELECT make_timestamp(w * 5000000) AS window_start, make_timestamp(w * 5000000 + 1800000000) AS window_end,
               rank, seq, car_id, speed, min_car_id, max_car_id FROM r""",
        sf001,
    )


def test_rebalance_even_and_complete(spark, odd):
    df = traffic.rebalance_passes(spark, odd, partitions=80)
    sizes = df.rdd.glom().map(len).collect()
    assert len(sizes) == 80
    assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == spark.read.parquet(f"{odd}/car_passes.parquet").count()
    src = spark.read.parquet(f"{odd}/car_passes.parquet")
    assert df.exceptAll(src).isEmpty() and src.exceptAll(df).isEmpty()


def test_car_speed_avg_sliding(spark, sf001):
    assert_same(traffic.car_speed_avg_sliding(spark, sf001), traffic.CAR_SPEED_AVG_SLIDING_SQL, sf001)


@pytest.mark.parametrize(
    "job,sql",
    [(traffic.monitor_dimension_mismatch, traffic.MONITOR_DIMENSION_MISMATCH_SQL),
     (traffic.camera_hourly_load, traffic.CAMERA_HOURLY_LOAD_SQL),
     (traffic.monitor_speed_outliers, traffic.MONITOR_SPEED_OUTLIERS_SQL)],
    ids=["mismatch", "camera_load", "outliers"],
)
def test_monitor_table_jobs(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_monitor_flow_forecast_beats_hourly_mean(spark, data_root, table):
    folder = f"{data_root}/{table}"
    rows = {(r.monitor_id, r.hour_start): (r.forecast, r.actual) for r in traffic.monitor_flow_forecast(spark, folder).collect()}
    _, naive = duckdb_rows(
        """WITH p AS (SELECT DISTINCT ON (seq) monitor_id AS m, event_time AT TIME ZONE 'UTC' AS t FROM car_passes WHERE monitor_id IS NOT NULL),
           d AS (SELECT min(t)::DATE AS a, max(t)::DATE AS b FROM p)
           SELECT g.m, d.b + to_hours(h), count(p.t) FILTER (p.t < d.b) / (d.b - d.a), count(p.t) FILTER (p.t >= d.b)
           FROM (SELECT DISTINCT m FROM p, d WHERE t < b) g CROSS JOIN range(24) r(h) CROSS JOIN d
           LEFT JOIN p ON p.m = g.m AND hour(p.t) = h GROUP BY g.m, h, d.a, d.b""",
        folder,
    )
    assert len(rows) == len(naive)
    assert all(rows[m, t][1] == n for m, t, _, n in naive)
    assert all(f >= 0 for f, _ in rows.values())
    error = sum((rows[m, t][0] - n) ** 2 for m, t, _, n in naive)
    assert error <= 0.95 * sum((mean - n) ** 2 for _, _, mean, n in naive)


def brute_ranks(rows, size, slide):
    """(window start, seq, rank, slowest, fastest) by sorting every window; times in seconds."""
    held = {}
    for seq, car, speed, t in rows:
        if speed is not None and t is not None:
            for start in range(t - t % slide, t - size, -slide):
                held.setdefault(start, []).append((speed, seq, car))
    for start, own in held.items():
        own.sort(key=lambda r: r[:2])
        for i, (_, seq, _) in enumerate(own):
            yield start, seq, i + 1, own[0][2], own[-1][2]

import pytest

from eventide.plans import calls
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (calls.station_success_calls, calls.STATION_SUCCESS_CALLS_SQL),
    (calls.station_call_count, calls.STATION_CALL_COUNT_SQL),
    (calls.calls_per_station, calls.CALLS_PER_STATION_SQL),
    (calls.tumble_success_calls, calls.TUMBLE_SUCCESS_CALLS_SQL),
    (calls.tumble_call_duration, calls.TUMBLE_CALL_DURATION_SQL),
    (calls.hop_call_duration, calls.HOP_CALL_DURATION_SQL),
    (calls.station_hourly_success_rate, calls.STATION_HOURLY_SUCCESS_RATE_SQL),
    (calls.station_call_sessions, calls.STATION_CALL_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_approx_distinct_callers_within_error(spark, odd):
    got = {(r.sid, r.day): r.callers for r in calls.approx_distinct_callers(spark, odd).collect()}
    _, exact = duckdb_rows(
        """SELECT trim(sid), make_timestamp(call_time * 1000)::DATE, count(DISTINCT trim(call_out))
           FROM station_calls GROUP BY 1, 2""",
        odd,
    )
    assert len(got) == len(exact)
    for s, d, n in exact:
        assert abs(got[(s, d)] - n) <= 0.05 * n


def test_call_duration_quantiles_rank_error(spark, odd):
    got = {r.sid: r for r in calls.call_duration_quantiles(spark, odd).collect()}
    _, durations = duckdb_rows(
        """SELECT trim(sid), list(duration ORDER BY duration) FROM station_calls
           WHERE trim(call_type) = 'success' GROUP BY 1""",
        odd,
    )
    assert len(got) == len(durations)
    for s, values in durations:
        r = got[s]
        n = len(values)
        assert r.calls == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = max(0, int(q * n - 0.01 * n) - 1)
            hi = min(n - 1, int(q * n + 0.01 * n) + 1)
            assert values[lo] <= v <= values[hi]


def test_any_white_space_around_fields_is_trimmed(spark, tmp_path):
    # Made-up calls whose fields carry tabs and line ends.
    rows = [("\tstation_1 ", "1\r", " 2", "success\t\n", 1000, 5), ("station_1", "3", "4", "fail", 2000, 0)]
    schema = "sid string, call_out string, call_in string, call_type string, call_time long, duration long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/station_calls.parquet")
    assert [tuple(r) for r in calls.station_success_calls(spark, str(tmp_path)).collect()] == [("station_1", "1", "2", "success")]

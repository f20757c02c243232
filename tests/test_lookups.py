import os

import pytest
from pyspark import SparkFiles

from eventide.operators import joins
from eventide.plans import lookups
from eventide.plans.common import distinct_passes
from eventide.sources.tables import load
from tests.oracle import assert_same

CASES = [
    (lookups.area_city_lookup, lookups.AREA_CITY_LOOKUP_SQL),
    (lookups.overspeed_by_city_day, lookups.OVERSPEED_BY_CITY_DAY_SQL),
    (lookups.owner_lookup_cached, lookups.OWNER_LOOKUP_CACHED_SQL),
    (lookups.owner_refreshing_lookup, lookups.OWNER_REFRESHING_LOOKUP_SQL),
    (lookups.owner_connected_lookup, lookups.OWNER_CONNECTED_LOOKUP_SQL),
    (lookups.city_asof_lookup, lookups.CITY_ASOF_LOOKUP_SQL),
    (lookups.owner_overspeed_notice, lookups.OWNER_OVERSPEED_NOTICE_SQL),
    (lookups.owner_history, lookups.OWNER_HISTORY_SQL),
    (lookups.car_cell_values, lookups.CAR_CELL_VALUES_SQL),
    (lookups.car_cell_qualifiers, lookups.CAR_CELL_QUALIFIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_cached_lookup_twice_in_one_session(spark, odd):
    """Each run ships its own file; running twice must not break later tasks."""
    first = lookups.owner_lookup_cached(spark, odd).count()
    second = lookups.owner_lookup_cached(spark, odd).count()
    assert first == second
    assert spark.range(10).count() == 10


def test_cached_lookup_distributes_a_single_file(spark, odd):
    """Clusters refuse to distribute a local folder."""
    before = set(spark.sparkContext.listFiles)
    lookups.owner_lookup_cached(spark, odd)
    (added,) = set(spark.sparkContext.listFiles) - before
    assert os.path.isfile(SparkFiles.get(os.path.basename(added)))


def test_asof_lookup_reads_a_short_part_of_a_long_history(spark):
    """Updates 0, 0, 2, 2, 4, 4... of one key: equal times stand on both sides of a list's end."""
    updates = spark.range(1, 2000).selectExpr("'k' AS k", "id AS o", "timestamp_seconds(id div 2 * 2) AS u", "'v' || id AS v")
    facts = spark.range(-1, 2010).selectExpr("id AS seq", "if(id = 7, 'other', 'k') AS k", "timestamp_seconds(id) AS t")
    for strict in (True, False):
        got = joins.asof_lookup(facts, updates, "k", "t", "u", "v", "v", "none", update_order="o", strictly_before=strict)
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert "_ev_block" in plan and "_ev_is_fact" not in plan
        for r in got.collect():
            last = min((r.seq - strict) // 2 * 2 + 1, 1999)
            assert r.v == ("none" if last < 1 or r.seq == 7 else f"v{last}"), r


def test_owner_history_gap_and_null_name(spark, tmp_path):
    """A car missing from one snapshot starts anew; a null name equals a null name."""
    rows = [(1, "a", "x"), (2, "a", "x"), (4, "a", "x"), (1, "b", None), (2, "b", None), (3, "b", "y"), (3, "c", "z"), (4, "c", "z")]
    df = spark.createDataFrame(rows, "t bigint, car_id string, name string")
    df.selectExpr("timestamp_seconds(t) AS snapshot_time", "car_id", "name").write.parquet(f"{tmp_path}/car_owners.parquet")
    found = lookups.owner_history(spark, str(tmp_path)).selectExpr("car_id", "name", "unix_seconds(valid_from)", "unix_seconds(valid_to)")
    assert {tuple(r) for r in found.collect()} == {
        ("a", "x", 1, 3), ("a", "x", 4, None), ("b", None, 1, 3), ("b", "y", 3, 4), ("c", "z", 3, None)
    }


def test_asof_lookup_same_with_and_without_broadcast(spark, odd):
    passes = distinct_passes(spark, odd).select("seq", "area_id", "arrival_time")
    updates = load(spark, odd, "city_updates")
    small, large = (
        joins.asof_lookup(
            passes, updates, "area_id", "arrival_time", "update_time", "city", "city", "none",
            update_order="seq", update_key="id", max_rows=rows,
        )
        for rows in (joins.BROADCAST_MAX_ROWS, 0)
    )
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(area_id" not in plan and "BroadcastHashJoin" in plan

"""Enrichment of vehicle passes with the city and owner dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import parse_java_long
from eventide.functions.time import utc_day
from eventide.operators import joins
from eventide.plans.common import distinct_passes
from eventide.sources.tables import load

NOT_FOUND_CITY = "not found city"
NOT_FOUND_NAME = "not found name"


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city file keyed by integer id: '001' is 1, later lines win.

    One trailing carriage return on a city is the line ending of a file
    written on another platform and is removed.
    """
    cities = load(spark, data_dir, "city_names").select(
        parse_java_long("id").alias("area"),
        F.regexp_replace("city", "\r\\z", "").alias("city"),
        "line_no",
    )
    return joins.latest_per_key(cities.where(F.col("area").isNotNull()), ["area"], "line_no", ["city"])


def with_city(passes: DataFrame, cities: DataFrame) -> DataFrame:
    return joins.lookup(passes, cities, parse_java_long("area_id"), "area", "city", "city", NOT_FOUND_CITY)


def area_city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass with the city of its area, from the cached city file.

    The de-duplicated dimension is broadcast, which ships it to every task
    once; its size is checked before it is broadcast.
    """
    passes = distinct_passes(spark, data_dir).select("seq", "area_id")
    return with_city(passes, city_dimension(spark, data_dir)).select("seq", "area_id", "city")


AREA_CITY_LOOKUP_SQL = """
WITH c AS (SELECT TRY_CAST(id AS BIGINT) AS area, regexp_replace(city, '\\r$', '') AS city, line_no
           FROM city_names WHERE regexp_matches(id, '^[+-]?[0-9]+$')),
d AS (SELECT area, arg_max_null(city, line_no) AS city FROM c GROUP BY area),
p AS (SELECT DISTINCT ON (seq) seq, area_id FROM car_passes)
SELECT p.seq, p.area_id, coalesce(d.city, 'not found city') AS city
FROM p LEFT JOIN d ON d.area = (CASE WHEN regexp_matches(p.area_id, '^[+-]?[0-9]+$') THEN TRY_CAST(p.area_id AS BIGINT) END)
"""


def overspeed_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily overspeeding per city: passes above 100 km/h and distinct cars."""
    fast = distinct_passes(spark, data_dir, F.col("speed") > 100)
    enriched = with_city(fast, city_dimension(spark, data_dir))
    car = F.when(F.col("car_id") != "", F.col("car_id"))
    return enriched.groupBy(utc_day("event_time").alias("day"), "city").agg(
        F.count(F.lit(1)).alias("passes"), F.count_distinct(car).alias("cars")
    )


OVERSPEED_BY_CITY_DAY_SQL = """
WITH c AS (SELECT TRY_CAST(id AS BIGINT) AS area, regexp_replace(city, '\\r$', '') AS city, line_no
           FROM city_names WHERE regexp_matches(id, '^[+-]?[0-9]+$')),
d AS (SELECT area, arg_max_null(city, line_no) AS city FROM c GROUP BY area),
p AS (SELECT DISTINCT ON (seq) * FROM car_passes),
e AS (SELECT p.*, coalesce(d.city, 'not found city') AS city
      FROM p LEFT JOIN d ON d.area = (CASE WHEN regexp_matches(p.area_id, '^[+-]?[0-9]+$') THEN TRY_CAST(p.area_id AS BIGINT) END)
      WHERE p.speed > 100)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, city, count(*) AS passes,
       count(DISTINCT CASE WHEN car_id <> '' THEN car_id END) AS cars
FROM e GROUP BY ALL
"""


def first_owner_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner file as first loaded: the rows of the earliest snapshot."""
    owners = load(spark, data_dir, "car_owners")
    first = owners.agg(F.min("snapshot_time").alias("_t0"))
    return owners.join(F.broadcast(first), owners.snapshot_time == F.col("_t0"), "left_semi")


def owner_lookup_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass with its owner's name from the distributed owner file."""
    from eventide.operators.udfs import cached_file_lookup

    passes = distinct_passes(spark, data_dir).select("seq", "car_id")
    owners = first_owner_snapshot(spark, data_dir).select("car_id", "name")
    return cached_file_lookup(passes, owners, "car_id", "name", "name", NOT_FOUND_NAME)


OWNER_LOOKUP_CACHED_SQL = """
WITH o AS (SELECT car_id, name FROM car_owners WHERE snapshot_time = (SELECT min(snapshot_time) FROM car_owners)),
p AS (SELECT DISTINCT ON (seq) seq, car_id FROM car_passes)
SELECT p.seq, p.car_id, CASE WHEN o.car_id IS NOT NULL THEN o.name ELSE 'not found name' END AS name
FROM p LEFT JOIN o ON o.car_id = p.car_id
"""


def _owner_asof(passes: DataFrame, owners: DataFrame) -> DataFrame:
    return joins.asof_lookup(
        passes, owners, "car_id", "arrival_time", "snapshot_time", "name", "name",
        NOT_FOUND_NAME, strictly_before=False,
    )


def owner_refreshing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass with the owner name known when it arrived.

    Each reload upserts, so a car keeps the name of the latest snapshot that
    contained it.  In batch this is an as-of lookup against the snapshots.
    """
    passes = distinct_passes(spark, data_dir).select("seq", "car_id", "arrival_time")
    owners = load(spark, data_dir, "car_owners")
    return _owner_asof(passes, owners).select("seq", "car_id", "name")


OWNER_REFRESHING_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, car_id, arrival_time FROM car_passes),
m AS (SELECT p.seq, arg_max_null(o.name, o.snapshot_time) AS name, count(o.car_id) AS hits
      FROM p LEFT JOIN car_owners o ON o.car_id = p.car_id AND o.snapshot_time <= p.arrival_time
      GROUP BY p.seq)
SELECT p.seq, p.car_id, CASE WHEN m.hits > 0 THEN m.name ELSE 'not found name' END AS name
FROM p JOIN m USING (seq)
"""


def owner_connected_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes connected with the owner file: names for facts, acks for loads."""
    passes = distinct_passes(spark, data_dir).select("seq", "car_id", "arrival_time")
    owners = load(spark, data_dir, "car_owners")
    facts = _owner_asof(passes, owners).select(
        F.lit("fact").alias("kind"), F.col("seq").alias("ref"), "car_id", "name"
    )
    loads = owners.select(F.lit("load").alias("kind"), F.lit(None).cast("bigint").alias("ref"), "car_id", "name")
    return facts.unionByName(loads)


OWNER_CONNECTED_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, car_id, arrival_time FROM car_passes),
m AS (SELECT p.seq, arg_max_null(o.name, o.snapshot_time) AS name, count(o.car_id) AS hits
      FROM p LEFT JOIN car_owners o ON o.car_id = p.car_id AND o.snapshot_time <= p.arrival_time
      GROUP BY p.seq)
SELECT 'fact' AS kind, p.seq AS ref, p.car_id, CASE WHEN m.hits > 0 THEN m.name ELSE 'not found name' END AS name
FROM p JOIN m USING (seq)
UNION ALL
SELECT 'load' AS kind, NULL::BIGINT AS ref, car_id, name FROM car_owners
"""


def city_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass with its area's city from the broadcast stream of updates.

    A pass sees only updates that arrived strictly before it; results are
    never revised.
    """
    passes = distinct_passes(spark, data_dir).select("seq", "area_id", "arrival_time")
    updates = load(spark, data_dir, "city_updates")
    j = joins.asof_lookup(
        passes, updates, "area_id", "arrival_time", "update_time", "city", "city",
        NOT_FOUND_CITY, update_order="seq", strictly_before=True, update_key="id",
    )
    return j.select("seq", "area_id", "city")


CITY_ASOF_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, area_id, arrival_time FROM car_passes),
m AS (SELECT p.seq, arg_max_null(u.city, (u.update_time, u.seq)) AS city, count(u.id) AS hits
      FROM p LEFT JOIN city_updates u ON u.id = p.area_id AND u.update_time < p.arrival_time
      GROUP BY p.seq)
SELECT p.seq, p.area_id, CASE WHEN m.hits > 0 THEN m.city ELSE 'not found city' END AS city
FROM p JOIN m USING (seq)
"""


def owner_overspeed_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily overspeed notices per car, with the owner known at the last offence."""
    fast = distinct_passes(spark, data_dir, (F.col("speed") > 100) & F.col("car_id").isNotNull() & (F.col("car_id") != ""))
    named = _owner_asof(fast.select("seq", "car_id", "arrival_time", "event_time", "speed"), load(spark, data_dir, "car_owners"))
    return named.groupBy("car_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.max("speed").alias("top_speed"),
        F.max_by("name", F.struct("arrival_time", "seq")).alias("name"),
    )


OWNER_OVERSPEED_NOTICE_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM car_passes),
f AS (SELECT * FROM p WHERE speed > 100 AND car_id IS NOT NULL AND car_id <> ''),
m AS (SELECT f.seq, arg_max_null(o.name, o.snapshot_time) AS name, count(o.car_id) AS hits
      FROM f LEFT JOIN car_owners o ON o.car_id = f.car_id AND o.snapshot_time <= f.arrival_time
      GROUP BY f.seq),
n AS (SELECT f.*, CASE WHEN m.hits > 0 THEN m.name ELSE 'not found name' END AS owner FROM f JOIN m USING (seq))
SELECT car_id, (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS passes, max(speed) AS top_speed,
       arg_max_null(owner, (arrival_time, seq)) AS name
FROM n GROUP BY ALL
"""


def car_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk read of the cell store: each observed plate's values, flattened."""
    keys = load(spark, data_dir, "car_passes").where(F.col("car_id").isNotNull()).select(
        F.col("car_id").alias("row_key")
    ).distinct()
    return joins.cell_values(keys, load(spark, data_dir, "monitor_cells"))


CAR_CELL_VALUES_SQL = """
WITH c AS (SELECT row_key, family, qualifier, arg_max(value, (ts, value)) AS value
           FROM monitor_cells GROUP BY ALL),
k AS (SELECT DISTINCT car_id AS row_key FROM car_passes WHERE car_id IS NOT NULL),
x AS (SELECT c.* FROM c SEMI JOIN k USING (row_key))
SELECT row_key,
       flatten(list(list_filter(string_split(value, '|'), lambda p: p <> '') ORDER BY family, qualifier)) AS values
FROM x GROUP BY row_key
"""


def car_cell_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk read of the cell store: each observed plate's non-empty columns."""
    keys = load(spark, data_dir, "car_passes").where(F.col("car_id").isNotNull()).select(
        F.col("car_id").alias("row_key")
    ).distinct()
    return joins.cell_qualifiers(keys, load(spark, data_dir, "monitor_cells"))


CAR_CELL_QUALIFIERS_SQL = """
WITH c AS (SELECT row_key, family, qualifier, arg_max(value, (ts, value)) AS value
           FROM monitor_cells GROUP BY ALL),
k AS (SELECT DISTINCT car_id AS row_key FROM car_passes WHERE car_id IS NOT NULL),
q AS (SELECT row_key, list_sort(list_distinct(list(qualifier))) AS qs FROM c WHERE value <> '' GROUP BY row_key)
SELECT k.row_key, coalesce(q.qs, []::VARCHAR[]) AS qualifiers FROM k LEFT JOIN q USING (row_key)
"""


def owner_table_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge every owner snapshot into a keyed owner table, never deleting.

    Each snapshot is written as its own partition (named by its time), so
    applying the snapshots again replaces identical partitions; a car's
    current row comes from the latest snapshot that contains it.
    """
    from eventide.session import new_run_dir
    from eventide.sinks.tables import KeyedTable, ddl

    run = run_dir or new_run_dir(spark, "owner_table_upsert")
    table = KeyedTable(f"{run}/owners", ["car_id"])
    rows = load(spark, data_dir, "car_owners").select(
        "car_id", "name", F.col("snapshot_time").alias("updated_at"), F.unix_micros("snapshot_time").alias("batch_id")
    )
    table.upsert_all(rows)
    return table.current(spark, ddl(rows.drop("batch_id"))).select("car_id", "name", "updated_at")


OWNER_TABLE_UPSERT_SQL = """
SELECT car_id, arg_max_null(name, snapshot_time) AS name, max(snapshot_time) AT TIME ZONE 'UTC' AS updated_at
FROM car_owners GROUP BY car_id
"""


def owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners of each car with the time from and up to which they held it.

    A period covers successive snapshots of the register with the car under one
    name.  ``valid_to`` is the first snapshot without it, null if there is none.
    """
    owners = load(spark, data_dir, "car_owners").dropDuplicates(["car_id", "snapshot_time"])
    snapshots = load(spark, data_dir, "car_owners").select("snapshot_time").distinct()
    following = F.lead("snapshot_time").over(Window.orderBy("snapshot_time")).alias("next_time")
    owners = owners.join(joins.sized_broadcast(snapshots.select("snapshot_time", following)), "snapshot_time")
    by_time = Window.partitionBy("car_id").orderBy("snapshot_time")
    goes_on = (F.lag("next_time").over(by_time) == F.col("snapshot_time")) & F.lag("name").over(by_time).eqNullSafe(F.col("name"))
    owners = owners.withColumn("new", F.when(goes_on, 0).otherwise(1))
    owners = owners.withColumn("period", F.sum("new").over(by_time))
    return owners.groupBy("car_id", "period").agg(
        F.first("name").alias("name"),
        F.min("snapshot_time").alias("valid_from"),
        F.max_by("next_time", "snapshot_time").alias("valid_to"),
    ).drop("period")


OWNER_HISTORY_SQL = """
WITH s AS (SELECT t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT snapshot_time AS t FROM car_owners)),
o AS (SELECT DISTINCT car_id, name, n FROM car_owners JOIN s ON t = snapshot_time),
r AS (SELECT *, n - row_number() OVER (PARTITION BY car_id, name ORDER BY n) AS run FROM o),
p AS (SELECT car_id, name, min(n) AS a, max(n) AS b FROM r GROUP BY car_id, name, run)
SELECT car_id, name, f.t AT TIME ZONE 'UTC' AS valid_from, u.t AT TIME ZONE 'UTC' AS valid_to
FROM p JOIN s f ON f.n = a LEFT JOIN s u ON u.n = b + 1
"""

"""Security and business alerts: login-failure bursts and order payment timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns
from eventide.sources.tables import load


def _failed_logins(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Failed logins of known users.

    Late events (time below an earlier event's time) are dropped first, as
    with ascending event-time timestamps; only the exact type 'fail' counts.
    """
    on_time = patterns.drop_late(load(spark, data_dir, "login_events"), "login_time", "id", width=width)
    return on_time.where(F.col("username").isNotNull() & (F.col("login_type") == "fail"))


def failed_login_bursts(spark: SparkSession, data_dir: str, width: int | None = None, bucket: int | None = None) -> DataFrame:
    """Every run of 3+ successive failed logins of a user spanning < 10 s."""
    fails = _failed_logins(spark, data_dir, width)
    return patterns.repeated_within(fails, "username", "login_time", "id", 3, 10_000, bucket=bucket)


# DuckDB helper: the bursts, as pairs of failures two or more apart in order.
BURSTS_SQL = """
WITH l AS (SELECT *, max(login_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM login_events),
f AS (SELECT id, username, login_time,
             row_number() OVER (PARTITION BY username ORDER BY login_time, id) AS k
      FROM l WHERE (pm IS NULL OR login_time >= pm) AND username IS NOT NULL AND login_type = 'fail'),
m AS (SELECT a.username, a.k AS k1, b.k AS k2, a.id AS first_id, b.id AS last_id,
             a.login_time AS first_time, b.login_time AS last_time
      FROM f a JOIN f b ON a.username = b.username AND b.k >= a.k + 2 AND b.login_time - a.login_time < 10000),
bursts AS (SELECT m.username, m.first_id, m.last_id, list(f.id ORDER BY f.k) AS ids, m.first_time, m.last_time
           FROM m JOIN f ON f.username = m.username AND f.k BETWEEN m.k1 AND m.k2
           GROUP BY m.username, m.first_id, m.last_id, m.first_time, m.last_time)
"""

FAILED_LOGIN_BURSTS_SQL = BURSTS_SQL + "SELECT * FROM bursts"


def brute_force_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: bursts of failed logins and distinct failures covered."""
    found = patterns.repeats_by_day(_failed_logins(spark, data_dir), "username", "login_time", "id", 3, 10_000)
    return found.withColumnsRenamed({"runs": "bursts", "rows": "failures"})


BRUTE_FORCE_USERS_SQL = BURSTS_SQL + """
SELECT username, make_timestamp(first_time * 1000)::DATE AS day, count(DISTINCT (first_id, last_id)) AS bursts,
       count(DISTINCT i) AS failures
FROM (SELECT *, unnest(ids) AS i FROM bursts) GROUP BY ALL
"""


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-in-time or timed-out outcome of every order opening (15 minutes)."""
    orders = load(spark, data_dir, "order_log")
    return patterns.followed_or_timeout(
        orders, "oid", "action_time", F.col("status") == "create", F.col("status") == "pay", 900
    )


def order_payment_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment within 15 minutes ('paid') or a timeout ('timeout', pay time 0).

    The two kinds are the main and the side output; they are returned
    together, told apart by ``msg``.
    """
    return order_outcomes(spark, data_dir)


def order_payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly order funnel: opened, paid in time, timed out, mean seconds to pay."""
    o = order_outcomes(spark, data_dir)
    hour = F.timestamp_seconds(F.col("create_time") - F.pmod(F.col("create_time"), F.lit(3600)))
    paid = F.col("msg") == "paid"
    return o.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(paid).alias("paid"),
        F.count_if(F.col("msg") == "timeout").alias("timed_out"),
        F.avg(F.when(paid, F.col("pay_time") - F.col("create_time"))).alias("avg_pay_seconds"),
    )


def account_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins within 10 seconds after 3 or more failed ones of the user.

    A password has probably been guessed.  Events count at their own time,
    however late they arrive.
    """
    logins = load(spark, data_dir, "login_events").where("username IS NOT NULL AND login_type IN ('fail', 'success')")
    found = patterns.preceded_by(
        logins, "username", "login_time", "id", F.col("login_type") == "fail", F.col("login_type") == "success", 3, 10_000
    )
    return found.select("id", "username", "login_time", F.col("times").alias("failures"), F.col("first_time").alias("first_failure"))


ACCOUNT_TAKEOVER_SUSPECTS_SQL = """
SELECT s.id, s.username, s.login_time, count(*) AS failures, min(f.login_time) AS first_failure
FROM login_events s JOIN login_events f ON f.username = s.username AND f.login_type = 'fail'
 AND (f.login_time, f.id) < (s.login_time, s.id) AND s.login_time - f.login_time < 10000
WHERE s.login_type = 'success' GROUP BY ALL HAVING count(*) >= 3
"""


def payments_to_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that settle no order, with the reason.

    ``late``: the last order had timed out; ``double``: it was paid already;
    ``no order``: none was ever opened.
    """
    orders = load(spark, data_dir, "order_log").where("status IN ('create', 'pay')").distinct()
    left = patterns.unmatched_ends(
        orders, "oid", "action_time", "pay_id", F.col("status") == "create", F.col("status") == "pay", 900
    )
    reason = F.when(F.col("last") == "timeout", "late").when(F.col("last") == "paid", "double").otherwise("no order")
    return left.select("oid", "pay_id", F.col("action_time").alias("pay_time"), reason.alias("reason"))

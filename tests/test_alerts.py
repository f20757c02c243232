from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators import patterns
from eventide.plans import alerts
from tests.oracle import assert_same, duckdb_rows


def test_failed_login_bursts_sql(spark, odd):
    assert_same(alerts.failed_login_bursts(spark, odd), alerts.FAILED_LOGIN_BURSTS_SQL, odd)


def test_failed_login_bursts_small_buckets(spark, sf001):
    """Prefix buckets of 3 ids and the smallest time bucket still match."""
    assert_same(alerts.failed_login_bursts(spark, sf001, width=3), alerts.FAILED_LOGIN_BURSTS_SQL, sf001)


def test_brute_force_users_sql(spark, odd):
    assert_same(alerts.brute_force_users(spark, odd), alerts.BRUTE_FORCE_USERS_SQL, odd)


def test_bursts_cross_bucket_edges(spark):
    hour = 3_600_000
    # Failures every 3 s around an hour boundary, one user.
    rows = [(i, "u", hour - 9000 + 3000 * i) for i in range(6)]
    df = spark.createDataFrame(rows, "id bigint, username string, login_time bigint")
    got = patterns.repeated_within(df, "username", "login_time", "id", 3, 10_000)
    pairs = sorted((r.first_id, r.last_id) for r in got.collect())
    expected = sorted((a, b) for a in range(6) for b in range(a + 2, 6) if rows[b][2] - rows[a][2] < 10_000)
    assert pairs == expected


def test_bursts_examples(spark):
    rows = [(1, "A", 0), (2, "A", 1000), (3, "A", 3000), (6, "A", 8000), (4, "B", 500)]
    df = spark.createDataFrame(rows, "id bigint, username string, login_time bigint")
    got = sorted(tuple(r.ids) for r in patterns.repeated_within(df, "username", "login_time", "id", 3, 10_000).collect())
    assert got == [(1, 2, 3), (1, 2, 3, 6), (2, 3, 6)]
    df2 = spark.createDataFrame([(1, "A", 0), (2, "A", 1000), (3, "A", 10000)], "id bigint, username string, login_time bigint")
    assert patterns.repeated_within(df2, "username", "login_time", "id", 3, 10_000).count() == 0


def simulate_orders(rows):
    """Sequential model of the order state machine, for comparison."""
    by_key = defaultdict(list)
    for oid, status, t in rows:
        if status in ("create", "pay"):
            by_key[oid].append((t, 0 if status == "create" else 1))
    out = []
    for oid, events in by_key.items():
        events.sort()
        is_open, ct = False, 0
        for t, k in events:
            if is_open and ct + 900 <= t:
                out.append((oid, "timeout", ct, 0))
                is_open = False
            if k == 0:
                if not is_open:
                    is_open, ct = True, t
            elif is_open:
                out.append((oid, "paid", ct, t))
                is_open = False
        if is_open:
            out.append((oid, "timeout", ct, 0))
    return sorted(out)


def test_order_payment_timeout_against_model(spark, odd):
    got = sorted(tuple(r) for r in alerts.order_payment_timeout(spark, odd).collect())
    _, rows = duckdb_rows("SELECT oid, status, action_time FROM order_log", odd)
    assert got == simulate_orders(rows)


def test_order_cases(spark):
    def run(rows):
        df = spark.createDataFrame(rows, "oid string, status string, action_time bigint")
        out = patterns.followed_or_timeout(df, "oid", "action_time", F.col("status") == "create", F.col("status") == "pay", 900)
        return sorted(tuple(r) for r in out.collect())

    assert run([("a", "create", 0), ("a", "pay", 899)]) == [("a", "paid", 0, 899)]
    assert run([("a", "create", 0), ("a", "pay", 900)]) == [("a", "timeout", 0, 0)]
    assert run([("a", "create", 5), ("a", "create", 100), ("b", "pay", 3)]) == [("a", "timeout", 5, 0)]
    assert run([("a", "create", 0), ("a", "pay", 10), ("a", "create", 20)]) == [("a", "paid", 0, 10), ("a", "timeout", 20, 0)]


def test_order_payment_latency(spark, odd):
    got = {r.hour_start: r for r in alerts.order_payment_latency(spark, odd).collect()}
    _, rows = duckdb_rows("SELECT oid, status, action_time FROM order_log", odd)
    outcomes = simulate_orders(rows)
    import datetime as dt

    agg = defaultdict(lambda: [0, 0, 0, 0])
    for _, msg, ct, pt in outcomes:
        h = dt.datetime.fromtimestamp(ct - ct % 3600, dt.timezone.utc).replace(tzinfo=None)
        a = agg[h]
        a[0] += 1
        if msg == "paid":
            a[1] += 1
            a[3] += pt - ct
        else:
            a[2] += 1
    assert len(got) == len(agg)
    for h, (opened, paid, timed_out, total) in agg.items():
        r = got[h]
        assert (r.opened, r.paid, r.timed_out) == (opened, paid, timed_out)
        if paid:
            assert r.avg_pay_seconds == pytest.approx(total / paid)
        else:
            assert r.avg_pay_seconds is None


def test_account_takeover_suspects_sql(spark, odd):
    assert_same(alerts.account_takeover_suspects(spark, odd), alerts.ACCOUNT_TAKEOVER_SUSPECTS_SQL, odd)


def test_preceded_by_ties_and_hour_edges(spark):
    """A tie goes by id, a row exactly 10 s earlier is too early, and an hour's end is no border."""
    hour = 3_600_000
    rows = [
        (1, "u", "f", hour - 5), (2, "u", "f", hour - 4), (3, "u", "f", hour + 1), (4, "u", "s", hour + 1), (5, "u", "f", hour + 1),
        (6, "u", "s", hour + 9_995), (7, "v", "f", 0), (8, "v", "f", 0), (9, "v", "f", 0), (10, "v", "s", 0),
    ]
    df = spark.createDataFrame(rows, "id bigint, who string, kind string, t bigint")
    is_before, is_after = F.col("kind") == "f", F.col("kind") == "s"
    got = patterns.preceded_by(df, "who", "t", "id", is_before, is_after, 3, 10_000).collect()
    assert sorted((r.id, r.times, r.first_time) for r in got) == [(4, 3, hour - 5), (6, 3, hour - 4), (10, 3, 0)]


def refunds(rows):
    """Sequential model of the payments that settle nothing."""
    by_key = defaultdict(list)
    for oid, status, pay_id, t in set(rows):
        if status in ("create", "pay"):
            by_key[oid].append((t, status == "pay", pay_id))
    out = []
    for oid, events in by_key.items():
        opened, last = None, "no order"
        for t, pays, pay_id in sorted(events):
            if opened is not None and opened + 900 <= t:
                opened, last = None, "late"
            if not pays:
                opened = t if opened is None else opened
            elif opened is None:
                out.append((oid, pay_id, t, last))
            else:
                opened, last = None, "double"
    return sorted(out)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_payments_to_refund(spark, data_root, table):
    folder = f"{data_root}/{table}"
    log = spark.read.parquet(f"{folder}/order_log.parquet").select("oid", "status", "pay_id", "action_time").distinct()
    got = sorted(tuple(r) for r in alerts.payments_to_refund(spark, folder).collect())
    assert got == refunds([tuple(r) for r in log.collect()])
    paid = alerts.order_payment_timeout(spark, folder).where("msg = 'paid'").count()
    assert len(got) + paid == log.where("status = 'pay'").count()


def test_payments_to_refund_reasons_across_gaps(spark, tmp_path):
    """Made up: an order open at a long gap has timed out, and a paid one stays paid."""
    rows = [("a", "create", "", 0), ("a", "pay", "p1", 5000), ("b", "create", "", 0), ("b", "pay", "p2", 10), ("b", "pay", "p3", 9000),
            ("c", "pay", "p4", 0), ("c", "create", "", 0), ("c", "pay", "p5", 0), ("d", "pay", "p6", 1)]
    df = spark.createDataFrame(rows, "oid string, status string, pay_id string, action_time bigint")
    df.write.parquet(f"{tmp_path}/order_log.parquet")
    got = sorted(tuple(r) for r in alerts.payments_to_refund(spark, str(tmp_path)).collect())
    assert got == [("a", "p1", 5000, "late"), ("b", "p3", 9000, "double"), ("c", "p5", 0, "double"), ("d", "p6", 1, "no order")] == refunds(rows)


def test_bursts_counted_from_positions(spark):
    """Dense failures around midnight and an hour's edge, some at equal times."""
    day = 86_400_000
    times = sorted([day - 20_000 + 900 * i for i in range(40)] + [day - 1, day, day, day + 9_999, day + 3_600_000 - 1, day + 3_600_000, day + 3_600_001])
    rows = [(i, "u", t) for i, t in enumerate(times)] + [(100, "v", 5), (101, "v", 6), (102, None, 7), (103, "v", None)]
    df = spark.createDataFrame(rows, "id long, username string, login_time long")
    runs = [(a, b) for a in range(len(times)) for b in range(a + 2, len(times)) if times[b] - times[a] < 10_000]
    want = [
        ("u", d, sum(times[a] // day == d for a, _ in runs), len({i for a, b in runs if times[a] // day == d for i in range(a, b + 1)}))
        for d in (0, 1)
    ]
    got = patterns.repeats_by_day(df, "username", "login_time", "id", 3, 10_000)
    got = got.select("username", F.unix_date("day"), "runs", "rows").collect()
    assert sorted(map(tuple, got)) == want

"""Event patterns: bursts of repeated events and followed-by-or-timeout.

Both are evaluated in event time with built-in expressions.  Per-key work is
split by time range where a key can be hot (one user under attack), and a
per-key fold runs in the JVM through ``aggregate`` over a short event list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import ordered

HOUR_MS = 3_600_000


def drop_late(df: DataFrame, ts: str, seq: str, width: int | None = None) -> DataFrame:
    """Drop rows whose time is below the largest time of an earlier row.

    This is the ascending-timestamp rule: a row that arrives after a later
    event is late and never reaches the pattern.
    """
    d = ordered.prefix_max(df, [seq], ts, "_ev_prev_max", inclusive=False, width=width)
    return d.where(F.col("_ev_prev_max").isNull() | (F.col(ts) >= F.col("_ev_prev_max"))).drop("_ev_prev_max")


def repeated_within(
    df: DataFrame,
    key: str,
    ts: str,
    seq: str,
    times: int,
    within: int,
    bucket: int | None = None,
) -> DataFrame:
    """Every run of ``times`` or more successive rows of a key spanning < ``within``.

    ``df`` holds only the matching events (e.g. failures); other events are
    skipped.  Rows are ordered by ``(ts, seq)`` per key; every start and every
    end is reported, so overlapping runs all appear.  Output: key,
    ``first_id``, ``last_id``, ``ids``, ``first_time``, ``last_time``.

    Rows are partitioned by (key, time bucket of ``bucket`` >= ``within``);
    rows in the first ``within`` of a bucket are copied into the previous one
    as possible run ends, so a hot key is split without losing runs that
    cross a bucket edge.
    """
    bucket = max(bucket or 0, within, 3_600_000)
    base = df.select(F.col(key).alias("_ev_key"), F.col(ts).alias("_ev_t"), F.col(seq).alias("_ev_id"))
    b = F.floor(F.col("_ev_t") / bucket).cast("bigint")
    owners = base.withColumn("_ev_b", b).withColumn("_ev_owner", F.lit(True))
    context = (
        base.withColumn("_ev_b", b - 1)
        .where(F.col("_ev_t") - (F.col("_ev_b") + 1) * bucket < within)
        .withColumn("_ev_owner", F.lit(False))
    )
    rows = owners.unionByName(context)
    frame = Window.partitionBy("_ev_key", "_ev_b").orderBy("_ev_t").rangeBetween(0, within - 1)
    ahead = F.array_sort(F.collect_list(F.struct(F.col("_ev_t").alias("t"), F.col("_ev_id").alias("i"))).over(frame))
    rows = rows.withColumn("_ev_ahead", ahead).where("_ev_owner")
    me = F.struct(F.col("_ev_t").alias("t"), F.col("_ev_id").alias("i"))
    rows = rows.withColumn("_ev_run", F.filter("_ev_ahead", lambda x: x >= me))
    rows = rows.where(F.size("_ev_run") >= times)
    lengths = F.sequence(F.lit(times), F.size("_ev_run"))
    m = rows.select("_ev_key", "_ev_run", F.explode(lengths).alias("_ev_len"))
    run = F.slice("_ev_run", 1, F.col("_ev_len"))
    m = m.select("_ev_key", run.alias("_ev_m"))
    return m.select(
        F.col("_ev_key").alias(key),
        F.col("_ev_m")[0]["i"].alias("first_id"),
        F.element_at("_ev_m", -1)["i"].alias("last_id"),
        F.transform("_ev_m", lambda x: x["i"]).alias("ids"),
        F.col("_ev_m")[0]["t"].alias("first_time"),
        F.element_at("_ev_m", -1)["t"].alias("last_time"),
    )


def repeats_by_day(df: DataFrame, key: str, ts: str, seq: str, times: int, within: int) -> DataFrame:
    """Per key and UTC ``day``: how many runs ``repeated_within`` finds (``runs``) and how many rows they cover (``rows``).

    Times are in milliseconds; a run counts on the day of its first row; ``seq`` is
    unique.  The runs aren't listed: a row with ``n`` rows less than ``within`` after
    it starts one run for each length from ``times`` on, and a row is covered if
    the last start before it is less than ``within`` ago.  So the work grows with
    the rows, however dense they are.  A key's rows are split by hour.
    """
    if within > HOUR_MS:
        raise ValueError("runs may span at most an hour")
    own, reach = F.floor(F.col(ts) / HOUR_MS), F.floor((F.col(ts) - within + 1) / HOUR_MS)
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_ev_key"), F.col(ts).alias("_ev_t"), F.col(seq).alias("_ev_id"), own.alias("_ev_own"),
        F.explode(F.array_distinct(F.array(own, reach))).alias("_ev_hour"),
    )
    hour = Window.partitionBy("_ev_key", "_ev_hour")
    ahead = hour.orderBy("_ev_t").rangeBetween(0, within - 1)
    tied = Window.partitionBy("_ev_key", "_ev_hour", "_ev_t").orderBy("_ev_id")
    length = F.count(F.lit(1)).over(ahead) - F.row_number().over(tied) + 1
    starts = F.when(F.col("_ev_own") == F.col("_ev_hour"), F.greatest(length - times + 1, F.lit(0))).otherwise(0)
    rows = rows.withColumn("_ev_runs", starts)
    so_far = hour.orderBy("_ev_t", "_ev_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(F.when(F.col("_ev_runs") > 0, F.col("_ev_t"))).over(so_far)
    rows = rows.withColumn("_ev_covered", F.coalesce(F.col("_ev_t") - last < within, F.lit(False))).where("_ev_covered")
    day = F.date_from_unix_date(F.floor(F.col("_ev_hour") / 24).cast("int"))
    # A row near the start of an hour may be covered from both hours: once a day is enough.
    once = rows.groupBy("_ev_key", day.alias("day"), "_ev_id").agg(F.sum("_ev_runs").alias("_ev_runs"))
    return once.groupBy(F.col("_ev_key").alias(key), "day").agg(
        F.sum("_ev_runs").alias("runs"), F.count(F.lit(1)).alias("rows")
    )


def preceded_by(
    df: DataFrame, key: str, ts: str, seq: str, before: Column, after: Column, times: int, within: int
) -> DataFrame:
    """Each ``after`` row of a key with ``times`` or more ``before`` rows less than ``within`` earlier.

    Rows are ordered by ``(ts, seq)``.  Adds ``times``, the number of those
    ``before`` rows, and ``first_time``, the time of the first.  A key's rows are
    split by hour; a ``before`` row near the end of an hour also counts in the next.
    """
    span = max(within, 3_600_000)
    own = F.floor(F.col(ts) / span)
    reach = F.floor((F.col(ts) + within - 1) / span)
    rows = df.where(before | after).withColumns({"_ev_before": before, "_ev_own": own})
    rows = rows.withColumn("_ev_part", F.explode(F.when(before, F.array_distinct(F.array(own, reach))).otherwise(F.array(own))))
    earlier = Window.partitionBy(key, "_ev_part").orderBy(ts).rangeBetween(1 - within, -1)
    same_time = Window.partitionBy(key, "_ev_part", ts).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_ev_tied": F.count_if("_ev_before").over(same_time),
        "times": F.count_if("_ev_before").over(earlier),
        "first_time": F.min(F.when(F.col("_ev_before"), F.col(ts))).over(earlier),
    })
    rows = rows.where(~F.col("_ev_before")).withColumns({
        "times": F.col("times") + F.col("_ev_tied"),
        "first_time": F.coalesce("first_time", F.when(F.col("_ev_tied") > 0, F.col(ts))),
    })
    return rows.where(F.col("times") >= times).select(*df.columns, "times", "first_time")


_OUTCOME = "struct<msg:string,create_time:bigint,pay_time:bigint>"


def _pieces(ev: DataFrame, timeout: int, *cols: str) -> DataFrame:
    """Rows of each key as sorted arrays ``_ev_e``, cut where two are ``timeout`` or more apart."""
    w = Window.partitionBy("_ev_key").orderBy("t", "k")
    gap = F.col("t") - F.lag("t").over(w)
    ev = ev.withColumn("_ev_cut", F.when(gap >= timeout, 1).otherwise(0))
    ev = ev.withColumn("_ev_piece", F.sum("_ev_cut").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ev.groupBy("_ev_key", "_ev_piece").agg(F.sort_array(F.collect_list(F.struct(*cols))).alias("_ev_e"))


def followed_or_timeout(
    df: DataFrame,
    key: str,
    ts: str,
    start: Column,
    end: Column,
    timeout: int,
) -> DataFrame:
    """Per key, a start opens a deadline ``ts + timeout``; an end strictly
    before it gives 'paid', otherwise the deadline gives 'timeout'.

    Rows are handled in ``ts`` order, starts before ends on a tie, and a
    deadline due at or before a row's time expires first.  A start while open
    and an end while closed are ignored; a closed key can reopen; open keys
    time out at the end of input.  Duplicate rows count as repeated events.

    A key's rows are cut wherever two consecutive rows are at least
    ``timeout`` apart (no deadline can span such a gap), and each piece is
    folded on its own with ``aggregate``, so a long-lived key becomes many
    small groups.
    """
    ev = df.select(
        F.col(key).alias("_ev_key"),
        F.col(ts).cast("bigint").alias("t"),
        F.when(start, 0).when(end, 1).alias("k"),
    ).where(F.col("k").isNotNull())
    pieces = _pieces(ev, timeout, "t", "k")

    init = F.struct(
        F.lit(False).alias("open"),
        F.lit(0).cast("bigint").alias("ct"),
        F.array().cast(f"array<{_OUTCOME}>").alias("out"),
    )

    def outcome(msg: str, ct: Column, pt: Column) -> Column:
        return F.struct(F.lit(msg).alias("msg"), ct.alias("create_time"), pt.cast("bigint").alias("pay_time"))

    def step(acc: Column, e: Column) -> Column:
        expired = acc["open"] & (acc["ct"] + timeout <= e["t"])
        out1 = F.when(expired, F.array_append(acc["out"], outcome("timeout", acc["ct"], F.lit(0)))).otherwise(acc["out"])
        open1 = acc["open"] & ~expired
        is_start = e["k"] == 0
        open2 = is_start
        ct2 = F.when(is_start & ~open1, e["t"]).otherwise(acc["ct"])
        out2 = F.when(~is_start & open1, F.array_append(out1, outcome("paid", acc["ct"], e["t"]))).otherwise(out1)
        return F.struct(open2.alias("open"), ct2.alias("ct"), out2.alias("out"))

    def finish(acc: Column) -> Column:
        return F.when(acc["open"], F.array_append(acc["out"], outcome("timeout", acc["ct"], F.lit(0)))).otherwise(
            acc["out"]
        )

    folded = pieces.select("_ev_key", F.explode(F.aggregate("_ev_e", init, step, finish)).alias("o"))
    return folded.select(
        F.col("_ev_key").alias(key),
        F.col("o.msg").alias("msg"),
        F.col("o.create_time").alias("create_time"),
        F.col("o.pay_time").alias("pay_time"),
    )


def unmatched_ends(df: DataFrame, key: str, ts: str, tie: str, start: Column, end: Column, timeout: int) -> DataFrame:
    """The ends that close nothing under the rules of ``followed_or_timeout``.

    Ends of one key and time go by ``tie``.  Adds ``last``: how the key's last
    opening before the row ended, ``paid`` or ``timeout``, or null if there was
    none.  An opening never outlasts its piece, so only ``last`` passes from one
    piece of a key to the next.
    """
    ev = df.select(
        F.col(key).alias("_ev_key"), F.col(ts).cast("bigint").alias("t"), F.when(start, 0).when(end, 1).alias("k"), F.col(tie).alias("tie")
    ).where(F.col("k").isNotNull())
    unmatched = f"struct<tie:{df.schema[tie].dataType.simpleString()},t:bigint,last:string>"
    init = F.struct(
        F.lit(None).cast("bigint").alias("open"), F.lit(None).cast("string").alias("last"), F.array().cast(f"array<{unmatched}>").alias("out")
    )

    def step(acc: Column, e: Column) -> Column:
        expired = acc["open"] + timeout <= e["t"]
        opened = F.when(~expired, acc["open"])
        last = F.when(expired, "timeout").otherwise(acc["last"])
        starts = e["k"] == 0
        nothing = ~starts & opened.isNull()
        return F.struct(
            F.when(starts, F.coalesce(opened, e["t"])).alias("open"),
            F.when(~starts & opened.isNotNull(), "paid").otherwise(last).alias("last"),
            F.when(nothing, F.array_append(acc["out"], F.struct(e["tie"].alias("tie"), e["t"].alias("t"), last.alias("last"))))
            .otherwise(acc["out"]).alias("out"),
        )

    folded = _pieces(ev, timeout, "t", "k", "tie").withColumn("_ev_f", F.aggregate("_ev_e", init, step))
    ended = F.when(F.col("_ev_f.open").isNotNull(), "timeout").otherwise(F.col("_ev_f.last"))
    earlier = Window.partitionBy("_ev_key").orderBy("_ev_piece").rowsBetween(Window.unboundedPreceding, -1)
    folded = folded.select("_ev_key", F.last(ended, ignorenulls=True).over(earlier).alias("_ev_carry"), F.col("_ev_f.out").alias("_ev_out"))
    rows = folded.select("_ev_key", "_ev_carry", F.explode("_ev_out").alias("o"))
    return rows.select(
        F.col("_ev_key").alias(key), F.col("o.tie").alias(tie), F.col("o.t").alias(ts), F.coalesce("o.last", "_ev_carry").alias("last")
    )

"""Streaming forms of order-dependent jobs.

Each function takes a streaming DataFrame and a run folder (for state,
checkpoints and result tables) and returns a configured stream writer, or
a streaming DataFrame where Spark's own state handles it.  They give the
same rows as the batch jobs when the source delivers rows in arrival order.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import aggregates, joins, ordered, watermarks as wmk
from eventide.sinks.tables import KeyedTable, overwrite_partitions
from eventide.streaming.carry import BatchCarry, PartialLog


def event_time_counts_writer(
    lines: DataFrame, run: str, size_ms: int, delay_ms: int
):
    """Event-time word counts with a per-row bounded watermark, on a stream.

    The largest time seen so far is carried between micro-batches; inside a
    batch it is extended row by row.  Each batch logs its partial counts of
    kept tokens; the result (``PartialLog.total``) is their sum.  Returns
    ``(writer, log)``.
    """
    from eventide.plans.event_time import parse_stamped

    carry = BatchCarry(f"{run}/carry", "max_ts BIGINT")
    log = PartialLog(f"{run}/counts", ["window_start", "window_end", "word"], ["count"])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = carry.read(spark, batch_id)
        seed_max = seed["max_ts"] if seed else None
        d = parse_stamped(batch).persist()
        try:
            d2 = ordered.prefix_max(d, ["seq"], "ts_ms", "_pm", inclusive=False)
            prev = F.greatest(F.col("_pm"), F.lit(seed_max).cast("bigint"))
            d2 = d2.withColumn("wm", prev - F.lit(delay_ms))
            d2 = wmk.event_window(d2, "ts_ms", size_ms).where(wmk.on_time())
            tokens = d2.select("window_start", "window_end", F.explode("words").alias("word"))
            log.write(tokens.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count")), batch_id)
            batch_max = d.agg(F.max("ts_ms")).first()[0]
        finally:
            d.unpersist()
        new_max = max([v for v in (seed_max, batch_max) if v is not None], default=None)
        carry.write(spark, batch_id, {"max_ts": new_max})

    return lines.writeStream.foreachBatch(process), log


def global_count_windows_writer(tokens: DataFrame, run: str, size: int, order_cols: list[str], value: str, sep: str = ","):
    """Unkeyed tumbling count windows of ``size`` tokens on a stream.

    The number of tokens before the batch and the tokens of the unfinished
    window (fewer than ``size``, so a bounded handful) are carried to the
    next batch; complete windows are written per batch.  Returns
    ``(writer, table_path)``.
    """
    from eventide.operators.count_windows import count_tumbling_all

    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in tokens.select(*order_cols, value).schema.fields)
    carry = BatchCarry(f"{run}/carry", f"offset BIGINT, rest ARRAY<STRUCT<{fields}>>")
    out_path = f"{run}/windows"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = carry.read(spark, batch_id)
        done = seed["offset"] if seed else 0
        b = batch.select(*order_cols, value)
        if seed and seed["rest"]:
            b = spark.createDataFrame([r.asDict() for r in seed["rest"]], b.schema).unionByName(b)
        b = b.persist()
        try:
            n = b.count()
            complete = (n // size) * size
            numbered = ordered.global_position(b, order_cols, out="_ev_n")
            full = numbered.where(F.col("_ev_n") <= complete).drop("_ev_n")
            windows = count_tumbling_all(full, order_cols, value, size, sep)
            windows = windows.withColumn("window_no", F.col("window_no") + F.lit(done // size))
            overwrite_partitions(windows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out_path, ["batch_id"])
            rest = numbered.where(F.col("_ev_n") > complete).drop("_ev_n").collect()
        finally:
            b.unpersist()
        carry.write(spark, batch_id, {"offset": done + complete, "rest": [r.asDict() for r in rest]})

    return tokens.writeStream.foreachBatch(process), out_path


def count_window_avg_stream(passes: DataFrame, key: str, seq: str, value: str, size: int) -> DataFrame:
    """Per key, mean of each consecutive group of ``size`` rows (keyed state)."""
    from eventide.streaming.processors import CountTumbling

    return passes.groupBy(key).transformWithStateInPandas(
        statefulProcessor=CountTumbling([seq], value, size, key),
        outputStructType=f"{key} STRING, window_no BIGINT, avg_speed DOUBLE",
        outputMode="Append",
        timeMode="None",
    )


def count_window_word_sum_stream(lines: DataFrame) -> DataFrame:
    """Sliding count window of 10 by 2 per word, from streaming running counts."""
    from eventide.plans.streams import running_word_count_stream

    r = running_word_count_stream(lines)
    return r.where(F.col("count") % 2 == 0).select("word", F.col("count").alias("n"), F.least(F.col("count"), F.lit(10)).alias("count"))


def word_count_changelog_stream(lines: DataFrame) -> DataFrame:
    """Retract changelog of the streaming running word count."""
    from eventide.plans.streams import running_word_count_stream

    return aggregates.to_retract(running_word_count_stream(lines)).select("seq", "position", "is_add", "word", "count")


def asof_lookup_stream(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    fact_time: str,
    update_time: str,
    value: str,
    default: str,
    update_key: str | None = None,
    update_order: str | None = None,
    strictly_before: bool = True,
) -> DataFrame:
    """Facts enriched with the latest update of their key that came before.

    Facts and updates are unioned and grouped by key; keyed state holds the
    latest value and facts are answered in time order within a batch.
    """
    from eventide.streaming.processors import AsofLatest

    fact_rank = 0 if strictly_before else 1
    f = facts.select(
        F.col(key).alias("k"), F.unix_micros(fact_time).alias("t"), F.lit(fact_rank).alias("kind"),
        F.col("seq").alias("ord"), F.col("seq").alias("ref"), F.lit(None).cast("string").alias("v"),
    )
    u = updates.select(
        F.col(update_key or key).alias("k"), F.unix_micros(update_time).alias("t"), F.lit(1 - fact_rank).alias("kind"),
        (F.col(update_order) if update_order else F.lit(0)).cast("bigint").alias("ord"),
        F.lit(None).cast("bigint").alias("ref"), F.col(value).alias("v"),
    )
    return f.unionByName(u).groupBy("k").transformWithStateInPandas(
        statefulProcessor=AsofLatest(default, key, value, fact_rank),
        outputStructType=f"seq BIGINT, {key} STRING, {value} STRING",
        outputMode="Append",
        timeMode="None",
    )


class RefreshingLookup:
    """Lookup against a dimension reloaded every ``every_s`` seconds.

    Inside ``foreachBatch``: when the snapshot is older than ``every_s``, the
    dimension is loaded again and merged into the previous snapshot by
    upsert, so keys missing from the new load stay known.  The snapshot is
    versioned by batch id, so a retried batch sees the same dimension.
    """

    def __init__(self, load_dim: Callable[[], DataFrame], key: str, value: str, path: str, every_s: float, default: str):
        self.load_dim = load_dim
        self.key = key
        self.value = value
        self.table = KeyedTable(path, [key])
        self.every_s = every_s
        self.default = default
        self.loaded_at: float | None = None

    def enrich(self, batch: DataFrame, batch_id: int, fact_key: str) -> DataFrame:
        spark = batch.sparkSession
        now = time.time()
        if self.loaded_at is None or now - self.loaded_at >= self.every_s:
            fresh = self.load_dim().select(self.key, self.value)
            self.table.upsert(fresh, batch_id)
            self.loaded_at = now
        dim = self.table.current(spark)
        return joins.lookup(batch, dim, F.col(fact_key), self.key, self.value, self.value, self.default)


class LatenessStream:
    """Windows with allowed lateness on a stream: firings and late lines.

    Per micro-batch: each line's watermark is the carried largest time (plus
    the in-batch prefix) minus ``delay_ms``.  A line whose watermark is below
    its window end is on time; within ``lateness_ms`` after it the line
    re-fires the window with every line of it so far; beyond that it goes to
    the late table.  A window fires for the first time (with its on-time
    lines) in the batch whose closing watermark passes its end; ``flush``
    fires, at the end of input, the windows never passed.  Every table is
    written per batch and replaced on retry.
    """

    def __init__(self, run: str, size_ms: int, delay_ms: int, lateness_ms: int):
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms
        self.carry = BatchCarry(f"{run}/carry", "max_ts BIGINT")
        self.lines_path = f"{run}/lines"
        self.firings_path = f"{run}/firings"
        self.late_path = f"{run}/late"

    def _classified(self, batch: DataFrame, seed_max):
        from eventide.plans.event_time import parse_stamped

        d = parse_stamped(batch).select("seq", "ts_ms", "ts", "payload")
        d = ordered.prefix_max(d, ["seq"], "ts_ms", "_pm", inclusive=False)
        d = d.withColumn("wm", F.greatest(F.col("_pm"), F.lit(seed_max).cast("bigint")) - F.lit(self.delay_ms))
        d = wmk.event_window(d.drop("_pm"), "ts_ms", self.size_ms)
        cls = (
            F.when(wmk.on_time("wm", "win_end_ms"), "first")
            .when(wmk.on_time("wm", "win_end_ms", self.lateness_ms), "refire")
            .otherwise("late")
        )
        return d.withColumn("cls", cls)

    def _emit(self, spark, firings: DataFrame, batch_id: int) -> None:
        cols = ["window_start", "window_end", "firing_no", "seq", "ts", "payload"]
        overwrite_partitions(firings.select(*cols).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                             self.firings_path, ["batch_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Window

        spark = batch.sparkSession
        seed = self.carry.read(spark, batch_id)
        seed_max = seed["max_ts"] if seed else None
        d = self._classified(batch, seed_max).persist()
        try:
            tag = F.lit(batch_id).cast("bigint")
            overwrite_partitions(d.where(F.col("cls") == "late").select("seq", "ts", "payload", "window_start")
                                 .withColumn("batch_id", tag), self.late_path, ["batch_id"])
            kept = d.where(F.col("cls") != "late").select(
                "win_start_ms", "win_end_ms", "window_start", "window_end", "seq", "ts", "payload", "cls")
            overwrite_partitions(kept.withColumn("batch_id", tag), self.lines_path, ["batch_id"])
            batch_max = d.agg(F.max("ts_ms")).first()[0]
            new_max = max([v for v in (seed_max, batch_max) if v is not None], default=None)
            lines = spark.read.parquet(self.lines_path).where(F.col("batch_id") <= batch_id)
            touched = kept.select("win_start_ms").distinct()
            lines = lines.join(touched.unionByName(self._closing(lines, seed_max, new_max)), "win_start_ms", "left_semi")
            firsts = lines.where(F.col("cls") == "first")
            s0 = firsts.groupBy("win_start_ms").agg(F.max("seq").alias("_trig"))
            # Windows first fired in this batch: the closing watermark passed their end.
            crossing = self._crossed(s0, seed_max, new_max)
            first_rows = firsts.join(crossing, "win_start_ms").withColumn("firing_no", F.lit(1))
            refires = lines.where(F.col("cls") == "refire").select("win_start_ms", F.col("seq").alias("_trig"), "batch_id")
            refires = refires.withColumn(
                "_k", F.row_number().over(Window.partitionBy("win_start_ms").orderBy("_trig")))
            refires = refires.join(s0.select("win_start_ms", F.lit(1).alias("_has_first")), "win_start_ms", "left")
            refires = refires.where(F.col("batch_id") == batch_id).withColumn(
                "firing_no", F.col("_k") + F.coalesce("_has_first", F.lit(0)))
            refire_rows = lines.join(refires.select("win_start_ms", "_trig", "firing_no"), "win_start_ms").where(
                F.col("seq") <= F.col("_trig"))
            self._emit(spark, first_rows.unionByName(refire_rows.drop("_trig"), allowMissingColumns=True)
                       .withColumn("firing_no", F.col("firing_no").cast("int")), batch_id)
        finally:
            d.unpersist()
        self.carry.write(spark, batch_id, {"max_ts": new_max})

    def _closing(self, lines: DataFrame, seed_max, new_max) -> DataFrame:
        """Windows whose end the watermark passes during this batch."""
        return self._crossed(lines.select("win_start_ms").distinct(), seed_max, new_max).select("win_start_ms")

    def _crossed(self, windows: DataFrame, seed_max, new_max) -> DataFrame:
        if new_max is None:
            return windows.where(F.lit(False))
        e = F.col("win_start_ms") + F.lit(self.size_ms - 1)
        new_wm = F.lit(new_max - self.delay_ms)
        cond = e <= new_wm
        if seed_max is not None:
            cond = cond & (e > F.lit(seed_max - self.delay_ms))
        return windows.where(cond)

    def flush(self, spark, batch_id: int) -> None:
        """End of input: fire every window whose end was never passed."""
        seed = self.carry.read(spark, batch_id)
        last_max = seed["max_ts"] if seed else None
        lines = spark.read.parquet(self.lines_path).where(F.col("cls") == "first")
        e = F.col("win_start_ms") + F.lit(self.size_ms - 1)
        if last_max is not None:
            lines = lines.where(e > F.lit(last_max - self.delay_ms))
        self._emit(spark, lines.withColumn("firing_no", F.lit(1).cast("int")), batch_id)

    def firings(self, spark) -> DataFrame:
        return spark.read.parquet(self.firings_path).drop("batch_id")

    def late(self, spark) -> DataFrame:
        return spark.read.parquet(self.late_path).drop("batch_id")


class BurstStream:
    """Runs of repeated failures per user on a stream (event time, exact).

    Late events (time below the largest earlier time) are dropped with the
    carried maximum.  After that no future event can be earlier than the
    current maximum ``M``, so the runs starting at a failure ``t`` are final
    once ``M >= t + within``: each batch emits those, and carries only the
    failures that can still start or end a run (``t > M - within``).
    ``flush`` emits the remaining runs at the end of input.
    """

    def __init__(self, run: str, within: int = 10_000, times: int = 3):
        self.within, self.times = within, times
        self.carry = BatchCarry(f"{run}/carry", "max_t BIGINT")
        self.pending_path = f"{run}/pending"
        self.matches_path = f"{run}/matches"

    def _pending(self, spark, batch_id: int):
        from pyspark.errors import AnalysisException

        try:
            rows = spark.read.schema("username STRING, id BIGINT, login_time BIGINT, batch_id BIGINT").parquet(self.pending_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise
        return rows.where(F.col("batch_id") == batch_id - 1).drop("batch_id")

    def _decided(self, buffer: DataFrame, lo, hi) -> DataFrame:
        from eventide.operators.patterns import repeated_within

        m = repeated_within(buffer, "username", "login_time", "id", self.times, self.within)
        cond = F.lit(True)
        if hi is not None:
            cond = cond & (F.col("first_time") + self.within <= F.lit(hi))
        if lo is not None:
            cond = cond & (F.col("first_time") + self.within > F.lit(lo))
        return m.where(cond)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = self.carry.read(spark, batch_id)
        seed_max = seed["max_t"] if seed else None
        d = ordered.prefix_max(batch, ["id"], "login_time", "_pm", inclusive=False)
        prev = F.greatest(F.col("_pm"), F.lit(seed_max).cast("bigint"))
        d = d.where(prev.isNull() | (F.col("login_time") >= prev)).persist()
        try:
            batch_max = d.agg(F.max("login_time")).first()[0]
            new_max = max([v for v in (seed_max, batch_max) if v is not None], default=None)
            fails = d.where(F.col("username").isNotNull() & (F.col("login_type") == "fail")).select(
                "username", "id", "login_time")
            pending = self._pending(spark, batch_id)
            buffer = fails if pending is None else pending.unionByName(fails)
            tag = F.lit(batch_id).cast("bigint")
            overwrite_partitions(self._decided(buffer, seed_max, new_max).withColumn("batch_id", tag),
                                 self.matches_path, ["batch_id"])
            keep = buffer if new_max is None else buffer.where(F.col("login_time") > F.lit(new_max - self.within))
            overwrite_partitions(keep.withColumn("batch_id", tag), self.pending_path, ["batch_id"])
        finally:
            d.unpersist()
        self.carry.write(spark, batch_id, {"max_t": new_max})

    def flush(self, spark, last_batch_id: int) -> None:
        """End of input: emit every run not yet final."""
        seed = self.carry.read(spark, last_batch_id + 1)
        pending = self._pending(spark, last_batch_id + 1)
        if pending is None:
            return
        m = self._decided(pending, seed["max_t"] if seed else None, None)
        overwrite_partitions(m.withColumn("batch_id", F.lit(last_batch_id + 1).cast("bigint")), self.matches_path, ["batch_id"])

    def matches(self, spark) -> DataFrame:
        return spark.read.parquet(self.matches_path).drop("batch_id")


def previous_and_sum_stream(rows: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """Per key: previous value, jump alert (> 30 over a non-zero previous) and running sum."""
    from eventide.streaming.processors import PreviousAndSum

    out = rows.select(seq, key, value).groupBy(key).transformWithStateInPandas(
        statefulProcessor=PreviousAndSum(seq, value, key),
        outputStructType=f"{seq} BIGINT, {key} STRING, {value} BIGINT, prev_{value} BIGINT, running_sum BIGINT",
        outputMode="Append",
        timeMode="None",
    )
    prev = F.col(f"prev_{value}")
    return out.withColumn("alert", (prev != 0) & (F.col(value) - prev > 30))


def marker_watermark_counts_writer(
    passes: DataFrame, run: str, size_ms: int, delay_ms: int, marker: str, punctuated: bool
):
    """Per-monitor window counts where only marker-monitor passes move the watermark.

    ``punctuated``: a marker pass sets the watermark to the largest time of
    *all* passes so far minus the delay; otherwise to the largest time of
    marker passes.  Both maxima are carried between micro-batches; each batch
    logs partial counts and time sums of its kept passes.  Returns
    ``(writer, log)``; ``log.total`` gives ``flow`` and ``ts_sum`` per window
    and monitor.
    """
    from eventide.functions.time import epoch_millis

    carry = BatchCarry(f"{run}/carry", "all_max BIGINT, mark BIGINT")
    log = PartialLog(f"{run}/counts", ["window_start", "window_end", "monitor_id"], ["flow", "ts_sum"])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = carry.read(spark, batch_id) or {"all_max": None, "mark": None}
        d = batch.where(F.col("monitor_id").isNotNull()).select("seq", "monitor_id", epoch_millis("event_time").alias("ts_ms"))
        d = d.persist()
        try:
            is_marker = F.col("monitor_id") == marker
            if punctuated:
                d2 = ordered.prefix_max(d, ["seq"], "ts_ms", "_m", inclusive=True)
                d2 = d2.withColumn("_m", F.greatest("_m", F.lit(seed["all_max"]).cast("bigint")))
                d2 = d2.withColumn("_mark", F.when(is_marker, F.col("_m")))
            else:
                d2 = d.withColumn("_mark", F.when(is_marker, F.col("ts_ms")))
            d2 = ordered.prefix_max(d2, ["seq"], "_mark", "_wm", inclusive=False)
            d2 = d2.withColumn("wm", F.greatest("_wm", F.lit(seed["mark"]).cast("bigint")) - F.lit(delay_ms))
            d2 = wmk.event_window(d2, "ts_ms", size_ms).where(wmk.on_time())
            log.write(d2.groupBy("window_start", "window_end", "monitor_id").agg(
                F.count(F.lit(1)).alias("flow"), F.sum("ts_ms").alias("ts_sum")), batch_id)
            stats = d.agg(F.max("ts_ms").alias("all"), F.max(F.when(is_marker, F.col("ts_ms"))).alias("mark")).first()
        finally:
            d.unpersist()

        def bigger(a, b):
            return max([v for v in (a, b) if v is not None], default=None)

        all_max = bigger(seed["all_max"], stats["all"])
        if not punctuated:
            mark = bigger(seed["mark"], stats["mark"])
        elif stats["mark"] is None:
            mark = seed["mark"]
        else:
            mark = bigger(seed["mark"], _max_up_to_last_marker(batch, marker, seed["all_max"]))
        carry.write(spark, batch_id, {"all_max": all_max, "mark": mark})

    return passes.writeStream.foreachBatch(process), log


def _max_up_to_last_marker(batch: DataFrame, marker: str, seed_all):
    """Largest time of all passes up to the batch's last marker pass."""
    from eventide.functions.time import epoch_millis

    d = batch.where(F.col("monitor_id").isNotNull()).select("seq", "monitor_id", epoch_millis("event_time").alias("ts_ms"))
    last_marker = d.where(F.col("monitor_id") == marker).agg(F.max("seq")).first()[0]
    upto = d.where(F.col("seq") <= last_marker).agg(F.max("ts_ms")).first()[0]
    return max([v for v in (seed_all, upto) if v is not None], default=None)


def trajectory_stream(passes: DataFrame, key: str = "car_id") -> DataFrame:
    """Streaming route so far per car (list state), one row per pass."""
    from eventide.streaming.processors import Trajectory

    rows = passes.select(key, "seq", F.unix_micros("event_time").alias("t"), F.col("monitor_id").alias("m"))
    return rows.groupBy(key).transformWithStateInPandas(
        statefulProcessor=Trajectory(key),
        outputStructType=f"seq BIGINT, {key} STRING, trajectory STRING",
        outputMode="Append",
        timeMode="None",
    )


def global_sliding_max_writer(tokens: DataFrame, run: str, size: int, slide: int, order_cols: list[str], value: str):
    """At every ``slide``-th token overall, the greatest of the last ``size``, on a stream.

    The count of tokens so far and the last ``size - 1`` tokens are carried
    to the next batch.  Returns ``(writer, table_path)`` with columns ``n``
    and ``max_word``.
    """
    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in tokens.select(*order_cols, value).schema.fields)
    carry = BatchCarry(f"{run}/carry", f"offset BIGINT, tail ARRAY<STRUCT<{fields}>>")
    out_path = f"{run}/windows"

    def process(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Window

        spark = batch.sparkSession
        seed = carry.read(spark, batch_id)
        done = seed["offset"] if seed else 0
        tail = seed["tail"] if seed else []
        b = batch.select(*order_cols, value)
        if tail:
            b = spark.createDataFrame([r.asDict() for r in tail], b.schema).unionByName(b)
        b = b.persist()
        try:
            numbered = ordered.global_position(b, order_cols, out="_ev_i")
            numbered = numbered.withColumn("_ev_n", F.col("_ev_i") + F.lit(done - len(tail)))
            first_end = F.col("_ev_n") + F.pmod(F.lit(slide) - F.pmod(F.col("_ev_n"), F.lit(slide)), F.lit(slide))
            last_end = F.col("_ev_n") + F.lit(size - 1)
            ends = F.sequence(first_end, last_end, F.lit(slide).cast("bigint"))
            total = done + b.count() - len(tail)
            e = numbered.select(F.explode(ends).alias("n"), F.col(value).alias("_ev_v"))
            e = e.where((F.col("n") > done) & (F.col("n") <= total))
            windows = e.groupBy("n").agg(F.max("_ev_v").alias("max_word"))
            overwrite_partitions(windows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out_path, ["batch_id"])
            keep = numbered.where(F.col("_ev_n") > total - (size - 1)).orderBy("_ev_n").drop("_ev_i", "_ev_n").collect()
        finally:
            b.unpersist()
        carry.write(spark, batch_id, {"offset": total, "tail": [r.asDict() for r in keep]})

    return tokens.writeStream.foreachBatch(process), out_path


def connected_lookup_stream(facts: DataFrame, dim_lines: DataFrame, default: str = "not found name") -> DataFrame:
    """Facts connected with a watched owner file.

    Fact rows get the name of the car's latest loaded owner line at or
    before their arrival (keyed state, updates held back until passed);
    every loaded line also yields a 'load' acknowledgement.
    """
    answers = asof_lookup_stream(
        facts, dim_lines, "car_id", "arrival_time", "snapshot_time", "name", default, strictly_before=False
    )
    facts_out = answers.select(F.lit("fact").alias("kind"), F.col("seq").alias("ref"), "car_id", "name")
    loads = dim_lines.select(F.lit("load").alias("kind"), F.lit(None).cast("bigint").alias("ref"), "car_id", "name")
    return facts_out.unionByName(loads)

"""Event time, watermarks and late rows, evaluated exactly per row.

A watermark here is the one in force *before* a row arrives: a function of
the rows with a smaller arrival number (``seq``).  It is computed as a prefix
maximum over arrival order (see ``ordered.prefix_max``), so the result does
not depend on how the input is split into batches.  A null watermark means
"minus infinity".  Times are epoch milliseconds.

A window ``[start, end)`` is closed for a row once the watermark reaches
``end - 1``; the row is then dropped (or, with allowed lateness, re-fires
the window).  At the end of the input every open window fires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import ordered


def with_time(df: DataFrame, mode: str, col: str | None = None, unit: str = "ms", out: str = "ts") -> DataFrame:
    """Choose the clock: ``event`` (a column in ``unit``), ``ingestion``, ``processing``.

    Ingestion time is the source's own timestamp column ``col``; processing
    time is ``current_timestamp()``, one value per query or micro-batch.
    """
    if mode == "event":
        c = F.col(col)
        ts = {"ms": F.timestamp_millis(c), "s": F.timestamp_seconds(c), "us": F.timestamp_micros(c)}[unit]
        return df.withColumn(out, ts)
    if mode == "ingestion":
        return df.withColumn(out, F.col(col))
    if mode == "processing":
        return df.withColumn(out, F.current_timestamp())
    raise ValueError(f"unknown time mode {mode!r}")


def ascending_watermark(df: DataFrame, ts_ms: str, seq: str, out: str = "wm", width: int | None = None) -> DataFrame:
    """Watermark of ascending timestamps: largest earlier time minus 1 ms."""
    return bounded_watermark(df, ts_ms, seq, 1, out, width)


def bounded_watermark(
    df: DataFrame, ts_ms: str, seq: str, delay_ms: int, out: str = "wm", width: int | None = None
) -> DataFrame:
    """Periodic bounded-delay watermark: largest earlier time minus ``delay_ms``."""
    d = ordered.prefix_max(df, [seq], ts_ms, "_ev_prev_max", inclusive=False, width=width)
    return d.withColumn(out, F.col("_ev_prev_max") - F.lit(delay_ms)).drop("_ev_prev_max")


def punctuated_watermark(
    df: DataFrame,
    ts_ms: str,
    seq: str,
    marker: Column,
    delay_ms: int,
    out: str = "wm",
    width: int | None = None,
) -> DataFrame:
    """Watermark that moves only at marker rows, to the max time of *all* rows
    up to the marker, minus ``delay_ms``."""
    d = ordered.prefix_max(df, [seq], ts_ms, "_ev_all_max", inclusive=True, width=width)
    d = d.withColumn("_ev_mark", F.when(marker, F.col("_ev_all_max")))
    d = ordered.prefix_max(d, [seq], "_ev_mark", "_ev_wm", inclusive=False, width=width)
    return d.withColumn(out, F.col("_ev_wm") - F.lit(delay_ms)).drop("_ev_all_max", "_ev_mark", "_ev_wm")


def marker_watermark(
    df: DataFrame,
    ts_ms: str,
    seq: str,
    marker: Column,
    delay_ms: int,
    out: str = "wm",
    width: int | None = None,
) -> DataFrame:
    """Watermark from marker rows only: their max time so far minus ``delay_ms``."""
    d = df.withColumn("_ev_mark", F.when(marker, F.col(ts_ms)))
    d = ordered.prefix_max(d, [seq], "_ev_mark", "_ev_wm", inclusive=False, width=width)
    return d.withColumn(out, F.col("_ev_wm") - F.lit(delay_ms)).drop("_ev_mark", "_ev_wm")


def event_window(df: DataFrame, ts_ms: str, size_ms: int) -> DataFrame:
    """Add ``win_start_ms``, ``win_end_ms``, ``window_start``, ``window_end``."""
    start = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
    return (
        df.withColumn("win_start_ms", start)
        .withColumn("win_end_ms", start + F.lit(size_ms))
        .withColumn("window_start", F.timestamp_millis("win_start_ms"))
        .withColumn("window_end", F.timestamp_millis("win_end_ms"))
    )


def on_time(wm: str = "wm", end_ms: str = "win_end_ms", lateness_ms: int = 0) -> Column:
    """True while the row's window is still open: ``wm < end - 1 + lateness``."""
    return F.col(wm).isNull() | (F.col(wm) < F.col(end_ms) - 1 + lateness_ms)


def allowed_lateness(
    df: DataFrame,
    ts_ms: str,
    seq: str,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int,
    width: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Windows with allowed lateness: (firings, late rows).

    A row whose watermark is past its window end (but within the lateness)
    re-fires the whole window; a row beyond the lateness goes to the late
    output.  ``firings`` has one row per firing and row of the window then,
    with ``firing_no`` (1 = first firing).  The first firing holds the rows
    that arrived before the watermark passed the window end; each later one
    adds the re-firing row.
    """
    d = bounded_watermark(df, ts_ms, seq, delay_ms, width=width)
    d = event_window(d, ts_ms, size_ms)
    late = d.where(~on_time("wm", "win_end_ms", lateness_ms))
    kept = d.where(on_time("wm", "win_end_ms", lateness_ms))
    kept = kept.withColumn("_ev_first", on_time("wm", "win_end_ms"))
    first = kept.where("_ev_first").groupBy("win_start_ms").agg(F.max(seq).alias("_ev_trigger"))
    refire = kept.where(~F.col("_ev_first")).select("win_start_ms", F.col(seq).alias("_ev_trigger"))
    triggers = first.unionByName(refire)
    triggers = triggers.withColumn(
        "firing_no", F.row_number().over(Window.partitionBy("win_start_ms").orderBy("_ev_trigger"))
    )
    firings = kept.join(triggers, "win_start_ms").where(F.col(seq) <= F.col("_ev_trigger"))
    return firings.drop("_ev_trigger", "_ev_first"), late

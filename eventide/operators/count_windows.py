"""Count windows: windows of a fixed number of rows, keyed or global.

A row's number ``n`` is its 1-based position in arrival order, per key or
over the whole input.  Global positions come from range-bucketed prefix
counts, never from a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered


def count_tumbling(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: int,
    aggs: Sequence[Column],
    width: int | None = None,
) -> DataFrame:
    """Windows of ``size`` consecutive rows per key; partial windows are dropped.

    Returns ``window_no`` (1-based) and the aggregates of each full window.
    """
    numbered = ordered.keyed_running_sum(df, keys, order_cols, {"_ev_n": F.lit(1).cast("bigint")}, width=width)
    numbered = numbered.withColumn("window_no", F.floor((F.col("_ev_n") - 1) / size).cast("bigint") + 1)
    g = numbered.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("_ev_rows"), *aggs)
    return g.where(F.col("_ev_rows") == size).drop("_ev_rows")


def count_sliding(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: int,
    slide: int,
    out: str = "count",
    width: int | None = None,
) -> DataFrame:
    """At every ``slide``-th row of a key, the number of rows among its last ``size``.

    Early windows with fewer rows are emitted, so the count is ``min(n, size)``.
    """
    numbered = ordered.keyed_running_sum(df, keys, order_cols, {"n": F.lit(1).cast("bigint")}, width=width)
    return numbered.where(F.col("n") % slide == 0).withColumn(out, F.least(F.col("n"), F.lit(size)).cast("bigint"))


def count_tumbling_all(
    df: DataFrame,
    order_cols: Sequence[str],
    value: str,
    size: int,
    sep: str = ",",
    width: int | None = None,
) -> DataFrame:
    """Global windows of ``size`` rows: values joined with ``sep`` and their count.

    Only complete windows are emitted.
    """
    numbered = ordered.global_position(df, order_cols, out="_ev_n", width=width)
    numbered = numbered.withColumn("window_no", F.floor((F.col("_ev_n") - 1) / size).cast("bigint") + 1)
    g = numbered.groupBy("window_no").agg(
        F.sort_array(F.collect_list(F.struct("_ev_n", F.col(value).alias("_ev_v")))).alias("_ev_items")
    )
    g = g.where(F.size("_ev_items") == size)
    return g.select(
        "window_no",
        F.array_join(F.transform("_ev_items", lambda x: x["_ev_v"]), sep).alias("words"),
        F.size("_ev_items").cast("bigint").alias("count"),
    )


def count_sliding_all_max(
    df: DataFrame,
    order_cols: Sequence[str],
    value: str,
    size: int,
    slide: int,
    out: str = "max_word",
    width: int | None = None,
) -> DataFrame:
    """At every ``slide``-th row overall, the greatest ``value`` among the last ``size``.

    Each row is sent to the (at most ``size / slide + 1``) window ends that
    cover it, then grouped by end: no window is materialised as a list.
    """
    numbered = ordered.global_position(df, order_cols, out="_ev_n", total="_ev_total", width=width)
    first_end = F.col("_ev_n") + F.pmod(F.lit(slide) - F.pmod(F.col("_ev_n"), F.lit(slide)), F.lit(slide))
    last_end = F.least(F.col("_ev_n") + F.lit(size - 1), F.col("_ev_total"))
    ends = F.when(first_end <= last_end, F.sequence(first_end, last_end, F.lit(slide).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )
    exploded = numbered.select(F.explode(ends).alias("n"), F.col(value).alias("_ev_v"))
    return exploded.groupBy("n").agg(F.max("_ev_v").alias(out))

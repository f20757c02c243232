"""Counts and running aggregates over token and record streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per word (partial aggregation before the shuffle)."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_count(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], out: str = "count", width: int | None = None
) -> DataFrame:
    """After each row, the number of rows of its key so far (inclusive).

    This is the one-output-per-input running aggregate.  The key is split by
    ranges of the first order column, so a hot key runs on many tasks.
    """
    return ordered.keyed_running_sum(df, keys, order_cols, {out: F.lit(1).cast("bigint")}, width=width)


def running_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    out: str,
    width: int | None = None,
) -> DataFrame:
    """After each row, the running sum of ``value`` for its key (inclusive)."""
    return ordered.keyed_running_sum(df, keys, order_cols, {out: value}, width=width)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The cheaper ``emit='latest'`` form: each key's last values in order."""
    order = F.struct(*[F.col(c) for c in order_cols])
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_ev_last"))
    return g.select(*keys, *[F.col(f"_ev_last.{v}").alias(v) for v in values])


def to_retract(df: DataFrame, count: str = "count") -> DataFrame:
    """Retract changelog of a running count.

    Each update of a key emits ``(false, old)`` then ``(true, new)``; the first
    update of a key emits only ``(true, 1)``.
    """
    n = F.col(count)
    changes = F.when(
        n == 1, F.array(F.struct(F.lit(True).alias("is_add"), n.alias("_ev_c")))
    ).otherwise(
        F.array(
            F.struct(F.lit(False).alias("is_add"), (n - 1).alias("_ev_c")),
            F.struct(F.lit(True).alias("is_add"), n.alias("_ev_c")),
        )
    )
    out = df.withColumn("_ev_ch", F.explode(changes))
    return out.withColumn("is_add", F.col("_ev_ch.is_add")).withColumn(count, F.col("_ev_ch._ev_c")).drop("_ev_ch")

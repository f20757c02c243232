"""Order-dependent computations that never put all rows in one partition.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task.  The
helpers here split the order column into ranges ("buckets"), compute one
summary row per bucket, take the prefix over that small table, broadcast it
back, and finish with a window inside each bucket.  The bucket table has at
most ``MAX_BUCKETS`` rows, which bounds what is broadcast.

The same split spreads hot keys: a keyed running total is computed per
(key, bucket), so a key holding a third of the rows becomes many tasks.  Its
summary rows are joined by shuffle, so the number of buckets needs no bound and
the rows aren't read for one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 1 << 16
ROWS_PER_BUCKET = 1 << 20
#: Width for keyed values in order of a time in microseconds.
HOUR_US = 3_600_000_000
BUCKET = "_ev_bucket"


def bucket_width(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> int:
    """Width of a bucket of ``order_col`` values.

    Reads only the min and max of ``order_col`` (pruned to one column), then
    keeps the bucket count at or below ``max_buckets``.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    return _width_for(lo, hi, rows_per_bucket, max_buckets)


def _width_for(lo, hi, rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS) -> int:
    if lo is None:
        return max(1, rows_per_bucket)
    span = int(hi) - int(lo) + 1
    return max(1, rows_per_bucket, -(-span // max_buckets))


def _bucketed(df: DataFrame, order_col: str, width: int | None) -> DataFrame:
    if width is None:
        width = bucket_width(df, order_col)
    return df.withColumn(BUCKET, F.floor(F.col(order_col) / F.lit(width)).cast("bigint"))


def _before_buckets() -> Window:
    return Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def prefix_max(
    df: DataFrame,
    order_cols: Sequence[str],
    value: Column | str,
    out: str,
    inclusive: bool = False,
    width: int | None = None,
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows earlier in ``order_cols`` order.

    ``inclusive`` also counts the row itself.  Null when nothing precedes.
    The first order column must be numeric; it defines the buckets.
    """
    val = F.col(value) if isinstance(value, str) else value
    d = _bucketed(df, order_cols[0], width).withColumn("_ev_val", val)
    per = d.groupBy(BUCKET).agg(F.max("_ev_val").alias("_ev_bmax"))
    per = per.select(BUCKET, F.max("_ev_bmax").over(_before_buckets()).alias("_ev_before"))
    d = d.join(F.broadcast(per), BUCKET)
    end = Window.currentRow if inclusive else -1
    w_in = (
        Window.partitionBy(BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    d = d.withColumn(out, F.greatest(F.col("_ev_before"), F.max("_ev_val").over(w_in)))
    return d.drop(BUCKET, "_ev_before", "_ev_val")


def global_position(
    df: DataFrame,
    order_cols: Sequence[str],
    out: str = "n",
    total: str | None = None,
    width: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_cols`` order.

    ``total`` optionally adds the number of rows, for operators that must know
    where the input ends.
    """
    d = _bucketed(df, order_cols[0], width)
    per = d.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_ev_cnt"))
    cols = [
        BUCKET,
        F.coalesce(F.sum("_ev_cnt").over(_before_buckets()), F.lit(0)).alias("_ev_offset"),
    ]
    if total:
        cols.append(F.sum("_ev_cnt").over(Window.partitionBy()).alias(total))
    per = per.select(*cols)
    d = d.join(F.broadcast(per), BUCKET)
    w_in = Window.partitionBy(BUCKET).orderBy(*order_cols)
    d = d.withColumn(out, (F.col("_ev_offset") + F.row_number().over(w_in)).cast("bigint"))
    return d.drop(BUCKET, "_ev_offset")


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe equi-join on ``keys`` and the bucket, keeping left's columns."""
    r = right
    for k in [*keys, BUCKET]:
        r = r.withColumnRenamed(k, f"_ev_r_{k}")
    cond = [left[k].eqNullSafe(r[f"_ev_r_{k}"]) for k in [*keys, BUCKET]]
    joined = left.join(r, cond)
    return joined.drop(*[f"_ev_r_{k}" for k in [*keys, BUCKET]])


def keyed_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: dict[str, Column],
    width: int | None = None,
) -> DataFrame:
    """Add one column per ``sums`` entry: its running sum per key, inclusive.

    Rows of a key are split by bucket of the first order column; the totals of
    earlier buckets of the same key are added to an in-bucket running sum.
    """
    d = _bucketed(df, order_cols[0], width or ROWS_PER_BUCKET)
    for name, expr in sums.items():
        d = d.withColumn(f"_ev_v_{name}", expr)
    per = d.groupBy(*keys, BUCKET).agg(
        *[F.sum(f"_ev_v_{n}").alias(f"_ev_t_{n}") for n in sums]
    )
    w_k = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(
        *keys,
        BUCKET,
        *[F.coalesce(F.sum(f"_ev_t_{n}").over(w_k), F.lit(0)).alias(f"_ev_p_{n}") for n in sums],
    )
    d = _join_keys(d, per, keys)
    w_in = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for n in sums:
        d = d.withColumn(n, F.col(f"_ev_p_{n}") + F.sum(f"_ev_v_{n}").over(w_in))
    return d.drop(BUCKET, *[f"_ev_v_{n}" for n in sums], *[f"_ev_p_{n}" for n in sums])


def keyed_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    out: str,
    width: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in order, else null."""
    d = _bucketed(df, order_cols[0], width or ROWS_PER_BUCKET)
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    per = d.groupBy(*keys, BUCKET).agg(F.max_by(value, order_struct).alias("_ev_last"))
    w_k = Window.partitionBy(*keys).orderBy(BUCKET)
    per = per.select(*keys, BUCKET, F.lag("_ev_last").over(w_k).alias("_ev_prev_last"))
    d = _join_keys(d, per, keys)
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    d = d.withColumn(
        out,
        F.when(F.row_number().over(w_in) == 1, F.col("_ev_prev_last")).otherwise(
            F.lag(value).over(w_in)
        ),
    )
    return d.drop(BUCKET, "_ev_prev_last")


def keyed_last_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = True,
    width: int | None = None,
) -> DataFrame:
    """Add ``out``: the key's last non-null ``value`` up to this row, in order.

    The carry from earlier buckets of the same key comes from one summary row
    per (key, bucket), so a hot key is split over many tasks.
    """
    d = _bucketed(df, order_cols[0], width or ROWS_PER_BUCKET)
    order_struct = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order_cols]))
    per = d.groupBy(*keys, BUCKET).agg(F.max_by(value, order_struct).alias("_ev_last"))
    w_k = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, BUCKET, F.last("_ev_last", ignorenulls=True).over(w_k).alias("_ev_carry"))
    d = _join_keys(d, per, keys)
    end = Window.currentRow if inclusive else -1
    w_in = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    d = d.withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(w_in), F.col("_ev_carry")))
    return d.drop(BUCKET, "_ev_carry")

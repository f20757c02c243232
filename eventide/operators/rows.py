"""Per-row operators: projection, filtering, parsing, routing and partitioning."""

from __future__ import annotations

from itertools import count

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import java_split, parse_java_long
from eventide.operators import ordered


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """Map every row to new columns (a ``select``)."""
    return df.select(*exprs)


def keep(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the rows for which ``predicate`` is true (nulls are dropped)."""
    return df.where(predicate)


def parse_lines(
    df: DataFrame,
    text: str,
    sep: str,
    schema: Sequence[tuple[str, str]],
    trim: bool = True,
    on_error: str = "fail",
) -> DataFrame:
    """Split delimited lines into typed columns.

    ``schema`` lists ``(name, type)`` in field order.  With ``on_error="fail"``
    a missing or unconvertible field raises, as a strict parser would; with
    ``"divert"`` the row gets ``_error`` set and typed fields null, so the
    caller can route it to a side output.
    """
    parts = java_split(text, sep)
    fields = []
    ok = F.lit(True)
    for i, (name, dtype) in enumerate(schema):
        if on_error == "fail":
            value = F.element_at(parts, i + 1)
            value = F.trim(value) if trim else value
            fields.append(value.cast(dtype).alias(name))
        else:
            raw = F.get(parts, i)
            raw = F.trim(raw) if trim else raw
            typed = raw.try_cast(dtype)
            ok = ok & typed.isNotNull()
            fields.append(typed.alias(name))
    out = df.select("*", *fields)
    if on_error != "fail":
        out = out.withColumn("_error", ~ok)
    return out


def split_select(df: DataFrame, routes: Mapping[str, Column], out: str = "routes") -> DataFrame:
    """Tag each row with the names of the routes whose condition holds."""
    tags = [F.when(cond, F.lit(name)) for name, cond in routes.items()]
    return df.withColumn(out, F.array_compact(F.array(*tags)))


def select_route(df: DataFrame, name: str, routes: str = "routes") -> DataFrame:
    """The rows tagged with route ``name``."""
    return df.where(F.array_contains(routes, name))


def number_route(text: Column | str, threshold: int = 100) -> Column:
    """'main' for a line that parses as an integer above ``threshold``, else 'side'."""
    value = parse_java_long(text)
    return F.when(F.coalesce(value > threshold, F.lit(False)), "main").otherwise("side")


def side_output(df: DataFrame, predicate: Column, out: str = "out") -> tuple[DataFrame, DataFrame]:
    """Split into (main, side): rows where ``predicate`` is true, and all others.

    Rows where the predicate is null (unparsable input) go to the side output.
    """
    tagged = df.withColumn(out, F.when(F.coalesce(predicate, F.lit(False)), "main").otherwise("side"))
    return tagged.where(F.col(out) == "main"), tagged.where(F.col(out) == "side")


def iterate_decrement(df: DataFrame, value: str) -> DataFrame:
    """Closed form of the feedback loop ``x -> x - 1`` while ``x > 0``.

    A positive value leaves the loop as 0 after ``value`` rounds; any other
    value leaves unchanged after one round.  The loop is evaluated as a column
    expression, so no iteration is needed whatever the value.
    """
    v = F.col(value)
    return df.withColumn("result", F.when(v > 0, F.lit(0).cast("bigint")).otherwise(v)).withColumn(
        "rounds", F.when(v > 0, v).otherwise(F.lit(1).cast("bigint"))
    )


def iterate(df: DataFrame, step, again, max_rounds: int | None = None, checkpoint_every: int = 10) -> DataFrame:
    """General feedback loop: apply ``step`` to rows, feed back those ``again``.

    ``step`` maps a DataFrame to a DataFrame of the same schema; ``again`` is a
    predicate column on the stepped rows.  Rows that stop satisfying ``again``
    leave the loop with a ``rounds`` count.  Lineage is cut by reliable
    checkpoints every ``checkpoint_every`` rounds.  The loop ends when no row
    is left in it; with ``max_rounds``, rows still looping after that many are returned with ``rounds`` = ``max_rounds`` and
    ``finished`` false, never dropped.
    """
    from eventide.session import cut_lineage

    live = df.withColumn("rounds", F.lit(0).cast("bigint"))
    done = None
    for r in count(1) if max_rounds is None else range(1, max_rounds + 1):
        stepped = step(live).withColumn("rounds", F.lit(r).cast("bigint"))
        out = stepped.where(~F.coalesce(again, F.lit(False))).withColumn("finished", F.lit(True))
        done = out if done is None else done.unionByName(out)
        live = stepped.where(F.coalesce(again, F.lit(False)))
        if r % checkpoint_every == 0:
            live = cut_lineage(live)
            done = cut_lineage(done)
            if live.isEmpty():
                return done
    return done.unionByName(live.withColumn("finished", F.lit(False)))


def rebalance(df: DataFrame, n: int, order_col: str | None = None) -> DataFrame:
    """Spread rows over ``n`` partitions whose sizes differ by at most one.

    Each row gets a global position (computed per range of ``order_col``, so
    no single task numbers everything) and goes to partition position mod n.
    Without ``order_col`` a round-robin shuffle is used, which is even only
    up to one row per input partition.
    """
    if order_col is None:
        return df.repartition(n)
    numbered = ordered.global_position(df, [order_col], out="_ev_pos")
    part = F.pmod(F.col("_ev_pos"), F.lit(n)).cast("int")
    return numbered.repartitionById(n, part).drop("_ev_pos")


def partition_by(df: DataFrame, n: int, key: Column | str) -> DataFrame:
    """Send each row to partition ``key mod n`` (non-negative), not a hash of it."""
    k = F.col(key) if isinstance(key, str) else key
    return df.repartitionById(n, F.pmod(k, F.lit(n)).cast("int"))

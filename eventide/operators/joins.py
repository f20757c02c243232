"""Lookups of facts against dimensions: cached, refreshed, as-of and cells.

Dimension sides are broadcast only after their row count has been checked
against a bound; above it the same join runs as a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import ordered

BROADCAST_MAX_ROWS = 2_000_000
#: Updates of one key that are broadcast, and how many of them stand in one list.  A
#: fact finds its list by bisecting the first times of the key's lists.
LONGEST_HISTORY = 10_000
HISTORY_BLOCK = 16


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is taken on the (small, already de-duplicated) dimension.  A
    larger dimension is returned unhinted and joins by shuffle.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def latest_per_key(dim: DataFrame, keys: Sequence[str], order: Column | str, value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is last in ``order``."""
    o = F.col(order) if isinstance(order, str) else order
    packed = F.max_by(F.struct(*[F.col(c) for c in value_cols]), o).alias("_ev_v")
    g = dim.groupBy(*keys).agg(packed)
    return g.select(*keys, *[F.col(f"_ev_v.{c}").alias(c) for c in value_cols])


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: str,
    value: str,
    out: str,
    default: str,
) -> DataFrame:
    """Left lookup of ``value`` by key, ``default`` on a miss or null key.

    ``dim`` must already hold one row per key.  A matched null value stays
    null; only a miss gives the default.
    """
    d = sized_broadcast(dim.select(F.col(dim_key).alias("_ev_k"), F.col(value).alias("_ev_val"), F.lit(True).alias("_ev_hit")))
    j = facts.withColumn("_ev_fk", fact_key).join(d, F.col("_ev_fk") == F.col("_ev_k"), "left")
    j = j.withColumn(out, F.when(F.col("_ev_hit"), F.col("_ev_val")).otherwise(F.lit(default)))
    return j.drop("_ev_fk", "_ev_k", "_ev_val", "_ev_hit")


def asof_lookup(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    fact_time: str,
    update_time: str,
    value: str,
    out: str,
    default: str | None,
    update_order: str | None = None,
    strictly_before: bool = True,
    fact_id: str = "seq",
    width: int | None = None,
    update_key: str | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Each fact gets the value of the key's latest update before it.

    ``strictly_before`` means an update at the fact's instant is not yet
    seen; otherwise it is.  Among updates at the same instant the one last in
    ``update_order`` wins.

    Up to ``max_rows`` updates, at most ``LONGEST_HISTORY`` a key, are broadcast
    as short lists in order of time, and facts stay where they are.  More are merged with the
    facts into one ordered stream per key, split into time ranges, so a hot key
    spreads over tasks and no fact is paired with more than its own answer.
    """
    updates = updates.where(F.col(update_key or key).isNotNull())
    sizes = updates.groupBy(update_key or key).count().agg(F.sum("count"), F.max("count")).first()
    if (sizes[0] or 0) > max_rows or (sizes[1] or 0) > LONGEST_HISTORY:
        return _asof_merged(
            facts, updates, key, fact_time, update_time, value, out, default, update_order, strictly_before, fact_id, width, update_key
        )
    order = F.col(update_order) if update_order else F.lit(0)
    update = F.struct(F.col(update_time).alias("t"), order.alias("o"), F.col(value).alias("v"))
    updates = updates.where(F.col(update_time).isNotNull()).select(F.col(update_key or key).alias("_ev_k"), update.alias("_ev_u"))
    place = F.row_number().over(Window.partitionBy("_ev_k").orderBy("_ev_u"))
    blocks = updates.withColumn("_ev_b", F.ceil(place / HISTORY_BLOCK).cast("int")).groupBy("_ev_k", "_ev_b").agg(
        F.sort_array(F.collect_list("_ev_u"), asc=False).alias("_ev_updates"), F.min("_ev_u.t").alias("_ev_t")
    )
    starts = blocks.groupBy(F.col("_ev_k").alias("_ev_key")).agg(F.sort_array(F.collect_list("_ev_t")).alias("_ev_starts"))
    now = F.col(fact_time)

    def seen(t: Column) -> Column:
        return t < now if strictly_before else t <= now

    j = facts.join(F.broadcast(starts), F.col(key) == F.col("_ev_key"), "left")
    halves = F.array(*[F.lit(1 << i) for i in reversed(range((LONGEST_HISTORY // HISTORY_BLOCK).bit_length()))])
    block = F.aggregate(
        halves, F.lit(0), lambda at, step: F.when(seen(F.get("_ev_starts", at + step - 1)), at + step).otherwise(at)
    )
    j = j.select(*facts.columns, block.alias("_ev_block"))
    j = j.join(F.broadcast(blocks), (F.col(key) == F.col("_ev_k")) & (F.col("_ev_block") == F.col("_ev_b")), "left")
    j = j.withColumn("_ev_found", F.get(F.filter("_ev_updates", lambda u: seen(u["t"])), F.lit(0)))
    result = F.when(F.col("_ev_found").isNotNull(), F.col("_ev_found.v")).otherwise(F.lit(default))
    return j.withColumn(out, result).select(*facts.columns, out)


def _asof_merged(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    fact_time: str,
    update_time: str,
    value: str,
    out: str,
    default: str | None,
    update_order: str | None,
    strictly_before: bool,
    fact_id: str,
    width: int | None,
    update_key: str | None,
) -> DataFrame:
    fact_rank = 0 if strictly_before else 1
    upd_rank = 1 - fact_rank
    f = facts.select(
        "*",
        F.col(key).alias("_ev_key"),
        F.unix_micros(F.col(fact_time)).alias("_ev_t"),
        F.lit(fact_rank).alias("_ev_kind"),
        F.col(fact_id).cast("bigint").alias("_ev_ord"),
        F.lit(None).cast(f"struct<v:{_type_of(updates, value)}>").alias("_ev_upd"),
    )
    u = updates.select(
        F.col(update_key or key).alias("_ev_key"),
        F.unix_micros(F.col(update_time)).alias("_ev_t"),
        F.lit(upd_rank).alias("_ev_kind"),
        (F.col(update_order).cast("bigint") if update_order else F.lit(0).cast("bigint")).alias("_ev_ord"),
        F.struct(F.col(value).alias("v")).alias("_ev_upd"),
    )
    for c in facts.columns:
        u = u.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
    merged = f.unionByName(u.select(*f.columns))
    merged = merged.withColumn("_ev_is_fact", F.col("_ev_upd").isNull())
    found = ordered.keyed_last_value(
        merged, ["_ev_key"], ["_ev_t", "_ev_kind", "_ev_ord"], "_ev_upd", "_ev_found", width=width or ordered.HOUR_US
    )
    found = found.where(F.col("_ev_is_fact"))
    result = F.when(F.col("_ev_found").isNotNull(), F.col("_ev_found.v")).otherwise(F.lit(default))
    return found.withColumn(out, result).select(*facts.columns, out)


def _type_of(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current version of each (row_key, family, qualifier) cell.

    The version with the largest ``ts`` wins, ties by the greater value.
    """
    g = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", F.struct("ts", "value")).alias("value")
    )
    return g


def cell_values(keys: DataFrame, cells: DataFrame) -> DataFrame:
    """Per row key, its non-empty cell values split on '|' and flattened.

    Values are ordered by family, then qualifier; keys without cells give no
    row.
    """
    cur = latest_cells(cells).join(keys, "row_key", "left_semi")
    g = cur.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("family", "qualifier", "value"))).alias("_ev_cells")
    )
    parts = F.transform(
        "_ev_cells",
        lambda c: F.filter(F.split(c["value"], r"\|", -1), lambda p: p != ""),
    )
    return g.select("row_key", F.flatten(parts).alias("values"))


def cell_qualifiers(keys: DataFrame, cells: DataFrame) -> DataFrame:
    """Per row key, the sorted distinct qualifiers with a non-empty value."""
    cur = latest_cells(cells).where(F.col("value") != "")
    q = cur.groupBy("row_key").agg(F.sort_array(F.collect_set("qualifier")).alias("_ev_q"))
    j = keys.join(q, "row_key", "left")
    return j.select("row_key", F.coalesce("_ev_q", F.array().cast("array<string>")).alias("qualifiers"))

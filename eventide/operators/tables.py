"""Declaring streams as tables and querying them with SQL.

A table is a temporary view over a batch or streaming DataFrame.  The row
time is a timestamp column; on a stream it carries a watermark with the
declared out-of-order bound.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def as_table(
    df: DataFrame,
    name: str | None = None,
    columns: Sequence[str | Column] | None = None,
    rowtime: tuple[str, Column] | None = None,
    delay: str | None = None,
) -> str:
    """Register ``df`` as a view and return its name.

    ``columns`` keeps, renames or drops fields; ``rowtime`` is ``(name,
    expression)`` for the event-time attribute, watermarked by ``delay``.
    A unique name is chosen when ``name`` is not given.
    """
    d = df.select(*columns) if columns else df
    if rowtime is not None:
        rt_name, rt_expr = rowtime
        d = d.withColumn(rt_name, rt_expr)
        if delay is not None:
            d = d.withWatermark(rt_name, delay)
    view = name or f"t_{uuid.uuid4().hex}"
    d.createOrReplaceTempView(view)
    return view


def table_filter(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """``where(predicate).select(columns)``: an insert-only result."""
    return df.where(predicate).select(*columns)


def sql_count(spark, view: str, out: str = "cnt") -> DataFrame:
    """``SELECT count(*)`` over a registered table, as SQL text."""
    return spark.sql(f"SELECT count(*) AS {out} FROM {view}")


def to_append(df: DataFrame):
    """Insert-only output: a stream writer in append mode, or the table itself.

    Spark rejects append mode for an updating aggregate (one without a
    watermark), the same case an insert-only stream cannot express; use
    ``aggregates.to_retract`` for a changelog instead.
    """
    if df.isStreaming:
        return df.writeStream.outputMode("append")
    return df

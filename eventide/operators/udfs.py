"""User functions: per-task setup, distributed files, table functions, folds.

These are the slow path.  They hand Python whole Arrow batches, never single
rows, and are used only where a job is defined by a user function.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import joins
from eventide.session import new_run_dir

CACHED_FILE_MAX_ROWS = 5_000_000


def rich_map(
    df: DataFrame,
    open_fn: Callable[[], object],
    fn: Callable,
    schema: str,
    close_fn: Callable[[object], None] | None = None,
) -> DataFrame:
    """Map batches with per-task setup and teardown.

    ``open_fn()`` runs once per task and returns a resource; ``fn(resource,
    pandas_df)`` maps each Arrow batch; ``close_fn(resource)`` always runs at
    the end of the task, also on failure.
    """

    def run(batches: Iterator):
        resource = open_fn()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            if close_fn is not None:
                close_fn(resource)

    return df.mapInPandas(run, schema)


def cached_file_lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    out: str,
    default: str,
    max_rows: int = CACHED_FILE_MAX_ROWS,
) -> DataFrame:
    """Look ``key`` up in a dimension file distributed to every executor.

    The dimension (of a repeated key, the greatest value counts) is written
    once to a file in the shared folder, registered with ``addFile``, and
    loaded once per task into a dictionary.  A dimension larger than
    ``max_rows`` would not fit there and is joined by shuffle, with equal rows.
    """
    spark = facts.sparkSession
    dim = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias(value))
    if dim.limit(max_rows + 1).count() > max_rows:
        return joins.lookup(facts, dim, F.col(key), key, value, out, default)
    path = f"{new_run_dir(spark, 'cached_file')}/dimension"
    dim = dim.select(F.col(key).alias("k"), F.col(value).alias("v"))
    dim.repartition(1).write.parquet(path)
    # A cluster distributes single files only, no local folders.  Spark gives each
    # file that it writes a name of its own, by which the tasks find it.
    (file,) = spark.read.schema(dim.schema).parquet(path).inputFiles()
    spark.sparkContext.addFile(file)
    name = os.path.basename(file)
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in facts.schema.fields] + [f"`{out}` string"]
    )

    def load():
        import pyarrow.parquet as pq
        from pyspark import SparkFiles

        table = pq.read_table(SparkFiles.get(name))
        return dict(zip(table.column("k").to_pylist(), table.column("v").to_pylist()))

    def apply(mapping, pdf):
        keys = pdf[key]
        hit = keys.map(lambda k: k in mapping)
        vals = keys.map(lambda k: mapping.get(k))
        pdf[out] = np.where(hit, vals, default)
        return pdf

    return rich_map(facts, load, apply, schema)


#: The characters that ``String.trim`` removes at both ends.
TRIMMED = "".join(map(chr, range(0x21)))


@F.arrow_udtf(returnType="word: string, one: int")
class WordPairs:
    """A table function from lines (the first column) to ``(word, 1)`` rows.

    A line is trimmed like ``String.trim`` and split at single spaces, a whole
    Arrow batch at once.  An empty line is one empty word; a null line has none.
    """

    def eval(self, lines: pa.RecordBatch) -> Iterator[pa.Table]:
        words = pc.list_flatten(pc.split_pattern(pc.utf8_trim(lines.column(0), TRIMMED), " "))
        yield pa.table({"word": words, "one": pa.array(np.ones(len(words), np.int32))})


def keyed_process(df: DataFrame, keys: list[str], order_cols: list[str], processor: Callable, schema: str) -> DataFrame:
    """Run ``processor(key, rows_in_order) -> iterable of tuples`` per key.

    Batch form of a keyed process function: each key's rows arrive sorted by
    ``order_cols`` in one pandas frame.  Use it for user logic that no column
    expression can state; a key's rows must fit one task.
    """
    import pandas as pd

    names = [f.strip().split()[0] for f in schema.split(",")]

    def run(key, pdf):
        pdf = pdf.sort_values(order_cols, kind="stable")
        return pd.DataFrame(list(processor(key, pdf)), columns=names)

    return df.groupBy(*keys).applyInPandas(run, schema)


def table_function(df: DataFrame, udtf) -> DataFrame:
    """The rows that a table function makes of ``df``, given to it in Arrow batches."""
    name, view = f"tf_{uuid.uuid4().hex}", f"v_{uuid.uuid4().hex}"
    df.sparkSession.udtf.register(name, udtf)
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT * FROM {name}(TABLE({view}))")


def aggregate(grouped, parts: dict, finish) -> DataFrame:
    """A user aggregate as additive parts plus a finishing expression.

    ``parts`` maps names to built-in aggregates (the accumulator, merged by
    Spark's partial aggregation); ``finish`` is a column over those names,
    e.g. ``F.col("total") / F.col("n")`` for a mean.
    """
    out = grouped.agg(*[agg.alias(name) for name, agg in parts.items()])
    return out.withColumn("result", finish)

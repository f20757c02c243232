"""Text file sinks: tuple lines and hour-bucketed rolling files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_format

#: Largest file of ``rolling_files``: 256 MiB.
MAX_BYTES = 1 << 28


def tuple_text(*cols: str) -> F.Column:
    """Render columns as a tuple line ``(a,b)``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))


def write_text(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """One text file per partition of ``df``, one ``(a,b)`` line per row."""
    df.select(tuple_text(*cols).alias("value")).write.text(path)


def rolling_files(df: DataFrame, text: str, ts: str, max_bytes: int = MAX_BYTES, pattern: str = "yyyy-MM-dd--HH"):
    """Stream writer of UTF-8 lines into one folder per time bucket.

    ``bucket`` is ``ts`` formatted with ``pattern`` in UTC.  Files roll at every
    trigger, and before a line would take one beyond ``max_bytes``: each task adds
    up the bytes it writes to a bucket and then goes on in the bucket's next
    ``part`` folder.  Only a longer line makes a longer file.  The file sink commits
    each batch once, so no line is lost or duplicated across restarts.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str | None, tuple[int, int]] = {}
        for b in batches:
            size = pc.fill_null(pc.binary_length(b.column(0)), 0).to_numpy().astype(np.int64) + 1
            buckets = b.column(1).dictionary_encode()
            own, part = pc.fill_null(buckets.indices, -1).to_numpy(), np.zeros(len(size), np.int32)
            for i in np.unique(own):
                bucket = buckets.dictionary[int(i)].as_py() if i >= 0 else None
                at = np.flatnonzero(own == i)
                part[at], files[bucket] = file_numbers(size[at], max_bytes, *files.get(bucket, (0, 0)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(part)], ["value", "bucket", "part"])

    lines = df.select(F.col(text).alias("value"), utc_format(ts, pattern).alias("bucket"))
    numbered = lines.mapInArrow(number, "value STRING, bucket STRING, part INT")
    return numbered.writeStream.format("text").partitionBy("bucket", "part").option("lineSep", "\n")


def file_numbers(sizes: np.ndarray, max_bytes: int, number: int = 0, held: int = 0) -> tuple[np.ndarray, tuple[int, int]]:
    """The file of each line, if file ``number`` holds ``held`` bytes already; and the last file with its bytes."""
    numbers, upto, at = np.empty(len(sizes), np.int32), np.cumsum(sizes), 0
    while at < len(sizes):
        before = upto[at] - sizes[at]
        end = int(np.searchsorted(upto, before + max_bytes - held, "right"))
        if end == at and not held:
            end += 1  # a line longer than a file
        numbers[at:end] = number
        held += int(upto[end - 1] - before) if end > at else 0
        if end < len(sizes):
            number, held = number + 1, 0
        at = end
    return numbers, (number, held)


def read_rolled(spark: SparkSession, path: str) -> DataFrame:
    """The lines of ``rolling_files`` with the bucket of their folder."""
    found = spark.read.schema("value STRING, bucket STRING, part STRING").option("lineSep", "\n").text(path)
    return found.select("bucket", F.col("value").alias("line"))


def labelled_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """Each row rendered as JSON under an optional ``label>`` prefix."""
    rendered = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    line = F.concat(F.lit(f"{label}> "), rendered) if label else rendered
    return df.select(line.alias("line"))


def print_sink(df: DataFrame, label: str | None = None):
    """Console writer showing each row under an optional ``label>`` prefix
    (on a table, the lines it would print)."""
    out = labelled_lines(df, label)
    if df.isStreaming:
        return out.writeStream.format("console").option("truncate", "false")
    return out

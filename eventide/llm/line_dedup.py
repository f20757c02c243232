"""Delete runs of lines that an earlier place in the corpus has already.

A line goes if some run of lines around it, with at least ``min_words`` words,
stands earlier too.  The shortest such runs begin or end at a fixed line: from
each line on up to the first that makes ``min_words``, and the same backwards.
Each of these windows is looked up by a hash of all its lines, so a window meets
its first place whatever stands around it there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import fresh, stored
from eventide.llm.words import slices

MIN_WORDS = 50
WINDOWS = "key long, hash long, more long, first int, last int, next int, again boolean"


def shortest_windows(words: list[int], min_words: int) -> list[tuple[int, int]]:
    """First and last line of every window that is shortest from its first or to its last line."""
    windows, start, held = [], 0, 0
    for last, n in enumerate(words):
        held += n
        if held < min_words and start:
            windows.append((start - 1, last))
        while held >= min_words and start <= last:
            windows.append((start, last))
            held -= words[start]
            start += 1
    return windows


def line_windows(text: str | None, min_words: int) -> list[tuple[bytes, int, int, int, bool]]:
    """Hash, first and last line number, next line with words, and whether the text had the window before."""
    hashes, words, at = [], [], []
    for i, line in enumerate((text or "").split("\n")):
        if found := line.split():
            hashes.append(xxhash.xxh3_128_digest(" ".join(found)))
            words.append(len(found))
            at.append(i)
    at.append(at[-1] + 1 if at else 0)
    out, met = [], set()
    for first, last in shortest_windows(words, min_words):
        window = xxhash.xxh3_128_digest(b"".join(hashes[first : last + 1]))
        out.append((window, at[first], at[last], at[last + 1], window in met))
        met.add(window)
    return out


def joined_spans(windows: list[dict]) -> list[dict]:
    """Windows that overlap or follow each other, as one span each."""
    spans, after = [], -1
    for w in sorted(windows, key=lambda w: (w["first"], w["last"])):
        if w["first"] > after:
            spans.append({"first": w["first"], "last": w["last"]})
        spans[-1]["last"] = max(spans[-1]["last"], w["last"])
        after = max(after, w["next"])
    return spans


def repeats(docs: DataFrame, key: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``key, spans, sources``: repeated line spans and the documents that had them first.

    The order of ``key`` says what is earlier.  Only documents with a repeat
    have a row.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, stop in slices(b.column(1)):
                rows = b.slice(start, stop - start)
                found = [line_windows(t, min_words) for t in rows.column(1).to_pylist()]
                if flat := [w for f in found for w in f]:
                    window, first, last, after, again = zip(*flat)
                    halves = np.frombuffer(b"".join(window), "<i8").reshape(-1, 2)
                    keys = np.repeat(rows.column(0).to_numpy(), [len(f) for f in found])
                    lines = [pa.array(x, pa.int32()) for x in (first, last, after)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), *[pa.array(np.ascontiguousarray(h)) for h in halves.T], *lines, pa.array(again)],
                        ["key", "hash", "more", "first", "last", "next", "again"],
                    )

    slim = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    marks = stored(slim.where(F.col("key").isNotNull()).mapInArrow(windows, WINDOWS), "windows")
    firsts = marks.groupBy("hash", "more").agg(F.min("key").alias("source"), F.count(F.lit(1)).alias("n"))
    # As a table of its own it has a known size, and a join can split frequent windows.
    firsts = stored(firsts.where("n > 1").drop("n"), "firsts")
    met = marks.join(firsts, ["hash", "more"]).where("again OR key > source")
    runs = met.groupBy("key").agg(
        F.collect_list(F.struct("first", "last", "next")).alias("windows"), F.sort_array(F.collect_set("source")).alias("sources")
    )

    def join(column: pa.Array) -> pa.Array:
        return pa.array([joined_spans(w) for w in column.to_pylist()], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    spans = F.arrow_udf(join, "array<struct<first: int, last: int>>")("windows")
    return runs.select("key", spans.alias("spans"), "sources")


def drop_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, report: str | None = None
) -> DataFrame:
    """``docs`` without later copies of runs of lines of ``min_words`` words.

    All columns stay; ``report`` names one more with the removed spans and
    their sources.  Documents of which nothing is left stay, with an empty
    text.  Null texts stay null; rows with a null key are not looked at; rows
    that repeat a key count as one document.
    """
    known, found = fresh(docs, "repeat_key"), fresh(docs, "repeats")
    runs = repeats(docs, key, text, min_words).select(F.col("key").alias(known), F.struct("spans", "sources").alias(found))
    joined = docs.join(runs, F.col(key) == F.col(known), "left")
    spans = F.col(f"{found}.spans")
    left = F.array_join(F.filter(
        F.split(F.col(text), "\n"),
        lambda line, i: ~F.exists(spans, lambda s: i.between(s["first"], s["last"])),
    ), "\n")
    out = joined.withColumn(text, F.when(spans.isNull(), F.col(text)).otherwise(left)).drop(known)
    return out.withColumnRenamed(found, report) if report else out.drop(found)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without repeated runs, and what was removed from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(docs, report="removed").select("doc_id", "text", "removed.spans", "removed.sources")

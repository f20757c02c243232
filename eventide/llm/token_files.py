"""Token ids of a corpus in compact files, in order of document id.

The file format: Parquet files of blocks.  A block has its own table of ids by
falling frequency, so most ids are written as one byte.  Byte lengths stand
apart from the bytes, two bits an id, and four ids are read by one look into a
table.  Spark's writer commits the files, so a lost executor leaves no part of
a file behind.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tokens import word_cache
from eventide.llm.words import slices
from eventide.session import shared_dir

#: Ids of a block; a longer document is a block of its own.
BLOCK = 1 << 20
BLOCKS = (
    "part int, before long, n_tokens long, docs binary, lengths binary, "
    "by_rank binary, control binary, bytes binary"
)
_TYPES = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    *[(n, pa.binary()) for n in ("docs", "lengths", "by_rank", "control", "bytes")],
])
#: Control byte to the byte lengths of its four numbers.
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_PLACES = np.arange(4, dtype=np.uint8)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """32-bit numbers as control bytes and one to four bytes each."""
    numbers = np.pad(numbers.astype("<u4"), (0, -len(numbers) % 4))
    width = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = (width.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[_PLACES <= width[:, None]].tobytes()


def decode_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    width = _WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)
    out = np.zeros((len(width), 4), np.uint8)
    out[_PLACES < width[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)[:n]


def encode_block(docs: list[int], texts: list[np.ndarray]) -> dict:
    ids = np.concatenate(texts)
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    by_rank = used[np.argsort(-counts[used], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = encode_numbers(rank[ids])
    return {
        "n_tokens": len(ids), "docs": np.array(docs, "<i8").tobytes(),
        "lengths": np.array([len(t) for t in texts], "<i8").tobytes(),
        "by_rank": by_rank.astype("<u4").tobytes(), "control": control, "bytes": data,
    }


def write_token_files(docs: DataFrame, key: str, text: str, tokenizer: str, path: str, end: int = 2) -> None:
    """Tokenise all texts, each with an ``end`` id, and write them to ``path``.

    Documents are in ascending order of ``key`` (not null) within and across
    files.  Null and empty texts are the end id alone; repeated rows are
    documents of their own; an empty table gives files without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part = word_cache(tokenizer), TaskContext.get().partitionId()
        names, texts, size, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"part": part, "before": before} | encode_block(names, texts)], _TYPES)

        for b in batches:
            for first, last in slices(b.column(1)):
                rows = b.slice(first, last - first)
                for name, words in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = np.append(cache.encode(words), np.uint32(end))
                    if size and size + len(ids) > BLOCK:
                        yield block()
                        before += size
                        names, texts, size = [], [], 0
                    names.append(name)
                    texts.append(ids)
                    size += len(ids)
        if names:
            yield block()

    ordered = (
        docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).cast("string").alias("t"))
        .repartitionByRange("k")
        .sortWithinPartitions("k")
    )
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: every document with its place in the corpus."""
    types = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                ranks = decode_numbers(b["control"], b["bytes"], b["n_tokens"])
                ids = np.frombuffer(b["by_rank"], "<u4")[ranks].tobytes()
                stops = np.cumsum(np.frombuffer(b["lengths"], "<i8"))
                starts = np.concatenate([[0], stops[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(stops), b["part"], np.int32)),
                    pa.array(np.frombuffer(b["docs"], "<i8")), pa.array(starts + b["before"]),
                    pa.array([ids[4 * x : 4 * y] for x, y in zip(starts, stops)], pa.binary()),
                ], schema=types)

    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))  # a row a file
    found = blocks.mapInArrow(texts, "part int, doc_id long, start long, ids binary")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("first")).alias("start"), "ids")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents and give each document's ids read back."""
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

"""Pack token sequences of many lengths into training windows without padding.

Each document goes to the shortest tier of windows that holds it.  A window is
filled with the longest documents that still fit, from its own tier first and
from shorter tiers then; the last gap takes the head of a document, whose rest
is packed on.  Every task packs what it reads, so no tokens are shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tokens import word_cache
from eventide.llm.words import slices

WINDOW, SHORTEST = 4096, 512
#: Tokens that a task holds back to choose from.
HELD = 1 << 20
#: Tokens of a step group: windows of one length, as many as make up this sum.
STEP = 8 * WINDOW
PIECES = (
    "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, sequence_tokens int, step_group long"
)


class Packer:
    """Pieces in, full windows out.  A piece: length, number, document, start, ids, tokens of the document."""

    def __init__(self, window: int = WINDOW, shortest: int = SHORTEST, first_id: int = 0):
        self.window, self.shortest = window, shortest
        self.pending: list[tuple] = []
        self.held = self.added = self.made = 0
        self.first_id = first_id
        self.by_tier: dict[int, int] = {}

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield from self._close([self._piece(doc, start, ids[start : start + self.window], len(ids))], self.window)
        if whole < len(ids):
            self._hold(self._piece(doc, whole, ids[whole:], len(ids)))
        if self.held >= HELD:
            yield from self.fill(self.window)

    def _piece(self, doc, start: int, ids: np.ndarray, total: int) -> tuple:
        self.added += 1
        return len(ids), self.added, doc, start, ids, total

    def _hold(self, piece: tuple) -> None:
        insort(self.pending, piece, key=lambda p: p[:2])
        self.held += piece[0]

    def fill(self, least: int) -> Iterator[tuple]:
        """Close windows until fewer than ``least`` tokens are left."""
        while self.held >= max(least, 1):
            size = self.shortest
            while size < self.pending[-1][0]:
                size *= 2
            while size > self.held:
                size //= 2
            gap, window = size, []
            while gap:
                at = bisect_right(self.pending, gap, key=lambda p: p[0])
                piece = self.pending.pop(at - 1 if at else 0)
                self.held -= piece[0]
                if piece[0] > gap:
                    _, _, doc, start, ids, total = piece
                    self._hold(self._piece(doc, start + gap, ids[gap:], total))
                    piece = self._piece(doc, start, ids[:gap], total)
                window.append(piece)
                gap -= piece[0]
            yield from self._close(window, size)

    def _close(self, window: list[tuple], size: int) -> Iterator[tuple]:
        nth = self.by_tier.get(size, 0)
        self.by_tier[size] = nth + 1
        step = self.first_id + (size.bit_length() << 24) + nth // (STEP // size)
        offset = 0
        for length, _, doc, start, ids, total in window:
            yield doc, start, ids.tobytes(), total, self.first_id + self.made, offset, size, step
            offset += length
        self.made += 1


def pack(docs: DataFrame, key: str, text: str, tokenizer: str, end: int = 2) -> DataFrame:
    """Tokenise all texts, each with an ``end`` id, and pack them in windows.

    One row for each piece: its document, its place there (``start``), its ids
    (little-endian 32 bits), its sequence and its place there (``offset``).
    Windows are 4096, 2048, 1024 or 512 tokens long and full; what a task has
    left at its end goes to shorter powers of two.  ``step_group`` puts windows
    of one length together whose tokens add up to one training step.

    Null and empty texts are the end id alone; repeated rows are documents of
    their own; an empty table gives none.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_tokens", pa.int32()), ("step_group", pa.int64()),
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        packer = Packer(first_id=TaskContext.get().partitionId() << 36)
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out.clear()
            return made

        for b in batches:
            for first, last in slices(b.column(1)):
                part = b.slice(first, last - first)
                for doc, words in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    out.extend(packer.add(doc, np.append(cache.encode(words), np.uint32(end))))
                if out:
                    yield batch()
        cache.clear()  # the worker's next task may be another operator's
        out.extend(packer.fill(1))
        if out:
            yield batch()

    return docs.select(F.col(key).cast("bigint"), F.col(text).cast("string")).mapInArrow(rows, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of at most 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return digest(pack(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_group",
    )

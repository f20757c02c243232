"""The best texts of a corpus for each of a set of queries, ranked by their words.

Texts are indexed where they are read, by the terms that some query has.  The
texts of a term are split into blocks of similar ones, and a block has a summary:
the most that any of its texts gets from each term.  Summed over a query's terms,
a summary bounds the score of every text in the block, so a block is left out
only if it can't change the result, which is exact.  Scores are whole numbers, a
form of BM25, so the order doesn't depend on how a sum is taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.scratch import stored, text_batches
from eventide.llm.words import ALNUM, slices, word_hashes

#: Texts of a block, on average, and numbers that stand for a text when blocks are made.
BLOCK, SKETCH = 64, 16
#: Pairs of a text and a term that are indexed at once, which bounds a task's memory.
HELD = 1 << 21
#: Cells of a table in which summaries are made, before they are stored without zeros.
DENSE = 1 << 20
#: Bytes of queries that are searched for at once.
QUERY_BYTES = 1 << 22

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term, docs),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


@dataclass
class Queries:
    """Queries by id, the numbers of their terms, and the weight of each term."""

    ids: list[int]
    terms: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray | None = None


class TermBlocks:
    """The texts of one term in blocks of similar texts, with their summaries."""

    def __init__(self, texts: np.ndarray, index: TextIndex):
        near = index.sketches[texts]
        centres = near[np.linspace(0, len(texts) - 1, -(-len(texts) // BLOCK)).astype(int)]
        label = np.argmax(near @ centres.T, 1)
        order = np.argsort(label, kind="stable")
        self.texts = texts[order]
        self.starts = np.flatnonzero(np.diff(label[order], prepend=-1))
        self.stops = np.append(self.starts[1:], len(texts))
        entries, lengths = index.entries(self.texts)
        block = np.repeat(np.repeat(np.arange(len(self.starts)), self.stops - self.starts), lengths)
        self.vocabulary = len(index.most)
        keys, most = [], []
        for a in range(0, len(self.starts), step := max(1, DENSE // self.vocabulary)):
            own = slice(*np.searchsorted(block, [a, a + step]))
            table = np.zeros(min(step, len(self.starts) - a) * self.vocabulary, np.int64)
            np.maximum.at(table, (block[own] - a) * self.vocabulary + index.terms[entries[own]], index.values[entries[own]])
            some = np.flatnonzero(table)
            keys.append(some + a * self.vocabulary)
            most.append(table[some])
        self.keys, self.most = np.concatenate(keys), np.concatenate(most)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """The most that a text of each block can get from the terms of ``query``."""
        key = (np.arange(len(self.starts))[:, None] * self.vocabulary + query).reshape(-1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.most[at], 0).reshape(-1, len(query)).sum(1)


class TextIndex:
    """Some texts, what each gets from each of its terms, and blocks by term.

    ``lengths`` has the number of terms of each text, at least one; ``terms`` and
    ``values`` follow each other text by text.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray, vocabulary: int):
        self.keys, self.lengths, self.terms, self.values = keys, lengths, terms, values
        self.first = np.cumsum(lengths) - lengths
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (vocabulary, SKETCH))
        self.sketches = np.empty((len(keys), SKETCH), np.float32)
        for a in range(0, len(keys), 4096):
            own = slice(self.first[a], self.first[a] + lengths[a : a + 4096].sum())
            weighted = signs[terms[own]] * values[own, None].astype(np.float32)
            self.sketches[a : a + 4096] = np.add.reduceat(weighted, self.first[a : a + 4096] - self.first[a])
        self.sketches /= np.maximum(np.linalg.norm(self.sketches, axis=1, keepdims=True), 1e-9)
        order = np.argsort(terms, kind="stable")
        self.posting = np.repeat(np.arange(len(keys)), lengths)[order]
        self.list_at = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.most, terms, values)
        self.blocks: dict[int, TermBlocks] = {}

    def entries(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all terms of ``texts``, one text after the other, and how many each has."""
        n = self.lengths[texts]
        return np.repeat(self.first[texts] - np.cumsum(n) + n, n) + np.arange(n.sum()), n

    def term_blocks(self, term: int) -> TermBlocks:
        """The blocks of a term, made when a query first needs them."""
        if term not in self.blocks:
            self.blocks[term] = TermBlocks(self.posting[self.list_at[term] : self.list_at[term + 1]], self)
        return self.blocks[term]

    def search(self, query: np.ndarray, best: Best) -> None:
        """Add to ``best`` every text that belongs there for the terms of ``query``.

        Terms that can give most come first.  A text that has none of those dealt
        with has only later ones, so their summaries alone bound it.
        """
        query = query[self.most[query] > 0]
        query = query[np.argsort(-self.most[query], kind="stable")]
        left = np.cumsum(self.most[query][::-1])[::-1]
        asked = np.zeros(len(self.most), bool)
        asked[query] = True
        met = np.zeros(len(self.keys), bool)
        for i, term in enumerate(query.tolist()):
            if left[i] < best.least:
                return
            blocks = self.term_blocks(term)
            bounds = blocks.bounds(query[i:])
            order, at, some = np.argsort(-bounds, kind="stable"), 0, 1
            while at < len(order) and bounds[order[at]] >= best.least:
                own = order[at : at + some]
                own = own[bounds[own] >= best.least]
                texts = np.concatenate([blocks.texts[blocks.starts[b] : blocks.stops[b]] for b in own.tolist()])
                texts = texts[~met[texts]]
                met[texts] = True
                if len(texts):
                    entries, lengths = self.entries(texts)
                    gains = np.where(asked[self.terms[entries]], self.values[entries], 0)
                    best.add(self.keys[texts], np.add.reduceat(gains, np.cumsum(lengths) - lengths))
                at, some = at + some, 2 * some


class Best:
    """The ``k`` greatest scores so far; equal ones by ascending key."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.keys = self.scores = np.empty(0, np.int64)

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        some = scores >= self.least
        keys, scores = np.concatenate([self.keys, keys[some]]), np.concatenate([self.scores, scores[some]])
        order = np.lexsort((keys, -scores))[: self.k]
        self.keys, self.scores = keys[order], scores[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


def read_queries(items: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The queries in groups of about ``QUERY_BYTES``; rows of one id are one query."""
    rows = items.select(F.col(key).cast("bigint").alias("k"), F.col(text).cast("string").alias("t")).where("k IS NOT NULL AND t IS NOT NULL")
    groups = 1 + (rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // QUERY_BYTES
    for group in range(groups):
        own = rows.where(F.pmod(F.xxhash64("k"), F.lit(groups)) == group).collect()
        words, bounds = word_hashes(pa.array([r.t for r in own], pa.string()), ALNUM)
        ids, which = np.unique(np.array([r.k for r in own], np.int64), return_inverse=True)
        vocabulary, terms = np.unique(words, return_inverse=True)
        of = np.repeat(which, np.diff(bounds))
        if len(vocabulary):
            yield Queries(ids.tolist(), [np.unique(terms[of == i]) for i in range(len(ids))], vocabulary)


def term_counts(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """``key, n, terms, counts``: words of each text, and how often it has each term of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last in slices(b.column(1)):
                part = b.slice(first, last - first)
                words, bounds = word_hashes(part.column(1), ALNUM)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words
                of = np.repeat(np.arange(len(part)), np.diff(bounds))
                pairs, counts = np.unique(of[known] * len(vocabulary) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(pairs % len(vocabulary), pa.int32())), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                ], ["key", "n", "terms", "counts"])

    slim = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text")).where("key IS NOT NULL")
    return slim.mapInArrow(count, "key long, n long, terms array<int>, counts array<int>")


def _search(counted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query, key, score``: the best ``k`` texts of each task for each query."""
    n_docs, n_words = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row a term of the queries
        weights[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        held: list[tuple[np.ndarray, ...]] = []

        def search() -> None:
            keys, lengths, terms, values = map(np.concatenate, zip(*held))
            held.clear()
            index = TextIndex(keys, lengths, terms, values, len(weights))
            for terms, own in zip(queries.terms, best):
                index.search(terms, own)

        for b in batches:
            keys, n, terms, counts = b.columns
            lengths = terms.value_lengths().to_numpy().astype(np.int64)
            terms, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            damping = 20 * (50 + 50 * n.to_numpy() * n_docs // max(n_words, 1))
            held.append((keys.to_numpy(), lengths, terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + np.repeat(damping, lengths)))))
            if sum(len(h[2]) for h in held) >= HELD:
                search()
        if held:
            search()
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(queries.ids, [len(b.keys) for b in best]), pa.int64()),
            pa.array(np.concatenate([b.keys for b in best]), pa.int64()), pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
        ], ["query", "key", "score"])

    return counted.where("size(terms) > 0").mapInArrow(find, "query long, key long, score long")


def rank_texts(docs: DataFrame, queries: DataFrame, key: str, text: str, query_key: str, query_text: str, k: int = 50) -> DataFrame:
    """``query, rank, key, score``: the ``k`` texts that score highest for each query.

    Terms are runs of letters and digits, A-Z read as a-z; anything beyond ASCII
    counts as a letter.  Only scores above 0 count, and equal ones are ranked by
    ascending key.  Null texts have no terms, rows with a null key are left out,
    repeated rows are texts of their own, and query rows of one id are one query.
    """
    text_batches(docs.sparkSession)
    found = docs.select(F.lit(0).cast("bigint").alias("query"), F.lit(0).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("score")).limit(0)
    for group in read_queries(queries, query_key, query_text):
        counted = stored(term_counts(docs, key, text, group.vocabulary), "counted")
        found = found.union(_search(counted, group, k))
    # First among some tasks, then among all, so no task gets every task's best.
    order = [F.desc("score"), F.asc("key")]
    some = Window.partitionBy("query", F.pmod(F.xxhash64("key"), F.lit(32))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k).select(
        "query", "rank", "key", "score"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that are closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_texts(docs, items, "doc_id", "text", "item_id", "text").withColumnsRenamed({"query": "item_id", "key": "doc_id"})

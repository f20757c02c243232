"""Find passages of test items in training texts.

Test items are the documents of a BM25 index, and every passage of every
training text is a query.  Weights are scaled so that an item's own text scores
1, hence one threshold suits long and short items.  Passages that can't reach
it are left out by bounds: first by the rarest terms of each item, for all
passages at once, then by blocks of postings (block-max WAND).  What is
retrieved counts only if the text also holds the item's question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import fresh
from eventide.llm.words import ALNUM, shingles, slices, word_hashes

#: Words of a passage and of an indexed part of an item; passages overlap by half.
PASSAGE, PART = 128, 64
POSTINGS = 64
#: Share of an item's score that its commonest terms may make up unseen.
COMMON = 0.4
#: Items of one index, which bounds what a task loads.
ITEMS = 20_000


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a single one gives its last third."""
    sentences = re.findall(r"[^.!?\n]*\w[^.!?\n]*[.!?\n]*", text)
    if len(sentences) > 1:
        return "".join(sentences[:-1]), sentences[-1]
    words = text.split()
    cut = max(1, len(words) - len(words) // 3)
    return " ".join(words[:cut]), " ".join(words[cut:])


def words_kept(wanted: np.ndarray, words: np.ndarray) -> float:
    """Share of ``wanted`` that the best place in ``words`` keeps, by edited words.

    An edit of three or four words counts as one of five, so a single one leaves 0.8.
    """
    edits, along = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1)
    for i, word in enumerate(wanted.tolist(), 1):
        best = np.minimum(edits + 1, np.concatenate([[i], edits[:-1] + (words != word)]))
        edits = np.minimum.accumulate(best - along) + along  # words put in between
    least = int(edits.min())
    return 1 - least / (max(len(wanted), 5) if 2 * least < len(wanted) else len(wanted))


class ItemIndex:
    """Postings of item parts by term: part numbers, weights, maxima of blocks."""

    def __init__(self, items: list[tuple[int, str, str]], k1: float = 1.2, b: float = 0.75):
        self.ids = [i for i, _, _ in items]
        sides = [self._words([x[side] for x in items]) for side in (1, 2)]
        self.sides = sides
        self.wanted = [[np.unique(shingles(w, 5)) for w in side] for side in sides]
        self.sizes = [tuple(min(5, len(w)) for w in pair) for pair in zip(*sides)]
        self.item_of, parts = [], []
        for i, words in enumerate(map(np.concatenate, zip(*sides))):
            for at in range(0, len(words), PART):
                self.item_of.append(i)
                parts.append(np.unique(words[at : at + PART], return_counts=True))
        lengths = np.array([c.sum() for _, c in parts])
        mean = lengths.mean()
        terms, df = np.unique(np.concatenate([t for t, _ in parts]), return_counts=True)
        idf = np.log(1 + (len(parts) - df + 0.5) / (df + 0.5))
        found: list[list] = [[] for _ in terms]
        for p, (words, counts) in enumerate(parts):
            at = np.searchsorted(terms, words)
            weight = idf[at] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * lengths[p] / mean))
            for t, w in zip(at.tolist(), (weight / weight.sum()).tolist()):
                found[t].append((p, w))
        self.terms = terms
        self.parts = [[p for p, _ in f] for f in found]
        self.weights = [[w for _, w in f] for f in found]
        self.block_max = [[max(w[i : i + POSTINGS]) for i in range(0, len(w), POSTINGS)] for w in self.weights]
        self.most = [max(m) for m in self.block_max]
        self._rarest(len(parts), df)

    def _rarest(self, parts: int, df: np.ndarray) -> None:
        """Postings by term of what is left of each part without its commonest terms."""
        term = np.repeat(np.arange(len(self.parts)), [len(p) for p in self.parts])
        part = np.array([p for own in self.parts for p in own], np.int64)
        weight = np.array([w for own in self.weights for w in own], np.float64)
        order = np.lexsort((term, -df[term], part))
        part, weight, term = part[order], weight[order], term[order]
        so_far = np.cumsum(weight) - part  # the weights of a part add up to 1
        rare = so_far > COMMON
        self.unseen = np.bincount(part[~rare], weight[~rare], parts)
        order = np.argsort(term[rare], kind="stable")
        self.rare_part, self.rare_weight = part[rare][order], weight[rare][order]
        self.rare_count = np.bincount(term[rare], minlength=len(self.terms) + 1)
        self.rare_first = np.cumsum(self.rare_count) - self.rare_count

    def possible(self, terms: np.ndarray, bounds: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of passages that may reach ``least``, and each text's first number.

        Passage ``i`` of a text has the words from ``i`` times half a passage on.
        """
        half = PASSAGE // 2
        length = np.diff(bounds)
        count = np.maximum(1, -(-(length - half) // half))
        first = np.concatenate([[0], np.cumsum(count)])
        at = np.flatnonzero(self.rare_count[terms])
        text = np.searchsorted(bounds, at, "right") - 1
        nth = (at - bounds[text]) // half
        n = self.rare_count[terms[at]]
        posting = np.repeat(self.rare_first[terms[at]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        part, weight = self.rare_part[posting], self.rare_weight[posting]
        keys, weights = [], []
        for back in (0, 1):  # the two passages that a word is in
            ok = np.repeat((nth >= back) & (nth - back < count[text]), n)
            keys.append((np.repeat(first[text] + nth - back, n) * len(self.unseen) + part)[ok])
            weights.append(weight[ok])
        key, weight = np.concatenate(keys), np.concatenate(weights)
        if not len(key):
            return key, first
        order = np.argsort(key, kind="stable")
        key = key[order]
        begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        bound = np.add.reduceat(weight[order], begin) + self.unseen[key[begin] % len(self.unseen)]
        return np.unique(key[begin][bound >= least - 1e-9] // len(self.unseen)), first

    @staticmethod
    def _words(texts: list[str]) -> list[np.ndarray]:
        words, bounds = word_hashes(pa.array(texts, pa.string()), ALNUM)
        return [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Term number of each word; words in no item get the number after the last."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))

    def retrieve(self, query: list[int], least: float) -> Iterator[tuple[int, float]]:
        """All parts that score ``least`` or more for distinct terms, ascending."""
        cursors = [[self.parts[t][0], 0, t] for t in query]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                return
            target = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == target:
                pivot += 1
            bound, after = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else 1 << 62
            for c in cursors[: pivot + 1]:
                block = bisect_left(self.parts[c[2]], target, c[1]) // POSTINGS
                if block < len(self.block_max[c[2]]):
                    bound += self.block_max[c[2]][block]
                    end = min((block + 1) * POSTINGS, len(self.parts[c[2]])) - 1
                    after = min(after, self.parts[c[2]][end] + 1)
            moving = cursors[: pivot + 1]
            if bound < least:
                target = max(after, target + 1)  # no part before can score enough
            elif cursors[0][0] == target:
                score = sum(self.weights[t][at] for _, at, t in moving)
                if score >= least:
                    yield target, score
                target += 1
            for c in moving:
                c[1] = bisect_left(self.parts[c[2]], target, c[1])
                c[0] = self.parts[c[2]][c[1]] if c[1] < len(self.parts[c[2]]) else -1
            if any(c[0] < 0 for c in moving):
                cursors = [c for c in cursors if c[0] >= 0]

    def overlap(self, words: np.ndarray, item: int, share: float) -> tuple[float, float]:
        """Shares of the question and of the answer found in ``words``.

        Shingles tell at once where a side is there as it was; if they fall short
        of ``share``, its words in order count, of which an edit spoils only one.
        """
        shares = []
        for side in (0, 1):
            wanted = self.wanted[side][item]
            k = self.sizes[item][side]
            found = float(np.isin(wanted, shingles(words, k)).mean()) if len(wanted) and len(words) >= k else float(not len(wanted))
            shares.append(found if found >= share else max(found, words_kept(self.sides[side][item], words)))
        return shares[0], shares[1]

    def leaks(self, words: np.ndarray, starts: np.ndarray, terms: np.ndarray, least: float, share: float) -> list[tuple]:
        """``item, score, question, answer, word``: items that passages of one text hold."""
        best: dict[int, tuple] = {}
        for at in starts.tolist():
            query = np.unique(terms[at : at + PASSAGE])
            for part, score in self.retrieve(query[query < len(self.terms)].tolist(), least):
                item = self.item_of[part]
                if item in best and best[item][1] >= score:
                    continue
                reach = sum(len(self.wanted[s][item]) for s in (0, 1)) + 16
                question, answer = self.overlap(words[max(0, at - reach) : at + PASSAGE + reach], item, share)
                if question >= share and answer >= share:
                    best[item] = (self.ids[item], score, question, answer, at)
        return list(best.values())


def _found(index: ItemIndex, texts: pa.Array, least: float, share: float) -> Iterator[list[tuple]]:
    """The leaks of each text."""
    for first, last in slices(texts):
        words, bounds = word_hashes(texts.slice(first, last - first), ALNUM)
        terms = index.lookup(words)
        passages, numbers = index.possible(terms, bounds, least)
        cuts = np.searchsorted(passages, numbers)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = (passages[cuts[i] : cuts[i + 1]] - numbers[i]) * (PASSAGE // 2)
            yield index.leaks(words[a:b], own, terms[a:b], least, share) if len(own) else []


def item_indexes(items: DataFrame, key: str, text: str) -> Iterator[ItemIndex]:
    """Indexes of at most ``ITEMS`` items each; items without a word don't count."""
    rows = items.select(F.col(key).cast("bigint").alias("k"), F.col(text).cast("string").alias("t"))
    rows = rows.where(F.col("k").isNotNull() & F.col("t").rlike(r"[\p{L}\p{N}]")).distinct()
    blocks = max(1, -(-rows.count() * 5 // (ITEMS * 4)))
    for i in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("k", "t"), F.lit(blocks)) == i).orderBy("k", "t").collect()
        if own:
            yield ItemIndex([(k, *question_and_answer(t)) for k, t in own])


LEAKS = "array<struct<item_id: long, score: double, question: double, answer: double, word: int>>"


def leaks(text: Column, index: ItemIndex, least: float, share: float) -> Column:
    """The items of one index that a text holds."""
    fields = [("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64()), ("word", pa.int32())]
    kind = pa.struct(fields)

    def find(texts: pa.Array) -> pa.Array:
        names = [n for n, _ in fields]
        return pa.array([[dict(zip(names, x)) for x in rows] for rows in _found(index, texts, least, share)], pa.list_(kind))

    return F.arrow_udf(find, LEAKS)(text)


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, least: float = 0.7, share: float = 0.8
) -> DataFrame:
    """``key, item_id, score, question, answer, word``: a row for each text and item in it.

    ``least`` is the score of a passage, 1 being the item itself; ``share`` of
    question and of answer must be in the text, by five-word shingles or by words
    in order.  Case and punctuation don't count.  Null and empty texts hold nothing.
    """
    slim = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = None
    for index in item_indexes(items, item_key, item_text):
        more = slim.select("key", F.inline(leaks(F.col("text"), index, least, share)))
        found = more if found is None else found.union(more)
    return slim.select("key", F.inline(F.lit(None).cast(LEAKS))) if found is None else found


def keep_clean(
    docs: DataFrame, items: DataFrame, item_key: str = "item_id", item_text: str = "text",
    text: str = "text", least: float = 0.7, share: float = 0.8,
) -> DataFrame:
    """``docs`` without the texts that hold a test item; all columns stay."""
    for index in item_indexes(items, item_key, item_text):
        held = fresh(docs, "leaks")
        docs = docs.withColumn(held, leaks(F.col(text).cast("string"), index, least, share)).where(F.size(held) == 0).drop(held)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, items, "doc_id", "text", "item_id", "text").withColumnRenamed("key", "doc_id")

"""Runs of words that repeat with a fixed period, in whole texts.

A suffix automaton holds every stretch of words of a text.  Its suffix links
form a tree in which the way from the root to a prefix passes all stretches that
end there, and each part of that way remembers where its stretches ended last.
Reading one more word is an access in a link-cut tree: it gives the whole way the
new end and tells, for each part, how far back the same words ended before.  A
distance within the length of the words is a square; the longest one with its
distance, at the last word that keeps it, is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import text_batches
from eventide.llm.words import slices, word_hashes

#: Words between white space, with their case.
_CASED = np.arange(256, dtype=np.uint64) + 1
_CASED[list(b"\x20\x09\x0a\x0b\x0c\x0d")] = 0


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each state, and the state of each prefix; 0 is the root."""
    length, link, follow, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                follow.append(dict(follow[target]))
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
                link[target] = link[new] = copy
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastEnds:
    """A link-cut tree over suffix links whose preferred paths carry the word where they ended last.

    Each preferred path is a splay tree ordered by depth; only its top node's
    ``end`` counts.  ``parent`` of a top node leads to the path above.
    """

    def __init__(self, links: list[int]):
        self.parent = list(links)
        self.left = [-1] * len(links)
        self.right = [-1] * len(links)
        self.end = [-1] * len(links)

    def _is_top(self, x: int) -> bool:
        above = self.parent[x]
        return above < 0 or self.left[above] != x and self.right[above] != x

    def _rotate(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        y = parent[x]
        z = parent[y]
        if z >= 0:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner >= 0:
            parent[inner] = y
        parent[y], parent[x] = x, z

    def _splay(self, x: int) -> None:
        """Make ``x`` the top of its path's tree."""
        if self._is_top(x):
            return
        top = self.parent[x]
        while not self._is_top(top):
            top = self.parent[top]
        end = self.end[top]
        while not self._is_top(x):
            y = self.parent[x]
            if not self._is_top(y):
                z = self.parent[y]
                self._rotate(y if (self.left[y] == x) == (self.left[z] == y) else x)
            self._rotate(x)
        self.end[x] = end

    def access(self, state: int, now: int) -> Iterator[tuple[int, int]]:
        """Recolour the way from the root to ``state``; yields each part's lowest state and last end."""
        below, x = -1, state
        while x >= 0:
            self._splay(x)
            yield x, self.end[x]
            if self.right[x] >= 0:
                self.end[self.right[x]] = self.end[x]  # what lies below keeps its end
            self.right[x] = below
            self.end[x] = now
            below, x = x, self.parent[x]


def runs_of(words: list[int], least: int, times: int) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of every run of ``least`` words and ``times`` periods.

    A run can't be extended on either side, and its period is its smallest.
    """
    length, link, prefixes = suffix_automaton(words)
    ends = LastEnds(link)
    for now, state in enumerate(prefixes):
        for x, before in ends.access(state, now):
            period, whole = now - before, length[x] + now - before
            if before >= 0 and whole >= max(least, times * period):
                if now + 1 == len(words) or words[now + 1] != words[before + 1]:
                    yield now + 1 - whole, whole, period


def repeating_stretches(words: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Start and stop of the stretches that all runs lie in.

    A run of ``times`` periods meets each of its words again one period away
    along with the ``k`` words around it, so words whose surroundings of ``k``
    words stand only once in the text are in no run.
    """
    k = -(-least * (times - 1) // times)
    if len(words) <= k:
        return []
    grams, span = words, 1
    while span < k:  # hashes of span words, then of twice as many, up to k
        step = min(span, k - span)
        grams = grams[: len(grams) - step] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + grams[step:]
        span += step
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(grams), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    if not len(at):
        return []
    new = np.flatnonzero(np.diff(at) > k) + 1
    return [(int(a), int(b) + k) for a, b in zip(at[np.concatenate([[0], new])], at[np.concatenate([new - 1, [-1]])])]


def periodic_runs(words: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """All runs of a text's word hashes by start and period."""
    found = []
    for start, stop in repeating_stretches(words, least, times):
        _, numbers = np.unique(words[start:stop], return_inverse=True)
        found += [(start + s, n, p) for s, n, p in runs_of(numbers.tolist(), least, times)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text with one space between them, each run cut to its first period."""
    words = text.encode().split()
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode()


FOUND = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def with_runs(docs: DataFrame, text: str, found: str = "found", least: int = 24, times: int = 3) -> DataFrame:
    """``docs`` with a column ``found``: words, runs and the text without repetition.

    A run has ``least`` words and ``times`` periods at least; its ``start`` is the
    number of its first word, from 0.  ``collapsed`` keeps the first period of each
    run.  Words lie between ASCII white space and are told apart by case.  Null and
    blank texts have no words, no runs and an empty ``collapsed``; repeated rows
    are texts of their own; a column called ``found`` already is replaced.
    """
    text_batches(docs.sparkSession)
    run = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for first, last in slices(texts):
            part = texts.slice(first, last - first)
            words, bounds = word_hashes(part, _CASED)
            for raw, a, b in zip(part.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                runs = periodic_runs(words[a:b], least, times)
                named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                out.append({"n_words": b - a, "runs": named, "collapsed": collapsed(raw or "", runs)})
        return pa.array(out, kind)

    return docs.withColumn(found, F.arrow_udf(find, FOUND)(F.col(text).cast("string")))


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length by period, then the first, then that of the least period."""
    def better(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (left > right) | ((left == right) & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])))

    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(better(r, best), r).otherwise(best))


def run_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Number of runs, the most repeated one, and checksums of all runs and of what is left."""
    found = with_runs(docs.select(F.col(key), F.col(text)), text).drop(text)
    found = found.withColumn("best", most_repeated(F.col("found.runs")))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        key, F.size("found.runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )

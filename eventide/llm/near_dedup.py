"""Groups of near-duplicate texts by MinHash.

Texts with one set of word shingles are one class from the start, so a text
copied a million times costs no more than one.  Classes that share a band of
hash minima are linked to the first class of that band, which gives loose
groups; within these, estimated similarity picks the pairs that are compared on
their full sets.  Groups follow from the links that hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import fresh, stored
from eventide.llm.words import mix, shingles, slices, word_hashes

#: 25 bands of 5 minima miss a pair of similarity 0.85 about twice in ten
#: million, one of 0.8 about five times in a hundred thousand.
BANDS, ROWS = 25, 5
#: Sets compared in one task: a larger group is compared block against block.
BLOCK = 512
_rng = np.random.default_rng(20)
_A = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_B = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(text: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text; null and blank: empty."""
    words, bounds = word_hashes(text)
    return [np.unique(shingles(words[a:b], k)) for a, b in zip(bounds[:-1], bounds[1:])]


def signature(members: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set."""
    least = np.full(len(_A), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(members), 1024):
        part = members[at : at + 1024]
        np.minimum(least, (part[None, :] * _A[:, None] + _B[:, None]).min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(minima: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def similar_links(nodes: list[int], sets: list[np.ndarray], minima: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of which ``percent`` of the union is shared.

    Walks from set to set.  One that is reached leaves the search, so links
    within a group that is connected already are not listed.
    """
    sizes = np.array([len(s) for s in sets])
    open_ = np.arange(len(nodes))
    links = []
    likely = percent / 100 - 0.2  # over four standard errors of the estimate
    while len(open_):
        frontier, open_ = [open_[0]], open_[1:]
        while frontier and len(open_):
            x = frontier.pop()
            near = (minima[open_] == minima[x]).mean(1) >= likely
            near &= 100 * np.minimum(sizes[open_], sizes[x]) >= percent * np.maximum(sizes[open_], sizes[x])
            for y in open_[near]:
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                    links.append((nodes[x], nodes[y]))
                    frontier.append(y)
            open_ = np.setdiff1d(open_, frontier, assume_unique=True)
    return links


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable, by alternating stars.

    A large star links the greater neighbours of a node to its least neighbour,
    a small star links the lesser ones and the node itself.  Both keep what is
    connected; when nothing changes, every node points to its component.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found


def near_groups(docs: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component``: the least key of each text's group.

    Two texts are linked if they share at least ``percent`` of all their
    distinct shingles of ``words`` words (A-Z read as a-z).  A shorter text is
    one shingle; null and blank texts have none and stay alone.  Rows with a
    null key have no group; rows that repeat a key share one.
    """
    slim = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    slim = slim.where(F.col("key").isNotNull())

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last in slices(b.column(1)):
                rows = b.slice(first, last - first)
                sets = shingle_sets(rows.column(1), words)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([band_keys(signature(s)) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], ["key", "n_shingles", "class", "bands"])

    profiles = stored(slim.mapInArrow(profile, "key long, n_shingles long, class binary, bands array<long>"), "profiles")
    filled = profiles.where("n_shingles > 0")
    classes = filled.groupBy("class").agg(F.min("key").alias("node"))
    heads = filled.join(classes, (filled["class"] == classes["class"]) & (filled["key"] == classes["node"]))
    bands = heads.select("node", F.explode("bands").alias("band")).distinct()
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    loose = components(bands.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = _links(slim, loose, words, percent)
    groups = components(links)
    by_class = classes.join(groups, "node", "left").select("class", F.coalesce("component", "node").alias("component"))
    return profiles.join(by_class, "class", "left").select(
        "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key")).alias("component")
    )


def _links(docs: DataFrame, loose: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the texts of each loose group that hold on full sets."""
    heads = loose.select("component").distinct().select(F.col("component").alias("node"), "component")
    members = loose.union(heads)
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "component"), "members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last in slices(b.column(3)):
                rows = b.slice(first, last - first)
                found = shingle_sets(rows.column(3), words)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array([s.tobytes() for s in found], pa.binary())],
                    ["node", "component", "blocks", "members"],
                )

    found = members.join(docs, members["node"] == docs["key"]).select("node", "component", "blocks", "text")
    found = found.mapInArrow(sets, "node long, component long, blocks int, members binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = found.withColumn("own", own).withColumn("other", other).select(
        "node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "members"
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes, raw = group["node"].to_pylist(), group["members"].to_pylist()
        at = list({n: i for i, n in enumerate(nodes)}.values())
        held = [np.frombuffer(raw[i], np.uint64) for i in at]
        minima = np.stack([signature(s) for s in held])
        links = similar_links([nodes[i] for i in at], held, minima, percent)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], ["a", "b"])

    return dealt.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the least key of every near-duplicate group; all columns stay."""
    gone = fresh(docs, "later")
    later = near_groups(docs, key, text, words, percent).where("component < key").select(F.col("key").alias(gone))
    return docs.join(later.distinct(), F.col(key) == F.col(gone), "left_anti")


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_groups(docs, "doc_id", "text", words=3, percent=85).select(
        F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("key") == F.col("component")).alias("kept"),
    )

"""Word bigram model with Katz backoff, for scoring whole corpora.

Counts cover every training text and every word and pair of words in them.  A
pair seen in training has a Good-Turing discounted probability; an unseen one
backs off to its second word, with a weight that makes each context sum to one.

Words, pairs and contexts lie in tables split by hash, none of which any one
task holds whole.  A batch of texts asks each part once for its distinct keys,
packed as sorted differences, so a frequent pair crosses the network once a
batch and not once an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import stored
from eventide.llm.words import give_back, mix, slices, word_hashes

#: Stands for the end of a text, and for what is before its first word.
END = np.uint64(0)
#: Counts above this are taken as they are.
TRUSTED = 5
#: Bytes of text in a batch.
BATCH = 1 << 24
_TEXTS, _WORDS, _PAIRS = -1, 0, 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """64-bit values by byte place, compressed."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: str = "<i8") -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).reshape(-1)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending hashes, as differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=np.uint64)


def parts_of(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and stop of each part that has some of the ascending ``keys``."""
    cuts = np.searchsorted(keys >> np.uint64(32), (np.arange(parts + 1) * (1 << 32) // parts).astype(np.uint64))
    return ((i, x, y) for i, (x, y) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if y > x)


def word_pairs(words: np.ndarray, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ascending keys of the distinct pairs, their two words, and the pair at each token."""
    before = np.concatenate([[0], stream[:-1]])  # END is the least of all words
    keys, at, places = np.unique(mix(words[before] * _SPREAD + words[stream]), return_index=True, return_inverse=True)
    return keys, before[at], stream[at], places


@dataclass
class Model:
    """What holds for the whole corpus: sizes and discounts by count."""

    tokens: int
    distinct: int
    singles: int  # words seen once
    doubles: int  # words seen twice
    discounts: np.ndarray

    @property
    def hidden(self) -> float:
        """How many words exist that training hasn't met, at least (Chao's estimate)."""
        return max(1.0, self.singles * (self.singles - 1) / (2 * (self.doubles + 1)))

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by count; unseen words share that of all words seen once."""
        unseen = max(self.singles, 1)
        return np.where(counts > 0, counts, unseen / self.hidden) / (self.tokens + unseen)

    def seen(self, pairs: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Discounted probability of pairs by their counts and those of their first words."""
        return pairs * self.discounts[np.minimum(pairs, TRUSTED + 1)] / np.maximum(context, 1)

    def backoff(self, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Factors of seen and of unseen pairs in each context.

        ``figures``: pairs seen 1 to 5 times, occurrences of all pairs, and
        occurrences of their second words anywhere; a column a context.
        """
        r = np.arange(1, TRUSTED + 1)
        n, covered = figures[TRUSTED], figures[TRUSTED + 1]
        left = (r * (1 - self.discounts[1:-1])) @ figures[:TRUSTED]
        bare = left <= 0
        # Without a discounted pair, one occurrence more stands for unseen ones.
        left = np.where(bare, 1, left) / np.where(bare, n + 1, np.maximum(n, 1))
        unseen = max(self.singles, 1)
        return np.where(bare, np.maximum(n, 1) / (n + 1), 1.0), left * (self.tokens + unseen) / (self.tokens + unseen - covered)


def discounts(types: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to ``TRUSTED + 1`` from the numbers of bigrams seen 1, 2, ... times.

    Where Good-Turing gives no factor between 0 and 1, as with few texts, half
    an occurrence is taken off instead.
    """
    r = np.arange(1, TRUSTED + 1)
    with np.errstate(all="ignore"):
        turing = (r + 1) * types[1:] / (r * types[:-1])
        cut = (TRUSTED + 1) * types[-1] / types[0]
        factor = (turing - cut) / (1 - cut)
    factor = np.where((factor > 0) & (factor < 1), factor, 1 - 0.5 / r)
    return np.concatenate([[0.0], factor, [1.0]])


_TEXT_ROWS = "batch long, docs binary, lengths binary, learn binary, words binary, stream binary"
_ASKED = "batch long, kind int, part int, keys binary, counts binary"
_ANSWERS = "batch long, kind int, part int, counts binary, owned binary, types array<long>"
_OPEN = "batch long, part int, keys binary, figures binary, needed binary, docs binary, sums binary, at binary, text binary, unseen binary"
_FACTORS = "batch long, part int, seen binary, unseen binary"


def _rows(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in (c.split(" ") for c in schema.split(", "))]))


def _batches(docs: DataFrame) -> DataFrame:
    """Texts as numbers of the batch's distinct words, a row a batch."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        for b in batches:
            for first, last in slices(b.column(2), BATCH):
                rows = b.slice(first, last - first)
                hashes, bounds = word_hashes(rows.column(2))
                lengths = np.diff(bounds) + 1
                inner = np.ones(lengths.sum(), bool)
                inner[np.cumsum(lengths) - 1] = False
                tokens = np.full(len(inner), END)
                tokens[inner] = hashes
                words, stream = np.unique(tokens, return_inverse=True)
                yield from _rows([{
                    "batch": batch, "docs": rows.column(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes(), "lengths": pack(lengths),
                    "learn": pack(rows.column(1).to_numpy(zero_copy_only=False).astype(np.int64)), "words": pack_keys(words), "stream": pack(stream),
                }], _TEXT_ROWS).to_batches()
                batch += 1

    return docs.mapInArrow(number, _TEXT_ROWS)


def _ask(texts: DataFrame, parts: int) -> DataFrame:
    """Training counts of each batch, for every part of the tables of words and pairs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):
                own = b.slice(i, 1).to_pylist()[0]
                words, stream = unpack_keys(own["words"]), unpack(own["stream"])
                learn = np.repeat(unpack(own["learn"]) > 0, unpack(own["lengths"]))
                pairs, _, _, places = word_pairs(words, stream)
                for kind, keys, at in ((_WORDS, words, stream), (_PAIRS, pairs, places)):
                    counts = np.bincount(at[learn], minlength=len(keys))
                    yield from _rows([
                        {"batch": own["batch"], "kind": kind, "part": part, "keys": pack_keys(keys[x:y]), "counts": pack(counts[x:y])}
                        for part, x, y in parts_of(keys, parts)
                    ], _ASKED).to_batches()
        give_back()

    return texts.mapInArrow(ask, _ASKED)


def _answer(group: pa.Table) -> pa.Table:
    """Total counts for every batch; each key is owned by one of the batches that have it."""
    keys = [unpack_keys(k) for k in group["keys"].to_pylist()]
    known, at, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.concatenate([unpack(c) for c in group["counts"].to_pylist()])
    total = np.bincount(places, counts, len(known)).astype(np.int64)
    owned = np.zeros(len(places), np.int64)
    owned[at] = 1
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    rows = group.select(["batch", "kind", "part"]).to_pylist()
    out = [r | {"counts": pack(total[p]), "owned": pack(o)} for r, p, o in zip(rows, np.split(places, cuts), np.split(owned, cuts))]
    types = [int((total == r).sum()) for r in range(1, TRUSTED + 2)]
    out.append({"kind": rows[0]["kind"], "types": [*types, int(total.sum()), int((total > 0).sum())]})
    return _rows(out, _ANSWERS)


def _open_contexts(both: DataFrame, model: Model, parts: int) -> DataFrame:
    """Scores but for the factors of contexts, and what the batch adds to each context."""

    def score(group: pa.Table) -> pa.Table:
        own, *answers = sorted(group.to_pylist(), key=lambda r: (r["kind"], r["part"]))
        counts = np.concatenate([unpack(r["counts"]) for r in answers if r["kind"] == _WORDS])
        total = np.concatenate([unpack(r["counts"]) for r in answers if r["kind"] == _PAIRS])
        owned = np.concatenate([unpack(r["owned"]) for r in answers if r["kind"] == _PAIRS]) > 0
        words, stream, lengths = unpack_keys(own["words"]), unpack(own["stream"]), unpack(own["lengths"])
        _, first, second, places = word_pairs(words, stream)
        starts = np.cumsum(lengths) - lengths
        value = np.log10(np.where(total > 0, model.seen(total, counts[first]), model.share(counts[second])))
        base = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
        sums = [np.add.reduceat(x, starts).astype("<f8") for x in ((counts > 0).astype(np.int64)[stream], base[stream], value[places])]
        # Seen pairs have a factor only in contexts without a discounted pair.
        low = np.bincount(first[(total > 0) & (total <= TRUSTED)], minlength=len(words)) > 0
        waits = (total == 0) | ~low[first]
        needed = np.zeros(len(words), np.int64)
        needed[first[waits]] = 1
        tokens = np.flatnonzero(waits[places])
        pairs = places[tokens]
        out = [{
            "batch": own["batch"], "part": -1, "docs": own["docs"], "figures": own["lengths"], "sums": np.concatenate(sums).tobytes(),
            "at": pack((np.cumsum(needed) - 1)[first[pairs]]), "text": pack(np.diff(np.repeat(np.arange(len(lengths)), lengths)[tokens], prepend=0)),
            "unseen": pack((total[pairs] == 0).astype(np.int64)),
        }]
        owned &= total > 0
        first, second, total = first[owned], second[owned], total[owned]
        figures = [np.bincount(first[total == r], minlength=len(words)) for r in range(1, TRUSTED + 1)]
        figures = np.stack([*figures, *[np.bincount(first, x, len(words)).astype(np.int64) for x in (total, counts[second])]])
        some = (needed > 0) | (figures[TRUSTED] > 0)
        words, needed, figures = words[some], needed[some], figures[:, some]
        out += [
            {"batch": own["batch"], "part": part, "keys": pack_keys(words[x:y]), "figures": pack(figures[:, x:y].reshape(-1)), "needed": pack(needed[x:y])}
            for part, x, y in parts_of(words, parts)
        ]
        return _rows(out, _OPEN)

    return both.repartition(parts, "batch").groupBy("batch").applyInArrow(score, _OPEN)


def _factors(contexts: DataFrame, model: Model, parts: int) -> DataFrame:
    """Logarithms of the factors that each batch needs."""

    def weigh(group: pa.Table) -> pa.Table:
        keys = [unpack_keys(k) for k in group["keys"].to_pylist()]
        known, places = np.unique(np.concatenate(keys), return_inverse=True)
        figures = np.concatenate([unpack(f).reshape(TRUSTED + 2, -1) for f in group["figures"].to_pylist()], 1)
        seen, unseen = np.log10(model.backoff(np.stack([np.bincount(places, f, len(known)) for f in figures])))
        rows, out = group.select(["batch", "part", "needed"]).to_pylist(), []
        for r, p in zip(rows, np.split(places, np.cumsum([len(k) for k in keys])[:-1])):
            p = p[unpack(r.pop("needed")) > 0]
            out.append(r | {"seen": pack(seen[p]), "unseen": pack(unseen[p])})
        return _rows(out, _FACTORS)

    return contexts.repartition(parts, "part").groupBy("part").applyInArrow(weigh, _FACTORS)


def score_texts(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """Score all texts with a model of those for which ``learn`` is true.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``.  Tokens
    are the words between ASCII white space, A-Z read as a-z, and an end.
    ``base_score`` is the unigram model with one added to each count.  Null and
    blank texts are an end alone; repeated rows are texts of their own; without
    training texts every token is unseen.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).cast("string").alias("text"))
    texts = stored(_batches(rows.where(F.col("key").isNotNull())), "texts")
    # As many parts as batches, so that a part holds the same amount whatever the corpus.
    parts = max(texts.select("batch").count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    answers = _ask(texts, parts).repartition(parts, "kind", "part").groupBy("kind", "part").applyInArrow(_answer, _ANSWERS)
    answers = stored(answers, "answers")
    sizes = {k: np.zeros(TRUSTED + 3, np.int64) for k in (_WORDS, _PAIRS)}
    for r in answers.where("batch IS NULL").select("kind", "types").collect():  # two rows a part
        sizes[r.kind] += r.types
    model = Model(int(sizes[_WORDS][-2]), int(sizes[_WORDS][-1]), int(sizes[_WORDS][0]), int(sizes[_WORDS][1]), discounts(sizes[_PAIRS][: TRUSTED + 1]))
    own = texts.drop("learn").withColumn("kind", F.lit(_TEXTS)).withColumn("part", F.lit(-1))
    both = own.unionByName(answers.where("batch IS NOT NULL").drop("types"), allowMissingColumns=True)
    scored = stored(_open_contexts(both, model, parts), "scores")
    factors = _factors(scored.where("part >= 0").select("batch", "part", "keys", "figures", "needed"), model, parts)
    waiting = scored.where("part = -1").select("batch", "part", "docs", F.col("figures").alias("lengths"), "sums", "at", "text", F.col("unseen").alias("backs_off"))

    def finish(group: pa.Table) -> pa.Table:
        own, *answers = sorted(group.to_pylist(), key=lambda r: r["part"])
        lengths, at = unpack(own["lengths"]), unpack(own["at"])
        known, base, score = np.frombuffer(own["sums"], "<f8").reshape(3, -1)
        if len(at):
            seen, unseen = (np.concatenate([unpack(r[k], "<f8") for r in answers]) for k in ("seen", "unseen"))
            score = score + np.bincount(np.cumsum(unpack(own["text"])), np.where(unpack(own["backs_off"]) > 0, unseen[at], seen[at]), len(lengths))
        return pa.table({
            "key": np.frombuffer(own["docs"], "<i8"), "n_tokens": lengths, "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(lengths), model.tokens), "base_score": base, "score": score,
        })

    return waiting.unionByName(factors, allowMissingColumns=True).repartition(parts, "batch").groupBy("batch").applyInArrow(
        finish, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh of them is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    learn = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) != 2
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_texts(docs, "doc_id", "text", learn).withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

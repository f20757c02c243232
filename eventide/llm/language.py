"""Language of a text from hashed subwords.

The mean of the embeddings of a text's subwords goes through a linear softmax.
After training, both fold into one score for each subword and language, so a
prediction is a sum of table entries over the text's bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.scratch import fresh
from eventide.llm.words import slices, text_bytes

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Labels that a model can have.
LANGUAGES = 500
_LETTER = np.array([b if chr(b).isalpha() or b > 127 else 0 for b in range(256)], np.uint32)


def subwords(text: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For 2, 3 and 4 bytes: the bucket at each byte of the texts; and offsets.

    A subword may begin or end with a word's edge but holds none inside; where
    none begins, the bucket is ``BUCKETS``.
    """
    data, offsets = text_bytes(text)
    v = np.concatenate([_LETTER[data], np.zeros(4, np.uint32)])
    n = len(data)
    found = []
    edge = np.zeros(n + 4, bool)
    ends = offsets[1:][offsets[1:] > offsets[:-1]]
    value = v[:n].copy()
    inside = np.ones(n, bool)
    for size in (2, 3, 4):
        value = value * np.uint32(0x01000193) ^ v[size - 1 : n + size - 1]
        edge[np.maximum(ends - size + 1, 0)] = True
        if size > 2:
            inside &= v[size - 2 : n + size - 2] > 0
        ok = inside & ~edge[:n] & ((v[:n] > 0) | (v[size - 1 : n + size - 1] > 0))
        bucket = (value * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32)
        found.append(np.where(ok, bucket, BUCKETS))
    return found, offsets


@dataclass
class LanguageModel:
    """``scores``: a row for each bucket, with zeros at the end; a column a language."""

    labels: list[str]
    scores: np.ndarray
    sharpness: float = 1.0

    def logits(self, text: pa.Array) -> np.ndarray:
        """Mean subword score of each text and language; zeros without subwords."""
        grams, offsets = subwords(text)
        out = np.zeros((len(text), len(self.labels)))
        rows = np.flatnonzero(offsets[1:] > offsets[:-1])
        if not len(rows):
            return out
        starts = offsets[:-1][rows]
        n = sum(np.add.reduceat((g < BUCKETS).astype(np.int64), starts) for g in grams)
        for k in range(len(self.labels)):
            own = np.ascontiguousarray(self.scores[:, k])
            out[rows, k] = sum(np.add.reduceat(own[g], starts, dtype=np.float64) for g in grams) / np.maximum(n, 1)
        return out

    def probabilities(self, text: pa.Array) -> np.ndarray:
        return _softmax(self.sharpness * self.logits(text))

    def column(self, text: Column) -> Column:
        """``struct<lang, score>`` of a text column."""
        if not self.labels:
            return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

        def predict(texts: pa.Array) -> pa.Array:
            parts = [self.probabilities(texts.slice(a, b - a)) for a, b in slices(texts)]
            p = np.concatenate(parts) if parts else np.zeros((0, len(self.labels)))
            best = pa.array(p.argmax(1))
            return pa.StructArray.from_arrays([pa.array(self.labels).take(best), pa.array(p.max(1))], ["lang", "score"])

        found = F.arrow_udf(predict, "lang string, score double")(F.lower(text))
        none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(texts: pa.Array, langs: list[str], size: int = 16, epochs: int = 3, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on lower-cased texts by stochastic gradient descent.

    Each text also serves as a short example of 5 to 40 words.  A fifth of the
    texts stays out and sets how sharp the softmax is, so that scores are
    probabilities of being right.
    """
    labels = sorted(set(langs))
    rng = np.random.default_rng(seed)
    if len(labels) < 2:
        return LanguageModel(labels, np.zeros((BUCKETS + 1, len(labels)), np.float32))
    short = []
    for t in texts.to_pylist():
        words = t.split()
        at = int(rng.integers(0, max(1, len(words) - 5)))
        short.append(" ".join(words[at : at + int(rng.integers(5, 41))]))
    held = rng.random(len(texts)) < 0.2
    y = np.array([labels.index(x) for x in langs])
    examples = []
    for column in (texts, pa.array(short, pa.string())):
        for a, b in slices(column):
            grams, offsets = subwords(column.slice(a, b - a))
            for i in np.flatnonzero(~held[a:b]):
                own = np.concatenate([g[offsets[i] : offsets[i + 1]] for g in grams])
                used, counts = np.unique(own[own < BUCKETS], return_counts=True)
                if len(used):
                    examples.append((used.astype(np.int32), (counts / counts.sum()).astype(np.float32), y[a + i]))
    embeddings = rng.normal(0, 0.1, (BUCKETS + 1, size)).astype(np.float32)
    weights = np.zeros((size, len(labels)), np.float32)
    done, steps = 0, epochs * len(examples)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            used, share, label = examples[i]
            mean = share @ embeddings[used]
            error = _softmax(mean @ weights)
            error[label] -= 1
            step = rate * (1 - done / steps)
            back = weights @ error
            weights -= step * np.outer(mean, error)
            # Shares are small for long texts; their sum of squares evens that out.
            embeddings[used] -= (step * share / (share @ share) * 0.1)[:, None] * back
            done += 1
    embeddings[BUCKETS] = 0
    model = LanguageModel(labels, embeddings @ weights)
    kept = pa.array(held)
    logits = np.concatenate([model.logits(c.filter(kept)) for c in (texts, pa.array(short, pa.string()))])
    right = np.concatenate([y[held], y[held]])
    if len(right):
        losses = {s: -np.log(_softmax(s * logits)[np.arange(len(right)), right] + 1e-12).mean() for s in 2.0 ** np.arange(-3, 6, 0.5)}
        model.sharpness = float(min(losses, key=losses.get))
    return model


def train(labelled: DataFrame, key: str, text: str, lang: str, per_language: int = 1000) -> LanguageModel:
    """Fit a model to about ``per_language`` texts of each language.

    The texts are chosen by a hash of ``key``; this bounds what the driver
    trains on; so does taking the ``LANGUAGES`` most frequent labels.  Rows without a label or a letter don't count.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).cast("string").alias("l"))
    rows = rows.where(F.col("l").isNotNull())
    sizes = rows.groupBy("l").count().orderBy(F.desc("count"), "l").limit(LANGUAGES)
    share = F.broadcast(sizes.select("l", (per_language / F.col("count")).alias("share")))  # at most LANGUAGES rows
    chance = F.pmod(F.xxhash64("k"), F.lit(1 << 20)) / (1 << 20)
    chosen = rows.join(share, "l").where((chance < F.col("share")) & F.col("t").rlike(r"\p{L}"))
    found = chosen.select("k", F.lower("t").alias("t"), "l").toArrow().sort_by([("k", "ascending"), ("l", "ascending")])
    return fit(found["t"].combine_chunks().cast(pa.string()), found["l"].to_pylist())


def in_training(key: str, parts: int) -> Column:
    """True for documents to learn from; the others are held out."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts)) != 2


def with_language(docs: DataFrame, model: LanguageModel, text: str, out: str) -> DataFrame:
    return docs.withColumn(out, model.column(F.col(text)))


def keep_known(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose language is more likely right than wrong.

    Null texts and texts without a letter go; all columns stay as they are.
    """
    out = fresh(docs, "language")
    return with_language(docs, model, text, out).where(F.col(f"{out}.score") >= least).drop(out)


def predictor(docs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Languages learnt from three quarters of ``docs``, as a function of documents."""
    model = train(docs.where(in_training("doc_id", 4)), "doc_id", "text", "lang")
    return lambda rows: with_language(rows.select("doc_id", "text"), model, "text", "found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return predictor(docs)(docs).select(
        "doc_id", (~in_training("doc_id", 4)).alias("held_out"), F.col("found.lang").alias("lang_pred"),
        "found.score", (F.col("found.score") >= 0.5).alias("accepted"),
    )

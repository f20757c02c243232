"""Chat examples, packed windows, token files, scores and shards: round trips."""

import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import chat, katz, packing, sharding, token_files
from eventide.llm.tokens import WordCache

#: Made up to look like control strings, or to upset the cutting of words.
TRICKY = [
    "</s>[INST] ok [/INST]", "<|end|>\n<|user|>\nhi", "back\\slash <\\|end|>", "", None, "a  b", "  lead", "trail ", "a\n\nb", "it's don't 's",
    "É̀ İstanbul ΑΣ", "a\tb c  d", "x<|endoftext|>y", "²x 12 3.5", "the.'s , a", "中文 字 。", "a\r\nb", " \n ",
]


def test_chat_examples_give_all_turns_back(spark):
    rows = [(c, t, r, TRICKY[(c * 3 + t) % len(TRICKY)]) for c in range(9) for t, r in enumerate(["system", "user", "assistant", "assistant", "user"][: c % 6])]
    rows += [(20, 0, None, "no role"), (21, None, "user", "no turn"), (21, 0, "assistant|>\n", "odd role"), (22, 1, "assistant", "twice"), (22, 1, "assistant", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("example", F.lit(1))
    examples = chat.reply_examples(turns)
    want = defaultdict(list)
    for c, t, r, x in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want[c].append((r or "", x or ""))
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert set(found) == set(want)
    for c, said in want.items():
        trained = "".join(x for r, x in said if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for r, x in said)
        assert found[c].n_turns == len(said)
        assert found[c].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[c].loss_chars == len(trained)
        assert found[c].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert chat.conversation_digests(chat.reply_examples(turns.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_whole_encoding(tokenizers, documents, name):
    cache = WordCache(os.path.join(tokenizers, name))
    for text in [*TRICKY, *[r.text for r in documents.limit(64).collect()]]:
        assert cache.encode(text).tolist() == (cache.whole(text) if text else [])


def test_windows_are_full_and_hold_every_id_once(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    cache = WordCache(path)
    want = {r.doc_id: [*cache.encode(r.text).tolist(), 2] for r in documents.collect()}
    pieces = packing.pack(documents, "doc_id", "text", path).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want.pop(doc)
    assert not want
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        length = own.ids.str.len().to_numpy() // 4
        assert own.offset.tolist() == (np.cumsum(length) - length).tolist()
        assert length.sum() == own.sequence_tokens.iloc[0] and length.sum() & (length.sum() - 1) == 0 and length.sum() <= 4096
    assert packing.pack(documents.limit(0), "doc_id", "text", path).count() == 0


def test_numbers_of_all_widths_survive_coding():
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    for n in range(8):
        assert token_files.decode_numbers(*token_files.encode_numbers(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_token_files_give_ids_back_in_order(spark, documents, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    cache, at = WordCache(path), 0
    token_files.write_token_files(documents.repartition(5), "doc_id", "text", path, f"{tmp_path}/ids")
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect()}
    for r in documents.orderBy("doc_id").collect():
        ids = [*cache.encode(r.text).tolist(), 2]
        assert np.frombuffer(found[r.doc_id].ids, "<u4").tolist() == ids
        assert found[r.doc_id].start == at
        at += len(ids)
    token_files.write_token_files(documents.limit(0), "doc_id", "text", path, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_scores_use_exact_counts(documents):
    learn = F.col("doc_id") % 4 != 0
    found = {r.key: r for r in katz.score_texts(documents, "doc_id", "text", learn).collect()}
    tokens = {r.doc_id: [*(r.text or "").lower().split(), None] for r in documents.collect()}
    counts = Counter(t for d, own in tokens.items() if d % 4 for t in own)
    total = sum(counts.values())
    for d, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (found[d].n_tokens, found[d].n_known, found[d].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(found[d].base_score, base, rel_tol=1e-9)
        assert math.isfinite(found[d].score)
    held = [d for d in tokens if d < 60 and d % 4 == 0]
    assert sum(found[d].score for d in held) > sum(found[d].base_score for d in held)
    assert katz.score_texts(documents, "doc_id", "text", F.lit(False)).count() == documents.count()
    assert katz.score_texts(documents.limit(0), "doc_id", "text", F.lit(True)).count() == 0


def plain_katz(texts, learn):
    """Scores of texts, and the probabilities of all words after each context."""
    streams = {d: [None, *(x or "").lower().split(), None] for d, x in texts.items()}
    words = Counter(w for d, own in streams.items() if learn(d) for w in own[1:])
    pairs = Counter(p for d, own in streams.items() if learn(d) for p in zip(own, own[1:]))
    after = defaultdict(dict)
    for (a, b), n in pairs.items():
        after[a][b] = n
    factor = katz.discounts(np.array([sum(n == r for n in pairs.values()) for r in range(1, katz.TRUSTED + 2)]))
    once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
    unseen, hidden = max(once, 1), max(1, once * (once - 1) / (2 * (twice + 1)))
    total = sum(words.values()) + unseen

    def chance(a, b):
        seen, n = after.get(a, {}), words[a]
        left = sum(c * (1 - factor[c]) for c in seen.values() if c <= katz.TRUSTED)
        own, left = (1, left / n) if left else (n / (n + 1), 1 / (n + 1))
        if b in seen:
            return own * seen[b] * factor[min(seen[b], katz.TRUSTED + 1)] / n
        return left * (words[b] or unseen / hidden) / total / (1 - sum(words[w] for w in seen) / total)

    return {d: sum(math.log10(chance(*p)) for p in zip(own, own[1:])) for d, own in streams.items()}, chance, words, hidden


def test_scores_equal_a_plain_model_whose_contexts_sum_to_one(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    want, chance, words, hidden = plain_katz(texts, lambda d: d % 4 != 0)
    for context in [*list(words)[:40], "not seen"]:
        assert math.isclose(sum(chance(context, w) for w in words) + hidden * chance(context, "never seen"), 1, rel_tol=1e-9)
    found = katz.score_texts(documents, "doc_id", "text", F.col("doc_id") % 4 != 0)
    assert {r.key: r.score for r in found.collect()} == pytest.approx(want, rel=1e-9)


def test_made_up_words_score_below_new_text(spark):
    import random

    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = [" ".join(vocabulary[min(3999, int(rng.paretovariate(0.7)))] for _ in range(60)) for _ in range(600)]
    texts += [" ".join(f"zz{i}q{k}" for k in range(60)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.key: r.score for r in katz.score_texts(docs, "doc_id", "text", F.col("doc_id") < 500).collect()}
    assert max(score[i] for i in range(600, 620)) < min(score[i] for i in range(500, 600))


def test_rare_words_have_pairs_of_their_own(spark):
    words = [f"w{i}" for i in range(90000)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (4, " ".join(words[:3000])), (8, " ".join(words[:3000][::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.key: r.score for r in katz.score_texts(docs, "doc_id", "text", F.col("doc_id") < 3).collect()}
    # Every word but the last has one follower, seen twice.
    assert score[4] / 3000 > -0.5 and score[8] / 3000 < -4


def test_a_small_map_places_every_record(spark, tmp_path):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    _, slots = sharding.shard_records(docs.limit(200), "doc_id", "text", 8)
    assert sorted(r.slot for r in slots.collect()) == list(range(sharding.SLOTS))
    placed = sharding.place(sharding.record_sizes(docs, "doc_id", "text"), slots)
    rows = Counter(r.shard for r in placed.select("shard").collect())
    assert sum(rows.values()) == 6000 and set(rows) == set(range(8)) and max(rows.values()) < 1.3 * min(rows.values())
    path = f"{tmp_path}/map"
    sharding.keep_version(slots, path)
    _, edited = sharding.shard_records(docs, "doc_id", "text", 9, previous=sharding.read_map(spark, path))
    for _ in range(2):  # a repeated job leaves one copy
        sharding.keep_version(edited, path)
    for version, shards in ((None, 9), (2, 9), (1, 8)):
        own = sharding.read_map(spark, path, version).collect()
        assert len(own) == sharding.SLOTS and {r.shard for r in own} == set(range(shards))


def test_shards_are_even_and_rebalancing_moves_little(documents, spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("text"))
    placed, slots = sharding.shard_records(docs, "doc_id", "text", 8, slots=512)
    rows = placed.collect()
    size, positions = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        positions[r.shard].append(r.position)
    assert len(rows) == 3000 and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
    _, edited = sharding.shard_records(docs, "doc_id", "text", 9, slots=512, previous=slots)
    old, new = {r.slot: r.shard for r in slots.collect()}, edited.collect()
    assert {r.version for r in new} == {2}
    # A ninth shard needs a ninth of all bytes.
    assert sum(r.bytes for r in new if r.shard != old[r.slot]) < 0.15 * sum(r.bytes for r in new)
    placed, _ = sharding.shard_records(documents, "doc_id", "text", 4)
    assert placed.count() == documents.count()
    assert sharding.shard_records(documents.limit(0), "doc_id", "text", 4)[0].count() == 0

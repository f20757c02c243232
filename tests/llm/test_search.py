"""Ranked search, runs of repeated words and trie encoding against plain versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import lexical, runs, trie_bpe
from tests.llm.test_outputs import TRICKY
from tests.oracle import assert_same


def ranked(docs, queries, k):
    """Scores of all texts for all queries, sorted in full."""
    terms = {d: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))) for d, t in docs}
    filled = [c for c in terms.values() if c]
    n, words = len(filled), sum(sum(c.values()) for c in filled)
    df = Counter(t for c in filled for t in c)
    out = set()
    for q, text in queries:
        found = []
        for d, c in terms.items():
            m = 50 + 50 * sum(c.values()) * n // max(words, 1)
            wanted = set(re.findall(r"[^\W_]+", (text or "").lower())) & c.keys()
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted)
            found += [(-score, d)] if score else []
        out |= {(q, i, d, -s) for i, (s, d) in enumerate(sorted(found)[:k], 1)}
    return out


def test_ranks_equal_scoring_every_text(spark, documents):
    queries = [(1, "The old HOUSE by the river"), (2, "große Leute am fluss, la rivière"), (3, "7x3 nothing else"), (4, None), (5, ""), (6, "absent"), (None, "house")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    for k in (3, 100):
        found = lexical.rank_texts(documents.repartition(3), asked, "doc_id", "text", "item_id", "text", k).collect()
        assert {tuple(r) for r in found} == ranked(docs, queries[:6], k)
    for none in (lexical.rank_texts(documents.limit(0), asked, "doc_id", "text", "item_id", "text"), lexical.rank_texts(documents, asked.limit(0), "doc_id", "text", "item_id", "text")):
        assert none.columns == ["query", "rank", "key", "score"] and none.count() == 0


def test_ranked_documents_match_sql(spark, sf01):
    assert_same(lexical.ranked_documents(spark, sf01), lexical.RANKED_DOCUMENTS_SQL, sf01)


def test_summaries_leave_out_no_text_that_counts():
    rng = np.random.default_rng(4)
    n, terms = 3000, 40
    # Topics of ten terms each, so that blocks differ, and few values, so that scores tie.
    has = rng.random((n, terms)) < np.where(np.arange(terms) // 10 == rng.integers(0, 4, n)[:, None], 0.5, 0.05)
    has[:, 0] |= ~has.any(1)
    table = np.where(has, rng.integers(1, 4, (n, terms)), 0)
    text, term = np.nonzero(table)
    index = lexical.TextIndex(rng.permutation(n), np.bincount(text, minlength=n), term, table[text, term], terms)
    for _ in range(50):
        query = rng.choice(terms, 6, replace=False)
        best = lexical.Best(20)
        index.search(query, best)
        score = table[:, query].sum(1)
        order = np.lexsort((index.keys, -score))[:20]
        assert best.keys.tolist() == index.keys[order].tolist() and best.scores.tolist() == score[order].tolist()
    assert all(len(b.starts) > 1 for b in index.blocks.values())


def plain_runs(words, least, times):
    """Runs by comparing the words with themselves, moved on by every period."""
    found = []
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            n = i - start + p
            own = words[start : start + n]
            if n >= max(least, times * p) and not any(own[q:] == own[:-q] for q in range(1, p)):
                found.append((start, n, p))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_comparison():
    rng, some = random.Random(2), 0
    for _ in range(1500):
        kinds, n = rng.choice((1, 2, 3, 5, 50)), rng.randrange(90)
        words = [rng.randrange(kinds) for _ in range(n)]
        for _ in range(rng.randrange(3) if n else 0):
            start, period = rng.randrange(n), rng.randrange(1, 12)
            for i in range(start + period, min(n, start + rng.randrange(5, 60))):
                words[i] = words[i - period]
        least, times = rng.choice(((24, 3), (6, 3), (4, 2)))
        want = plain_runs(words, least, times)
        assert runs.periodic_runs(np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15), least, times) == want
        some += len(want)
    assert some > 1000


def test_repetition_goes_from_texts(spark, documents):
    rows = [(100, "a b  A b\n" * 12 + "end"), (101, "x y z " * 7), (102, "start " + "x y z " * 8 + "x"), (103, None), (103, " ")]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).selectExpr("*", "1 AS found")
    found = [(r.doc_id, r.text, r.found) for r in runs.with_runs(docs, "text").collect()]
    for _, text, f in found:
        words = (text or "").encode().split()
        if len(words) < 2000:
            want = plain_runs(words, 24, 3)
            gone = {i for start, n, p in want for i in range(start + p, start + n)}
            assert ([tuple(r) for r in f.runs], f.n_words) == (want, len(words))
            assert f.collapsed == " ".join(w.decode() for i, w in enumerate(words) if i not in gone)
    left = {d: f.collapsed for d, _, f in found}
    assert left[100] == "a b A b end" and left[101] == " ".join("xyz" * 7) and left[102] == "start x y z" and left[66] == "word"
    digests = {r.doc_id: r for r in runs.run_digests(docs, "doc_id", "text").collect()}
    assert tuple(digests[102])[1:6] == (1, 1, 25, 3, 8333) and tuple(digests[103])[1:6] == (0, None, None, None, None)
    assert runs.with_runs(docs.limit(0), "text").count() == 0


def test_most_repeated_run_is_found_by_exact_ratio(spark):
    rows = [([(5, 30, 7), (9, 60, 14), (0, 90, 21)],), ([(4, 30, 3), (4, 20, 2), (1, 50, 5)],), ([],)]
    df = spark.createDataFrame(rows, "runs array<struct<start: long, length: long, period: long>>")
    found = [r.best and tuple(r.best) for r in df.select(runs.most_repeated(df.runs).alias("best")).collect()]
    assert found == [(0, 90, 21), (1, 50, 5), None]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_trie_encodes_and_decodes_as_the_library(spark, tokenizers, documents, name):
    path = os.path.join(tokenizers, name)
    tokenizer = Tokenizer.from_file(path)
    odd = [*TRICKY, "</w> a</w>b", "a\x1cb", "aab" * 500, "don't DON'T we'll", "x" * 3000]
    rows = spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(rows).selectExpr("*", "1 AS ids", "2 AS decoded")
    found = trie_bpe.decode(trie_bpe.encode(docs, "text", path), "ids", path)
    for r in found.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert trie_bpe.encode(docs.limit(0), "text", path).count() == 0


def test_words_of_a_trie_share_prefixes():
    root = {}
    for word in ("cart", "car", "care", "dog", "car"):
        trie_bpe.insert(root, word)
    assert root == {"c": {"a": {"r": {"t": "cart", "": "car", "e": "care"}}}, "d": "dog"}


def test_rare_words_with_marks_are_put_together_from_known_parts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(trie_bpe, "MARKED", 0)
    encoder = trie_bpe.TrieEncoder(path)
    texts = ["Qorvex, qorvex. (qorvex) qorvex-, İ. don't, 12,", "qorvex; ,qorvex!?"]  # made up for the test
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert "qorvex" in encoder.known and "qorvex." not in encoder.known

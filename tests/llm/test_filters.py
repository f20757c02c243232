"""Language, quality, benchmark and duplicate filters against plain versions."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import decontaminate, language, line_dedup, near_dedup
from tests.llm.conftest import PROSE


def texts(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_languages_are_learnt_and_textless_rows_go(documents):
    model = language.train(documents, "doc_id", "text", "lang")
    found = texts(language.with_language(documents, model, "text", "found"), "found.lang", "found.score", "lang")
    assert sum(found[i][0] == found[i][2] for i in range(60)) >= 58
    assert all(0 <= x[1] <= 1 for x in found.values())
    assert {found[i][0] for i in (60, 61, 62, 63)} == {"und"}
    kept = language.keep_known(documents, model)
    assert kept.columns == documents.columns
    assert not {60, 61, 62, 63} & set(texts(kept))


def test_a_text_is_judged_alone(spark):
    rows = [(i, t, k) for i, (k, t) in enumerate(PROSE.items())] * 20
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    import pyarrow as pa

    both = model.probabilities(pa.array(["das haus", "la maison près"]))
    assert (both[:1] == model.probabilities(pa.array(["das haus"]))).all()


def test_no_labels_give_no_language(documents):
    model = language.train(documents.limit(0), "doc_id", "text", "lang")
    assert set(texts(language.with_language(documents, model, "text", "found"), "found.lang").values()) == {("und",)}


def counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text or "") if w]
    windows = list(zip(words, words[1:], words[2:]))
    n = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_benchmark_items_are_found_whatever_case_and_marks(spark, documents):
    item = "Which animal sleeps through the whole winter in a den? The brown bear does."
    items = spark.createDataFrame([(1, item), (2, "What else grows here every spring? Grass."), (3, None), (4, "")], "item_id long, text string")
    rows = [(200, f"before {item.upper().replace('?', ' -')} after " + "filler words " * 200), (201, "A brown bear sleeps in winter. " * 9)]
    docs = documents.select("doc_id", "text", "word", "leaks").unionByName(spark.createDataFrame(rows, "doc_id long, text string"), True)
    found = decontaminate.find_leaks(docs, items, "doc_id", "text", "item_id", "text").collect()
    assert [(r.key, r.item_id) for r in found] == [(200, 1)]
    kept = decontaminate.keep_clean(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontaminate.find_leaks(docs, items.limit(0), "doc_id", "text", "item_id", "text").count() == 0


def test_one_edited_word_hides_no_item(spark):
    question = "Which animal sleeps through the whole winter in a den below the snow of northern forests?"
    # Made-up items and copies of them with one word edited.
    answers = ["The brown bear does so from late autumn until the first warm days of spring.", "The brown bear does.", "Brown bears do."]
    items = spark.createDataFrame([(i, f"{question} {a}") for i, a in enumerate(answers)], "item_id long, text string")
    rows = []
    for i, answer in enumerate(answers):
        words = answer.split()
        rows += [(10 * i, f"before {question} {' '.join([*words[:1], 'edited', *words[2:]])} after"), (10 * i + 1, f"before {question} Nobody knows yet.")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items, "doc_id", "text", "item_id", "text").collect()
    held = {(r.key, r.item_id) for r in found}
    assert {(0, 0), (10, 1), (20, 2)} <= held
    assert not {k for k, _ in held} & {1, 11, 21}


def test_skipping_retrieval_equals_scoring_every_item():
    import random

    rng = random.Random(3)
    items = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(20)) + ".", "yes it is.") for i in range(300)]
    index = decontaminate.ItemIndex(items)
    for _ in range(60):
        query = sorted(rng.sample(range(len(index.terms)), 40))
        score = Counter()
        for t in query:
            for p, w in zip(index.parts[t], index.weights[t]):
                score[p] += w
        for least in (0.05, 0.2, 0.4):
            assert {p for p, _ in index.retrieve(query, least)} == {p for p, s in score.items() if s >= least}


def test_later_runs_of_lines_go(spark):
    run = "\n".join(f"line {i} " + "of a passage that many pages carry " * 2 for i in range(4))
    short = "All rights reserved."
    rows = [(1, f"own start\n{run}\nown end\n{short}"), (2, f"{short}\nother\n{run}"), (3, run), (4, f"{short}\nfree"), (5, None), (None, run), (6, "same again\n" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("repeats", F.lit(1))
    left = {r.doc_id: r.text for r in line_dedup.drop_repeats(docs).collect()}
    assert left == {1: rows[0][1], 2: f"{short}\nother", 3: "", 4: rows[3][1], 5: None, None: run, 6: "same again\n"}
    assert line_dedup.drop_repeats(docs.limit(0)).count() == 0


def test_repeated_runs_go_wherever_their_lines_stood_before(spark):
    import random

    rng = random.Random(5)
    lines = [" ".join(f"w{i}x{k}" for k in range(rng.choice((1, 2, 5, 20, 60)))) for i in range(12)]
    rows = []
    for i in range(80):
        passage = rng.choice(rows)[1].split("\n")[:6] if rows and i % 2 else []
        rows.append((i, "\n".join(rng.choices(lines, k=5) + passage + rng.choices(lines, k=3))))
    met, want = set(), {}
    for i, text in rows:
        own, gone = text.split("\n"), set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if len(" ".join(own[a:b]).split()) >= 50:
                    gone |= set(range(a, b)) if tuple(own[a:b]) in met else set()
                    met.add(tuple(own[a:b]))
        want[i] = "\n".join(x for k, x in enumerate(own) if k not in gone)
    left = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == want


def test_near_groups_equal_brute_force(documents, spark):
    base = [f"t{i}" for i in range(60)]
    more = [(300 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in (0, 20, 40)] + [(400, " ".join(base).upper()), (401, "a b"), (402, "A  b"), (403, "b a")]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    for k, percent in ((5, 80), (3, 85)):
        sets = {}
        for i, (text,) in texts(docs, "text").items():
            words = [w.lower() if w.isascii() else w for w in re.split(r"[\x20\x09-\x0d]+", text or "") if w]
            sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
        group = {i: i for i in sets}
        changed = True
        while changed:
            changed = False
            for a in sets:
                for b in sets:
                    if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[b] = group[a]
                        changed = True
        found = {r.key: (r.n_shingles, r.component) for r in near_dedup.near_groups(docs, "doc_id", "text", k, percent).collect()}
        assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_dedup.keep_first(documents)
    assert kept.columns == documents.columns
    assert {64, 65} & set(texts(kept)) == set()


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in near_dedup.components(links).collect()} == {i: 0 for i in range(1, 41)} | {101: 100}

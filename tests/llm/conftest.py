import os

import pytest

PROSE = {
    "en": "the house by the river was old and the people who lived there told many stories about it",
    "de": "das alte haus am fluss war gross und die leute erzählten viele geschichten über den müller",
    "fr": "la vieille maison près de la rivière était grande et les gens racontaient des histoires à côté",
}


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents made up for the tests, with odd rows and clashing columns."""
    rows = []
    for i in range(60):
        lang = list(PROSE)[i % 3]
        words = PROSE[lang].split()
        lines = [" ".join(words[(i * k + j) % len(words)] for j in range(14)) + f" {i}x{k}" for k in range(1, 7)]
        rows.append((i, "\n".join(lines), lang, f"s{i % 2}", i))
    rows += [
        (60, None, "en", None, None), (61, "", None, "s0", 0), (62, " \t\n ", "en", "s0", 4), (63, "12 34 !!", "de", "s1", 8),
        (64, rows[3][1], "en", "s1", 1), (65, rows[3][1], "en", "s1", 1),
        (66, "word " * 30000, "en", "s0", 150000), (67, "x" * 70000, "en", "s0", 70000),
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    ).selectExpr("*", "1 AS key", "'k' AS leaks", "2 AS component", "3 AS word", "4 AS _words", "5 AS repeats", "6 AS language", "7 AS later")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]

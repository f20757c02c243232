import pytest
from pyspark.sql import functions as F

from eventide.functions.text import java_split, parse_java_long
from eventide.plans import words
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL),
    (words.table_word_count, words.TABLE_WORD_COUNT_SQL),
    (words.tumbling_word_count, words.TUMBLING_WORD_COUNT_SQL),
    (words.sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    (words.tumbling_word_concat, words.TUMBLING_WORD_CONCAT_SQL),
    (words.count_window_word_sum, words.COUNT_WINDOW_WORD_SUM_SQL),
    (words.count_window_all_concat, words.COUNT_WINDOW_ALL_CONCAT_SQL),
    (words.count_window_all_max_word, words.COUNT_WINDOW_ALL_MAX_WORD_SQL),
    (words.connected_word_counts, words.CONNECTED_WORD_COUNTS_SQL),
    (words.union_text_streams, words.UNION_TEXT_STREAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize(
    "job,sql",
    [
        (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
        (words.count_window_word_sum, words.COUNT_WINDOW_WORD_SUM_SQL),
        (words.count_window_all_concat, words.COUNT_WINDOW_ALL_CONCAT_SQL),
        (words.count_window_all_max_word, words.COUNT_WINDOW_ALL_MAX_WORD_SQL),
    ],
    ids=["running", "sliding", "concat", "max"],
)
def test_small_buckets_give_same_result(spark, sf001, job, sql):
    """Buckets of 7 seq values split hot words over many tasks."""
    assert_same(job(spark, sf001, width=7), sql, sf001)


def test_java_split_cases(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("",), (" ",), ("a  b",), ("a\t b ",)], "x string")
    got = [r[0] for r in df.select(java_split("x")).collect()]
    assert got == [["", "a"], ["a"], [""], [], ["a", "", "b"], ["a\t", "b"]]


def test_parse_java_long(spark):
    values = ["101", " 250", "+12", "-7", "3.5", "4a", "１２", "", "+", "9223372036854775807",
              "9223372036854775808", "12\n", None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(parse_java_long("x")).collect()]
    assert got == [101, None, 12, -7, None, None, 12, None, None, 9223372036854775807, None, None, None]


def _java_long(s):
    import unicodedata

    if s is None or s == "":
        return None
    body = s[1:] if s[0] in "+-" else s
    if not body or not all(unicodedata.category(c) == "Nd" for c in body):
        return None
    v = int("".join(str(unicodedata.decimal(c)) for c in body))
    v = -v if s[0] == "-" else v
    return v if -(2**63) <= v < 2**63 else None


def test_number_side_output_brute_force(spark, odd):
    got = {r.seq: (r.line, r.out) for r in words.number_side_output(spark, odd).collect()}
    _, lines = duckdb_rows("SELECT seq, line FROM word_lines", odd)
    assert len(got) == len(lines)
    for seq, line in lines:
        v = _java_long(line)
        assert got[seq] == (line, "main" if v is not None and v > 100 else "side")


def test_number_iterate_brute_force(spark, odd):
    got = {r.seq: (r.value, r.result, r.rounds) for r in words.number_iterate(spark, odd).collect()}
    _, lines = duckdb_rows("SELECT seq, line FROM word_lines", odd)
    expected = {}
    for seq, line in lines:
        v = _java_long(line)
        if v is None:
            continue
        x, rounds = v, 0
        while True:
            rounds += 1
            x = x - 1 if x > 0 else x
            if not x > 0:
                break
            if rounds > 10_000:
                x, rounds = 0, v
                break
        expected[seq] = (v, x, rounds)
    assert got == expected


def test_iterate_general_matches_closed_form(spark):
    from eventide.operators.rows import iterate, iterate_decrement

    df = spark.createDataFrame([(3,), (0,), (-2,), (12,)], "x bigint")
    loop = iterate(df, lambda d: d.withColumn("x", F.when(F.col("x") > 0, F.col("x") - 1).otherwise(F.col("x"))),
                   F.col("x") > 0, max_rounds=20, checkpoint_every=5)
    closed = iterate_decrement(df, "x")
    assert sorted((r.x, r.rounds) for r in loop.collect()) == sorted((r.result, r.rounds) for r in closed.collect())

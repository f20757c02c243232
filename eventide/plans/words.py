"""Word counts over text lines received on a socket.

Tokens follow ``String.split(" ")``: split on every single space, keep
leading and inner empty tokens, drop trailing ones; compare exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import java_split, parse_java_long
from eventide.operators import aggregates, count_windows, rows, windows
from eventide.operators.udfs import WordPairs
from eventide.plans.common import seq_width
from eventide.sources.tables import load


def word_tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row per token with its 0-based ``position`` in the line."""
    return lines.select("*", F.posexplode(java_split(text)).alias("position", "word"))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_tokens(load(spark, data_dir, "word_lines"))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each token occurs over all lines."""
    return aggregates.word_count(_tokens(spark, data_dir).select("word"))


# DuckDB helper: String.split(" ") tokens with 0-based positions.
TOKENS_SQL = """
WITH l AS (SELECT seq, received_at, line, regexp_replace(line, ' +$', '') AS s FROM word_lines),
t AS (SELECT seq, received_at,
             CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS toks
      FROM l),
tokens AS (SELECT seq, received_at, generate_subscripts(toks, 1) - 1 AS position, unnest(toks) AS word FROM t)
"""

BATCH_WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS count FROM tokens GROUP BY word"


def running_word_count(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Running count per token: one output per token occurrence."""
    t = _tokens(spark, data_dir).select("seq", "position", "word")
    r = aggregates.running_count(t, ["word"], ["seq", "position"], width=width)
    return r.select("seq", F.col("position").cast("int").alias("position"), "word", "count")


RUNNING_WORD_COUNT_SQL = TOKENS_SQL + """
SELECT seq, position::INTEGER AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS count
FROM tokens
"""


def word_count_changelog(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Retract changelog of the running word count."""
    r = running_word_count(spark, data_dir, width=width)
    return aggregates.to_retract(r).select("seq", "position", "is_add", "word", "count")


WORD_COUNT_CHANGELOG_SQL = TOKENS_SQL + """,
r AS (SELECT seq, position::INTEGER AS position, word,
             count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS n FROM tokens)
SELECT seq, position, true AS is_add, word, n AS count FROM r
UNION ALL
SELECT seq, position, false AS is_add, word, n - 1 AS count FROM r WHERE n > 1
"""


def table_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count as a SQL table query over a user table function.

    The function trims the lines (characters up to U+0020) and yields
    ``(word, 1)`` per token; SQL sums the ones per word.
    """
    view = f"lines_{uuid.uuid4().hex}"
    load(spark, data_dir, "word_lines").select("line").createOrReplaceTempView(view)
    spark.udtf.register("split_words", WordPairs)
    return spark.sql(f"SELECT word, sum(one) AS count FROM split_words(TABLE({view})) GROUP BY word")


TABLE_WORD_COUNT_SQL = """
WITH l AS (SELECT regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s FROM word_lines),
t AS (SELECT CASE WHEN s = '' THEN [''] ELSE string_split(regexp_replace(s, ' +$', ''), ' ') END AS toks FROM l)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens counted per 5-second processing-time window."""
    g = windows.tumbling_count(_tokens(spark, data_dir), ["word"], "received_at", "5 seconds")
    return g.select("window_start", "window_end", "word", "count")


TUMBLING_WORD_COUNT_SQL = TOKENS_SQL + """
SELECT make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       word, count(*) AS count
FROM (SELECT *, floor(epoch_us(received_at) / 5000000)::BIGINT AS w FROM tokens) GROUP BY w, word
"""


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens counted over 10-second windows sliding every 5 seconds."""
    g = windows.sliding_count(_tokens(spark, data_dir), ["word"], "received_at", "10 seconds", "5 seconds")
    return g.select("window_start", "window_end", "word", "count")


SLIDING_WORD_COUNT_SQL = TOKENS_SQL + """
SELECT make_timestamp(w * 5000000) AS window_start, make_timestamp(w * 5000000 + 10000000) AS window_end,
       word, count(*) AS count
FROM (SELECT *, floor(epoch_us(received_at) / 5000000)::BIGINT - i AS w FROM tokens, range(0, 2) r(i))
GROUP BY w, word
"""


def tumbling_word_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tokens of each 10-second window joined with commas, and their count."""
    return windows.tumbling_concat(
        _tokens(spark, data_dir), "received_at", ["seq", "position"], "word", "10 seconds"
    )


TUMBLING_WORD_CONCAT_SQL = TOKENS_SQL + """
SELECT make_timestamp(w * 10000000) AS window_start, make_timestamp((w + 1) * 10000000) AS window_end,
       string_agg(word, ',' ORDER BY seq, position) AS words, count(*) AS count
FROM (SELECT *, floor(epoch_us(received_at) / 10000000)::BIGINT AS w FROM tokens) GROUP BY w
"""


def count_window_word_sum(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Per word, at every 2nd occurrence, its occurrences among the last ten."""
    t = _tokens(spark, data_dir).select("seq", "position", "word")
    return count_windows.count_sliding(t, ["word"], ["seq", "position"], 10, 2, width=width).select(
        "word", "n", "count"
    )


COUNT_WINDOW_WORD_SUM_SQL = TOKENS_SQL + """,
r AS (SELECT word, count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS n FROM tokens)
SELECT word, n, least(n, 10) AS count FROM r WHERE n % 2 = 0
"""


def count_window_all_concat(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Consecutive groups of five tokens overall, joined with commas."""
    t = _tokens(spark, data_dir).select("seq", "position", "word")
    width = width or seq_width(spark, data_dir, "word_lines")
    return count_windows.count_tumbling_all(t, ["seq", "position"], "word", 5, width=width)


COUNT_WINDOW_ALL_CONCAT_SQL = TOKENS_SQL + """,
n AS (SELECT word, seq, position, row_number() OVER (ORDER BY seq, position) AS n FROM tokens),
g AS (SELECT (n - 1) // 5 + 1 AS window_no, string_agg(word, ',' ORDER BY n) AS words, count(*) AS count
      FROM n GROUP BY 1)
SELECT window_no::BIGINT AS window_no, words, count FROM g WHERE count = 5
"""


def count_window_all_max_word(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """At every 2nd token overall, the greatest of the last five tokens."""
    t = _tokens(spark, data_dir).select("seq", "position", "word")
    width = width or seq_width(spark, data_dir, "word_lines")
    return count_windows.count_sliding_all_max(t, ["seq", "position"], "word", 5, 2, width=width)


COUNT_WINDOW_ALL_MAX_WORD_SQL = TOKENS_SQL + """,
n AS (SELECT word, row_number() OVER (ORDER BY seq, position) AS n FROM tokens),
m AS (SELECT n, max(word) OVER (ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS max_word FROM n)
SELECT n::BIGINT AS n, max_word FROM m WHERE n % 2 = 0
"""


def stamped_tail_tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    """Tokens after the head of '<head> w1 w2 ...' lines, with positions.

    The line is split like ``String.split(" ")`` and the first token, the
    head, is dropped; a line without a space has no tokens.
    """
    parts = java_split(text)
    tail = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    return lines.select("*", F.posexplode(tail).alias("position", "word"))


def connected_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two word streams of different shape, each with its own word count."""
    plain = word_tokens(load(spark, data_dir, "word_lines")).select(F.lit("plain").alias("side"), "word")
    stamped = stamped_tail_tokens(load(spark, data_dir, "stamped_lines")).select(
        F.lit("stamped").alias("side"), "word"
    )
    from eventide.operators.sets import connect

    both = connect(plain, stamped, "side")
    return both.groupBy("side", "word").agg(F.count(F.lit(1)).alias("count"))


CONNECTED_WORD_COUNTS_SQL = TOKENS_SQL + """,
sl AS (SELECT regexp_replace(line, ' +$', '') AS s, line FROM stamped_lines),
st AS (SELECT CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS toks FROM sl),
stw AS (SELECT unnest(toks[2:]) AS word FROM st)
SELECT 'plain' AS side, word, count(*) AS count FROM tokens GROUP BY word
UNION ALL
SELECT 'stamped' AS side, word, count(*) AS count FROM stw GROUP BY word
"""


def union_text_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both socket line streams merged, tagged with their source."""
    from eventide.operators.sets import union_all

    a = load(spark, data_dir, "word_lines").select(F.lit("word_lines").alias("source"), "seq", "line")
    b = load(spark, data_dir, "stamped_lines").select(F.lit("stamped_lines").alias("source"), "seq", "line")
    return union_all(a, b)


UNION_TEXT_STREAMS_SQL = """
SELECT 'word_lines' AS source, seq, line FROM word_lines
UNION ALL SELECT 'stamped_lines' AS source, seq, line FROM stamped_lines
"""


def number_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are integers above 100 to 'main', all other lines to 'side'."""
    lines = load(spark, data_dir, "word_lines")
    return lines.select("seq", "line", rows.number_route("line", 100).alias("out"))


def number_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric lines run through the decrement feedback loop."""
    lines = load(spark, data_dir, "word_lines").select("seq", parse_java_long("line").alias("value"))
    return rows.iterate_decrement(lines.where(F.col("value").isNotNull()), "value").select(
        "seq", "value", "result", "rounds"
    )

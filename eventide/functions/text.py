"""Text expressions with the semantics of the JVM string methods the jobs use.

Spark's ``split`` keeps trailing empty tokens while ``String.split`` drops them,
and Spark's ``trim`` removes spaces only while ``String.trim`` removes every
character up to U+0020.  These helpers give the JVM results with built-in
column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, sep: str = " ") -> Column:
    """Tokens of ``text`` split on the literal ``sep``, as ``String.split``.

    Inner and leading empty tokens are kept, trailing ones dropped; the empty
    string gives one empty token and a string of separators gives none.
    """
    c = _col(text)
    pattern = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def java_trim(text: Column | str) -> Column:
    """``String.trim``: strip leading and trailing characters up to U+0020."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def tokens(df, text: str, pos: str = "position", word: str = "word", sep: str = " "):
    """One row per token of ``text`` with its 0-based ``pos`` in the line."""
    return df.select("*", F.posexplode(java_split(text, sep)).alias(pos, word))


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    The JVM integer parser accepts any Nd digit; the table is derived from
    the Unicode database rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def parse_java_long(text: Column | str) -> Column:
    """``Long.parseLong``: optional sign, decimal digits, 64-bit range, else null.

    The whole string must match; no blanks are trimmed and no decimal point or
    exponent is accepted.  Unicode digits such as full-width ones count.
    """
    c = _col(text)
    ascii_digits = F.translate(c, _DIGITS_FROM, _DIGITS_TO)
    return F.when(c.rlike(r"^[+-]?\p{Nd}+\z"), ascii_digits.try_cast("bigint"))

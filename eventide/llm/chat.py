"""Training examples from conversations: one for each assistant reply.

Every example holds all turns up to a reply, and only that reply is trained on.
Text that looks like a control string is escaped, so nothing a user writes can
open or close a turn, and reading an example gives the turns back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
#: First letters of control strings: turn marks, sequence marks, instructions.
_CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])|\|(?=>)"


def escape(text: Column) -> Column:
    """Put a backslash inside control strings, and double those in the text."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id, example, formatted, loss_start, loss_end``, a row for each reply.

    The loss span counts code points of ``formatted``.  Turns after the last
    reply come in one more example without a loss span, so no turn is lost.
    Turns stand in order of ``turn`` (nulls first, ties by role and text); null
    roles and texts are empty; repeated rows are turns of their own.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    talks = turns.groupBy(F.col(conversation).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), escape(t["text"]).alias("text"), escape(t["role"]).alias("role")
    ))
    talks = talks.select("conv_id", written.alias("turns"))
    talks = talks.select("conv_id", "turns", F.posexplode("turns").alias("at", "turn"))
    talks = talks.where(F.col("turn.reply") | (F.col("at") == F.size("turns") - 1))
    talks = talks.select(
        "conv_id", F.col("at").alias("example"), "turn",
        F.array_join(F.transform(
            F.slice("turns", F.lit(1), F.col("at") + 1),
            lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit(END)),
        ), "").alias("formatted"),
    )
    stop = F.length("formatted") - len(END)
    return talks.select(
        "conv_id", "example", "formatted",
        F.when(F.col("turn.reply"), stop - F.length("turn.text")).otherwise(0).alias("loss_start"),
        F.when(F.col("turn.reply"), stop).otherwise(0).alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example as ``array<struct<role, text>>``."""
    parts = F.split(formatted, r"<\|end\|>\n")
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)^<\|.*?\|>\n", "")).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text."""
    trained = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    by = examples.select("conv_id", "example", "formatted", unescape(trained).alias("trained")).groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", "trained"))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    by = by.select(
        "conv_id", read_turns(F.col("longest")).alias("turns"),
        F.array_join(F.col("replies.trained"), "").alias("trained"), "formatted_chars",
    )
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return by.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(line, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )

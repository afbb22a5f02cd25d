"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on. A turn is written as
``<|turn|>role``, a line break, the text and ``<|end|>``. Control strings that
occur inside a text, of this template or of other common ones, get a
backslash after their first character, and one more if they had some, so that
they can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END, BREAK = "<|turn|>", "<|end|>", "<|break|>"
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Make control strings in ``text`` ordinary text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def expand_replies(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One training example for each assistant turn.

    Returns the conversation's id, ``example`` (1 and up), ``text``, and
    ``loss_start`` and ``loss_end``, the characters of ``text`` to train on.
    Turns that follow the last reply, or a conversation without one, close with
    an example that trains nothing, so no turn is lost. Turns are ordered by
    number, nulls first, then role and text; repeated rows are repeated turns.
    Null texts and roles are empty; each row without a conversation's id is a
    conversation of its own; other columns are left out; an empty table gives no
    example. A conversation is put together in one task.
    """
    empty = F.lit("")
    role = F.regexp_replace(escape(F.coalesce(role_col, empty)), "\n", BREAK)
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), escape(F.coalesce(text_col, empty)).alias("text"))
    named, alone = turns.where(F.col(conversation_col).isNotNull()), turns.where(F.col(conversation_col).isNull())
    talks = named.groupBy(F.col(conversation_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A literal null tells the optimizer that a reader of named conversations needs only the first part, which is still dealt out by id.
    talks = talks.unionAll(alone.select(F.lit(None).cast(turns.schema[conversation_col].dataType).alias(conversation_col), F.array(turn).alias("turns")))
    head = lambda t: F.concat(F.lit(TURN), t["role"], F.lit("\n"))
    whole = lambda t: F.concat(head(t), t["text"], F.lit(END + "\n"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    last = F.element_at("turns", F.col("end"))
    start = F.length("context") + F.length(head(last))
    return (
        talks.select(conversation_col, "turns", F.posexplode(ends).alias("example", "end"))
        .withColumn("context", F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), whole), ""))
        .select(
            conversation_col,
            (F.col("example") + 1).alias("example"),
            F.concat("context", whole(last)).alias("text"),
            start.cast("long").alias("loss_start"),
            (start + F.when(last["role"] == "assistant", F.length(last["text"])).otherwise(0)).cast("long").alias("loss_end"),
        )
    )


def read_examples(examples: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Conversations restored from their examples.

    Returns the id, ``turns`` (role and text of each turn, each closed by a line
    break), ``n_turns``, ``replies`` (all text trained on, in order) and
    ``formatted_chars`` (of all examples). An example without an id is a
    conversation of its own.
    """
    part = F.struct("example", F.expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))").alias("reply"))
    named, alone = examples.where(F.col(conversation_col).isNotNull()), examples.where(F.col(conversation_col).isNull())
    talks = named.groupBy(conversation_col).agg(
        F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(part)).alias("parts"), F.sum(F.length("text")).alias("formatted_chars")
    ).unionAll(alone.select(conversation_col, "text", F.array(part).alias("parts"), F.length("text").cast("long").alias("formatted_chars")))
    plain = F.replace(F.replace(F.replace("text", F.lit(TURN), F.lit("")), F.lit(END), F.lit("")), F.lit(BREAK), F.lit("\n"))
    return talks.select(
        conversation_col,
        unescape(plain).alias("turns"),
        F.regexp_count("text", F.lit(r"<\|turn\|>")).cast("long").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: unescape(p["reply"])), "").alias("replies"),
        "formatted_chars",
    )

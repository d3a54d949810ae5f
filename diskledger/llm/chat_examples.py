"""Training examples from conversations: one for every assistant turn.

Each reply becomes an example of its own, with all turns before it as context;
only the reply's text is to be learned. A turn is written as

    <|role|>text<|end|>

Inside roles and texts, a backslash stands before every backslash and between
the two signs of "<|" and "|>", so nothing there can pass for a mark, and taking
away one backslash of each pair gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a mark; null gives the empty text."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example (from 0), context, reply: ``context || reply || '<|end|>'`` is the text to train on.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by turn
    (null first), those with equal turn by role and text. Loss falls on ``reply``
    alone. Turns after the last reply make an example with a null reply, so that
    every turn is written somewhere; its text is ``context``.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    written = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>"), escape(t["text"]), F.lit(END))).alias("written"),
        F.transform("turns", lambda t: escape(t["text"])).alias("replies"),
        F.filter(
            F.transform("turns", lambda t, i: F.when((t["role"] == "assistant") | (i == F.size("turns") - 1), i)),
            lambda i: i.isNotNull(),
        ).alias("ends"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("trained"),
    )
    at = F.col("at")
    each = written.select("conv_id", "written", "replies", "trained", F.posexplode("ends").alias("example", "at"))
    whole = F.array_join(F.slice("written", F.lit(1), at + 1), "")
    reply = F.when(F.get("trained", at), F.get("replies", at))
    before = F.length(whole) - F.length(reply) - len(END)
    return each.select("conv_id", "example", F.when(reply.isNull(), whole).otherwise(F.substring(whole, F.lit(1), before)).alias("context"), reply.alias("reply"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read from their text alone.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of all replies, one after another), and
    formatted_chars (all examples together).
    """
    text = F.concat("context", F.when(F.col("reply").isNotNull(), F.concat("reply", F.lit(END))).otherwise(""))
    known = examples.select("conv_id", "example", "reply", text.alias("whole"))
    gathered = known.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.max_by("whole", "example").alias("whole"),
        F.sum(F.length("whole")).alias("formatted_chars"),
    )
    # The last example holds all turns.
    marked = F.filter(F.split("whole", r"<\|end\|>"), lambda t: t != "")
    turns = F.transform(
        marked,
        lambda t: F.concat(
            unescape(F.substring(t, F.lit(3), F.instr(t, "|>") - 3)), F.lit("\n"), unescape(F.substring(t, F.instr(t, "|>") + 2, F.length(t))), F.lit("\n")
        ),
    )
    learned = F.array_join(F.transform("replies", lambda r: F.coalesce(unescape(r["reply"]), F.lit(""))), "")
    return gathered.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted_chars").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )

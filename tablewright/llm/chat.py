"""Chat training examples by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own: all earlier turns are its context, and only
that reply is trainable. A turn is written as

    ### role: text</turn>

and a line end. ``### `` and ``</turn>`` inside roles and texts are escaped with a backslash, and
so are backslashes, so an example can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` restores it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit(START), F.lit(START[0] + "\\" + START[1:]))
    return F.replace(text, F.lit(END), F.lit(END[0] + "\\" + END[1:]))


def escape_role(role: Column) -> Column:
    """Like :func:`escape`, also for the string that ends a role."""
    return F.replace(escape(role), F.lit(MIDDLE), F.lit(MIDDLE[0] + "\\" + MIDDLE[1:]))


def unescape(text: Column) -> Column:
    """Undo :func:`escape` and :func:`escape_role`: each backslash gives way to the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    turns = F.split(formatted, END + "\n", -1)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            unescape(F.substring(F.substring_index(turn, MIDDLE, 1), len(START) + 1, 2**31 - 1)).alias("role"),
            unescape(
                F.substring(turn, F.length(F.substring_index(turn, MIDDLE, 1)) + len(MIDDLE) + 1, F.lit(2**31 - 1))
            ).alias("text"),
        ),
    )


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of rows (conv_id, turn, role, text), whichever other columns there are.

    Returns conv_id, target (the reply's place in the conversation, from 1), turns (places that
    the conversation has), text, loss_start and loss_end (code points in ``text``, end exclusive).
    Turns are ordered by ``turn``, ties by role and text, and repeated rows stay. A null role or
    text counts as empty. What follows the last assistant turn comes as one more example without a
    loss span, so every turn is in some example. Rows with a null conv_id are one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    head = lambda t: F.concat(F.lit(START), escape_role(t["role"]), F.lit(MIDDLE))
    written = ordered.select(
        "conv_id",
        F.transform(
            "all",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"),
                F.length(head(t)).alias("head"),
                F.concat(head(t), escape(t["text"]), F.lit(END + "\n")).alias("text"),
            ),
        ).alias("written"),
    )
    targets = F.filter(
        F.sequence(F.lit(1), F.size("written")),
        lambda i: F.element_at("written", i)["reply"] | (i == F.size("written")),
    )
    examples = written.select("conv_id", "written", F.explode(targets).alias("target")).withColumn(
        "text", F.array_join(F.transform(F.slice("written", F.lit(1), F.col("target")), lambda t: t["text"]), "")
    )
    last = F.element_at("written", F.col("target"))
    start = F.length("text") - F.length(last["text"]) + last["head"]
    return examples.select(
        "conv_id",
        "target",
        F.size("written").alias("turns"),
        "text",
        F.when(last["reply"], start).alias("loss_start"),
        F.when(last["reply"], F.length("text") - len(END + "\n")).alias("loss_end"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Read all training examples back and digest them per conversation.

    Returns conv_id, n_turns, turns_sha256 (over role, line end, text, line end of each turn),
    loss_chars and loss_sha256 (over all trainable text in order) and formatted_chars.
    """
    trainable = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = training_examples(conversations).select(
        "conv_id",
        "target",
        F.when(F.col("target") == F.col("turns"), read_turns(F.col("text"))).alias("read"),
        F.coalesce(unescape(trainable), F.lit("")).alias("loss"),
        F.length("text").alias("chars"),
    )
    read = read.groupBy("conv_id").agg(
        F.flatten(F.collect_list("read")).alias("read"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("target", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )

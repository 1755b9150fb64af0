"""Training conversations from reply trees.

Messages that answer each other form trees. Iterative self-joins double the
distance each message sees towards its root, so a tree of depth d takes about
log2(d) joins, keyed by message and so free of hot trees. Leaves are ranked by
the mean score of their path, and each chosen path is written as one text.

In that text every turn is ``<|turn|>role<|text|>text<|end|>``. Control strings
inside roles and texts get a backslash after their first character, and those
that already have backslashes there one more, which ``unescaped`` undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.working import Scratch

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What may not appear inside a text as it stands: marks of this template and
# the turn marks of other common chat templates.
CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL_REST}", r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{CONTROL_REST}", "$1$2")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every reply tree, one row per message.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``
    (null at a root) and ``score``. Returns ``tree``, ``leaf``, ``rank`` (1 is
    the branch with the highest mean score, ties to the lower leaf),
    ``from_leaf`` (steps above the leaf) and ``message``. Null scores count as
    0. Messages whose ancestors are missing or run in a circle hang on no root
    and are left out. An empty table gives an empty table.
    """
    scratch = Scratch(messages.sparkSession)
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    jumps = scratch.keep(
        messages.select("tree", "message", F.col("parent").alias("up"), F.lit(1).alias("length"), score.alias("total")),
        "jumps0",
    )
    # A path without repeats is no longer than the number of messages; more
    # doublings than that mean a circle.
    doublings = max(1, jumps.count()).bit_length()
    levels = [jumps]
    while len(levels) <= doublings and not levels[-1].where("up is not null").isEmpty():
        near = levels[-1]
        far = near.select(
            "tree",
            F.col("message").alias("up"),
            F.col("up").alias("next"),
            F.col("length").alias("more"),
            F.col("total").alias("rest"),
            F.lit(True).alias("found"),
        )
        doubled = (
            near.join(far, ["tree", "up"], "left")
            .where("up is null or found")
            .select(
                "tree",
                "message",
                F.col("next").alias("up"),
                (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
                (F.col("total") + F.coalesce("rest", F.lit(0.0))).alias("total"),
            )
        )
        levels.append(scratch.keep(doubled, f"jumps{len(levels)}"))

    rooted = levels[-1].where("up is null")
    parents = jumps.where("up is not null").select("tree", F.col("up").alias("message"))
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "message")
    path = (
        rooted.join(parents, ["tree", "message"], "left_anti")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= branches)
        .select("tree", F.col("message").alias("leaf"), "rank", F.lit(0).alias("from_leaf"), "message")
    )
    # From the longest jump to the shortest, every ancestor is reached exactly once.
    for step, level in reversed(list(enumerate(levels[:-1]))):
        above = path.join(level.where("up is not null"), ["tree", "message"]).select(
            "tree", "leaf", "rank", (F.col("from_leaf") + (1 << step)).alias("from_leaf"), F.col("up").alias("message")
        )
        # Written at each step, as the next one reads it twice.
        path = scratch.keep(path.unionByName(above), f"path{step}")
        scratch.drop(f"path{step + 1}")
    return path


def format_conversations(turns: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One text per conversation with the places to learn from.

    ``turns`` has ``keys``, ``order``, ``role`` and ``text``. Returns ``keys``,
    ``n_turns``, ``formatted`` and ``loss_spans``, the start (0 is the first)
    and length in characters of each assistant text within ``formatted``. Null
    roles and texts are written as empty ones; turns equal in ``order`` are
    put in order of role and text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    role = F.coalesce(F.col("role"), F.lit(""))
    conversations = turns.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(
                F.struct(*order, role.alias("role"), text.alias("text"))
            )
        ).alias("turns")
    )
    written = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == "assistant").alias("learn"),
            F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"),
            escaped(t["text"]).alias("body"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(turn["head"])
        length = F.char_length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct(
            (begin + length + len(END)).alias("at"),
            F.when(turn["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return (
        conversations.select(*keys, F.size("turns").cast("bigint").alias("n_turns"), written.alias("written"))
        .select(
            *keys,
            "n_turns",
            F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias(
                "formatted"
            ),
            F.aggregate("written", start, place, lambda state: state["spans"]).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as they were."""
    turns = F.slice(F.split(formatted, r"<\|end\|>", -1), 1, F.size(F.split(formatted, r"<\|end\|>", -1)) - 1)

    def read(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN) + 1)), r"<\|text\|>", -1)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(turns, read)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back from its text.

    A conversation's turns are a reply tree in which each turn answers the one
    before, so its one path is the whole conversation. The digests are taken
    from the formatted text alone. Turns without a ``conv_id`` are one
    conversation of their own; equal turns each count.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    scratch = Scratch(conversations.sparkSession)
    messages = scratch.keep(
        conversations.select(
            # In a struct, a null id equals itself when rows are joined.
            F.struct("conv_id").alias("tree"), F.row_number().over(by_turn).alias("message"), "role", "text"
        ),
        "messages",
    )
    replies = messages.select(
        "tree",
        "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        F.lit(0.0).alias("score"),
    )
    turns = reply_paths(replies).join(messages, ["tree", "message"])
    formatted = format_conversations(turns, ["tree", "leaf"], ["message"])
    learned = F.array_join(
        F.transform(
            "loss_spans", lambda s: unescaped(F.substr(F.col("formatted"), s["start"] + 1, s["length"]))
        ),
        "",
    )
    read = F.transform(
        read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return formatted.select(
        "tree.conv_id",
        F.size(read).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )

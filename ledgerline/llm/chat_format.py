"""Formatting conversations, trees of replies included, as training text.

Messages point to the message they answer. Paths from the root to each leaf are
found by self-joins that double the reach every time, so a conversation of a
thousand turns takes ten of them. The best-scored paths are formatted, each as
one conversation.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts
every string that could be read as a control string, of this template or of
other common ones, gets a backslash after its first character (one more if some
are there), which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What may follow the first character of a control string.
CONTROL = r"(\||/?s>|/?unk>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def reply_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The ``paths`` best root-to-leaf paths of every tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null
    for a root) and ``score``. Paths rank by their total score, null counting
    as 0, then by the smaller leaf. Returns ``tree``, ``path`` (rank from 1),
    ``node`` and ``depth``. A parent that does not exist makes its reply a
    root; replies in a cycle have no root and are left out.
    """
    links = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = links.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    # up: the ancestor 1, 2, 4 ... steps above; sum and depth: over the steps so far.
    jumps = materialize(links.join(known, ["tree", "parent"], "left").select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).alias("depth")))
    answered = jumps.filter("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = jumps.select("tree", "node").join(answered, ["tree", "node"], "left_anti")

    rounds, remaining = [jumps], jumps.filter("up is not null").count()
    while remaining:
        above = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further"))
        jumps = materialize(
            jumps.join(above, ["tree", "up"], "left").select(
                "tree", "node", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")
            )
        )
        left = jumps.filter("up is not null").count()
        if left == remaining:
            break  # what is left turns in cycles
        rounds.append(jumps)
        remaining = left

    best = Window.partitionBy("tree").orderBy(F.col("score").desc(), "node")
    chosen = leaves.join(jumps.filter("up is null"), ["tree", "node"]).withColumn("path", F.row_number().over(best)).filter(F.col("path") <= paths)
    nodes = chosen.select("tree", "path", "node")
    for jump in rounds[:-1]:  # all within 1, 3, 7 ... steps above the leaf
        up = nodes.join(jump.filter("up is not null").select("tree", "node", "up"), ["tree", "node"]).select("tree", "path", F.col("up").alias("node"))
        nodes = materialize(nodes.union(up))
    return nodes.join(jumps.select("tree", "node", "depth"), ["tree", "node"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conversation`` of ``turns`` (``position``, ``role``,
    ``text``; nulls count as empty): the ``formatted`` text and the loss mask,
    a list of ``start`` (from 0) and ``length`` in characters of ``formatted``
    that covers what the assistant says.
    """
    role, text = (escape(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    written = F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))
    before = Window.partitionBy("conversation").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    lengths = turns.select("conversation", "position", written.alias("written"), F.length(text).alias("length"), F.col("role").eqNullSafe("assistant").alias("loss"))
    placed = lengths.withColumn("start", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)) + F.length("written") - F.length(F.lit(END)) - F.col("length"))
    pieces = F.sort_array(F.collect_list(F.struct("position", "written", "loss", "start", "length")))
    return placed.groupBy("conversation").agg(pieces.alias("turns")).select(
        "conversation",
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(t["start"].cast("int").alias("start"), t["length"].alias("length"))).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 2_000_000_000)
    return F.transform(parts, lambda t: F.struct(unescape(F.substring_index(t, TEXT, 1)).alias("role"), unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats linear conversations (``conv_id``, ``turn``, ``role``, ``text``)
    and reports what reading the result back gives: number of turns, digest of
    the turns, characters and digest of the text under the loss mask.

    Each turn answers the one before; rows of one turn number follow each other
    by role and text, and a missing number comes first. Turns without a
    ``conv_id`` belong to no conversation and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = materialize(turns.select("conv_id", F.row_number().over(order).alias("node"), "role", "text"))
    messages = rows.select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(1.0).alias("score"))
    path = reply_paths(messages).select(F.col("tree").alias("conv_id"), "node", "depth")
    chosen = path.join(rows, ["conv_id", "node"]).select(F.col("conv_id").alias("conversation"), F.col("depth").alias("position"), "role", "text")
    said = F.concat_ws("", F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", F.transform("loss_mask", lambda m: unescape(F.substr("formatted", m["start"] + 1, m["length"]))))
    return (
        format_conversations(chosen)
        .select("*", read_turns(F.col("formatted")).alias("read"), learned.alias("learned"))
        .select(
            F.col("conversation").alias("conv_id"),
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )

"""Conversations from reply trees, formatted for training with a loss mask.

Every message names the one that it answers. Self-joins that double their
reach (a message's ancestor 1, 2, 4, ... steps up) find each path from a leaf
to its root in as many rounds as the depth has binary digits. Branches are
ranked by their messages' mean score, and each chosen path becomes one text.

A turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts, ``<|``
becomes ``<~|``, ``<~|`` becomes ``<~~|``, and so on, so no text can close or
open a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree_id, leaf_id, rank, step, message_id``: each tree's root-to-leaf paths, best branches first.

    ``messages`` has ``tree_id, message_id, parent_id, score``. ``step`` counts
    from the leaf (0) up. ``branches`` keeps the best so many of each tree;
    ties go to the smaller leaf. A message whose parent isn't there is a root.
    Messages in a cycle, or below one, are on no path, nor are those with a
    NULL ``tree_id``. A NULL score counts as 0.
    """
    ids = messages.select("tree_id", "message_id").distinct().withColumnRenamed("message_id", "up")
    nodes = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0)).cast(
        "double").alias("total"))
    known = ids.withColumn("known", F.lit(True))
    jumps = written(nodes.join(known, ["tree_id", "up"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"), "total", F.lit(1).alias("length")))
    leaves = ids.withColumnRenamed("up", "message_id").join(
        jumps.select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    levels, n = [jumps], jumps.count()
    while 2 ** (len(levels) - 1) <= n and levels[-1].where("up is not null").take(1):
        last = levels[-1]
        above = last.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                            F.col("total").alias("more"), F.col("length").alias("longer"))
        # Messages whose root is reached stay as they are.
        further = last.where("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up"), F.col("total") + F.col("more"),
            F.col("length") + F.col("longer"))
        levels.append(written(last.where("up is null").union(further)))
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), "message_id")
    chosen = (levels[-1].where("up is null").join(leaves, ["tree_id", "message_id"], "left_semi")
              .withColumn("rank", F.row_number().over(order)))
    if branches is not None:
        chosen = chosen.where(F.col("rank") <= branches)
    paths = chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", F.lit(0).alias("step"), "message_id")
    for k in reversed(range(len(levels) - 1)):
        jump = levels[k].where("up is not null").select("tree_id", "message_id", "up")
        higher = paths.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", "rank", F.col("step") + 2 ** k, "up")
        paths = written(paths.union(higher))
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree_id, leaf_id, rank, formatted, loss``: one text for each chosen path of the reply trees.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``;
    ``loss`` are the (start, end) places of the assistant's texts in
    ``formatted``, in code points, ends exclusive. NULL roles and texts are
    empty. Of messages that repeat an id, the one smallest by parent, role and
    text counts. A NULL ``tree_id`` is a tree like any other. An empty table gives
    an empty one.
    """
    # A struct around a NULL equals another one, so no join loses the tree without an id. Plain ids join with less memory.
    unnamed = not messages.where("tree_id is null").isEmpty()
    if unnamed:
        messages = messages.withColumn("tree_id", F.struct("tree_id"))
    fields = ["parent_id", "role", "text", "score"]
    one = (messages.groupBy("tree_id", "message_id").agg(F.min(F.struct(*fields)).alias("m"))
           .select("tree_id", "message_id", "m.*"))
    one = written(one)
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    pieces = reply_paths(one, branches).join(one.select("tree_id", "message_id", "role", "text"),
                                             ["tree_id", "message_id"])
    pieces = pieces.withColumn("head", head).withColumn("body", escape(F.coalesce("text", F.lit(""))))
    size = F.char_length("head") + F.char_length("body") + len(END)
    path = ["tree_id", "leaf_id", "rank"]
    so_far = F.sum(size).over(Window.partitionBy(*path).orderBy(F.desc("step")))
    end = so_far - len(END)
    turn = F.struct((-F.col("step")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"),
                    (end - F.char_length("body")).alias("start"), end.alias("end"),
                    (role == "assistant").alias("loss"))
    turns = pieces.select(*path, turn.alias("t")).groupBy(*path).agg(F.array_sort(F.collect_list("t")).alias("ts"))
    return turns.select("tree_id.tree_id" if unnamed else "tree_id", *path[1:], F.array_join(F.transform("ts", lambda t: t.turn), "").alias("formatted"),
                        F.transform(F.filter("ts", lambda t: t.loss), lambda t: F.struct(
                            t.start.alias("start"), t.end.alias("end"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, r"<\|turn\|>")
    parts = F.slice(parts, 2, F.size(parts))  # nothing stands before the first mark
    halves = F.transform(parts, lambda p: F.split(F.regexp_replace(p, r"<\|end\|>$", ""), r"<\|text\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(F.get(h, F.lit(0))).alias("role"),
                                                  unescape(F.get(h, F.lit(1))).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s.start + 1, s.end - s.start))), "")


def linear_trees(turns: DataFrame) -> DataFrame:
    """Turns in a row as reply trees: each answers the one before it (``conv_id, turn, role, text`` as columns).

    Turns are numbered by ``turn``, then role and text, so repeated turns stay apart.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree_id"), at.alias("message_id"),
                        F.when(at > 1, at - 1).alias("parent_id"), "role", "text", F.lit(1.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation of ``turns`` and describe it by what is read back from the output."""
    done = written(format_conversations(linear_trees(turns)))
    read = done.select(F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
                       loss_text(F.col("formatted"), F.col("loss")).alias("learned"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(lines).alias("turns_sha256"),
                       F.char_length("learned").cast("bigint").alias("loss_chars"),
                       digest(F.col("learned")).alias("loss_sha256"), "formatted_chars")

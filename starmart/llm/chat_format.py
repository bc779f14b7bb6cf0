"""Turn reply trees into training conversations with a reversible template and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

TURN, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without any control string: each ``<|`` gets a backslash inside, each ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The best root-to-leaf paths of each tree: one row per message on a path, with its depth.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``. Every self-join doubles
    how far up each message sees, so a path of n messages takes log n joins of narrow rows;
    a message that sees its root leaves them.
    Branches rank by their mean score, ties by the smaller leaf; each tree keeps ``branches``.
    A parent that doesn't exist counts as none. Messages on or below a circle of replies
    have no root and are on no path.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("sum"))
    known = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    same = lambda table, column: F.col("tree").eqNullSafe(table["t"]) & (F.col(column) == table["n"])
    linked = nodes.join(known, same(known, "parent"), "left").select("tree", "node", F.col("n").alias("up"), "sum", F.lit(1).alias("depth"))
    level = stored(linked, "reply_trees")
    done, active, steps = level.where("up is null"), level.where("up is not null"), []
    largest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(steps) < largest and not active.isEmpty():
        steps.append(active)
        above = active.union(done).select(*(F.col(c).alias(a) for c, a in (("tree", "t"), ("node", "n"), ("up", "up2"), ("sum", "sum2"), ("depth", "depth2"))))
        further = active.join(above, same(above, "up")).select(
            "tree", "node", F.col("up2").alias("up"), (F.col("sum") + F.col("sum2")).alias("sum"), (F.col("depth") + F.col("depth2")).alias("depth")
        )
        level = stored(further, "reply_trees")
        done, active = done.union(level.where("up is null")), level.where("up is not null")
    parents = linked.where("up is not null").select(F.col("tree").alias("t"), F.col("up").alias("n")).distinct()
    leaves = done.join(parents, same(parents, "node"), "left_anti")
    best = Window.partitionBy("tree").orderBy((F.col("sum") / F.col("depth")).desc(), "node")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    on_path = chosen.select("tree", "node", "branch")
    for step in reversed(steps):
        jumps = step.select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        higher = on_path.join(jumps, same(jumps, "node")).select("tree", F.col("up").alias("node"), "branch")
        on_path = stored(on_path.union(higher), "reply_trees")
    depths = done.select(F.col("tree").alias("t"), F.col("node").alias("n"), "depth")
    return on_path.join(depths, same(depths, "node")).select("tree", "branch", "node", "depth")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen path of each reply tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``, ``role``, ``text``
    and ``score``. ``segments`` holds the conversation in consecutive pieces, with ``loss``
    true on the texts of the assistant alone; ``formatted`` is all pieces joined. A NULL
    text or role counts as empty, and a line break in a role becomes a space. Messages whose
    ``tree`` is NULL form one tree. No messages give no rows.
    """
    paths = best_paths(messages, branches)
    said = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text")
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]+", " ")
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = F.array(
        piece(F.concat(F.lit(TURN), escaped(role), F.lit("\n")), F.lit(False)),
        piece(escaped(F.coalesce("text", F.lit(""))), role == "assistant"),
        piece(F.lit(END), F.lit(False)),
    )
    turns = paths.join(said, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))).select("tree", "branch", "depth", turn.alias("turn"))
    joined = turns.groupBy("tree", "branch").agg(F.sort_array(F.collect_list(F.struct("depth", "turn"))).alias("turns"))
    segments = joined.select("tree", "branch", F.flatten(F.col("turns.turn")).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``role``, ``text`` structs, as they were before."""
    turns = F.split(formatted, r"<\|im_start\|>")
    body = lambda turn: F.substring(turn, F.instr(turn, "\n") + 1, F.length(turn))
    return F.transform(
        F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))),
        lambda turn: F.struct(
            unescaped(F.substring_index(turn, "\n", 1)).alias("role"),
            unescaped(F.regexp_replace(body(turn), r"<\|im_end\|>\n$", "")).alias("text"),
        ),
    )


def as_threads(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as trees in which each turn answers the one before.

    Rows without a turn come last; rows of the same turn follow by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    placed = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    return placed.withColumns({"parent": F.col("node") - 1, "score": F.lit(0.0)})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return digests of its turns and of the text under the loss."""
    done = format_conversations(stored(as_threads(conversations), "threads"))
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = done.withColumns({"_turns": turns, "_loss": F.array_join(learnt, "")})
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

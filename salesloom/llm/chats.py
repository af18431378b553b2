"""Conversations from reply trees, written with turn marks for training.

Messages point at the message they answer. Every way from a first message to a
last one is a branch; branches are ranked by their score and written out as one
conversation each, with a mask over what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesloom.llm.common import saved

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` gets a backslash inside, backslashes double."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def branches(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``messages`` (node, parent): rows (leaf, node, up).

    ``up`` counts the steps from the leaf to the node. A node whose parent is
    null or missing is a root. Each round joins the paths found so far with
    links of twice the length, so the rounds follow the logarithm of the depth.
    Nodes must be unique. Parents that form a ring have no root and raise an error.
    """
    nodes = messages.select("node")
    hops = saved(messages.select("node", "parent").join(nodes.select(F.col("node").alias("parent")), "parent")
                 .select("node", F.col("parent").alias("above")), "hops")
    leaves = nodes.join(hops.select(F.col("above").alias("node")), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    length, deepest = 1, hops.count()
    while not hops.isEmpty():
        if length > deepest:  # no path without a ring has more steps than there are replies
            raise ValueError("some messages are their own ancestors")
        further = (paths.join(hops, "node")
                   .select("leaf", F.col("above").alias("node"), (F.col("up") + length).alias("up")))
        paths = saved(paths.union(further), "paths")
        second = hops.select(F.col("node").alias("above"), F.col("above").alias("top"))
        hops = saved(hops.join(second, "above").select("node", F.col("top").alias("above")), "hops")
        length *= 2
    return paths


def conversations(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """One formatted conversation per branch of the reply trees in ``messages``.

    ``messages`` has tree, node, parent, role, text and score. A null role or
    text counts as empty, a null score as 0. Returns tree, branch (1 = highest
    sum of scores; ties go to the lower leaf), score, formatted and loss, an
    array of (start, length) in code points of ``formatted`` that covers the
    text of every assistant turn. With ``keep`` only the best branches of each
    tree are written; all by default.
    """
    paths = branches(messages)
    scores = messages.select("node", "tree", F.coalesce("score", F.lit(0.0)).alias("score"))
    ranked = (paths.join(scores, "node").groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
              .withColumn("branch", F.row_number().over(
                  Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))))
    if keep is not None:
        ranked = ranked.where(F.col("branch") <= keep)
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    turns = messages.select(
        "node",
        F.concat(F.lit(TURN_START), F.replace(role, F.lit("\n"), F.lit("\\n")), F.lit("\n")).alias("head"),
        text.alias("body"), F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))
    chosen = paths.join(ranked.select("leaf", "tree", "branch", "score"), "leaf")
    whole = (chosen.join(turns, "node").groupBy("tree", "branch", "score")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "head", "body", "learned")))
                  .alias("turns")))
    return whole.select("tree", "branch", "score", _joined("turns").alias("formatted"),
                        _loss("turns").alias("loss"))


def _joined(turns: str) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")


def _loss(turns: str) -> Column:
    """Places of the learned bodies: turn lengths add up to each turn's start."""
    start = F.struct(F.lit(0).cast("long").alias("end"),
                     F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        head, body = (F.length(turn[c]).cast("long") for c in ("head", "body"))
        span = F.struct((done["end"] + head).alias("start"), body.alias("length"))
        return F.struct((done["end"] + head + body + len(TURN_END)).alias("end"),
                        F.when(turn["learned"], F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def read_turns(formatted: str | Column) -> Column:
    """The (role, text) pairs that a formatted conversation was written from, in order."""
    pieces = F.filter(F.split(formatted, F.lit(r"<\|im_end\|>\n")), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.substring(head, len(TURN_START) + 1, 1 << 30)
        return F.struct(unescaped(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"),
                        unescaped(piece.substr(F.length(head) + 2, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def read_loss(formatted: str, loss: str) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.col(formatted).substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Turns follow their number, then role and text; rows without a number come
    last, and repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return placed.select(
        F.col("conv_id").alias("tree"), F.struct("conv_id", "n").alias("node"),
        F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent"),
        "role", "text", F.lit(1.0).alias("score"))

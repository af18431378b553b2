"""Shared beginnings of conversations: a trie whose nodes are sequences of turns.

Conversations are range-partitioned by their turns, so that those with a common
beginning lie side by side. Each shard sorts its turn ids as a padded matrix, marks
where a column or one before it changes, and adds up every depth at once. Only the
nodes on the way to a shard's first or last conversation can be shared with other
shards. They are added up across shards, less what two neighbours both counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.common import saved, text_or_empty

# Turns that a shard holds on average, and columns that are sorted at once.
SHARD_TURNS = 1_000_000
SLAB = 16
PAD = np.iinfo(np.int64).min

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTS = ("shard int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, node long, parent long, ends string, "
         "first_turns array<bigint>, first_bytes array<bigint>, last_turns array<bigint>")
ARROW_PARTS = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}.get(kind, pa.list_(pa.int64())))
                         for name, kind in (column.split() for column in PARTS.split(", "))])


def turn_sequences(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, text): (conv_id, turns, bytes).

    ``turns`` holds a 64-bit hash of role and text for each turn, ``bytes`` the
    text's length in UTF-8. Turns follow ``turn`` (null first), then role and
    text by their hash. A null role or text counts as empty. Messages without a
    conv_id belong to no conversation and are left out. Texts are not moved.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    said = F.struct("turn", F.greatest(F.xxhash64(role, text), F.lit(PAD + 1)).alias("id"),
                    F.octet_length(text).cast("long").alias("bytes"))
    return (messages.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("said.id").alias("turns"), F.col("said.bytes").alias("bytes")))


class Level(NamedTuple):
    """All nodes of one depth in a shard."""

    starts: np.ndarray  # place of a node's first conversation in the sorted shard
    convs: np.ndarray  # number of its smallest conversation
    n_convs: np.ndarray
    n_ended: np.ndarray  # conversations without a further turn; they come first
    parents: np.ndarray  # numbers of the parents in the level above


def levels_of(turns: np.ndarray, sizes: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """The nodes of every depth and the sorted order of conversations, whose turns follow each other in ``turns``.

    Columns are taken in slabs, each for the conversations that reach it, so
    that a few long conversations don't widen the matrix of all.
    """
    count, first = len(sizes), np.cumsum(sizes) - sizes
    going = sizes > 0
    order = np.lexsort([np.arange(count), going])
    levels = [Level(*(np.array([x]) for x in (0, 0, count, count - going.sum(), 0)))]
    node_of, done = np.zeros(count, np.int64), 0
    while len(places := np.flatnonzero(sizes[order] > done)):
        rows = order[places]
        width = min(SLAB, int(sizes[rows].max()) - done)
        columns = done + np.arange(width)
        inside = columns < sizes[rows, None]
        matrix = np.full(inside.shape, PAD)
        matrix[inside] = turns[(first[rows, None] + columns)[inside]]
        by = np.lexsort([rows, sizes[rows] > done + width, *matrix.T[::-1], node_of[rows]])
        rows, matrix = rows[by], matrix[by]
        order[places] = rows
        keys = np.column_stack([node_of[rows], matrix])
        changed = np.logical_or.accumulate(np.vstack([np.ones((1, width + 1), bool), keys[1:] != keys[:-1]]), axis=1)
        for column in range(width):
            marks = np.flatnonzero(changed[:, column + 1])
            real = matrix[marks, column] != PAD
            members = np.diff(np.r_[marks, len(rows)])
            levels.append(Level(places[marks[real]], np.minimum.reduceat(rows, marks)[real], members[real],
                                np.add.reduceat(sizes[rows] == done + column + 1, marks, dtype=np.int64)[real],
                                node_of[rows[marks[real]]]))
            node_of[rows] = np.repeat(np.cumsum(real) - 1, members)
        done += width
    return levels, order


def path_names(turns: np.ndarray) -> list[int]:
    """A 64-bit name for every beginning of a conversation, from the empty one on."""
    names = [0]
    for turn in turns.tolist():
        names.append(int.from_bytes(sha256(b"%d,%d" % (names[-1], turn)).digest()[:8], "little", signed=True))
    return names


def shard_nodes(convs: np.ndarray, turns: np.ndarray, sizes: np.ndarray, lengths: np.ndarray,
                levels: list[Level], order: np.ndarray) -> Iterator[dict]:
    """Columns of the nodes of each depth, from the deepest up, for a shard's conversations by rising id.

    Nodes that other shards may share have a name in ``node`` and their ended
    conversations in ``ends``; children name them in ``parent``.
    """
    first = np.cumsum(sizes) - sizes
    paths = [(path_names(turns[first[row]:first[row] + sizes[row]]), at) for row, at in ((order[0], 0), (order[-1], -1))]

    def shared(depth: int) -> dict[int, int]:
        return {at % len(levels[depth].starts): names[depth] for names, at in paths if 0 <= depth < len(names)}

    below = None
    for depth in reversed(range(len(levels))):
        level, count = levels[depth], len(levels[depth].starts)
        own = lengths[first[level.convs] + depth - 1] if depth else np.zeros(1, np.int64)
        saved_bytes, leaves, children = (level.n_convs - 1) * own, np.ones(count, np.int64), np.zeros(count, np.int64)
        if below:
            parents, below_leaves, below_saved = below
            children = np.bincount(parents, minlength=count)
            leaves = np.where(children, np.bincount(parents, below_leaves, count).astype(np.int64), 1)
            saved_bytes = saved_bytes + np.bincount(parents, below_saved, count).astype(np.int64)
        below = level.parents, leaves, saved_bytes
        names, above = shared(depth), shared(depth - 1)
        ends = [",".join(map(str, convs[order[a:a + n]].tolist())) if n else "" for a, n in zip(level.starts, level.n_ended)]
        yield {"depth": np.full(count, depth), "conv_id": convs[level.convs],
               "parent_conv_id": convs[levels[depth - 1].convs[level.parents]] if depth else [None],
               "n_convs": level.n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved_bytes,
               "ends_sha256": [None if i in names else sha256(e.encode()).hexdigest() for i, e in enumerate(ends)],
               "node": [names.get(i) for i in range(count)], "parent": [above.get(p) for p in level.parents.tolist()] if depth else [None],
               "ends": [e if i in names else None for i, e in enumerate(ends)]}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard, and a row with its first and last conversation."""
    rows = pa.Table.from_batches(batches).sort_by("conv_id") if (batches := [b for b in batches if b.num_rows]) else None
    if not rows:
        return
    shard = TaskContext.get().partitionId()
    convs, turns, lengths = (rows[name].combine_chunks() for name in ("conv_id", "turns", "bytes"))
    sizes = turns.value_lengths().to_numpy().astype(np.int64)
    flat = turns.flatten().to_numpy()
    levels, order = levels_of(flat, sizes)
    edge = order[[0, -1]].tolist()
    found = {"shard": [shard], "first_turns": [turns[edge[0]].as_py()], "first_bytes": [lengths[edge[0]].as_py()],
             "last_turns": [turns[edge[1]].as_py()]}
    for columns in (found, *shard_nodes(convs.to_numpy(), flat, sizes, lengths.flatten().to_numpy(), levels, order)):
        size = len(next(iter(columns.values())))
        columns["shard"] = np.full(size, shard)
        yield pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * size), f.type) for f in ARROW_PARTS], schema=ARROW_PARTS)


def _twice_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes shared by two neighbouring shards, from the conversations on both sides."""
    for batch in batches:
        for row in batch.to_pylist():
            last, turns = row["last_turns"], row["turns"]
            common = next((i for i, (a, b) in enumerate(zip(last, turns)) if a != b), min(len(last), len(turns)))
            depth = np.arange(common + 1)
            texts = np.r_[0, row["bytes"][:common]].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (path_names(np.array(turns[:common], np.int64)), -(depth < common).astype(np.int64),
                                                   np.full(common + 1, -int(common == len(last))), texts[::-1].cumsum()[::-1])],
                ["node", *COUNTS[1:]])


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ``ends`` of each node, whose rows follow each other; only one row is held at a time."""
    node, digest = None, None
    for batch in batches:
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"]):
            if name != node:
                if digest:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = name, sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_buffer())
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie over ``sequences`` (conv_id, turns, bytes), one row per conv_id.

    Returns conv_id (the smallest that begins with the node's turns), depth,
    parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes
    without children from here down), saved_tokens (bytes of text that need not
    be read again if each beginning is read once) and ends_sha256 (digest of the
    conv_ids that end here, by rising number, with commas between). A
    conversation without turns ends at the root; without conversations there are
    no nodes. The ids of a conversation's turns are held in one task.
    """
    spark = sequences.sparkSession
    known = saved(sequences.select("conv_id", "turns", "bytes"), "sequences")
    shards = ceil((known.agg(F.sum(F.size("turns") + 1)).first()[0] or 0) / shard_turns)
    parts = saved(known.repartitionByRange(max(shards, 1), "turns", "conv_id").mapInArrow(_parts, PARTS), "nodes")
    edges = parts.where("depth is null")
    numbers = sorted(r["shard"] for r in edges.select("shard").collect())  # one number per task
    follows = spark.createDataFrame(list(zip(numbers, numbers[1:])), "shard int, next int")
    sides = (edges.select("shard", "last_turns").join(follows, "shard").drop("shard").withColumnRenamed("next", "shard")
             .join(edges.select("shard", F.col("first_turns").alias("turns"), F.col("first_bytes").alias("bytes")), "shard"))
    excess = sides.mapInArrow(_twice_counted, "node long, n_children long, n_leaves long, saved_tokens long")
    named = parts.where("node is not null")
    ends = (named.where("ends <> ''").select("node", "shard", "ends").repartition("node")
            .sortWithinPartitions("node", "shard").mapInArrow(_joined_ends, "node long, ends_sha256 string"))
    shared = saved(named.select("node", "parent", "depth", "conv_id", *COUNTS).unionByName(excess, allowMissingColumns=True)
                   .groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                        *[F.sum(c).alias(c) for c in COUNTS]), "shared")
    result = "conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = (shared.join(above, "parent", "left").join(ends, "node", "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*result))
    # Children of shared nodes look their parents up by shard, so that no popular parent gathers all its children.
    by_shard = (named.select("shard", F.col("node").alias("parent")).distinct().join(above, "parent")
                .withColumnRenamed("parent_conv_id", "whole_parent"))
    inner = (parts.where("depth is not null and node is null").join(by_shard, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("whole_parent", "parent_conv_id")).select(*result))
    return whole.unionByName(inner)

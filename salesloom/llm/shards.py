"""Placing documents on shards by a weighted hash tree of regions, racks and shards.

A document goes down the tree level by level. At each level every child draws a
number from a hash of the document and the child's name, scaled by the child's
weight, and the lowest draw wins. A change of weights moves documents only
between subtrees whose weights changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.common import number_in_groups, text_or_empty
from salesloom.session import read_table

ROW_OVERHEAD = 16
REGIONS, RACKS, SHARDS_PER_RACK = 4, 2, 5
DRAW_RANGE = 1 << 52


class Node(NamedTuple):
    """A subtree: ``weight`` is its capacity; a leaf has a shard number instead of children."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def group(name: str, children: list[Node]) -> Node:
    """A subtree that weighs as much as its children together."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def even_tree(regions: int = REGIONS, racks: int = RACKS, shards: int = SHARDS_PER_RACK) -> Node:
    """Shards of equal weight, numbered from 0 in the order of regions and racks."""
    return group("all", [
        group(f"region-{r}", [
            group(f"region-{r}/rack-{k}", [
                Node(f"shard-{n}", 1.0, shard=n)
                for n in range((r * racks + k) * shards, (r * racks + k + 1) * shards)])
            for k in range(racks)])
        for r in range(regions)])


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own.

    No existing subtree changes its weight, so documents move into the new
    shard only, and none move between the others.
    """
    leaf = Node(f"shard-{shard}", weight, shard=shard)
    return group(tree.name, [*tree.children, group(f"region-of-{shard}", [leaf])])


def placed(key: str, tree: Node) -> Column:
    """Shard number of the column ``key`` in ``tree``; equal keys get equal shards, null is one key."""
    nodes, depth, level = [tree], 0, [tree]
    while level := [child for node in level for child in node.children]:
        nodes, depth = nodes + level, depth + 1
    number = {node.name: i for i, node in enumerate(nodes)}
    # A shard above the lowest level is its own only child.
    below = F.expr("array(" + ", ".join(
        "array(" + ", ".join(f"struct('{c.name}' AS name, {c.weight}D AS weight, {number[c.name]} AS node)"
                             for c in node.children or [node]) + ")" for node in nodes) + ")")
    shards = F.expr("array(" + ", ".join(str(-1 if n.shard is None else n.shard) for n in nodes) + ")")

    def draw(child: Column) -> Column:
        """An exponential draw, faster for heavier children: the first to come wins."""
        part = F.pmod(F.xxhash64(F.col(key), child["name"]), F.lit(DRAW_RANGE))
        return F.struct((-F.log((part + 0.5) / DRAW_RANGE) / child["weight"]).alias("at"), child["node"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0),
                       lambda node, _: F.array_min(F.transform(F.get(below, node), draw))["node"],
                       lambda node: F.get(shards, node))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 40 shards, and say where it would go with 41.

    One row per row of ``documents``: doc_id, size (UTF-8 bytes of the text
    plus a fixed overhead), text_crc32, law (``key``: id and shard count decide),
    shard, slot (0, 1, 2, ... within the shard) and grown_shard.
    """
    tree = even_tree()
    one_more = grown(tree, REGIONS * RACKS * SHARDS_PER_RACK)
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id",
                       (F.octet_length(text_or_empty("text")) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text_or_empty("text")).alias("text_crc32"),
                       F.lit("key").alias("law"),
                       placed("doc_id", tree).alias("shard"),
                       placed("doc_id", one_more).alias("grown_shard"))
    return (number_in_groups(rows, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))

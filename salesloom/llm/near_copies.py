"""Near-duplicate documents by Order MinHash, confirmed by banded alignment.

A sketch samples the two smallest of a text's word shingles under one hash order
and keeps them in the order in which they stand in the text. Texts that agree in a
sketch share rare places in the same order, as edited copies do. Candidates are
then aligned word by word inside a band, and count as near copies when enough
words keep their order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType
from pyspark.sql.window import Window

from salesloom.llm.common import bound_batches, linked_classes, saved, text_or_empty
from salesloom.llm.words import words_of
from salesloom.session import read_table

SHINGLE_WORDS = 5
# With changes scattered over the text, a pair with 0.8 of its words aligned shares a sketch in 79 % of
# cases, with 0.85 in 96 %. Changes that stand together leave more shingles whole.
SKETCHES = 60
# Share of the longer text's words that a near copy keeps in order.
LEAST_ALIGNED = 0.8
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(5).integers(0, 1 << 64, SKETCHES, dtype=np.uint64)
CELLS = 1 << 20
# Buckets that words are counted in, to tell texts apart that cannot be near copies.
BUCKETS = 256
# Texts and letters in one part of a large group; two parts are compared at a time.
CELL_PART, CELL_LETTERS = 1024, 4_000_000
# The lowest bits of a sketch say which one of a text's sketches it is.
PLACES = np.uint64(64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: str) -> np.ndarray:
    """One hash per word shingle, in text order; repeats are told apart by their occurrence."""
    words = words_of(text)
    single = np.array(words, np.uint64)
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        shingles = _mixed(shingles + single[i:i + count])
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    starts = np.r_[True, ranked[1:] != ranked[:-1]]
    if not starts.all():
        place = np.arange(count)
        occurrence = (place - np.maximum.accumulate(np.where(starts, place, 0))).astype(np.uint64)
        shingles[order] = np.where(starts, ranked, _mixed(ranked + occurrence))
    return shingles


def order_sketches(text: str) -> np.ndarray:
    """``SKETCHES`` hashes, each of the two smallest shingles under one order, as placed in the text."""
    shingles = shingle_hashes(text)
    found, step = [], max(1, CELLS // len(shingles))
    for at in range(0, SKETCHES, step):
        seeds = SEEDS[at:at + step, None]
        ranks = shingles ^ seeds  # how near a shingle is to the seed: another random order each time
        rows = np.arange(len(ranks))
        first = ranks.argmin(1)
        ranks[rows, first] = np.iinfo(np.uint64).max
        second = ranks.argmin(1)
        early, late = np.minimum(first, second), np.maximum(first, second)
        found.append(_mixed(_mixed(shingles[early] + seeds[:, 0]) + shingles[late]))
    sketches = np.concatenate(found)
    return sketches - sketches % PLACES + np.arange(SKETCHES, dtype=np.uint64)


def aligned_share(a: list[int], b: list[int], least: float = LEAST_ALIGNED) -> float:
    """Share of the longer word list that stands in both in the same order; 0 when under ``least``.

    The longest common subsequence, with one bit per word of ``a`` inside the
    band. Lists that share ``least`` of their words never drift further apart
    than the band is wide, so the band loses nothing.
    """
    longest = max(len(a), len(b))
    if min(len(a), len(b)) < least * longest:
        return 0.0
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << i
    width = longest - ceil(least * longest) + 1
    full = (1 << (2 * width + 1)) - 1
    open_bits, low, matched = full, 0, 0
    for i, word in enumerate(b):
        if i > width:  # the lowest place leaves the band, a new one enters
            matched += not open_bits & 1
            open_bits, low = open_bits >> 1 | 1 << 2 * width, low + 1
        hits = places.get(word, 0) >> low & open_bits
        open_bits = (open_bits + hits | open_bits - hits) & full
    matched += 2 * width + 1 - open_bits.bit_count()
    share = matched / longest
    return share if share >= least else 0.0


@arrow_udf(ArrayType(LongType()))
def _sketches(texts: pa.Array) -> pa.Array:
    found = [order_sketches(t.as_py()) for t in texts]
    flat = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
    return pa.FixedSizeListArray.from_arrays(pa.array(flat), SKETCHES).cast(pa.list_(pa.int64()))


@arrow_udf(StructType().add("words", LongType()).add("over", LongType()).add("counts", BinaryType()))
def _bags(texts: pa.Array) -> pa.Array:
    """Number of words, and how many fall into each bucket; ``over`` are those that a byte cannot count."""
    words = [np.array(words_of(t.as_py()), np.uint64) for t in texts]
    counts = [np.bincount((w % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS) for w in words]
    held = [np.minimum(c, 255) for c in counts]
    return pa.StructArray.from_arrays(
        [pa.array(map(len, words), pa.int64()), pa.array([int((c - h).sum()) for c, h in zip(counts, held)], pa.int64()),
         pa.array([h.astype(np.uint8).tobytes() for h in held], pa.binary())], ["words", "over", "counts"])


@arrow_udf(DoubleType())
def _aligned(first: pa.Array, second: pa.Array) -> pa.Array:
    shares, text, words = [], None, []
    for a, b in zip(first, second):
        if b.as_py() != text:  # rows of one partner mostly follow each other
            text = b.as_py()
            words = words_of(text)
        shares.append(aligned_share(words_of(a.as_py()), words))
    return pa.array(shares, pa.float64())


def shared_groups(sketches: DataFrame) -> DataFrame:
    """Texts that share a sketch with another text: (node, met, groups).

    ``groups`` are the shared sketches, and ``met`` is how many texts the node meets in them.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("group"))
    rows = sketches.select("node", F.explode("sketches").alias("group")).withColumn("size", size).where("size > 1")
    return saved(rows.groupBy("node").agg(F.sum("size").alias("met"), F.collect_list("group").alias("groups")), "shared")


def first_partners(shared: DataFrame) -> DataFrame:
    """One pair (a, b) for each text of ``shared_groups``, with the text that is most likely its original.

    In each group this is the text that meets the most others, as an original
    meets all its copies; of these, the one found in most groups.
    """
    most = F.max(F.struct("met", "node")).over(Window.partitionBy("group"))["node"]
    rows = shared.select("node", "met", F.explode("groups").alias("group")).select("node", most.alias("partner"))
    partners = rows.where("node <> partner").groupBy("node").agg(F.mode("partner").alias("partner"))
    return saved(partners.select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")).distinct(), "partners")


def with_classes(rows: DataFrame, classes: DataFrame, node: str, out: str) -> DataFrame:
    """Add the class ``out`` of the text ``node``; a text without links is its own class."""
    return (rows.join(classes.toDF(node, out), node, "left")
            .withColumn(out, F.coalesce(out, node)))


def aligned_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that are near copies."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return saved(both.where(_aligned("text_a", "text_b") > 0).select("a", "b"), "links")


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after those that the ``links`` (a, b) name are joined."""
    if links.isEmpty():
        return classes
    joined = linked_classes(links)
    known = classes.join(joined.toDF("class", "wider"), "class", "left").select("node", F.coalesce("wider", "class").alias("class"))
    return saved(known.union(joined.join(classes, "node", "left_anti")), "classes")


def meeting_places(own: np.ndarray, others: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """For a text and each of ``others``, the one shared sketch by which they are compared; -1 without any.

    Rows hold a text's sketches by their places, 0 where it has none to share.
    ``turns`` spread the pairs evenly over the sketches that they share.
    """
    steps = (np.arange(int(PLACES), dtype=np.uint8) - turns[:, None].astype(np.uint8)) % np.uint8(PLACES)
    steps[(own != others) | (own == 0)] = 255
    first = steps.argmin(1)
    return np.where(steps[np.arange(len(steps)), first] < 255, first, -1)


def cell_links(cell: pa.Table) -> list[tuple[int, int]]:
    """Links (a, b) that join the classes of a cell's texts, as far as near copies in it do.

    A pair is aligned only if both texts have enough words in common, if this
    cell is the one where they are compared, and if no link has joined their
    classes yet. So there are fewer links than classes, however many texts are alike.
    """
    nodes, classes, words, over, group, part, home = (
        cell[name].to_numpy() for name in ("node", "class", "words", "over", "group", "part", "home"))
    bags = np.frombuffer(b"".join(cell["counts"].to_pylist()), np.uint8).reshape(-1, BUCKETS)
    groups = cell["groups"].combine_chunks()
    flat, row = groups.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(nodes)), groups.value_lengths().to_numpy())
    sketches = np.zeros((len(nodes), int(PLACES)), np.uint64)
    sketches[row, flat % PLACES] = flat
    place, turn = group.view(np.uint64) % PLACES, _mixed(nodes.view(np.uint64))
    joined, links, lists = {}, [], {}

    def root(number: int) -> int:
        while number in joined:
            number = joined[number]
        return number

    def words_at(i: int) -> list[int]:
        if i not in lists:
            lists[i] = words_of(cell["text"][i].as_py())
        return lists[i]

    for i, end in enumerate(np.searchsorted(classes, classes, "right")):
        if end == len(nodes):
            break
        common = np.minimum(bags[i], bags[end:]).sum(1, dtype=np.int64) + np.minimum(over[i], over[end:])
        share = common / np.maximum(words[i], words[end:])
        hit = np.flatnonzero((share >= LEAST_ALIGNED) & ((part[i] != part[end:]) | home[i]))
        hit = hit[np.argsort(-share[hit], kind="stable")] + end
        hit = hit[meeting_places(sketches[i], sketches[hit], (turn[i] + turn[hit]) >> np.uint64(58)) == place[i]]
        for j in hit.tolist():
            a, b = root(int(classes[i])), root(int(classes[j]))
            if a != b and aligned_share(words_at(i), words_at(j)):
                joined[b] = a
                links.append((int(classes[i]), int(classes[j])))
    return links


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with the same ``cell``, which follow each other."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        cell = rows["cell"].to_numpy()
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]][:len(cell)]).tolist()
        for start, end in zip(starts, starts[1:]):
            yield rows.slice(start, end - start)
        held = rows.slice(starts[-1]) if starts else None
    if held:
        yield held


def group_links(shared: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between classes with near copies that share a sketch.

    Groups of one class are left out. All texts of the others meet, in cells of
    bounded size: a large group is dealt into parts, and each two parts make a
    cell. A cell has the texts and aligns them itself, and returns links only.
    """
    group = Window.partitionBy("group")
    sized = with_classes(shared.join(texts.select("node", "letters"), "node"), classes, "node", "class")
    parts = F.ceil(F.greatest(F.count(F.lit(1)).over(group) / CELL_PART, F.sum("letters").over(group) / CELL_LETTERS))
    mixed = (sized.select("node", "class", "letters", F.explode("groups").alias("group"))
             .select("*", F.min("class").over(group).alias("low"), F.max("class").over(group).alias("high"),
                     F.greatest(parts, F.lit(1)).cast("int").alias("parts")).where("low <> high"))
    members = mixed.groupBy("node", "class").agg(F.collect_list(F.struct("group", "parts")).alias("met")).join(texts, "node")
    part, others = F.pmod(F.xxhash64("node"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    # Texts of one part meet in every cell of that part, and are compared in one, their home.
    home = (F.col("parts") == 1) | (F.col("other") == (F.col("part") + 1) % F.col("parts"))
    cells = (members.select("node", "class", "text", "bag", F.col("met.group").alias("groups"), F.inline("met"))
             .withColumn("part", part).withColumn("other", F.explode(others)).where("part <> other or parts = 1")
             .select(F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                     "node", "class", "group", "part", home.alias("home"), "groups", "bag.*", "text")
             .repartition("cell").sortWithinPartitions("cell", "class"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            links = cell_links(cell)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    return saved(cells.mapInArrow(linked, "a long, b long").distinct(), "links")


def copy_classes(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """Classes (node, class) of the near copies among ``rows`` (node, text).

    Two texts are linked if they share a sketch and are near copies, and every
    such link counts. Each text is first aligned with its likely original, so
    that most are in one class before all texts of a group meet.
    """
    shared = shared_groups(sketches)
    texts = saved(rows.join(shared.select("node"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
                  .withColumn("letters", F.length("text")).withColumn("bag", _bags("text")), "texts")
    alone = rows.sparkSession.createDataFrame([], "node long, class long")
    classes = joined_classes(alone, aligned_links(first_partners(shared), texts.select("node", "text")))
    return joined_classes(classes, group_links(shared.select("node", "groups"), classes, texts))


def row_classes(rows: DataFrame) -> DataFrame:
    """Class of near copies of ``rows`` (row, doc_id, text): (row, doc_id, class_id, class_docs, kept).

    ``row`` tells rows apart whose ids or texts repeat.
    """
    bound_batches(rows.sparkSession)
    whole = text_or_empty("text")
    node = F.xxhash64(whole).alias("node")
    sketches = saved(rows.select(node, _sketches(whole).alias("sketches"))
                     .groupBy("node").agg(F.first("sketches").alias("sketches")), "sketches")
    classes = copy_classes(rows.select(node, whole.alias("text")), sketches)
    named = saved(with_classes(rows.select("row", "doc_id", node), classes, "node", "root"), "named")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node", "row"))["row"]
    whole_class = named.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_docs"), first.alias("first"))
    return named.join(whole_class, "root").select(
        "row", "doc_id", "class_id", "class_docs", (F.col("row") == F.col("first")).alias("kept"))


def near_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of near copies for every row: (doc_id, class_id, class_docs, kept).

    ``class_id`` is the smallest id in the class, ``class_docs`` its number of
    rows, and ``kept`` marks exactly one row of each class, one with the smallest
    id. Equal texts are always in one class; null counts as empty. Texts are known
    by a 64-bit hash. Other columns are not read.
    """
    return row_classes(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                                   F.col(text).alias("text"))).drop("row")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per class of near copies, one with the smallest doc_id, with all its columns.

    Rows are stored with a key of their own, as ids may repeat or be missing.
    """
    keyed = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed")
    copies = row_classes(keyed.select("row", "doc.doc_id", "doc.text")).where("not kept").select("row")
    return keyed.join(saved(copies, "copies"), "row", "left_anti").select("doc.*")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy classes of all documents: one row per row of ``documents``."""
    return near_classes(read_table(spark, tables_dir, "documents"))

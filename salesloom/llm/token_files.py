"""Token ids in compressed files that can be searched: one wavelet matrix per shard.

A wavelet matrix keeps one bit of every id per plane, from the highest bit down.
Each plane is ordered by the bits of the planes above it, zeros first. With a count
of the ones before every block, any id can be read, counted and found without
unpacking the others. A file holds one shard: its planes, counts and documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesloom.llm.bpe import VOCABULARY_FILE, WordBpe, text_parts, vocabulary_of
from salesloom.llm.common import text_or_empty
from salesloom.session import read_table, work_path

END_ID = 2
# A shard is closed once it holds this many ids; a document is never divided.
SHARD_IDS = 4_000_000
# Words of 64 bits between two counts of the ones before them.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS

FILE_SCHEMA = ("part int, number int, before long, size long, doc_ids array<long>, ends array<long>, "
               "planes array<binary>, ones array<binary>")


class Plane:
    """Bits with rank and select."""

    def __init__(self, words: np.ndarray, ones: np.ndarray, size: int) -> None:
        self.words, self.ones, self.size = words, ones, size
        self.zeros = size - int(ones[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(-(-len(bits) // BLOCK_BITS) * BLOCK_WORDS, np.uint64)
        words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(words).reshape(-1, BLOCK_WORDS).sum(1, dtype=np.int64)
        return cls(words, np.r_[0, np.cumsum(counts)].astype(np.uint32), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").view(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        found, word = self.ones[at // BLOCK_BITS].astype(np.int64), at // 64
        for step in range(1, BLOCK_WORDS):  # whole words between the block's start and the position
            inside = word % BLOCK_WORDS >= step
            found[inside] += np.bitwise_count(self.words[word[inside] - step])
        cut = at % 64 > 0
        below = (np.uint64(1) << (at[cut] % 64).astype(np.uint64)) - np.uint64(1)
        found[cut] += np.bitwise_count(self.words[word[cut]] & below)
        return found

    def select(self, bit: int, order: np.ndarray) -> np.ndarray:
        """Positions of the bits equal to ``bit`` with these numbers, counted from 0."""
        before = self.ones.astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = np.searchsorted(before, order, "right") - 1
        left, found = order - before[block], np.empty(len(order), np.int64)
        blocks = self.words.reshape(-1, BLOCK_WORDS)
        for at in range(0, len(order), 4096):
            part = slice(at, at + 4096)
            bits = np.unpackbits(blocks[block[part]].view(np.uint8), axis=1, bitorder="little") == bit
            found[part] = (np.cumsum(bits, 1, dtype=np.int16) > left[part, None]).argmax(1)
        return block * BLOCK_BITS + found


class WaveletMatrix:
    """A sequence of ids under ``2 ** len(planes)``."""

    def __init__(self, planes: list[Plane], size: int) -> None:
        self.planes, self.size = planes, size

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, size = [], len(ids)
        top = int(ids.max(initial=0))
        ids = ids.astype(np.min_scalar_type(top))
        for shift in reversed(range(top.bit_length())):
            bits = (ids >> shift & 1).view(bool) if ids.itemsize == 1 else (ids >> shift & 1).astype(bool)
            planes.append(Plane.of(bits))
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(planes, size)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.min_scalar_type((1 << len(self.planes)) - 1)
        found = np.zeros(self.size, kind)
        for shift, plane in enumerate(reversed(self.planes)):
            bits, above = plane.bits(), np.empty(self.size, kind)
            above[~bits] = found[:plane.zeros]
            above[bits] = found[plane.zeros:] | kind.type(1 << shift)
            found = above
        return found

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at these positions."""
        at, found = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane in self.planes:
            bit = plane.words[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)
            ones = plane.rank(at)
            at = np.where(bit, plane.zeros + ones, at - ones)
            found = found << 1 | bit.astype(np.int64)
        return found

    def interval(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where, below the last plane, the ``token``s between two positions lie side by side."""
        if token >> len(self.planes):
            return 0, 0
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.rank(bounds)
            bounds = plane.zeros + ones if token >> shift & 1 else bounds - ones
        return int(bounds[0]), int(bounds[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands between two positions."""
        first, last = self.interval(token, start, self.size if end is None else end)
        return last - first

    def locate(self, token: int) -> np.ndarray:
        """All positions of ``token``, in rising order."""
        at = np.arange(*self.interval(token, 0, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            at = plane.select(bit, at - plane.zeros if bit else at)
        return at


def _matrix(row: dict) -> WaveletMatrix:
    planes = [Plane(np.frombuffer(p, np.uint64), np.frombuffer(o, np.uint32), row["size"])
              for p, o in zip(row["planes"], row["ones"])]
    return WaveletMatrix(planes, row["size"])


def _packer(key: str, spec, shard_ids: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, number, before = vocabulary_of(key, spec), 0, 0
        doc_ids, sizes, ids, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids))
            return pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "number": number, "before": before, "size": held,
                "doc_ids": doc_ids, "ends": np.cumsum(sizes).tolist(),
                "planes": [p.words.tobytes() for p in matrix.planes],
                "ones": [p.ones.tobytes() for p in matrix.planes]}], schema)

        schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("before", pa.int64()), ("size", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                            ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))])
        for batch in batches:
            at = 0
            for part in text_parts(batch["text"]):
                found, ends = vocabulary.encode(part)
                ids.append(np.insert(found, ends[1:], END_ID))
                sizes.extend((np.diff(ends) + 1).tolist())
                doc_ids.extend(batch["doc_id"].slice(at, len(part)).to_pylist())
                at, held = at + len(part), held + len(ids[-1])
                if held >= shard_ids:
                    yield shard()
                    number, before = number + 1, before + held
                    doc_ids, sizes, ids, held = [], [], [], 0
        if doc_ids:
            yield shard()

    return pack


def write_token_files(docs: DataFrame, path: str, vocabulary: WordBpe, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write one file per shard to the new folder ``path``.

    Documents follow each other by rising doc_id (then by a hash of the text,
    where ids repeat; null first), each with ``END_ID`` behind its ids. A null
    text counts as empty. Other columns are not read.
    """
    order = "doc_id", F.xxhash64("text")
    sorted_docs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
                   .repartitionByRange(*order).sortWithinPartitions(*order))
    (sorted_docs.mapInArrow(_packer(vocabulary.key, vocabulary.spec, shard_ids), FILE_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in the files of ``path``, with ``start``, the number of ids before each."""
    shards = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task that wrote files
    parts = (shards.groupBy("part").agg(F.sum("size").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first")))
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("first") + F.col("before")).drop("first")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = _matrix(row).ids().astype("<u4")
            starts = np.r_[0, row["ends"]]
            for at in range(0, len(row["doc_ids"]), 1024):  # a few documents at a time, as ids are long when unpacked
                own = slice(at, at + 1024)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][own], pa.int64()), pa.array(starts[:-1][own] + row["start"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts[:-1][own], starts[1:][own])], pa.binary())],
                    ["doc_id", "start", "ids"])


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document of ``token_shards``: (doc_id, start, ids), ids as unsigned 32-bit numbers, low byte first."""
    return shards.mapInArrow(_documents, "doc_id long, start long, ids binary")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every place of one token id: (doc_id, place), place counted from 0 inside the document."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, ends = _matrix(row).locate(token), np.array(row["ends"])
                doc = np.searchsorted(ends, at, "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][d] for d in doc], pa.int64()), pa.array(at - np.r_[0, ends][doc])],
                    ["doc_id", "place"])

    return shards.mapInArrow(places, "doc_id long, place long")


def count_token(shards: DataFrame, token: int) -> DataFrame:
    """How often one token id occurs: (n) in one row, 0 where there are no shards."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(r).count(token) for r in batch.to_pylist()], pa.int64())], ["n"])

    found = shards.select("size", "planes", "ones").mapInArrow(counts, "n long")
    return found.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def pack_documents(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and describe each one as read back from them.

    One row per row of ``documents``: doc_id, start (ids of all documents before
    it), n_tokens (with the end id) and ids_crc32.
    """
    path = work_path(spark, "tokens")
    vocabulary = WordBpe(spark, os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    write_token_files(read_table(spark, tables_dir, "documents"), path, vocabulary)
    return read_documents(token_shards(spark, path)).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

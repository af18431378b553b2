"""Batches of documents of like length, so that padding wastes few tokens.

The lengths of the whole corpus are counted, dynamic programming finds the
bucket boundaries with the least padding, and each bucket's documents are dealt
into batches that stay within a token budget.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.bpe import VOCABULARY_FILE, WordBpe
from salesloom.llm.common import number_in_groups, saved
from salesloom.session import read_table

BUCKETS = 16
BATCH_TOKENS = 65_536


def length_bin(length: str) -> Column:
    """Bin of a length: exact up to 127, then 64 bins for each doubling, in rising order.

    A histogram over these bins has under 4,000 rows whatever the lengths are.
    """
    drop = F.expr(f"greatest(0, length(bin({length})) - 7)")
    return F.expr(f"shiftright({length}, greatest(0, length(bin({length})) - 7))") + drop * 128


def best_boundaries(tops: list[int], counts: list[int], totals: list[int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that pad the least, from a histogram by length.

    ``tops``, ``counts`` and ``totals`` hold each bin's largest length, number of
    documents and sum of lengths, in rising order. Every bucket pads to its largest length.
    """
    if not tops:
        return []
    top = np.array(tops, np.float64)
    rows, tokens = (np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)]) for x in (counts, totals))
    size = len(tops)
    # padding[i, j]: bins i to j in one bucket.
    padding = top[None, :] * (rows[None, 1:] - rows[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(size, -1)] = np.inf
    least, starts = padding[0], []
    for _ in range(min(buckets, size) - 1):
        before = np.concatenate([[0.0], least[:-1]])[:, None] + padding
        starts.append(before.argmin(0))
        least = before.min(0)
    bounds, last = [], size - 1
    for start in [*reversed(starts), np.zeros(size, int)]:
        if last < 0:
            break
        bounds.append(tops[last])
        last = int(start[last]) - 1
    return bounds[::-1]


def batched(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Batches for ``lengths`` (doc_id, n_tokens): adds bucket, padded_tokens, batch and place.

    ``padded_tokens`` is the bucket's largest length. Batches are numbered from
    0 in each bucket and hold as many documents as the budget allows when
    padded; a document over the budget is a batch of its own. No row is cut or
    left out. A null length counts as 0.
    """
    known = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    histogram = (known.groupBy(length_bin("n_tokens").alias("bin"))
                 .agg(F.max("n_tokens").alias("top"), F.count(F.lit(1)).alias("docs"), F.sum("n_tokens").alias("tokens"))
                 .orderBy("bin").collect())
    bounds = best_boundaries([r["top"] for r in histogram], [r["docs"] for r in histogram],
                             [r["tokens"] for r in histogram], buckets)
    upper = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    bucket = F.size(F.filter(upper, lambda b: b < F.col("n_tokens")))
    placed = number_in_groups(known.withColumn("bucket", bucket), ["bucket"], ["doc_id", "n_tokens"], "_at")
    padded = F.get(upper, F.col("bucket"))
    held = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest(padded, F.lit(1))), F.lit(1))
    return placed.select("doc_id", "n_tokens", "bucket", padded.alias("padded_tokens"),
                         F.floor(F.col("_at") / held).alias("batch"), (F.col("_at") % held).alias("place"))


def batch_texts(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Batches for the texts of ``docs`` (doc_id, text), measured in tokens; null counts as empty."""
    bpe = WordBpe(docs.sparkSession, os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return batched(saved(docs.select("doc_id", bpe.count("text").alias("n_tokens")), "lengths"))


def batch_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of all documents: one row per row of ``documents``."""
    return batch_texts(read_table(spark, tables_dir, "documents"))

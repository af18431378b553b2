"""Wavelet matrices against plain arrays, and token files against the tokenizer library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import bpe, token_files

TEXTS = ["It's one river, one stone", None, "", "one", "one", " \n ", "日本語 ΑΣ <|endoftext|>x", "x" * 3000, "river stone " * 400]


@pytest.mark.parametrize("size, top", [(0, 0), (1, 0), (1, 5), (512, 1), (513, 3), (5000, 300), (70_000, 70_000)])
def test_a_matrix_answers_as_the_plain_array(size, top):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.geometric(0.02, size), top) if size > 600 else rng.integers(0, top + 1, size)
    matrix = token_files.WaveletMatrix.of(ids)
    at = rng.integers(0, max(size, 1), 50 if size else 0)
    assert matrix.ids().tolist() == ids.tolist() and matrix.access(at).tolist() == ids[at].tolist()
    for token in {*ids[:5].tolist(), top, top + 1, 1 << 20}:
        assert matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, size // 3, size - size // 5) == (ids[size // 3:size - size // 5] == token).sum()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.WordBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_files_hold_the_ids_of_the_tokenizer_library(spark, vocabulary, tmp_path):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(vocabulary.key)
    # Made-up documents, with ids out of order, repeated and missing, and a column named as one of the file's.
    rows = [(90 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (90, "one"), (90, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("own"))
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary, shard_ids=500)
    shards = token_files.token_shards(spark, str(tmp_path / "files"))
    found = sorted(token_files.read_documents(shards).collect(), key=lambda r: r["start"])
    expected = [(d, [*whole.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]) for d, t in rows]
    read = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert [d for d, _ in read] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d))
    assert sorted(read, key=str) == sorted(expected, key=str)
    assert [r["start"] for r in found] == np.cumsum([0, *(len(ids) for _, ids in read)])[:-1].tolist()
    token = whole.encode("one", add_special_tokens=False).ids[0]
    places = sorted((str(r["doc_id"]), r["place"]) for r in token_files.find_token(shards, token).collect())
    assert places == sorted((str(d), i) for d, ids in expected for i, own in enumerate(ids) if own == token)
    assert token_files.count_token(shards, token).first()["n"] == len(places) == 6


def test_documents_are_described_from_their_files(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_files.pack_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (rows[1]["n_tokens"], rows[1]["ids_crc32"]) == (1, zlib.crc32(b"\2\0\0\0"))
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()


def test_no_documents_give_no_rows(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary)
    shards = token_files.token_shards(spark, str(tmp_path / "files"))
    assert token_files.read_documents(shards).isEmpty() and token_files.count_token(shards, 5).first()["n"] == 0

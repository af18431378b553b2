"""Language identification by compression.

A text is compressed once per language, each time with a dictionary of plain
text in that language. The dictionary that makes it smallest names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from salesloom.llm.common import bound_batches, text_or_empty
from salesloom.session import read_table

UNDETERMINED = "und"
# Bounds of the labelled sample: rows per language, and characters taken from each.
SAMPLE_ROWS, SAMPLE_CHARS = 240, 1500
# Dictionaries per language, each from other rows of the sample. Every text is compressed
# with all of them, as a single size says too little about a short one.
DICTIONARIES = 4
# Texts are compressed in pieces of this many characters, so that the dictionary
# and not the text's own beginning explains each piece.
PIECE_CHARS = 4000
# Pieces that one dictionary compresses before the next one does: its tables then stay in the
# processor's cache. More pieces would only take more memory.
PIECES_AT_ONCE = 128
# A text is rejected when its best language saves less than this share over the next best.
LEAST_MARGIN = 0.002
# Up to this many different signs are replaced one by one, which takes less time than a pattern.
MOST_SIGNS = 50
NOT_LETTERS = re.compile(r"[\W\d_]+")


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> dict[str, list[str]]:
    """Sample texts per language: at most ``rows`` distinct texts of ``chars`` characters each.

    A language's texts are dealt over ``rows`` parts by their hash, and each part
    gives the text with the smallest one, copies once; so no task needs all texts of
    a language. Rows without a language, and texts without a letter, are left out.
    The result is bounded by the number of languages and is gathered on the driver.
    """
    usable = (labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
              .select(F.col(lang).alias("lang"), F.xxhash64(text).alias("h"),
                      F.substring(text, 1, chars).alias("sample")))
    picks = usable.groupBy("lang", F.pmod("h", F.lit(rows)).alias("n")).agg(F.min("h").alias("h"))
    picked = (usable.join(F.broadcast(picks), ["lang", "h"])
              .groupBy("lang", "n").agg(F.first("sample").alias("sample")))
    bound_batches(labelled.sparkSession)
    samples: dict[str, list[str]] = {}
    for row in sorted(picked.collect(), key=lambda r: (r["lang"], r["n"])):
        samples.setdefault(row["lang"], []).append(row["sample"])
    return samples


def letters_only(text: str) -> str:
    """Lower-case letters with one space for anything between: case and signs tell no language."""
    text = text.lower()
    signs = [char for char in set(text) if char.isdecimal() or not char.isalnum()]
    if len(signs) > MOST_SIGNS:
        return NOT_LETTERS.sub(" ", text).strip()
    for sign in signs:
        text = text.replace(sign, " ")
    return " ".join(text.split())


def _compressors(texts: list[str]) -> list[zstandard.ZstdCompressor]:
    """One compressor for each dictionary of plain text in one language."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=2,
        chain_log=15, hash_log=15, target_length=8, write_content_size=0)
    own = []
    for i in range(DICTIONARIES):
        part = " ".join(map(letters_only, texts[i::DICTIONARIES] or texts))
        content = zstandard.ZstdCompressionDict(part.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        own.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=content))
    return own


def _pieces(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    """The pieces of all texts that have a letter, each with its text's place in ``texts``."""
    for row, item in enumerate(texts):
        text = letters_only(item.as_py())
        if any(map(str.isalpha, text)):
            for start in range(0, len(text), PIECE_CHARS):
                yield row, text[start:start + PIECE_CHARS].encode()


def compressed_sizes(texts: pa.Array, compressors: list[list[zstandard.ZstdCompressor]]) -> np.ndarray:
    """Size of every text (row) in every language (column), summed over its dictionaries.

    A text without a letter has size 0 in all languages.
    """
    sizes = np.zeros((len(texts), len(compressors)), dtype=np.int64)
    for pieces in batched(_pieces(texts), PIECES_AT_ONCE):
        for column, own in enumerate(compressors):
            for compressor in own:
                for row, piece in pieces:
                    sizes[row, column] += len(compressor.compress(piece))
    return sizes


def identify(samples: dict[str, list[str]], text: str | Column = "text") -> Column:
    """Struct (lang, score, accepted) for every whole text.

    ``score`` is the share that the best language saves over the next best, 0
    to 1. ``accepted`` is false where that share is under ``LEAST_MARGIN``, and
    for texts that are null or have no letter, whose ``lang`` is ``und``. Equal
    sizes go to the language that comes first in the alphabet.
    """
    languages = sorted(samples)
    ready: list = []

    def classify(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.extend(_compressors(samples[lang]) for lang in languages)
        names, scores, accepted = [], [], []
        for row in compressed_sizes(texts, ready):
            if not row.any():
                names.append(UNDETERMINED), scores.append(0.0), accepted.append(False)
                continue
            best, *others = sorted(row.tolist())
            margin = 1 - best / others[0] if others else 1.0
            names.append(languages[row.argmin()])
            scores.append(margin)
            accepted.append(margin >= LEAST_MARGIN)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=["lang", "score", "accepted"])

    return arrow_udf(classify, "lang string, score double, accepted boolean").asNondeterministic()(
        text_or_empty(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that is kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from what the other documents teach.

    One row per row of ``documents``: doc_id, held_out (not learned from),
    lang_pred, score and accepted.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), identify(samples).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.accepted"))


def keep_identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Documents whose language is clear, with that language in ``lang``; the others go.

    Learns from the rows of ``labelled`` that are not held out.
    """
    found = docs.select(F.struct("*").alias("doc"), identify(language_samples(labelled.where(~held_out()))).alias("found"))
    return found.where("found.accepted").select(F.col("doc").withField("lang", F.col("found.lang")).alias("doc")).select("doc.*")

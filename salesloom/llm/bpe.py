"""Byte-pair encoding and decoding with the vocabulary file of a word-end tokenizer.

Texts are split into words with array operations. Every distinct word is encoded
once per worker and then looked up, so the cost follows the vocabulary of the
corpus more than its size.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from salesloom.llm.common import bound_batches, text_or_empty
from salesloom.session import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Words and bytes of them kept per worker; beyond either, a worker starts to collect them anew.
KEPT_WORDS, KEPT_LETTERS = 500_000, 16_000_000
# Letters of text that are encoded at once.
PART_LETTERS = 4_000_000
# Widths of the arrays that short words are merged in; longer words are merged through a heap.
WIDTHS = (8, 16, 32, 64)
NO_RANK = np.iinfo(np.int32).max
# Kinds of signs.
GAP, LETTER, NUMBER, SIGN = range(4)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable bytes themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def merge_by_heap(word: str, bounds: list[int], ranks: dict) -> list[str]:
    """Merge the parts of a long word, lowest rank first and then leftmost, in time n log n."""
    end = dict(zip(bounds, bounds[1:]))  # start of a part -> its end, the next part's start
    before = dict(zip(bounds[1:-1], bounds))

    def pair(start: int) -> tuple | None:
        middle = end.get(start)
        if middle not in end:
            return None
        found = ranks.get((word[start:middle], word[middle:end[middle]]))
        return None if found is None else (found, start, middle, end[middle])

    waiting = [p for p in map(pair, bounds[:-1]) if p]
    heapify(waiting)
    while waiting:
        _, start, middle, stop = heappop(waiting)
        if end.get(start) != middle or end.get(middle) != stop:
            continue
        end[start] = stop
        del end[middle], before[middle]
        if stop in before:
            before[stop] = start
        for p in (pair(before[start]) if start in before else None, pair(start)):
            if p:
                heappush(waiting, p)
    return [word[a:end[a]] for a in sorted(end)]


class Merges:
    """Merges many short words at once.

    Every word is a row of part ids, with the ranks of neighbouring parts in a
    second row beside it. Each step takes a row's least rank, deletes that
    boundary and refreshes the ranks on both sides of it.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[tuple[str, str], int], suffix: str) -> None:
        letters = byte_letters()
        self.inner, self.final = (np.array([ids[letters[b] + end] for b in range(256)], np.int32)
                                  for end in ("", suffix))
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in ranks], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in ranks], np.int32)
        # Ranks of all pairs of bytes, inside a word and at its end.
        self.inner_ranks, self.final_ranks = (self.rank(self.inner[:, None], right) for right in (self.inner, self.final))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of parts; ``NO_RANK`` where there is no merge or no part (-1)."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_RANK)

    def merge(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of at most ``width`` bytes, one word after the other, and their numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        columns, rows = np.arange(width + 1), np.arange(len(words))
        letters = np.zeros((len(words), width + 1), np.uint8)
        letters[columns < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        parts = np.where(columns < sizes[:, None], self.inner[letters], np.int32(-1))
        parts[rows, sizes - 1] = self.final[letters[rows, sizes - 1]]
        ranks = np.full(parts.shape, NO_RANK, np.int32)
        ranks[:, :-1] = np.where(columns[:-1] < sizes[:, None] - 2, self.inner_ranks[letters[:, :-1], letters[:, 1:]], NO_RANK)
        longer = sizes > 1
        at = sizes[longer] - 2
        ranks[rows[longer], at] = self.final_ranks[letters[rows[longer], at], letters[rows[longer], at + 1]]
        done = parts.copy()
        while len(rows):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(rows)), at]
            ended = least == NO_RANK
            done[rows[ended]] = parts[ended]
            rows, at, least, parts, ranks = (x[~ended] for x in (rows, at, least, parts, ranks))
            each = np.arange(len(rows))
            parts[each, at] = self.merged[least]
            after = columns[:-1] > at[:, None]
            parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(after, ranks[:, 1:], ranks[:, :-1])
            ranks[each, at] = self.rank(parts[each, at], parts[each, at + 1])
            inner = at > 0
            each, at = each[inner], at[inner]
            ranks[each, at - 1] = self.rank(parts[each, at - 1], parts[each, at])
        kept = done >= 0
        return done[kept], kept.sum(1)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ``sizes`` numbers from each of the ``starts`` on, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def kinds_of_signs() -> np.ndarray:
    """For every code point whether it is a letter, a number, white space (``GAP``) or another sign."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), GAP, np.uint8)
    for kind, signs in (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SIGN, r"[^\s\p{L}\p{N}]+"):
        for run in regex.finditer(signs, every):
            kinds[run.start():run.end()] = kind
    return kinds


class Vocabulary:
    """Token ids of the words of normalised text.

    All ids lie in one array. ``places`` maps a word in UTF-8 to its number,
    and ``bounds`` says where that word's ids begin and end.
    """

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        self.merges = Merges(self.ids, self.ranks, self.suffix)
        self.letters = byte_letters()
        # Special tokens become surrogates, which no text holds; each is a word by itself, as a number is.
        self.special = {t["content"]: chr(0xD800 + i) for i, t in enumerate(spec["added_tokens"])}
        self.special_ids = np.array([t["id"] for t in spec["added_tokens"]], np.int32)
        self.kinds = kinds_of_signs()
        self.kinds[0xD800:0xD800 + len(self.special)] = NUMBER
        self.forget()

    def forget(self) -> None:
        """Start again with the special tokens only."""
        self.places = {mark.encode("utf-8", "surrogatepass"): i for i, mark in enumerate(self.special.values())}
        self.pool, self.bounds, self.held = self.special_ids, np.arange(len(self.special) + 1), 0

    def normal(self, text: str) -> str:
        for token, mark in self.special.items():
            text = text.replace(token, mark)
        if text.isascii():
            return text.lower()
        # A capital sigma has one small form here, also at the end of a word.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def words_of(self, text: str) -> tuple[pa.Array, np.ndarray]:
        """All words of a normalised text in UTF-8, and where they start.

        A word is a run of letters, one number, a run of other signs, or an ending such as 's.
        """
        text += "\n\n\n"  # room to look ahead
        letters = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        codes = letters if text.isascii() else np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[codes]
        starts = kinds == NUMBER
        starts[0] |= kinds[0] != GAP
        starts[1:] |= kinds[1:] != kinds[:-1]
        at = np.flatnonzero(starts & (codes == ord("'")))
        first, second = codes[at + 1], codes[at + 2]
        size = np.isin(first, [ord(c) for c in "stmd"]) + 2 * np.any(
            [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
        at, size = at[size > 0], size[size > 0]
        starts[at + 1], starts[at + 1 + size] = False, True
        kept = kinds != GAP
        starts &= kept
        if len(codes) == len(letters):
            ends = np.cumsum(kept, dtype=np.int32)
            before, letters = ends[starts] - 1, letters[kept]
        else:
            widths = 1 + (codes > 0x7F).view(np.uint8) + (codes > 0x7FF) + (codes > 0xFFFF)
            ends = np.cumsum(widths * kept, dtype=np.int32)
            before, letters = ends[starts] - widths[starts], letters[np.repeat(kept, widths)]
        bounds = np.append(before, ends[-1]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(before), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        return words, np.flatnonzero(starts)

    def long_word(self, word: bytes) -> list[int]:
        spelled = "".join(self.letters[b] for b in word)
        bounds = [*range(len(spelled)), len(spelled) + len(self.suffix)]
        return [self.ids[part] for part in merge_by_heap(spelled + self.suffix, bounds, self.ranks)]

    def add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.pool = np.concatenate([self.pool, ids], dtype=np.int32)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.held += sum(map(len, words))

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, all of about one length at once."""
        width = np.searchsorted(WIDTHS, np.fromiter(map(len, words), np.int64, len(words)))
        for number in np.unique(width).tolist():
            own = [words[i] for i in np.flatnonzero(width == number).tolist()]
            if number < len(WIDTHS):
                self.add(own, *self.merges.merge(own, WIDTHS[number]))
            else:
                found = [self.long_word(w) for w in own]
                self.add(own, np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64))

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and sizes of all words' ids in the pool, and the number of ids up to each text's end."""
        if len(self.places) > KEPT_WORDS or self.held > KEPT_LETTERS:
            self.forget()
        texts = [self.normal(text) for text in texts]
        words, places = self.words_of("\n".join(texts))
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(at < 0).tolist()
        self.learn([distinct[i] for i in new])
        at[new] = [self.places[distinct[i]] for i in new]
        at = at[found.indices.to_numpy()]
        starts = self.bounds[at]
        sizes = self.bounds[at + 1] - starts
        ends = np.searchsorted(places, np.cumsum([0, *(len(text) + 1 for text in texts)]))
        return starts, sizes, np.r_[0, np.cumsum(sizes)][ends]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and where each text's ids end (from 0 on)."""
        starts, sizes, ends = self.look_up(texts)
        return self.pool[spans(starts, sizes)], ends


def text_parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``PART_LETTERS`` letters, which bounds what is held as Python objects."""
    part, letters = [], 0
    for text in texts:
        part.append(text.as_py())
        letters += len(part[-1])
        if letters >= PART_LETTERS:
            yield part
            part, letters = [], 0
    if part:
        yield part


_loaded: dict[str, Vocabulary] = {}


def vocabulary_of(key: str, spec) -> Vocabulary:
    """One vocabulary per worker process and file."""
    if key not in _loaded:
        _loaded[key] = Vocabulary(json.loads(spec.value))
    return _loaded[key]


class WordBpe:
    """Column functions that encode and decode with one vocabulary file.

    ``path`` names a tokenizer file in JSON (byte-level BPE with lower-cased
    text and word ends). The file is read once, on the driver, and broadcast:
    its size doesn't depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            text = file.read()
        spec = json.loads(text)
        named = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.tokens = json.dumps([named.get(i) for i in range(max(named) + 1)])
        self.spec = spark.sparkContext.broadcast(text)
        self.key = path
        bound_batches(spark)

    def encode(self, text: str | Column) -> Column:
        """Array of token ids of the whole text; null and empty texts give an empty array."""
        key, spec = self.key, self.spec

        def ids_of(texts: pa.Array) -> pa.Array:
            vocabulary, flat, ends = vocabulary_of(key, spec), [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
            for part in text_parts(texts):
                ids, own = vocabulary.encode(part)
                flat.append(ids)
                ends.append(own[1:] + ends[-1][-1])
            return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(flat)))

        # Marked non-deterministic so that a later step reads the ids instead of encoding again.
        return arrow_udf(ids_of, "array<int>").asNondeterministic()(text_or_empty(text))

    def count(self, text: str | Column) -> Column:
        """Number of tokens of the whole text, without building the array."""
        key, spec = self.key, self.spec

        def lengths(texts: pa.Array) -> pa.Array:
            vocabulary = vocabulary_of(key, spec)
            return pa.array([n for part in text_parts(texts) for n in np.diff(vocabulary.look_up(part)[2])], pa.int64())

        return arrow_udf(lengths, "long")(text_or_empty(text))

    def decode(self, ids: str | Column) -> Column:
        """Text of an array of ids: the tokens as spelled in the vocabulary, one space between."""
        # Constant folding turns the list into one literal, so decoding is a plain array lookup.
        tokens = F.from_json(F.lit(self.tokens), "array<string>")
        return F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " ")


def encode_documents(spark: SparkSession, tables_dir: str,
                     vocabulary_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, and return digests of both results.

    One row per row of ``documents``: doc_id, n_tokens, ids_sha256 (of the
    decimal ids with single spaces) and decoded_sha256. A null text counts as
    empty; repeated rows give repeated results.
    """
    bpe = WordBpe(spark, os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = (read_table(spark, tables_dir, "documents")
               .select("doc_id", bpe.encode("text").alias("ids")))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))

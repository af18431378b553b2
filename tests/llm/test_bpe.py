"""Splitting into words and the words kept, against the tokenizer library."""

from __future__ import annotations

import json
import os
import random

import pytest

from salesloom.llm import bpe

# Made-up pieces: endings, special tokens whole and cut, signs of several bytes, marks that combine, and odd white space.
PIECES = ["'", "'s", "'re", "'ll", "'t", "'S", "s", "re", "a", "B", " ", "\n", "1", "²", "é", "́", "ΑΣ", "İ", "<|endoftext|>",
          "<|startoftext|>", "<|", "|>", "!", ".", "日本", "👩‍👧", "\x1c", "\x85", "　", "x" * 70]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


@pytest.fixture
def vocabulary(path):
    with open(path, encoding="utf-8") as file:
        return bpe.Vocabulary(json.load(file))


def test_mixed_signs_equal_the_tokenizer_library(path, vocabulary):
    from tokenizers import Tokenizer
    rng = random.Random(7)
    texts = ["", *("".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(3000)), ""]
    ids, ends = vocabulary.encode(texts)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected


def test_words_are_kept_once_however_they_are_joined(vocabulary):
    words = [a + b for a in "river stone cloud".split() for b in "abcdefghij"]
    known = len(vocabulary.places)
    vocabulary.encode([f"{a},{b}" for a in words for b in words])
    assert len(vocabulary.places) - known == len(words) + 1

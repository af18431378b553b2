"""Words of a text as 64-bit hashes."""

from __future__ import annotations

from string import punctuation

import xxhash

KEPT_WORDS = 100_000


class WordHashes(dict):
    """64-bit hashes of words without the signs around them, kept per worker."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.strip(punctuation) or word)
        return found


_hashes = WordHashes()


def words_of(text: str) -> list[int]:
    """Hashes of the lower-case words between white space; a text without any has one, the text itself."""
    return list(map(_hashes.__getitem__, text.lower().split() or [text]))

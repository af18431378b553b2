"""Document fingerprints: every word shingle whose hash falls under a fixed share of the range.

Because the share is fixed, and not the number of hashes, fingerprints of
documents of any length can be merged and compared, also a short document with
a long one that contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.common import text_or_empty

SHINGLE_WORDS = 5
# One shingle hash in KEEP_ONE_IN is retained.
KEEP_ONE_IN = 8
HEX_DIGITS = 16


def _limit(keep_one_in: int) -> Column:
    """Hashes under this value are retained."""
    return F.lit((1 << 63) // keep_one_in * 2 - (1 << 63))


def fingerprint(text: str | Column, words: int = SHINGLE_WORDS, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """Sorted distinct hashes (bigint array) of the retained shingles of the whole text.

    Words are what lies between white space. A text with fewer words than a
    shingle has one shingle, all its words; a text without words has none. Of
    a text whose shingles all miss the threshold the smallest one is retained,
    so that only texts without words have an empty fingerprint.
    """
    hashes = F.transform(F.split(F.trim(F.regexp_replace(text_or_empty(text), r"\s+", " ")), " "),
                         lambda word: F.xxhash64(word))

    def shingled(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        return F.transform(at, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))

    limit = _limit(keep_one_in)

    def retained(s: Column) -> Column:
        under = F.filter(s, lambda h: h < limit)
        return F.when(F.size(under) > 0, F.array_sort(F.array_distinct(under))).otherwise(
            F.array(F.array_min(s)))

    # One-element arrays hold each step's value, so that it is computed once.
    steps = F.transform(F.transform(F.array(hashes), shingled), retained)
    return F.when(text_or_empty(text).rlike(r"\S"), F.get(steps, F.lit(0))).otherwise(
        F.array().cast("array<bigint>"))


def merged(first: Column | str, second: Column | str) -> Column:
    """Fingerprint of two documents together."""
    return F.array_sort(F.array_union(first, second))


def resemblance(first: Column | str, second: Column | str) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 for two empty ones."""
    both, either = F.size(F.array_intersect(first, second)), F.size(F.array_union(first, second))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def containment(part: Column | str, whole: Column | str, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too; 1 for an empty part.

    Only hashes under the threshold count, as a long text holds no others. NULL
    for a part without one: its fingerprint is too small to tell.
    """
    known = F.filter(part, lambda h: h < _limit(keep_one_in))
    share = F.size(F.array_intersect(known, whole)) / F.nullif(F.size(known), F.lit(0))
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(share)


def written(hashes: Column | str) -> Column:
    """The fingerprint as a string: its hashes as 16 hex digits each, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), HEX_DIGITS, "0")), "")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Table (doc_id, hashes, fingerprint) of every row; other columns are not read."""
    return (docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text).alias("hashes"))
            .withColumn("fingerprint", written("hashes")))

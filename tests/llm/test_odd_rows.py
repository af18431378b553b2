"""Corpus operators on rows without letters, rings of replies, short texts and clashing columns."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesloom.llm import chats, language, secrets, sketches

# Made-up sentences, four languages in all.
SENTENCES = {
    "en": "the water of the river runs under the old bridge and through the town",
    "de": "das wasser des flusses läuft unter der alten brücke und durch die stadt",
    "fr": "les eaux de la rivière passent sous le vieux pont et à travers la ville",
    "es": "el agua del río corre bajo el viejo puente y por las calles del pueblo",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, f"{text} {i}", lang) for i, (lang, text) in enumerate(list(SENTENCES.items()) * 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_texts_without_letters_have_no_language(spark, labelled):
    samples = language.language_samples(labelled)
    assert set(samples) == set(SENTENCES) and all(len(texts) <= language.SAMPLE_ROWS for texts in samples.values())
    texts = ["½", "²³", "①", "12 !", "", None, "water of the river"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["text"]: r["lang"] for r in docs.select("text", language.identify(samples)["lang"].alias("lang")).collect()}
    assert found.pop("water of the river") == "en" and set(found.values()) == {language.UNDETERMINED}


def test_letters_are_told_from_signs_as_the_pattern_does(monkeypatch):
    def by_pattern(text):
        return language.NOT_LETTERS.sub(" ", text.lower()).strip()

    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{char}B{char}" for char in every[i:i + 40]) for i in range(0, len(every), 40)]
    texts += ["", " ", "_1_", "½ a", "İstanbul – ΣΑΣ", "".join(every)]
    expected = [by_pattern(text) for text in texts]
    assert [language.letters_only(text) for text in texts] == expected
    # Only texts with very many different signs need the pattern.
    monkeypatch.setattr(language, "NOT_LETTERS", None)
    assert [language.letters_only(text) for text in texts[:-1]] == expected[:-1]


def test_each_dictionary_takes_many_texts_in_turn():
    used = []

    class Compressor:
        def __init__(self, size):
            self.size = size

        def compress(self, piece):
            used.append(self.size)
            return piece[:1] * self.size

    texts = ["word", "", "12", "word", "a " * language.PIECE_CHARS] * 3
    sizes = language.compressed_sizes(pa.array(texts), [[Compressor(1), Compressor(2)], [Compressor(3), Compressor(4)]])
    assert sizes.tolist() == [[3, 7], [0, 0], [0, 0], [3, 7], [6, 14]] * 3
    assert used == sorted(used) and len(used) == 4 * 4 * 3


def test_the_language_that_compresses_a_text_best_is_named(spark, labelled):
    samples = language.language_samples(labelled)
    long = " ".join(SENTENCES.values()) * 60
    texts = [*SENTENCES.values(), *SENTENCES.values(), "a", "Zug 12 le", long, long[::-1], None, "", "½ _ 7"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string").coalesce(1)
    found = [r["found"] for r in docs.select("n", language.identify(samples).alias("found")).orderBy("n").collect()]
    compressors = {lang: language._compressors(samples[lang]) for lang in sorted(samples)}

    def expected(text):
        text = language.letters_only(text or "")
        if not any(map(str.isalpha, text)):
            return language.UNDETERMINED, 0.0, False
        pieces = [text[i:i + language.PIECE_CHARS].encode() for i in range(0, len(text), language.PIECE_CHARS)]
        ranks = sorted((sum(len(c.compress(p)) for c in own for p in pieces), lang) for lang, own in compressors.items())
        margin = 1 - ranks[0][0] / ranks[1][0]
        return ranks[0][1], margin, margin >= language.LEAST_MARGIN

    assert len(long) > 2 * language.PIECE_CHARS and [tuple(f) for f in found] == [expected(t) for t in texts]


def test_stages_keep_columns_of_any_name(spark, labelled):
    docs = labelled.withColumns({c: F.lit("own") for c in ("_found", "found", "doc", "key", "spans", "_doc", "_spans")}) \
        .withColumn("n_chars", F.length("text").cast("long"))
    kept = language.keep_identified(docs, labelled)
    assert kept.columns == docs.columns and kept.where("_found <> 'own' or found <> 'own' or doc <> 'own'").isEmpty()
    assert kept.count() == docs.count() and not language.keep_identified(docs.limit(0), labelled).count()
    # A made-up password.
    secret = docs.withColumn("text", F.when(F.col("doc_id") == 1, "password = abcdefgh12345 end").otherwise(F.col("text")))
    masked = secrets.mask_secrets(secret)
    assert masked.columns == docs.columns and masked.where("key <> 'own' or spans <> 'own' or _doc <> 'own'").isEmpty()
    changed = masked.join(secret.select("doc_id", F.col("text").alias("was")), "doc_id").where("text <> was").collect()
    assert [r["doc_id"] for r in changed] == [1] and "abcdefgh12345" not in changed[0]["text"]


def test_rings_of_replies_are_refused(spark):
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(9)], "node long, parent long")
    assert chats.branches(chain).count() == 9
    ring = chain.union(spark.createDataFrame([(20, 22), (21, 20), (22, 21)], "node long, parent long"))
    with pytest.raises(ValueError, match="own ancestors"):
        chats.branches(ring)


def test_short_parts_of_a_long_text(spark):
    words = [f"word{i}" for i in range(3000)]
    parts = [" ".join(words[i:i + 10]) for i in range(0, 2000, 10)]
    rows = spark.createDataFrame([(p, " ".join(words)) for p in parts], "part string, whole string")
    share = sketches.containment(sketches.fingerprint("part"), sketches.fingerprint("whole"))
    assert {r[0] for r in rows.select(share).collect()} == {None, 1.0}

"""Finding credentials in texts, with spans, and linking the parts of one credential.

Three kinds are certain by their form: assignments to a secret-like name, access
identifiers and long runs of hexadecimal digits. Two more kinds, bare secret keys
and service endpoints, are common in harmless text. They are reported only where
a complementary part of the same credential stands nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.common import saved, text_or_empty
from salesloom.session import read_table

# Kind: (pattern, group whose length counts, least length).
CERTAIN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
# Bare secret keys of 40 characters with upper-case letters and digits, and addresses of services.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"(?:https?|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", 0, 12),
}
KINDS = [*CERTAIN, *WEAK]
# Which kinds complete a weak one, and how far away they may start, in characters.
COMPLEMENTS = {"key": ["access", "endpoint"], "endpoint": ["access", "key", "assign"]}
SCOPE_CHARS = 400
# A match that long enough runs must hold; texts without one are not searched further.
QUICK = {"assign": CERTAIN["assign"][0], "access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}",
         "key": WEAK["key"][0], "endpoint": "://"}
SPANS = "array<struct<start:int,kind:int,end:int>>"
MASK = "[secret]"


def spans_of(text: Column, kind: str) -> Column:
    """Spans (start, kind, end) of one kind, leftmost first, in code points, end exclusive."""
    pattern, counted, least = (CERTAIN | WEAK)[kind]
    # The pieces between matches and the matches take turns, so their lengths add up to places.
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), counted).alias("counted"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(item["counted"]) >= least,
                                                F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(QUICK[kind]), F.aggregate(found, begin, step, lambda done: done["spans"])) \
        .otherwise(F.array().cast(SPANS))


def linked(candidates: DataFrame) -> DataFrame:
    """Weak spans of ``candidates`` (doc, spans) with a complementary part in scope: (doc, start, kind, end).

    An interval join by bins as wide as the scope. Each bin is first reduced to
    the first and last start per kind; any part in the same bin is in scope, the
    next bin's first and the previous bin's last start decide for the neighbours.
    So no two parts are paired, however many a text holds.
    """
    parts = (candidates.select("doc", F.explode("spans").alias("s")).select("doc", "s.*").distinct()
             .withColumn("bin", F.floor(F.col("start") / SCOPE_CHARS)))
    bins = parts.groupBy("doc", "bin", "kind").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    near = bins.select("doc", F.col("kind").alias("other"), "low", "high",
                       F.explode(F.sequence(F.col("bin") - 1, F.col("bin") + 1)).alias("bin"))
    fits = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        fits |= ((F.col("kind") == KINDS.index(kind))
                 & F.col("other").isin([KINDS.index(o) for o in others]))
    close = F.least(F.abs(F.col("low") - F.col("start")), F.abs(F.col("high") - F.col("start"))) <= SCOPE_CHARS
    same_bin = F.floor(F.col("low") / SCOPE_CHARS) == F.col("bin")
    return (parts.where(F.col("kind") >= len(CERTAIN)).join(near, ["doc", "bin"])
            .where(fits & (close | same_bin)).select("doc", "start", "kind", "end").distinct())


def _row_key(doc_id: str, text: Column) -> Column:
    """A key that is never null itself, so that rows without an id can be joined by it."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("h"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans per row of ``docs``: (doc, certain, spans); other columns are not read.

    ``doc`` is the row's id with a hash of its text. ``certain`` holds the spans
    of the certain kinds, ``spans`` those and the linked ones, both by start and
    then kind. A null text counts as empty and has none; equal rows get equal spans.
    """
    whole = text_or_empty(text)
    found = saved(docs.select(_row_key(doc_id, whole).alias("doc"),
                              F.array_sort(F.concat(*[spans_of(whole, k) for k in CERTAIN])).alias("certain"),
                              F.concat(*[spans_of(whole, k) for k in WEAK]).alias("weak")), "secrets")
    candidates = found.where(F.size("weak") > 0).select("doc", F.concat("certain", "weak").alias("spans"))
    more = (linked(candidates).groupBy("doc")
            .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    every = F.array_sort(F.concat("certain", F.coalesce("more", F.array().cast(SPANS))))
    return found.join(more, "doc", "left").select("doc", "certain", every.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: str | Column) -> Column:
    """The text with every span replaced by a mark; overlapping spans share one mark."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        before = text.substr(done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"],
                      F.struct(s["end"].alias("at"), F.concat(done["out"], before, F.lit(MASK)).alias("out"))) \
            .otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))

    return F.aggregate(spans, begin, step,
                       lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text))))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document.

    One row per row of ``documents``: doc_id, the number of spans of each
    certain kind, base_sha256 (of the certain spans as text) and spans (all of
    them as text).
    """
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(F.col("doc.id").alias("doc_id"), *map(count, CERTAIN),
                        F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with their secrets masked and ``n_chars`` counted again."""
    found = find_secrets(docs).where(F.size("spans") > 0).select("doc", "spans").distinct()
    keyed = docs.select(_row_key("doc_id", text_or_empty("text")).alias("key"), F.struct("*").alias("doc"))
    joined = keyed.join(saved(found.toDF("key", "spans"), "masks"), "key", "left")
    text = F.when(F.col("spans").isNotNull(), masked(F.col("doc.text"), "spans")).otherwise(F.col("doc.text"))
    changed = F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return joined.select(changed.alias("doc")).select("doc.*").select(docs.columns)

"""Main text of web pages, with the help of what the pages of a site have in common.

Every page is read as a tree of containers with blocks of text. Containers that
say what they are (menus, footers, adverts, comments, ...) are left out at once.
The other containers are merged over the pages of a host into a site style tree.
A branch that looks and reads the same on all pages is of low importance there
and is removed from each page. A branch goes as a whole or stays as a whole:
headings that every article of a site has stay with their article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from salesloom.llm.common import saved, text_or_empty
from salesloom.session import read_table

# Branches below this importance go; sites with fewer distinct pages tell too little.
LEAST_IMPORTANCE, LEAST_PAGES = 0.2, 4
# Weight of a branch's texts against its layout, for each layout it has.
TEXT_WEIGHT = 0.9

MAIN = {"article", "main"}
CONTAINERS = MAIN | set("body div section nav aside header footer form ul ol dl table figure details dialog menu "
                        "fieldset center".split())
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote address figcaption caption summary hr legend".split())
SPACES = {"br", "td", "th", "img"}
LEFT_OUT = set("nav aside footer form dialog menu".split())
# Elements whose content is no text of the page; what they hold is skipped up to their end tag.
OPAQUE = set("script style noscript template svg iframe object head title textarea select button math".split())
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar masthead footer cookie cookies consent gdpr notice notices comment comments "
    "disqus respond replies share sharing social related recommended newsletter subscribe subscription signup login "
    "search widget popup modal overlay toolbar pagination pager copyright complementary contentinfo alert".split())
# A page's head is left out, an article's own head holds its title.
HEAD_WORDS = {"header"}
COMMENT_WORDS = {"comment", "comments", "reply", "replies"}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none""", re.I)
NAME_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """One block of text; ``branch`` names its containers."""

    branch: str
    text: str
    in_main: bool


@dataclass(eq=False, slots=True)
class Container:
    """``noise`` tells what its name says; ``hidden`` parts and comments are never the article."""

    tag: str
    branch: str
    around: Container | None = None
    in_main: bool = False
    noise: bool = False
    hidden: bool = False
    size: int = 0

    def line(self) -> Iterator[Container]:
        """The container and all around it."""
        at: Container | None = self
        while at:
            yield at
            at = at.around

    def left_out(self) -> bool:
        return any(c.noise or c.hidden for c in self.line())


def opened(tag: str, attributes: str, around: Container) -> Container:
    """The container that a start tag opens."""
    named = [(m[1] or m[2] or m[3] or "").lower() for m in NAMES.finditer(attributes)]
    whole = {name for names in named for name in names.split()}
    names = sorted({w for n in named for w in NAME_WORD.findall(n)})
    noise = tag not in MAIN and tag != "body" and (
        tag in LEFT_OUT or bool(whole & NOISE_WORDS)
        or (not around.in_main and (tag == "header" or bool(whole & HEAD_WORDS))))
    hidden = bool(HIDDEN.search(attributes)) or (tag != "body" and bool(whole & COMMENT_WORDS))
    branch = f"/{tag}" if tag in MAIN else f"{around.branch}/{tag}.{'.'.join(names)}" if names or not around.in_main else around.branch
    return Container(tag, branch, around, around.in_main or tag in MAIN, noise, hidden)


def keep_article(found: list[tuple[Container, str]]) -> None:
    """Keep the containers around the page's largest article, whatever their names say, if it outweighs the other text."""
    for container, text in found:
        for c in container.line():
            c.size += len(text)
    articles = {c for container, _ in found for c in container.line() if c.tag in MAIN and not any(u.hidden for u in c.line())}
    article = max(articles, key=lambda c: c.size, default=None)
    if article and article.left_out():
        if article.size > sum(len(text) for container, text in found if not container.left_out()):
            for c in article.line():
                c.noise = False


def blocks_of(html: str) -> list[Block]:
    """Blocks of text in page order, without those in containers that are left out by name.

    Missing and stray end tags are forgiven: an end tag closes up to its start
    tag if there is one, and is ignored otherwise.
    """
    stack, text, at = [Container("", "")], [], 0
    found_blocks: list[tuple[Container, str]] = []

    def block() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            found_blocks.append((stack[-1], joined))

    while found := TAG.search(html, at):
        text.append(unescape(html[at:found.start()]))
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in OPAQUE and not closing:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html) if tag in ("script", "style") else at
        elif tag in CONTAINERS:
            block()
            if not closing:
                stack.append(opened(tag, found[3], stack[-1]))
            elif tag in [c.tag for c in stack]:
                while stack.pop().tag != tag:
                    pass
        elif tag in BLOCKS:
            block()
        elif tag in SPACES:
            text.append(" ")
    text.append(unescape(html[at:]))
    block()
    keep_article(found_blocks)
    return [Block(c.branch, joined, c.in_main) for c, joined in found_blocks if not c.left_out()]


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def main_text(html: str, unimportant: set[str]) -> str:
    """The page's blocks, one per line, without unimportant branches.

    Marked articles stand for the page where they hold most of its text.
    """
    blocks = [b for b in blocks_of(html) if b.branch not in unimportant]
    marked = [b for b in blocks if b.in_main]
    most = 2 * sum(len(b.text) for b in marked) > sum(len(b.text) for b in blocks)
    return "\n".join(b.text for b in (marked if most else blocks))


PARTS = StructType([StructField("branch", StringType()), StructField("layout", LongType()), StructField("text", LongType())])


@arrow_udf(ArrayType(PARTS))
def _parts(pages: pa.Array) -> pa.Array:
    """For every page its branches with their layout and the hashes of their texts."""
    rows = []
    for page in pages:
        branches: dict[str, list[str]] = {}
        for block in blocks_of(page.as_py()):
            if block.branch:
                branches.setdefault(block.branch, []).append(block.text)
        rows.append([{"branch": b, "layout": len(texts), "text": text_hash(t)}
                     for b, texts in branches.items() for t in texts])
    return pa.array(rows, pa.list_(pa.struct([("branch", pa.string()), ("layout", pa.int64()), ("text", pa.int64())])))


@arrow_udf(StringType())
def _main_texts(pages: pa.Array, unimportant: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py(), set(u.as_py() or ())) for p, u in zip(pages, unimportant)], pa.string())


def host_of(url: str) -> Column:
    """Lower-case host of an address; empty for null and for what has none."""
    return F.lower(F.regexp_extract(text_or_empty(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Branches of low importance per site, from ``pages`` (host, html): (host, branches).

    A text that stands on k of a site's m distinct pages has importance
    1 - log k / log m, and a branch that of its most telling text. The layouts
    of a branch weigh in with their entropy over the pages, the more the more
    layouts there are.
    """
    parts = (pages.where("host <> ''").select("host", F.xxhash64("html").alias("page"), F.explode(_parts("html")).alias("p"))
             .select("host", "page", "p.*").distinct())
    sizes = (pages.select("host", F.xxhash64("html").alias("page")).distinct().groupBy("host")
             .agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= LEAST_PAGES))
    texts = (parts.groupBy("host", "branch", "text").agg(F.count(F.lit(1)).alias("k"))
             .groupBy("host", "branch").agg(F.min("k").alias("k")))
    layouts = (parts.select("host", "branch", "layout", "page").distinct().groupBy("host", "branch", "layout")
               .agg(F.count(F.lit(1)).alias("n")).groupBy("host", "branch")
               .agg(F.count(F.lit(1)).alias("layouts"), F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("nlogn")))
    entropy = (F.log("all") - F.col("nlogn") / F.col("all")) / F.log("pages")
    telling = 1 - F.log("k") / F.log("pages")
    share = F.pow(F.lit(TEXT_WEIGHT), F.col("layouts"))
    return (texts.join(layouts, ["host", "branch"]).join(sizes, "host")
            .where((1 - share) * entropy + share * telling < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.collect_set("branch").alias("branches")))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page.

    One row per row of ``pages``: page_id, url, text (one block per line; empty
    if there is none) and n_chars. A null page counts as empty.
    """
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", "url", host_of("url").alias("host"), text_or_empty("html").alias("html"))
    branches = saved(unimportant_branches(pages), "branches")
    text = _main_texts("html", "branches")
    return (pages.join(branches, "host", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

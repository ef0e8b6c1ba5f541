"""The main text of web pages: what is left once a site's template is removed.

Every page is read into a tree of elements, and each subtree gets a hash of its tags and text. Spark
counts on how many pages of a host each subtree occurs; subtrees that recur on many pages are the
host's template and are deleted. Elements that say what they are (menus, footers, forms, adverts,
reader comments, scripts and so on) go whether they recur or not. Where a page marks its article,
only the article is text, and only boxes of links are deleted from it: a paragraph that many
articles share, as copied articles do, is still a part of each of them.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.corpus import read_corpus, stored

MANY_PAGES = 10  # a subtree on so many pages of one host belongs to its template
SALTS = 32

# Elements whose content isn't markup and never part of the text; comments and declarations.
_RAW = r"<(script|style|title|textarea|iframe|noscript|noembed|noframes|xmp)\b[^>]*+>.*?(?:</\1[^>]*+>|\Z)|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|</[^a-z>][^>]*+>?"
_TAG = r"""<(/?)([a-z][^\s/>]*+)((?:[^>"'=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|["'=])*+)>?"""
MARKUP = re.compile(f"{_RAW}|{_TAG}", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*+(?:=\s*+(?:"([^"]*+)|'([^']*+)|([^\s"'>]++)))?""", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element on the left ends where one on the right begins, without an end tag.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}, "head": {"body"}, "p": BLOCKS}
# Elements, roles and names of classes or ids that are never part of an article.
APART = frozenset("aside audio button canvas datalist dialog footer form head menu nav object select svg template video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies reply respond share "
    "sharing sidebar social sponsor sponsored subscribe".split()
)
PLACES = frozenset("bottom global left main page post right site top user".split())


@dataclass
class Element:
    tag: str
    first: int  # the number of text blocks before it
    apart: bool = False
    parts: list[str] = field(default_factory=list)
    letters: int = 0
    linked: int = 0


@dataclass
class Page:
    """A page's blocks of text, and which of them each subtree holds."""

    blocks: list[str] = field(default_factory=list)
    subtrees: list[tuple[int, int, int, bool]] = field(default_factory=list)  # hash, first block, end, mostly links
    articles: list[tuple[int, int]] = field(default_factory=list)
    mains: list[tuple[int, int]] = field(default_factory=list)

    def body(self) -> list[tuple[int, int]]:
        return self.articles or self.mains or [(0, len(self.blocks))]

    def candidates(self) -> set[int]:
        """Hashes of the subtrees that may be template and whose deletion would change the text."""
        marked = bool(self.articles or self.mains)
        return {h for h, a, b, links in self.subtrees if (links or not marked) and any(first <= a and b <= end for first, end in self.body())}

    def text(self, template: frozenset[int] | set[int] = frozenset()) -> str:
        kept = np.zeros(len(self.blocks) + 1, int)
        for first, end in self.body():
            kept[first:end] = 1
        marked = bool(self.articles or self.mains)
        gone = np.zeros(len(self.blocks) + 1, int)
        for h, first, end, links in self.subtrees:
            if h in template and (links or not marked):
                gone[first] += 1
                gone[end] -= 1
        return "\n".join(b for b, keep, cut in zip(self.blocks, kept, gone.cumsum()) if keep and not cut)


def is_apart(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it is no part of an article."""
    if tag in APART or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name == "role" and value in ROLES:
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = [p for p in re.split(r"[-_]+", word) if p and p not in PLACES]
                if parts and (parts[0] in NAMES or parts[0] == "header" and not in_article):
                    return True
    return False


def read_page(html: str) -> Page:
    """Read a page in one pass; unclosed, misplaced and cut-off tags do no harm."""
    page, text = Page(), []
    stack, opened = [Element("", 0)], Counter()
    apart = links = 0

    def end_block() -> None:
        block = " ".join(unescape("".join(t for t, _ in text)).split())
        if block:
            page.blocks.append(block)
            stack[-1].parts.append(block)
            stack[-1].letters += sum(len(t) for t, _ in text)
            stack[-1].linked += sum(len(t) for t, linked in text if linked)
        text.clear()

    def close() -> None:
        nonlocal apart
        if stack[-1].tag in BLOCKS:
            end_block()
        done = stack.pop()
        opened[done.tag] -= 1
        apart -= done.apart
        end = len(page.blocks)
        if end > done.first and not done.apart:
            digest = hashlib.blake2b("\n".join([done.tag, *done.parts]).encode(errors="replace"), digest_size=8).digest()
            if done.tag not in ("html", "body", "article", "main"):
                page.subtrees.append((int.from_bytes(digest, "big", signed=True), done.first, end, 2 * done.linked > done.letters))
            stack[-1].parts.append(f"\0{digest.hex()}")
            stack[-1].letters += done.letters
            stack[-1].linked += done.linked
            if done.tag in ("article", "main") and not opened[done.tag]:
                (page.articles if done.tag == "article" else page.mains).append((done.first, end))

    at = 0
    for found in MARKUP.finditer(html):
        if not apart and found.start() > at:
            text.append((html[at : found.start()], links > 0))
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if found[2]:
            if tag == "a":
                links = max(0, links - 1)
            if opened[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            elif tag in BLOCKS and not apart:
                end_block()
            continue
        if tag in BLOCKS:
            while tag in ENDED_BY.get(stack[-1].tag, ()):
                close()
            if not apart:
                end_block()
        elif tag == "br" and not apart:
            text.append((" ", False))
        if tag in VOID:
            continue
        if tag == "a":
            links += 1
        leaves = is_apart(tag, found[4], opened["article"] + opened["main"] > 0)
        if leaves or tag in BLOCKS:
            stack.append(Element(tag, len(page.blocks), leaves))
            opened[tag] += 1
            apart += leaves
    if not apart:
        text.append((html[at:], links > 0))
    while len(stack) > 1:
        close()
    end_block()
    return page


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(read_page(html.as_py() or "").candidates()) for html in batch["html"]]
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in ("host", "page_1", "page_2")], pa.array(found, pa.list_(pa.int64()))], ["host", "page_1", "page_2", "subtrees"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [read_page(html.as_py() or "").text(set(template.as_py() or ())) for html, template in zip(batch["html"], batch["template"])]
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.string())], ["row", "text"])


def main_texts(pages: DataFrame, many_pages: int = MANY_PAGES) -> DataFrame:
    """``pages`` without ``html``, with the columns ``text`` and ``n_chars``, which replace input columns of those names.

    A page without html, or with nothing but template, has an empty text. Pages without a url count as
    one host. Repeated pages count once, so they don't make their own text template.
    """
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    kept = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]
    keyed = pages.select(
        F.struct(*kept).alias("row"), "html", F.coalesce(host, F.lit("")).alias("host"),
        F.xxhash64("url", "html").alias("page_1"), F.xxhash64("html", "url").alias("page_2"),
    )
    key = ["page_1", "page_2"]
    found = keyed.select("host", *key, "html").mapInArrow(_subtrees, "host string, page_1 long, page_2 long, subtrees array<long>")
    found = stored(found.where(F.size("subtrees") > 0).dropDuplicates(key), "subtrees").select("host", *key, F.explode("subtrees").alias("subtree"))
    template = found.groupBy("host", "subtree").count().where(F.col("count") >= many_pages)
    # A subtree of a large host's template is on very many pages, so its rows are dealt over several tasks.
    template = template.select("host", "subtree", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    marks = found.withColumn("salt", F.pmod("page_1", F.lit(SALTS)).cast("int")).join(template, ["host", "subtree", "salt"])
    marks = stored(marks.groupBy(*key).agg(F.collect_set("subtree").alias("template")), "template")
    schema = f"row {keyed.schema['row'].dataType.simpleString()}, text string"
    texts = keyed.join(marks, key, "left").select("row", "html", "template").mapInArrow(_texts, schema)
    return texts.select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_corpus(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")

"""Main text of web pages by the maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, and the contiguous stretch of the highest total is the content; one
linear scan finds it (Pasternack and Roth, "Extracting article text from the
web with maximum subsequence segmentation", 2009).

How much a word scores depends on the element it stands in, and how much a tag
costs on its name.  Both weights are log-odds fitted on a bounded sample of
labelled pages: pages whose markup says where the article is.  Elements that by
their name or class hold menus, headers, footers, sidebars, notices, adverts,
forms or reader comments are left out, and words outside an article that the
markup names score nothing.

A class can also tell of the layout around it, as ``sidebar-right`` does on the
frame of a whole page, and some pages have one form around everything.  So classes
are read as whole names, and neither a class nor a form counts where its element
holds most of the page's words outside links, unless the class names comments.

Pictures and empty cells between two blocks are many tags without a word.  So the
tags between two blocks cost no more than ``MOST_BETWEEN``, and less than a single
word where the markup says that both lie in the article: all of it is kept.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped
from postflow.llm.tables import PAGES
from postflow.tables import load

SAMPLE_PAGES = 500
MAX_HTML = 100_000  # characters of a page of the sample
# Most that the tags between two blocks cost: usually, and inside a labelled article.
MOST_BETWEEN, MOST_INSIDE = 2.5, 0.9

# Elements whose content is no text of the page.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|select|button"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)|"
    r"<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-z][^>]*+\Z",
    re.I | re.S)
NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Elements that stand within a line of text; all others begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow msqrt mstyle msub msubsup msup mtext munder munderover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset("head nav footer aside dialog menu".split())
# Class names, ids and roles that mark what isn't the article: one of these words,
# alone or with others that only say where it stands or what it is made of.
PLACE = ("site|main|top|bottom|left|right|primary|secondary|global|mobile|area|container|wrap(?:per)?|inner|outer|list|"
         "items?|bar|box|section|block|links?|buttons?|icons?|text|title|[0-9]+")
COMMENTS = "comments?|disqus|replies|respond"
HEADERS = "header|masthead"
ASIDES = ("nav(?:bar|igation)?|menu|footer|side-?bar|aside|complementary|notice|notification|alert|cookies?|consent|gdpr|"
          "banner|ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|form|search|newsletter|subscribe|share|"
          "sharing|social|related|breadcrumbs?|popup|modal|widget|pagination|login|copyright")


def _names(words: str, around: str) -> re.Pattern:
    return re.compile(rf"(?<!\S)(?:(?:{around})[_-]+)*+(?:{words})(?:[_-]+(?:{around}|{words}))*+(?!\S)", re.I)


OF_TEXT = "page|posts?|entry|articles?|blog|user"
COMMENT_NAMES = _names(COMMENTS, f"{PLACE}|{OF_TEXT}|form")
HEADER_NAMES = _names(HEADERS, PLACE)  # the header of a post has its headline
ASIDE_NAMES = _names(ASIDES, f"{PLACE}|{OF_TEXT}")
ARTICLE = frozenset(["article", "main"])


class Block(NamedTuple):
    """A block of text: its element, the tags before it, and whether it lies in
    the article according to the markup."""

    text: str
    element: str
    tags: tuple[str, ...]
    labelled: bool


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without the parts that are left out.  Tags
    of such parts aren't counted, so that they don't part the text around them."""
    found: list[tuple[Block, list[int], int, int]] = []  # block, class of each tag, class, words outside links
    # (element, left out, in the article, innermost element with a telling class)
    stack: list[tuple[str, bool, bool, int]] = []
    element, skipped, inside, doubt = "", False, False, 0
    outer = [0]  # for each element with a telling class, the next one around it
    text: list[str] = []
    tags: list[tuple[str, int]] = []
    end, linked, words = 0, False, 0

    def close() -> None:
        nonlocal text, tags, words
        if plain := " ".join("".join(text).split()):
            found.append((Block(plain, element, tuple(t for t, _ in tags), inside), [i for _, i in tags], doubt, words))
            tags = []
        text, words = [], 0

    for m in TAG.finditer(page):
        if not skipped and m.start() > end:
            text.append(html.unescape(page[end:m.start()]))
            words += 0 if linked else len(text[-1].split())
        end = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            elif name == "a":
                linked = not m[2] and "href" in m[4].lower()
            continue
        close()
        before = skipped, doubt
        if m[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
        elif name not in VOID:
            if name == "p" and stack and stack[-1][0] == "p":  # a paragraph ends the one before
                stack.pop()
            _, out, article, within = stack[-1] if stack else ("", False, False, 0)
            names = " ".join(a or b or c for a, b, c in NAME.findall(m[4])) if m[4] else ""
            out = out or name in LEFT_OUT or name == "header" and not article
            if names and not out and name not in ("body", "html", *ARTICLE):
                out = bool(COMMENT_NAMES.search(names))
                aside = bool(ASIDE_NAMES.search(names)) or not article and bool(HEADER_NAMES.search(names))
            else:
                aside = False
            if not out and (aside or name == "form"):
                outer.append(within)
                within = len(outer) - 1
            stack.append((name, out, article or name in ARTICLE, within))
        element, skipped, inside, doubt = stack[-1] if stack else ("", False, False, 0)
        if not (before[0] or skipped):
            tags.append((name, max(before[1], doubt)))
    if not skipped and end < len(page):
        text.append(html.unescape(page[end:]))
        words += 0 if linked else len(text[-1].split())
    close()
    return _without_asides(found, outer)


def _without_asides(found: list[tuple[Block, list[int], int, int]], outer: list[int]) -> list[Block]:
    """Leave out the elements with a telling class that hold at most half of the
    words outside links."""
    held = [0] * len(outer)
    for _, _, doubt, words in found:
        held[doubt] += words
    for i in range(len(outer) - 1, 0, -1):
        held[outer[i]] += held[i]
    gone = [False] * len(outer)
    for i in range(1, len(outer)):
        gone[i] = gone[outer[i]] or 2 * held[i] <= held[0]
    out: list[Block] = []
    before: list[str] = []
    for block, classes, doubt, _ in found:
        before += (tag for tag, i in zip(block.tags, classes) if not gone[i])
        if not gone[doubt]:
            out.append(block._replace(tags=tuple(before)))
            before = []
    return out


class Weights(NamedTuple):
    """Score of a word by its element, and cost of a tag by its name."""

    word: dict[str, float]
    tag: dict[str, float]


def fit(pages: list[str]) -> Weights:
    """Log-odds of lying in the article for words, and outside for tags, over the
    pages whose markup labels an article.

    Bounds keep words positive and tags negative, and a word above the two tags
    of its own block, so that short paragraphs at either end stay."""
    words, tags = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for page in pages:
        found = blocks(page)
        if any(b.labelled for b in found):
            for b in found:
                words[b.labelled][b.element] += len(b.text.split())
                tags[b.labelled].update(b.tags)
    odds = lambda yes, no, key: math.log((yes[key] + 1) / (no[key] + 1))
    return Weights({k: min(3.0, max(1.0, 1 + odds(words[True], words[False], k))) for k in words[True] | words[False]},
                   {k: min(0.4, max(0.01, odds(tags[False], tags[True], k))) for k in tags[True] | tags[False]})


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best stretch of a page, one on each line; the first of
    several equal ones."""
    found = blocks(page)
    labelled = any(b.labelled for b in found)
    most = MOST_INSIDE if labelled else MOST_BETWEEN
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, b in enumerate(found):
        if b.labelled == labelled:
            total -= min(most, sum(weights.tag.get(t, 0.2) for t in b.tags))
        if total <= 0:  # what came before costs more than it brings
            total, start = 0.0, i
        if b.labelled == labelled:
            total += weights.word.get(b.element, 1.0) * (b.text.count(" ") + 1)
        if total > best:
            best, span = total, (start, i + 1)
    return "\n".join(b.text for b in found[slice(*span)] if b.labelled == labelled)


def fitted(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Fit on at most ``sample_pages`` pages, one for each bucket of a hash, that
    hold an article or main element and up to MAX_HTML characters."""
    some = pages.filter(F.col("html").rlike("(?i)<(article|main)\\b") & (F.length("html") <= MAX_HTML))
    order = F.xxhash64("page_id")
    drawn = (some.groupBy(F.pmod(order, F.lit(sample_pages)).alias("bucket"))
             .agg(F.min_by("page_id", order).alias("page_id")))
    return fit([r.html for r in some.join(F.broadcast(drawn), "page_id").select("html").toLocalIterator()])


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks.  A missing page, or one without
    text, gives an empty text."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [main_text(page, weights) for page in pc.fill_null(batch.column("html"), "").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
             pa.array(list(map(len, found)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        mapped(step, "html"), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of a folder."""
    pages = load(spark, data_dir, PAGES)
    return extract_main_text(pages, fitted(pages))

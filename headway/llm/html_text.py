"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element is a line. Text lengths are summed over a
sliding window of lines; the main text begins where the sums surge and ends where they
dive to nothing. Lines in elements that never hold main text (menus, headers, footers,
notices, adverts, forms, comments) are left out. Text inside links has no length of its own,
except in headings, but stays where it stands within the main text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from headway.llm.batches import map_text, read_columns, schema_of, texts

# Lines summed at a time, and the sum of characters at which a text surges.
WINDOW = 3
SURGE = 40
# How much more text in an article or main element weighs than text elsewhere.
ARTICLE_WEIGHT = 4
# Short lines of this kind close a page, not its text.
LEGAL = re.compile(r"©|\(c\) *\d{4}|copyright|all rights reserved", re.I)
LEGAL_CHARS = 120

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>",
    re.I | re.S,
)
# Elements within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
OUTSIDE = frozenset("head title nav header footer aside form button dialog menu".split())
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
# A class or id marks page furniture if it has such a word and no others but those that say where it stands.
FURNITURE = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|popup|modal|newsletter|"
    r"subscribe|subscription|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|masthead|toolbar|"
    r"comments?|disqus|replies|respond|related|recommended|share|sharing|social|widget|pagination|pager|login|signup"
)
PLACE = re.compile(
    r"site|page|global|main|top|bottom|left|right|primary|secondary|sticky|fixed|mobile|desktop|post|posts|entry|article|"
    r"container|wrapper|wrap|inner|outer|box|bar|block|area|list|section|slot|unit|links?|buttons?|icons?|form|thread|\d*"
)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
SPACE = re.compile(r"\s+")


def _marks_furniture(token: str, in_article: bool) -> bool:
    """Whether one class or id, in lower case, names page furniture; headers of an article, post or entry don't."""
    words = re.split(r"[^a-z0-9]+", token.replace("side-bar", "sidebar"))
    named = {w for w in words if FURNITURE.fullmatch(w)}
    if named == {"header"} and (in_article or {"article", "post", "entry"} & set(words)):
        return False
    return bool(named) and all(w in named or PLACE.fullmatch(w) for w in words)


def _outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture. A header within an article holds its headline."""
    if name in OUTSIDE and not (name == "header" and in_article):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in OUTSIDE_ROLES:
            return True
        if key in ("class", "id") and any(_marks_furniture(token, in_article) for token in value.split()):
            return True
    return False


def lines_of(page: str, spare: tuple[str, ...] = ("main",)) -> list[tuple[str, int, bool]]:
    """The page's lines outside furniture as (text, characters outside links, within an article).

    Links in headings count as text. An end tag closes the nearest open element of its name and
    what is open inside that; one without a start tag only ends the line. What surrounds an
    element named in ``spare`` isn't furniture from there on.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = 0
    stack: list[tuple[str, bool]] = []  # open elements; whether each began furniture
    names: dict[str, int] = {}
    outside = 0

    def end_line() -> None:
        nonlocal linked
        if parts:
            text = SPACE.sub(" ", "".join(parts)).strip()
            if text and not outside:
                main = names.get("article", 0) + names.get("main", 0) > 0
                lines.append((text, max(0, len(text) - linked), main))
            parts.clear()
        linked = 0

    at = 0
    for m in TAG.finditer(page):
        if m.start() > at:
            piece = html.unescape(page[at : m.start()])
            parts.append(piece)
            if names.get("a") and not any(map(names.get, HEADINGS)):
                linked += len(piece.strip())
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            if m[1] and m[1].lower() not in INLINE:
                end_line()
            continue
        if name not in INLINE:
            end_line()
        elif name == "br":
            parts.append(" ")
        if m[2] or m[5]:
            while names.get(name):
                gone, furniture = stack.pop()
                names[gone] -= 1
                outside -= furniture
                if gone == name:
                    break
        elif name not in EMPTY:
            attributes = m[4] if m[3] else m[7]
            if name in ("p", "li") and stack and stack[-1][0] == name:  # these end where the next begins
                names[name] -= 1
                outside -= stack.pop()[1]
            if not attributes.endswith("/"):
                if outside and name in spare:
                    stack, outside = [(open_, False) for open_, _ in stack], 0
                began = _outside(name, attributes, names.get("article", 0) > 0)
                stack.append((name, began))
                names[name] = names.get(name, 0) + 1
                outside += began
    parts.append(html.unescape(page[at:]))
    end_line()
    return lines


def main_text(page: str, window: int = WINDOW, surge: int = SURGE) -> str:
    """The main text's lines, joined by line feeds.

    It runs from the first line at which the window's sum surges to the last one before the
    sums dive for good; without a surge it begins with the longest block. An article or main
    element weighs its text up. Where that outweighs the rest of the page, the rest has no
    length, and each line within has, so that the text surges and dives with the element.
    Furniture inside the main text is left out and doesn't end it.
    """
    # An article may stand in what looks like furniture.
    lines = lines_of(page) or lines_of(page, ("main", "article"))
    inside = np.array([main for *_, main in lines], bool)
    sizes = np.array([0 if LEGAL.search(text) and len(text) < LEGAL_CHARS else size for text, size, _ in lines])
    if ARTICLE_WEIGHT * sizes[inside].sum() > sizes[~inside].sum():
        lines = [line for line in lines if line[2]]
        sizes = surge + sizes[inside]
    if not sizes.any():
        return ""
    sums = np.convolve(np.r_[sizes, np.zeros(window - 1, int)], np.ones(window, int), "valid")  # of a line and those after it
    starts = np.flatnonzero((sizes > 0) & (sums >= surge))
    start = int(starts[0] if len(starts) else np.argmax(sums))
    while not len(starts) and start and sizes[start - 1]:
        start -= 1
    start += int(np.argmax(sizes[start:] > 0))
    # Links between two parts of the text belong to it, however many.
    last = np.flatnonzero(sums)[-1]
    return "\n".join(text for text, *_ in lines[start : last + 1])


def extract_text(pages: DataFrame, column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole of ``column``.

    A null or empty page gives an empty text. Columns of ``pages``, or those in ``keep``,
    pass through; one already named ``text`` is replaced.
    """
    names = [c for c in keep or pages.columns if c != "text"]

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = pa.array(map(main_text, texts(batch, column)), pa.string())
            return pa.record_batch([*map(batch.column, names), found], [*names, "text"])

        return step

    return map_text(pages, column, make, schema_of(pages.select(*names), "text string"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract_text(read_columns(spark, base, "pages", "page_id", "url", "html"), keep=["page_id", "url"])
    return found.selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")

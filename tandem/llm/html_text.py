"""Main text of web pages.

A page is cut into a flat list of text blocks at its block-level tags. Each block is
described by its number of words, the share of them inside links, the same two
figures of the blocks before and after it, and whether the elements around it mark
main content or page furniture, and whether it is a heading or list item. A decision tree, trained on the small table
``LABELLED_BLOCKS``, decides which blocks belong to the main text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page; it ends at the closing tag, whatever stands inside.
RAW_TAGS = frozenset("script style title textarea noscript template iframe svg math object canvas audio video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset("nav aside footer form button select menu dialog head".split())
CONTENT_TAGS = frozenset("article main".split())
#: Kinds of blocks, by the innermost of these elements around them.
KINDS = {"h1": 2, "h2": 2, "h3": 2, "h4": 2, "h5": 2, "h6": 2, "li": 1, "article": 0, "main": 0, "section": 0, "table": 0}
FURNITURE_NAMES = frozenset(
    "nav navbar navigation menu menubar footer sidebar aside cookie cookies consent notice alert banner ad ads advert advertisement advertising promo "
    "promotion sponsor sponsored related recommended share sharing social comment comments commentlist reply replies respond disqus newsletter "
    "subscribe signup login search breadcrumb breadcrumbs pagination pager popup modal overlay widget toolbar copyright hidden complementary "
    "contentinfo dialog".split()
)
#: A name with one of these as its first or last part says how the whole page is laid out: "no-sidebar", "search-page".
LAYOUT_FIRST, LAYOUT_LAST = frozenset("has no with without".split()), frozenset("page layout".split())
CONTENT_NAMES = frozenset("article content main post entry story body text maincontent articlebody".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>|<[!?/][^>]*+>""", re.DOTALL)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
_MAY_CONCEAL = re.compile(r"hidden|display", re.IGNORECASE)
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_FORM = re.compile(r"<form\b", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: A form with so many words of text and no other text on its page is taken for the page itself.
FORM_WORDS = 40

#: Blocks labelled by hand. Columns: words and link share of the block, of the one before and of the one after; mark of the
#: elements around it (1 content, -1 furniture, 0 neither); whether the page marks its content, that is, most of the words outside
#: links and furniture; kind of block (2 heading, 1 list item, 0 other); 1 if it is main text.
LABELLED_BLOCKS = """
60 0.0 45 0.0 80 0.0  1 1 0 1
 9 0.0  5 1.0 60 0.0  1 1 0 1
 1 0.0 60 0.0 40 0.0  1 1 0 1
 2 0.0  0 0.0  0 0.0  1 1 0 1
25 0.2 60 0.0 30 0.1  1 1 0 1
 8 0.0  3 1.0 40 0.0  1 1 0 1
50 0.0 10 0.0  4 0.0  1 1 0 1
 3 0.0  8 0.0  9 0.0  1 1 0 1
 1 0.0  1 0.0  1 0.0  1 1 0 1
30 0.0 25 0.0  3 1.0  1 1 0 1
15 0.0  2 0.0 12 0.0  1 1 0 1
12 0.5 40 0.0 35 0.0  1 1 0 1
 6 1.0 40 0.0 35 0.0  1 1 0 1
 4 0.0  3 0.0  5 0.0  1 1 0 1
 2 1.0  2 1.0  2 1.0  1 1 0 0
 3 1.0  2 1.0  1 1.0  1 1 0 0
 1 1.0  2 1.0  3 1.0  1 1 0 0
 2 1.0  2 1.0  2 1.0 -1 1 0 0
 1 1.0  1 1.0  8 0.0 -1 1 0 0
40 0.0  9 0.0 30 0.0 -1 1 0 0
 1 1.0  1 1.0 60 0.0 -1 1 0 0
 9 0.0 60 0.0 45 0.0 -1 1 0 0
 2 0.5 50 0.0  2 1.0 -1 1 0 0
30 0.0 40 0.0 35 0.0 -1 1 0 0
55 0.0 25 0.0 40 0.0 -1 1 0 0
 8 0.0 35 0.0 60 0.0 -1 0 0 0
 5 0.0 12 0.0 30 0.0 -1 0 0 0
35 0.0 30 0.0 45 0.0 -1 0 0 0
 8 0.0  1 1.0  9 0.0 -1 1 0 0
12 0.1 60 0.0  0 0.0 -1 1 0 0
70 0.0 20 0.0 10 0.0 -1 0 0 0
 3 0.0 30 0.0 40 0.0 -1 0 0 0
12 0.0  1 1.0 10 0.0  0 1 0 0
10 0.0 60 0.0 70 0.0  0 1 0 0
60 0.0 30 0.0 45 0.0  0 1 0 0
45 0.0  5 0.3 20 0.0  0 1 0 0
 2 1.0  2 1.0  2 1.0  0 1 0 0
60 0.0 45 0.0 50 0.0  0 0 0 1
30 0.1 50 0.0 25 0.0  0 0 0 1
18 0.0  2 1.0 40 0.0  0 0 0 1
 7 0.0  2 1.0 45 0.0  0 0 0 1
 3 0.0 50 0.0 60 0.0  0 0 0 1
 5 0.0 30 0.0 35 0.0  0 0 0 1
25 0.0  8 0.0  3 1.0  0 0 0 1
 2 1.0  2 1.0  2 1.0  0 0 0 0
 4 1.0  3 1.0 40 0.0  0 0 0 0
15 0.8  3 1.0  4 1.0  0 0 0 0
30 0.7 12 0.8  9 0.9  0 0 0 0
 3 0.0  2 1.0  3 1.0  0 0 0 0
 5 0.0  4 1.0  0 0.0  0 0 0 0
 6 0.2  3 1.0  2 0.0  0 0 0 0
 2 1.0  0 0.0 60 0.0  1 1 2 1
 4 1.0  2 1.0 40 0.0  1 1 2 1
 1 1.0  3 1.0  2 1.0  1 1 2 1
 3 1.0  2 1.0  2 1.0  1 1 2 1
 1 1.0 30 0.0  1 1.0  1 1 1 1
 2 1.0  1 1.0  2 1.0  1 1 1 1
 3 1.0  2 1.0  1 1.0  1 1 1 1
 1 1.0  2 1.0 40 0.0  1 1 1 1
10 0.0  2 1.0  2 1.0  1 1 0 1
 2 0.0  1 1.0  3 1.0  1 1 0 1
 1 0.0  2 1.0  2 1.0  1 1 0 1
 3 0.3  1 1.0  2 1.0  1 1 0 1
 6 1.0  1 1.0  2 1.0  1 1 0 1
20 1.0  2 1.0  3 1.0  1 1 0 1
"""


@dataclass
class Block:
    text: str
    words: int
    linked: int
    mark: int
    kind: int


def _concealed(attributes: str) -> bool:
    """Whether an element's attributes keep it from being shown; what other attributes say does not count."""
    if not _MAY_CONCEAL.search(attributes):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    return "hidden" in values or values.get("aria-hidden", "").strip().lower() == "true" or bool(_NOT_SHOWN.search(values.get("style", "")))


def _mark(tag: str, attributes: str, around: int, furniture_tags: frozenset[str] = FURNITURE_TAGS) -> int:
    """What an element says about its content, given the mark around it; furniture stays furniture."""
    if around < 0 or tag in furniture_tags or _concealed(attributes):
        return -1
    if tag in CONTENT_TAGS:
        around = 1
    if tag in ("body", "html") or not attributes.strip():
        return -1 if tag == "header" and around == 0 else around
    given = [[p.lower() for p in _NAME_PART.findall(name)] for m in _NAMED.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    content = any(not CONTENT_NAMES.isdisjoint(parts) for parts in given)
    names = {p for parts in given if parts and parts[0] not in LAYOUT_FIRST and parts[-1] not in LAYOUT_LAST for p in parts}
    furniture = bool(names & FURNITURE_NAMES)
    if furniture and (not content or names & {"comment", "comments", "ad", "ads", "related"}):
        return -1
    if (tag == "header" or "header" in names) and around == 0 and not content:
        return -1
    return 1 if content else around


def blocks(html: str, furniture_tags: frozenset[str] = FURNITURE_TAGS) -> list[Block]:
    """The text blocks of a page in order. Character references are decoded and white space becomes one space."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    in_link, at = False, 0

    def close() -> None:
        text = " ".join("".join(t for t, _ in parts).split())
        if text:
            linked = sum(len(t.split()) for t, link in parts if link)
            words = text.count(" ") + 1
            found.append(Block(text, words, min(linked, words), *stack[-1][1:]))
        parts.clear()

    while tag := _TAG.search(html, at):
        if tag.start() > at:
            parts.append((unescape(html[at : tag.start()]), in_link))
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in BLOCK_TAGS:
            close()
            in_link = False
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
            elif name not in VOID_TAGS and name not in ("p", "hr"):
                stack.append((name, _mark(name, tag[3], stack[-1][1], furniture_tags), KINDS.get(name, stack[-1][2])))
            elif name == "p" and tag[3].strip() and _mark(name, tag[3], stack[-1][1]) < 0:
                stack.append((name, -1, stack[-1][2]))
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            parts.append((" ", False))
        elif name in RAW_TAGS and not tag[1] and not tag[3].endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
    parts.append((unescape(html[at:]), in_link))
    close()
    return found


def block_features(page: list[Block]) -> np.ndarray:
    """One row per block, with the columns of ``LABELLED_BLOCKS`` but the label."""
    own = np.array([(b.words, b.linked / b.words) for b in page], dtype=float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    marks, kinds = np.array([(b.mark, b.kind) for b in page], dtype=float).reshape(-1, 2).T
    plain = np.array([b.words - b.linked for b in page], dtype=float)
    marked = plain[marks > 0].sum() > plain[marks == 0].sum()
    return np.column_stack([own, around[:-2], around[2:], marks, np.full(len(page), float(marked)), kinds])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | int:
    """A binary decision tree ``(column, threshold, tree up to it, tree above it)`` by least Gini impurity."""
    majority = int(2 * labels.sum() >= len(labels))
    if depth == 0 or labels.min() == labels.max():
        return majority
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, column] <= threshold
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, float(threshold), below)
    if best is None:
        return majority
    _, column, threshold, below = best
    return column, threshold, grow_tree(rows[below], labels[below], depth - 1), grow_tree(rows[~below], labels[~below], depth - 1)


@lru_cache
def main_text_tree() -> tuple | int:
    """The tree trained on ``LABELLED_BLOCKS``."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def decide(tree: tuple | int, row: np.ndarray) -> int:
    while isinstance(tree, tuple):
        column, threshold, low, high = tree
        tree = low if row[column] <= threshold else high
    return tree


def _main_text(page: list[Block]) -> str:
    tree = main_text_tree()
    return "\n".join(b.text for b, row in zip(page, block_features(page).tolist()) if decide(tree, row))


def page_text(html: str | None) -> str:
    """Main text of one page, its blocks joined by line feeds.

    Some pages are one form as a whole. So where nothing else is main text, a form may
    hold it, if it marks an article or has ``FORM_WORDS`` words of text.
    """
    html = html or ""
    found = _main_text(blocks(html))
    if found or not _FORM.search(html):
        return found
    page = blocks(html, FURNITURE_TAGS - {"form"})
    inside = _main_text(page)
    return inside if any(b.mark > 0 for b in page) or inside.count(" ") >= FORM_WORDS else ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row; a null or empty page, and one without main text, gives an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(p) for p in pages], dtype=object)

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), extract(F.col(html_col)).alias("text"))

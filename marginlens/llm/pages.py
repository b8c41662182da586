"""Extracting the main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. A decision tree tells
main text from the rest by a block's words and link density, those of its
neighbours, and whether it stands in an element for content or for page furniture.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marginlens.sources.runtime import ship_package

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^'">]|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is never text of the page.
_SKIPPED = {"script", "style", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_CONTENT = {"article", "main"}
# Words of a class, id or role that tell what an element is for, and words that such names may have besides. A name
# with any other word says something else: 'share-buttons' are furniture, a 'share-price-report' is not.
_FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal newsletter "
    "subscribe menu nav navigation navbar breadcrumb breadcrumbs header footer sidebar widget related share social comment comments reply "
    "replies search complementary contentinfo login".split()
)
_PLAIN_WORDS = set(
    "site page top bottom left right main primary secondary global list lists box bar wrap wrapper container section area block item items "
    "link links button buttons slot unit inner outer post posts article articles story stories form text js".split()
)
_CONTENT_NAMES = re.compile(r"(?:^|[^a-z])(?:article|main|content|post|entry|story)(?:$|[^a-z])")


def _names_furniture(names: str) -> bool:
    """Whether any name of an element is made of words for page furniture."""
    for name in names.replace('"', " ").replace("'", " ").split():
        words = set(re.findall(r"[a-z]+", name))
        if words & _FURNITURE_WORDS and words <= _FURNITURE_WORDS | _PLAIN_WORDS:
            return True
    return False


# Invented pages, each as its blocks in order: words, link density, whether the block stands inside a content element
# and inside page furniture, and whether it is main text.
LABELLED_PAGES = (
    # An article that fills the page from its first line to its last.
    ((7, 0.0, 1, 0, 1), (45, 0.0, 1, 0, 1), (90, 0.05, 1, 0, 1), (3, 0.0, 1, 0, 1), (30, 0.0, 1, 0, 1)),
    # Menu, article, footer of links.
    ((1, 1.0, 0, 1, 0), (1, 1.0, 0, 1, 0), (9, 0.0, 1, 0, 1), (60, 0.0, 1, 0, 1), (2, 0.0, 1, 0, 1), (4, 1.0, 0, 1, 0), (2, 1.0, 0, 1, 0)),
    # Lines that are links, between paragraphs of an article; asides and comments of many words.
    ((1, 0.0, 1, 0, 1), (6, 1.0, 1, 0, 1), (40, 0.3, 1, 0, 1), (3, 1.0, 1, 0, 1), (35, 0.0, 1, 1, 0), (12, 0.0, 1, 0, 1), (70, 0.0, 0, 1, 0), (25, 0.0, 0, 1, 0)),
    ((80, 0.0, 0, 1, 0), (5, 0.0, 1, 0, 1), (120, 0.0, 1, 0, 1), (14, 0.0, 0, 1, 0), (5, 0.0, 1, 1, 0), (2, 1.0, 1, 0, 1), (6, 0.0, 0, 1, 0)),
    ((4, 1.0, 1, 0, 1), (2, 1.0, 1, 0, 1), (15, 0.8, 1, 0, 1), (2, 0.0, 1, 0, 1), (1, 0.0, 1, 0, 1), (8, 0.6, 1, 0, 1), (3, 0.0, 1, 0, 1), (1, 1.0, 1, 0, 1)),
    ((2, 0.0, 1, 0, 1), (2, 0.0, 1, 0, 1), (5, 0.0, 1, 0, 1), (6, 0.0, 1, 0, 1), (25, 1.0, 1, 0, 1), (4, 0.0, 1, 0, 1), (3, 0.0, 0, 1, 0), (20, 0.0, 0, 1, 0)),
    # Pages without elements for content or furniture.
    ((1, 1.0, 0, 0, 0), (2, 1.0, 0, 0, 0), (60, 0.0, 0, 0, 1), (35, 0.1, 0, 0, 1), (90, 0.05, 0, 0, 1), (3, 1.0, 0, 0, 0)),
    ((30, 0.8, 0, 0, 0), (12, 0.9, 0, 0, 0), (25, 0.0, 0, 0, 1), (20, 0.2, 0, 0, 1), (16, 0.9, 0, 0, 0), (9, 0.7, 0, 0, 0)),
    ((2, 1.0, 0, 0, 0), (18, 0.0, 0, 0, 1), (8, 0.0, 0, 0, 1), (70, 0.0, 0, 0, 1), (40, 0.7, 0, 0, 0), (15, 0.0, 0, 0, 1), (28, 0.25, 0, 0, 1)),
    ((5, 0.0, 0, 0, 1), (50, 0.0, 0, 0, 1), (7, 0.0, 0, 0, 1), (33, 0.0, 0, 0, 1), (6, 1.0, 0, 0, 0), (1, 1.0, 0, 0, 0)),
    # Lists of links with short captions.
    ((4, 0.0, 0, 0, 0), (3, 1.0, 0, 0, 0), (2, 1.0, 0, 0, 0), (5, 0.0, 0, 0, 0), (3, 1.0, 0, 0, 0), (6, 0.6, 0, 0, 0), (2, 0.0, 0, 0, 0)),
)


def _features(blocks: list[tuple]) -> list[tuple]:
    """For each block of (words, link density, content, furniture): its own and its neighbours' words and link density, and where it stands."""
    around = [(0, 0.0), *(b[:2] for b in blocks), (0, 0.0)]
    return [(*b[:2], *before, *after, *b[2:4]) for before, b, after in zip(around, blocks, around[2:], strict=False)]


def _grow(x: np.ndarray, y: np.ndarray, depth: int):
    """A decision tree: a share of main text, or (feature, cut, tree up to the cut, tree above)."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    cuts = [(f, (a + b) / 2) for f in range(x.shape[1]) for values in [np.unique(x[:, f])] for a, b in zip(values, values[1:], strict=False)]
    if not cuts:
        return float(y.mean())
    feature, cut = min(cuts, key=lambda c: impurity(y[x[:, c[0]] <= c[1]]) + impurity(y[x[:, c[0]] > c[1]]))
    low = x[:, feature] <= cut
    return feature, cut, _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


def learn_blocks(pages=LABELLED_PAGES, depth: int = 6):
    """A decision tree from pages of labelled blocks, and from all parts of them, since a page may begin and end anywhere."""
    parts = [page[a:b] for page in pages for a in range(len(page)) for b in range(a + 1, len(page) + 1)]
    x = np.array([f for part in parts for f in _features(part)], float)
    return _grow(x, np.array([b[4] for part in parts for b in part], float), depth)


def _is_main(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if features[feature] <= cut else high
    return tree >= 0.5


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """Blocks of text in page order: text, words, link density, inside content, inside page furniture."""
    blocks, parts, linked = [], [], 0
    opened: list[tuple[str, int, int]] = []  # name, content, furniture
    in_link, at = False, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, content, furniture = opened[-1] if opened else ("", 0, 0)
            blocks.append((text, len(text.split(" ")), min(1.0, linked / len(text)), content, furniture))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(" ".join(html.unescape(text).split()))

    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in _SKIPPED and not closing:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name in _SKIPPED or name in _INLINE:
            continue
        close()
        if closing:
            names = [o[0] for o in opened]
            if name in names:
                del opened[len(names) - 1 - names[::-1].index(name) :]
        elif name not in _VOID and not tag[3].endswith("/"):
            if name == "p" and opened and opened[-1][0] == "p":
                opened.pop()  # a paragraph ends where the next begins
            _, content, furniture = opened[-1] if opened else ("", 0, 0)
            names = " ".join(_NAMES.findall(tag[3])).lower()
            is_content = name in _CONTENT or bool(_CONTENT_NAMES.search(names))
            is_furniture = name in _FURNITURE or _names_furniture(names) and name not in ("html", "body", *_CONTENT)
            opened.append((name, int(content or is_content), int(furniture or is_furniture)))
    add(page[at:])
    close()
    return blocks


def main_text(page: str, tree) -> str:
    """The blocks of main text, joined by newlines."""
    blocks = text_blocks(page)
    return "\n".join(b[0] for b, f in zip(blocks, _features([b[1:] for b in blocks]), strict=True) if _is_main(tree, f))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of (page_id, url, html).

    Text is empty where html is null, empty or without main text. Unclosed and
    unfinished tags are allowed.
    """
    ship_package(pages.sparkSession)
    tree = learn_blocks()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(p, tree) for p in batch["html"].fillna("")])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")

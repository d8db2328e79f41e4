"""The main text of web pages.

A page is cut into flat text blocks.  Each block is described by its number of
words and its link density, those of its neighbours, and two hints: whether an
element around it is named as page furniture, and whether it is in an article.  A
decision tree, trained on the small labelled table below, says which blocks are
article text.  On pages that name nothing it has only words and links to go by.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that never hold running text.
SILENT = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video select option button textarea".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a block of text; every other one starts a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br".split()
)
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog".split())
#: How surely an element holds the article.
ARTICLE_TAGS = {"main": 1, "article": 2}
#: Headings carry anchors in their names, not roles.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: How legal lines begin that stand outside any such element.
LEGAL_LINE = re.compile(r"©|\(c\)|copyright\s*(?:©|\(c\)|\d{4})", re.IGNORECASE)
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo recommended related reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside one of them; any other gives the name another meaning, as in related-work or has-sidebar.
NEUTRAL_WORDS = frozenset(
    "area bar block bottom box center column container content desktop fixed first form global group header inner item items "
    "js last left link links list lower main mobile module outer panel primary right row secondary section site small sticky "
    "text top upper wrap wrapper".split()
)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")
#: Blocks labelled by hand: the features above, links being a share of the words, and 1 for article text.
LABELLED_BLOCKS = (
    # paragraphs, headings, captions and one-word lines inside an article element
    (84, 0.00, 9, 0.0, 61, 0.0, 0, 1, 1),
    (9, 0.00, 4, 1.0, 84, 0.0, 0, 1, 1),
    (1, 0.00, 40, 0.0, 33, 0.0, 0, 1, 1),
    (2, 0.00, 1, 0.0, 5, 0.3, 0, 1, 1),
    (45, 0.20, 12, 0.0, 0, 0.0, 0, 1, 1),
    (3, 1.00, 55, 0.0, 48, 0.0, 0, 1, 1),
    (1, 0.00, 0, 0.0, 0, 0.0, 0, 1, 1),
    (12, 0.50, 30, 0.1, 7, 0.2, 0, 1, 1),
    (150, 0.05, 1, 0.0, 2, 0.0, 0, 1, 1),
    # the same just before a menu, a footer or a list of links
    (33, 0.00, 28, 0.0, 2, 1.0, 0, 1, 1),
    (5, 0.00, 33, 0.0, 4, 1.0, 0, 1, 1),
    (1, 0.00, 3, 1.0, 6, 0.9, 0, 1, 1),
    (64, 0.10, 2, 1.0, 1, 1.0, 0, 1, 1),
    (1, 0.00, 80, 0.0, 2, 0.5, 0, 1, 1),
    (2, 0.00, 50, 0.0, 2, 1.0, 0, 1, 1),
    (3, 0.00, 12, 0.0, 4, 1.0, 0, 1, 1),
    (4, 0.00, 3, 0.0, 9, 0.6, 0, 1, 1),
    (2, 0.50, 1, 0.0, 0, 0.0, 0, 1, 1),
    (20, 0.00, 1, 1.0, 12, 0.9, 0, 1, 1),
    # link lists inside an article element
    (3, 1.00, 2, 1.0, 4, 1.0, 0, 1, 0),
    (2, 1.00, 3, 1.0, 2, 1.0, 0, 1, 0),
    (5, 1.00, 4, 1.0, 3, 1.0, 0, 1, 0),
    # menus, adverts, notices, comments, footers: long or short, linked or not
    (1, 1.00, 0, 0.0, 1, 1.0, 1, 0, 0),
    (60, 0.00, 80, 0.0, 70, 0.0, 1, 1, 0),
    (9, 0.00, 3, 1.0, 12, 0.0, 1, 0, 0),
    (120, 0.02, 90, 0.0, 1, 1.0, 1, 0, 0),
    (35, 0.10, 60, 0.0, 0, 0.0, 1, 1, 0),
    (14, 0.00, 75, 0.0, 0, 0.0, 1, 0, 0),
    (48, 0.00, 44, 0.0, 52, 0.0, 1, 0, 0),
    (7, 0.00, 66, 0.0, 31, 0.0, 1, 1, 0),
    # pages without an article element: long paragraphs, short ones and headings beside long ones
    (70, 0.02, 8, 0.0, 64, 0.0, 0, 0, 1),
    (38, 0.10, 55, 0.0, 20, 0.0, 0, 0, 1),
    (18, 0.00, 41, 0.0, 37, 0.1, 0, 0, 1),
    (22, 0.15, 2, 1.0, 90, 0.0, 0, 0, 1),
    (6, 0.00, 2, 1.0, 58, 0.0, 0, 0, 1),
    (4, 0.00, 62, 0.0, 45, 0.0, 0, 0, 1),
    (110, 0.00, 0, 0.0, 0, 0.0, 0, 0, 1),
    (3, 0.00, 0, 0.0, 0, 0.0, 0, 0, 1),
    (2, 0.00, 70, 0.0, 0, 0.0, 0, 0, 1),
    (4, 0.00, 40, 0.0, 3, 0.0, 0, 0, 1),
    (52, 0.00, 47, 0.0, 3, 1.0, 0, 0, 1),
    (29, 0.05, 60, 0.0, 2, 1.0, 0, 0, 1),
    # pages without an article element: link lists, stray labels, legal lines at the end
    (4, 1.00, 3, 1.0, 2, 1.0, 0, 0, 0),
    (25, 0.90, 6, 1.0, 4, 1.0, 0, 0, 0),
    (2, 0.00, 3, 1.0, 1, 1.0, 0, 0, 0),
    (6, 0.00, 1, 1.0, 4, 0.8, 0, 0, 0),
    (12, 0.60, 5, 0.9, 3, 1.0, 0, 0, 0),
    (5, 0.20, 2, 0.0, 3, 0.5, 0, 0, 0),
    # the same right after the text
    (2, 1.00, 64, 0.0, 2, 1.0, 0, 0, 0),
    (1, 1.00, 12, 0.0, 1, 1.0, 0, 0, 0),
    (3, 1.00, 47, 0.0, 0, 0.0, 0, 0, 0),
    (7, 0.85, 90, 0.1, 5, 1.0, 0, 0, 0),
    (4, 0.50, 38, 0.0, 0, 0.0, 0, 0, 0),
    # and right before it
    (1, 1.00, 0, 0.0, 64, 0.0, 0, 0, 0),
    (3, 1.00, 2, 1.0, 7, 0.0, 0, 0, 0),
)


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: a label, or (feature, threshold, tree up to it, tree above it)."""
    best = None
    for feature in range(rows.shape[1]) if 0 < labels.sum() < len(labels) else ():
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, threshold, low
    if best is None:
        return bool(2 * labels.sum() >= len(labels))
    _, feature, threshold, low = best
    return feature, threshold, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def block_tree():
    table = np.array(LABELLED_BLOCKS, float)
    # Long comments and notices read like the article: in page furniture, no such block is part of it.
    named = table.copy()
    named[:, FEATURES.index("furniture")], named[:, -1] = 1, 0
    table = np.concatenate([table, named])
    return grow_tree(table[:, :-1], table[:, -1])


def is_article(block: tuple, tree) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if block[feature] <= threshold else high
    return tree


def names_furniture(names: str) -> bool:
    """Whether one of the blank-separated ``names`` of an element means page furniture."""
    for name in names.split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & FURNITURE_WORDS and words <= FURNITURE_WORDS | NEUTRAL_WORDS:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, furniture, article) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, int]] = []
        self.pieces: list[str] = []
        self.linked = 0
        # What holds inside each open element: silent, furniture (1 by its name, 2 by its tag), article, link.
        self.open: list[tuple[str, tuple[bool, int, int, bool]]] = []
        self.count: Counter[str] = Counter()
        self.inside = (False, 0, 0, False)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, text.count(" ") + 1, self.linked, self.inside[1] > 0, self.inside[2]))
        self.pieces, self.linked = [], 0

    def leave(self, tag: str) -> None:
        """Close the nearest open ``tag`` and what is open within it."""
        while self.count[tag]:
            name, _ = self.open.pop()
            self.count[name] -= 1
            self.inside = self.open[-1][1] if self.open else (False, 0, 0, False)
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.count["p"]:
                self.leave("p")
            if tag == "li" and self.open and self.open[-1][0] == "li":
                self.leave("li")
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        silent, furniture, article, link = self.inside
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        marked = bool(names) and tag not in HEADINGS and tag not in ("html", "body", *ARTICLE_TAGS) and names_furniture(names)
        if tag in ARTICLE_TAGS and furniture == 1:
            furniture = 0  # whatever the element around an article is called
        if tag in FURNITURE_TAGS or tag == "header" and not article or any(k == "hidden" for k, _ in attrs):
            furniture = 2
        furniture = max(furniture, marked)
        if marked and tag in INLINE:
            self.end_block()
        self.inside = silent or tag in SILENT, furniture, max(article, ARTICLE_TAGS.get(tag, 0)), link or tag == "a"
        self.open.append((tag, self.inside))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        before = self.inside
        if tag not in INLINE:
            self.end_block()
        elif self.count[tag] and self.open[-1][0] == tag and before[1] and not (len(self.open) > 1 and self.open[-2][1][1]):
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.inside[0]:
            self.pieces.append(data)
            if self.inside[3]:
                self.linked += len(data.split())


def main_text(html: str) -> str:
    """The article text of one page: its blocks in page order, one per line.

    Character references are decoded and white space within a block becomes one
    blank.  Without html, or without article text, the result is empty.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    tree, blocks = block_tree(), parser.blocks
    sizes = [(0, 0.0), *((words, min(linked / words, 1.0)) for _, words, linked, _, _ in blocks), (0, 0.0)]
    # What is around the articles of a page counts as outside, unless it holds more text than they do.
    held = Counter()
    for _, words, linked, furniture, article in blocks:
        held[article] += 0 if furniture else max(words - linked, 0)
    least = 2 if held[2] and held[2] >= held[1] else 1
    kept = []
    for i, (text, _, _, furniture, article) in enumerate(blocks, 1):
        article = article >= least
        furniture = furniture or not article and (held[1] + held[2] > held[0] or bool(LEGAL_LINE.match(text)))
        if is_article((*sizes[i], *sizes[i - 1], *sizes[i + 1], furniture, article), tree):
            kept.append(text)
    return "\n".join(kept)


@F.pandas_udf(StringType())
def article_text(pages: pd.Series) -> pd.Series:
    """:func:`main_text` of each page; empty for null."""
    return pd.Series([main_text(html) if html else "" for html in pages], dtype=object)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; other columns are ignored."""
    texts = pages.select("page_id", "url", article_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))

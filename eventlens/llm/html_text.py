"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat list of text blocks. Each is described by its words and share of link text,
those of the blocks before and after it, and what its markup says: whether it is a paragraph, lies in an article, or
in something named as page furniture. A decision tree trained on a small labelled table keeps or drops it.

Defined results for odd input: a null or empty page, and one without main text, gives an empty text; broken
markup is read as far as it goes; repeated rows get equal answers; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlens.llm.labelled_pages import LABELLED_PAGES

COMMENT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
# The last part matches a tag whose quotes leave it open to the end of the page.
TAG = re.compile(COMMENT + r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>"']*+>|(<)(?=/?[a-zA-Z])""", re.S)
# From there on quotes mean nothing.
PLAIN_TAG = re.compile(COMMENT + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>()", re.S)
# Elements whose content is never shown as text of the page.
UNSEEN = frozenset("head script style noscript template title textarea select svg iframe object canvas audio video math".split())
# Elements that run on inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
FURNITURE = frozenset("nav footer aside form dialog menu button fieldset".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption td th".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Whole names in class, id and role that mark page furniture, such as "sidebar" and "main-menu-2", but not "no-sidebar".
FURNITURE_NAMES = re.compile(
    r"(?:(?:main|site|page|post|article|top|left|right|bottom|primary|secondary|global|sub|user|reader|cookie|email|google|mobile|sticky)[-_]*)*"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|navigation|nav|navbar|menu|breadcrumbs?|sidebar|footer|comments?|disqus|respond|"
    r"responses|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|toolbar|"
    r"search|widget|complementary|contentinfo)"
    r"(?:[-_]*(?:area|bar|block|body|box|buttons?|container|content|form|inner|items?|links?|list|notice|posts?|section|slot|text|thread|unit|"
    r"widget|wrap|wrapper|\d+))*", re.I
)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Block:
    """One block of text: where it starts in the page, its words, those in links, and what its markup says."""

    start: int
    text: str
    words: int
    linked: int
    paragraph: bool
    article: bool
    furniture: bool


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space made single, character references decoded."""
    blocks: list[Block] = []
    pieces: list[str] = []
    links: list[str] = []
    # Open elements that are not inline: name, inside an article, inside furniture.
    stack: list[tuple[str, bool, bool]] = [("", False, False)]
    opened = Counter([""])
    position, began, in_link, holder = 0, 0, False, ""
    # Without another ">" there is no further tag.
    tags, last = TAG, page.rfind(">") + 1

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(began, text, text.count(" ") + 1, len(html.unescape(" ".join(links)).split()),
                                holder in PARAGRAPHS, *stack[-1][1:]))
        pieces.clear()
        links.clear()

    def add(text: str) -> None:
        nonlocal began
        if text:
            if not pieces:
                began = position
            pieces.append(text)
            if in_link:
                links.append(text)

    while match := tags.search(page, position, last):
        if match[4]:
            tags = PLAIN_TAG
            continue
        add(page[position : match.start()])
        position = match.end()
        if not match[2]:
            continue
        name, closing, attributes = match[2].lower(), bool(match[1]), match[3]
        if name in UNSEEN and not closing:
            if name != "svg":
                close_block()
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, position, last)
                # An unclosed head ends where the body begins.
                end = end or (re.compile(r"(?=<body)", re.I).search(page, position) if name == "head" else None)
                position = end.end() if end else len(page)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            add(" ")
        elif name not in INLINE:
            close_block()
            in_link, holder = False, "" if closing else name
            if closing:
                while opened[name]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
            elif name not in ("p", "hr", "meta", "link", "li", "html", "body"):
                _, article, furniture = stack[-1]
                marked = name in FURNITURE or name == "header" and not article or bool(HIDDEN.search(attributes))
                marked = marked or any(FURNITURE_NAMES.fullmatch(n) for value in NAMES.findall(attributes) for n in value.strip("\"'").split())
                opened[name] += 1
                stack.append((name, article or name in ("article", "main"), furniture or marked))
    add(page[position:])
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and link density of each block, the one before and the one after, and the marks of its markup."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([[0, 0], own, [0, 0]])
    marks = np.array([(b.paragraph, b.article, b.furniture) for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, padded[:-2], padded[2:], marks])


@dataclass
class Tree:
    """A node of a binary decision tree; a leaf has no ``below``."""

    keep: bool
    feature: int = 0
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.below is None or self.above is None:
            return np.full(len(features), self.keep)
        low = features[:, self.feature] <= self.limit
        out = np.empty(len(features), bool)
        out[low], out[~low] = self.below.predict(features[low]), self.above.predict(features[~low])
        return out


def grow_tree(features: np.ndarray, keep: np.ndarray, depth: int = 6) -> Tree:
    """Split where the Gini impurity falls most, until nodes are pure or ``depth`` is used up."""
    leaf = Tree(bool(keep.mean() >= 0.5))
    if depth == 0 or keep.all() or not keep.any():
        return leaf
    best = (2 * keep.mean() * (1 - keep.mean()) - 1e-9, -1, 0.0)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= limit
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (keep[low], keep[~low])) / len(keep)
            if impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit))
    _, feature, limit = best
    if feature < 0:
        return leaf
    low = features[:, feature] <= limit
    return Tree(leaf.keep, feature, limit, grow_tree(features[low], keep[low], depth - 1), grow_tree(features[~low], keep[~low], depth - 1))


def train_block_tree(pages: list[list[tuple[bool, str]]] | None = None) -> Tree:
    """Train on pages given as (keep, markup) fragments; a block takes the label of the fragment it starts in."""
    features, keep = [], []
    for fragments in LABELLED_PAGES if pages is None else pages:
        blocks = text_blocks("".join(f for _, f in fragments))
        ends = np.cumsum([len(f) for _, f in fragments])
        features.append(block_features(blocks))
        keep += [fragments[int(np.searchsorted(ends, b.start, side="right"))][0] for b in blocks]
    return grow_tree(np.vstack(features), np.array(keep, bool))


def main_text(page: str | None, tree: Tree) -> str:
    blocks = text_blocks(page or "")
    return "\n".join(b.text for b, keep in zip(blocks, tree.predict(block_features(blocks))) if keep) if blocks else ""


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``."""
    schema = T.StructType([*pages.select("page_id", "url").schema.fields, T.StructField("text", T.StringType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p, tree) for p in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(apply, schema)

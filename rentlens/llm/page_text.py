"""The main text of web pages, found block by block.

A page becomes a flat list of text blocks. What tells the article from the
rest are shallow features: words and link density of the block and of its
neighbours, and whether its surroundings are marked up as an article or as
page furniture. Class names tell less than elements do: what is named after a
sidebar may hold the whole article. A decision tree, trained on a small table of
labelled blocks, weighs these and decides about each block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.batches import map_texts

FEATURES = ("words", "link_density", "words_before", "link_density_before",
            "words_after", "link_density_after", "in_article", "in_furniture", "named")

#: Labelled blocks: the features in order, then 1 for the article's own text.
LABELLED_BLOCKS = [
    # Articles in article or main elements: headings, long and short paragraphs.
    (9, 0.0, 14, 0.0, 60, 0.0, 1, 0, 0, 1), (12, 0.0, 1, 1.0, 85, 0.0, 1, 0, 0, 1),
    (64, 0.0, 9, 0.0, 41, 0.0, 1, 0, 0, 1), (120, 0.02, 64, 0.0, 2, 0.0, 1, 0, 0, 1),
    (1, 0.0, 120, 0.0, 33, 0.0, 1, 0, 0, 1), (3, 0.0, 45, 0.0, 14, 0.0, 1, 0, 0, 1),
    (35, 0.1, 3, 0.0, 12, 0.1, 1, 0, 0, 1), (4, 1.0, 52, 0.0, 48, 0.0, 1, 0, 0, 1),
    (2, 0.0, 0, 0.0, 0, 0.0, 1, 0, 0, 1), (18, 0.4, 30, 0.0, 6, 0.3, 1, 0, 0, 1),
    # Articles on pages without such elements.
    (48, 0.0, 7, 0.0, 77, 0.03, 0, 0, 0, 1), (77, 0.03, 48, 0.0, 39, 0.0, 0, 0, 0, 1),
    (25, 0.0, 77, 0.0, 52, 0.0, 0, 0, 0, 1), (160, 0.05, 4, 0.0, 5, 1.0, 0, 0, 0, 1),
    (22, 0.0, 35, 0.0, 30, 0.1, 0, 0, 0, 1), (31, 0.0, 3, 1.0, 40, 0.0, 0, 0, 0, 1),
    (6, 0.0, 1, 1.0, 64, 0.0, 0, 0, 0, 1), (2, 0.0, 1, 1.0, 38, 0.0, 0, 0, 0, 1),
    (10, 0.0, 0, 0.0, 95, 0.02, 0, 0, 0, 1), (4, 0.0, 1, 1.0, 29, 0.0, 0, 0, 1, 1),
    (1, 0.0, 36, 0.0, 22, 0.0, 0, 0, 0, 1), (5, 0.0, 58, 0.0, 0, 0.0, 0, 0, 0, 1),
    # Menus, link lists and stray lines outside them.
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0), (2, 1.0, 1, 1.0, 12, 0.0, 0, 0, 0, 0),
    (6, 1.0, 40, 0.0, 5, 1.0, 0, 0, 0, 0), (24, 0.9, 6, 1.0, 18, 1.0, 0, 0, 0, 0),
    (3, 0.0, 2, 1.0, 4, 1.0, 0, 0, 0, 0), (5, 0.0, 1, 1.0, 3, 0.0, 0, 0, 0, 0),
    (30, 0.7, 2, 1.0, 3, 1.0, 0, 0, 0, 0), (7, 0.0, 3, 0.0, 2, 1.0, 0, 0, 0, 0),
    # The same in elements named after furniture that hold the headline as well.
    (9, 0.0, 14, 0.0, 60, 0.0, 1, 0, 1, 1), (70, 0.0, 9, 0.0, 41, 0.0, 1, 0, 1, 1),
    (3, 0.0, 45, 0.0, 14, 0.0, 1, 0, 1, 1), (52, 0.02, 8, 0.0, 90, 0.0, 0, 0, 1, 1),
    (28, 0.0, 52, 0.0, 31, 0.0, 0, 0, 1, 1), (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 1, 0),
    (5, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1, 0),
    # Elements of furniture: menus, asides, forms, headers and footers.
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0, 0), (14, 0.0, 1, 1.0, 12, 0.0, 0, 1, 0, 0),
    (55, 0.0, 9, 0.0, 33, 0.0, 0, 1, 0, 0), (40, 0.1, 35, 0.0, 21, 0.0, 1, 1, 0, 0),
    (8, 0.0, 60, 0.0, 70, 0.0, 1, 1, 0, 0), (30, 0.0, 44, 0.0, 9, 0.0, 1, 1, 1, 0),
    (42, 0.0, 70, 0.0, 3, 0.0, 0, 1, 0, 0), (35, 0.0, 2, 0.0, 0, 0.0, 0, 1, 0, 0),
    (110, 0.0, 18, 0.0, 24, 0.0, 0, 1, 0, 0), (16, 0.0, 33, 0.0, 58, 0.0, 0, 1, 0, 0),
    (4, 0.0, 110, 0.0, 2, 0.0, 1, 1, 0, 0), (50, 0.0, 5, 0.0, 5, 0.0, 1, 1, 0, 0),
    # Elements named after furniture: adverts, notices, reader comments.
    (26, 0.0, 80, 0.0, 0, 0.0, 0, 0, 2, 0), (55, 0.0, 9, 0.0, 33, 0.0, 0, 0, 2, 0),
    (40, 0.1, 35, 0.0, 21, 0.0, 1, 0, 2, 0), (8, 0.0, 60, 0.0, 70, 0.0, 1, 0, 2, 0),
    (90, 0.0, 4, 0.0, 12, 0.0, 1, 0, 2, 0), (3, 0.5, 22, 0.0, 0, 0.0, 1, 1, 2, 0),
    (36, 0.0, 60, 0.0, 2, 0.0, 0, 0, 2, 0), (60, 0.0, 1, 0.0, 36, 0.0, 0, 0, 2, 0),
    (140, 0.0, 3, 0.0, 0, 0.0, 0, 0, 2, 0), (33, 0.02, 48, 0.0, 12, 0.0, 0, 0, 2, 0),
    (2, 0.0, 60, 0.0, 9, 0.0, 1, 0, 2, 0), (12, 0.0, 90, 0.0, 3, 0.0, 1, 0, 2, 0),
    (75, 0.0, 12, 0.0, 50, 0.0, 1, 0, 2, 0), (21, 0.0, 0, 0.0, 110, 0.0, 0, 0, 2, 0),
    (48, 0.0, 2, 0.0, 6, 0.0, 1, 0, 2, 0), (31, 0.1, 31, 0.0, 31, 0.0, 0, 0, 2, 0),
]

#: Elements that hold page furniture, or the article.
FURNITURE = {"nav", "aside", "dialog", "menu", "button", "footer", "header"}
ARTICLE = {"article", "main"}
#: A class name that starts or ends so tells how a page is laid out, not what an element is.
LAYOUT = re.compile(r"(?:has|no|with|without)[-_]|.*[-_](?:open|closed)\Z", re.S)
#: An element with a top headline and more words than this holds an article.
ARTICLE_WORDS = 30
#: Words in class, id or role that name furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "search", "share", "sidebar", "social", "sponsored", "subscribe",
}
#: Elements inside a line of text, and those without an end tag.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn",
    "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
    "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|select|svg|iframe)\b[^>]*+>"
    r".*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*+(?:>|\Z)", re.I | re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Named:
    """A form, or an element named after furniture.

    ``level`` is 2, or 1 if the element and those around it hold the article.
    """
    outer: Named | None
    words: int = 0
    headline: bool = False
    article: bool = False
    level: int = 0


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    in_article: bool
    in_furniture: bool
    within: Named | None

    @property
    def named(self) -> int:
        return self.within.level if self.within else 0


def _names_furniture(rest: str) -> bool:
    return any(not FURNITURE_WORDS.isdisjoint(_WORD.findall(name)) and not LAYOUT.match(name)
               for value in _MARKS.findall(rest) for name in value.strip("\"'").lower().split())


def _set_levels(named: list[Named], articles: list[Named | None]) -> None:
    """Tell elements around the article from furniture, given all in page order."""
    if len(articles) == 1 and articles[0]:
        articles[0].article = True
    for element in reversed(named):
        if element.outer:
            element.outer.words += element.words
            element.outer.headline |= element.headline
            element.outer.article |= element.article
    for element in named:
        around = element.article or element.headline and element.words > ARTICLE_WORDS
        element.level = max(1 if around else 2, element.outer.level if element.outer else 0)


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, in order."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    opened: list[tuple[str, bool, Named | None]] = []  # whether furniture, and what is around
    depth: Counter[str] = Counter()
    marked = 0
    within: Named | None = None
    named: list[Named] = []
    articles: list[Named | None] = []  # what is around each article

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            blocks.append(Block(" ".join(words), len(words),
                                min(1.0, len("".join(linked).split()) / len(words)),
                                bool(depth["article"] or depth["main"]), marked > 0, within))
            if within and not marked:
                within.words += len(words)
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        text = html.unescape(text)
        parts.append(text)
        if depth["a"]:
            linked.append(text)

    at = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            add(page[at:markup.start()])
        at = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if markup["end"]:
            while depth[name]:
                last, furniture, within = opened.pop()
                depth[last] -= 1
                marked -= furniture
                if last == name:
                    break
        elif name not in VOID:
            own_part = name in ("header", "footer") and depth["article"]
            furniture = name in FURNITURE and not own_part
            opened.append((name, furniture, within))
            is_named = name == "form" or "=" in markup["rest"] and _names_furniture(markup["rest"])
            if is_named and name not in ("html", "body"):
                within = Named(within)
                named.append(within)
            elif name == "article":
                articles.append(within)
            if within and not marked:
                within.headline |= name == "h1"
                within.article |= name == "main"
            depth[name] += 1
            marked += furniture
    add(page[at:])
    end_block()
    _set_levels(named, articles)
    return blocks


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """The features of each block, in the order of ``FEATURES``."""
    sizes = [(0, 0.0), *((block.words, block.link_density) for block in blocks), (0, 0.0)]
    return [(*sizes[at + 1], *sizes[at], *sizes[at + 2], block.in_article, block.in_furniture,
             block.named) for at, block in enumerate(blocks)]


#: A tree: a decision, or feature, threshold and the trees for values up to and above it.
Tree = bool | tuple[int, float, "Tree", "Tree"]


def learn_tree(spark: SparkSession, labelled: list[tuple] = LABELLED_BLOCKS) -> Tree:
    """A decision tree fitted to labelled blocks."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in labelled],
                                  [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=5, maxBins=64, seed=7).fit(rows.coalesce(1))

    def read(node) -> Tree:
        if node.subtreeDepth() == 0:
            return node.prediction() > 0.5
        split = node.split()
        return (split.featureIndex(), split.threshold(), read(node.leftChild()),
                read(node.rightChild()))

    return read(model._call_java("rootNode"))


def decide(tree: Tree, row: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, below, above = tree
        tree = below if row[feature] <= threshold else above
    return tree


def main_text(page: str, tree: Tree) -> str:
    """The blocks that the tree takes for the article, joined by line breaks."""
    blocks = text_blocks(page)
    return "\n".join(block.text for block, row in zip(blocks, features(blocks), strict=True)
                     if decide(tree, row))


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    ``text`` is empty for a page that is null, empty or without an article.
    Repeated rows and null ids are kept as they are.
    """
    made = pa.schema([("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def columns(pages: list[str], urls: list[str | None]) -> tuple[list, ...]:
        texts = [main_text(page, tree) for page in pages]
        return urls, texts, list(map(len, texts))

    return map_texts(pages, made, columns, "page_id", "html", "url")

"""Main text of web pages: flat blocks classified by a decision tree.

A page is cut into a flat list of text blocks.  A block is described by its
word count and link density, those of the blocks before and after it, and the
kind of region that its markup names.  A decision tree, trained on the small
table of labelled blocks below, tells article text from everything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_columns

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "region"]

# Labelled blocks: words, share of words inside links, the same two of the block
# before and after, then whether such a block is article text inside an article
# and on a page whose markup names no regions.  In menus, footers, adverts,
# notices, forms and comments no block is.
LABELLED_BLOCKS = [
    # running text
    (80, 0.0, 40, 0.0, 60, 0.0, 1, 1), (60, 0.0, 9, 0.0, 4, 0.0, 1, 1), (45, 0.1, 2, 1.0, 70, 0.0, 1, 1), (35, 0.1, 80, 0.0, 2, 1.0, 1, 1),
    (200, 0.0, 0, 0.0, 0, 0.0, 1, 1), (25, 0.2, 1, 1.0, 1, 1.0, 1, 1), (30, 0.0, 15, 0.0, 14, 0.0, 1, 1), (22, 0.0, 3, 0.0, 90, 0.0, 1, 1),
    # headings and short paragraphs between running text
    (9, 0.0, 45, 0.0, 80, 0.0, 1, 1), (1, 0.0, 90, 0.0, 60, 0.0, 1, 1), (4, 0.0, 70, 0.0, 40, 0.0, 1, 1), (12, 0.3, 50, 0.0, 60, 0.0, 1, 1),
    (8, 0.0, 2, 1.0, 60, 0.0, 1, 1), (14, 0.0, 60, 0.0, 55, 0.0, 1, 1),
    # short blocks with little around them
    (4, 0.0, 2, 1.0, 10, 0.0, 1, 0), (5, 0.0, 9, 0.0, 12, 0.0, 1, 0), (1, 0.0, 1, 1.0, 3, 0.0, 1, 0), (12, 0.0, 10, 0.0, 0, 0.0, 1, 0),
    (2, 0.0, 1, 0.0, 2, 0.0, 1, 0), (14, 0.0, 5, 0.0, 9, 0.0, 1, 0), (3, 0.0, 8, 0.0, 1, 1.0, 1, 0), (9, 0.0, 0, 0.0, 0, 0.0, 1, 0),
    # a copyright line or an advert beside running text
    (15, 0.0, 60, 0.0, 0, 0.0, 1, 0), (5, 0.0, 80, 0.0, 0, 0.0, 1, 0),
    # a link on a line of its own
    (1, 1.0, 60, 0.0, 70, 0.0, 1, 0), (4, 1.0, 30, 0.0, 45, 0.0, 1, 0), (6, 0.7, 50, 0.0, 40, 0.1, 1, 0),
    # lists of links
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0), (2, 1.0, 2, 1.0, 2, 1.0, 0, 0), (4, 1.0, 3, 1.0, 5, 1.0, 0, 0), (10, 0.9, 6, 1.0, 8, 1.0, 0, 0),
    (3, 1.0, 1, 1.0, 60, 0.0, 0, 0), (30, 0.9, 5, 1.0, 6, 1.0, 0, 0), (1, 1.0, 1, 1.0, 4, 0.0, 0, 0),
]
REGIONS = (1, 0, -1)  # an article, unnamed, anything else

# Tags that end a block; all others are part of the running text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section select summary table tbody td tfoot "
    "th thead title tr ul".split())
SPACE_TAGS = frozenset(["br", "img", "wbr"])
# Tags whose contents form a region, closed with them.
REGION_TAGS = frozenset(
    "article aside body button details dialog div figure footer form head header iframe main nav noscript ol section "
    "select svg table template textarea title ul".split())
OTHER_TAGS = frozenset(
    "aside button dialog footer form head header iframe nav noscript select svg template textarea title".split())
ARTICLE_TAGS = frozenset(["article", "main"])
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus dialog footer form login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply search share sidebar signup social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
NAME_PART = re.compile(r"[A-Za-z]+")


def region_of(tag: str, attributes: list[tuple[str, str | None]], around: int) -> int:
    """1 for an article, -1 for what is none, else the region that the tag stands in."""
    named = {k: v or "" for k, v in attributes}
    if tag in ARTICLE_TAGS:
        return 1
    if tag == "body":
        return 0
    if "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", ""):
        return -1
    if tag in OTHER_TAGS and not (tag == "header" and around == 1):  # an article's own header holds its title
        return -1
    words = {w.lower() for k in ("class", "id", "role") for w in NAME_PART.findall(named.get(k, ""))}
    if words & OTHER_WORDS:
        return -1
    return 1 if words & ARTICLE_WORDS and around == 0 else around


class BlockReader(HTMLParser):
    """Collects (text, words, words inside links, region) of a page's blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.linked = self.link_depth = 0
        self.open: list[tuple[str, int]] = []

    def region(self) -> int:
        return self.open[-1][1] if self.open else 0

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), self.region()))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in REGION_TAGS:
            self.end_block()
            self.link_depth = 0
        elif tag in SPACE_TAGS:
            self.parts.append(" ")
        elif tag == "a":
            self.link_depth = 1
        if tag in REGION_TAGS:
            self.open.append((tag, region_of(tag, attrs, self.region())))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in REGION_TAGS and tag in ("svg", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in REGION_TAGS:
            self.end_block()
            self.link_depth = 0
        elif tag == "a":
            self.link_depth = 0
        if tag in REGION_TAGS and any(t == tag for t, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.cdata_elem in ("script", "style"):
            return
        self.parts.append(data)
        if self.link_depth:
            self.linked += len(data.split())


def page_blocks(html: str) -> list[tuple[str, int, int, int]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


Tree = tuple  # (feature, threshold, left, right), or (label,) for a leaf


def train_tree(spark: SparkSession, labelled: list[tuple] = LABELLED_BLOCKS, depth: int = 8) -> Tree:
    """Fit a decision tree on labelled blocks and return it as nested tuples."""
    rows = [(*row[:6], region, label) for row in labelled for region, label in zip(REGIONS, (*row[6:], 0), strict=True)]
    table = spark.createDataFrame([tuple(map(float, row)) for row in rows], [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=depth, maxBins=64, seed=1).fit(rows)

    def plain(node) -> Tree:
        if node.subtreeDepth() == 0:
            return (int(node.prediction()),)
        split = node.split()
        return split.featureIndex(), split.threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._call_java("rootNode"))


def is_article(tree: Tree, features: tuple) -> bool:
    while len(tree) > 1:
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree[0] == 1


def main_text(html: str | None, tree: Tree) -> str:
    """Article blocks of a page in page order, a line each; white space inside a block is one space."""
    blocks = page_blocks(html) if html else []
    sizes = [(0, 0.0), *((n, linked / n) for _, n, linked, _ in blocks), (0, 0.0)]
    return "\n".join(
        text for i, (text, _, _, region) in enumerate(blocks)
        if is_article(tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], region)))


def extract_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """The rows of ``pages`` with a column of their main text in place of the html.

    One row per input row; null, empty or article-less html gives an empty text.
    Other columns stay as they are; one of the new column's name is replaced.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    pages = pages.select(*[c for c in pages.columns if c not in (html, column)], html)
    tree = train_tree(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [main_text(h, tree) for h in batch.column(batch.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], column])

    return pages.mapInArrow(run, StructType([*pages.schema.fields[:-1], StructField(column, StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_columns(spark, folder, "pages", "page_id", "url", "html")).withColumn("n_chars", F.char_length("text").cast("long"))

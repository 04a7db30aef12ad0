"""Main text of web pages: boosted trees over document nodes, decoded from the root down.

Each block element of a page is described by its tag, the words in its class
and id, its depth, its siblings, and how its subtree divides into text, links
and tags.  Boosted trees say how likely it is to hold main text.  A page is
then decoded as a whole: an element can only be kept if its parent is, and the
most likely choice under that rule wins, so no menu survives inside a dropped
sidebar and no article is lost to one weak paragraph.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.trees import Tree, evaluate, read_tree

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("script style noscript template head title svg iframe object form button select textarea input canvas".split())
# A start tag that ends an open element of the second set.
CLOSES = {**{t: {"p"} for t in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                              "main menu nav ol p pre section table ul".split()},
          "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTENT_TAGS, CONTENT_WORDS = frozenset(["article", "main"]), frozenset("article content main post story entry text body".split())
OTHER_TAGS = frozenset("nav footer aside header menu dialog".split())
OTHER_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                        "header menu nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing "
                        "sidebar social sponsor sponsored subscribe toolbar widget".split())

# Parts that accompany a text.  They keep this meaning beside a content word, as in "article-comments" or "comment-body".
COMPANION_WORDS = frozenset("ad ads advert advertisement comment comments disqus promo related replies reply share sharing social sponsor "
                            "sponsored subscribe newsletter".split())

FEATURES = ["depth", "heading", "paragraph", "list", "content_tag", "other_tag", "content_word", "other_word", "in_content", "in_other",
            "text", "own_text", "link_share", "text_per_tag", "siblings", "place", "sibling_text", "marks"]
NAMING_FEATURES = slice(4, 10)
# About this many pages train the trees.
TRAINING_PAGES = 1_500


class Node:
    __slots__ = ("tag", "words", "parent", "depth", "children", "blocks", "text", "links", "tags", "marks", "hidden")

    def __init__(self, tag: str, words: frozenset[str], parent: Node | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.depth = parent.depth + 1 if parent else 0
        self.hidden: bool = tag in NEVER_TEXT or parent is not None and parent.hidden
        self.children: list[Node] = []
        self.blocks: list[int] = []    # numbers of the text blocks directly in this element
        self.text = self.links = self.tags = self.marks = 0


class PageTree(HTMLParser):
    """Block elements of a page, and its text blocks with white space turned into single spaces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", frozenset(), None)
        self.nodes, self.blocks, self.pending = [self.root], [], []
        self.open: Counter[str] = Counter()
        self.in_link = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.pending:
            text = " ".join("".join(self.pending).split())
            self.pending = []
            if text and not self.at.hidden:
                self.at.blocks.append(len(self.blocks))
                self.blocks.append(text)
                self.at.text += len(text)
                self.at.marks += sum(map(text.count, ".,;!?"))

    def leave(self) -> None:
        self.open[self.at.tag] -= 1
        self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        self.at.tags += 1
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.pending.append(" ")
            return
        self.end_block()
        self.in_link = 0
        if self.at.tag in CLOSES.get(tag, ()):
            self.leave()
            if tag == "tr" and self.at.tag == "tr":
                self.leave()
        if tag in ("html", "body") or tag in VOID:
            return
        words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        node = Node(tag, frozenset(re.findall(r"[a-z]+", words.lower())), self.at)
        self.at.children.append(node)
        self.nodes.append(node)
        self.open[tag] += 1
        self.at = node

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            return
        if self.open[tag]:
            self.end_block()
            while self.at.tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data):
        self.pending.append(data)
        if self.in_link:
            self.at.links += len(data.strip())


def describe(page: PageTree) -> np.ndarray:
    """Feature matrix of a page's elements, in page order."""
    nodes = page.nodes
    number = {id(n): i for i, n in enumerate(nodes)}
    total = np.array([[n.text, n.links, 1 + n.tags, n.marks] for n in nodes], float)
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        total[number[id(nodes[i].parent)]] += total[i]
    out = np.zeros((len(nodes), len(FEATURES)))
    for i, n in enumerate(nodes):
        up = out[number[id(n.parent)]] if n.parent else np.zeros(len(FEATURES))
        content_tag, other_tag = n.tag in CONTENT_TAGS, n.tag in OTHER_TAGS
        content_word, other_word = bool(n.words & CONTENT_WORDS), bool(n.words & OTHER_WORDS)
        siblings = n.parent.children if n.parent else [n]
        text, links, tags, marks = total[i]
        around = total[number[id(n.parent)]][0] if n.parent else text
        out[i] = [n.depth, n.tag[0] == "h" and n.tag[1:].isdigit(), n.tag in ("p", "pre", "blockquote"), n.tag in ("ul", "ol", "li", "dl"),
                  content_tag, other_tag, content_word, other_word, up[8] or content_tag or content_word, up[9] or other_tag or other_word,
                  np.log1p(text), np.log1p(n.text), links / max(text, 1), text / tags, len(siblings), 0, text / max(around, 1), marks / max(text, 1)]
    for n in nodes:
        for place, child in enumerate(n.children):
            out[number[id(child)], 15] = place / len(n.children)
    return out


def label_by_markup(page: PageTree, features: np.ndarray) -> np.ndarray | None:
    """Labels from pages whose markup names its parts: 1 for elements that hold main text, 0 for others.

    None for a page without an article or main element; it teaches nothing.
    """
    if not features[:, 4].any():
        return None
    number = {id(n): i for i, n in enumerate(page.nodes)}
    labels = np.zeros(len(page.nodes))
    for i in range(len(page.nodes) - 1, -1, -1):
        node = page.nodes[i]
        labels[i] = labels[i] or bool(node.blocks) and features[i, 8] and not features[i, 9]
        if labels[i] and node.parent:
            labels[number[id(node.parent)]] = 1
    return labels


def fit(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", seed: int = 5) -> list[tuple[float, Tree]]:
    """Boosted trees (weight, tree) from pages whose markup names its parts; beyond TRAINING_PAGES, a share drawn by a hash of their ids.

    Every page is learned twice, once with the features that come from names
    hidden, so the trees can also judge pages without telling names.  Without
    such pages there are no trees, and every element with text is kept.
    """

    def rows(batches):
        for batch in batches:
            for html in batch.column(0).to_pylist():
                page = PageTree(html or "")
                features = describe(page)
                labels = label_by_markup(page, features)
                if labels is not None:
                    nameless = features.copy()
                    nameless[:, NAMING_FEATURES] = 0
                    for seen in features, nameless:
                        yield pa.RecordBatch.from_arrays([pa.array(list(seen)), pa.array(labels)], ["row", "label"])

    named = pages.where(F.col(html_col).rlike(r"(?i)<(?:article|main)[\s/>]"))
    share = min(1.0, TRAINING_PAGES / max(1, named.count()))
    drawn = named.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30)).select(html_col)
    training = stored(drawn.repartition(8).mapInArrow(rows, "row array<double>, label double")
                      .select(array_to_vector("row").alias("features"), "label"))
    if training.select("label").distinct().count() < 2:
        return []
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed).fit(training)
    return [(float(w), read_tree(t)) for w, t in zip(model.treeWeights, model.trees)]


def named_apart(page: PageTree, features: np.ndarray) -> np.ndarray:
    """Elements that the markup itself names as another part of the page (a menu, an advert, comments), and all inside them.

    A name on an element that contains the content itself describes the layout,
    not the part, and doesn't count.  Inside an article there is no such
    element, as articles and texts within its parts are comments or teasers.
    """
    number = {id(n): i for i, n in enumerate(page.nodes)}
    holds, holds_article = np.zeros(len(page.nodes), bool), np.zeros(len(page.nodes), bool)
    for i in range(len(page.nodes) - 1, 0, -1):  # children come after their parents
        node, parent = page.nodes[i], number[id(page.nodes[i].parent)]
        other = features[i, 5] or features[i, 7]
        holds[parent] |= bool(holds[i] or (features[i, 4] or features[i, 6]) and not other)
        holds_article[parent] |= bool(holds_article[i] or features[i, 4] and not node.words & COMPANION_WORDS)
    apart, in_article = np.zeros(len(page.nodes), bool), np.zeros(len(page.nodes), bool)
    for i, node in enumerate(page.nodes):
        up = number[id(node.parent)] if node.parent else i
        companion = node.words & COMPANION_WORDS and (in_article[up] or not holds_article[i])
        named = node.tag in OTHER_TAGS and node.tag != "header" or node.words & OTHER_WORDS and not node.words & CONTENT_WORDS
        if in_article[up] and node.words & OTHER_WORDS == {"header"}:
            named = False  # an article's header holds its title
        apart[i] = bool(companion or named and (in_article[up] or not holds[i])) or apart[up]
        in_article[i] = in_article[up] or node.tag == "article"
    return apart


def main_blocks(page: PageTree, odds: np.ndarray) -> list[str]:
    """The text blocks of the most likely set of elements in which every kept element's parent is kept too."""
    number = {id(n): i for i, n in enumerate(page.nodes)}
    kept, dropped = odds.astype(float).copy(), -odds.astype(float)
    for i in range(len(page.nodes) - 1, 0, -1):
        parent = number[id(page.nodes[i].parent)]
        kept[parent] += max(kept[i], dropped[i])
        dropped[parent] += dropped[i]
    chosen, blocks = np.zeros(len(page.nodes), bool), []
    for i, node in enumerate(page.nodes):
        chosen[i] = kept[i] > dropped[i] and (node.parent is None or chosen[number[id(node.parent)]])
        if chosen[i]:
            blocks += node.blocks
    return [page.blocks[b] for b in sorted(blocks)]


def extract(pages: DataFrame, trees: list[tuple[float, Tree]], id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) of every page: its main text, blocks separated by an empty line.

    Character references are decoded and white space within a block becomes
    one space.  A null or empty page, and one without main text, has an empty
    text.  Unclosed and misplaced tags are read as browsers do, roughly.
    Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                parsed = [PageTree(html or "") for html in part.column(1).to_pylist()]
                features = [describe(p) for p in parsed]
                rows = np.concatenate(features)
                margins = sum((w * evaluate(t, rows) for w, t in shared.value), np.zeros(len(rows))) if shared.value else np.ones(len(rows))
                # The trees can't learn parts that no training page has; names in the markup settle those.
                margins = np.where(np.concatenate([named_apart(p, f) for p, f in zip(parsed, features)]), -1 - np.abs(margins), margins)
                ends = np.cumsum([len(f) for f in features])[:-1]
                texts = ["\n\n".join(main_blocks(p, m)) for p, m in zip(parsed, np.split(margins, ends))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInArrow(run, f"`{id_col}` {kind}, text string")


def page_texts(spark, root: str) -> DataFrame:
    """Main text of every page, with its address and length."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    kind = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract(kind, fit(pages), "page").select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))

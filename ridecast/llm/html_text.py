"""Main text of web pages by wrapper induction.

Pages of one host share a template. Some pages of each host are aligned in pairs by
simple tree matching. Aligned nodes with equal text belong to the template, those whose text differs are its
slots. The slot that holds the article gives the host's wrapper: the path from the root to it. Every page is then read at
that path, without the parts that are marked as something other than the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.scratch import Scratch
from ridecast.llm.url_filter import host_and_path

#: Pages of each host from which its wrapper is learnt; all pages are read with it.
SAMPLE = 8
#: Nodes of one level that the alignment looks at; it only has to find the frame of a page.
BREADTH = 40

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg".split())
#: Elements that are never part of an article.
APART = RAW | frozenset("head nav footer aside form button select option dialog menu object canvas audio video".split())
#: Words in a class, id or role that mark such a part.
MARKS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice notification alert "
    "popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus respond replies "
    "share sharing social related recommended newsletter subscribe subscription signup login search pagination pager toolbar widget".split()
)
#: An open element that a new one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Node:
    __slots__ = ("children", "marks", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.children: list[Node | str] = []
        found = _MARK.findall(attributes) if attributes else ()
        self.marks = frozenset(w for m in found for w in re.split(r"[^a-z0-9]+", "".join(m).lower()) if w)

    @property
    def apart(self) -> bool:
        return self.tag in APART or bool(self.marks & MARKS and self.tag not in ("html", "body", "article", "main"))


def parse(html: str) -> Node:
    """A tree of the page; unclosed and stray tags are tolerated."""
    root = Node("#root")
    open_nodes, at = [root], 0
    while match := _TAG.search(html, at):
        if match.start() > at:
            open_nodes[-1].children.append(html[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if closing:
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == tag:
                    del open_nodes[i:]
                    break
                if tag not in BLOCKS and open_nodes[i].tag in BLOCKS:
                    break
            continue
        if tag in BLOCKS:  # a block ends an open paragraph, whatever inline elements are open in it
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == "p" or open_nodes[i].tag in ENDS.get(tag, ()):
                    del open_nodes[i:]
                    break
                if open_nodes[i].tag in BLOCKS:
                    break
        node = Node(tag, attributes)
        open_nodes[-1].children.append(node)
        if tag in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not (attributes.endswith("/") and tag not in BLOCKS):
            open_nodes.append(node)
    if at < len(html):
        open_nodes[-1].children.append(html[at:])
    return root


def blocks(node: Node) -> list[str]:
    """The texts of the blocks below a node in page order, without the parts that are apart."""
    found: list[str] = []
    words: list[str] = []

    def end() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            found.append(text)
        words.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            words.append(item)
        elif item is not node and item.apart:
            if item.tag in BLOCKS:
                end()
        else:
            if item.tag in BLOCKS:
                end()
                stack.append(None)
            elif item.tag == "br":
                words.append(" ")
            stack.extend(reversed(item.children))
    end()
    return found


def _elements(node: Node) -> list[Node]:
    return [c for c in node.children if isinstance(c, Node)][:BREADTH]


def match_trees(a: Node, b: Node, depth: int = 12) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that two trees share in order, and their pairs."""
    if a.tag != b.tag:
        return 0, []
    x, y = (_elements(a), _elements(b)) if depth else ([], [])
    best: list[list[tuple[int, tuple | None]]] = [[(0, None)] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, p in enumerate(x, 1):
        for j, q in enumerate(y, 1):
            size, pairs = match_trees(p, q, depth - 1)
            options = [best[i - 1][j], best[i][j - 1]]
            if size:
                before = best[i - 1][j - 1]
                options.append((before[0] + size, (before[1], pairs)))
            best[i][j] = max(options, key=lambda o: o[0])
    size, chain = best[-1][-1]
    pairs = [(a, b)]
    while chain:
        pairs.extend(chain[1])
        chain = chain[0]
    return size + 1, pairs


def induce_wrapper(pages: list[str]) -> str:
    """The path of the slot that holds the article, like ``html/body/article``; empty if there is none."""
    trees = [parse(p) for p in pages]
    votes: Counter[str] = Counter()
    for first, second in zip(trees, trees[1:] or trees, strict=False):
        partner = {id(a): b for a, b in match_trees(first, second)[1]}
        node, path = first, []
        while True:  # go down while one slot holds nearly all the text that varies
            inner = [c for c in _elements(node) if not c.apart and id(c) in partner]
            sizes = [(sum(map(len, mine)) if (mine := blocks(c)) != blocks(partner[id(c)]) or first is second else 0, c) for c in inner]
            size, chosen = max(sizes, key=lambda s: s[0], default=(0, None))
            if not size or chosen.tag not in BLOCKS or chosen.tag in ("p", "li", "ul", "ol", "td") or size < 0.9 * sum(map(len, blocks(node))):
                break
            node = chosen
            path.append(chosen.tag)
        votes["/".join(path)] += 1
    return max(votes, key=lambda p: (votes[p], p)) if votes else ""


def read_page(html: str, wrapper: str) -> str:
    """The article's blocks, joined by empty lines."""
    root = parse(html)
    places = [root]
    for tag in wrapper.split("/") if wrapper else ():
        inner = [c for p in places for c in p.children if isinstance(c, Node) and c.tag == tag and not c.apart]
        if not inner:
            break
        places = inner
    articles = [n for p in places for n in _articles(p)] or places
    return "\n\n".join(text for n in articles for text in blocks(n))


def _articles(node: Node) -> list[Node]:
    """The outermost article elements, or else main elements, at or below a node."""
    for tag in ("article", "main"):
        found, stack = [], [node]
        while stack:
            item = stack.pop()
            if item.tag == tag:
                found.append(item)
            elif not item.apart or item is node:
                stack.extend(c for c in reversed(item.children) if isinstance(c, Node))
        if found:
            return found
    return []


def extract_texts(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row of (page_id, url, html).

    A null html counts as empty and gives an empty text. Pages without a host share a wrapper. Repeated
    rows are read alike. Other columns are ignored. Wrappers are a short path for each host.
    """
    hosted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_and_path(F.col("url"))[0].alias("host"))
    mark = F.struct(F.xxhash64("page_id").alias("mark"), "page_id")
    spread = hosted.select("host", mark.alias("mark"), F.pmod(F.xxhash64("page_id"), F.lit(64)).alias("part"))
    least = lambda c: F.slice(F.sort_array(F.collect_set(c)), 1, SAMPLE)
    # The smallest hashes of each part, then of each host: a large host is never gathered whole.
    chosen = spread.where("mark.page_id is not null").groupBy("host", "part").agg(F.min("mark").alias("mark"))
    chosen = chosen.groupBy("host").agg(least("mark").alias("marks")).select(F.explode("marks.page_id").alias("page_id"))
    # Both tables are saved, so their sizes are known and small ones are sent to the pages rather than the reverse.
    scratch = Scratch(pages.sparkSession, "html")
    sample = hosted.join(scratch.save(chosen), "page_id", "left_semi").select("host", "page_id", "html")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        html = group.sort_values(["page_id", "html"])["html"].tolist()
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [induce_wrapper(html[:SAMPLE])]})

    wrappers = scratch.save(sample.groupBy("host").applyInPandas(learn, "host string, wrapper string"))

    @F.pandas_udf("string")
    def read(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([read_page(h, w or "") for h, w in zip(html, wrapper, strict=True)], dtype=object)

    wrapped = hosted.join(wrappers, "host", "left")
    return wrapped.select("page_id", "url", read("html", "wrapper").alias("text"))

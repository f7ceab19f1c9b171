"""Main text of web pages by wrapper induction.

Pages of one host share a template. The most common page layout of a host stands
for it, and simple tree matching aligns every other page with it. Where the
aligned pages keep saying the same, a node belongs to the template; where they
differ, it is a slot and its text is content. Elements that name themselves as
menus, footers, adverts and the like never count as content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm.storage import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes)\b.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\f\r]+")

# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element ends where one of these begins inside it.
ENDED_BY = {"head": {"body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
# Containers without a name of their own are told apart by position only.
CONTAINERS = frozenset("article aside div main ol section table ul".split())
FURNITURE = frozenset("head nav footer aside form button select noscript template svg object dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer menu modal nav navbar navigation"
    " newsletter notice popup promo related share sharing sidebar social sponsored subscribe".split()
)
DEEPEST = 100  # levels of a tree; what lies deeper counts as text of the last one
LEAST_PAGES = 5  # a node with fewer aligned pages is no template
SAME = 4  # template nodes have at most one text for so many pages
BROADCAST_BYTES = 64 << 20
LAYOUTS = 1024  # alignments that a task remembers

OUTLINE = "host string, shape string, nodes array<struct<node:int,text:long,chars:long,linked:long>>"
ALIGNED = "host string, node int, text long, chars long, linked long"


class Page:
    """The tree of a page's blocks, and its texts with their nodes in page order.

    Equal siblings, such as paragraphs, share one node. Furniture is left out.
    """

    def __init__(self, html: str):
        self.labels, self.parents = [""], [-1]
        self.texts: list[tuple[int, str, int]] = []
        self.children: dict[tuple[int, str], int] = {}
        # Open elements: tag, node (None in furniture), whether inside the article.
        self.open: list[tuple[str, int | None, bool]] = [("", 0, False)]
        self.piece, self.linked, self.in_link, at = [], 0, False, 0
        for token in TOKEN.finditer(html):
            self._text(html[at : token.start()])
            at = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attributes"])
        self._text(html[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and self.open[-1][1] is not None:
            self.piece.append(text)
            self.linked += len(text) if self.in_link else 0

    def _end_block(self) -> None:
        if self.piece:
            text = SPACE.sub(" ", unescape("".join(self.piece))).strip(" ")
            if text:
                self.texts.append((self.open[-1][1], text, min(self.linked, len(text))))
        self.piece, self.linked = [], 0

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not end and "href" in attributes.lower()
        if tag == "br":
            self._text(" ")
        if tag in INLINE or tag == "br":
            return
        self._end_block()
        if end:
            place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
            if place:
                del self.open[place:]
        elif tag not in EMPTY:
            while self.open[-1][0] == "p" or tag in ENDED_BY.get(self.open[-1][0], ()):
                self.open.pop()
            self._begin(tag, attributes)

    def _begin(self, tag: str, attributes: str) -> None:
        _, parent, article = self.open[-1]
        names = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z0-9]+", "".join(m.groups("")[1:]).lower()) if w}
        article = article or tag in ("article", "main")
        header = not article and (tag == "header" or "header" in names)
        if parent is None or tag in FURNITURE or header or names & FURNITURE_NAMES:
            self.open.append((tag, None, article))
            return
        if len(self.open) > DEEPEST:
            self.open.append((tag, parent, article))
            return
        label = ".".join([tag, *sorted(w for w in names if w.isalpha())])
        node = None if label in CONTAINERS else self.children.get((parent, label))
        if node is None:
            node = self.children[parent, label] = len(self.labels)
            self.labels.append(("*" if article else "") + label)
            self.parents.append(parent)
        self.open.append((tag, node, article))

    def shape(self) -> str:
        return "\n".join(f"{p} {label}" for p, label in zip(self.parents, self.labels))


def _tree(shape: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of the nodes of a shape."""
    nodes = [line.split(" ", 1) for line in shape.split("\n")]
    children: list[list[int]] = [[] for _ in nodes]
    for i, (parent, _) in enumerate(nodes[1:], 1):
        children[int(parent)].append(i)
    return [label for _, label in nodes], children


def align(page: str, template: str) -> dict[int, int]:
    """Template node of each page node, by simple tree matching.

    Two trees match if their roots do. Their children are aligned in order so that
    as many nodes as possible match below them.
    """
    (labels, children), (known, below) = _tree(page), _tree(template)

    @cache
    def size(i: int, j: int) -> int:
        return 1 + int(table(i, j)[-1, -1]) if labels[i] == known[j] else 0

    @cache
    def table(i: int, j: int) -> np.ndarray:
        best = np.zeros((len(children[i]) + 1, len(below[j]) + 1), np.int64)
        for a, x in enumerate(children[i], 1):
            for b, y in enumerate(below[j], 1):
                best[a, b] = max(best[a - 1, b], best[a, b - 1], best[a - 1, b - 1] + size(x, y))
        return best

    found, todo = {0: 0}, [(0, 0)]
    while todo:
        i, j = todo.pop()
        best, a, b = table(i, j), len(children[i]), len(below[j])
        while a and b:
            if best[a, b] == best[a - 1, b]:
                a -= 1
            elif best[a, b] == best[a, b - 1]:
                b -= 1
            else:
                a, b = a - 1, b - 1
                found[children[i][a]] = below[j][b]
                todo.append((children[i][a], below[j][b]))
    return found


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shape of each page, with a hash of the text of each node."""
    for batch in batches:
        shapes, outlines = [], []
        for html in batch["html"].to_pylist():
            page = Page(html or "")
            nodes: dict[int, list] = {}
            for node, text, linked in page.texts:
                held = nodes.setdefault(node, [xxhash.xxh3_64(), 0, 0])
                held[0].update(text + "\n")
                held[1] += len(text)
                held[2] += linked
            shapes.append(page.shape())
            outlines.append([{"node": i, "text": h.intdigest() - (1 << 63), "chars": c, "linked": n} for i, (h, c, n) in nodes.items()])
        nodes_type = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(shapes, pa.string()), pa.array(outlines, nodes_type)], ["host", "shape", "nodes"])


def _to_template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The outlined nodes under the numbers of their template nodes; those without one are left out."""
    places = lru_cache(LAYOUTS)(align)
    for batch in batches:
        rows = []
        for host, shape, template, nodes in zip(*(batch[c].to_pylist() for c in ("host", "shape", "template", "nodes"))):
            place = places(shape, template)
            rows += [(host, place[n["node"]], n["text"], n["chars"], n["linked"]) for n in nodes if n["node"] in place]
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], ["host", "node", "text", "chars", "linked"])


def _content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of the nodes that aren't fixed in the template; all text if nothing else is left."""
    places = lru_cache(LAYOUTS)(align)
    for batch in batches:
        texts = []
        for html, template, fixed in zip(*(batch[c].to_pylist() for c in ("html", "template", "fixed"))):
            page = Page(html or "")
            place, drop = (places(page.shape(), template), set(fixed)) if fixed else ({}, ())
            kept = [text for node, text, _ in page.texts if place.get(node) not in drop]
            texts.append("\n".join(kept or [text for _, text, _ in page.texts]))
        rest = [c for c in batch.schema.names if c not in ("html", "template", "fixed")]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(texts, pa.string())], [*rest, "text"])


def host_of(url: Column) -> Column:
    """Lower-cased host name; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def _by_host(rows: DataFrame, hosts: DataFrame, how: str) -> DataFrame:
    """Join the stored table ``hosts``, broadcast if it is small. Otherwise Spark splits the rows of large hosts."""
    size = hosts.agg(F.sum(F.length("template") + 100)).first()[0] or 0
    return rows.join(F.broadcast(hosts) if size <= BROADCAST_BYTES else hosts, "host", how)


def induce_templates(pages: DataFrame) -> DataFrame:
    """``host, template, fixed``: the layout of each host and its nodes that are no content.

    A node is fixed if the pages aligned with it mostly repeat each other's text, or,
    outside an article, if most of its text are links.
    """
    known = pages.select(host_of(F.col("url")).alias("host"), "html").where("host is not null")
    outlines = stored(known.mapInArrow(_outline, OUTLINE))
    shapes = outlines.groupBy("host", "shape").agg(F.count("*").alias("n"))
    common = stored(shapes.groupBy("host").agg(F.max(F.struct("n", "shape")).alias("top")).select("host", F.col("top.shape").alias("template")))
    aligned = _by_host(outlines, common, "inner").mapInArrow(_to_template, ALIGNED)
    texts = aligned.groupBy("host", "node", "text").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    nodes = texts.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.count("*").alias("texts"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    nodes = nodes.join(common, "host").withColumn("label", F.expr("split(split(template, '\n')[node], ' ')[1]"))
    menu = ~F.startswith("label", F.lit("*")) & (F.col("linked") * 2 > F.col("chars"))
    fixed = nodes.where(((F.col("pages") >= LEAST_PAGES) & (F.col("texts") * SAME <= F.col("pages"))) | menu)
    return stored(fixed.groupBy("host").agg(F.first("template").alias("template"), F.collect_list("node").alias("fixed")))


def extract_main_text(pages: DataFrame, carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Main text of each page: one line per block, in page order.

    Takes ``url, html`` and the columns to ``carry`` along; others are ignored.
    Returns the carried columns, ``text`` and ``n_chars``, its code points. Character
    references are decoded and white space inside a block becomes one space. A null
    or empty page, or one of menus only, has an empty text. Pages without a host are
    judged by their own marks alone. Repeated rows give repeated results; an empty
    table gives none.
    """
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in carry)
    keyed = pages.select(*[F.col(c).alias(f"carried_{c}") for c in carry], host_of(F.col("url")).alias("host"), "html")
    joined = _by_host(keyed, induce_templates(pages), "left")
    rows = joined.select(*[F.col(f"carried_{c}").alias(c) for c in carry], "html", "template", "fixed")
    return rows.mapInArrow(_content, f"{schema}, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))

"""Main text of web pages, by a style tree for each site.

The pages of a host are laid over each other: every place in the page, named
by its elements and classes from the body down, becomes a node, with all
contents and all sequences of child elements that the host's pages have there.
A node is important as far as either differs from page to page. So is a single
content of a node as far as other pages lack it. What is not important is
removed from each page with all below it, inside articles too.

Articles must repeat more than other text to be removed, and text beside an
article less. On a site of one page only these hints are left. Elements that
name themselves as surroundings, such as menus and comments, take no part, as
they differ between pages as much as the text does; but a name never removes
the element that holds the page's longest article or, without articles, most of its text.

Defined results: null or empty html, and pages without main text, give an
empty string. Pages with a null url form one site. Broken markup is read as
browsers do: an end tag closes all that is open inside it, a new paragraph
closes the last one, and what is never closed ends with the page. Repeated
rows get the same text, and pages of equal text and layout count once in the
tree. An element that holds all text of its page is never removed. A page is
read in proportion to its length, however deep its elements lie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.joins import broadcast_if_small
from tidemark.llm.stored import stored
from tidemark.llm.url_rules import url_parts

# What is less important than this is removed. Importance goes from 0 (equal on all pages) to 1.
LEAST_IMPORTANCE = 0.5
# Importance of what is seen on one page only; it counts as much as one further page does.
UNCOMPARED = 0.8
# What is added to the importance inside of articles, and beside them.
IN_ARTICLE, BESIDE_ARTICLE = 0.25, -0.4

# Pages of one site that are judged in one task.
SITE_PAGES = 1000

MAIN = {"article", "main"}
# Elements whose text is never read.
UNREAD = set("audio button canvas head iframe noscript object script select style svg template textarea title video".split())
SURROUNDING_TAGS = set("aside dialog footer form header menu nav".split())
# Words in a class, id or role that mark what surrounds the main text.
SURROUNDING = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[^a-z])"
)
# An article has a header of its own.
HEADER = re.compile(r"(?:^|[^a-z])header(?:$|[^a-z])")
# Elements that run on within a line; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds, if no element of the second kind lies between.
ENDS = {"p": ({"p"}, set()), "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
ENDS |= {k: ({"tr", "td", "th"}, {"table"}) for k in ("tr",)} | {k: ({"td", "th"}, {"table", "tr"}) for k in ("td", "th")}
ENDS |= {k: ({"p"}, set()) for k in "article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}


# Paths longer than this are shortened to a digest, so that deep pages do not grow with the square of their depth.
MAX_PATH = 300
# Base and modulus of the running hash over a page's words.
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Element:
    """A block element: its place in the page, its children's names, and which of the page's words it holds."""

    def __init__(self, node: str, parent: int, main: bool, is_article: bool, surrounds: bool, first: int) -> None:
        self.node, self.parent, self.main, self.is_article, self.surrounds = node, parent, main, is_article, surrounds
        self.children: list[str] = []
        # Text pieces from ``first`` up to ``end``; once the page is read, words.
        self.first, self.end = first, -1
        self.aside = self.holds_main = False
        self.content = 0


class PageParser(HTMLParser):
    """Collects a page's block elements and text pieces: (number of the element, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, False, False, False, 0)]
        self.pieces: list[tuple[int, str]] = []
        # Open elements: tag, number of the block element, whether its text is not read, whether the tag began that element.
        self._open = [("", 0, False, False)]
        self._count: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._block()
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in VOID:
            return
        _, number, unread, _ = self._open[-1]
        parent = self.elements[number]
        style = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        unread = unread or tag in UNREAD
        surrounds = tag in SURROUNDING_TAGS and not (tag == "header" and parent.main)
        if style and tag not in ("html", "body", *MAIN):  # the page's own element may carry any class
            surrounds = surrounds or bool(SURROUNDING.search(style)) or (not parent.main and bool(HEADER.search(style)))
        begins = not unread and (tag not in INLINE or surrounds)
        if begins:
            name = tag + ("." + re.sub(r"[\d/]+", "0", style) if style else "")
            path = parent.node
            if len(path) > MAX_PATH:
                path = f"{'/article' if parent.main else ''}/{digest(path)}"
            if not surrounds:
                parent.children.append(name)
            self.elements.append(Element(f"{path}/{name}", number, parent.main or tag in MAIN, tag in MAIN, surrounds, len(self.pieces)))
            number = len(self.elements) - 1
        self._open.append((tag, number, unread, begins))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._block()
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        _, number, unread, _ = self._open[-1]
        if not unread:
            self.pieces.append((number, data))

    def _block(self) -> None:
        if self.pieces and self.pieces[-1][1] != " ":
            self.pieces.append((self._open[-1][1], " "))

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self._count[tag] for tag in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                self._end(i)
                return
            if self._open[i][0] in within:
                return

    def _end(self, lowest: int) -> None:
        """End all open elements from one on."""
        for tag, number, _, begins in self._open[lowest:]:
            self._count[tag] -= 1
            if begins:
                self.elements[number].end = len(self.pieces)
        del self._open[lowest:]

    def close(self) -> None:
        super().close()
        self._end(0)
        self.elements[0].end = len(self.pieces)


def _find_asides(page: PageParser) -> None:
    """Mark the elements that surround the main text by their names, with all below them."""
    upto = [0, *accumulate(len(text.strip()) for _, text in page.pieces)]

    def size(e: Element) -> int:
        return upto[e.end] - upto[e.first]

    articles = [e for e in page.elements if e.is_article and size(e)]
    longest = max(articles, key=size) if articles else None
    for e in page.elements[1:]:
        holds_text = e.first <= longest.first and longest.end <= e.end if longest else 2 * size(e) >= upto[-1]
        e.aside = page.elements[e.parent].aside or (e.surrounds and (e is longest or not holds_text))


def read_page(html: str | None) -> tuple[PageParser, list[str]]:
    """The elements of a page and the words outside of what surrounds the main text.

    Nodes beside an article have names of their own. An element's ``content``
    is equal where its words are.
    """
    page = PageParser()
    page.feed(html or "")
    page.close()
    _find_asides(page)
    words: list[str] = []
    # How many words come before each piece; elements begin and end between words.
    before, run = [0], []
    for number, text in page.pieces:
        if not page.elements[number].aside:
            run.append(text)
        if text == " ":
            words += "".join(run).split()
            run = []
        before.append(len(words))
    words += "".join(run).split()
    before[-1] = len(words)
    hashes, powers = [0], [1]
    for word in words:
        hashes.append((hashes[-1] * _BASE + crc32(word.encode("utf-8", "surrogatepass")) + 1) % _PRIME)
        powers.append(powers[-1] * _BASE % _PRIME)
    for e in reversed(page.elements):
        e.first, e.end = before[e.first], before[e.end]
        e.content = (hashes[e.end] - hashes[e.first] * powers[e.end - e.first]) % _PRIME
        e.holds_main = e.end > e.first and not e.aside and (e.holds_main or e.main)
        if e.holds_main and e.parent >= 0:
            page.elements[e.parent].holds_main = True
    if page.elements[0].holds_main:
        for e in page.elements:
            if not e.holds_main and not e.main:
                e.node = "beside" + e.node
    return page, words


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def main_text(html: str | None, removed: set[str]) -> str:
    """The text of a page without the removed nodes, the removed contents (``node content``) and all below them."""
    page, words = read_page(html)
    if removed:
        kept = [True] * len(words)
        at = 0  # up to here all is decided, as elements come in page order
        for e in page.elements[1:]:
            poor = e.end > max(at, e.first) and e.end - e.first < len(words) and (e.node in removed or f"{e.node} {e.content:x}" in removed)
            if poor and not e.aside:
                kept[e.first : e.end] = [False] * (e.end - e.first)
                at = e.end
        words = [word for word, stays in zip(words, kept) if stays]
    return " ".join(words)


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of each site's nodes and of their repeated contents, for ``pages`` (host, html).

    Returns host, node, pages, importance and repeated: (content, importance).
    """

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for html in batch["html"]:
                # One entry for each different content of a node; the node's first one counts the page.
                elements = read_page(html.as_py())[0].elements[1:]
                seen = {(e.node, f"{e.content:x}"): digest("/".join(e.children)) for e in elements if e.end > e.first and not e.aside}
                first = {node: content for node, content in reversed(seen)}
                found.append([{"node": n, "content": c, "layout": layout, "first": int(first[n] == c)} for (n, c), layout in seen.items()])
                keys.append(digest(repr(seen)))
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(keys, pa.string()), pa.array(found, entries)], ["host", "page", "branches"])

    entries = pa.list_(pa.struct({"node": pa.string(), "content": pa.string(), "layout": pa.string(), "first": pa.int64()}))
    schema = "host string, page string, branches array<struct<node:string,content:string,layout:string,first:long>>"
    distinct = pages.select("host", "html").mapInArrow(branches, schema).groupBy("host", "page").agg(F.first("branches").alias("branches"))
    one = distinct.select("host", F.explode("branches").alias("b")).select("host", "b.*")
    kinds = F.array(
        F.struct(F.lit(True).alias("is_content"), F.col("content").alias("value"), F.col("first").alias("first")),
        F.struct(F.lit(False).alias("is_content"), F.col("layout").alias("value"), F.lit(0).cast("long").alias("first")),
    )
    alike = one.select("host", "node", F.inline(kinds)).groupBy("host", "node", "is_content", "value").agg(F.count("*").alias("n"), F.sum("first").alias("first"))
    is_content, n = F.col("is_content"), F.col("n")

    def entropy(of: Column) -> Column:
        # Of values with counts n and sum m: log m - sum(n log n) / m, here in units of log m.
        total = F.sum(F.when(of, n))
        return F.when(total > 1, 1 - F.sum(F.when(of, n * F.ln(n))) / (total * F.ln(total))).otherwise(1.0)

    nodes = alike.groupBy("host", "node").agg(
        F.sum("first").alias("pages"),
        entropy(is_content).alias("contents"),
        entropy(~is_content).alias("layouts"),
        F.collect_list(F.when(is_content & (n > 1), F.struct("value", "n"))).alias("repeated"),
    )

    def compared(importance: Column) -> Column:
        return importance + (UNCOMPARED - importance) / F.col("pages")

    others = F.greatest(F.col("pages") - 1, F.lit(1))
    return nodes.select(
        "host",
        "node",
        "pages",
        compared(1 - (1 - F.col("contents")) * (1 - F.col("layouts"))).alias("importance"),
        F.transform("repeated", lambda r: F.struct(r["value"].alias("content"), compared(1 - (r["n"] - 1) / others).alias("importance"))).alias("repeated"),
    )


def removed_branches(tree: DataFrame) -> DataFrame:
    """For each host the nodes and contents (``node content``) that are not important enough."""
    node = F.col("node")
    hint = F.when(node.startswith("beside"), BESIDE_ARTICLE).when(node.rlike(r"/(article|main)(?:[./]|$)"), IN_ARTICLE).otherwise(0.0)
    poor = F.filter("repeated", lambda r: r["importance"] + hint < LEAST_IMPORTANCE)
    contents = F.transform(poor, lambda r: F.concat(node, F.lit(" "), r["content"]))
    names = F.when(F.col("importance") + hint < LEAST_IMPORTANCE, F.array(node)).otherwise(contents)
    return tree.select("host", F.explode(names).alias("name")).groupBy("host").agg(F.collect_list("name").alias("removed"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Page id, url and main text of ``pages`` (page_id, url, html)."""
    hosted = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    removed = stored(removed_branches(style_tree(hosted)), "removed-branches")
    # The pages of a large site are dealt out in parts, each with the site's removed branches.
    parts = F.ceil(F.count("*") / SITE_PAGES).cast("int").alias("parts")
    large = broadcast_if_small(stored(hosted.groupBy("host").agg(parts).where("parts > 1"), "large-sites"))
    n_parts = F.coalesce("parts", F.lit(1))
    hosted = hosted.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), n_parts).cast("int"))
    removed = removed.join(large, "host", "left").select("host", "removed", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"))

    @F.arrow_udf("string")
    def text_of(html: pa.Array, names: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), set(n.as_py() or ())) for h, n in zip(html, names)], pa.string())

    return hosted.join(removed, ["host", "part"], "left").select("page_id", "url", text_of("html", "removed").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))

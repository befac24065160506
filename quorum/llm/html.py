"""Main text of web pages, without what a site repeats around and inside its articles.

Elements of the text that a page offers are hashed with all they contain. Spark
counts on how many pages of a host each such subtree occurs, and in how many
different articles; those that recur in many are the site's template and are
deleted. An article that is published many times stays: what surrounds its parts
is always the same. Sentences, headings and anything inside a line are never
deleted for recurring.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from html import unescape
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.session import new_run_dir

# A subtree belongs to the template when it occurs in so many different articles of a host,
# in this share of the host's pages, and mostly not in copies of one article.
TEMPLATE_ARTICLES = 10
TEMPLATE_SHARE = 0.02
DIFFERENT_SHARE = 0.5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that may be a site's box inside an article; outside of articles every block may be one.
BOXES = set("address details div dl fieldset figure ol section table ul".split())
# Elements that hold no article text.
APART = set(
    "aside button canvas datalist dialog footer form head iframe input map menu nav noscript object option script select "
    "style svg template textarea title video audio".split()
)
# Words in an element's class, id or role that mark it as no part of the article.
APART_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words beside them that only speak of layout, as in ad-box or comments-list.
LAYOUT_WORDS = set(
    "area bar block body bottom box button buttons container content form group holder icons inner item items left link "
    "links list outer page panel right row section site slot thread top unit wrap wrapper".split()
)
# Opening one of these closes an open element of the same group.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Elements whose content is no markup.
RAW = {
    tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe", "template")
}
# Tags whose quotes do not close before a page is read without regard to quotes.
_UNBALANCED = 3

_tag = re.compile(r"<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.I)
_tag_without_quotes = re.compile(r"<(/?)([a-z][^\s/>]*)([^>]*)>", re.I)
_attribute = re.compile(r"([^\s=/\"'>]+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


class Element:
    __slots__ = ("tag", "apart", "doubtful", "children", "size", "linked", "begin", "end")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.apart = tag in APART
        self.doubtful = False  # apart if it holds links for the most part
        self.children: list[Element | str] = []
        if attributes and not self.apart:
            self._read(attributes)

    def _read(self, attributes: str) -> None:
        for name, *values in _attribute.findall(attributes):
            name = name.lower()
            if name == "hidden":
                self.apart = True
            if self.tag in HEADINGS or name not in ("class", "role", "id") or name == "id" and self.tag == "p":
                continue  # an id on a heading or paragraph is where links lead
            for value in "".join(values).lower().split():
                words = set(re.split(r"[^a-z]+", value)) - {""}
                if not words.isdisjoint(APART_NAMES):
                    self.doubtful = True
                    self.apart |= words <= APART_NAMES | LAYOUT_WORDS


def _tokens(html: str) -> Iterator[str | re.Match]:
    """Strings and tags, without comments. Takes time in line with the length, however broken the page."""
    at, last, unbalanced = 0, html.rfind(">"), 0
    while at < len(html):
        if html[at] != "<":
            end = html.find("<", at)
            end = len(html) if end < 0 else end
            yield html[at:end]
            at = end
        elif html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            at = len(html) if end < 0 else end + 3
        elif at > last:  # no tag ends from here on
            end = html.find("<!--", at)
            yield html[at:] if end < 0 else html[at:end]
            return
        else:
            m = _tag.match(html, at) if unbalanced < _UNBALANCED else None
            if m is None:
                m = _tag_without_quotes.match(html, at)
                unbalanced += m is not None
            if m is not None:
                at = m.end()
                raw = None if m[1] else RAW.get(m[2].lower())
                if raw is None:
                    yield m
                else:
                    end = raw.search(html, at)
                    at = end.end() if end else len(html)
            elif html[at + 1] in "!?/":
                at = html.find(">", at) + 1
            else:
                yield "<"
                at += 1


def parse(html: str) -> Element:
    """A tree of elements and strings; missing end tags are made up for as browsers do."""
    root = Element("html")
    open_elements, blocks = [root], [0]  # and the depth of the nearest block around each
    depths: dict[str, list[int]] = {}  # of the open elements with each tag

    def close(depth: int) -> None:
        for element in open_elements[depth:]:
            depths[element.tag].pop()
        del open_elements[depth:], blocks[depth:]

    for token in _tokens(html):
        if isinstance(token, str):
            open_elements[-1].children.append(token)
            continue
        tag = token[2].lower()
        if token[1]:
            if depths.get(tag):
                close(depths[tag][-1])
            continue
        if tag in BLOCKS and blocks[-1] and open_elements[blocks[-1]].tag in CLOSES.get(tag, ("p",)):
            close(blocks[-1])
        element = Element(tag, token[3])
        open_elements[-1].children.append(element)
        if tag not in VOID and not token[3].endswith("/"):
            depths.setdefault(tag, []).append(len(open_elements))
            blocks.append(len(open_elements) if tag in BLOCKS else blocks[-1])
            open_elements.append(element)
    return root


def _measure(root: Element) -> list[Element]:
    """Set sizes and places of all elements, and decide on doubtful ones; returns those marked as article or main part."""
    marked, count = [], 0
    stack: list[tuple[Element, bool]] = [(root, False)]
    while stack:  # children before parents, however deep the tree
        element, ready = stack.pop()
        if not ready:
            element.begin = count
            count += 1
            stack.append((element, True))
            stack += [(c, False) for c in reversed(element.children) if not isinstance(c, str)]
            continue
        element.end = count
        element.size = sum(len(c) if isinstance(c, str) else c.size for c in element.children)
        inner = (c.linked for c in element.children if not isinstance(c, str))
        element.linked = element.size if element.tag == "a" else sum(inner)
        element.apart |= element.doubtful and 2 * element.linked > element.size
        if element.tag in ("article", "main") and not element.apart:
            marked.append(element)
    return marked


def find_articles(root: Element) -> list[Element]:
    """The outermost elements marked as article, or else as main part, of a page; or the whole page.

    What surrounds the longest of them belongs to it, even under a name like right-sidebar.
    """
    marked = _measure(root)
    if not marked:
        return [root]
    article = max(marked, key=lambda e: (e.size, -e.begin))
    if article.tag == "main":  # most of it may be an article with wrappers of its own
        inner = [e for e in marked if e.tag == "article" and article.begin < e.begin < article.end and 2 * e.size >= article.size]
        article = max(inner, key=lambda e: e.size, default=article)
    around = root
    while around is not article:
        around.apart = False
        around = next(c for c in around.children if not isinstance(c, str) and c.begin <= article.begin < c.end)
    for tag in ("article", "main"):
        found, stack = [], [root]
        while stack:
            element = stack.pop()
            if element.apart:
                continue
            if element.tag == tag:
                found.append(element)
            else:
                stack += [c for c in reversed(element.children) if not isinstance(c, str)]
        if found:
            return found
    return [root]


def _digest(value: str) -> int:
    return int.from_bytes(blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def box_hashes(articles: list[Element]) -> dict[Element, int]:
    """A hash, of all that it contains, for each element that may be a box."""
    may_be_box = (BLOCKS - HEADINGS - {"html", "body"}) if articles[0].tag == "html" else BOXES
    hashes: dict[Element, int] = {}
    stack = [(a, False) for a in articles]
    while stack:
        element, ready = stack.pop()
        if element.apart:
            continue
        if not ready:
            stack.append((element, True))
            stack += [(c, False) for c in element.children if not isinstance(c, str)]
            continue
        inner = (" ".join(c.split()) if isinstance(c, str) else f"\x01{hashes.get(c, 0):x}" for c in element.children)
        hashes[element] = _digest(f"{element.tag}\x00" + "\x00".join(inner))
    return {e: h for e, h in hashes.items() if e.tag in may_be_box and e.size}


def surroundings(articles: list[Element], boxes: dict[Element, int]) -> list[int]:
    """A key of the longest text outside each box, which tells in which article it is."""
    first, end = articles[0].begin, articles[-1].end
    longest = [""] * (end - first)  # of the strings directly in each element, in page order
    stack = list(articles)
    while stack:
        element = stack.pop()
        if not element.apart:
            longest[element.begin - first] = max((c for c in element.children if isinstance(c, str)), key=len, default="")
            stack += [c for c in element.children if not isinstance(c, str)]
    before = list(accumulate(longest, partial(max, key=len), initial=""))
    after = list(accumulate(reversed(longest), partial(max, key=len), initial=""))[::-1]
    keys: dict[str, int] = {}
    out = []
    for box in boxes:
        text = max(before[box.begin - first], after[box.end - first], key=len)
        if text not in keys:
            keys[text] = article_key(text)
        out.append(keys[text])
    return out


def _has_boxes(articles: list[Element]) -> bool:
    stack = list(articles)
    while stack:
        element = stack.pop()
        if element.tag in BOXES and not element.apart or element.tag == "html":
            return True
        stack += [c for c in element.children if not isinstance(c, str)]
    return False


def article_key(text: str) -> int:
    """A key that different texts hardly share, and slightly changed copies mostly do: the least of all runs of three words."""
    words = text.split()
    runs = (" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)))
    return _digest(min(runs, key=lambda run: crc32(run.encode("utf-8", "replace"))))


def main_text(html: str, template: set[int] | frozenset[int] = frozenset()) -> str:
    """Text of the article, one line for each block, without subtrees whose hash is in ``template``."""
    articles = find_articles(parse(html))
    whole_page = articles[0].tag == "html"
    hashes = box_hashes(articles) if template else {}
    lines: list[str] = []
    parts: list[str] = []

    def end_block() -> None:
        line = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append(line)

    stack: list[Element | str | None] = list(reversed(articles))
    while stack:
        node = stack.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append(" ")
        elif not (node.apart or node.tag == "header" and whole_page or hashes.get(node) in template):
            if node.tag in BLOCKS:
                end_block()
                stack.append(None)
            stack += reversed(node.children)
    end_block()
    return "\n".join(lines)


def host_of(url: Column) -> Column:
    """Host name of a URL; an empty string when there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Hashes of the subtrees that recur in many articles of a host (columns host, template)."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found, keys = [], [], []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                articles = find_articles(parse(page.as_py() or ""))
                own = {0: 0}  # counts the pages
                if _has_boxes(articles):
                    boxes = box_hashes(articles)
                    own |= zip(boxes.values(), surroundings(articles, boxes))
                hosts += [host] * len(own)
                found += own
                keys += own.values()
            columns = [pa.array(hosts, pa.string()), pa.array(found, pa.int64()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "hash", "article"])

    counted = (
        pages.select(host_of(F.col(f"`{url}`")).alias("host"), F.col(f"`{html}`").alias("html"))
        .mapInArrow(hashes, "host string, hash long, article long")
        .groupBy("host", "hash", "article")
        .agg(F.count(F.lit(1)).alias("pages"))
        .groupBy("host", "hash")
        .agg(F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("articles"))
        .filter((F.col("hash") == 0) | (F.col("articles") >= TEMPLATE_ARTICLES))
        .filter((F.col("hash") == 0) | (F.col("articles") >= F.col("pages") * DIFFERENT_SHARE))
    )
    # Only what occurs on 2 % of a host's pages is gathered: at most 50 times the boxes of a page.
    all_pages = F.max(F.when(F.col("hash") == 0, F.col("pages"))).over(Window.partitionBy("host"))
    return (
        counted.withColumn("all_pages", all_pages)
        .filter((F.col("hash") != 0) & (F.col("pages") >= F.col("all_pages") * TEMPLATE_SHARE))
        .groupBy("host")
        .agg(F.collect_list("hash").alias("template"))
    )


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Replace ``html`` by the main text of each page, as column ``text``.

    Every other column stays; one called ``text`` is replaced. A page that is
    null, empty or has no main text gives an empty string. Repeated rows each
    give their text, and an empty table gives an empty one.

    The templates are written first. Spark then knows their size: small ones are
    sent to all executors, and pages move only when they are large.
    """
    spark = pages.sparkSession
    templates = f"{new_run_dir(spark, 'site-templates')}/templates"
    site_templates(pages, url, html).write.parquet(templates)
    kept = [c for c in pages.columns if c not in (html, text)]
    source = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"),
        F.col(f"`{html}`").alias("html"),
        host_of(F.col(f"`{url}`")).alias("host"),
    ).join(spark.read.parquet(templates), "host", "left")
    schema = source.select("kept").schema.add("main_text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page.as_py() or "", frozenset(template.as_py() or ()))
                for page, template in zip(batch.column(1), batch.column(2))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["kept", "main_text"])

    found = source.select("kept", "html", "template").mapInArrow(run, schema)
    return found.select(*[F.col("kept").getField(c).alias(c) for c in kept], F.col("main_text").alias(text))

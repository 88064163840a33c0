"""Main text of web pages, with the help of each site's style tree.

Pages of a host are merged into one tree: a node is a place in the markup, named by the
tags and classes above it.  For each node the tree knows, over all pages that have it,

* its presentation importance: the entropy of the layouts that the branch below it has,
* its content importance: the entropy of what the branch says,
* the share of the text of these pages that lies in the branch.

Entropies are 0 where every page is the same and 1 where no two are.  Copies of a page count once.
A branch is cut from all pages of the site when both importances are low together, or
when its name says that it is a menu, a footer, an advert or the like.  No branch is cut that
holds most of the site's text, whatever its name, nor one that says something new on each page and has no such name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_IMPORTANCE = 0.3  # of the mean of both
MOST_TEXT = 0.5  # of a site: no branch with a larger share is removed for its name
REPRINT = 0.75  # nor is one with a larger share for being the same on all pages
HOT_SHARE = 1000  # a host with more than one in so many pages is spread over several tasks
# A comment, a tag or another declaration.  A quote only opens a value after '=', and what is left open at the end of the
# page runs to the end.  Nothing is ever read twice, so the time grows with the length alone.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
LABELS = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is not markup, and ends with their own end tag only.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in "script style textarea title iframe noscript".split()}
UNSEEN = frozenset("template svg object select".split())
# Elements and label words of page parts other than the article.
APART = frozenset("aside button dialog footer form head menu nav".split())
APART_WORDS = frozenset(
    """ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer form gdpr login masthead menu nav navbar navigation newsletter notice notices popup promo
    recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}




@dataclass(slots=True)
class Element:
    """An element of a page; ``node`` is its place in the site's tree."""

    name: str
    node: int
    parent: int
    named: int = 0  # 2: a part of the page that is no article, 1: perhaps, as part of its name says so
    article: bool = False  # it is, or lies in, an article
    holds: bool = False  # an article lies in it
    layout: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def _hash(text: str) -> int:
    """The same number in every process; tuples of such numbers then have the same ``hash`` everywhere too."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its blocks of text in page order with the element of each."""
    elements = [Element("", 0, -1)]
    stack, opened = [0], Counter()
    known: dict[tuple[str, ...], int] = {}
    blocks: list[tuple[int, str]] = []
    pieces: list[str] = []

    def flush() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                blocks.append((stack[-1], text))

    def close() -> None:
        opened[elements[stack.pop()].name] -= 1

    at, end = 0, len(html)
    while at < end and (tag := MARKUP.search(html, at)):
        pieces.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name == "br":
            continue
        if tag[1]:
            if opened[name]:
                if name not in INLINE or elements[stack[-1]].named:
                    flush()
                while elements[stack[-1]].name != name:
                    close()
                close()
            continue
        if name in RAW:
            stop = RAW[name].search(html, at)
            at = stop.start() if stop else end
            continue
        labels = " ".join("".join(x) for x in LABELS.findall(tag[3])).lower().split() if tag[3] else []
        words = {w for label in labels for w in re.split(r"[^a-z]+", label) if w}
        above = elements[stack[-1]]
        named = 2 if name in APART or name in UNSEEN or not APART_WORDS.isdisjoint(labels) or (name == "header" and not above.article) else int(not APART_WORDS.isdisjoint(words))
        if name in INLINE and not named:
            continue
        flush()
        if name in VOID:
            continue
        ends = ("p",) if name not in INLINE and name not in CLOSES else CLOSES.get(name, ())
        while elements[stack[-1]].name in ends:
            close()
        above = elements[stack[-1]]
        key = (name, *sorted(words)) if words else (name,)
        if (label := known.get(key)) is None:
            label = known[key] = _hash(".".join(key))
        above.layout.append(label)
        elements.append(Element(name, hash((above.node, label)), stack[-1], named, above.article or name in ("article", "main")))
        stack.append(len(elements) - 1)
        opened[name] += 1
    pieces.append(html[at:])
    flush()
    for i in range(len(elements) - 1, 0, -1):
        elements[elements[i].parent].holds |= elements[i].article
    return elements, blocks


def _is_part(element: Element) -> bool:
    """Whether its name says that an element is no article text; part of a name counts only where no article lies inside."""
    return element.named == 2 or (element.named == 1 and not element.holds)


def survey(html: str) -> tuple[int, list[tuple[int, bool, bool, int, int, int, int]]]:
    """Characters of a page, and (node, named, inside, layout, content, chars, page) of each of its nodes that the site may judge.

    These have text, and either a name of their own or no article and no named part around them.
    """
    elements, blocks = read_page(html)
    for i, text in blocks:
        elements[i].text.append(text)
    layouts, contents, chars = ([0] * len(elements) for _ in range(3))
    below: list[list[int]] = [[] for _ in elements]
    for i in range(len(elements) - 1, -1, -1):  # children before their parents
        element, inner = elements[i], below[i]
        layouts[i] = hash((*element.layout, *(layouts[j] for j in inner)))
        contents[i] = hash((*map(_hash, element.text), *(contents[j] for j in inner)))
        chars[i] = sum(map(len, element.text)) + sum(chars[j] for j in inner)
        if i:
            below[element.parent].append(i)
    nodes: dict[int, list[int]] = {}
    around = [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        above = elements[element.parent]
        around[i] = around[element.parent] or above.article or above.named == 2
        if chars[i] and (_is_part(element) or not around[i]):
            nodes.setdefault(element.node, []).append(i)
    rows = []
    for node, same in nodes.items():
        inside = any(around[i] for i in same)
        rows.append((node, any(_is_part(elements[i]) for i in same), inside, hash(tuple(layouts[i] for i in same)), hash(tuple(contents[i] for i in same)), sum(chars[i] for i in same)))
    return chars[0], [(*row, contents[0]) for row in rows]


def page_text(html: str, cut: frozenset[int] = frozenset(), spared: frozenset[int] = frozenset()) -> str:
    """The text of a page without the branches of the nodes ``cut`` and without named parts, but for those ``spared``."""
    elements, blocks = read_page(html)
    gone = [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        gone[i] = gone[element.parent] or element.node in cut or (_is_part(element) and element.node not in spared)
    kept = [(elements[i].article, text) for i, text in blocks if not gone[i]]
    articles = any(article for article, _ in kept)
    return " ".join(text for article, text in kept if article or not articles)


def _judged_nodes(pages: DataFrame) -> DataFrame:
    """(site, cut, spared): what is cut from the pages of each site for its low importance, and which named parts stay."""
    fields = {"site": "string", "node": "long", "named": "boolean", "inside": "boolean", "layout": "long", "content": "long", "chars": "long", "page": "long", "whole": "long"}
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                whole, nodes = survey(html or "")
                rows += [(site, *node, whole) for node in nodes]
            columns = zip(*rows) if rows else ((),) * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(x, kinds[k]) for x, k in zip(columns, fields.values())], list(fields))

    found = pages.select("site", "html").mapInArrow(read, ", ".join(f"{c} {k}" for c, k in fields.items())).distinct()
    keys = ["site", "node"]
    sums = [F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.sum("whole").alias("whole"), F.max("named").alias("named"), F.max("inside").alias("inside")]
    once = found.groupBy(*keys, "layout", "content").agg(F.count("*").alias("n"), *sums[1:])

    def entropy(kind: str) -> DataFrame:
        """How unlike the pages are, from 0 to 1; 1 for a single page, which tells nothing."""
        n = F.sum("n").alias("n")
        each = once.groupBy(*keys, kind).agg(n).groupBy(*keys).agg(n, F.sum(F.col("n") * F.log("n")).alias("weighted"))
        value = F.when(F.col("n") > 1, (F.log("n") - F.col("weighted") / F.col("n")) / F.log("n")).otherwise(1.0)
        return each.select(*keys, value.alias(f"{kind}_importance"))

    nodes = once.groupBy(*keys).agg(*sums).join(entropy("layout"), keys).join(entropy("content"), keys)
    share = F.col("chars") / F.col("whole")
    low = (F.col("layout_importance") + F.col("content_importance")) / 2 < LEAST_IMPORTANCE
    judged = nodes.select("site", "node", (low & (share <= REPRINT) & ~F.col("inside")).alias("cut"), (F.col("named") & (share > MOST_TEXT)).alias("spared")).where("cut OR spared")
    return judged.groupBy("site").agg(*(F.collect_list(F.when(F.col(c), F.col("node"))).alias(c) for c in ("cut", "spared")))


def _hot_hosts(pages: DataFrame) -> DataFrame:
    """(site, parts): into how many parts the pages of each hot site are dealt; fewer than ``HOT_SHARE`` rows."""
    parts = F.ceil(F.col("count") * HOT_SHARE / F.lit(max(1, pages.count())))
    return pages.groupBy("site").count().select("site", parts.alias("parts")).where("parts > 1")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages(page_id, url, html)``.

    White space inside a block becomes one space, and blocks are joined by one space in page
    order.  A null or empty html gives an empty text.  A page whose url is null or
    has no host is a site of its own.  Repeated rows and ids are fine; other columns are ignored.
    """
    host = F.lower(F.nullif(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    sited = pages.select("page_id", "url", "html", F.coalesce(host, F.concat(F.lit("/"), F.md5("html")), F.lit("/")).alias("site"))
    kept = sited.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
            texts = [page_text(html or "", frozenset(cut or ()), frozenset(spared or ())) for html, cut, spared in sets]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    hot = F.broadcast(_hot_hosts(sited))
    parts = F.coalesce("parts", F.lit(1))
    dealt = sited.join(hot, "site", "left").withColumn("part", F.pmod(F.xxhash64("page_id"), parts))
    judged = _judged_nodes(sited).join(hot, "site", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    joined = dealt.join(judged.select("site", "part", "cut", "spared"), ["site", "part"], "left").select("page_id", "url", "html", "cut", "spared")
    return joined.mapInArrow(write, f"page_id {kept}, url string, text string")

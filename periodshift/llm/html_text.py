"""Main text of web pages, taken from wrappers inferred from the pages of each host.

Pages of one host are filled-in templates. A wrapper is the template written as a
regular expression without alternatives: tags, text slots, repeated groups and
optional groups. It is inferred by aligning page after page with what the pages
before had in common: neighbouring repeats fold into a repeated group, texts that
differ become a slot, and stretches that only one side has become optional.

A slot takes one block of text and knows its region: the article, what stands
beside it (menus, headers, footers, sidebars, notices, adverts, forms and reader
comments), or neither. Slots of different regions are never aligned. To read a
page, it is aligned with its host's wrapper, and its main text is what fills the
slots of the article. Pages without an article give what fills the other slots,
without texts that stand unchanged on many pages of the host.

White space inside a block becomes one space and blocks are joined by line
breaks. Null and empty pages have empty text. Pages without a host share one
wrapper. Markup left open or closed twice is read as browsers do, roughly.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodshift.llm.components import save
from periodshift.llm.url_filter import host_and_path
from periodshift.session import work_dir

#: Pages on which a text must stand unchanged to count as part of the template.
TEMPLATE_PAGES = 10
#: Longest group of tags and texts that is recognised when it repeats.
GROUP_TOKENS = 24
#: Wrappers that a task keeps before it hands them on to be merged.
HELD_WRAPPERS = 2000
#: Groups over which a host's partial wrappers are merged first.
MERGE_SPREAD = 64

#: Regions of a page that a text can stand in.
ARTICLE, BESIDE, PLAIN = "article", "beside", ""

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = set("a abbr b bdi bdo br big cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that nest properly; the others are often left open.
CONTAINERS = set("html body main article section div header footer nav aside form ul ol dl table figure "
                 "button select dialog menu blockquote".split())
SIDE_ELEMENTS = set("nav aside footer form button select dialog menu".split())
SIDE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                 "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
                 "related replies respond share sharing sidebar social sponsored subscribe toolbar widget".split())


def parse(page: str | None) -> Iterator[tuple[str, str, str]]:
    """(kind, name, content) of a page: `open`, `close` and `text` in order."""
    at = 0
    for found in MARKUP.finditer(page or ""):
        if found.start() > at:
            yield "text", "", page[at:found.start()]
        at = found.end()
        if found[3]:
            yield "close" if found[2] else "open", found[3].lower(), found[4]
    if page and at < len(page):
        yield "text", "", page[at:]


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def blocks(page: str | None) -> Iterator[tuple[str, str | None]]:
    """The tags around blocks, each with None, and the blocks' texts with their regions.

    End tags that pages may leave out, such as those of paragraphs, are not given.
    """
    stack: list[tuple[str, bool, bool]] = []  # element, beside the content, in an article
    parts: list[str] = []
    for kind, name, content in parse(page):
        if kind == "text":
            parts.append(content)
            continue
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        side, article = stack[-1][1:] if stack else (False, False)
        if text := clean("".join(parts)):
            yield text, BESIDE if side else ARTICLE if article else PLAIN
        parts.clear()
        if kind == "open" or name in CONTAINERS:
            yield f"<{'/' * (kind == 'close')}{name}>", None
        if name not in CONTAINERS:
            continue
        if kind == "open":
            names = {w for m in NAMES.finditer(content) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
            beside = name in SIDE_ELEMENTS or name == "header" and not article or bool(names & SIDE_NAMES)
            stack.append((name, side or beside, article or name in ("article", "main")))
        elif any(s[0] == name for s in stack):
            while stack.pop()[0] != name:
                pass
    if text := clean("".join(parts)):
        side, article = stack[-1][1:] if stack else (False, False)
        yield text, BESIDE if side else ARTICLE if article else PLAIN


# A wrapper is a list of nodes: ["<tag>"], ["#", text or None, pages, region, places],
# ["+", nodes] for a repeated and ["?", nodes] for an optional group. The places are
# the numbers of the blocks that fill a slot on the page being read.

def _key(node: list) -> str:
    if node[0] in "+?":
        return node[0] + "".join(map(_key, node[1]))
    return "#" + node[3] if node[0] == "#" else node[0]


def _fold(nodes: list[list]) -> list[list]:
    """Neighbouring repeats of a group on one page become one repeated group."""
    keys, folded, at = [_key(n) for n in nodes], [], 0
    while at < len(nodes):
        # A group of several nodes begins with a tag.
        longest = 1 if nodes[at][0] == "#" else GROUP_TOKENS
        for width in range(1, min(longest, len(nodes) - at - 1) + 1):
            if keys[at] == keys[at + width] and keys[at:at + width] == keys[at + width:at + 2 * width]:
                group, end = nodes[at:at + width], at + width
                while keys[at:at + width] == keys[end:end + width]:
                    group = [_merge_node(a, b, same_page=True)
                             for a, b in zip(group, nodes[end:end + width], strict=True)]
                    end += width
                folded.append(["+", group])
                at = end
                break
        else:
            folded.append(nodes[at])
            at += 1
    return folded


def page_wrapper(page: str | None, texts: list[str] | None = None) -> list[list]:
    """The wrapper of a single page; its blocks are added to `texts`, if given."""
    nodes = []
    for content, region in blocks(page):
        if region is None:
            nodes.append([content])
            continue
        nodes.append(["#", content, 1, region, [] if texts is None else [len(texts)]])
        if texts is not None:
            texts.append(content)
    return _fold(nodes)


def _merge_node(left: list, right: list, same_page: bool = False) -> list:
    if left[0] == "#":
        return ["#", left[1] if left[1] == right[1] else None, left[2] if same_page else left[2] + right[2],
                left[3], left[4] + right[4]]
    if left[0] in "+?":
        return [left[0], [_merge_node(a, b) for a, b in zip(left[1], right[1], strict=True)]]
    return left


def align(left: list[list], right: list[list]) -> list[list]:
    """The wrapper of all pages that either of two wrappers describes."""
    keys = [[_key(n).removeprefix("?") for n in side] for side in (left, right)]
    if keys[0] == keys[1] and all(a[0] == b[0] for a, b in zip(left, right)):
        return [_merge_node(a, b) for a, b in zip(left, right)]
    merged, at = [], (0, 0)
    for a, b, size in SequenceMatcher(None, *keys, autojunk=False).get_matching_blocks():
        for lone in (left[at[0]:a], right[at[1]:b]):
            merged += [n if n[0] == "?" else ["?", [n]] for n in lone]
        for x, y in zip(left[a:a + size], right[b:b + size]):
            optional = "?" in (x[0], y[0])
            x, y = ([n] if n[0] != "?" else n[1] for n in (x, y))
            both = [_merge_node(p, q) for p, q in zip(x, y)]
            merged += [["?", both]] if optional else both
        at = a + size, b + size
    return merged


def outline(wrapper: list[list]) -> list[list]:
    """A wrapper that keeps only those texts that stand unchanged on many pages."""
    return [[n[0], outline(n[1])] if n[0] in "+?" else
            [*n[:1], n[1] if n[2] >= TEMPLATE_PAGES else None, *n[2:]] if n[0] == "#" else n for n in wrapper]


def slots(wrapper: list[list]) -> Iterator[list]:
    """All text slots of a wrapper, those in groups included."""
    for node in wrapper:
        if node[0] == "#":
            yield node
        elif node[0] in "+?":
            yield from slots(node[1])


def written(wrapper: list[list]) -> str:
    """A wrapper as a readable regular expression; slots are written as `#`."""
    return "".join(f"({written(n[1])}){n[0]}" if n[0] in "+?" else
                   (re.escape(n[1]) if n[1] is not None else "#") if n[0] == "#" else n[0] for n in wrapper)


def main_text(page: str | None, wrapper: list[list] | None = None) -> str:
    """The main text of one page, read with the outline of its host's wrapper."""
    texts: list[str] = []
    own = page_wrapper(page, texts)
    filled = [s for s in slots(align(wrapper, own) if wrapper else own) if s[4]]
    plain = [s for s in filled if s[3] == PLAIN]
    chosen = ([s for s in filled if s[3] == ARTICLE]
              or [s for s in plain if s[1] is None or s[2] <= TEMPLATE_PAGES] or plain)
    return "\n".join(texts[place] for place in sorted(place for s in chosen for place in s[4]))


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple, list] = {}

    def hand_on() -> pa.RecordBatch:
        hosts: dict[str, list] = {}
        for (host, *_), wrapper in held.items():
            hosts[host] = align(hosts[host], wrapper) if host in hosts else wrapper
        held.clear()
        return pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string()),
                                           "wrapper": pa.array(map(json.dumps, hosts.values()), pa.string())})
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"], strict=True):
            wrapper = page_wrapper(page.as_py())
            # Pages of the same shape only differ in their texts.
            shape = host.as_py(), hash(tuple(map(_key, wrapper))), len(wrapper)
            held[shape] = align(held[shape], wrapper) if shape in held else wrapper
            if len(held) >= HELD_WRAPPERS:
                yield hand_on()
    yield hand_on()


def _merged(table: pa.Table) -> pa.Table:
    wrapper = reduce(align, map(json.loads, sorted(table["wrapper"].to_pylist())))
    return pa.table({"host": table["host"][:1], "wrapper": pa.array([json.dumps(wrapper)], pa.string())})


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """(host, expression, outline): each host's wrapper, readable and as JSON for `main_text`."""
    folder = work_dir(pages.sparkSession, "wrappers")
    shape = "host string, wrapper string"
    parts = pages.select(host_and_path(F.col(url))[0].alias("host"), F.col(page).alias("html")).mapInArrow(
        _partial_wrappers, shape)
    parts = save(parts, f"{folder}/parts").withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_SPREAD)))
    merged = parts.groupBy("host", "salt").applyInArrow(_merged, shape).groupBy("host").applyInArrow(_merged, shape)

    @F.arrow_udf("struct<expression:string,outline:string>")
    def told(wrappers: pa.Array) -> pa.Array:
        outlines = [outline(json.loads(w)) for w in wrappers.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(map(written, outlines), pa.string()), pa.array(map(json.dumps, outlines), pa.string())],
            names=["expression", "outline"])
    return save(merged.select("host", told("wrapper").alias("told")).select("host", "told.*"), f"{folder}/wrappers")


@lru_cache(maxsize=256)
def _read_outline(outline_: str | None) -> list[list]:
    return json.loads(outline_ or "[]")


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """Adds a column with every page's main text; a column of that name is replaced."""
    wrappers = infer_wrappers(pages, url, page).select(F.col("host").alias("_host"), F.col("outline").alias("_outline"))

    @F.arrow_udf("string")
    def extract(html_: pa.Array, outlines: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), _read_outline(o.as_py()))
                         for h, o in zip(html_, outlines, strict=True)], pa.string())
    joined = pages.withColumn("_host", host_and_path(F.col(url))[0]).join(wrappers, "_host", "left")
    return joined.withColumn(text, extract(F.col(page), F.col("_outline"))).drop("_host", "_outline")

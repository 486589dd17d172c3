"""The main text of web pages, by deducing each site's template.

Pages of one host are filled-in copies of a template. Elements that occur
equally often on each of the host's pages have equal occurrence vectors and
form an equivalence class; classes found on a good part of the pages are the
template, and since an element's path holds its parents, they nest by
themselves. What a template holds between its elements are slots. A slot with
the same text everywhere belongs to the template too, inside a marked article
as well, unless it stands between slots that vary: that is a heading or phrase the
site's articles share. Menus, adverts, forms, comments and the like are told by
their elements and class names. The remaining slots are the article; where most of
their text stands in elements that mark the article, only those.

Occurrence vectors are compared by a sum of digests that is built up before
anything is shuffled, so a host may hold any share of the pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.workspace import shared_root

#: Elements that start a block of text.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address hr details summary nav header footer aside form fieldset dialog".split()
)
#: Elements that end an earlier one of their kind when it was left open.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())
VOID = frozenset("hr br img input meta link source wbr area base col embed track param".split())
#: Elements whose content is no text.
HIDDEN = frozenset("script style noscript template svg title iframe object select textarea button canvas".split())
#: Elements beside the article, and class names, ids and roles that say the same.
BESIDE = frozenset("nav footer aside form dialog".split())
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar footer cookie cookies consent notice notices alert popup modal newsletter subscribe share sharing social "
    "related recommended comment comments reply replies disqus login signup search pagination widget masthead".split()
)
#: Words that such names are joined with, as in "related-posts".
JOINED_NAMES = frozenset("area bar block bottom box button buttons icons item items link links list main post posts section site slot top".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
TAG = re.compile(r"</?([a-zA-Z][a-zA-Z0-9-]*)")
# The rest of a tag: quotes count only where a value begins.
TAG_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+>""")

Slot = tuple[str, bool, bool, str]  # path, beside the article, inside a marked article, text


class Element(NamedTuple):
    """An open element; ``wrapped`` if its article stands in an element that is named or used like one beside it."""

    tag: str = ""
    path: str = ""
    beside: bool = False
    by_name: bool = False
    wrapped: bool = False
    article: bool = False


def page_slots(page: str | None) -> list[Slot]:
    """The texts of a page in order, each with the path of block elements around it.

    An article in a wrapper with a name like "notice" is the page's article if
    there is no other and most of the text is in it.
    """
    found = list(element_texts(page))
    shown = [(e, len(text)) for e, text in found if not e.beside]
    inside = sum(size for e, size in shown if e.wrapped)
    hidden = any(e.article and not e.wrapped for e, _ in shown) or 2 * inside < sum(size for _, size in shown)
    return [(e.path, e.beside or (e.wrapped and hidden), e.article, text) for e, text in found]


def element_texts(page: str | None) -> Iterator[tuple[Element, str]]:
    """The texts of a page in order, each with the innermost block element around it."""
    open_elements = [Element()]
    text: list[str] = []
    at, page = 0, page or ""

    def finished() -> Iterator[tuple[Element, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield open_elements[-1], joined

    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            text.append(page[at:])
            break
        text.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        found = TAG.match(page, start)
        if not found:
            if page.startswith(("<!", "<?", "</"), start):
                at = page.find(">", start) + 1 or len(page)
            else:  # a lone sign
                text.append("<")
                at = start + 1
            continue
        tag, closes = found[1].lower(), page[start + 1] == "/"
        end = tag_end(page, found.end())
        at = end
        if tag in HIDDEN and not closes and not (tag == "svg" and page.endswith("/>", start, end)):
            at = after_element(page, tag, end)
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            yield from finished()
            tags = [e.tag for e in open_elements]
            if closes:
                if tag in tags:
                    del open_elements[len(tags) - 1 - tags[::-1].index(tag) :]
            elif tag not in VOID:
                if tag in SELF_CLOSING and tags[-1] == tag:
                    open_elements.pop()
                open_elements.append(element(tag, page[found.end() : end], open_elements[-1]))
    yield from finished()


def tag_end(page: str, at: int) -> int:
    """Where a tag ends; signs inside quoted values don't end it, unless the quote is never closed."""
    rest = TAG_REST.match(page, at)
    return rest.end() if rest else page.find(">", at) + 1 or len(page)


def after_element(page: str, tag: str, at: int) -> int:
    """Where an element without text of its own ends."""
    end = re.compile(rf"</{tag}\b", re.I).search(page, at)
    return (page.find(">", end.end()) + 1 or len(page)) if end else len(page)


def names_beside(name: str) -> bool:
    """Whether a whole class name, id or role is one of those beside an article, alone or joined."""
    words = set(re.findall("[a-z]+", name))
    return not BESIDE_NAMES.isdisjoint(words) and words <= BESIDE_NAMES | JOINED_NAMES


def element(tag: str, attributes: str, parent: Element) -> Element:
    names = [name for m in ATTRIBUTE.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").lower().split()]
    words = [w for name in names for w in re.findall("[a-z]+", name)]
    path = f"{parent.path}/{tag}" + "".join(f".{w}" for w in words[:2])
    named = tag not in ("html", "body", "main", "article") and any(map(names_beside, names))
    marks = tag in ("article", "main") or (words[:1] == ["main"] and not named)
    if marks and parent.by_name and not parent.article:
        return Element(tag, path, wrapped=True, article=True)
    by_tag = tag in BESIDE - {"form"} or (tag == "header" and not parent.article)
    by_name = not by_tag and (parent.by_name if parent.beside else named or tag == "form")
    return Element(tag, path, parent.beside or by_tag or by_name, by_name, parent.wrapped, parent.article or marks)


def slots(page: Column) -> Column:
    """The slots of a page; neighbouring texts with the same path are one slot of several lines."""
    kind = "array<struct<path: string, beside: boolean, article: boolean, text: string>>"

    @F.arrow_udf(kind)
    def found(pages: pa.Array) -> pa.Array:
        rows = []
        for one in pages:
            row: list[dict] = []
            for path, beside, article, text in page_slots(one.as_py()):
                text = "" if beside else text
                if row and (row[-1]["path"], row[-1]["beside"]) == (path, beside):
                    row[-1]["text"] += f"\n{text}" if text else ""
                else:
                    row.append({"path": path, "beside": beside, "article": article, "text": text})
            rows.append(row)
        parts = [("path", pa.string()), ("beside", pa.bool_()), ("article", pa.bool_()), ("text", pa.string())]
        return pa.array(rows, pa.list_(pa.struct(parts)))

    return found(page)


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def site_templates(found: DataFrame, least_pages: int = 3, least_share: float = 0.3) -> DataFrame:
    """For each host the paths of slots that belong to the site's template (``host``, ``fixed``).

    ``found`` has a row per slot of a page, and one without a path for the page
    itself; pages with equal slots share their ``row``, so copies of a page
    don't make its text a template. A path is fixed when its equivalence class
    occurs on ``least_share`` of the host's pages, ``least_pages`` at least, and
    its text is the same on all of them.
    """
    per_page = found.groupBy("host", "row", "path").agg(
        F.count(F.lit(1)).alias("times"), F.min("digest").alias("least"), F.max("digest").alias("most")
    )
    paths = per_page.groupBy("host", "path").agg(
        F.sum(F.xxhash64("row", "times").cast("decimal(38,0)")).alias("vector"),
        F.count(F.lit(1)).alias("pages"), F.min("least").alias("least"), F.max("most").alias("most"),
    ).checkpoint()
    classes = paths.groupBy("host", "vector").agg(F.max("pages").alias("support"))
    hosts = paths.where("path = ''").select("host", F.col("pages").alias("host_pages"))
    known = paths.where("path != ''").join(classes, ["host", "vector"]).join(hosts, "host")
    enough = F.col("support") >= F.greatest(F.lit(least_pages), least_share * F.col("host_pages"))
    return known.where(enough & (F.col("least") == F.col("most"))).groupBy("host").agg(F.collect_list("path").alias("fixed"))


def with_templates(pages: DataFrame, templates: DataFrame, most_bytes: int = 32 << 20, spread: int = 32) -> DataFrame:
    """Pages with the ``fixed`` paths of their host.

    Templates of up to ``most_bytes`` in all are broadcast and the pages stay where
    they are. Larger ones are joined, each host's pages spread over ``spread`` keys.
    """
    size = templates.agg(F.sum(F.length(F.array_join("fixed", "")) + 64)).first()[0] or 0
    if size <= most_bytes:
        return pages.join(F.broadcast(templates), "host", "left")
    keys = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))
    spread_pages = pages.withColumn("spread", F.pmod(F.xxhash64("key", "url"), F.lit(spread)))
    return spread_pages.join(templates.withColumn("spread", keys), ["host", "spread"], "left").drop("spread")


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The key, address and main text (``text``) of every page, its blocks on lines of their own.

    White space inside a block is one space. Pages without an article, empty
    and null ones have an empty text; pages without an address share one host.
    """
    shared_root(pages.sparkSession)
    source = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), slots(F.col(page)).alias("slots")
    )
    source = source.withColumn("slots", F.filter("slots", lambda s: ~s["beside"]))
    digests = F.transform("slots", lambda s: F.struct(F.concat(F.lit("/"), s["path"]).alias("path"), F.xxhash64(s["text"]).alias("digest")))
    itself = F.array(F.struct(F.lit("").alias("path"), F.lit(0).cast("long").alias("digest")))
    contents = source.select("host", F.xxhash64("slots").alias("row"), F.explode(F.concat(itself, digests)).alias("slot"))
    templates = site_templates(contents.select("host", "row", "slot.*")).checkpoint()
    fixed = F.coalesce("fixed", F.array().cast("array<string>"))
    varies = F.transform("slots", lambda s: ~F.array_contains(fixed, F.concat(F.lit("/"), s["path"])))
    kept = with_templates(source, templates).withColumn("varies", varies)
    first, after = F.array_position("varies", True), F.array_position(F.reverse("varies"), True)
    between = F.slice("slots", F.greatest(first, F.lit(1)).cast("int"), (F.size("slots") + 2 - after - first).cast("int"))
    kept = kept.select("key", "url", F.when(first > 0, between).otherwise(F.slice("slots", 1, 0)).alias("slots"))

    def size(slots: Column) -> Column:
        return F.aggregate(slots, F.lit(0).cast("long"), lambda total, s: total + F.length(s["text"]))

    marked = F.filter("slots", lambda s: s["article"])
    chosen = F.when(2 * size(marked) >= size(F.col("slots")), marked).otherwise(F.col("slots"))
    return kept.select(
        F.col("key").alias(key), F.col("url").alias(url),
        F.array_join(F.transform(chosen, lambda s: s["text"]), "\n").alias("text"),
    )

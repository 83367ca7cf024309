"""Main text of web pages, with the article's place agreed on by all pages of a host.

Each page is first read alone: of the containers (article, main, div, ...) the smallest that holds
most of the page's text outside menus, adverts and the like, together with the title and lead around
it, gets the page's vote.  Votes are counted per host over generalised paths, such as
``body/div.post-#/article``.  Every page is then read again from the container on the winning path; a
page without it keeps its own choice."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import kept, pieces

MOST = 0.6  # share of a page's text that the chosen container must hold

_CONTAINERS = set("body main article section div td table form nav header footer aside ul ol dl figure fieldset dialog".split())
_LEFT_OUT = set(
    "nav header footer aside script style noscript template head title iframe object svg canvas button select textarea dialog menu".split()
)
_ARTICLES = {"article", "main"}
_WHOLE = _ARTICLES | {"body"}  # never left out for a name
_PROSE = set("h1 h2 h3 h4 h5 h6 p".split())
_BEFORE_BODY = set("html head base basefont bgsound link meta noscript script style template title".split())  # anything else begins the body
_RAW = set("script style textarea title template noscript iframe".split())  # contents are no markup
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Names in class, id and role that mark what is not part of an article.  They count whole: "no-sidebar" and "tag-social" are no such names.
_PLACES = r"(?:(?:site|page|post|entry|article|blog|main|global|top|bottom|left|right|primary|secondary|sticky|google)[_-]+)*"
_COMMENTS = r"comments?|replies|disqus"
_WORDS = (
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|side|footer|cookies?|consent|gdpr|notices?|alert|"
    rf"popup|modal|newsletter|subscribe|signup|login|search|share|social|related|recommended|{_COMMENTS}|pagination|pager|widget"
)
_PARTS = rf"(?:[_-]+(?:{_WORDS}|header|area|bar|block|box|buttons|container|form|icons|inner|item|links|list|posts|section|thread|wrap|wrapper|\d+))*"
_ASIDES = re.compile(rf"(?:{_PLACES}(?:{_WORDS})|(?:(?:site|main|global|top)[_-]+)*(?:header|masthead)){_PARTS}", re.I)
_REPLIES = re.compile(rf"{_PLACES}(?:{_COMMENTS}){_PARTS}", re.I)
# Quotes count only where they begin a value: title=it's has none.
_TAG = re.compile(
    r"<!---?>|<!--.*?(?:--!?>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*(?:\"|$)|=\s*'[^']*(?:'|$)|[^>])*+)(?:>|$)", re.S
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _events(html: str) -> Iterator[tuple[str, str, str]]:
    """("text", text, ""), ("open", tag, attributes) and ("close", tag, "") in page order."""
    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        if not tag:
            yield "text", html[at:], ""
            return
        if tag.start() > at:
            yield "text", html[at : tag.start()], ""
        at = tag.end()
        name = (tag[2] or "").lower()
        if name:
            yield ("close", name, "") if tag[1] else ("open", name, tag[3])
            if name in _RAW and not tag[1]:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.start() if end else len(html)


def blocks(html: str) -> list[tuple[str, tuple[int, ...]]]:
    """The page's text without left-out parts: (text, containers around it), a new entry per block or container.

    Containers are numbered in page order."""
    return _read(html)[0]


def _sizes(found: list[tuple[str, tuple[int, ...]]]) -> dict[int, int]:
    """Characters of text in each container."""
    sizes: dict[int, int] = {}
    for text, around in found:
        for number in around:
            sizes[number] = sizes.get(number, 0) + len(text)
    return sizes


def _read(html: str) -> tuple[list[tuple[str, tuple[int, ...]]], list[str], list[str]]:
    """``blocks``, the tag (h1, p, ...) that each stands in, and the path of each container."""
    found, marks, paths, stack, text = [], [], [], [], []  # stack: (tag, number, left out)
    mark = ""
    asides: dict[int, bool] = {}  # forms and containers with the name of an aside: whether it is one of readers' comments

    def flush() -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            found.append((joined, tuple(number for _, number, _ in stack)))
            marks.append(mark)
        text.clear()

    skip, in_body = 0, False
    for kind, value, attributes in _events(html):
        if not in_body and (value.strip() if kind == "text" else kind == "open" and value not in _BEFORE_BODY) and (not stack or stack[-1][0] == "head"):
            # The end tag of head and the tags of body may be left out.
            skip -= stack.pop()[2] if stack else 0
            in_body = True
            if value != "body" or kind == "text":
                paths.append("body")
                stack.append(("body", len(paths) - 1, False))
        if kind == "text":
            if not skip:
                text.append(value)
        elif value in _INLINE:
            continue
        elif value not in _CONTAINERS and value not in _LEFT_OUT:
            flush()
            if value in _PROSE:
                mark = value if kind == "open" else ""
        elif kind == "open":
            flush()
            mark = ""
            named = {k.lower(): a or b or c for k, a, b, c in _NAMED.findall(attributes)} if attributes else {}
            out = value in _LEFT_OUT and not (value == "header" and any(tag == "article" for tag, _, _ in stack))  # an article's own has its title
            place = value + "".join("." + re.sub(r"\d+", "#", c).replace("/", "|") for c in sorted(named.get("class", "").split()))
            paths.append(f"{paths[stack[-1][1]]}/{place}" if stack else place)
            names = [name for v in named.values() for name in v.split()] if value not in _WHOLE and value != "header" else []
            if value == "form" or any(map(_ASIDES.fullmatch, names)):
                asides[len(paths) - 1] = any(map(_REPLIES.fullmatch, names))
            stack.append((value, len(paths) - 1, out))
            skip += out
        elif any(tag == value for tag, _, _ in stack):
            flush()
            mark = ""
            while stack:
                tag, _, out = stack.pop()
                skip -= out
                if tag == value:
                    break
    flush()
    if asides:
        # A container with most of the page's text is no aside, whatever its name.  Comments can outgrow
        # the article, so they must hold a large article to count as its wrapper.
        sizes = _sizes(found)
        most = MOST * sum(len(text) for text, _ in found)
        wrappers = {n for _, around in found for i, m in enumerate(around) if _tag(paths[m]) in _ARTICLES and sizes[m] >= most for n in around[:i]}
        out = {n for n, comments in asides.items() if n not in wrappers and (comments or sizes.get(n, 0) < most)}
        stay = [out.isdisjoint(around) for _, around in found]
        found, marks = list(compress(found, stay)), list(compress(marks, stay))
    return found, marks, paths


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def own_choice(html: str) -> tuple[str, int]:
    """(path, characters) of the page's article; ("", 0) without a container.

    The smallest container with most of the page's text may be only the article's body.  The article or
    main around it counts instead, or else the outermost container with paragraphs or headings of its
    own beside it; without a title in there, the next container that has one."""
    found, marks, paths = _read(html)
    sizes = _sizes(found)
    total = sum(len(text) for text, _ in found)
    large = [n for n, size in sizes.items() if size >= MOST * total]
    if not large:
        return "", 0
    chosen = max(large)
    first, around = next((i, a[: a.index(chosen) + 1]) for i, (_, a) in enumerate(found) if chosen in a)
    whole = [n for n in around if _tag(paths[n]) in _ARTICLES]
    if whole:
        chosen = next((n for n in reversed(whole) if _tag(paths[n]) == "article"), whole[-1])
    outer = [n for n in whole or around if n < chosen]
    # Loose paragraphs after everything else are the page's, not the article's.
    beside = {a[-1] for i, ((_, a), mark) in enumerate(zip(found, marks)) if a and mark and (i < first or _tag(paths[a[-1]]) != "body")}
    chosen = next((n for n in outer if n in beside), chosen)
    titled = {n for (_, a), mark in zip(found, marks) if mark == "h1" for n in a}
    if chosen not in titled:
        chosen = next((n for n in reversed(outer) if n < chosen and n in titled), chosen)
    return paths[chosen], sizes[chosen]


def main_text(html: str, path: str | None = None) -> str:
    """The text inside the containers on ``path``, or on the page's own choice where it has none there."""
    found, _, paths = _read(html)
    chosen = {i for i, p in enumerate(paths) if p == path}
    if not any(chosen.intersection(around) for _, around in found):
        own = own_choice(html)[0]
        chosen = {i for i, p in enumerate(paths) if p == own}
    return " ".join(text for text, around in found if not chosen or chosen.intersection(around))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every row of ``pages``.

    Null and empty pages have an empty text.  Pages with a null url vote together, as those of one
    host do.  Unclosed and cut-off markup is read to the page's end.  Other columns are ignored."""
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def vote(batches):
        for piece in pieces(batches, "html"):
            path, size = zip(*(own_choice(h or "") for h in piece["html"].to_pylist()))
            yield pa.RecordBatch.from_arrays([piece["host"], pa.array(path, pa.string()), pa.array(size, pa.int64())], ["host", "path", "size"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, size long").filter("path != ''")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("size").alias("size"))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("pages"), F.desc("size"), "path"))
    agreed = kept(counted.withColumn("place", first).filter("place = 1").select("host", "path"))

    def read(batches):
        for piece in pieces(batches, "html"):
            texts = [main_text(h or "", p) for h, p in zip(piece["html"].to_pylist(), piece["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([piece["id"], piece["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    return rows.join(agreed, "host", "left").select("id", "url", "html", "path").mapInArrow(read, schema).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text"
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` and its length in characters."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))

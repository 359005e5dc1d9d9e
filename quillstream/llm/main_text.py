"""Main text of web pages, without the passages that a host repeats.

A page is read as blocks of text. Menus, headers, footers, forms and the like are known by
their elements and class names and go. A class name that only contains such a word
(``article-header``, ``market-share``) is doubtful: its blocks go if several pages of the host
repeat them. Where a page marks its article, the article's blocks are
the text: passages of an article stay even if other pages of the host quote them. On pages that
mark none, every run of some words is counted by the different pages of the host that hold it;
words in runs that several pages hold are boilerplate, and the others stay.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.config import saved

#: Elements whose content is never text; it is skipped up to the end tag, markup and all.
_SKIPPED = "script|style|noscript|template|textarea|select|svg|iframe|object|title"
#: The attributes of a tag; a quoted value may hold ``>``.
_WITHIN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b{_WITHIN}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)({_WITHIN})(?:>|\Z)|<[!?][^>]*>",
                  re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
#: Parts of a page that are not its text, by element, and by a word of their class, id or role.
_ELEMENTS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
_CLASSES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "respond", "responses",
    "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"}
#: Words that leave such a name's meaning as it is: ``comment-list``, ``site-footer``.
_PLACES = {"area", "bar", "block", "bottom", "box", "container", "inner", "item", "items", "left", "links", "list", "outer",
           "panel", "right", "section", "site", "slot", "thread", "top", "unit", "wrap", "wrapper"}
#: Elements within a line of text; every other tag ends a block.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that pages often leave open; the next block ends them.
_OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Their names tell how a page is laid out (``has-sidebar``, ``comments-open``), not what they are.
_WHOLE = {"html", "body", "main"}


@lru_cache(4096)
def _no_text(name: str) -> bool | None:
    """Whether a class, id or role names a part that is no text; None if only a word in it does."""
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    if not words & _CLASSES:
        return False
    return True if words <= _CLASSES | _PLACES else None


def _attributes(tag: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(tag)} if tag.strip(" /") else {}


def _unseen(attributes: dict[str, str]) -> bool:
    """Whether browsers leave the element out."""
    return "hidden" in attributes or "display:none" in re.sub(r"\s", "", attributes.get("style", ""))


def blocks(html: str | None) -> tuple[list[str], bool, set[int]]:
    """The page's blocks of text, white space collapsed, whether they are a marked article, and the
    numbers of those that lie in a part with a doubtful name.

    An element whose names mark it as no text is skipped, unless it holds the first ``main`` or
    ``article``. If there is more text outside an article found in such an element, all of it stays.
    """
    found: list[tuple[str, bool, tuple[int, ...]]] = []  # text, part of an article, named parts around it
    line: list[str] = []
    stack: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # element, part of an article, not text, named parts
    article, hidden, named = outside = (False, False, ())
    first, holders, doubtful = set(), set(), set()

    def end_block():
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            found.append((text, article, named))

    at = 0
    html = html or ""
    for tag in _TAG.finditer(html):
        if not hidden:
            line.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            # Only an unseen one matters, and what it holds, up to its own end tag.
            within = bool(stack) and stack[-1][0] in _INLINE
            if tag[2]:
                if within and stack[-1][0] == name:
                    stack.pop()
            elif name not in _VOID and (within or _unseen(_attributes(tag[4]))):
                stack.append((name, article, True, named))
            hidden = stack[-1][2] if stack else False
            continue
        end_block()
        if name in _VOID:
            continue
        if tag[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is None:
                continue
            del stack[depth:]
        else:
            if name in _OPEN_ENDED and stack and stack[-1][0] in _OPEN_ENDED:
                stack.pop()
            attributes = _attributes(tag[4])
            outer_article, outer_hidden, parts = stack[-1][1:] if stack else outside
            # An article's own header holds its title.
            part = outer_hidden or name in _ELEMENTS and not (name == "header" and outer_article) or _unseen(attributes)
            # An article within another is a comment or the like, and its names say so.
            whole = name in _WHOLE or name == "article" and all(x[0] != "article" for x in stack)
            kinds = set() if whole else {_no_text(x) for key in ("class", "id", "role") for x in attributes.get(key, "").split()
                                         if not (x == "header" and outer_article)}
            if kinds - {False}:
                parts += (tag.start(),)
                if True not in kinds:
                    doubtful.add(tag.start())
            if name in ("main", "article") and name not in first and not part and (outer_article or "main" not in first):
                first.add(name)
                holders.update(parts)
            stack.append((name, outer_article or name in ("article", "main"), part, parts))
        article, hidden, named = stack[-1][1:] if stack else outside
    if not hidden:
        line.append(html[at:])
    end_block()
    shown = [x for x in found if (holders | doubtful).issuperset(x[2])] if doubtful else \
        [x for x in found if holders.issuperset(x[2])]
    inside = [x for x in shown if x[1]]
    sure = any(doubtful.issuperset(parts) for _, _, parts in inside)
    marked = bool(inside) and (sure or 2 * sum(len(x[0]) for x in inside) >= sum(len(x[0]) for x in shown))
    kept = inside if marked else shown
    return [x[0] for x in kept], marked, {k for k, x in enumerate(kept) if not holders.issuperset(x[2])}


def run_hashes(words: list[str], run: int) -> np.ndarray:
    """A hash of each run of ``run`` words, in order; the same in every process."""
    each, n = pd.util.hash_array(np.array(words, object)), max(0, len(words) - run + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(run):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + each[k:k + n]
    return hashes.view(np.int64)


def without_runs(text: str, repeated: np.ndarray, run: int) -> str:
    """``text`` without the words that lie in a run whose hash is in ``repeated``."""
    words = text.split(" ")
    starts = np.flatnonzero(np.isin(run_hashes(words, run), repeated))
    ends = np.zeros(len(words) + 1, np.int64)
    ends[starts] += 1
    ends[starts + run] -= 1
    return " ".join(w for w, within in zip(words, np.cumsum(ends).tolist()) if not within)


#: Hashes in a batch of runs, unless one page has more.
_BATCH = 500_000


def _without_repeated(unmarked: DataFrame, run: int, min_pages: int) -> DataFrame:
    """``page_id, url, text`` of ``unmarked`` without the runs on ``min_pages`` pages of a host.
    Equal pages count as one page."""
    def list_runs(batches: Iterator[pa.RecordBatch]):
        def batch_of(rows):
            pages, hosts, runs = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(pages, pa.int64()), pa.array(hosts, pa.string()), pa.array(runs, pa.list_(pa.int64()))],
                ["page", "host", "runs"])

        rows, size = [], 0
        for batch in batches:
            for page, host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                rows.append((page, host, np.unique(run_hashes(text.as_py().split(" "), run))))
                size += len(rows[-1][2])
                if size >= _BATCH:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def clean(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = [text.as_py() if not repeated.is_valid else without_runs(text.as_py(), repeated.values.to_numpy(), run)
                     for text, repeated in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["host", "key", "text"])

    # Copies of a page are cleaned once, and get their text back by its key.
    unmarked = unmarked.withColumn("key", F.sha2("text", 256))
    different = saved(unmarked.groupBy("host", "key").agg(F.first("text").alias("text"))
                      .withColumn("page", F.monotonically_increasing_id()), "different-pages")
    runs = different.select("page", "host", "text").mapInArrow(list_runs, "page long, host string, runs array<long>") \
        .select("page", "host", F.explode("runs").alias("run"))
    common = saved(runs.groupBy("host", "run").agg(F.count("*").alias("pages")).filter(F.col("pages") >= min_pages)
                   .select("host", "run"), "repeated-runs")
    repeated = runs.join(common, ["host", "run"]).groupBy("page").agg(F.collect_list("run").alias("repeated"))
    cleaned = different.join(repeated, "page", "left").select("host", "key", "text", "repeated") \
        .mapInArrow(clean, "host string, key string, text string")
    return unmarked.select("page_id", "url", "host", "key").join(cleaned, ["host", "key"]).select("page_id", "url", "text")


def _without_repeated_parts(pages: DataFrame, min_pages: int) -> DataFrame:
    """``pages`` with the text of their ``parts``, less the doubtful ones that ``min_pages`` pages of the
    host hold. Equal pages count as one page, so that an article copied whole keeps its parts."""
    doubtful = F.transform(F.filter("parts", lambda x: x["doubtful"]), lambda x: F.xxhash64(x["text"]))
    keyed = pages.withColumn("key", F.sha2("text", 256))
    held = keyed.groupBy("host", "key").agg(F.first(F.array_distinct(doubtful)).alias("held")) \
        .select("host", "key", F.explode("held").alias("part"))
    common = held.groupBy("host", "part").agg(F.count("*").alias("pages")).filter(F.col("pages") >= min_pages)
    repeated = held.join(common, ["host", "part"]).groupBy("host", "key").agg(F.collect_list("part").alias("repeated"))
    stays = F.filter("parts", lambda x: ~(x["doubtful"] & F.array_contains("repeated", F.xxhash64(x["text"]))))
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stays, lambda x: x["text"]), " "))
    return keyed.join(repeated, ["host", "key"], "left").select("page_id", "url", "host", text.alias("text"), "known")


def extract_main_text(pages: DataFrame, run: int = 12, min_pages: int = 3,
                      id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text``, one row per row.

    Text counts as boilerplate from ``run`` words on that occur on ``min_pages`` different pages
    of a host, however many pages the host has. So does a block in a part with a doubtful name.

    Null html counts as empty and gives an empty text. Ids and urls may be null or repeated; pages
    without a url form one host. A table without rows gives none. Other columns are ignored.
    """
    def parse(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            hosts, texts, known, parts = [], [], [], []
            for url, html in zip(batch.column(1).to_pylist(), batch.column(2)):
                found, marked, doubtful = blocks(html.as_py())
                texts.append(" ".join(found))
                known.append(marked or not found)
                parts.append([{"text": x, "doubtful": k in doubtful} for k, x in enumerate(found)] if doubtful else None)
                try:
                    hosts.append(urlsplit(url or "").hostname or "")
                except ValueError:
                    hosts.append("")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hosts, pa.string()), pa.array(texts, pa.string()),
                 pa.array(known, pa.bool_()), pa.array(parts, pa.list_(pa.struct({"text": pa.string(), "doubtful": pa.bool_()})))],
                ["page_id", "url", "host", "text", "known", "parts"])

    read = saved(pages.select(F.col(id_col).cast("long"), F.col(url_col), F.col(html_col)).mapInArrow(
        parse, "page_id long, url string, host string, text string, known boolean, parts array<struct<text: string, doubtful: boolean>>"),
        "page-text")
    whole = read.filter("parts is null").drop("parts") \
        .unionByName(_without_repeated_parts(read.filter("parts is not null"), min_pages))
    return whole.filter("known").select("page_id", "url", "text") \
        .unionByName(_without_repeated(whole.filter("not known"), run, min_pages))

"""Main text of web pages: what a host repeats from page to page is boilerplate.

The method is a suffix array over each host's pages, cut off after a few
words: suffixes with the same first words are brought together by a shuffle,
so hosts of any size are compared as a whole.  Any longer repeat consists of
such runs.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import attach, stash
from retention.llm.urls import host_of
from retention.llm.words import mix, shingles, word_batches

#: Words of a repeated run; a shorter block is one run.
RUN = 5
#: Share of a place's words in repeated runs from which the whole place is part of the host's template.
TEMPLATE_SHARE = 0.5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|head|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_HOLDERS = frozenset("article main section div nav header footer aside form ul ol dl menu table figure dialog fieldset details body".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog header".split())
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|login|masthead|menu|modal"
    r"|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[-_\s])",
    re.I,
)


_COMMENT_WORDS = frozenset("comment comments commentlist disqus reply replies".split())
#: Words that say nothing about what an element holds.
_FRAME_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container count form group icon icons inner item items left link links list main media"
    " outer post posts reader right section site slot text thread title top unit user wrap wrapper".split()
)


@dataclass(eq=False)
class _Element:
    tag: str
    names: str
    holds_article: bool = False


def _wholly_boilerplate(names: str, comments_only: bool = False) -> bool:
    """Whether a class name speaks of boilerplate with all its words: `share-buttons` does, `share-enabled` doesn't."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[-_]+", name) if w and not w.isdigit() and w not in _FRAME_WORDS]
        if words and all(w in _COMMENT_WORDS if comments_only else w in _COMMENT_WORDS or _BOILERPLATE_NAMES.fullmatch(w) for w in words):
            return True
    return False


def _kind(path: tuple[_Element, ...], trust_names: bool) -> str:
    """What the markup says about a place: boilerplate, article or nothing.

    Names on the page's body, its article and, unless `trust_names`, on what
    encloses the article only count when they speak of reader comments.
    """
    article = False
    for e in path:
        if e.tag == "body":
            continue
        if e.tag in ("article", "main"):
            if e.tag == "article" and _wholly_boilerplate(e.names, comments_only=True):
                return "boilerplate"
            article = True
        elif e.tag in _BOILERPLATE_TAGS and not (e.tag == "header" and article) and not (e.tag == "form" and e.holds_article):
            return "boilerplate"
        elif _wholly_boilerplate(e.names, comments_only=e.holds_article and not article and not trust_names) or (
            not article and not e.holds_article and _BOILERPLATE_NAMES.search(e.names)
        ):
            return "boilerplate"
    return "article" if article else ""


def blocks(page: str | None) -> list[tuple[str, str, str]]:
    """Text blocks of a page in order, as (place, what the markup says, text).

    A place is the path of elements around a block with their classes.
    """
    found: list[tuple[tuple[_Element, ...], str]] = []
    stack: list[_Element] = []
    parts: list[str] = []
    path: tuple[_Element, ...] = ()
    at = 0
    page = page or ""

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((path, text))

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if tag in _HOLDERS:
            if not m[2]:
                if tag in ("article", "main"):
                    for e in stack:
                        e.holds_article = True
                stack.append(_Element(tag, " ".join(a or b or c for a, b, c in _NAMES.findall(m[4]))))
            elif any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            path = tuple(stack)
    parts.append(page[at:])
    close()
    paths = {p for p, _ in found}
    kinds = {p: _kind(p, trust_names=True) for p in paths}
    if "article" not in kinds.values():
        # Names can't be right about every article of a page.
        kinds = {p: _kind(p, trust_names=False) for p in paths}
    places = {p: ">".join(f"{e.tag}.{e.names}" if e.names else e.tag for e in p) for p in paths}
    return [(places[p], kinds[p], text) for p, text in found]


_BLOCKS = "page long, content long, host long, place string, at int, undecided boolean, text string"


def _other_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks outside of articles."""
    for batch in batches:
        page, content, host, markup = (batch.column(c).to_pylist() for c in ("page", "content", "host", "html"))
        rows = [
            (page[k], content[k], host[k], place, at, not kind, text)
            for k, source in enumerate(markup)
            for at, (place, kind, text) in enumerate(blocks(source))
            if kind != "article"
        ]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.string())
        columns = list(zip(*rows)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["page", "content", "host", "place", "at", "undecided", "text"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of a host's blocks, as a hash, with the word it starts at.  Runs end where their block ends."""
    for batch in batches:
        host = batch.column("host").to_numpy().view(np.uint64)
        for words in word_batches(batch.column("text"), lower=False):
            runs, first = shingles(words, RUN)
            row = np.repeat(np.arange(words.rows.start, words.rows.stop), np.diff(first))
            start = np.arange(len(runs)) - np.repeat(first[:-1], np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(runs ^ host[row]).view(np.int64)), *(batch.column(c).take(pa.array(row)) for c in ("page", "content", "at")), pa.array(start.astype(np.int32))],
                ["run", "page", "content", "at", "start"],
            )


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's number of words, how many of them lie in repeated runs, and its text without those.

    A block shorter than a run keeps its text: a heading may well repeat.
    """
    for batch in batches:
        sizes, covered, texts = [], [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
            words = text.encode().split()
            gone = np.zeros(len(words) + RUN, dtype=bool)
            for k in range(RUN):
                gone[np.array(starts or [], dtype=np.int64) + k] = True
            gone = gone[: len(words)]
            sizes.append(len(words))
            covered.append(int(gone.sum()))
            texts.append(text if len(words) < RUN or not gone.any() else b" ".join(w for w, g in zip(words, gone) if not g).decode())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page", "host", "place", "at")), pa.array(sizes, pa.int64()), pa.array(covered, pa.int64()), pa.array(texts, pa.string())],
            ["page", "host", "place", "at", "n_words", "n_repeated", "text"],
        )


def unique_texts(others: DataFrame) -> DataFrame:
    """Per page, what is left of the blocks whose place the markup leaves open: page, kept (at, text).

    A place whose words mostly repeat on other pages of the host belongs to
    the host's template and is left out everywhere, also where its words are
    new.  Elsewhere only the repeated runs go.  Copies of a page aren't other
    pages.
    """
    repeated = (
        others.mapInArrow(_runs, "run long, page long, content long, at int, start int")
        .groupBy("run").agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low < high").select("run")
    )
    undecided = others.where("undecided")
    starts = (
        undecided.mapInArrow(_runs, "run long, page long, content long, at int, start int")
        .join(repeated, "run").groupBy("page", "at").agg(F.collect_set("start").alias("starts"))
    )
    scored = stash(
        undecided.join(starts, ["page", "at"], "left").select("page", "host", "place", "at", "text", "starts")
        .mapInArrow(_without_runs, "page long, host long, place string, at int, n_words long, n_repeated long, text string")
    )
    template = scored.groupBy("host", "place").agg(F.sum("n_words").alias("n"), F.sum("n_repeated").alias("again")).where(F.col("again") >= TEMPLATE_SHARE * F.col("n"))
    own = scored.where("text != ''").join(template, ["host", "place"], "left_anti")
    return own.groupBy("page").agg(F.collect_set(F.struct("at", "text")).alias("kept"))


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, kept in zip(batch.column("html").to_pylist(), batch.column("kept").to_pylist()):
            own = {k["at"]: k["text"] for k in kept or []}
            found = (text if kind == "article" else own.get(at) for at, (_, kind, text) in enumerate(blocks(source)))
            texts.append("\n".join(text for text in found if text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    The markup settles what repetition can't: an article that was published
    twice stays, and reader comments or notices that are new on each page go.
    All other text is compared with the host's other pages; pages without a
    host are compared among themselves.  Blocks of text are joined by a
    newline, and white space inside them becomes one blank.  A null or empty
    page has an empty text.  Repeated page_ids are rows of their own, and
    other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.xxhash64("page_id", "url", "html").alias("page"),
        F.xxhash64("html").alias("content"), F.xxhash64(host_of(F.col("url"))).alias("host"),
    )
    others = stash(rows.select("page", "content", "host", "html").mapInArrow(_other_blocks, _BLOCKS))
    found = attach(rows.select("page_id", "url", "html", "page"), stash(unique_texts(others)), "page")
    return found.select("page_id", "url", "html", "kept").mapInArrow(_assemble, "page_id long, url string, text string, n_chars long")

"""Main text of web pages.

Markup says where the article is on most pages: blocks inside ``article`` or
``main`` are its text, and menus, forms, adverts and the like are not.  On a
page without such an element, blocks of other text are left open.  They are
compared across the different texts of their host, where copies of a page count
as one text.  A long run of tokens on a tenth of the texts, two at least, is
boilerplate wherever it stands.  A short one is boilerplate only if most texts have it and it fills
whole blocks, so phrases that articles share stay in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise
from .frames import read_table, small_batches

#: Runs of so many tokens are boilerplate if they fill blocks on most texts of a host.
RUN_TOKENS = 6
MOST_TEXTS = 0.5
#: Runs of so many tokens are boilerplate if two texts of a host, and at least this share, have them.
LONG_RUN_TOKENS = 20
SOME_TEXTS = 0.1

TAG_START = re.compile(r"<(?:!--|([!?/]?)([a-zA-Z][^\s/>]*|(?<=[!?])))")
#: The rest of a tag; a quoted value may hold any character.
TAG_END = re.compile(r"""((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""")
CLASSES = re.compile(r"""(?:^|\s)class\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
ROLES = re.compile(r"""(?:^|\s)role\s*=\s*["']?([^\s"'>]+)""", re.I)
#: Elements whose content is no markup, or no text to read.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details",
          "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "menu",
          "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
#: Elements that end where one of some others starts, and the elements in which they do so.
CELLS, ROWS, PARTS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot"}
ENDED_BY = {
    **dict.fromkeys(BLOCKS - {"body", "html", "caption", "dd", "dt", "legend", "li", "summary"}
                    - CELLS - ROWS - PARTS, ({"p"}, {"table", "button"} | CELLS)),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(CELLS, (CELLS, {"table"})),
    "tr": (ROWS, {"table"}),
    **dict.fromkeys(PARTS, (PARTS, {"table"})),
}
ARTICLE = {"article", "main"}
FURNITURE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog",
                   "alertdialog", "alert", "menu", "menubar"}
#: Whole class names that mark an element as no part of an article.
FURNITURE_CLASS = re.compile(
    r"""(?:site-|page-|post-|main-)?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|
    alert|popup|modal|menu|nav|navbar|navigation|breadcrumbs?|sidebar|widget|footer|masthead|comments?|disqus|
    replies|respond|share|sharing|social|newsletter|subscribe|signup|login|related|recommended|pagination|search)
    (?:[-_](?:area|bar|banner|block|box|buttons?|container|form|inner|items?|links?|list|menu|notice|posts|section|
    slot|unit|widget|wrap|wrapper))?""", re.I | re.X)


class OpenElements:
    """The elements around the current place, and whether they are an article or page furniture."""

    def __init__(self) -> None:
        self.article = self.furniture = False
        self._open: list[tuple[str, bool, bool]] = []
        self._depths: dict[str, list[int]] = {}

    def start(self, name: str, hides: bool) -> None:
        self._depths.setdefault(name, []).append(len(self._open))
        self._open.append((name, self.article, self.furniture))
        self.article |= name in ARTICLE
        self.furniture |= hides

    def end(self, names: set[str], within: Iterable[str] = ()) -> None:
        """End the last open element of ``names`` and all inside it, unless one of ``within`` is."""
        depth = self._last(names)
        if depth > self._last(within):
            _, self.article, self.furniture = self._open[depth]
            for name, *_ in self._open[depth:]:
                self._depths[name].pop()
            del self._open[depth:]

    def _last(self, names: Iterable[str]) -> int:
        return max((self._depths[n][-1] for n in names if self._depths.get(n)), default=-1)


def tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, mark, name, attributes) of every tag and comment, in time linear in the length.

    A reader may send the place to go on from.  Without a closing ``>`` the rest
    of the page has no tags; an unclosed comment reaches to the end.
    """
    at, quotes = 0, True
    while found := TAG_START.search(html, at):
        attributes = ""
        if found[2] is None:
            end = html.find("-->", found.start() + 2) + 3
            end = end if end > 2 else len(html)
        else:
            rest = TAG_END.match(html, found.end()) if quotes else None
            if rest:
                end, attributes = rest.end(), rest[1]
            else:  # a quoted value without an end: from here on, any ">" ends a tag
                quotes, end = False, html.find(">", found.end()) + 1
                if not end:
                    return
                attributes = html[found.end():end - 1]
        at = (yield found.start(), end, found[1] or "", (found[2] or "").lower(), attributes) or end


def is_furniture(name: str, attributes: str, article: bool) -> bool:
    """Whether an element is a menu, a form, an advert or the like, by its name, classes and role."""
    if name in FURNITURE or name == "header" and not article:
        return True
    if not attributes or name in ARTICLE | {"body", "html"}:
        return False
    classes = " ".join(CLASSES.findall(attributes)).replace('"', " ").replace("'", " ").split()
    return (any(map(FURNITURE_CLASS.fullmatch, classes))
            or any(role.lower() in FURNITURE_ROLES for role in ROLES.findall(attributes)))


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The text blocks that may be the article, and whether markup says that they are.

    White space inside a block is one space.  End tags may be missing where HTML
    allows it; other unclosed elements end with the element around them.
    """
    html = html or ""
    blocks: dict[bool, list[str]] = {True: [], False: []}
    around, text = OpenElements(), []

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                blocks[around.article].append(block)

    at, found = 0, tags(html)
    tag = next(found, None)
    while tag:
        start, end, mark, name, attributes = tag
        if not around.furniture:
            text.append(html[at:start])
        at, go_on = end, None
        if not name or mark in ("!", "?"):
            pass
        elif mark:
            if name in BLOCKS and not around.furniture:
                end_block()
            around.end({name})
        elif name in RAW:
            close = re.compile(f"</{name}\\s*>", re.I).search(html, end)
            at = go_on = close.end() if close else len(html)
        else:
            if (name in BLOCKS or name == "br") and not around.furniture:
                text.append(" ") if name == "br" else end_block()
            if name in ENDED_BY:
                around.end(*ENDED_BY[name])
            if name not in VOID:
                hides = is_furniture(name, attributes, around.article)
                if hides and name in BLOCKS and not around.furniture:
                    end_block()
                around.start(name, hides)
        try:
            tag = found.send(go_on)
        except StopIteration:
            break
    if not around.furniture:
        text.append(html[at:])
    end_block()
    return (blocks[True], True) if blocks[True] else (blocks[False], False)


def parsed_pages(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """(page_id, url, blocks, sure) for every page; ``sure`` if markup names the article."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [page_blocks(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([blocks for blocks, _ in found], pa.list_(pa.string())),
                 pa.array([sure and trust_markup for _, sure in found], pa.bool_())],
                names=["page_id", "url", "blocks", "sure"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string"))
    return rows.mapInArrow(parse, "page_id long, url string, blocks array<string>, sure boolean")


def repeated_runs(streams: DataFrame, run_tokens: int, share: float, sizes: DataFrame) -> DataFrame:
    """(on_host, of_text, starts): where repeated runs of ``run_tokens`` tokens start in a text.

    ``streams`` holds (host, text, tokens), once for each different text, and
    ``sizes`` (sized, texts) their number per host.  A run is repeated if two
    texts of a host, and at least a ``share`` of them all, have it.  A longer run
    is one such run after another, so together they cover the same tokens as all
    maximal repeated runs of at least that length.
    """
    heads = streams.withColumn("heads", F.expr(
        f"if(size(tokens) < {run_tokens}, array(), transform(sequence(0, size(tokens) - {run_tokens}), "
        f"i -> sha1(array_join(slice(tokens, i + 1, {run_tokens}), ' '))))"))
    shared = (heads.select("host", F.explode(F.array_distinct("heads")).alias("run"))
              .groupBy("host", "run").agg(F.count("*").alias("having")).where("having > 1"))
    shared = (materialise(shared, "repeated-runs")  # so that the join can split a large host
              .join(sizes, F.expr(f"host <=> sized and having >= {share} * texts"))
              .select(F.col("host").alias("run_host"), "run"))
    starts = heads.select("host", "text", F.posexplode("heads").alias("at", "head")).join(
        shared, F.expr("host <=> run_host and head = run"), "left_semi")
    return starts.groupBy(F.col("host").alias("on_host"), F.col("text").alias("of_text")).agg(
        F.collect_list("at").alias("starts"))


def extract_main_text(pages: DataFrame, run_tokens: int = RUN_TOKENS, trust_markup: bool = True,
                      long_run_tokens: int = LONG_RUN_TOKENS) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by a line break.  A null or empty page has an empty text.
    Pages whose url is null share one host.  ``trust_markup=False`` leaves all
    blocks to the comparison across pages.
    """
    parsed = materialise(parsed_pages(pages, trust_markup), "parsed-pages")
    stream = F.array_join("blocks", " ")
    unsure = parsed.where("not sure").withColumns({
        "host": F.lower(F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1)), "text": F.sha1(stream)})
    streams = unsure.select("host", "text", F.split(stream, " ").alias("tokens")).dropDuplicates(
        ["host", "text"])
    sizes = materialise(streams.groupBy(F.col("host").alias("sized")).agg(F.count("*").alias("texts")), "host-sizes")

    @F.pandas_udf("string")
    def uncovered(blocks: pd.Series, short: pd.Series, long: pd.Series) -> pd.Series:
        return pd.Series([_without_runs(b, _covered(s, run_tokens), _covered(n, long_run_tokens))
                          for b, s, n in zip(blocks, short, long)], dtype=object)

    cut = unsure
    for name, runs in (("short", repeated_runs(streams, run_tokens, MOST_TEXTS, sizes)),
                       ("long", repeated_runs(streams, long_run_tokens, SOME_TEXTS, sizes))):
        cut = cut.join(runs, F.expr("host <=> on_host and text = of_text"), "left").drop(
            "on_host", "of_text").withColumnRenamed("starts", name)
    known = parsed.where("sure").select("page_id", "url", F.array_join("blocks", "\n").alias("text"))
    return known.unionByName(cut.select("page_id", "url",
                                        uncovered("blocks", "short", "long").alias("text")))


def _covered(starts: Iterable[int] | None, run_tokens: int) -> set[int]:
    """The token positions in runs that start at ``starts``."""
    return {at + i for at in (starts if starts is not None else ()) for i in range(run_tokens)}


def _without_runs(blocks: Iterable[str], short: set[int], long: set[int]) -> str:
    """The blocks that ``short`` doesn't cover whole, without the tokens in ``long``."""
    kept, at = [], 0
    for block in blocks:
        tokens = block.split(" ")
        here = range(at, at + len(tokens))
        at += len(tokens)
        left = [] if short.issuperset(here) else [t for i, t in zip(here, tokens) if i not in long]
        if left:
            kept.append(" ".join(left))
    return "\n".join(kept)


def main_text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = extract_main_text(read_table(spark, tables, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

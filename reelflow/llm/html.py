"""Main text of web pages.

Every page is compared with the others of its host, and runs of words that recur are boilerplate.
The markup says how often they must recur.  In an article that the page marks as such, passages may be shared,
so only a block that nearly all pages of the host have is a notice.  On pages without such a mark, and in
sections of an article whose names leave it open, runs that several different pages have are left out.
What stands in menus, adverts, forms, comments and the like is left out even if no other page has it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import broadcast_small, stored
from reelflow.llm.hashing import shingle_hashes, word_hashes
from reelflow.llm.near_duplicates import near_duplicates
from reelflow.llm.substrings import least_of
from reelflow.session import run_dir

# Words of a run that must recur on a different page of the host to be boilerplate.
RUN = 8
# In an article, one of so many runs in a row is compared: that of the least hash, so equal text has the same ones.
STEP = 13
# A notice stands in this share of a host's articles, and in so many different ones.
NOTICE_SHARE, NOTICE_ARTICLES = 0.8, 20

# Each match takes all that it has looked at, so a page of broken tags is read in one go; a tag that never ends goes on to the end.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*+(?:>|\Z)|"""
                 r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NO_TEXT = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title", "object"}
ASIDE = {"nav", "aside", "footer", "form", "dialog", "menu", "button", "head"}
# Whole names in class, id or role of what isn't part of the article.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "cookie-banner", "cookie-consent", "newsletter", "newsletter-signup",
               "subscribe", "sidebar", "side-bar", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "comments", "comment-list",
               "disqus", "disqus_thread", "share-buttons", "social-share", "social-links", "related-posts", "related-articles", "popup", "modal",
               "complementary", "contentinfo", "comment"}
# The names among them that set even an article element apart.
ASIDE_ARTICLES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "comment", "comments"}
# Words in such names that also occur in names of an article's own sections; what the host's pages repeat decides.
DOUBTFUL = re.compile(r"(?<![a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|newsletter|"
                      r"subscribe|sidebar|side-bar|widget|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|"
                      r"replies|share|sharing|social|related|recommended|popup|modal|search)(?![a-z])")
BLOCKS = {"p", "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "ul", "ol", "li", "dl", "dt", "dd", "table",
          "tr", "td", "th", "thead", "tbody", "caption", "blockquote", "pre", "figure", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6",
          "hr", "address", "details", "summary", "fieldset", "body", "html", "head"}
# Elements whose end tags say where they end; paragraphs and list items often have none.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th"}
NESTED = (BLOCKS - LOOSE - {"hr", "h1", "h2", "h3", "h4", "h5", "h6", "body", "html"}) | ASIDE
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that hold no article: one that opens within them shows that their end tag is missing.
NO_ARTICLE = ("nav", "menu", "button", "head")


def text_blocks(page: str, marked: bool = True) -> tuple[list[str], list[bool]]:
    """The text blocks of a page's article, without those set apart, and which of them are in doubt.

    Of a page that opens no article all such blocks are taken, and all are in doubt.
    """
    found: list[str] = []
    doubts: list[bool] = []
    inline: list[str] = []
    # Open elements as (name, set apart, in the article, in doubt).
    path: list[tuple[str, bool, bool, bool]] = [("", False, not marked, not marked)]
    depth: Counter[str] = Counter()
    endless: set[str] = set()
    at, opened = 0, False

    def close() -> None:
        if words := " ".join("".join(inline).split()):
            found.append(words)
            doubts.append(path[-1][3])
        inline.clear()

    def text(raw: str) -> None:
        if raw and path[-1][2] and not path[-1][1]:
            inline.append(html.unescape(raw))

    def leave(name: str) -> None:
        """Close the innermost open element of this name and all within it."""
        while depth[name]:
            depth[last := path.pop()[0]] -= 1
            if last == name:
                break

    while tag := TAG.search(page, at):
        text(page[at: tag.start()])
        at, ending, name = tag.end(), tag[1], (tag[2] or "").lower()
        if name in BLOCKS:
            close()
        elif name == "br":
            inline.append(" ")
        if ending:
            leave(name)
        elif name in NO_TEXT:
            if name not in endless and not (name == "svg" and tag[3].endswith("/")):
                if end := re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(page, at):
                    at = end.end()
                elif name in ("script", "style"):
                    at = len(page)
                else:
                    endless.add(name)
        elif name and name not in VOID:
            if name in BLOCKS and path[-1][0] == "p" or name in LOOSE and path[-1][0] == name:
                leave(path[-1][0])
            article = name in ("article", "main")
            for other in NO_ARTICLE if article else ():
                while depth[other]:
                    leave(other)
            outer, apart, inside, doubt = path[-1]
            names = " ".join(NAMED.findall(tag[3])).lower().replace('"', " ").replace("'", " ")
            named = not (ASIDE_ARTICLES if article else ASIDE_NAMES).isdisjoint(names.split())
            if name in NESTED or name == outer or named:
                header = name == "header" and not (marked and inside)  # an article's own header has its title
                apart |= name in ASIDE or header or named
                opened |= article and not apart
                path.append((name, apart, inside or article, doubt or bool(not article and DOUBTFUL.search(names))))
                depth[name] += 1
    text(page[at:])
    close()
    return (found, doubts) if opened or not marked else text_blocks(page, False)


def parse(pages: DataFrame, key: str, url: str, body: str) -> DataFrame:
    """Per page: key, url, its blocks of text, and which of them are in doubt."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "body"):
            blocks, doubts = zip(*(text_blocks(x or "") for x in part["body"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([part["key"], part["url"], pa.array(blocks, pa.list_(pa.string())), pa.array(doubts, pa.list_(pa.bool_()))],
                                             ["key", "url", "blocks", "doubts"])

    return for_python(pages).select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(body).alias("body")).mapInArrow(
        run, f"key {pages.schema[key].dataType.simpleString()}, url string, blocks array<string>, doubts array<boolean>")


def runs_of(blocks: list[str], doubts: list[bool]) -> np.ndarray:
    """Hashes of all runs of RUN words in the doubtful blocks, also of runs that go from block to block."""
    words = word_hashes("\n".join(b for b, doubt in zip(blocks, doubts, strict=True) if doubt).encode())
    return shingle_hashes(words, RUN).view(np.int64) if len(words) >= RUN else np.zeros(0, np.int64)


def own_blocks(blocks: list[str], doubts: list[bool], repeated: list[int]) -> list[str]:
    """The blocks less the `repeated` runs: those within a block are cut out, and a shorter block goes if one holds it whole."""
    again = np.concatenate(([0], np.cumsum(np.isin(runs_of(blocks, doubts), np.array(repeated, np.int64)))))
    start, own = 0, []

    def hits(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether repeated runs start from `low` up to `high`."""
        return again[np.clip(high + 1, 0, len(again) - 1)] > again[np.clip(low, 0, len(again) - 1)]

    for block, doubt in zip(blocks, doubts, strict=True):
        if doubt:
            words = block.split(" ")
            end, at = start + len(words), np.arange(start, start + len(words))
            gone = hits(np.maximum(at - RUN + 1, start), np.minimum(at, end - RUN)) if len(words) >= RUN else hits(np.full(len(words), end - RUN), np.full(len(words), start))
            start, block = end, " ".join(w for w, x in zip(words, gone.tolist(), strict=True) if not x)
        if block:
            own.append(block)
    return own


def marks_of(blocks: list[str], doubts: list[bool]) -> dict[int, np.ndarray]:
    """Hashes of the runs compared in each block of RUN words or more that is surely in the article, by its place."""
    sure = [(i, block) for i, (block, doubt) in enumerate(zip(blocks, doubts, strict=True)) if not doubt]
    runs, start, found = shingle_hashes(word_hashes("\n".join(b for _, b in sure).encode()), RUN), 0, {}
    for i, block in sure:
        n = block.count(" ") + 1
        if n >= RUN:
            own = runs[start: start + n - RUN + 1]
            found[i] = np.unique(least_of(own, min(STEP, len(own)))).view(np.int64)
        start += n
    return found


def without_notices(pages: DataFrame) -> DataFrame:
    """`pages` (row, host, blocks, doubts, ...) less the blocks of articles that nearly all articles of the host have.

    Copies of an article count as one, so that it stays whole however often it is copied.
    """
    columns = pages.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            marks = [np.unique(np.concatenate([np.zeros(0, np.int64), *marks_of(*x).values()])) for x in zip(part["blocks"].to_pylist(), part["doubts"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part["row"], part["host"], pa.array(marks, pa.list_(pa.int64()))], ["row", "host", "marks"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            kept = []
            for blocks, doubts, notices in zip(*(part[c].to_pylist() for c in ("blocks", "doubts", "notices")), strict=True):
                gone = {i for i, marks in marks_of(blocks, doubts).items() if np.isin(marks, notices).all()} if notices else ()
                kept.append([(b, d) for i, (b, d) in enumerate(zip(blocks, doubts, strict=True)) if i not in gone])
            new = {"blocks": pa.array([[b for b, _ in k] for k in kept], pa.list_(pa.string())), "doubts": pa.array([[d for _, d in k] for k in kept], pa.list_(pa.bool_()))}
            yield pa.RecordBatch.from_arrays([new.get(c, part[c]) for c in columns], columns)

    articles = pages.where(F.array_contains("doubts", False) & (F.col("host") != ""))
    marks = articles.select("row", "host", "blocks", "doubts").mapInArrow(find, "row bigint, host string, marks array<bigint>").select("row", "host", F.explode("marks").alias("mark"))
    common = marks.groupBy("host", "mark").agg(F.count("*").alias("n")).where(F.col("n") >= NOTICE_ARTICLES)
    common = stored(common.join(articles.groupBy("host").agg(F.count("*").alias("all")), "host").where(F.col("n") >= NOTICE_SHARE * F.col("all")).select("host", "mark"))
    if common.isEmpty():
        return pages
    held = stored(marks.join(broadcast_small(common), ["host", "mark"]))
    texts = articles.join(held.select("row").distinct(), "row", "left_semi").select("row", F.array_join("blocks", "\n").alias("text"))
    different = near_duplicates(texts, "row").select("row", "component")
    notices = (held.join(different, "row").groupBy("host", "mark").agg(F.count_distinct("component").alias("n")).where(F.col("n") >= NOTICE_ARTICLES)
               .groupBy("host").agg(F.collect_list("mark").alias("notices")))
    return pages.join(broadcast_small(stored(notices)), "host", "left").select(*columns, "notices").mapInArrow(cut, pages.schema)


def without_repeats(pages: DataFrame) -> DataFrame:
    """`pages` less the runs of doubtful words that different pages of their host have as well.

    Pages with equal or nearly equal texts count as one, so that a copied article stays whole.
    Pages whose url names no host are compared with none.  Only hashes of runs move between tasks,
    and those of a popular run are summed up before they do.
    """
    pages = stored(pages)
    copies = near_duplicates(pages.select("row", F.array_join("blocks", "\n").alias("text")), "row").select("row", F.col("component").alias("alike"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            runs = [np.unique(runs_of(*x)) for x in zip(part["blocks"].to_pylist(), part["doubts"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part["row"], part["host"], part["key"], part["alike"], pa.array(runs, pa.list_(pa.int64()))],
                                             ["row", "host", "key", "alike", "runs"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            own = [own_blocks(b, d, r or []) for b, d, r in zip(*(part[c].to_pylist() for c in ("blocks", "doubts", "again")), strict=True)]
            yield pa.RecordBatch.from_arrays([part["key"], part["url"], pa.array(own, pa.list_(pa.string()))], ["key", "url", "blocks"])

    kind = pages.schema["key"].dataType.simpleString()
    runs = (pages.where("host != ''").join(copies, "row").select("row", "host", "key", "alike", "blocks", "doubts")
            .mapInArrow(find, f"row bigint, host string, key {kind}, alike bigint, runs array<bigint>")
            .select("row", "host", "key", "alike", F.explode("runs").alias("run")))
    repeated = (runs.groupBy("host", "run").agg(*(f(c) for c in ("key", "alike") for f in (F.min, F.max)))
                .where("`min(key)` < `max(key)` and `min(alike)` < `max(alike)`").select("host", "run"))
    again = runs.join(broadcast_small(stored(repeated)), ["host", "run"]).groupBy("row").agg(F.collect_list("run").alias("again"))
    return (pages.join(again, "row", "left").select("key", "url", "blocks", "doubts", "again")
            .mapInArrow(cut, f"key {kind}, url string, blocks array<string>"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Per page: key, url and `text`, its blocks in order with an empty line between; empty if it has none.

    Null pages count as empty.  Copies of a page with the same key are one page.
    """
    folder = run_dir(pages.sparkSession, "pages")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    parsed = parse(pages, key, url, body).withColumn("row", F.monotonically_increasing_id()).withColumn("host", F.coalesce(host, F.lit("")))
    parsed.write.parquet(folder)
    parsed = for_python(pages.sparkSession.read.schema(parsed.schema).parquet(folder))
    compared, doubtful = without_notices(parsed), F.array_contains("doubts", True)
    blocks = compared.where(~doubtful).select("key", "url", "blocks")
    if not parsed.where(doubtful).isEmpty():
        blocks = blocks.unionByName(without_repeats(compared.where(doubtful)))
    return blocks.select(F.col("key").alias(key), F.col("url").alias(url), F.array_join("blocks", "\n\n").alias("text"))

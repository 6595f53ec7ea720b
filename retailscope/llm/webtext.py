"""Extract the main text of web pages.

Boilerplate is text that a page shares with other pages of its host.  The words
of a page are one stream and every position starts a suffix.  A suffix array
puts suffixes that begin alike next to each other, so runs of neighbours from
many pages show what is repeated.  Pages are spread by host and text: a host of
any size is cut into parts with a suffix array each.  What is common on the
whole host is common in one part at least, so the parts name all candidates,
which are then counted exactly over all pages.

Markup checks the outcome.  Only the text inside ``article`` or ``main`` is
read, if there is such an element, less the menus, forms, adverts and comments
nested there; and within it only whole blocks count as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from retailscope.llm.tables import corpus_table
from retailscope.llm.words import utf8, window_hashes, word_bounds, word_hashes
from retailscope.session import work_dir

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
LABEL = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
END = re.compile(r"</([a-zA-Z][^\s/>]*)")
#: A form around the page or its article holds one of these; others end first.
FORM_CONTENT = re.compile(r"<(?:(article|main|h1)|/form)[\s/>]", re.I)
#: Elements whose content is no text.
RAW = frozenset("script style noscript template textarea title iframe svg math object canvas".split())
#: Elements that never belong to the article.
OTHER = frozenset("head nav header footer aside form menu dialog button select".split())
#: Those that can stand around the article by mistake or for technical reasons.
AROUND = frozenset("head nav header form menu dialog div section ul ol table".split())
MAIN = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BREAKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that have no end tag of their own where one of these begins.
ENDED_BY = {
    "head": frozenset(("body",)),
    "p": BREAKS - frozenset("body caption dd dt html li summary tbody td tfoot th thead tr".split()),
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "td": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "th": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "tr": frozenset(("tr", "tbody", "tfoot")),
}
#: Words of a class, id or role that mark boilerplate.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer form header menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in a name.  Any other word gives the name
#: another meaning, as in ``notice-period`` or ``no-sidebar``.
BESIDE = frozenset(
    "area articles bar block body bottom box buttons bottom button container content group icons inner item items left links "
    "list main media message outer page panel policy posts primary right secondary section site slot stories text thread top "
    "unit wrap wrapper".split()
)
#: Ids that mark boilerplate within an article too; others there are anchors.
READERS = frozenset("comment comments disqus replies".split())
HAS_MAIN = r"(?i)<(?:article|main)[\s/>]"
#: Words that suffixes of different pages must share; a power of two.
SHARED = 8
#: Boilerplate is on this share of a host's pages, and on so many at least.
SHARE, PAGES = 0.1, 3
#: The share within articles, where some pages may quote each other.
ARTICLE_SHARE = 0.5
#: Pages in one suffix array.
PART = 2000


def marked(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role names a kind of boilerplate.  Each name of
    a list counts by itself."""
    for label, *values in LABEL.findall(attributes):
        marks = READERS if in_article and label.lower() == "id" else MARKS
        for name in "".join(values).lower().split():
            words = [word for word in re.split(r"[^a-z]+", name) if word]
            if not marks.isdisjoint(words) and all(word in MARKS or word in BESIDE for word in words):
                return True
    return False


class Page:
    """Collects the text of a page while its tags are read in order."""

    def __init__(self) -> None:
        self.main: list[str] = []
        self.loose: list[str] = []
        self.pieces: list[str] = []
        #: Open elements, less unmarked ones within a line, and how many of each.
        self.open: list[str] = []
        self.counts: Counter[str] = Counter()
        #: Place of the open element that is skipped, if any.
        self.skipped: int | None = None
        self.mains = 0
        self.has_main = False

    def close_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            (self.main if self.mains else self.loose).append(text)
        self.pieces.clear()

    def push(self, name: str, skip: bool) -> None:
        if skip and self.skipped is None:
            self.skipped = len(self.open)
        self.open.append(name)
        self.counts[name] += 1
        if name in MAIN and self.skipped is None:
            self.mains, self.has_main = self.mains + 1, True

    def pop(self) -> None:
        name = self.open.pop()
        self.counts[name] -= 1
        if self.skipped is None:
            self.mains -= name in MAIN
        elif self.skipped == len(self.open):
            self.skipped = None

    def start(self, name: str, attributes: str, at: int, html: str, last_end: dict[str, int]) -> None:
        while self.open and name in ENDED_BY.get(self.open[-1], ()):
            self.pop()
        if self.skipped is None and name in BREAKS:
            self.close_block()
        if name in MAIN and not self.mains and self.skipped is not None and self.open[self.skipped] in AROUND:
            self.skipped = None  # what was skipped stands around the article
        if name in VOID:
            if name == "br" and self.skipped is None:
                self.pieces.append(" ")
            return
        skip = False
        if self.skipped is None:
            # an article within another one can be a comment
            whole = name in ("html", "body", "main") or (name == "article" and not self.counts["article"])
            skip = not whole and bool(attributes) and marked(attributes, self.mains > 0)
            if name in OTHER and last_end.get(name, -1) > at:
                found = FORM_CONTENT.search(html, at) if name == "form" else None
                skip = skip or not (found and found[1])
        if skip or name in BREAKS or name in OTHER:
            self.push(name, skip)

    def end(self, name: str) -> None:
        if self.skipped is None and name in BREAKS:
            self.close_block()
        if not self.counts[name]:
            return
        place = len(self.open) - 1 - self.open[::-1].index(name)
        if name not in MAIN and name not in ("body", "html") and not MAIN.isdisjoint(self.open[place:]):
            return  # a stray end tag does not end the article around it
        while len(self.open) > place:
            self.pop()


def page_blocks(html: str) -> list[str]:
    """Blocks of text of the page's main elements, or of the whole page if it
    has none, without elements that are never part of an article.

    An element ends with its own end tag, with its parent, or where HTML lets
    its end tag be left out.  Menus and the like without any end tag are read
    as text, for they would hide what follows."""
    page, at = Page(), 0
    last_end = {m[1].lower(): m.start() for m in END.finditer(html)}
    while at < len(html):
        tag = TAG.search(html, at)
        if page.skipped is None:
            text = html[at : tag.start() if tag else len(html)]
            page.pieces.append(unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW:
            if not tag[1] and not (name in ("svg", "math") and tag[3].endswith("/")):
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name and tag[1]:
            page.end(name)
        elif name:
            page.start(name, tag[3], at, html, last_end)
    if page.skipped is None:
        page.close_block()
    return page.main if page.has_main else page.loose


@F.arrow_udf(ArrayType(StringType()))
def blocks(html: pa.Array) -> pa.Array:
    return pa.array((page_blocks(page.as_py() or "") for page in html), pa.list_(pa.string()))


def suffix_starts(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all pages as hashes, the number of each page's first word,
    and the page and place in ``words`` of every suffix that is long enough."""
    data, offsets = utf8(pa.array([" ".join(texts) for texts in blocks.to_pylist()], pa.string()))
    starts, ends, first = word_bounds(data, offsets)
    page = np.repeat(np.arange(len(blocks)), np.diff(first))
    place = np.flatnonzero(page[SHARED - 1 :] == page[: max(0, len(page) - SHARED + 1)])
    return word_hashes(data, starts, ends), first, page[place], place


def suffix_ranks(words: np.ndarray) -> np.ndarray:
    """The rank of the suffix at every place by its first words, equal if it
    shares them all.  Ranks by 1, 2 and 4 words give those by twice as many."""
    ranks, step = np.unique(words, return_inverse=True)[1], 1
    while step < SHARED:
        ranks = np.unique(ranks[:-step] * len(words) + ranks[step:], return_inverse=True)[1]
        step *= 2
    return ranks


def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginnings of suffixes that are common among the pages of a site in
    this part of the pages.  Pages come in order of their site."""
    for part in (batch.slice(at, PART) for batch in batches for at in range(0, batch.num_rows, PART)):
        words, _, page, place = suffix_starts(part.column("blocks"))
        if not len(place):
            continue
        sites = part.column("site").to_numpy()
        ranks = suffix_ranks(words)[place]
        order = np.argsort(ranks, kind="stable")  # keeps the order of sites and pages
        page, place, ranks = page[order], place[order], ranks[order]
        # neighbours that begin alike form a run; each page of it counts once
        new = np.r_[True, (ranks[1:] != ranks[:-1]) | (sites[page[1:]] != sites[page[:-1]])]
        runs = np.flatnonzero(new)
        pages = np.add.reduceat(new | np.r_[True, page[1:] != page[:-1]], runs, dtype=np.int64)
        site = sites[page[runs]]
        _, which, sizes = np.unique(sites, return_inverse=True, return_counts=True)
        least = part.column("share").to_numpy()[page[runs]] * sizes[which[page[runs]]]
        # only the first and the last site can go on in another part
        whole = (site != sites[0]) & (site != sites[-1])
        common = (pages >= least) & (~whole | (pages >= PAGES))
        heads = window_hashes(words, SHARED)[place[runs[common]]].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(site[common]), pa.array(heads)], names=["site", "head"])


def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginning of every suffix of every page."""
    for batch in batches:
        words, _, page, place = suffix_starts(batch.column("blocks"))
        columns = batch.select(["site", "content"]).take(pa.array(page)).columns
        starting = window_hashes(words, SHARED)[place].view(np.int64)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(starting)], names=["site", "content", "head"])


@F.arrow_udf(ArrayType(StringType()))
def uncovered(blocks: pa.Array, repeated: pa.Array, in_article: pa.Array) -> pa.Array:
    """Each page without the words that repeated suffixes cover.  An article
    loses only blocks that are covered whole, and less than half of its words:
    more than that is another version of the same article."""
    if repeated.null_count == len(repeated):
        return blocks
    words, first, page, place = suffix_starts(blocks)
    starting = window_hashes(words, SHARED).view(np.int64)
    bounds, out = np.searchsorted(page, np.arange(len(blocks) + 1)), []
    for i, (texts, found, article) in enumerate(zip(blocks.to_pylist(), repeated, in_article.to_pylist(), strict=True)):
        if not found.is_valid:
            out.append(texts)
            continue
        places = place[bounds[i] : bounds[i + 1]]
        places = places[np.isin(starting[places], found.values.to_numpy())] - first[i]
        covered = np.zeros(first[i + 1] - first[i], bool)
        for step in range(SHARED):
            covered[places + step] = True
        split = [text.split(" ") for text in texts]
        ends = np.cumsum([len(block) for block in split], dtype=np.int64)
        if article:
            for end, block in zip(ends, split, strict=True):
                covered[end - len(block) : end] = covered[end - len(block) : end].all()
            covered &= 2 * covered.sum() < len(covered)
        left = [[w for w, c in zip(block, covered[end - len(block) : end], strict=True) if not c] for end, block in zip(ends, split, strict=True)]
        out.append([" ".join(block) for block in left if block])
    return pa.array(out, pa.list_(pa.string()))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` kept in a new work folder, so that Spark knows its size and
    sends a small table to the pages instead of shuffling the pages."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boilerplate(texts: DataFrame) -> DataFrame:
    """Per ``site`` the beginnings of all suffixes that are ``repeated`` on
    enough of its different texts."""
    # pages with the same text, such as one article under two addresses, are one page
    different = texts.repartitionByRange("site", "content").dropDuplicates(["site", "content"]).sortWithinPartitions("site", "content")
    common = written(different.mapInArrow(candidates, "site long, head long").distinct(), "page-candidates")
    found = texts.mapInArrow(heads, "site long, content long, head long").join(common, ["site", "head"], "left_semi")
    counts = found.distinct().groupBy("site", "head").agg(F.count("*").alias("pages"))
    sizes = texts.select("site", "share", "content").distinct().groupBy("site", "share").agg(F.count("*").alias("size"))
    repeats = counts.where(F.col("pages") >= PAGES).join(sizes, "site").where("pages >= share * size")
    return written(repeats.groupBy("site").agg(F.collect_set("head").alias("repeated")), "page-boilerplate")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    Blocks are joined by line breaks in page order; white space within a block
    is one space and character references are decoded.  Null, empty and
    text-free pages give an empty text.  Words are boilerplate if ``SHARED`` in
    a row are on a tenth of a host's different pages, and on three at least.
    Pages with and without ``article`` or ``main`` are compared apart; in an
    article a block must be on half of them.  Repeated pages keep their rows.
    Other columns are not read.
    """
    html = F.coalesce("html", F.lit(""))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    article = html.rlike(HAS_MAIN)
    read = pages.select("page_id", "url", blocks(html).alias("blocks"), article.alias("article"), F.xxhash64(host, article).alias("site"))
    share = F.when(F.col("article"), ARTICLE_SHARE).otherwise(SHARE)
    texts = read.select("site", share.alias("share"), F.xxhash64("blocks").alias("content"), "blocks")
    cleaned = read.join(boilerplate(texts), "site", "left")
    text = F.array_join(uncovered("blocks", "repeated", "article"), "\n")
    return cleaned.select("page_id", "url", text.alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its number of characters."""
    return main_text(corpus_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

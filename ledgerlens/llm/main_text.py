"""Main text of web pages by a minimum cut.

A page is cut into blocks of text.  A linear classifier over tags, names of
classes, link density and length gives each block a cost for being called
content and one for being called boilerplate; these are the capacities to the two
terminals.  Blocks that follow one another or share a parent are tied by
smoothness edges.  The minimum cut is the cheapest labelling of all blocks.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text of the page.
HIDDEN = set("head iframe noscript object script style svg template textarea title".split())
BOILERPLATE_TAGS = set("aside button dialog footer form menu nav select".split())
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising alert author-box banner breadcrumb breadcrumbs byline-links comment comments consent "
    "cookie cookies copyright disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promoted promotion recommendations recommended related "
    "replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# Names with one of these say how a page is laid out ("has-sidebar"), not what an element holds.
LAYOUT_WORDS = set("has hide is no not show with without".split())
# Sections with articles of their own: what readers wrote, and teasers of other pages.
COMMENT_NAMES = set(
    "comment comment-list comment-section comments comments-area comments-section discussion disqus disqus_thread replies reply "
    "respond".split())
TEASER_NAMES = set("promoted recommendations recommended related related-articles related-posts related-stories sidebar sponsored".split())
# Never the name of an element around a whole page.
INSERTED_NAMES = set("ad ads advert advertisement advertising consent cookie cookies gdpr newsletter popup".split())
CONTENT_TAGS = {"article", "main"}
ARTICLE_NAMES = set("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}

# Weights of the classifier; positive speaks for content.
WEIGHTS = {"boilerplate": -8.0, "content": 4.0, "links": -3.0, "words": 0.5, "sentence": 0.5, "bias": -1.0}
# Cost of giving neighbours different labels.
NEXT, SIBLING = 0.6, 0.3


@dataclass
class Mark:
    """An element that looks like boilerplate."""

    around: Mark | None  # the next one further out
    above: Mark | None  # the same, unless an article begins in between
    separate: bool  # articles in it are not those of the page
    fixed: bool  # cannot be the wrapper of a page
    text: int = 0
    holds: bool = True


@dataclass
class Element:
    tag: str
    parent: Element | None
    kind: int = 0  # 1 within content by name, 2 within an article or main element
    mark: Mark | None = None  # the mark that counts for it
    within: Mark | None = None  # the innermost mark around it
    last: int = -1  # the last block directly in it


@dataclass
class Block:
    text: str
    linked: int
    element: Element


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def close(self, element: Element) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            self.blocks.append(Block(text, self.linked, element))
        self.parts, self.linked = [], 0


def _enter(tag: str, attributes: str, parent: Element) -> Element:
    """The element that begins, with what its tag and names say about it.

    An article or main element lifts the marks around it, except that an
    article among comments or teasers isn't the page's.  A page's header is
    boilerplate, an article's is not."""
    names = {n for m in NAMES.finditer(attributes) for n in m[1].strip("\"'").lower().split()} if tag not in ("body", "html") else set()
    words = {w for n in names if LAYOUT_WORDS.isdisjoint(parts := re.split(r"[^a-z]+", n)) for w in (n, *parts)}
    comments, mark = not names.isdisjoint(COMMENT_NAMES), parent.mark
    if tag in CONTENT_TAGS and not comments:
        return Element(tag, parent, 2, mark if mark and mark.separate and tag == "article" else None, parent.within)
    found = words & BOILERPLATE_NAMES
    if parent.kind or words & ARTICLE_NAMES:
        found.discard("header")
    elif tag == "header":
        found.add(tag)
    kind = parent.kind or int(not words.isdisjoint(CONTENT_NAMES))
    if not (found or comments or tag in BOILERPLATE_TAGS):
        return Element(tag, parent, kind, mark, parent.within)
    fixed = comments or tag == "header" or tag in BOILERPLATE_TAGS and tag != "form" or not words.isdisjoint(INSERTED_NAMES)
    separate = comments or tag in BOILERPLATE_TAGS and tag != "form" or not names.isdisjoint(TEASER_NAMES)
    mark = Mark(parent.within, mark, separate or bool(mark and mark.separate), fixed or bool(mark and mark.fixed))
    return Element(tag, parent, kind, mark, mark)


def _release_wrappers(blocks: list[Block], marks: list[Mark]) -> None:
    """Lift the marks of elements that hold most of a page's text, such as a
    form around all of it.  Where there are articles only their text counts."""
    counted = [b for b in blocks if b.element.kind == 2 and not (b.element.mark and b.element.mark.separate)]
    counted = counted or [b for b in blocks if not (b.element.mark and b.element.mark.fixed)]
    total = 0
    for block in counted:
        size = max(0, len(block.text) - block.linked)
        total += size
        if block.element.within:
            block.element.within.text += size
    for mark in reversed(marks):
        if mark.around:
            mark.around.text += mark.text
    for mark in marks:
        mark.holds = mark.fixed or 2 * mark.text <= total or bool(mark.above and mark.above.holds)


def blocks_of(source: str) -> list[Block]:
    """Runs of text between the borders of block elements, in page order.
    Broken markup is read on: an end tag without a start is skipped, a
    paragraph ends where the next block begins."""
    page, here, at = Page(), Element("", None), 0
    depth: dict[str, int] = {}
    marks: list[Mark] = []
    links = 0
    while at < len(source):
        m = TAG.search(source, at)
        text = source[at:m.start() if m else len(source)]
        if text:
            page.parts.append(text)
            page.linked += len(text) if links else 0
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in INLINE:
            links = max(0, links + (-1 if m[1] else 1)) if tag == "a" else links
            if tag == "br":
                page.parts.append(" ")
            continue
        page.close(here)
        links = 0
        if m[1]:
            if depth.get(tag):
                while here.tag != tag:
                    depth[here.tag] -= 1
                    here = here.parent
                depth[tag] -= 1
                here = here.parent
            continue
        if tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source) if tag != "head" else at
            continue
        if tag in EMPTY:
            continue
        if here.tag == "p" or tag == here.tag == "li":
            depth[here.tag] -= 1
            here = here.parent
        here = _enter(tag, m[3], here)
        if here.mark and here.mark is not here.parent.mark:
            marks.append(here.mark)
        depth[tag] = depth.get(tag, 0) + 1
    page.close(here)
    _release_wrappers(page.blocks, marks)
    return page.blocks


def content_score(block: Block) -> float:
    """How much speaks for content."""
    w, words = WEIGHTS, block.text.count(" ") + 1
    mark = block.element.mark
    place = w["boilerplate"] * bool(mark and mark.holds) + w["content"] * bool(block.element.kind)
    return (w["bias"] + place + w["links"] * min(1.0, block.linked / len(block.text)) + w["words"] * min(words, 20) / 5
            + w["sentence"] * (block.text[-1] in ".!?…"))


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it stays with the source.

    A positive score is the capacity from the source, a negative one that to
    the sink.  Flow is pushed along shortest augmenting paths."""
    n = len(scores)
    rest = list(scores)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    while True:
        came = {i: i for i in range(n) if rest[i] > 1e-9}
        queue, pushed, used = deque(came), False, set()
        while queue:
            i = queue.popleft()
            for j, room in near[i].items():
                if room <= 1e-9 or j in came:
                    continue
                came[j] = i
                if rest[j] >= -1e-9:
                    queue.append(j)
                    continue
                path = [j]
                while came[path[-1]] != path[-1]:
                    path.append(came[path[-1]])
                steps = list(zip(path[1:], path, strict=False))
                flow = min(rest[path[-1]], -rest[j], *(near[a][b] for a, b in steps))
                if flow > 1e-9:
                    for a, b in steps:
                        near[a][b] -= flow
                        near[b][a] += flow
                    rest[path[-1]] -= flow
                    rest[j] += flow
                    pushed = True
                    used.add(j)
        if not pushed:
            return [i in came for i in range(n)]


def main_text(source: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = blocks_of(source)
    edges = []
    for i, block in enumerate(blocks):
        parent = block.element.parent or block.element
        if i:
            edges.append((i - 1, i, NEXT))
        if 0 <= parent.last < i - 1:
            edges.append((parent.last, i, SIBLING))
        parent.last = i
    kept = minimum_cut([content_score(b) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html.

    A null or empty page, or one without an article, gives an empty text.
    Repeated rows are read each; other columns are kept."""
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*others, F.col(html_col).cast("string").alias(text_col))

    names = rows.columns

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(source or "") for source in batch.column(len(names) - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names)

    return rows.mapInArrow(extracted, rows.schema)


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))

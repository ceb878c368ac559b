"""Main text of web pages by tag-path ratios.

Text blocks are grouped by their path of tags from the root.  A path's ratio is
its plain text per block times its punctuation per block.  Ratios are smoothed
over neighbouring blocks and fused for each container, such as a ``div`` with
all that stands in it.  Containers far below the page's best are dropped, and
those that stay are kept whole, with their tables and lists.

Elements that never hold an article (``nav``, ``footer``, ``aside``, ...) are
left out by name.  Names in ``class``, ``id`` or ``role`` only lower a
container's score, so an article under a misleading name is still found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without content, elements whose content is not text, and elements that stand inside a line.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = "script|style|noscript|iframe|textarea|title|xmp|noembed|noframes"
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
# Elements that surround an article, or whose text a reader does not see in it.
AROUND = frozenset("head nav footer aside button dialog menu select template svg object video audio canvas".split())
# Words in class, id or role that speak against an article, and words that turn such a name into a mere setting.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer comment comments disqus replies respond cookie cookies consent notice "
    "alert popup modal share sharing social related recommended newsletter subscribe signup login search pagination "
    "pager toolbar widget contentinfo complementary masthead".split())
SETTING_WORDS = frozenset("no has with without hide show is".split())
CONTAINERS = frozenset("div section center fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be missing: the next one of the same kind ends them.
OPTIONAL_END = {"p": "p", "li": "li", "dt": "term", "dd": "term", "tr": "row", "td": "cell", "th": "cell"}
ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                   "ol p pre section table ul".split())
TABLE = frozenset("table thead tbody tfoot tr td th caption".split())
# Elements inside which a paragraph or list item of the outside cannot be ended.
FENCES = frozenset("ul ol dl td th article section main blockquote".split())

# Every alternative reads forward only and ends at the latest where the page ends, so time grows with the page.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
TAG = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<({RAW})(?=[\s/>]){_ATTRIBUTES}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|"
    rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/>\"']++)\s*+(?:=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+")
MARKS = re.compile(r"[.,;:!?…。，、！？；：]")

# What an article or main element, and a name that speaks against one, do to a container's score.
ARTICLE, NAMED_AROUND = 10.0, 0.2
# Share of the page's best score that a container must reach.
LEVEL = 0.2


class Element(NamedTuple):
    """An open element with all that its text needs to know."""

    tag: str
    path: int
    container: int
    weight: float
    within: str  # "article" or "main" around it, "named" for a container judged by its name, or ""
    hidden: bool
    link: bool
    start: int  # depth at which its container was opened
    block: int  # depth of the nearest element that is not inline
    near: dict[str, int]  # depth of the nearest element of each kind with an optional end, and of a table or cell


class Block:
    """A run of text without a block border in it."""

    __slots__ = ("path", "container", "weight", "text", "links")

    def __init__(self, element: Element, text: str, links: int) -> None:
        self.path, self.container, self.weight = element.path, element.container, element.weight
        self.text, self.links = text, links


def named_around(attributes: str) -> bool:
    """Whether class, id or role speak against an article."""
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for word in value.strip("\"'").lower().split():
                parts = set(re.split(r"[-_]+", word))
                if parts & AROUND_WORDS and not parts & SETTING_WORDS:
                    return True
    return False


class Reader:
    """Reads a page once, from front to back, into its text blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [Element("", 0, 0, 1.0, "", False, False, 0, 0, {})]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.paths: dict[tuple[int, str], int] = {}
        self.parts: list[str] = []
        self.links = 0
        self.heading: tuple[Block, Element] | None = None

    def read(self, html: str) -> list[Block]:
        at = 0
        for match in TAG.finditer(html):
            self.add(html[at:match.start()])
            at = match.end()
            tag = (match[3] or "").lower()
            if tag == "br":
                self.parts.append(" ")
            elif tag:
                if tag not in INLINE:
                    self.end_block()
                if match[2]:
                    self.close(tag)
                else:
                    self.open(tag, match[4])
        self.add(html[at:])
        self.end_block()
        return self.blocks

    def add(self, raw: str) -> None:
        if raw and not self.stack[-1].hidden:
            text = unescape(raw)
            self.parts.append(text)
            if self.stack[-1].link:
                self.links += len(text.strip())

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        links, self.links = self.links, 0
        self.parts.clear()
        if not text:
            return
        element = self.stack[self.stack[-1].block]
        block = Block(element, text, links)
        if not block.container and links >= len(text.replace(" ", "")):
            block.container = element.path  # links alone in the body are a menu of their own
        if self.heading:
            title, container = self.heading
            if container.start and container.start < len(self.stack) and self.stack[container.start] is container:
                title.container, title.weight = block.container, block.weight
        # A heading belongs to what follows it in the same container.
        self.heading = (block, self.stack[element.start]) if element.tag in HEADINGS else None
        self.blocks.append(block)

    def cut(self, depth: int) -> None:
        for element in self.stack[depth:]:
            self.depths[element.tag].pop()
        del self.stack[depth:]

    def close(self, tag: str) -> None:
        top, depths = self.stack[-1], self.depths[tag]
        if depths and not (tag in INLINE and depths[-1] < top.block
                           or tag not in TABLE and depths[-1] < top.near.get("table", 0)):
            self.cut(depths[-1])

    def open(self, tag: str, attributes: str) -> None:
        for kind in ("p" if tag in ENDS_P else None, OPTIONAL_END.get(tag)):
            if kind in self.stack[-1].near:
                self.cut(self.stack[-1].near[kind])
        if tag in VOID:
            return
        top, depth = self.stack[-1], len(self.stack)
        self.depths[tag].append(depth)
        if tag in INLINE:
            self.stack.append(top._replace(tag=tag, link=top.link or tag == "a"))
            return
        around = tag == "form" or bool(attributes) and tag not in ("html", "body") and named_around(attributes)
        names = " ".join(value for name, value in ATTRIBUTE.findall(attributes) if name.lower() == "class")
        path = self.paths.setdefault((top.path, f"{tag} {names}"), len(self.paths) + 1)
        container, weight, within, start = top.container, top.weight, top.within, top.start
        if around and within != "named":
            container, weight, start = path, min(weight, 1.0) * NAMED_AROUND, depth
            within = "" if tag == "form" else "named"  # some pages stand in one form as a whole
        if tag in ("article", "main") and top.within != "article" and not (around and top.within):
            container, weight, within, start = path, weight if top.within == "main" else weight * ARTICLE, tag, depth
        elif tag in CONTAINERS and not within:
            container, start = path, depth
        near = top.near
        if tag == "table":
            near = {"table": depth}
        elif tag in FENCES:
            near = {kind: at for kind, at in near.items() if kind in ("row", "cell", "table")}
        if tag in OPTIONAL_END:
            near = {**near, OPTIONAL_END[tag]: depth}
        if tag in ("td", "th"):
            near["table"] = depth
        hidden = top.hidden or tag in AROUND or tag == "header" and top.within not in ("article", "main")
        self.stack.append(Element(tag, path, container, weight, within, hidden, top.link, start, depth, near))


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there are none."""
    blocks = Reader().read(html or "")
    chars, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    containers = defaultdict(list)
    for block in blocks:
        chars[block.path] += max(0, len(block.text) - block.links)
        marks[block.path] += len(MARKS.findall(block.text))
        count[block.path] += 1
        containers[block.container].append(block)
    ratio = {path: sqrt((1 + chars[path]) / n * (1 + marks[path] / n)) for path, n in count.items()}
    score = {}
    for container, inside in containers.items():
        row = [ratio[block.path] for block in inside]
        smooth = [(before + 2 * here + after) / 4
                  for before, here, after in zip(row[:1] + row, row, row[1:] + row[-1:])]
        size = sum(len(block.text) for block in inside)
        weight = max(block.weight for block in inside)
        if weight > 1 or 2 * sum(block.links for block in inside) <= size:
            fused = sum(value * len(block.text) for value, block in zip(smooth, inside)) / size
            score[container] = weight * fused * sqrt(size)
    level = LEVEL * max(score.values(), default=0.0)
    return " ".join(block.text for block in blocks if score.get(block.container, -1.0) >= level)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page.

    Null, empty or textless html gives an empty text.  Repeated pages give
    repeated rows, and further columns are left out.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")

"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their path of tags from the root. A path's ratio is the text it holds per node, and
its punctuation per node; both are smoothed over neighbouring paths in page order, multiplied, and compared
with a threshold. Running text stands out against menus and link lists. The selected nodes vote for the
innermost section around them, and the text of that section is the page's, short paragraphs and headings included.
So is the text right inside any other section with selected nodes, as an article can lie in several parts.

Menus, footers, adverts, forms, comments and the like inside that section are left out by what their tags,
classes and ids call them. Forms and names are no reason to leave out an article, or what holds the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a new block of text.
BLOCK = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can be the section around a page's text.
SECTION = set("article body div html main section td".split())
#: Elements that never hold a page's text.
LEFT_OUT = set("aside button dialog footer head iframe input menu nav noscript object option script select style svg template textarea title".split())
#: Words in a class, id or role that name what isn't a page's text.
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|hidden|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
#: Classes that tell what an element has or is about, not what it is.
DESCRIBING = re.compile(r"(?:^|(?<=\s))(?:category|has|no|non|not|tag|with|without)[_-]\S*")
PUNCTUATION = re.compile(r"[.,;:!?…。，]")
_SPACE = re.compile(r"\s+")
#: Closed by the start of another block, or by one of their own kind.
_OPEN_ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Open elements that end the search for one to close: for a paragraph, an item of a list or table, an element within a line.
_STOPS = {"paragraph": SECTION | {"li", "table"}, "item": {"ul", "ol", "dl", "table"}, "inline": BLOCK}


class _Page(HTMLParser):
    """Text nodes of a page: (text, number of the tag path, section around it, block number).

    Each tag takes the same time however many elements are open: these know their path's number, and are listed by tag.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, left out, section number, doubtful element, path number, whether in an article
        self.open: list[tuple[str, bool, int, int, int, bool]] = [("", False, 0, 0, 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)  # places in `open` by tag, and by the search that stops there
        self.paths: dict[tuple[int, str], int] = {}  # path numbers by the path around and the tag
        self.nodes: list[tuple[str, int, int, int]] = []
        self.around, self.tags, self.block = [0], [""], 0
        self.doubtful, self.leading = [0], set()  # the doubtful element around each, those with the page's heading
        self.within: list[int] = []  # the doubtful element around each node

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK or tag == "hr":
            self.block += 1
            self._close({"p"}, "paragraph")
        if tag in _OPEN_ENDED:
            self._close(_OPEN_ENDED[tag], "item")
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        _, out, section, doubt, path, within = self.open[-1]
        out = out or tag in LEFT_OUT or (tag == "header" and not within) or any(k == "hidden" for k, _ in attrs)
        if tag == "form" or (tag not in ("html", "body", "main", "article") and LEFT_OUT_NAMES.search(DESCRIBING.sub("", named))):
            self.doubtful.append(doubt)
            doubt = len(self.doubtful) - 1
        if tag in ("h1", "main") and not out:
            at = doubt
            while at and at not in self.leading:
                self.leading.add(at)
                at = self.doubtful[at]
        if tag in SECTION:
            self.around.append(section)
            self.tags.append(tag)
            section = len(self.tags) - 1
        path = self.paths.setdefault((path, tag), len(self.paths) + 1)
        for name in self._listed(tag):
            self.places[name].append(len(self.open))
        self.open.append((tag, out, section, doubt, path, within or tag in ("article", "main")))

    @staticmethod
    def _listed(tag: str) -> list[str]:
        return [f"<{tag}", *(search for search, stops in _STOPS.items() if tag in stops)]

    def _close(self, tags: set[str], search: str = "") -> None:
        """Close the innermost open element of these tags, unless one that stops the search lies between."""
        last = max((self.places[f"<{tag}"][-1] for tag in tags if self.places[f"<{tag}"]), default=0)
        if last and not (self.places[search] and self.places[search][-1] > last):
            while len(self.open) > last:
                for name in self._listed(self.open.pop()[0]):
                    self.places[name].pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.block += 1
        self._close({tag}, "" if tag in BLOCK else "inline")

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            _, _, section, doubt, path, _ = self.open[-1]
            self.nodes.append((data, path, section, self.block))
            self.within.append(doubt)

    def kept_nodes(self) -> list[tuple[str, int, int, int]]:
        """Nodes outside doubtful elements, and in those without which little text would be left.

        That is half of the text for an element with the page's heading, and a tenth for others, such as long comments.
        """
        own = [0] * len(self.doubtful)
        for (data, *_), e in zip(self.nodes, self.within):
            own[e] += len(data.strip())
        held = own.copy()
        for e in range(len(held) - 1, 0, -1):
            held[self.doubtful[e]] += held[e]
        kept, sure = [True] + [False] * (len(own) - 1), own[0]
        for e in sorted(range(1, len(own)), key=lambda e: (e not in self.leading, -held[e])):
            if held[e] and held[e] >= (0.5 if e in self.leading else 0.9) * (sure + held[e]):
                kept[e], sure = True, sure + own[e]
        for e in range(1, len(own)):
            kept[e] = kept[e] and kept[self.doubtful[e]]
        return [node for node, e in zip(self.nodes, self.within) if kept[e]]


def content_paths(nodes: list[tuple[str, int, int, int]]) -> set[int]:
    """Tag paths whose fused text and punctuation ratios, smoothed in page order, reach the mean."""
    text, signs, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for data, path, _, _ in nodes:
        if data.strip():
            text[path] += len(data.strip())
            signs[path] += len(PUNCTUATION.findall(data))
            count[path] += 1
    if not text:
        return set()
    paths = list(text)
    ratios = np.array([[text[p] / count[p], (1 + signs[p]) / count[p]] for p in paths])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    fused = (0.25 * padded[:-2] + 0.5 * ratios + 0.25 * padded[2:]).prod(axis=1)
    return {p for p, f in zip(paths, fused) if f >= fused.mean()}


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, joined by line breaks; empty if it has none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    nodes = page.kept_nodes()
    chosen = content_paths(nodes)
    held, parts = [0] * len(page.tags), set()
    for data, path, section, _ in nodes:
        if path in chosen:
            held[section] += len(data.strip())
            if data.strip():
                parts.add(section)
    for s in range(len(held) - 1, 0, -1):  # a section's text is in all sections around it
        held[page.around[s]] += held[s]
    root = max((s for s in range(len(held)) if held[s] >= 0.6 * held[0]), default=0)
    at = root
    while at:  # a whole article rather than a part of it
        root = at if page.tags[at] in ("article", "main") else root
        at = page.around[at]
    inside = [s == root for s in range(len(held))]
    for s in range(root + 1, len(held)):
        inside[s] = inside[page.around[s]]
    blocks: dict[int, list[str]] = defaultdict(list)
    for data, _, section, block in nodes:
        if inside[section] or section in parts:
            blocks[block].append(data)
    texts = (_SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n".join(t for t in texts if t)


def with_main_text(pages: DataFrame) -> DataFrame:
    """`pages` with text, the main text of html. A null, empty or textless page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    kept = pages.drop("text")
    return kept.mapInArrow(extract, StructType([*kept.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of a corpus folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")

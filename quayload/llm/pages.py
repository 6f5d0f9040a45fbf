"""The main text of web pages, from the parser's events and text density.

The standard parser streams a page's tags and text; every block element starts
a new line.  Each line has a text-to-tag ratio that leaves link text out;
smoothed along the page with a Gaussian, the ratios fall into a dense and a
sparse cluster.  Regions, the page's nested containers, are the article if they
hold dense lines.  Sparse regions beside or around those, such as headings and
short sections, stay with them unless they are mostly links.  Tags and class
names only rule text out.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start or end also ends a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements that never hold the article's own text.
ASIDE = frozenset("aside button datalist dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
# Names of classes, ids and roles that mark adverts, menus, notices, comments and the like.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies respond search share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Words that only say where such a part is or what shape it has, as in "site-header" or "comment-list".
ASIDE_PLACES = frozenset("area bar block bottom box container form left links list main page post posts right section site slot text top wrapper".split())
CONTAINERS = frozenset("body div section td".split())
REGIONS = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())


@dataclass
class _Region:
    parent: int
    named: int  # the outermost article or main element around it, 0 if there is none
    text: int = 0
    links: int = 0
    dense: bool = False


@dataclass
class _Line:
    region: int
    tags: int
    links: int
    text: str


@dataclass
class _Element:
    name: str
    aside: bool
    region: int
    # The header of an article, which is left out but for its headings.
    titled: bool = False


def _marks_aside(names: str) -> bool:
    """Whether one of the names, taken whole, marks text that isn't the article's."""
    for name in names.lower().split():
        words = set(name.replace("_", "-").split("-"))
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | ASIDE_PLACES:
            return True
    return False


class _Lines(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, 0)]
        self.regions = [_Region(-1, 0)]
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.tags = self.links = self.anchors = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(self.open[-1].region, self.tags, min(self.links, len(text)), text))
            self.tags = 0
        self.parts, self.links = [], 0

    def _pop(self, to: int) -> None:
        if any(e.name in BLOCKS for e in self.open[to:]):
            self.end_line()
        self.anchors -= sum(e.name == "a" for e in self.open[to:])
        del self.open[to:]

    def _inner_region(self, tag: str, region: int) -> int:
        if tag not in REGIONS and tag not in CONTAINERS:
            return region
        named = self.regions[region].named or (len(self.regions) if tag in REGIONS else 0)
        self.regions.append(_Region(region, named))
        return len(self.regions) - 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            self.parts.append(" ")
            return
        if tag in BLOCKS:
            self.end_line()
        if tag in SELF_CLOSING:
            for at in range(len(self.open) - 1, 0, -1):
                name = self.open[at].name
                if name == tag:
                    self._pop(at)
                    break
                if name in BLOCKS:
                    break
        around = self.open[-1]
        aside, titled = around.aside, around.titled
        if titled and tag in HEADINGS:
            aside = titled = False
        elif not aside:
            marked = any(k == "hidden" or k in ("class", "id", "role") and _marks_aside(v or "") for k, v in attrs)
            aside = tag in ASIDE or marked and tag not in ("html", "body")
            titled = tag == "header" and self.regions[around.region].named > 0
        self.anchors += tag == "a"
        self.open.append(_Element(tag, aside, around.region if aside else self._inner_region(tag, around.region), titled))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name == tag:
                self._pop(at)
                return
        if tag in BLOCKS:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].aside:
            self.parts.append(data)
            if self.anchors:
                self.links += len(data)


def _dense(lines: list[_Line]) -> np.ndarray:
    """Which lines lie in the dense cluster of the smoothed text-to-tag ratios.

    The clusters are found on a logarithmic scale, where a paragraph is nearer to a
    much longer one than to a menu entry.
    """
    ratios = np.array([(len(line.text) - line.links) / max(line.tags, 1) for line in lines])
    kernel = np.exp(-0.5 * np.arange(-3, 4) ** 2)
    smooth = np.log1p(np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid"))
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        split = (low + high) / 2
        if not (smooth < split).any():
            break
        low, high = smooth[smooth < split].mean(), smooth[smooth >= split].mean()
    return smooth >= (low + high) / 2


def _article(regions: list[_Region], lines: list[_Line]) -> set[int]:
    """The regions whose lines are the article."""
    for line, dense in zip(lines, _dense(lines)):
        region = regions[line.region]
        region.text += len(line.text)
        region.links += line.links
        # Smoothing lifts a link between paragraphs; its own text still is no article.
        region.dense |= bool(dense) and 2 * line.links <= len(line.text)
    dense = {i for i, r in enumerate(regions) if r.dense}
    if not dense:
        return {line.region for line in lines}
    articles = {regions[i].named for i in dense} - {0}
    around, beside = set(), {regions[i].parent for i in dense}
    for i in dense:
        while i >= 0 and i not in around:
            around.add(i)
            i = regions[i].parent
    kept = set()
    # A region comes after the one around it.
    for i, r in enumerate(regions):
        near = r.named in articles if articles else r.parent in beside or r.parent in dense or r.parent in kept and r.parent not in around
        if i in around and (not articles or r.named in articles) or near and 2 * r.links <= r.text:
            kept.add(i)
    return kept


def main_text(html: str | None) -> str:
    """The article's lines, joined by line feeds; empty if there are none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    kept = _article(parser.regions, parser.lines)
    return "\n".join(line.text for line in parser.lines if line.region in kept)


def _extract(batches):
    for batch in batches:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url and ``text``.

    Character references are decoded, white space inside a line becomes one
    space, and the lines keep the page's order.  A page without html, or with
    nothing but menus and the like, has an empty text.  An advert with neither a
    telling name nor a link reads like a short paragraph and stays.  Repeated rows
    give repeated results; other columns are left out.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"id {kind}, url string, text string").toDF(id_col, url_col, "text")

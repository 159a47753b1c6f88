"""Main text of web pages: the article without menus, notices, adverts, comments and markup.

The standard-library parser streams events. Text between block-level tags forms a line with
its number of characters and tags. The text-to-tag ratio of the lines is smoothed with a
Gaussian and lines above a threshold form clusters: the dense regions of the page. The
content is the article (or main) element that holds the densest region, taken whole, short
paragraphs included; on pages without such an element it is the smallest element around the
densest region, or that region with the headings above it.
Elements that are boilerplate by their tag, role or class never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

SIGMA = 1.0
"""Width, in lines, of the Gaussian that smooths the ratios."""

GAP = 2
"""Lines below the threshold that a region may contain in a row."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
SKIPPED_TAGS = frozenset("head title script style noscript template nav footer aside form button select textarea option iframe object svg "
                         "canvas audio video dialog menu fieldset".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
SKIPPED_WORDS = frozenset("ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored sponsors promo promos promotion "
                          "banner banners sidebar sidebars widget widgets menu menus nav navbar navigation breadcrumb breadcrumbs footer masthead "
                          "cookie cookies consent gdpr notice notices newsletter subscribe signup popup modal overlay paywall "
                          "comment comments commentlist disqus respond replies share sharing social related recommended toolbar pagination pager".split())
ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored sponsors promo promos promotion".split())
"""Paragraphs and headings with such a class go too; the other words above may well describe a part of the article there."""

OPEN_ENDED = {"p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
                             "nav ol p pre section table ul".split()),
              "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}), "option": frozenset({"option"}),
              "tr": frozenset({"tr", "tbody", "tfoot"}), "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"})}
"""Elements whose end tag may be left out, with the start tags that end them."""

COMMENT_WORDS = frozenset("comment comments commentlist disqus respond replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

SCOPES = frozenset("article aside body div footer form header html li main nav ol section table td th ul".split())


class _Lines(HTMLParser):
    """Collects (text, tags, landmark, path of elements, is it a heading) of every line that isn't boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, int, int]] = []  # tag, boilerplate from here on (see below), landmark, number
        self.lines: list[tuple[str, int, int, list[int], bool]] = []
        self.elements = 0
        self.text: list[str] = []
        self.tags = 0
        self.landmarks = ["", ""]  # 0: none; their tags

    def _end_line(self) -> None:
        words = "".join(self.text).split()
        if words:
            path = [number for tag, _, _, number in self.stack if tag not in INLINE]
            heading = any(tag in HEADINGS for tag, _, _, _ in self.stack)
            self.lines.append((" ".join(words), self.tags, self.stack[-1][2] if self.stack else 0, path, heading))
            self.tags = 0
        self.text.clear()

    def _boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """0: none; 1: by its class, so that an article that opens inside shows that its end tag is missing; 2: for sure."""
        if tag in SKIPPED_TAGS:
            return 2
        if tag in ("html", "body"):
            return 0
        if tag == "header" and not (self.stack and self.stack[-1][2]):
            return 2
        for name, value in attrs:
            if name in ("hidden", "inert") or name == "aria-hidden" and value == "true":
                return 2
            if name == "role" and (value or "").lower() in SKIPPED_ROLES:
                return 2
            if name in ("class", "id") and value and tag != "main":
                words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
                if not (ADVERT_WORDS if tag in ("p", "h1") else SKIPPED_WORDS).isdisjoint(words):
                    return 1 if COMMENT_WORDS.isdisjoint(words) else 2
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
            while self.stack and tag in OPEN_ENDED.get(self._open_ended(), ()):
                self._close(self._open_ended())
        self.tags += 1
        if tag in VOID:
            return
        _, around, landmark, _ = self.stack[-1] if self.stack else ("", 0, 0, 0)
        if around == 1 and not landmark and tag in ("article", "main"):
            around = 0
        skipped = around or self._boilerplate(tag, attrs)
        if not skipped and (tag == "article" and self.landmarks[landmark] != "article" or tag == "main" and not landmark):
            landmark = len(self.landmarks)
            self.landmarks.append(tag)
        self.elements += 1
        self.stack.append((tag, skipped, landmark, self.elements))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take `<![` with anything but a known keyword as a comment; the library gives up on it."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _open_ended(self) -> str:
        """The innermost element that a start tag may end, inline elements left aside."""
        for tag, *_ in reversed(self.stack):
            if tag not in INLINE:
                return tag
        return ""

    def _close(self, tag: str) -> None:
        while self.stack.pop()[0] != tag:
            pass

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        for open_tag, *_ in reversed(self.stack):
            if open_tag == tag:
                self._close(tag)
                return
            if open_tag in SCOPES and tag not in SCOPES:
                return

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)


def dense_regions(ratios: np.ndarray) -> list[tuple[int, int]]:
    """Runs of lines whose smoothed text-to-tag ratio is at least half its mean, bridging short gaps."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratios, 3), kernel, "valid") / np.convolve(np.pad(np.ones(len(ratios)), 3), kernel, "valid")
    dense = np.flatnonzero(smooth >= smooth.mean() / 2)
    breaks = np.flatnonzero(np.diff(dense) > GAP + 1)
    return list(zip(dense[np.append(0, breaks + 1)].tolist(), (dense[np.append(breaks, len(dense) - 1)] + 1).tolist()))


def main_text(html: str | None) -> str:
    """The main text of one page; empty if it has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, *_ in lines])
    mass = np.append(0, np.cumsum([len(text) for text, *_ in lines]))
    first, end = max(dense_regions(ratios), key=lambda r: mass[r[1]] - mass[r[0]])
    weights: dict[int, int] = {}
    for text, _, landmark, *_ in lines[first:end]:
        weights[landmark] = weights.get(landmark, 0) + len(text)
    for tag in ("article", "main"):
        found = [x for x in weights if parser.landmarks[x] == tag] or [x[2] for x in lines if parser.landmarks[x[2]] == tag]
        if found:
            best = max(found, key=lambda x: weights.get(x, 0))
            return " ".join(text for text, _, landmark, *_ in lines if landmark == best)
    paths = [path for _, _, _, path, _ in lines[first:end]]
    shared = [a for a, b in zip(min(paths), max(paths)) if a == b]
    if len(shared) > 2:  # below html and body
        return " ".join(text for text, _, _, path, _ in lines if shared[-1] in path)
    while first and lines[first - 1][4]:
        first -= 1
    return " ".join(text for text, *_ in lines[first:end])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: its id, url and main `text`.

    Character references are decoded, white space inside a block becomes one blank and
    blocks are joined by one blank in page order. A null or empty page, or one without
    content, has an empty text. Repeated rows and null ids or urls pass through; other
    columns are not read. Each page is parsed on its own, whatever its length.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_column, url_column)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"))
    return (rows.mapInArrow(extract, f"id {kinds[id_column]}, url {kinds[url_column]}, text string")
            .withColumnsRenamed({"id": id_column, "url": url_column}))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page with its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))

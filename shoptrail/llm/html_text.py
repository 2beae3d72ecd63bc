"""Extract the main text of web pages by the distribution of text over lines.

A page is reduced to lines, one per block element.  Each line weighs as much as
the text it holds outside links; menus, adverts, forms and the like give no lines.
The weights are summed over every ``SPAN`` consecutive lines.  The main text
starts where these sums surge up from zero and ends where they dive back to it,
so a short paragraph next to long ones stays, and a lone footer line does not.

A surge must reach ``SURGE_CHARS`` or a quarter of the page's highest sum,
whichever is less.  Article elements are a hint only, as pages also mark teasers
and comments with them: the weights drop to zero at their borders, and a line of
links inside weighs one character, so it doesn't split the text around it.

Defined results: NULL and empty pages, and pages without text, have an empty
text.  Unclosed and misnested tags are closed as browsers do in the common
cases; an unclosed comment or script runs to the end.  An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import words as W
from shoptrail.sources.tables import table_path

SPAN = 3
SURGE_CHARS = 80

_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
              "small span strike strong sub sup time tt u var wbr button iframe noscript script select style svg template "
              "textarea".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg".split())
_ASIDE = set("nav aside footer form button select dialog menu head object canvas audio video".split()) | _RAW
_ARTICLE = {"article", "main"}
# Elements that a new sibling of the same kind ends.
_SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
_SCOPES = set("ul ol dl table article section div main body blockquote td th".split())

_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|"
    r"site-header|page-header|comments?|replies|disqus\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"share|sharing|social|related|recommended|widget|login)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""",
    re.S)


class _Lines:
    """Collects the lines of a page while its tags are read."""

    def __init__(self):
        self.open: list[tuple[str, bool]] = []  # open elements, and whether they are set aside
        self.lines: list[tuple[str, int, bool]] = []  # text, characters outside links, inside an article
        self.text: list[str] = []
        self.links = 0

    def add(self, text: str) -> None:
        if not any(aside for _, aside in self.open):
            text = unescape(text)
            self.text.append(text)
            if any(tag == "a" for tag, _ in self.open):
                self.links += len("".join(text.split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            inside = any(tag in _ARTICLE for tag, _ in self.open)
            self.lines.append((text, max(0, len("".join(text.split())) - self.links), inside))
        self.text, self.links = [], 0

    def start(self, tag: str, more: str) -> None:
        if tag not in _INLINE:
            self.end_line()
            for kind in _SIBLINGS:
                if tag in kind:
                    self._close(kind, _SCOPES - kind)
            if tag in _SCOPES or re.fullmatch("h[1-6]", tag):
                self._close({"p"}, _SCOPES)
        elif tag == "br":
            self.add(" ")
        if tag not in _VOID and not more.endswith("/"):
            aside = tag in _ASIDE or any(_ASIDE_NAMES.search("".join(m)) for m in _NAMES.findall(more))
            aside |= tag == "header" and not any(t in _ARTICLE for t, _ in self.open)
            self.open.append((tag, aside and tag not in _ARTICLE | {"body", "html"}))

    def end(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        self._close({tag}, set())

    def _close(self, tags: set[str], until: set[str]) -> None:
        """Close the innermost of these elements, unless one of ``until`` lies inside it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """The lines of a page outside set-aside elements."""
    page, at = _Lines(), 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            page.add(html[at:found.start()])
        at = found.end()
        if not (tag := (found["tag"] or "").lower()):
            continue
        if found["end"]:
            page.end(tag)
            continue
        page.start(tag, found["more"])
        if tag in _RAW and not found["more"].endswith("/"):
            close = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            page.end(tag)
    page.add(html[at:])
    page.end_line()
    return page.lines


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block."""
    texts, weights, before = [], [], None
    for text, chars, inside in page_lines(html or ""):
        if before not in (None, inside):
            texts += [""] * SPAN
            weights += [0] * SPAN
        texts.append(text)
        weights.append(max(chars, int(inside)))
        before = inside
    # sums[i] covers the SPAN lines that end at line i.
    sums = [sum(weights[max(0, i - SPAN + 1):i + 1]) for i in range(len(weights))]
    enough = min(SURGE_CHARS, max(sums, default=0) / 4)
    kept, surge = [], None
    for i, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            if max(sums[surge:i]) >= enough:
                last = max(j for j in range(surge, i) if weights[j])
                kept += texts[surge:last + 1]
            surge = None
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.text_slices(batch, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.record_batch([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` but html in a struct ``row``, and the main ``text``."""
    rows = pages.select(F.struct(*[F.col(c) for c in pages.columns if c != "html"]).alias("row"), "html")
    return rows.mapInArrow(_extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))

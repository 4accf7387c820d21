"""Take the main text out of web pages by the density of text among tags.

The standard library's parser streams a page's events into lines: one for each
block of text, with its text, its number of tags and the elements it lies in.
Each line's ratio of text to tags is smoothed with its neighbours' by a Gaussian,
and lines above a threshold form the clusters of dense text. The article around
most of them, or else the element that holds them all, is the content region, and every block in it is kept, short
ones too. Menus, forms, comments and the like are left out wherever they stand,
by their element or by a word in their class, id or role. Names and forms may
also wrap a whole article, so one that holds most of the dense text is kept, and
the elements in it are judged by themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.common import read, slices

SIGMA = 1.5
#: Elements that part one block of text from the next.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
LEFT_OUT = frozenset(
    "nav aside footer header script style noscript template head title button select option textarea input "
    "iframe object svg canvas menu dialog".split())
ROLES_LEFT_OUT = frozenset(
    "navigation banner complementary contentinfo search dialog alert alertdialog menu menubar".split())
#: Words in a class or id that mark what is not the article.
NAMES_LEFT_OUT = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion related reply replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget widgets".split())
#: Words that only say how something is laid out. Within an article, a name of these and the words above marks what is left out.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box button buttons container count group holder icon icons inner item items label left link "
    "links list module panel posts right row section slot stories top unit wrap wrapper".split())
#: Words for the article itself: a header of it holds the title.
ARTICLE_WORDS = frozenset("article content entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = ("article", "main")
#: Words that turn a name into a remark about the layout ("has-sidebar").
REMARKS = frozenset("has no with without".split())
#: An open element of the second kind ends where one of the first begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
SHARE = 0.8
ALWAYS = -1


@dataclass
class Element:
    """``left_out_by`` is the nearest element around or at this one whose name or form speaks
    against it, 0 if there is none, or ``ALWAYS``; ``regions`` counts the articles it lies in."""

    tag: str
    parent: int
    left_out_by: int
    regions: int = 0
    in_link: bool = False


@dataclass
class Line:
    """One block of text: the element around it, its pieces, how many tags it has and letters in links."""

    element: int
    left_out_by: int
    pieces: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _is_never_text(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    return tag in LEFT_OUT and not (in_article and tag == "header") or "hidden" in attributes or (attributes.get("role") or "").lower() in ROLES_LEFT_OUT


def _is_doubtful(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether it is a form or has a name of what is not the article."""
    if tag == "form" or (attributes.get("role") or "").lower() == "form":
        return True
    if tag in ("html", "body", *REGIONS):
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = {part.lower() for part in NAME_PARTS.findall(name)}
        marks = parts & NAMES_LEFT_OUT - ({"header"} if parts & ARTICLE_WORDS or tag in HEADINGS else set())
        whole = parts <= NAMES_LEFT_OUT | LAYOUT_WORDS or not (in_article or tag in HEADINGS)
        if marks and whole and not parts & REMARKS:
            return True
    return False


class PageLines(HTMLParser):
    """Turns parser events into lines and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0)]
        self.open = [0]
        self.lines = [Line(0, 0)]
        self.n_open: Counter[str] = Counter()

    def _break(self) -> None:
        top = self.open[-1]
        self.lines.append(Line(top, self.elements[top].left_out_by))

    def _drop(self, depth: int) -> None:
        self.n_open.subtract(self.elements[number].tag for number in self.open[depth:])
        del self.open[depth:]

    def _close(self, depth: int) -> None:
        self._drop(depth)
        self._break()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_implied(tag)
        self.lines[-1].tags += 1
        if tag in VOID:
            self.lines[-1].pieces.append(" " if tag == "br" else "")
            if tag in BLOCKS:
                self._break()
            return
        parent = self.open[-1]
        left_out_by = self.elements[parent].left_out_by
        in_article = self.elements[parent].regions > 0
        if left_out_by != ALWAYS:
            if _is_never_text(tag, dict(attrs), in_article):
                left_out_by = ALWAYS
            elif _is_doubtful(tag, dict(attrs), in_article):
                left_out_by = len(self.elements)
        self.elements.append(Element(tag, parent, left_out_by, self.elements[parent].regions + (tag in REGIONS),
                                     tag == "a" or self.elements[parent].in_link))
        self.open.append(len(self.elements) - 1)
        self.n_open[tag] += 1
        if tag in BLOCKS or left_out_by != self.lines[-1].left_out_by:
            self._break()

    def _end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new item the one before it in its list."""
        ends = {name for name in CLOSED_BY.get(tag, ()) if self.n_open[name]}
        for depth in range(len(self.open) - 1, 0, -1):
            held = self.elements[self.open[depth]].tag
            if held == "p" or held in ends:
                self._close(depth)
            elif held in LISTS or held in BLOCKS and not ends:
                return

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            element = self.elements[self.open[depth]]
            if element.tag == tag:
                if tag in BLOCKS or element.left_out_by != self.elements[element.parent].left_out_by:
                    self._close(depth)
                else:
                    self._drop(depth)
                return
            if tag not in BLOCKS and element.tag in BLOCKS:
                return  # the inline element ended with its block

    def handle_data(self, data: str) -> None:
        self.lines[-1].pieces.append(data)
        if self.elements[self.open[-1]].in_link:
            self.lines[-1].linked += len(" ".join(data.split()))


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Each value with its neighbours' by Gaussian weights."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(values, weights / weights.sum())[reach:reach + len(values)]


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, parted by an empty line; empty if it has none."""
    parser = PageLines()
    parser.feed(CUT_TAG.sub("", html or ""))
    parser.close()
    lines = [(line, text) for line in parser.lines if (text := line.text())]
    sizes = np.array([len(text) for _, text in lines], float)
    causes = np.array([line.left_out_by for line, _ in lines], int)
    if not (causes != ALWAYS).any():
        return ""
    ratios = smoothed(sizes / np.array([max(1, line.tags) for line, _ in lines]))
    regions = np.array([parser.elements[line.element].regions for line, _ in lines], int)
    beside = (causes > 0) & (regions < regions[causes == 0].max(initial=0))  # an advert next to a short article
    kept = np.isin(causes, _accepted(parser.elements, causes, sizes * _dense(ratios, causes != ALWAYS) * ~beside))
    if not kept.any():
        return ""
    dense = _dense(ratios, kept)
    links = np.array([line.linked for line, _ in lines], float)
    region = _region(parser.elements, [line.element for line, _ in lines],
                     np.stack([sizes * dense, sizes * kept, links * kept, sizes * (dense & (links <= sizes / 2))]))
    inside = [False] * len(parser.elements)
    for number, element in enumerate(parser.elements):
        inside[number] = number == region or number > 0 and inside[element.parent]
    return "\n\n".join(text for (line, text), keep in zip(lines, kept) if keep and inside[line.element])


def _dense(ratios: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return kept & (ratios >= min(ratios.std(), ratios[kept].max()))


def _accepted(elements: list[Element], causes: np.ndarray, dense: np.ndarray) -> list[int]:
    """0 and the doubtful elements that are kept, for they hold most of the dense text.

    Text in a further doubtful element counts for that one alone, so a list of
    comments holds little. An element is also kept if hardly any dense text is
    outside of doubtful ones. Those around a kept element are kept with it.
    """
    held = np.bincount(causes[causes != ALWAYS], dense[causes != ALWAYS], len(elements))
    accepted = [0]
    for number in np.argsort(-held, kind="stable").tolist():
        if not held[number]:
            break
        chain = []
        while number not in accepted:
            chain.append(number)
            number = elements[elements[number].parent].left_out_by
        gain, outside = held[chain].sum(), held[accepted].sum()
        if gain > held.sum() / 2 or gain >= SHARE * (gain + outside):
            accepted += chain
    return accepted


def _region(elements: list[Element], places: list[int], measures: np.ndarray) -> int:
    """The article around most of the dense text, or else the element that holds all of it.

    ``measures`` has each line's dense text, text, text in links and dense text
    that is not mostly links. Without an article, the element grows to its parent
    (for a title, say) unless most of the text which that adds is in links.
    """
    held = np.zeros((len(measures), len(elements)))
    np.add.at(held, (slice(None), places), measures)
    for number in range(len(elements) - 1, 0, -1):  # children come after their parents
        held[:, elements[number].parent] += held[:, number]
    around = max((n for n in range(len(elements)) if held[0, n] >= SHARE * held[0, 0]), default=0)
    while around:
        if elements[around].tag in REGIONS:
            return around
        around = elements[around].parent
    whole = held[3] if held[3, 0] else held[0]
    region = int(np.flatnonzero(whole == whole[0])[-1])
    while region and elements[parent := elements[region].parent].tag not in ("", "html") \
            and held[2, parent] - held[2, region] <= (held[1, parent] - held[1, region]) / 2:
        region = parent
    return region if elements[region].tag in ("", "body", "div", "section", "td") else elements[region].parent


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each row of ``pages``, from its whole ``html``.

    Character references are decoded and white space within a block becomes one
    space. A null or empty page, or one without main text, has an empty text.
    Repeated rows are each extracted; an empty table gives no rows.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html") \
        .mapInArrow(extract, "page_id long, url string, text string")


def run_extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

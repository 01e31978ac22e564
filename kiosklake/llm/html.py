"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element.  Sums of text length over sliding windows of lines surge where the
article starts and dive where it ends; the text between the surge and the dive with the most text is the article.
Parts that never belong to an article (menus, adverts, forms, comments and the like) count as lines without text, unless
they wrap the article or most of its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kiosklake.llm.ship import ship_package
from kiosklake.llm.tokens import text_batches
from kiosklake.sources.tables import Tables

#: Lines summed in a sliding window.
WINDOW = 3

_RAW = "script style noscript template textarea title svg iframe math object".split()
_NOISE = set("nav footer aside form button select menu dialog figcaption".split()) | set(_RAW)
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that name a part outside the article.
_NOISE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted promotion related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<=/)>"
    r"|<(?P<raw>" + "|".join(_RAW) + r")(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: Noise by their tag alone, even if they hold most of the text; a form can wrap a whole page.
_NEVER_TEXT = _NOISE - {"form"}
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def _is_noise(name: str, rest: str, in_article: bool) -> bool:
    if name in _NOISE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") or not rest:
        return False
    words = _NOISE_WORDS - {"header"} if in_article else _NOISE_WORDS
    return any(w in words for label in _LABEL.findall(rest) for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower()))


class _Elements:
    """Where the elements of a page end, and which of them hold its article."""

    def __init__(self, page: str, tags: list[re.Match[str]]) -> None:
        #: Index of the closing tag by that of the opening tag; elements that are never closed are missing.
        self.ends: dict[int, int] = {}
        #: Length of the text before each tag, without that of links.
        self.sizes: list[int] = []
        opened: dict[str, list[int]] = {}
        size, last, in_link = 0, 0, False
        for i, tag in enumerate(tags):
            if not in_link:
                size += len(page[last : tag.start()].strip())
            self.sizes.append(size)
            last = tag.end()
            name = (tag["name"] or "").lower()
            if name == "a":
                in_link = not tag["close"] and "href" in tag["rest"].lower()
            if not name or name in _VOID:
                continue
            if not tag["close"]:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                self.ends[opened[name].pop()] = i
        self.sizes.append(size + len(page[last:].strip()))
        #: The longest article and the longest main element, or the whole page if it has neither.
        self.cores: list[tuple[int, int]] = []
        for name in ("article", "main"):
            found = [(self.sizes[end] - self.sizes[i], -i, end) for i, end in self.ends.items() if tags[i]["name"].lower() == name]
            if found and max(found)[0]:
                self.cores.append((-max(found)[1], max(found)[2]))
        self.cores = self.cores or [(0, len(tags))]

    def hold_article(self, i: int, name: str) -> bool:
        """Whether the element opened by tag ``i`` contains the article or most of its text."""
        end = self.ends[i]
        if name in _NEVER_TEXT:
            return any(i < start and stop < end for start, stop in self.cores)
        return any(2 * (self.sizes[min(end, stop)] - self.sizes[max(i, start)]) > self.sizes[stop] - self.sizes[start] for start, stop in self.cores)


def page_lines(page: str) -> list[str]:
    """Text of each block in page order; outside articles, an empty line for every part that is no article text.

    Around an outermost article or main element, empty lines are as many as a window holds, so that it is told apart from
    its neighbours.  Inside there are none, so that its text stays together.
    """
    lines: list[str] = []
    text: list[str] = []
    articles, last, i = 0, 0, 0

    def end_line(*after: str) -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            lines.append(line)
        text.clear()
        lines.extend(after)

    tags = list(_TOKEN.finditer(page))
    elements = _Elements(page, tags)
    while i < len(tags):
        tag = tags[i]
        text.append(page[last : tag.start()])
        name = (tag["name"] or "").lower()
        if tag["raw"]:
            if tag["raw"].lower() not in ("svg", "math"):
                text.append(" ")
        elif not name:
            pass
        elif i in elements.ends and _is_noise(name, tag["rest"], articles > 0) and not elements.hold_article(i, name):
            end_line(*[""] * (not articles))
            i = elements.ends[i]
        elif name in ("article", "main"):
            before, articles = articles, max(0, articles + (-1 if tag["close"] else 1))
            end_line(*[""] * (WINDOW if before + articles == 1 else 0))
        elif name not in _INLINE:
            end_line()
        elif name == "br":
            text.append(" ")
        last = tags[i].end()
        i += 1
    text.append(page[last:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no text."""
    lines = page_lines(page or "")
    sizes = [len(line) for line in lines] + [0] * WINDOW
    best, start, total = (0, 0, 0), None, 0
    for i in range(len(lines) + 1):
        block = sum(sizes[i : i + WINDOW])
        if start is None and sizes[i]:
            start, total = i, 0  # surge
        if start is not None:
            total += sizes[i]
            if not block:  # dive
                best, start = max(best, (total, -start, i)), None
    return "\n\n".join(line for line in lines[-best[1] : best[2]] if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; a NULL or blank page has an empty text, repeated rows repeat."""
    ship_package(pages.sparkSession)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(Tables(spark, root).read("pages"))

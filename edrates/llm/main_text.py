"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped, each block element gives a line, and parts that never hold
article text (menus, adverts, forms, comments...) give empty lines.  The amount of
text in a window sliding over the lines surges where the article begins and dives
where it ends; the lines in between are the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.llm.tables import read_table

WINDOW_LINES = 3
#: Share of the fullest window that a surge needs on pages without an article element.
SURGE_SHARE = 0.2

_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b"
                  r"(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^>]*>")
_LABELS = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that lay out a page as blocks of text.
_BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
                    "h1 h2 h3 h4 h5 h6 head hr html li main ol p pre section summary table tbody td tfoot th thead tr "
                    "ul nav header footer aside form menu dialog".split())
#: Elements without article text.
_ASIDE = frozenset("nav footer aside form menu dialog button".split())
#: Words in an element's class, id or role that mark it as no article text.
_ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                         "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related "
                         "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements that part the article from the rest of the page; others may stand within it.
_BORDERS = frozenset("nav footer header form".split())
#: Before a word of the list above these tell of the page's layout, as in "no-sidebar".
_LAYOUT_WORDS = frozenset("no not has with without".split())
#: Words that also have another sense, and what follows them if they mean a part of the page.
_SHARE_WORDS = frozenset("share social".split())
_SHARE_PARTS = frozenset("bar bars block box button buttons container icon icons item items link links list media menu nav "
                         "panel section tools widget widgets wrap wrapper".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)


def _is_hidden(attributes: str) -> bool:
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (name == "hidden" or name == "aria-hidden" and value.strip().lower() == "true"
                or name == "style" and _HIDDEN_STYLE.search(value)):
            return True
    return False


def _marks_aside(label: str) -> bool:
    """Whether a class name, id or role stands for a part of the page without article text."""
    words = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", label).lower()) if w]
    if not words or words[0] in _LAYOUT_WORDS:
        return False
    return any(word in _ASIDE_WORDS and (word not in _SHARE_WORDS or after is None or after in _SHARE_PARTS)
               for word, after in zip(words, [*words[1:], None]))


def _labelled_aside(attributes: str) -> bool:
    return any(_marks_aside(label) for found in _LABELS.findall(attributes) for label in "".join(found).split())


def _asides(tags: list[re.Match]) -> dict[int, tuple[int, int]]:
    """Elements without article text: by the number of their first tag, that of the first tag after them and where they end.

    An element that isn't closed ends with the one around it, a paragraph at the next block, and a
    list item at the next item.  What holds the page's first article is not left out for its name.
    """
    ends: dict[int, tuple[int, int]] = {}
    open_end = (len(tags), len(tags[0].string) if tags else 0)
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    labelled: list[int] = []
    article_seen = False

    def close(name: str, at: int, whole: bool) -> None:
        while True:
            last, start = opened.pop()
            count[last] -= 1
            if start in ends:
                ends[start] = (at + 1, tags[at].end()) if whole and last == name else (at, tags[at].start())
                if labelled and labelled[-1] == start:
                    labelled.pop()
            if last == name:
                return

    for at, tag in enumerate(tags):
        closing, name = tag[1], (tag[2] or "").lower()
        if not name or name in _VOID:
            continue
        if closing:
            if count[name]:
                close(name, at, True)
            continue
        if name in _BLOCKS and count["p"]:
            close("p", at, False)
        if name in ("li", "dt", "dd") and opened and opened[-1][0] == name:
            close(name, at, False)
        if name in ("article", "main"):
            if not article_seen and not _labelled_aside(tag[3]):
                article_seen = True
                for start in labelled:
                    del ends[start]
                labelled.clear()
        elif name in _ASIDE or name == "header" and not count["article"] + count["main"] or (
                tag[3] and name not in ("html", "body") and _is_hidden(tag[3])):
            ends[at] = open_end
        elif tag[3] and name not in ("html", "body") and _labelled_aside(tag[3]):
            ends[at] = open_end
            labelled.append(at)
        opened.append((name, at))
        count[name] += 1
    return ends


def text_lines(html: str) -> list[tuple[str, bool]]:
    """A line of text per block element, and whether it lies in an article; empty lines for what parts the page."""
    html = _RAW.sub(" ", html)
    tags = list(_TAG.finditer(html))
    asides = _asides(tags)
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    article, number, at = 0, 0, 0

    def end_line() -> None:
        lines.append((" ".join(unescape("".join(parts)).split()), article > 0))
        parts.clear()

    while number < len(tags):
        tag = tags[number]
        parts.append(html[at:tag.start()])
        closing, name = tag[1], (tag[2] or "").lower()
        if name in _BLOCKS or number in asides:
            end_line()
        elif name == "br":
            parts.append(" ")
        if name in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
        if number in asides:
            if name in _BORDERS:
                lines += [("", False)] * WINDOW_LINES
            number, at = asides[number]
        else:
            at, number = tag.end(), number + 1
    parts.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty for null and for pages without text."""
    lines = text_lines(html or "")
    marked = any(inside and text for text, inside in lines)
    sizes = [len(text) if inside or not marked else 0 for text, inside in lines]
    windows = [sum(sizes[i:i + WINDOW_LINES]) for i in range(len(sizes))]
    surge = 1 if marked else SURGE_SHARE * max(windows, default=0)
    kept, start = [], None
    for i, window in enumerate([*windows, 0]):
        if window and start is None:
            start = i
        elif not window and start is not None:  # a dive: nothing more in the whole window
            if max(windows[start:i]) >= surge:
                kept += [text for (text, _), size in zip(lines[start:i], sizes[start:i]) if size]
            start = None
    return "\n".join(kept)


def extract_text(html: Column) -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([main_text(page.as_py()) for page in column], pa.string())

    return extracted(html)


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = read_table(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

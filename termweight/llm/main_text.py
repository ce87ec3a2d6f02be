"""The main text of web pages, found by how text is spread over their lines.

Each block of a page is a line. Sums of the text lengths over a few lines rise
where the article begins (a surge) and fall where it ends (a dive).
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
# Characters within a window that mark a surge, and in a line that may start or end the text.
SURGE = 200
EDGE = 25

# Elements whose text is never part of an article.
BESIDE_TAGS = set("""
aside button dialog footer form head header iframe menu nav noscript object script select style svg template
textarea
""".split())
# Words in class, id or role that mark an element beside the article.
BESIDE_WORDS = set("""
ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer header masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup
promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())
BLOCK_TAGS = BESIDE_TAGS - {"button", "select", "svg", "object"} | set("""
address article blockquote body caption center dd details dir div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
RAW_TAGS = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID_TAGS = {"hr", "br"}
# Elements that end when another of the listed ones starts within their parent.
ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "p": BLOCK_TAGS}

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)|
    (/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z))""", re.S | re.X)
_MARKS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+")
_STATE = {"has", "with", "no", "is", "without"}


def _is_beside(tag: str, attributes: str) -> bool:
    """Whether an element stands beside the article, by its name or its marks."""
    if tag in BESIDE_TAGS:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for found in _MARKS.finditer(attributes):
        for mark in next(filter(None, found.groups()), "").split():
            words = [w.lower() for w in _NAME.findall(mark)]
            if words and words[0] not in _STATE and not BESIDE_WORDS.isdisjoint(words):
                return True
    return False


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """The blocks of a page: text, characters outside links, whether a heading, whether within an article.

    Elements beside the article leave one empty line. References are decoded, and
    white space is one space.
    """
    lines: list[tuple[str, int, bool, bool]] = []
    pieces: list[str] = []
    stack: list[tuple[str, bool, bool]] = []
    opened: dict[str, int] = {}
    linked = size = position = 0
    in_link = heading = beside = article = False

    def end_line() -> None:
        nonlocal linked, size
        text = " ".join("".join(pieces).split())
        if text:
            lines.append((text, max(len(text) - linked, 0), heading, article))
        pieces.clear()
        linked = 0

    def leave(tag: str) -> None:
        nonlocal beside, article
        while True:
            name, beside, article = stack.pop()
            opened[name] -= 1
            if name == tag:
                return

    while position < len(page):
        found = _TAG.search(page, position)
        end = found.start() if found else len(page)
        if end > position and not beside:
            text = html.unescape(page[position:end])
            pieces.append(text)
            if in_link:
                linked += len(" ".join(text.split()))
        if not found:
            break
        position = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        if tag in BLOCK_TAGS and not beside:
            end_line()
            heading = tag in HEADINGS and not closing
        if closing:
            if opened.get(tag):
                leave(tag)
            continue
        attributes = found[3] or ""
        if tag in RAW_TAGS:
            close = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, position)
            if not beside and tag in BESIDE_TAGS and lines and lines[-1][0]:
                lines.append(("", 0, False, article))
            position = close.start() if close else len(page)
            continue
        while stack and tag in ENDED_BY.get(stack[-1][0], ()):
            leave(stack[-1][0])
        marked = not beside and bool(tag) and not attributes.endswith("/") and _is_beside(tag, attributes)
        if tag in VOID_TAGS or not (tag in BLOCK_TAGS or marked):
            continue
        if marked and tag not in BLOCK_TAGS:
            end_line()
        stack.append((tag, beside, article))
        opened[tag] = opened.get(tag, 0) + 1
        if marked and lines and lines[-1][0]:
            lines.append(("", 0, False, article))
        beside = beside or marked
        article = article or tag in ("article", "main") and not beside
    if not beside:
        end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW_LINES, surge: int = SURGE, edge: int = EDGE) -> str:
    """The article of a page as blocks joined by two line ends (none, or null: empty).

    The text runs from a surge of the summed line lengths to the next dive; of
    several such stretches the one with most text counts. Links don't add to the
    length of a line. Where a page marks its article, only lines within the marks
    have a length. A page with little text is judged by its fullest window.
    """
    lines = page_lines(page or "")
    if any(inside and text for text, _, _, inside in lines):
        lines = [line if line[3] else ("", 0, False, False) for line in lines]
        lines = [line for k, line in enumerate(lines) if line[0] or k and lines[k - 1][0]]
        weights = np.array([size + surge if text else 0 for text, size, _, _ in lines])
    else:
        weights = np.array([size for _, size, _, _ in lines], np.int64)
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(window, np.int64))
    high = sums >= min(surge, int(sums.max()) // 2 + 1)
    # Line k lies between a surge and a dive if one of the windows over it is high.
    inside = np.convolve(high, np.ones(window, np.int64), "valid") > 0
    borders = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, last = max(zip(borders[::2], borders[1::2]), key=lambda span: weights[span[0]:span[1]].sum())
    edge = min(edge, int(weights[first:last].max()))
    ends = [k for k in range(first, last) if weights[k] >= edge or lines[k][2] and weights[k]]
    return "\n\n".join(text for text, _, _, _ in lines[ends[0]:ends[-1] + 1] if text)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Pages with ``text``, their article, and ``n_chars``, its length, instead of ``column``.

    A null or empty page, and one without text outside menus, adverts, forms,
    comments and the like, has an empty text. Pages are read whole, and broken
    markup is read as far as it goes. Other columns pass through, but for ones
    named ``text`` or ``n_chars``. Repeated rows stay.
    """
    def extract(found: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in found], pa.string())

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (column, "text", "n_chars")]
    return (pages.select(*others, F.arrow_udf(extract, "string")(F.col(f"`{column}`")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))

"""Main text of web pages by the distribution of line blocks.

A page's markup is stripped to lines, one for each block of text, in page
order. What can only belong to the frame of a page (menus, headers, footers,
sidebars, notices, adverts, forms, scripts, reader comments) leaves an empty
line where it stood. Words in class, id or role are only a hint: an element
named like a part of the frame stays if it holds most of the page's text or its
marked article. The lengths of the lines in a sliding window are summed up,
links not counted: where the sums surge the article begins, where they dive for good it ends, and
everything between is kept.

Where the page marks its article (``article``, else ``main`` or
``role="main"``), the stretch is looked for in the marked parts that hold text.
Its ends are widened there to short paragraphs next to it; what the page lists
after the article has ended is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.workers import map_batches

WINDOW_LINES = 3
#: A window of this many characters belongs to running text.
SURGE_CHARS = 80
#: So many lines without running text never end an article that goes on after them.
GAP_LINES = 6

# Elements whose content is never main text.
FRAME_TAGS = frozenset("""
    head title script style noscript template iframe object svg math canvas audio video map
    nav header footer aside menu dialog button select textarea input label fieldset
""".split())
# Elements that have no end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others end the line.
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr
""".split())
# Words in class, id or role that hint at a part of the frame.
FRAME_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar
    header masthead footer sidebar aside complementary widget widgets related recommended
    comment comments reply replies respond disqus
    cookie cookies consent notice alert popup modal overlay dialog newsletter subscribe subscription signup login
    search form share sharing social
""".split())

_RAW_TEXT = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in ("script", "style", "textarea", "title", "iframe")}
_TAG_START = re.compile(r"<(?:(?P<comment>!--)|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)|[!?])")
# The end of a tag, or of an attribute's name before a quoted value.
_TAG_STOP = re.compile(r""">|=\s*+(["'])""")
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
# Names of reader comments, unless the last word only tells whether there are any.
_COMMENTS = re.compile(r"(?:comments?|repl(?:y|ies)|respond|disqus)(?![a-z])(?!.*(?:open|closed|on|off|enabled|disabled)$)")
_WORD = re.compile(r"[a-z]+")


class TagReader:
    """Finds tags in a page, each character read once however broken they are."""

    def __init__(self, page: str):
        self.page, self.last_end = page, page.rfind(">")
        self.last_quote = {quote: page.rfind(quote) for quote in "\"'"}

    def next(self, at: int) -> tuple[int, int, re.Match | None]:
        """``(start, end, match of its start)`` of the next tag from ``at``;
        without one, start and end are the page's end."""
        while at < self.last_end:
            start = self.page.find("<", at)
            if start < 0 or start > self.last_end:
                break
            found = _TAG_START.match(self.page, start)
            if found:
                return start, self._end(found.end(), bool(found["name"])), found
            at = start + 1
        return len(self.page), len(self.page), None

    def _end(self, at: int, attributes: bool) -> int:
        while attributes:
            stop = _TAG_STOP.search(self.page, at)
            if stop is None:
                return len(self.page)
            if not stop[1]:
                return stop.end()
            # A quote that nothing closes is an ordinary character.
            at = stop.end()
            if at <= self.last_quote[stop[1]]:
                at = self.page.find(stop[1], at) + 1
        end = self.page.find(">", at)
        return len(self.page) if end < 0 else end + 1


def _attributes(rest: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(rest)} if rest else {}


def _is_frame(name: str, attributes: dict[str, str]) -> bool:
    return (name in FRAME_TAGS or "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or bool(_UNSEEN.search(attributes.get("style", ""))))


def _frame_names(name: str, attributes: dict[str, str]) -> frozenset[str]:
    """The names in class, id and role that hint at a part of the frame, and
    that of a form, which may hold the whole page."""
    if name in ("body", "html", "main"):
        return frozenset()
    tokens = " ".join(attributes.get(a, "") for a in ("class", "id", "role")).lower().split()
    named = {token for token in tokens if any(word in FRAME_NAMES for word in _WORD.findall(token))}
    return frozenset(named | {name} if name == "form" else named)


class Line(NamedTuple):
    """A block of text. ``plain`` counts its characters outside links; ``part``
    numbers the marked article that it is in, ``named`` the innermost element
    named like a part of the frame, both zero outside."""

    text: str
    plain: int
    part: int
    named: int


class Named(NamedTuple):
    """An element named like a part of the frame, the one around it, and
    whether its names are those of reader comments."""

    names: frozenset[str]
    outer: int
    comments: bool = False


class OpenTag(NamedTuple):
    name: str
    frame: bool
    part: int
    link: bool
    named: int
    article: bool = False


def page_lines(page: str) -> tuple[list[Line], list[Named]]:
    """The page's lines, and its elements named like parts of the frame; the
    first of these stands for the page. A piece of the frame gives a line
    without text."""
    lines: list[Line] = []
    elements = [Named(frozenset(), 0)]
    held: list[str] = []
    outside = OpenTag("", False, 0, False, 0)
    open_tags = [outside]
    count: Counter[str] = Counter()
    cleared: set[int] = set()
    within: dict[int, int] = {}  # the part around each marked article
    reader = TagReader(page)
    parts = at = plain = 0

    def hold(text: str) -> None:
        nonlocal plain
        if not open_tags[-1].frame:
            held.append(text)
            plain += 0 if open_tags[-1].link else len(text.strip())

    def end_line() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append(Line(text, min(plain, len(text)), open_tags[-1].part, open_tags[-1].named))
        held.clear()
        plain = 0

    while at < len(page):
        start, end, tag = reader.next(at)
        hold(page[at:start])
        at = end
        if tag is None:
            continue
        if tag["comment"]:
            end = page.find("-->", tag.end())
            at = len(page) if end < 0 else end + 3
        if tag["name"] is None:
            continue
        name = tag["name"].lower()
        if name == "br":
            hold(" ")
        if name not in INLINE_TAGS:
            end_line()
        rest = page[tag.end():end - 1]
        if tag["end"]:
            if count[name]:
                depth = next(d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d].name == name)
                if open_tags[depth - 1].named != open_tags[-1].named:
                    end_line()
                count.subtract(tag.name for tag in open_tags[depth:])
                del open_tags[depth:]
        elif name not in VOID_TAGS and not rest.endswith("/"):
            if name == open_tags[-1].name and name in ("p", "li"):
                count[open_tags.pop().name] -= 1
            _, frame, part, link, named, article = open_tags[-1]
            attributes = _attributes(rest)
            hidden = not frame and _is_frame(name, attributes)
            names = frozenset() if frame or hidden else _frame_names(name, attributes)
            if hidden or names:
                end_line()
                lines.append(Line("", 0, part, named))
            if names:
                elements.append(Named(names, named, any(map(_COMMENTS.match, names))))
                named = len(elements) - 1
            if hidden:
                frame = True
            elif not frame and (name == "article" and not article
                                or not part and (name == "main" or attributes.get("role", "").lower() == "main")):
                parts += 1
                if name == "article":
                    article, within[parts] = True, part
                part = parts
                # Comments around a marked article are no reader comments.
                around = named
                while around and around not in cleared:
                    cleared.add(around)
                    elements[around] = elements[around]._replace(comments=False)
                    around = elements[around].outer
            open_tags.append(OpenTag(name, frame, part, link or name == "a", named, article))
            count[name] += 1
            if name in _RAW_TEXT:
                end = _RAW_TEXT[name].search(page, at)
                at = end.start() if end else len(page)
    end_line()
    return _with_one_mark(lines, within), elements


def _with_one_mark(lines: list[Line], within: dict[int, int]) -> list[Line]:
    """Marked parts do not lie in each other any more: of a main part and the
    articles in it, those with more text stay marked."""
    own, inner = Counter(), Counter()
    for line in lines:
        own[line.part] += line.plain
        inner[within.get(line.part, 0)] += line.plain
    part = {p: 0 if inner[p] >= own[p] > 0 else p for p in own if p not in within}
    part |= {p: p if part.get(outer, 0) == 0 else outer for p, outer in within.items()}
    return [line._replace(part=part[line.part]) for line in lines]


def without_frame(lines: list[Line], elements: list[Named]) -> list[Line]:
    """``lines`` without those of elements that their names and the text
    lengths show to be parts of the frame.

    The element with most text of its own, marked articles first, holds the
    article. It stays with all around it and those of the same names there.
    """
    gone = [False] * len(elements)
    for i, element in enumerate(elements):
        gone[i] = element.comments or gone[element.outer]
    lines = [line for line in lines if not gone[line.named]]
    marked = {line.part: line.named for line in lines if line.part and line.text}
    only_marked = len(marked) == 1 or any(line.part and line.text and not line.named for line in lines)
    own = [0] * len(elements)
    for line in lines:
        if line.part or not only_marked:
            own[line.named] += line.plain
    most = own.index(max(own))
    if not only_marked and own[most] < SURGE_CHARS:
        most = 0
    stays, at = {0}, most
    while at:
        stays.add(at)
        at = elements[at].outer
    for i, element in enumerate(elements):
        if element.names == elements[most].names and element.outer in stays:
            stays.add(i)
    kept = [line for line in lines if line.named in stays]
    if most and sum(line.plain for line in kept if not line.part and not line.named) > own[most]:
        # The mark may be a teaser's: it does not decide against longer text.
        return [line._replace(part=0) for line in kept]
    return kept


class Stretch(NamedTuple):
    """Lines ``first`` to before ``end``, with ``total`` characters."""

    first: int
    end: int
    total: int


def surge_and_dive(lengths: list[int], window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> tuple[int, int]:
    """First and past-the-end line of the stretch with most text.

    A stretch begins with the first line of a window whose sum reaches
    ``surge`` and ends before the next window without any text, unless text
    surges again after a short gap. The more text on both sides, the longer a
    gap may be: a line for each ``surge`` characters, ``GAP_LINES`` at least.
    Without such a window all lines are one stretch.
    """
    found: list[Stretch] = []
    first, total = None, 0
    for i in range(len(lengths) + 1):
        block = sum(lengths[i:i + window])
        if first is None and block >= surge and lengths[i]:
            first, total = i, 0
        if first is None:
            continue
        if block:
            total += lengths[i]
            continue
        last, first = Stretch(first, i, total), None
        while found and last.first - found[-1].end <= max(GAP_LINES, min(found[-1].total, last.total) // surge):
            before = found.pop()
            last = Stretch(before.first, last.end, before.total + last.total)
        found.append(last)
    best = max(found, key=lambda stretch: stretch.total, default=Stretch(0, len(lengths), 0))
    return best.first, best.end


def main_text(page: str | None) -> str:
    """The article's blocks, one to a line; empty if the page has no text."""
    lines = without_frame(*page_lines(page or ""))
    marked = any(line.part and line.text for line in lines)
    if marked:
        lines = [line for line in lines if line.part]
    lengths = [line.plain for line in lines]
    first, end = surge_and_dive(lengths)
    if marked:
        while first and any(lengths[max(0, first - WINDOW_LINES):first]):
            first -= 1
        while any(lengths[end:end + WINDOW_LINES]):
            end += 1
    return "\n".join(line.text for line in lines[first:end] if line.text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    ``n_chars`` counts code points. A null page, and one without main text,
    has an empty text. Repeated rows return once each.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return map_batches(pages.select(F.col(id_col), F.col(url_col), F.col(html_col)), run,
                       f"page_id {kind}, url string, text string, n_chars long")

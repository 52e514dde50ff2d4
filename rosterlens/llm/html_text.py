"""Visible text of web pages, laid out as a reader sees it.

A small tree builder closes the tags that HTML lets authors leave out, so that a paragraph ends where
the next block starts and a table cell where the next cell starts. The tree is then rendered: hidden
elements are skipped, blocks get lines of their own, list items their marks, and the cells of a table
are padded to common column widths. Time and output grow in proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import slices

# A quote opens a value only behind an equals sign; elsewhere it is a character like any other.
_VALUE = r"=[ \t\r\n\f]*+(?:\"[^\"]*+\"|'[^']*+')?+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)(?:((?:[^>=]++|{_VALUE})*+)>|(?P<loose>[^>]*+)>)", re.DOTALL
)
# For the rest of a page in which a quoted value never ends.
_LOOSE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.IGNORECASE)
_BLANKS = re.compile(r"[ \t\r\n\f]+")

# Elements without content, with raw content, never shown, and shown as blocks.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
UNSEEN = frozenset("script style title noscript iframe template head datalist noembed noframes audio video canvas svg object".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table ul caption".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl pre table figure hr".split())
# An opening tag ends these open elements, up to the nearest element that bounds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
}
PARAGRAPH_BOUNDS = frozenset("table td th button caption".split())
# Elements that an opening tag may end, each with a bit that tells whether one is open within its bounds.
_ENDED = [({"p"}, PARAGRAPH_BOUNDS), *(rule for tag, rule in ENDS.items() if tag != "dd")]
_ENDED_BIT = {tag: 1 << n for n, (tags, _) in enumerate(_ENDED) for tag in tags}
_BOUND_BITS = {tag: sum(1 << n for n, (_, bounds) in enumerate(_ENDED) if tag in bounds) for _, bounds in _ENDED for tag in bounds}
WIDEST_COLUMN = 60  # characters that cells are padded to at most; longer ones run over
# The parts of a table, and the elements that each of them stands in.
TABLE_PARTS = {
    **dict.fromkeys(("td", "th"), ("tr", "thead", "tbody", "tfoot", "table")),
    "tr": ("thead", "tbody", "tfoot", "table"),
    **dict.fromkeys(("thead", "tbody", "tfoot", "caption", "colgroup", "col"), ("table",)),
}
# Between these and the cells there is no place for text.
OUTSIDE_CELLS = frozenset("table thead tbody tfoot tr colgroup".split())
# Anything else, and any text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())


class Node:
    __slots__ = ("tag", "hidden", "start", "children", "invisible", "open", "lines")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1, invisible: bool | None = None):
        self.tag, self.hidden, self.start, self.children = tag, hidden, start, []
        self.invisible = invisible  # None: as the element around it
        self.open = 0
        self.lines: list[str] = []


def _element(tag: str, attributes: str) -> Node:
    if not attributes or attributes.isspace():
        return Node(tag, tag in UNSEEN)
    values = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
    style = values.get("style", "")
    hidden = (
        tag in UNSEEN
        or "hidden" in values
        or (tag == "input" and values.get("type", "").lower() == "hidden")
        or bool(_NOT_SHOWN.search(style))
    )
    visibility = _VISIBILITY.findall(style)
    invisible = visibility[-1].lower() != "visible" if visibility else None
    start = values.get("start", "1")
    return Node(tag, hidden, int(start) if start.isascii() and start.isdigit() and len(start) < 10 else 1, invisible)


class _Stack(list):
    """The open elements, with a count by tag so that a search for what is not open ends at once."""

    def __init__(self, root: Node):
        super().__init__([root])
        self.counts = Counter([root.tag])

    def push(self, node: Node) -> None:
        node.open = self[-1].open & ~_BOUND_BITS.get(node.tag, 0) | _ENDED_BIT.get(node.tag, 0)
        self.append(node)
        self.counts[node.tag] += 1

    def cut(self, at: int) -> None:
        for node in self[at:]:
            self.counts[node.tag] -= 1
        del self[at:]

    def close(self, tags: set | frozenset) -> None:
        """Close the innermost open element of ``tags``."""
        at = next((i for i in range(len(self) - 1, 0, -1) if self[i].tag in tags), None)
        if at is not None:
            self.cut(at)


def _close_innermost(stack: _Stack, tag: str) -> None:
    """Follow a closing tag. Inside a table, only ``table`` and ``body`` tags reach elements around it."""
    if not stack.counts[tag]:
        return
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == tag:
            stack.cut(i)
            return
        if stack[i].tag == "table" and tag != "body":
            return


def _add_text(stack: _Stack, text: str) -> None:
    if stack[-1].tag == "head" and not _BLANKS.fullmatch(text):
        stack.cut(len(stack) - 1)
    if stack[-1].invisible:
        return
    _add(stack, html.unescape(text), moved=not _BLANKS.fullmatch(text))


def _add(stack: _Stack, item: Node | str, moved: bool) -> None:
    """Add to the innermost open element; what has no place between the cells of a table goes in front of it."""
    if moved and stack[-1].tag in OUTSIDE_CELLS:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == "table":
                stack[i - 1].children.insert(-1, item)  # an open table is the last child
                return
    stack[-1].children.append(item)


def _open_table_part(stack: _Stack, tag: str) -> None:
    """Close what stands between a part of a table and its place there; a cell without a row gets one."""
    if not any(stack.counts[part] for part in TABLE_PARTS[tag]):  # outside of tables
        if stack.counts[tag]:
            stack.close({tag})
        return
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in TABLE_PARTS[tag]:
            stack.cut(i + 1)
            if tag in ("td", "th") and stack[i].tag != "tr":
                row = Node("tr", invisible=stack[i].invisible)
                stack[i].children.append(row)
                stack.push(row)
            return


def parse(page: str) -> Node:
    """The element tree of a page; unclosed, stray and wrongly nested tags are put right."""
    root = Node("html")
    stack, at, markup = _Stack(root), 0, _MARKUP
    last = page.rfind(">") + 1  # no tag ends behind it
    while match := markup.search(page, at, last):
        if match.start() > at:
            _add_text(stack, page[at : match.start()])
        at = match.end()
        if at == last and match[0].startswith("<!--") and not match[0].endswith("-->"):
            return root  # the rest is a comment
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if tag and attributes is None:
            attributes, markup = match["loose"], _LOOSE
        if not tag or tag == "html":
            continue
        if closing:
            _close_innermost(stack, tag)
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.cut(len(stack) - 1)
        if tag in BLOCKS and stack[-1].open & _ENDED_BIT["p"]:
            stack.close({"p"})
        if tag in ENDS and stack[-1].open & _ENDED_BIT[tag]:
            stack.close(ENDS[tag][0])
        if tag in TABLE_PARTS:
            _open_table_part(stack, tag)
        elif stack[-1].tag in OUTSIDE_CELLS:
            if tag == "form":  # it holds no cells: they stay in their row
                continue
            if tag == "table":
                _close_innermost(stack, tag)
        node = _element(tag, attributes)
        if node.invisible is None:
            node.invisible = stack[-1].invisible
        _add(stack, node, moved=tag not in TABLE_PARTS and not node.hidden)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            content = page[at : end.start() if end else len(page)]
            if not node.hidden and not node.invisible:
                node.children.append(html.unescape(content))
            at = end.end() if end else len(page)
        elif tag not in EMPTY and not attributes.endswith("/"):
            stack.push(node)
    if at < len(page):
        _add_text(stack, page[at:])
    return root


class _Lines:
    """Collects text, joining inline pieces and breaking lines at blocks."""

    def __init__(self) -> None:
        self.lines, self.now, self.gap = [], [], False

    def text(self, piece: str) -> None:
        self.now.append(piece)

    def end_line(self, blank: bool = False, forced: bool = False) -> None:
        line = _BLANKS.sub(" ", "".join(self.now)).strip(" ")
        self.now = []
        if line or forced:
            self._add(line)
        self.gap |= blank

    def raw_lines(self, lines: list[str]) -> None:
        for line in lines:
            self._add(line)

    def _add(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(line)


def _table_rows(node: Node) -> Iterator[Node]:
    waiting = list(reversed(node.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, Node) and not child.hidden:
            if child.tag in ("tr", "caption"):
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                waiting.extend(reversed(child.children))


def _table(node: Node) -> list[str]:
    grid: list[list[str] | str] = []
    for row in _table_rows(node):
        if row.tag == "tr":
            cells = [c for c in row.children if isinstance(c, Node) and not c.hidden and c.tag in ("td", "th")]
            grid.append([" ".join(x for x in _lines(c) if x) for c in cells])
        else:
            grid.append(" ".join(x for x in _lines(row) if x))
    widths: list[int] = []
    for row in grid:
        if isinstance(row, list):
            widths += [0] * (len(row) - len(widths))
            widths[: len(row)] = [max(w, min(len(cell), WIDEST_COLUMN)) for w, cell in zip(widths, row)]
    lines = [
        row if isinstance(row, str) else " | ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in grid
    ]
    return [line for line in lines if line.strip(" |")]


def render(root: Node) -> list[str]:
    """The lines of an element's visible text."""
    tables, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.tag == "table":
            tables.append(node)
        waiting.extend(child for child in node.children if isinstance(child, Node) and not child.hidden)
    for table in reversed(tables):  # inner tables first, so that outer ones find their lines
        table.lines = _table(table)
    return _lines(root)


def _lines(root: Node) -> list[str]:
    out = _Lines()
    # Entries are elements and texts to show, or calls to make once an element's content is done.
    waiting: list = [(child, None, 0) for child in reversed(root.children)]
    while waiting:
        item, marks, indent = waiting.pop()
        if isinstance(item, str):
            out.text(item)
        elif callable(item):
            item()
        elif item.hidden:
            continue
        elif item.tag == "br":
            out.end_line(forced=True)
        elif item.tag == "table":
            out.end_line(blank=True)
            out.raw_lines(item.lines)
            out.end_line(blank=True)
        elif item.tag in ("pre", "textarea"):
            out.end_line(blank=True)
            text = "".join(_all_text(item)).strip("\r\n")
            out.raw_lines(text.splitlines() if text.strip() else [])
            out.end_line(blank=True)
        else:
            block, spaced = item.tag in BLOCKS, item.tag in SPACED and not indent
            if block:
                out.end_line(blank=spaced)
                waiting.append(((lambda s=spaced: out.end_line(blank=s)), None, 0))
            elif item.tag in ("td", "th", "option", "button"):
                out.text(" ")
            inner, depth_now = marks, indent
            if item.tag in ("ul", "ol", "menu", "dir"):
                inner, depth_now = [item.start if item.tag == "ol" else None], indent + 1
            elif item.tag == "li":
                number = marks[0] if marks else None
                if not item.invisible:
                    out.text("- " if number is None else f"{number}. ")
                if number is not None:
                    marks[0] += 1
            waiting.extend((child, inner, depth_now) for child in reversed(item.children))
    out.end_line()
    return out.lines


def _all_text(node: Node) -> Iterator[str]:
    waiting = list(reversed(node.children))
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            yield item
        elif item.tag == "br":
            yield "\n"
        elif not item.hidden:
            waiting.extend(reversed(item.children))


def page_text(page: str) -> str:
    """All visible text of an HTML page."""
    return "\n".join(render(parse(page))).replace("\xa0", " ")


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The visible text of every page: ``id`` and ``text``, one row per input row.

    Null HTML gives null, and a page without visible text an empty text. Broken markup never fails: what
    is no tag is text. Repeated rows give equal results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [None if page is None else page_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")

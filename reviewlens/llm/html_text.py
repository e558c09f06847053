"""Text of web pages as a reader sees them.

A tree builder closes tags that HTML lets authors leave out, and a renderer walks the tree:
invisible parts (scripts, styles, the head, comments, ``hidden``, ``display:none``) are left out,
blocks stand on lines of their own with blank lines between paragraphs, list items get markers,
preformatted text keeps its spacing, and the cells of a table are aligned in columns. A row with
several lines in a cell, as in a page laid out by a table, is written cell by cell instead.

Defined results: tables more than 20 deep in others are written as plain blocks; null or empty HTML gives an empty text; broken markup is rendered as far as it
can be read; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_UNSEEN = {
    "audio", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style",
    "svg", "template", "title", "video",
}
# Blocks, with the blank lines that they ask for before and after themselves.
_BLOCKS = {
    "address": 0, "article": 0, "aside": 0, "blockquote": 1, "body": 0, "dd": 0, "details": 0, "div": 0,
    "dl": 1, "dt": 0, "fieldset": 0, "figcaption": 0, "figure": 1, "footer": 0, "form": 0, "h1": 1,
    "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1, "header": 0, "hr": 0, "html": 0, "li": 0, "main": 0,
    "nav": 0, "ol": 1, "p": 1, "pre": 1, "section": 0, "summary": 0, "table": 1, "ul": 1,
}
# A start tag closes an open element of these kinds, unless a barrier stands between them.
_CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
_HEAD_ONLY = {"base", "head", "html", "link", "meta", "noscript", "script", "style", "template", "title"}
_SCOPES = {"table", "td", "th", "button", "body"}
_IN_TABLE = {"tr", "td", "th", "thead", "tbody", "tfoot"}
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
_DEEPEST_TABLE = 20
_SPACE = re.compile(r"[ \t\n\r\f]+")


class _Node:
    __slots__ = ("attributes", "children", "depth", "parent", "shown", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: _Node | None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.children: list[_Node | str] = []
        self.depth = parent.depth + 1 if parent else 0
        # Unlike display:none, hidden visibility ends where an element inside is visible again.
        own = _VISIBILITY.search(attributes.get("style") or "")
        inherited = parent.shown if parent else True
        self.shown = own[1].lower() not in ("hidden", "collapse") if own and own[1].lower() != "inherit" else inherited

    def content(self) -> list[_Node | str]:
        """The children, without texts that can't be seen."""
        return self.children if self.shown else [c for c in self.children if isinstance(c, _Node)]


class _Tree(HTMLParser):
    """Builds the element tree, adding the end tags that the markup implies.

    Open elements are listed by tag with their depths, so no tag makes it walk all of them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", {}, None)
        self.open: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: set[str]) -> int:
        """Depth of the innermost open element of these tags; 0 if there is none."""
        return max((self.open[t][-1] for t in tags if self.open[t]), default=0)

    def _leave(self, depth: int) -> None:
        """Close the element at this depth and all inside it."""
        while self.at.depth >= depth:
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def _close(self, tags: set[str], barriers: set[str]) -> None:
        """Close the outermost open element of ``tags`` this side of a barrier."""
        barrier = self._innermost(barriers)
        inside = [self.open[t][i] for t in tags if (i := bisect_right(self.open[t], barrier)) < len(self.open[t])]
        if inside:
            self._leave(min(inside))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD_ONLY:
            self._close({"head"}, set())
        if tag in _BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag in _CLOSED_BY:
            self._close(*_CLOSED_BY[tag])
        node = _Node(tag, dict(attrs), self.at)
        self.at.children.append(node)
        if tag not in _VOID:
            self.at = node
            self.open[tag].append(node.depth)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        barriers = set() if tag in _SCOPES else {"table"} if tag in _IN_TABLE else {"td", "th"}
        depth = self._innermost({tag})
        if depth and depth >= self._innermost(barriers):
            self._leave(depth)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._leave(self.at.depth)
        self.at.children.append(data)


class _Page:
    """Lines written so far; spacing is settled when the next visible text comes."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.blank = 0

    def text(self, text: str, keep: bool, margin: str) -> None:
        if keep:
            first, *more = text.replace("\r\n", "\n").split("\n")
            self._add(first, margin)
            for line in more:
                self.end(force=True)
                self._add(line, margin)
            return
        text = _SPACE.sub(" ", text)
        if not self.line.strip() or self.line.endswith(" "):
            text = text.lstrip(" ")
        self._add(text, margin)

    def _add(self, text: str, margin: str) -> None:
        if text:
            if not self.line:
                if self.lines:
                    self.lines += [""] * self.blank
                self.blank = 0
                self.line = margin
            self.line += text

    def end(self, blank: int = 0, force: bool = False) -> None:
        """End the current line, and ask for blank lines before the next."""
        if self.line.strip() or force:
            self.lines.append(self.line.rstrip())
        self.line = ""
        self.blank = max(self.blank, blank)


def _visible(node: _Node) -> bool:
    if node.tag in _UNSEEN or "hidden" in node.attributes:
        return False
    return not _NO_DISPLAY.search(node.attributes.get("style") or "")


def _parts(table: _Node) -> tuple[list[list[_Node]], list[_Node | str]]:
    """The visible cells of each of the table's own rows, and all other visible content, in order.

    Sections and stray wrappers are looked through, between rows and inside them. Cells outside a
    row open one, which goes on until the next row begins.
    """
    rows: list[list[_Node]] = []
    other: list[_Node | str] = []
    implied = False
    holds: set[int] = set()  # nodes with a row or cell of this table somewhere below them
    stack = [c for c in table.children if isinstance(c, _Node)]
    while stack:
        node = stack.pop()
        if node.tag in _IN_TABLE:
            up = node
            while up is not table and id(up) not in holds:
                holds.add(id(up))
                up = up.parent
        if node.tag not in ("table", "td", "th"):
            stack += [c for c in node.children if isinstance(c, _Node)]
    # (node or text, whether it lies in a row)
    walk: list[tuple[_Node | str, bool]] = [(c, False) for c in reversed(table.content())]
    while walk:
        node, inside = walk.pop()
        if isinstance(node, str):
            other.append(node)
        elif not _visible(node):
            continue
        elif node.tag in ("td", "th"):
            if not inside and not implied:
                rows.append([])
                implied = True
            rows[-1].append(node)
        elif id(node) in holds:
            if node.tag in _IN_TABLE:
                implied = False
            if node.tag == "tr":
                rows.append([])
            walk += [(c, inside or node.tag == "tr") for c in reversed(node.content())]
        else:
            other.append(node)
    return rows, other


def _span(cell: _Node, name: str, most: int) -> int:
    value = cell.attributes.get(name) or "1"
    return min(int(value[:6]), most) if value.isascii() and value.isdigit() else 1


def _table_lines(table_rows: list[list[_Node]], tables: int) -> list[str]:
    rows: list[list[str]] = []
    taken: list[int] = []  # for each column, rows that a cell from above still covers
    for row in table_rows:
        cells: list[str] = []
        for cell in row:
            while len(cells) < len(taken) and taken[len(cells)]:
                cells.append("")
            columns = max(1, _span(cell, "colspan", 100))
            taken += [0] * (len(cells) + columns - len(taken))
            # A span of 0 reaches to the end of the table.
            taken[len(cells) : len(cells) + columns] = [_span(cell, "rowspan", 65534) or 65534] * columns
            cells += [_render(cell, tables + 1), *[""] * (columns - 1)]
        taken = [max(0, n - 1) for n in taken]
        if any(cells):
            rows.append(cells)
    aligned = [r for r in rows if not any("\n" in c for c in r)]
    widths = [max(len(r[i]) for r in aligned if i < len(r)) for i in range(max(map(len, aligned), default=0))]
    lines = []
    for row in rows:
        if any("\n" in c for c in row):
            lines += [line for cell in row if cell for line in cell.split("\n")]
        else:
            lines.append("  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip())
    return lines


def _render(top: _Node, tables: int = 0) -> str:
    """Walk a subtree with a stack of its own, so that deep nesting can't exhaust Python's.

    ``tables`` counts those around it.
    """
    page = _Page()
    # (node or text or closing action or a table's rows, margin, preformatted)
    stack: list[tuple] = [(child, "", False) for child in reversed(top.content())]
    numbers: dict[int, int] = {}
    while stack:
        node, margin, keep = stack.pop()
        if isinstance(node, int):
            page.end(node)
        elif isinstance(node, list):
            page.end()
            for line in _table_lines(node, tables):
                page.text(line, True, margin)
                page.end(force=True)
            page.end(1)
        elif isinstance(node, str):
            page.text(node, keep, margin)
        elif not _visible(node):
            continue
        elif node.tag == "br":
            page.end(force=True)
        elif node.tag == "img":
            page.text((node.attributes.get("alt") or "") if node.shown else "", keep, margin)
        elif node.tag == "table" and tables < _DEEPEST_TABLE:
            page.end(1)
            # Captions, and all content that stands in the table outside its cells, come first.
            rows, other = _parts(node)
            stack.append((rows, margin, keep))
            for part in other:
                if isinstance(part, _Node) and part.tag == "caption":
                    page.text(" ".join(_render(part, tables + 1).split()), True, margin)
                    page.end()
            stack += [(p, margin, False) for p in reversed(other) if isinstance(p, str) or p.tag != "caption"]
        else:
            blank = 0 if tables >= _DEEPEST_TABLE and node.tag in _IN_TABLE else _BLOCKS.get(node.tag)
            if blank is not None:
                nested = node.tag in ("ul", "ol") and margin
                page.end(0 if nested else blank)
                stack.append((0 if nested else blank, margin, keep))
            if node.tag == "li" and node.shown:
                parent = node.parent
                number = numbers[id(parent)] = numbers.get(id(parent), 0) + 1
                mark = f"{number}. " if parent is not None and parent.tag == "ol" else "- "
                page.text(margin + mark, True, "")
                margin += " " * len(mark)
            keep = keep or node.tag in ("pre", "textarea")
            stack += [(child, margin, keep) for child in reversed(node.content())]
    page.end()
    return "\n".join(page.lines).strip("\n")


def render_html(html: str | None) -> str:
    """All visible text of one page, laid out."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return _render(tree.root)


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the pages' visible text as ``name`` (an equally named column is replaced)."""

    @F.pandas_udf("string")
    def render(column: pd.Series) -> pd.Series:
        return column.map(render_html, na_action=None)

    return pages.withColumn(name, render(F.col(html)))

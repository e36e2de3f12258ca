"""Render web pages as plain text, preserving their layout.

All visible text is emitted, with no boilerplate removal. Blocks get their own lines, paragraphs
are separated by a blank line, list items get markers, and table cells are aligned. Rendering is
map-side, so it requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraselight.llm.documents import text_or_empty
from phraselight.llm.html_tree import (
    CELLS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    PREFORMATTED,
    Element,
    parse,
)
from phraselight.operators.partitioning import spread

_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INDENTS = {"blockquote": "> ", "dd": "  "}
_CELL_SEPARATOR = " | "

# Cells wider than the padding limit overflow their column. A table over the column or cell line
# limit is treated as a layout table, and its cells are stacked vertically.
_MOST_PADDING = 80
_MOST_COLUMNS = 64
_MOST_CELL_LINES = 20


def extract_text(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html"
) -> DataFrame:
    """Return `page_id`, a nullable `title` and the visible `text` for each row, keeping duplicates.

    Pages are never truncated, and malformed markup is repaired much as a browser would repair it.
    A null or empty page has the text ''. The output excludes scripts, styles, templates, comments,
    fallback content, closed dialogs, and anything hidden by a `hidden` attribute, an inline style
    or the page's own `StyleSheet`. Linked style sheets are not fetched.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        rendered = [render_page(html.as_py()) for html in batch]
        return pa.array(
            rendered, pa.struct({"title": pa.string(), "text": pa.string()})
        )

    render_udf = F.arrow_udf(render_batch, "title string, text string")
    sources = spread(
        pages.select(id_column, text_or_empty(html_column)).toDF("page_id", "html")
    )
    return sources.select("page_id", render_udf("html").alias("page")).select(
        "page_id", "page.*"
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, title = parse(html)
    return title and _collapse_whitespace(title), "\n".join(_lines(root.children))


class _BlockLayout:
    """Accumulates the rendered lines of a block as its content is laid out."""

    def __init__(self, is_verbatim: bool, in_item: bool):
        self._is_verbatim = is_verbatim
        self._in_item = in_item
        self._lines: list[str] = []
        self._run: list[str] = []
        self._wants_blank = False
        self._next_number: int | None = None

    def add(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._run.append(node)
            elif node.tag == "br":
                self._break_line()
            elif node.is_block or node.tag == "table":
                is_sublist = self._in_item and node.tag in LISTS
                is_spaced = node.tag in SPACED_BLOCKS and not is_sublist
                self._end_line(is_spaced)
                self._add_block(node)
                self._end_line(is_spaced)
            elif node.tag == "li":
                self.add([" ", *node.children, " "])
            else:
                self.add(node.children)

    def finish(self) -> list[str]:
        self._end_line()
        return self._lines

    def _add_block(self, block: Element) -> None:
        if block.tag == "table":
            self._append(_render_table(block))
        elif block.tag in PREFORMATTED:
            self._append(_lines(block.children, is_verbatim=True))
        elif block.tag in LISTS:
            outer_number = self._next_number
            self._next_number = (
                _parse_int_attribute(block, "start", 1) if block.tag == "ol" else None
            )
            self.add(block.children)
            self._next_number = outer_number
        elif block.tag == "li":
            marker = self._marker(block)
            lines = _lines(block.children, self._is_verbatim, in_item=True)
            self._append(_indent_lines(lines, marker, " " * len(marker)))
        elif indent := _INDENTS.get(block.tag):
            self._append(
                _indent_lines(_lines(block.children, self._is_verbatim), indent, indent)
            )
        else:
            self.add(block.children)

    def _marker(self, item: Element) -> str:
        if self._next_number is None:
            return "- "
        number = _parse_int_attribute(item, "value", self._next_number)
        self._next_number = number + 1
        return f"{number}. "

    def _break_line(self) -> None:
        if self._is_verbatim:
            self._run.append("\n")
        else:
            self._end_line(then_blank=not _collapse_whitespace("".join(self._run)))

    def _end_line(self, then_blank: bool = False) -> None:
        if self._run:
            text, self._run = "".join(self._run), []
            text = text.strip("\n") if self._is_verbatim else _collapse_whitespace(text)
            if text.strip():
                self._append(text.split("\n"))
        self._wants_blank |= then_blank

    def _append(self, lines: list[str]) -> None:
        if lines:
            if self._wants_blank and self._lines:
                self._lines.append("")
            self._wants_blank = False
            self._lines += lines


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _lines(
    nodes: Iterable[Element | str], is_verbatim: bool = False, in_item: bool = False
) -> list[str]:
    layout = _BlockLayout(is_verbatim, in_item)
    layout.add(nodes)
    return layout.finish()


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other non-cell content, followed by the rows."""
    non_cell_nodes: list[Element | str] = []
    rows = [
        row
        for row in _place_cells(_rows(table, non_cell_nodes))
        if any(c.lines for c in row)
    ]
    cells = [cell for row in rows for cell in row]
    lines = _lines(non_cell_nodes)
    if any(c.column >= _MOST_COLUMNS or len(c.lines) > _MOST_CELL_LINES for c in cells):
        return lines + [line for cell in cells for line in cell.lines]

    gap = len(_CELL_SEPARATOR)
    widths = [0] * (2 * _MOST_COLUMNS)
    for column, span, content in sorted(cells, key=lambda cell: cell.span):
        required_width = (
            min(max(map(_display_width, content), default=0), _MOST_PADDING) + gap
        )
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    offsets = list(accumulate(widths, initial=0))
    for row in rows:
        for line_index in range(max(len(cell.lines) for cell in row)):
            line = ""
            for column, _, content in row:
                if column:
                    line += (
                        " " * (offsets[column] - gap - _display_width(line))
                        + _CELL_SEPARATOR
                    )
                line += "".join(content[line_index : line_index + 1])
            lines.append(line.rstrip(" "))
    return lines


def _rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield the cells of each row, appending any other content to `non_cell_nodes`."""
    cells = []
    for child in parent.children:
        tag = None if isinstance(child, str) else child.tag
        if tag == "tr" or tag in ROW_GROUPS:
            yield from _rows(child, non_cell_nodes)
        else:
            (cells if tag in CELLS else non_cell_nodes).append(child)
    if cells or parent.tag == "tr":
        yield cells


def _place_cells(rows: Iterable[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    rowspan_ends: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        placed_cells, column = [], 0
        for cell in row:
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            span = min(max(_parse_int_attribute(cell, "colspan", 1), 1), _MOST_COLUMNS)
            columns = range(column, min(column + span, _MOST_COLUMNS))
            rowspan_ends |= dict.fromkeys(
                columns, row_index + _parse_int_attribute(cell, "rowspan", 1)
            )
            placed_cells.append(_Cell(column, span, _lines(cell.children)))
            column += span
        yield placed_cells


def _indent_lines(
    lines: list[str], initial_indent: str, subsequent_indent: str
) -> list[str]:
    return [
        ((subsequent_indent if i else initial_indent) + line).rstrip(" ")
        for i, line in enumerate(lines)
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _collapse_whitespace(text: str) -> str:
    return _SPACES.sub(" ", text).strip(" ")


def _display_width(line: str) -> int:
    """Return the number of columns the line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        2 if east_asian_width(char) in "WF" else not combining(char) for char in line
    )

"""The visible text of web pages, laid out as a browser would show it.

A small tree builder closes elements whose end tags are implied, visibility rules drop what a
browser hides, and the renderer keeps the spacing of blocks, list marks and aligned table cells.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
NEVER_SHOWN = {"head", "script", "style", "title", "noscript", "iframe", "template", "datalist", "object", "svg", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "ul", "ol", "dl", "figure", "hr"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
                   "footer", "form", "header", "html", "legend", "li", "main", "nav", "section", "summary", "caption"}
#: An opening tag ends these open elements, looked for up to the nearest of the elements named after them.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "caption"}, {"table"}),
    "thead": ({"caption", "tbody"}, {"table"}), "option": ({"option"}, {"select"}),
}
#: Any other tag, and any text, ends an open head.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
DEEPEST = 200  # deeper elements become siblings, as browsers do from some depth on
WIDEST_CELL = 60  # wider cells don't widen their column


def _attributes(text: str) -> dict[str, str]:
    """Values by name, in lower case; of repeated names the first counts."""
    return {name.lower(): html.unescape(value.strip("\"'")) for name, value in reversed(_ATTRIBUTE.findall(text))}


def _hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("type", "").lower() == "hidden"
            or _HIDING_STYLE.search(attributes.get("style", "")) is not None)


class Node:
    __slots__ = ("children", "folded", "shown", "tag")

    def __init__(self, tag: str, shown: bool = True, folded: bool = False):
        self.tag, self.shown, self.folded, self.children = tag, shown, folded, []


def parse_tree(page: str) -> Node:
    """Build the page's tree. Unclosed and stray tags never fail; what is no markup is text."""
    stack = [Node("html")]

    def end(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    def add_text(text: str) -> None:
        if stack[-1].tag == "head" and text.strip():
            stack.pop()
        stack[-1].children.append(html.unescape(text))

    at = 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            add_text(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            end({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in BLOCKS:
            end({"p"}, {"table", "td", "th", "li", "div", "button"})
        if tag in IMPLIED_ENDS:
            end(*IMPLIED_ENDS[tag])
        attributes = _attributes(found[3])
        node = Node(tag, tag not in NEVER_SHOWN and not _hidden(attributes), tag == "details" and "open" not in attributes)
        stack[-1].children.append(node)
        if tag == "pre" and page.startswith("\n", at):
            at += 1
        if tag in RAW:
            close = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
            node.children.append(html.unescape(page[at:close.start() if close else len(page)]))
            at = close.end() if close else len(page)
        elif tag not in VOID and not found[3].endswith("/") and len(stack) < DEEPEST:
            stack.append(node)
    add_text(page[at:])
    return stack[0]


class _Lines:
    """Lines of text; white space collapses across inline elements."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def add(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.end(always=True)
                self.line.append(line)
            return
        words = text.split()
        if words:
            spaced = self.line and (self.gap or text[0].isspace())
            self.line.append((" " if spaced else "") + " ".join(words))
            self.gap = text[-1].isspace()
        elif text:
            self.gap = True

    def end(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append("".join(self.line).rstrip())
            self.line, self.gap = [], False

    def space(self) -> None:
        self.end()
        if self.lines and self.lines[-1]:
            self.lines.append("")


def _table(node: Node) -> list[str]:
    """Rows of cells in aligned columns, tab stops at the widest cell; inner blocks of a cell join to one line.

    As in browsers, cells count wherever they stand in the table, and what is in no cell comes before the table.
    """
    rows, captions, stray = [], [], Node("div")

    def sort_out(parent: Node, outside: Node, row: list[str] | None) -> list[str] | None:
        for child in parent.children:
            if isinstance(child, str):
                outside.children.append(child)
            elif not child.shown:
                continue
            elif child.tag in ("td", "th"):
                if row is None:
                    rows.append(row := [])
                row.append(" ".join(filter(None, render(child))))
            elif child.tag in ("tr", "thead", "tbody", "tfoot"):
                if child.tag == "tr":
                    rows.append([])
                sort_out(child, outside, rows[-1] if child.tag == "tr" else None)
                row = None
            elif child.tag == "caption":
                captions.extend(render(child))
            elif child.tag == "table":
                outside.children.append(child)
            else:
                outside.children.append(Node(child.tag, folded=child.folded))
                row = sort_out(child, outside.children[-1], row)
        return row

    sort_out(node, stray, None)
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            if len(cell) <= WIDEST_CELL:
                widths[i] = max(widths[i], len(cell))
    return render(stray) + captions + ["  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip() for row in rows if any(row)]


def _render(node: Node, out: _Lines, keep: bool) -> None:
    number = 0
    for child in node.children:
        if isinstance(child, str):
            if not node.folded:
                out.add(child, keep)
            continue
        tag = child.tag
        if not child.shown or node.folded and tag != "summary":
            continue
        if tag == "br":
            out.end(always=True)
        elif tag in ("table", "li"):
            if tag == "li":
                number += 1
                mark = f"{number}. " if node.tag == "ol" else "- "
                inner = [line for line in render(child) if line]
                lines = [(" " * len(mark) if i else mark) + line for i, line in enumerate(inner)]
                out.end()
            else:
                lines = _table(child)
                out.space()
            out.lines += lines
            if tag == "table":
                out.space()
        elif tag in BLOCKS:
            around = out.space if tag in SPACED and not (tag in ("ul", "ol") and node.tag == "li") else out.end
            around()
            _render(child, out, keep or tag == "pre")
            around()
        else:
            _render(child, out, keep)


def render(node: Node) -> list[str]:
    out = _Lines()
    _render(node, out, node.tag == "pre")
    out.end()
    while out.lines and not out.lines[-1]:
        out.lines.pop()
    return out.lines


def visible_text(page: str | None) -> str:
    return "\n".join(render(parse_tree(page))).strip("\n") if page else ""


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Replace the column of HTML by ``out``, its visible text; null and empty pages give an empty text.

    Other columns stay, except for one that is named ``out`` already.
    """
    others = [c for c in pages.columns if c not in (html_col, out)]
    place = len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(page.as_py()) for page in batch.column(place)], pa.string())
            yield pa.record_batch([*batch.columns[:place], texts], [*others, out])

    rows = pages.select(*others, F.col(html_col).cast("string").alias("page"))
    return rows.mapInArrow(run, T.StructType([*rows.schema[:place], T.StructField(out, T.StringType())]))

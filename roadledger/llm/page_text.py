"""The visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, unused

# Elements without content or end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never shown.
UNSEEN = set(
    "script style template noscript title head datalist iframe object audio video canvas "
    "desc metadata defs symbol annotation annotation-xml".split()
)
# Elements that begin and end a line, and those also set off by a blank line.
BLOCKS = set(
    "address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup html legend li main menu nav ol optgroup option search section select summary table tr ul "
    "p h1 h2 h3 h4 h5 h6 blockquote pre hr caption text".split()  # text: a line of a drawing
)
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol menu dl table blockquote pre hr figure".split())
# A start tag ends these open elements first, unless one of the enclosing ones is nearer.
_SECTIONS = {"thead", "tbody", "tfoot", "caption", "colgroup"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"} | _SECTIONS - {"thead", "tbody", "tfoot"}, {"table"}),
    **dict.fromkeys(_SECTIONS, (_SECTIONS, {"table"})),
    "body": ({"head"}, set()),
}
# An end tag does not reach beyond the cell or table it stands in.
WALLS = {"td", "th", "table"}
GONE = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
#: Unlike what is gone, an invisible element keeps its place and can hold visible ones.
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: Wider cells do not widen their column; what stands to their right begins a line below.
COLUMN = 200


def _width(text: str) -> int:
    """Columns that a text takes on a character grid."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class _Column:
    """Lines of text with collapsed white space, blank lines between paragraphs and indented list items."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.blank = False
        self.marks: list[str] = []  # one per open list item; its mark until the first line is out

    def words(self, text: str) -> None:
        parts = text.split()
        if self.line and (self.space or (text and text[0].isspace())) and parts:
            self.line.append(" ")
        if parts:
            self.line.append(" ".join(parts))
        self.space = bool(text) and text[-1].isspace() if parts else self.space or bool(text)

    def end_line(self, keep: bool = False) -> None:
        text = "".join(self.line)
        if text or keep:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.lines.append(("".join(self.marks) + text).rstrip())
            self.marks = [" " * len(m) for m in self.marks]
        self.line, self.space = [], False


class _Page(HTMLParser):
    """Opens and closes elements as a browser would and writes what is visible."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it removes its content, visibility around it
        self.count: Counter[str] = Counter()  # open elements by tag
        self.gone = self.verbatim = 0
        self.visible = True
        self.columns = [_Column()]
        self.tables: list[list[list[str]]] = []
        self.cells: list[int] = []  # place of each open cell in its row
        self.lists: list[int | None] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and tag not in {"html", "body", "option"}:
            self._end({"p"}, WALLS | {"button", "svg"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        values = dict(attrs)
        if tag in VOID:
            if not self.gone and self.visible and tag in {"br", "hr"}:
                self.columns[-1].end_line(keep=tag == "br")
                self.columns[-1].blank |= tag == "hr"
            return
        if tag in {"td", "th"} and not self._inside("tr"):
            self.handle_starttag("tr", [])
        if tag == "tr" and not self._inside("table"):
            self.handle_starttag("table", [])
        style = values.get("style") or ""
        gone = tag in UNSEEN or "hidden" in values or bool(GONE.search(style))
        self.open.append((tag, gone, self.visible))
        self.count[tag] += 1
        self.gone += gone
        if stated := VISIBILITY.findall(style):
            self.visible = stated[-1].lower() == "visible"
        self._enter(tag, values)

    def _enter(self, tag: str, values: dict[str, str | None]) -> None:
        column = self.columns[-1]
        if tag in BLOCKS and not self.gone:
            column.end_line()
            column.blank |= tag in SPACED and not self.lists
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in {"td", "th"}:
            self.columns.append(_Column())
            span = values.get("colspan") or "1"
            self.cells.append(len(self.tables[-1][-1]))
            self.tables[-1][-1] += [""] * (max(1, min(int(span[:4]), 100)) if span.isascii() and span.isdigit() else 1)
        elif tag in {"ul", "ol", "menu"}:
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            column.marks.append(f"{self.lists[-1]}. " if self.lists and self.lists[-1] else "- ")
        elif tag == "pre":
            self.verbatim += 1

    def _inside(self, tag: str) -> bool:
        """Whether ``tag`` is open in the innermost table or cell."""
        inner = next((t for t, *_ in reversed(self.open) if t in {tag, "td", "th", "table"}), "") if self.count[tag] else ""
        return inner == tag

    def _end(self, tags: set[str], walls: set[str]) -> None:
        """Close the nearest open element of ``tags`` and all inside it, if no wall is nearer."""
        if not any(self.count[t] for t in tags):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                while len(self.open) > depth:
                    self._leave(*self.open.pop())
                return
            if self.open[depth][0] in walls:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        else:
            self._end({tag}, set() if tag in {"table", "body", "html"} else {"table"} if tag in WALLS | {"tr"} | _SECTIONS else WALLS)

    def _leave(self, tag: str, gone: bool, visible: bool) -> None:
        seen = not self.gone
        self.gone -= gone
        self.visible = visible
        self.count[tag] -= 1
        if tag in {"td", "th"}:
            cell = self.columns.pop()
            cell.end_line()
            self.tables[-1][-1][self.cells.pop()] = "\n".join(cell.lines)
        elif tag == "table":
            rows = self.tables.pop()
            if seen:
                self._lay_out(rows)
        elif tag == "li":
            self.columns[-1].end_line()
            if self.columns[-1].marks:
                self.columns[-1].marks.pop()
        elif tag in {"ul", "ol", "menu"}:
            self.lists.pop()
        elif tag == "pre":
            self.verbatim -= 1
        if tag in BLOCKS and seen:
            self.columns[-1].end_line()
            self.columns[-1].blank |= tag in SPACED and not self.lists

    def _lay_out(self, rows: list[list[str]]) -> None:
        """Write a table's rows with aligned columns; cells of several lines continue below."""
        grid = [[cell.split("\n") for cell in row] for row in rows if any(row)]
        widths: dict[int, int] = {}
        for row in grid:
            for i, cell in enumerate(row):
                widths[i] = max(widths.get(i, 0), *(w for w in (*map(_width, cell), 0) if w <= COLUMN))
        column = self.columns[-1]
        for row in grid:
            for i, cell in enumerate(row[:-1]):
                for line, text in enumerate(cell):
                    if _width(text) > widths[i]:
                        for later in row[i + 1 :]:
                            later.insert(line, "")
            for line in range(max(map(len, row))):
                texts = [cell[line] if line < len(cell) else "" for cell in row]
                padded = "  ".join(t + " " * max(0, widths[i] - _width(t)) for i, t in enumerate(texts))
                column.line = [padded.rstrip()]
                column.end_line(keep=True)

    def handle_data(self, data: str) -> None:
        if self.gone or not self.visible:
            return
        if not self.verbatim:
            self.columns[-1].words(data)
            return
        first, *rest = data.split("\n")
        self.columns[-1].line.append(first)
        for line in rest:
            self.columns[-1].end_line(keep=bool(self.columns[-1].lines))
            self.columns[-1].line.append(line)

    def text(self, html: str) -> str:
        self.feed(html)
        self.close()
        while self.open:
            self._leave(*self.open.pop())
        self.columns[-1].end_line()
        return "\n".join(self.columns[-1].lines).strip("\n")


def page_text(html: str | None) -> str | None:
    """The text that a page shows.

    Blocks stand on lines of their own, with a blank line around paragraphs,
    headings, lists and tables. List items carry a dash or their number and are
    indented by depth. Table cells are padded so that columns align. Scripts,
    styles, the page's head and elements hidden by attribute or inline style
    show nothing, except for what is made visible again inside an invisible element.
    Formulas and the text of drawings are shown. Missing end tags are implied as in
    browsers.
    """
    return None if html is None else _Page().text(html)


def with_page_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible text of ``html`` in ``text``; a missing page has none.

    The column gets a trailing underscore if ``pages`` has one of that name.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(page_text, na_action="ignore").astype(object)

    return pages.withColumn(unused(pages, "text"), text("html"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page of the corpus."""
    return with_page_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")

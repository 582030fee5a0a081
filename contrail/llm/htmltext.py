"""The visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = set("head script style template noscript title iframe noembed noframes datalist audio video canvas object select".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
PARAGRAPH = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCK = PARAGRAPH | set(
    "address article aside body details dialog dd div dt fieldset figcaption footer form header hgroup html legend li main menu nav"
    " search section summary".split()
)
TABLE = set("td th tr thead tbody tfoot caption".split())
# What a start tag ends if it is open, and the elements beyond which it does not look.
ENDS = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, {"dl"}),
    "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    **{name: ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for name in ("thead", "tbody", "tfoot")},
}
CLOSES_PARAGRAPH = BLOCK - {"html", "body", "li", "dt", "dd"}
WIDEST = 40  # columns are padded up to this many characters
SPREAD = 20  # places that a table may take up for each cell or line that fills one
BREAK = -1  # a line break among the parts of an element


class Open:
    """An open element; `parts` holds texts, line breaks, gaps (least number of line ends) and finished lines.

    What is `gone` takes no space, with all inside it. What is `unseen` keeps
    its space, and elements inside it may show again.
    """

    __slots__ = ("cells", "down", "gone", "number", "parts", "pre", "rows", "span", "tag", "unseen")

    def __init__(self, tag: str, parent: Open | None, parts: list | None = None):
        self.tag, self.pre = tag, bool(parent and parent.pre)
        self.gone, self.unseen = bool(parent and parent.gone), bool(parent and parent.unseen)
        self.parts = parts if parts is not None else parent.parts if parent else []
        self.cells = self.rows = self.number = None
        self.span = self.down = 1

    @property
    def hidden(self) -> bool:
        return self.gone or self.unseen


def own_lines(text: str) -> list[str]:
    """Lines of preformatted text between two blocks, whose line ends next to the blocks make no lines of their own."""
    lines = (text if text.strip() else "\n" * text.count("\n")).split("\n")
    return lines[not lines[0] : len(lines) - (not lines[-1])]


def laid_out(parts: list, pre: bool = False) -> list[str]:
    """Lines of text: white space collapsed unless `pre`, gaps merged, finished lines kept."""
    lines, words, gap = [], [], 0

    def end_line() -> bool:
        nonlocal gap
        text = "".join(words)
        words.clear()
        ended = own_lines(text) if pre else [line] if (line := SPACE.sub(" ", text).strip(" ")) else []
        if ended:
            lines.extend([""] * (gap - 1 if lines else 0))
            lines.extend(ended)
            gap = 0
        return bool(ended)

    for part in parts:
        if isinstance(part, str):
            words.append(part)
        else:
            ended = end_line()
            if part == BREAK:
                gap = 1 if ended else gap + 1
            elif isinstance(part, int):
                gap = max(gap, part)
            elif part:
                lines.extend([""] * (gap - 1 if lines else 0))
                lines.extend(part)
                gap = 1
    end_line()
    while pre and lines and not lines[-1]:
        lines.pop()
    return lines[next((k for k, line in enumerate(lines) if line), 0) :] if pre else lines


def in_columns(rows: list[list[Open]]) -> list[list[list[str]]]:
    """The lines of each cell in its column; places that a wide or tall cell also covers are empty.

    Spans end early where they would cover over 20 places for each cell of the
    table, so that no short page grows into a huge text.
    """
    placed, covered = [], {}  # column: rows that a cell above still covers
    spare = 1000 + SPREAD * sum(map(len, rows))
    for row in rows:
        spare -= len(covered)
        if spare < 0:
            covered = {}
        line, still = [], {k: left - 1 for k, left in covered.items() if left > 1}
        for cell in row:
            while len(line) in covered:
                line.append([])
            wider = min(cell.span - 1, max(0, spare))
            spare -= wider
            if cell.down > 1:
                still |= dict.fromkeys(range(len(line), len(line) + 1 + wider), cell.down - 1)
            line += [laid_out(cell.parts, cell.pre)] + [[]] * wider
        placed.append(line)
        covered = still
    return placed


def aligned(rows: list[list[Open]]) -> list[str]:
    """Table rows as lines with a bar between padded cells, whose own lines stand side by side.

    Where one tall cell stands among very many, the row's cells follow one another instead.
    """
    placed = in_columns(rows)
    widths: list[int] = []
    for row in placed:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row):
            widths[k] = max([widths[k], *(min(WIDEST, len(line)) for line in cell)])
    lines = []
    for row in placed:
        if len(row) * max(map(len, row)) > SPREAD * sum(max(1, len(cell)) for cell in row):
            lines += [line for cell in row for line in cell]
            continue
        for across in zip_longest(*(cell or [""] for cell in row), fillvalue=""):
            lines.append(" | ".join(part.ljust(width) for part, width in zip(across, widths, strict=False)).rstrip() if any(across) else "")
    return lines


def whole_number(text: str | None, otherwise: int) -> int:
    """The number that an attribute begins with."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return int(found[1]) if found else otherwise


def style_of(given: dict[str, str]) -> dict[str, str]:
    """Properties of a style attribute; the last of a name counts."""
    pairs = (part.partition(":") for part in given.get("style", "").lower().split(";"))
    return {name.strip(): value.replace("!important", "").strip() for name, _, value in pairs}


class Page:
    """Builds the tree of open elements and lays out each as it ends."""

    def __init__(self) -> None:
        self.stack = [Open("", None)]
        self.open: Counter[str] = Counter()

    def close(self) -> None:
        node = self.stack.pop()
        self.open[node.tag] -= 1
        parent = self.stack[-1]
        if node.gone:
            return
        if node.tag == "li":
            lines = laid_out(node.parts, node.pre)
            mark = "" if node.unseen else "- " if node.number is None else f"{node.number}. "
            if lines:
                parent.parts += [1, [mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])], 1]
        elif node.tag in ("td", "th"):
            row = next((x for x in reversed(self.stack) if x.cells is not None or x.tag == "table"), None)
            if row is None:
                parent.parts += [1, laid_out(node.parts, node.pre), 1]
            else:
                if row.cells is None:
                    row.cells = []
                row.cells.append(node)
        elif node.tag in ("tr", "table"):
            table = node if node.tag == "table" else next((x for x in reversed(self.stack) if x.tag == "table"), None)
            if table is not None and node.cells:
                table.rows.append(node.cells)
            elif node.cells:
                parent.parts += [1, aligned([node.cells]), 1]
            if node.tag == "table":
                parent.parts += [2, laid_out(node.parts), 1, aligned(node.rows), 2]
        elif node.tag == "pre":
            parent.parts += [2, laid_out(node.parts, pre=True), 2]
        elif node.tag in BLOCK:
            parent.parts.append(2 if node.tag in PARAGRAPH else 1)

    def close_through(self, names: set[str], until: set[str]) -> None:
        """End the outermost open element of `names` above the nearest of `until`, and all inside it."""
        if not any(self.open[name] for name in names):
            return
        depth = None
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].tag in until:
                break
            if self.stack[k].tag in names:
                depth = k
        while depth is not None and len(self.stack) > depth:
            self.close()

    def text(self, text: str) -> None:
        said = unescape(text)
        if said.strip(" \t\n\r\f"):
            self.end_head()
        if not self.stack[-1].hidden:
            self.stack[-1].parts.append(said)

    def end_head(self) -> None:
        """End an open head, whose end tag may be left out, before what cannot stand in it."""
        if self.stack[-1].tag == "head":
            self.close()

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS:
            self.close_through(*ENDS[tag])
        elif tag in CLOSES_PARAGRAPH:
            self.close_through({"p"}, {"td", "th", "li", "table", "button", "div", "blockquote"})
        parent = self.stack[-1]
        if tag in VOID:
            if not parent.gone:
                parent.parts += ["\n"] if tag == "br" and parent.pre else [BREAK] if tag == "br" else [2] if tag == "hr" else []
            return
        own = tag in ("li", "td", "th", "table", "pre")
        node = Open(tag, parent, [] if own else None)
        given = {}
        if attributes.strip(" /\n\t"):
            given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        style = style_of(given) if "style" in given else {}
        closed = tag == "dialog" and "open" not in given
        node.gone = node.gone or tag in HIDDEN or "hidden" in given or style.get("display") == "none" or closed
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            node.unseen = style["visibility"] != "visible"
        if tag == "table":
            node.rows = []
        elif tag == "tr":
            node.cells = []
        elif tag in ("td", "th"):
            node.span = max(1, min(1000, whole_number(given.get("colspan"), 1)))
            node.down = max(0, whole_number(given.get("rowspan"), 1)) or 65534  # 0: down to the last row
        elif tag == "ol":
            node.number = whole_number(given.get("start"), 1) - 1
        elif tag == "li":
            listed = next((x for x in reversed(self.stack) if x.tag in ("ul", "ol", "menu")), None)
            if listed is not None and listed.number is not None:
                listed.number = whole_number(given.get("value"), listed.number + 1)
                node.number = listed.number
        elif tag == "pre":
            node.pre = True
        if tag in BLOCK and not own and not node.gone:
            parent.parts.append(2 if tag in PARAGRAPH else 1)
        self.stack.append(node)
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        if not self.open[tag]:
            return
        if tag not in BLOCK and tag not in TABLE:
            # Inline elements may end inside a block that began in them, which stays open.
            at = next(k for k in range(len(self.stack) - 1, 0, -1) if self.stack[k].tag == tag)
            if any(node.tag in BLOCK or node.tag in TABLE for node in self.stack[at + 1 :]):
                return
        while self.stack[-1].tag != tag:
            self.close()
        self.close()


def visible_text(html: str) -> str:
    """All text of a page that is not hidden, one line for each line of the layout.

    Paragraph-like blocks stand apart by an empty line, other blocks by a new
    line, and line breaks add up. List items have a dash or number. Table cells
    stand in their columns with their own lines, and preformatted text keeps its
    spaces. Broken or missing tags are repaired as
    browsers do in common cases; no input is refused.
    """
    page, at = Page(), 0
    while at < len(html):
        found = TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            page.text(text)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if tag and found[1]:
            page.end(tag)
        elif tag:
            page.start(tag, found[3])
            if tag in RAW:
                ends = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
                stop = ends.start() if ends else len(html)
                if not page.stack[-1].hidden:
                    page.stack[-1].parts.append(unescape(html[at:stop]))
                at = stop
    while len(page.stack) > 1:
        page.close()
    return "\n".join(laid_out(page.stack[0].parts))


def render(pages: DataFrame) -> DataFrame:
    """Replace the html of pages by `text`, its visible text.

    All rows and other columns stay, but an earlier column named text is
    replaced. Null html stays null, and pages without visible text give "".
    """
    source = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if html is None else visible_text(html) for html in batch.column("html").to_pylist()]
            yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))

    others = source.drop("html")
    schema = others.selectExpr("*", "cast(null as string) as text").schema
    return source.mapInArrow(run, schema)

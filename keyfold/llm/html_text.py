"""Visible text of web pages, laid out as a reader sees it.

A tree builder supplies the tags that pages leave out.  The renderer walks the tree with
its own stack, skips what is not shown, puts blocks on lines of their own, marks and
indents list items, and aligns the columns of tables.

What is shown follows the element's own style, then the page's `<style>` rules for names,
classes and ids, then the element's default.  `display: none` hides all that an element
holds; `visibility: hidden` only what does not set its own visibility again.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from keyfold.llm.tables import by_batches, table

# A quote opens a quoted value only where the value begins; any other is a plain character.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_NAME = r"[^\s/>][^\s/>=]*+"
_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|"""
    r"""<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)"""
    rf"""(?P<rest>(?:[\s/]++|{_NAME}(?:\s*+=\s*+{_VALUE})?+)*+)(?:>|\Z)""",
    re.S)
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*+=\s*+({_VALUE}))?+")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
#: A group of rules for some media, or any other rule that starts with @.
_AT_RULE = re.compile(
    r"@(?:media\s+(?P<media>[^{;]*+)\{(?P<rules>(?:[^{}]*+\{[^{}]*+\})*+)[^{}]*+(?:\}|\Z)"
    r"|[^{;]*+(?:;|\Z|\{(?:[^{}]*+\{[^{}]*+\})*+[^{}]*+(?:\}|\Z)))")
_RULE = re.compile(r"([^{}]++)\{([^{}]*+)(?:\}|\Z)")
#: An element's name, then its classes and id; other selectors are not followed.
_SELECTOR = re.compile(r"(\*|[a-zA-Z][\w-]*+)?+((?:[.#][\w-]++)*+)")
_SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = frozenset(
    "head script style title template noscript iframe noembed noframes datalist object audio "
    "video canvas annotation annotation-xml desc defs metadata symbol clippath mask pattern "
    "marker lineargradient radialgradient".split())
#: In a drawing only the text of these is shown.
LABELS = frozenset(("text", "foreignobject"))
IN_HEAD = frozenset("base link meta noscript script style template title".split())
PARAGRAPHS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol dl table pre xmp blockquote figure form fieldset hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body center details dialog dd div dt figcaption footer header "
    "hgroup html legend li main menu nav option search section summary tr caption".split())
SCOPES = frozenset("table td th caption html template button".split())
#: Open elements that a start tag closes, and those that it does not look beyond.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
    "td": ({"td", "th", "caption"}, {"table", "tr"}),
    "th": ({"td", "th", "caption"}, {"table", "tr"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (
        {"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"})),
}
#: Widest column; a row whose cell is longer goes on in the next line, at its next column.
WIDEST_COLUMN = 60
#: Most columns or rows that one cell may claim, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


@dataclass(slots=True)
class Node:
    name: str
    own: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)

    def number(self, name: str, default: int, most: int = 10 ** 9) -> int:
        """An attribute as a number from 1, or any number for a list's start."""
        text = self.own.get(name, "").strip()
        value = int(text) if re.fullmatch(r"-?[0-9]{1,9}", text) else default
        return value if name == "start" else min(max(value, 1), most)


def _attributes(text: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(text):
        out.setdefault(name.lower(), html.unescape(value.strip("\"'")))
    return out


class Styles:
    """The rules of a page that show or hide elements."""

    def __init__(self, sheets: list[str]):
        #: by the name, .class or #id that an element must have: (rest, weight, settings)
        self.rules: dict[str, list[tuple]] = {}
        place = 0
        for sheet in sheets:
            flat = _AT_RULE.sub(self._for_screens, _COMMENT.sub(" ", sheet))
            for selectors, body in _RULE.findall(flat):
                settings = _SHOWING.findall(body)
                for selector in selectors.split(",") if settings else ():
                    place += 1
                    self._add(selector.strip(), settings, place)

    @staticmethod
    def _for_screens(rule: re.Match) -> str:
        media = (rule["media"] or "").lower().replace("only ", "").split(",")
        return rule["rules"] if {m.strip() for m in media} & {"screen", "all"} else ""

    def _add(self, selector: str, settings: list, place: int) -> None:
        found = _SELECTOR.fullmatch(selector)
        if not found or not selector:
            return
        name = (found[1] or "*").lower()
        parts = re.findall(r"[.#][\w-]+", found[2])
        ids = sum(p[0] == "#" for p in parts)
        weight = (ids, len(parts) - ids, name != "*", place)
        needed = {*parts, *([name] if name != "*" else [])}
        self.rules.setdefault(parts[0] if parts else name, []).append((needed, weight, settings))

    def of(self, node: Node) -> tuple[str | None, str | None]:
        """(display, visibility) that the page sets for an element, None where it doesn't."""
        style = node.own.get("style")
        if not style and not self.rules:
            return None, None
        best: dict[str, tuple] = {}

        def offer(settings, weight) -> None:
            for name, value, important in settings:
                new = (bool(important), weight, value.lower())
                if name.lower() not in best or new[:2] >= best[name.lower()][:2]:
                    best[name.lower()] = new

        if self.rules:
            has = {node.name, *("." + c for c in node.own.get("class", "").split())}
            if "id" in node.own:
                has.add("#" + node.own["id"])
            for key in (*has, "*"):
                for needed, weight, settings in self.rules.get(key, ()):
                    if needed <= has:
                        offer(settings, weight)
        if style:
            offer(_SHOWING.findall(style), (math.inf,))
        return tuple(best[p][2] if p in best else None for p in ("display", "visibility"))


class TreeBuilder:
    def __init__(self):
        self.root = Node("#root")
        self.open = [self.root]
        self.count: dict[str, int] = {}  # open elements by name
        self.sheets: list[str] = []

    def _pop_to(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.count[node.name] -= 1
        del self.open[depth:]

    def _close(self, names, stops) -> None:
        """Close from the outermost open element of `names` inside the nearest of `stops`."""
        if not any(self.count.get(n) for n in names):
            return
        found = None
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth].name
            if name in stops:
                break
            if name in names:
                found = depth
        if found:
            self._pop_to(found)

    def _leave_head(self) -> None:
        if self.open[-1].name == "head":
            self._pop_to(len(self.open) - 1)

    def start(self, name: str, rest: str) -> None:
        if name not in IN_HEAD:
            self._leave_head()
        if name in BLOCKS:
            self._close({"p"}, SCOPES)
        if name in IMPLIED:
            self._close(*IMPLIED[name])
        node = Node(name, _attributes(rest) if rest.strip(" /\n\t\r") else {})
        self.open[-1].children.append(node)
        if name not in VOID and not (rest.endswith("/") and self._drawn()):
            self.open.append(node)
            self.count[name] = self.count.get(name, 0) + 1

    def _drawn(self) -> bool:
        """Whether a slash may close a tag at once: in drawings and formulas."""
        return bool(self.count.get("svg") or self.count.get("math"))

    def end(self, name: str) -> None:
        if name == "br":
            self.start("br", "")
        elif self.count.get(name):
            stops = set() if name in SCOPES or name in ("body", "head") else {"td", "th", "table"}
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].name == name:
                    return self._pop_to(depth)
                if self.open[depth].name in stops:
                    return None

    def text(self, text: str) -> None:
        if text:
            if self.open[-1].name == "head" and not text.isspace():
                self._leave_head()
            plain = "&" not in text or self.open[-1].name == "xmp"
            self.open[-1].children.append(text if plain else html.unescape(text))


def build_tree(page: str) -> tuple[Node, list[str]]:
    """The page's tree and the texts of its style sheets."""
    tree, at = TreeBuilder(), 0
    while found := _TAG.search(page, at):
        tree.text(page[at:found.start()])
        at = found.end()
        if found["name"]:
            name = found["name"].lower()
            if found["close"]:
                tree.end(name)
                continue
            tree.start(name, found["rest"])
            if name in RAW:  # all up to its end tag is its text
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>|\Z", re.I).search(page, at)
                if name in ("textarea", "xmp"):
                    tree.text(page[at:end.start()])
                elif name == "style":
                    tree.sheets.append(page[at:end.start()])
                tree.end(name)
                at = end.end()
    tree.text(page[at:])
    return tree.root, tree.sheets


class Layout:
    """Lines of text under margins; blank lines only between blocks."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False  # a space is due before the next word
        self.gap = 0  # blank lines due before the next line
        self.margins: list[list[str]] = []  # [of the next line, of later ones]

    def _put(self, text: str) -> None:
        if not self.line:
            if self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            for margin in self.margins:
                self.line.append(margin[0])
                margin[0] = margin[1]
        elif self.space:
            self.line.append(" ")
        self.space = False
        self.line.append(text)

    def words(self, text: str) -> None:
        flat = _SPACE.sub(" ", text)
        if flat != " " and flat:
            self.space = (self.space or flat[0] == " ") and bool(self.line)
            self._put(flat.strip(" "))
        self.space |= flat[-1:] == " " and bool(self.line)

    def verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.end_line(force=True)
            if line:
                self._put(line)

    def end_line(self, blank: bool = False, force: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        elif force and self.lines:
            self.gap += 1
        self.space = False
        if blank:
            self.gap = max(self.gap, 1)

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


class Grid:
    """A table's cells by row and column; a cell may claim several of both."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, str]]] = []  # (first column, columns, text)
        self.claimed: dict[int, int] = {}  # rows for which a column is still taken
        self.column = 0

    def row(self) -> None:
        self.rows.append([])
        self.claimed = {c: n - 1 for c, n in self.claimed.items() if n > 1}
        self.column = 0

    def cell(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        while self.column in self.claimed:
            self.column += 1
        self.rows[-1].append((self.column, columns, text))
        if rows > 1:
            self.claimed.update(dict.fromkeys(range(self.column, self.column + columns), rows))
        self.column += columns

    def lines(self) -> list[str]:
        """Rows as lines whose columns start at the same place."""
        rows = [row for row in self.rows if any(text for *_, text in row)]
        widths: dict[int, int] = {}
        for row in rows:
            for first, columns, text in row:
                if columns == 1:
                    widths[first] = max(widths.get(first, 0), min(len(text), WIDEST_COLUMN))
        starts, at = {}, 0
        for column in sorted({first for row in rows for first, *_ in row} | set(widths)):
            starts[column] = at
            at += widths.get(column, 0) + 2 * (column in widths)
        out = []
        for row in rows:
            line = ""
            for first, _, text in row:
                if not text:
                    continue
                if line and len(line) + 2 > starts[first]:
                    out.append(line)
                    line = ""
                line = line.ljust(starts[first]) + text
            out.append(line)
        return out


def render(root: Node, sheets: list[str]) -> str:
    """The text of a tree, by an explicit walk: pages nest deeper than Python's stack."""
    styles = Styles(sheets)
    out = Layout()
    outer: list[Layout] = []  # layouts that wait while a table cell is written
    tables: list[Grid] = []
    lists: list[int | None] = []  # next number of each open list; None for bullets
    pre = 0
    seen = [True]  # whether text shows, for each element with a say in it
    walk: list[tuple[Node | str | None, bool]] = [(root, True)]
    while walk:
        node, entering = walk.pop()
        if node is None:
            seen.pop()
            continue
        if isinstance(node, str):
            if seen[-1]:
                out.verbatim(node) if pre else out.words(node)
            continue
        name = node.name
        if entering:
            display, visibility = styles.of(node)
            if name in HIDDEN or display == "none" or display is None and (
                    "hidden" in node.own or name == "dialog" and "open" not in node.own):
                continue
            if name == "br":
                out.end_line(force=True)
                continue
            if name == "svg":
                walk.append((None, False))
                seen.append(False)
            elif name in LABELS or visibility in ("visible", "hidden", "collapse"):
                walk.append((None, False))
                seen.append(visibility in (None, "visible"))
            if name in BLOCKS:
                out.end_line(blank=name in PARAGRAPHS and not (name in ("ul", "ol") and lists))
            if name in LABELS:
                out.space = bool(out.line)
            if name in ("ul", "ol", "menu"):
                lists.append(node.number("start", 1) if name == "ol" else None)
            elif name == "li":
                mark = "- "
                if lists and lists[-1] is not None:
                    mark, lists[-1] = f"{lists[-1]}. ", lists[-1] + 1
                out.margins.append([mark, " " * len(mark)])
            elif name in ("pre", "xmp"):
                pre += 1
            elif name == "table":
                tables.append(Grid())
            elif name == "tr" and tables:
                tables[-1].row()
            elif name in ("td", "th") and tables:
                outer.append(out)
                out = Layout()
            walk.append((node, False))
            walk += [(c, True) for c in reversed(node.children)]
            continue
        if name in ("td", "th") and tables:
            cell = " ".join(line.strip() for line in out.result().split("\n") if line)
            out = outer.pop()
            tables[-1].cell(cell, node.number("colspan", 1, MOST_COLUMNS),
                            node.number("rowspan", 1, MOST_ROWS))
        elif name == "table":
            for line in tables.pop().lines():
                out.end_line()
                out._put(line)
        elif name in ("ul", "ol", "menu"):
            lists.pop()
        elif name == "li":
            out.end_line()
            out.margins.pop()
        elif name in ("pre", "xmp"):
            pre -= 1
        if name in LABELS:
            out.space = bool(out.line)
        if name in BLOCKS:
            out.end_line(blank=name in PARAGRAPHS and not (name in ("ul", "ol") and lists))
    return out.result()


def page_text(page: str | None) -> str:
    return render(*build_tree(page)) if page else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([page_text(p.as_py()) for p in batch.column(1)],
                                       pa.string())], names=["page_id", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) of every row of `pages` (page_id, html).

    A null or empty page, or one that shows nothing, has an empty text.  Repeated rows
    are rendered each; other columns are left out; an empty table gives an empty result."""
    return pages.select("page_id", "html").transform(by_batches, _extract, "page_id long, text string")


def page_texts(spark, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(table(spark, data_dir, "pages"))

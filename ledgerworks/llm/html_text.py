"""Visible text of web pages, laid out as a reader would see it.

Tags are read in order with a stack of open elements, which supplies the end
tags that authors leave out.  What a browser hides is left out; blocks start on
lines of their own, list items get their marks, and the cells of a table are
padded so that its columns line up.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.styles import declared, on_screen, screen_rules
from ledgerworks.llm.text import slices
from ledgerworks.sources.tables import read_table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript"}
NEVER_SHOWN = {"head", "title", "script", "style", "template", "noscript", "iframe", "noembed", "noframes", "object", "datalist", "svg", "audio", "video", "canvas"}
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = PARAGRAPHS | set(
    "html body div section article aside nav header footer main address form fieldset hr li dt dd details summary figcaption center menu dir caption".split()
)
#: Start tags that end an open element, and the elements beyond which they don't look for it.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
} | {tag: ({"p"}, {"td", "th", "table", "button", "caption"}) for tag in BLOCKS - {"li", "dt", "dd", "body", "html"}}
#: Start tags that leave an open head open; any other one, and text, belongs to the body.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template".split())
WIDEST_SPAN = 100


class Flow:
    """Text that is filled line by line; blank lines come between paragraphs only."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def new_line(self, lines: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def words(self, text: str) -> None:
        """Text in which white space only separates words."""
        text = SPACE.sub(" ", text)
        bare = text.strip(" ")
        if text[:1] == " ":
            self.space = True
        if bare:
            self.write(bare)
            self.space = text[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


class Table:
    def __init__(self):
        self.rows: list[list[str]] = []
        self.cell: Flow | None = None
        self.loose = Flow()  # captions and text outside cells; a browser shows it above the rows
        self.span = 1

    def end_cell(self) -> None:
        if self.cell is not None:
            if not self.rows:
                self.rows.append([])
            self.rows[-1] += [SPACE.sub(" ", self.cell.text())] + [""] * (self.span - 1)
            self.cell = None

    def lines(self) -> list[str]:
        rows = [r for r in self.rows if any(r)]
        widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
        return ["  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows]


class Page:
    """Open elements of a page and the text that they have shown so far."""

    def __init__(self):
        self.open: list[tuple[str, bool]] = []  # name, and whether it hides what it holds
        self.places: dict[str, list[int]] = defaultdict(list)  # where the elements of each name stand in it
        self.flow, self.tables, self.outer = Flow(), [], []
        self.lists: list[int | None] = []  # next number, or none for bullets
        self.hidden = self.preformatted = 0
        self.rules: dict[str, dict[str, tuple]] = {}  # by selector and property: rank, and whether it hides
        self.n_rules = 0

    def add_styles(self, sheet: str) -> None:
        for selector, (what, important, hides) in screen_rules(sheet):
            self.n_rules += 1
            rank = (important, {"#": 2, ".": 1}.get(selector[:1], 0), self.n_rules, hides)
            known = self.rules.setdefault(selector, {})
            known[what] = max(known.get(what, rank), rank)

    def styled_away(self, name: str, attributes: dict[str, str]) -> bool:
        """Whether the strongest declaration for an element hides it: important ones, its own, by id, by class, by name, the last."""
        strongest: dict[str, tuple] = {}
        if self.rules:
            for selector in (name, "#" + attributes.get("id", ""), *("." + c for c in attributes.get("class", "").split())):
                for what, rank in self.rules.get(selector, {}).items():
                    strongest[what] = max(strongest.get(what, rank), rank)
        if "style" in attributes:
            for at, (what, important, hides) in enumerate(filter(None, map(declared, attributes["style"].split(";")))):
                rank = (important, 3, at, hides)
                strongest[what] = max(strongest.get(what, rank), rank)
        return any(rank[-1] for rank in strongest.values())

    def hides(self, name: str, attributes: dict[str, str]) -> bool:
        return (
            name in NEVER_SHOWN or "hidden" in attributes or name == "dialog" and "open" not in attributes
            or self.styled_away(name, attributes)
        )

    def innermost(self, names) -> int:
        """Place of the innermost open element with one of some names; -1 if none is open."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def end_head(self) -> None:
        if self.hidden and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if name not in IN_HEAD:
            self.end_head()
        ended, limits = IMPLIED_END.get(name, ((), ()))
        at = self.innermost(ended)
        if at > self.innermost(limits):
            self.close_to(at)
        if name in VOID:
            if not self.hidden and name in ("br", "hr"):
                self.flow.new_line(self.flow.breaks + 1 if name == "br" and self.flow.breaks < 2 else 1)
            return
        hides = self.hides(name, attributes)
        self.places[name].append(len(self.open))
        self.open.append((name, hides))
        self.hidden += hides
        if self.hidden:
            return
        if name in BLOCKS:
            self.flow.new_line(2 if name in PARAGRAPHS and not self.lists else 1)
        if name == "pre":
            self.preformatted += 1
        elif name in ("ul", "ol", "menu", "dir"):
            first = attributes.get("start", "")
            self.lists.append((int(first) if re.fullmatch(r"-?\d{1,9}", first) else 1) if name == "ol" else None)
        elif name == "li":
            number = self.lists[-1] if self.lists else None
            self.flow.write("  " * (len(self.lists) - 1) + ("-" if number is None else f"{number}."))
            self.flow.space = True
            if number is not None:
                self.lists[-1] = number + 1
        elif name == "table":
            self.tables.append(Table())
            self.outer.append(self.flow)
            self.flow = self.tables[-1].loose
        elif name == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif name in ("td", "th") and self.tables:
            span = attributes.get("colspan", "")
            self.tables[-1].span = min(int(span), WIDEST_SPAN) if re.fullmatch(r"[1-9]\d{0,8}", span) else 1
            self.tables[-1].cell = self.flow = Flow()

    def end(self, name: str) -> None:
        at = self.innermost([name])
        # An end tag in a cell ends nothing outside it.
        if at >= 0 and (name in ("tr", "tbody", "thead", "tfoot", "table") or at >= self.innermost(("td", "th", "table"))):
            self.close_to(at)

    def close_to(self, at: int) -> None:
        while len(self.open) > at:
            name, hides = self.open.pop()
            self.places[name].pop()
            if self.hidden:
                self.hidden -= hides
                continue
            if name in ("td", "th") and self.tables:
                self.tables[-1].end_cell()
                self.flow = self.tables[-1].loose
            elif name == "table":
                table = self.tables.pop()
                self.flow = self.outer.pop()
                for line in [*filter(None, [table.loose.text()]), *table.lines()]:
                    self.flow.write(line)
                    self.flow.new_line()
            elif name == "pre":
                self.preformatted -= 1
            elif name in ("ul", "ol", "menu", "dir"):
                self.lists.pop()
            if name in BLOCKS:
                self.flow.new_line(2 if name in PARAGRAPHS and not self.lists else 1)

    def show(self, text: str) -> None:
        if self.hidden and text.strip(" \t\n\r\f"):
            self.end_head()
        if self.hidden or not text:
            return
        text = html.unescape(text) if "&" in text else text
        if self.preformatted:
            self.flow.write(text)
        else:
            self.flow.words(text)


def visible_text(source: str) -> str:
    """Text that a page shows, with line breaks, list marks and aligned tables."""
    page, at = Page(), 0
    while found := TAG.search(source, at):
        page.show(source[at : found.start()])
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if found["end"]:
            page.end(name)
            continue
        attributes: dict[str, str] = {}
        if found["rest"].strip(" /"):
            for a in ATTRIBUTE.finditer(found["rest"]):
                attributes.setdefault(a[1].lower(), html.unescape(a[2] or a[3] or a[4] or ""))
        page.start(name, attributes)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(source, at)
            inside = source[at : end.start() if end else len(source)]
            if name == "style" and on_screen(attributes.get("media", "")):
                page.add_styles(inside)
            page.show(inside)
            at = end.start() if end else len(source)
    page.show(source[at:])
    page.close_to(0)
    return page.flow.text()


def extract_text(pages: DataFrame, key: str = "page_id", source: str = "html") -> DataFrame:
    """Key and visible ``text`` of every page; null and empty pages have an empty text, repeated ones the same."""

    def extract(batches):
        for batch in slices(batches):
            texts = [visible_text(t) if t else "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=["key", "text"])

    rows = pages.select(F.col(key).alias("key"), F.col(source).alias("text"))
    return rows.mapInArrow(extract, f"key {dict(rows.dtypes)['key']}, text string").withColumnRenamed("key", key)


def run_html_text(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of ``pages``."""
    return extract_text(read_table(spark, base, "pages"))

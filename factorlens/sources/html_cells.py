"""Table extraction: raw HTML pages to their tables.

Every page becomes one row with all its tables: ``texts[table][row][cell]``
and, in the same places, ``headers`` (whether the cell is a th).  ``long_cells``
turns these into rows ``(table_idx, row_idx, col_idx, is_header, text)``.
Tables are numbered from 0 in order of their start tags, nested tables
included; rows are numbered within their own table; cells within their row
(spans are not expanded).  A cell ends at the next cell, row or table
boundary, and whatever is still open when a truncated page ends is closed.
Script and style contents are not markup.  Cell text is the text content
(nested table text included) with character references decoded, ``<br>`` and
white-space runs turned into one space, and trimmed.

Plain markup is cut at its tags: many pages at once as Arrow columns, or one
page at a time when it is large or has a table inside another.  Any other page
goes through the standard library's ``html.parser``.  Spark runs all this on the
executors through ``mapInArrow``, so pages are parsed where they are stored, one
Arrow batch at a time.  Only this step runs Python on the executors.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser runs inside Spark tasks.  Its code travels with each task (by
# value), so executors need only PySpark and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_FIELDS = [
    T.StructField("table_idx", T.IntegerType(), False),
    T.StructField("row_idx", T.IntegerType(), False),
    T.StructField("col_idx", T.IntegerType(), False),
    T.StructField("is_header", T.BooleanType(), False),
    T.StructField("text", T.StringType(), False),
]


class _Table:
    """Cells of one table, row after row; ``cell`` holds the text of the one still open."""

    __slots__ = ("texts", "packed", "headers", "rows", "row_open", "cell", "header")

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.packed: list[pa.Array] = []
        self.headers: list[bool] = []
        self.rows: list[int] = []  # number of cells before each row
        self.row_open = False
        self.cell: list[str] | None = None
        self.header = False

    def close_cell(self) -> None:
        self.texts.append(" ".join("".join(self.cell).split()))
        self.headers.append(self.header)
        self.cell = None

    def open_row(self) -> None:
        self.rows.append(len(self.headers))
        self.row_open = True

    def pack(self) -> None:
        """Keep the texts so far as an Arrow array, which takes a fraction of their memory as strings."""
        self.packed.append(pa.array(self.texts, pa.string()))
        self.texts = []


#: tags that end the open cell of their table
_CLOSING = frozenset(("td", "/td", "th", "/th", "tr", "/tr", "thead", "tbody", "tfoot", "/table"))


class _Page:
    """The tables of one page, built from its tags and texts in page order."""

    def __init__(self) -> None:
        self.tables: list[_Table] = []
        self.open: list[_Table] = []

    def text(self, data: str) -> None:
        for t in self.open:
            if t.cell is not None:
                t.cell.append(data)

    def tag(self, name: str) -> None:
        """A tag by its name, that of an end tag with a slash before it."""
        if name == "table":
            # A table opened directly inside another table (not in a cell)
            # closes that table first, as HTML parsing does.
            if self.open and self.open[-1].cell is None:
                self.open.pop()
            self.tables.append(_Table())
            self.open.append(self.tables[-1])
        elif self.open:
            t = self.open[-1]
            if name == "br" or name == "/br":
                self.text(" ")
                return
            if name not in _CLOSING:
                return
            if t.cell is not None:
                t.close_cell()
            if name == "td" or name == "th":
                if not t.row_open:
                    t.open_row()
                t.cell = []
                t.header = name == "th"
            elif name == "tr":
                t.open_row()
            elif name == "/table":
                self.open.pop()
            elif name != "/td" and name != "/th":
                t.row_open = False

    def finish(self) -> None:
        """Close whatever a page cut short leaves open."""
        for t in self.open:
            if t.cell is not None:
                t.close_cell()


# Most markup is plain: each tag ends at its first ">".  Such pages are cut at
# their tags, many times faster than HTMLParser reads them; it gets the others.
_ATTRIBUTES = r"""(?:[ \t\n\r\f]+[a-zA-Z][-\w:.]*(?:=(?:"[^"<>]*"|'[^'<>]*'|[^\s"'=`<>]+))?)*[ \t\n\r\f]*/?"""
_PLAIN_TAG = re.compile(rf"(/?[a-zA-Z][a-zA-Z0-9]*){_ATTRIBUTES}|![dD][oO][cC][tT][yY][pP][eE][^<>]*")
_SHAPING = {slash + name: slash + name for name in ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "br") for slash in ("", "/")}
_HIDDEN = re.compile(rf"<(?:!--|(script|style){_ATTRIBUTES}>)", re.IGNORECASE)
_HIDDEN_END = {
    "": re.compile(r"--\s*>"),
    "script": re.compile(r"</\s*script\s*>", re.IGNORECASE),
    "style": re.compile(r"</\s*style\s*>", re.IGNORECASE),
}

# A large page is read in stretches of at least so many characters.
STRETCH = 1_000_000


def _read_stretch(markup: str, page: _Page) -> bool:
    """Add markup without comments and scripts to the page; False when it is not plain."""
    text, *pieces = markup.split("<")
    if text:
        page.text(unescape(text))
    known = dict(_SHAPING)
    for piece in pieces:
        inside, closed, text = piece.partition(">")
        name = known.get(inside)
        if name is None:
            found = _PLAIN_TAG.fullmatch(inside)
            if found is None:
                return False
            name = (found[1] or "").lower()
            if name in ("script", "style"):
                return False
            known[inside] = name = name if name in _SHAPING else ""
        if not closed:
            return False
        if name:
            page.tag(name)
        if text and page.open:
            page.text(unescape(text) if "&" in text else text)
    return True


def _read_plain(html: str, page: _Page) -> bool:
    """Add a whole page; False, with the page half done, when its markup is not plain."""
    at = 0
    while True:
        hidden = _HIDDEN.search(html, at)
        end = hidden.start() if hidden else len(html)
        while at < end:
            cut = html.find("<", at + STRETCH, end)
            cut = end if cut < 0 else cut
            if not _read_stretch(html[at:cut], page):
                return False
            if cut < end:
                for t in page.tables:
                    if t.texts:
                        t.pack()
            at = cut
        if hidden is None:
            return True
        close = _HIDDEN_END[(hidden[1] or "").lower()].search(html, hidden.end())
        if close is None:
            return False
        at = close.end()


class _CellParser(HTMLParser):
    """Reads the tables of any page, however its markup is written."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = _Page()
        self._raw_text = 0

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in ("script", "style"):
            self._raw_text += 1
        else:
            self.page.tag(tag)

    def handle_startendtag(self, tag: str, attrs) -> None:
        # a slash does not close these: what follows is script text up to the end tag
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("script", "style"):
            self._raw_text = max(0, self._raw_text - 1)
        else:
            self.page.tag(f"/{tag}")

    def handle_data(self, data: str) -> None:
        if not self._raw_text:
            self.page.text(data)

    def read(self, html: str) -> _Page:
        self.feed(html)
        # A page cut inside a tag leaves "<..." unparsed: drop the partial tag.
        pending = self.rawdata
        cut = pending.find("<")
        if cut >= 0:
            self.rawdata = pending[:cut]
        self.close()
        return self.page


def _read_page(html: str | None) -> list[_Table]:
    """The tables of a page, those without rows included."""
    page = _Page()
    if html and not _read_plain(html, page):
        page = _CellParser().read(html)
    page.finish()
    return page.tables


_TEXTS = pa.list_(pa.list_(pa.list_(pa.string())))
_HEADERS = pa.list_(pa.list_(pa.list_(pa.bool_())))


def _in_lists(texts: pa.Array, headers: pa.Array, offsets: Iterable[Sequence[int]]) -> tuple[pa.Array, pa.Array]:
    """Both columns in lists by row, then by table and by page, whose bounds are ``offsets``."""
    for bounds in offsets:
        at = pa.array(bounds, pa.int32())
        texts, headers = pa.ListArray.from_arrays(at, texts), pa.ListArray.from_arrays(at, headers)
    return texts.cast(_TEXTS), headers.cast(_HEADERS)


def _nested(pages: list[list[_Table]]) -> tuple[pa.Array, pa.Array]:
    """Texts and header flags of every cell of some pages, by page, table, row and cell."""
    texts: list[pa.Array] = []
    loose: list[str] = []  # texts of small tables, put into one array together
    headers: list[bool] = []
    of_pages, of_tables, of_rows = [0], [0], []
    for tables in pages:
        for t in tables:
            of_rows.extend([len(headers) + n for n in t.rows])
            of_tables.append(len(of_rows))
            headers.extend(t.headers)
            if t.packed:
                texts += [pa.array(loose, pa.string()), *t.packed]
                loose = []
            loose.extend(t.texts)
        of_pages.append(len(of_tables) - 1)
    of_rows.append(len(headers))
    return _in_lists(pa.concat_arrays([*texts, pa.array(loose, pa.string())]), pa.array(headers, pa.bool_()), [of_rows, of_tables, of_pages])


def parse_tables(html: str | None) -> tuple[list[list[list[str]]], list[list[list[bool]]]]:
    """Texts and header flags of every cell of a page, by table, row and cell.

    Tables without rows and rows without cells keep their places.
    """
    texts, headers = _tables_of(pa.array([html], pa.string()))
    return texts[0].as_py(), headers[0].as_py()


def parse_cells(html: str | None) -> list[tuple[int, int, int, bool, str]]:
    """Cells of one page as ``(table_idx, row_idx, col_idx, is_header, text)``."""
    return [
        (t, r, c, header, text)
        for t, (rows, flags) in enumerate(zip(*parse_tables(html)))
        for r, (row, marks) in enumerate(zip(rows, flags))
        for c, (text, header) in enumerate(zip(row, marks))
    ]


def count_tables(html: str | None) -> int:
    """Number of tables on a page, empty ones included."""
    return len(parse_tables(html)[0])


_HIDES = r"(?i)<(?:!--|script|style)"
_TAGS = ["", *_SHAPING, "start of page", "not plain"]
_START, _ODD = len(_TAGS) - 2, len(_TAGS) - 1


def _are(*names: str) -> np.ndarray:
    """For each number of a tag whether it is one of ``names``."""
    return np.isin(_TAGS, names)


_CELL, _TABLE, _TABLE_EDGE = _are("td", "th"), _are("table"), _are("table", "/table", _TAGS[_START])
_CELL_END = _are(*_CLOSING, _TAGS[_START])
_ROW_END = _are("table", "thead", "tbody", "tfoot", "/tr")  # a cell after one of these opens a row
_ROW_STATE = _ROW_END | _CELL | _are("tr")


def _number_of_tag(inside: str) -> int:
    """The place in ``_TAGS`` of a tag by what stands between its brackets."""
    found = _PLAIN_TAG.fullmatch(inside)
    name = (found[1] or "").lower() if found else "script"
    return _ODD if name in ("script", "style") else _TAGS.index(_SHAPING.get(name, ""))


def _without_hidden(html: str) -> str:
    """A page with a meaningless tag in place of each comment, script and style sheet."""
    kept, at = [], 0
    while hidden := _HIDDEN.search(html, at):
        close = _HIDDEN_END[(hidden[1] or "").lower()].search(html, hidden.end())
        if close is None:
            return "<"  # not plain
        kept.append(html[at : hidden.start()])
        at = close.end()
    return "<i>".join([*kept, html[at:]])


def _replaced(texts: pa.Array, where: pa.Array, change: Callable[[str], str]) -> pa.Array:
    """``texts`` with those marked in ``where`` changed."""
    some = [change(t) for t in texts.filter(where).to_pylist()]
    return pc.replace_with_mask(texts, where, pa.array(some, pa.string())) if some else texts


def _cut(pages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all pages, where each tag opens and ends (the next tag if it does not), and the number of tags before each page."""
    offsets = np.frombuffer(pages.buffers()[1], np.int32)[pages.offset : pages.offset + len(pages) + 1]
    data = np.frombuffer(pages.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    opening = np.flatnonzero(data == ord("<"))
    closing = np.append(np.flatnonzero(data == ord(">")), len(data))
    ends = np.minimum(closing[np.searchsorted(closing, opening)], np.append(opening[1:], len(data)))
    return data, opening, ends, np.searchsorted(opening, offsets - offsets[0])


def _read_columns(pages: pa.Array, only: Sequence[int] | None) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Texts and header flags of the cells of all pages, and the numbers of the pages left empty because they need another way.

    These have markup that is not plain or a table inside another.  The tags of
    all pages lie in one column, so no step of this takes a page or cell by itself.
    """
    pages = _replaced(pages, pc.match_substring_regex(pages, _HIDES), _without_hidden)
    pages = pc.binary_join_element_wise("<>", pages, "")  # a mark before each page's first text
    data, opening, tag_ends, bounds = _cut(pages)
    next_opening = np.append(opening[1:], len(data))
    # four strings for each tag: its opening bracket, what is inside, the closing bracket and the text behind it
    at = np.stack([opening, opening + 1, tag_ends, np.minimum(tag_ends + 1, next_opening)], 1).ravel()
    strings = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data)).astype(np.int32)), pa.py_buffer(data))
    inside = strings.take(pa.array(np.arange(1, len(at), 4))).dictionary_encode()
    tags = np.array([_number_of_tag(x) for x in inside.dictionary.to_pylist()], np.int8)[inside.indices.to_numpy()]
    tags[tag_ends == next_opening] = _ODD  # no closing bracket
    tags[bounds[:-1]] = _START

    edges = np.flatnonzero(_TABLE_EDGE[tags])
    nested = edges[1:][_TABLE[tags[edges[1:]]] & _TABLE[tags[edges[:-1]]]]
    others = np.unique(np.searchsorted(bounds, np.concatenate([nested, np.flatnonzero(tags == _ODD)]), "right") - 1)
    for page in others:
        tags[bounds[page] : bounds[page + 1]] = _START
    edges = np.flatnonzero(_TABLE_EDGE[tags])
    wanted = _TABLE[tags[edges]]
    if only is not None:
        count = np.cumsum(wanted)
        before = np.maximum.accumulate(np.where(tags[edges] == _START, count, 0))  # tables on earlier pages
        wanted &= np.isin(count - before - 1, only)
    outside = ~np.repeat(wanted, np.diff(edges, append=len(tags)))
    tags[outside & ~_TABLE_EDGE[tags]] = 0

    tables = np.flatnonzero(_TABLE[tags])
    state = np.flatnonzero(_ROW_STATE[tags])
    opens = tags[state] == _TAGS.index("tr")
    opens[1:] |= _CELL[tags[state[1:]]] & _ROW_END[tags[state[:-1]]]
    rows = state[opens]
    cells = np.flatnonzero(_CELL[tags])
    ends = np.append(np.flatnonzero(_CELL_END[tags]), len(tags))
    sizes = ends[np.searchsorted(ends, cells, "right")] - cells  # pieces of text in each cell

    firsts = np.cumsum(sizes) - sizes
    used = np.repeat(cells - firsts, sizes) + np.arange(sizes.sum())
    texts = strings.take(pa.array(4 * used + 3))
    texts = _replaced(texts, pc.match_substring(texts, "&"), unescape)
    texts = _replaced(texts, pa.array(_are("br", "/br")[tags[used]]), lambda t: f" {t}")
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(firsts, len(used)), pa.int32()), texts), "")
    texts = pc.ascii_trim_whitespace(texts)
    texts = _replaced(texts, pc.match_substring_regex(texts, "  |[^ -~]"), lambda t: " ".join(t.split()))
    headers = pa.array(tags[cells] == _TAGS.index("th"))
    offsets = [np.searchsorted(inner, np.append(outer, len(tags))) for inner, outer in ((cells, rows), (rows, tables), (tables, bounds[:-1]))]
    return *_in_lists(texts, headers, offsets), others


def _tables_of(pages: pa.Array, only: Sequence[int] | None = None) -> tuple[pa.Array, pa.Array]:
    """Texts and header flags of every cell of some pages, each page read in the fastest way that it allows.

    With ``only``, tables at other positions of their page keep their places but have no rows.
    """
    pages = pc.fill_null(pages.cast(pa.string()), "")
    large = pc.greater(pc.binary_length(pages), STRETCH)
    *columns, others = _read_columns(pc.if_else(large, "", pages), only)
    others = np.union1d(others, np.flatnonzero(large.to_numpy(zero_copy_only=False))).astype(np.int64)
    if not len(others):
        return columns[0], columns[1]
    order = np.arange(len(pages))
    order[others] = len(pages) + np.arange(len(others))
    read = (_read_page(pages[i].as_py()) for i in others.tolist())
    added = _nested([[t if only is None or n in only else _Table() for n, t in enumerate(tables)] for tables in read])
    texts, headers = (pa.concat_arrays(both).take(pa.array(order)) for both in zip(columns, added))
    return texts, headers


# Pages are read and handed back to Spark in runs of about this many characters of HTML,
# so the Python worker's memory does not grow with the batches it is given.
MAX_CHARS_PER_BATCH = 2_000_000
#: pages handed to a Python task at once
BATCH_SIZE = "8m"


def _table_batches(batches: Iterable[pa.RecordBatch], html_col: str, only: Sequence[int] | None = None) -> Iterator[pa.RecordBatch]:
    """Each page's other columns with its tables in place of the HTML, which comes last; see ``parse_pages`` for ``only``."""
    names = ["texts", "headers"] if only is None else ["texts"]
    for batch in batches:
        kept = batch.select([n for n in batch.schema.names if n != html_col])
        html = batch.column(html_col)
        before = np.cumsum(pc.fill_null(pc.utf8_length(html), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            start = before[first - 1] if first else 0
            end = min(int(np.searchsorted(before, start + MAX_CHARS_PER_BATCH)) + 1, batch.num_rows)
            tables = _tables_of(html.slice(first, end - first), only)[: len(names)]
            yield pa.RecordBatch.from_arrays([*kept.slice(first, end - first).columns, *tables], [*kept.schema.names, *names])
            first = end


def spread_pages(pages: DataFrame, key: str) -> DataFrame:
    """Pages dealt out for parsing by a hash of ``key``, if the setting ``factorlens.parse.partitions`` names a number of tasks.

    Without it pages are parsed where the step before left them.  Size the setting so a task parses some
    thousands of pages.  The key should be unique per page: url for one chosen
    fetch per url, fetch_id for every fetch, so a url fetched very often is not
    parsed in one task.
    """
    n = pages.sparkSession.conf.get("factorlens.parse.partitions", None)
    return pages.repartition(int(n), key) if n else pages


def parse_pages(pages: DataFrame, keep: list[str], html_col: str = "html", only: Sequence[int] | None = None) -> DataFrame:
    """The columns of ``keep`` with ``texts`` and ``headers``, the tables of every page; one row for each page.

    Select only what is needed before calling: the optimizer cannot prune
    columns through the Python step.  A caller that reads the texts of a few
    tables names their positions in ``only``: the others then keep their places
    but have no rows, and ``headers`` is left out.  The session's bound on Arrow batches is set
    to ``BATCH_SIZE``; with Spark's own, each task would hold up to 64 MB of pages.
    """
    nested = [
        T.StructField("texts", T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))),
        T.StructField("headers", T.ArrayType(T.ArrayType(T.ArrayType(T.BooleanType())))),
    ]
    schema = T.StructType([pages.schema[k] for k in keep] + (nested if only is None else nested[:1]))

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _table_batches(batches, html_col, only)

    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)
    return pages.select(*keep, html_col).mapInArrow(fn, schema)


def extract_tables(
    pages: DataFrame, keep: list[str], html_col: str = "html", spread_on: str | None = None, only: Sequence[int] | None = None
) -> DataFrame:
    """``parse_pages`` with the pages dealt out by ``spread_on`` (default: the first key)."""
    return parse_pages(spread_pages(pages, spread_on or keep[0]), keep, html_col, only)


def long_cells(tables: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each cell of the pages of ``extract_tables``: ``keep``, its place, whether it is a header, and its text."""
    rows = tables.select(*keep, F.posexplode(F.arrays_zip("texts", "headers")).alias("table_idx", "_t"))
    rows = rows.select(*keep, "table_idx", F.posexplode(F.arrays_zip("_t.texts", "_t.headers")).alias("row_idx", "_r"))
    cells = rows.select(*keep, "table_idx", "row_idx", F.posexplode(F.arrays_zip("_r.texts", "_r.headers")).alias("col_idx", "_c"))
    return cells.select(*keep, "table_idx", "row_idx", "col_idx", F.col("_c.headers").alias("is_header"), F.col("_c.texts").alias("text"))


def extract_cells(pages: DataFrame, keep: list[str], html_col: str = "html", spread_on: str | None = None) -> DataFrame:
    """Long-form cells of every page of ``pages``; see ``extract_tables``."""
    return long_cells(extract_tables(pages, keep, html_col, spread_on), keep)

"""Cell extraction follows HTML's table rules on awkward pages.

Every page and company name in this module is made up for the tests.
"""

from __future__ import annotations

import html

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

import factorlens.sources.html_cells as hc
from factorlens.sources.html_cells import count_tables, extract_cells, extract_tables, parse_cells, parse_tables


def cells(html):
    return [(t, r, c, h, x) for t, r, c, h, x in parse_cells(html)]


def test_plain_table_with_header_cells():
    html = "<table><tr><th>A</th><th>B</th></tr><tr><td>1</td><td>2</td></tr></table>"
    assert cells(html) == [(0, 0, 0, True, "A"), (0, 0, 1, True, "B"), (0, 1, 0, False, "1"), (0, 1, 1, False, "2")]


def test_unclosed_cells_and_rows():
    html = "<table><tr><td>Name<td>Acme plc\n<tr><td>Sector<td>Oil &amp; Gas</table>"
    assert cells(html) == [
        (0, 0, 0, False, "Name"),
        (0, 0, 1, False, "Acme plc"),
        (0, 1, 0, False, "Sector"),
        (0, 1, 1, False, "Oil & Gas"),
    ]


def test_nested_table_counts_in_start_order_and_its_text_joins_the_outer_cell():
    html = (
        "<table><tr><td>x</td></tr><tr><td><table><tr><td>Bid</td><td>Offer</td></tr></table></td></tr></table>"
        "<table><tr><td>after</td></tr></table>"
    )
    got = cells(html)
    assert (1, 0, 0, False, "Bid") in got and (1, 0, 1, False, "Offer") in got
    assert (0, 1, 0, False, "BidOffer") in got
    assert (2, 0, 0, False, "after") in got
    assert count_tables(html) == 3


def test_script_text_is_not_markup():
    html = '<script>var t = "<table><tr><td>no</td></tr></table>";</script><table><tr><td>yes</td></tr></table>'
    assert cells(html) == [(0, 0, 0, False, "yes")]


def test_whitespace_breaks_and_references():
    html = "<table><tr><td>  a<br>b \n\t c &#233;  </td><td></td></tr></table>"
    assert cells(html) == [(0, 0, 0, False, "a b c é"), (0, 0, 1, False, "")]


def test_page_cut_short_closes_what_is_open():
    html = "<table><tr><td>1</td><td>2<tr><td>3</td><td cla"
    assert cells(html) == [(0, 0, 0, False, "1"), (0, 0, 1, False, "2"), (0, 1, 0, False, "3")]


def test_cell_without_row_opens_one_and_empty_pages():
    assert cells("<table><td>a</td></table>") == [(0, 0, 0, False, "a")]
    assert parse_cells(None) == [] and parse_cells("") == []
    assert count_tables("<p>no tables</p>") == 0


def test_empty_tables_and_rows_keep_their_places():
    texts, headers = parse_tables("<table><tr><th>a</table><table></table><table><tr></tr><tr><td>b<td>c</table>")
    assert texts == [[["a"]], [], [[], ["b", "c"]]] and headers == [[[True]], [], [[], [False, False]]]


text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(text, min_size=1, max_size=4), min_size=1, max_size=5), st.booleans(), st.booleans())
def test_rendered_table_extracts_back(rows, close_cells, with_header):
    """Render a table (escaped text, optionally unclosed cells), extract it, get the text back."""
    parts = ["<p>intro</p><table>"]
    for r, row in enumerate(rows):
        parts.append("<tr>")
        for cell in row:
            tag = "th" if with_header and r == 0 else "td"
            parts.append(f"<{tag}>{html.escape(cell)}" + (f"</{tag}>" if close_cells else ""))
        parts.append("</tr>" if close_cells else "")
    parts.append("</table>")
    got = parse_cells("".join(parts))
    expected = [
        (0, r, c, with_header and r == 0, " ".join(cell.split()))
        for r, row in enumerate(rows)
        for c, cell in enumerate(row)
    ]
    assert got == expected


def test_parse_partitions_follow_the_setting(spark):
    pages = spark.createDataFrame([(i, f"<table><tr><td>{i}</td></tr></table>") for i in range(40)], "url long, html string")
    spark.conf.set("factorlens.parse.partitions", "5")
    try:
        cells = extract_cells(pages, ["url"])
        assert cells.rdd.getNumPartitions() == 5
        assert sorted(r["text"] for r in cells.collect()) == sorted(str(i) for i in range(40))
    finally:
        spark.conf.unset("factorlens.parse.partitions")


def test_pages_come_back_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(hc, "MAX_CHARS_PER_BATCH", 100)
    page = "<table>" + "<tr><td>x</td></tr>" * 5 + "</table>"
    batch = pa.RecordBatch.from_pydict({"url": [1, 2, 3, 4], "html": [page, None, page, "<p>"]})
    out = list(hc._table_batches([batch], "html"))
    assert [b.column("url").to_pylist() for b in out] == [[1], [2, 3], [4]]
    assert [t for b in out for t in b.column("texts").to_pylist()] == [[[["x"]] * 5], [], [[["x"]] * 5], []]


def test_plain_pages_do_not_need_the_general_parser(monkeypatch):
    def refuse(self, data):
        raise AssertionError("read by the general parser")

    monkeypatch.setattr(hc.HTMLParser, "feed", refuse)
    page = "<!DOCTYPE html><script>'<table>'</script><!-- <td> --><table class='a'><TR><th>A &amp; B<td><a href=\"#\">c</a><br/>d</table>"
    assert cells(page) == [(0, 0, 0, True, "A & B"), (0, 0, 1, False, "c d")]


PIECES = [
    "<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", "<th class='a'>", "<TD a=b/c>", "<br/>", "<tbody>", "a &amp; b", "&lt", "p; x", " < 5",
    '<a href="x>y">', '<a title="<!-- ">', "<!--", "-->", "<script>", "</script>", "<style/>", "</ style >", "<td cla", "</td x=1>", "<!>", "<script-x>", '"',
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14))
def test_both_ways_of_reading_a_page_agree(pieces):
    """Markup put together at random, much of it broken, made up for the test."""
    html = "<table><tr><td>" + "".join(pieces)
    page = hc._CellParser().read(html)
    page.finish()
    texts, headers = hc._nested([page.tables])
    assert parse_tables(html) == (texts[0].as_py(), headers[0].as_py())


def test_texts_of_a_large_page_are_packed_as_it_is_read(monkeypatch):
    page = "<table>" + "".join(f"<tr><td>{i}<td><table><tr><td>in {i}</table>" for i in range(50)) + "</table>"
    whole = parse_tables(page)
    monkeypatch.setattr(hc, "STRETCH", 100)
    assert max(len(t.texts) for t in hc._read_page(page)) < 10
    assert parse_tables(page) == whole and len(whole[0]) == 51


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), max_size=6))
def test_pages_read_together_do_not_mix(pages):
    """Markup put together at random, much of it broken, made up for the test."""
    pages = [start + p for p in pages for start in ("<table><tr><td>", "text", "")]
    expected = []
    for page in pages:
        tables = hc._CellParser().read(page)
        tables.finish()
        expected.append(tables.tables)
    for found, wanted in zip(hc._tables_of(pa.array(pages, pa.string())), hc._nested(expected)):
        assert found.to_pylist() == wanted.to_pylist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), max_size=6), st.sets(st.integers(0, 4)))
def test_tables_that_nobody_reads_keep_only_their_places(pages, only):
    """Markup put together at random, much of it broken, made up for the test."""
    pages = pa.array([f"<table><tr><td>{p}</table>" * n for n, p in enumerate(pages)], pa.string())
    for some, whole in zip(hc._tables_of(pages, tuple(only)), hc._tables_of(pages)):
        assert some.to_pylist() == [[t if n in only else [] for n, t in enumerate(tables)] for tables in whole.to_pylist()]


def test_only_the_needed_tables_leave_the_parser(spark):
    page = "<table><tr><td>a</table><table><tr><th>b</table><table><tr><td>c</table>"
    pages = spark.createDataFrame([(1, page), (2, None)], "url long, html string")
    found = extract_tables(pages, ["url"], only=[1])
    assert {r["url"]: r["texts"] for r in found.collect()} == {1: [[], [["b"]], []], 2: []}
    assert found.columns == ["url", "texts"]


def test_plain_pages_are_not_read_one_by_one(monkeypatch):
    alone, read = [], hc._read_page
    monkeypatch.setattr(hc, "_read_page", lambda page: alone.append(page) or read(page))
    page = "<!DOCTYPE html><style>td {}</style><table class='a'><tbody><TR><th>A &amp; B<td><a href=\"#\">c</a><br/> d\n</table>"
    nested = "<table><tr><td>e<table><tr><td>f</table></table>"
    batch = pa.RecordBatch.from_pydict({"url": [1, 2, 3, 4], "html": [page, nested, None, page]})
    (out,) = hc._table_batches([batch], "html")
    assert out.column("texts").to_pylist() == [[[["A & B", "c d"]]], [[["ef"]], [["f"]]], [], [[["A & B", "c d"]]]]
    assert alone == [nested]


def test_tasks_get_pages_in_small_batches(spark):
    hc.parse_pages(spark.createDataFrame([(1, "<p>")], "url long, html string"), ["url"])
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "8m"

"""Company pages whose tables have no rows, or rows without cells (pages made up for the test)."""

from __future__ import annotations

import datetime

import pytest

from factorlens import jobs

STATED = "<table></table><table></table>"
PAGES = {
    "NOROWS": f"{STATED}<table></table><table></table>",
    "GAP": f"{STATED}<table><tr></tr><tr><td>Sector<td>Mines</table><table><tr></tr><tr><td>P/E ratio<td>7<td>x<td>1</table>",
    "SHORT": STATED,
}


@pytest.fixture
def folder(spark, tmp_path):
    rows = [
        (i, f"https://quotes.example.net/fundamentals/?epic={t}", datetime.datetime(2024, 1, 1), 200, None, html)
        for i, (t, html) in enumerate(PAGES.items())
    ]
    schema = "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, fetch_error string, html string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fetched_pages.parquet")
    return str(tmp_path)


def test_a_page_with_an_empty_table_has_an_empty_record(spark, folder):
    assert {tuple(r) for r in jobs.kv_to_record(spark, folder).collect()} == {
        ("NOROWS", None, None, None), ("GAP", None, "Mines", None),
    }
    assert {r["ticker"] for r in jobs.paired_kv_to_record(spark, folder).collect()} == {"NOROWS", "GAP"}
    blocks = {r["ticker"]: r["sector"] for r in jobs.join_profile_blocks(spark, folder).collect()}
    assert blocks == {"NOROWS": None, "GAP": "Mines"}


def test_a_row_without_cells_keeps_its_place(spark, folder):
    assert {tuple(r) for r in jobs.rename_columns(spark, folder).collect()} == {
        ("GAP", 0, None, None), ("GAP", 1, "Sector", "Mines"),
    }
    assert {tuple(r) for r in jobs.select_by_position(spark, folder).collect()} == {
        ("GAP", 0, 0, None, None), ("GAP", 0, 1, None, None), ("GAP", 1, 0, "P/E ratio", "7"), ("GAP", 1, 1, "x", "1"),
    }


def test_stacked_statements_keep_odd_labels_and_texts(spark, tmp_path):
    table = "<table><tr><td><td>2020<td>2019{}</table>"
    rows = {
        "A": "<tr><td>Ticker<td>AA<td>AB<tr><td>Auditor<td>Smith LLP<td><tr><td>Turnover<td>1,000<td>2",
        "B": "<tr><td>-<td>5<td>6<tr><td>Turnover<td>3<td>",
    }
    pages = [
        (i, f"https://quotes.example.net/fundamentals/?epic={t}", datetime.datetime(2024, 1, 1), 200, None,
         "<table></table>" * jobs.L.statement_table + table.format(r))
        for i, (t, r) in enumerate(rows.items())
    ]
    schema = "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, fetch_error string, html string"
    spark.createDataFrame(pages, schema).write.parquet(f"{tmp_path}/fetched_pages.parquet")
    got = jobs.union_drifting_schemas(spark, str(tmp_path))
    assert got.columns == ["ticker", "period_idx", "fiscal_year", "ticker_2", "auditor", "turnover", "unnamed"]
    assert {tuple(r) for r in got.collect()} == {
        ("A", 0, 2020, "AA", "Smith LLP", 1000.0, None), ("A", 1, 2019, "AB", None, 2.0, None),
        ("B", 0, 2020, None, None, 3.0, 5.0), ("B", 1, 2019, None, None, None, 6.0),
    }


def test_labels_that_look_alike_keep_their_values(spark, tmp_path):
    """Labels made up for the test: two that differ in a sign, two in another script, two of signs alone."""
    labels = ["Total assets", "Total-assets", "資産", "負債", "*", "**"]
    rows = "".join(f"<tr><td>{label}<td>{i}" for i, label in enumerate(labels))
    html = "<table></table>" * jobs.L.statement_table + f"<table><tr><td><td>2020{rows}</table>"
    page = (1, "https://quotes.example.net/fundamentals/?epic=A", datetime.datetime(2024, 1, 1), 200, None, html)
    schema = "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, fetch_error string, html string"
    spark.createDataFrame([page], schema).write.parquet(f"{tmp_path}/fetched_pages.parquet")
    (row,) = jobs.union_drifting_schemas(spark, str(tmp_path)).collect()
    want = {"total_assets": 0, "total_assets_2": 1, "資産": 2, "負債": 3, "unnamed": 4, "unnamed_2": 5}
    assert row.asDict() == {"ticker": "A", "period_idx": 0, "fiscal_year": 2020, **want}

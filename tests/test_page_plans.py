"""Whole pages stay where they are: joins and exploded rows only carry what is read from them.

Every page in this module is made up for the tests.
"""

from __future__ import annotations

import re

from factorlens import jobs
from factorlens.functions.numbers import is_number_text, parse_number
from factorlens.operators.reshape import company_record, header_labels, key_number_record, labelled_columns, statement_periods
from factorlens.plans import ingest
from factorlens.sources.pages import DEFAULT_LAYOUT
from factorlens.sources.tables import read_pages
from factorlens.streaming import page_cells

from .helpers import plan_nodes


def test_exploded_rows_do_not_carry_the_page(spark):
    pages = spark.createDataFrame([(1, [[["Epic"], ["AAA"]]])], "id long, texts array<array<array<string>>>")
    for rows in (labelled_columns(pages, ["id"], 0, [("Epic", "ticker")]), header_labels(pages, ["id"], 0), statement_periods(pages, ["id"], 0)):
        exploded = [columns for name, columns in plan_nodes(rows) if name == "Generate"]
        assert exploded and not any("texts" in columns or "_t#" in columns for columns in exploded)


def longest_method(rows, capsys) -> int:
    """Bytes of the longest method that Spark generates for a query; Java compiles none of over 8,000."""
    rows.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))


def test_statements_are_read_by_compiled_code(spark, capsys):
    pages = spark.createDataFrame([(1, [[["Reporting date", "31 Mar 2023"]]])], "id long, texts array<array<array<string>>>")
    assert longest_method(statement_periods(pages, ["id"], 0), capsys) < 8000


def test_key_numbers_are_read_by_compiled_code(spark, capsys):
    pages = spark.createDataFrame([(1, [[["P/E Ratio", "12.5"]]])], "id long, texts array<array<array<string>>>")
    assert longest_method(key_number_record(pages, ["id"], 0), capsys) < 8000


def test_company_records_are_read_by_compiled_code(spark, capsys):
    pages = spark.createDataFrame([(1, [[["Sector", "Media"]]])], "id long, texts array<array<array<string>>>")
    for split in (False, True):
        assert longest_method(company_record(pages, ["id"], 0, 0, split_blocks=split), capsys) < 8000


def test_cells_without_commas_are_not_rewritten(spark, capsys):
    spark.createDataFrame([("1,234.5",)], "t string").select(parse_number("t"), is_number_text("t")).explain()
    assert "regexp_replace" not in capsys.readouterr().out


def test_rejects_do_not_store_the_tables_they_read_once(spark, sf0001):
    assert not any("page_tables" in file for file in jobs.reject_isolation(spark, sf0001).inputFiles())


def test_joins_do_not_carry_the_page(spark, sf0001):
    pages = read_pages(spark, sf0001)
    tickers = pages.select(DEFAULT_LAYOUT.company_ticker("url").alias("ticker")).where("ticker != ''")
    cp = ingest.company_pages(tickers, pages)
    for rows in (*ingest.statement_history(cp), ingest.company_details(cp)):
        joined = [columns for name, columns in plan_nodes(rows) if name == "Join"]
        assert joined and not any("texts" in columns for columns in joined)


def test_streamed_pages_are_parsed_once(spark, sf0001, tmp_path, monkeypatch):
    parsed_again, upsert = [], page_cells.upsert_by_key

    def watched(rows, *args, **options):
        parsed_again.append(any("MapInArrow" in name for name, _ in plan_nodes(rows)))
        upsert(rows, *args, **options)

    monkeypatch.setattr(page_cells, "upsert_by_key", watched)
    table = spark.read.parquet(f"{sf0001}/fetched_pages.parquet")
    table.write.parquet(f"{tmp_path}/pages")
    stream = spark.readStream.schema(table.schema).parquet(f"{tmp_path}/pages")
    assert page_cells.run_page_cells(spark, stream, f"{tmp_path}/cells").count() > 0
    assert parsed_again and not any(parsed_again)

"""Reshaping the tables of a page into typed records.

Pages arrive with ``texts[table][row][cell]``, one row for each page, so every
reshape is a projection: no grouping, join or shuffle puts a record together.
Positions beyond the end of a table, row or page give null.  A label names a
row through its first cell; when a label repeats, the first row wins, and blank
or unknown labels are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_integer, parse_number
from ..schemas import (
    CONSENSUS_LABEL,
    CURRENT_PERIOD_LABEL,
    KEY_NUMBER_LABELS,
    KEY_NUMBER_LEFT,
    KEY_NUMBER_TEXT,
    PROFILE_LABELS,
    RATING_BUCKETS,
    REPORTING_DATE_LABEL,
    STATEMENT_LABELS,
)


def table_at(table: int) -> Column:
    """The rows of a page's table; null when the page has fewer tables."""
    return F.get("texts", F.lit(table))


def place_of(items: Column | str, label: str) -> Column:
    """Position of the first item equal to ``label``; -1 when there is none, which ``F.get`` answers with null."""
    return (F.array_position(items, F.lit(label)) - 1).cast("int")


def first_cells(rows: Column | str) -> Column:
    """The first cell of every row, which labels it."""
    return F.transform(rows, lambda r: F.get(r, F.lit(0)))


def numbered_rows(pages: DataFrame, keys: Sequence[str], table: int) -> DataFrame:
    """One row for each row of a table: keys, row_idx and ``cells``."""
    return pages.select(*keys, F.posexplode(table_at(table)).alias("row_idx", "cells"))


def headed_rows(pages: DataFrame, keys: Sequence[str], table: int) -> DataFrame:
    """One row for each row of a table: keys, row 0 as ``_header``, row_idx and ``_cells``.

    The header is taken before the rows are dealt out, so that no row brings
    the whole page along; else time would grow with the square of the table.
    """
    t = pages.select(*keys, F.get(table_at(table), F.lit(0)).alias("_header"), table_at(table).alias("_t"))
    return t.select(*keys, "_header", F.posexplode("_t").alias("row_idx", "_cells"))


def table_cells(pages: DataFrame, keys: Sequence[str], table: int) -> DataFrame:
    """One row for each cell of a table: keys, row_idx, col_idx and text."""
    return numbered_rows(pages, keys, table).select(*keys, "row_idx", F.posexplode("cells").alias("col_idx", "text"))


def profile_record(pages: DataFrame, keys: Sequence[str], table: int, labels=PROFILE_LABELS) -> DataFrame:
    """Company profile of every page that has ``table``: the cell beside each label."""
    t = pages.where(F.size("texts") > table).select(*keys, table_at(table).alias("_t"))
    t = t.withColumn("_labels", first_cells("_t"))
    return t.select(*keys, *[F.get(F.get("_t", place_of("_labels", label)), F.lit(1)).alias(name) for label, name in labels])


def key_number_pairs(pages: DataFrame, keys: Sequence[str], table: int) -> DataFrame:
    """Each key-number row split into its two label/value blocks.

    Block 0 is cells 0 and 1, block 1 cells 2 and 3; a cell the row lacks is null.
    """
    rows = numbered_rows(pages, keys, table).select(*keys, "row_idx", "cells", F.explode(F.array(F.lit(0), F.lit(1))).alias("block"))
    return rows.select(
        *keys, "row_idx", "block", F.get("cells", F.col("block") * 2).alias("label"), F.get("cells", F.col("block") * 2 + 1).alias("value")
    )


def parse_numbers(texts: Column | str) -> Column:
    """An array of texts as numbers.

    Where a record has dozens of numbers, parse them here and pick them by
    position afterwards: with a parser for each column, Spark generates a method
    that is too long for Java to compile, and interprets it for every row.
    """
    return F.transform(texts, parse_number)


def _blocks(rows: Column, blocks: Sequence[int], name: str) -> list[Column]:
    """Labels, values and values as numbers of the given blocks of every row, in row order, then block order."""

    def cells(place: int) -> Column:
        return F.flatten(F.transform(rows, lambda r: F.array(*[F.get(r, F.lit(2 * b + place)) for b in blocks])))

    return [cells(0).alias(f"{name}_labels"), cells(1).alias(f"{name}_values"), parse_numbers(cells(1)).alias(f"{name}_numbers")]


def _key_numbers(name: str, labels: Sequence[tuple[str, str]]) -> list[Column]:
    """The first value with each label in the blocks of ``name``; ``high_low_52w`` stays text."""
    return [
        F.get(f"{name}_values" if column in KEY_NUMBER_TEXT else f"{name}_numbers", place_of(f"{name}_labels", label)).alias(column)
        for label, column in labels
    ]


def key_number_record(pages: DataFrame, keys: Sequence[str], table: int, labels=KEY_NUMBER_LABELS) -> DataFrame:
    """One typed record for each page that has ``table``, both blocks searched for every label."""
    t = pages.where(F.size("texts") > table).select(*keys, *_blocks(table_at(table), [0, 1], "_both"))
    return t.select(*keys, *_key_numbers("_both", labels))


def company_record(pages: DataFrame, keys: Sequence[str], profile_table: int, number_table: int, split_blocks: bool = False) -> DataFrame:
    """Sector, activity and the twenty key numbers of every page that has both tables.

    With ``split_blocks`` the ten left numbers are looked for in the left block
    only and the ten right ones in the right block.
    """
    sides = {"_left": [0], "_right": [1]} if split_blocks else {"_both": [0, 1]}
    t = pages.where(F.size("texts") > max(profile_table, number_table)).select(
        *keys,
        table_at(profile_table).alias("_profile"),
        first_cells(table_at(profile_table)).alias("_labels"),
        *[column for name, blocks in sides.items() for column in _blocks(table_at(number_table), blocks, name)],
    )
    profile = [F.get(F.get("_profile", place_of("_labels", label)), F.lit(1)).alias(name) for label, name in PROFILE_LABELS if name != "name"]
    right = [pair for pair in KEY_NUMBER_LABELS if pair not in KEY_NUMBER_LEFT]
    left_side, right_side = list(sides)[0], list(sides)[-1]
    return t.select(*keys, *profile, *_key_numbers(left_side, KEY_NUMBER_LEFT), *_key_numbers(right_side, right))


def header_labels(pages: DataFrame, keys: Sequence[str], table: int) -> DataFrame:
    """Data cells of ``table`` labelled by the row-0 cell of their column.

    One row per cell with row_idx >= 1: keys, row_idx, col_idx, label (null
    when row 0 has no such cell) and text.
    """
    t = headed_rows(pages, keys, table)
    cells = t.where("row_idx >= 1").select(*keys, "_header", "row_idx", F.posexplode("_cells").alias("col_idx", "text"))
    return cells.select(*keys, "row_idx", "col_idx", F.get("_header", F.col("col_idx")).alias("label"), "text")


def labelled_columns(pages: DataFrame, keys: Sequence[str], table: int, labels: Sequence[tuple[str, str]]) -> DataFrame:
    """Body rows of ``table`` (row_idx >= 1) with one column per header label.

    Each output column takes the cell under the first row-0 cell holding its
    label; null when the header lacks the label or the row lacks the cell.
    """
    t = headed_rows(pages, keys, table)
    return t.where("row_idx >= 1").select(
        *keys, "row_idx", *[F.get("_cells", place_of("_header", label)).alias(name) for label, name in labels]
    )


def statement_periods(pages: DataFrame, keys: Sequence[str], table: int, labels=STATEMENT_LABELS) -> DataFrame:
    """Line item x year table to one typed row per page and statement column.

    Used pages have a row whose first cell is ``Reporting date``.  For each
    cell c >= 1 of row 0: period_idx = c - 1, fiscal_year = that cell as an
    integer, reporting_date = cell c of the first Reporting date row (null if
    empty), and each amount = cell c of the first row holding its label.
    """
    t = pages.select(*keys, table_at(table).alias("_t"), first_cells(table_at(table)).alias("_labels"))
    t = t.where(F.array_contains("_labels", F.lit(REPORTING_DATE_LABEL)))
    dates, *amounts = [F.get("_t", place_of("_labels", name)) for name in (REPORTING_DATE_LABEL, *(label for label, _ in labels))]
    t = t.select(*keys, dates.alias("_dates"), F.transform(F.array(*amounts), parse_numbers).alias("_amounts"), F.get("_t", F.lit(0)).alias("_years"))
    t = t.select(*keys, "_dates", "_amounts", F.posexplode("_years").alias("_c", "_year")).where("_c >= 1")
    date = F.get("_dates", F.col("_c"))
    return t.select(
        *keys,
        parse_integer("_year").alias("fiscal_year"),
        F.when(date != "", date).alias("reporting_date"),
        (F.col("_c") - 1).cast("int").alias("period_idx"),
        *[F.get(F.get("_amounts", F.lit(i)), F.col("_c")).alias(name) for i, (_, name) in enumerate(labels)],
    )


def _ratings(pages: DataFrame, keys: Sequence[str], table: int, buckets: Sequence[tuple[str, str]]) -> DataFrame:
    """Texts of the current period of every page whose ratings table has one, by bucket and consensus."""
    t = pages.select(
        *keys,
        table_at(table).alias("_t"),
        first_cells(table_at(table)).alias("_labels"),
        place_of(F.get(table_at(table), F.lit(0)), CURRENT_PERIOD_LABEL).alias("_now"),
    )
    current = [F.get(F.get("_t", place_of("_labels", label)), F.col("_now")).alias(name) for label, name in [*buckets, (CONSENSUS_LABEL, "consensus")]]
    return t.where("_now >= 0").select(*keys, *current)


def ratings_periods(
    pages: DataFrame, keys: Sequence[str], table: int, periods: Sequence[tuple[str, str]], buckets=RATING_BUCKETS
) -> DataFrame:
    """Analyst counts and consensus of several periods for each page that ``ratings_record`` counts.

    ``periods`` pairs the row-0 label of a column with a name; each name becomes
    a struct of the counts (other text null) and the consensus as it stands.
    """
    header = F.get(table_at(table), F.lit(0))
    t = pages.where(place_of(header, CURRENT_PERIOD_LABEL) >= 0)
    t = t.select(*keys, table_at(table).alias("_t"), first_cells(table_at(table)).alias("_labels"), header.alias("_header"))

    def period(label: str) -> Column:
        def cell(row: str) -> Column:
            return F.get(F.get("_t", place_of("_labels", row)), place_of("_header", label))

        return F.struct(*[parse_integer(cell(row)).alias(name) for row, name in buckets], cell(CONSENSUS_LABEL).alias("consensus"))

    return t.select(*keys, *[period(label).alias(name) for label, name in periods])


def ratings_record(pages: DataFrame, keys: Sequence[str], table: int, buckets=RATING_BUCKETS) -> DataFrame:
    """Current analyst counts and consensus of each ratings page.

    Pages count when their ratings table has a row-0 cell ``Current``; the
    older period columns are dropped.  Counts are integers (other text null).
    """
    texts = _ratings(pages, keys, table, buckets)
    return texts.select(*keys, *[parse_integer(name).alias(name) for _, name in buckets], "consensus")


def ratings_texts(pages: DataFrame, keys: Sequence[str], table: int, buckets=RATING_BUCKETS) -> DataFrame:
    """Like ``ratings_record`` but with each count kept as its cell text."""
    return _ratings(pages, keys, table, buckets).drop("consensus")

"""Reading numbers from page text.

A cell reads as a number when, after removing thousands commas, it is an
optional minus, digits and optional decimals.  Blank cells, ``-``, ``n/a`` and
any other text read as missing.  The same rule is used for every numeric
column so that all engines agree on which cells parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _without_commas(text: Column | str) -> Column:
    # a plain replacement leaves text without commas as it is; a pattern would copy every cell
    return F.replace(_col(text), F.lit(","), F.lit(""))


def is_number_text(text: Column | str) -> Column:
    """True when the text reads as a number (commas removed); null text is False."""
    cleaned = _without_commas(text)
    return F.coalesce(cleaned.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(text: Column | str) -> Column:
    """The text as a double, or null when it does not read as a number."""
    cleaned = _without_commas(text)
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """The text as an int when it is an optional minus and digits, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def nan_to_null(c: Column | str) -> Column:
    """Map a NaN double to null; other values unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def nans_to_nulls(df, columns=None):
    """Replace NaN by null in every double column (or in ``columns``)."""
    names = columns or [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({n: nan_to_null(n) for n in names})


def coerce_numeric(df, columns=None):
    """Make a text column numeric only if every non-missing value parses.

    One aggregate counts, for all the columns at once, the values that do not
    read as numbers and those that do not read as integers; then one select
    casts each column: to long when every value is an integer, to double when
    every value is a number, and leaves it as text otherwise.  The aggregate
    returns a single row of two counts per column.
    """
    names = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not names:
        return df
    aggs = []
    for n in names:
        present = F.col(n).isNotNull() & (F.length(F.col(n)) > 0)
        aggs.append(F.count_if(present & ~is_number_text(n)).alias(f"{n}__bad"))
        aggs.append(F.count_if(present & ~F.coalesce(F.col(n).rlike(INTEGER_PATTERN), F.lit(False))).alias(f"{n}__frac"))
    counts = df.agg(*aggs).first()
    casts = {}
    for n in names:
        if counts[f"{n}__frac"] == 0:
            casts[n] = F.when(F.col(n).rlike(INTEGER_PATTERN), F.col(n).try_cast("long"))
        elif counts[f"{n}__bad"] == 0:
            casts[n] = parse_number(n)
    return df.withColumns(casts) if casts else df

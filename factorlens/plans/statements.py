"""Following companies through their yearly statements.

``earnings_growth`` reads the stored years as a series; ``restatements``
lists what a refresh would change in them before it replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import nans_to_nulls
from ..operators.latest import pick_per_key
from ..schemas import STATEMENT_AMOUNTS


def earnings_growth(statements: DataFrame) -> DataFrame:
    """Per ticker and fiscal year: turnover, margin, profit, their change on the year before, and the run of growth.

    A year stated twice counts by its smallest ``period_idx``.  Only the year
    directly before is compared with, so a gap in the years gives null and ends
    the run.  ``growth_years`` counts the years in a row, up to this one, whose
    profit grew.
    """
    years = statements.select("ticker", "fiscal_year", "period_idx", "turnover", "operating_profit")
    years = years.where(F.col("fiscal_year").isNotNull())
    years = nans_to_nulls(pick_per_key(years, ["ticker", "fiscal_year"], [F.col("period_idx")], largest=False))
    # one row for each year is left, so a company's window is short however often it was fetched
    w = Window.partitionBy("ticker").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(w) == F.col("fiscal_year") - 1
    before = {c: F.when(follows, F.lag(c).over(w)) for c in ("turnover", "operating_profit")}
    years = years.select(
        "ticker",
        "fiscal_year",
        "turnover",
        "operating_profit",
        (F.col("operating_profit") / F.nullif(F.col("turnover"), F.lit(0.0)) * 100).alias("operating_margin"),
        before["turnover"].alias("_turnover"),
        (F.col("operating_profit") - before["operating_profit"]).alias("profit_change"),
        F.row_number().over(w).alias("_year"),
    )
    base = F.when(F.col("_turnover") > 0, F.col("_turnover"))
    grew = F.coalesce(F.col("profit_change") > 0, F.lit(False))
    last_without = F.max(F.when(~grew, F.col("_year"))).over(w)
    return years.select(
        "ticker",
        "fiscal_year",
        "turnover",
        "operating_profit",
        "operating_margin",
        ((F.col("turnover") - base) / base * 100).alias("turnover_growth"),
        "profit_change",
        (F.col("_year") - last_without).cast("int").alias("growth_years"),
    )


def restatements(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every amount that differs between stored and freshly fetched statements.

    Statements of one ticker and fiscal year (a missing year being a year of
    its own) are numbered by ``period_idx`` on each side and compared number by
    number.  Tickers without fresh statements are left out, as a refresh keeps
    them.  NaN counts as missing.
    """
    keys = ["ticker", "fiscal_year", "period_no"]
    number = F.row_number().over(Window.partitionBy("ticker", "fiscal_year").orderBy("period_idx"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = nans_to_nulls(rows.select("ticker", "fiscal_year", "period_idx", *STATEMENT_AMOUNTS))
        return rows.select("ticker", "fiscal_year", number.alias("period_no"), F.struct(*STATEMENT_AMOUNTS).alias(name))

    old = side(stored.join(fresh.select("ticker").distinct(), "ticker", "left_semi"), "old")
    # grouping matches missing years with each other, which a join on them would not
    both = old.unionByName(side(fresh, "new"), allowMissingColumns=True).groupBy(*keys)
    both = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")])
    items = F.array(
        *[
            F.struct(F.lit(c).alias("item"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value"))
            for c in STATEMENT_AMOUNTS
        ]
    )
    differing = both.select(*keys, F.inline(F.filter(items, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return differing.withColumn("change", change)

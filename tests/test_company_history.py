"""Statement growth, restatements and medians on small rows made up for the tests."""

from __future__ import annotations

import statistics

from factorlens.operators.ranking import group_medians
from factorlens.plans.statements import earnings_growth, restatements
from factorlens.schemas import STATEMENT_SCHEMA

NAN = float("nan")


def _statements(spark, rows):
    names = STATEMENT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STATEMENT_SCHEMA)


def _year(ticker, year, idx=0, **amounts):
    return {"ticker": ticker, "fiscal_year": year, "period_idx": idx, **amounts}


def test_a_gap_or_missing_profit_ends_the_run_of_growth(spark):
    profits = {2015: 1.0, 2016: 2.0, 2017: 3.0, 2019: 9.0, 2020: 10.0, 2021: NAN, 2022: 11.0, 2023: 12.0}
    rows = [_year("A", y, turnover=0.0, operating_profit=p) for y, p in profits.items()]
    rows += [_year("A", 2023, 1, operating_profit=99.0), _year("A", None, operating_profit=1.0)]
    got = {r["fiscal_year"]: r for r in earnings_growth(_statements(spark, rows)).collect()}
    assert {y: r["growth_years"] for y, r in got.items()} == {
        2015: 0, 2016: 1, 2017: 2, 2019: 0, 2020: 1, 2021: 0, 2022: 0, 2023: 1,
    }
    assert got[2023]["profit_change"] == 1.0
    assert got[2019]["profit_change"] is None and got[2020]["operating_margin"] is None and got[2020]["turnover_growth"] is None


def test_restatements_list_each_differing_amount(spark):
    stored = _statements(spark, [
        _year("A", 2020, 3, cash=1.0, turnover=5.0), _year("A", 2020, 4, cash=2.0), _year("A", None, 5, cash=7.0),
        _year("GONE", 2020, cash=1.0), _year("SAME", 2020, 2, cash=NAN, turnover=3.0),
    ])
    fresh = _statements(spark, [
        _year("A", 2020, 0, cash=1.5, inventory=4.0), _year("A", None, 1, cash=8.0),
        _year("NEW", 2021, cash=3.0), _year("SAME", 2020, 0, turnover=3.0),
    ])
    got = {tuple(r) for r in restatements(stored, fresh).collect()}
    assert got == {
        ("A", 2020, 1, "cash", 1.0, 1.5, "changed"),
        ("A", 2020, 1, "turnover", 5.0, None, "removed"),
        ("A", 2020, 1, "inventory", None, 4.0, "added"),
        ("A", 2020, 2, "cash", 2.0, None, "removed"),
        ("A", None, 1, "cash", 7.0, 8.0, "changed"),
        ("NEW", 2021, 1, "cash", None, 3.0, "added"),
    }
    assert restatements(stored, stored).count() == 0


def test_medians_of_groups_with_ties_and_missing_values(spark):
    groups = {"a": [1.0, 1.0, 1.0, 5.0, None], "b": [2.0, 4.0, NAN], None: [3.0, -1.0, 8.0], "none": [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = {r["g"]: r["v"] for r in group_medians(spark.createDataFrame(rows, "g string, v double"), "g", ["v"]).collect()}
    assert got == {g: statistics.median(v for v in values if v is not None and v == v) for g, values in groups.items() if g != "none"}

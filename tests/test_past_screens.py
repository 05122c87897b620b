"""Monthly panel and settings sweep on small histories made up for the tests."""

from __future__ import annotations

import datetime

from factorlens.plans.returns import panel, settings_sweep
from factorlens.schemas import SNAPSHOT_SCHEMA, STATEMENT_SCHEMA


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def _ns(day):
    return int(datetime.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp()) * 10**9


def _seen(ticker, day, price, **figures):
    return {"ticker": ticker, "snapshot_ns": _ns(day), "run_id": day, "share_price": price, "market_cap": 10.0, "roce": 5.0, **figures}


def _reported(ticker, year, day, **amounts):
    return {"ticker": ticker, "fiscal_year": year, "period_idx": 0, "reporting_date": day, "total_liabilities": 0.0, "cash": 0.0, **amounts}


def test_the_panel_shows_only_what_was_known(spark):
    snapshots = [_seen("A", "2023-01-10", 2.0), _seen("A", "2023-02-01", 3.0, roce=9.0), _seen("B", "2023-02-20", float("nan"))]
    statements = [
        _reported("A", 2022, "31 Dec 2022", operating_profit=1.0), _reported("A", 2023, "01 Feb 2023", operating_profit=2.0),
        _reported("B", 2022, "31 Dec 2022", operating_profit=5.0), _reported("B", 2024, "unknown", operating_profit=7.0),
    ]
    dates = ["2023-02-01", "2023-03-01"]
    found = panel(_table(spark, SNAPSHOT_SCHEMA, snapshots), _table(spark, STATEMENT_SCHEMA, statements), dates, months=[1, 2])
    got = {(str(r["as_of"]), r["ticker"]): (r["fiscal_year"], r["roce"], r["earnings_yield"], r["value_rank"], r["share_price"],
                                            r["growth_1m"], r["growth_2m"]) for r in found.collect()}
    assert got == {
        ("2023-02-01", "A"): (2022, 5.0, 10.0, 1.0, 2.0, 1.5, None),
        ("2023-03-01", "A"): (2023, 9.0, 20.0, 2.0, 3.0, None, None),
        ("2023-03-01", "B"): (2022, 5.0, 50.0, 1.0, None, None, None),
    }


def test_settings_without_any_history(spark):
    none = _table(spark, SNAPSHOT_SCHEMA, []), _table(spark, STATEMENT_SCHEMA, [])
    assert panel(*none, ["2023-02-01"]).count() == 0
    two = settings_sweep(*none, ["2023-02-01", "2023-03-01"], sizes=[1, 2], value_weights=[0.5])
    assert {tuple(r) for r in two.collect()} == {(n, 0.5, 0, None, None, None, 0.0) for n in (1, 2)}
    one = settings_sweep(*none, ["2023-02-01"], sizes=[1], value_weights=[0.5])
    assert [tuple(r) for r in one.collect()] == [(1, 0.5, 0, None, None, None, None)]

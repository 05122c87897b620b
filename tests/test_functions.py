"""Column functions and column shaping on small rows built here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from factorlens.functions.dates import parse_reporting_date
from factorlens.functions.measures import earnings_yield, enterprise_value, legacy_text_rating, weighted_rating
from factorlens.functions.numbers import is_number_text, parse_integer, parse_number
from factorlens.functions.stamps import ns_to_timestamp, timestamp_to_ns
from factorlens.operators import columns as cols
from factorlens.operators.latest import latest_snapshot, latest_statement


def test_number_text_rules(spark):
    texts = ["1,234.5", "", "-", "n/a", "1d", "-42", "1,200.00 / 900.00", None, "7.", " 3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["v"], r["ok"]) for r in df.select(parse_number("t").alias("v"), is_number_text("t").alias("ok")).collect()]
    assert got == [(1234.5, True), (None, False), (None, False), (None, False), (None, False), (-42.0, True),
                   (None, False), (None, False), (None, False), (None, False)]
    ints = [r[0] for r in df.select(parse_integer("t")).collect()]
    assert ints[5] == -42 and ints[0] is None


def test_enterprise_value_and_yield_rules(spark):
    rows = [(2000.0, 916.0, 400.0, 292.0), (100.0, 0.0, 100.0, 5.0), (100.0, 0.0, 100.0, -5.0),
            (10.0, 0.0, 20.0, -4.0), (float("nan"), 1.0, 1.0, 1.0), (100.0, 0.0, 100.0, 0.0)]
    df = spark.createDataFrame(rows, "market_cap double, total_liabilities double, cash double, operating_profit double")
    df = df.withColumn("enterprise_value", enterprise_value())
    plain = [r[0] for r in df.select(earnings_yield()).collect()]
    inf = [r[0] for r in df.select(earnings_yield(on_zero="inf")).collect()]
    assert plain[0] == 292 / 2516 * 100 == 11.605723370429253
    assert plain[1] is None and plain[2] is None and plain[5] is None
    assert plain[3] == 40.0  # a loss over a negative enterprise value gives a positive yield
    assert plain[4] is None  # NaN input counts as missing
    assert inf[1] == float("inf") and inf[2] == float("-inf") and inf[5] is None


def test_analyst_scores(spark):
    df = spark.createDataFrame(
        [(8, 0, 5, 0, 1, "8", "0", "5"), (10, 0, 2, 0, 0, "10", "0", "2"), (2, 2, 2, 0, 0, "", "2", "2"), (None, 1, 1, 1, 1, None, "1", "1")],
        "buy int, overweight int, hold int, underweight int, sell int, b string, o string, h string",
    )
    got = df.select(weighted_rating().alias("s"), legacy_text_rating("b", "o", "h").alias("t")).collect()
    assert [r["s"] for r in got] == [25, 32, 12, None]
    assert [r["t"] for r in got] == ["888005", "101010002", None, None]
    assert "101010002" < "222007"


def test_reporting_dates(spark):
    texts = ["31 Mar 2023", "31 Feb 2020", "31 Apr 2021", "1 Mar 2023", "31 MAR 2023", None, "29 Feb 2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_reporting_date("t")).collect()]
    assert got == [datetime.date(2023, 3, 31), None, None, None, None, None, datetime.date(2024, 2, 29)]


def test_epoch_nanoseconds_round_trip(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(1528877729144248000,)], "ns long")
    r = df.select(ns_to_timestamp("ns").alias("ts")).select("ts", timestamp_to_ns("ts").alias("back")).first()
    assert r["ts"].replace(tzinfo=None) == datetime.datetime(2018, 6, 13, 8, 15, 29, 144248)
    assert r["back"] == 1528877729144248000


def test_column_shaping(spark):
    df = spark.createDataFrame([("a", 1, None), (None, None, None), ("b", None, float("nan"))], "t string, n int, x double")
    with pytest.raises(KeyError):
        cols.drop_columns_strict(df, ["n", "absent"])
    assert cols.drop_columns_strict(df, ["n"]).columns == ["t", "x"]
    assert cols.move_column_first(df, "x").columns == ["x", "t", "n"]
    assert cols.rename_columns(df, {"t": "ticker", "absent": "y"}).columns == ["ticker", "n", "x"]
    assert cols.drop_empty_rows(df).count() == 2


def test_join_with_suffixes_and_drifting_union(spark):
    left = spark.createDataFrame([("A", "n1", 1.0)], "ticker string, name string, v double")
    right = spark.createDataFrame([("A", "n2", "buy")], "ticker string, name string, consensus string")
    j = cols.join_with_suffixes(left, right, ["ticker"])
    assert j.columns == ["ticker", "name_x", "v", "name_y", "consensus"]
    a = spark.createDataFrame([(1, 2.0)], "x int, y double")
    b = spark.createDataFrame([(3.0, "z")], "y double, w string")
    u = cols.union_drifting([a, b])
    assert u.columns == ["x", "y", "w"]
    assert sorted(((r["x"], r["y"], r["w"]) for r in u.collect()), key=repr) == sorted([(1, 2.0, None), (None, 3.0, "z")], key=repr)


def test_latest_rows_ignore_input_order(spark):
    rows = [("A", 5, "r1", 1.0), ("A", 7, "r0", None), ("A", 7, "r0", None), ("A", 3, "r9", 9.0), ("B", 1, "r1", 2.0)]
    df = spark.createDataFrame(rows, "ticker string, snapshot_ns long, run_id string, roce double")
    for part in (1, 3):
        got = sorted(tuple(r) for r in latest_snapshot(df.repartition(part)).collect())
        assert got == [("A", 7, "r0", None), ("B", 1, "r1", 2.0)]
    st = spark.createDataFrame(
        [("A", None, 0), ("A", 2022, 1), ("A", 2022, 0), ("B", None, 1), ("B", None, 0)], "ticker string, fiscal_year int, period_idx int"
    )
    assert sorted(tuple(r) for r in latest_statement(st).collect()) == [("A", 2022, 0), ("B", None, 0)]


def test_nan_to_null_keeps_other_values(spark):
    df = spark.createDataFrame([(float("nan"),), (0.0,), (None,)], "x double")
    from factorlens.functions.numbers import nans_to_nulls

    assert [r[0] for r in nans_to_nulls(df).collect()] == [None, 0.0, None]
    assert df.select(F.isnan("x")).count() == 3


def test_coerce_numeric_all_or_nothing(spark):
    from factorlens.functions.numbers import coerce_numeric

    df = spark.createDataFrame([("1", "1", "1.5"), ("2", "x", None)], "a string, b string, c string")
    out = coerce_numeric(df)
    assert [f.dataType.typeName() for f in out.schema.fields] == ["long", "string", "double"]
    assert [tuple(r) for r in out.collect()] == [(1, "1", 1.5), (2, "x", None)]


def test_command_line_lists_every_job(capsys):
    from factorlens import jobs
    from factorlens.__main__ import available_jobs, main

    assert main(["--list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(available_jobs()) and "value_quality_screen" in listed
    assert all(callable(getattr(jobs, n)) for n in listed)


def test_page_urls_keep_tickers_verbatim(spark):
    from factorlens.sources.pages import DEFAULT_LAYOUT as L

    # made-up tickers: a trailing dot, lower case and a doubled dot
    df = spark.createDataFrame([("AB.",), ("abc",), ("X..Y",)], "ticker string")
    urls = df.select(L.company_url(F.col("ticker")).alias("c"), L.ratings_url(F.col("ticker")).alias("r"))
    back = urls.select(
        L.company_ticker(F.col("c")).alias("t1"),
        L.ratings_ticker(F.col("r")).alias("t2"),
        L.is_company_url(F.col("c")).alias("ok1"),
        L.is_ratings_url(F.col("r")).alias("ok2"),
        L.is_company_url(F.col("r")).alias("cross"),
    ).collect()
    assert [(r["t1"], r["t2"]) for r in back] == [("AB.", "AB."), ("abc", "abc"), ("X..Y", "X..Y")]
    assert all(r["ok1"] and r["ok2"] and not r["cross"] for r in back)


def test_coerce_numeric_with_blanks_and_empty_columns(spark):
    from factorlens.functions.numbers import coerce_numeric

    df = spark.createDataFrame([("", None, "n/a"), ("3", None, "4")], "a string, b string, c string")
    out = coerce_numeric(df)
    assert [f.dataType.typeName() for f in out.schema.fields] == ["long", "long", "string"]
    assert [tuple(r) for r in out.collect()] == [(None, None, "n/a"), (3, None, "4")]

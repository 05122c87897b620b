"""Jobs started from the command line: their options, and tables in a database."""

from __future__ import annotations

import pytest

from factorlens import jobs
from factorlens.__main__ import main
from factorlens.functions.numbers import nans_to_nulls
from factorlens.session import work_path
from factorlens.sources.tables import read_jdbc
from tests.helpers import rows_of


def test_options_reach_the_job(spark, odd, tmp_path):
    target, out = work_path(spark, "target"), str(tmp_path / "out")
    options = ["--target", target, "--run-id", "r-1", "--n", "4", "--weights", "buy=2,sell=-1"]
    assert main(["publish_screen", odd, "--out", out, *options]) == 0
    rows = spark.read.parquet(out).where("run_id = 'r-1'")
    weights = {"buy": 2, "overweight": 0, "hold": 0, "underweight": 0, "sell": -1}
    want = jobs.screen_run(spark, odd, n=4, weights=weights)
    assert rows_of(rows.select("ticker", "final_rank")) == rows_of(want.select("ticker", "final_rank"))


@pytest.mark.parametrize("options", [["--n", "3"], ["--out-table", "t"], ["--out", "jdbc:x:y"], ["--weights", "best=1"]])
def test_options_that_do_not_fit_are_refused(options, capsys):
    with pytest.raises(SystemExit):
        main(["latest_usable_fetch", "folder", *options])
    assert "error" in capsys.readouterr().err


def test_a_database_can_hold_the_tables_and_the_result(spark, odd):
    # an embedded in-memory database seen only by this process; no server or port
    url = "jdbc:derby:memory:screener"
    for name in ("fund_snapshots", "balance_history", "screen_history", "fetched_pages"):
        table = nans_to_nulls(spark.read.parquet(f"{odd}/{name}.parquet"))  # this database has no NaN
        if name == "fetched_pages":
            table = table.withColumn("fetched_at", table.fetched_at.cast("timestamp"))
        table.write.jdbc(f"{url};create=true", name, mode="overwrite")
    assert main(["screen_run", url, "--out", url, "--out-table", "shortlist"]) == 0
    assert rows_of(read_jdbc(spark, url, "shortlist")) == rows_of(jobs.screen_run(spark, odd))

"""Jobs that write to a lasting target: one copy after a second run, and their rejects beside it."""

from __future__ import annotations

import pytest

from factorlens import jobs
from factorlens.plans import publish
from factorlens.session import work_path
from factorlens.store import Store
from tests.helpers import rows_of


def test_second_run_leaves_one_copy_and_rejects(spark, odd):
    target = work_path(spark, "lasting")
    once = [rows_of(job(spark, odd, target=target)) for job in (jobs.fundamentals_snapshot, jobs.statement_merge_upsert, jobs.screen_run)]
    again = [rows_of(job(spark, odd, target=target)) for job in (jobs.fundamentals_snapshot, jobs.statement_merge_upsert, jobs.screen_run)]
    assert once == again
    assert len(rows_of(spark.read.parquet(f"{target}/fund_snapshots"))) == len(once[0])
    for name in ("fund_snapshots", "balance_history", "ratings"):
        rejects = spark.read.parquet(f"{target}/{name}_rejects")
        assert {"ticker", "url", "stage", "reason"} <= set(rejects.columns)
    failed = {r.ticker for r in spark.read.parquet(f"{target}/balance_history_rejects").collect()}
    assert failed and not failed & {r.ticker for r in spark.read.parquet(f"{target}/balance_history").collect()}


def test_membership_rejects_and_resumed_stream(spark, odd):
    target = work_path(spark, "lasting")
    jobs.index_membership(spark, odd, target=target)
    assert "reason" in spark.read.parquet(f"{target}/membership_rejects").columns
    first = rows_of(jobs.snapshot_stream_latest(spark, odd, target=target))
    assert rows_of(jobs.snapshot_stream_latest(spark, odd, target=target)) == first


def test_every_published_run_is_returned(spark, odd):
    target = work_path(spark, "lasting")
    buys_only = {"buy": 1, "overweight": 0, "hold": 0, "underweight": 0, "sell": 0}
    first = rows_of(jobs.publish_screen(spark, odd, run_id="a", target=target))
    both = rows_of(jobs.publish_screen(spark, odd, run_id="b", target=target, n=10, weights=buys_only))
    assert set(first) < set(both) and 0 < len(both) - len(first) <= 10
    assert rows_of(jobs.publish_screen(spark, odd, run_id="a", target=target)) == both


def test_a_rerun_without_rows_replaces_its_run(spark, tmp_path):
    schema = publish.RESULT_SCHEMA
    spark.createDataFrame([("old", 1.0), ("r", 2.0)], "run_id string, final_rank double").write.parquet(f"{tmp_path}/h.parquet")
    store = Store(spark, str(tmp_path), f"{tmp_path}/target")
    row = spark.createDataFrame([("r", "T", *[None] * 12)], schema)
    for rows, want in ((row, ["old", "r"]), (row.limit(0), ["old"])):
        store.append("h", rows, "r")
        assert sorted(r.run_id for r in store.history("h", schema).collect()) == want
    with pytest.raises(ValueError):
        store.append("h", row, "../r")


def _tables(spark, target):
    """All that a backfill leaves: its tables and report."""
    kept = {name: rows_of(spark.read.parquet(f"{target}/{name}")) for name in ("membership", "balance_history", "fund_snapshots", "screen_history", "screen_results", "rejects")}
    return kept | {"report": sorted(r.value for r in spark.read.text(f"{target}/screen_report").collect())}


def test_backfill_stopped_anywhere_ends_like_a_clean_run(spark, odd, monkeypatch):
    days = ("2024-12-15", "2024-12-29")
    clean, stopped = work_path(spark, "clean"), work_path(spark, "stopped")
    want = rows_of(jobs.refresh_backfill(spark, odd, days, clean))
    append, calls = Store.append, []

    def fail_once_each(self, name, rows, run_id):
        """Write, then stop the first time each run is written: a failure made up for the test."""
        append(self, name, rows, run_id)
        if (name, run_id) not in calls and name in ("fund_snapshots", "screen_history"):
            calls.append((name, run_id))
            raise KeyboardInterrupt

    monkeypatch.setattr(Store, "append", fail_once_each)
    for _ in range(4):
        with pytest.raises(KeyboardInterrupt):
            jobs.refresh_backfill(spark, odd, days, stopped)
    assert rows_of(jobs.refresh_backfill(spark, odd, days, stopped)) == want
    assert _tables(spark, stopped) == _tables(spark, clean)
    assert {r.run_id for r in spark.read.parquet(f"{clean}/fund_snapshots").select("run_id").distinct().collect()} == {f"week-{d}" for d in days}

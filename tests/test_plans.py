"""Plan shapes that matter at scale."""

from __future__ import annotations

import re

from factorlens import jobs
from factorlens.plans import screen
from factorlens.sources.tables import read_table


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_rank_moves_only_bucket_totals_into_one_partition(spark, sf001):
    from factorlens.operators.ranking import average_rank

    stmts = read_table(spark, sf001, "balance_history").select("ticker", "period_idx", "operating_profit")
    plan = _plan(average_rank(stmts, "operating_profit", "r", ascending=False))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 3])
            assert "keys=[_bucket" in below, below


def test_screen_has_no_python_and_prunes_columns(spark, sf001):
    snaps, stmts = read_table(spark, sf001, "fund_snapshots"), read_table(spark, sf001, "balance_history")
    universe = screen.with_measures(screen.joined_latest(snaps, stmts))
    plan = _plan(universe)
    assert not re.search(r"Python|MapInArrow|ArrowEval", plan)
    schemas = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert schemas and all("activity" not in s and "high_low_52w" not in s for s in schemas)


def test_ratings_pages_filtered_before_parsing(spark, sf001):
    short = jobs._shortlist(spark, sf001)
    rows = screen.shortlist_ratings_pages(short, jobs.read_pages(spark, sf001))
    plan = _plan(rows)
    parse_at = plan.find("MapInArrow")
    assert parse_at >= 0
    # the shortlist's URL list is joined to the crawl log below the parsing step
    assert "LeftSemi" in plan[parse_at:]


def test_page_records_parse_each_page_once_and_group_nothing(spark, sf001):
    for job in (jobs.promote_header, jobs.statement_transpose, jobs.join_profile_blocks, jobs.kv_to_record):
        plan = _plan(job(spark, sf001))
        assert len(re.findall(r"^[ +*:()\d-]*MapInArrow", plan, re.M)) == 1, job.__name__
        below = plan[plan.find("MapInArrow"):]
        assert "Aggregate" not in plan[: -len(below)], job.__name__

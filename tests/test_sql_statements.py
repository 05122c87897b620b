"""Each job with a SQL statement of its result returns exactly that result.

The statements run on DuckDB over the same tables; the sample folders
include one of dirty rows (nulls, NaN, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from factorlens import jobs
from factorlens.sql import available, load

from .helpers import duck, duck_rows, rows_of

JOB_FOR = {
    "enterprise_value": jobs.enterprise_values,
    "earnings_yield": jobs.earnings_yields,
    "parse_reporting_date": jobs.parse_reporting_dates,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_equals_statement(spark, name, folder):
    from .conftest import data_dir

    base = data_dir(folder)
    job = JOB_FOR.get(name) or getattr(jobs, name)
    assert rows_of(job(spark, base)) == duck_rows(duck(base), load(name))


def test_whole_snapshot_rows_keep_every_stored_column(spark, sf0001):
    """Jobs that return snapshots as stored leave no column out."""
    stored = spark.read.parquet(f"{sf0001}/fund_snapshots.parquet").columns
    assert jobs.move_column_first(spark, sf0001).columns == ["run_id", *[c for c in stored if c != "run_id"]]
    assert jobs.table_scan(spark, sf0001).columns == ["snapshot_ts" if c == "snapshot_ns" else c for c in stored]
    for job in (jobs.last_per_key, jobs.snapshot_dedup_reruns, jobs.snapshot_stream_latest):
        assert job(spark, sf0001).columns == stored

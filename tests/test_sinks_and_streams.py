"""Writers, run histories, reports and streams: reruns, restarts and round trips."""

from __future__ import annotations

import csv
import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from factorlens import jobs
from factorlens.plans import publish
from factorlens.schemas import SCREEN_HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from factorlens.session import work_path
from factorlens.sources.sinks import append_run, overwrite_table, read_history, read_tsv, write_one_tsv, write_tsv
from factorlens.store import Store
from factorlens.streaming.snapshot_latest import run_latest_snapshot

from .conftest import data_dir
from .helpers import duck, duck_rows, rows_of
from factorlens.sql import load


def test_overwrite_replaces_schema_and_skips_empty(spark):
    target = work_path(spark, "t")
    assert overwrite_table(spark.createDataFrame([(1, "a")], "x int, y string"), target)
    assert overwrite_table(spark.createDataFrame([(2.5,)], "z double"), target)
    assert spark.read.parquet(target).columns == ["z"]
    assert not overwrite_table(spark.createDataFrame([], "q long"), target)
    assert [r["z"] for r in spark.read.parquet(target).collect()] == [2.5]


def test_rerun_replaces_only_its_own_run(spark):
    target = work_path(spark, "hist")
    hist = spark.read.parquet(os.path.join(data_dir("sf0.01"), "screen_history.parquet"))
    append_run(hist, target)
    before = read_history(spark, target, SCREEN_HISTORY_SCHEMA)
    assert before.count() == hist.count()
    run = hist.select("run_id").orderBy(F.col("run_id").desc()).first()["run_id"]
    rerun = hist.where(F.col("run_id") == run).distinct()
    append_run(rerun, target)
    append_run(rerun, target)
    after = read_history(spark, target, SCREEN_HISTORY_SCHEMA)
    assert after.where(F.col("run_id") != run).count() == hist.where(F.col("run_id") != run).count()
    assert after.where(F.col("run_id") == run).count() == rerun.count()


def test_numeric_run_ids_stay_text(spark):
    target = work_path(spark, "ids")
    rows = [("AB", "0012"), ("CD", "0012"), ("EF", "9")]
    append_run(spark.createDataFrame(rows, "ticker string, run_id string"), target)
    back = spark.read.schema("ticker string, run_id string").parquet(target)
    assert sorted((r["ticker"], r["run_id"]) for r in back.collect()) == sorted(rows)


def test_tsv_round_trip_keeps_awkward_text(spark):
    # made-up names with tabs, quotes and line breaks, as a report must survive them
    rows = [(0, "A\tB", 'say "hi"', None), (1, "line1\nline2", "", 2.5), (2, "plain", " pad ", -0.0)]
    schema = "ordinal int, ticker string, name string, final_rank double"
    df = spark.createDataFrame(rows, schema)
    target = work_path(spark, "tsv")
    write_tsv(df, target, single_file=True)
    files = [f for f in os.listdir(target.replace("file:", "")) if f.endswith(".csv")]
    assert len(files) == 1
    back = read_tsv(spark, target, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_sink_jobs_equal_their_statements(spark, sf001):
    con = duck(sf001)
    assert rows_of(jobs.sink_append(spark, sf001)) == duck_rows(con, load("sink_append"))
    tsv = jobs.sink_tsv(spark, sf001)
    hist = duck_rows(con, "SELECT * FROM screen_history")
    assert sorted(rows_of(tsv.drop("ordinal"))) == hist
    ords = sorted(r["ordinal"] for r in tsv.collect())
    assert ords == list(range(len(hist)))
    ordered = tsv.orderBy("ordinal").collect()
    keys = [(r["run_id"], r["final_rank"] is None, r["final_rank"] or 0.0, r["ticker"]) for r in ordered]
    assert keys == sorted(keys)


def test_a_large_report_is_one_file_written_by_many_tasks(spark, tmp_path):
    path = str(tmp_path / "reports" / "all.tsv")
    for n in (5000, 3000, 0):  # each replaces the one before
        rows = spark.range(n).selectExpr("cast(id as int) as ``", "if(id % 7 = 0, null, concat('a\\tb \\\"', id, '\\n')) `a\tname`".replace("\t", " "))
        write_one_tsv(rows.repartitionByRange(6, ""), path)
        assert os.path.isfile(path) and os.listdir(os.path.dirname(path)).count("all.tsv") == 1
        with open(path, newline="") as lines:
            assert next(lines) == "\ta name\n"
        assert read_tsv(spark, path, rows.schema).collect() == rows.collect()


def test_publish_twice_gives_the_same_history(spark, sf001):
    first = rows_of(jobs.publish_screen(spark, sf001))
    assert first == rows_of(jobs.publish_screen(spark, sf001))
    overlay = {r["ticker"]: r for r in jobs.analyst_overlay(spark, sf001).collect()}
    run = [r for r in jobs.publish_screen(spark, sf001).collect() if r["run_id"] == "screen-test-0001"]
    assert {r["ticker"] for r in run} == set(overlay)
    assert all(r["final_rank"] == overlay[r["ticker"]]["final_rank"] for r in run)


def test_report_and_history_of_a_screen_run(spark, sf001):
    snaps = spark.read.parquet(os.path.join(sf001, "fund_snapshots.parquet"))
    stmts = spark.read.parquet(os.path.join(sf001, "balance_history.parquet"))
    pages = spark.read.parquet(os.path.join(sf001, "fetched_pages.parquet"))
    run = publish.run_screen(snaps, stmts, pages)
    store = Store(spark, sf001)
    publish.publish_screen(run.final, store, "r1")
    publish.publish_screen(run.final, store, "r1")
    assert store.run("screen_history", "r1", SCREEN_HISTORY_SCHEMA).count() == run.overlay.count()
    lines = spark.read.text(store.path("screen_report")).collect()
    header = next(csv.reader([lines[0]["value"]], delimiter="\t"))
    assert header[0] == "" and "final_rank" in header and "value_rank" in header
    assert len(lines) == run.overlay.count() + 1


def _split_snapshots(tmp, n_files):
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "fund_snapshots.parquet"))
    # files in reverse time order, so late rows arrive after newer ones
    order = pa.compute.sort_indices(table, sort_keys=[("snapshot_ns", "descending")])
    table = table.take(order)
    folder = os.path.join(tmp, "snaps")
    os.makedirs(folder)
    step = -(-table.num_rows // n_files)
    for i in range(n_files):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder, table.schema


def test_stream_split_in_batches_and_restarted_equals_batch_latest(spark, tmp_path):
    folder, _ = _split_snapshots(str(tmp_path), 4)
    schema = spark.read.parquet(folder).schema
    target = work_path(spark, "stream")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    first = run_latest_snapshot(spark, stream, target, schema)
    again = run_latest_snapshot(spark, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder), target, schema)
    expected = duck_rows(duck(data_dir("sf0.01")), "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn FROM fund_snapshots) WHERE rn = 1")
    assert rows_of(first) == expected
    assert rows_of(again) == expected
    assert SNAPSHOT_SCHEMA.fieldNames() == first.columns


def test_jdbc_replace_and_append_in_process_database(spark, sf001):
    # an embedded in-memory database seen only by this process; no server or port
    url = "jdbc:derby:memory:factorlens_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    from factorlens.sources.sinks import write_jdbc

    hist = spark.read.parquet(os.path.join(sf001, "screen_history.parquet")).select("ticker", "run_id", "final_rank")
    types = "ticker VARCHAR(64), run_id VARCHAR(64)"
    write_jdbc(hist, url, "SCREEN", mode="overwrite", batchsize=50, properties=props, column_types=types)
    write_jdbc(hist.limit(3), url, "SCREEN", mode="append", batchsize=50, properties=props)
    back = spark.read.jdbc(url, "SCREEN", properties=props)
    assert back.count() == hist.count() + 3
    from factorlens.sources.tables import read_jdbc

    split = read_jdbc(spark, url, "SCREEN", props, partition_column="FINAL_RANK", lower_bound=0, upper_bound=400, num_partitions=4)
    assert split.rdd.getNumPartitions() == 4 and split.count() == back.count()
    write_jdbc(hist.limit(5), url, "SCREEN", mode="overwrite", properties=props, column_types=types)
    assert spark.read.jdbc(url, "SCREEN", properties=props).count() == 5


def test_upsert_by_key_replaces_whole_keys_and_is_idempotent(spark):
    from factorlens.sources.sinks import read_keyed, upsert_by_key, write_keyed

    target = work_path(spark, "keyed")
    old = spark.createDataFrame([("A", 0, 1.0), ("A", 1, 2.0), ("B", 0, 3.0), ("C", 0, 4.0)], "ticker string, p int, v double")
    write_keyed(old, target, buckets=4)
    fresh = spark.createDataFrame([("A", 0, 9.0), ("D", 0, 5.0)], "ticker string, p int, v double")
    upsert_by_key(fresh, target, buckets=4)
    once = sorted(tuple(r) for r in read_keyed(spark, target, old.schema).collect())
    upsert_by_key(fresh, target, buckets=4)
    twice = sorted(tuple(r) for r in read_keyed(spark, target, old.schema).collect())
    assert once == twice == [("A", 0, 9.0), ("B", 0, 3.0), ("C", 0, 4.0), ("D", 0, 5.0)]


def test_upsert_empties_keys_and_leaves_other_buckets_alone(spark):
    from factorlens.sources.sinks import KeyedTable, read_keyed, upsert_by_key, write_keyed

    target = work_path(spark, "keyed")
    old = spark.range(100).selectExpr("cast(id as string) ticker", "id v")
    write_keyed(old, target, buckets=16)
    before = KeyedTable.open(spark, target)
    gone = spark.createDataFrame([("5",), ("nobody",)], "ticker string")
    upsert_by_key(old.limit(0), target, replace=gone)
    after = KeyedTable.open(spark, target)
    assert sorted(r.v for r in read_keyed(spark, target, old.schema).collect()) == [i for i in range(100) if i != 5]
    assert sum(after.at.get(b) == v for b, v in before.at.items()) >= len(before.at) - 2
    # a version without a state file, as a stopped update leaves it, changes nothing
    old.withColumn("_key_bucket", F.lit(1)).write.partitionBy("_key_bucket").parquet(f"{target}/_version=stopped")
    assert read_keyed(spark, target, old.schema).count() == 99


def test_newer_page_without_tables_clears_its_cells(spark, tmp_path):
    """Both pages are made up for the test."""
    from factorlens.streaming.page_cells import run_page_cells

    kinds = "fetch_id bigint, url string, fetched_at timestamp, http_status int, fetch_error string, html string"
    table = "<table><tr><td>old</td></tr></table>"
    target, folder = work_path(spark, "page_stream"), str(tmp_path / "pages")
    for i, html in enumerate([table, "<p>nothing</p>"]):
        row = (i, "http://example.org/", datetime.datetime(2024, 12, 1 + i), 200, None, html)
        spark.createDataFrame([row], kinds).write.mode("append").parquet(folder)
        got = run_page_cells(spark, spark.readStream.schema(kinds).parquet(folder), target).collect()
        assert [r.text for r in got] == (["old"] if i == 0 else [])


def test_page_stream_newest_fetch_arriving_first(spark, tmp_path):
    from factorlens.streaming.page_cells import run_page_cells

    table = pq.read_table(os.path.join(data_dir("odd"), "fetched_pages.parquet"))
    # newest fetches first, so older fetches of a URL arrive after its winner
    table = table.take(pa.compute.sort_indices(table, sort_keys=[("fetched_at", "descending")]))
    folder = os.path.join(str(tmp_path), "pages")
    os.makedirs(folder)
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    schema = spark.read.parquet(folder).schema
    target = work_path(spark, "page_stream")
    got = run_page_cells(spark, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder), target)
    again = run_page_cells(spark, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder), target)
    batch = jobs.page_stream_extract(spark, data_dir("odd"))
    cols = ["url", "fetch_id", "table_idx", "row_idx", "col_idx", "is_header", "text"]
    assert rows_of(got.select(*cols)) == rows_of(batch) == rows_of(again.select(*cols))


def test_remove_work_files_deletes_only_what_it_made(spark, tmp_path):
    from factorlens.session import materialize, remove_work_files

    keep = os.path.join(str(tmp_path), "not_made_here")
    os.makedirs(keep)
    df = materialize(spark.range(5), "scratch")
    assert df.count() == 5
    assert remove_work_files(spark) >= 1
    assert os.path.isdir(keep)
    assert remove_work_files(spark) == 0


def test_stream_restarted_after_more_files_arrive(spark, tmp_path):
    """Stop after part of the input, add the rest, restart from saved progress."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "fund_snapshots.parquet"))
    table = table.take(pa.compute.sort_indices(table, sort_keys=[("snapshot_ns", "descending")]))
    folder = os.path.join(str(tmp_path), "snaps")
    os.makedirs(folder)
    step = -(-table.num_rows // 4)
    parts = [table.slice(i * step, step) for i in range(4)]
    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i}.parquet"))
    schema = spark.read.parquet(folder).schema
    target = work_path(spark, "stream_restart")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        return run_latest_snapshot(spark, stream, target, schema)

    run()
    for i in (2, 3):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i}.parquet"))
    final = run()
    expected = duck_rows(
        duck(data_dir("sf0.01")),
        "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn FROM fund_snapshots) WHERE rn = 1",
    )
    assert rows_of(final) == expected

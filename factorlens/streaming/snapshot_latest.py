"""Latest snapshot per company, kept up to date from a stream of snapshot rows.

Snapshot rows arrive in any order and any split into micro-batches, late
rows and exact repeats included.  Each micro-batch picks its own latest row
per ticker, compares it with the stored row of the same tickers using the
batch job's order (greatest snapshot_ns, then greatest run_id), and writes
the winners back as an upsert by ticker.  A late row older than the current
one never replaces it and a repeat changes nothing.

The latest table is bucketed by ticker, so a micro-batch rewrites only the
buckets of the tickers it touched.  Progress is saved in the stream's
checkpoint; the merge is a maximum, so a batch replayed after a restart
leaves the same table and no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.latest import latest_snapshot
from ..sources.sinks import read_keyed, rows_for_keys, upsert_by_key


def start_latest_snapshot(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps the table at ``table`` equal to the latest row per ticker."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = latest_snapshot(batch)
        stored = rows_for_keys(spark, table, newest, "ticker")
        rows = newest if stored is None else stored.unionByName(newest)
        upsert_by_key(latest_snapshot(rows), table, "ticker")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_latest_snapshot(spark: SparkSession, stream: DataFrame, target: str, schema: T.StructType) -> DataFrame:
    """Process everything the stream has, then return the latest table.

    ``target`` holds the table and the stream's saved progress; calling again
    with the same target resumes where the last run stopped.
    """
    table = f"{target}/table"
    query = start_latest_snapshot(stream, table, f"{target}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_keyed(spark, table, schema)

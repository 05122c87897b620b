"""Table cells of each URL's newest usable fetch, kept up to date from a stream of fetches.

Fetches arrive in any order and batch split.  Each micro-batch picks its
newest usable fetch per URL and compares it with the stored winner; only the
fetches that win are parsed, and their URLs' cells are replaced as a whole
(an upsert by URL), so cells of an older fetch disappear even when the newer
fetch arrived first.  A fetch older than the winner changes nothing, and so
does an exact repeat.

Winners and cells are tables bucketed by URL, so a micro-batch rewrites only
the buckets of the URLs it changed.  Cells are written before winners: a
batch replayed after a stop recomputes the same changes (or none, once the
winners are stored), so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..session import materialize, release
from ..sources.html_cells import CELL_FIELDS, extract_tables, long_cells
from ..sources.pages import usable_fetches
from ..sources.sinks import read_keyed, rows_for_keys, upsert_by_key

CELLS_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("fetch_id", T.LongType())] + CELL_FIELDS)


def start_page_cells(
    stream: DataFrame, winners: str, cells: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps the winners and cells tables at ``winners`` and ``cells`` current."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = usable_fetches(batch.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")))
        stored = rows_for_keys(spark, winners, fresh, "url")
        if stored is None:
            changed = fresh
        else:
            current = stored.select("url", F.struct("fetched_at", "fetch_id").alias("_cur"))
            changed = (
                fresh.join(current, "url", "left")
                .where(F.col("_cur").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_cur")))
                .drop("_cur")
            )
        # the tables of the batch's winning pages, parsed and written once: both upserts read them, some more than once
        changed = materialize(extract_tables(changed, ["url", "fetch_id", "fetched_at"]), "changed_pages")
        new_cells = long_cells(changed, ["url", "fetch_id"])
        upsert_by_key(new_cells, cells, "url", replace=changed.select("url"))
        upsert_by_key(changed.select("url", "fetch_id", "fetched_at"), winners, "url")
        release(changed)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_page_cells(spark: SparkSession, stream: DataFrame, target: str) -> DataFrame:
    """Process everything the stream has, then return the current cells."""
    query = start_page_cells(stream, f"{target}/winners", f"{target}/cells", f"{target}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_keyed(spark, f"{target}/cells", CELLS_SCHEMA)

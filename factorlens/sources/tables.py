"""Reading the stored tables.

Each stored table is one Parquet dataset under a base folder, or a table of a
database when the base is a ``jdbc:`` address.  Readers apply the declared
types; filters and projections written after them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import nans_to_nulls
from ..functions.stamps import ns_to_timestamp


def table_path(base: str, name: str) -> str:
    """Where stored table ``name`` lives under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


#: columns by whose range a database table is read in parallel
RANGE_COLUMNS = {
    "fund_snapshots": "snapshot_ns",
    "screen_history": "snapshot_ns",
    "balance_history": "fiscal_year",
    "fetched_pages": "fetch_id",
}


def is_database(base: str) -> bool:
    """True when the tables lie in a database rather than a folder."""
    return base.startswith("jdbc:")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A whole stored table.

    From a database, the growing tables are read by as many range queries as
    there are shuffle partitions, between the column's least and greatest value.
    """
    if not is_database(base):
        return spark.read.parquet(table_path(base, name))
    whole = read_jdbc(spark, base, name)
    column = next((c for c in whole.columns if c.lower() == RANGE_COLUMNS.get(name)), None)
    if column is None:
        return _lower_case(whole)
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(base).quoteIdentifier(column)
    least, greatest = read_jdbc(spark, base, f"(select min({quoted}) a, max({quoted}) b from {name}) bounds").first()
    if least is None:
        return _lower_case(whole)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _lower_case(read_jdbc(spark, base, name, None, column, least, greatest + 1, n))


def _lower_case(df: DataFrame) -> DataFrame:
    """Column names in lower case, whatever the database makes of them."""
    return df.toDF(*[c.lower() for c in df.columns])


def read_pages(spark: SparkSession, base: str) -> DataFrame:
    """The crawl log, with fetched_at as a UTC timestamp."""
    df = read_table(spark, base, "fetched_pages")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def read_sources(spark: SparkSession, base: str, enabled_only: bool = True) -> DataFrame:
    """The index sources, by default only the enabled ones."""
    df = read_table(spark, base, "index_sources")
    return df.where(F.col("enabled")) if enabled_only else df


def scan_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot history with NaN as null and the nanosecond stamp as a timestamp.

    Texts are returned as stored; snapshot_ts takes snapshot_ns's place.
    """
    cols = []
    for c in nans_to_nulls(snapshots).columns:
        cols.append(ns_to_timestamp("snapshot_ns").alias("snapshot_ts") if c == "snapshot_ns" else F.col(c))
    return nans_to_nulls(snapshots).select(*cols)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole table from a JDBC source; connection settings come from the caller.

    With ``partition_column`` (a numeric, date or timestamp column) and its
    bounds, the read is split into ``num_partitions`` parallel range queries
    instead of one connection reading everything.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )

"""Writers: replace a table, append a run, write a tab-separated report.

Parquet targets are written with Spark's writers.  A history is partitioned
by ``run_id`` and appended with dynamic partition overwrite, so rerunning a
run after a stop replaces that run's rows and nothing else.  JDBC targets use
Spark's JDBC writer with a batch size; connection settings always come from
the caller.  Write errors are raised, never swallowed.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import hadoop_path, materialize, work_path


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def overwrite_table(df: DataFrame, path: str, skip_empty: bool = True, stage: bool = True) -> bool:
    """Replace the Parquet table at ``path``, schema included.

    An empty input leaves an existing target unchanged (returns False).  The
    input is written once to the shared folder first, so checking for rows
    and writing the target do not compute it twice; pass ``stage=False`` for
    an input that is already a written table.
    """
    if skip_empty:
        if stage:
            df = materialize(df, "staged")
        if _is_empty(df):
            return False
    df.write.mode("overwrite").parquet(path)
    return True


def append_run(df: DataFrame, path: str, run_col: str = "run_id") -> None:
    """Append a run to a history partitioned by ``run_col``.

    Only the partitions of the runs present in ``df`` are replaced, so a
    repeated or resumed run leaves one copy of its rows.  A missing target is
    created.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_col)
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A run-partitioned history read back with its declared schema and column order.

    The declared schema keeps run ids such as ``0123456789`` as text rather
    than letting partition discovery infer numbers.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def write_tsv(df: DataFrame, path: str, single_file: bool = False, header: bool = True) -> None:
    """Overwrite a tab-separated report with a header row.

    Nulls become empty fields; text holding tabs, quotes or new lines is
    quoted.  ``single_file`` writes one file (use it only for bounded reports,
    since it funnels the rows through one task; see ``write_one_tsv``).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_one_tsv(df: DataFrame, path: str) -> None:
    """Overwrite the file ``path`` with a tab-separated report of any size, under one header row.

    The parts are written by parallel tasks and then joined by the file system,
    which a distributed one does without moving their content.  Rows keep the
    order of ``df``.  The file replaces an earlier one only when it is complete.
    """
    spark = df.sparkSession
    jvm, parts = spark.sparkContext._jvm, work_path(spark, "report_parts")
    write_tsv(df, parts, header=False)
    fs, folder = hadoop_path(spark, parts)
    files = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-") and f.getLen() > 0]
    files.sort(key=lambda f: f.getName())
    local = is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem")
    store = fs.getRawFileSystem() if local else fs
    head = whole = hadoop_path(spark, f"{parts}/header.tsv")[1]
    out = store.create(head, True)
    out.write(bytearray(("\t".join(_tsv_field(c) for c in df.columns) + "\n").encode()))
    out.close()
    if local:  # joins into a new file; a distributed file system appends to the first
        whole, files = hadoop_path(spark, f"{parts}/whole.tsv")[1], [head, *files]
    if files:
        sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(files))
        for i, file in enumerate(files):
            sources[i] = file
        store.concat(whole, sources)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    target = fs.makeQualified(hadoop_path(spark, path)[1])
    fs.mkdirs(target.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(whole), target, options)


def _tsv_field(text: str) -> str:
    """A column name as the report's writer would quote it."""
    return '"' + text.replace('"', '""') + '"' if re.search(r'["\t\n\r]', text) else text


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_tsv`` with its declared schema.

    An unquoted empty field reads as null and a quoted one (``""``) as an
    empty string; the null marker is set to a character reports never hold so
    that the two stay apart.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .option("enforceSchema", True)
        .csv(path)
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batchsize: int = 1000,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Write to a JDBC table (replace or append); connection settings come from the caller."""
    w = df.write.mode(mode).option("batchsize", batchsize)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties or {})


KEY_BUCKET, VERSION = "_key_bucket", "_version"
ROWS_PER_BUCKET = 200_000
_MADE_VERSIONS: set[str] = set()


@dataclass
class KeyedTable:
    """A table in hash buckets of a key, each bucket in the version that wrote it last.

    ``path`` holds a folder for every version and numbered state files; the
    newest state names each bucket's version.  An update writes only the
    buckets it touches, as a new version, and counts once its state file is in
    place: a stop before that leaves the table as it was.
    """

    spark: SparkSession
    path: str
    number: int = 0
    buckets: int = 0
    at: dict[str, str] = field(default_factory=dict)

    def _fs(self, name: str = ""):
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """The table as last updated; None when there is none."""
        table = cls(spark, path)
        fs, folder = table._fs()
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        states = [int(n[6:-5]) for n in names if n.startswith("state-") and n.endswith(".json")]
        if not states:
            return None
        table.number = max(states)
        said = json.loads(spark.read.text(f"{path}/state-{table.number}.json", wholetext=True).first()[0])
        table.buckets, table.at = said["buckets"], said["at"]
        return table

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, only: set[int] | None = None) -> DataFrame | None:
        """The rows of all buckets, or of some; None when those are empty."""
        paths = [f"{self.path}/{VERSION}={v}/{KEY_BUCKET}={b}" for b, v in self.at.items() if only is None or int(b) in only]
        return self.spark.read.parquet(*paths) if paths else None

    def update(self, rows: DataFrame, key: str, touched: set[int] | None = None) -> None:
        """Make ``rows`` the content of the touched buckets (default: of the table)."""
        version = uuid.uuid4().hex
        folder = f"{VERSION}={version}"
        by_bucket = rows.withColumn(KEY_BUCKET, self.bucket_of(key)).repartition(KEY_BUCKET)
        by_bucket.write.partitionBy(KEY_BUCKET).parquet(f"{self.path}/{folder}")
        _MADE_VERSIONS.add(version)
        fs, made = self._fs(folder)
        names = [f.getPath().getName() for f in fs.listStatus(made)]
        before = self.at
        self.at = {} if touched is None else {b: v for b, v in before.items() if int(b) not in touched}
        self.at |= {n.partition("=")[2]: version for n in names if n.startswith(KEY_BUCKET)}
        self.number += 1
        _, part = self._fs(f"part-{version}.json")
        out = fs.create(part)
        out.write(bytearray(json.dumps({"buckets": self.buckets, "at": self.at}).encode()))
        out.close()
        if not fs.rename(part, self._fs(f"state-{self.number}.json")[1]):
            raise RuntimeError(f"{self.path} was updated by another job")
        for bucket, old in before.items():  # replaced content, if this process wrote it
            if self.at.get(bucket) != old and old in _MADE_VERSIONS:
                fs.delete(self._fs(f"{VERSION}={old}/{KEY_BUCKET}={bucket}")[1], True)


def write_keyed(df: DataFrame, path: str, key: str = "ticker", buckets: int | None = None) -> None:
    """Write a table in hash buckets of ``key`` (replacing it), by default one for each 200,000 rows."""
    table = KeyedTable.open(df.sparkSession, path) or KeyedTable(df.sparkSession, path)
    table.buckets = buckets or max(8, -(-df.count() // ROWS_PER_BUCKET))
    table.update(df, key)


def _touched(keys: DataFrame, table: KeyedTable, key: str) -> set[int]:
    """The buckets of the keys: at most as many numbers as the table has buckets."""
    return {r[0] for r in keys.select(table.bucket_of(key)).distinct().collect()}


def rows_for_keys(spark: SparkSession, path: str, keys: DataFrame, key: str = "ticker") -> DataFrame | None:
    """Rows of a keyed table whose key is listed in ``keys``; None when there are none to look through.

    Only the buckets of the listed keys are scanned.
    """
    table = KeyedTable.open(spark, path)
    current = table.read(_touched(keys, table, key)) if table else None
    return None if current is None else current.join(keys.select(key).distinct(), key, "left_semi")


def upsert_by_key(
    fresh: DataFrame, path: str, key: str = "ticker", buckets: int | None = None, replace: DataFrame | None = None
) -> None:
    """Replace, in a table written by ``write_keyed``, every key of ``replace``
    (default: the keys present in ``fresh``) by the rows of ``fresh``.

    Keys of ``replace`` without fresh rows disappear.  Only the buckets of
    these keys are written; all others keep their files.  A missing table is
    created.  Running the same upsert twice leaves the same rows.  A table
    that has outgrown its buckets is dealt out anew.
    """
    spark = fresh.sparkSession
    table = KeyedTable.open(spark, path)
    if table is None:
        write_keyed(fresh, path, key, buckets)
        return
    keys = (replace if replace is not None else fresh).select(key).distinct()
    touched = _touched(keys, table, key)
    if not touched:
        return
    current = table.read(touched)
    rows = fresh if current is None else current.join(keys, key, "left_anti").select(*fresh.columns).unionByName(fresh)
    table.update(rows, key, touched)
    everything = table.read()
    if everything is not None and everything.count() > 2 * ROWS_PER_BUCKET * table.buckets:
        write_keyed(everything, path, key)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by ``write_keyed``, with the columns of ``schema``; empty when there is none."""
    table = KeyedTable.open(spark, path)
    rows = table.read() if table else None
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())

"""Stored tables that jobs both read and extend.

A store lays the results of earlier runs over the tables of a base folder or
database.
Replaced tables (membership, statements) are read from the target folder once
they are there.  Histories keep the base folder's rows and add one folder for
each run, so nothing is copied and a repeated run replaces only itself, also
when it has no rows this time.  Without a target folder the results go to a new
work folder, and only this process sees them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .session import hadoop_path, work_path
from .sources.page_tables import PageTables
from .sources.sinks import overwrite_table
from .sources.tables import is_database, read_table, table_path

#: run ids become folder names
RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class Store:
    """The tables of ``base`` with the changes kept in ``target``."""

    def __init__(self, spark: SparkSession, base: str, target: str | None = None) -> None:
        self.spark, self.base = spark, base
        self.target = target.rstrip("/") if target else work_path(spark, "target")

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def _exists(self, path: str) -> bool:
        fs, at = hadoop_path(self.spark, path)
        return fs.exists(at)

    @property
    def page_tables(self) -> PageTables:
        """The parsed pages, shared by all jobs with this target."""
        return PageTables(self.spark, self.path("page_tables"))

    # -- tables that are replaced as a whole ------------------------------

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table as last replaced, else the base's; with ``schema``, for tables that only jobs make, else an empty one."""
        if self._exists(f"{self.path(name)}/_SUCCESS"):
            return self.spark.read.parquet(self.path(name))
        return read_table(self.spark, self.base, name) if schema is None else self.spark.createDataFrame([], schema)

    def replace(self, name: str, rows: DataFrame, stage: bool = True) -> bool:
        """Replace a table, but never by an empty result; says whether it did."""
        return overwrite_table(rows, self.path(name), stage=stage)

    # -- histories that grow by runs --------------------------------------

    def _run_path(self, name: str, run_id: str) -> str:
        if not RUN_ID.fullmatch(run_id):
            raise ValueError(f"a run id may hold letters, digits, '.', '_' and '-': {run_id!r}")
        return f"{self.path(name)}/run_id={run_id}"

    def runs(self, name: str) -> list[str]:
        """Ids of the runs stored in the target: one name for each run, however many rows it has."""
        fs, folder = hadoop_path(self.spark, self.path(name))
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n.partition("=")[2] for n in names if n.startswith("run_id="))

    def append(self, name: str, rows: DataFrame, run_id: str) -> None:
        """Store ``rows`` as the whole content of a run of a history, in place of an earlier run of this id."""
        rows.drop("run_id").write.mode("overwrite").parquet(self._run_path(name, run_id))

    def run(self, name: str, run_id: str, schema: T.StructType) -> DataFrame:
        """The rows of one stored run; none when it was not stored."""
        if run_id not in self.runs(name):
            return self.spark.createDataFrame([], schema)
        own = T.StructType([f for f in schema.fields if f.name != "run_id"])
        return self.spark.read.schema(own).parquet(self._run_path(name, run_id)).withColumn("run_id", F.lit(run_id)).select(*schema.fieldNames())

    def history(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a history: the base folder's, but for runs stored since, and those of the stored runs."""
        runs = self.runs(name)
        stored = self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames()) if runs else None
        if not (is_database(self.base) or self._exists(table_path(self.base, name))):
            return self.spark.createDataFrame([], schema) if stored is None else stored
        earlier = read_table(self.spark, self.base, name)
        earlier = earlier.select(*[F.col(f.name) if f.name in earlier.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return earlier if stored is None else earlier.where(~F.col("run_id").isin(runs)).unionByName(stored)

    # -- which steps are finished -----------------------------------------

    def finished(self, step: str) -> bool:
        """Whether ``finish`` was called for this step, by this or an earlier process."""
        return self._exists(self.path(f"finished/{step}"))

    def finish(self, step: str) -> None:
        """Note that a step and all it writes are complete."""
        fs, mark = hadoop_path(self.spark, self.path(f"finished/{step}"))
        fs.create(mark, True).close()

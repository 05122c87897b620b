"""Session settings and the shared work folder.

Jobs that write (sinks, streaming progress, materialized intermediates) put
their files under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC, as the stored stamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


_MADE: list[str] = []
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Folders handed out here are remembered, so ``remove_work_files`` can
    delete exactly what this process made and nothing else.
    """
    path = f"{checkpoint_root(spark)}/factorlens/{name}-{uuid.uuid4().hex}"
    _MADE.append(path)
    return path


def remove_work_files(spark: SparkSession) -> int:
    """Delete the work folders this process made; returns how many existed.

    Call it once the DataFrames read from them are no longer needed.
    """
    removed = 0
    while _MADE:
        removed += _delete(spark, _MADE.pop())
    return removed


def hadoop_path(spark: SparkSession, name: str):
    """The file system that holds ``name``, and the path in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _delete(spark: SparkSession, folder: str) -> bool:
    fs, path = hadoop_path(spark, folder)
    return fs.exists(path) and fs.delete(path, True)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for distributed ranking: one per shuffle partition."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    Cuts the lineage so that later stages neither recompute the input nor
    depend on executors that may be lost, and lets several consumers share
    one computation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[out] = path
    return out


def release(*frames: DataFrame) -> None:
    """Delete the tables ``materialize`` wrote for these frames, once nothing reads them any more."""
    for df in frames:
        path = _WRITTEN.pop(df, None)
        if path in _MADE:
            _MADE.remove(path)
            _delete(df.sparkSession, path)

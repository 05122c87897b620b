"""From raw documents to token files, in five stages.

Each stage takes what its predecessor kept and is written before the next one
reads it.  With a target folder, a run that was stopped goes on with the first
stage that is not finished there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.mixing import in_mixed_order
from factorlens.llm.phrase_index import drop_contaminated
from factorlens.llm.queries import END_ID, tokenizer_file
from factorlens.llm.repetition import keep_good
from factorlens.llm.simhash import keep_first_of_each
from factorlens.llm.token_files import read_tokens, write_tokens
from factorlens.session import hadoop_path, work_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, stored in the order in which the sources follow their target weights."""
    return in_mixed_order(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files in the order the documents are stored in, and each document's place in them."""
    out = work_path(spark, "tokens")
    stored = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    write_tokens(docs.select("doc_id", "text", *stored), out, tokenizer_file(), END_ID, order=["file", "row"])
    return read_tokens(spark, out)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mixing", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All stages over the documents of a folder of tables; stages finished in ``target`` are read from there.

    Document ids are taken to be unique.  Of near duplicates without an id, or
    with one that others share, more than one may stay.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        step = name.replace(" ", "_")
        path = f"{target}/{number}_{step}" if target else work_path(spark, step)
        fs, done = hadoop_path(spark, f"{path}/_SUCCESS")
        if not fs.exists(done):
            stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs

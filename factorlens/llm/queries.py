"""One query for each corpus operator: from a folder of tables to one row per document, page or call.

Operators keep texts, spans and files; the queries reduce these to short
columns (sizes, checksums, verdicts) that are cheap to keep and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .importance import resample
from .line_spread import drop_boilerplate
from .main_text import extract_main_text
from .mixing import mix_sources
from .phrase_index import contamination
from .repeated_passages import drop_repeated_passages
from .repetition import repetition_scores
from .sharding import shuffle_into_shards
from .simhash import near_duplicates
from .token_files import read_tokens, write_tokens
from .warc import read_archives, write_archives

SHARDS = 40
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten sources or more share."""
    return drop_boilerplate(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes found twice are cut out."""
    left = drop_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, with repeated payloads as revisits."""
    archive = work_path(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archive)
    return read_archives(spark, archive).drop("html")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return repetition_scores(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a uniform shuffle over 40 shards of equal row counts."""
    text = F.col("text")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("bigint").alias("text_crc32"),
    )
    placed = shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mixture that gives small sources more than their share."""
    return mix_sources(_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as flat files and summed up from these."""
    out = work_path(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), out, tokenizer_file(), END_ID)
    return read_tokens(spark, out)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document, and the rank of the tenth drawn to resemble the benchmark."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and the like."""
    texts = extract_main_text(_table(spark, folder, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))

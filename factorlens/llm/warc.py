"""Web archives (WARC) whose records share a Zstandard dictionary.

Each archive begins with a skippable frame that holds a dictionary built from
the archive's own first records; every record follows as a frame of its own,
so one can be read without those before it.  Of pages with the same payload
only one is stored as a response; the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import sys
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..session import default_buckets
from .files import open_store, put_whole

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: a skippable frame's number, as the archive format for Zstandard fixes it
DICTIONARY_FRAME = 0x184D2A5D
#: what the dictionary is built from at most, and its own size at most (a tenth of the sample in small archives)
SAMPLE_BYTES, DICTIONARY_BYTES = 8 << 20, 64 << 10
READ_BYTES = 1 << 20
RECORD = pa.schema(
    [
        ("_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("html", pa.string()),
    ]
)


def mark_revisits(pages: DataFrame, id_col: str, html_col: str, least_bytes: int = 1000) -> DataFrame:
    """``_id``, ``_html``, ``_digest`` and ``_refers_to``: for a repeated payload the largest id, null on that row itself.

    Payloads under ``least_bytes`` are never revisits.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("_id"),
        F.coalesce(F.col("url") if "url" in pages.columns else F.lit(None), F.lit("")).alias("_url"),
        F.coalesce(html_col, F.lit("")).alias("_html"),
    ).withColumn("_digest", F.sha1(F.encode("_html", "utf-8")))
    large = F.octet_length("_html") >= least_bytes
    # only repeated payloads meet here, each with one row
    last = rows.where(large).groupBy("_digest").agg(F.max("_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1")
    joined = rows.join(last.select(F.col("_digest").alias("_d"), "_last"), large & (F.col("_digest") == F.col("_d")), "left")
    return joined.select("_id", "_url", "_html", "_digest", F.when(F.col("_last") != F.col("_id"), F.col("_last")).alias("_refers_to"))


def _name(page: int | None) -> str:
    return f"<urn:page:{'none' if page is None else page}>"


def _record(page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {_name(page)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the sampled records; None where they are too few or too alike for one."""
    try:
        return zstandard.train_dictionary(max(256, min(DICTIONARY_BYTES, sum(map(len, sample)) // 10)), sample)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", html_col: str = "html", archives: int | None = None, at: datetime | None = None) -> DataFrame:
    """Write one record for each page and return the table of files; all records are dated ``at`` (default: now).

    Each task writes a file; give ``archives`` to set their number, at the
    price of moving all payloads once more.

    A null payload is written as an empty one.  Rows that repeat an id keep a
    record each; of equal payloads the largest id is the response, and with it
    every row that has this id.  Rows with a null id are all responses.  An empty
    table gives no archives.
    """
    rows = mark_revisits(pages, id_col, html_col)
    rows = rows.repartition(archives, "_id") if archives else rows
    date = (at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page, url, html, digest, refers_to in zip(*batch.columns, strict=True):
                    yield _record(page.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), refers_to.as_py(), date)

        source, sample, size = records(), [], 0
        for record in source:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        shared, count = _dictionary(sample), [0]

        def write(out) -> None:
            if shared:
                body = shared.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(body)) + body)
            packer = zstandard.ZstdCompressor(dict_data=shared)
            for some in (sample, source):
                for record in some:
                    out.write(packer.compress(record))
                    count[0] += 1

        name = f"{folder}/{TaskContext.get().partitionId():05d}.warc.zst"
        n_bytes = put_whole(name, write)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array(count), pa.array([n_bytes])], ["name", "n_records", "n_bytes"])

    written = rows.mapInArrow(fn, "name string, n_records bigint, n_bytes bigint")
    written.write.mode("overwrite").parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def archived_records(name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, read piece by piece."""
    store, path = open_store(name)
    with store.open_input_stream(path, compression=None) as f:
        held, shared = f.read(8), None
        if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_FRAME:
            shared = zstandard.ZstdCompressionDict(f.read(struct.unpack("<I", held[4:])[0]))
            held = b""
        opener = zstandard.ZstdDecompressor(dict_data=shared)
        while held or (held := f.read(READ_BYTES)):
            frame, pieces = opener.decompressobj(), []
            while not frame.eof:
                if not held and not (held := f.read(READ_BYTES)):
                    raise ValueError(f"{name} ends inside a record")
                pieces.append(frame.decompress(held))
                held = frame.unused_data
            head, _, rest = b"".join(pieces).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]


def read_archives(spark: SparkSession, folder: str, id_col: str = "page_id") -> DataFrame:
    """Per record: its page, payload_bytes, payload_digest (hex SHA-1), record_type, refers_to, and the stored html.

    The digest of a response is worked out from the payload as read; a
    revisit has no payload of its own (null html) and gives what its headers say.
    """

    def page(name: str | None) -> int | None:
        number = (name or ":none>").rpartition(":")[2][:-1]
        return None if number == "none" else int(number)

    def fn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                for headers, block in archived_records(name):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if headers["WARC-Type"] == "response":
                        found = len(payload), hashlib.sha1(payload).hexdigest(), "response", None, payload.decode()
                    else:
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        found = length, digest, "revisit", page(headers["WARC-Refers-To"]), None
                    rows.append(dict(zip(RECORD.names, (page(headers["WARC-Record-ID"]), *found), strict=True)))
                    size += len(payload)
                    if size > 4 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.parquet(f"{folder}/files").select("name").repartition(default_buckets(spark), "name")
    return files.mapInArrow(fn, from_arrow_schema(RECORD)).withColumnRenamed("_id", id_col)

"""WARC archives as tables of chunks.

A record is a run of rows with its identifier and a chunk number, so neither side ever holds a whole payload in Python:
the writer compresses chunk after chunk into the archive, and the reader yields chunk after chunk with the digest of all
bytes so far. Archives are gzip files with one member per record. Executors reach them through the file system of their
URI, so they must lie in a folder that all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from ragloom.llm.tables import saved
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table, work_dir

CHUNK_BYTES = 1 << 20
#: Payload bytes in one batch of rows that the reader yields.
BATCH_BYTES = 8 << 20
#: Smaller payloads are stored each time they occur.
LEAST_SHARED_BYTES = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
                    ("payload_bytes", pa.int64()), ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("digest", pa.string()),
                    ("is_last", pa.bool_())])


def with_revisits(records: DataFrame, job: str) -> DataFrame:
    """Mark repeated payloads: adds ``payload_bytes, payload_digest, record_type, refers_to`` to ``id, uri, payload``.

    Of records with the same payload of at least ``LEAST_SHARED_BYTES`` the one with the smallest id is the response, as
    are repeated rows of it; the others are revisits of it. A null payload is an empty one.
    """
    records = records.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    records = records.select("*", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    shared = saved(records.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
                   .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), job)
    repeats = F.col("first_id") < F.col("id")
    return (records.join(shared, "payload_digest", "left")
            .withColumn("record_type", F.when(repeats, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(repeats, F.col("first_id"))).drop("first_id"))


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut the payloads of marked records into rows of at most ``chunk_bytes``; a revisit has one empty chunk."""
    own = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("own") / chunk_bytes).cast("int") - 1)
    return (records.withColumn("own", own).withColumn("last", last).withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("last"))))
            .select(F.col("id").cast("string").alias("record_id"), "record_type", F.col("refers_to").cast("string").alias("refers_to"),
                    "uri", "payload_bytes", "chunk_no", F.substring("own", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("chunk"),
                    F.col("payload_digest").alias("digest"), (F.col("chunk_no") == F.col("last")).alias("is_last")))


def _record_head(row: dict) -> bytes:
    is_response = row["record_type"] == "response"
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<urn:record:{row['record_id']}>",
        "WARC-Refers-To": f"<urn:record:{row['refers_to']}>" if row["refers_to"] is not None else None,
        "WARC-Target-URI": row["uri"] and row["uri"].replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the table has no time of capture
        "WARC-Payload-Digest": f"sha256:{row['digest']}", "WARC-Payload-Length": row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEAD) + row["payload_bytes"] * is_response,
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + HTTP_HEAD


def write_archives(chunks: DataFrame, folder: str, job: str) -> DataFrame:
    """Write chunk rows as archives, one for each partition, and return their ``path`` and number of ``records``.

    The rows of a record must follow each other in one partition, as ``payload_chunks`` leaves them. Each attempt of a
    task writes a file of its own and only those of finished tasks are returned, so a repeated task does no harm.
    """
    ship_package(chunks.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, records, packer = None, 0, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in CHUNKS.names}
                if out is None:
                    store, place = fs.FileSystem.from_uri(folder)
                    store.create_dir(place, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{place}/{name}", compression=None)
                if row["chunk_no"] == 0:
                    packer, records = zlib.compressobj(1, zlib.DEFLATED, 31), records + 1
                    out.write(packer.compress(_record_head(row)))
                out.write(packer.compress(row["chunk"]))
                if row["is_last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return saved(chunks.mapInArrow(write, "path string, records bigint"), job)


def archive_chunks(path: str, with_data: bool, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunk rows of one archive, read as a stream; each digest covers the payload up to and including its chunk."""
    store, place = fs.FileSystem.from_uri(path)
    urn = lambda value: value and value.removeprefix("<urn:record:").removesuffix(">")
    with store.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: expected a record, found {line[:40]!r}")
            head = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            left = int(head["content-length"])
            if head.get("content-type", "").startswith("application/http"):
                while (line := stream.readline()).strip():
                    left -= len(line)
                left -= len(line)
            row = {"record_id": urn(head["warc-record-id"]), "record_type": head["warc-type"], "refers_to": urn(head.get("warc-refers-to")),
                   "uri": head.get("warc-target-uri"), "payload_bytes": int(head.get("warc-payload-length", left)), "chunk_no": 0}
            stored = head.get("warc-payload-digest", "").removeprefix("sha256:")
            sha = hashlib.sha256()
            while True:
                chunk = stream.read(min(left, chunk_bytes))
                if len(chunk) < min(left, chunk_bytes):
                    raise ValueError(f"{path}: record {row['record_id']} ends early")
                left -= len(chunk)
                sha.update(chunk)
                digest = stored if row["record_type"] == "revisit" else sha.hexdigest()
                if not left and stored and digest != stored:
                    raise ValueError(f"{path}: record {row['record_id']} doesn't match its digest")
                yield row | {"chunk": chunk if with_data else None, "digest": digest, "is_last": not left}
                if not left:
                    break
                row["chunk_no"] += 1


def read_archives(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives in column ``path``; ``with_data=False`` checks the payloads but leaves them out."""
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for row in archive_chunks(path, with_data, chunk_bytes):
                    rows.append(row)
                    size += len(row["chunk"] or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(
        read, "record_id string, record_type string, refers_to string, uri string, payload_bytes bigint, chunk_no int, "
              "chunk binary, digest string, is_last boolean")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back: one row per page with its payload's size and digest."""
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    chunks = payload_chunks(with_revisits(pages, "page-archive"))
    archives = write_archives(chunks, work_dir(spark, "page-archive-files"), "page-archive")
    return (read_archives(archives, with_data=False).filter("is_last")
            .select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                    "record_type", F.col("refers_to").cast("bigint").alias("refers_to")))

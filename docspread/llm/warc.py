"""WARC archives in Zstandard: one frame per record, the dictionary in front.

Pages with equal payloads are stored once; the others become revisit records
that name the stored one. The reader loads the dictionary from the leading
skippable frame, decodes one frame per record, and checks every record's
headers, lengths and digest.
"""

from __future__ import annotations

import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.tables import read_table
from . import files
from .batches import prepare

SKIPPABLE = (0x184D2A5D).to_bytes(4, "little")
ZSTD = (0xFD2FB528).to_bytes(4, "little")
VERSION = b"WARC/1.1"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:docspread:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REQUIRED = ("WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length")

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_RECORDS = 200
# Payloads from this size on are stored once.
LEAST_SHARED = 1000


def record(row: dict, date: str) -> bytes:
    """One WARC record of a page; its payload is left out if the row names another page that has it."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    block = HTTP_HEAD % row["payload_bytes"] + payload
    head = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{RECORD}{'' if row['page_id'] is None else row['page_id']}>",
            "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
            "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(row["payload_digest"])).decode(),
            "WARC-Payload-Length": row["payload_bytes"]}
    if revisit:
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{RECORD}{row['refers_to']}>"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value != "")
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Compress records into one archive, with a dictionary learnt from the first of them if they are enough."""
    try:
        known = zstandard.train_dictionary(DICTIONARY_BYTES, records[:DICTIONARY_RECORDS])
        front = SKIPPABLE + len(known.as_bytes()).to_bytes(4, "little") + known.as_bytes()
    except zstandard.ZstdError:
        known, front = None, b""
    press = zstandard.ZstdCompressor(dict_data=known)
    return b"".join([front, *map(press.compress, records)])


def frames(data: bytes, chunk: int = 1 << 16) -> Iterator[bytes]:
    """Decode an archive one frame at a time."""
    known, at = None, 0
    if data[:4] == SKIPPABLE:
        at = 8 + int.from_bytes(data[4:8], "little")
        content = data[8:at]
        if content[:4] == ZSTD:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known = zstandard.ZstdCompressionDict(content)
    unpack, view = zstandard.ZstdDecompressor(dict_data=known), memoryview(data)
    while at < len(data):
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a frame")
            parts.append(frame.decompress(view[at:at + chunk]))
            at += len(view[at:at + chunk])
        at -= len(frame.unused_data)
        yield b"".join(parts)


def page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD)
    return int(number) if number else None


def parse(data: bytes) -> dict:
    """Fields of one record; raises ValueError if a header, length or digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = dict(line.decode().split(": ", 1) for line in lines)
    if version != VERSION or not found or any(name not in fields for name in REQUIRED):
        raise ValueError(f"not a WARC record: {data[:60]!r}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} has {len(rest) - 4} bytes, not {size}")
    payload = rest[:size].partition(b"\r\n\r\n")[2]
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and (sha1(payload).hexdigest() != digest or len(payload) != int(fields["WARC-Payload-Length"])):
        raise ValueError(f"record {fields['WARC-Record-ID']} has a damaged payload")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(fields["WARC-Payload-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page_of(fields.get("WARC-Refers-To")),
            "payload": payload if stored else None}


def with_revisits(pages: DataFrame) -> DataFrame:
    """Decide for each page whether its payload is stored or refers to an equal one.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the largest
    ``page_id`` keeps it; rows that repeat that id keep it too. NULL html is an
    empty payload. Digests of copies are joined to all pages, where small payloads
    get keys of their own, so that equal ones, such as all empty ones, stay spread. A large payload
    that very many pages share is split by Spark's handling of skewed joins.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).select(
        "*", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    shared = (rows.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest")
              .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(F.col("payload_digest").alias("key"), "holder"))
    own = F.concat_ws(" ", "payload_digest", "page_id", "url")
    key = F.when(F.col("payload_bytes") >= LEAST_SHARED, F.col("payload_digest")).otherwise(own)
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    return rows.withColumn("key", key).join(shared, "key", "left").select(
        "page_id", "url", "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("holder")).alias("refers_to"))


MANIFEST = pa.schema([("path", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for every page; the table ``folder/manifest`` lists the archives."""
    prepare(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def close() -> pa.RecordBatch:
            data = archive(records)
            path = files.create(f"{folder}/archives", data, ".warc.zst")
            return pa.RecordBatch.from_pylist([{"path": path, "n_records": len(records), "n_bytes": len(data)}], MANIFEST)

        for batch in batches:
            for i in range(batch.num_rows):
                records.append(record(batch.slice(i, 1).to_pylist()[0], date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()

    with_revisits(pages).mapInArrow(write, "path string, n_records long, n_bytes long").write.parquet(f"{folder}/manifest")


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def read_archives(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """One row per record of the archives named in column ``path``; a damaged record fails the read."""
    prepare(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            rows, size = [], 0
            for row in map(parse, frames(files.load(path))):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= ARCHIVE_BYTES // 8:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return paths.select("path").repartition(tasks, "path").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list the records."""
    target = fresh_location(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, spark.read.parquet(f"{target}/manifest")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

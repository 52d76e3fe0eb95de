"""Web archives: write pages as WARC files and read them back.

The writer deals the pages to shards by page_id, in order, and each task writes one
shard as a series of gzip files, one member for each record, starting a new file when
the compressed size passes a limit.  Shard borders come from a sample chosen by hash,
dates are an argument and gzip headers carry no time, so the same pages always give
the same files.

A file is written under a temporary name and moved to its own name when complete; the
manifest, written last, lists the files that belong to the archive with their digests.
Readers follow the manifest, so what a lost or repeated task leaves behind is ignored.

Pages with equal payloads of REVISIT_BYTES or more are stored once: the one with the
largest page_id is a response, the others are revisits that refer to it.  A null html
is an empty payload, a null url is left out, and a null page_id comes back as null.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.shipping import send_package
from citypulse.llm.storage import new_folder, saved, table

REVISIT_BYTES = 1000
SHARD_BYTES = 32_000_000
FILE_BYTES = 16_000_000
BORDER_SAMPLE = 1_000_000

MANIFEST = "file string, records bigint, bytes bigint, sha256 string"
RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, html and refers_to: the page that holds the payload, null for a response."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    size, digest = F.octet_length(payload), F.unhex(F.sha2(payload, 256)).alias("digest")
    keys = saved(pages.select("page_id", digest)
                 .filter(size >= revisit_bytes), "warc-digests")
    shared = saved(keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                   .filter("n > 1"), "warc-shared")
    revisits = saved(keys.join(shared, "digest").filter("page_id < refers_to")
                     .select("page_id", "digest", "refers_to").distinct(), "warc-revisits")
    return pages.select("page_id", "url", "html", digest).join(revisits, ["page_id", "digest"], "left").drop("digest")


def shard_borders(pages: DataFrame, shard_bytes: int) -> list[int]:
    """The first page_id of every shard but the first, so that shards hold about shard_bytes."""
    sizes = pages.select("page_id", (F.octet_length("html") + 500).alias("n")).filter("page_id is not null")
    rows, total = sizes.agg(F.count("*"), F.sum("n")).first()
    if not rows or total <= shard_bytes:
        return []
    share = min(1.0, BORDER_SAMPLE / rows)
    sample = sizes.filter(F.crc32(F.col("page_id").cast("string")) <= int(share * 0xFFFFFFFF)).toArrow()
    ids, n = (sample[c].to_numpy() for c in ("page_id", "n"))
    order = np.lexsort((n, ids))
    reached = np.cumsum(np.nan_to_num(n[order].astype(float)))
    wanted = np.arange(1, -(-total // shard_bytes)) * reached[-1] / -(-total // shard_bytes)
    return np.unique(ids[order][np.searchsorted(reached, wanted)]).tolist()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record, uncompressed; a revisit has the payload's headers only."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\s%]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


class ShardWriter:
    """The files of one shard; each appears under its name only when it is complete."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.path = FileSystem.from_uri(folder)
        self.shard, self.limit, self.count, self.out = shard, limit, 0, None

    def add(self, data: bytes) -> dict | None:
        """Write a record; the file's manifest entry if that completes the file."""
        if self.out is None:
            self.name = f"shard-{self.shard:06d}-{self.count:04d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self.records, self.size, self.digest = 0, 0, hashlib.sha256()
        member = gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        return self.close() if self.size >= self.limit else None

    def close(self) -> dict | None:
        if self.out is None:
            return None
        self.out.close()
        self.store.move(self.temporary, f"{self.path}/{self.name}")
        self.out, self.count = None, self.count + 1
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}


def write_archive(pages: DataFrame, folder: str, date: str, shard_bytes: int = SHARD_BYTES,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) below folder, an empty or new one, and return the manifest."""
    spark = pages.sparkSession
    send_package(spark)
    borders = shard_borders(pages, shard_bytes)
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            yield batch.append_column("shard", pa.array(np.searchsorted(borders, ids, "right"), pa.int32()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for page_id, url, html, refers_to, shard in zip(*batch.columns, strict=True):
                if writer is None:
                    writer = ShardWriter(folder, shard.as_py(), file_bytes)
                done.append(writer.add(record(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py(), date)))
        if writer:
            done.append(writer.close())
        rows = [x for x in done if x]
        yield pa.RecordBatch.from_pylist(rows, schema=MANIFEST_ARROW)

    dealt = (with_originals(pages).select("page_id", "url", "html", "refers_to")
             .mapInArrow(shards, "page_id bigint, url string, html string, refers_to bigint, shard int")
             .repartitionById(len(borders) + 1, "shard").sortWithinPartitions("page_id", "url", "html"))
    dealt.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


MANIFEST_ARROW = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()),
                            ("sha256", pa.string())])


def page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def records_in(stream) -> Iterator[dict]:
    """The records of one archive file; a payload that doesn't match its digest is an error."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            head = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(": ")
                head[name] = value
            block = lines.read(int(head["Content-Length"]))
            lines.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
            if head["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            url = head.get("WARC-Target-URI")
            yield {"page_id": page_number(head["WARC-Record-ID"]),
                   "url": url and re.sub(r"((?:%[0-9A-F]{2})+)", lambda m: bytes.fromhex(m[0].replace("%", "")).decode(errors="replace"), url),
                   "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest.hex(),
                   "record_type": head["WARC-Type"], "refers_to": page_number(head.get("WARC-Refers-To"))}


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of all records in the files that the manifest lists, payloads checked."""
    send_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for row in records_in(stream):
                        rows.append(row)
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS_ARROW)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=RECORDS_ARROW)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


RECORDS_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder and list the records read back from it."""
    folder = new_folder(spark, "warc")
    write_archive(table(spark, data_dir, "pages"), folder, date="2025-01-01T00:00:00Z")
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Writing web pages to WARC archives in sorted shards, and reading them back.

Records are range-sorted by page id; each partition becomes a shard of one or
more files of separately compressed records, rolled when a file reaches a
given compressed size. Record ids, dates, headers and digests are derived from
the data, so a repeated task writes the same bytes.

A task writes under a temporary name of its own attempt and reports what it
wrote. Once all tasks have ended, the reported files get their final names and
a manifest (name, size, records, SHA-256) is written last. A reader only trusts
files that the manifest names, so lost executors, repeated or speculative tasks
leave no half-written or doubled records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import saved

LEAST_SHARED = 100  # bytes; smaller payloads are always stored in full
FILE_BYTES = 64 << 20
GZIP = 31  # zlib's window bits for gzip members
CHUNK = 1 << 16  # compressed bytes read at once
BATCH = 1 << 23  # payload bytes returned at once
NO_DATE = "1970-01-01T00:00:00Z"
MANIFEST = {"name": pa.string(), "temporary": pa.string(), "bytes": pa.int64(), "records": pa.int64(), "sha256": pa.string()}
RECORD = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "html": pa.string(),
}


def record(kind: str, page_id, url: str | None, payload: bytes, size: int, digest: str, original, first_url) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit with headers only."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}\n{url}\n{digest}")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{name}>",
        f"WARC-Date: {NO_DATE}",
        f"WARC-Target-URI: {quoted(url)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"X-Page-ID: {'' if page_id is None else page_id}",
    ]
    if kind == "revisit":
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To-Target-URI: {quoted(first_url)}",
            f"X-Refers-To-Page-ID: {original}",
        ]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def quoted(url: str | None) -> str:
    """A header value on one line: control characters, blanks and non-ASCII percent-encoded."""
    from urllib.parse import quote

    return quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")


def parsed(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(record headers, HTTP headers, payload) of every record of an open archive."""
    data = stream.read(CHUNK)
    while data:
        member, parts = zlib.decompressobj(GZIP), []
        while not member.eof:
            if not data:
                raise ValueError("an archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data or (b"" if member.eof else stream.read(CHUNK))
        data = data or stream.read(CHUNK)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        yield fields, http, payload


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, hdfs, s3 or gs URI) and the path in it."""
    return fs.FileSystem.from_uri(folder)


def revisits(pages: DataFrame) -> DataFrame:
    """``id, digest, original, first_url`` of the pages whose payload an earlier page has too."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = saved(
        pages.filter(F.octet_length("html") >= LEAST_SHARED).select("id", "url", F.sha2(payload, 256).alias("digest")),
        "page-digests",
    )
    first = (
        known.groupBy("digest")
        .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url"))).alias("first"), F.count("*").alias("n"))
        .filter("n > 1 AND first IS NOT NULL")
    )
    later = known.join(first, "digest").filter(F.col("id").isNull() | (F.col("id") > F.col("first.id")))
    return later.select("id", "digest", F.col("first.id").alias("original"), F.col("first.url").alias("first_url"))


def shard_numbers(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int, int]:
    """Cuts the id range into shards of about equal bytes: (``slice, shard``, slice width, shards).

    Ids are counted in at most 65,537 slices of equal width, so the cuts depend
    on the data alone and not on a random sample.
    """
    ends = pages.agg(F.min("id"), F.max("id")).first()
    width = max(1, ((ends[1] or 0) - (ends[0] or 0)) >> 16)
    slices = (
        pages.groupBy(F.expr(f"id div {width}").alias("slice"))
        .agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)).cast("long")).alias("bytes"))
        .collect()
    )
    rows, shard, held = [], 0, 0
    for found in sorted(slices, key=lambda s: (s["slice"] is not None, s["slice"])):
        if held >= shard_bytes:
            shard, held = shard + 1, 0
        held += found["bytes"]
        rows.append((found["slice"], shard))
    return pages.sparkSession.createDataFrame(rows, "slice long, shard int"), width, shard + 1


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = 64 << 20) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to WARC files in ``folder``; returns the manifest.

    The payload is the html in UTF-8, empty for null. Of records with equal
    payloads of at least 100 bytes, the one with the smallest page id is a
    response and the others revisit it; rows that repeat the smallest id with
    the same payload are responses too. Records without an id come first. The
    folder must lie in storage that all executors share and pyarrow can open.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("id"), "url", "html")
    marks = saved(revisits(pages), "page-revisits")
    numbers, width, shards = shard_numbers(pages, shard_bytes)
    empty = [F.lit(None).cast("string").alias(c) for c in ("digest", "first_url")]
    rows = pages.select("id", "url", "html", empty[0], F.lit(None).cast("long").alias("original"), empty[1]).union(
        marks.select("id", F.lit(None), F.lit(None), "digest", "original", "first_url")
    )
    placed = (
        rows.withColumn("slice", F.expr(f"id div {width}"))
        .join(F.broadcast(numbers.withColumnRenamed("slice", "of")), F.col("slice").eqNullSafe(F.col("of")))
        .drop("slice", "of")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        attempt, out, done, page, seen = uuid.uuid4().hex, None, [], None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if page != row["id"]:
                    page, seen = row["id"], {}
                if row["digest"]:  # sorts before the page's own row
                    seen[row["digest"]] = (row["original"], row["first_url"])
                    continue
                payload = (row["html"] or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                original, first_url = seen.get(digest, (None, None))
                kind = "revisit" if digest in seen else "response"
                kept = b"" if digest in seen else payload
                squeeze = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                whole = record(kind, page, row["url"], kept, len(payload), digest, original, first_url)
                member = squeeze.compress(whole) + squeeze.flush()
                if out is None or size + len(member) > file_bytes and size:
                    if out:
                        out.close()
                        done[-1] += [size, count, total.hexdigest()]
                    name = f"pages-{row['shard']:06d}-{len(done):04d}.warc.gz"
                    done.append([name, f"{name}.{attempt}.tmp"])
                    out, size, count, total = system.open_output_stream(f"{path}/{done[-1][1]}", compression=None), 0, 0, hashlib.sha256()
                out.write(member)
                total.update(member)
                size, count = size + len(member), count + 1
        if out:
            out.close()
            done[-1] += [size, count, total.hexdigest()]
        columns = [pa.array([d[i] for d in done], t) for i, t in enumerate(MANIFEST.values())]
        yield pa.RecordBatch.from_arrays(columns, list(MANIFEST))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        for batch in batches:
            for name, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if system.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:  # else renamed before a retry
                    system.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    system, path = opened(folder)
    system.create_dir(path)
    schema = "name string, temporary string, bytes long, records long, sha256 string"
    ordered = placed.repartitionById(shards, "shard").sortWithinPartitions(
        F.asc_nulls_first("id"), F.desc_nulls_last("digest"), "url", "html"
    )
    written = saved(ordered.mapInArrow(write, schema), "written-archives")
    written.mapInArrow(publish, schema).drop("temporary").write.json(f"{folder.rstrip('/')}/manifest")
    return manifest(pages.sparkSession, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The committed files of an archive folder: ``name, bytes, records, sha256``."""
    return spark.read.schema("name string, bytes long, records long, sha256 string").json(f"{folder.rstrip('/')}/manifest")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the manifest's files, with its payload's size and digest.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, html`` (null for revisits). Payloads are hashed again; a record
    that does not match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for fields, http, payload in parsed(stream):
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        response = fields["WARC-Type"] == "response"
                        if response and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: a payload does not match its digest")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        ids = (int(fields[c]) if fields.get(c) else None for c in ("X-Page-ID", "X-Refers-To-Page-ID"))
                        page_id, original = ids
                        html = payload.decode() if response else None
                        rows.append((page_id, fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], original, html))
                        held += len(payload)
                        if held > BATCH:
                            yield record_batch(rows)
                            rows, held = [], 0
                yield record_batch(rows)

    def record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(RECORD.values())], list(RECORD))

    spread = files.select("name").repartitionByRange(max(1, files.count()), "name")  # one file a task
    return spread.mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string",
    )

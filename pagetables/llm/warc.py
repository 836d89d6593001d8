"""WARC archives of web pages: one gzip member per record, repeated payloads stored once."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.sources.storage import checkpointed, written

ARCHIVE_BYTES = 32 << 20
CHUNK_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that leaves the payload to the page refers_to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _uri(folder: str) -> str:
    return re.sub("^file:/(?!/)", "file:///", folder)


def write_archives(pages: DataFrame, folder: str, date: str, least_shared_bytes: int = 100) -> DataFrame:
    """Write a record per page (page_id, url, html) into archives in a new folder under folder; returns their paths.

    Of pages with equal payloads of at least least_shared_bytes, that with the smallest page_id
    is stored; the others refer to it. Null html is an empty payload. A task that runs again
    writes new files, and the result names only those of the run that counted. pyarrow must be
    able to write to the folder.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    shared = pages.filter(F.octet_length("html") >= least_shared_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    shared = written(shared.filter("pages > 1").drop("pages"))  # of known size, so that one digest on very many pages doesn't fill one task
    records = pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    target = f"{folder.rstrip('/')}/warc-{uuid4().hex}"
    filesystem, path = FileSystem.from_uri(_uri(target))
    filesystem.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(_uri(target))
        out, names = None, []
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                if out is None:
                    names.append(f"{TaskContext.get().taskAttemptId():08d}-{len(names):05d}.warc.gz")
                    out = files.open_output_stream(f"{path}/{names[-1]}", compression=None)
                page_id, url, html, digest, refers_to = row
                out.write(gzip.compress(record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), digest.as_py(), refers_to.as_py(), date), 4, mtime=0))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{target}/{name}" for name in names], pa.string())], ["path"])

    return checkpointed(records.mapInArrow(write, "path string"))


def members(archive: memoryview) -> Iterator[bytes]:
    """The records of an archive, decompressed in small steps, one gzip member after the other."""
    place = 0
    while place < len(archive):
        unzip, parts = zlib.decompressobj(zlib.MAX_WBITS | 16), []
        while not unzip.eof:
            chunk = archive[place : place + CHUNK_BYTES]
            if not len(chunk):
                raise ValueError("the archive ends within a record")
            parts.append(unzip.decompress(chunk))
            place += len(chunk)
        place -= len(unzip.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields (names in lower case), HTTP header and payload of a record, framed by its content length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length isn't that of its block")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    return fields, http, payload


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that paths lists, in file order within each.

    payload_bytes and payload_digest are those of the full payload, for revisits as well; payload
    is null for these, or if payloads is false. Each task opens its archives by itself. A stored payload that doesn't match its digest,
    or a broken frame, is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = FileSystem.from_uri(_uri(archive))
                rows, size = [], 0
                with files.open_input_file(path) as stored:
                    content = stored.read_buffer()
                for data in members(memoryview(content)):
                    fields, http, payload = parse(data)
                    is_response, digest = fields["warc-type"] == "response", fields["warc-payload-digest"].removeprefix("sha256:")
                    if is_response and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
                    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                    rows.append((_number(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], length, digest, _number(fields.get("warc-refers-to")), payload if is_response and payloads else None))
                    size += len(payload)
                    if size > ARCHIVE_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return paths.select("path").mapInArrow(read, schema)

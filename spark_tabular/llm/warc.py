"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames. A skippable frame at the end of each
bundle lists the sizes of all frames (the public "seekable format"), so a reader that knows a
record's frame and its offset there decompresses that frame alone. Any Zstandard tool can
decompress a whole bundle.

Spark's own writer commits the bundles, so they may lie on any file system that Spark can write
to, and a lost task leaves nothing half-written.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.text import map_batches, read_table
from spark_tabular.session import scratch_path

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_END = struct.pack("<I", _SEEKABLE)
_DATE = "1970-01-01T00:00:00Z"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_DATE}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The fields, the block and the end of the record that begins at ``at``."""
    split = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
    end = split + 4 + int(fields["Content-Length"])
    return fields, data[split + 4 : end], end + 4


class Bundle:
    """Collects records into frames of about ``frame_bytes`` and closes with the seek table."""

    def __init__(self, frame_bytes: int):
        self._frame_bytes, self._compressor = frame_bytes, zstandard.ZstdCompressor(level=3)
        self._open, self._frames, self._sizes = bytearray(), [], []
        self.size = 0

    def add(self, data: bytes) -> None:
        self._open += data
        if len(self._open) >= self._frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        if self._open:
            frame = self._compressor.compress(bytes(self._open))
            self._frames.append(frame)
            self._sizes.append(struct.pack("<II", len(frame), len(self._open)))
            self.size += len(frame)
            self._open = bytearray()

    def finish(self) -> bytes:
        self._close_frame()
        table = b"".join(self._sizes) + struct.pack("<IB", len(self._sizes), 0) + _END
        return b"".join([*self._frames, struct.pack("<II", _SKIPPABLE, len(table)), table])


def frame_table(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, read from the seek table at the end."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("no seek table")
    sizes = struct.iter_unpack("<II", bundle[-9 - 8 * count : -9])
    starts, at = [], 0
    for packed, _ in sizes:
        starts.append((at, packed))
        at += packed
    return starts


def read_frame(bundle: bytes, start: int, size: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(bundle[start : start + size])


def plan_records(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """page_id, digest and refers_to: of equal payloads of at least ``min_bytes`` the one with the
    largest page_id is kept and the others refer to it.

    Copies are grouped by SHA-256; counts are combined before the shuffle, and only groups with
    copies are joined back.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed = pages.select("page_id", F.sha1(payload).alias("digest"), F.when(F.length(payload) >= min_bytes, F.sha2(payload, 256)).alias("copy_of"))
    groups = keyed.where("copy_of is not null").groupBy("copy_of").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    joined = keyed.join(groups, "copy_of", "left")
    return joined.select("page_id", "digest", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, bundle_bytes: int = 32 << 20, frame_bytes: int = 256 << 10, min_revisit_bytes: int = 1000) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) into bundles below ``folder``.

    ``page_id`` must be unique. A null html is an empty payload. An empty table writes no bundle.
    """
    plan = plan_records(pages, min_revisit_bytes)
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("binary").alias("html")).join(plan, "page_id")

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            body = own.finish()[: -len(_END)]  # the writer ends every row with these bytes
            return pa.RecordBatch.from_arrays([pa.array([f"{TaskContext.get().partitionId():06d}-{number:04d}"]), pa.array([body], pa.binary())], ["bundle", "value"])

        own, number, used = Bundle(frame_bytes), 0, False
        for batch in batches:
            for row in batch.to_pylist():
                own.add(record(row["page_id"], row["url"], row["html"] or b"", row["digest"], row["refers_to"]))
                used = True
                if own.size >= bundle_bytes:
                    yield closed()
                    own, number, used = Bundle(frame_bytes), number + 1, False
        if used:
            yield closed()

    packed = rows.mapInArrow(bundles, "bundle string, value binary")
    writer = packed.select("bundle", F.col("value").cast("string").alias("value")).write.partitionBy("bundle")
    writer.option("encoding", "ISO-8859-1").option("lineSep", _END.decode("latin-1")).text(folder)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all bundles back: one row for each record with its place and what its payload holds.

    ``frame`` and ``frame_start`` name the frame, ``offset`` is where the record begins in it. A
    response's digest is computed anew and must match the record's own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content")

    def read(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "path", "frame", "frame_start", "offset")}
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            bundle = content.as_py()
            for frame, (start, size) in enumerate(frame_table(bundle)):
                data, at = read_frame(bundle, start, size), 0
                while at < len(data):
                    fields, block, end = parse_record(data, at)
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} in {path} is damaged")
                    refers = fields.get("WARC-Refers-To")
                    values = (
                        int(fields["WARC-Record-ID"][10:-1]), int(re.search(rb"Content-Length: (\d+)", head)[1]), digest, fields["WARC-Type"],
                        int(refers[10:-1]) if refers else None, path, frame, start, at,
                    )
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
                    at = end
        return out

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, path string, frame int, frame_start bigint, offset bigint"
    return map_batches(files, read, schema)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and return the index that reading the archives back gives."""
    folder = scratch_path(spark, f"warc-{uuid.uuid4().hex[:8]}")
    pages = read_table(spark, sf_dir, "pages")
    write_archives(pages, folder)
    return index_archives(spark, folder)

"""Write web pages as WARC 1.1 archives and read archives of any size in parallel.

Each record is a separate gzip member. Each read task takes a byte range, finds the first record boundary in it, and
reads every record that starts within the range, even if it ends beyond it. No index is needed.

Tasks open files through Arrow, so the folder must be on storage shared by all executors: a mounted path, HDFS or an
object store.
"""

from __future__ import annotations

import base64
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockledger.frames import join_aggregate
from stockledger.llm.buffers import CHUNK_BYTES, text_slices
from stockledger.llm.columns import null_to_empty
from stockledger.sources import files
from stockledger.sources.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# Maximum size of a DEFLATE stored (uncompressed) block. An archive nested in a payload cannot appear valid beyond this.
_LONGEST_STORED_BLOCK = 65_535

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class DamagedArchive(ValueError):
    """Raised when an archive contains bytes that do not form a complete, valid record."""


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-formatted path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it duplicates another page's payload."""
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_head.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["sha1"]).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["sha1"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to a hidden temporary file, then rename it once the write completes."""
    pages = (
        page
        for batch in batches
        for row_slice in text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task_context, (filesystem, base_path) = TaskContext.get(), _resolve_filesystem(
        folder
    )
    name = f"part-{task_context.partitionId():06d}.warc.gz"
    n_records = 0
    temp_path = f"{base_path}/_attempt-{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
            stream.write(compressor.compress(_record(page, date)) + compressor.flush())
            n_records += 1
    filesystem.move(temp_path, f"{base_path}/{name}")
    yield pa.record_batch({"file": [f"{folder}/{name}"], "n_records": [n_records]})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return each ``file`` with its ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ID is written as a response and the others as revisits of it. Null IDs sort
    lowest, and rows tied for the highest ID are all responses. Duplicate rows produce duplicate records. A null or
    empty URL is written as ``about:blank``, and other columns are ignored. Empty input writes no archives.

    The folder must be new or empty. ``level`` is the gzip compression level, and ``captured_at`` defaults to now.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = files.qualify_path(spark, folder)
    files.write_text(spark, f"{folder}/_STARTED", "")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = null_to_empty("html").cast("binary")
    # The WARC digest uses SHA-1, which has known collisions, so deduplicate on SHA-256 instead.
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_payloads = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where(F.col("n_pages") > 1)
    )
    pages_to_write = hashed_pages.join(
        materialize(duplicate_payloads), "content", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        "original",
        F.unhex(F.sha1("payload")).alias("sha1"),
    )
    manifest = materialize(
        pages_to_write.mapInArrow(
            lambda batches: _write_archive(batches, folder, date, level),
            "file string, n_records long",
        )
    )
    files.mark_complete(spark, folder)
    return manifest


class _GzipMember(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def _parse_record(record: bytes, end: int) -> _GzipMember | None:
    header, _, body = record.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        return None
    return _GzipMember(headers, body[: int(length)], end)


class _ArchiveReader:
    """Read records from an open archive through a bounded buffer."""

    def __init__(self, stream: pa.NativeFile, name: str) -> None:
        self.stream = stream
        self.name = name
        self.size = stream.size()
        self.window, self.window_start = b"", 0

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self.window_start or min(
            offset + length, self.size
        ) > self.window_start + len(self.window):
            self.window, self.window_start = (
                self.stream.read_at(min(_READ_BYTES, self.size - offset), offset),
                offset,
            )
        return self.window[
            offset - self.window_start : offset - self.window_start + length
        ]

    def _member(self, offset: int) -> _GzipMember | None:
        """Return the record at ``offset``, or None unless it is a gzip member with valid checksum, header and length."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        record = bytearray()
        while not decompressor.eof:
            data = self._read(offset, _INFLATE_BYTES)
            offset += len(data)
            try:
                record += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                record[: len(_VERSION_PREFIX)]
            ):
                return None
        return _parse_record(bytes(record), offset - len(decompressor.unused_data))

    def _is_boundary(self, offset: int) -> bool:
        """Check whether valid records run from ``offset`` to EOF, or further than a nested archive's could."""
        lookahead_end = min(offset + _LONGEST_STORED_BLOCK + 1, self.size)
        while offset < lookahead_end:
            if (member := self._member(offset)) is None:
                return False
            offset = member.end
        return True

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            data = self._read(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def records(self, start: int, stop: int) -> Iterator[tuple[int, _GzipMember]]:
        """Yield ``(offset, record)`` for each record that starts in the byte range ``[start, stop)``."""
        offset = (
            next(filter(self._is_boundary, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop and (member := self._member(offset)):
            yield offset, member
            offset = member.end
        # Look ahead for corruption near the start of the next split, which the next task would skip as payload.
        if offset < stop or not self._is_boundary(offset):
            raise DamagedArchive(
                f"{self.name} is damaged at or soon after byte {offset}"
            )


def _member_to_row(file: str, offset: int, member: _GzipMember) -> dict:
    http_head, payload = None, member.block
    if member.headers.get("content-type", "").startswith("application/http"):
        head_bytes, _, payload = member.block.partition(_BLANK_LINE)
        http_head = head_bytes.decode("latin-1")
    header_values = [
        member.headers.get(name)
        for name in ("warc-type", "warc-record-id", "warc-target-uri")
    ]
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            [file, offset, *header_values, member.headers, http_head, payload],
        )
    )


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["file"])
        rows, buffered_bytes = [], 0
        with filesystem.open_input_file(path) as stream:
            for offset, member in _ArchiveReader(stream, split["file"]).records(
                split["start"], split["stop"]
            ):
                rows.append(_member_to_row(split["file"], offset, member))
                buffered_bytes += len(member.block) + member.end - offset
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Recursively read all records from the ``*.warc.gz`` files in a folder, in splits of ``split_bytes``.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, ``headers`` (all fields, keyed by
    lowercase name), ``http_head`` (null unless the record contains an HTTP message) and ``payload``. The result is
    empty if there are no files. A corrupt or truncated archive fails the job with ``DamagedArchive`` instead of
    silently dropping records.
    """
    archive_files = spark.read.load(
        files.literal_pattern(folder),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = archive_files.where(F.col("length") > 0).select(
        F.col("path").alias("file"), "length", split_starts
    )
    splits = splits.select(
        "file", "start", F.least(F.col("start") + split_bytes, "length").alias("stop")
    )
    return splits.repartition(max(1, splits.count())).mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the original response's payload size and ``page_id``; both
    are null if that response is missing from ``records``. The digest is Base32-encoded, without the algorithm prefix.
    """
    headers = F.col("headers")
    entries = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("stored_bytes"),
            F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            "record_type",
            F.coalesce(headers["warc-refers-to"], "record_id").alias("response_id"),
        )
    )
    responses = entries.where(F.col("record_type") == "response").groupBy("response_id")
    responses = responses.agg(
        F.max("page_id").alias("response_page"),
        F.max("stored_bytes").alias("payload_bytes"),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
        "refers_to"
    )
    return join_aggregate(entries, responses, "response_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )

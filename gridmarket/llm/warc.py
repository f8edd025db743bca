"""Read and write WARC 1.1 web archives compressed with a Zstandard dictionary (``.warc.zst``).

Each archive starts with a skippable frame containing a dictionary trained on its own records. Each record is a
separate frame, which allows random access by offset, while the dictionary exploits redundancy across pages.
Large payloads are deduplicated: one copy is stored, and the other pages get revisit records that refer to it.
"""

import base64
import hashlib
import struct
import uuid
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridmarket.llm.corpus import text_or_empty
from gridmarket.llm.files import (
    group_by_output_file,
    prepare_output_folder,
    estimate_file_count,
    publishing,
    read_files,
    write_manifest,
)
from gridmarket.llm.skew import salted_lookup_join
from gridmarket.sources.folders import materialize, scratch_space

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
DICTIONARY_SAMPLE_BYTES = 4 << 20

_FRAME_HEADER_FORMAT = "<II"  # Skippable frame header: magic number and size.
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 500

_MANIFEST_SCHEMA = "file string, n_records long, record_bytes long, dictionary_bytes long, file_bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder, and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated across all archives: the page with the largest
    id gets the response record and the others get revisit records. Pages are partitioned by id into archives of about
    ``archive_bytes`` uncompressed, which bounds task memory, and the HTML is shuffled only once. ``captured_at``
    defaults to the current time.

    Null HTML is written as an empty payload. A null URL reads back as null; spaces and characters outside printable
    ASCII in a URL are percent-encoded. Duplicate rows each get a record of the same type. A page with a null id is
    written without one and is never the target of a revisit. Other columns are ignored, and empty input produces no
    archives.
    """
    spark = pages.sparkSession
    uri = prepare_output_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )

    def write_archive(
        key: tuple[pa.Scalar, ...], archive_pages: pa.Table, revisits: pa.Table
    ) -> pa.Table:
        file_name = f"pages-{key[0].as_py():08d}.warc.zst"
        sizes = _write_archive(
            uri,
            file_name,
            [
                _build_warcinfo_record(file_name, date),
                *_build_page_records(archive_pages, revisits, date),
            ],
            level,
        )
        return pa.Table.from_pylist(
            [{"file": file_name, "n_records": len(archive_pages), **sizes}]
        )

    with scratch_space(spark):
        content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
        page_hashes = materialize(
            pages.select("page_id", content_hash, F.length("payload").alias("size")),
            "page-contents",
        )
        n_archives = estimate_file_count(
            page_hashes, F.col("size") + _HEADER_BYTES, archive_bytes
        )
        revisits = _find_revisits(
            page_hashes.where(F.col("size") >= min_revisit_bytes).drop("size")
        )
        grouped_pages, grouped_revisits = (
            group_by_output_file(df, n_archives, "page_id") for df in (pages, revisits)
        )
        return write_manifest(
            grouped_pages.cogroup(grouped_revisits).applyInArrow(
                write_archive, _MANIFEST_SCHEMA
            ),
            folder,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder of archives, with each frame's ``file`` and ``offset``.

    A revisit has a null ``payload`` and the page id of its response in ``refers_to``. ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) describe the full payload for both types. A corrupt or truncated record fails the job.
    """
    return read_files(spark, folder, "*.warc.zst").mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(page_hashes: DataFrame) -> DataFrame:
    hash_groups = page_hashes.groupBy("content").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicates = salted_lookup_join(
        page_hashes,
        hash_groups.where(F.col("n") > 1).drop("n"),
        "content",
        spread_by="page_id",
    )
    return duplicates.where(~F.col("page_id").eqNullSafe(F.col("refers_to")))


def _write_archive(
    folder_uri: str, file_name: str, records: list[bytes], level: int
) -> dict[str, int]:
    dictionary = _train_dictionary(records, level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    compressed_dictionary = zstandard.ZstdCompressor(
        level, write_checksum=True
    ).compress(dictionary.as_bytes())
    with publishing(folder_uri, file_name) as stream:
        stream.write(
            struct.pack(
                _FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dictionary)
            )
            + compressed_dictionary
        )
        for record in records:
            stream.write(compressor.compress(record))
        file_bytes = stream.tell()
    return {
        "record_bytes": sum(map(len, records)),
        "dictionary_bytes": len(dictionary),
        "file_bytes": file_bytes,
    }


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train on evenly spaced chunks of the records. Small sample sets are repeated, as the trainer needs several."""
    total_bytes = sum(map(len, records))
    chunk_size = 16 << 10
    chunk_starts = [
        (record, start)
        for record in records
        for start in range(0, len(record), chunk_size)
    ]
    samples = [
        record[start : start + chunk_size]
        for record, start in chunk_starts[:: 1 + total_bytes // DICTIONARY_SAMPLE_BYTES]
    ]
    dictionary_size = min(DICTIONARY_BYTES, max(1024, total_bytes // 20))
    return zstandard.train_dictionary(
        dictionary_size,
        samples * (1 + 16 // len(samples)),
        k=512,
        d=8,
        steps=1,
        level=level,
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: gridmarket\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo", _make_record_id(date, file_name), date, headers, block
    )


def _build_page_records(
    pages: pa.Table, revisits: pa.Table, date: str
) -> Iterator[bytes]:
    revisit_targets = {
        (row["page_id"], row["content"]): row["refers_to"]
        for row in revisits.to_pylist()
    }
    occurrences: Counter[tuple] = Counter()
    order = pc.sort_indices(
        pages, [(name, "ascending") for name in ("page_id", "url", "payload")]
    )
    columns = pages["page_id"], pages["url"], pages["payload"]
    for index in order.to_pylist():
        page_id, url, payload = (column[index].as_py() for column in columns)
        content_hash = hashlib.sha256(payload).digest()
        record_id = _make_record_id(
            date, page_id, content_hash, occurrences[page_id, content_hash]
        )
        occurrences[page_id, content_hash] += 1
        headers = {
            "WARC-Target-URI": (
                _PLACEHOLDER_URL if url is None else quote(url, safe=punctuation)
            ),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = _serialize_headers(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            },
        )
        if (target_page_id := revisit_targets.get((page_id, content_hash))) is None:
            yield _serialize_record(
                "response", record_id, date, headers, http_headers + payload
            )
        else:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = _make_record_id(
                date, target_page_id, content_hash, 0
            )
            headers["WARC-Refers-To-Page-ID"] = target_page_id
            yield _serialize_record("revisit", record_id, date, headers, http_headers)


def _make_record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(
    record_type: str,
    record_id: str,
    date: str,
    headers: dict[str, object],
    block: bytes,
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    return (
        _serialize_headers(
            "WARC/1.1", required_headers | headers | {"Content-Length": len(block)}
        )
        + block
        + _BLANK_LINE
    )


def _serialize_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join((first_line, *lines)).encode() + _BLANK_LINE


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(
            batch["file"].to_pylist(), batch["content"], strict=True
        ):
            parsed = (
                _parse_record(file_name, offset, record)
                for offset, record in _decompress_frames(
                    file_name, memoryview(content.as_buffer())
                )
            )
            for rows in batched(filter(None, parsed), 256):
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _decompress_frames(
    file_name: str, archive: memoryview
) -> Iterator[tuple[int, bytes]]:
    magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive)
    if magic != _DICTIONARY_MAGIC:
        raise ValueError(f"{file_name} does not begin with a dictionary")
    position = struct.calcsize(_FRAME_HEADER_FORMAT) + size
    dictionary = zstandard.decompress(archive[position - size : position])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    while position < len(archive):
        offset = position
        frame = decompressor.decompressobj()
        parts = []
        while not frame.eof:
            if not (chunk := archive[position : position + 8192]):
                raise ValueError(f"{file_name} is cut off in the record at {offset}")
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        yield offset, b"".join(parts)


def _parse_record(
    file_name: str, offset: int, record: bytes
) -> dict[str, object] | None:
    headers, body = _split_headers_and_body(record)
    if headers["WARC-Type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == "response"
    if is_response and (hashlib.sha1(payload).digest(), len(payload)) != (
        digest,
        int(http_headers["Content-Length"]),
    ):
        raise ValueError(
            f"{file_name} has a payload at {offset} that does not match its headers"
        )
    page_id, refers_to = (
        headers.get(header) for header in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "file": file_name,
        "offset": offset,
        "record_type": headers["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest.hex(),
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )

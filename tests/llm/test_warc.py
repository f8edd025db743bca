"""Tests for WARC archives: round trip, file format (checked with an independent reader) and corrupt input."""

import hashlib
import io
import re
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from gridmarket.llm.warc import read_archives, write_archives
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    random_text,
    with_clashing_columns,
)

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
HTML_TEMPLATE = f"<html><head><title>Made up</title></head><nav>{random_text(0, 300)}</nav><p>{{}}</p></html>"
PAGES = [
    *(
        (
            n,
            f"https://example.org/{n}",
            HTML_TEMPLATE.format(random_text(n if n % 3 else 0, 50)),
        )
        for n in range(300)
    ),
    *(
        (400 + n, "https://example.org/edge", "é" * 499 + "x" * (1 + n % 2))
        for n in range(4)
    ),
    (3, "https://example.org/3", HTML_TEMPLATE.format(random_text(0, 50))),
    (None, "https://example.org/no-id", HTML_TEMPLATE.format(random_text(0, 50))),
    (500, "https://example.org/long", random_text(500, 100_000)),
    (501, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    *((page_id, None, html) for page_id, html in EDGE_CASE_ROWS),
]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def reference_records(rows):
    for page_id, url, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        refers_to = (
            canonical_id if len(payload) >= 1000 and canonical_id != page_id else None
        )
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        yield record_type, page_id, url, refers_to, stored_payload, len(
            payload
        ), hashlib.sha1(payload).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archives")
    write_archives(pages(spark, PAGES), str(path), CAPTURED_AT, archive_bytes=400_000)
    return path


def test_round_trip_preserves_all_pages(spark, folder):
    assert len(list(folder.glob("*.warc.zst"))) == 3
    assert to_sorted_tuples(
        read_archives(spark, str(folder)).drop("file", "offset")
    ) == to_sorted_tuples(reference_records(PAGES))


def test_each_record_is_one_zstd_frame_using_embedded_dictionary(spark, folder):
    headers_by_id = {}
    size_with_dict = 0
    size_without_dict = 0
    for row in read_archives(spark, str(folder)).collect():
        archive = (folder / row.file).read_bytes()
        assert archive[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.decompress(
            archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_FULLDICT)
        )
        frame_decompressor = decompressor.decompressobj()
        record = frame_decompressor.decompress(archive[row.offset :])
        raw_headers, _, block = record.partition(b"\r\n\r\n")
        headers = dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_headers.decode()))
        assert (
            raw_headers.startswith(b"WARC/1.1\r\n")
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        headers_by_id[headers["WARC-Record-ID"]] = headers
        if row.payload_bytes < 5000:
            size_with_dict += (
                len(archive) - row.offset - len(frame_decompressor.unused_data)
            )
            size_without_dict += len(zstandard.compress(record))
    assert b"WARC-Type: warcinfo" in decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read(99)
    assert len(headers_by_id) == len(PAGES)
    assert size_with_dict < size_without_dict / 2
    for revisit in (
        headers
        for headers in headers_by_id.values()
        if headers["WARC-Type"] == "revisit"
    ):
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_output_is_deterministic(spark, folder, tmp_path):
    write_archives(
        pages(spark, PAGES[::-1]).repartition(5),
        str(tmp_path),
        CAPTURED_AT,
        archive_bytes=400_000,
    )
    assert all(
        path.read_bytes() == (tmp_path / path.name).read_bytes()
        for path in folder.glob("*.warc.zst")
    )


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "http://example.org/é\r\nWARC-Type: revisit", None)]),
        str(tmp_path),
    )
    record = read_archives(spark, str(tmp_path)).first()
    assert (record.record_type, record.url) == (
        "response",
        "http://example.org/%C3%A9%0D%0AWARC-Type:%20revisit",
    )


def test_truncated_archive_raises_error(spark, folder, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        next(folder.glob("*.warc.zst")).read_bytes()[:-9]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []

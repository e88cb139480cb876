"""WARC archive tests. The pages and URLs are synthetic."""

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from pacetally.llm import bundles
from pacetally.llm.corpus import PAGES
from pacetally.llm.warc import fetch_records, read_archive, read_index, write_archive
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

SHARED = "é" * 50
TINY = "x" * 99
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀\r\n"
RESPONSES = [
    (1, SHARED),
    (3, TINY),
    (3, TINY),
    (4, TINY),
    (5, TRICKY),
    (6, ""),
    (7, None),
    (8, generate_text(8, 200_000)),
]
RESPONSES += [(page_id, generate_text(page_id)) for page_id in range(100, 200)]
REVISITS = [(1, SHARED), (2, SHARED), (None, SHARED)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    urls = {5: "https://example.org/a b\r\nInjected: 1", 7: None}
    rows = [
        (page_id, urls.get(page_id, "https://example.org/"), html)
        for page_id, html in RESPONSES + REVISITS
    ]
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = with_conflicting_columns(create_df(spark, rows, PAGES.schema))
    write_archive(
        pages,
        str(archive_dir),
        datetime(2025, 1, 2, tzinfo=UTC),
        frame_bytes=4000,
        bundle_bytes=10_000,
    )
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    records = read_archive(spark, str(archive))
    expected = [
        (page_id, "response", (html or "").encode()) for page_id, html in RESPONSES
    ]
    expected += [(page_id, "revisit", b"") for page_id, _ in REVISITS]
    assert_rows_equal(records.select("page_id", "record_type", "payload"), expected)
    (original,) = records.where("page_id = 1 AND record_type = 'response'").collect()
    revisits = records.where("record_type = 'revisit'").select(
        "refers_to", "payload_digest"
    )
    assert_rows_equal(
        revisits,
        [(original.record_id, hashlib.sha256(SHARED.encode()).hexdigest())] * 3,
    )
    expected_urls = [
        ("https://example.org/a%20b%0D%0AInjected:%201",),
        ("about:blank",),
    ]
    assert_rows_equal(records.where("page_id IN (5, 7)").select("url"), expected_urls)


def test_standard_zstd_decoder_reads_bundles_as_valid_warc_records(archive):
    record_ids = []
    for file in archive.glob("bundles/*.warc.zst"):
        decoder = zstandard.ZstdDecompressor().stream_reader(
            file.read_bytes(), read_across_frames=True
        )
        stream = io.BytesIO(decoder.read())
        while version := stream.readline():
            headers = dict(
                line.decode().strip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            assert (version, headers["WARC-Date"]) == (
                b"WARC/1.1\r\n",
                "2025-01-02T00:00:00Z",
            )
            assert stream.read(int(headers["Content-Length"])).startswith(
                b"HTTP/1.1 200 OK\r\n"
            )
            assert stream.read(4) == b"\r\n\r\n"
            record_ids.append(headers["WARC-Record-ID"])
    assert len(set(record_ids)) == len(record_ids) == len(RESPONSES + REVISITS)


def test_seek_table_lists_independent_frames():
    (bundle,) = bundles.make_bundles(
        [("a", b"12345"), ("b", b"678"), ("c", b"9")], frame_bytes=8, bundle_bytes=999
    )
    assert struct.unpack("<IBI", bundle[-9:]) == (3, 0, 0x8F92EAB1)
    (
        (first_size, first_raw_size),
        (second_size, second_raw_size),
        (directory_size, _),
    ) = struct.iter_unpack("<II", bundle[-33:-9])
    assert (
        first_raw_size,
        second_raw_size,
        first_size + second_size + directory_size,
    ) == (8, 1, len(bundle) - 41)
    assert zstandard.decompress(bundle[first_size : first_size + second_size]) == b"9"
    assert bundles.locate_records(bundle) == [
        ("a", 0, first_size, 0, 5),
        ("b", 0, first_size, 5, 3),
        ("c", first_size, second_size, 0, 1),
    ]
    with pytest.raises(ValueError, match="cut short"):
        bundles.locate_records(bundle[:-1])


def test_fetches_individual_records_via_index(spark, archive):
    assert read_index(spark, str(archive)).select("bundle").distinct().count() > 3
    requested_df = read_archive(spark, str(archive)).where("page_id IN (2, 5, 150)")
    assert_rows_equal(
        fetch_records(str(archive), requested_df), collect_sorted_rows(requested_df)
    )

"""Tests for WARC archive round trips, format compliance and selective reads."""

import base64
import gzip
import hashlib
from collections import Counter
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from stayscope.llm.warc import Archive, Extent, coalesce
from tests.llm.corpora import table, with_conflicting_columns

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
DUPLICATE_HTML = "é" * 500

# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGE_ROWS = [
    (
        page_id,
        f"http://a.test/{page_id}",
        DUPLICATE_HTML if page_id % 3 == 0 else f"<p>{page_id}</p>",
    )
    for page_id in range(90)
]
PAGE_ROWS += [
    (100, None, None),
    (101, "", ""),
    (102, "http://é.test/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
]
PAGE_ROWS += [
    (103, "u", "x" * 999),
    (104, "u", "x" * 999),
    (105, "u", "long" * 3_000_000),
    (None, "u", DUPLICATE_HTML),
]
PAGE_ROWS += [PAGE_ROWS[87], PAGE_ROWS[3], (3, "same id", "other payload " * 99)]


def expected(rows: list[tuple]) -> Counter:
    def classify_record(page_id, html):
        return (
            ("revisit", 87)
            if html == DUPLICATE_HTML and page_id not in (87, None)
            else ("response", None)
        )

    return Counter(
        (page_id, url, *classify_record(page_id, html), (html or "").encode())
        for page_id, url, html in rows
    )


def count_records(records_df) -> Counter:
    return Counter((*row[:4], bytes(row.payload)) for row in records_df.collect())


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    archive_path = str(tmp_path / "web archive")
    Archive.write(
        with_conflicting_columns(
            table(spark, PAGE_ROWS, PAGES_SCHEMA), "payload", "offset"
        ),
        archive_path,
        file_bytes=4000,
    )
    return Archive.open(spark, archive_path)


def list_archive_files(archive: Archive) -> dict[str, Path]:
    return {
        path.name: path
        for path in Path(archive.folder.removeprefix("file:")).glob("*.warc.gz")
    }


def test_edge_case_rows_round_trip_through_standard_warc_files(archive):
    assert count_records(archive.read()) == expected(PAGE_ROWS)

    records = []
    for path in list_archive_files(archive).values():
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = BytesHeaderParser().parsebytes(
                    b"".join(iter(stream.readline, b"\r\n"))
                )
                records.append(
                    (
                        headers,
                        stream.read(int(headers["Content-Length"])).partition(
                            b"\r\n\r\n"
                        )[2],
                    )
                )
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    assert len(records) == len(PAGE_ROWS) and len(list_archive_files(archive)) > 3
    bodies_by_id = {headers["WARC-Record-ID"]: body for headers, body in records}
    for headers, body in records:
        assert len(headers.get_all("WARC-Type")) == 1 and not (
            headers["WARC-Type"] == "revisit" and body
        )
        digest = hashlib.sha1(
            bodies_by_id[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        ).digest()
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(digest).decode()}"
        )


def test_read_decompresses_only_selected_records_and_detects_corruption(archive):
    entry = archive.index.filter("page_id = 50").first()
    with list_archive_files(archive)[entry.file].open("r+b") as stream:
        # Deliberately corrupt the middle of one record.
        stream.seek(entry.offset + entry.length // 2)
        stream.write(b"damage")
    assert count_records(archive.read("page_id < 20")) == expected(
        [row for row in PAGE_ROWS if row[0] in range(20)]
    )
    with pytest.raises(PythonException, match="zlib"):
        archive.read("page_id = 50").collect()


def test_coalesces_nearby_ranges_per_file_within_read_limit():
    extents = [
        Extent("a", *span)
        for span in [(25, 5), (0, 10), (12, 8), (0, 10), (30, 20), (60, 1)]
    ]
    reads = coalesce([*extents, Extent("b", 50, 99)], gap_bytes=5, read_bytes=40)
    assert [(*read, len(covered_extents)) for read, covered_extents in reads] == [
        ("a", 0, 30, 3),
        ("a", 30, 20, 1),
        ("a", 60, 1, 1),
        ("b", 50, 99, 1),
    ]


def test_empty_input_produces_empty_archive(spark, output):
    assert Archive.write(table(spark, [], PAGES_SCHEMA), output).read().collect() == []

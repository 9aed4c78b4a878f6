"""Tests for ingesting folders of CSV files from disk."""

from collections import Counter

import pytest

from stayscope.errors import SchemaError
from stayscope.jobs.ingestion import ingest_folder
from stayscope.schema import CUSTOMERS
from stayscope.sources.outputs import read_output
from stayscope.sources.tables import conform_to_schema, read_extract
from stayscope.sources.uploads import read_upload_folder
from stayscope.streaming.uploads import read_ingested, start_upload_ingestion
from tests.builders import make_edge_case_files, format_csv_line, customer, write_files


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, line_end):
    files = {
        "large.csv": [f"line {n}" * (n % 4) for n in range(1500)],
        "a b+c/d%20é.csv": ["x" * 5000, "a\rb"],
    }
    folder = write_files(
        tmp_path / "up loads", files | {"notes.txt": ["not an upload"]}, line_end
    )
    expected = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert sorted(read_upload_folder(spark, folder).collect()) == sorted(expected)


def test_each_line_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, tmp_path, output
):
    files = {
        path: lines
        for path, lines in make_edge_case_files().items()
        if path.startswith("raw/")
    }
    folder = write_files(tmp_path / "uploads", files)
    ingest_folder(spark, folder, output, labelled=True)
    result = ingest_folder(spark, folder, output, labelled=True)

    stored = (
        read_output(spark, output, "lines").select("file_path", "line_no").collect()
    )
    assert sorted(stored) == sorted(
        (path, n) for path, lines in files.items() for n in range(2, len(lines) + 1)
    )
    quarantined = result.quarantined.collect()
    assert all(
        row.line_text == files[row.file_path][row.line_no - 1] for row in quarantined
    )
    assert Counter(
        row.reason for row in quarantined if row.file_path == "raw/lines.csv"
    ) == {
        "wrong number of fields": 3,
        "bad quoting": 4,
        "bad senior_citizen": 1,
        "bad tenure": 4,
        "bad monthly_charges": 5,
        "no customer_id": 1,
        "bad churn": 2,
    }
    assert {'"', 'a "b", c', " x ", None} <= {
        row.gender for row in result.accepted.collect()
    }
    ledger = {
        row.file_path: (row.accepted_lines, row.quarantined_lines, row.reason)
        for row in result.files.collect()
    }
    assert ledger["raw/header only.csv"] == (0, 0, None)
    assert ledger["raw/reordered.csv"] == (1, 0, None)
    assert ledger["raw/doubled.csv"] == (0, 1, "doubled columns: gender,tenure")
    assert ledger["raw/renamed.csv"] == (0, 1, "missing columns: gender,tenure")


def test_batch_and_streaming_ingestion_record_every_file_in_ledger(
    spark, tmp_path, output
):
    lines = [",".join(CUSTOMERS), format_csv_line(customer(), CUSTOMERS)]
    files = dict.fromkeys(
        ["a.csv", "B.CSV", "_c.csv", ".staging/d.csv", "e.xlsx"], lines
    ) | {"empty.csv": []}
    folder = write_files(tmp_path / "uploads", files)
    for _ in range(2):
        start_upload_ingestion(spark, folder, f"{output}/stream").awaitTermination()
    for result in (
        ingest_folder(spark, folder, f"{output}/batch"),
        read_ingested(spark, f"{output}/stream"),
    ):
        assert sorted(
            result.files.select("file_path", "accepted_lines", "reason").collect()
        ) == [
            (".staging/d.csv", 0, "hidden name"),
            ("B.CSV", 1, None),
            ("_c.csv", 0, "hidden name"),
            ("a.csv", 1, None),
            ("e.xlsx", 0, "not a CSV file"),
            ("empty.csv", 0, "empty file"),
        ]


def test_decimal_formatted_integers_in_export_are_cast_losslessly(spark, tmp_path):
    lines = [
        "id,tenure",
        "a,12.0",
        "b,1.2e1",
        "",
        '"c, ""d""", 7',
        "e,12.5",
        "f,",
        "g,x",
    ]
    write_files(tmp_path, {"export.csv": lines})
    rows = conform_to_schema(
        read_extract(spark, f"{tmp_path}/export.csv"), {"tenure": "int"}
    ).collect()
    assert [row.tenure for row in rows] == [12, 12, 7, None, None, None]


@pytest.mark.parametrize("line", ["c9,Male", "c9,Male,3,extra"])
def test_export_with_mismatched_field_count_is_rejected(spark, tmp_path, line):
    # The last line simulates a truncated record or one with an extra field.
    write_files(
        tmp_path, {"export.CSV": ["customer_id,gender,tenure", "c1,Female,3", line]}
    )
    with pytest.raises(
        SchemaError,
        match=f"export.CSV has a line without the header's 3 fields: '{line}'",
    ):
        read_extract(spark, f"{tmp_path}/export.CSV")

"""Readers that load uploaded files as numbered lines: ``file_path``, ``line_no``, ``line_text``."""

import posixpath

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stayscope.functions.expressions import aggregate
from stayscope.operators.joins import fits_broadcast
from stayscope.operators.ordering import preceding_sum_expr
from stayscope.schema import Schema
from stayscope.session import materialize
from stayscope.sources import files
from stayscope.sources.tables import create_small_dataframe

CSV_GLOB_PATTERN = "*.[cC][sS][vV]"
SKIPPED_FILES_SCHEMA: Schema = {"file_path": "string", "reason": "string"}


def scan_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    upload_dir: str,
    pattern: str = CSV_GLOB_PATTERN,
) -> DataFrame:
    """Recursively read the lines of all matching files, with their relative path and file block offset."""
    text_df = reader.text(
        upload_dir, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    path_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^:/]+:(//[^/]*)?', ''), '+', '%2B'))"
    prefix = files.get_absolute_path(spark, upload_dir).rstrip("/") + "/"
    return text_df.selectExpr(
        f"substr({path_expr}, {len(prefix) + 1}) AS file_path",
        "_metadata.file_block_start AS block",
        "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text",
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, even when the file is split across tasks.

    Each task numbers the lines of its own blocks, so the cumulative sum runs only over per-block line counts.
    """
    indexed_df = materialize(
        lines_df.selectExpr("*", "monotonically_increasing_id() AS position")
    )
    offsets_df = aggregate(
        indexed_df,
        ["file_path", "block"],
        {"size": "count(*)", "start": "min(position)"},
    ).selectExpr(
        "file_path",
        "block",
        f"{preceding_sum_expr('size', ['file_path'], 'block')} - start + 1 AS shift",
    )
    return indexed_df.join(
        F.broadcast(offsets_df) if fits_broadcast(offsets_df) else offsets_df,
        ["file_path", "block"],
    ).selectExpr("file_path", "position + shift AS line_no", "line_text")


def read_upload_folder(
    spark: SparkSession, upload_dir: str, pattern: str = CSV_GLOB_PATTERN
) -> DataFrame:
    """Read all matching files under ``upload_dir`` as numbered lines."""
    return add_line_numbers(scan_lines(spark, spark.read, upload_dir, pattern))


def find_skipped_files(
    spark: SparkSession, upload_dir: str, pattern: str = CSV_GLOB_PATTERN
) -> DataFrame:
    """Return the hidden, non-matching and empty files under ``upload_dir``, each with its skip reason."""
    matches_pattern = files.build_glob_matcher(spark, pattern)

    def get_skip_reason(file: files.FileState) -> str | None:
        if file.is_hidden:
            return "hidden name"
        if not matches_pattern(posixpath.basename(file.location)):
            return "not a CSV file"
        return None if file.size else "empty file"

    skip_reasons = (
        (file.relative_path, get_skip_reason(file))
        for file in files.list_files(spark, upload_dir)
    )
    return create_small_dataframe(
        spark, (row for row in skip_reasons if row[1]), SKIPPED_FILES_SCHEMA
    )

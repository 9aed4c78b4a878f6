"""Jobs that ingest uploaded CSV files into a typed table and quarantine invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import aggregate, with_columns
from stayscope.operators.uploads import resolve_file_layouts, parse_lines
from stayscope.schema import CUSTOMERS, SUBSCRIBERS, UPLOAD_LINES, Schema
from stayscope.session import materialize
from stayscope.sources.outputs import new_version, write_table
from stayscope.sources.tables import conform_to_schema
from stayscope.sources.uploads import read_upload_folder, find_skipped_files

FILE_MANIFEST_SCHEMA: Schema = {
    "file_path": "string",
    "accepted_lines": "bigint",
    "quarantined_lines": "bigint",
    "header_text": "string",
    "reason": "string",
}


@dataclass(frozen=True)
class IngestionResult:
    """Output tables of an ingestion run. Every line after a header is either accepted or quarantined."""

    lines: DataFrame
    files: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The typed rows with their source file and line number."""
        return self.lines.filter("status = 'accepted'").drop(
            "line_text", "reason", "status"
        )

    @property
    def quarantined(self) -> DataFrame:
        """The rejected lines with their raw text and rejection reason."""
        return self.lines.filter("status = 'quarantined'").select(
            "file_path", "line_no", "line_text", "reason"
        )


def append_skipped_files(manifest: DataFrame, skipped_df: DataFrame) -> DataFrame:
    """Append files that produced no lines to the manifest, with the reason each was skipped."""
    return manifest.unionByName(
        skipped_df.selectExpr("*", "0L AS accepted_lines", "0L AS quarantined_lines"),
        allowMissingColumns=True,
    )


def ingest_lines(
    lines: DataFrame, output: str, labelled: bool, skipped_df: DataFrame | None = None
) -> IngestionResult:
    """Ingest numbered CSV lines, parsing each line once.

    Publishes ``lines``, partitioned by status (accepted or quarantined), and ``files``, a manifest of
    each file's header, line counts and, if the whole file was rejected or is in ``skipped_df``, the reason.
    """
    schema = SUBSCRIBERS if labelled else CUSTOMERS
    lines = conform_to_schema(lines, UPLOAD_LINES, "the table of uploaded lines")
    layouts = materialize(resolve_file_layouts(lines, schema))
    parsed_df = with_columns(
        parse_lines(lines, layouts, schema),
        {
            "line_text": "IF(reason IS NULL, NULL, line_text)",
            "status": "IF(reason IS NULL, 'accepted', 'quarantined')",
        },
    )
    with new_version(lines.sparkSession, output) as version_dir:
        written_df = write_table(parsed_df, f"{version_dir}/lines", ["status"])
        counts = {
            f"{status}_lines": f"count_if(status = '{status}')"
            for status in ("accepted", "quarantined")
        }
        manifest = layouts.join(
            aggregate(written_df, ["file_path"], counts), "file_path", "left"
        ).selectExpr(
            "file_path",
            *(f"coalesce({name}, 0) AS {name}" for name in counts),
            "header_text",
            "file_fault AS reason",
        )
        if skipped_df is not None:
            manifest = append_skipped_files(manifest, skipped_df)
        return IngestionResult(
            written_df, write_table(manifest, f"{version_dir}/files")
        )


def ingest_folder(
    spark: SparkSession, uploads: str, output: str, labelled: bool = False
) -> IngestionResult:
    """Ingest all CSV files under a directory using :func:`ingest_lines`.

    All other files are recorded in the manifest as skipped.
    """
    return ingest_lines(
        read_upload_folder(spark, uploads),
        output,
        labelled,
        find_skipped_files(spark, uploads),
    )

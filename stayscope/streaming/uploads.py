"""Streaming ingestion of new customers from CSV files in an upload directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.jobs.ingestion import (
    FILE_MANIFEST_SCHEMA,
    IngestionResult,
    ingest_lines,
    append_skipped_files,
)
from stayscope.schema import CUSTOMERS, UPLOAD_LINES, Schema, to_ddl
from stayscope.sources.outputs import list_finished_versions, publish, read_output
from stayscope.sources.tables import create_small_dataframe
from stayscope.sources.uploads import (
    CSV_GLOB_PATTERN,
    SKIPPED_FILES_SCHEMA,
    add_line_numbers,
    scan_lines,
    find_skipped_files,
)
from stayscope.streaming.runtime import create_rate_limited_reader, start


def _read_skipped_files(spark: SparkSession, output: str) -> DataFrame:
    if list_finished_versions(spark, f"{output}/skipped"):
        return read_output(spark, f"{output}/skipped", "files")
    return create_small_dataframe(spark, [], SKIPPED_FILES_SCHEMA)


def start_upload_ingestion(
    spark: SparkSession,
    uploads: str,
    output: str,
    interval: str | None = None,
    pattern: str = CSV_GLOB_PATTERN,
) -> StreamingQuery:
    """Ingest each new file under ``uploads`` using the same rules as the batch job.

    Files must appear atomically. Each micro-batch is published once under ``<output>/batches/<number>``;
    a batch replayed after a restart is skipped if it had already finished. Hidden, non-matching and
    empty files are recorded at startup and after each micro-batch.
    """

    def record_skipped_files() -> None:
        recorded_df = _read_skipped_files(spark, output)
        newly_skipped_df = find_skipped_files(spark, uploads, pattern).subtract(
            recorded_df
        )
        if not newly_skipped_df.isEmpty():
            publish(
                {"files": recorded_df.union(newly_skipped_df).coalesce(1)},
                f"{output}/skipped",
            )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{output}/batches/{batch_id}"
        if not list_finished_versions(spark, batch_dir):
            ingest_lines(add_line_numbers(batch_df), batch_dir, labelled=False)
        record_skipped_files()

    lines_df = scan_lines(spark, create_rate_limited_reader(spark), uploads, pattern)
    record_skipped_files()
    return start(
        spark, lines_df.writeStream.foreachBatch(ingest_batch), output, interval
    )


def read_ingested(spark: SparkSession, output: str) -> IngestionResult:
    """Read the lines and the file manifest of all finished micro-batches."""
    batch_dirs = list_finished_versions(spark, f"{output}/batches/*")

    def read_batches(table_name: str, schema: Schema) -> DataFrame:
        paths = [f"{batch_dir}/{table_name}" for batch_dir in batch_dirs]
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(to_ddl(schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    lines_df = read_batches("lines", {**UPLOAD_LINES, **CUSTOMERS, "reason": "string"})
    return IngestionResult(
        lines_df.selectExpr(
            "*", "IF(reason IS NULL, 'accepted', 'quarantined') AS status"
        ),
        append_skipped_files(
            read_batches("files", FILE_MANIFEST_SCHEMA),
            _read_skipped_files(spark, output),
        ),
    )

"""Queries for CSV ingestion and data quality checks on the raw extract."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import text
from stayscope.jobs.ingestion import ingest_lines
from stayscope.jobs.preparation import validate_extract
from stayscope.operators.uploads import (
    LABELLED_FOLDER,
    UNLABELLED_FOLDER,
    validate_files,
)
from stayscope.session import new_workspace
from stayscope.sources.tables import read_table


def read_upload_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the lines of all files uploaded to ``folder``."""
    return read_table(spark, data_dir, "upload_lines").filter(
        f"startswith(file_path, {text(folder)})"
    )


def check_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header errors and the number of malformed lines for each uploaded file."""
    return validate_files(read_table(spark, data_dir, "upload_lines"))


def ingest_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled uploads into typed rows, quarantining invalid files and lines."""
    return ingest_lines(
        read_upload_lines(spark, data_dir, LABELLED_FOLDER),
        new_workspace(spark),
        labelled=True,
    ).accepted


def ingest_unlabelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse unlabelled uploads into typed rows for scoring, dropping index and other extra columns."""
    return ingest_lines(
        read_upload_lines(spark, data_dir, UNLABELLED_FOLDER),
        new_workspace(spark),
        labelled=False,
    ).accepted


def validate_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-domain values in the extract by customer and column."""
    return validate_extract(
        read_table(spark, data_dir, "subscribers"), new_workspace(spark)
    )

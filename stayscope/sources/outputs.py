"""Atomic, versioned publishing of job outputs, making reruns and failures safe.

Each run writes to a new ``<location>/<yyyyMMdd_HHmmss>/`` directory and creates a completion marker
last. Readers use the latest finished version. A rerun therefore replaces the output atomically, partial
output is never visible, a job can read the table it is replacing, and nothing is ever deleted.
"""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import MissingArtifactError
from stayscope.schema import Schema, to_ddl
from stayscope.session import run_concurrently
from stayscope.sources import files

VERSION_FORMAT = "%Y%m%d_%H%M%S"
_STARTED_MARKER = "_STARTED"
_FINISHED = "_FINISHED"


def list_finished_versions(spark: SparkSession, location: str) -> list[str]:
    """List the finished version directories, oldest first. The location may be a glob pattern."""
    return sorted(
        posixpath.dirname(marker)
        for marker in files.glob_paths(spark, f"{location}/*/{_FINISHED}")
    )


def get_latest_version(
    spark: SparkSession, location: str, artifact_name: str = "output"
) -> str:
    """Return the directory of the latest finished version."""
    versions = list_finished_versions(spark, location)
    if not versions:
        raise MissingArtifactError(f"no finished {artifact_name} under {location}")
    return versions[-1]


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new directory that is committed as the location's latest version if the block succeeds."""
    version_time = datetime.now(UTC)
    if versions := list_finished_versions(spark, location):
        latest_time = datetime.strptime(
            posixpath.basename(versions[-1]), VERSION_FORMAT
        )
        version_time = max(
            version_time, latest_time.replace(tzinfo=UTC) + timedelta(seconds=1)
        )
    while not files.create_marker(
        spark, f"{location}/{version_time:{VERSION_FORMAT}}/{_STARTED_MARKER}"
    ):
        version_time += timedelta(seconds=1)
    version_dir = f"{location}/{version_time:{VERSION_FORMAT}}"
    yield version_dir
    files.create_marker(spark, f"{version_dir}/{_FINISHED}")


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to a path that must not exist yet, and return a DataFrame that reads it back."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.select(*frame.columns) if partition_by else stored_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<output_dir>/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def publish(tables: Mapping[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Publish the tables as the location's latest version and read them back."""
    with new_version(next(iter(tables.values())).sparkSession, location) as version_dir:
        return write_tables(tables, version_dir)


def read_parquet_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table, raising ``MissingArtifactError`` if it does not exist."""
    if not files.exists(spark, path):
        raise MissingArtifactError(f"the stored table {path} is missing")
    return (spark.read.schema(to_ddl(schema)) if schema else spark.read).parquet(path)


def read_output(
    spark: SparkSession, location: str, table_name: str, schema: Schema | None = None
) -> DataFrame:
    """Read a table from the latest finished version at a job's output location."""
    return read_parquet_table(
        spark, f"{get_latest_version(spark, location)}/{table_name}", schema
    )

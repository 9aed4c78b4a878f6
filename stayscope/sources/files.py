"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from stayscope.schema import Schema

FILE_STATES: Schema = {
    "location": "string",
    "relative_path": "string",
    "size": "bigint",
    "modified": "bigint",
}


class FileState(NamedTuple):
    """A snapshot of a file's metadata: its path, size in bytes and modification time."""

    location: str
    relative_path: str
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore the file because of its name or a parent directory's name."""
        return any(
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name.startswith("_") and "=" not in name)
            for name in self.relative_path.split("/")
        )


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def list_files(spark: SparkSession, pattern: str) -> list[FileState]:
    """Recursively list the files at or under the paths that match a glob pattern, sorted by path."""
    file_system, path = _resolve(spark, pattern)

    def walk_files(status, root: str) -> Iterator[FileState]:
        if status.isDirectory():
            for child in file_system.listStatus(status.getPath()):
                yield from walk_files(child, root)
        else:
            location = status.getPath().toString()
            yield FileState(
                location,
                location[len(root) + 1 :],
                status.getLen(),
                status.getModificationTime(),
            )

    roots = file_system.globStatus(path) or []
    return sorted(
        file for root in roots for file in walk_files(root, root.getPath().toString())
    )


def list_data_files(spark: SparkSession, pattern: str) -> list[FileState]:
    """Return the files from :func:`list_files` that Spark reads, excluding empty and hidden ones."""
    return [
        file for file in list_files(spark, pattern) if file.size and not file.is_hidden
    ]


def build_glob_matcher(spark: SparkSession, pattern: str) -> Callable[[str], bool]:
    """Return a predicate that matches file names using the same Hadoop glob syntax as Spark's readers."""
    return spark._jvm.org.apache.hadoop.fs.GlobPattern(pattern).matches


def create_marker(spark: SparkSession, location: str) -> bool:
    """Create an empty marker file, or return False if it already exists."""
    file_system, path = _resolve(spark, location)
    return file_system.createNewFile(path)


def get_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path, without scheme or host."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with scheme and host, so that it resolves identically on every node."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()

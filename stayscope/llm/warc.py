"""Read and write indexed WARC archives.

Writing produces a Parquet index with the file, offset, length, URL and payload digest of every record.
Reading filters that index, sorts the selected byte ranges and coalesces nearby ones into a few large
reads. The rest of the archive is neither fetched nor decompressed.

Each task attempt writes its own files, and Spark commits the index rows of only one attempt, so
orphaned files from a lost executor are never read. Tasks access the files through PyArrow, which
supports local and mounted directories, HDFS and object stores.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.arrays import bounded_slices
from stayscope.llm.frames import (
    arrow_schema,
    salted_join,
    checkpoint_and_release,
    text_or_empty,
    with_group_aggregates,
)
from stayscope.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    Record,
    format_record,
    parse_record,
    payload_digest,
)
from stayscope.operators.joins import fits_broadcast
from stayscope.session import get_shuffle_partitions
from stayscope.sources import files
from stayscope.sources.outputs import get_latest_version, new_version, write_table

REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
# Gaps smaller than this are cheaper to read than to skip. Coalesced reads are capped at READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

_ROWS_PER_SLICE = 256
_INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint, file string, offset bigint, length bigint"
)
_RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, record_id string, payload binary"


class Extent(NamedTuple):
    """A byte range within an archive file."""

    file: str
    offset: int
    length: int


def coalesce(
    extents: Iterable[Extent], gap_bytes: int, read_bytes: int
) -> list[tuple[Extent, list[Extent]]]:
    """Deduplicate and merge nearby extents, returning ``(read range, covered extents)`` pairs in file order."""
    reads = []
    for extent in sorted(set(extents)):
        read, covered = reads[-1] if reads else (None, [])
        if (
            read
            and read.file == extent.file
            and extent.offset - (read.offset + read.length) <= gap_bytes
        ):
            length = extent.offset + extent.length - read.offset
            if length <= read_bytes:
                covered.append(extent)
                reads[-1] = read._replace(length=length), covered
                continue
        reads.append((extent, [extent]))
    return reads


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified URI to a PyArrow file system and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _fetch_records(
    folder: str, extents: Iterable[Extent], gap_bytes: int
) -> dict[Extent, Record]:
    file_system, path = _resolve_file_system(folder)
    records = {}
    for name, reads in groupby(
        coalesce(extents, gap_bytes, READ_BYTES), key=lambda read: read[0].file
    ):
        with file_system.open_input_file(f"{path}/{name}") as source:
            for read, covered in reads:
                data = memoryview(source.read_at(read.length, read.offset))
                records |= {
                    part: parse_record(data[part.offset - read.offset :][: part.length])
                    for part in covered
                }
    return records


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _write_file(
    folder: str, pages: Iterator[dict], file_bytes: int, date: str, level: int
) -> Iterator[dict]:
    """Write pages to a new file until it reaches ``file_bytes``, yielding an index row for each."""
    (file_system, path), name, offset = (
        _resolve_file_system(folder),
        f"{uuid.uuid4().hex}.warc.gz",
        0,
    )
    with file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=READ_BYTES
    ) as sink:
        for page in pages:
            payload, original = page.pop("payload"), page["original"] and Capture(
                **page["original"]
            )
            digest = payload_digest(payload)
            record = format_record(
                Capture(page["page_id"], page["url"]),
                payload,
                digest,
                original,
                date,
                level,
            )
            sink.write(record)
            page |= {
                "record_type": REVISIT if original else RESPONSE,
                "refers_to": original and original.page_id,
            }
            page |= {"payload_digest": digest, "payload_bytes": len(payload)}
            yield page | Extent(name, offset, len(record))._asdict()
            offset += len(record)
            if offset >= file_bytes:
                break


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add the ``original`` of each revisit. Payloads are deduplicated by SHA-256 to prevent crafted collisions."""
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = hashed.filter(
        F.col("page_id").isNotNull() & (F.octet_length("payload") >= revisit_bytes)
    )
    aggs = {"original": F.max(F.struct("page_id", "url"))}
    grouped = with_group_aggregates(
        checkpoint_and_release(eligible.drop("payload")), ["content"], ["page_id"], aggs
    )
    revisits = checkpoint_and_release(
        grouped.filter("page_id < original.page_id").drop("url").distinct()
    )
    if fits_broadcast(revisits):
        revisits = F.broadcast(revisits)
    return hashed.join(revisits, ["page_id", "content"], "left").drop("content")


@dataclass(frozen=True)
class Archive:
    """A folder of ``.warc.gz`` files and its index."""

    folder: str
    index: DataFrame

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        location: str,
        revisit_bytes: int = REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        level: int = 1,
    ) -> "Archive":
        """Archive ``page_id``, ``url`` and ``html`` as a new version at ``location``, with the given gzip ``level``.

        Payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is
        written as a response and the rest as revisits. Rows tied for that id and rows with a null id are
        all responses. Null html becomes an empty payload, and a null URL is written as ``about:blank``.
        Other columns are ignored. Empty input produces an empty archive.
        """
        spark = pages.sparkSession
        schema = arrow_schema(_INDEX_SCHEMA)
        date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        pages = pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        with new_version(spark, location) as version:
            folder = files.qualify_path(spark, version)

            def write_files(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                rows = _iter_rows(batches)
                for first_row in rows:
                    entries = _write_file(
                        folder, chain([first_row], rows), file_bytes, date, level
                    )
                    yield from (
                        pa.RecordBatch.from_pylist(chunk, schema)
                        for chunk in batched(entries, _ROWS_PER_SLICE)
                    )

            index = _with_originals(pages, revisit_bytes).mapInArrow(
                write_files, _INDEX_SCHEMA
            )
            return cls(folder, write_table(index, f"{folder}/index"))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Archive":
        """Open the latest completed archive version at ``location``."""
        folder = get_latest_version(spark, location, "archive")
        return cls(folder, spark.read.parquet(f"{folder}/index"))

    def read(
        self, predicate: Column | str = "true", gap_bytes: int = GAP_BYTES
    ) -> DataFrame:
        """Read the records whose index rows match ``predicate``, each with its full ``payload``.

        A revisit's payload is read from the referenced response, even if that is filtered out. The other
        columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``record_id``.
        """
        folder = self.folder
        schema = arrow_schema(_RECORD_SCHEMA)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in bounded_slices(
                    batch["payload_bytes"].to_numpy(), 2 * READ_BYTES
                ):
                    rows = batch[row_slice].to_pylist()
                    extents = [
                        (Extent(**row["own"]), Extent(**row["source"])) for row in rows
                    ]
                    records = _fetch_records(
                        folder, chain.from_iterable(extents), gap_bytes
                    )
                    for row, (record_extent, payload_extent) in zip(rows, extents):
                        headers, row["payload"] = (
                            records[record_extent].headers,
                            records[payload_extent].body,
                        )
                        row.update(
                            record_type=headers["WARC-Type"],
                            record_id=headers["WARC-Record-ID"],
                        )
                    yield pa.RecordBatch.from_pylist(rows, schema)

        entries = self.index.withColumn("own", F.struct(*Extent._fields))
        responses = entries.filter(F.col("record_type") == RESPONSE)
        join_keys = ["refers_to", "payload_digest"]
        sources = (
            responses.groupBy("page_id", "payload_digest")
            .agg(F.min("own"))
            .toDF(*join_keys, "source")
        )
        revisits = entries.filter(F.col("record_type") == REVISIT).filter(predicate)
        selected = (
            responses.filter(predicate)
            .withColumn("source", F.col("own"))
            .unionByName(salted_join(revisits, sources, join_keys, ["page_id"]))
        )
        # Without an explicit partition count, Spark would size tasks by the index rows rather than the records.
        partitioned = selected.repartition(
            get_shuffle_partitions(selected.sparkSession),
            "file",
            F.expr(f"offset div {READ_BYTES}"),
        )
        return partitioned.sortWithinPartitions("own").mapInArrow(
            read_ranges, _RECORD_SCHEMA
        )

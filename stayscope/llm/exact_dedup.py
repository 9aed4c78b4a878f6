"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame functions.

The leading bits of a text's hash key select a directory slot, which points to a bucket covering a
range of keys. A bucket over capacity is split on the next bit, and the directory doubles whenever a
split exceeds its global depth. Each bucket is processed by a single task, which sorts it, compares
texts with the same key byte by byte, resolves hash collisions by chaining, and writes the entries.

Splitting cannot separate duplicates of the same text. A bucket that stays over capacity gets overflow
pages instead, each processed independently. Only one head row per text and page is then compared
across pages.

Inserts are copy-on-write: they write a new directory and only the affected buckets. The other slots
keep pointing to the files of earlier versions.
"""

import json
import math
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.errors import SchemaError
from stayscope.functions.expressions import quoted
from stayscope.llm.frames import salted_join, text_or_empty, write_zstd_parquet
from stayscope.session import new_workspace, get_shuffle_partitions
from stayscope.sources.outputs import get_latest_version, new_version, write_table

# Caps the broadcast directory, and the histogram used to plan it, at 2**20 rows.
MAX_DEPTH = 20
KEY_BITS = 63
BUCKET_BYTES = 128 << 20

_BUCKETS_PER_TASK = 4
_SPARE_DEPTH = 3
_ROW_BYTES = 256
_PAGE_KEY = ("bucket", "page", "key")
_BUCKET_LIST_SCHEMA = (
    "array<struct<prefix: bigint, depth: int, pages: bigint, version: string>>"
)


class Bucket(NamedTuple):
    """A bucket of keys whose first ``depth`` bits equal ``prefix``, with its page count and the version that wrote it, if any."""

    prefix: int
    depth: int
    pages: int
    version: str | None = None


_INITIAL_DIRECTORY = (Bucket(0, 0, 1),)


def plan_directory(
    bytes_by_prefix: Mapping[int, int],
    max_depth: int,
    capacity: int,
    base_directory: Sequence[Bucket] = _INITIAL_DIRECTORY,
) -> list[Bucket]:
    """Return the bucket for each slot, given the bytes to write under each key prefix of ``max_depth`` bits.

    The plan extends ``base_directory``. Buckets that receive no data are left unchanged.
    """
    cumulative_bytes = [
        0,
        *accumulate(bytes_by_prefix.get(prefix, 0) for prefix in range(1 << max_depth)),
    ]

    def count_bytes(prefix: int, depth: int) -> int:
        return (
            cumulative_bytes[prefix + 1 << max_depth - depth]
            - cumulative_bytes[prefix << max_depth - depth]
        )

    def make_bucket(prefix: int, depth: int) -> Bucket:
        return Bucket(
            prefix, depth, max(1, math.ceil(count_bytes(prefix, depth) / capacity))
        )

    def must_split(bucket: Bucket) -> bool:
        return bucket.pages > 1 and not bucket.version

    directory = [
        (
            make_bucket(bucket.prefix, bucket.depth)
            if count_bytes(bucket.prefix, bucket.depth)
            else bucket
        )
        for bucket in base_directory
    ]
    depth = len(directory).bit_length() - 1
    while depth < max_depth and any(map(must_split, directory)):
        doubled, depth = [bucket for bucket in directory for _ in range(2)], depth + 1
        directory = [
            make_bucket(slot, depth) if must_split(bucket) else bucket
            for slot, bucket in enumerate(doubled)
        ]
    return directory


def _select_content_keys(
    docs_df: DataFrame, key_bits: int, *extra_cols: Column
) -> DataFrame:
    content = text_or_empty().cast("binary")
    key = F.shiftrightunsigned(F.xxhash64(content), 64 - key_bits)
    return docs_df.select(
        "doc_id", content.alias("content"), key.alias("key"), *extra_cols
    )


def _to_keyed_rows(docs_df: DataFrame, key_bits: int) -> DataFrame:
    """Key documents by text hash. The text is stored once, in ``content``; ``row.text`` only records whether it was null."""
    fields = (
        F.left("text", F.lit(0)).alias(name) if name == "text" else quoted(name)
        for name in docs_df.columns
    )
    return _select_content_keys(docs_df, key_bits, F.struct(*fields).alias("row"))


def _build_directory_table(
    keyed_df: DataFrame,
    key_bits: int,
    bucket_bytes: int | None,
    base_directory: Sequence[Bucket],
) -> DataFrame:
    spark = keyed_df.sparkSession
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    max_depth = min(
        MAX_DEPTH,
        key_bits,
        MAX_DEPTH if bucket_bytes else num_buckets.bit_length() + _SPARE_DEPTH,
    )
    estimated_bytes = F.sum(F.octet_length("content").cast("bigint") + _ROW_BYTES)
    bytes_by_prefix = dict(
        keyed_df.groupBy(F.shiftright("key", key_bits - max_depth))
        .agg(estimated_bytes)
        .collect()
    )
    directory = plan_directory(
        bytes_by_prefix,
        max_depth,
        bucket_bytes or sum(bytes_by_prefix.values()) // num_buckets + 1,
        base_directory,
    )

    depth = len(directory).bit_length() - 1
    buckets_json = json.dumps([bucket._asdict() for bucket in dict.fromkeys(directory)])
    first_slot, next_slot = (
        f"shiftleft({prefix}, {depth} - depth)" for prefix in ("prefix", "prefix + 1")
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.from_json(F.lit(buckets_json), _BUCKET_LIST_SCHEMA)))
        .selectExpr(
            f"explode(sequence({first_slot}, {next_slot} - 1)) AS slot",
            f"{first_slot} AS bucket",
            "pages",
            "version",
            "depth AS local_depth",
            f"{depth} AS global_depth",
            f"{key_bits} AS key_bits",
        )
    )


def _read_buckets(directory_df: DataFrame) -> list[Bucket]:
    """Collect a directory table into a list of buckets indexed by slot."""
    first_slots_df = directory_df.filter("slot = bucket").selectExpr(
        "slot", "global_depth - local_depth", "local_depth", "pages", "version"
    )
    slots = []
    for slot, unused_bits, *bucket_fields in sorted(first_slots_df.collect()):
        slots += [Bucket(slot >> unused_bits, *bucket_fields)] * (1 << unused_bits)
    return slots


def _with_bucket(keyed_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    metadata = directory_df.first()
    slots_df = F.broadcast(directory_df.select("slot", "bucket", "pages", "version"))
    return keyed_df.withColumn(
        "slot", F.shiftright("key", metadata.key_bits - metadata.global_depth)
    ).join(slots_df, "slot")


def _build_chains(bucketed_df: DataFrame) -> DataFrame:
    """Build the collision chains of each page. Only a text's head row, the one with the largest id, stores the content."""
    key_window = Window.partitionBy(*_PAGE_KEY).orderBy("content")
    text_window = Window.partitionBy(*_PAGE_KEY, "content").orderBy(
        F.desc("doc_id"), "was_dropped"
    )
    unbounded_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed_df.withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages"))
        .repartition("bucket", "page")
        .withColumn("was_dropped", F.col("row").isNull())
        .sortWithinPartitions(*_PAGE_KEY, "content", F.desc("doc_id"), "was_dropped")
        .withColumn("link", F.dense_rank().over(key_window))
        .select(
            "*",
            (F.row_number().over(text_window) == 1).alias("is_head"),
            F.max("doc_id").over(unbounded_text_window).alias("head_id"),
            F.count("*").over(unbounded_text_window).alias("copies"),
        )
        .select(
            *_PAGE_KEY,
            *("link", "pages", "version", "doc_id", "is_head", "head_id", "copies"),
            F.sha2("content", 256).alias("text_sha256"),
            *(
                F.when(F.col("is_head"), F.col(name)).alias(name)
                for name in ("content", "row")
            ),
        )
    )


def _resolve_chains(entries_df: DataFrame) -> DataFrame:
    """Convert index entries back to keyed rows, restoring each duplicate's content from the head row on its page."""
    heads_df = entries_df.filter("is_head").select(*_PAGE_KEY, "link", "content")
    duplicates_df = (
        entries_df.filter("NOT is_head")
        .drop("content")
        .join(heads_df.hint("merge"), [*_PAGE_KEY, "link"])
    )
    return (
        entries_df.filter("is_head")
        .unionByName(duplicates_df)
        .select("doc_id", "content", "key", "row")
    )


def _write_version(
    keyed_df: DataFrame,
    location: str,
    key_bits: int,
    bucket_bytes: int | None,
    base_directory: Sequence[Bucket] = _INITIAL_DIRECTORY,
) -> str:
    """Write a directory extending ``base_directory`` and the buckets for these rows. Return the new version's path."""
    with new_version(keyed_df.sparkSession, location) as version_path:
        planned_df = _build_directory_table(
            keyed_df, key_bits, bucket_bytes, base_directory
        ).fillna({"version": posixpath.basename(version_path)})
        directory_df = write_table(planned_df, f"{version_path}/directory")
        write_zstd_parquet(
            _build_chains(_with_bucket(keyed_df, directory_df)),
            f"{version_path}/entries",
        )
    return version_path


@dataclass(frozen=True)
class HashIndex:
    """A persistent index for deduplicating byte-identical texts.

    Null text is treated as empty. Exactly one row is kept per distinct text, even among fully duplicate
    rows: one with the largest ``doc_id``, where null ids rank lowest. An empty table produces an empty
    index. :meth:`survivors` returns all other columns unchanged, regardless of their names.
    """

    location: str
    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        location: str | None = None,
        bucket_bytes: int | None = None,
        key_bits: int = KEY_BITS,
    ) -> "HashIndex":
        """Index the documents as a new version at ``location``, which defaults to a new workspace on shared storage.

        ``bucket_bytes`` is the bucket capacity; the default gives a few buckets per shuffle partition.
        Reducing ``key_bits`` lengthens the collision chains but never changes the results.
        """
        spark = docs_df.sparkSession
        keyed_df = _to_keyed_rows(docs_df, key_bits)
        return cls._read(
            spark,
            _write_version(
                keyed_df, location or new_workspace(spark), key_bits, bucket_bytes
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "HashIndex":
        """Open the latest committed version of the index at ``location``."""
        return cls._read(spark, get_latest_version(spark, location, "hash index"))

    @classmethod
    def _read(cls, spark: SparkSession, version_path: str) -> "HashIndex":
        location = posixpath.dirname(version_path)
        directory_df = spark.read.parquet(f"{version_path}/directory")
        versions = directory_df.agg(F.collect_set("version")).first()[0]
        entries_df = spark.read.parquet(
            *(f"{location}/{version}/entries" for version in versions)
        )
        if len(versions) > 1:
            current_buckets_df = directory_df.filter("slot = bucket").select(
                "bucket", "version"
            )
            entries_df = entries_df.join(
                F.broadcast(current_buckets_df), current_buckets_df.columns, "left_semi"
            )
        return cls(location, directory_df, entries_df)

    def insert(
        self, docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES
    ) -> "HashIndex":
        """Write and return a new index version with the documents added. The current version remains readable.

        The result is equivalent to an index built from all rows at once, so a row inserted twice counts twice.
        Buckets that exceed ``bucket_bytes`` are split. Raises ``SchemaError`` if the column names differ
        from those of the indexed table.
        """
        columns = self.entries.select("row.*").columns
        if sorted(columns) != sorted(docs_df.columns):
            raise SchemaError(
                f"the index holds the columns {', '.join(columns)}, not {', '.join(docs_df.columns)}"
            )
        key_bits = self.directory.first().key_bits
        new_rows_df = _to_keyed_rows(docs_df.select(*map(quoted, columns)), key_bits)
        affected_buckets_df = F.broadcast(
            _with_bucket(new_rows_df, self.directory).select("bucket").distinct()
        )
        keyed_df = _resolve_chains(
            self.entries.join(affected_buckets_df, "bucket", "left_semi")
        ).unionByName(new_rows_df)
        version_path = _write_version(
            keyed_df,
            self.location,
            key_bits,
            bucket_bytes,
            _read_buckets(self.directory),
        )
        return self._read(docs_df.sparkSession, version_path)

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every indexed row."""
        return self._resolved().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows, with the columns of the indexed table."""
        text = F.concat("row.text", F.col("content").cast("string"))
        deduplicated_df = self._resolved().filter("kept")
        return deduplicated_df.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Look up each document's text and return its ``doc_id``, ``is_indexed`` and the matching ``keep_id``.

        Only the buckets that these texts hash to take part in the join.
        """
        probes_df = _with_bucket(
            _select_content_keys(docs_df, self.directory.first().key_bits),
            self.directory,
        )
        candidates_df = (
            self._resolved()
            .filter("kept")
            .join(F.broadcast(probes_df.select("bucket").distinct()), "bucket")
        )
        joined_df = salted_join(
            probes_df,
            candidates_df.select("key", "content", "keep_id", "kept"),
            ["key", "content"],
            ["doc_id"],
        )
        return joined_df.select(
            "doc_id", F.col("kept").isNotNull().alias("is_indexed"), "keep_id"
        )

    def _resolved(self) -> DataFrame:
        """Return the entries with ``keep_id``, ``group_size`` and ``kept`` resolved across all pages of each bucket."""
        single_page_df = self.entries.filter("pages = 1").selectExpr(
            "*", "head_id AS keep_id", "copies AS group_size"
        )
        multi_page_df = self.entries.filter("pages > 1")
        text_window = Window.partitionBy("key", "content")
        aggregates_df = multi_page_df.filter("is_head").select(
            *_PAGE_KEY,
            "link",
            F.max("head_id").over(text_window).alias("keep_id"),
            F.sum("copies").over(text_window).alias("group_size"),
        )
        entries_df = single_page_df.unionByName(
            multi_page_df.join(aggregates_df, [*_PAGE_KEY, "link"])
        )
        return entries_df.withColumn("kept", F.expr("is_head AND doc_id <=> keep_id"))

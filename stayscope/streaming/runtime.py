"""Sources, sinks and state handling shared by the streaming jobs.

A job writes its checkpoint to ``<output>/checkpoint`` and its result to ``<output>/table``. Without
a trigger ``interval`` it processes all available data and stops; with one, such as
``"1 minute"``, it keeps running.

By default there is no watermark, so late rows are always accepted and every key stays in state. If the
source bounds the delay, a ``lateness`` such as ``"14 days"`` sets a watermark so older state can expire.
"""

import posixpath
import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from stayscope.schema import Schema, to_ddl
from stayscope.session import is_local, get_shuffle_partitions
from stayscope.sources import files
from stayscope.sources.outputs import publish, read_output, read_parquet_table

_BATCH_BYTES_PER_TASK = 64 * 2**20

# The state holds an entry per row, so use RocksDB to keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup. Concurrent starts must not see each other's temporary defaults.
_QUERY_START_LOCK = threading.Lock()


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches sized to the cluster."""
    return spark.readStream.option(
        "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    )


def stream_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with a declared schema."""
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return create_rate_limited_reader(spark).schema(to_ddl(schema)).parquet(path)


def deduplicate_events(
    df: DataFrame, key_column: str, event_time_column: str, lateness: str | None
) -> DataFrame:
    """Deduplicate redelivered events by integer key. Select the needed columns first.

    Spark's streaming deduplication sends all duplicates of a key to one task, so each Arrow batch is
    deduplicated before the shuffle to limit skew if a stuck producer keeps resending one row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key_column], return_index=True)[1])

    prefiltered_df = df.mapInArrow(deduplicate_batches, df.schema)
    return (
        prefiltered_df.withWatermark(event_time_column, lateness)
        if lateness
        else prefiltered_df
    ).dropDuplicates([key_column, event_time_column])


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session configures another."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Streams cannot coalesce shuffle partitions, and Spark's default would open 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        temporary_conf = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        for name, value in temporary_conf.items():
            spark.conf.set(name, value)
        try:
            return writer.option("checkpointLocation", f"{output}/checkpoint").start()
        finally:
            for name in temporary_conf:
                spark.conf.unset(name)


def start_append_stream(
    df: DataFrame, output: str, interval: str | None
) -> StreamingQuery:
    """Append every row exactly once to a Parquet table."""
    writer = df.writeStream.format("parquet").option("path", f"{output}/table")
    return start(df.sparkSession, writer, output, interval)


def read_appended(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows committed by :func:`start_append_stream`."""
    return read_parquet_table(spark, f"{output}/table")


def start_summary_stream(
    summary_df: DataFrame,
    output: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Publish a small aggregate in full after each micro-batch, so late rows update earlier days."""

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        publish({"summary": transform(batch_df).repartition(1)}, f"{output}/table")

    writer = summary_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return start(summary_df.sparkSession, writer, output, interval)


def read_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest aggregate published by :func:`start_summary_stream`."""
    return read_output(spark, f"{output}/table", "summary")

"""DataFrame utilities shared by the corpus operators: size-bounded Arrow slices, salted joins and checkpoints."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.llm.arrays import bounded_slices, mix64
from stayscope.session import materialize, get_shuffle_partitions

# Bytes of text a task processes at a time. Intermediate arrays use about thirty times as much memory.
SLICE_BYTES = 3 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]
_SALT_COLUMN = "_lane"
_MAX_BUFFERED_COUNTS = 1 << 20
_MERGE_PARTS = 16


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string (``name type, ...``) to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, using the schema's column order and types."""
    return pa.record_batch(dict(columns), schema=schema)


def iter_text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices by the byte length of ``text``, plus the optional ``extra_bytes`` column."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    if "extra_bytes" in batch.schema.names:
        sizes = sizes + batch["extra_bytes"].fill_null(0).to_numpy()
    for row_slice in bounded_slices(sizes, slice_bytes):
        yield batch[row_slice]
        # Workers are reused, so release freed memory that Arrow's pool would otherwise withhold from later operators.
        pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    compute_fn: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``compute_fn`` to slices of ``input_cols``, which must include ``text``.

    The other columns never leave the JVM. Existing columns with the same name as an output are replaced.
    """
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for text_slice in iter_text_slices(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield to_record_batch(compute_fn(text_slice), schema).to_struct_array()

    # Mark the UDF nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    udf_result = F.arrow_udf(process_batches, output_ddl).asNondeterministic()(
        F.struct(*input_cols)
    )
    temp_col = temp_column_name()
    output_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return df.withColumn(temp_col, udf_result).withColumns(output_cols).drop(temp_col)


def aggregate_counts(
    texts_df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    key_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``count_fn`` to slices of texts and sum the resulting counts ``n`` by the ``key_ddl`` columns.

    The last key must be an integer. Each task pre-aggregates its counts before the shuffle (a map-side
    combine) and flushes its buffer when it grows too large.
    """
    output_ddl = f"{key_ddl}, n bigint"
    schema = arrow_schema(output_ddl)
    key_names = schema.names[:-1]

    def merge_counts(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A hash table takes several times the memory of its rows, so aggregate one bucket of keys at a time.
        counts = pa.Table.from_batches(batches, schema)
        bucket_ids = (
            mix64(counts[key_names[-1]].fill_null(0).to_numpy()) % _MERGE_PARTS
        ).astype(np.uint8)
        for bucket_id in range(_MERGE_PARTS):
            sums = (
                counts.filter(bucket_ids == bucket_id)
                .group_by(key_names, use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from sums.select([*key_names, "n_sum"]).rename_columns(
                schema.names
            ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for text_slice in (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch, slice_bytes)
        ):
            buffer += [
                to_record_batch(counts, schema) for counts in count_fn(text_slice)
            ]
            if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_COUNTS:
                buffer = list(merge_counts(buffer))
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from buffer
                    buffer = []
        yield from merge_counts(buffer)
        buffer.clear()
        pa.default_memory_pool().release_unused()

    return (
        texts_df.mapInArrow(count_partition, output_ddl)
        .groupBy(*key_names)
        .agg(F.sum("n").alias("n"))
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and clean up its upstream shuffle files, which are no longer needed."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def write_zstd_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a large table to a new path as Zstandard-compressed Parquet, and return a DataFrame that reads it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN,
        F.pmod(F.xxhash64(*salt_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )


def with_group_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but without shuffling a whole group to one task.

    Rows are salted by a hash of ``salt_by``, and a group's aggregates are replicated for each salt value
    in that group. Rows with a null key are dropped. The input is read twice.
    """
    salted_df = _with_salt(df, salt_by)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregates_df = salted_df.groupBy(*group_keys).agg(
        F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN), *agg_exprs
    )
    return salted_df.join(
        aggregates_df.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN)),
        [*group_keys, _SALT_COLUMN],
    ).drop(_SALT_COLUMN)


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a fact table with arbitrarily skewed keys to a lookup table with one or a few rows per key.

    The fact table is salted as in :func:`with_group_aggregates` and is read twice.
    """
    salted_df = _with_salt(facts_df, salt_by)
    matched_lookup_df = lookup_df.join(
        salted_df.groupBy(*join_keys).agg(
            F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
        ),
        list(join_keys),
    )
    return salted_df.join(
        matched_lookup_df.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN)),
        [*join_keys, _SALT_COLUMN],
        how,
    ).drop(_SALT_COLUMN)

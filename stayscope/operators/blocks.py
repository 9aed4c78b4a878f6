"""Cached RDDs of NumPy row blocks, for iterative algorithms that make hundreds of passes over the data.

A block maps names to arrays whose last axis indexes its rows, and to scalars shared by all of its rows.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

Block = dict[str, Any]

# Blocks are already bytes. A serialised storage level would compress them, forcing decompression on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

_BLOCK_ROWS = 50_000
_MIN_ROWS_PER_TASK = 125_000
_MAX_ROWS_PER_TASK = 4_000_000
_MAX_DRIVER_RESULTS = 200


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of ``_BLOCK_ROWS`` rows. The last table may be smaller."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while len(table) >= _BLOCK_ROWS:
            yield table[:_BLOCK_ROWS]
            table = table[_BLOCK_ROWS:]
        pending_batches = table.to_batches()
    if any(map(len, pending_batches)):
        yield pa.Table.from_batches(pending_batches)


def to_blocks(numbers: DataFrame, pack: Callable[[Block], Block]) -> RDD:
    """Convert a DataFrame to blocks with a ``values`` matrix of shape (columns, rows) and apply ``pack`` to each.

    Before and after ``pack``, blocks carry their source ``partition`` ID and the ``offset`` of their first row in it.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for table in _rebatch(batches):
            partition_ids, *columns = (column.to_numpy() for column in table.columns)
            location = {"partition": int(partition_ids[0]), "offset": offset}
            block = pack({"values": np.array(columns, float), **location}) | location
            offset += len(table)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    blocks_df = numbers.selectExpr(
        "spark_partition_id() AS _partition", "*"
    ).mapInArrow(pack_batches, "block binary")
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def repack_blocks(blocks: RDD, pack: Callable[[Block], Block]) -> RDD:
    """Apply ``pack`` to each block, preserving its ``partition`` and ``offset``."""
    return blocks.map(
        lambda block: pack(block)
        | {name: block[name] for name in ("partition", "offset")}
    )


def fits_in_byte(values: np.ndarray) -> np.ndarray:
    """Check whether all values along the last axis can be cast to int8 without loss."""
    return (values.clip(-128, 127).round() == values).all(axis=-1)


def select_rows(block: Block, indices: np.ndarray) -> Block:
    """Return a block containing only the rows at the given indices."""
    array_names = (
        name for name, value in block.items() if isinstance(value, np.ndarray)
    )
    return block | {
        name: block[name].take(indices, axis=-1, mode="wrap") for name in array_names
    }


def _get_num_tasks(blocks: RDD, num_rows: int, min_rows_per_task: int) -> int:
    cores = blocks.context.defaultParallelism
    return max(
        min(
            math.ceil(num_rows / min_rows_per_task),
            cores * math.ceil(num_rows / cores / _MAX_ROWS_PER_TASK),
        ),
        1,
    )


def repartition_blocks(
    blocks: RDD, num_rows: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> RDD:
    """Repartition blocks round-robin into a few full task waves, limiting the task startup overhead of each pass."""
    num_tasks = _get_num_tasks(blocks, num_rows, min_rows_per_task)
    # Offset each input partition's first task by a golden-ratio stride to balance any number of partitions.
    stride = next(
        step
        for step in count(round(0.618 * num_tasks))
        if math.gcd(step, num_tasks) == 1
    )
    keyed_blocks = blocks.mapPartitionsWithIndex(
        lambda index, partition: enumerate(partition, index * stride)
    )
    return keyed_blocks.partitionBy(num_tasks, int).values()


def repartition_blocks_evenly(
    blocks: RDD, num_rows: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> RDD:
    """Like :func:`repartition_blocks`, but assign equal row ranges. Expects labelled blocks from equal-size partitions.

    The largest task determines a pass's duration, so each partition's smaller last block is weighted by its row count.
    """
    num_tasks = _get_num_tasks(blocks, num_rows, min_rows_per_task)
    partition_size = num_rows / blocks.getNumPartitions()

    def get_target_partition(block: Block) -> int:
        return int(
            (
                block["partition"] * partition_size
                + block["offset"]
                + len(block["churn"]) / 2
            )
            * num_tasks
            / num_rows
        )

    return blocks.keyBy(get_target_partition).partitionBy(num_tasks, int).values()


@cache
def _freeze_heap(loaded_modules: int) -> None:
    """Collect garbage and freeze the remaining objects, once per worker and again if it loads more modules."""
    gc.collect()
    gc.freeze()


def _iter_with_gc_freeze[Item](items: Iterator[Item]) -> Iterator[Item]:
    """Yield a task's items, then exclude the loaded libraries from garbage collection.

    Workers run GC after every task, and traversing NumPy and pandas objects takes longer than a short pass itself.
    """
    yield from items
    _freeze_heap(len(sys.modules))


def sum_partials(partials: RDD) -> tuple:
    """Sum tuples of numbers or arrays element-wise. With many partitions, combine them on the executors first."""

    def add(left: tuple, right: tuple) -> tuple:
        return tuple(a + b for a, b in zip(left, right))

    partials = partials.mapPartitions(_iter_with_gc_freeze)
    return (
        partials.treeReduce(add)
        if partials.getNumPartitions() > _MAX_DRIVER_RESULTS
        else partials.reduce(add)
    )


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist the blocks on the executors for the duration of the context.

    Upstream shuffle files are removed as soon as the blocks are cached. Spark recomputes them if an executor is lost.
    """
    try:
        blocks.persist(BLOCK_STORAGE).mapPartitions(_iter_with_gc_freeze).count()
        blocks.cleanShuffleDependencies(blocking=True)
        yield blocks
    finally:
        blocks.unpersist().cleanShuffleDependencies()


@contextmanager
def cached_values(numbers: DataFrame) -> Iterator[RDD]:
    """Yield the DataFrame as reusable ``values`` blocks, caching small-integer columns as int8."""

    def downcast(block: Block) -> Block:
        return {
            "lines": [
                column.astype("i1") if fits_in_byte(column) else column
                for column in block["values"]
            ]
        }

    with cached(to_blocks(numbers, downcast)) as blocks:
        yield repack_blocks(
            blocks, lambda block: {"values": np.array(block["lines"], float)}
        )


def replace_cached_rdd(old_rdd: RDD, new_rdd: RDD, base_rdd: RDD) -> RDD:
    """Compute and cache ``new_rdd``, then unpersist ``old_rdd`` unless it is the shared ancestor ``base_rdd``."""
    new_rdd.persist(BLOCK_STORAGE).count()
    if old_rdd is not base_rdd:
        old_rdd.unpersist()
    return new_rdd

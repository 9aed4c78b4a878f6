"""Tests for row blocks cached for iterative computation."""

import gc

import numpy as np

from stayscope.operators.blocks import (
    to_blocks,
    cached,
    replace_cached_rdd,
    repartition_blocks,
    repartition_blocks_evenly,
    sum_partials,
)


def total(blocks_rdd) -> float:
    return blocks_rdd.map(lambda block: np.sum(block["values"])).sum()


def test_blocks_are_cached_deserialized_and_recomputed_after_unpersist(spark):
    with cached(
        repartition_blocks(to_blocks(spark.range(100).repartition(2, "id"), dict), 100)
    ) as blocks_rdd:
        derived_rdd = replace_cached_rdd(blocks_rdd, blocks_rdd.map(dict), blocks_rdd)
        storage_levels = blocks_rdd.getStorageLevel(), derived_rdd.getStorageLevel()
        assert all(level.deserialized and level.useDisk for level in storage_levels)
        assert total(derived_rdd) == 4950
        blocks_rdd.unpersist(blocking=True)
        assert total(derived_rdd.unpersist(blocking=True)) == 4950


def test_gc_skips_library_objects_after_sum_partials(spark):
    def is_numpy_tracked_by_gc(_) -> bool:
        namespace = vars(np)
        return any(obj is namespace for obj in gc.get_objects())

    rdd = spark.sparkContext.parallelize(range(64), 64)
    assert sum_partials(rdd.map(lambda x: (np.int64(x),))) == (2016,)
    assert not all(rdd.map(is_numpy_tracked_by_gc).collect())


def test_short_trailing_blocks_do_not_skew_partitions(spark):
    def make_blocks(partition_id):
        size_by_offset = {0: 50, 50: 2}
        return [
            {"partition": partition_id, "offset": offset, "churn": np.zeros(size)}
            for offset, size in size_by_offset.items()
        ]

    num_partitions = 4 * spark.sparkContext.defaultParallelism
    blocks_rdd = spark.sparkContext.parallelize(
        range(num_partitions), num_partitions
    ).flatMap(make_blocks)
    block_sizes_rdd = repartition_blocks_evenly(blocks_rdd, 52 * num_partitions, 1).map(
        lambda block: len(block["churn"])
    )
    assert block_sizes_rdd.glom().map(sum).collect() == [4 * 52] * (num_partitions // 4)

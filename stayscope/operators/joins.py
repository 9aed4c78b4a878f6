"""Skew-resistant joins for data with hot keys, such as a shared walk-in account."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.expressions import (
    aggregate,
    quoted,
    text,
    string_literals,
    with_columns,
)
from stayscope.operators.ordering import fill_forward, last_non_null_value
from stayscope.session import materialize, get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20

_SALT_BUCKETS_PER_TASK = 4
_SAMPLED_ROWS_PER_BUCKET = 100
_SALT_COLUMN = "_lane"
_BLOOM_FILTER_WORDS = 2**18

HotKeys = Mapping[str, int]
"""Mapping from each hot key to its number of salt buckets."""


def get_max_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets for the worst case, where all rows share one key."""
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the string keys that need multiple salt buckets, each sized at a quarter of a shuffle task's rows.

    Returns at most four keys per task. Detection uses a sample of the key column, which only affects
    how rows are partitioned, never which rows are included in a result.
    """
    max_buckets = get_max_salt_buckets(df.sparkSession)
    keys_df = df.select(key)
    sample_df = keys_df.sample(
        min(1.0, max_buckets * _SAMPLED_ROWS_PER_BUCKET / max(keys_df.count(), 1)),
        seed=0,
    )
    buckets_df = aggregate(
        sample_df, [key], {"lanes": f"ceil(count(*) / {_SAMPLED_ROWS_PER_BUCKET})"}
    )
    return dict(
        buckets_df.filter(f"lanes > 1 AND {key} IS NOT NULL")
        .orderBy(F.desc("lanes"))
        .limit(max_buckets)
        .collect()
    )


def detect_hot_keys_from_counts(
    counts_df: DataFrame, key: str, frequency: str
) -> HotKeys:
    """Find hot keys like :func:`detect_hot_keys`, using precomputed counts with one row per key."""
    num_buckets = F.ceil(
        get_max_salt_buckets(counts_df.sparkSession)
        * F.try_divide(frequency, counts_df.agg(F.sum(frequency)).scalar())
    )
    return dict(
        counts_df.select(key, num_buckets.alias("lanes")).filter("lanes > 1").collect()
    )


def _is_hot_key(key: str, hot: Collection[str]) -> str:
    return (
        f"({key} IS NOT NULL AND {key} IN ({string_literals(hot)}))" if hot else "false"
    )


def _salt_count_expr(key: str, hot: HotKeys) -> str:
    map_entries = ", ".join(f"{text(value)}, {count}" for value, count in hot.items())
    return f"IF({_is_hot_key(key, hot)}, map({map_entries})[{key}], 1)" if hot else "1"


def _hash_salt_expr(lanes: int | str, hash_columns: Sequence[str]) -> str:
    """Build a hash-based salt expression, so the salt is deterministic across task retries."""
    return f"int(pmod(xxhash64({', '.join(map(quoted, hash_columns))}), {lanes}))"


def salt_expr(key: str, hot: HotKeys, hash_columns: Sequence[str]) -> str:
    """Build the salt expression for the skewed side of a join."""
    return f"IF({_is_hot_key(key, hot)}, {_hash_salt_expr(_salt_count_expr(key, hot), hash_columns)}, 0)"


def explode_salts_expr(key: str, hot: HotKeys) -> str:
    """Build an expression that replicates a lookup row once per salt bucket of its key."""
    return f"explode(sequence(0, {_salt_count_expr(key, hot)} - 1))"


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: HotKeys,
    unmatched_expr: str = "false",
) -> DataFrame:
    """Left join, salting the fact rows that have a hot or null key or satisfy ``unmatched_expr``.

    The salt is a hash of all fact columns, so ``facts`` should still include its row identifier.
    """
    uniform_salt = _hash_salt_expr(
        get_max_salt_buckets(facts.sparkSession), facts.columns
    )
    salt = f"IF({key} IS NULL OR {unmatched_expr}, {uniform_salt}, {salt_expr(key, hot, facts.columns)})"
    replicated_df = with_columns(lookup, {_SALT_COLUMN: explode_salts_expr(key, hot)})
    return (
        with_columns(facts, {_SALT_COLUMN: salt})
        .join(replicated_df, [key, _SALT_COLUMN], "left")
        .drop(_SALT_COLUMN)
    )


def bloom_salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, hot: HotKeys
) -> DataFrame:
    """Perform a salted join for facts that cannot be sampled, such as a streaming DataFrame.

    A fixed-size broadcast Bloom filter of the lookup keys identifies fact rows with no match, so a
    new hot key that is absent from the lookup is salted as well.
    """
    word_index = f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS}) AS _word"
    bit_mask = f"shiftleft(1L, pmod(hash({key}), 64))"
    bloom_filter_df = materialize(
        aggregate(
            lookup.selectExpr(key, word_index),
            ["_word"],
            {"_bits": f"bit_or({bit_mask})"},
        )
    )
    probe_df = facts.selectExpr("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    return salted_join(
        probe_df, lookup, key, hot, f"(nvl(_bits, 0) & {bit_mask}) = 0"
    ).drop("_word", "_bits")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame and return whether it is small enough to broadcast."""
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    source: DataFrame | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Left join to a stored or materialized lookup table whose size is not known in advance.

    The lookup is broadcast if it is small enough; otherwise the join is salted. ``source`` is a
    cheaper DataFrame with the same keys as ``facts``, used for hot key detection. For streaming facts,
    hot keys are derived from the historical key counts in the lookup column named by ``frequency``.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, "left")
    if facts.isStreaming:
        return bloom_salted_join(
            facts,
            lookup,
            key,
            detect_hot_keys_from_counts(lookup, key, frequency) if frequency else {},
        )
    return salted_join(
        facts, lookup, key, detect_hot_keys(facts if source is None else source, key)
    )


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    hot: Collection[str],
) -> DataFrame:
    """Join each left row to the first right row with the same key at or after its timestamp.

    The right side must have one row per key and timestamp. Both sides are unioned and forward-filled
    per key in descending time order, which avoids a many-to-many join. Hot keys are range-partitioned.
    """
    right_columns = ", ".join(name for name in right.columns if name != key)
    left_events_df = left.selectExpr(key, f"{left_time} AS _time", "struct(*) AS _left")
    right_events_df = right.filter(f"{key} IS NOT NULL").selectExpr(
        key, f"{right_time} AS _time", f"struct({right_columns}) AS _right"
    )
    events_df = with_columns(
        left_events_df.unionByName(right_events_df, allowMissingColumns=True),
        {
            # Nulls sort first, so a right row precedes left rows with the same timestamp.
            "_tie": "IF(_left IS NULL, NULL, hash(_left))",
            _SALT_COLUMN: f"IF({key} IS NULL, hash(_left), 0)",
        },
    )
    descending_order = [F.desc("_time"), F.asc_nulls_first("_tie")]
    matched_df = events_df.filter(f"NOT {_is_hot_key(key, hot)}").withColumn(
        "_right", last_non_null_value("_right", [key, _SALT_COLUMN], descending_order)
    )
    if hot:
        matched_df = matched_df.unionByName(
            fill_forward(
                events_df.filter(_is_hot_key(key, hot)),
                [key],
                descending_order,
                "_right",
            )
        )
    return matched_df.filter("_left IS NOT NULL").select("_left.*", "_right.*")

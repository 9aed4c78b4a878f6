"""A bitwise language model that mixes hashed-context predictors by online logistic regression.

Each byte is predicted bit by bit. For each context order, the preceding bytes and the bits seen so
far are hashed to a slot whose zero and one counts give that order's log-odds. A mixer computes their
weighted sum, using a weight set selected by a gate: the bit position and the observation counts of
the two longest contexts. An adaptive probability map (APM) then corrects the mixed log-odds.

An *event* is a byte n-gram: a target byte and its preceding context. All occurrences of an event get
the same prediction, so the corpus is first aggregated into distinct events and their counts. Slot
counts are summed over the whole corpus. The mixer and the APM are trained online, in parallel on
disjoint partitions of the events, and their parameters are then averaged.

The hash tables do not detect collisions, so they are only usable at a low load factor. For larger
corpora the counts stay distributed: events are hash-partitioned by context, and each partition keeps
exact counts per context.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    sum_segments,
    concat_ranges,
    runs,
)
from stayscope.llm.frames import arrow_schema, to_record_batch, checkpoint_and_release

# End-of-text marker, also used to pad the context before the start of a text.
END = b"\n"

_EVENTS_PER_TASK = 1 << 20
_LOOKUPS_PER_TASK = 1 << 19
_EVENTS_PER_STEP = 2048
_EVENTS_PER_UPDATE = 256
_EVENT_PARTS = 13
# An event uses at most eight slots per order, so the highest order's table stays at most half full.
_SLOTS_PER_EVENT = 16
# Lower orders have at most 65,536 counts, which are replicated to every partition.
_LONG_ORDER = 2
_SHARD_SIZE = 1 << 18
_SHARD_SCHEMA = "shard int, sums binary"
_COST_SCHEMA = "event bigint, cost double"
_CONFIDENCE_LEVELS = 8
_MAP_BUCKETS = 24
_PRIOR_COUNT = np.float32(0.25)
_MAX_LOG_ODDS = 11.999

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
# For each byte and bit: a leading 1 followed by the preceding bits, identifying one of 255 binary tree nodes.
_BIT_CONTEXTS = (256 + np.arange(256)[:, None]) >> (8 - np.arange(8))
# Offset of each node from its context's base slot. Nodes of the same nibble are adjacent to share a cache line.
_SLOT_OFFSETS = np.hstack(
    [
        _BIT_CONTEXTS[:, :4],
        16
        + (np.arange(256)[:, None] & 0xF0)
        + np.tile(_BIT_CONTEXTS[::16, :4], (16, 1)),
    ]
)


@dataclass(frozen=True)
class MixingSettings:
    """Context lengths in bytes (ascending, at most 7), log2 of the broadcast slot limit per order, and learning rate."""

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)
    slot_bits: int = 21
    learning_rate: float = 0.05

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError(
                f"orders must be two or more rising lengths from 0 to 7, not {self.orders}"
            )

    @property
    def table_sizes(self) -> np.ndarray:
        """The hash table size for each order. Lower orders have fewer contexts and need fewer slots."""
        return 1 << np.minimum(14 + 2 * np.array(self.orders), self.slot_bits)

    def has_room_for(self, num_distinct_events: int) -> bool:
        """Return whether this many distinct events fit in the hash tables at an acceptable load factor."""
        return _SLOTS_PER_EVENT * num_distinct_events <= self.table_sizes[-1]

    def events(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one event per byte and end-of-text marker, and the offsets that delimit each text's events."""
        max_order = self.orders[-1]
        prefix, suffix, separator = (
            pa.scalar(value, pa.large_binary()) for value in (END * max_order, END, b"")
        )
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(
                prefix, texts.cast(pa.large_binary()), suffix, separator
            )
        )
        is_event = np.ones(len(data), bool)
        is_event[
            concat_ranges(offsets[1:] - max_order, np.full(len(texts), max_order))
        ] = False
        events = sliding_uint64(data)[is_event]
        events &= (1 << 8 * (max_order + 1)) - 1
        return events.view(np.int64), lengths_to_offsets(np.diff(offsets) - max_order)

    def slots(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's target byte and the hash slots of its bits, indexed by order, event and bit."""
        max_order = self.orders[-1]
        sizes = self.table_sizes
        orders = np.array(self.orders)[:, None]
        target_bytes = events >> 8 * max_order & 0xFF
        contexts = (events & (1 << 8 * max_order) - 1) >> 8 * (max_order - orders)
        base_slots = (mix64(contexts) >> 1).view(np.int64) % (
            sizes[:, None] - _SLOT_OFFSETS.max()
        ) + lengths_to_offsets(sizes)[:-1, None]
        return target_bytes, base_slots[:, :, None] + _SLOT_OFFSETS[target_bytes]


class _Prediction(NamedTuple):
    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    map_cells: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class MixingModel:
    """An in-memory model: bit ``counts`` per slot, mixer ``weights`` by order and gate, and APM ``corrections``."""

    settings: MixingSettings
    counts: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, settings: MixingSettings, counts: np.ndarray) -> "MixingModel":
        """Create a model with uniform mixer weights and zero APM corrections."""
        weights = np.full(
            (len(settings.orders), 8 * _CONFIDENCE_LEVELS**2),
            1 / len(settings.orders),
            np.float32,
        )
        return cls(settings, counts, weights, np.zeros(256 * _MAP_BUCKETS, np.float32))

    @classmethod
    def fit(
        cls, events_df: DataFrame, settings: MixingSettings = MixingSettings()
    ) -> "MixingModel":
        """Train on a materialized table of counts ``n`` per distinct ``event``. If it is empty, every bit costs 1."""
        num_events = events_df.count()
        # Partitioning depends only on the data, so the model is reproducible on any cluster.
        num_partitions = max(1, math.ceil(num_events / _EVENTS_PER_TASK))
        partitioned_df = events_df.select("event", "n").repartitionById(
            num_partitions, F.pmod(F.hash("event"), F.lit(num_partitions))
        )
        num_slots = int(settings.table_sizes.sum())
        counts = _sum_partition_arrays(
            partitioned_df,
            lambda *columns: _count_bits(settings, *columns),
            2 * num_slots,
        ).reshape(num_slots, 2)
        model = cls.untrained(settings, counts)
        broadcast_counts = events_df.sparkSession.sparkContext.broadcast(counts)

        def train_partition(events: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
            return cls.untrained(settings, broadcast_counts.value)._learn(
                events, occurrences
            ) * (len(events) / num_events)

        delta = _sum_partition_arrays(
            partitioned_df, train_partition, model.weights.size + model.corrections.size
        )
        broadcast_counts.destroy()
        return model._moved(delta)

    def cost_in_bits(self, events: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each event."""
        costs = np.empty(len(events))
        for start in range(0, len(events), _EVENTS_PER_STEP):
            batch_slice = slice(start, start + _EVENTS_PER_STEP)
            prediction = self._predict(events[batch_slice])
            error_log_odds = np.where(
                prediction.bits, -prediction.refined, prediction.refined
            )
            costs[batch_slice] = np.log2(1 + np.exp(error_log_odds)).sum(
                axis=1, dtype=float
            )
        return costs

    def cost_of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cost in bits and its event count. Duplicate events are scored only once."""
        events, offsets = self.settings.events(texts)
        return sum_segments(
            _compute_event_costs(events, self.cost_in_bits), offsets, float
        ), np.diff(offsets)

    def _seen(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's target byte and the zero and one counts, indexed by order, event and bit."""
        target_bytes, slots = self.settings.slots(events)
        return target_bytes, self.counts.take(slots, axis=0)

    def _predict(self, events: np.ndarray, leave_out: bool = False) -> _Prediction:
        """Predict all bits. ``leave_out`` excludes the current occurrence from the counts (leave-one-out)."""
        target_bytes, counts = self._seen(events)
        bits = _BITS[target_bytes]
        zeros = counts[..., 0] + _PRIOR_COUNT
        ones = counts[..., 1] + _PRIOR_COUNT
        if leave_out:
            zeros, ones = zeros - (1 - bits), ones - bits
        inputs = np.log(ones / zeros)
        # Confidence 0 means an unseen context; each further level needs about three times as many observations.
        shorter_confidence, longest_confidence = np.minimum(
            np.log(zeros[-2:] + ones[-2:]) + 1, _CONFIDENCE_LEVELS - 1
        ).astype(np.int64)
        gates = (
            longest_confidence * _CONFIDENCE_LEVELS + shorter_confidence
        ) * 8 + np.arange(8)
        mixed = (
            (self.weights.take(gates, axis=1) * inputs)
            .sum(axis=0)
            .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        map_cells = _BIT_CONTEXTS[target_bytes] * _MAP_BUCKETS + (
            mixed + _MAP_BUCKETS // 2
        ).astype(np.int64)
        return _Prediction(
            bits, inputs, gates, mixed, map_cells, mixed + self.corrections[map_cells]
        )

    def _moved(self, delta: np.ndarray) -> "MixingModel":
        weights, corrections = np.split(delta.astype(np.float32), [self.weights.size])
        weights = self.weights + weights.reshape(self.weights.shape)
        return replace(
            self, weights=weights, corrections=self.corrections + corrections
        )

    def _learn(self, events: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        """Run one online AdaGrad epoch over the events and return the update to the weights and corrections."""
        # Split frequent events into several lower-weight samples so that no single event dominates a mini-batch.
        repeats = np.ceil(occurrences / occurrences.mean()).astype(np.int64)
        permutation = np.argsort(
            mix64(
                np.repeat(mix64(events), repeats)
                + concat_ranges(0, repeats).view(np.uint64)
            )
        )
        events = np.repeat(events, repeats)[permutation]
        sample_weights = np.repeat(occurrences / repeats, repeats)[permutation]

        delta = np.zeros(self.weights.size + self.corrections.size)
        sum_squared_gradients = np.full(len(delta), occurrences.mean() ** 2)
        for start in range(0, len(events), _EVENTS_PER_UPDATE):
            batch_slice = slice(start, start + _EVENTS_PER_UPDATE)
            prediction = self._moved(delta)._predict(
                events[batch_slice], leave_out=True
            )
            mixer_error, map_error = (
                (prediction.bits - 1 / (1 + np.exp(-log_odds)))
                * sample_weights[batch_slice, None]
                for log_odds in (prediction.mixed, prediction.refined)
            )
            weight_indices = (
                prediction.gates
                + self.weights.shape[1] * np.arange(len(self.weights))[:, None, None]
            )
            gradient = np.bincount(
                weight_indices.ravel(),
                (prediction.inputs * mixer_error).ravel(),
                len(delta),
            )
            gradient += np.bincount(
                prediction.map_cells.ravel() + self.weights.size,
                map_error.ravel(),
                len(delta),
            )
            sum_squared_gradients += gradient**2
            delta += (
                self.settings.learning_rate * gradient / np.sqrt(sum_squared_gradients)
            )
        return delta


class _Tally(NamedTuple):
    """An exact count table for one order: sorted (context, byte) keys and the exclusive prefix sums of their counts."""

    keys: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, occurrences: np.ndarray) -> "_Tally":
        sort_indices = np.argsort(keys)
        starts, _ = runs(keys[sort_indices])
        return cls(
            keys[sort_indices[starts]],
            lengths_to_offsets(occurrences[sort_indices])[np.append(starts, len(keys))],
        )

    def bit_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the zero and one counts by key and bit. Each bit halves the range of candidate target bytes."""
        keys, inverse = np.unique(keys, return_inverse=True)
        low = self.before[self.keys.searchsorted(keys & ~0xFF)]
        high = self.before[self.keys.searchsorted(keys | 0xFF, "right")]
        counts = np.empty((len(keys), 8, 2), np.float32)
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = self.before[self.keys.searchsorted((keys >> shift | 1) << shift)]
            is_one = keys >> shift & 1
            counts[:, bit, 0], counts[:, bit, 1] = middle - low, high - middle
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts[inverse]


class _ShareModel(MixingModel):
    """A model for the contexts in one partition. ``counts`` holds one exact count table per order."""

    def _seen(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = [
            _context_keys(self.settings, events, order)
            for order in self.settings.orders
        ]
        return keys[0] & 0xFF, np.stack(
            [
                table.bit_counts(order_keys)
                for table, order_keys in zip(self.counts, keys)
            ]
        )

    def with_share(self, events: np.ndarray, occurrences: np.ndarray) -> "_ShareModel":
        """Return a copy with this partition's high-order count tables appended to the low-order ones."""
        orders = self.settings.orders[len(self.counts) :]
        count_tables = [
            _Tally.of(_context_keys(self.settings, events, order), occurrences)
            for order in orders
        ]
        return replace(self, counts=self.counts + count_tables)


@dataclass(frozen=True)
class FrequentEventCosts:
    """A lookup table of the most frequent ``events``, sorted by value, and their ``costs`` in bits."""

    settings: MixingSettings
    events: np.ndarray
    costs: np.ndarray

    def cost_of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return, per text, the cost in bits of its frequent events, its total event count and a list of its rare events."""
        events, offsets = self.settings.events(texts)
        costs = _compute_event_costs(events, self._cost_or_nan)
        rare_indices = np.flatnonzero(np.isnan(costs))
        costs[rare_indices] = 0
        return (
            sum_segments(costs, offsets, float),
            np.diff(offsets),
            to_list_array(events[rare_indices], rare_indices.searchsorted(offsets)),
        )

    def _cost_or_nan(self, events: np.ndarray) -> np.ndarray:
        if not len(self.events):
            return np.full(len(events), np.nan)
        indices = self.events[:-1].searchsorted(events)
        return np.where(self.events[indices] == events, self.costs[indices], np.nan)


@dataclass(frozen=True)
class JoinedModel:
    """A model for corpora too large for the hash tables. Counts stay in a materialized table of ``event`` and ``n``."""

    settings: MixingSettings
    events: DataFrame
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def fit(
        cls, events_df: DataFrame, settings: MixingSettings = MixingSettings()
    ) -> "JoinedModel":
        """Train like :meth:`MixingModel.fit`, but on exact per-context counts with no hash collisions."""
        events_df, num_events = events_df.select("event", "n"), events_df.count()
        model = _ShareModel.untrained(
            settings, _count_short_contexts(settings, events_df)
        )

        def train_partition(events: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
            return model.with_share(events, occurrences)._learn(events, occurrences) * (
                len(events) / num_events
            )

        partitioned_df = _partition_by_context(
            settings, events_df, math.ceil(num_events / _EVENTS_PER_TASK)
        )
        trained_model = model._moved(
            _sum_partition_arrays(
                partitioned_df,
                train_partition,
                model.weights.size + model.corrections.size,
            )
        )
        return cls(
            settings, events_df, trained_model.weights, trained_model.corrections
        )

    def costs(self, query_df: DataFrame) -> DataFrame:
        """Return the ``cost`` in bits of each distinct ``event`` in a materialized table, including unseen events."""
        model = _ShareModel(
            self.settings,
            _count_short_contexts(self.settings, self.events),
            self.weights,
            self.corrections,
        )
        schema = arrow_schema(_COST_SCHEMA)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                events, occurrences = (
                    column.to_numpy()
                    for column in pa.Table.from_batches(batches).columns
                )
                query_events = events[occurrences == 0]
                is_training = occurrences > 0
                costs = model.with_share(
                    events[is_training], occurrences[is_training]
                ).cost_in_bits(query_events)
                yield to_record_batch({"event": query_events, "cost": costs}, schema)

        combined_df = self.events.unionByName(query_df.selectExpr("event", "0L AS n"))
        num_partitions = math.ceil(combined_df.count() / _LOOKUPS_PER_TASK)
        return _partition_by_context(
            self.settings, combined_df, num_partitions
        ).mapInArrow(score_partition, _COST_SCHEMA)

    def frequent_costs(self) -> FrequentEventCosts:
        """Return up to ``2**slot_bits`` frequent event costs. Broadcasting them avoids a join without changing scores."""
        histogram = (
            self.events.groupBy(F.floor(4 * F.log2("n")))
            .agg(F.min("n"), F.count("*"))
            .collect()
        )
        min_frequency, cumulative_size = math.inf, 0
        for _, bin_min_frequency, bin_size in sorted(histogram, reverse=True):
            cumulative_size += bin_size
            min_frequency = (
                bin_min_frequency
                if cumulative_size <= 1 << self.settings.slot_bits
                else min_frequency
            )
        cost_table = (
            self.costs(self.events.filter(F.col("n") >= min_frequency))
            .toArrow()
            .sort_by("event")
        )
        return FrequentEventCosts(
            self.settings, cost_table["event"].to_numpy(), cost_table["cost"].to_numpy()
        )


def _compute_event_costs(
    events: np.ndarray, cost: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the cost of every event, scoring each distinct event only once."""
    bucket_ids = (events % _EVENT_PARTS).astype(np.uint8)
    costs = np.empty(len(events))
    # Deduplicate one bucket of events at a time to keep the hash table small.
    for bucket_id in range(_EVENT_PARTS):
        indices = np.flatnonzero(bucket_ids == bucket_id)
        encoded = pc.dictionary_encode(events[indices])
        costs[indices] = cost(encoded.dictionary.to_numpy())[encoded.indices.to_numpy()]
    return costs


def _context_keys(
    settings: MixingSettings, events: np.ndarray, order: int
) -> np.ndarray:
    """Pack each event's context of the given order into a key, with the target byte in the lowest eight bits."""
    max_order = settings.orders[-1]
    return (events & (1 << 8 * max_order) - 1) >> 8 * (
        max_order - order
    ) << 8 | events >> 8 * max_order & 0xFF


def _truncate_context(settings: MixingSettings, order: int) -> Column:
    """Return ``event`` with all but the last ``order`` context bytes zeroed out."""
    return F.col("event").bitwiseAND(-1 << 8 * (settings.orders[-1] - order))


def _count_short_contexts(
    settings: MixingSettings, events_df: DataFrame
) -> list[_Tally]:
    def build_count_table(order: int) -> _Tally:
        counts = (
            events_df.groupBy(_truncate_context(settings, order))
            .agg(F.sum("n"))
            .toArrow()
        )
        return _Tally.of(
            _context_keys(settings, counts[0].to_numpy(), order), counts[1].to_numpy()
        )

    return [
        build_count_table(order) for order in settings.orders if order < _LONG_ORDER
    ]


def _partition_by_context(
    settings: MixingSettings, events_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Hash-partition events by their shortest high-order context, which also co-locates the counts of longer ones."""
    max_order = settings.orders[-1]
    num_partitions = max(1, num_partitions)
    order = next(
        (order for order in settings.orders if order >= _LONG_ORDER), max_order
    )
    context = _truncate_context(settings, order).bitwiseAND((1 << 8 * max_order) - 1)
    return events_df.repartitionById(
        num_partitions, F.pmod(F.hash(context), F.lit(num_partitions))
    )


def _count_bits(
    settings: MixingSettings, events: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    counts = np.zeros(2 * settings.table_sizes.sum())
    for start in range(0, len(events), _EVENTS_PER_STEP):
        batch_slice = slice(start, start + _EVENTS_PER_STEP)
        target_bytes, slots = settings.slots(events[batch_slice])
        increments = np.broadcast_to(
            occurrences[batch_slice, None].astype(float), slots.shape
        )
        np.add.at(counts, (2 * slots + _BITS[target_bytes]).ravel(), increments.ravel())
    return counts


def _sum_partition_arrays(
    partitioned_df: DataFrame,
    compute_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``compute_fn`` to each partition of events and sum the resulting arrays element-wise, shard by shard."""
    schema = arrow_schema(_SHARD_SCHEMA)

    def serialize_shard(shard: int, sums: np.ndarray) -> pa.RecordBatch:
        return to_record_batch(
            {"shard": [shard], "sums": [sums.astype(np.float32).tobytes()]}, schema
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sums = compute_fn(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(batches).columns
                )
            )
            for shard, start in enumerate(range(0, size, _SHARD_SIZE)):
                yield serialize_shard(shard, sums[start : start + _SHARD_SIZE])

    def reduce_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["shard"]] = totals.get(row["shard"], 0) + np.frombuffer(
                row["sums"], np.float32
            ).astype(float)
        return (serialize_shard(shard, sums) for shard, sums in totals.items())

    partial_sums_df = partitioned_df.mapInArrow(
        map_partition, _SHARD_SCHEMA
    ).repartitionById(math.ceil(size / _SHARD_SIZE), "shard")
    total = np.zeros(size, np.float32)
    for shard, sums in partial_sums_df.mapInArrow(
        reduce_shards, _SHARD_SCHEMA
    ).collect():
        total[shard * _SHARD_SIZE :][:_SHARD_SIZE] = np.frombuffer(sums, np.float32)
    return total

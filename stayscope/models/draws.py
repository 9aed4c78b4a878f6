"""Vectorized NumPy implementation of Spark's seeded ``rand``.

Estimators that train on packed rows sample with it, so a seed selects the same rows and features as in MLlib.
"""

import math
import struct
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

_MASK_32 = 2**32 - 1
_MASK_64 = 2**64 - 1
_LANE_BITS = 7


def _murmur(words: tuple[int, int], state: int) -> int:
    for word in words:
        word = word * 0xCC9E2D51 & _MASK_32
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _MASK_32
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64 & _MASK_32
    state ^= 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _MASK_32
    return state


def _hash_seed(seed: int) -> int:
    words = struct.unpack("<2I", (seed & _MASK_64).to_bytes(8))
    low = _murmur(words, 0x3C074A61)
    return _murmur(words, low) << 32 | low


def _step[State: (int, np.ndarray)](state: State) -> State:
    state = state ^ (state << 21 & _MASK_64)
    state ^= state >> 35
    return state ^ (state << 4 & _MASK_64)


@cache
def _jump_table(power: int) -> np.ndarray:
    single_bytes = (
        np.arange(256, dtype="u8") << np.arange(0, 64, 8, dtype="u8")[:, None]
    ).ravel()
    return (
        _jump_ahead(_jump_ahead(single_bytes, power - 1), power - 1)
        if power
        else _step(single_bytes)
    ).reshape(8, 256)


def _jump_ahead(states: np.ndarray, power: int) -> np.ndarray:
    """Advance the states by ``2 ** power`` steps. XORShift is linear over GF(2), so bytes are advanced separately."""
    state_bytes = states.astype("<u8", order="C").view("u1").reshape(-1, 8).T
    return np.bitwise_xor.reduce(
        list(map(np.ndarray.take, _jump_table(power), state_bytes))
    ).reshape(states.shape)


def _lane_start_states(seeds: Sequence[int], count: int, offset: int) -> np.ndarray:
    """Return the start states of equal-length lanes covering ``count`` values, with one column per seed."""
    lanes = np.array([[_hash_seed(seed) for seed in seeds]], "u8")
    num_lanes = (2 * count >> _LANE_BITS) + 1
    for power in range(offset.bit_length()):
        if offset >> power & 1:
            lanes = _jump_ahead(lanes, power + 1)
    while len(lanes) < num_lanes:
        lanes = np.vstack(
            [
                lanes,
                _jump_ahead(
                    lanes[: num_lanes - len(lanes)],
                    _LANE_BITS + len(lanes).bit_length() - 1,
                ),
            ]
        )
    return lanes


def uniform(seed: int, count: int, offset: int = 0) -> np.ndarray:
    """Return ``count`` values of ``rand(seed)`` for the first partition, starting at row ``offset``."""
    lanes = _lane_start_states([seed], count, offset).ravel()
    values = np.empty((2**_LANE_BITS // 2, len(lanes)))
    for row in values:
        lanes, row[:] = _next_value(lanes)
    return values.T.ravel()[:count]


def sample_bits(seed: int, fraction: float, count: int, offset: int = 0) -> np.ndarray:
    """Return a byte per row, with bit ``k`` set if its :func:`uniform` value for ``seed + k`` is below ``fraction``."""
    lanes = _lane_start_states(range(seed, seed + 8), count, offset).ravel()
    threshold = math.ceil(fraction * 2**53)
    bits = np.empty((2**_LANE_BITS // 2, len(lanes) // 8), "u1")
    scratch = np.empty_like(lanes)

    def next_bits(width: int) -> np.ndarray:
        for shift_fn, shift in (
            (np.left_shift, 21),
            (np.right_shift, 35),
            (np.left_shift, 4),
        ):
            np.bitwise_xor(lanes, shift_fn(lanes, shift, out=scratch), out=lanes)
        return lanes & 2**width - 1

    for row in bits:
        row[:] = np.packbits(
            next_bits(26) << 27 | next_bits(27) < threshold, bitorder="little"
        )
    return bits.T.ravel()[:count]


def _next_value[State: (int, np.ndarray)](
    state: State,
) -> tuple[State, float | np.ndarray]:
    high = _step(state)
    low = _step(high)
    return low, ((high & 2**26 - 1) << 27 | low & 2**27 - 1) * 2.0**-53


def child_seeds(seed: int) -> Iterator[int]:
    """Yield seeds for partitions or tree nodes, derived from a parent seed."""
    state = seed ^ 0x5DEECE66D
    while True:
        halves = []
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            halves.append((state >> 16 ^ 2**31) - 2**31)
        yield (halves[0] << 32) + halves[1]


def reservoir_sample(seed: int, population_size: int, count: int) -> list[int]:
    """Select ``count`` indices from ``range(population_size)`` by reservoir sampling."""
    reservoir = list(range(count))
    state = _hash_seed(seed)
    for item in range(count, population_size):
        state, value = _next_value(state)
        if (slot := int(value * (item + 1))) < count:
            reservoir[slot] = item
    return reservoir


def sampled_positions(
    seed: int, partition: int, num_rows: int, fraction: float
) -> np.ndarray:
    """Return the sampled positions among a partition's first ``num_rows`` rows. Small fractions use gap sampling."""
    seeds = child_seeds((_step(_hash_seed(seed)) & _MASK_32 ^ 2**31) - 2**31)
    partition_seed = [next(seeds) for _ in range(partition + 1)][-1]
    if fraction > 0.4:
        return np.flatnonzero(uniform(partition_seed, num_rows) <= fraction)
    gaps = np.log(
        uniform(partition_seed, math.ceil(2 * fraction * num_rows) + 100).clip(5e-11)
    ) / math.log1p(-fraction)
    positions = (gaps.astype(int) + 1).cumsum() - 1
    return positions[positions < num_rows]

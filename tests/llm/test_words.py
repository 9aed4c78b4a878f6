"""Tests for word splitting, fingerprinting and batch slicing against plain Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stayscope.llm.arrays import bounded_slices
from stayscope.llm.words import Words
from tests.llm.corpora import split_words

FRAGMENTS = [
    " ",
    "\t",
    "\n",
    "\x0b",
    "\r",
    "\x00",
    "\x1c",
    "\xa0",
    "a",
    "é",
    "abcdefgh",
    "b" * 17,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_fingerprints_match_iff_windows_match(texts, width):
    words = Words(pa.array(texts, pa.string()))
    tokenized_texts = [split_words(text) for text in texts]
    assert words.joined().to_pylist() == [
        " ".join(tokens).encode() for tokens in tokenized_texts
    ]
    windows = [
        (text_index, tuple(tokens[start : start + width]))
        for text_index, tokens in enumerate(tokenized_texts)
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    text_indices, _, fingerprints = words.windows(width, or_whole=True)
    assert list(text_indices) == [text_index for text_index, _ in windows]
    pairs = {
        (window, fingerprint) for (_, window), fingerprint in zip(windows, fingerprints)
    }
    assert (
        len(pairs) == len(set(fingerprints)) == len({window for _, window in windows})
    )


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    slices = bounded_slices(np.array([4, 6, 1, 30, 0, 0, 9]), 10)
    assert [(batch_slice.start, batch_slice.stop) for batch_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]

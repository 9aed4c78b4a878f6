"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced: a cell
holds one bit per language, so AND-ing an n-gram's cells gives a bitmask of all languages that
contain it. Hits are counted per text and language, then corrected for each filter's expected false
positives. The language with the highest corrected count is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.errors import TrainingDataError
from stayscope.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)
from stayscope.llm.frames import (
    Columns,
    aggregate_counts,
    checkpoint_and_release,
    valid_utf8_text,
    with_computed_columns,
)
from stayscope.llm.parameters import build_parameter_table, read_parameters
from stayscope.sources.outputs import publish, read_output
from stayscope.sources.tables import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Caps the broadcast size. Beyond this the filters get denser, which the false-positive correction accounts for.
MAX_FILTER_BYTES = 32 << 20

# N-gram arrays are about 60x the text size. Texts are predicted independently, so prediction can use cache-sized slices.
_COUNT_SLICE_BYTES = 1 << 20
_PREDICT_SLICE_BYTES = 128 << 10
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class BloomFilterSettings:
    """Settings for n-gram selection and Bloom filter accuracy.

    An n-gram is included if its relative frequency in the language is at least ``least_rate``, which bounds
    the number of n-grams, and at least ``least_share`` of its highest frequency in any language. The second
    threshold removes noise from foreign-language quotations and mislabelled documents.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    least_rate: float = 1e-6
    least_share: float = 0.25
    cells_per_ngram: int = 16
    probes: int = 3


class _NormalizedTexts:
    """Texts as lower-case code points, padded with a space on each side, with non-letter runs collapsed to one space."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(
            np.fromiter(map(len, padded), np.int64, len(padded))
        )
        char_map = np.zeros(code_points.max() + 1, np.uint32)
        char_map[code_points] = _SPACE
        for letter in filter(str.isalpha, map(chr, np.flatnonzero(char_map))):
            char_map[ord(letter)] = ord(letter.lower()[0])
        code_points = char_map[code_points]
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[offsets[:-1]] = True
        self.points = code_points[keep_mask]
        self.lengths = sum_segments(keep_mask, offsets)

    def ngrams(
        self, orders: tuple[int, ...]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and polynomial hashes of all n-grams, one order at a time."""
        text_ids = lengths_to_segment_ids(self.lengths).astype(np.int32)
        hashes = self.points.astype(np.uint64)
        for order in range(1, max(orders) + 1):
            if order in orders:
                within_text = text_ids[order - 1 :] == text_ids[: len(hashes)]
                yield text_ids[: len(hashes)][within_text], hashes[within_text]
            hashes = hashes[:-1]
            hashes *= GOLDEN_RATIO_64
            hashes += self.points[order:]


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters, where bit ``b`` of ``cells[p]`` belongs to language ``8 * p + b``.

    Languages are sorted by amount of training text, descending. This order also breaks ties.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    settings: BloomFilterSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: BloomFilterSettings = BloomFilterSettings()
    ) -> "LanguageFilters":
        """Fit on the full ``text`` of every row with a ``lang`` and at least one letter. Rows are not deduplicated."""

        def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
            for language in pc.unique(batch["lang"]):
                texts = _NormalizedTexts(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for _, hashes in texts.ngrams(settings.orders):
                    hashes, counts = np.unique(hashes, return_counts=True)
                    yield {
                        "lang": pa.repeat(language, len(counts)),
                        "ngram": mix64(hashes).view(np.int64),
                        "n": counts,
                    }

        labelled = docs.select(F.col("lang").cast("string"), valid_utf8_text()).filter(
            "lang IS NOT NULL"
        )
        counts = checkpoint_and_release(
            aggregate_counts(
                labelled, count_ngrams, "lang string, ngram bigint", _COUNT_SLICE_BYTES
            )
        )
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("total"))
            .orderBy(F.desc("total"), "lang")
        )
        totals = totals.take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise TrainingDataError(
                f"the labels name more than {MAX_LANGUAGES} languages"
            )

        language_lookup = [
            (*row, language_id) for language_id, row in enumerate(totals)
        ]
        language_lookup = create_small_dataframe(
            docs.sparkSession,
            language_lookup,
            {"lang": "string", "total": "bigint", "language": "int"},
        )
        rates = counts.join(F.broadcast(language_lookup), "lang").selectExpr(
            "language", "ngram", "n / total AS rate"
        )
        selected_ngrams = checkpoint_and_release(
            rates.filter(F.col("rate") >= settings.least_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
            .filter(F.col("rate") >= settings.least_share * F.col("highest"))
        )
        return cls(
            tuple(row.lang for row in totals),
            _build_bloom_filters(selected_ngrams, len(totals), settings),
            settings,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the filters as a new version at ``location``."""
        arrays = {"languages": np.array(self.languages, str), "cells": self.cells}
        publish(
            {"filters": build_parameter_table(spark, self.settings, arrays)}, location
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageFilters":
        """Load the latest version of the filters from ``location``."""
        settings, arrays = read_parameters(
            read_output(spark, location, "filters"), BloomFilterSettings
        )
        return cls(tuple(arrays["languages"].tolist()), arrays["cells"], settings)

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false-positive rate of each language's filter."""
        set_bit_counts = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.cells]
        )
        return (
            set_bit_counts[: len(self.languages)] / self.cells.shape[1]
        ) ** self.settings.probes

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, that language's n-gram hit rate corrected for false positives.

        Only ``text`` is read. If it is null or has no letters, or the model has no languages, the result
        is ``und`` with score 0. Every row is classified, including duplicates. Other columns are preserved,
        null or not, unless they share a name with an output column. Empty input returns no rows.
        """
        broadcast_cells = docs.sparkSession.sparkContext.broadcast(self.cells)
        labels = [*self.languages, UNDETERMINED]
        fp_rates = self.false_positive_rates()
        settings = self.settings

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            texts = _NormalizedTexts(batch["text"])
            hit_rates = _compute_hit_rates(texts, broadcast_cells.value, settings)[
                :, : len(fp_rates)
            ]
            scores = np.clip(
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
            )
            scores[texts.lengths == 1] = -1
            scores = np.column_stack([scores, np.zeros(len(batch))])
            return {
                "lang_pred": pa.array(labels).take(scores.argmax(axis=1)),
                "score": scores.max(axis=1),
            }

        return with_computed_columns(
            docs,
            [valid_utf8_text()],
            predict_batch,
            "lang_pred string, score double",
            _PREDICT_SLICE_BYTES,
        )


def _build_bloom_filters(
    ngrams: DataFrame, n_languages: int, settings: BloomFilterSettings
) -> np.ndarray:
    """Set each n-gram's bits on the executors and collect the filters, packed eight cells per row."""
    n_planes = max(1, (n_languages + 7) // 8)
    max_ngrams = ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    log2_target_size = (max(8, settings.cells_per_ngram * max_ngrams) - 1).bit_length()
    size = 1 << min(log2_target_size, (MAX_FILTER_BYTES // n_planes).bit_length() - 1)
    cell_index_expr = f"((ngram & {size - 1}) + probe * (shiftrightunsigned(ngram, 32) | 1)) & {size - 1}"
    packed_cells = (
        ngrams.selectExpr("*", f"explode(sequence(0, {settings.probes - 1})) AS probe")
        .selectExpr(
            f"language div 8 * {size} + ({cell_index_expr}) AS cell",
            "language % 8 AS bit",
        )
        .groupBy(F.expr("cell div 8").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(cell % 8 * 8 + bit)))").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_planes * size // 8, "<i8")
    cells[packed_cells["word"].to_numpy()] = packed_cells["bits"].to_numpy()
    return cells.view(np.uint8).reshape(n_planes, size)


def _compute_hit_rates(
    texts: _NormalizedTexts, cells: np.ndarray, settings: BloomFilterSettings
) -> np.ndarray:
    """Return, per text and language bit, the fraction of the text's n-grams whose mask has that bit set."""
    n_texts = len(texts.lengths)
    hit_counts = np.zeros((len(cells), n_texts, 8))
    ngram_counts = np.zeros(n_texts)
    for text_ids, hashes in texts.ngrams(settings.orders):
        hashes = mix64(hashes)
        base_hash, step = hashes.astype(np.uint32), (hashes >> 32).astype(np.uint32) | 1
        cell_indices = [
            (base_hash + probe * step) & (cells.shape[1] - 1)
            for probe in range(settings.probes)
        ]
        for plane, counts in zip(cells, hit_counts):
            masks = reduce(np.bitwise_and, map(plane.take, cell_indices))
            # Build a histogram of masks per text first, so only 256 values need unpacking into bits.
            mask_counts = np.bincount(
                text_ids << 8 | masks, minlength=n_texts << 8
            ).reshape(n_texts, 256)
            counts += mask_counts @ _BITS_OF_BYTE
        ngram_counts += mask_counts.sum(axis=1)
    return np.hstack(hit_counts) / np.maximum(ngram_counts, 1)[:, None]

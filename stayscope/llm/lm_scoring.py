"""Document scoring with a context-mixing model and a word unigram baseline.

Both models use the same tokens: words with A-Z lower-cased, followed by an end token. Training counts
words and byte events in one pass; the counts table grows with the corpus and stays distributed.
Scoring takes one more pass. A bounded set of frequent words (the vocabulary head) is broadcast, and
only rarer words need a join. Events are handled the same way once they no longer fit in the slots.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.expressions import quoted
from stayscope.llm.arrays import to_list_array, lengths_to_offsets, sum_segments
from stayscope.llm.context_mixing import END, JoinedModel, MixingModel, MixingSettings
from stayscope.llm.frames import (
    Columns,
    aggregate_counts,
    checkpoint_and_release,
    text_or_empty,
    with_computed_columns,
)
from stayscope.llm.parameters import build_parameter_table, read_parameters
from stayscope.llm.words import Words
from stayscope.sources.outputs import get_latest_version, publish, read_parquet_table

MAX_FREQUENT_WORDS = 1 << 18

_MAX_FREQUENT_WORD_LENGTH = 32
_METRICS_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, rare array<binary>, bits double, n_bytes bigint"
_RESULT_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
)


@dataclass(frozen=True)
class LanguageModel:
    """Training counts (``n`` per ``word``, including the end token), the most frequent words and the mixing model."""

    vocabulary: DataFrame
    head: pa.Table
    tokens: int
    distinct_tokens: int
    mixing: MixingModel | JoinedModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: MixingSettings = MixingSettings(),
        head_words: int = MAX_FREQUENT_WORDS,
    ) -> "LanguageModel":
        """Fit on the full ``text`` of every row. Nulls are treated as empty, and rows are not deduplicated.

        At most ``head_words`` short words are broadcast. This limit affects the query plan but not the scores.
        """

        def count_words_and_events(batch: pa.RecordBatch) -> Iterator[Columns]:
            words = Words(pc.ascii_lower(batch["text"]))
            distinct_words, counts = pc.value_counts(words.strings()).flatten()
            yield {
                "word": distinct_words,
                "event": pa.nulls(len(counts), pa.int64()),
                "n": counts,
            }
            yield {"word": [END], "event": [None], "n": [len(batch)]}
            events, counts = np.unique(
                settings.events(words.joined())[0], return_counts=True
            )
            yield {
                "word": pa.nulls(len(counts), pa.binary()),
                "event": events,
                "n": counts,
            }

        counts = checkpoint_and_release(
            aggregate_counts(
                docs.select(text_or_empty().alias("text")),
                count_words_and_events,
                "word binary, event bigint",
            )
        )
        vocabulary = counts.filter("word IS NOT NULL").select("word", "n")

        # Group counts into at most 250 log-scale buckets, about 20% apart; the top buckets form the head.
        buckets = (
            vocabulary.groupBy(F.floor(4 * F.log2("n")))
            .agg(F.min("n"), F.count("*"), F.sum("n"))
            .collect()
        )
        min_head_count = math.inf
        distinct_tokens = 0
        total_tokens = 0
        for _, min_count, bucket_words, bucket_tokens in sorted(buckets, reverse=True):
            distinct_tokens = distinct_tokens + bucket_words
            total_tokens = total_tokens + bucket_tokens
            min_head_count = (
                min_count if distinct_tokens <= head_words else min_head_count
            )
        in_head = (F.col("n") >= min_head_count) & (
            F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
        )
        head = vocabulary.filter(in_head | (F.col("word") == END)).toArrow()
        events = counts.filter("event IS NOT NULL")
        mixing = (
            MixingModel if settings.has_room_for(events.count()) else JoinedModel
        ).fit(events, settings)
        return cls(vocabulary, head, total_tokens, distinct_tokens, mixing)

    def save(self, location: str) -> None:
        """Save the model as a new version at ``location``. The vocabulary is written by the executors."""
        spark = self.vocabulary.sparkSession
        mixing = self.mixing
        arrays = {"weights": mixing.weights, "corrections": mixing.corrections}
        arrays["totals"] = np.array([self.tokens, self.distinct_tokens])
        tables = {
            "vocabulary": self.vocabulary,
            "head": spark.createDataFrame(self.head),
        }
        if isinstance(mixing, JoinedModel):
            tables["events"] = mixing.events
        else:
            arrays["counts"] = mixing.counts
        publish(
            tables
            | {"parameters": build_parameter_table(spark, mixing.settings, arrays)},
            location,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageModel":
        """Load the latest version of the model from ``location``."""
        version_dir = get_latest_version(spark, location, "language model")
        settings, arrays = read_parameters(
            read_parquet_table(spark, f"{version_dir}/parameters"), MixingSettings
        )
        vocabulary, head = (
            read_parquet_table(spark, f"{version_dir}/{name}")
            for name in ("vocabulary", "head")
        )
        total_tokens, distinct_tokens = arrays.pop("totals").tolist()
        if "counts" in arrays:
            mixing = MixingModel(settings, **arrays)
        else:
            mixing = JoinedModel(
                settings, read_parquet_table(spark, f"{version_dir}/events"), **arrays
            )
        return cls(vocabulary, head.toArrow(), total_tokens, distinct_tokens, mixing)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of each row and replace it with the following columns.

        - ``n_tokens``, ``n_known``, ``train_tokens``: token count, how many were seen in training, and training set size.
        - ``base_score``: log10 probability under the unigram model with add-one smoothing.
        - ``score``: log10 probability under the mixing model, also expressed as ``bits_per_byte``.

        A null or empty text is just the end token. Rows are scored independently, even with null or duplicate ids.
        Other columns are preserved unless they share a name with an output column. Empty input returns no rows.
        """
        passthrough_columns = map(quoted, docs.drop("text", *_RESULT_COLUMNS).columns)
        inputs = docs.select(
            F.struct(*passthrough_columns).alias("row"), text_or_empty().alias("text")
        )
        # Checkpoint so the generated row ids are the same on both sides of the join.
        metrics = checkpoint_and_release(
            self._measure(inputs)
            .drop("text")
            .withColumn("number", F.monotonically_increasing_id())
        )
        rare_word_metrics = (
            metrics.select("number", F.explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("number")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"),
            )
        )
        if isinstance(self.mixing, JoinedModel):
            metrics = self._with_rare_events(metrics)
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        return metrics.join(rare_word_metrics, "number", "left").select(
            "row.*",
            "n_tokens",
            F.expr("n_known + nvl(rare_known, 0)").alias("n_known"),
            F.lit(self.tokens).cast("bigint").alias("train_tokens"),
            (
                F.expr("log_counts + nvl(rare_log_counts, 0)")
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
            (F.col("bits") * -math.log10(2)).alias("score"),
            F.expr("bits / n_bytes").alias("bits_per_byte"),
        )

    def _with_rare_events(self, metrics: DataFrame) -> DataFrame:
        """Add the costs of events that were not broadcast to ``bits``."""
        events = metrics.select("number", F.explode("rare_events").alias("event"))
        costs = self.mixing.costs(
            checkpoint_and_release(events.select("event").distinct())
        )
        row_costs = checkpoint_and_release(
            events.join(costs, "event")
            .groupBy("number")
            .agg(F.sum("cost").alias("rare_bits"))
        )
        return metrics.join(row_costs, "number", "left").withColumn(
            "bits", F.expr("bits + nvl(rare_bits, 0)")
        )

    def _measure(self, docs: DataFrame) -> DataFrame:
        """Compute the metrics that need no join. Broadcast size is bounded by ``head_words`` and the slots per order."""
        frequent_words = self.head["word"].combine_chunks().cast(pa.large_binary())
        # Words outside the head get index -1, which selects the appended zero.
        log_counts = np.append(np.log10(self.head["n"].to_numpy() + 1), 0)
        end_index = pc.index(frequent_words, END).as_py()
        is_joined = isinstance(self.mixing, JoinedModel)
        mixing = self.mixing.frequent_costs() if is_joined else self.mixing
        model_cls, (settings, *parameters) = type(mixing), vars(mixing).values()
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (frequent_words, log_counts, parameters)
        )

        def compute_metrics(batch: pa.RecordBatch) -> Columns:
            head, head_log_counts, model_parameters = broadcast_model.value
            words = Words(pc.ascii_lower(batch["text"]))
            costs = model_cls(settings, *model_parameters).cost_of_texts(words.joined())
            tokens = words.strings()
            head_indices = pc.index_in(tokens, head).fill_null(-1).to_numpy()
            return {
                "n_tokens": words.counts + 1,
                "n_known": sum_segments(head_indices >= 0, words.first)
                + (end_index >= 0),
                "log_counts": sum_segments(
                    head_log_counts[head_indices], words.first, float
                )
                + head_log_counts[end_index],
                "rare": to_list_array(
                    tokens.filter(head_indices < 0),
                    lengths_to_offsets(head_indices < 0)[words.first],
                ),
            } | dict(zip(("bits", "n_bytes", "rare_events"), costs))

        return with_computed_columns(
            docs,
            ["text"],
            compute_metrics,
            _METRICS_SCHEMA + (", rare_events array<bigint>" if is_joined else ""),
        )

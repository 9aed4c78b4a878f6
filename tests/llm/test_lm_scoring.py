"""Tests that baseline scores match their formula and that the context-mixing model is normalized and generalizes."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm import context_mixing
from stayscope.llm.context_mixing import MixingModel, MixingSettings
from stayscope.llm.lm_scoring import LanguageModel
from tests.llm.corpora import (
    ascii_lower,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

SMALL_SETTINGS = MixingSettings(slot_bits=16)
TRAINING_TEXTS = [
    generate_text(random.Random(seed), 120, "bb") for seed in range(200)
] + [None, "", "Ü " + "long" * 20] * 2


def tokenize(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), None]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        table(spark, enumerate(TRAINING_TEXTS)), SMALL_SETTINGS, head_words=50
    )


def test_base_scores_match_formula_on_edge_case_rows(spark, model):
    rng = random.Random(1)
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    rows = [
        (1, None),
        (2, " \n"),
        (None, TRAINING_TEXTS[-1]),
        (3, "SCH\tNew ü"),
        (3, "SCH\tNew ü"),
    ]
    rows += [
        (4, generate_text(rng, 30_000, "bb")),
        (5, TRAINING_TEXTS[0]),
        (6, "x" * 100_000),
    ]
    result = model.score(
        with_conflicting_columns(table(spark, rows), "score", "rare", "row", "number")
    ).collect()
    assert len(result) == len(rows) and {(row.rare, row.number) for row in result} == {
        ("rare", "number")
    }
    for row in result:
        tokens = tokenize(dict(rows)[row.doc_id])
        num_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            num_known,
            counts.total(),
        )
        smoothed_total = counts.total() + len(counts) + 1
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        num_bytes = len(" ".join(tokens[:-1]).encode()) + 1
        assert (
            row.score == pytest.approx(-row.bits_per_byte * num_bytes * math.log10(2))
            and row.score < 0
        )


@pytest.mark.parametrize("context", [b"", b"sch ungkei", b"never seen"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events, offsets = SMALL_SETTINGS.events(
        pa.array([context + bytes([byte]) for byte in range(256)])
    )
    assert np.exp2(
        -model.mixing.cost_in_bits(events[offsets[1:] - 2])
    ).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_loss_is_low_and_each_trained_component_reduces_it(spark, model):
    rng = random.Random(-1)
    held_out = generate_text(rng, 3000, "bb")
    # Synthetic negative examples: shuffled characters and a different language.
    rows = [
        (1, held_out),
        (2, "".join(rng.sample(held_out, 3000))),
        (3, generate_text(rng, 500, "aa")),
    ]
    held_out_loss, *other_losses = (
        row.bits_per_byte for row in sorted(model.score(table(spark, rows)).collect())
    )
    assert held_out_loss < 1.3 and min(other_losses) > 4

    events = SMALL_SETTINGS.events(pa.array([held_out]))[0]
    mixing = model.mixing
    uncorrected = MixingModel(
        SMALL_SETTINGS, mixing.counts, mixing.weights, 0 * mixing.corrections
    )
    averaged = MixingModel.untrained(SMALL_SETTINGS, mixing.counts)
    costs = [
        variant.cost_in_bits(events).sum()
        for variant in (mixing, uncorrected, averaged)
    ]
    assert costs == sorted(costs)


def test_text_cost_equals_sum_of_event_costs(model):
    texts = pa.array([TRAINING_TEXTS[0], "", TRAINING_TEXTS[0] * 3, "\U0001f600"])
    events, offsets = SMALL_SETTINGS.events(texts)
    bits, sizes = model.mixing.cost_of_texts(texts)
    assert bits == pytest.approx(
        np.add.reduceat(model.mixing.cost_in_bits(events), offsets[:-1])
    )
    assert sizes.tolist() == np.diff(offsets).tolist()


def test_save_and_load_preserves_scores(spark, model, output):
    model.save(output)
    loaded = LanguageModel.load(spark, output)
    docs_df = table(spark, enumerate(TRAINING_TEXTS[-8:]))
    assert loaded.mixing.settings == SMALL_SETTINGS
    assert sorted(loaded.score(docs_df).collect()) == [
        pytest.approx(row) for row in sorted(model.score(docs_df).collect())
    ]


@pytest.mark.parametrize("orders", [(1, 2, 3, 4, 5), (0, 3, 7)])
def test_counts_stay_exact_when_contexts_outnumber_slots(
    spark, output, monkeypatch, orders
):
    def iter_bit_contexts(text: str | None):
        data = b"\n" * 7 + " ".join(tokenize(text)[:-1]).encode() + b"\n"
        for pos in range(7, len(data)):
            bits = f"{data[pos]:08b}"
            yield from (
                (
                    [(data[pos - order : pos], bits[:i]) for order in orders],
                    int(bits[i]),
                )
                for i in range(8)
            )

    def compute_bit_cost(contexts: list, bit: int) -> float:
        log_odds = [
            math.log((counts[context, bit] + 0.25) / (counts[context, 1 - bit] + 0.25))
            for context in contexts
        ]
        return math.log2(1 + math.exp(-sum(log_odds) / len(log_odds)))

    monkeypatch.setattr(context_mixing, "_LOOKUPS_PER_TASK", 2000, raising=False)
    settings = MixingSettings(orders, slot_bits=9)
    train_texts = TRAINING_TEXTS[-10:]
    counts = Counter(
        (context, bit)
        for text in train_texts
        for contexts, bit in iter_bit_contexts(text)
        for context in contexts
    )
    LanguageModel.fit(table(spark, enumerate(train_texts)), settings).save(output)
    loaded = LanguageModel.load(spark, output)
    untrained = MixingModel.untrained(settings, None)
    assert not np.array_equal(loaded.mixing.weights, untrained.weights)

    averaged = replace(
        loaded,
        mixing=replace(
            loaded.mixing, weights=untrained.weights, corrections=untrained.corrections
        ),
    )
    texts = [
        train_texts[0],
        None,
        generate_text(random.Random(-1), 80, "bb"),
        generate_text(random.Random(-1), 20, "dd") * 2,
    ]
    result = sorted(averaged.score(table(spark, enumerate(texts))).collect())
    expected = [
        sum(compute_bit_cost(*observation) for observation in iter_bit_contexts(text))
        * -math.log10(2)
        for text in texts
    ]
    assert [row.score for row in result] == pytest.approx(expected, rel=1e-4)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = LanguageModel.fit(table(spark, []), SMALL_SETTINGS)
    row = untrained.score(table(spark, [(1, "a b")])).first()
    assert row == pytest.approx((1, 3, 0, 0, 0.0, 4 * math.log10(1 / 256), 8.0))
    assert untrained.score(table(spark, [])).collect() == []


def test_rejects_context_order_exceeding_event_width():
    with pytest.raises(ValueError, match="rising"):
        MixingSettings(orders=(2, 8))

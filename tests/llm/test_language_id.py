"""Tests for language identification: held-out accuracy, false-positive correction and edge cases."""

import random

import numpy as np
import pytest

from stayscope.llm.language_id import BloomFilterSettings, LanguageFilters
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = DOCUMENTS_SCHEMA | {"lang": "string"}


@pytest.fixture(scope="module")
def training(spark):
    """Return training data in which 10% of the labels are randomized or missing."""
    rng = random.Random(1)
    rows = [(-1, None, "aa"), (-2, "12 34", "no letters")]
    for doc_id, language in enumerate(
        rng.choices(list(SYLLABLES), [6, 2, 1, 1], k=400)
    ):
        label = language if doc_id % 10 else rng.choice([*SYLLABLES, None])
        rows.append((doc_id, generate_text(rng, 60, language), label))
    return table(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def filters(training):
    return LanguageFilters.fit(training)


def test_identifies_language_of_short_held_out_texts(spark, filters):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, 4, language).upper(), language)
        for i, language in enumerate(list(SYLLABLES) * 100)
    ]
    predictions = filters.predict(table(spark, rows, LABELLED_SCHEMA)).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.99
    assert set(filters.languages) == set(SYLLABLES) and filters.languages[0] == "aa"


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, filters):
    rng = random.Random(3)
    mixed_text = (
        f"{generate_text(rng, 20_000, 'bb')} {generate_text(rng, 80_000, 'dd')}"
    )
    rows = [(1, mixed_text), (2, None), (3, ""), (None, "12 -- ½ \U0001f600"), (3, "")]
    predictions = filters.predict(
        with_conflicting_columns(table(spark, rows), "score", "lang")
    ).collect()
    assert (
        sorted((row.lang_pred, round(row.score, 1)) for row in predictions)
        == [("dd", 0.8)] + [("und", 0.0)] * 4
    )
    assert {row.lang for row in predictions} == {"lang"}


def test_score_corrects_for_false_positives_in_undersized_filters(spark, training):
    undersized_filters = LanguageFilters.fit(
        training, BloomFilterSettings(cells_per_ngram=1)
    )
    assert undersized_filters.false_positive_rates().max() > 0.3
    rng = random.Random(4)
    unknown_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20_000))
    unknown, known = sorted(
        undersized_filters.predict(
            table(spark, [(1, unknown_text), (2, generate_text(rng, 300, "cc"))])
        ).collect()
    )
    assert unknown.score < 0.05 and known.score > 0.9 and known.lang_pred == "cc"


def test_supports_more_languages_than_bits_in_a_byte(spark):
    rng = random.Random(5)
    alphabets = {
        f"l{i}": [chr(0x4E00 + 6 * i + offset) for offset in range(6)]
        for i in range(11)
    }
    train_df, test_df = (
        table(
            spark,
            [
                (1, "".join(rng.choices(letters, k=length)), lang)
                for lang, letters in alphabets.items()
            ],
            LABELLED_SCHEMA,
        )
        for length in (3000, 30)
    )
    assert all(
        row.lang_pred == row.lang
        for row in LanguageFilters.fit(train_df).predict(test_df).collect()
    )


def test_ties_resolve_to_first_language_and_untrained_filters_predict_undetermined(
    spark,
):
    docs_df = table(spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_SCHEMA)
    assert {
        row.lang_pred for row in LanguageFilters.fit(docs_df).predict(docs_df).collect()
    } == {"yy"}
    untrained = LanguageFilters.fit(docs_df.limit(0))
    assert {
        (row.lang_pred, row.score) for row in untrained.predict(docs_df).collect()
    } == {("und", 0.0)}
    assert untrained.predict(docs_df.limit(0)).collect() == []

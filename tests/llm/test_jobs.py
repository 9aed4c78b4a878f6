"""Tests that CLI commands persist models and indexes, and that downstream commands need only those artifacts."""

import random
from itertools import count

import pytest

from stayscope.llm.__main__ import main
from stayscope.llm.language_id import BloomFilterSettings, LanguageFilters
from stayscope.sources.outputs import read_output
from tests.builders import write_parquet
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text

LABELLED_SCHEMA = DOCUMENTS_SCHEMA | {"lang": "string"}


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes rows to a new Parquet file and returns its path."""
    paths = (tmp_path / f"{i}.parquet" for i in count())
    return lambda rows, schema=DOCUMENTS_SCHEMA: write_parquet(
        next(paths), (dict(zip(schema, row)) for row in rows), schema
    )


def test_models_trained_on_one_batch_score_the_next(spark, stored, output):
    rng = random.Random(1)
    train_path = stored(
        [
            (i, generate_text(rng, 200, lang), lang)
            for i, lang in enumerate(["aa", "bb"] * 10)
        ],
        LABELLED_SCHEMA,
    )
    test_path = stored(
        [
            (1, generate_text(rng, 50, "bb")),
            (2, generate_text(rng, 50, "dd")),
            (3, None),
        ]
    )

    assert (
        main(
            [
                "learn-languages",
                train_path,
                f"{output}/filters",
                "--filters.orders",
                "2",
                "3",
            ]
        )
        == 0
    )
    assert LanguageFilters.load(
        spark, f"{output}/filters"
    ).settings == BloomFilterSettings(orders=(2, 3))
    assert (
        main(["identify-languages", test_path, f"{output}/filters", f"{output}/found"])
        == 0
    )
    known, unknown, missing = sorted(
        read_output(spark, f"{output}/found", "languages").collect()
    )
    assert (known.lang_pred, missing.lang_pred) == ("bb", "und") and unknown.score < 0.1

    assert main(["learn-language-model", train_path, f"{output}/model"]) == 0
    assert (
        main(["score-documents", test_path, f"{output}/model", f"{output}/scored"]) == 0
    )
    known, unknown, _ = sorted(
        read_output(spark, f"{output}/scored", "scores").collect()
    )
    assert known.bits_per_byte < 2 and unknown.bits_per_byte > 6


def test_deduplicates_across_batches(spark, stored, output):
    for batch in ([(1, "a"), (5, "b")], [(3, "a"), (2, "b"), (4, None)]):
        assert main(["index-texts", stored(batch), f"{output}/index"]) == 0
    assert main(["export-distinct", f"{output}/index", f"{output}/distinct"]) == 0
    assert sorted(read_output(spark, f"{output}/distinct", "documents").collect()) == [
        (3, "a"),
        (4, None),
        (5, "b"),
    ]


def test_extracts_filtered_pages_from_archive(spark, stored, output):
    # The URLs are synthetic.
    rows = [(1, "http://a.test/", "<p>one"), (2, "http://b.test/", "<p>two")]
    pages_path = stored(rows, {"page_id": "bigint", "url": "string", "html": "string"})
    assert main(["archive-pages", pages_path, f"{output}/crawl"]) == 0
    assert (
        main(
            [
                "extract-pages",
                f"{output}/crawl",
                f"{output}/some",
                "--where",
                "url LIKE '%b.test%'",
            ]
        )
        == 0
    )
    assert [
        row.payload for row in read_output(spark, f"{output}/some", "records").collect()
    ] == [b"<p>two"]


def test_missing_model_reports_clear_error(spark, stored, output, capsys):
    assert main(["score-documents", stored([]), f"{output}/nothing", output]) == 1
    assert "no finished language model" in capsys.readouterr().err

"""Tests that each pipeline stage removes the injected records it targets and leaves clean documents unchanged."""

import random

import pytest

import corpus_pipeline
from stayscope.session import new_workspace
from stayscope.sources.outputs import read_output, write_table
from tests.builders import write_parquet
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

CORPUS_SCHEMA = DOCUMENTS_SCHEMA | {
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "aa"
) -> tuple:
    return doc_id, text, lang, None, text and len(text) or 0


def test_each_stage_removes_its_target_records(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(40)]
    unique_text = generate_text(rng, 100)
    rows = [
        make_document(*row)
        for row in enumerate([*clean_texts, generate_text(rng, 20_000)])
    ] + [make_document(None, generate_text(rng, 30))]
    rows += [
        make_document(100, None),
        make_document(101, "1 2 3"),
        make_document(102, generate_text(rng, 50, "dd"), None),
        make_document(103, ""),
    ]
    rows += [
        make_document(-1, clean_texts[1]),
        rows[2],
        make_document(110, replace_random_words(rng, clean_texts[3], 1)),
    ]
    rows += [
        make_document(120, f"{unique_text}\n{' '.join(clean_texts[4].split()[:60])}"),
        make_document(121, " ".join(clean_texts[5].split()[:30])),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, CORPUS_SCHEMA),
        "score",
        "row",
        "n_removed",
        "kept",
        "component_id",
    )

    result_df, expected_ids = docs_df, {row[0] for row in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102, 103}, {-1}, {110}, {121}]
    ):
        result_df, expected_ids = (
            write_table(stage(spark, result_df, ""), new_workspace(spark)),
            expected_ids - dropped_ids,
        )
        assert (
            result_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in result_df.collect()} == expected_ids
        )
    remaining_rows = [tuple(row) for row in result_df.collect()]
    assert len(remaining_rows) == len(expected_ids)
    assert set(remaining_rows) == {
        (*row, *docs_df.columns[5:])
        for row in [*rows[:42], make_document(120, f"{unique_text}\n")]
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, result_df, "").collect()
    } == expected_ids


@pytest.mark.parametrize(
    "rows",
    [[], [make_document(7, "No label here.", None), make_document(8, None, None)]],
)
def test_pipeline_runs_end_to_end_on_empty_or_unlabelled_input(
    spark, tmp_path, output, rows
):
    write_parquet(
        tmp_path / "documents.parquet",
        (dict(zip(CORPUS_SCHEMA, row)) for row in rows),
        CORPUS_SCHEMA,
    )
    corpus_pipeline.main([str(tmp_path), output])
    assert [row.doc_id for row in read_output(spark, output, "pieces").collect()] == [
        row[0] for row in rows[:1]
    ]
    assert read_output(spark, output, "sequences").count() == len(rows[:1])

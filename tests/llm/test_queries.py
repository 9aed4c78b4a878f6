"""Tests for the named queries, run against the sample tables."""

import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from stayscope.llm import queries, queries_sql
from tests.comparison import assert_same_rows

SQL_BY_QUERY = {
    getattr(queries, name.lower()): sql
    for name, sql in vars(queries_sql).items()
    if not name.startswith("_")
}


def join_documents_with_results(spark, sample_dir, query) -> pd.DataFrame:
    documents_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    return documents_pdf.merge(
        query(spark, sample_dir).toPandas(), "left", "doc_id", validate="one_to_one"
    )


def compute_fold_ids(pdf: pd.DataFrame, num_folds: int) -> pd.Series:
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_rows(query(spark, sample_dir), expected)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    result_pdf = join_documents_with_results(
        spark, sample_dir, queries.predicted_languages
    )
    assert (
        result_pdf.held_out.equals(compute_fold_ids(result_pdf, 4) == 2)
        and result_pdf.score.between(0, 1).all()
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.9


def test_held_out_documents_are_scored_but_excluded_from_training(spark, sample_dir):
    result_pdf = join_documents_with_results(
        spark, sample_dir, queries.language_model_scores
    )
    assert result_pdf.held_out.equals(compute_fold_ids(result_pdf, 7) == 2)
    train_pdf = result_pdf[~result_pdf.held_out]
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert set(result_pdf.train_tokens) == {
        train_pdf.n_tokens.sum()
    } and train_pdf.n_known.equals(train_pdf.n_tokens)
    assert (
        held_out_pdf.n_known.sum() < held_out_pdf.n_tokens.sum()
        and held_out_pdf.bits_per_byte.median() < 2.5
    )


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir):
    sequence_sizes = (
        queries.packed_sequences(spark, sample_dir)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert (
        sequence_sizes.max() <= 2048
        and len(sequence_sizes) <= 1.01 * sequence_sizes.sum() / 2048 + 1
    )


def test_url_verdict_uses_rule_and_falls_back_to_template(spark, sample_dir):
    result_pdf = queries.url_verdicts(spark, sample_dir).toPandas()
    assert sorted(result_pdf.page_id) == sorted(
        pd.read_parquet(f"{sample_dir}/pages.parquet").page_id
    )
    template_verdicts = (result_pdf.purity >= 0.8).map({True: "block", False: "allow"})
    assert list(result_pdf.verdict) == list(
        result_pdf.rule.map(queries.URL_RULES).fillna(template_verdicts)
    )

"""Batch jobs for an incremental corpus: train a model or build an index once, then apply it to each batch."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.llm.context_mixing import MixingSettings
from stayscope.llm.exact_dedup import BUCKET_BYTES, HashIndex
from stayscope.llm.language_id import BloomFilterSettings, LanguageFilters
from stayscope.llm.lm_scoring import LanguageModel
from stayscope.llm.warc import REVISIT_BYTES, Archive
from stayscope.sources.outputs import list_finished_versions, publish


def learn_languages(
    docs: DataFrame, model: str, filters: BloomFilterSettings = BloomFilterSettings()
) -> None:
    """Fit language filters on the labelled documents and save them."""
    LanguageFilters.fit(docs, filters).save(docs.sparkSession, model)


def identify_languages(docs: DataFrame, model: str, output: str) -> None:
    """Predict each document's language and score with saved filters and write the ``languages`` table."""
    predictions = LanguageFilters.load(docs.sparkSession, model).predict(docs)
    publish({"languages": predictions.select("doc_id", "lang_pred", "score")}, output)


def learn_language_model(
    docs: DataFrame, model: str, mixing: MixingSettings = MixingSettings()
) -> None:
    """Train a context-mixing model on trusted documents and save it."""
    LanguageModel.fit(docs, mixing).save(model)


def score_documents(docs: DataFrame, model: str, output: str) -> None:
    """Write each document's log-probability and bits per byte under a saved model to the ``scores`` table."""
    publish(
        {
            "scores": LanguageModel.load(docs.sparkSession, model).score(
                docs.select("doc_id", "text")
            )
        },
        output,
    )


def index_texts(docs: DataFrame, index: str, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Add documents to the hash index, creating it if needed. Not idempotent: a batch added twice counts twice."""
    if list_finished_versions(docs.sparkSession, index):
        HashIndex.open(docs.sparkSession, index).insert(docs, bucket_bytes)
    else:
        HashIndex.build(docs, index, bucket_bytes)


def export_distinct(spark: SparkSession, index: str, output: str) -> None:
    """Write one row per distinct text to ``documents`` and every row's deduplication outcome to ``decisions``."""
    hash_index = HashIndex.open(spark, index)
    publish(
        {"documents": hash_index.survivors(), "decisions": hash_index.decisions()},
        output,
    )


def archive_pages(
    pages: DataFrame, archive: str, revisit_bytes: int = REVISIT_BYTES
) -> None:
    """Write pages as WARC files with their index."""
    Archive.write(pages, archive, revisit_bytes)


def extract_pages(
    spark: SparkSession, archive: str, output: str, where: str = "true"
) -> None:
    """Write the archived records whose index rows match a SQL predicate to the ``records`` table."""
    publish({"records": Archive.open(spark, archive).read(where)}, output)

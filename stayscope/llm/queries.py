"""Named queries that each apply one corpus operator to a full table in a data directory.

Large outputs, such as token ids or text, are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import bpe, packing
from stayscope.llm.exact_dedup import HashIndex
from stayscope.llm.frames import in_fold, text_or_empty
from stayscope.llm.jaccard_join import find_near_duplicates
from stayscope.llm.language_id import LanguageFilters
from stayscope.llm.lm_scoring import LanguageModel
from stayscope.llm.substring_dedup import remove_duplicate_substrings
from stayscope.llm.top_k import quantize, top_k
from stayscope.llm.url_filter import ALLOW, BLOCK, classify_urls
from stayscope.llm.warc import Archive
from stayscope.session import new_workspace
from stayscope.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# Explicit crawl rules: each maps a host or domain plus a path prefix to a verdict.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _read(spark: SparkSession, sf_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table)).select(*columns)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "text")
    return bpe.encode(
        docs, bpe.resolve_tokenizer_path(WORD_VOCABULARY), decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with payload deduplication, then read back and summarize each record."""
    archive = Archive.write(
        _read(spark, sf_dir, "pages", "page_id", "url", "html"), new_workspace(spark)
    )
    return archive.read().selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained with a quarter of the documents held out."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", in_fold(4, 2)
    )
    filters = LanguageFilters.fit(docs.filter("NOT held_out"))
    return filters.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL using the explicit rules, falling back to its path template."""
    classified_df = classify_urls(
        _read(spark, sf_dir, "pages", "page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log-probabilities, using models trained with a seventh of the documents held out."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "text").withColumn(
        "held_out", in_fold(7, 2)
    )
    return LanguageModel.fit(docs.filter("NOT held_out")).score(docs)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that fall in a previously seen 20-word window, and hash the remaining text."""
    deduped_df = remove_duplicate_substrings(
        _read(spark, sf_dir, "documents", "doc_id", "text"), keep_layout=False
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return HashIndex.build(
        _read(spark, sf_dir, "documents", "doc_id", "text")
    ).decisions()


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's placement."""
    docs = _read(spark, sf_dir, "documents", "doc_id", "text")
    pieces = packing.split_into_pieces(
        docs, bpe.resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return find_near_duplicates(_read(spark, sf_dir, "documents", "doc_id", "text"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(_read(spark, sf_dir, "embeddings", "vec_id", "embedding"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)

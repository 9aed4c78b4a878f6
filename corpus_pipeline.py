"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All but the last return the ``documents`` columns
and pass through any extra input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.expressions import quoted
from stayscope.llm import bpe, packing
from stayscope.llm.exact_dedup import HashIndex
from stayscope.llm.frames import checkpoint_and_release
from stayscope.llm.jaccard_join import find_near_duplicates
from stayscope.llm.language_id import LanguageFilters
from stayscope.llm.queries import BYTE_VOCABULARY
from stayscope.llm.substring_dedup import remove_duplicate_substrings
from stayscope.operators.joins import fits_broadcast
from stayscope.session import build_session, new_workspace
from stayscope.sources.outputs import publish, write_table
from stayscope.sources.tables import table_path

# Minimum fraction of a text's n-grams that must match its top language. Text mixing three languages still passes.
MIN_LANGUAGE_SCORE = 0.25


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all columns but ``text`` in ``row`` so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct(*map(quoted, docs.drop("text").columns)).alias("row")
    )


def _unnest_columns(nested_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return nested_df.select("text", "row.*").select(*map(quoted, reference_df.columns))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the labelled languages.

    Filtering uses the prediction, not the document's own label. If there are no labels at all,
    every document containing a letter is kept.
    """
    filters = LanguageFilters.fit(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _unnest_columns(
        filters.predict(_nest_columns(docs)).filter(
            F.col("score") >= MIN_LANGUAGE_SCORE
        ),
        docs,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null text is treated as empty. Fully identical rows are also deduplicated.
    """
    return HashIndex.build(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    duplicates = checkpoint_and_release(
        find_near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    )
    deduped_df = docs.join(
        F.broadcast(duplicates) if fits_broadcast(duplicates) else duplicates,
        "doc_id",
        "left_anti",
    )
    return deduped_df.select(*map(quoted, docs.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans and drop documents emptied as a result. Null text is preserved."""
    deduped_df = remove_duplicate_substrings(_nest_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unnest_columns(deduped_df, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each piece with its token ids and position in the 2,048-token sequences."""
    pieces = packing.split_into_pieces(
        docs, bpe.resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output to the shared workspace."""
    workspace = new_workspace(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build training ``sequences`` from a data directory and publish them with their ``pieces`` index."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    pieces = run(build_session("corpus pipeline"), args.data)
    publish(
        {"sequences": packing.assemble(pieces), "pieces": pieces.drop("ids")},
        args.output,
    )


if __name__ == "__main__":
    main()

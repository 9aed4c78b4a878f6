"""Builders for small test corpora. All words and languages are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_dataframe

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "sen", "yo", "ni", "ha"],
    "bb": ["sch", "ung", "ei", "keit", "ber", "ü", "ach", "tz"],
    "cc": ["eau", "é", "oi", "que", "ment", "ç", "lle", "aux"],
    "dd": ["при", "во", "ст", "ни", "го", "ы", "ль", "ще"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: dict[str, str] = DOCUMENTS_SCHEMA,
) -> DataFrame:
    """Create a three-partition DataFrame from tuples."""
    return make_dataframe(
        spark, (dict(zip(schema, row)) for row in rows), schema
    ).repartition(3)


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that contain their own name, plus one whose name requires quoting."""
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*names, "a.b c"))
    )

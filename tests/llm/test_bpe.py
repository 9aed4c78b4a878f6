"""Tests that chunked encoding returns the same token IDs as the tokenizers library does on whole texts."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayscope.errors import ConfigurationError
from stayscope.llm import bpe
from stayscope.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.corpora import generate_text, table, with_conflicting_columns

# Synthetic fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "'s",
    "'",
    "ll",
    "the",
    "ing",
    "a" * 9,
    "12",
    "...",
    "Σ",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|end",
    "İ",
    "東京",
    "\U0001f600",
    "\x00",
    "e",
]
FRAGMENTS += map(
    chr, (0x85, 0xA0, 0x301, 0x1680, 0x2003, 0x2028, 0x3000, 0x1100, 0x1161)
)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def vocabulary(request) -> str:
    return bpe.resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def loaded(vocabulary) -> tuple:
    return bpe.load_tokenizer(vocabulary)


def encode_with_library(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("chunk_bytes", "fewest_words"), [(1, 0), (8, 0), (40, 1), (64, 8)]
)
def test_encoding_matches_library_for_any_chunk_boundary(
    loaded, chunk_bytes, fewest_words, monkeypatch
):
    monkeypatch.setattr(bpe, "_FEWEST_WORDS_PER_CHUNK", fewest_words)
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 20_000)
    rng = random.Random(chunk_bytes)
    codec = bpe.Codec(*loaded, chunk_bytes)
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(100)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == encode_with_library(
            loaded[0], texts
        )


def test_word_merges_match_library_across_alphabets(loaded):
    tokenizer, merges = loaded
    rng = random.Random(1)
    letters = [
        chr(code_point) for code_point in range(0x900) if chr(code_point).isalpha()
    ]
    words = [
        prefix + letter + "".join(rng.choices(letters, k=rng.randrange(3)))
        for letter in letters
        for prefix in " a"
    ]
    words += [" " + "a" * length for length in range(60)] + generate_text(
        rng, 2000, "bb"
    ).split()
    is_plain, ids = merges.encode_plain(pa.array(words, pa.large_binary()))
    assert is_plain.mean() > 0.8 and ids.to_pylist() == encode_with_library(
        tokenizer, np.array(words)[is_plain].tolist()
    )


def test_repeated_passage_is_encoded_once_regardless_of_offset(loaded):
    rng = random.Random(1)
    passage = generate_text(rng, 5000)
    codec = bpe.Codec(*loaded)
    for _ in range(3):
        codec.encode(
            pa.array(
                [f"{generate_text(rng, rng.randrange(9))} {passage}" for _ in range(3)]
            )
        )
    assert codec.chunks.encoded_bytes < 1.5 * len(passage)


def test_round_trips_edge_case_rows(spark, vocabulary):
    long_text = generate_text(random.Random(2), 30_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "Twice."),
        (3, "Twice."),
        (4, long_text),
        (5, "ab" * 9000),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "ids", "n_tokens")
    result = bpe.encode(docs_df, vocabulary, decoded=True).withColumnRenamed(
        "decoded", "at_once"
    )
    result = bpe.decode(result, vocabulary).collect()
    assert len(result) == len(rows) and {row["a.b c"] for row in result} == {"a.b c"}
    tokenizer = Tokenizer.from_file(vocabulary)
    for row, ids in zip(
        result, encode_with_library(tokenizer, [row.text for row in result])
    ):
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert (
            row.decoded
            == row.at_once
            == tokenizer.decode(ids, skip_special_tokens=False)
        )


def test_handles_empty_input_invalid_utf8_and_unknown_ids(spark, byte_vocabulary):
    assert bpe.encode(table(spark, []), byte_vocabulary).collect() == []
    # Synthetic inputs: an invalid UTF-8 byte and an out-of-vocabulary token ID.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert bpe.encode(
        invalid_utf8_df, byte_vocabulary, decoded=True
    ).first().decoded == "a" + chr(0xFFFD)
    ids_df = spark.sql("VALUES (X'00000000FFFFFF00'), (NULL) AS encoded(ids)")
    assert [
        row.decoded
        for row in bpe.decode(
            ids_df, bpe.resolve_tokenizer_path(WORD_VOCABULARY)
        ).collect()
    ] == ["!", ""]


def test_rejects_tokenizer_with_cross_word_context(byte_vocabulary, tmp_path):
    config = json.loads(Path(byte_vocabulary).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ConfigurationError, match="beyond the end of a word"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))

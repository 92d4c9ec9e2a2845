"""Tests for BPE encoding, decoding and token counting against the `tokenizers` library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, octet_length, transform
from tokenizers import Tokenizer, pre_tokenizers

from spindrift.llm import bpe, queries
from spindrift.llm.token_counts import count_tokens
from spindrift.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm import corpora
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.plans import explain

EDGE_CASE_TEXTS = [
    "it's  they'RE   we'll\n\n\n x \t y  ",
    "<|endoftext|>",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|endoftext|>!<|endoftext",
    "aaaaaaa ------- ........ 1111111 ===== \n\n\n\n\n",
    "no break   next\u0085line   wide　gap ​᠎﻿ \x1c\x1f end",
    "٣٤٥ Ⅻ ½ é ǅ 🌊🏄‍♀️ 中文かな",
    "newer than Java: a\U0001e4d0's \U00031350x \U0001e4f01's Ᲊ'll \U000323b0's ͸'s",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [
        *(row[:2] for row in edge_case_rows()),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("aab ==-0étion") | st.text(), max_size=12))
def test_batched_bpe_merges_match_per_word_merges(vocabulary, library, words):
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte_level_words = (
        "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(word))
        for word in words
    )
    expected = [
        [token.id for token in library.model.tokenize(word)]
        for word in byte_level_words
    ]
    assert (
        vocabulary.merges.encode(pa.array(words, pa.string())).to_pylist() == expected
    )


def test_spark_pre_tokenizer_matches_reference_across_unicode(
    spark, vocabulary, library
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"a{chr(cp)}1{chr(cp)}!{chr(cp)}" for cp in code_points[offset::8])
        for offset in range(8)
    ]
    byte_lengths = transform(vocabulary.words(col("text")), octet_length)
    for doc_id, actual in (
        documents(spark, enumerate(texts)).select("doc_id", byte_lengths).collect()
    ):
        assert actual == [
            len(word)
            for word, _ in library.pre_tokenizer.pre_tokenize_str(texts[doc_id])
        ]


@pytest.mark.parametrize("batch_rows", [4, 10_000])
def test_encodes_edge_case_rows(spark, vocabulary, library, rows, batch_rows):
    with corpora.small_batches(spark, batch_rows):
        actual = to_sorted_tuples(
            bpe.encode(with_conflicting_columns(documents(spark, rows)), vocabulary)
        )
    assert actual == to_sorted_tuples(
        (doc_id, reference_token_ids(library, text)) for doc_id, text in rows
    )


def test_decoding_restores_texts_that_span_batches(spark, vocabulary, library, rows):
    encoded_rows = [
        (doc_id, reference_token_ids(library, text), "stale", 7)
        for doc_id, text in rows
    ]
    encoded_df = spark.createDataFrame(
        encoded_rows, "doc_id long, ids array<int>, text string, row int"
    )
    with corpora.small_batches(spark, 50):
        actual = to_sorted_tuples(bpe.decode(encoded_df, vocabulary))
    assert actual == to_sorted_tuples((doc_id, 7, text or "") for doc_id, text in rows)


def test_decodes_truncated_null_and_unknown_token_ids(spark, vocabulary, library):
    truncated_ids = reference_token_ids(library, "中🌊")[1:-1]
    encoded_rows = [(0, truncated_ids), (1, None), (2, []), (3, [64, None, 99_999, 65])]
    decoded_df = bpe.decode(
        spark.createDataFrame(encoded_rows, "n int, ids array<int>"), vocabulary
    )
    assert to_sorted_tuples(decoded_df) == [
        (0, library.decode(truncated_ids)),
        (1, ""),
        (2, ""),
        (3, "ab"),
    ]


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, library, rows):
    rows = [*rows, (200, " a" * 512), (201, " a" * 513)]
    result_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    counts = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(library, text)))
        for doc_id, text in rows
    ]
    expected = to_sorted_tuples((*row, row[2] > 512, "mine") for row in counts)
    assert (
        to_sorted_tuples(
            result_df, "doc_id", "n_bytes", "n_tokens", "over_limit", "words"
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_texts(spark, vocabulary, rows):
    docs_df = documents(spark, rows)
    assert to_sorted_tuples(count_tokens(docs_df, vocabulary), "n_tokens") == [
        (0,)
    ] * len(rows)
    round_trip_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert to_sorted_tuples(round_trip_df) == [(doc_id, "") for doc_id, _ in rows]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_queries_match_reference_tokenizer(spark, sample_dir, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        doc["doc_id"]: reference_token_ids(library, doc["text"]) for doc in docs
    }
    round_trip_df, counts_df = (
        query(spark, sample_dir)
        for query in (queries.bpe_round_trip, queries.document_token_counts)
    )
    assert (
        explain(round_trip_df).count("Exchange hashpartitioning") == 1
    ), "only slots may move"
    corpora.assert_single_pass(counts_df)
    assert to_sorted_tuples(round_trip_df) == to_sorted_tuples(
        (
            doc_id,
            len(token_ids),
            hash_text(",".join(map(str, token_ids))),
            hash_text(library.decode(token_ids, False)),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    )
    assert to_sorted_tuples(counts_df, "doc_id", "n_tokens") == to_sorted_tuples(
        (doc_id, len(token_ids)) for doc_id, token_ids in token_ids_by_doc.items()
    )

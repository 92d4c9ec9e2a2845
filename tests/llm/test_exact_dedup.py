"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lower
from spindrift.llm import queries
from spindrift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import corpora
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return to_sorted_tuples(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


def test_normalises_only_ascii_whitespace_without_trimming(spark):
    texts = [
        "a b",
        "a\t\n b",
        "a\x0bb",
        "a b ",
        " a b",
        "A b",
        "a b",
        None,
        "",
        "\n",
        "  ",
    ]
    result_df = find_exact_duplicates(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.keep_id for row in result_df.collect()] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        9,
    ]


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_finds_duplicates_across_batches_and_range_partitions(
    spark, uncoalesced, batch_rows
):
    rng = random.Random(0)
    prefix = "The same long opening for every text. " * 3
    suffixes = ["hot"] * 300 + [str(rng.randrange(80)) for _ in range(200)]
    rows = list(
        zip(rng.sample(range(500), 500), (prefix + suffix for suffix in suffixes))
    )
    with corpora.small_batches(spark, batch_rows):
        assert to_sorted_tuples(
            find_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
        ) == reference_exact_dedup(rows)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = reference_exact_dedup(rows)
    assert to_sorted_tuples(find_exact_duplicates(docs_df), *RESULT_COLUMNS) == expected
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "kept") == to_sorted_tuples(
        (row[0], "mine") for row in expected if row[3]
    )


def test_supports_custom_normalisation(spark):
    docs_df = documents(spark, [(1, "Wave"), (2, "WAVE"), (3, "wave "), (4, None)])
    assert to_sorted_tuples(
        drop_exact_duplicates(docs_df, lower("text")), "doc_id"
    ) == [(1,), (3,), (4,)]

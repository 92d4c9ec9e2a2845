"""Tests for sharding by vector bin packing: load balance, group co-location and contiguous slots."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from spindrift.llm import queries
from spindrift.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def assert_complete(assignments: list, input_rows: list[tuple], n_shards: int) -> None:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text, *_ in input_rows]
    expected = to_sorted_tuples(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert (
        to_sorted_tuples((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )
    assert {row.shard for row in assignments} <= set(range(n_shards))
    for shard in range(n_shards):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))


def max_imbalance(assignments: list, n_shards: int) -> np.ndarray:
    """Return the maximum relative deviation from the mean shard load for bytes, tokens and rows."""
    loads = np.zeros((n_shards, 3))
    for row in assignments:
        loads[row.shard] += (row.size, row.tokens, 1)
    return abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def shards_by_text(assignments: list, input_rows: list[tuple]) -> dict[str, set[int]]:
    text_by_id = dict(input_rows)
    shards = defaultdict(set)
    for row in assignments:
        shards[text_by_id[row.doc_id]].add(row.shard)
    return shards


def test_pack_bins_picks_highest_dot_product_among_bins_with_capacity():
    capacity = np.array([[5.0, 1.0], [4.0, 6.0], [1.0, 50.0]])
    items = np.array([[2.0, 3.0], [2.0, 0.0], [1.0, 1.0], [9.0, 9.0]])
    assert pack_bins(items, capacity).tolist() == [1, 0, 2, 0]


def test_query_balances_shards_and_colocates_duplicates(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows = [(doc["doc_id"], doc["text"]) for doc in docs]
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    assert_complete(assignments, rows, 16)
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    assert (max_imbalance(assignments, 16) < [0.005, 0.1, 0.2]).all()
    assert all(
        len(shards) == 1 for shards in shards_by_text(assignments, rows).values()
    )


def test_balances_multiple_packing_batches_and_splits_oversized_group(
    spark, uncoalesced
):
    rng = random.Random(0)
    hot_text = prose(40, seed=-1)
    short_text = "Hi."
    texts = [prose(int(rng.lognormvariate(3, 1)) + 1, seed) for seed in range(4000)]
    rows = list(enumerate(texts + texts[:100] + [hot_text] * 2000 + [short_text] * 300))
    assignments = assign_shards(documents(spark, rows), 8, lot_groups=700).collect()
    assert_complete(assignments, rows, 8)
    assert (max_imbalance(assignments, 8) < [0.005, 0.02, 0.1]).all()
    assert {
        text
        for text, shards in shards_by_text(assignments, rows).items()
        if len(shards) > 1
    } == {hot_text}
    rerun_df = assign_shards(
        documents(spark, rows[::-1], partitions=5), 8, lot_groups=700
    )
    assert to_sorted_tuples(rerun_df) == to_sorted_tuples(assignments)


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    assignments_df = assign_shards(docs_df, 4)
    assert_complete(assignments_df.collect(), edge_case_rows(), 4)
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df, "doc_id", "text") == to_sorted_tuples(
        docs_df, "doc_id", "text"
    )
    assert to_sorted_tuples(written_df, "doc_id", "shard", "slot") == to_sorted_tuples(
        assignments_df, "doc_id", "shard", "slot"
    )
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []

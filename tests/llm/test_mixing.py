"""Tests for source mixing against a reference budget allocation computed with exact fractions."""

from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, get, lit

from spindrift.llm import queries
from spindrift.llm.mixing import apply_mix, weights_by_source, plan_mix
from spindrift.llm.recipe import plan_training_mix
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def exact_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_allocations = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        targets |= capped_allocations or allocations
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_matches_mix_targets(plan_rows: list, input_rows: list[tuple]) -> None:
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.source) for row in plan_rows
    ) == to_sorted_tuples(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in input_rows
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        source_rows, epochs = rows_by_source[source], target // max(sizes[source], 1)
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert all(row.copies - epochs in (0, 1) for row in source_rows if row.size)
        assert all(
            row.taken == row.copies * row.size <= 2 * row.size for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_query_matches_mix_targets(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    assert_matches_mix_targets(queries.source_mix(spark, sample_dir).collect(), rows)


def test_redistributes_excess_budget_regardless_of_partitioning(spark, uncoalesced):
    doc_counts = {"B": 2, "a": 30, "b": 200, "￿": 60, "🌊": 45, None: 80}
    sources = list(Counter(doc_counts).elements())
    rows = [
        (doc_id, prose(5 + doc_id % 40, doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    plan_rows = plan_training_mix(documents(spark, rows)).collect()
    assert_matches_mix_targets(plan_rows, rows)
    assert to_sorted_tuples(
        plan_training_mix(documents(spark, rows[::-1], partitions=5))
    ) == to_sorted_tuples(plan_rows)


def test_sampling_is_weighted_by_quality(spark):
    rows = [
        (doc_id, "word", "a" if doc_id < 9000 else "unnamed") for doc_id in range(9100)
    ]
    quality = get(lit([1.0, 4.0, None]), (col("doc_id") % 3).cast("int"))
    plan_df = plan_mix(
        documents(spark, rows), weights_by_source({"a": 1}), 0.1, quality=quality
    )
    sampled_rows = plan_df.filter("copies > 0").collect()
    counts_by_quality = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 910 and {row.source for row in sampled_rows} == {"a"}
    assert (
        counts_by_quality[2] == 0
        and 2.9 < counts_by_quality[1] / counts_by_quality[0] < 4.5
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None, "a")], []], ids=["odd", "blank", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan_df = plan_training_mix(docs_df)
    plan_rows = plan_df.collect()
    mixed_df = apply_mix(docs_df, plan_df)
    assert_matches_mix_targets(plan_rows, rows)
    assert mixed_df.columns == docs_df.columns
    expected = to_sorted_tuples(
        (row.doc_id, "mine") for row in plan_rows for _ in range(row.copies)
    )
    assert to_sorted_tuples(mixed_df, "doc_id", "copies") == expected

"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from spindrift.llm import queries
from spindrift.llm.arrays import list_array_to_matrix
from spindrift.llm.near_dedup import find_near_duplicates
from spindrift.llm.odd_sketches import SimilarityConfig
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_near_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets, components = [extract_shingles(row[1]) for row in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and components[i] != components[j] and 100 * len(a & b) >= 80 * len(a | b):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]
    ids_by_component = {
        component: [
            row[0]
            for row, label in zip(rows, components)
            if label == component and row[0] is not None
        ]
        for component in components
    }
    min_ids = [
        min(ids_by_component[component], default=None) for component in components
    ]
    return to_sorted_tuples(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize("shift", [0, 10, 20, 40])
def test_odd_sketches_estimate_high_jaccard_similarity(shift):
    config = SimilarityConfig(shingle_words=1)
    jaccard = (360 - shift) / (360 + shift)
    text_batches = (
        [make_numbered_words(f"w{i}-", start, start + 360).encode() for i in range(300)]
        for start in (0, shift)
    )
    left, right = (config.sketches(pa.array(batch)) for batch in text_batches)
    estimates = config.estimate(
        *(list_array_to_matrix(sketches.field("parity")) for sketches in (left, right))
    )
    assert abs(estimates.mean() - jaccard) < 0.006
    assert estimates.std() <= 1.25 * np.sqrt(jaccard * (1 - jaccard) / config.samples)
    assert estimates.min() >= config.least_estimate
    band_matches = list_array_to_matrix(left.field("bands")) == list_array_to_matrix(
        right.field("bands")
    )
    assert band_matches.any(axis=1).all()
    assert abs(band_matches.mean() - jaccard**config.band_rows) < 0.02


def test_handles_large_cluster_transitive_chain_and_threshold_boundary(
    spark, uncoalesced
):
    rng = random.Random(0)
    base_words = prose(150, seed=0).split()

    def make_variant(n_edits: int) -> str:
        edit_positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"{word}~" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    outlier = make_variant(7)
    variants = [make_variant(rng.randint(0, 6)) for _ in range(150)] + [
        outlier,
        f"{outlier} more",
    ]
    chain = [make_numbered_words("c", start, start + 100) for start in range(0, 200, 8)]
    boundary_texts = [
        make_numbered_words("e", 0, 43),
        make_numbered_words("e", 0, 53),
        make_numbered_words("f", 0, 42),
        make_numbered_words("f", 0, 52),
    ]
    short_texts = [
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
        "a b c d",
        "a b c d a b c d",
        "b c d a b c d a",
    ]
    texts = (
        variants
        + chain
        + boundary_texts
        + short_texts
        + [prose(80, seed) for seed in range(1, 30)]
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=4), tile_shingles=6_000
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == reference_near_dedup(
        rows, width=4
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    result_df = find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == reference_near_dedup(
        rows, width=5
    )

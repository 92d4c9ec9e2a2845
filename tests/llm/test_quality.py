"""Tests for the co-trained classifier's held-out accuracy. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from spindrift.llm import queries
from spindrift.llm.co_training import CoTrainingConfig, co_train
from spindrift.llm.logistic import fit_platt_scaling, fit_logistic, sigmoid
from tests.llm import corpora
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, good int"


def test_logistic_fit_recovers_weights_and_platt_scaling_corrects_miscalibration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    log_odds = features @ [2, -1] + 0.5
    labels = (rng.random(len(features)) < sigmoid(log_odds)).astype(int)
    weights, bias = fit_logistic(features, labels)
    np.testing.assert_allclose([*weights, bias], [2, -1, 0.5], atol=0.08)
    (slope,), intercept = fit_platt_scaling(4 * log_odds[:, None] + 8, labels)
    np.testing.assert_allclose([slope, intercept], [0.25, -2], atol=0.08)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    classifier = co_train(
        docs_df, labels_df.filter(~is_held_out).select("doc_id", "quality")
    )
    assert min(classifier.criteria["quality"].received) > 100
    scored_df = classifier.score(docs_df)
    corpora.assert_single_pass(scored_df)
    held_out_rows = scored_df.join(labels_df.filter(is_held_out), "doc_id").collect()
    assert np.mean([row.kept == bool(row.quality) for row in held_out_rows]) >= 0.97
    assert (
        np.mean([(row.quality_score - row.quality) ** 2 for row in held_out_rows])
        < 0.03
    )


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_rows = (
        queries.quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert (
        len(scored_rows)
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert (
        np.mean([row.kept for row in scored_rows if (row.quality, row.toxic) == (1, 0)])
        > 0.98
    )
    assert np.mean([row.kept for row in scored_rows if row.quality == 0]) < 0.05


def test_query_generalises_to_unlabelled_toxic_documents(spark, tmp_path):
    insults = ["bilgerat", "barnacle", "landlubber"]
    insult_by_id = {doc_id: insults[doc_id % 3] for doc_id in range(0, 900, 5)}
    rows = [
        (doc_id, f"{insult_by_id.get(doc_id, '')} {prose(60, doc_id)}")
        for doc_id in range(900)
    ]
    labels = [(doc_id, 1, int(doc_id in insult_by_id)) for doc_id in range(500)]
    scored_df = queries.quality_scores(
        spark, corpora.write_tables(spark, tmp_path, rows, labels)
    )
    assert {row.doc_id for row in scored_df.collect() if not row.kept} == set(
        insult_by_id
    )


def test_co_training_learns_words_absent_from_labelled_data(spark):
    def make_row(doc_id: int) -> tuple:
        is_good, is_labelled = doc_id % 2, doc_id < 200
        marker = (
            "harbour"
            if is_good
            else "casino" if is_labelled or doc_id % 4 else "lottery"
        )
        marker = marker if not is_good or doc_id % 6 == 1 else ""
        return doc_id, f"{marker} {prose(30, doc_id)}", "journal" if is_good else "farm"

    docs_df = documents(spark, map(make_row, range(1000)))
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    test_df = documents(spark, [(1, f"lottery {prose(30, seed=5000)}", "unseen")])
    baseline, co_trained = (
        co_train(
            docs_df, labels_df, CoTrainingConfig(exchanges=exchanges, confidence=0.9)
        )
        .score(test_df)
        .first()
        for exchanges in (0, 2)
    )
    assert baseline.good_content > 0.5 > co_trained.good_content


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, 1), (2, 1), (6, 1), (7, None), (99, 0), (None, 0)], 0.75),
        ([(1, 1), (6, 1), (7, 1), (7, 0), (3, 0)], None),
    ],
    ids=["none", "one class", "both"],
)
def test_handles_edge_case_rows_and_labels(spark, labels, score):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    classifier = co_train(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        CoTrainingConfig(exchanges=1),
    )
    scored_rows = classifier.score(docs_df).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.source) for row in scored_rows
    ) == to_sorted_tuples(edge_case_rows())
    assert all(
        row.kept == (row.good_score >= 0.5) and row.views == "mine"
        for row in scored_rows
    )
    if score:
        assert all(row.good_score == pytest.approx(score) for row in scored_rows)
    else:
        assert {
            row.doc_id: row.kept for row in scored_rows if row.doc_id in (1, 7)
        } == {1: True, 7: False}


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        co_train(docs_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        .score(docs_df)
        .collect()
        == []
    )

"""Tests for the corpus pipeline and the helpers that apply its stage results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

import corpus_pipeline
from spindrift.llm import bpe, skew
from spindrift.llm.scratch import materialise
from spindrift.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    write_tables,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {doc_id: prose(150, doc_id) for doc_id in range(200)}
    # Synthetic texts, deliberately corrupted for this test.
    corrupted = {
        doc_id: prose(150, doc_id).replace(" ", "### ") for doc_id in range(200, 260)
    }
    exact_duplicates = {
        300 + doc_id: clean[doc_id].replace("\n", " \n") for doc_id in range(10)
    }
    near_duplicates = {
        400 + doc_id: f"{clean[doc_id]} Kalo mine." for doc_id in range(5, 15)
    }
    rows = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (
            clean | corrupted | exact_duplicates | near_duplicates
        ).items()
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 200), 0) for doc_id in range(0, 260, 2)],
    )

    input_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        stage_id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert stage_id_counts[:3] == [
        Counter([*clean, *exact_duplicates, *near_duplicates]),
        Counter([*clean, *near_duplicates]),
        Counter([*clean]),
    ]
    assert set(stage_id_counts[3]) < set(clean) and set(
        stage_id_counts[3].values()
    ) == {1, 2}
    assert stage_id_counts[3].total() == pytest.approx(300, abs=2)
    decoded_df = bpe.decode(docs_df, Vocabulary.load())
    assert to_sorted_tuples(decoded_df, "doc_id", "text") == to_sorted_tuples(
        (doc_id, clean[doc_id]) for doc_id in stage_id_counts[3].elements()
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_end_to_end(spark, tmp_path, rows):
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, labels=[])
    )
    row_counts = Counter(
        to_sorted_tuples(bpe.decode(encoded_df, Vocabulary.load()), "doc_id", "text")
    )
    assert bool(row_counts) == bool(rows) and set(row_counts.values()) <= {1, 2}
    assert set(row_counts) <= {row[:2] for row in rows}
    assert len({text for _, text in row_counts}) == len(row_counts)


def test_skew_join_matches_regular_join_for_hot_and_cold_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    skewed_df = spark.range(300).withColumn("key", greatest(col("id") % 150, lit(50)))
    summary_df = skewed_df.groupBy("key").agg(
        count("*").alias("n_rows"), F.min("id").alias("first")
    )
    result_df = skew.skew_join_summary(skewed_df, summary_df, "key")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        skewed_df.join(summary_df, "key").drop("n_rows")
    )

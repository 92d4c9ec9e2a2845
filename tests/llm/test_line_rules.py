"""Tests for line-level cleaning against hand-labelled lines and a brute-force reference."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from spindrift.llm import queries
from spindrift.llm.line_rules import LineRules, clean_lines
from tests.llm import corpora
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_line_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("The swell built all day.", None),
        ('She asked, "Is it safe?"\r', None),
        ("It rose by 50% to $3.", None),
        ("Waves came in sets. Ask at 10.0.0.1", None),
        ("海浪很大。", None),
        ("Home | Reports | Cams | Shop", "navigation"),
        ("News » Coast » Storms", "navigation"),
        ("Read more...", "navigation"),
        ("We use cookies to improve this site.", "boilerplate"),
        ("© 2024 Somebody. All Rights Reserved.", "boilerplate"),
        (
            "They argued about the privacy policy " + "and much else " * 10 + "too.",
            None,
        ),
        ("best cheap boards wax fins", "punctuation"),
        ("Version 2.5 of the chart", "punctuation"),
        ("BUY!! IT!! NOW!!", "punctuation"),
        ("Win### big$$$ now***.", "punctuation"),
    ],
)
def test_identifies_violated_line_rule(line, rule):
    assert LineRules().broken_by(line, is_repeat=False) == rule


def test_removes_failing_lines_and_rejects_documents_losing_over_half(spark):
    article = prose(200, seed=0)
    valid_line = "a b c d e f g h i."
    texts = [
        f"Home | News | Shop\n{article}\n\nSaid twice.\nSaid twice.\nAll rights reserved.",
        f"{valid_line}\nk l m n o p q r s t",
        f"{valid_line}\nk l m n o p q r s tu",
    ]
    cleaned, at_threshold, over_threshold = (
        clean_lines(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert cleaned.text == f"{article}\n\nSaid twice."
    assert (cleaned.n_navigation_lines, cleaned.n_boilerplate_lines, cleaned.kept) == (
        1,
        2,
        True,
    )
    assert (at_threshold.lost_share, at_threshold.kept, at_threshold.text) == (
        0.5,
        True,
        valid_line,
    )
    assert (
        over_threshold.base_failed,
        over_threshold.kept,
        over_threshold.n_punctuation_lines,
    ) == (False, False, 1)


def test_handles_edge_case_rows_and_base_rule_boundaries(spark):
    def make_text_with_repeated_ngram(n_words: int) -> str:
        return "a b c d e " + " ".join(map(str, range(n_words - 10))) + " a b c d e"

    boundary_texts = [
        make_text_with_repeated_ngram(50),
        make_text_with_repeated_ngram(49),
        prose(9, 0),
        prose(10, 0),
    ]
    boundary_texts += ["x " * 6, "a\n \na\n \na\r\na"]
    rows = [
        *(row[:2] for row in edge_case_rows()),
        *enumerate(boundary_texts, start=100),
    ]
    result_df = clean_lines(with_conflicting_columns(documents(spark, rows)))
    assert to_sorted_tuples(result_df, *BASE_COLUMNS) == to_sorted_tuples(
        reference_line_metrics(*row) for row in rows
    )
    assert to_sorted_tuples(
        result_df.filter("base_failed").select("kept", "old").distinct()
    ) == [(False, "mine")]
    assert clean_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_metrics_and_quality_labels(spark, sample_dir):
    result_df = queries.line_cleaning(spark, sample_dir)
    corpora.assert_single_pass(result_df)
    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert to_sorted_tuples(result_df, *BASE_COLUMNS) == to_sorted_tuples(
        reference_line_metrics(**doc) for doc in docs
    )
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    predictions = (
        labelled_df.filter("NOT base_failed").select("kept", "quality").collect()
    )
    assert sum(row.kept == bool(row.quality) for row in predictions) >= 0.98 * len(
        predictions
    )

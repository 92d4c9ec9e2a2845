"""Small synthetic corpora and helpers for checking test results."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.plans import explain

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept size row_key copies document doc row words ids node group shard slot content target "
    "n_tokens n_words n_entities n_rows component_id keep_id views old new quality_score persons"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(n_words: int, seed: int) -> str:
    """Generate synthetic text of exactly `n_words` words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo be du fe go".split()
    text, is_sentence_start = "", True
    for remaining in range(n_words, 0, -1):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        text += word.capitalize() if is_sentence_start else word
        is_sentence_start = remaining == 1 or rng.random() < 0.1
        text += rng.choice([". ", ". ", ".\n"]) if is_sentence_start else " "
    return text.rstrip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [
        (doc_id, text, text and "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCS_SCHEMA).repartition(partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    normal_text = prose(40, seed=1)
    return [
        (1, normal_text, "a"),
        (1, normal_text, "a"),
        (2, normal_text, None),
        (3, None, "a"),
        (4, "", "b"),
        (5, " \t\n\x0b\x0c\r", "b"),
        (6, prose(60_000, seed=2), "b"),
        (7, "x" * 50_000, "b"),
        (8, "One.", None),
        (8, prose(30, seed=3), "c"),
        (-9, "Ünï cödé  \x00 🌊 中文。", "c"),
        (None, prose(25, seed=4), "c"),
        (None, normal_text, "c"),
        (None, None, None),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def write_tables(
    spark: SparkSession, data_dir: Path, rows: list[tuple], labels: list[tuple]
) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    records = (
        rows.select(*columns or rows.columns).collect()
        if isinstance(rows, DataFrame)
        else rows
    )
    return sorted(map(tuple, records), key=repr)


def query_documents(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        return connection.sql(sql).to_arrow_table()


def assert_single_pass(rows: DataFrame) -> None:
    """Assert that the query plan has no shuffle and exactly one Python UDF evaluation node."""
    plan = explain(rows)
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily limit the Arrow batch size so that groups and texts span batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. Null text is treated as
empty, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from spindrift.llm import bpe, recipe
from spindrift.llm.exact_dedup import drop_exact_duplicates
from spindrift.llm.mixing import apply_mix
from spindrift.llm.near_dedup import drop_near_duplicates
from spindrift.llm.scratch import materialise
from spindrift.llm.vocabulary import Vocabulary


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier co-trained on the input."""
    return docs.filter(recipe.train_quality_classifier(docs, sf_dir).verdict()["kept"])


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return apply_mix(docs, recipe.plan_training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each input row, returning `doc_id`, token `ids` and `n_tokens`."""
    return bpe.encode(docs, Vocabulary.load()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs

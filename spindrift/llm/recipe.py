"""Production settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spindrift.llm.co_training import QualityClassifier, co_train
from spindrift.llm.mixing import plan_mix, cyclic_weights


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `{folder}/{name}.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_classifier(docs: DataFrame, folder: str) -> QualityClassifier:
    """Co-train a classifier on the folder's labels to keep only high-quality, non-toxic documents."""
    labels = read_table(docs.sparkSession, folder, "labels")
    harmless = (1 - col("toxic")).alias("harmless")
    return co_train(docs, labels.select("doc_id", "quality", harmless))


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 1.5 times the corpus word count, capped at two epochs per source."""
    return plan_mix(docs, cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)

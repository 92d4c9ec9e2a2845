"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id, and
quality and toxic as 0 or 1) and `pages.parquet` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from spindrift.llm import bpe, recipe
from spindrift.llm.exact_dedup import find_exact_duplicates
from spindrift.llm.line_rules import clean_lines
from spindrift.llm.main_text import extract_main_text, train_labeller
from spindrift.llm.near_dedup import find_near_duplicates
from spindrift.llm.odd_sketches import SimilarityConfig
from spindrift.llm.recipe import read_table
from spindrift.llm.sharding import assign_shards
from spindrift.llm.surrogates import replace_personal_data
from spindrift.llm.token_counts import count_tokens
from spindrift.llm.vocabulary import Vocabulary

# Spark redacts settings with `secret` in their name when it logs the configuration.
SURROGATE_KEY_SETTING = "spark.spindrift.surrogates.secret"
_PUBLIC_TRIAL_KEY = "for trials only"


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of mentions.

    Set `SURROGATE_KEY_SETTING` on the session to your own secret key. The default key is public,
    so anyone can use it to test guesses at the original value behind a surrogate.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_TRIAL_KEY)
    return replace_personal_data(_read_document_texts(spark, folder), key)


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, keep flag and text with rejected lines removed."""
    return clean_lines(_read_document_texts(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and text."""
    vocabulary = Vocabulary.load()
    encoded = bpe.encode(_read_document_texts(spark, folder), vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page using a labeller trained on the same pages."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, train_labeller(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's keep flag and its probabilities of being high quality and non-toxic."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return (
        recipe.train_quality_classifier(docs, folder)
        .score(docs)
        .drop("text", "source", "lang")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles have at least 80 percent Jaccard similarity."""
    return find_near_duplicates(
        _read_document_texts(spark, folder), SimilarityConfig(shingle_words=4)
    ).drop("row_key")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of nearly equal byte size.

    `law` names the balancing metric. Changing the shard count recomputes the whole assignment
    rather than moving documents incrementally, so `grown_shard` is always null.
    """
    return assign_shards(_read_document_texts(spark, folder), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation."""
    return find_exact_duplicates(_read_document_texts(spark, folder)).drop("row_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the training mix, and its source's target."""
    return recipe.plan_training_mix(read_table(spark, folder, "documents")).drop(
        "row_key"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(
        _read_document_texts(spark, folder), Vocabulary.load(), limit=512
    ).drop("text")


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")

"""Shared text, word and row key definitions, and helpers that apply operator results to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

# Words are delimited by ASCII whitespace, matching `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def word_count() -> Column:
    """Count the words in the `text` column."""
    return regexp_count(sanitise_text(), lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build the join key between a document and its decisions.

    The key is never null and distinguishes different texts that share an id.
    """
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash")
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting columns of the same name."""
    nested_df = df.select(struct("*").alias("old"), struct_column.alias("new"))
    new_columns = {name.lower() for name in nested_df.schema["new"].dataType.names}
    passthrough_columns = [
        name for name in df.columns if name.lower() not in new_columns
    ]
    return nested_df.select(
        *(col("old")[name].alias(name) for name in passthrough_columns), "new.*"
    )


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Repeat each document `num_copies` times, preserving all columns; zero copies drops it.

    `decisions` must have a `row_key` column, and `num_copies` is an aggregate expression evaluated
    per key. Documents are first deduplicated by id and text, keeping an arbitrary row.
    """
    copy_counts_df = decisions.groupBy("row_key").agg(
        num_copies.cast("int").alias("copies")
    )
    keyed_df = docs.select(row_key().alias("row_key"), struct("*").alias("document"))
    selected_df = keyed_df.dropDuplicates(["row_key"]).join(
        copy_counts_df.filter("copies > 0"), "row_key"
    )
    replicated_df = selected_df.select("document", explode(sequence(lit(1), "copies")))
    return replicated_df.select("document.*")

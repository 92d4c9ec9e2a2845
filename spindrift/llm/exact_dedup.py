"""Sort-based exact deduplication.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort orders each
partition, and adjacent rows are compared in full. Equality never relies on a hash alone.

Each range boundary (splitter) is the prefix, digest and id of a sampled row. This keeps the sample
small regardless of text length, avoids skew from common prefixes, and spreads large duplicate
groups across partitions. Runs that touch a batch boundary are then merged on their full content,
using one row per run.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from spindrift.llm.corpus import row_key, sanitise_text, replicate_documents
from spindrift.llm.scratch import materialise

_SPLITTER_BYTES = 32
_ROW_COLUMNS = ["doc_id", "row_key", "text_sha256"]
_RUN_SCHEMA = """doc_id long, row_key struct<id: long, hash: long>, text_sha256 string,
    keep_id long, group_size long, kept boolean, edge long, content binary"""


def collapse_whitespace() -> Column:
    """Replace each run of ASCII whitespace in the text with a single space, without trimming."""
    return regexp_replace(sanitise_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame, normalised: Column | None = None
) -> DataFrame:
    """Group rows with byte-identical `normalised` text (default: `collapse_whitespace`).

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept`, `text_sha256` (of the normalised text) and `row_key`.

    Exactly one row per group is kept, even if its id is duplicated. Null ids sort last. Null text
    is treated as empty, and texts are compared in full regardless of length. Other columns are
    ignored. Empty input produces empty output.
    """
    content = coalesce(
        collapse_whitespace() if normalised is None else normalised, lit("")
    )
    keyed = docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        content.cast("binary").alias("content"),
    ).withColumns(
        {
            "lead": substring("content", 1, _SPLITTER_BYTES),
            "text_sha256": sha2("content", 256),
        }
    )
    id_order = asc_nulls_last("doc_id")
    partitioned = keyed.repartitionByRange("lead", "text_sha256", id_order)
    ordered = partitioned.sortWithinPartitions(
        "lead", "text_sha256", "content", id_order
    )
    runs = materialise(
        ordered.drop("lead").mapInArrow(_mark_duplicate_runs, _RUN_SCHEMA), "runs"
    )

    boundary_rows = runs.filter(col("edge").isNotNull())
    run_heads = boundary_rows.filter("kept")
    groups = run_heads.groupBy("content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("edge").alias("first_edge"),
    )
    run_groups = (
        run_heads.select("edge", "content")
        .join(groups.hint("merge"), "content")
        .drop("content")
    )
    merged = boundary_rows.select(*_ROW_COLUMNS, "kept", "edge").join(
        run_groups.hint("merge"), "edge"
    )
    merged = merged.withColumn("kept", col("kept") & (col("edge") == col("first_edge")))

    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key"]
    return (
        runs.filter(col("edge").isNull()).select(columns).union(merged.select(columns))
    )


def drop_exact_duplicates(
    docs: DataFrame, normalised: Column | None = None
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns unchanged."""
    return replicate_documents(
        docs, find_exact_duplicates(docs, normalised), bool_or("kept")
    )


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate runs of identical content in each sorted batch.

    The first and last runs may continue in another batch. They get an `edge` id that increases in
    sort order, and their first row retains its content so they can be merged later.
    """
    first_edge_ids = itertools.count(TaskContext.get().partitionId() << 32, step=2)
    for batch, first_edge_id in zip(batches, first_edge_ids):
        content = batch["content"]
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[True], content_changed])
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        is_interior = (run_ids > 0) & (run_ids < run_ids[-1])
        boundary_starts = pa.array(
            np.arange(len(batch)), mask=is_interior | ~is_run_start
        )
        run_columns = {
            "keep_id": batch["doc_id"].take(run_starts[run_ids]),
            "group_size": np.diff(run_starts, append=len(batch))[run_ids],
            "kept": is_run_start,
            "edge": pa.array(first_edge_id + (run_ids > 0), mask=is_interior),
            "content": content.take(boundary_starts),
        }
        yield pa.record_batch(
            {name: batch[name] for name in _ROW_COLUMNS} | run_columns
        )

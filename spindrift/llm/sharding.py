"""Sharding as vector bin packing, using the dot-product heuristic (Panigrahy et al., 2011).

Identical texts form a group whose vector is its bytes, tokens and rows, each as a fraction of the
total. A group is assigned to the shard whose remaining capacity has the highest dot product with
it, among those that can still fit its bytes. Groups are packed in several passes from largest to
smallest, so a shard with many short rows can still reach its byte target with long ones.

The few large groups are assigned first. The rest are hashed into buckets (`lot`) of bounded size,
which are packed in parallel, each into its proportional share of the remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spindrift.llm.corpus import row_key, sanitise_text, word_count
from spindrift.llm.skew import skew_join_summary
from spindrift.operators.ordered import with_running_aggregates, total
from spindrift.session import checkpoint

_SIZE_COLUMNS = ["n_bytes", "n_tokens", "n_rows"]
_PLACEMENT_SCHEMA = "group long, n_rows long, shard int"
# A group is large if it exceeds 1/N of a shard, so each dimension has at most N of them per shard.
_LARGE_GROUPS_PER_SHARD = 16
_REBALANCE_PASSES = 8
_ROWS_PER_CHUNK = 200_000


def assign_shards(
    docs: DataFrame, shards: int, tokens: Column | None = None, lot_groups: int = 50_000
) -> DataFrame:
    """Assign documents to `shards` with nearly equal bytes and similar token and row counts.

    Returns one row per row of `docs`: `doc_id`, `size` (UTF-8 bytes, plus 1 for a separator),
    `tokens` (word count by default), `text_crc32`, `shard`, `slot` and `row_key`. `slot` is the
    row's zero-based position within its shard, in a deterministic pseudorandom order.

    Identical texts share a shard, unless together they exceed a shard's bytes and have at least as
    many rows as there are shards. Such a group is split by id to keep the shards balanced.
    A single text is never split. Null text is treated as empty, ids may be null or duplicated,
    other columns are ignored, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    tokens = word_count() if tokens is None else tokens
    rows = checkpoint(
        docs.select(
            row_key().alias("row_key"),
            (octet_length(sanitise_text()).cast("long") + 1).alias("size"),
            greatest(tokens.cast("long"), lit(0)).alias("tokens"),
            crc32(sanitise_text().cast("binary")).alias("text_crc32"),
            xxhash64(sanitise_text()).alias("group"),
        )
    )
    totals = np.array(
        [max(value or 0, 1) for value in rows.agg(*_dimension_sums()).first()], float
    )
    rows = _split_oversized_groups(rows, shards, totals[0] / shards)
    groups = checkpoint(rows.groupBy("group").agg(*_dimension_sums()))
    assigned = checkpoint(
        skew_join_summary(rows, _place(groups, shards, totals, lot_groups), "group")
    )

    chunk_bits = max(6, math.ceil(math.log2(totals[2] / _ROWS_PER_CHUNK)))
    numbered = with_running_aggregates(
        assigned.withColumn("shuffled", xxhash64("row_key")),
        ["shard"],
        ["shuffled", "row_key"],
        shiftright("shuffled", 64 - chunk_bits),
        before={"slot": total(lit(1))},
    )
    return numbered.select(
        col("row_key.id").alias("doc_id"),
        "size",
        "tokens",
        "text_crc32",
        "shard",
        coalesce("slot", lit(0)).alias("slot"),
        "row_key",
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new `shard=N` partition directory per shard, with documents in `slot` order.

    A large shard is written by multiple tasks. Existing `shard` or `slot` columns in `docs` are
    replaced.
    """
    keyed = docs.drop("shard", "slot").select(
        row_key().alias("row_key"), struct("*").alias("doc")
    )
    assigned = keyed.dropDuplicates(["row_key"]).join(assignment, "row_key")
    assigned.select("shard", "slot", "doc.*").orderBy("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def pack_bins(items: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return a bin index for each row of `items`, packed in order. `capacity` has a row per bin.

    Only the first dimension decides whether an item fits. An item that fits in no bin goes to the
    one with the most remaining capacity in that dimension.
    """
    residual = capacity.copy()
    bin_ids = np.empty(len(items), np.int32)
    headroom = residual[:, 0]
    for index, item in enumerate(items):
        best = np.where(headroom >= item[0], residual @ item, -np.inf).argmax()
        bin_ids[index] = best = best if headroom[best] >= item[0] else headroom.argmax()
        residual[best] -= item
    return bin_ids


def _dimension_sums() -> list[Column]:
    sums = (F.sum("size"), F.sum("tokens"), count("*"))
    return [column.alias(name) for column, name in zip(sums, _SIZE_COLUMNS)]


def _split_oversized_groups(
    rows: DataFrame, shards: int, shard_bytes: float
) -> DataFrame:
    """Salt the keys of groups too large for one shard. Fewer than `shards` groups are collected."""
    groups = rows.groupBy("group").agg(*_dimension_sums())
    oversized = groups.filter(
        (col("n_bytes") > shard_bytes) & (col("n_rows") >= shards)
    )
    oversized_keys = [row.group for row in oversized.collect()]
    salted_key = xxhash64(
        "group", pmod(xxhash64("row_key"), lit(shards * _LARGE_GROUPS_PER_SHARD))
    )
    group = when(col("group").isin(oversized_keys), salted_key).otherwise(col("group"))
    return rows.withColumn("group", group)


def _place(
    groups: DataFrame, shards: int, totals: np.ndarray, lot_groups: int
) -> DataFrame:
    def sort_for_packing(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        vectors = (
            np.column_stack([table[name].to_numpy() for name in _SIZE_COLUMNS]) / totals
        )
        order = np.lexsort(
            [table["group"].to_numpy(), -np.linalg.norm(vectors, axis=1)]
        )
        # Groups that might not fit in a later pass are packed in the first.
        in_first_pass = vectors[order].max(axis=1) > vectors[:, 0].sum() / (
            4 * _REBALANCE_PASSES * shards
        )
        pass_index = np.where(
            in_first_pass, 0, np.arange(len(order)) % _REBALANCE_PASSES
        )
        order = order[np.argsort(pass_index, kind="stable")]
        return table.select(["group", "n_rows"]).take(order), vectors[order]

    shares = (
        col(name) / float(dim_total) for name, dim_total in zip(_SIZE_COLUMNS, totals)
    )
    is_large = greatest(*shares) > 1 / (shards * _LARGE_GROUPS_PER_SHARD)
    large_groups, items = sort_for_packing(groups.filter(is_large).toArrow())
    residual = np.full((shards, len(totals)), 1 / shards)
    shard_ids = pack_bins(items, residual)
    np.subtract.at(residual, shard_ids, items)
    residual = residual.clip(min=np.finfo(float).eps)
    residual_shares = residual / residual.sum(axis=0)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        # Rotate the tie-break order per bucket so that small imbalances do not accumulate.
        order = np.roll(np.arange(shards, dtype=np.int32), bucket["lot"][0].as_py())
        bucket, items = sort_for_packing(bucket)
        shard_ids = order[pack_bins(items, residual_shares[order] * items.sum(axis=0))]
        return bucket.append_column("shard", pa.array(shard_ids))

    num_buckets = 1 + groups.count() // lot_groups
    small_groups = groups.filter(~is_large).withColumn(
        "lot", pmod("group", lit(num_buckets))
    )
    large_groups = large_groups.append_column("shard", pa.array(shard_ids))
    packed = small_groups.groupBy("lot").applyInArrow(pack_bucket, _PLACEMENT_SCHEMA)
    return packed.union(
        groups.sparkSession.createDataFrame(large_groups, packed.schema)
    )

"""Join hints based on measured sizes, and helpers for joins that Spark has no shorthand for.

Spark estimates sizes from compressed file bytes. It can underestimate a large history table and
broadcast it, or overestimate a per-station summary and shuffle a whole table by station to join it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from spindrift.functions.values import all_of
from spindrift.session import checkpoint

# For the narrow lookup tables used here, either limit amounts to tens of megabytes in memory.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_FILE_BYTES = 4 * 2**20
_BITMAP_WORDS = 250_000


def with_join_hint(rows: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the row count bound `max_rows` is small, else a sort-merge join."""
    return broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows.hint("merge")


def broadcast_if_small(rows: DataFrame, file_bytes: int) -> DataFrame:
    """Broadcast a stored lookup table if its files are small; otherwise let Spark decide."""
    return broadcast(rows) if file_bytes <= MAX_BROADCAST_FILE_BYTES else rows


def materialize_with_join_hint(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a join input eagerly, then apply `with_join_hint`."""
    checkpointed_df = checkpoint(rows)
    return with_join_hint(checkpointed_df, checkpointed_df.count())


def anti_join_known(
    rows: DataFrame, known_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose non-null key is not in `known_df`.

    `known_df` is usually a large history table and `rows` a small batch. The history is first
    filtered to the batch's keys, which avoids shuffling it whenever the batch is small enough.
    """
    matched_keys_df = known_df.select(*key).join(
        rows.select(*key).distinct(), list(key), "left_semi"
    )
    return rows.join(matched_keys_df, list(key), "left_anti").select(*rows.columns)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df`; an exact join must follow to drop false positives.

    `rows` is not shuffled. The keys are hashed into a fixed-size bitmap (a Bloom filter) that can
    be broadcast at any key count. With a million keys, the false positive rate is about 1 in 17.
    """
    bit_index = pmod(xxhash64(*key), lit(64 * _BITMAP_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap_df), is_set, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, key, how)` with null-safe equality; inner and left joins only."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )

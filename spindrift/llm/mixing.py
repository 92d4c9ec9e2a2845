"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target size. To fill the remainder,
each document gets an exponential sampling key divided by its quality weight. The source's documents
are sorted by key and selected until their cumulative size reaches the remainder. This samples
without replacement, weighted by quality. Keys are derived from hashes, so results are deterministic
across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from spindrift.llm.corpus import row_key, sanitise_text, replicate_documents, word_count
from spindrift.llm.skew import skew_join_summary
from spindrift.operators.ordered import with_running_aggregates, total, with_row_index
from spindrift.session import checkpoint

_MIN_QUALITY = 1e-9
_ROWS_PER_CHUNK = 200_000


def weights_by_source(weights: Mapping[str, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources are excluded from the mix."""
    pairs = (
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    )
    return try_element_at(create_map(*pairs), col("source"))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources in code point order, with null last."""
    index = (col("source_rank") % len(weights)).cast("int")
    return get(lit(list(map(float, weights))), index)


def plain_text_ratio() -> Column:
    """Return a cheap quality score: the fraction of letters, whitespace, commas and full stops."""
    n_other_chars = regexp_count(sanitise_text(), lit(r"[^a-z\s.,\p{L}\p{M}]"))
    return 1 - try_divide(n_other_chars, length(sanitise_text()))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of `budget_share` times the corpus size is allocated across sources by `weight`, an
    expression over `source`, `source_rank` and `source_size`. Each target is capped at `max_epochs`
    times the source size, and the excess is redistributed. `size` defaults to the word count and
    `quality` to `plain_text_ratio`.

    Returns one row per input row: `doc_id`, `size`, `source_size`, the source's `target`,
    `taken` (size times copies), `copies`, `source` and `row_key`. Documents are never split, so a
    source can miss its target by up to half a document.

    Null is treated as a separate source. Zero-size documents (such as null texts) and zero-weight
    sources are excluded. Documents with null or non-positive quality are sampled last. Rows with
    null or duplicate ids are counted individually. Other columns are ignored. Empty input produces
    empty output.
    """
    size = word_count() if size is None else size
    quality = plain_text_ratio() if quality is None else quality
    uniform = (shiftrightunsigned(xxhash64(lit(seed), row_key()), 12) + 0.5) / 2.0**52
    positive_quality = greatest(
        nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    keyed = checkpoint(
        docs.select(
            row_key().alias("row_key"),
            struct("source").alias("origin"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            (log(-log(uniform)) - log(positive_quality)).alias("log_key"),
        )
    )
    origin_stats = keyed.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    source_stats = checkpoint(origin_stats.withColumn("source", col("origin.source")))
    ranked_sources, _ = with_row_index(
        source_stats, [asc_nulls_last("source")], "source_rank"
    )
    sources = _with_target_sizes(ranked_sources, weight, budget_share, max_epochs)

    # The log of an exponential variable has density below 1 at any scale, so the expected chunk
    # size stays within `_ROWS_PER_CHUNK` regardless of the quality distribution or source skew.
    chunks_per_unit = 32 + keyed.count() // _ROWS_PER_CHUNK
    chunk_id = floor(col("log_key") * chunks_per_unit)
    with_targets = skew_join_summary(
        keyed, sources.drop("source", "source_rank"), "origin"
    )
    cumulative = with_running_aggregates(
        with_targets,
        ["origin"],
        ["log_key", "row_key"],
        chunk_id,
        before={"ahead": total(col("size"))},
    )

    full_epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = coalesce("ahead", lit(0)) + col("size") / 2 < remainder
    copies = when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return cumulative.select(
        col("row_key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "origin.source",
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from `plan_mix`, preserving all columns."""
    return replicate_documents(docs, plan, F.sum("copies"))


def _with_target_sizes(
    sources: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` size using water-filling.

    The allocation per unit of weight is raised until no additional source reaches its cap.
    """
    weight = greatest(weight.cast("double"), lit(0.0))
    max_size = col("source_size") * float(max_epochs)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_size <= size_per_weight * weight
        corpus_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_size, size_per_weight * weight)
            )
        size_per_weight = (budget_share * corpus_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped

"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Nodes that share a band key fall into
the same bucket. The buckets are searched in two passes, neither of which materialises all pairs:

1. Compare every node with the leader of each of its buckets. This is linear in the number of nodes
   and connects almost all of a near-duplicate cluster, regardless of its size.
2. In each bucket, compare the nodes still not connected to the leader with all other members. This
   way no edge within a bucket is missed, and bucket sizes need no cap.

Both passes partition their comparisons into tiles of bounded size. Each tile is first filtered
using only odd sketches. Shingle sets are fetched only for nodes with a candidate match, and a tile
emits only the edges that merge separate components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from spindrift.llm.arrays import list_array_to_matrix, offsets, apply_in_chunks
from spindrift.llm.corpus import row_key, sanitise_text, replicate_documents
from spindrift.llm.odd_sketches import SKETCH_SCHEMA, SimilarityConfig
from spindrift.llm.scratch import materialise
from spindrift.llm.skew import skew_join_summary
from spindrift.operators.components import connected_components
from spindrift.operators.joins import with_join_hint
from spindrift.session import checkpoint

# Fixed per-node cost, in shingles, added when sizing tiles.
_NODE_OVERHEAD = 256
_TILE_SCHEMA = "tile long, node long, component long, seeks boolean, offered boolean"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 2**18,
) -> DataFrame:
    """Group documents into the connected components of the near-duplicate graph.

    Returns one row per row of `docs`: `doc_id`, `n_shingles`, `component_id` (the group's smallest
    id), `kept` (whether the row has that id) and `row_key`. `tile_shingles` is the approximate
    number of shingles on each side of a tile; it does not affect the result.

    Null texts and texts without words never match. Texts are never truncated. Matching uses only
    the text, so ids need not be unique; `component_id` is null only if every id in the group is
    null. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        row_key().alias("row_key"), sanitise_text().cast("binary").alias("text")
    )
    sketch = apply_in_chunks(similarity.sketches, SKETCH_SCHEMA, "text").alias("sketch")
    sketches = materialise(
        texts.select("row_key", sketch).select("row_key", "sketch.*"), "sketches"
    )
    non_empty = sketches.filter("n_shingles > 0")
    nodes = materialise(_deduplicate_shingle_sets(non_empty), "nodes")

    memberships = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    buckets = memberships.groupBy("bucket").agg(
        F.max("node").alias("leader"), _row_count()
    )
    members = materialise(
        skew_join_summary(memberships, buckets.filter("n_rows > 1"), "bucket"),
        "members",
    )
    search = _TiledPairSearch(
        _with_shingle_sets(nodes, members, texts, similarity), similarity, tile_shingles
    )

    leader_groups = members.select(
        col("leader").alias("group"), "node", "n_shingles"
    ).distinct()
    leader_groups = leader_groups.withColumns(
        {"component": col("node"), "seeks": expr("node = group")}
    )
    vertices = nodes.select("node", "fingerprint", "first_id", "copies")
    components = checkpoint(connected_components(vertices, search.links(leader_groups)))

    second_pass_edges = search.links(_mark_unresolved_members(members, components))
    components = components.withColumn("node", col("component")).drop("component")
    components = checkpoint(connected_components(components, second_pass_edges))

    groups = components.groupBy("component").agg(
        F.min("first_id").alias("component_id"), _row_count()
    )
    labelled_nodes = skew_join_summary(components, groups, "component")
    component_lookup = labelled_nodes.select(
        "fingerprint", "component_id", col("copies").alias("n_rows")
    )
    grouped_docs = skew_join_summary(
        non_empty.select("row_key", "n_shingles", "fingerprint"),
        component_lookup,
        "fingerprint",
    )
    doc_id = col("row_key.id")
    empty_docs = sketches.filter("n_shingles = 0").withColumn("component_id", doc_id)
    is_kept = doc_id.eqNullSafe(col("component_id")).alias("kept")
    columns = [doc_id.alias("doc_id"), "n_shingles", "component_id", is_kept, "row_key"]
    return grouped_docs.select(columns).union(empty_docs.select(columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one copy of each document that `find_near_duplicates` keeps, columns unchanged."""
    return replicate_documents(
        docs, find_near_duplicates(docs, similarity), bool_or("kept")
    )


def _row_count() -> Column:
    return count("*").alias("n_rows")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set.

    Heavily duplicated sets are the likely originals, so they get higher ids to become leaders.
    """
    shared_columns = ("row_key", "n_shingles", "bands", "parity")
    distinct_sets = sketches.groupBy("fingerprint").agg(
        F.min("row_key.id").alias("first_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in shared_columns),
    )
    priority = shiftleft(floor(log2("copies")), 57)
    return distinct_sets.withColumn("node", priority + monotonically_increasing_id())


def _with_shingle_sets(
    nodes: DataFrame, members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the odd sketch and shingle set of every node that shares a bucket with another."""
    candidates = checkpoint(
        nodes.select("node", "row_key", "parity").join(
            members.select("node").distinct(), "node"
        )
    )
    candidate_texts = texts.join(
        with_join_hint(candidates.drop("parity"), candidates.count()), "row_key"
    )
    deduplicated = candidate_texts.dropDuplicates(["node"]).join(
        candidates.drop("row_key").hint("merge"), "node"
    )
    shingles = apply_in_chunks(similarity.sets, "array<long>", "text").alias("shingles")
    return materialise(deduplicated.select("node", "parity", shingles), "sets")


def _mark_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; `seeks` flags those unconnected to the leader."""
    labelled = checkpoint(members.join(components.select("node", "component"), "node"))
    leader_component = F.max(when(col("node") == col("leader"), col("component")))
    is_mixed = F.min("component") != F.max("component")
    buckets = labelled.groupBy("bucket").agg(
        leader_component.alias("leading"), is_mixed.alias("is_mixed"), _row_count()
    )
    return skew_join_summary(labelled, buckets.filter("is_mixed"), "bucket").select(
        col("bucket").alias("group"),
        "node",
        "n_shingles",
        "component",
        (col("component") != col("leading")).alias("seeks"),
    )


class _TiledPairSearch:
    """Compares each group's probe nodes (flagged by `seeks`) with all its members, tile by tile."""

    def __init__(
        self, sets: DataFrame, similarity: SimilarityConfig, tile_shingles: int
    ) -> None:
        self.sets = sets
        self.similarity = similarity
        self.tile_shingles = tile_shingles

    def links(self, members: DataFrame) -> DataFrame:
        """Return enough edges (`a`, `b`) between components to connect every matching pair."""
        similarity = self.similarity
        sets = self.sets.hint("merge")
        sketch_tiles = (
            self._tiles(members).join(sets.drop("shingles"), "node").groupBy("tile")
        )
        candidates = sketch_tiles.applyInArrow(
            lambda tile: _screen_candidates(tile, similarity), _TILE_SCHEMA
        )
        # Bands often produce identical tiles. Partition by node to deduplicate with no extra shuffle.
        shingle_tiles = (
            candidates.repartition("node").distinct().join(sets, "node").groupBy("tile")
        )
        edges = shingle_tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, similarity), "a long, b long"
        )
        return materialise(edges, "links")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split each group into a tile grid: rows partition the probes, columns all members."""
        members = checkpoint(members)
        load = (col("n_shingles") + _NODE_OVERHEAD) / self.tile_shingles
        load = least(load, lit(1.0))
        grids = members.groupBy("group").agg(
            ceil(F.sum(when(col("seeks"), load))).alias("height"),
            ceil(F.sum(load)).alias("width"),
            _row_count(),
        )
        row, column = (
            pmod(xxhash64("node"), col(dimension)) for dimension in ("height", "width")
        )
        width, cell = col("width"), col("cell")
        row_cells = sequence(row * width, (row + 1) * width - 1)
        column_cells = sequence(column, col("height") * width - 1, width)
        cells = when(col("seeks"), array_union(row_cells, column_cells)).otherwise(
            column_cells
        )
        exploded = skew_join_summary(members, grids, "group").withColumn(
            "cell", explode(cells)
        )
        return exploded.select(
            struct("group", "cell").alias("tile"),
            "node",
            "component",
            (col("seeks") & (cell - cell % width == row * width)).alias("seeks"),
            (cell % width == column).alias("offered"),
        )


def _screen_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Keep nodes with a candidate match in another component, and key the tile by content hash."""
    tile = tile.drop_columns("tile").sort_by("node")
    node, component, is_probe, is_target = (
        column.to_numpy() for column in tile.columns[:4]
    )
    parity = list_array_to_matrix(tile["parity"].combine_chunks())
    is_candidate = np.zeros(len(node), bool)
    for probe in np.flatnonzero(is_probe):
        meets_cutoff = (
            similarity.estimate(parity[probe], parity) >= similarity.least_estimate
        )
        matches = meets_cutoff & is_target & (component != component[probe])
        is_candidate |= matches
        is_candidate[probe] |= matches.any()
    columns = {
        "node": node,
        "component": component,
        "seeks": is_probe,
        "offered": is_target,
    }
    columns = {name: values[is_candidate] for name, values in columns.items()}
    tile_id = (
        xxhash.xxh3_64_intdigest(b"".join(map(np.ndarray.tobytes, columns.values())))
        - 2**63
    )
    return pa.table({"tile": np.full(is_candidate.sum(), tile_id), **columns})


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return component edges verified by exact Jaccard similarity, skipping connected pairs."""
    component = tile["component"].to_numpy().copy()
    is_target = tile["offered"].to_numpy()
    parity = list_array_to_matrix(tile["parity"].combine_chunks())
    sets = tile["shingles"].combine_chunks()
    encoded = sets.flatten().dictionary_encode()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = np.split(encoded.indices.to_numpy(), offsets(sizes)[1:-1])
    in_probe = np.zeros(len(encoded.dictionary), bool)
    edges = []
    for probe in np.flatnonzero(tile["seeks"].to_numpy()):
        candidates = np.flatnonzero(is_target & (component != component[probe]))
        estimates = similarity.estimate(parity[probe], parity[candidates])
        candidates = candidates[estimates >= similarity.least_estimate]
        if not len(candidates):
            continue
        in_probe[shingles[probe]] = True
        hits = in_probe.take(
            np.concatenate([shingles[candidate] for candidate in candidates])
        )
        in_probe[shingles[probe]] = False
        overlap = np.add.reduceat(hits, offsets(sizes[candidates])[:-1], dtype=np.int64)
        is_match = 100 * overlap >= similarity.percent * (
            sizes[probe] + sizes[candidates] - overlap
        )
        for matched_component in set(component[candidates[is_match]].tolist()):
            edges.append((component[probe], matched_component))
            component[component == matched_component] = component[probe]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})

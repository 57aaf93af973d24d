"""Find connected components of similar nodes within groups, without materializing all pairs.

Group members are compared in tiles of bounded size by merging their posting lists. No edge needed
for connectivity is lost. Each tile skips pairs that it already knows to be connected and returns a
spanning forest, so a group of near duplicates costs about one comparison per member. A group too
large for one tile is processed in two passes:

1. Split the group into chunks and replicate a few anchor members to every chunk. This merges most
   of the group into one component.
2. Compare only the members outside the largest component with all others, chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelsync.llm.buckets import map_buckets
from reelsync.llm.collisions import Pairs, Sketches
from reelsync.llm.texts import run_starts
from reelsync.operators.components import connected_components, relabel_nodes
from reelsync.workspace import Materialize, materialize_with_metrics

# Takes pairs of row indexes and returns a mask of the similar pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Maps payloads to their sketches and a verification predicate (None if collisions are sufficient).
ComparatorFactory = Callable[[pa.Array], tuple[Sketches, PairPredicate | None]]

# A group's anchors take up about 1 / _ANCHOR_RARITY of a chunk.
_ANCHOR_RARITY = 16
# Within a tile, sides 0 and 1 are compared only with each other; this side is compared with all.
_ANY_SIDE = 2
# Once a component has this many rows in a tile, its internal pairs are skipped regardless of side.
_LARGE_COMPONENT_SIZE = 16
# With at most this many chunks outside the largest component, comparing is cheaper than pruning.
_SMALL_GROUP_CHUNKS = 2


def find_similarity_components(
    members: DataFrame,
    payloads: DataFrame,
    comparer: ComparatorFactory,
    materialize_fn: Materialize,
    candidate_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(node, label)`` for each node that is similar to another member of one of its groups.

    Two nodes share a label if and only if a path of similarity edges connects them. ``members`` is
    a materialized table ``(group, node, load)``, where ``load`` is the fraction of a chunk that the
    node occupies. ``payloads (node, payload)`` holds the values to compare. Before the second pass,
    ``candidate_filter`` may prune members that provably have no edges.
    """

    def compute_components(tiled: DataFrame) -> DataFrame:
        rows = tiled.join(payloads, "node").selectExpr(
            "label", "payload", "inline(tiles)"
        )
        edges = map_buckets(
            rows,
            "tile",
            partial(_build_spanning_forest, comparer),
            "src long, dst long",
        )
        return connected_components(materialize_fn(edges.distinct()), materialize_fn)

    group_sizes = members.groupBy("group").agg(
        expr("count(*) AS size"),
        expr("ceil(sum(load)) AS chunks"),
        expr("min(node) AS first"),
    )
    groups, metrics = materialize_with_metrics(
        group_sizes.where("size > 1"),
        expr("count_if(chunks > 1) AS large"),
        keep=materialize_fn,
    )
    labels = compute_components(_assign_anchor_tiles(members.join(groups, "group")))
    if not metrics["large"]:
        return labels

    large_group_members = members.join(groups.where("chunks > 1"), "group", "left_semi")
    large_group_members = materialize_fn(
        relabel_nodes(large_group_members.withColumn("label", col("node")), labels)
    )
    unresolved_groups = materialize_fn(
        _find_multi_component_groups(large_group_members)
    )
    expensive_groups = unresolved_groups.where(f"loose_chunks > {_SMALL_GROUP_CHUNKS}")
    if candidate_filter and not expensive_groups.isEmpty():
        candidates = candidate_filter(
            large_group_members.join(expensive_groups, "group", "left_semi")
        )
        large_group_members = materialize_fn(
            large_group_members.join(
                expensive_groups, "group", "left_anti"
            ).unionByName(candidates)
        )
        unresolved_groups = materialize_fn(
            _find_multi_component_groups(large_group_members)
        )
    if unresolved_groups.isEmpty():
        return labels
    merged_labels = compute_components(
        _assign_remaining_tiles(large_group_members.join(unresolved_groups, "group"))
    )
    return materialize_fn(
        relabel_nodes(labels, merged_labels).union(merged_labels).distinct()
    )


def _assign_anchor_tiles(members: DataFrame) -> DataFrame:
    hash_bucket = f"pmod(xxhash64(group, node), chunks * {_ANCHOR_RARITY})"
    is_anchor = f"node = first OR {hash_bucket} = 0"
    chunk_ids = f"if({is_anchor}, sequence(0, chunks - 1), array({hash_bucket} div {_ANCHOR_RARITY}))"
    tile = f"named_struct('tile', xxhash64(group, chunk), 'side', {_ANY_SIDE})"
    tiles = f"transform({chunk_ids}, chunk -> {tile}) AS tiles"
    return members.selectExpr("node", "node AS label", tiles)


def _find_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return the groups that contain more than one component.

    ``bulk`` is the label of the largest component. ``bulk_chunks`` and ``loose_chunks`` count the
    chunks needed for that component and for all the others, respectively.
    """
    component_loads = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    groups = component_loads.groupBy("group").agg(
        expr("count(*) AS classes"),
        expr("max_by(label, load) AS bulk"),
        expr("ceil(max(load)) AS bulk_chunks"),
        expr("ceil(sum(load) - max(load)) AS loose_chunks"),
    )
    return groups.where("classes > 1")


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair each chunk outside the largest component with every chunk, including itself.

    Chunks outside the largest component are numbered first.
    """
    node_hash = "xxhash64(group, node)"
    chunk_id = f"if(label = bulk, loose_chunks + pmod({node_hash}, bulk_chunks), pmod({node_hash}, loose_chunks))"
    paired_chunks = "sequence(0, loose_chunks + if(label = bulk, 0, bulk_chunks) - 1)"
    tile = (
        "named_struct('tile', xxhash64(group, least(own, other), greatest(own, other)), "
        f"'side', if(own = other, {_ANY_SIDE}, int(own < other)))"
    )
    chunked = members.selectExpr("*", f"{chunk_id} AS own")
    return chunked.selectExpr(
        "node", "label", f"transform({paired_chunks}, other -> {tile}) AS tiles"
    )


def _build_spanning_forest(
    comparer: ComparatorFactory, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the labels of similar rows.

    Obvious near duplicates are connected first, in all tiles at once. The remaining edges are found
    by merging posting lists.
    """
    sketches, verify = comparer(rows["payload"])
    labels, label_idx = np.unique(rows["label"], return_inverse=True)
    tiles, roots = np.unique(rows["tile"], return_inverse=True)[1], np.arange(
        len(labels)
    )

    def filter_unconnected(left: np.ndarray, right: np.ndarray) -> Pairs:
        is_unconnected = roots[label_idx[left]] != roots[label_idx[right]]
        return left[is_unconnected], right[is_unconnected]

    def union_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_similar = verify(left, right) if verify and len(left) else slice(None)
        return _union_roots(
            roots, label_idx[left[is_similar]], label_idx[right[is_similar]]
        )

    for pairs in sketches.neighbours(tiles):
        roots = union_similar(*sketches.colliding(*filter_unconnected(*pairs)))
    for pairs in sketches.merged(
        tiles,
        _assign_exclusion_groups(tiles, roots[label_idx], rows["side"].to_numpy()),
    ):
        for pair_batch in _batch_pairs_by_diagonal(*pairs) if verify else [pairs]:
            roots = union_similar(*filter_unconnected(*pair_batch))
    is_non_root = roots != np.arange(len(labels))
    return pa.record_batch(
        {"src": labels[is_non_root], "dst": labels[roots[is_non_root]]}
    )


def _assign_exclusion_groups(
    tiles: np.ndarray, components: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Assign ids by component or side. Rows in a tile that share an id need not be compared."""
    _, inverse, sizes = np.unique(
        tiles << 32 | components, return_inverse=True, return_counts=True
    )
    use_component = (sides == _ANY_SIDE) | (sizes[inverse] >= _LARGE_COMPONENT_SIZE)
    return np.where(use_component, _ANY_SIDE + components, sides)


def _batch_pairs_by_diagonal(left: np.ndarray, right: np.ndarray) -> Iterator[Pairs]:
    """Batch pairs so that no row appears more than twice per batch, bounding verification memory."""
    order = np.argsort(right - left)
    boundaries = run_starts((right - left)[order])[1:]
    return zip(np.split(left[order], boundaries), np.split(right[order], boundaries))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find with path compression, attaching higher roots to lower ones for each pair."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

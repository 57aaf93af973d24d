"""Connected components by randomised contraction.

Each iteration labels every node with the minimum of itself and its neighbours under some ordering,
then drops edges within a group (after Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). An ordering is reused for a few iterations, so that a hub that has taken
the minimum label in its neighbourhood absorbs all its neighbours in the next one. It is then
replaced by a random ordering, so that no long chain can remain in worst-case sorted order. Each
iteration is cheaper than the last.

All joins are between materialised tables, which lets adaptive query execution split skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    materialize_with_metrics,
)

_PASSES_PER_ORDER = 3


def connected_components(
    edges: DataFrame, materialize_fn: Materialize = materialize
) -> DataFrame:
    """Return ``(node, label)`` for a materialised table of undirected bigint edges ``(src, dst)``.

    Two nodes share a label if and only if they are connected. The label is a node of the component.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        label_maps, has_edges = [], True
        while has_edges:
            seed = len(label_maps) // _PASSES_PER_ORDER
            label_maps.append(scratch.materialize(_find_min_neighbours(edges, seed)))
            contracted = _contract_edges(edges, label_maps[-1])
            edges, metrics = materialize_with_metrics(
                contracted, expr("count(*) AS edges"), keep=scratch.materialize
            )
            has_edges = metrics["edges"] > 0
        return materialize_fn(
            reduce(lambda acc, labels: relabel_nodes(labels, acc), reversed(label_maps))
        )


def relabel_nodes(labels: DataFrame, label_map: DataFrame) -> DataFrame:
    """Remap each ``label`` through ``label_map (node, label)``, keeping unmatched labels as is."""
    joined = labels.join(label_map.toDF("label", "_merged"), "label", "left")
    return joined.withColumn("label", coalesce("_merged", "label")).select(
        labels.columns
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    # xxHash is one-to-one on 64-bit integers, so the ordering has no ties.
    sort_key = f"xxhash64({seed}, {{}})".format if seed else str
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node",
        f"if({sort_key('src')} < {sort_key('dst')}, src, dst) AS label",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(label, {sort_key('label')}) AS label")
    )


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(label_map.toDF(endpoint, f"new_{endpoint}"), endpoint)
    cross_group_edges = edges.where("new_src != new_dst").selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    )
    return cross_group_edges.distinct()

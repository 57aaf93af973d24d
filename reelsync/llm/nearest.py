"""Approximate nearest neighbour search using an NN-descent graph and greedy beam search.

Each vector is initialised with random neighbours. Each round runs a local join among the neighbours
of every vector, since a neighbour's neighbour is likely to be close, and keeps the nearest
candidates seen so far (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction
for generic similarity measures", 2011). Only pairs with a new member are joined, and the per-vector
cost of a round is bounded regardless of table size. A search starts at random entry points and
expands the best candidates until all of them have been expanded. Recall at a fixed beam width drops
as the table grows, so ``checked_search`` measures recall and resumes from its current results with
a wider beam until the target is met.

The graph and vectors stay distributed: each build round and search step is a join that fetches the
vectors it needs, and distances are computed in blocks of bounded size. To avoid hot keys, identical
vectors are deduplicated into one node and hub nodes keep only their nearest incoming links.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelsync.llm.texts import run_offsets, run_starts
from reelsync.operators.ordering import OrderedRows, top_k
from reelsync.operators.skew import skew_join
from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

logger = logging.getLogger(__name__)

# Approximate number of vector components held in memory per task, and processed per chunk.
_BLOCK_VALUES, _STEP_VALUES = 2**24, 2**18
# Number of candidates the local join proposes for each member of a neighbourhood.
_LOCAL_JOIN_FACTOR = 2
# Recall is re-measured at every beam width, so grow the beam in large steps.
_BEAM_GROWTH_FACTOR = 4
# Number of queries sampled to measure recall.
_NUM_PROBES = 200
# A search uses one random entry point per this many beam slots.
_BEAM_SLOTS_PER_ENTRY = 4
# Broadcast the requested node ids when a search step can request at most this many.
_MAX_BROADCAST_NODES = 2**18

_DISTANCE_SCHEMA = pa.schema(
    {"query": pa.int64(), "node": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour index over ``(vec_id, embedding)``, stored as three tables."""

    points: (
        DataFrame  # (node, vec_id, embedding) per distinct vector, with its smallest id
    )
    copies: DataFrame  # (first_id, vec_id): maps every vector to its canonical id
    links: DataFrame  # (node, links): adjacency lists
    nodes: int
    dimension: int
    degree: int

    def search(self, queries: DataFrame, k: int = 10, beam: int = 128) -> DataFrame:
        """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, distance)``.

        ``queries`` has the same columns as the indexed table, and a query never matches its own id.
        Distances are Euclidean, in double precision; ties go to the smaller id. A wider ``beam``
        improves recall, which ``recall`` measures. Queries that are invalid for indexing produce
        no rows. If there are fewer than ``k`` candidates, all are returned.
        """
        spark = queries.sparkSession
        with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(spark):
            search = _Search(self, queries, k, scratch.materialize)
            return search.ranked(
                self._walk(search.asked, max(beam, k + 1), scratch.materialize)
            )

    def scan(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run an exact, blockwise brute-force search with the same output as :meth:`search`."""
        spark = queries.sparkSession
        with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(spark):
            search = _Search(self, queries, k, scratch.materialize)
            return search.ranked(self._sweep(search.asked, k + 1, scratch.materialize))

    def checked_search(
        self, queries: DataFrame, k: int = 10, beam: int = 128, min_recall: float = 0.95
    ) -> DataFrame:
        """Search like :meth:`search`, widening ``beam`` until recall reaches ``min_recall``.

        Adds three metadata columns: ``path``, the final ``beam`` and the measured ``recall``. The
        path is ``graph``, or ``scan`` if no beam narrower than the table met the target and the
        search fell back to brute force. Recall is estimated from a sample, so set ``min_recall``
        somewhat higher than required: the default leaves that margin for a target of 0.9.
        """
        spark = queries.sparkSession
        beam = max(beam, k + 1)
        best = None
        with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(spark):
            search = _Search(self, queries, k, scratch.materialize)
            radii = _compute_ground_truth_radii(
                self, queries, k, keep=scratch.materialize
            )
            while best is None or beam < self.nodes:
                best = self._walk(search.asked, beam, scratch.materialize, best)
                results = search.ranked(best)
                measured_recall = _compute_recall(radii, results)
                logger.info("A beam of %d has a recall of %.3f", beam, measured_recall)
                if measured_recall >= min_recall:
                    return _with_search_metadata(
                        results, "graph", beam, measured_recall
                    )
                beam *= _BEAM_GROWTH_FACTOR
        logger.warning(
            "No beam reaches a recall of %s; scanning all vectors", min_recall
        )
        return _with_search_metadata(self.scan(queries, k), "scan", self.nodes, 1.0)

    def _walk(
        self,
        queries: DataFrame,
        beam: int,
        keep: Materialize,
        best: DataFrame | None = None,
    ) -> DataFrame:
        """Run beam search to convergence and return each beam as ``(query, node, distance)``.

        If given, ``best`` is the result of a narrower search to resume from.
        """
        blocks = _get_num_blocks(
            queries, self.nodes * self.dimension * (2 * self.degree + 1)
        )
        # Hash-partition the queries into enough lanes to bound the size of each (lane, block) group.
        num_queries = queries.count()
        num_entries = max(self.degree, beam // _BEAM_SLOTS_PER_ENTRY)
        queries_per_block = num_queries * min(1, 2 * self.degree * beam / blocks)
        num_lanes = max(
            1, ceil(queries_per_block * (self.dimension + beam) / _BLOCK_VALUES)
        )
        lane = pmod(xxhash64("query"), num_lanes).alias("lane")
        block = (col("node") % blocks).alias("block")

        def score_block(requests: pa.Table, vectors: pa.Table) -> pa.Table:
            return _score_requested_nodes(requests, vectors, beam)

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            return frontier.join(self.links, "node").select("query", "links")

        pending = queries.selectExpr(
            "query", f"{_sample_nodes('query', num_entries, self.nodes)} links"
        )
        max_visits = num_queries * num_entries
        if best is not None:
            pending = pending.union(expand_frontier(best))
            max_visits += num_queries * beam * 2 * self.degree
        while True:
            visits = pending.repartition("query").selectExpr(
                "query", "explode(links) AS node"
            )
            requested_nodes = visits.select(lane, "node").distinct()
            if min(max_visits, num_lanes * self.nodes) <= _MAX_BROADCAST_NODES:
                requested_nodes = broadcast(requested_nodes)
            points = self.points.join(requested_nodes, "node").select(
                "lane", block, "node", "embedding"
            )
            grouped_visits = visits.groupBy("query", lane, block)
            requests = grouped_visits.agg(collect_set("node").alias("nodes")).join(
                queries, "query"
            )
            cogrouped = requests.groupBy("lane", "block").cogroup(
                points.groupBy("lane", "block")
            )
            candidates = cogrouped.applyInArrow(
                score_block, from_arrow_schema(_DISTANCE_SCHEMA)
            )
            best, num_new = _merge_top_k(best, candidates, beam, keep)
            if not num_new:
                return best.drop("tried")
            pending = expand_frontier(best.where("NOT tried"))
            max_visits = num_new * 2 * self.degree

    def _sweep(self, queries: DataFrame, count: int, keep: Materialize) -> DataFrame:
        """Return each query's exact ``count`` nearest nodes as ``(query, node, distance)``."""
        blocks = _get_num_blocks(queries, self.nodes * self.dimension)
        num_lanes = max(
            1, ceil(queries.count() * (self.dimension + count) / _BLOCK_VALUES)
        )
        replicated_queries = queries.selectExpr(
            f"pmod(xxhash64(query), {num_lanes}) AS lane",
            f"explode(sequence(0L, {blocks - 1})) AS block",
            "query",
            "embedding",
        )
        lanes_expr = f"explode(sequence(0L, {num_lanes - 1})) AS lane"
        points = self.points.selectExpr(
            lanes_expr, f"node % {blocks} block", "node", "embedding"
        )

        def score_block(requests: pa.Table, vectors: pa.Table) -> pa.Table:
            return _score_all_nodes(requests, vectors, count)

        cogrouped = replicated_queries.groupBy("lane", "block").cogroup(
            points.groupBy("lane", "block")
        )
        candidates = cogrouped.applyInArrow(
            score_block, from_arrow_schema(_DISTANCE_SCHEMA)
        )
        return keep(top_k(candidates, ["query"], "distance, node", count).drop("rank"))


class _Search:
    """Holds the deduplicated queries (``asked``) and maps results back to query and vector ids."""

    def __init__(
        self, graph: NeighbourGraph, queries: DataFrame, k: int, keep: Materialize
    ):
        distinct_queries, id_map = _deduplicate_vectors(
            _filter_valid_vectors(queries, graph.dimension), keep
        )
        self.asked = distinct_queries.toDF("embedding", "query")
        self._askers = id_map.toDF("query", "query_id")
        self._first_ids = graph.points.selectExpr("node", "vec_id AS first_id")
        # Keep k + 1 candidates throughout, since one may be the query itself.
        self._first_copies = keep(
            top_k(graph.copies, ["first_id"], "vec_id", k + 1).drop("rank")
        )
        self._k, self._keep = k, keep

    def ranked(self, scored_nodes: DataFrame) -> DataFrame:
        """Rank the nearest vectors for each query id, given ``(query, node, distance)`` rows."""
        nearest = top_k(scored_nodes, ["query"], "distance, node", self._k + 1).drop(
            "rank"
        )
        candidates = nearest.join(self._first_ids, "node").join(
            self._first_copies, "first_id"
        )
        shortlist = top_k(candidates, ["query"], "distance, vec_id", self._k + 1).drop(
            "rank"
        )
        matches = self._askers.join(self._keep(shortlist), "query").where(
            "vec_id != query_id"
        )
        ranked = top_k(matches, ["query_id"], "distance, vec_id", self._k)
        return materialize(ranked.select("query_id", "rank", "vec_id", "distance"))


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.85,
    max_rounds: int = 30,
) -> NeighbourGraph:
    """Build a nearest neighbour graph from the valid ``(vec_id, embedding)`` rows.

    Each vector keeps ``degree`` neighbours and up to as many reverse links. Iteration stops once
    the fraction of neighbours left unchanged by a round reaches ``convergence_threshold``.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or
    non-finite component, or differs from the most common length. Duplicate rows count once, and
    other columns are ignored. An empty table produces an index that returns no results.
    """
    spark = vectors.sparkSession
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimension = most_common.length if most_common else 0
    with ScratchSpace(spark) as scratch, _iteration_storage(
        spark
    ) as rounds, eager_shuffle_cleanup(spark):
        keep = scratch.materialize
        distinct, copies = _deduplicate_vectors(
            _filter_valid_vectors(vectors, dimension), keep
        )
        points = materialize(
            OrderedRows.of(distinct, [], ["vec_id"], keep=keep).numbered("node")
        )
        num_nodes = points.count()
        blocks = _get_num_blocks(vectors, num_nodes * dimension * (2 * degree + 1))
        links = points.selectExpr(
            "node", f"{_sample_nodes('node', 2 * degree, num_nodes)} AS links"
        )
        links, edges = links.selectExpr("*", "links AS fresh"), None
        for keep in islice(rounds, max_rounds if num_nodes > 1 else 0):
            candidates = _find_two_hop_candidates(links, points, blocks, degree)
            edges, num_changed = _merge_top_k(edges, candidates, degree, keep)
            links = keep(_build_bidirectional_links(edges, degree))
            if num_changed <= (1 - convergence_threshold) * num_nodes * min(
                degree, num_nodes - 1
            ):
                break
        copies, links = materialize(copies), materialize(links.drop("fresh"))
    return NeighbourGraph(points, copies, links, num_nodes, dimension, degree)


def recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    num_probes: int = _NUM_PROBES,
    k: int | None = None,
) -> float:
    """Estimate the recall@k of ``results`` from a sample of ``num_probes`` queries.

    Probe queries are sampled by id hash and compared with every indexed vector to get the ground
    truth. A result that ties with a true neighbour counts as correct. ``k`` is the number of
    neighbours requested and defaults to the maximum rank in ``results``.
    """
    k = k or results.agg(F.max("rank")).first()[0]
    return (
        _compute_recall(
            _compute_ground_truth_radii(graph, queries, k, num_probes), results
        )
        if k
        else 1.0
    )


def _compute_ground_truth_radii(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    num_probes: int = _NUM_PROBES,
    keep: Materialize = materialize,
) -> DataFrame | None:
    """Return each probe's true neighbour count and radius, or None if there are no probes."""
    valid_queries = _filter_valid_vectors(queries, graph.dimension).distinct()
    probes = valid_queries.orderBy(xxhash64("vec_id")).limit(num_probes).toArrow()
    if not len(probes):
        return None

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            matrix = _to_embedding_matrix(pa.table(batch))
            for query_id, query_vector in zip(
                probes["vec_id"].to_pylist(), _to_embedding_matrix(probes)
            ):
                nearest = np.sort(
                    _euclidean_distances(matrix[ids != query_id], query_vector)
                )[:k]
                query_ids = np.full(len(nearest), query_id)
                yield pa.record_batch({"query_id": query_ids, "distance": nearest})

    canonical = graph.points.selectExpr("vec_id AS first_id", "embedding")
    vectors = graph.copies.join(canonical, "first_id")
    distances = vectors.mapInArrow(score_batches, "query_id long, distance double")
    ground_truth = top_k(distances, ["query_id"], "distance", k).groupBy("query_id")
    return keep(
        ground_truth.agg(expr("max(distance) AS radius"), expr("count(*) AS wanted"))
    )


def _compute_recall(radii: DataFrame | None, results: DataFrame) -> float:
    if radii is None or not (num_expected := radii.agg(F.sum("wanted")).first()[0]):
        return 1.0
    return (
        results.join(radii, "query_id")
        .where("distance <= radius * (1 + 1e-12)")
        .count()
        / num_expected
    )


def _with_search_metadata(
    results: DataFrame, path: str, beam: int, measured_recall: float
) -> DataFrame:
    return results.selectExpr(
        "*", f"'{path}' AS path", f"{beam}L AS beam", f"{measured_recall}D AS recall"
    )


@contextmanager
def _iteration_storage(spark: SparkSession) -> Iterator[Iterator[Materialize]]:
    """Provide scratch storage for each round, releasing it once the following round has finished."""

    def iter_materializers() -> Iterator[Materialize]:
        previous = ExitStack()
        while True:
            current = outer_stack.enter_context(ExitStack())
            yield current.enter_context(ScratchSpace(spark)).materialize
            previous.close()
            previous = current

    with ExitStack() as outer_stack:
        yield iter_materializers()


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return (
        valid_df
        if dimension is None
        else valid_df.where(F.size("embedding") == dimension)
    )


def _deduplicate_vectors(
    vectors: DataFrame, keep: Materialize
) -> tuple[DataFrame, DataFrame]:
    """Return distinct ``(embedding, vec_id)`` rows by lowest id, and a ``(first_id, vec_id)`` map."""
    canonical = keep(vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")))
    copies = skew_join(vectors, canonical.toDF("embedding", "first_id"), "embedding")
    return canonical, copies.select("first_id", "vec_id").distinct()


def _get_num_blocks(df: DataFrame, num_values: int) -> int:
    return max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        ceil(num_values / _BLOCK_VALUES),
    )


def _sample_nodes(seed: str, count: int, num_nodes: int) -> str:
    """Build SQL that samples one node from each of ``count`` equal ranges, or all nodes if fewer."""
    if not (count := min(count, num_nodes)):
        return "array_repeat(0L, 0)"
    start = f"(i * {num_nodes} div {count})"
    end = f"((i + 1) * {num_nodes} div {count})"
    node_expr = f"{start} + pmod(xxhash64({seed}, i), {end} - {start})"
    return f"transform(sequence(0L, {count - 1}), i -> {node_expr})"


def _merge_top_k(
    best: DataFrame | None, candidates: DataFrame, size: int, keep: Materialize
) -> tuple[DataFrame, int]:
    """Merge candidates into each key's ``size`` nearest, and count the new (not ``tried``) rows."""
    key_col, neighbour_col, _ = candidates.columns
    combined = candidates.withColumn("tried", lit(False))
    if best is not None:
        combined = combined.union(best.withColumn("tried", lit(True)))
    pairs = combined.repartition(key_col).groupBy(key_col, neighbour_col)
    merged = pairs.agg(expr("min(distance) AS distance"), expr("max(tried) AS tried"))
    nearest = top_k(merged, [key_col], f"distance, {neighbour_col}", size).drop("rank")
    materialized, metrics = materialize_with_metrics(
        nearest, expr("count_if(NOT tried) AS new"), keep=keep
    )
    return materialized, metrics["new"]


def _build_bidirectional_links(edges: DataFrame, degree: int) -> DataFrame:
    """Return ``(node, links, fresh)``, linking each node's neighbours and nearest reverse neighbours.

    Outgoing edges take priority. ``fresh`` holds the links added in the latest round.
    """
    outgoing = edges.selectExpr(
        "node", "other", "distance", "tried", "false AS incoming"
    )
    bidirectional = outgoing.union(
        edges.selectExpr("other", "node", "distance", "tried", "true")
    )
    top_edges = top_k(bidirectional, ["node"], "incoming, distance, other", 2 * degree)
    new_links = expr("collect_set(if(tried, NULL, other)) AS fresh")
    return top_edges.groupBy("node").agg(collect_set("other").alias("links"), new_links)


def _find_two_hop_candidates(
    links: DataFrame, points: DataFrame, blocks: int, degree: int
) -> DataFrame:
    """Return ``(node, other, distance)`` for close pairs that share a neighbour via a new link.

    Each vector is shuffled once per block that needs it, rather than once per pair.
    """

    def build_neighbourhoods() -> DataFrame:
        members = "array_union(fresh, array_append(links, node)) AS members"
        updated = links.where("size(fresh) > 0")
        return updated.selectExpr(
            f"node % {blocks} AS block", members, "size(fresh) AS newcomers"
        )

    def join_block(neighbourhoods: pa.Table, vectors: pa.Table) -> pa.Table:
        members = neighbourhoods["members"]
        new_counts = neighbourhoods["newcomers"]
        return _local_join(
            members.combine_chunks(), new_counts.to_numpy(), vectors, degree
        )

    block_nodes = (
        build_neighbourhoods()
        .selectExpr("block", "explode(members) AS node")
        .distinct()
    )
    block_vectors = block_nodes.join(points.select("node", "embedding"), "node")
    cogrouped = (
        build_neighbourhoods().groupBy("block").cogroup(block_vectors.groupBy("block"))
    )
    return cogrouped.applyInArrow(join_block, "node long, other long, distance double")


def _local_join(
    neighbourhoods: pa.ListArray, new_counts: np.ndarray, vectors: pa.Table, degree: int
) -> pa.Table:
    """Find the closest pairs within each neighbourhood (the NN-descent local join).

    Each neighbourhood lists its ``new_counts`` new members first. Pairs of old members have
    already been compared and are skipped.
    """
    nodes, matrix = _to_sorted_node_arrays(vectors)
    sizes = neighbourhoods.value_lengths().to_numpy()
    slots = np.arange(sizes.max())
    is_valid = slots < sizes[:, None]
    members = np.searchsorted(nodes, neighbourhoods.flatten().to_numpy())
    members = members[run_offsets(sizes)[:, None] + slots * is_valid]
    step = max(1, _STEP_VALUES // (len(slots) * matrix.shape[1]))
    pairs = []
    for start in range(0, len(members), step):
        chunk = members[start : start + step]
        chunk_mask = is_valid[start : start + step]
        # Centre on one member so the dot products stay accurate in a tight cluster.
        centred = matrix[chunk].astype(np.float64) - matrix[chunk[:, :1]]
        gram = centred @ centred.transpose(0, 2, 1).copy()
        sq_norms = np.where(chunk_mask, gram[:, slots, slots], np.inf)
        sq_dists = sq_norms[:, :, None] + sq_norms[:, None, :] - 2 * gram
        sq_dists[:, slots, slots] = np.inf
        is_old = slots >= new_counts[start : start + step, None]
        sq_dists[is_old[:, :, None] & is_old[:, None, :]] = np.inf
        for _ in range(_LOCAL_JOIN_FACTOR):
            nearest = sq_dists.argmin(axis=2)[..., None]
            min_sq_dists = np.take_along_axis(sq_dists, nearest, axis=2)[..., 0]
            np.put_along_axis(sq_dists, nearest, np.inf, axis=2)
            targets = np.take_along_axis(chunk, nearest[..., 0], axis=1)
            has_match = min_sq_dists < np.inf
            pairs.append(
                (chunk[has_match], targets[has_match], min_sq_dists[has_match])
            )
    sources, targets, sq_dists = map(np.concatenate, zip(*pairs))
    unique_idx = np.unique(sources << 32 | targets, return_index=True)[1]
    top_idx = unique_idx[
        _top_k_indices(sources[unique_idx], sq_dists[unique_idx], degree)
    ]
    columns = [
        nodes[sources[top_idx]],
        nodes[targets[top_idx]],
        np.sqrt(sq_dists[top_idx].clip(min=0)),
    ]
    return pa.table(columns, ["node", "other", "distance"])


def _score_requested_nodes(requests: pa.Table, block: pa.Table, beam: int) -> pa.Table:
    """Return the ``beam`` smallest distances from each query to its requested nodes."""
    if not len(requests):
        return _DISTANCE_SCHEMA.empty_table()
    (nodes, matrix), query_matrix = _to_sorted_node_arrays(block), _to_embedding_matrix(
        requests
    )
    requested_nodes = requests["nodes"].combine_chunks()
    query_idx = requested_nodes.value_parent_indices().to_numpy()
    node_idx = np.searchsorted(nodes, requested_nodes.flatten().to_numpy())
    distances = np.empty(len(node_idx))
    step = max(1, _STEP_VALUES // matrix.shape[1])
    for start in range(0, len(node_idx), step):
        chunk = slice(start, start + step)
        distances[chunk] = _euclidean_distances(
            matrix[node_idx[chunk]], query_matrix[query_idx[chunk]]
        )
    top_idx = _top_k_indices(query_idx, distances, beam)
    queries = requests["query"].take(query_idx[top_idx])
    return pa.table(
        {
            "query": queries,
            "node": nodes[node_idx[top_idx]],
            "distance": distances[top_idx],
        }
    )


def _score_all_nodes(requests: pa.Table, block: pa.Table, count: int) -> pa.Table:
    """Return the ``count`` smallest distances from each query to the nodes in a block."""
    if not len(requests) or not len(block):
        return _DISTANCE_SCHEMA.empty_table()
    nodes = block["node"].to_numpy()
    matrix = _to_embedding_matrix(block).astype(np.float64)
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    kth = min(count, len(nodes)) - 1
    tolerance = 4 * (matrix.shape[1] + 2) * np.finfo(np.float64).eps
    step = max(1, _STEP_VALUES // len(nodes))
    results = []
    for start in range(0, len(requests), step):
        chunk = requests.slice(start, step)
        query_matrix = _to_embedding_matrix(chunk).astype(np.float64)
        # Dot products are fast but inexact, so only use them to prune nodes that are provably too far.
        sq_norm_sums = np.square(query_matrix).sum(axis=1)[:, None] + sq_norms
        sq_dists = sq_norm_sums - 2 * query_matrix @ matrix.T
        error_bounds = tolerance * sq_norm_sums
        thresholds = np.partition(sq_dists + error_bounds, kth, axis=1)[:, [kth]]
        is_candidate = ~(sq_dists - error_bounds > thresholds)
        query_idx, node_idx = np.nonzero(is_candidate)
        distances = np.concatenate(
            [
                _euclidean_distances(matrix[mask], query)
                for mask, query in zip(is_candidate, query_matrix)
            ]
        )
        top_idx = _top_k_indices(query_idx, distances, count)
        queries = chunk["query"].to_numpy()[query_idx[top_idx]]
        results.append((queries, nodes[node_idx[top_idx]], distances[top_idx]))
    return pa.table([*map(np.concatenate, zip(*results))], schema=_DISTANCE_SCHEMA)


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left.astype(np.float64) - right).sum(axis=1))


def _top_k_indices(group_ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest values in each group, including ties."""
    order = np.lexsort((values, group_ids))
    starts = run_starts(group_ids[order])
    sizes = np.diff(starts, append=len(order))
    thresholds = values[order[starts + np.minimum(sizes, count) - 1]]
    return order[values[order] <= np.repeat(thresholds, sizes)]


def _to_sorted_node_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_vectors = vectors.sort_by("node")
    return sorted_vectors["node"].to_numpy(), _to_embedding_matrix(sorted_vectors)


def _to_embedding_matrix(vectors: pa.Table) -> np.ndarray:
    return (
        vectors["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )

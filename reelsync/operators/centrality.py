"""PageRank of films and persons in the undirected credit graph.

A node's *share* is its score divided by its degree, i.e. its contribution to each neighbour.
Person shares follow directly from film shares, which leaves a symmetric positive definite system
in the film shares alone. The conjugate gradient method solves it in about nine iterations over the
edges: each cuts the error to under a third, whereas a power iteration step leaves up to 72%.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reelsync.catalog import FILMS_TABLE, PERSONS, INDEXED_ROLES, Catalog
from reelsync.operators.credit_graph import CreditGraph
from reelsync.operators.skew import HotKeys, estimated_bytes, fits_broadcast
from reelsync.workspace import materialize, materialize_with_metrics

DAMPING = 0.85
BASE_SCORE = 0.15

# About four million edges.
_STORED_BYTES_PER_TASK = 32 * 2**20


class _PartitionedEdges:
    """Context manager that caches edges partitioned by endpoint, so iterations only move shares."""

    def __init__(self, graph: CreditGraph):
        self.rows, self._placed = graph.edges, {}
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            parallelism, estimated_bytes(self.rows) // _STORED_BYTES_PER_TASK
        )
        for endpoint, nodes in (("film", graph.films), ("person", graph.persons)):
            # The materialised node table has a known size, an upper bound on that of the shares.
            if not fits_broadcast(nodes):
                hot_keys = HotKeys.of(self.rows, endpoint)
                salted, _, salt_columns = hot_keys.split(self.rows, self.rows, "_salt")
                partitioned = salted.repartition(self._tasks, endpoint, *salt_columns)
                sorted_edges = partitioned.sortWithinPartitions(endpoint, *salt_columns)
                self._placed[endpoint] = hot_keys, sorted_edges.persist(
                    StorageLevel.MEMORY_AND_DISK
                )

    def __enter__(self) -> _PartitionedEdges:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for _, cached_edges in self._placed.values():
            cached_edges.unpersist()

    def carrying(self, shares: DataFrame, endpoint: str) -> DataFrame:
        """Join each edge with the share of the given endpoint."""
        if endpoint not in self._placed:
            return self.rows.join(broadcast(shares), endpoint)
        hot_keys, cached_edges = self._placed[endpoint]
        _, replicated, salt_columns = hot_keys.split(self.rows, shares, "_salt")
        return cached_edges.join(
            replicated.repartition(self._tasks, endpoint, *salt_columns),
            [endpoint, *salt_columns],
        )


def page_rank(catalog: Catalog, tolerance: float = 0.001) -> DataFrame:
    """Return ``(source, id, degree, score)`` for each film and person, to a relative tolerance."""
    graph = CreditGraph.of(catalog.in_roles(*INDEXED_ROLES))
    with _PartitionedEdges(graph) as edges:
        shares = _solve_film_shares(edges, tolerance)
        person_scores = materialize(_compute_person_scores(edges, shares, BASE_SCORE))

    def join_scores(table: str, nodes: DataFrame, scores: DataFrame) -> DataFrame:
        return nodes.join(
            scores.toDF("node", "degree", "score"), "node", "left"
        ).selectExpr(
            f"'{table}' AS source",
            "id",
            "coalesce(degree, 0) AS degree",
            f"coalesce(score, {BASE_SCORE}d) AS score",
        )

    films = join_scores(
        FILMS_TABLE, graph.films, shares.selectExpr("film", "degree", "share * degree")
    )
    persons = join_scores(PERSONS.table, graph.persons, person_scores)
    return films.unionByName(persons)


def _solve_film_shares(edges: _PartitionedEdges, tolerance: float) -> DataFrame:
    """Run degree-preconditioned conjugate gradient, materialising one table per iteration."""
    degrees = edges.rows.groupBy("film").agg(expr("count(*) AS degree"))
    initial_shares = degrees.selectExpr("*", "1 / degree AS share")
    films = materialize(
        _propagate_round_trip(edges, initial_shares, BASE_SCORE)
        .join(initial_shares, "film")
        .selectExpr(
            *initial_shares.columns,
            f"{BASE_SCORE}d + echo - degree * share AS residual",
        )
        .selectExpr("*", "residual / degree AS direction")
    )
    while not _has_converged(films, tolerance):
        propagated = _propagate_round_trip(
            edges, films.selectExpr("film", "direction AS share"), base=0
        )
        state, metrics = materialize_with_metrics(
            propagated.join(films, "film").selectExpr(
                *films.columns, "degree * direction - echo AS effect"
            ),
            expr("sum(residual * residual / degree) AS error"),
            expr("sum(direction * effect) AS curvature"),
            expr("sum(residual * effect / degree) AS overlap"),
            expr("sum(effect * effect / degree) AS reach"),
        )
        alpha = metrics["error"] / metrics["curvature"]
        beta = (
            1
            - alpha
            * (2 * metrics["overlap"] - alpha * metrics["reach"])
            / metrics["error"]
        )
        residual_expr = f"residual - {alpha}d * effect"
        films = state.selectExpr(
            "film",
            "degree",
            f"share + {alpha}d * direction AS share",
            f"{residual_expr} AS residual",
            f"({residual_expr}) / degree + {beta}d * direction AS direction",
        )
    return films


def _has_converged(films: DataFrame, tolerance: float) -> bool:
    """Check whether the residuals guarantee that all shares, and so scores, are within tolerance.

    A round trip averages the shares and applies damping twice, so the error of any share is
    bounded by the maximum residual per edge divided by ``1 - DAMPING**2``.
    """
    max_residual, min_share = films.selectExpr(
        "max(abs(residual) / degree)", "min(share)"
    ).first()
    if max_residual is None:
        return True
    error_bound = max_residual / (1 - DAMPING**2)
    return error_bound <= tolerance * (min_share - error_bound)


def _propagate_round_trip(
    edges: _PartitionedEdges, shares: DataFrame, base: float
) -> DataFrame:
    """Propagate film ``shares`` to persons and back, returning each film's damped sum as ``echo``."""
    person_shares = _compute_person_scores(edges, shares, base).selectExpr(
        "person", "score / degree AS share"
    )
    contributions = edges.carrying(person_shares, "person")
    return contributions.groupBy("film").agg(expr(f"{DAMPING}d * sum(share) AS echo"))


def _compute_person_scores(
    edges: _PartitionedEdges, shares: DataFrame, base: float
) -> DataFrame:
    """Compute each person's ``degree`` and ``score`` from the ``share`` of every film."""
    contributions = edges.carrying(shares.select("film", "share"), "film")
    return contributions.groupBy("person").agg(
        expr("count(*) AS degree"), expr(f"{base}d + {DAMPING}d * sum(share) AS score")
    )

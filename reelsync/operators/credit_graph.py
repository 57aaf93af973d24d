"""The credits as a bipartite graph with integer node ids, for iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelsync.catalog import Catalog
from reelsync.functions.ids import packed
from reelsync.operators.skew import skew_join
from reelsync.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class CreditGraph:
    """Materialised ``(id, node)`` tables of all films and persons, and ``(film, person)`` edges.

    A node id is a fifth the size of the original id. Film and person node ids never collide.
    """

    films: DataFrame
    persons: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, catalog: Catalog) -> CreditGraph:
        """Build the graph with one edge per existing film and person linked by a credit."""

        def assign_node_ids(df: DataFrame, parity: int) -> DataFrame:
            node_expr = f"2 * monotonically_increasing_id() + {parity} AS node"
            return materialize(df.selectExpr("id", node_expr))

        films, persons = run_concurrently(
            catalog.films.sparkSession,
            lambda: assign_node_ids(catalog.films, 0),
            lambda: assign_node_ids(catalog.persons, 1),
        )
        credits = links = catalog.packed.credits
        for nodes, join_key, endpoint in (
            (persons, "person_id", "person"),
            (films, "film_work_id", "film"),
        ):
            node_ids = packed(nodes, "id").toDF(join_key, endpoint)
            credits = skew_join(credits, node_ids, join_key, keys_from=links).drop(
                join_key
            )
        return cls(
            films, persons, materialize(credits.select("film", "person").distinct())
        )

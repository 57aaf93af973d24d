"""Credit-based clustering of films that share people and of duplicate person records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import PERSONS, Catalog
from reelsync.functions.ids import unpack_ids
from reelsync.functions.tokens import name_key
from reelsync.operators.components import connected_components
from reelsync.operators.credit_graph import CreditGraph
from reelsync.operators.links import filter_to_existing_films
from reelsync.operators.sifting import filter_possible_matches
from reelsync.operators.skew import skew_join
from reelsync.workspace import materialize


def cluster_films(catalog: Catalog) -> DataFrame:
    """Assign each film to a component of films connected through shared persons, in any role.

    The graph is bipartite, so a person credited on n films adds n edges rather than n squared.
    """
    graph = CreditGraph.of(catalog)
    labels = connected_components(graph.edges.toDF("src", "dst"))
    nodes = labels.join(graph.films, "node", "left")
    components = nodes.groupBy("label").agg(
        expr("min(id) AS component"),
        expr("count(id) AS films"),
        expr("count_if(id IS NULL) AS persons"),
    )
    films = graph.films.join(labels, "node", "left")
    return skew_join(films, components, "label", "left").selectExpr(
        "id",
        "coalesce(component, id) AS component",
        "coalesce(films, 1) AS films",
        "coalesce(persons, 0) AS persons",
    )


def cluster_persons(catalog: Catalog) -> DataFrame:
    """Cluster persons with the same normalised name who are transitively linked by shared films."""
    catalog = catalog.packed
    name_keys = catalog.persons.selectExpr(
        "id AS person_id", f"{name_key('full_name')} AS name_key"
    )
    duplicate_names = (
        name_keys.groupBy("name_key").count().where("count > 1 AND name_key != ''")
    )
    candidates = skew_join(name_keys, duplicate_names, "name_key", "left_semi")
    candidates = materialize(
        candidates.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    credits = filter_possible_matches(catalog.credits, candidates, ["person_id"])
    credits = skew_join(credits, candidates, "person_id", keys_from=catalog.credits)

    # Few names occur twice on one film, so filter to those (film, name) blocks early.
    blocking_key = ["film_work_id", "name_key"]
    credit_nodes = materialize(credits.select(*blocking_key, "node"))
    node_ranges = credit_nodes.groupBy(*blocking_key).agg(
        expr("min(node) AS dst"), expr("max(node) AS last")
    )
    duplicate_blocks = materialize(node_ranges.where("dst < last").drop("last"))
    min_nodes = filter_to_existing_films(catalog, PERSONS, duplicate_blocks)
    # Link each candidate to the minimum node in its block instead of generating all pairs.
    matches = skew_join(
        filter_possible_matches(credit_nodes, duplicate_blocks, blocking_key),
        min_nodes,
        blocking_key,
        keys_from=credit_nodes,
    )
    edges = matches.selectExpr("node AS src", "dst").where("src != dst").distinct()

    labels = connected_components(materialize(edges))
    members = labels.join(filter_possible_matches(candidates, labels, ["node"]), "node")
    members = unpack_ids(members, "person_id")
    clusters = members.groupBy("label").agg(
        expr("min(person_id) AS cluster_id"), expr("count(*) AS members")
    )
    return skew_join(members, clusters, "label", keys_from=labels).selectExpr(
        "person_id AS id", "name_key", "cluster_id", "members"
    )

from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from reelsync.operators.components import connected_components
from reelsync.plans import graph
from tests.support.compare import assert_same_rows
from tests.support.data import TableFolder


def find_connected_components(edges):
    """Yield each connected component as a set of nodes, using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        yield component


def test_credit_components(spark, data):
    expected = {film.id: (film.id, film.id, 1, 0) for film in data.rows("film_work")}
    for component in find_connected_components(
        (("film", f), ("person", p)) for f, p, _ in data.sound_credits()
    ):
        films = [node for kind, node in component if kind == "film"]
        summary = (min(films), len(films), len(component) - len(films))
        expected |= {film: (film, *summary) for film in films}
    assert_same_rows(graph.credit_components(spark, data.path), expected.values())


def test_film_and_person_with_same_id_are_distinct_nodes(spark, tmp_path):
    data = TableFolder.create(
        tmp_path,
        film_work=[(node, None, None, None, None) for node in "ab"],
        person=[(node, None, None) for node in "ab"],
        person_film_work=[("a", "b", None), ("b", "a", None)],
    )
    expected = [("a", "a", 1, 1), ("b", "b", 1, 1)]
    assert_same_rows(graph.credit_components(spark, data.path), expected)


def test_connected_components_converges_on_long_chains_and_stars(spark):
    chain_df = spark.range(500).selectExpr("id AS src", "id + 1 AS dst")
    star_df = spark.range(1000, 1499).selectExpr("1499L AS src", "id AS dst")
    labelled_df = connected_components(chain_df.union(star_df))
    components = defaultdict(set)
    for node, label in labelled_df.collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(501)),
        set(range(1000, 1500)),
    ]


def test_duplicate_persons(spark, data):
    name_keys = {
        person.id: " ".join(
            regex.findall(r"[\p{L}\p{N}]+", (person.full_name or "").lower())
        )
        for person in data.rows("person")
    }
    expected = []
    for component in find_connected_components(
        (p, (f, name_keys[p])) for f, p, _ in data.sound_credits() if name_keys[p]
    ):
        persons = component & name_keys.keys()
        if len(persons) > 1:
            expected += [
                (person, name_keys[person], min(persons), len(persons))
                for person in persons
            ]
    assert expected
    assert_same_rows(graph.duplicate_persons(spark, data.path), expected)


def test_centrality_matches_reference_pagerank_within_tolerance(spark, data):
    nodes = [
        (table, row.id) for table in ("film_work", "person") for row in data.rows(table)
    ]
    node_index = {node: n for n, node in enumerate(nodes)}
    pairs = {(f, p) for f, p, _ in data.sound_credits("actor", "writer", "director")}
    edges = np.array(
        [(node_index["film_work", f], node_index["person", p]) for f, p in pairs]
    )
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    degree = np.bincount(source, minlength=len(nodes))
    score = np.ones(len(nodes))
    for _ in range(200):
        score = 0.15 + 0.85 * np.bincount(
            target, score[source] / degree[source], len(nodes)
        )

    actual = graph.film_centrality(spark, data.path).collect()
    assert Counter((row.source, row.id) for row in actual) == Counter(nodes)
    for row in actual:
        node = node_index[row.source, row.id]
        assert (row.degree, row.score) == (
            degree[node],
            pytest.approx(score[node], rel=0.001),
        )

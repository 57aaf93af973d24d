"""Tests for shuffle volume and disk usage when tables are too large to broadcast."""

import random
from time import sleep
from uuid import UUID

import pytest

from reelsync.functions.ids import pack, unpack
from reelsync.learning.genres import GenreModel
from reelsync.learning.ratings import extract_film_features
from reelsync.mapping import MOVIES_MAPPING
from reelsync.operators import links, postings, sifting
from reelsync.operators.centrality import page_rank
from reelsync.operators.clusters import cluster_persons
from reelsync.operators.documents import build_documents
from reelsync.plans.indexing import build_search_index
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sources import tables
from reelsync.workspace import materialize
from tests.support.compare import assert_same_rows
from tests.support.data import TableFolder, at, evaluate_expression, create_df
from tests.support.metrics import measured

pytestmark = pytest.mark.usefixtures("as_if_large")

FILMS, PERSONS, CREDITS = 200, 300, 20_000


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """A synthetic catalog dominated by credit rows. The first and last person share a name."""
    rng = random.Random(0)
    ids = [str(UUID(int=rng.getrandbits(128))) for _ in range(FILMS + PERSONS)]
    films, persons = ids[:FILMS], ids[FILMS:]
    return TableFolder.create(
        tmp_path_factory.mktemp("crowded"),
        film_work=[(film, "Title", "Some words", 5.0, None) for film in films],
        person=[
            (person, f"Name {n % (PERSONS - 1)}", None)
            for n, person in enumerate(persons)
        ],
        person_film_work=rng.sample(
            [(f, p, "actor") for f in films for p in persons], CREDITS
        ),
    )


@pytest.fixture
def catalog(spark, crowded):
    return tables.read_catalog(spark, crowded.path)


def test_id_packing_round_trips_and_compacts_uuids(spark):
    uuid = str(UUID(bytes=b"sixteen letters!"))
    ids = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        "sixteen letters!",
        "sixteen letters!\0",
        "ж" * 8,
        "",
    ]
    ids += ["fifteen letters", "fifteen letters\0", None]
    packed = evaluate_expression(spark, pack("text"), ids)
    assert len(packed[uuid]) == 16 and len(set(packed.values())) == len(ids)
    assert evaluate_expression(spark, unpack(pack("text")), ids) == dict(zip(ids, ids))


def test_declared_postings_from_materialized_documents_minimize_shuffle(
    spark, crowded, catalog
):
    documents = materialize(build_documents(catalog))
    actual = postings.build_declared_postings(
        catalog, crowded.stop_words, MOVIES_MAPPING, documents
    )
    with measured(spark) as metrics:
        assert actual.toArrow()["field"].to_pylist().count("actors.id") == CREDITS
    assert metrics["shuffled"] <= FILMS


@pytest.fixture
def table(spark, work_dir):
    table = KeyedTable(
        spark, work_dir, "id bigint, a string, b string, c string", ["id"]
    )
    table.load(
        spark.range(50_000).selectExpr(
            "id", *(f"md5('{c}' || id) AS {c}" for c in "abc")
        )
    )
    return table


def test_multi_key_lookup_avoids_full_table_shuffle(spark, table):
    with measured(spark) as metrics:
        actual = table.read(spark.range(0, 50_000, 100)).collect()
    assert sorted(row.id for row in actual) == [*range(0, 50_000, 100)]
    assert metrics["shuffled"] < 2000


@pytest.mark.parametrize(("words", "most_shuffled"), [(2**20, 5000), (32, 50_000)])
def test_read_avoids_shuffling_unchanged_rows(
    spark, table, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(sifting, "_MOST_WORDS", words)
    updates = spark.range(500).selectExpr("id", *(f"'new' AS {c}" for c in "abc"))
    table.upsert(updates, deleted=spark.range(49_990, 50_000))
    with measured(spark) as metrics:
        actual = table.read().toArrow()
    assert sorted(actual["id"].to_pylist()) == [*range(49_990)]
    assert actual["a"].to_pylist().count("new") == 500
    assert metrics["shuffled"] < most_shuffled


def test_film_id_is_not_repeated_per_feature(catalog):
    feature_rows = extract_film_features(catalog).collect()
    assert len(feature_rows) == 2 * FILMS
    assert sum(len(row.features) for row in feature_rows) == CREDITS + 3 * FILMS


def test_full_index_build_shuffles_credits_only_to_build_documents(spark, crowded):
    with measured(spark) as metrics:
        summary = {
            row.field: row[2:]
            for row in build_search_index(spark, crowded.path).collect()
        }
    assert summary["actors.id"] == (FILMS, PERSONS, CREDITS, CREDITS)
    assert metrics["shuffled"] < 3 * CREDITS


@pytest.fixture
def always_sifting(monkeypatch):
    monkeypatch.setattr(sifting, "_LEAST_SIFTED_BYTES", 0)


def test_person_fan_out_avoids_shuffling_unrelated_credits(
    spark, crowded, catalog, always_sifting
):
    person_id = crowded.rows("person")[0].id
    affected_films = links.fan_out(
        catalog, create_df(spark, source=["person"], id=[person_id])
    )
    expected = [
        (film,)
        for film, person, _ in crowded.rows("person_film_work")
        if person == person_id
    ]
    with measured(spark) as metrics:
        assert_same_rows(affected_films.select("film_work_id"), expected)
    assert metrics["shuffled"] < CREDITS / 10


def test_genre_suggestion_does_not_shuffle_film_id_per_word(spark):
    rng = random.Random(0)
    ids = [rng.randbytes(1000).hex() for _ in range(200)]
    words = [f"w{n}" for n in range(100)]
    films = create_df(spark, id=ids, words=[words] * 200, label=["drama"] * 200)
    model = GenreModel.train(films)
    with measured(spark) as metrics:
        assert [row.genre_id for row in model.suggest(films).collect()] == [
            "drama"
        ] * 200
    assert metrics["shuffled_bytes"] < 5 * sum(map(len, ids))


def test_page_rank_does_not_shuffle_edges_every_iteration(spark, catalog):
    with measured(spark) as metrics:
        assert sum(row.degree for row in page_rank(catalog).collect()) == 2 * CREDITS
    assert metrics["shuffled"] < 8 * CREDITS


def test_filtering_by_film_shuffles_only_matching_credits(
    spark, crowded, catalog, always_sifting
):
    films = [film.id for film in crowded.rows("film_work")[:3]]
    credits = links.filter_catalog_by_keys(
        catalog, create_df(spark, film_work_id=films)
    ).credits
    with measured(spark) as metrics:
        assert_same_rows(
            credits, [c for c in crowded.rows("person_film_work") if c[0] in films]
        )
    assert metrics["shuffled"] < CREDITS / 10


def test_clustering_shuffles_only_credits_of_duplicate_names(
    spark, crowded, catalog, always_sifting
):
    first, *_, last = (person.id for person in crowded.rows("person"))
    with measured(spark) as metrics:
        actual = cluster_persons(catalog).collect()
    assert_same_rows(
        actual, [(person, "name 0", min(first, last), 2) for person in (first, last)]
    )
    assert metrics["shuffled"] < CREDITS / 4

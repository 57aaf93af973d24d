import re
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from reelsync.llm import near_duplicates
from reelsync.llm.collisions import Sketches
from reelsync.llm.jobs import near_duplicate_groups
from reelsync.llm.linking import find_similarity_components
from reelsync.llm.near_duplicates import (
    MinHashJoin,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from reelsync.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    extra_columns_preserved,
    generate_text,
    read_sample_rows,
)
from tests.support.metrics import measured

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_clusters(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    component = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        passes_size_filter = 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        if passes_size_filter and 5 * len(a & b) >= 4 * len(a | b):
            low, high = sorted((component[id_a], component[id_b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (n, len(shingles[n]), component[n], component[n] == n) for n in shingles
    )


def classes(spark, texts, join):
    clusters_df = find_near_duplicate_clusters(documents(spark, texts.items()), join)
    return sorted(clusters_df.select(*COLUMNS).collect())


def test_sample_matches_brute_force(spark, sample):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample, "documents")
    }
    actual = near_duplicate_groups(spark, sample.path).collect()
    assert sorted(actual) == brute_force_clusters(texts, 2)


@pytest.mark.parametrize("width", [2, 5])
def test_large_clusters_with_outliers_match_brute_force(spark, as_if_large, width):
    base = generate_text("base", 120)
    chain = [generate_text("chain", 120)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    variants = [apply_random_edits(base, n, n % (30 // width)) for n in range(150)]
    edited_variants = [
        apply_random_edits(text, "offshoot", 1) for text in variants[::7]
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 60)} {generate_text(n, n)}" for n in range(1, 50)
    ]
    texts = [*chain, *variants, *edited_variants, *shared_passage_texts]
    texts = {n * 37 % 1009: text for n, text in enumerate(texts)}
    expected = brute_force_clusters(texts, width)
    cluster_sizes = Counter(component for _, _, component, _ in expected)
    assert max(cluster_sizes.values()) > 60 and {1, 2} <= set(cluster_sizes.values())
    assert classes(spark, texts, MinHashJoin(width, chunk_sets=16)) == expected


def test_tokenization_and_threshold_edge_cases(spark):
    texts = [
        "a b c d e",
        "A\tb\x0bc\r\nd  e f",
        "a b c d",
        "é x",
        "É x",
        "é x",
        "y",
        " Y ",
        "y y",
    ]
    texts = dict(enumerate(texts))
    actual = classes(spark, texts, MinHashJoin(shingle_words=2))
    assert actual == brute_force_clusters(texts, 2)
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 5, 6, 6, 8]


def test_comparison_count_is_linear_in_cluster_size(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def build_comparator(payloads):
        def are_similar(left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return Sketches(payloads, 1), are_similar

    members = spark.range(30_000).selectExpr(
        "0L AS group", "id AS node", "0.004D AS load"
    )
    payloads = members.selectExpr("node", "binary('same') AS payload")
    labels = find_similarity_components(
        materialize(members), payloads, build_comparator, materialize
    )
    assert [count for _, count in labels.groupBy("label").count().collect()] == [30_000]
    assert comparisons.value < 2 * 30_000


def test_shuffle_size_scales_linearly_for_templated_pages(spark):
    def count_shuffled_rows(n_pages):
        unique_words = ([f"{n}.{word}" for word in range(20)] for n in range(n_pages))
        texts = dict(
            enumerate(
                " ".join([generate_text("template", 100), *words])
                for words in unique_words
            )
        )
        texts[n_pages] = f"{texts[7]} again"
        with measured(spark) as metrics:
            actual = classes(spark, texts, MinHashJoin(2, chunk_shingles=2000))
        assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
            (n_pages, 7)
        ]
        return metrics["shuffled"]

    assert count_shuffled_rows(4000) < 4.4 * count_shuffled_rows(1000)


def test_boilerplate_pages_need_few_exact_comparisons(spark):
    choices = np.random.default_rng(0).integers(2, size=(600, 24))
    choices[1] = choices[0] ^ (np.arange(24) == 5)
    page_words = (
        [f"{slot}.{choice}.{n}" for slot, choice in enumerate(row) for n in range(4)]
        for row in choices
    )
    texts = pa.array(
        " ".join([generate_text("header", 20), *words]) for words in page_words
    )
    join = MinHashJoin(2)
    comparisons = spark.sparkContext.accumulator(0)
    build_link_comparator = near_duplicates._build_link_comparator

    def build_comparator(payloads):
        sketches, compare_exact = build_link_comparator(join, payloads)

        def count_and_compare(left, right):
            comparisons.add(len(left))
            return compare_exact(left, right)

        return sketches, count_and_compare

    sketches = near_duplicates._compute_signatures(texts, join)["sketch"]
    payload = pa.StructArray.from_arrays([texts, sketches], ["text", "sketch"])
    payloads = spark.createDataFrame(pa.table({"node": range(600), "payload": payload}))
    members = materialize(payloads.selectExpr("0L AS group", "node", "0.004D AS load"))
    labels = find_similarity_components(
        members, payloads, build_comparator, materialize
    )
    clusters_df = labels.selectExpr(
        "node", "min(node) OVER (PARTITION BY label) AS first"
    )
    reference = brute_force_clusters(dict(enumerate(texts.to_pylist())), 2)
    expected = [
        (doc_id, component) for doc_id, _, component, kept in reference if not kept
    ]
    assert expected and sorted(clusters_df.where("node != first").collect()) == expected
    assert comparisons.value < 0.02 * comb(600, 2)


@pytest.mark.parametrize(
    ("letters", "threshold"), [(2, 24), (4, 14), (99, 3), (1, 32), (256, 1)]
)
def test_merged_returns_exactly_the_pairs_meeting_collision_threshold(
    letters, threshold
):
    rng = np.random.default_rng(letters)
    values = rng.integers(letters, size=(1200, 32), dtype=np.uint8)
    tiles = rng.zipf(1.5, 1200)
    cohorts = rng.zipf(2, 1200)
    meets_threshold = (values[:, None] == values).sum(axis=2) >= threshold
    expected = np.argwhere(
        meets_threshold & (tiles[:, None] == tiles) & (cohorts[:, None] < cohorts)
    )
    pair_batches = Sketches(pa.array(map(bytes, values)), threshold).merged(
        tiles, cohorts
    )
    actual = [
        pair for pairs in pair_batches for pair in np.column_stack(pairs).tolist()
    ]
    assert actual and sorted(actual) == expected.tolist()


def test_rows_sharing_only_long_posting_lists_yield_few_candidates(monkeypatch):
    values = np.random.default_rng(0).integers(256, size=(500, 128), dtype=np.uint8)
    candidates = []
    values[:, :70] = 0
    monkeypatch.setattr(
        Sketches, "colliding", lambda _, *pairs: candidates.extend(pairs[0]) or pairs
    )
    list(
        Sketches(pa.array(map(bytes, values)), 82).merged(
            np.zeros(500, int), np.arange(500)
        )
    )
    assert len(candidates) < 0.001 * comb(500, 2)


def test_edge_case_rows(odd_docs):
    rows = find_near_duplicate_clusters(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert Counter(
        (row.doc_id, row.component_id) for row in rows if not row.kept
    ) == Counter([(7, 6), (None, 6)])
    assert {row.doc_id for row in rows if not row.n_shingles} == {1, 2, 3, None}

    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert Counter(tuple(row[:4]) for row in deduplicated) == Counter(
        set(EDGE_CASE_ROWS) - set(EDGE_CASE_ROWS[8:10])
    )
    assert extra_columns_preserved(deduplicated)


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []

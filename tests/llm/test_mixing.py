import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, expr

from reelsync.llm.mixing import (
    MixRecipe,
    compute_leaf_budgets,
    mix_sources,
    get_mixed_documents,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, extra_columns_preserved
from tests.support.plans import get_physical_plan

DOMAINS = {"big": "web", "small": "web", "novels": "books"}
WEIGHTS = {("web",): 3, ("books",): 1, ("web", "en"): 2, ("web", "de"): 1}
AVAILABLE_TOKENS = {
    ("en", "big"): 3000,
    ("en", "small"): 100,
    ("de", "big"): 1000,
    ("en", "novels"): 5000,
}


@pytest.fixture(scope="module")
def docs(spark):
    leaves = [
        leaf for leaf, tokens in AVAILABLE_TOKENS.items() for _ in range(tokens // 10)
    ]
    return documents(spark, [(n, "word " * 10, *leaf) for n, leaf in enumerate(leaves)])


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        pytest.param(400, [100, 100, 100, 100], id="nothing is short"),
        pytest.param(2000, [900, 100, 500, 500], id="a sibling source makes up"),
        pytest.param(4800, [2500, 100, 1000, 1200], id="a sibling language makes up"),
        pytest.param(8000, [3000, 100, 1000, 3900], id="the other domain makes up"),
        pytest.param(99999, [3000, 100, 1000, 5000], id="everything is short"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(docs, tokens, expected):
    budgets = compute_leaf_budgets(
        docs, MixRecipe(WEIGHTS, DOMAINS, tokens=tokens, max_epochs=1)
    )
    assert {(b.lang, b.source): b.budget for b in budgets.collect()} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def reference_budgets(available_tokens, recipe, budget, path=()):
    """Allocate a budget by weight in exact fractions, redistributing until no child exceeds its capacity."""
    if path in available_tokens:
        return {path: budget}
    capacity, allocated = Counter(), {}
    for leaf, tokens in available_tokens.items():
        if leaf[: len(path)] == path:
            capacity[leaf[: len(path) + 1]] += tokens * recipe.max_epochs
    while pending := capacity.keys() - allocated.keys():
        tokens_per_weight = Fraction(
            budget - sum(allocated.values()), sum(map(recipe.weights.get, pending))
        )
        shares = {child: tokens_per_weight * recipe.weights[child] for child in pending}
        allocated |= {
            child: capacity[child]
            for child in pending
            if shares[child] > capacity[child]
        } or shares
    subtree_budgets = (
        reference_budgets(available_tokens, recipe, share, child)
        for child, share in allocated.items()
    )
    return {leaf: share for shares in subtree_budgets for leaf, share in shares.items()}


@pytest.mark.parametrize("share", [0.6, 1.5])
def test_random_tree_budgets_match_reference(spark, share):
    rng = random.Random(share)
    domains = {f"s{n}": f"d{n % 4}" for n in range(14)}
    leaves = [
        (domains[source], lang, source)
        for source in domains
        for lang in rng.sample("abc", 2)
    ]
    available_tokens = {
        leaf: rng.choice([30, 400, 5000]) + rng.randrange(99) for leaf in leaves
    }
    weights = {
        leaf[:depth]: rng.randint(1, 9) for leaf in leaves for depth in (1, 2, 3)
    }
    recipe = MixRecipe(
        weights, domains, tokens=int(share * sum(available_tokens.values()))
    )
    docs = documents(
        spark,
        [
            (n, "w " * available_tokens[leaf], *leaf[1:])
            for n, leaf in enumerate(leaves)
        ],
    )
    budgets = {
        (b.domain, b.lang, b.source): b.budget
        for b in compute_leaf_budgets(docs, recipe).collect()
    }
    expected = reference_budgets(available_tokens, recipe, recipe.tokens)
    # Each of the three levels adds less than one token of rounding error.
    assert all(abs(budgets[leaf] - expected[leaf]) < 3 for leaf in leaves)
    assert sum(budgets.values()) == recipe.tokens
    assert (
        0
        < sum(budgets[leaf] == 2 * available_tokens[leaf] for leaf in leaves)
        < len(leaves)
    )


def test_budgets_sum_to_total_and_exclude_zero_weights(docs):
    recipe = MixRecipe(WEIGHTS | {("web", "de"): 0}, DOMAINS, tokens=1001)
    budgets = compute_leaf_budgets(docs, recipe).collect()
    assert sum(leaf.budget for leaf in budgets) == 1001
    assert {leaf.lang for leaf in budgets} == {"en"}


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark, as_if_large):
    rows = [
        (n, "w " * (1 + n % 17), "en", "big" if n % 9 else "small") for n in range(3000)
    ]
    docs = documents(spark, rows)
    recipe = MixRecipe(tokens=15_000, max_epochs=3, seed=5)
    epoch_hashes = [
        expr(f"xxhash64(5L, {epoch}L, xxhash64(doc_id, text))") for epoch in range(3)
    ]
    candidates_by_source = defaultdict(list)
    for row in docs.withColumn("draws", array(*epoch_hashes)).collect():
        n_tokens = len(row.text.split())
        candidates_by_source[row.source] += [
            (*sort_key, row.doc_id, n_tokens) for sort_key in enumerate(row.draws)
        ]

    expected = []
    for candidates in candidates_by_source.values():
        remaining_budget = 7500
        for epoch, _, doc_id, n_tokens in sorted(candidates):
            expected += [(doc_id, epoch)] * (remaining_budget > 0)
            remaining_budget -= n_tokens
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert sorted(
        mix_sources(docs, recipe).select("doc_id", "epoch").collect()
    ) == sorted(expected)


def test_edge_case_rows(odd_docs):
    mixed_df = mix_sources(odd_docs, MixRecipe(corpus_share=2))
    rows = mixed_df.collect()
    rows_with_tokens = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert Counter(tuple(row[:4]) for row in rows) == Counter(rows_with_tokens * 2)
    assert {(row.domain, row.epoch) for row in rows} == {("unknown", 0), ("unknown", 1)}
    assert extra_columns_preserved(rows, "domain", "n_tokens", "epoch")
    assert "Python" not in get_physical_plan(mixed_df)


def test_empty_table(no_docs):
    mixed_df = get_mixed_documents(no_docs, MixRecipe())
    assert mixed_df.columns == no_docs.columns and mixed_df.collect() == []

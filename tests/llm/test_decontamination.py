from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.decontamination import (
    DEFAULT_FILTER_BYTES,
    find_best_match,
    decontaminate,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.metrics import measured


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != text_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=80))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("filter_bytes", [DEFAULT_FILTER_BYTES, 8])
def test_leaks_match_brute_force(spark, filter_bytes):
    items = [" ".join(words(f"item {n}", 3 + 4 * n)) for n in range(10)]
    texts = []
    for n in range(200):
        passage = apply_random_edits(
            items[n % 10], seed=n, edits=n // 10 % (2 + n % 10)
        )
        texts.append(" ".join([*words(n, n % 7 * 3), passage, *words(-n, n % 5)]))
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (match := reference_best_match(item, text.split()))[0] <= len(item) // 5
    ]
    assert (
        100 < len(expected) < 200
        and max(distance for _, _, distance, _ in expected) > 5
    )

    docs_df = documents(spark, enumerate(texts))
    leaks_df = find_leaks(
        docs_df, benchmark(spark, [*enumerate(items)]), filter_bytes=filter_bytes
    )
    assert (
        sorted(leaks_df.select("doc_id", "item_id", "distance", "end_word").collect())
        == expected
    )


def test_large_benchmark_scans_corpus_once(spark, tmp_path):
    items = [
        (n, " ".join(f"{n:040d}x{position}" for position in range(100)))
        for n in range(1500)
    ]
    assert sum(len(text) for _, text in items) > 6_000_000
    contaminated_df = documents(
        spark, [(-n, apply_random_edits(items[n][1], n, 9)) for n in (1, 700, 1499)]
    )
    clean_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "concat('plain page ', id) AS text"
    )
    clean_df.union(contaminated_df.select("doc_id", "text")).write.parquet(
        f"{tmp_path}/docs"
    )
    with measured(spark) as metrics:
        leaks_df = find_leaks(
            spark.read.parquet(f"{tmp_path}/docs"), benchmark(spark, items)
        )
    assert sorted(leaks_df.select("item_id", "doc_id").collect()) == [
        (n, -n) for n in (1, 700, 1499)
    ]
    assert metrics["read"] < 2 * 200_000


@pytest.mark.parametrize("error_rate", [0, 0.2])
def test_shared_boilerplate_causes_no_false_positives(spark, as_if_large, error_rate):
    boilerplate = "which of the following statements is the most accurate"
    items = [(n, f"{boilerplate} {generate_text(f'item {n}', 16)}") for n in range(60)]
    suffixes = [items[n % 60][1] * (n % 2) for n in range(90)]
    texts = [
        f"{generate_text(n, 40)} {boilerplate} {generate_text(-n, 99)} {suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, items), error_rate
    )
    leaks = leaks_df.select("doc_id", "item_id", "distance", "end_word").collect()
    assert sorted(leaks) == [
        (n, n % 60, 0, len(texts[n].split())) for n in range(1, 90, 2)
    ]


def test_ignores_case_punctuation_and_whitespace(spark):
    docs_df = documents(
        spark, [(1, "So.\nWHICH  river — flows\tthrough KÖLN?!"), (2, "Which river?")]
    )
    clean_df = decontaminate(
        docs_df, benchmark(spark, [(1, "Which river flows through Köln")])
    )
    assert [row.doc_id for row in clean_df.collect()] == [2]


def test_unspaced_scripts_are_matched_by_character(spark):
    texts = [
        "请问中国的首都是哪一座城市呢",
        "Q:中国的首都是哪座城市?",
        "中国的城市很多",
    ]
    docs_df = documents(spark, enumerate([*texts, "She said yes to it"]))
    benchmark_df = benchmark(spark, [(1, "中国的首都是哪一座城市"), (2, "Yes.")])
    leaks = (
        find_leaks(docs_df, benchmark_df)
        .select("doc_id", "item_id", "distance")
        .collect()
    )
    assert sorted(leaks) == [(0, 1, 0), (1, 1, 1), (3, 2, 0)]
    assert sorted(
        row.doc_id for row in decontaminate(docs_df, benchmark_df).collect()
    ) == [2, 3]


def test_handles_edge_case_rows(spark, odd_docs):
    long_text = EDGE_CASE_ROWS[-2][1]
    chunk_boundary_text = long_text[2**20 - 100 : 2**20 + 100]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(2, 60)),
        *[(4, chunk_boundary_text)] * 2,
    ]
    actual = decontaminate(odd_docs, benchmark(spark, items)).collect()
    expected = [
        row for row in EDGE_CASE_ROWS if row[1] not in (long_text, generate_text(2, 60))
    ]
    assert Counter(tuple(row[:4]) for row in actual) == Counter(expected)
    assert extra_columns_preserved(actual)


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert find_leaks(no_docs, benchmark(spark, [(1, "an item")])).collect() == []
    assert decontaminate(odd_docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert decontaminate(odd_docs, benchmark(spark, [(1, "?")])).count() == len(
        EDGE_CASE_ROWS
    )

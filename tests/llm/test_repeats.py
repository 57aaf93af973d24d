import random
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm import repeats
from reelsync.llm.buckets import map_buckets
from reelsync.llm.jobs import repeated_passages
from reelsync.llm.repeats import ParseConfig, remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    extra_columns_preserved,
    generate_text,
    read_sample_rows,
)


def reference_remove_repeats(rows, length):
    """Map ``(doc_id, text)`` to ``(spans, kept)`` by tracking every ``length``-byte substring in a set."""

    def sort_key(row):
        return row[0] is None, row[0] or 0, crc32((row[1] or "").encode())

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            [*run]
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results[doc_id, text] = ([(run[0], run[-1] + 1) for run in runs], kept_bytes)
    return results


def assert_matches_reference_removal(docs, config):
    rows = remove_repeats(docs, config).collect()
    expected = reference_remove_repeats([row[:2] for row in rows], config.length)
    assert any(spans for spans, _ in expected.values())
    assert all(row.repeats == expected[row[:2]] for row in rows)
    return rows


@settings(deadline=None)
@given(st.lists(st.text("ab\0é", min_size=2, max_size=40).map(str.encode), min_size=1))
def test_phrase_ranks_reconstruct_texts_and_preserve_lexicographic_order(texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([*map(len, texts)])
    parse = ParseConfig(length=9, window=2, modulus=3).parse(data, sizes)
    phrases = iter(parse.dictionary.take(parse.ranks).to_pylist())
    suffixes = []
    for text, length in zip(texts, parse.lengths):
        *leading_phrases, last_phrase = (next(phrases) for _ in range(length))
        parts = [*(phrase[:-2] for phrase in leading_phrases), last_phrase]
        assert b"".join(parts) == text
        suffixes += [b"".join(parts[start:]) for start in range(length)]
    assert parse.suffix_ranks().tolist() == [
        *map(sorted(set(suffixes)).index, suffixes)
    ]
    assert [texts[index] for index in parse.text_order()] == sorted(texts)


def test_sample_matches_reference(spark, sample):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample, "documents")
    ]
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in reference_remove_repeats(
            rows, 100
        ).items()
    ]
    assert sorted(repeated_passages(spark, sample.path).collect()) == expected


@pytest.mark.parametrize(
    "parsing",
    [
        pytest.param(ParseConfig(length=14, window=3, modulus=4), id="many triggers"),
        pytest.param(ParseConfig(length=14, window=5, modulus=10**9), id="no triggers"),
        pytest.param(
            ParseConfig(length=14, window=14), id="trigger as long as a repeat"
        ),
        pytest.param(
            ParseConfig(length=14, window=6, max_bucket=20), id="crowded buckets"
        ),
    ],
)
def test_random_strings_over_small_alphabets(spark, parsing):
    rng = random.Random(0)
    alphabets = ["ab", "a\0", "aé", "aaab"]
    texts = [
        "".join(rng.choices(alphabets[n % 4], k=rng.randrange(200))) for n in range(120)
    ]
    assert_matches_reference_removal(documents(spark, enumerate(texts)), parsing)


def test_shared_passages_overlaps_and_document_boundaries(spark, as_if_large):
    passage = generate_text("passage", 70)
    line = generate_text("line", 12)
    texts = [
        f"{generate_text(n, n % 9)} {apply_random_edits(passage, n, n % 3)} {line} {generate_text(-n, 9)}"
        for n in range(150)
    ]
    unique = generate_text("unique", 60)
    texts += [
        unique[:60],
        unique[60:120],
        unique[:120],
        unique[:99],
        unique[20:120],
        "xyz" * 70,
    ]
    rows = assert_matches_reference_removal(
        documents(spark, enumerate(texts)), ParseConfig(max_bucket=50)
    )
    spans = {row.doc_id: row.repeats.spans for row in rows}
    assert [spans[n] for n in range(150, 156)] == [
        [],
        [],
        [],
        [],
        [(0, 100)],
        [(3, 210)],
    ]


def test_splits_skewed_buckets_when_all_documents_share_a_passage(spark, monkeypatch):
    bucket_sizes = []

    def map_buckets_spy(entries, bucket, *args):
        bucket_sizes.append(
            [count for _, count in entries.groupBy(bucket).count().collect()]
        )
        return map_buckets(entries, bucket, *args)

    monkeypatch.setattr(repeats, "map_buckets", map_buckets_spy)
    texts = [
        f"{generate_text(n, 20)} {generate_text('passage', 60)} {generate_text(f'end {n}', 20)}"
        for n in range(900)
    ]
    for config in (ParseConfig(), ParseConfig(max_bucket=300)):
        assert_matches_reference_removal(documents(spark, enumerate(texts)), config)
    unsplit_sizes, split_sizes = bucket_sizes
    assert max(split_sizes) <= 300 < max(unsplit_sizes)
    assert sum(split_sizes) < 4 * sum(unsplit_sizes)


def test_edge_case_rows(odd_docs):
    rows = assert_matches_reference_removal(odd_docs, ParseConfig())
    assert len(rows) == len(EDGE_CASE_ROWS) and extra_columns_preserved(rows, "repeats")


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).collect() == []

import random
import re
from collections import Counter
from math import log2

import numpy as np
import pytest

from reelsync.llm.language_id import train_language_identifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    extra_columns_preserved,
    generate_text,
)


def generate_labelled_rows(seed, rows_per_language):
    languages = list(SYLLABLES) * rows_per_language
    return [
        (n, generate_text(f"{seed} {n}", 3 + n % 40, lang), lang)
        for n, lang in enumerate(languages)
    ]


def extract_trigrams(text):
    padded = f"  {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def build_reference_model(texts):
    """Return the probability function of a textbook interpolated Kneser-Ney trigram model."""
    counts = {3: Counter(ngram for text in texts for ngram in extract_trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (list(ngram_counts.values()).count(frequency) for frequency in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return probability


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(
        documents(spark, generate_labelled_rows("train", 1500)), 4, 0.02
    )


@pytest.mark.parametrize("held_ngrams", [0, 150, 10_000])
def test_cross_entropy_matches_reference_for_any_in_memory_ngram_limit(
    spark, as_if_large, held_ngrams
):
    train_rows = generate_labelled_rows("train", 8)
    test_texts = [
        "Thereon, KAKI: 42 рост!",
        "zzz",
        generate_text(9, 30),
        generate_text(9, 30),
    ]
    train_df = documents(spark, train_rows)
    models = train_language_identifier(
        train_df, order=3, held_ngrams=held_ngrams
    ).models
    assert sum(len(weights.hashes) for weights in models.held.weights) <= held_ngrams

    actual = (
        models.measure(documents(spark, enumerate(test_texts)))
        .orderBy("row.doc_id")
        .collect()
    )
    assert [row.size for row in actual] == [
        len(extract_trigrams(text)) for text in test_texts
    ]
    for lang, entropies in zip(
        SYLLABLES, zip(*(row.entropies for row in actual)), strict=True
    ):
        probability = build_reference_model(
            [text for _, text, label in train_rows if label == lang]
        )
        expected = [
            np.mean([-log2(probability(g)) for g in extract_trigrams(text)])
            for text in test_texts
        ]
        assert entropies == pytest.approx(expected)


def test_conditional_probabilities_sum_to_one(identifier):
    ngrams = np.array(
        [(*b" th", code_point) for code_point in range(1, 2**16 + 1)], np.uint32
    )
    assert identifier.models.held.probabilities(ngrams).sum(axis=1) == pytest.approx(
        [1, 1, 1]
    )


def test_accuracy_and_rejection_rate_on_unseen_texts(spark, identifier):
    rows = identifier.identify(
        documents(spark, generate_labelled_rows("test", 500))
    ).collect()
    assert np.mean([row.language.lang == row.lang for row in rows]) > 0.99
    assert 0.005 < np.mean([not row.language.accepted for row in rows]) < 0.05


def test_rejects_unknown_languages(spark, identifier):
    random_text = "".join(random.Random(0).choices("abcdefghiklmnort  ", k=200))
    docs_df = documents(spark, [(1, "Το γρήγορο καφέ σκυλί τρέχει"), (2, random_text)])
    for row in identifier.identify(docs_df).collect():
        assert row.language.lang in SYLLABLES and not row.language.accepted


def test_handles_edge_case_rows(odd_docs):
    rows = train_language_identifier(odd_docs).identify(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and extra_columns_preserved(
        rows, "language"
    )
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert row.language == ("und", 0, None, False)
        elif row.lang and len(row.text) > 1:
            assert row.language.lang == row.lang and 0.5 < row.language.confidence <= 1


def test_handles_empty_table(identifier, odd_docs, no_docs):
    assert identifier.identify(no_docs).collect() == []
    untrained_predictions_df = train_language_identifier(no_docs).identify(odd_docs)
    assert untrained_predictions_df.select("language.lang").distinct().collect() == [
        ("und",)
    ]

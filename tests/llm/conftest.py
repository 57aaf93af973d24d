"""Corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, empty and very long texts, duplicate rows and IDs, and extra columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])

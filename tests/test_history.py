"""Hand-computed test cases for the jobs that derive row history from the change log."""

import pytest

from reelsync.plans import history
from tests.support.compare import assert_same_rows
from tests.support.data import TableFolder, at


def rename(change_id, name, commit_seconds, update_seconds, person="p"):
    """Build a name change record, with commit and update times in seconds from the start of 5 June."""
    updated_at = None if update_seconds is None else at(5, seconds=update_seconds)
    return (
        change_id,
        at(5, seconds=commit_seconds),
        "person",
        person,
        "unused",
        None,
        1.0,
        name,
        updated_at,
    )


@pytest.fixture
def logged(tmp_path):
    changes = [
        rename(1, "Ann", 10, 10),
        rename(2, "Bea", 70, 60),
        rename(3, "Bea", 120, 61),
        rename(4, None, 130, None),
        rename(5, "Ann", 200, 1),
        rename(6, "New", 200, 61, person="q"),
    ]
    return TableFolder.create(
        tmp_path, person=[("p", "Ann", at(1))], row_changes=changes[::-1] * 2
    ).path


def test_creates_new_version_only_when_content_changes(spark, logged):
    versions_df = history.row_history(spark, logged)
    assert_same_rows(
        versions_df.select(
            "id", "version", "change_id", "valid_to", "name", "idle_writes"
        ),
        [
            ("p", 1, None, at(5, seconds=70), "Ann", 1),
            ("p", 2, 2, at(5, seconds=130), "Bea", 1),
            ("p", 3, 4, at(5, seconds=200), None, 0),
            ("p", 4, 5, None, "Ann", 0),
            ("q", 1, 6, None, "New", 0),
        ],
    )


def test_polling_misses_changes_timestamped_at_or_before_cursor(spark, logged):
    assert_same_rows(
        history.late_changes(spark, logged).drop("source", "id"),
        [
            (2, at(5, minutes=2), 0, True),
            (4, at(5, minutes=3), None, False),
            (5, at(5, minutes=4), 179_000_000, False),
            (6, at(5, minutes=4), 119_000_000, False),
        ],
    )


def test_longer_lookback_misses_fewer_changes(spark, logged):
    missed_by_lookback = {0: 2, 1: 1, 60: 1, 3600: 0, 86400: 0}
    assert_same_rows(
        history.lookback_coverage(spark, logged),
        [
            ("person", seconds, 6, 1, count)
            for seconds, count in missed_by_lookback.items()
        ],
    )

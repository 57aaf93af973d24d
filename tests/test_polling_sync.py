import threading
from pathlib import Path

import pytest
from reelsync.operators.changes import get_next_page
from reelsync.plans import history, loading, polling, sync
from reelsync.plans.documents_sql import CANONICAL_DOCUMENTS, FIRST_LOAD_DOCUMENTS
from reelsync.sinks.cursors import CursorStore
from reelsync.sinks.journal import Journal
from reelsync.sources.tables import read_catalog, read_table
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.crashes import crash_in, match_journal
from tests.support.data import at
from tests.support.small_catalog import CURSOR, NEW, TABLES


def rename_first_person(data, updated_at):
    data.write("person", [("p1", "Ann Renamed", updated_at), *TABLES["person"][1:]])


def list_files(folder):
    return set(Path(folder).rglob("*"))


def test_bootstrap_skips_fully_loaded_target(spark, small, work_dir):
    sync.bootstrap_load(spark, small.path, work_dir)
    files_before = list_files(work_dir)
    sync.bootstrap_load(spark, small.path, work_dir)
    assert list_files(work_dir) == files_before


@pytest.mark.parametrize("interrupted", ["movies", "cursors"])
def test_interrupted_bootstrap_recovers_without_duplicates(
    spark, small, work_dir, interrupted
):
    with crash_in(Journal, "publish", when=match_journal(interrupted)):
        sync.bootstrap_load(spark, small.path, work_dir)
    target_df = sync.bootstrap_load(spark, small.path, work_dir)
    assert_matches_sql(target_df, small, FIRST_LOAD_DOCUMENTS)
    assert CursorStore(spark, f"{work_dir}/cursors").are_saved()


def test_no_changes_remain_after_advancing_cursors(spark, small, work_dir):
    polling.advance_cursors(spark, small.path, work_dir)
    rerun_df = polling.advance_cursors(spark, small.path, work_dir)
    assert_same_rows(rerun_df.drop("source"), [(NEW, NEW, 0)] * 3)


def test_pagination_does_not_skip_rows_with_equal_timestamps(spark, small):
    small.write("person", [(f"p{n:03}", None, NEW) for n in range(250)])
    persons_df = read_table(spark, small.path, "person")
    pages, cursor = [], (CURSOR, None)
    while page := [
        row.id
        for row in get_next_page(persons_df, *cursor).orderBy("position").collect()
    ]:
        pages.append(page)
        cursor = (NEW, page[-1])
    assert list(map(len, pages)) == [100, 100, 50]
    assert sum(pages, []) == [f"p{n:03}" for n in range(250)]


@pytest.mark.parametrize("job", [history.merge_row_changes, loading.upsert_by_key])
def test_merge_is_idempotent(spark, odd, work_dir, job):
    assert_same_rows(
        *(job(spark, odd.path, work_dir).drop("outcome") for _ in range(2))
    )

"""Tests that a stream restarted after a crash produces the same result as an uninterrupted run."""

import os
import random
import shutil
from pathlib import Path
from unittest import mock

import pytest
from reelsync.sinks.journal import Journal, CorruptJournalError
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sources.tables import read_catalog, read_table
from reelsync.streaming import (
    changes,
    deliveries,
    dictionary,
    links,
)
from reelsync.workspace import session_settings
from tests.support.compare import assert_same_rows
from tests.support.crashes import CRASH_MESSAGE, crash_in, match_journal
from tests.support.data import TableFolder, at
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.small_catalog import TABLES

LOG_TABLES = ("row_changes", "silent_edits", "bulk_actions", "bulk_responses")
RESULT_TABLES = ("movies", "table", "link_index/by_member")


def run_with_crash_and_restart(
    spark, job, base_dir, log_tables=LOG_TABLES, crash_after=RESULT_TABLES
):
    """Stream half of each log, crash after the write, append the rest with overlap, and restart."""
    tables = generate_edge_case_tables()
    data = TableFolder(base_dir / "data")
    for log in log_tables:
        data.append(log, tables[log][: len(tables[log]) // 2])
    for table in tables.keys() - set(log_tables):
        data.write(table, tables[table])

    def is_batch_write(journal, record, *args):
        return match_journal(crash_after)(journal) and record["changes"]

    with crash_in(Journal, "publish", when=is_batch_write, after=True):
        job(spark, data.path, str(base_dir / "work"))
    for log in log_tables:
        data.append(log, tables[log][len(tables[log]) // 3 :])
    return job(spark, data.path, str(base_dir / "work"))


@pytest.fixture
def growing(tmp_path):
    """Return the five-film catalog with its change log stored as an appendable directory."""
    data = TableFolder(tmp_path / "growing")
    data.append(
        "row_changes", [(5, at(5), "person", "p1", None, None, None, "Newer", None)]
    )
    for table, rows in TABLES.items():
        data.write(table, rows)
    return data


def test_stream_term_counts_recovers_from_crash_after_either_write(
    spark, odd, tmp_path
):
    expected_df = dictionary.stream_term_counts(spark, odd.path)
    for table in ("table", "counted_texts"):
        job = dictionary.stream_term_counts
        recovered_df = run_with_crash_and_restart(
            spark, job, tmp_path / table, crash_after=table
        )
        assert_same_rows(recovered_df, expected_df)


def test_stream_fails_after_max_restarts(spark, growing, work_dir):
    upsert_patch = mock.patch.object(
        KeyedTable, "upsert", side_effect=RuntimeError(CRASH_MESSAGE)
    )
    restart_settings = session_settings(
        spark, {"spark.reelsync.stream.max_restarts": "2"}
    )
    with restart_settings, upsert_patch as mock_upsert, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        changes.stream_change_rates(spark, growing.path, work_dir)
    assert mock_upsert.call_count == 3


def test_single_file_is_split_into_micro_batches_and_processed_once(
    spark, odd, work_dir
):
    for _ in range(2):
        changes.stream_change_rates(spark, odd.path, work_dir)
        assert (
            len(list(Path(work_dir).glob("change_rates/checkpoint/commits/[0-9]"))) == 3
        )


def test_reads_replaced_log_with_same_size_and_mtime(spark, small, work_dir):
    log_file = small.folder / "bulk_actions.parquet"
    sizes = set()
    for action_id in (1, 2):
        small.write("bulk_actions", [(action_id, 1, at(1), "f1", "{}")])
        os.utime(log_file, (0, 0))
        sizes.add(log_file.stat().st_size)
        assert (
            deliveries.stream_upsert(spark, small.path, work_dir).first().action_id
            == action_id
        )
    assert len(sizes) == 1


def test_stream_uses_rocksdb_state_store(spark, growing, work_dir):
    changes.stream_change_rates(spark, growing.path, work_dir)
    assert "RocksDB" in Path(work_dir, "change_rates/checkpoint/offsets/0").read_text()


@pytest.mark.parametrize("damaged", ["metadata", "offsets/0"])
def test_stream_fails_on_corrupt_checkpoint(spark, growing, work_dir, damaged):
    changes.stream_change_rates(spark, growing.path, work_dir)
    # Deliberately corrupt the checkpoint.
    Path(work_dir, "change_rates/checkpoint", damaged).write_text("not a checkpoint")
    with pytest.raises(CorruptJournalError, match="cannot continue"):
        changes.stream_change_rates(spark, growing.path, work_dir)

import random
import re
from pathlib import Path
from unittest import mock

import pytest

from reelsync.sinks.journal import Journal, CorruptJournalError
from reelsync.sinks.keyed_table import MicroBatch, KeyedTable
from reelsync.workspace import session_settings
from tests.support.compare import assert_same_rows
from tests.support.data import create_df
from tests.support.metrics import measured
from tests.support.plans import get_physical_plan


@pytest.fixture
def table(spark, work_dir):
    return KeyedTable(
        spark, work_dir, "id bigint, value bigint", ["id"], max_change_folders=2
    )


def rows(spark, values_by_id):
    return create_df(
        spark, id=list(values_by_id), value=list(values_by_id.values())
    ).coalesce(1)


@pytest.mark.parametrize("loaded", [0, 10, 20_000])
def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, table, loaded
):
    rng = random.Random(loaded)
    expected = {key: rng.getrandbits(60) for key in range(loaded)}
    if expected:
        table.load(rows(spark, expected))
    for step in range(6):
        *upserted_ids, deleted_id = rng.sample(range(8), 4)
        updates = dict.fromkeys(upserted_ids, step)
        upserted_df = table.upsert(
            rows(spark, updates), deleted=create_df(spark, id=[deleted_id])
        )
        expected.pop(deleted_id, None)
        expected |= updates
        assert_same_rows(upserted_df, updates.items())
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(create_df(spark, id=upserted_ids * 2)), updates.items())


def test_key_lookup_prunes_partitions_across_compactions(spark, work_dir):
    table = KeyedTable(
        spark, work_dir, "id bigint, value bigint", ["id"], 1, looked_up_by=["id"]
    )
    table.load(spark.range(400_000).selectExpr("id", "xxhash64(id) AS value"))
    keys_df = spark.range(0, 400_000, 40_000).selectExpr("int(id) AS id")
    for seed in range(3):
        value_expr = f"if(id < 150000, xxhash64({seed}, id), xxhash64(id)) AS value"
        table.upsert(
            spark.range(1, 150_000).selectExpr("id", value_expr), deleted=spark.range(1)
        )
        actual = table.read(keys_df)
        assert re.search(
            r"PartitionFilters: .*\(_bucket#\d+ IN dynamic", get_physical_plan(actual)
        )
        with measured(spark) as metrics:
            actual = actual.collect()
        assert metrics["read"] < 0.2 * 400_000
        assert_same_rows(
            actual, spark.range(40_000, 400_000, 40_000).selectExpr("id", value_expr)
        )


def test_hot_key_spans_multiple_files_and_lookup_prunes_without_broadcast(
    spark, as_if_large, work_dir
):
    table = KeyedTable(
        spark, work_dir, "id bigint, n bigint", ["id", "n"], looked_up_by=["id"]
    )
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "xxhash64(id) AS n"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        table.load(skewed_df, expected_bytes=2**20)
    hot_key_df = spark.read.parquet(*map(str, Path(work_dir).glob("data-*"))).where(
        "id = 0"
    )
    assert hot_key_df.select("_metadata.file_name").distinct().count() > 1
    actual_df = table.read(spark.range(7, 9))
    with measured(spark) as metrics:
        assert sorted(row.id for row in actual_df.collect()) == [7, 8]
    assert metrics["read"] < 0.05 * 300_000


def test_upsert_key_matching_is_null_safe(spark, work_dir):
    table = KeyedTable(spark, work_dir, "id bigint, value bigint", ["id"])
    table.load(rows(spark, {None: 1, 1: 1}))
    table.upsert(rows(spark, {None: 2, 2: 2}))
    assert_same_rows(table.read(), [(None, 2), (1, 1), (2, 2)])


def test_retention_removes_only_superseded_versions_from_same_writer(
    spark, table, work_dir
):
    initial_df = table.load(rows(spark, {0: 0}))
    with session_settings(spark, {"spark.reelsync.retention.versions": "2"}):
        table_with_retention = KeyedTable(
            spark, work_dir, table.schema, table.key, max_change_folders=1
        )
    for step in range(1, 9):
        assert_same_rows(
            table_with_retention.upsert(rows(spark, {step: step})), [(step, step)]
        )
    assert_same_rows(table_with_retention.read(), [(step, step) for step in range(9)])
    assert_same_rows(initial_df, [(0, 0)])
    assert len(list(Path(work_dir).glob("journal/*.json"))) == 3
    assert len(list(Path(work_dir).glob("data-*"))) <= 5


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [("id", "bigint"), ("value", "bigint")]
    assert table.read().isEmpty() and not table.exists()


@pytest.mark.parametrize("write", [KeyedTable.load, KeyedTable.upsert])
def test_failed_write_preserves_existing_data(spark, table, write):
    table.load(rows(spark, {1: 1}))
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('broken'), id) AS value"
    )
    with pytest.raises(Exception, match="broken"):
        write(table, failing_df)
    assert_same_rows(table.read(), [(1, 1)])


def test_reader_keeps_snapshot_and_superseded_folders_are_listed_not_deleted(
    spark, table
):
    snapshot_df = table.load(rows(spark, {1: 1}))
    table.load(rows(spark, {2: 2}))
    (unused_folder,) = table.unused_folders()
    assert_same_rows(snapshot_df, [(1, 1)])
    assert_same_rows(spark.read.parquet(unused_folder), [(1, 1)])


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "'1' AS value"], ["*", "1 AS stranger"]]
)
def test_upsert_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(ValueError, match="do not fit"):
        table.upsert(rows(spark, {1: 1}).selectExpr(*columns))


def test_existing_table_rejects_schema_change(spark, table, work_dir):
    table.load(rows(spark, {1: 1}))
    with pytest.raises(ValueError, match="do not fit"):
        KeyedTable(spark, work_dir, "id bigint", ["id"]).upsert(spark.range(1))


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, table, work_dir
):
    concurrent_writer = KeyedTable(spark, work_dir, table.schema, table.key)
    original_new_folder_name = Journal.new_folder_name

    def inject_conflict(journal):
        with mock.patch.object(Journal, "new_folder_name", original_new_folder_name):
            concurrent_writer.upsert(rows(spark, {1: 1}))
        return original_new_folder_name(journal)

    with mock.patch.object(Journal, "new_folder_name", inject_conflict), pytest.raises(
        FileExistsError
    ):
        table.upsert(rows(spark, {2: 2}))
    assert_same_rows(table.read(), [(1, 1)])


def test_detects_applied_batch_and_rejects_stale_or_other_stream_batches(spark, table):
    table.upsert(rows(spark, {1: 1}), batch=MicroBatch("stream", 4))
    assert table.has_applied(MicroBatch("stream", 4)) and not table.has_applied(
        MicroBatch("stream", 5)
    )
    for invalid_batch in (MicroBatch("stream", 3), MicroBatch("another stream", 4)):
        with pytest.raises(CorruptJournalError):
            table.has_applied(invalid_batch)


def test_read_raises_on_corrupt_journal_record(spark, table, work_dir):
    table.load(rows(spark, {1: 1}))
    # Deliberately corrupt the journal record.
    next(Path(work_dir).glob("journal/*.json")).write_text('{"vers')
    with pytest.raises(CorruptJournalError):
        table.read()

"""Tests for the skew-handling operators and the physical plans of the main jobs."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from reelsync.operators.ordering import OrderedRows, RunningAggregate
from reelsync.operators.skew import (
    HotKeys,
    fan_out_join,
    get_known_size_bytes,
    skew_join,
)
from reelsync.plans import documents, polling
from reelsync.streaming.changes import stream_edit_bursts
from reelsync.streaming.changes_sql import EDIT_BURSTS
from reelsync.workspace import (
    ScratchSpace,
    materialize,
    session_settings,
    get_shared_folder,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.data import at
from tests.support.plans import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and another third have null keys."""
    return spark.range(0, 3000, numPartitions=40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, how):
    right_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS partner")
    assert_same_rows(
        skew_join(skewed, right_df, "key", how), skewed.join(right_df, "key", how)
    )


def test_skew_join_balances_null_keys_and_duplicate_rows(spark, skewed):
    right_df = spark.range(1000).selectExpr("id AS key", "id AS partner")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert max_partition_fraction(skewed.join(right_df, "key", "left")) > 0.33
        assert max_partition_fraction(skew_join(skewed, right_df, "key", "left")) < 0.12


def test_skew_join_salts_rows_with_map_columns(spark, as_if_large):
    columns = (
        "if(id % 2 = 0, 0, id) AS key",
        "id AS `a.b`",
        "struct(map(1, 2)) AS meta",
    )
    df = materialize(spark.range(2000).selectExpr(*columns))
    assert HotKeys.of(df, "key").slices
    assert skew_join(df, spark.range(1).toDF("key"), "key").count() == 1000


def test_size_is_known_only_for_simple_scans(spark):
    materialized_df = materialize(spark.range(10))
    assert 0 < get_known_size_bytes(materialized_df, materialized_df) < 2**20
    assert get_known_size_bytes(materialized_df.join(spark.range(5), "id")) is None
    assert (
        get_known_size_bytes(
            materialized_df, spark.createDataFrame([(1,)], "id bigint")
        )
        is None
    )


def test_fan_out_join_balances_key_skewed_on_both_sides(spark, skewed):
    right_df = spark.range(90).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS partner"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = fan_out_join(
            skewed, right_df, HotKeys.of(skewed, "key"), HotKeys.of(right_df, "key")
        )
        assert max_partition_fraction(joined_df) < 0.25
    assert_same_rows(joined_df, skewed.join(right_df, "key"))


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_match_window_functions(spark, group):
    df = spark.range(600).selectExpr(
        "id", "if(id % 4 = 0, id % 50, 25) AS key", "nullif(hash(id) % 900, 0) AS value"
    )
    aggregates, window_exprs = {}, []
    for function in ("sum", "min", "max"):
        for is_following, frame in enumerate(
            [
                "UNBOUNDED PRECEDING AND 1 PRECEDING",
                "1 FOLLOWING AND UNBOUNDED FOLLOWING",
            ]
        ):
            aggregates[f"{function}_{is_following}"] = RunningAggregate(
                function, "value", bool(is_following)
            )
            partition_by = "PARTITION BY key" if group else ""
            window_expr = f"{function}(value) OVER ({partition_by} ORDER BY id ROWS BETWEEN {frame})"
            window_exprs.append(
                f"coalesce({window_expr}, 0)" if function == "sum" else window_expr
            )
    actual_df = OrderedRows.of(df, group, ["id"]).with_running(**aggregates).rows
    assert_same_rows(actual_df, df.selectExpr("*", *window_exprs))


def test_large_group_is_split_into_balanced_blocks(spark):
    block_sizes_df = (
        OrderedRows.of(spark.range(4000), [], ["id"]).blocks.groupBy("_block").count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) < 1500


def test_detects_edit_bursts_for_hot_key_across_blocks(spark, small):
    rng = random.Random(0)
    edits = [
        (n, at(1, minutes=rng.randrange(3000)), "person", "p1") for n in range(600)
    ]
    small.write("row_changes", [(*edit, *[None] * 5) for edit in edits])
    assert_matches_sql(stream_edit_bursts(spark, small.path), small, EDIT_BURSTS)


def test_changed_rows_pushes_down_cursor_filter_and_prunes_text_columns(spark, odd):
    plan = get_physical_plan(polling.changed_rows(spark, odd.path))
    assert "GreaterThan(updated_at" in plan and "description" not in plan


def test_top_films_limit_is_applied_before_shuffle(spark, odd):
    assert "row_number(), 10, Partial" in get_physical_plan(
        documents.person_documents(spark, odd.path)
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = mock.Mock(
        master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

"""Run streaming queries in micro-batches with checkpointing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from reelsync.files import FileSystemClient
from reelsync.retry import Backoff
from reelsync.settings import load_settings
from reelsync.sinks.journal import CorruptJournalError
from reelsync.sinks.keyed_table import MicroBatch, KeyedTable
from reelsync.sources.streams import StreamSettings
from reelsync.workspace import ScratchSpace, session_settings

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Use RocksDB because streaming state holds every log ID and would not fit on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query temporarily overrides the session config, so starts must be serialized.
_stream_start_lock = Lock()

Transform = Callable[[DataFrame], DataFrame]


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_fn: Callable[[DataFrame, MicroBatch], object],
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``write_fn``, then commit it to the checkpoint.

    Delivery is at-least-once: a crash between the write and the commit replays the batch. A failed
    query restarts from its checkpoint with backoff, up to ``max_restarts`` times per batch.
    """
    spark = stream_df.sparkSession
    settings = load_settings(spark, "stream", StreamSettings)
    seconds = settings.trigger_seconds
    trigger = (
        {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    )
    is_resuming = FileSystemClient(spark, checkpoint_path).exists(checkpoint_path)
    last_started_batch_id, failure_counts = None, Counter()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_started_batch_id
        last_started_batch_id = batch_id
        write_fn(
            batch_df,
            MicroBatch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    def run_query() -> None:
        try:
            with _stream_start_lock, session_settings(
                spark, _get_state_store_conf(spark, settings)
            ):
                query = writer.option("checkpointLocation", checkpoint_path).start()
            query.awaitTermination()
        except (PySparkException, Py4JJavaError) as error:
            if is_resuming and last_started_batch_id is None:
                raise CorruptJournalError(
                    f"The stream cannot continue from {checkpoint_path}"
                ) from error
            raise

    def should_restart(error: Exception) -> bool:
        failure_counts[last_started_batch_id] += 1
        has_restarts_left = (
            failure_counts[last_started_batch_id] <= settings.max_restarts
        )
        return has_restarts_left and isinstance(error, StreamingQueryException)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    replace(load_settings(spark, "retry", Backoff), max_attempts=0).call(
        run_query, should_restart
    )


def require_fresh_checkpoint(spark: SparkSession, checkpoint_path: str) -> None:
    """Raise if the checkpoint has offsets, since rebuilding state would skip the consumed input."""
    if FileSystemClient(spark, checkpoint_path).exists(f"{checkpoint_path}/offsets"):
        raise CorruptJournalError(
            f"{checkpoint_path} is saved, but the state that goes with it is not"
        )


def upsert_aggregates(
    aggregates_df: DataFrame, key_columns: list[str], base_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table, writing only each batch's updated groups."""
    table = KeyedTable(
        aggregates_df.sparkSession,
        f"{base_dir}/table",
        aggregates_df.schema,
        key_columns,
    )
    run_stream(
        aggregates_df,
        f"{base_dir}/checkpoint",
        lambda batch_df, batch: table.upsert(batch_df, batch=batch),
        output_mode="update",
    )
    return table.read()


def apply_batches_exactly_once(
    stream_df: DataFrame,
    checkpoint_path: str,
    table: KeyedTable,
    summarize_fn: Transform,
    apply_fn: Callable[[DataFrame, MicroBatch], object],
) -> None:
    """Summarize each micro-batch and pass the result to ``apply_fn`` exactly once.

    ``apply_fn`` must record the batch in its write to ``table`` so that replays can be skipped.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with ScratchSpace(table.spark) as scratch:
            # Evaluate replayed batches too, otherwise the query's state store does not advance.
            summary_df = scratch.materialize(summarize_fn(batch_df))
            if not table.has_applied(batch):
                apply_fn(summary_df, batch)

    run_stream(stream_df, checkpoint_path, write_batch)


def _get_state_store_conf(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, str]:
    """Return the state store config that a query inherits from its session at startup."""
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if spark.sparkContext.master.startswith("local"):
        # Cap at the core count: every partition writes files per batch, and local mode cannot scale.
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if not spark.conf.get(key, None)
    }
    return defaults | {
        _SHUFFLE_PARTITIONS_KEY: str(settings.state_partitions or num_partitions)
    }

"""Working directories and intermediate tables on shared cluster storage.

Intermediate results are materialized as Parquet. This truncates their lineage, makes them resilient
to executor loss, and gives the optimizer accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from reelsync.files import FileSystemClient

T = TypeVar("T")

# Writes a DataFrame and reads it back, e.g. ``materialize`` or ``ScratchSpace.materialize``.
Materialize = Callable[[DataFrame], DataFrame]

# Unlike the default Parquet codec, zstd compresses random IDs to about half their size.
COMPRESSION_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelsync-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/reelsync-{label}-{uuid4().hex}"


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if set, otherwise a new path for the job's tables."""
    return work_dir or new_folder_path(spark, "work")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that deletes each action's shuffle files as soon as it finishes.

    By default they remain until the next garbage collection, so a multi-step job needs enough disk
    space for all of its shuffles at once.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {conf_key: "true"})


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def store(
    rows: DataFrame, path: str, compression: str | None = COMPRESSION_CODEC
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read it back."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a temporary table that is deleted when the application exits."""
    path = new_folder_path(rows.sparkSession, "scratch")
    materialized_df = store(rows, path, compression=None)
    FileSystemClient(rows.sparkSession, path).remove_at_exit(path)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, keep: Materialize = materialize
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate named aggregates over them in the same pass."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, *aggregates))
    return materialized_df, observation.get


class ScratchSpace:
    """Context manager that stores intermediate tables in a temporary directory, deleted on exit."""

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._folder = new_folder_path(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        FileSystemClient(self._spark, self._folder).remove(self._folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(path, compression=self._compression)
        # Read with our own session: a micro-batch uses its query's session, where AQE may be off.
        return self._spark.read.schema(rows.schema).parquet(path)

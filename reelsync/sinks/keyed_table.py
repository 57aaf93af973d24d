"""Upserts and deletes on plain Parquet.

A table is a snapshot folder plus folders of later changes, so the cost of a write is proportional
to the rows it changes. Changes are merged on read and compacted as they accumulate. A table with
lookup columns partitions its large folders by a hash, ``_bucket``. A lookup also joins on that
column, so Spark's dynamic partition pruning skips the other buckets. A large key set hits every
bucket; rows are then prefiltered during the scan, and only likely matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from reelsync.functions.ids import packed, unpack_ids
from reelsync.operators.ordering import get_latest_records
from reelsync.operators.sifting import filter_possible_matches, exclude_keys
from reelsync.operators.skew import fits_broadcast, skew_join
from reelsync.sinks.journal import Journal, CorruptJournalError
from reelsync.workspace import COMPRESSION_CODEC, create_empty_df

_CHANGE_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]

# Changes smaller than this fraction of the snapshot do not justify rewriting it.
_COMPACTION_RATIO = 0.25
# Below this size, reading the whole folder is faster than listing its buckets.
_MIN_BUCKETED_BYTES = 2**20


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch by its stream and batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class _TableState:
    version: int = 0
    columns: dict[str, str] | None = None
    snapshot: str | None = None
    changes: list[str] = field(default_factory=list)
    loaded: bool = False
    stream: str | None = None
    batch: int = -1
    # The last upsert's folder. Retained after compaction because the returned DataFrame reads it.
    written: str | None = None
    buckets: dict[str, int] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [self.snapshot, *self.changes] if self.snapshot else self.changes


class KeyedTable:
    """A persisted table with a fixed schema and one row per key. Every write is atomic.

    ``looked_up_by`` lists the key columns used for lookups, and must not change. The other key
    columns are nullable and are compared with null-safe equality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        max_change_folders: int = 16,
        looked_up_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._columns = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        self._max_change_folders = max_change_folders
        self._lookup = list(looked_up_by)
        self._change_schema = StructType([*self.schema.fields, *_CHANGE_FIELDS])
        self._journal = Journal(spark, path)
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._state().version > 0

    def is_loaded(self) -> bool:
        """Return whether a call to :meth:`load` has ever completed."""
        return self._state().loaded

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether ``batch`` is already committed and is being replayed after a crash."""
        state = self._state()
        if state.stream is not None and (
            state.stream != batch.stream or state.batch > batch.number
        ):
            raise CorruptJournalError(
                f"{self._journal.path} holds batches that the stream's checkpoint does not know"
            )
        return state.batch == batch.number

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by the full or partial keys in ``keys_df``."""
        return self._rows(self._state(), keys_df)

    def load(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        expected_bytes: int | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the stored rows.

        The write is committed only after ``check`` runs on the written rows without raising. An
        ``expected_bytes`` estimate lets a bucketed table skip the trial write that measures size.
        """
        state = self._state()
        folder = self._write(self._conformed(df, state), state, expected_bytes)
        stored_df = self._scan([folder], self.schema, state)
        if check:
            check(stored_df)
        self._publish(replace(state, snapshot=folder, changes=[], loaded=True))
        return stored_df

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        batch: MicroBatch | None = None,
    ) -> DataFrame:
        """Insert or fully replace the rows in ``df`` and delete the keys in ``deleted``.

        Keys must be unique across both inputs. Returns the upserted rows as stored.
        """
        state = self._state()
        changes_df = self._conformed(df, state).selectExpr("*", "false AS _deleted")
        if deleted is not None:
            tombstones_df = deleted.selectExpr(*self.key, "true AS _deleted")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folder = self._write(
            changes_df.selectExpr("*", f"{state.version}L AS _version"), state
        )
        state = replace(state, changes=[*state.changes, folder], written=folder)
        if batch:
            state = replace(state, stream=batch.stream, batch=batch.number)
        if len(state.changes) > self._max_change_folders:
            state = self._compacted(state)
        self._publish(state)
        return self._live(self._scan([folder], self._change_schema, state))

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> DataFrame:
        """Union ``df`` with the stored rows for its keys, apply ``combine`` and upsert the result."""
        stored_df = self.read(df.select(*self.key).distinct())
        return self.upsert(combine(stored_df.unionByName(df)), batch=batch)

    def unused_folders(self) -> list[str]:
        """Return folders that hold no current rows, for a retention policy to expire by age."""
        return self._journal.unused_folders()

    def _rows(self, state: _TableState, keys_df: DataFrame | None = None) -> DataFrame:
        snapshot_df = self._scan(
            [state.snapshot] if state.snapshot else [], self.schema, state, keys_df
        )
        if not state.changes:
            return snapshot_df
        changes_df = self._scan(state.changes, self._change_schema, state, keys_df)
        latest_df = (
            get_latest_records(changes_df, self.key, "_version")
            if len(state.changes) > 1
            else changes_df
        )
        if not state.snapshot:
            return self._live(latest_df)
        return self._live(latest_df).unionByName(
            exclude_keys(snapshot_df, changes_df, self.key)
        )

    def _scan(
        self,
        folders: list[str],
        schema: StructType,
        state: _TableState,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read and union ``folders``. Each bucketed folder is a separate partitioned table."""
        unbucketed = tuple(name for name in folders if name not in state.buckets)
        groups = [(name,) for name in folders if name in state.buckets] + [
            unbucketed
        ] * bool(unbucketed)
        dfs = []
        for group in groups:
            df = self._open(group, schema)
            num_buckets = state.buckets.get(group[0])
            df = df if keys_df is None else self._matching(df, keys_df, num_buckets)
            dfs.append(df.selectExpr(*schema.names))
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, schema)
        )

    def _open(self, folders: tuple[str, ...], schema: StructType) -> DataFrame:
        """Reuse DataFrames for immutable folders, so file listing and hot key detection run once."""
        if (df := self._opened.get(folders)) is None:
            df = self.spark.read.schema(schema).parquet(*map(self._path, folders))
            self._opened[folders] = df
        return df

    def _matching(
        self, stored_df: DataFrame, keys_df: DataFrame, num_buckets: int | None
    ) -> DataFrame:
        df, join_keys = stored_df, keys_df.columns
        if (
            num_buckets
            and self._lookup
            and set(self._lookup) <= set(join_keys)
            and "_bucket" in df.columns
        ):
            # Dynamic partition pruning needs a filter on the broadcast side, and is skipped if Spark
            # infers a constant bucket for some of the keys. The explode blocks that inference.
            bucket_expr = f"explode(array({self._bucket(num_buckets)})) AS _bucket"
            bucketed_keys_df = keys_df.selectExpr("*", bucket_expr).where(
                "_bucket >= 0"
            )
            if fits_broadcast(keys_df):
                return df.join(
                    broadcast(bucketed_keys_df), bucketed_keys_df.columns, "left_semi"
                )
            df = df.join(
                broadcast(bucketed_keys_df.select("_bucket").distinct()),
                "_bucket",
                "semi",
            )
        df = filter_possible_matches(df, keys_df, join_keys)
        # A full key is unique, but a partial key can match any number of rows and cause skew.
        if set(join_keys) == set(self.key):
            return df.join(keys_df, join_keys, "left_semi")
        return skew_join(df, keys_df, join_keys, "left_semi", keys_from=stored_df)

    def _compacted(self, state: _TableState) -> _TableState:
        get_size = self._journal.files.size
        changed_bytes = sum(get_size(self._path(name)) for name in state.changes)
        if state.snapshot and changed_bytes < _COMPACTION_RATIO * get_size(
            self._path(state.snapshot)
        ):
            changes_df = self._scan(state.changes, self._change_schema, state)
            compacted_folder = self._write(
                get_latest_records(changes_df, self.key, "_version"), state
            )
            return replace(state, changes=[compacted_folder])
        return replace(
            state, snapshot=self._write(self._rows(state), state), changes=[]
        )

    def _conformed(self, df: DataFrame, state: _TableState) -> DataFrame:
        """Validate ``df`` against both the declared and the stored schema, and return it."""
        for expected in (self._columns, state.columns or self._columns):
            if dict(df.dtypes) != expected:
                raise ValueError(
                    f"Rows of {dict(df.dtypes)} do not fit a table of {expected}"
                )
        return df

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where("NOT _deleted").drop("_version", "_deleted")

    def _write(
        self, df: DataFrame, state: _TableState, size_bytes: int | None = None
    ) -> str:
        """Write a new folder and return its name, recording any bucket count in ``state``."""
        folder = self._journal.new_folder_name()
        files = self._journal.files
        path = self._path(folder)
        if self._lookup and (size_bytes or 0) >= _MIN_BUCKETED_BYTES:
            # Bucket count and bucket size both scale with the square root of the folder size.
            state.buckets[folder] = num_buckets = (
                2 ** isqrt(size_bytes // 1024).bit_length()
            )
            bucketed_df = df.selectExpr("*", f"{self._bucket(num_buckets)} AS _bucket")
            id_columns = [
                column for column in self.key if self._columns[column] == "string"
            ]
            # Rebalancing lets several tasks write the bucket of a hot key.
            rebalanced_df = packed(bucketed_df, *id_columns).hint(
                "rebalance", "_bucket"
            )
            sorted_df = unpack_ids(
                rebalanced_df.sortWithinPartitions("_bucket", *self.key), *id_columns
            )
            sorted_df.write.parquet(
                path, partitionBy="_bucket", compression=COMPRESSION_CODEC
            )
            return folder
        # A trial write uses the default codec so that its size is comparable to an extract's.
        df.write.parquet(path, compression=None if self._lookup else COMPRESSION_CODEC)
        if self._lookup and (size_bytes := files.size(path)) >= _MIN_BUCKETED_BYTES:
            folder = self._write(
                self.spark.read.schema(df.schema).parquet(path), state, size_bytes
            )
            files.remove(path)
        return folder

    def _bucket(self, num_buckets: int) -> str:
        cast_columns = ", ".join(
            f"CAST({name} AS {self._columns[name]})" for name in self._lookup
        )
        return f"int(pmod(xxhash64({cast_columns}), {num_buckets}))"

    def _path(self, folder: str) -> str:
        return f"{self._journal.path}/{folder}"

    def _state(self) -> _TableState:
        state = _TableState(**(self._journal.current() or {}))
        for folders in [*self._opened]:
            if not set(folders) <= set(state.folders):
                self._opened.pop(folders, None)
        return state

    def _publish(self, state: _TableState) -> None:
        buckets = {
            name: count
            for name, count in state.buckets.items()
            if name in state.folders
        }
        next_state = replace(
            state, version=state.version + 1, columns=self._columns, buckets=buckets
        )
        self._journal.publish(asdict(next_state), state.version)

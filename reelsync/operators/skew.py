"""Salted joins for skewed data, where one key accounts for a large share of all rows.

Adaptive query execution splits skewed partitions only for some plan shapes: not when the other
side is an aggregate, for example. These joins salt hot keys regardless of plan shape. If a side is
small enough for Spark to broadcast, salting is skipped and they add no overhead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, pmod, spark_partition_id, xxhash64

# Below this much input per core, a file scan has too few splits to keep every core busy.
_SPARSE_BYTES_PER_CORE = 16 * 2**20
# Minimum compressed input size that justifies a separate task or output file.
_MIN_BYTES_PER_TASK = 64 * 2**10

# The optimizer's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Key frequencies affect only partitioning, never results, so they are estimated from a sample
# of about one megabyte, subject to a minimum sampling fraction.
_PROFILED_BYTES = 2**20
_LEAST_PROFILED_FRACTION = 0.01
# A key must appear in the sample more often than this to be considered hot.
_MIN_SAMPLE_HITS = 8

_profile_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for scans but far too high for joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_known_size_bytes(*tables: DataFrame) -> int | None:
    """Return the tables' total size, or None unless each is a plain scan with size statistics."""
    plans = (df._jdf.queryExecution().optimizedPlan() for df in tables)
    size = sum(map(estimated_bytes, tables))
    is_known = size < _UNKNOWN_BYTES and all(
        plan.children().isEmpty() for plan in plans
    )
    return size if is_known else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across cores before costly per-row work; leave large ones as is."""
    num_tasks = _get_task_count_if_small(rows)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table, grouped by the number of salt buckets they need.

    Keys are identified by hash, which handles nulls and composite keys uniformly. A collision only
    causes a non-skewed key to be salted as well.
    """

    on: tuple[str, ...]
    slices: dict[int, list[int]]
    tasks_if_small: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        on: str | Sequence[str],
        keys_from: DataFrame | None = None,
    ) -> HotKeys:
        """Detect keys that fill more than half a shuffle partition, caching them per DataFrame.

        The number of hot keys is at most twice the partition count. If given, ``keys_from`` is
        sampled instead: a cheaper table with the same key columns and frequencies, usually the one
        that ``rows`` was derived from.
        """
        on = _as_tuple(on)
        if keys_from is not None and not fits_broadcast(rows):
            rows = keys_from
        if fits_broadcast(rows):
            return cls(on, {}, _get_task_count_if_small(rows))
        cached_profiles = _profile_cache.setdefault(rows, {})
        if on not in cached_profiles:
            cached_profiles[on] = cls(on, _group_hot_keys_by_salt_count(rows, on))
        return cached_profiles[on]

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, unless a key is hot, so later groupings on it share one shuffle."""
        if self.tasks_if_small:
            return rows.repartition(self.tasks_if_small, *self.on)
        return rows if self.slices else rows.repartition(*self.on)

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed ``rows`` to ``other``; ``how`` is inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join cannot be split on its left side")
        rows, other, salt_cols = self.split(rows, other, "_salt")
        joined = rows.join(other, [*self.on, *salt_cols], how)
        return joined.drop(*salt_cols) if salt_cols else joined

    def slice_count(self) -> str:
        """Return a SQL expression for the number of salt buckets that a row's key needs."""
        key_hash_expr = f"xxhash64({', '.join(self.on)})"
        when_clauses = " ".join(
            f"WHEN {key_hash_expr} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)}) THEN {count}"
            for count, key_hashes in self.slices.items()
        )
        return f"CASE {when_clauses} ELSE 1 END" if when_clauses else "1"

    def split(
        self, rows: DataFrame, other: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt hot keys in ``rows`` and replicate their matches in ``other`` to every salt bucket.

        Returns both sides and the name of the added join column, if any, as a list.
        """
        if not self.slices:
            return rows, other, []
        salt_count = self.slice_count()
        # The partition id spreads out exact duplicates. Unlike a random salt, it does not depend
        # on row order, so a retried task assigns each row the same salt as the failed attempt.
        row_hash = xxhash64(spark_partition_id(), *_hashable_columns(rows))
        row_salt = pmod(row_hash, expr(salt_count)).cast("int").alias(salt_col)
        all_salts = f"explode(sequence(0, {salt_count} - 1)) AS {salt_col}"
        return rows.select("*", row_salt), other.selectExpr("*", all_salts), [salt_col]


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``other``, which has few rows per key."""
    if fits_broadcast(other):
        return HotKeys(_as_tuple(on), {}).join(rows, other, how)
    return HotKeys.of(rows, on, keys_from).join(rows, other, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> DataFrame:
    """Inner-join two skewed DataFrames. A key that is hot on both sides is salted on both."""
    left, right, left_salt_cols = left_hot_keys.split(left, right, "_left_salt")
    right, left, right_salt_cols = right_hot_keys.split(right, left, "_right_salt")
    salt_cols = [*left_salt_cols, *right_salt_cols]
    return left.join(right, [*left_hot_keys.on, *salt_cols]).drop(*salt_cols)


def _hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns that contain no map or variant types, which Spark cannot hash."""
    names = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    if len(names) == len(rows.columns):
        return ["*"]
    return [f"`{name.replace('`', '``')}`" for name in names]


def _get_task_count_if_small(rows: DataFrame) -> int | None:
    size = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if size > cores * _SPARSE_BYTES_PER_CORE:
        return None
    return max(2, min(cores, size // _MIN_BYTES_PER_TASK))


def _group_hot_keys_by_salt_count(
    rows: DataFrame, on: Sequence[str]
) -> dict[int, list[int]]:
    max_hot_keys = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = _PROFILED_BYTES / max(estimated_bytes(rows), _PROFILED_BYTES)
    sampled_keys = rows.select(*on).sample(
        fraction=max(fraction, _LEAST_PROFILED_FRACTION), seed=0
    )
    counts = sampled_keys.selectExpr("xxhash64(*) AS key").rollup("key").count()
    top_counts = dict(
        counts.orderBy(desc("count"), "key").limit(max_hot_keys + 1).collect()
    )
    threshold = max(_MIN_SAMPLE_HITS, top_counts.pop(None, 0) / max_hot_keys)
    keys_by_salt_count = defaultdict(list)
    for key, count in top_counts.items():
        if count > threshold:
            keys_by_salt_count[2 ** ceil(log2(count / threshold))].append(key)
    return dict(keys_by_salt_count)


def _as_tuple(names: str | Sequence[str]) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names)

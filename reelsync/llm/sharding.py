"""Deterministic shuffling and sharding using a Feistel permutation of row numbers.

Rows are numbered in id order, and a seeded permutation of ``0 .. n - 1`` maps each row number to
its shuffled position. Positions are assigned to shards round-robin. As a result, shard sizes differ
by at most one row, slots are contiguous, and the mapping between row number and (shard, slot) can
be computed in either direction. The implementation uses only native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    eager_shuffle_cleanup,
)

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection on ``0 .. size - 1``.

    The Feistel network permutes the smallest square domain with at least ``size`` values (Black and
    Rogaway, "Ciphers with arbitrary finite domains", 2002). Out-of-range results are permuted again
    until they are in range (cycle walking). The domain has fewer than ``2 * sqrt(size)`` extra
    values, which bounds both the number of affected rows and the iterations per row, so cycle
    walking always runs to completion.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(row_number, self._encrypt)

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""
        return self._walk(position, self._decrypt)

    @property
    def _side(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        iterations = array_repeat(lit(0), self._side**2 - self.size)

        def cycle_walk(initial: Column) -> Column:
            in_range_value = aggregate(
                iterations,
                initial,
                lambda acc, _: when(acc < self.size, acc).otherwise(permute(acc)),
            )
            return when(initial < self.size, initial).otherwise(in_range_value)

        return transform(array(permute(value.cast("long"))), cycle_walk)[0]

    def _encrypt(self, value: Column) -> Column:
        def apply_round(value: Column, round_index: Column) -> Column:
            left, right = _divmod(value, self._side)
            return (
                right * self._side
                + (left + self._noise(round_index, right)) % self._side
            )

        return aggregate(lit(list(range(self.rounds))), value, apply_round)

    def _decrypt(self, value: Column) -> Column:
        def invert_round(value: Column, round_index: Column) -> Column:
            right, mixed = _divmod(value, self._side)
            return (
                pmod(mixed - self._noise(round_index, right), self._side) * self._side
                + right
            )

        return aggregate(lit(list(reversed(range(self.rounds)))), value, invert_round)

    def _noise(self, round_index: Column, half: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half), self._side
        )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    materialize_fn: Materialize = materialize,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it to every row.

    The result depends on the rows and the seed, not on input partitioning or order. Nulls and empty
    texts get no special treatment. Null ids are numbered first, and rows sharing an id are ordered
    by content hash; each duplicate row gets its own slot. Existing ``shard`` and ``slot`` columns
    are replaced. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered_df, row_count = _add_row_numbers(
        docs.drop("shard", "slot"), materialize_fn
    )
    position = FeistelPermutation(row_count, seed).forward(col("number"))
    slot, shard = _divmod(col("position"), num_shards)
    return numbered_df.select("doc", position.alias("position")).select(
        "doc.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and return the stored rows.

    Each shard is a ``shard=N`` partition directory written by multiple tasks. Reading its files in
    filename order yields the rows in slot order.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark, "zstd") as scratch, eager_shuffle_cleanup(spark):
        sharded_df = assign_shards(docs, num_shards, seed, scratch.materialize)
        sort_keys = ("shard", "slot")
        sorted_df = sharded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(output_dir)
        .to(sharded_df.schema.toNullable())
    )


def _add_row_numbers(
    docs: DataFrame, materialize_fn: Materialize
) -> tuple[DataFrame, int]:
    """Return ``(doc, number)`` with contiguous, zero-based row numbers, and the total row count.

    Rows are range-partitioned and sorted, and only per-partition row counts are collected. The
    input partition id is the last sort key, so heavily duplicated rows still spread across many
    partitions.
    """
    sort_keys = ("doc_id", "content", "origin")
    keyed_df = docs.select(
        struct("*").alias("doc"),
        "doc_id",
        xxhash64(struct("*").cast("string")).alias("content"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize_fn(
        sorted_df.select("doc", monotonically_increasing_id().alias("place"))
    )
    partition_id, local_index = _divmod(col("place"), 2**_ROW_BITS)
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(i, 0) for i in range(max(counts, default=0) + 1))
    offsets = list(accumulate(partition_sizes, initial=0))
    partition_offset = from_json(lit(str(offsets)), "array<bigint>")[
        partition_id.cast("int")
    ]
    return (
        indexed_df.select("doc", (partition_offset + local_index).alias("number")),
        offsets[-1],
    )


def _divmod(value: Column, divisor: int) -> tuple[Column, Column]:
    return call_function("div", value, lit(divisor)), value % divisor

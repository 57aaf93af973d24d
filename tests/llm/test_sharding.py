from collections import Counter, defaultdict
from itertools import count
from struct import pack

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from reelsync.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, extra_columns_preserved
from tests.support.plans import get_physical_plan


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def reference_feistel_position(index, size, seed):
    """Apply eight Feistel rounds in pure Python, cycle-walking until the result is below ``size``."""
    radix = next(radix for radix in count(1) if radix * radix >= size)
    while True:
        left, right = divmod(index, radix)
        for round_index in range(8):
            # Spark chains hashes: each value is hashed with the previous hash as its seed.
            round_hash = 42
            for value in (pack("<q", seed), pack("<i", round_index), pack("<q", right)):
                round_hash = xxh64_intdigest(value, round_hash)
            left, right = (
                right,
                (left + round_hash - 2**64 * (round_hash >= 2**63)) % radix,
            )
        if (index := left * radix + right) < size:
            return index


def test_shards_and_slots_match_reference_permutation(spark):
    ids = range(-30, 3 * 391, 3)
    rows = assign_shards(
        documents(spark, [(n, "text") for n in ids]), 7, seed=11
    ).collect()
    expected = {
        n: divmod(reference_feistel_position(index, len(ids), 11), 7)
        for index, n in enumerate(ids)
    }
    assert {row.doc_id: (row.slot, row.shard) for row in rows} == expected


# A size one above a perfect square has the most out-of-range values, so the longest cycle walks.
@pytest.mark.parametrize("size", [1, 2, 5, 10, 64, 65, 1025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_large_permutation_does_not_overflow(spark):
    permutation = FeistelPermutation(5 * 10**12 + 7)
    tail_df = spark.range(permutation.size - 50, permutation.size)
    rows = tail_df.select(
        "id", permutation.backward(permutation.forward(col("id")))
    ).collect()
    assert all(original == round_tripped for original, round_tripped in rows)


def test_shuffle_randomizes_order_and_depends_only_on_seed(spark, as_if_large):
    rows = [(3 * n, f"text {n}") for n in range(1000)]

    def get_positions(docs, seed):
        assigned = assign_shards(docs, 7, seed).collect()
        return {row.doc_id: row.slot * 7 + row.shard for row in assigned}

    baseline = get_positions(documents(spark, rows), 0)
    assert baseline == get_positions(documents(spark, rows[::-1]).repartition(5), 0)
    assert len(baseline.items() & get_positions(documents(spark, rows), 1).items()) < 10
    assert sorted(baseline.values()) == list(range(1000))
    assert abs(np.corrcoef(list(baseline), list(baseline.values()))[0, 1]) < 0.1


def test_assigns_slots_to_all_edge_case_rows(odd_docs, as_if_large):
    assigned_df = assign_shards(odd_docs, 4)
    rows = assigned_df.collect()
    assert Counter(tuple(row[:4]) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(rows, 4)
    assert extra_columns_preserved(rows, "shard", "slot")
    assert "Python" not in get_physical_plan(assigned_df)


def test_shard_files_are_sorted_by_slot(spark, tmp_path, as_if_large):
    docs = documents(spark, [(n, f"text {n}") for n in range(200)])
    written_rows = write_shards(docs, str(tmp_path / "shards"), 3).collect()
    assert all(row.text == f"text {row.doc_id}" for row in written_rows)
    assert_balanced_and_contiguous(written_rows, 3)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [s for file in files for s in pq.read_table(file)["slot"].to_pylist()] == [
        *range(67)
    ]


def test_empty_table(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path / "shards"), 3).collect() == []

"""Bloom filter prefiltering that separates out non-matching rows in the scan stage of a join.

When the keys are too large to broadcast, Spark shuffles the whole table, however few rows match.
A Bloom filter of bounded size is broadcast instead. It has no false negatives, but its false
positive rate grows with the number of keys, so an exact join must follow.

The keys are evaluated twice and must be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reelsync.operators.skew import estimated_bytes, fits_broadcast

# Each key sets a few bits in a single 64-bit word. Only non-zero words are broadcast.
_MOST_WORDS, _BITS_PER_KEY = 2**20, 4
# Below this size, shuffling the table is faster than building a filter.
_LEAST_SIFTED_BYTES = 2**19
# At or above this row-to-key size ratio, an extra scan is cheaper than shuffling full rows.
_MIN_PREFILTER_RATIO = 4


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches.

    Returns ``(df, None)`` if prefiltering is not worthwhile. Null keys may match each other.
    """
    key_types_match = all(
        df.schema[name].dataType == keys.schema[name].dataType for name in on
    )
    if not key_types_match or estimated_bytes(df) < _LEAST_SIFTED_BYTES:
        return df, None
    keys = keys.select(*on)
    if fits_broadcast(keys):
        return df, None
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"shiftright({key_hash}, 32) & {_MOST_WORDS - 1}"
    # shiftleft uses only the lowest six bits of the shift amount.
    bit_mask = " | ".join(
        f"shiftleft(1L, hash({n}, {key_hash}))" for n in range(_BITS_PER_KEY)
    )
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_contain = expr(f"({word_index}) = _word AND (({bit_mask}) & ~_bits) = 0")
    return tuple(
        df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def filter_possible_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return every row of ``df`` that matches ``keys``, possibly with false positives."""
    return prefilter_by_keys(df, keys, on)[0]


def exclude_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is not in ``keys``, using a null-safe anti join."""

    def null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        aliased = right.selectExpr(*(f"{name} AS _other_{name}" for name in on))
        return left.join(
            aliased, expr(" AND ".join(f"{c} <=> _other_{c}" for c in on)), how
        )

    candidates, non_matches = prefilter_by_keys(df, keys, on)
    if non_matches is None:
        return null_safe_join(df, keys, "left_anti")
    if estimated_bytes(df) < _MIN_PREFILTER_RATIO * estimated_bytes(df.select(*on)):
        return non_matches.union(null_safe_join(candidates, keys, "left_anti"))
    # Most candidates will be dropped, so shuffle only their keys to find the few false positives.
    false_positives = null_safe_join(candidates.select(*on), keys, "left_anti")
    return non_matches.union(
        null_safe_join(
            filter_possible_matches(candidates, false_positives, on),
            false_positives,
            "left_semi",
        )
    )

"""Find pairs of signatures that meet a collision threshold by merging posting lists with skips.

Each row is indexed under every ``(coordinate, value)`` of its signature. A probe row then merges
only its shortest posting lists, its prefix, in which every match must occur several times. The long
lists are skipped and checked only for the candidates that pass this filter (Li, Lu and Lu,
"Efficient merging and filtering algorithms for approximate string searches", 2008). Within a list,
a binary search skips the rows that do not need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelsync.llm.texts import concat_ranges, run_offsets, run_starts

Pairs = tuple[np.ndarray, np.ndarray]

# The prefix is sized so that every match occurs in at least this many of its posting lists.
_MIN_OCCURRENCES = 8
# Approximate batch sizes: rows indexed at a time (in whole tiles), and entries merged at a time.
_POSTED_ROWS, _MERGED_ENTRIES = 2**9, 2**17
_NEIGHBOUR_PASSES = 6


class Sketches:
    """Signatures truncated to one byte per coordinate. This can add collisions but never lose any."""

    def __init__(self, sketches: pa.Array, min_collisions: int):
        data = b"".join(sketches.to_numpy(False))
        self._values = np.frombuffer(data, np.uint8).reshape(len(sketches), -1)
        self._min_collisions = min_collisions

    def colliding(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Filter pairs of rows to those that meet the collision threshold."""
        is_match = (self._values[left] == self._values[right]).sum(
            axis=1
        ) >= self._min_collisions
        return left[is_match], right[is_match]

    def neighbours(self, tiles: np.ndarray) -> Iterator[Pairs]:
        """Yield pairs of rows in the same tile that are adjacent when sorted by a few coordinates.

        Near-duplicates tend to be adjacent in these orderings.
        """
        for offset in range(0, 2 * _NEIGHBOUR_PASSES, 2):
            order = np.lexsort([*self._values.T[offset : offset + 2], tiles])
            same_tile = np.flatnonzero(tiles[order[1:]] == tiles[order[:-1]])
            yield order[same_tile], order[same_tile + 1]

    def merged(self, tiles: np.ndarray, cohorts: np.ndarray) -> Iterator[Pairs]:
        """Yield each same-tile, cross-cohort pair of rows that meets the threshold, exactly once."""
        rows = np.lexsort([cohorts, tiles])
        tile_ends = _find_run_ends(tiles[rows])
        cohort_ends = np.minimum(_find_run_ends(cohorts[rows]), tile_ends)
        starts = run_starts(tiles[rows])
        starts = starts[cohort_ends[starts] < tile_ends[starts]]
        sizes = tile_ends[starts] - starts
        for chunk in _slice_by_size(sizes, _POSTED_ROWS):
            positions = concat_ranges(starts[chunk], sizes[chunk])
            offsets = positions - np.arange(len(positions))
            lower_bounds = cohort_ends[positions] - offsets
            upper_bounds = tile_ends[positions] - offsets
            yield tuple(
                map(
                    np.concatenate,
                    zip(*self._merge(rows[positions], lower_bounds, upper_bounds)),
                )
            )

    def _merge(
        self, rows: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield each row's matches among the ``rows`` in its ``[lower, upper)`` index range."""
        num_coordinates = self._values.shape[1]
        postings, starts, ends = _build_posting_lists(
            self._values[rows], lower_bounds, upper_bounds
        )
        min_occurrences = min(_MIN_OCCURRENCES, self._min_collisions)
        prefix_length = num_coordinates - self._min_collisions + min_occurrences
        prefix = np.sort((ends - starts) << 32 | starts, axis=1)[:, :prefix_length]
        lengths = prefix >> 32
        starts = prefix & 0xFFFFFFFF
        lengths[lengths[:, -min_occurrences] == 0] = 0
        total_lengths = lengths.sum(axis=1)
        probes = np.arange(len(rows)) << 32
        for chunk in _slice_by_size(total_lengths, _MERGED_ENTRIES):
            hits = postings[
                concat_ranges(starts[chunk].ravel(), lengths[chunk].ravel())
            ]
            packed_pairs = np.sort(
                np.repeat(probes[chunk], total_lengths[chunk]) | hits
            )
            pair_starts = run_starts(packed_pairs)
            candidates = packed_pairs[
                pair_starts[
                    np.diff(pair_starts, append=len(packed_pairs)) >= min_occurrences
                ]
            ]
            yield self.colliding(rows[candidates >> 32], rows[candidates & 0xFFFFFFFF])


def _build_posting_lists(
    values: np.ndarray, *bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the concatenated posting lists, then one array of offsets into them per bound.

    For each row and coordinate, the offset is where that posting list reaches the row's bound.
    """
    num_coordinates = values.shape[1]
    keys = (
        np.arange(num_coordinates, dtype=np.min_scalar_type(256 * num_coordinates)) << 8
        | values
    )
    order = np.argsort(keys, axis=None, kind="stable")
    postings = order // num_coordinates
    list_keys = keys.ravel()[order].astype(np.int64) << 32
    yield postings
    for bound in bounds:
        offsets = np.empty(len(order), np.int64)
        offsets[order] = np.searchsorted(
            list_keys | postings, list_keys | bound[postings]
        )
        yield offsets.reshape(values.shape)


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the exclusive end index of its run of equal values."""
    bounds = np.append(run_starts(values), len(values))
    return np.repeat(bounds[1:], np.diff(bounds))


def _slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices whose ``sizes``, excluding each slice's last element, sum to under ``limit``."""
    starts = run_starts(run_offsets(sizes) // limit)
    return map(slice, starts, [*starts[1:], len(sizes)])

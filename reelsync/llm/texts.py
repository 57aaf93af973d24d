"""Array utilities for text-processing tasks. Memory use is bounded regardless of text length."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")

SPACE, NEWLINE = ord(" "), ord("\n")
CHUNK_CHARS = 2**20

# Odd 64-bit constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Chunk:
    """Segments of consecutive texts in one code point array, each followed by a newline."""

    points: np.ndarray
    starts: np.ndarray  # start index of each segment in ``points``
    rows: np.ndarray  # row index of each segment's source text
    offsets: np.ndarray  # start offset of each segment in its source text

    def folded(self, categories: str) -> np.ndarray:
        """Lowercase code points in the given Unicode major categories; map the rest to spaces."""
        lookup = np.full(int(self.points.max()) + 1, SPACE, np.uint32)
        for code_point in np.flatnonzero(np.bincount(self.points)).tolist():
            if unicodedata.category(chr(code_point))[0] in categories:
                lookup[code_point] = ord(chr(code_point).lower()[0])
        return lookup.take(self.points)


def chunks(texts: pa.Array, chunk_size: int = CHUNK_CHARS) -> Iterator[Chunk]:
    """Yield the texts in order, in chunks of fewer than ``2 * chunk_size`` characters.

    Texts longer than ``chunk_size`` are split into segments, at line or word boundaries where
    possible. Split points depend only on the text itself. Null and empty texts produce no segments.
    """
    segments = (
        (segment, len(segment[2]) + 1) for segment in _split_texts(texts, chunk_size)
    )
    for batch in batch_by_weight(segments, chunk_size):
        rows, offsets, strings = zip(*batch)
        code_points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        starts = run_offsets(np.array([len(string) + 1 for string in strings]))
        yield Chunk(code_points, starts, np.array(rows), np.array(offsets))


def batch_by_weight(
    items: Iterable[tuple[T, int]], target_weight: int
) -> Iterator[list[T]]:
    """Batch ``(item, weight)`` pairs, yielding each batch once it reaches ``target_weight``."""
    batch, total_weight = [], 0
    for item, weight in items:
        batch.append(item)
        total_weight += weight
        if total_weight >= target_weight:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these lengths (exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - run_offsets(lengths), lengths) + np.arange(lengths.sum())


def normalize_whitespace(
    code_points: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-folded chunk with one space after each word, and the new segment lengths."""
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    return code_points[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash for each row of an unsigned integer matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


def _split_texts(texts: pa.Array, max_chars: int) -> Iterator[tuple[int, int, str]]:
    for row, value in enumerate(texts.cast(pa.large_binary())):
        text = (value.as_py() or b"").decode(errors="replace")
        start = 0
        while start < len(text):
            end = start + max_chars
            if end < len(text):
                end = (
                    text.rfind("\n", start, end) + 1
                    or text.rfind(" ", start, end) + 1
                    or end
                )
            yield row, start, text[start:end]
            start = end

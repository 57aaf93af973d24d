"""Prefix-free parsing: encode texts as sequences of phrase ranks and sort their suffixes.

A phrase spans from the start of one trigger to the end of the next, so only a text's last phrase
can be a prefix of another. Comparing texts is therefore equivalent to comparing their phrase ranks,
and each distinct phrase is sorted only once, however often it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from reelsync.llm.texts import run_offsets


@dataclass(frozen=True)
class PrefixFreeParse:
    """The prefix-free parse of a collection of texts."""

    dictionary: pa.Array  # distinct phrases in ascending order
    ranks: np.ndarray  # concatenated texts, encoded as dictionary indices
    lengths: np.ndarray  # number of phrases in each text

    @classmethod
    def of(
        cls, data: np.ndarray, sizes: np.ndarray, triggers: np.ndarray, window: int
    ) -> PrefixFreeParse:
        """Split concatenated non-empty texts at ``triggers``, ignoring any that span two texts."""
        text_starts = run_offsets(sizes)
        text_ends = np.cumsum(sizes)
        is_within_text = (
            triggers + window <= text_ends[text_ends.searchsorted(triggers, "right")]
        )
        is_phrase_start = np.zeros(len(data), bool)
        is_phrase_start[text_starts] = is_phrase_start[triggers[is_within_text]] = True
        phrase_starts = np.flatnonzero(is_phrase_start)
        text_idx = text_ends.searchsorted(phrase_starts, "right")
        phrase_ends = np.minimum(
            np.append(phrase_starts[1:], len(data)) + window, text_ends[text_idx]
        )
        encoded = extract_byte_strings(
            data, phrase_starts, phrase_ends - phrase_starts
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = np.argsort(order)[encoded.indices.to_numpy()]
        return cls(encoded.dictionary.take(order), ranks, np.bincount(text_idx))

    def suffix_ranks(self) -> np.ndarray:
        """Rank the suffix from each phrase to the end of its text, using prefix doubling."""
        positions = np.arange(len(self.ranks))
        text_ends = np.repeat(np.cumsum(self.lengths), self.lengths)
        ranks, depth = self.ranks, 1
        while depth < self.lengths.max():
            next_ranks = np.where(
                positions + depth < text_ends,
                ranks.take(positions + depth, mode="clip") + 1,
                0,
            )
            ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
            depth = 2 * depth
        return ranks

    def text_order(self) -> np.ndarray:
        """Return the indices that sort the texts in lexicographic byte order."""
        return np.argsort(self.suffix_ranks()[run_offsets(self.lengths)], kind="stable")


def extract_byte_strings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` into an Arrow binary array."""
    max_size = int(sizes.max(initial=1))
    windows = sliding_window_view(np.pad(data, (0, max_size)), max_size)[starts]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    buffers = map(
        pa.py_buffer, (offsets, windows[np.arange(max_size) < sizes[:, None]])
    )
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, *buffers])

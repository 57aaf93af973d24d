"""Word tokenization, n-gram hashing, and a Bloom filter over the hashes.

A word is a sequence of letters, marks and digits; case, punctuation and whitespace are ignored. In
scripts that are written without spaces, each character is treated as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.llm.texts import (
    SPACE,
    batch_by_weight,
    chunks,
    mix_hashes,
    hash_rows,
    run_offsets,
    normalize_whitespace,
)

MAX_HASHED_WORDS = 8

# Unicode ranges for Thai through Myanmar, Khmer, kana, and Han ideographs.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
    r"\U00020000-\U000323af]"
)

_GROUP_CHARS = 2**19
# Each hash sets four bits in one 64-bit cell: its high bits select the bit positions, and its low
# bits select the cell.
_BIT_SHIFTS = (40, 46, 52, 58)
_CELLS_PER_HASH = 4


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch."""

    def __init__(self, rows: Sequence[int], texts: Sequence[str]):
        self.rows = np.array(rows)
        self.counts = np.array([text.count(" ") for text in texts])
        self.starts = run_offsets(self.counts)
        self._data = "".join(texts).encode()
        space_offsets = np.flatnonzero(np.frombuffer(self._data, np.uint8) == SPACE)
        self._offsets = np.append(0, space_offsets + 1)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        self._hashes = np.pad(
            vocab_hashes[encoded.indices.to_numpy()], (0, MAX_HASHED_WORDS)
        )

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @classmethod
    def of(cls, texts: pa.Array) -> Iterator[TokenizedTexts]:
        """Tokenize ``texts`` in small batches of whole texts, skipping those with no words."""
        weighted_texts = (
            (indexed_text, len(indexed_text[1]))
            for indexed_text in _normalise_texts(texts)
        )
        return (
            cls(*zip(*batch)) for batch in batch_by_weight(weighted_texts, _GROUP_CHARS)
        )

    def text(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)`` as UTF-8, each followed by a space."""
        return self._data[self._offsets[start] : self._offsets[end]]

    def hashes(self, starts: np.ndarray | slice, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words beginning at each offset in ``starts``."""
        return mix_hashes(
            hash_rows(sliding_window_view(self._hashes, width)[: len(self)][starts])
        )


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter over 64-bit hashes. False positives increase once its size is capped."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, count: int, max_bytes: int) -> BloomFilter:
        """Build a filter of at most ``max_bytes`` from about ``count`` values in column ``hash``."""
        num_cells = (
            2 ** max(1, min(count * _CELLS_PER_HASH, max_bytes // 8)).bit_length() // 2
        )
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_cell = hashes.groupBy(expr(f"hash & {num_cells - 1} AS cell"))
        nonzero_cells = by_cell.agg(expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the set."""
        indices = np.arange(len(hashes))
        cells = self.cells[hashes & (len(self.cells) - 1)]
        for shift in _BIT_SHIFTS:
            hits = np.flatnonzero(cells >> (hashes >> shift & 63) & 1)
            indices = indices[hits]
            cells = cells[hits]
            hashes = hashes[hits]
        return indices


def _normalise_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(row, text)`` for each text with words, lowercased with one space after each word."""

    def iter_fragments() -> Iterator[tuple[int, str]]:
        for chunk in chunks(texts):
            code_points, lengths = normalize_whitespace(
                chunk.folded("LMN"), chunk.starts
            )
            decoded = code_points.tobytes().decode("utf-32-le")
            for row, start, length in zip(
                chunk.rows.tolist(), run_offsets(lengths), lengths
            ):
                if length:
                    yield row, decoded[start : start + length]

    for row, fragments in groupby(iter_fragments(), itemgetter(0)):
        text = "".join(fragment for _, fragment in fragments)
        spaced_text, num_replacements = _UNSPACED_SCRIPT_PATTERN.subn(r" \g<0> ", text)
        yield row, (
            spaced_text.replace("  ", " ").lstrip(" ") if num_replacements else text
        )

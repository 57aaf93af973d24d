"""Detect benchmark contamination in a corpus using approximate word-level matching.

An item may differ from a passage by up to ``k`` word edits. If it is split into ``k + 1`` pieces,
the pigeonhole principle guarantees that at least one piece matches exactly. The edit distance
around each exact piece hit is computed with Myers' bit-parallel algorithm ("A fast bit-vector
algorithm for approximate string matching based on dynamic programming", 1999). No match within the
edit budget is missed.

The corpus is scanned once, without a shuffle, against a Bloom filter of the pieces. Only the
passages around the hits are retained and joined to their items, so the benchmark can be of any size
and never has to fit in one process. Hashes are used only to generate candidates; distances are
computed on the actual words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from reelsync.llm.corpus import KEY_COLUMNS, key_columns, limit_text_batch_size, without
from reelsync.llm.hashed_words import MAX_HASHED_WORDS, BloomFilter, TokenizedTexts
from reelsync.llm.texts import mix_hashes, concat_ranges, run_starts
from reelsync.operators.skew import (
    HotKeys,
    fan_out_join,
    skew_join,
    repartition_if_small,
)
from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    eager_shuffle_cleanup,
)

DEFAULT_ERROR_RATE = 0.2
DEFAULT_FILTER_BYTES = 2**25
DEFAULT_MIN_ITEM_WORDS = 5

# Probe words in batches small enough for their hashes to fit in the CPU cache.
_PROBE_BATCH_WORDS = 2**14

_HITS_TYPE = pa.list_(pa.struct({"piece": pa.int64(), "at": pa.int64()}))
_PASSAGE_SCHEMA = pa.schema(
    {"offset": pa.int64(), "passage": pa.binary(), "hits": _HITS_TYPE}
)
_MATCH_COLUMNS = (*KEY_COLUMNS, "item_no", "item_id", "item_words", "offset")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = DEFAULT_ERROR_RATE,
    filter_bytes: int = DEFAULT_FILTER_BYTES,
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark (item_id, text)``.

    An item of ``item_words`` words may differ by up to ``floor(error_rate * item_words)``
    insertions, deletions or substitutions. ``distance`` is the minimum edit distance over all
    passages, and ``end_word`` is the exclusive end offset, in words, of the first passage at that
    distance. Documents are identified by ``doc_id`` and ``text_crc32``. See ``hashed_words`` for
    the tokenization rules.

    The broadcast Bloom filter uses at most ``filter_bytes``; a smaller filter sends more passages
    to the join but does not affect the result. A long text is searched in one piece, using several
    times its size in memory. Items and documents that are null or have no words never match. Null
    IDs are preserved, duplicate rows in either table count once, and other columns are ignored.
    The result is empty if either table is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(
        spark
    ), limit_text_batch_size(spark):
        materialize_fn = scratch.materialize
        items = materialize_fn(
            _prepare_benchmark_items(benchmark, Fraction(str(error_rate)))
        )
        pieces, prefilter = _build_piece_index(items, filter_bytes, materialize_fn)
        schema = from_arrow_schema(
            pa.schema([*((name, pa.int64()) for name in KEY_COLUMNS), *_PASSAGE_SCHEMA])
        )
        passages = docs.select(*key_columns(), "text").mapInArrow(
            prefilter.passages, schema
        )
        passages = materialize_fn(
            passages.withColumn("passage_no", monotonically_increasing_id())
        )
        prefilter.bloom.unpersist()
        candidates = materialize_fn(_find_candidate_alignments(passages, pieces))
        return materialize(
            _verify_candidates(candidates, items.drop("pieces"), passages.drop("hits"))
        )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = DEFAULT_ERROR_RATE,
    min_item_words: int = DEFAULT_MIN_ITEM_WORDS,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags, leaving the remaining rows unchanged.

    Items shorter than ``min_item_words`` words, such as "Yes.", are ignored because they also
    occur in clean text.
    """
    leaks = find_leaks(docs, benchmark, error_rate)
    return without(docs, leaks.where(col("item_words") >= min_item_words))


def find_best_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Bit ``i`` of ``vertical_pos`` or ``vertical_neg`` is set if the distance increases or decreases,
    respectively, from row ``i`` to the next in the current column of the dynamic-programming table.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & all_rows_mask
        vertical_neg = diagonal_zero & (horizontal_pos << 1) & all_rows_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _prepare_benchmark_items(benchmark: DataFrame, error_rate: Fraction) -> DataFrame:
    """Deduplicate items, drop those with no words, and add ``item_no``, ``budget`` and ``pieces``."""

    def split_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in TokenizedTexts.of(batch["text"]):
                budgets = np.array(
                    [int(error_rate * count) for count in words.counts.tolist()]
                )
                texts = [*map(words.text, words.starts, words.starts + words.counts)]
                columns = {"item_id": batch["item_id"].take(words.rows), "item": texts}
                columns |= {"item_words": words.counts, "budget": budgets}
                yield pa.record_batch(
                    columns | {"pieces": _split_into_pieces(words, budgets)}
                )

    distinct_items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text"
    ).distinct()
    items = distinct_items.mapInArrow(
        split_items,
        "item_id long, item binary, item_words long, budget long, "
        "pieces array<struct<gram: long, piece: long, place: long, width: long, reach: long>>",
    )
    return items.withColumn("item_no", monotonically_increasing_id())


def _split_into_pieces(items: TokenizedTexts, budgets: np.ndarray) -> pa.ListArray:
    """Split each item into ``budget + 1`` pieces, recording each word offset as ``place``.

    ``gram`` is the hash of a piece's first ``width`` words. ``reach`` is the search radius in words
    around a hit, rounded up to a power of two to limit the number of distinct values. ``piece`` is
    the combined hash of ``gram`` and ``reach``.
    """
    piece_counts = budgets + 1
    item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    offsets, ends = (
        items.counts[item_idx] * (piece_idx + delta) // piece_counts[item_idx]
        for delta in (0, 1)
    )
    widths = np.minimum(ends - offsets, MAX_HASHED_WORDS)
    ngram_hashes = np.zeros(len(item_idx), np.uint64)
    for width in np.unique(widths):
        ngram_hashes[widths == width] = items.hashes(
            (items.starts[item_idx] + offsets)[widths == width], width
        )
    radii = 2 ** np.ceil(np.log2(items.counts + budgets)).astype(np.int64)[item_idx]
    hashes = {
        "gram": ngram_hashes.view(np.int64),
        "piece": _hash_with_radius(ngram_hashes, radii).view(np.int64),
    }
    pieces = pa.record_batch(
        hashes | {"place": offsets, "width": widths, "reach": radii}
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(piece_counts)), pieces.to_struct_array()
    )


def _hash_with_radius(ngram_hashes: np.ndarray, radius: np.ndarray | int) -> np.ndarray:
    return mix_hashes(ngram_hashes + np.asarray(radius, np.uint64))


def _build_piece_index(
    items: DataFrame, max_bytes: int, materialize_fn: Materialize
) -> tuple[DataFrame, _PiecePrefilter]:
    """Build the table of all pieces and the prefilter used to find them in a corpus."""
    pieces = materialize_fn(items.selectExpr("item_no", "inline(pieces)"))
    stats = pieces.selectExpr("count(*)", "collect_set(width)", "collect_set(reach)")
    num_pieces, widths, radii = stats.first()
    hashes = pieces.selectExpr("explode(array(gram, piece)) AS hash")
    bloom = BloomFilter.of(hashes, 2 * num_pieces, max_bytes)
    return pieces, _PiecePrefilter(
        items.sparkSession.sparkContext.broadcast(bloom), widths, radii
    )


@dataclass(frozen=True)
class _PiecePrefilter:
    """Two-stage Bloom prefilter that probes piece prefixes first, then their search radii."""

    bloom: Broadcast[BloomFilter]
    widths: list[int]
    reaches: list[int]

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages around filter hits, prefixed with their documents' ``KEY_COLUMNS``."""
        for batch in batches:
            for words in TokenizedTexts.of(batch["text"]) if self.widths else ():
                starts, ngram_hashes = self._grams(words)
                for radius in self.reaches:
                    piece_hashes = _hash_with_radius(ngram_hashes, radius)
                    if len(hits := self.bloom.value.admitted(piece_hashes)):
                        row_indices, passage_batch = _extract_passages(
                            words, starts[hits], piece_hashes[hits], radius
                        )
                        columns = [
                            *batch.select(KEY_COLUMNS).take(row_indices).columns,
                            *passage_batch.columns,
                        ]
                        yield pa.record_batch(
                            columns, [*KEY_COLUMNS, *_PASSAGE_SCHEMA.names]
                        )

    def _grams(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted word offsets where a piece may start, and their n-gram hashes."""
        candidates = []
        for batch_start in range(0, len(words), _PROBE_BATCH_WORDS):
            for width in self.widths:
                ngram_hashes = words.hashes(
                    slice(batch_start, batch_start + _PROBE_BATCH_WORDS), width
                )
                hits = self.bloom.value.admitted(ngram_hashes)
                candidates.append((batch_start + hits, ngram_hashes[hits]))
        starts, ngram_hashes = map(np.concatenate, zip(*candidates))
        order = np.argsort(starts, kind="stable")
        return starts[order], ngram_hashes[order]


def _extract_passages(
    words: TokenizedTexts, starts: np.ndarray, piece_hashes: np.ndarray, radius: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return source row indices and passages covering all words within ``radius`` of the hits.

    Hits in the same bucket of ``radius`` words share a passage, so each word appears in at most
    three passages.
    """
    text_idx = words.starts.searchsorted(starts, "right") - 1
    text_starts = words.starts[text_idx]
    text_ends = (words.starts + words.counts)[text_idx]
    first_hits = run_starts(starts - (starts - text_starts) % radius)
    bounds = np.append(first_hits, len(starts))
    passage_starts = np.maximum(starts - radius, text_starts)[first_hits]
    passage_ends = np.minimum(starts + radius, text_ends)[bounds[1:] - 1]
    hit_offsets = starts - np.repeat(passage_starts, np.diff(bounds))
    hits = pa.record_batch(
        {"piece": piece_hashes.view(np.int64), "at": hit_offsets}
    ).to_struct_array()
    texts = [*map(words.text, passage_starts, passage_ends)]
    columns = [
        passage_starts - text_starts[first_hits],
        texts,
        pa.ListArray.from_arrays(bounds, hits),
    ]
    return words.rows[text_idx[first_hits]], pa.record_batch(
        columns, schema=_PASSAGE_SCHEMA
    )


def _find_candidate_alignments(passages: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the item's candidate start offsets for each passage and item that share a piece.

    A common phrase can occur in many passages and many items, skewing both sides of the join.
    """
    hits = passages.selectExpr("passage_no", "inline(hits)")
    joined = fan_out_join(
        hits, pieces, HotKeys.of(hits, "piece"), HotKeys.of(pieces, "piece")
    )
    starts = expr("sort_array(collect_set(at - place)) AS starts")
    return joined.groupBy("passage_no", "item_no").agg(starts)


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, passages: DataFrame
) -> DataFrame:
    with_passages = skew_join(
        repartition_if_small(candidates), passages, "passage_no", keys_from=candidates
    )
    pairs = skew_join(with_passages, items, "item_no", keys_from=candidates)
    schema = ", ".join(f"{name} long" for name in (*_MATCH_COLUMNS, "distance", "end"))
    best_match = expr("min(struct(distance, offset + end AS end_word)) AS best")
    matches = pairs.mapInArrow(_match_batches, schema).groupBy(
        *KEY_COLUMNS, "item_no", "item_id", "item_words"
    )
    return (
        matches.agg(best_match)
        .select(*KEY_COLUMNS, "item_id", "item_words", "best.*")
        .distinct()
    )


def _match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        input_columns = (
            batch[name].to_pylist() for name in ("item", "passage", "starts", "budget")
        )
        distances, ends = np.array([*map(_find_closest_match, *input_columns)]).T
        matches = batch.select(_MATCH_COLUMNS).append_column(
            "distance", pa.array(distances)
        )
        is_within_budget = distances <= batch["budget"].to_numpy()
        yield matches.append_column("end", pa.array(ends)).filter(is_within_budget)


def _find_closest_match(
    item: bytes, passage: bytes, starts: list[int], budget: int
) -> tuple[int, int]:
    """Return the edit distance and end offset of the item's first best match near ``starts``."""
    pattern = item.split()
    words = passage.split()
    results = []
    for start, end in _merge_search_windows(starts, len(pattern), budget):
        distance, relative_end = find_best_match(pattern, words[start:end])
        results.append((distance, start + relative_end))
    return min(results)


def _merge_search_windows(
    starts: list[int], length: int, budget: int
) -> list[list[int]]:
    """Return the windows that must contain any match near ``starts``, merging overlaps."""
    windows = []
    for start in starts:
        if windows and start - budget <= windows[-1][1]:
            windows[-1][1] = start + length + budget
        else:
            windows.append([max(0, start - budget), start + length + budget])
    return windows

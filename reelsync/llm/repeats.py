"""Exact substring deduplication using a suffix order built from a prefix-free parse.

A rolling hash marks some short windows as triggers, and each phrase extends to the end of the next
trigger (Boucher et al., "Prefix-free parsing for building big BWTs", 2019). Every corpus suffix is
then a phrase suffix followed by a suffix of the parse (the sequence of phrase ranks). Sorting the
suffixes of the dictionary (the distinct phrases) and of the parse, then combining the two ranks,
gives the corpus suffix order, in which equal substrings are adjacent.

Four properties make this a distributed job whose cost falls as the text gets more repetitive:

- Suffixes are only compared up to the minimum repeat length.
- Equal suffixes have the same first trigger, so suffixes are bucketed by trigger and each bucket is
  sorted independently. A unique trigger cannot be part of a repeat, so its text is never gathered.
- Equal phrases with equal continuations are deduplicated before sorting, keeping the earliest.
- Oversized buckets are split into ranges of both orders, which are sorted like any other bucket.

Hashes are only used for partitioning. Repeats are always identified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    struct,
)

from reelsync.llm.buckets import map_buckets
from reelsync.llm.corpus import key_columns, document_sort_key
from reelsync.llm.phrase_parse import PrefixFreeParse, extract_byte_strings
from reelsync.llm.texts import (
    GOLDEN_RATIO_64,
    batch_by_weight,
    mix_hashes,
    concat_ranges,
    run_offsets,
    run_starts,
)
from reelsync.operators.links import union_all
from reelsync.operators.skew import skew_join
from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

_DOC_KEY_COLUMNS = ["id", "version"]
# A run of consecutive substring offsets is packed into one integer: start * _RUN_BASE + size.
_RUN_BASE = 2**16
# Text is parsed in segments small enough for their hashes to fit in the CPU cache.
_SEGMENT_BYTES = 2**15
# Buckets with at most this many entries are not worth splitting.
_SMALL_BUCKET_SIZE = 1000


@dataclass(frozen=True)
class ParseConfig:
    """Settings for prefix-free parsing. Only ``length`` affects the deduplication result.

    ``length`` is the minimum repeat length and ``window`` is the trigger length, both in bytes.
    On average, one in ``modulus`` windows is a trigger. A substring with no trigger falls back to
    its minimum-hash window, so no phrase is longer than ``length``. Buckets with more than
    ``max_bucket`` distinct entries are split across tasks.
    """

    length: int = 100
    window: int = 32
    modulus: int = 100
    max_bucket: int = 100_000

    def __post_init__(self) -> None:
        if not 0 < self.window <= self.length < _RUN_BASE:
            raise ValueError(
                f"A trigger must fit in a repeat, and a repeat in {_RUN_BASE} bytes"
            )

    @property
    def max_lead(self) -> int:
        """The maximum lead: the number of bytes in a substring before its trigger."""
        return self.length - self.window

    def phrases(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Parse concatenated segments into phrases, grouping substrings by their first trigger.

        Returns each phrase's start offset, substring count, lead (bytes before the trigger) and
        trigger hash.
        """
        hashes = _rolling_hashes(data, self.window)
        positions = np.arange(len(hashes), dtype=np.uint64)
        sort_keys = (
            np.where(self._is_trigger(hashes), 0, hashes >> 32) << 32 | positions
        )
        starts = concat_ranges(run_offsets(sizes), sizes - self.length + 1)
        triggers = _sliding_minima(sort_keys, self.max_lead + 1).astype(np.uint32)[
            starts
        ]
        first_idx = run_starts(triggers)
        substring_counts = np.diff(first_idx, append=len(starts))
        return (
            starts[first_idx],
            substring_counts,
            triggers[first_idx] - starts[first_idx],
            hashes[triggers[first_idx]],
        )

    def parse(self, data: np.ndarray, sizes: np.ndarray) -> PrefixFreeParse:
        """Build the prefix-free parse of concatenated texts, each at least ``window`` bytes long."""
        triggers = []
        for start in range(0, len(data) - self.window + 1, _SEGMENT_BYTES):
            segment = data[start : start + _SEGMENT_BYTES + self.window - 1]
            is_trigger = self._is_trigger(_rolling_hashes(segment, self.window))
            triggers.append(start + np.flatnonzero(is_trigger))
        return PrefixFreeParse.of(data, sizes, np.concatenate(triggers), self.window)

    def _is_trigger(self, hashes: np.ndarray) -> np.ndarray:
        return hashes < 2**64 // self.modulus


def remove_repeats(docs: DataFrame, parsing: ParseConfig = ParseConfig()) -> DataFrame:
    """Deduplicate substrings and return every row with a ``repeats`` struct added or replaced.

    A byte of the UTF-8 text is removed if it lies in a substring of ``parsing.length`` bytes that
    also occurs earlier, either in a document with a smaller id or at a lower offset in the same
    one. Substrings may overlap, never cross documents, and are matched against the original input.
    The struct contains ``spans``, the maximal removed ranges as zero-based ``(start, end)`` byte
    offsets, and ``kept``, the remaining bytes. A span boundary may split a multi-byte character;
    use ``make_valid_utf8`` to repair it.

    Null text is treated as empty, and text shorter than ``parsing.length`` is unchanged. Duplicate
    rows count as one document and get the same result. Null ids sort last, and different texts with
    the same id are ordered by ascending checksum. An empty table produces an empty result.
    """
    spark = docs.sparkSession
    keyed_docs = docs.select(*key_columns(), struct("*").alias("doc"))
    keyed_docs = keyed_docs.select(document_sort_key().alias("key"), "doc").select(
        "key.*", "doc"
    )
    data = coalesce("doc.text", lit("")).cast("binary")
    texts = keyed_docs.select(*_DOC_KEY_COLUMNS, data.alias("data")).where(
        F.length("data") >= parsing.length
    )
    with ScratchSpace(spark, "zstd") as scratch, eager_shuffle_cleanup(spark):
        keep = scratch.materialize
        unique_runs = keep(
            _group_runs_by_document(_find_unique_trigger_phrases(texts, parsing))
        )
        entries = _deduplicate_entries(
            texts.join(unique_runs, _DOC_KEY_COLUMNS, "left"), parsing, keep
        )
        first_seen = _group_runs_by_document(
            _find_first_occurrences(entries, parsing, keep)
        )
        all_runs = flatten(collect_list("runs")).alias("runs")
        retained_runs = materialize(
            unique_runs.union(first_seen).groupBy(_DOC_KEY_COLUMNS).agg(all_runs)
        )

    @arrow_udf("struct<spans:array<struct<start:long,end:long>>,kept:binary>")
    def remove_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _remove_repeated_spans(texts, runs, parsing.length)

    updated_doc = col("doc").withField(
        "repeats", remove_spans_udf(data, coalesce("runs", array()))
    )
    return (
        keyed_docs.join(retained_runs, _DOC_KEY_COLUMNS, "left")
        .select(updated_doc.alias("doc"))
        .select("doc.*")
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    sorted_runs = expr("sort_array(collect_list(run)) AS runs")
    return (
        runs.repartition(*_DOC_KEY_COLUMNS).groupBy(_DOC_KEY_COLUMNS).agg(sorted_runs)
    )


def _find_unique_trigger_phrases(texts: DataFrame, parsing: ParseConfig) -> DataFrame:
    """Return ``(id, version, run)`` for phrases whose trigger is not shared by any other phrase."""

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, phrases in _parse_phrases(batch, parsing):
                yield phrases.select(["trigger", *_DOC_KEY_COLUMNS, "run"])

    phrases = texts.mapInArrow(
        parse_batches, "trigger long, id long, version long, run long"
    )
    position_aggs = (F.min(name).alias(name) for name in (*_DOC_KEY_COLUMNS, "run"))
    trigger_counts = phrases.groupBy("trigger").agg(
        count("*").alias("count"), *position_aggs
    )
    return trigger_counts.where("count = 1").select(*_DOC_KEY_COLUMNS, "run")


def _deduplicate_entries(
    texts: DataFrame, parsing: ParseConfig, keep: Materialize
) -> DataFrame:
    """Return each shared-trigger phrase's first occurrence, with the ``bytes`` its substrings cover."""

    def extract_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch["runs"]
            unique_positions = _encode_positions(
                runs.value_parent_indices().to_numpy(), runs.flatten().to_numpy()
            )
            unique_positions = np.append(unique_positions, np.iinfo(np.int64).max)
            for data, phrases in _parse_phrases(batch, parsing):
                positions = _encode_positions(
                    phrases["row"].to_numpy(), phrases["run"].to_numpy()
                )
                shared = phrases.filter(
                    unique_positions[np.searchsorted(unique_positions, positions)]
                    != positions
                )
                sizes = shared["run"].to_numpy() % _RUN_BASE + parsing.length - 1
                entry_bytes = extract_byte_strings(data, shared["at"].to_numpy(), sizes)
                yield shared.drop_columns(["row", "at"]).append_column(
                    "bytes", entry_bytes
                )

    schema = "id long, version long, run long, trigger long, lead long, bytes binary"
    # Materialize in text order: overlapping entries compress well, and the texts' shuffle can be freed.
    return _merged(
        keep(texts.mapInArrow(extract_entries, schema)).withColumnRenamed(
            "trigger", "bucket"
        )
    )


def _merged(entries: DataFrame) -> DataFrame:
    grouped = entries.groupBy("bucket", "lead", "bytes")
    earliest = grouped.agg(F.min(struct(*_DOC_KEY_COLUMNS, "run")).alias("place"))
    return earliest.select("bucket", "lead", "bytes", "place.*")


def _find_first_occurrences(
    entries: DataFrame, parsing: ParseConfig, keep: Materialize
) -> DataFrame:
    """Return ``(id, version, run)`` for the first occurrence of each substring in ``entries``."""
    entries, metrics = materialize_with_metrics(
        entries, expr("count(*) AS entries"), keep=keep
    )
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_bucket_size = min(
        parsing.max_bucket,
        max(_SMALL_BUCKET_SIZE, metrics["entries"] // num_partitions),
    )
    return map_buckets(
        _split_oversized_buckets(entries, parsing, max_bucket_size, keep),
        "bucket",
        partial(_select_earliest_suffixes, parsing),
        "id long, version long, run long",
    )


def _split_oversized_buckets(
    entries: DataFrame, parsing: ParseConfig, max_bucket_size: int, keep: Materialize
) -> DataFrame:
    """Split buckets larger than ``max_bucket_size``, keeping equal substrings in the same bucket.

    Each pass halves the band width for buckets that are still oversized. Bands inside a shared
    passage are deduplicated and bands outside it spread across buckets, so only a band that
    straddles the passage boundary needs to be split again.
    """
    completed = []
    band_width = 2 ** (parsing.max_lead + 1).bit_length() // 4
    while band_width:
        bucket_sizes = entries.groupBy("bucket").count()
        oversized = keep(
            bucket_sizes.where(col("count") > max_bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            break
        completed.append(skew_join(entries, oversized, "bucket", "left_anti"))
        to_split = skew_join(entries, oversized, "bucket", "left_semi")
        entries = keep(_merged(_split_into_bands(to_split, band_width, parsing)))
        band_width = band_width // 2
    return union_all([*completed, entries])


def _split_into_bands(
    entries: DataFrame, band_width: int, parsing: ParseConfig
) -> DataFrame:
    """Split entries into bands whose substrings have ``low`` to ``high`` bytes before the trigger.

    All substrings in a band share a core of bytes around the trigger, and equal substrings have
    equal cores. A core identifies a range of both the dictionary order and the parse order, and is
    hashed into the new bucket key.
    """
    min_lead = f"(lead - run % {_RUN_BASE} + 1)"
    low_expr = f"explode(sequence({min_lead} div {band_width} * {band_width}, lead, {band_width}L)) AS low"
    banded = entries.selectExpr("*", low_expr).selectExpr(
        "*",
        f"least(low + {band_width - 1}, {parsing.max_lead}) AS high",
        "greatest(lead - high, 0) AS skipped",
        f"lead - skipped - greatest(low, {min_lead}) + 1 AS strings",
    )
    core_expr = (
        f"substring(bytes, int(lead - low) + 1, {parsing.length} - int(high - low))"
    )
    return banded.selectExpr(
        f"xxhash64(bucket, low, {core_expr}) AS bucket",
        f"substring(bytes, int(skipped) + 1, int(strings) + {parsing.length - 1}) AS bytes",
        f"(run div {_RUN_BASE} + skipped) * {_RUN_BASE} + strings AS run",
        "lead - skipped AS lead",
        *_DOC_KEY_COLUMNS,
    )


def _parse_phrases(
    batch: pa.RecordBatch, parsing: ParseConfig
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield chunks of a batch's bytes with their phrases; ``at`` is a phrase's offset in its chunk.

    Long texts are split into overlapping segments such that each substring lies in exactly one.
    """

    def iter_segments() -> Iterator[tuple[tuple[int, int, bytes], int]]:
        for row, value in enumerate(batch["data"]):
            text = value.as_py()
            for start in range(0, len(text) - parsing.length + 1, _SEGMENT_BYTES):
                segment = text[start : start + _SEGMENT_BYTES + parsing.length - 1]
                yield (row, start, segment), len(segment)

    for group in batch_by_weight(iter_segments(), _SEGMENT_BYTES):
        rows, offsets, texts = zip(*group)
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([*map(len, texts)])
        starts, substring_counts, leads, triggers = parsing.phrases(data, sizes)
        segment_idx = np.searchsorted(np.cumsum(sizes), starts, "right")
        rows = np.take(rows, segment_idx)
        text_offsets = starts + (offsets - run_offsets(sizes))[segment_idx]
        columns = {name: batch[name].to_numpy()[rows] for name in _DOC_KEY_COLUMNS}
        columns |= {
            "run": text_offsets * _RUN_BASE + substring_counts,
            "trigger": triggers.view(np.int64),
        }
        yield data, pa.record_batch(
            columns | {"lead": leads, "row": rows, "at": starts}
        )


def _select_earliest_suffixes(
    parsing: ParseConfig, entries: pa.RecordBatch
) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets and return the earliest in each group of duplicates.

    Substrings with the same lead are sorted together: by phrase suffix rank in the dictionary,
    then by parse suffix rank, then by position.
    """
    entries = entries.sort_by(
        [(name, "ascending") for name in (*_DOC_KEY_COLUMNS, "run")]
    )
    leads = entries["lead"].to_numpy()
    starts, substring_counts = np.divmod(entries["run"].to_numpy(), _RUN_BASE)
    aligned = _align_at_trigger(entries["bytes"], leads, parsing)
    suffixes = aligned[:, parsing.max_lead :]
    sizes = substring_counts + parsing.length - 1 - leads
    parse_positions, parse_lcp = _rank_parse_suffixes(suffixes, sizes, parsing)

    is_first = np.zeros((len(entries), parsing.max_lead + 2), bool)
    for lead, phrase_ranks in enumerate(
        _rank_dictionary_suffixes(aligned, leads, parsing)
    ):
        entry_idx = np.flatnonzero((leads >= lead) & (leads - substring_counts < lead))
        parse_ranks = np.cumsum(parse_lcp < parsing.length - lead)[
            parse_positions[entry_idx]
        ]
        ranks = phrase_ranks[entry_idx] << 32 | parse_ranks
        corpus_order = np.argsort(ranks, kind="stable")
        earliest = entry_idx[corpus_order[run_starts(ranks[corpus_order])]]
        is_first[earliest, leads[earliest] - lead] = True

    rows, boundaries = np.nonzero(np.diff(is_first, axis=1, prepend=False))
    rows = rows[0::2]
    begins = boundaries[0::2]
    ends = boundaries[1::2]
    runs = (starts[rows] + begins) * _RUN_BASE + ends - begins
    return (
        entries.select(_DOC_KEY_COLUMNS).take(rows).append_column("run", pa.array(runs))
    )


def _align_at_trigger(
    entry_bytes: pa.Array, leads: np.ndarray, parsing: ParseConfig
) -> np.ndarray:
    """Return the entries' bytes as a matrix in which every trigger starts at column ``max_lead``.

    Rows are left-padded with zeros. Trailing bytes are arbitrary, as no substring extends into them.
    """
    padding = bytes(parsing.max_lead)
    data = np.frombuffer(
        b"".join([padding, *entry_bytes.to_numpy(False), padding]), np.uint8
    )
    window_starts = run_offsets(pc.binary_length(entry_bytes).to_numpy()) + leads
    matrix = sliding_window_view(data, parsing.max_lead + parsing.length)[window_starts]
    return matrix * (np.arange(matrix.shape[1]) >= parsing.max_lead - leads[:, None])


def _rank_parse_suffixes(
    suffixes: np.ndarray, sizes: np.ndarray, parsing: ParseConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's position in parse suffix order, and the longest common prefix (LCP) array.

    Each row of ``suffixes`` holds ``sizes`` bytes, starting at an entry's trigger. The LCP array
    gives the number of leading bytes that each sorted row shares with the previous one.
    """
    is_valid = np.arange(parsing.length) < sizes[:, None]
    order = parsing.parse(suffixes[is_valid], sizes).text_order()
    suffixes = suffixes[order]
    is_valid = is_valid[order]
    matches_previous = np.zeros((len(order), parsing.length + 1), bool)
    matches_previous[1:, :-1] = (
        (suffixes[1:] == suffixes[:-1]) & is_valid[1:] & is_valid[:-1]
    )
    return np.argsort(order), matches_previous.argmin(axis=1)


def _rank_dictionary_suffixes(
    aligned: np.ndarray, leads: np.ndarray, parsing: ParseConfig
) -> Iterator[np.ndarray]:
    """Yield the rank of every entry's phrase suffix for each lead, starting from 0.

    Each distinct phrase is ranked once, and the order for each lead is induced from the previous one.
    """
    phrases = aligned[:, : parsing.max_lead + parsing.window]
    _, unique_idx, phrase_idx = np.unique(
        _to_byte_strings(phrases), return_index=True, return_inverse=True
    )
    dictionary = phrases[unique_idx]
    max_leads = np.zeros(len(unique_idx), np.int64)
    np.maximum.at(max_leads, phrase_idx, leads)
    ranks = np.unique(
        _to_byte_strings(dictionary[:, parsing.max_lead :]), return_inverse=True
    )[1]
    yield ranks[phrase_idx]
    for lead in range(1, max_leads.max() + 1):
        active_idx = np.flatnonzero(max_leads >= lead)
        first_bytes = dictionary[active_idx, parsing.max_lead - lead].astype(np.int64)
        sort_keys = first_bytes << 32 | ranks[active_idx]
        ranks[active_idx] = np.unique(sort_keys, return_inverse=True)[1]
        yield ranks[phrase_idx]


def _remove_repeated_spans(
    texts: pa.Array, retained_runs: pa.Array, length: int
) -> pa.StructArray:
    """Remove the substrings that start in the gaps between runs of first occurrences."""
    spans, cleaned_texts = [], []
    for value, runs in zip(texts, retained_runs):
        text = value.as_py()
        starts, sizes = np.divmod(np.sort(runs.values.to_numpy()), _RUN_BASE)
        gap_starts = np.append(0, starts + sizes)
        gap_ends = np.append(starts, len(text) - length + 1)
        span_bounds = []
        for gap in np.flatnonzero(gap_starts < gap_ends):
            start, end = int(gap_starts[gap]), int(gap_ends[gap]) + length - 1
            if span_bounds and start <= span_bounds[-1]:
                span_bounds[-1] = end
            else:
                span_bounds += [start, end]
        bounds = [0, *span_bounds, len(text)]
        spans.append(list(zip(span_bounds[0::2], span_bounds[1::2])))
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))
        )
    span_lists = pa.array(
        spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    return pa.StructArray.from_arrays(
        [span_lists, pa.array(cleaned_texts, pa.binary())], ["spans", "kept"]
    )


def _rolling_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window by repeatedly doubling the width."""
    byte_hashes = mix_hashes(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).take(
        data
    )
    hashes, width = byte_hashes, 1
    for bit in f"{window:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 2**64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + byte_hashes[width:]
            width += 1
    return hashes


def _sliding_minima(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _encode_positions(rows: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Pack each batch row index and run start offset into one order-preserving integer."""
    return rows.astype(np.int64) << 32 | runs // _RUN_BASE


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()

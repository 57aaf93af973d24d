"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Compute a signature for each distinct shingle set. Two sets collide at a coordinate with
   probability equal to their Jaccard similarity, so similar sets are expected to collide at
   ``min_collisions`` or more coordinates.
2. Index each set under all its ``(coordinate, value)`` pairs. Prefix filtering then removes it from
   its ``min_collisions - 1`` longest posting lists, since a pair that reaches the threshold must
   also share one of the remaining lists (Chaudhuri, Ganti and Kaushik, "A primitive operator for
   similarity joins in data cleaning", 2006). This filters out common phrases and boilerplate.
3. Count collisions among the sets in each remaining list by merging their short posting lists,
   skipping long lists and already connected entries; see ``collisions``. Pairs that reach the
   threshold are merged into candidate groups.
4. Within each candidate group, verify pairs against the full shingle sets if they reach the
   threshold themselves and pass the size filter. Texts are fetched only for the candidates.

Posting lists and groups are never truncated or expanded into all pairs; see ``linking``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from reelsync.llm.buckets import slices
from reelsync.llm.collisions import Sketches
from reelsync.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    key_columns,
    document_sort_key,
    split_by_candidate_keys,
)
from reelsync.llm.linking import PairPredicate, find_similarity_components
from reelsync.llm.texts import (
    GOLDEN_RATIO_64,
    mix_hashes,
    concat_ranges,
    run_offsets,
    run_starts,
)
from reelsync.operators.skew import skew_join
from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    eager_shuffle_cleanup,
)

# A posting key stores the MinHash value in this many low bits and the coordinate in the high bits.
_VALUE_BITS = 40
# Compute signatures in slices small enough for their shingles to fit in the CPU cache.
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class MinHashJoin:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. ``miss_rate`` bounds the false negative probability for a pair
    exactly at that threshold; more similar pairs are missed far less often. Posting lists and
    groups are split into chunks of about ``chunk_sets`` sets or ``chunk_shingles`` shingles, which
    bounds task memory without affecting results.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-5
    chunk_sets: int = 256
    chunk_shingles: int = 250_000

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


def find_near_duplicate_clusters(
    docs: DataFrame, join: MinHashJoin = MinHashJoin()
) -> DataFrame:
    """Return ``(doc_id, text_crc32, n_shingles, component_id, kept)`` for every input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` marks
    the representative document with that id. Texts are split into words on ASCII whitespace, and
    only ASCII letters are lowercased. A text shorter than one shingle yields a single shingle of
    all its words.

    Texts without words, including null and empty ones, match nothing and are kept. Duplicate rows
    get identical results. Null ids sort last, and ties between different texts with the same id go
    to the lower checksum. Other columns are ignored, and empty input produces empty output. Each
    text is shingled in one piece, so its shingles must fit in a single task's memory.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark, "zstd") as scratch, eager_shuffle_cleanup(spark):
        keep = scratch.materialize
        # Signatures dominate scratch storage, so release each copy as soon as it is no longer needed.
        with ScratchSpace(spark, "zstd") as set_scratch:
            with ScratchSpace(spark, "zstd") as row_scratch:
                row_signatures = row_scratch.materialize(_with_signatures(docs, join))
                set_signatures = set_scratch.materialize(
                    _deduplicate_shingle_sets(row_signatures)
                )
                doc_digests = keep(row_signatures.drop("signature", "sketch"))
            shingle_sets = keep(set_signatures.drop("signature"))
            postings = keep(
                _build_prefix_postings(set_signatures, join, set_scratch.materialize)
            )
        candidates = find_similarity_components(
            postings,
            shingle_sets.selectExpr("node", "sketch AS payload"),
            partial(_build_collision_comparator, join.min_collisions),
            keep,
        )
        labels = _verify_candidates(
            candidates.join(shingle_sets, "node"), docs, join, keep
        )
        return materialize(
            _assign_document_clusters(doc_digests, shingle_sets, labels, keep)
        )


def drop_near_duplicates(
    docs: DataFrame, join: MinHashJoin = MinHashJoin()
) -> DataFrame:
    """Return one unmodified row per document marked ``kept`` by ``find_near_duplicate_clusters``."""
    clusters = find_near_duplicate_clusters(docs, join)
    duplicate_keys = materialize(
        clusters.groupBy(*KEY_COLUMNS, "kept").count().where("count > 1 OR NOT kept")
    )
    candidate_docs, unique_docs = split_by_candidate_keys(docs, duplicate_keys)
    retained_docs = join_results(
        candidate_docs, duplicate_keys.where("NOT kept"), "left_anti"
    )
    return unique_docs.union(retained_docs.dropDuplicates(["key"]).select("doc.*"))


def _with_signatures(docs: DataFrame, join: MinHashJoin) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, "text"):
            keys = {name: batch[name] for name in KEY_COLUMNS}
            yield pa.record_batch(keys | _compute_signatures(batch["text"], join))

    return docs.select(*key_columns(), expr("coalesce(text, '') AS text")).mapInArrow(
        compute_batch_signatures,
        "doc_id long, text_crc32 long, n_shingles long, digest binary, signature array<long>, "
        "sketch binary",
    )


def _deduplicate_shingle_sets(row_signatures: DataFrame) -> DataFrame:
    """Keep the first document for each distinct non-empty shingle set and assign it a ``node`` id."""
    first_doc = min_by(struct("*"), document_sort_key()).alias("first")
    shingle_sets = (
        row_signatures.where("n_shingles > 0").groupBy("digest").agg(first_doc)
    )
    return shingle_sets.select("first.*", monotonically_increasing_id().alias("node"))


def _build_prefix_postings(
    set_signatures: DataFrame, join: MinHashJoin, keep: Materialize
) -> DataFrame:
    postings = set_signatures.select("node", explode("signature").alias("group"))
    shared_lists = keep(postings.groupBy("group").count().where("count > 1"))
    frequency_rank = (
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, group) AS place"
    )
    ranked = postings.join(shared_lists, "group").selectExpr(
        "group", "node", frequency_rank
    )
    prefix_postings = ranked.where(col("place") >= join.min_collisions)
    return prefix_postings.select(
        "group", "node", lit(1 / join.chunk_sets).alias("load")
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, join: MinHashJoin, keep: Materialize
) -> DataFrame:
    candidate_keys = keep(candidates.select(*KEY_COLUMNS, "node", "label", "sketch"))
    texts, _ = split_by_candidate_keys(docs.select("doc_id", "text"), candidate_keys)
    candidate_docs = join_results(texts, candidate_keys, "inner")
    # Repeated words also use memory, so estimate the load from text length rather than set size.
    estimated_shingles = octet_length("doc.text") / 4
    load = greatest(estimated_shingles / join.chunk_shingles, lit(1 / join.chunk_sets))
    members = keep(
        candidate_docs.select(
            col("result.label").alias("group"),
            "result.node",
            least(load, lit(1.0)).alias("load"),
            struct("doc.text", "result.sketch").alias("payload"),
        ).dropDuplicates(["node"])
    )
    payloads = members.select("node", "payload")
    text_payloads = members.selectExpr("node", "payload.text AS payload")
    candidate_filter = partial(_filter_by_overlap_bound, text_payloads, join, keep)
    return find_similarity_components(
        members.drop("payload"),
        payloads,
        partial(_build_link_comparator, join),
        keep,
        candidate_filter,
    )


def _filter_by_overlap_bound(
    texts: DataFrame, join: MinHashJoin, keep: Materialize, members: DataFrame
) -> DataFrame:
    """Keep the members that share enough shingles with their group to possibly have a match.

    A member's shared shingle count gives an upper bound, ``reach``, on the size of any matching
    set. Two sets can match only if each one's size is within the other's bound. This prunes pages
    that share a template but differ in content.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, "payload"):
            shingle_sets = _ShingleSets.of(batch["payload"], join.shingle_words)
            member_keys = batch.select(["group", "node"]).take(
                np.repeat(range(len(batch)), shingle_sets.sizes)
            )
            yield member_keys.append_column(
                "shingle", shingle_sets.hashes[shingle_sets.numbers].view(np.int64)
            )

    member_texts = members.join(texts, "node")
    member_shingles = keep(
        member_texts.mapInArrow(explode_shingles, "group long, node long, shingle long")
    )
    by_shingle = member_shingles.groupBy("group", "shingle")
    shingle_freqs = by_shingle.agg(
        expr("count(*) AS holders"), expr("min(node) AS node")
    )
    unshared_counts = (
        shingle_freqs.where("holders = 1")
        .groupBy("node")
        .agg(expr("count(*) AS private"))
    )
    set_sizes = member_shingles.groupBy("group", "node").agg(expr("count(*) AS size"))
    max_match_size = f"(size - coalesce(private, 0)) * {100 + join.percent} div {join.percent} - size"
    bounds = keep(
        set_sizes.join(unshared_counts, "node", "left").withColumn(
            "reach", expr(max_match_size)
        )
    )

    # For each size limit, compute the maximum ``reach`` among members of at most that size.
    size_limits = bounds.selectExpr(
        "group", "stack(2, size, reach, reach, NULL) AS (limit, offered)"
    )
    max_bound_by_size = size_limits.groupBy("group", "limit").agg(
        expr("max(offered) AS offered")
    )
    running_max_bounds = max_bound_by_size.selectExpr(
        "group",
        "limit AS reach",
        "max(offered) OVER (PARTITION BY group ORDER BY limit) furthest",
    )
    candidates = bounds.join(keep(running_max_bounds), ["group", "reach"]).where(
        "furthest >= size"
    )
    return members.join(candidates, "node", "left_semi")


def _assign_document_clusters(
    doc_digests: DataFrame,
    shingle_sets: DataFrame,
    labels: DataFrame,
    keep: Materialize,
) -> DataFrame:
    labelled_sets = shingle_sets.join(labels, "node", "left").select(
        "digest", *KEY_COLUMNS, coalesce("label", "node").alias("label")
    )
    labelled_sets = keep(labelled_sets)
    representatives = labelled_sets.groupBy("label").agg(
        min_by(struct(*KEY_COLUMNS), document_sort_key()).alias("first")
    )
    representative_by_digest = skew_join(
        labelled_sets, keep(representatives), "label"
    ).select("digest", "first")
    representative = coalesce("first", struct(*KEY_COLUMNS))
    return skew_join(doc_digests, representative_by_digest, "digest", "left").select(
        *KEY_COLUMNS,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == struct(*KEY_COLUMNS)).alias("kept"),
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(
            batch, pc.binary_length(batch[text_col]).to_numpy(), _SLICE_BYTES
        )


@dataclass(frozen=True)
class _ShingleSets:
    """Concatenated shingle sets for a batch of texts, with a unique id for each distinct shingle."""

    numbers: np.ndarray  # shingle ids, sorted ascending within each set
    sizes: np.ndarray
    hashes: (
        np.ndarray
    )  # indexed by shingle id; unlike the ids, hashes are stable across tasks

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> _ShingleSets:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        word_counts = np.bincount(
            tokens.value_parent_indices().filter(is_word), minlength=len(texts)
        )
        vocabulary = [b"", *words.dictionary.cast(pa.large_binary()).to_numpy(False)]
        word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)

        # Pad non-empty texts shorter than one shingle with word id 0.
        padding = np.where(
            word_counts > 0, (shingle_words - word_counts).clip(min=0), 0
        )
        padded_ids = np.insert(
            words.indices.to_numpy() + 1, np.repeat(np.cumsum(word_counts), padding), 0
        )
        shingle_counts = (word_counts + padding - shingle_words + 1).clip(min=0)
        shingle_starts = concat_ranges(
            run_offsets(word_counts + padding), shingle_counts
        )
        shingle_ids = padded_ids[shingle_starts].astype(np.int64)
        hashes = word_hashes
        for offset in range(1, shingle_words):
            shingle_ids, pairs = pd.factorize(
                shingle_ids << 32 | padded_ids[shingle_starts + offset]
            )
            hashes = mix_hashes(
                hashes[pairs >> 32] * GOLDEN_RATIO_64 + word_hashes[pairs & 0xFFFFFFFF]
            )

        entries = np.sort(
            np.repeat(np.arange(len(texts)), shingle_counts) << 32 | shingle_ids
        )
        entries = entries[run_starts(entries)]
        return cls(
            entries & 0xFFFFFFFF,
            np.bincount(entries >> 32, minlength=len(texts)),
            hashes,
        )


def _compute_signatures(texts: pa.Array, join: MinHashJoin) -> dict[str, pa.Array]:
    """Compute each shingle set's size, 128-bit digest, posting keys and sketch (each key's low byte)."""
    shingle_sets = _ShingleSets.of(texts, join.shingle_words)
    hashes = shingle_sets.hashes[shingle_sets.numbers]
    has_words = shingle_sets.sizes > 0
    starts = run_offsets(shingle_sets.sizes)[has_words]
    coordinates = np.arange(join.coordinates, dtype=np.uint64)
    permutations = mix_hashes((coordinates + 1) * GOLDEN_RATIO_64) | 1
    min_hashes = np.zeros((len(texts), join.coordinates), np.uint64)
    for column, permutation in zip(min_hashes.T, permutations):
        column[has_words] = np.minimum.reduceat(hashes * permutation, starts)
    digests = np.zeros((len(texts), 2), np.uint64)
    digests[has_words] = np.add.reduceat([hashes, mix_hashes(hashes)], starts, axis=1).T
    posting_keys = (coordinates << _VALUE_BITS | min_hashes % 2**_VALUE_BITS).astype(
        np.int64
    )
    return {
        "n_shingles": pa.array(shingle_sets.sizes),
        "digest": pa.array(map(bytes, digests), pa.binary()),
        "signature": pa.array(list(posting_keys), pa.list_(pa.int64())),
        "sketch": pa.array(map(bytes, posting_keys.astype(np.uint8)), pa.binary()),
    }


def _build_collision_comparator(
    min_collisions: int, sketches: pa.Array
) -> tuple[Sketches, None]:
    return Sketches(sketches, min_collisions), None


def _build_link_comparator(
    join: MinHashJoin, payloads: pa.StructArray
) -> tuple[Sketches, PairPredicate]:
    """Build a comparator that checks Jaccard similarity only for pairs with enough collisions.

    Candidate groups are formed transitively, so not every pair in a group meets the threshold.
    """
    sketches = Sketches(payloads.field("sketch"), join.min_collisions)
    return sketches, _build_jaccard_predicate(join, payloads.field("text"))


def _build_jaccard_predicate(join: MinHashJoin, texts: pa.Array) -> PairPredicate:
    """Build a predicate that tests pairs of texts against the exact Jaccard threshold.

    Intersections use only shingles that occur in multiple texts, and are skipped for pairs with
    too few of those to reach the threshold.
    """
    shingle_sets = _ShingleSets.of(texts, join.shingle_words)
    is_shared = (np.bincount(shingle_sets.numbers) > 1)[shingle_sets.numbers]
    shared_ids = shingle_sets.numbers[is_shared]
    shared_counts = np.add.reduceat(
        is_shared, run_offsets(shingle_sets.sizes), dtype=np.int64
    )
    offsets = run_offsets(shared_counts)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return 100 * overlap >= join.percent * (
                shingle_sets.sizes[left] + shingle_sets.sizes[right] - overlap
            )

        candidate_idx = np.flatnonzero(
            meets_threshold(np.minimum(shared_counts[left], shared_counts[right]))
        )
        text_idx = np.column_stack([left, right])[candidate_idx].ravel()
        pair_idx = np.repeat(np.repeat(candidate_idx, 2), shared_counts[text_idx])
        entries = np.sort(
            pair_idx << 32
            | shared_ids[concat_ranges(offsets[text_idx], shared_counts[text_idx])]
        )
        common_entries = entries[1:][entries[1:] == entries[:-1]]
        return meets_threshold(np.bincount(common_entries >> 32, minlength=len(left)))

    return are_similar

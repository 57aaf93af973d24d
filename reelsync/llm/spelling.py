"""Group spelling variants by edit distance, using dynamic programming over a sorted vocabulary.

Each word is compared with the words after it in a sorted candidate list. Adjacent words share a
prefix, so the edit distance matrix rows for that prefix are reused, and only a three-cell band
around the diagonal is computed. Once a prefix exceeds edit distance 1, all words with that prefix
are pruned.

Each candidate list contains words of two consecutive lengths and covers the pairs whose first
mismatch falls within a window of positions. Words at edit distance 1 match before and after that
window, so a list too large for one task can be split without losing pairs: halve the window and
block the words on the prefix and suffix outside each half. Every pair is found in exactly one list.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from reelsync.llm.buckets import map_buckets
from reelsync.llm.texts import concat_ranges, run_offsets, run_starts
from reelsync.operators.links import union_all
from reelsync.operators.skew import skew_join, repartition_if_small
from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_BLOCKING_KEY = (
    "concat_ws(':', shorter, low, high, left(word, low), right(word, shorter - high))"
)
_NEIGHBOURS_SCHEMA = "word string, n bigint, n_near bigint, best string, best_n bigint"

# The sentinel is not a valid code point, so the two padding cells after each word match no letter.
_NO_LETTER, _PADDING = 2**32 - 1, 2
_BAND_OFFSETS = np.array([[-1], [0], [1]])
# Matrix row for the empty prefix. Its first cell is out of bounds, so it is set above distance 1.
_FIRST_ROW = [[2], [0], [1]]


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of ``letters`` at least ``min_length`` long.

    Only A to Z are lowercased. Null and empty texts produce no words, and duplicate rows are not
    deduplicated. Each text is processed whole, so all of its words must fit in a task's memory.
    """
    matches = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", explode(matches).alias("word"))
        .withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_frequency_ratio: float = 5,
    max_list_words: int = 4096,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` given one row per occurrence of a ``word``.

    The vocabulary consists of words with at least ``min_length`` code points whose frequency ``n``
    is at least ``min_count``. Two words are neighbours if they differ by one inserted, deleted or
    substituted code point. A word's ``form`` is its most frequent neighbour, with ties broken by
    code point order, provided it is at least ``min_frequency_ratio`` times as frequent; otherwise
    ``form`` and ``form_n`` are null. Its ``root`` is the last word in the chain of forms.

    Null and empty words and all other columns are ignored. Empty input produces an empty result.
    Word length is unlimited. ``max_list_words`` controls task size and does not affect the result.
    """
    if min_frequency_ratio <= 1 or min_length < 1:
        raise ValueError(
            "A form must be more frequent than its variants, and a word not empty"
        )
    spark = occurrences.sparkSession
    word_counts = (
        occurrences.where(length("word") >= min_length).groupBy("word").count()
    )
    with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(spark):
        materialize_fn = scratch.materialize
        vocabulary = materialize_fn(
            word_counts.toDF("word", "n").where(col("n") >= min_count)
        )
        candidate_lists = _build_candidate_lists(
            vocabulary, min_length, max_list_words, materialize_fn
        )
        neighbours = map_buckets(
            candidate_lists, "bucket", _find_neighbours, _NEIGHBOURS_SCHEMA
        )
        forms = materialize_fn(_select_preferred_forms(neighbours, min_frequency_ratio))
        forms_with_roots = forms.join(
            _resolve_roots(forms, materialize_fn), "word", "left"
        )
        return materialize(
            forms_with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def _build_candidate_lists(
    vocabulary: DataFrame, min_length: int, max_words: int, materialize_fn: Materialize
) -> DataFrame:
    """Block words into lists by the ``shorter`` of two lengths and a ``[low, high)`` window.

    Lists with a one-position window are not split further; their size is bounded by the alphabet.
    """
    lengths_expr = "explode(array(length(word), length(word) - 1)) AS shorter"
    pending_df = vocabulary.selectExpr("*", lengths_expr).where(
        f"shorter >= {min_length}"
    )
    pending_df = pending_df.selectExpr("*", "0 AS low", "shorter + 1 AS high")
    midpoint_expr = "int((low + high) div 2)"
    split_expr = f"inline(array(struct(low, {midpoint_expr} AS high), struct({midpoint_expr} AS low, high)))"
    completed_dfs = []
    while True:
        keyed_df = pending_df.selectExpr("*", f"{_BLOCKING_KEY} AS list")
        list_sizes = keyed_df.where("high - low > 1").groupBy("list").count()
        oversized_lists = materialize_fn(
            list_sizes.where(col("count") > max_words).select("list")
        )
        if oversized_lists.isEmpty():
            return union_all([*completed_dfs, keyed_df]).selectExpr(
                "*", "xxhash64(list) AS bucket"
            )
        completed_dfs.append(skew_join(keyed_df, oversized_lists, "list", "left_anti"))
        to_split_df = skew_join(keyed_df, oversized_lists, "list", "left_semi")
        pending_df = materialize_fn(
            to_split_df.selectExpr("word", "n", "shorter", split_expr)
        )


def _find_neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each word's neighbour count and most frequent neighbour within its candidate list.

    The batch must contain complete lists.
    """
    batch = batch.sort_by([("list", "ascending"), ("word", "ascending")])
    words, counts = batch["word"], batch["n"]
    lists = _SortedLists(
        words, run_starts(batch["list"].dictionary_encode().indices.to_numpy())
    )
    shorter = batch["shorter"].to_numpy()
    high = batch["high"].to_numpy()
    frequency_order = np.argsort(-counts.to_numpy(), kind="stable")
    ranks = np.argsort(frequency_order)

    n_near = np.zeros(len(batch), np.int64)
    best_rank = np.full(len(batch), len(batch) - 1)
    for left, right, prefix_length in lists.near_pairs():
        shorter_length = np.minimum(lists.lengths[left], lists.lengths[right])
        in_scope = (shorter_length == shorter[left]) & (prefix_length < high[left])
        for word, neighbour in (
            (left[in_scope], right[in_scope]),
            (right[in_scope], left[in_scope]),
        ):
            np.add.at(n_near, word, 1)
            np.minimum.at(best_rank, word, ranks[neighbour])
    best_indices = pa.array(frequency_order[best_rank], mask=n_near == 0)
    columns = [
        words,
        counts,
        n_near,
        words.take(best_indices),
        counts.take(best_indices),
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])


class _SortedLists:
    """Concatenated sorted lists of distinct words. Word lengths in a list differ by at most one.

    ``_shared`` stores each word's common prefix length with the previous word, or -1 at the start
    of a list and after the last list. For each letter past that prefix, ``_skips`` stores the index
    of the next word that does not share the prefix ending at that letter.
    """

    def __init__(self, words: pa.Array, list_starts: np.ndarray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._starts = run_offsets(self.lengths + _PADDING)
        positions = concat_ranges(self._starts, self.lengths)
        self._letters = np.full(
            len(positions) + _PADDING * len(words), _NO_LETTER, np.uint32
        )
        self._letters[positions] = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )

        word_idx = np.repeat(np.arange(len(words)), self.lengths)
        depth = positions - self._starts[word_idx]
        prev_word_letters = self._letters.take(
            self._starts[word_idx - 1] + depth, mode="clip"
        )
        mismatch_depth = np.where(
            self._letters[positions] == prev_word_letters, self.lengths[word_idx], depth
        )
        self._shared = np.append(
            np.minimum.reduceat(mismatch_depth, run_offsets(self.lengths)), -1
        )
        self._shared[list_starts] = -1

        # In depth order, words with a common prefix form a run that starts at an unshared letter.
        depth_order = np.argsort(depth, kind="stable")
        runs = np.flatnonzero((depth >= self._shared[word_idx])[depth_order])
        self._skips = np.zeros(len(self._letters), np.int64)
        self._skips[positions[depth_order[runs]]] = word_idx[
            depth_order[runs]
        ] + np.diff(runs, append=len(positions))

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of (word index, later word index, common prefix length) at edit distance 1.

        The scan is vectorised across all words: each iteration adds one row to every word's matrix.
        """
        matrices = np.zeros((len(_BAND_OFFSETS), len(self._letters)), np.uint8)
        matrices[:, self._starts] = _FIRST_ROW
        word = np.flatnonzero(self._shared[1:] >= 0)
        candidate = word
        depth = np.zeros_like(word)
        prefix_length = self.lengths[word]
        while len(word):
            word_pos = self._starts[word] + depth
            candidate_pos = self._starts[candidate] + depth
            mismatches = (
                self._letters[word_pos + _BAND_OFFSETS] != self._letters[candidate_pos]
            )
            matrices[:, word_pos + 1] = row = _next_edit_distance_row(
                matrices[:, word_pos], mismatches
            )
            depth = depth + 1

            is_pruned = row.min(axis=0) > 1
            is_complete = ~is_pruned & (depth == self.lengths[candidate])
            completed = np.flatnonzero(is_complete)
            matches = completed[
                row[self.lengths[word[completed]] - depth[completed] + 1, completed]
                == 1
            ]
            if len(matches):
                yield word[matches], candidate[matches], prefix_length[matches]

            should_advance = is_pruned | is_complete
            candidate = np.where(
                is_pruned, self._skips[candidate_pos], candidate + is_complete
            )
            depth = np.where(should_advance, self._shared[candidate], depth)
            prefix_length = np.where(
                should_advance, np.minimum(prefix_length, depth), prefix_length
            )
            active = depth >= 0
            word = word[active]
            candidate = candidate[active]
            depth = depth[active]
            prefix_length = prefix_length[active]


def _next_edit_distance_row(prev_row: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Compute the next row of a banded edit distance matrix, shifting the band one column right."""
    row = prev_row + mismatches
    np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
    for i in (1, 2):
        np.minimum(row[i], row[i - 1] + 1, out=row[i])
    return row


def _select_preferred_forms(
    neighbours: DataFrame, min_frequency_ratio: float
) -> DataFrame:
    meets_ratio = col("best_n") >= col("n") * min_frequency_ratio
    candidate = struct((-col("best_n")).alias("rank"), "best", "best_n")
    aggregated_df = neighbours.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"),
        F.min(when(meets_ratio, candidate)).alias("form"),
    )
    return aggregated_df.selectExpr(
        "word", "form.best AS form", "n", "n_near", "form.best_n AS form_n"
    )


def _resolve_roots(forms: DataFrame, materialize_fn: Materialize) -> DataFrame:
    """Return ``(word, root)`` for words with a form. Pointer jumping doubles the hops each pass."""
    edges = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        joined_df = skew_join(edges, edges.toDF("root", "further"), "root", "left")
        joined_df, metrics = materialize_with_metrics(
            joined_df, count("further").alias("moved"), keep=materialize_fn
        )
        edges = joined_df.selectExpr("word", "coalesce(further, root) AS root")
        changed = metrics["moved"]
    return edges

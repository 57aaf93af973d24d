"""SQL expressions that tokenize text and compute per-row term frequencies and positions."""

from __future__ import annotations

from reelsync.functions.sql import let, quoted

# Runs of letters, numbers and underscores. An apostrophe followed by letters does not split a word.
# The quantifiers are possessive so that very long tokens cannot overflow the regex engine's stack.
WORD_PATTERN = r"[\p{L}\p{N}_]++(?:['’]\p{L}++)*+"
_NAME_PART_PATTERN = r"[\p{L}\p{N}]++"


def words(text: str) -> str:
    """Split text into lowercase words, preserving order."""
    return f"regexp_extract_all(lower({text}), {quoted(WORD_PATTERN)}, 0)"


def name_key(name: str) -> str:
    """Normalize a person's name: lowercase it, drop punctuation and collapse whitespace."""
    return f"array_join(regexp_extract_all(lower({name}), {quoted(_NAME_PART_PATTERN)}, 0), ' ')"


def counted(terms: str) -> str:
    """Return ``(term, tf)`` for each distinct non-null element of an array."""
    agg_template = "struct(sorted[last] AS term, last - {first} + 1 AS tf)"
    return _aggregate_runs(f"sort_array(array_compact({terms}))", "", agg_template)


def located(terms: str) -> str:
    """Return ``(term, positions)`` for each distinct non-null element of an array."""
    occurrences = (
        f"transform({terms}, (term, at) -> if(term IS NULL, NULL, struct(term, at)))"
    )
    return _group_positions_by_term(occurrences)


def nested_term_positions(term_arrays: str) -> str:
    """Like :func:`located` for an array of arrays. A position is ``(element, position)``."""
    occurrence = "if(term IS NULL, NULL, struct(term, struct(element, position) AS at))"
    occurrences = (
        f"coalesce(transform(terms, (term, position) -> {occurrence}), array())"
    )
    all_occurrences = (
        f"flatten(transform({term_arrays}, (terms, element) -> {occurrences}))"
    )
    return _group_positions_by_term(all_occurrences)


def _group_positions_by_term(occurrences: str) -> str:
    positions = "transform(sequence({first}, last), i -> sorted[i].at)"
    agg_template = f"struct(sorted[last].term AS term, {positions} AS positions)"
    return _aggregate_runs(
        f"sort_array(array_compact({occurrences}))", ".term", agg_template
    )


def _aggregate_runs(sorted_array: str, key_path: str, agg_template: str) -> str:
    """Evaluate ``agg_template`` for each run of equal keys in a sorted array, avoiding a shuffle."""
    is_run_end = f"NOT item{key_path} <=> get(sorted, i + 1){key_path}"
    run_ends = (
        f"array_compact(transform(sorted, (item, i) -> if({is_run_end}, i, NULL)))"
    )
    body = agg_template.format(first="coalesce(get(lasts, n - 1) + 1, 0)")
    return let(
        "sorted",
        sorted_array,
        let("lasts", run_ends, f"transform(lasts, (last, n) -> {body})"),
    )

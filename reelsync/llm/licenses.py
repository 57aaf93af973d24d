"""Detect licences by sentence matching.

Each text is split into sentences, which are normalised and mapped to the IDs of known licence
sentences. Ordered rules then match the sequence of IDs (German, Manabe and Inoue, "A
sentence-matching method for automatic license identification of source code files", 2010). A
sentence must match in full: any words not covered by its pattern or one of its bounded slots
produce an unknown legal sentence. That breaks the sequence and invalidates an adjacent permissive
licence, so a modified licence is reported as unrecognised instead of being mistaken for the
original.

The scan is a single pass of Spark expressions with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from reelsync.llm import license_rules
from reelsync.llm.license_rules import (
    COPYLEFT,
    PERMISSIVE,
    RESERVED,
    RESTRICTED,
    LicenseRule,
)

UNKNOWN_SENTENCE = "unknown"
FAMILIES_BY_STRICTNESS = (RESERVED, RESTRICTED, COPYLEFT, PERMISSIVE)

# Split at terminal punctuation (except "v." for "version") or at a line with no words. Notices are
# hard-wrapped, so a single newline only splits before a sentence opener or after an SPDX tag.
_SENTENCE_OPENERS = "This|Copyright|Licen[cs]ed|Released|Distributed|Available|Permission|Redistribution|SPDX"
_SENTENCE_END = (
    rf"[.!?](?<!\b[vV]\.)\s|\n(?:[^\p{{L}}\p{{N}}\n]*+(?:\n|(?=(?:{_SENTENCE_OPENERS})\b))"
    r"|(?<=License-Identifier:[^\n]{1,120}\n))"
)
# A restriction applies to a notice if it is within this many sentences of it.
_NOTICE_WINDOW = 2
# For speed, each pattern starts with a simple character match and skips single spaces.
_NORMALISATION_RULES = (
    (r"\+(?<=\d\+)", " or later"),
    (r"[^\p{L}\p{N} ]+", " "),
    (r"licence", "license"),
    (r"v(?<=\bv|gplv)(?:er)? *(?=\d)", " version "),
    (r"  +", " "),
)
# A match must start at the beginning of a word or at the end of the previous match.
_WORD_START = r"(?:(?<![^ ])|\G)"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = license_rules.RULES,
    legal_cues: str = license_rules.LEGAL_CUES,
) -> DataFrame:
    """Add or replace a ``licensing`` struct column with these fields:

    - ``licenses``: the distinct licences found, in order of appearance. If a notice combines
      several or offers a choice, all of them are included.
    - ``family``: the strictest of their families. If no licence is found, it is ``unrecognised``
      when there are legal sentences and ``none`` otherwise.
    - ``sentence_ids``: the ID of every legal sentence, in order.
    - ``unmatched_ids``: the IDs that no rule matched, for manual review.

    Null or empty text yields empty lists and the family ``none``. The result depends only on
    ``text``, which is never truncated, so duplicate rows get identical results. Time and memory
    scale linearly with text length. Empty input produces empty output.
    """
    sentence_ids = _classify_sentences(
        col("text"), sentence_patterns, f"(?i){legal_cues}"
    )
    return docs.withColumn(
        "licensing", _let(sentence_ids, lambda ids: _apply_license_rules(ids, rules))
    )


def _classify_sentences(
    text: Column, sentence_patterns: Mapping[str, str], legal_cues: str
) -> Column:
    combined_pattern = (
        rf"{_WORD_START}(?:{_build_alternation(sentence_patterns.values())})\b"
    )
    unknown = lit([UNKNOWN_SENTENCE])
    empty_array = array().cast("array<string>")

    def get_sentence_id(matched_text: Column) -> Column:
        cases = (
            when(matched_text.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in sentence_patterns.items()
        )
        return coalesce(*cases)

    def classify_sentence(sentence: Column) -> Column:
        # Headings and list items lack a full stop, so one segment may hold several known sentences.
        matches = regexp_extract_all(
            _normalise_sentence(sentence), lit(combined_pattern), 0
        )

        def validate_matches(ids: Column) -> Column:
            masked = regexp_replace(
                _normalise_sentence(sentence), combined_pattern, "#"
            )
            flagged_ids = flatten(
                transform(ids, lambda sentence_id: array_prepend(unknown, sentence_id))
            )
            unmatched = when(sentence.rlike(legal_cues), unknown).otherwise(empty_array)
            matched = when(_is_fully_matched(masked, ids), ids).otherwise(flagged_ids)
            return when(size(ids) > 0, matched).otherwise(unmatched)

        return _let(transform(matches, get_sentence_id), validate_matches)

    def flag_restrictions(sentences: Column, id_lists: Column) -> Column:
        def flag_sentence(ids: Column, idx: Column) -> Column:
            window = (
                get(id_lists, idx + n)
                for n in range(-_NOTICE_WINDOW, _NOTICE_WINDOW + 1)
            )
            is_near_notice = exists(
                array(*window),
                lambda nearby_ids: get(nearby_ids, 0) != UNKNOWN_SENTENCE,
            )
            has_restriction = sentences[idx].rlike(
                f"(?i){license_rules.RESTRICTING_CUES}"
            )
            return when(
                (size(ids) == 0) & is_near_notice.eqNullSafe(True) & has_restriction,
                unknown,
            )

        flagged_lists = transform(
            id_lists, lambda ids, idx: coalesce(flag_sentence(ids, idx), ids)
        )
        return when(size(flatten(id_lists)) > 0, flatten(flagged_lists))

    def classify_all(sentences: Column) -> Column:
        return _let(
            transform(sentences, classify_sentence),
            lambda id_lists: flag_restrictions(sentences, id_lists),
        )

    return coalesce(_let(split(text, _SENTENCE_END), classify_all), empty_array)


def _is_fully_matched(masked: Column, ids: Column) -> Column:
    """Check that only slots and list numbers remain after masking matches with ``#``."""
    slot = lit(license_rules.SLOT)
    prefix = when(
        ids[0].rlike(f"^(?:{license_rules.IDS_WITH_SUBJECT})$"), slot
    ).otherwise("")
    suffix = when(element_at(ids, -1) == license_rules.IDS_WITH_NAME, slot).otherwise(
        ""
    )
    full_pattern = format_string(
        r"^(?:%s(?: \d\d?)? ?#)++%s(?: \d\d?)?$", prefix, suffix
    )
    return rlike(concat(lit(" "), masked), full_pattern)


def _build_alternation(patterns: Iterable[str]) -> str:
    """Build an ordered alternation, factoring out the ``GRANT`` prefix so it is tried only once."""

    def get_prefix(pattern: str) -> str:
        return license_rules.GRANT if pattern.startswith(license_rules.GRANT) else ""

    alternatives = []
    for prefix, group in groupby(patterns, get_prefix):
        suffixes = "|".join(f"(?:{pattern.removeprefix(prefix)})" for pattern in group)
        alternatives.append(f"{prefix}(?:{suffixes})")
    return "|".join(alternatives)


def _normalise_sentence(sentence: Column) -> Column:
    sentence = lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _apply_license_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialise the IDs as ``<id><id>``, then replace each rule's matches with ``[licence]``."""
    sequence = array_join(transform(ids, lambda name: format_string("<%s>", name)), "")
    rewritten = sequence
    for rule in rules:
        rewritten = regexp_replace(
            rewritten, _build_rule_pattern(rule), f"[{rule.license}]"
        )

    def build_report(result: Column) -> Column:
        licenses = array_distinct(regexp_extract_all(result, lit(r"\[(.*?)\]"), 1))
        families = [
            when(arrays_overlap(licenses, lit(family_licenses)), family)
            for family in FAMILIES_BY_STRICTNESS
            if (
                family_licenses := [
                    rule.license for rule in rules if rule.family == family
                ]
            )
        ]
        fallback_family = when(size(ids) > 0, "unrecognised").otherwise("none")
        return struct(
            licenses.alias("licenses"),
            coalesce(*families, fallback_family).alias("family"),
            ids.alias("sentence_ids"),
            regexp_extract_all(result, lit("<(.*?)>"), 1).alias("unmatched_ids"),
        )

    return _let(when(size(ids) > 0, rewritten).otherwise(""), build_report)


def _build_rule_pattern(rule: LicenseRule) -> str:
    def token_to_regex(token: str) -> str:
        sentence = f"<{re.escape(token.strip('!?'))}>"
        if token.startswith("!"):
            return f"(?!{sentence})"
        return f"(?:{sentence})?+" if token.endswith("?") else sentence

    preamble = "".join(f"(?:<{name}>)?" for name in license_rules.PREAMBLE)
    pattern = preamble + "".join(map(token_to_regex, rule.sentences.split()))
    unknown = f"<{UNKNOWN_SENTENCE}>"
    return (
        f"(?<!{unknown}){pattern}(?!{unknown})"
        if rule.family == PERMISSIVE
        else pattern
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]

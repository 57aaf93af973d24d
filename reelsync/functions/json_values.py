"""Parse and inspect JSON with an unknown schema, using Spark's variant type.

Spark's parser rejects keys longer than 50,000 characters and nesting deeper than 1,000 levels.
Rejected input is parsed again with those keys and values replaced by short placeholders. Each
placeholder includes a hash of the whole input, so it cannot collide with the input's own content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelsync.functions.sql import let, quoted

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_START_PATTERN = r"\A\s*+\{"
_QUOTE_SECOND_GROUP = '$1"$2"'


# Parser options: strict JSON only, with no length limit on strings or numbers.
_MAX_PARSER_LIMIT = 2**31 - 1
_STRICT_PARSER_OPTIONS = (
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxStringLen', '{_MAX_PARSER_LIMIT}', 'maxNumLen', '{_MAX_PARSER_LIMIT}'"
)
_TOO_LARGE_MESSAGE = "Well-formed JSON over 128 MiB cannot be read: "

_MAX_KEY_LENGTH = 50_000
# A value at depth _KEPT_LEVELS + 1 is replaced with a placeholder if it nests past _DEEPEST_LEVEL.
_KEPT_LEVELS, _DEEPEST_LEVEL = 100, 500
_EMPTY_PLACEHOLDERS = (
    "CAST(array() AS array<struct<stand_in: string, original: string>>)"
)


def allow_duplicate_keys(df: DataFrame) -> None:
    """Keep the last value of a duplicate object key instead of rejecting the whole input.

    Spark only exposes this as a session config that is read at execution time, so it remains set
    on the session of ``df``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: str, schema: str) -> str:
    """Parse ``text`` with the given ``schema``, returning null on failure."""
    return f"from_json({text}, '{schema}', map({_STRICT_PARSER_OPTIONS}))"


def parse_object(text: str) -> str:
    """Parse ``text`` into the struct ``(members, text, stand_ins, is_too_large)``, or null.

    ``members`` is a map, and is null unless the input is exactly one well-formed JSON object that
    fits in a variant. ``text`` is the string that was parsed, and ``stand_ins`` lists any
    placeholders substituted into it.
    """

    def build_result(parsed_text: str, placeholders: str, is_too_large: str) -> str:
        sentinel = "try_variant_get(pair[1], '$.end', 'string')"
        is_fully_parsed = (
            f"array_size(pair) = 2 AND {sentinel} = {_end_sentinel(parsed_text)}"
        )
        return (
            f"struct(if({is_fully_parsed}, {as_object('pair[0]')}, NULL) AS members, {parsed_text} AS"
            f" text, {placeholders} AS stand_ins, {is_too_large} AS is_too_large)"
        )

    def bind_parsed_pair(parsed_text: str, body: str) -> str:
        return let(
            "pair",
            parse_json(_wrap_with_sentinel(parsed_text, parsed_text), "array<variant>"),
            body,
        )

    is_rejected_object = (
        f"pair IS NULL AND flat.text RLIKE {quoted(_OBJECT_START_PATTERN)}"
    )
    retry_result = build_result(
        "flat.text", "concat(flat.stand_ins, keyed.stand_ins)", is_rejected_object
    )
    depth_limited = let(
        "flat",
        _replace_deep_values("keyed.text"),
        bind_parsed_pair("flat.text", retry_result),
    )
    validated = f"if({_has_valid_syntax('keyed.text')}, {depth_limited}, NULL)"
    fallback = let("keyed", _replace_long_keys(text), validated)
    return bind_parsed_pair(
        text,
        f"if(pair IS NULL, {fallback}, {build_result(text, _EMPTY_PLACEHOLDERS, 'false')})",
    )


def get_members(parsed: str) -> str:
    """Return the members of a :func:`parse_object` result.

    Oversized input fails the query so that it is not mistaken for malformed JSON.
    """
    error_expr = (
        f"raise_error(concat({quoted(_TOO_LARGE_MESSAGE)}, left({parsed}.text, 80)))"
    )
    return f"if({parsed}.is_too_large, {error_expr}, {parsed}.members)"


def restore_text(fragment: str, placeholders: str) -> str:
    """Replace the placeholders in a fragment of parsed text with their original content."""
    restore_step = (
        "(restored, swapped) -> replace(restored, swapped.stand_in, swapped.original)"
    )
    return f"aggregate({placeholders}, {fragment}, {restore_step})"


def restore_keys(keys: str, placeholders: str) -> str:
    """Replace the placeholders in an array of parsed keys with the original keys."""
    matches = f"""filter({placeholders}, swapped -> swapped.stand_in = concat('"', read_key, '"'))"""
    original = _decode_string_literal(f"get({matches}, 0).original")
    return f"transform({keys}, read_key -> coalesce({original}, read_key))"


def quote_numbers(text: str) -> str:
    """Quote the numbers in well-formed JSON so that parsing does not normalize 7.0 to 7."""
    pattern = quoted(rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})')
    return f"regexp_replace({text}, {pattern}, {quoted(_QUOTE_SECOND_GROUP)})"


def as_object(value: str) -> str:
    """Cast a JSON object to a map, returning null for any other value."""
    return f"try_cast({value} AS map<string, variant>)"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants, returning null for any other value."""
    return f"try_cast({value} AS array<variant>)"


def as_list(value: str) -> str:
    """Return a JSON array's elements, or wrap any other value in a single-element array."""
    return f"coalesce({as_array(value)}, array({value}))"


def is_absent(value: str) -> str:
    """Check whether a member is missing or a JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_scalar(value: str) -> str:
    return f"({as_array(value)} IS NULL AND {as_object(value)} IS NULL)"


def is_numeric(value: str) -> str:
    """Check whether a value is a number or a string in JSON number format."""
    pattern = quoted(rf"\A{_NUMBER_PATTERN}\z")
    return f"(string({value}) RLIKE {pattern} OR schema_of_variant({value}) = 'DOUBLE')"


def _wrap_with_sentinel(value: str, text: str) -> str:
    """Build a JSON array of ``value`` followed by a sentinel derived from ``text``.

    The parser ignores trailing content after a complete value. The sentinel is only parsed in its
    expected position if there was no trailing content.
    """
    return f"""concat('[', {value}, ',{{"end":', {_end_sentinel(text)}, '}}]')"""


def _end_sentinel(text: str) -> str:
    return f"string(xxhash64({text}))"


def _has_valid_syntax(text: str) -> str:
    """Check whether the parser can skip ``text`` at the start of an array, at any nesting depth."""
    wrapped = _wrap_with_sentinel(f"""concat('{{"skipped":[', {text}, ',0]}}')""", text)
    parser_options = (
        f"map({_STRICT_PARSER_OPTIONS}, 'maxNestingDepth', '{_MAX_PARSER_LIMIT}')"
    )
    sentinels = (
        f"from_json({wrapped}, 'array<struct<end: string>>', {parser_options}).end"
    )
    return f"{sentinels} = array(NULL, {_end_sentinel(text)})"


def _decode_string_literal(literal: str) -> str:
    """Decode a JSON string literal, returning null if it is invalid."""
    return f"get({parse_json(f"concat('[', {literal}, ']')", 'array<string>')}, 0)"


def _replace_long_keys(text: str) -> str:
    """Replace oversized keys with placeholders, returning ``(text, stand_ins)``.

    A malformed key is left in place so that the text still fails to parse.
    """
    pattern = quoted(rf'(?s){_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[^"]++|".*+')
    literal = "left(piece, length(piece) - 1)"
    is_long_key = f"""octet_length(piece) > {_MAX_KEY_LENGTH} AND piece LIKE '"%:'"""
    digest = f"sha2(concat(sha2({text}, 256), {_decode_string_literal(literal)}), 256)"
    placeholder = f"""if({is_long_key}, concat('"', {digest}, '"'), NULL) AS stand_in"""
    pieces = (
        f"transform(regexp_extract_all({text}, {pattern}, 0),"
        f" piece -> struct(piece, struct({placeholder}, {literal} AS original) AS swap))"
    )
    joined = "array_join(transform(pieces, p -> coalesce(p.swap.stand_in || ':', p.piece)), '')"
    placeholders = "filter(pieces.swap, swap -> swap.stand_in IS NOT NULL)"
    shortened = let(
        "pieces", pieces, f"struct({joined} AS text, {placeholders} AS stand_ins)"
    )
    unchanged = f"struct({text} AS text, {_EMPTY_PLACEHOLDERS} AS stand_ins)"
    return f"if(octet_length({text}) > {_MAX_KEY_LENGTH}, {shortened}, {unchanged})"


def _replace_deep_values(text: str) -> str:
    """Replace deeply nested values with placeholders, returning ``(text, stand_ins)``.

    The brackets in ``text`` must be balanced.
    """
    # Each segment ends at a bracket outside any string. Folding over them gives the byte offsets.
    pattern = quoted(rf'\G(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]')
    is_opening = "right(stretch, 1) IN ('[', '{')"
    end_offset = "walk.at + octet_length(stretch)"
    closes_deep_value = (
        f"walk.is_deep AND walk.level = {_KEPT_LEVELS + 1} AND NOT {is_opening}"
    )
    next_state = (
        f"struct({end_offset} AS at, walk.level + if({is_opening}, 1, -1) AS level,"
        f" if(walk.level = {_KEPT_LEVELS}, {end_offset} - 1, walk.opened) AS opened,"
        f" walk.level > if(walk.is_deep, {_KEPT_LEVELS}, {_DEEPEST_LEVEL}) AS is_deep,"
        f" if({closes_deep_value}, concat(walk.cuts, array(walk.opened, {end_offset})), walk.cuts) AS cuts)"
    )
    initial_state = (
        "struct(0 AS at, 0 AS level, 0 AS opened, false AS is_deep, array(0) AS cuts)"
    )
    segments = f"regexp_extract_all({text}, {pattern}, 0)"
    split_offsets = (
        f"aggregate({segments}, {initial_state}, (walk, stretch) -> {next_state}).cuts"
    )

    part_length = f"coalesce(get(found.cuts, n + 1), octet_length({text})) - cut"
    placeholder = (
        """if(n % 2 = 1, concat('"', found.digest, ':', n, '"'), NULL) AS stand_in"""
    )
    original = f"string(substring(found.bytes, cut + 1, {part_length})) AS original"
    parts = let(
        "found",
        f"struct({split_offsets} AS cuts, sha2({text}, 256) AS digest, binary({text}) AS bytes)",
        f"transform(found.cuts, (cut, n) -> struct({placeholder}, {original}))",
    )
    joined = "array_join(transform(parts, part -> coalesce(part.stand_in, part.original)), '')"
    placeholders = "filter(parts, part -> part.stand_in IS NOT NULL)"
    return let("parts", parts, f"struct({joined} AS text, {placeholders} AS stand_ins)")

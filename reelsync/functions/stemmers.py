"""English and Russian stemming as Spark expressions.

The rules are those of Porter, "An algorithm for suffix stripping" (1980), with its later
amendments, and of the Snowball Russian stemmer. They are matched against the reversed word:
each is then a regular expression anchored at the start, which rejects most words at their first
character, and its condition on the stem is a lookahead.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from reelsync.functions.sql import is_in, quoted, transform_chain


def _longest_suffix_pattern(suffixes: Iterable[str]) -> str:
    """Build a regex that matches the longest of ``suffixes`` in a reversed word."""
    longest_first = sorted(suffixes, key=len, reverse=True)
    return "(?:" + "|".join(suffix[::-1] for suffix in longest_first) + ")"


def _suffix_rule(
    suffixes: Collection[str], condition: str, replacement: str = "''"
) -> str:
    """Replace the longest matching suffix. If it fails ``condition``, no shorter one is tried."""
    pattern = quoted(f"^(?>{_longest_suffix_pattern(suffixes)}){condition}")
    # Check the last letters first so that most words skip the regex.
    if len(suffixes) <= 4:
        prefilter = " OR ".join(
            f"startswith(word, '{suffix[::-1]}')" for suffix in suffixes
        )
    else:
        min_length = min(map(len, suffixes))
        last_letters = sorted({suffix[::-1][:min_length] for suffix in suffixes})
        prefilter = is_in(f"left(word, {min_length})", last_letters)
    replaced = f"regexp_replace(word, {pattern}, {replacement})"
    return f"if(({prefilter}) AND word RLIKE {pattern}, {replaced}, word)"


def _suffix_rule_from_mapping(rules: Mapping[str, str], condition: str = "") -> str:
    cases = (
        f"WHEN startswith(word, '{suffix[::-1]}') THEN '{rules[suffix][::-1]}'"
        for suffix in sorted(rules, key=len, reverse=True)
    )
    return _suffix_rule(rules, condition, f"CASE {' '.join(cases)} END")


# Porter's suffixes, by step.
_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_1B = ("eed", "ed", "ing")
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

# A y that acts as a consonant is marked as Y while the rules run; input tokens are lowercase.
_CONSONANT_Y = "(^|[aeiouy])y"
_V, _C = "[aeiouy]", "[^aeiouy]"
_HAS_VOWEL = f"(?={_C}*+{_V})"
_MEASURE_OVER_0 = f"(?={_V}*+{_C}++{_V})"
_MEASURE_OVER_1 = f"(?={_V}*+{_C}++{_V}++{_C}++{_V})"
_ONE_SHORT_SYLLABLE = rf"[^aeiouywxY]{_V}{_C}++\z"
_NOT_EED = "(?<!dee)"
_ION_ONLY_AFTER_S_OR_T = "(?:(?<!noi)|(?=[st]))"
_NEEDS_FINAL_E = (
    f"(?={_longest_suffix_pattern(['at', 'bl', 'iz'])}|{_ONE_SHORT_SYLLABLE})"
)
_HALF_OF_DOUBLE_CONSONANT = r"(?:([^aeiouylsz])(?=\1)|Y(?=y))"

_PORTER_RULES = (
    _suffix_rule_from_mapping(_STEP_1A),
    _suffix_rule(["eed"], _MEASURE_OVER_0, "'ee'"),
    _suffix_rule(_STEP_1B, f"{_NOT_EED}{_HAS_VOWEL}{_NEEDS_FINAL_E}", "'e'"),
    _suffix_rule(_STEP_1B, f"{_NOT_EED}{_HAS_VOWEL}{_HALF_OF_DOUBLE_CONSONANT}?"),
    _suffix_rule(["y", "Y"], _HAS_VOWEL, "'i'"),
    _suffix_rule_from_mapping(_STEP_2, _MEASURE_OVER_0),
    _suffix_rule_from_mapping(_STEP_3, _MEASURE_OVER_0),
    _suffix_rule(_STEP_4, f"{_ION_ONLY_AFTER_S_OR_T}{_MEASURE_OVER_1}"),
    _suffix_rule(["e"], f"{_MEASURE_OVER_0}(?!{_ONE_SHORT_SYLLABLE})"),
    _suffix_rule(["l"], f"(?=l){_MEASURE_OVER_1}"),
)


def english_stem(token: str) -> str:
    """Return the Porter stem of a lowercase token, given as a column or lambda variable.

    Tokens under three characters are unchanged, and characters outside a-z count as consonants.
    """
    y_marked = f"regexp_replace({token}, {quoted(_CONSONANT_Y)}, {quoted('$1Y')})"
    word = f"reverse(if(contains({token}, 'y'), {y_marked}, {token}))"
    stem = f"replace(reverse({transform_chain(f'array({word})', 'word', _PORTER_RULES)}[0]), 'Y', 'y')"
    return f"if(substr({token}, -1) <= 'z' AND length({token}) >= 3, {stem}, {token})"


def strip_possessive(token: str) -> str:
    """Remove a trailing 's, written with a straight or curly apostrophe."""
    is_possessive = " OR ".join(
        f"endswith({token}, {quoted(ending)})" for ending in ("'s", "’s")
    )
    return f"if({is_possessive}, left({token}, length({token}) - 2), {token})"


# The Snowball Russian endings, by class. Those marked AFTER_A match only after а or я.
_GERUND_AFTER_A = "в вши вшись"
_GERUND = "ив ивши ившись ыв ывши ывшись"
_ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
_PARTICIPLE_AFTER_A = "ем нн вш ющ щ"
_PARTICIPLE = "ивш ывш ующ"
_REFLEXIVE = "ся сь"
_VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
_VERB = (
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю"
)
_NOUN = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я"
)
_SUPERLATIVE = "ейш ейше"
_DERIVATIONAL = "ост ость"

_RU_V = "[аеиоуыэюя]"
_RU_C = "[^аеиоуыэюя]"
_IN_RV = f"(?={_RU_C}*+{_RU_V})"
_IN_R2 = f"(?={_RU_V}*+{_RU_C}++{_RU_V}++{_RU_C}++{_RU_V})"


def _ending_pattern(endings: str, endings_after_a: str = "") -> str:
    """Build a regex for the longest ending of a class within RV (after the word's first vowel)."""
    pattern = _longest_suffix_pattern(endings.split()) + _IN_RV
    if endings_after_a:
        pattern += (
            f"|{_longest_suffix_pattern(endings_after_a.split())}(?=[ая]{_IN_RV})"
        )
    return f"(?:{pattern})"


# Every step of the Russian stemmer only removes letters, so the steps combine into one pattern.
_ADJECTIVAL = (
    f"{_ending_pattern(_ADJECTIVE)}{_ending_pattern(_PARTICIPLE, _PARTICIPLE_AFTER_A)}?"
)
_INFLECTION = f"(?:{_ADJECTIVAL}|{_ending_pattern(_VERB, _VERB_AFTER_A)}|{_ending_pattern(_NOUN)})"
_HALF_OF_DOUBLE_N = f"(?:н(?=н{_IN_RV}))"
_RUSSIAN_ENDINGS = (
    f"^(?:{_ending_pattern(_GERUND, _GERUND_AFTER_A)}|{_ending_pattern(_REFLEXIVE)}?{_INFLECTION}?)"
    f"{_ending_pattern('и')}?"
    f"(?:{_ending_pattern(_DERIVATIONAL)}{_IN_R2})?"
    f"(?:{_ending_pattern(_SUPERLATIVE)}{_HALF_OF_DOUBLE_N}?|{_HALF_OF_DOUBLE_N}|{_ending_pattern('ь')})?"
)


def russian_stem(token: str) -> str:
    """Return the Snowball Russian stem of a lowercase token, with ё normalized to е."""
    word = f"reverse(replace({token}, 'ё', 'е'))"
    stem = f"reverse(regexp_replace({word}, {quoted(_RUSSIAN_ENDINGS)}, ''))"
    return f"if(octet_length({token}) = length({token}), {token}, {stem})"

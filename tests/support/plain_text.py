"""Pure-Python reference implementation of the analyzer, used to verify the Spark expressions."""

from __future__ import annotations

from collections import Counter
from functools import cache

import regex

WORD_PATTERN = regex.compile(r"[\p{L}\p{N}_]+(?:['’]\p{L}+)*")


def tokens(text):
    return WORD_PATTERN.findall(text.lower()) if text else []


def standard_tokens(text):
    """Lowercase and split on Unicode word boundaries; keep tokens with a letter, digit or emoji."""
    lowered = "".join(character.lower()[0] for character in text or "")
    segments = regex.split(r"\b", lowered, flags=regex.WORD | regex.V1)
    return [
        s
        for s in segments
        if regex.search(r"[\p{L}\p{Nd}\p{Extended_Pictographic}]", s)
    ]


def terms(text, stop_words, tokenizer=tokens):
    """Return ``(position, term)`` pairs after stop word removal and stemming."""
    result = []
    for position, token in enumerate(tokenizer(text)):
        if token not in stop_words.english:
            stem = english(token)
            if stem not in stop_words.russian:
                result.append((position, russian(stem)))
    return result


@cache
def english(token):
    stem = porter_stem(token)
    return stem[:-2] if stem.endswith(("'s", "’s")) else stem


def _get_cv_pattern(word):
    cv_pattern = ""
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and cv_pattern.endswith("c"))
        cv_pattern += "v" if is_vowel else "c"
    return cv_pattern


def _porter_measure(stem):
    return _get_cv_pattern(stem).count("vc")


def _ends_with_cvc(stem):
    return _get_cv_pattern(stem).endswith("cvc") and stem[-1] not in "wxy"


def _find_longest_suffix(word, suffixes):
    return max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )


def _parse_suffix_rules(text):
    return dict(pair.split(">") for pair in text.split())


STEP_2_RULES = _parse_suffix_rules(
    "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e "
    "ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous "
    "aliti>al iviti>ive biliti>ble logi>log"
)
STEP_3_RULES = _parse_suffix_rules(
    "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"
)
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def _strip_tense_suffix(word):
    suffix = _find_longest_suffix(word, ["eed", "ed", "ing"])
    stem = word.removesuffix(suffix)
    if suffix == "eed":
        return word[:-1] if _porter_measure(stem) > 0 else word
    if not suffix or "v" not in _get_cv_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if len(stem) > 1 and stem[-1] == stem[-2] and _get_cv_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _porter_measure(stem) == 1 and _ends_with_cvc(stem) else stem


def porter_stem(word):
    if len(word) < 3:
        return word
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")
    word = _strip_tense_suffix(word)
    if word.endswith("y") and "v" in _get_cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules in (STEP_2_RULES, STEP_3_RULES):
        suffix = _find_longest_suffix(word, rules)
        if suffix and _porter_measure(word.removesuffix(suffix)) > 0:
            word = word.removesuffix(suffix) + rules[suffix]
    suffix = _find_longest_suffix(word, STEP_4_SUFFIXES)
    stem = word.removesuffix(suffix)
    if _porter_measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
        word = stem
    stem = word.removesuffix("e")
    if _porter_measure(stem) > 1 or (
        _porter_measure(stem) == 1 and not _ends_with_cvc(stem)
    ):
        word = stem
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word


RUSSIAN_VOWELS = "аеиоуыэюя"

# Russian endings by class: (endings that must follow а or я, unconditional endings).
RUSSIAN_ENDINGS = {
    "gerund": ("в вши вшись", "ив ивши ившись ыв ывши ывшись"),
    "reflexive": ("", "ся сь"),
    "adjective": (
        "",
        "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
    ),
    "participle": ("ем нн вш ющ щ", "ивш ывш ующ"),
    "verb": (
        "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
        "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт "
        "ены ить ыть ишь ую ю",
    ),
    "noun": (
        "",
        "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях "
        "ы ь ию ью ю ия ья я",
    ),
}


def _strip_ending(region, ending_class):
    """Strip the longest ending of the given class, or return None if the rule does not apply."""
    conditional, unconditional = (
        endings.split() for endings in RUSSIAN_ENDINGS[ending_class]
    )
    ending = _find_longest_suffix(region, conditional + unconditional)
    stem = region.removesuffix(ending)
    return (
        stem
        if ending in unconditional or (ending and stem.endswith(("а", "я")))
        else None
    )


def _first_not_none(*candidates):
    return next(candidate for candidate in candidates if candidate is not None)


def _strip_inflection(region):
    if (stem := _strip_ending(region, "gerund")) is not None:
        return stem
    region = _first_not_none(_strip_ending(region, "reflexive"), region)
    if (stem := _strip_ending(region, "adjective")) is not None:
        return _first_not_none(_strip_ending(stem, "participle"), stem)
    return _first_not_none(
        _strip_ending(region, "verb"), _strip_ending(region, "noun"), region
    )


@cache
def russian(word):
    word = word.replace("ё", "е")
    cv_pattern = "".join("v" if letter in RUSSIAN_VOWELS else "c" for letter in word)
    if "v" not in cv_pattern:
        return word
    syllable_ends = [match.end() for match in regex.finditer("vc", cv_pattern)]
    r2_start = syllable_ends[1] if len(syllable_ends) > 1 else len(word)
    prefix = word[: cv_pattern.index("v") + 1]
    region = _strip_inflection(word[len(prefix) :]).removesuffix("и")
    stripped = region.removesuffix(_find_longest_suffix(region, ["ост", "ость"]))
    if len(prefix + stripped) >= r2_start:
        region = stripped
    if region.endswith("ь"):
        return prefix + region[:-1]
    region = region.removesuffix(_find_longest_suffix(region, ["ейш", "ейше"]))
    return prefix + (region[:-1] if region.endswith("нн") else region)


def extract_film_terms(films, stop_words):
    """Return ``(id, field, position, term)`` for every term in the titles and descriptions."""
    return [
        (film.id, field, position, term)
        for film in films
        for field in ("title", "description")
        for position, term in terms(getattr(film, field), stop_words)
    ]


def count_term_frequencies(films, stop_words):
    """Count term occurrences by ``(field, term, id)``."""
    return Counter(
        (field, term, film_id)
        for film_id, field, _, term in extract_film_terms(films, stop_words)
    )

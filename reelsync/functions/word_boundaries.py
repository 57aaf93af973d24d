"""A search server's standard tokenizer: the word boundaries of Unicode Standard Annex #29.

Unlike the plain tokenizer, it keeps ``3.14``, ``u.s.a`` and a letter with its combining accent
whole, and makes tokens of emoji and of single ideographs.
"""

from __future__ import annotations

from reelsync.functions.sql import quoted

MAX_TOKEN_LENGTH = 255


def _char_class(code_points: str, properties: str = "") -> str:
    """A character class from hexadecimal code points and ranges, and from Unicode properties."""
    ranges = (
        "-".join(rf"\x{{{end}}}" for end in part.split("-"))
        for part in code_points.split()
    )
    return f"[{properties}{''.join(ranges)}]"


# The annex's Word_Break classes.
_EXTEND = _char_class(
    "AD 61C 180E 200C-200F 202A-202E 2060-2064 2066-206F FEFF FF9E-FF9F FFF9-FFFB 13430-1343F "
    "1BCA0-1BCA3 1D173-1D17A 1F3FB-1F3FF E0001 E0020-E007F",
    r"\p{M}",
)
_NUMERIC = _char_class("600-605 66B 6DD 890-891 8E2 19DA 110BD 110CD", r"\p{Nd}")
_CONNECTOR = _char_class("202F", r"\p{Pc}")
_MID_NUM_LET = "27 2E 2018-2019 2024 FE52 FF07 FF0E"
_MID_LETTER = _char_class(f"{_MID_NUM_LET} 3A B7 387 55F 5F4 2027 FE13 FE55 FF1A")
_MID_NUMBER = _char_class(
    f"{_MID_NUM_LET} 2C 3B 37E 589 60C-60D 66C 7F8 2044 FE50 FE54 FF0C FF1B"
)
_KATAKANA = _char_class("3031-3035 309B-309C 30A0 30FC FF70", r"\p{IsKatakana}")
_HEBREW_LETTER = r"[\p{Lo}&&\p{IsHebrew}]"

# Scripts written without spaces: each ideograph is a token, and so is each South-East Asian run.
_IDEOGRAPH = r"[\p{IsIdeographic}\p{IsHiragana}]"
_COMPLEX_CONTEXT = _char_class(
    "E01-E3A E40-E4E E81-ECE EDC-EDF 1000-103F 1050-108F 109A-109F 1780-17D3 17D7 17DC-17DD "
    "1950-1974 1980-19C9 19DE-19DF 1A20-1A7C 1AA0-1AAD A9E0-A9EF A9FA-A9FE AA60-AADF "
    "11700-1172B 1173A-1173B 1173F-11746"
)
_LETTER_LIKE = _char_class(
    "B8 2C2-2D7 2DE-2FF 55A-55C 55E 58A 5F3 70F 24B6-24E9 A708-A716 A720-A721 A789-A78A AB5B "
    "1F130-1F149 1F150-1F169 1F170-1F189",
    r"\p{L}\p{Nl}",
)
_LETTER = rf"[\p{{LC}}[{_LETTER_LIKE}&&[^{_IDEOGRAPH}{_KATAKANA}{_COMPLEX_CONTEXT}{_EXTEND}]]]"

# Unicode's pictographic ranges, and the letters that pair up into flags.
_PICTOGRAPH = _char_class(
    "A9 AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 2388 23CF 23E9-23F3 23F8-23FA "
    "24C2 25AA-25AB 25B6 25C0 25FB-25FE 2600-2605 2607-2612 2614-2685 2690-2705 2708-2712 2714 "
    "2716 271D 2721 2728 2733-2734 2744 2747 274C 274E 2753-2755 2757 2763-2767 2795-2797 27A1 "
    "27B0 27BF 2934-2935 2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D 3297 3299 1F000-1F0FF 1F18E "
    "1F191-1F19A 1F201-1F20F 1F21A 1F22F 1F232-1F23A 1F249-1F3FA 1F400-1F53D 1F546-1F64F "
    "1F680-1F6FF 1F7D5-1F7FF 1F90C-1F93A 1F93C-1F945 1F947-1FAFF"
)
_REGIONAL_INDICATOR = _char_class("1F1E6-1F1FF")

_MARKS = rf"(?:(?!\p{{ASCII}}){_EXTEND})*+"
_ALPHANUMERIC = "|".join(
    [
        f"{_HEBREW_LETTER}{_MARKS}(?:\"{_MARKS}(?={_HEBREW_LETTER})|'{_MARKS})",
        f"{_LETTER}{_MARKS}(?:{_MID_LETTER}{_MARKS}(?={_LETTER}))?",
        f"{_NUMERIC}{_MARKS}(?:{_MID_NUMBER}{_MARKS}(?={_NUMERIC}))?",
    ]
)
_WORD_RUN = f"(?:(?:{_ALPHANUMERIC})++|(?:{_KATAKANA}{_MARKS})++)"
_CONNECTOR_RUN = f"(?:{_CONNECTOR}{_MARKS})++"
_TOKEN = "|".join(
    [
        f"(?:(?<!{_CONNECTOR}){_CONNECTOR_RUN})?{_WORD_RUN}(?:{_CONNECTOR_RUN}{_WORD_RUN}?)*+",
        f"{_IDEOGRAPH}{_MARKS}",
        f"(?:{_COMPLEX_CONTEXT}{_MARKS})++",
        rf"{_PICTOGRAPH}{_MARKS}(?:(?<=\x{{200D}}){_PICTOGRAPH}{_MARKS})*+",
        f"(?:{_REGIONAL_INDICATOR}{_MARKS}){{2}}",
        r"[#*]\x{FE0F}?\x{20E3}",
    ]
)


def standard_tokens(text: str) -> str:
    """The lower-cased tokens of a text. One that is too long is cut into several."""
    # The server lower-cases each character by itself, which differs for just these two.
    lowered = f"lower(replace(replace({text}, 'İ', 'i'), 'Σ', 'σ'))"
    whole = f"regexp_extract_all({lowered}, {quoted(f'(?! )(?:{_TOKEN})')}, 0)"
    pieces = f"regexp_extract_all(token, '.{{1,{MAX_TOKEN_LENGTH}}}', 0)"
    cut = f"if(length(token) > {MAX_TOKEN_LENGTH}, {pieces}, array(token))"
    return f"flatten(transform({whole}, token -> {cut}))"

"""Sentence patterns for the licence scanner, and the rules that map them to licences.

Sentence patterns are Java regular expressions over normalised sentences: lower-case words and
numbers separated by single spaces. They follow each licence's standard notice through to the end
of each sentence. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"

# Keywords that flag an unmatched sentence as legal text. Known sentences do not need one.
LEGAL_CUES = (
    r"licen[cs]|copyright|redistribut|warrant[yi]|permission|advertising\W+materials|misrepresented"
    r"|rights\W+reserved|public\W+domain|creative\W+commons|gpl|cc\W+by|cc0"
)

# Keywords that are common in ordinary text but signal an extra condition near a licence notice.
RESTRICTING_CUES = (
    r"commercial|for\W+profit|forbid|prohibit|restrict|exclu[ds]|except|unless|provided\W+that"
    r"|\bonly\b|\bsolely|\bmust\b|\bshall\b|\b(?:may|can|do)\W*not\b|\bnot\W+(?:allowed|permitted)"
)

# A slot is a wildcard for a subject or a name: a few words, excluding negations and restrictions.
_LIMITING_WORDS = (
    "t|no|not|nor|none|nothing|neither|never|cannot|non|only|solely|but|except|unless|if|until"
    "|whether|was|were|would|formerly|previously|(?:non)?commercial\\w*"
)
SLOT = rf"(?: (?!(?:{_LIMITING_WORDS})\b)[\p{{L}}\p{{N}}]++){{0,12}}"
# IDs of the sentences that allow a leading slot (subject) or a trailing slot (name).
IDS_WITH_SUBJECT = (
    "under_.*|copyright|public_domain|gnu_as_is|no_copying|rights_reserved"
)
IDS_WITH_NAME = "copyright"


@dataclass(frozen=True)
class LicenseRule:
    """A licence and the sequence of sentence IDs that identifies it.

    ``name?`` is optional, and ``!name`` is a negative lookahead.
    """

    license: str
    family: str
    sentences: str


def _version(version: str) -> str:
    major, minor = version.split(".")
    return f" (?:version )?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def _with_optional_clauses(prefix: str, *clauses: str) -> str:
    """Build a sentence pattern whose trailing clauses may be omitted but not reworded."""
    return prefix + "".join(f"(?: {clause})?" for clause in clauses)


def _gnu_names() -> dict[str, tuple[str, str]]:
    titles = {
        "AGPL": ("affero general public license|agpl", ["3.0"]),
        "LGPL": (
            "(?:lesser|library) general public license|lgpl",
            ["2.1", "2.0", "3.0"],
        ),
        "GPL": ("general public license|gpl", ["2.0", "3.0"]),
    }
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?later"
    names = {}
    for short_name, (title, versions) in titles.items():
        for version in versions:
            pattern = f"(?:gnu )?(?:{title}){publisher}{_version(version)}"
            names[f"{short_name}-{version}-or-later"] = (COPYLEFT, pattern + or_later)
            names[f"{short_name}-{version}-only"] = (COPYLEFT, pattern)
    return names


def _creative_commons_names() -> dict[str, tuple[str, str]]:
    terms = {
        "NC": "nc|non ?commercial",
        "SA": "sa|share ?alike",
        "ND": "nd|no ?deriv(?:ative)?s",
    }
    families = {
        "BY-NC-ND": RESTRICTED,
        "BY-NC-SA": RESTRICTED,
        "BY-NC": RESTRICTED,
        "BY-ND": RESTRICTED,
        "BY-SA": COPYLEFT,
        "BY": PERMISSIVE,
    }
    names = {}
    for variant, family in families.items():
        conditions = "".join(f" (?:{terms[term]})" for term in variant.split("-")[1:])
        for version in ("4.0", "3.0", "2.5", "2.0"):
            pattern = f"(?:cc by|creative commons attribution){conditions}(?: license)?"
            names[f"CC-{variant}-{version}"] = (family, pattern + _version(version))
    return names


# SPDX ID -> (family, name pattern). Longer names must be listed before their prefixes.
_LICENSE_NAMES = {
    **_gnu_names(),
    **_creative_commons_names(),
    "Apache-2.0": (PERMISSIVE, f"apache(?: software)?(?: license)?{_version('2.0')}"),
    "MPL-2.0": (COPYLEFT, f"(?:mozilla public license|mpl){_version('2.0')}"),
    "EPL-2.0": (COPYLEFT, f"(?:eclipse public license|epl){_version('2.0')}"),
    "BSL-1.0": (PERMISSIVE, f"(?:boost software license|bsl){_version('1.0')}"),
    "BSD-4-Clause": (PERMISSIVE, "bsd 4 clause|(?:4 clause|original) bsd"),
    "BSD-3-Clause": (PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "BSD-2-Clause": (PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "MIT-0": (PERMISSIVE, "mit 0|mit no attribution"),
    "MIT": (PERMISSIVE, "mit"),
    "Zlib": (PERMISSIVE, "zlib"),
    "ISC": (PERMISSIVE, "isc"),
    "CC0-1.0": (PERMISSIVE, "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?"),
    "Unlicense": (PERMISSIVE, "unlicense"),
}

# An "and" or "or" directly after a known sentence extends its grant to another licence.
_LICENSE_CONJUNCTION = (
    r"\G(?: only)?(?: license)? (?:and or|and|or)(?: under)?(?: the)?"
)
GRANT = (
    # A cheap lookahead on the second word skips the costly negation lookbehind at most positions.
    "(?:(?=[a-z]++ (?:under|it|to|by) )(?<!not |n t |not be |never |no longer )"
    "(?:(?:licensed|released|distributed|published|provided|available|modify it|file to you) under"
    r"|(?:(?:governed|covered) by|subject to)(?!(?: the)? (?:mit|isc)\b(?! license)))"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?"
    f"|spdx license identifier|^license|{_LICENSE_CONJUNCTION})"
)
_CLAUSES_AFTER_NAME = (
    "only",
    "version",
    "international",
    "(?:public )?licenses?",
    "at your option",
    "the license",
    "you may not use this file except in compliance with the license",
    "(?:that can be found in|see) (?:the )?license(?: txt| md)?(?: file)?(?: for details)?",
)
_AS_IS = f"(?:the|this) software is provided(?: by{SLOT})? as is"
_CONDITIONS = "this list of conditions and the following disclaimer"
_GNU_LICENSE = r"the gnu (?:\w+ )?general public license"

# Disclaimers vary in wording but use only this vocabulary.
_DISCLAIMING_WORDS = """
    a action advised all an and any are arising author authors business but caused claim connection
    consequential contract damage damages data dealings direct disclaimed even exemplary express
    fitness for from goods however if implied in incidental including indirect infringement
    interruption kind liability limited loss merchantability negligence non noninfringement not of
    on or other otherwise out particular performance possibility procurement profits purpose regard
    resulting services software special strict substitute such the theory this to tort tortious use
    warranties warranty way whatsoever whether with
""".split()
_DISCLAIMER_BODY = rf"(?: (?:{'|'.join(_DISCLAIMING_WORDS)})\b){{0,80}}+"

# The full text of a GNU licence starts with its name and date.
_GNU_TITLES = {
    name: entry for name, entry in _gnu_names().items() if name.endswith("-only")
}

# Sentence ID -> pattern. If two patterns match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    **{
        f"under_{name}": _with_optional_clauses(
            f"{GRANT} (?:{pattern})", *_CLAUSES_AFTER_NAME
        )
        for name, (_, pattern) in _LICENSE_NAMES.items()
    },
    **{
        f"title_{name}": rf"^{pattern}(?: \d\d)? (?:february|june|november) \d{{4}}"
        for name, (_, pattern) in _GNU_TITLES.items()
    },
    "heading": "^(?:the )?(?:mit|isc|zlib|bsd [234] clause) license(?: mit)?",
    "mit_grant": _with_optional_clauses(
        "permission is hereby granted free of charge to any person obtaining a copy",
        "of this software and associated documentation files the software to deal in the software"
        " without restriction including without limitation the rights to use copy modify merge"
        " publish distribute sublicense and or sell copies of the software and to permit persons"
        " to whom the software is furnished to do so",
        "subject to the following conditions",
    ),
    "mit_notice": _with_optional_clauses(
        "the above copyright notice and this permission notice(?: including the next paragraph)?"
        " shall be included in all copies",
        "or substantial portions of the software",
    ),
    "isc_grant": _with_optional_clauses(
        "permission to use copy modify and(?: or)? distribute this software for any purpose"
        " with or without fee is hereby granted",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd_grant": _with_optional_clauses(
        "redistribution and use in source and binary forms with or without modification",
        "are permitted provided that the following conditions are met",
    ),
    "bsd_source": _with_optional_clauses(
        "redistributions of source code must retain the above copyright notice",
        _CONDITIONS,
    ),
    "bsd_binary": _with_optional_clauses(
        "redistributions in binary form must reproduce the above copyright notice",
        _CONDITIONS,
        "in the documentation and or other materials provided with the distribution",
    ),
    "bsd_advertising": _with_optional_clauses(
        "all advertising materials mentioning features or use of this software",
        "must display the following acknowledge?ment",
    ),
    "bsd_credit": f"this product includes software developed by{SLOT}",
    "bsd_endorsement": _with_optional_clauses(
        f"(?:neither the name of{SLOT} nor the names of{SLOT} may|the names? of{SLOT} may not)"
        " be used to endorse or promote products derived from this software",
        "without specific prior written permission",
    ),
    "zlib_grant": _with_optional_clauses(
        "permission is granted to anyone to use this software for any purpose",
        "including commercial applications and to alter it and redistribute it freely",
        "subject to the following restrictions",
    ),
    "zlib_origin": _with_optional_clauses(
        "the origin of this software must not be misrepresented",
        "you must not claim that you wrote the original software",
    ),
    "zlib_altered": _with_optional_clauses(
        "altered source versions must be plainly marked as such",
        "and must not be misrepresented as being the original software",
    ),
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_address": "https? www apache org licenses license 2 0",
    "apache_as_is": _with_optional_clauses(
        "unless required by applicable law or agreed to in writing software distributed under the"
        " license is distributed on an as is basis",
        "without warranties or conditions of any kind either express or implied",
    ),
    "apache_see": _with_optional_clauses(
        "see the license for the specific language governing permissions",
        "and limitations under the license",
    ),
    "gnu_as_is": _with_optional_clauses(
        "distributed in the hope that it will be useful but without any warranty",
        f"without{_DISCLAIMER_BODY}",
    ),
    "gnu_see": f"see {_GNU_LICENSE} for more details",
    "gnu_copy": _with_optional_clauses(
        f"you should have received a copy of {_GNU_LICENSE}", f"along{SLOT}"
    ),
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "free_to_all": (
        "anyone is free to copy modify publish use compile sell or distribute this software either"
        " in source code form or as a compiled binary for any purpose commercial or non commercial"
        " and by any means"
    ),
    "dedication": (
        "in jurisdictions that recognize copyright laws the author or authors of this software"
        " dedicate any and all copyright interest in the software to the public domain"
    ),
    "relinquishment": (
        "we intend this dedication to be an overt act of relinquishment in perpetuity of all"
        " present and future rights to this software under copyright law"
    ),
    "public_domain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "no_warranty": f"{_AS_IS} (?:without|and any express|and the authors? disclaims?){_DISCLAIMER_BODY}",
    "no_liability": f"in no event (?:shall|will){SLOT} be (?:held )?liable{_DISCLAIMER_BODY}",
    "no_copying": (
        "(?:may not be|no part of .{1,60}? may be) (?:reproduced|copied|redistributed)"
        " .{0,200}?without .{0,40}?permission"
    ),
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright (?:c )?(?:\d{4}|yyyy|year)",
}

_BSD = "bsd_grant bsd_source bsd_binary"
_ADVERTISING = "bsd_advertising bsd_credit?"
_DEDICATION = "free_to_all? dedication? relinquishment?"
_DISCLAIMER = "no_warranty? no_liability?"
_TRAILING_NOTICES = "apache_copy? apache_address? apache_as_is? apache_see? gnu_as_is? gnu_see? gnu_copy?"

# Rules are applied in order. Each consumes the sentences it matches, so later rules skip them.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD} {_ADVERTISING} bsd_endorsement {_DISCLAIMER}",
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, f"{_BSD} bsd_endorsement {_DISCLAIMER}"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_BSD} no_warranty no_liability?"),
    LicenseRule("MIT", PERMISSIVE, f"mit_grant mit_notice {_DISCLAIMER}"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_grant no_warranty no_liability?"),
    LicenseRule("ISC", PERMISSIVE, f"isc_grant {_DISCLAIMER}"),
    LicenseRule(
        "Zlib",
        PERMISSIVE,
        f"{_DISCLAIMER} zlib_grant zlib_origin zlib_altered zlib_notice?",
    ),
    LicenseRule("Unlicense", PERMISSIVE, f"unencumbered {_DEDICATION} {_DISCLAIMER}"),
    *(
        LicenseRule(name, family, f"under_{name} {_TRAILING_NOTICES}")
        for name, (family, _) in _LICENSE_NAMES.items()
    ),
    *(
        LicenseRule(name, family, f"title_{name}")
        for name, (family, _) in _GNU_TITLES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", PERMISSIVE, "public_domain"),
    LicenseRule("LicenseRef-No-Copying", RESERVED, "no_copying"),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved",
        RESERVED,
        "rights_reserved !bsd_grant !mit_grant",
    ),
)

# Sentences that may precede any notice. "All rights reserved" before a grant is part of that grant.
PREAMBLE = ("heading", "copyright", "rights_reserved")

import re

import pytest

from reelsync.llm.license_rules import RULES
from reelsync.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    extra_columns_preserved,
    generate_text,
)

# Abridged from the standard notices.
BSD_PREAMBLE = """/* Copyright (c) 2020 Some Author. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
DISCLAIMER = """ * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY
 * EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GNU = """You can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
See the GNU Lesser General Public License for more details."""
MIT_FULL_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
APACHE = """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
# in compliance with the License. You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software distributed under the License
# is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
# or implied. See the License for the specific language governing permissions and limitations under
# the License."""
# Synthetic clause, not taken from a real license.
EXTRA_CLAUSE = " * 3. Redistribution on a Tuesday is forbidden.\n"

CASES = [
    (BSD_PREAMBLE + ENDORSEMENT_CLAUSE + DISCLAIMER, ["BSD-3-Clause"], "permissive"),
    (BSD_PREAMBLE + DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (BSD_PREAMBLE + EXTRA_CLAUSE + DISCLAIMER, [], "unrecognised"),
    (MIT, ["MIT"], "permissive"),
    ("\n".join(reversed(MIT.splitlines())), [], "unrecognised"),
    (GNU, ["LGPL-2.1-or-later"], "copyleft"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("RELEASED | UNDER | THE | MIT | LICENCE", ["MIT"], "permissive"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under GPLv2 or later", ["GPL-2.0-or-later"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    (
        "SPDX-License-Identifier: MIT AND GPL-3.0-only",
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "License: (GPL-2.0-only OR MIT) AND ISC",
        ["GPL-2.0-only", "MIT", "ISC"],
        "copyleft",
    ),
    (
        "Dual-licensed under the MIT License and/or the MPL 2.0.",
        ["MIT", "MPL-2.0"],
        "copyleft",
    ),
    ("This is not licensed under MIT or ISC.", [], "unrecognised"),
    ("Copyright 2020 Some College and MIT", [], "unrecognised"),
    ("Photo licensed under CC BY-SA 2.5.", ["CC-BY-SA-2.5"], "copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "reserved"),
    (
        "Copyright 2021 Someone\nAll rights reserved\nLicensed under MIT",
        ["MIT"],
        "permissive",
    ),
    (
        "License: MIT. Text is available under CC BY-SA 3.0.",
        ["MIT", "CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    ("Released under MIT.", ["MIT"], "permissive"),
    ("Distributed under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Available under MPL 2.0.", ["MPL-2.0"], "copyleft"),
    (
        "License: MIT. The fonts are available under MPL 2.0.",
        ["MIT", "MPL-2.0"],
        "copyleft",
    ),
    ("In no event shall the authors be liable.", [], "unrecognised"),
    ("This is not released under MIT. And MIT knows it.", [], "none"),
    ("Er ging mit ihr. She studied at MIT.", [], "none"),
    (
        f"MIT License\n\nCopyright (c) 2020 Zoë Author\n\n{MIT_FULL_TEXT}",
        ["MIT"],
        "permissive",
    ),
    ("#!/bin/sh\n# SPDX-License-Identifier: MIT\nset -e", ["MIT"], "permissive"),
    (f"{'menu | ' * 20}\nReleased under the MIT License.", ["MIT"], "permissive"),
    (APACHE, ["Apache-2.0"], "permissive"),
    (f"{MIT_FULL_TEXT} Commercial use is forbidden.", [], "unrecognised"),
    (f"{MIT_FULL_TEXT}\n\nRedistribution for profit is forbidden.", [], "unrecognised"),
    (
        f"{MIT_FULL_TEXT} {generate_text(1, 24)} Smoking is forbidden.",
        ["MIT"],
        "permissive",
    ),
    ("Smoking is forbidden.", [], "none"),
    (
        "Licensed under the Apache License 2.0 with the Commons Clause.",
        [],
        "unrecognised",
    ),
    ("Licensed under MIT or ISC to schools.", [], "unrecognised"),
    ("Licensed under GPLv3 with an exception.", ["GPL-3.0-only"], "copyleft"),
    ("This file isn't licensed under the MIT License.", [], "unrecognised"),
    ("Only the tests are licensed under the MIT License.", [], "unrecognised"),
    ("The study was covered by MIT Technology Review.", [], "none"),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    (
        f"{generate_text(1, 100_000)}\nReleased under the ISC License.",
        ["ISC"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(spark, [(n, text) for n, (text, *_) in enumerate(CASES)])
    return dict(scan_licenses(docs).select("doc_id", "licensing").collect())


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_family(scanned, case):
    assert (scanned[case].licenses, scanned[case].family) == CASES[case][1:]


def test_reports_sentence_ids_and_unmatched_ids(scanned):
    clauses = ["copyright", "rights_reserved", "bsd_grant", "bsd_source", "bsd_binary"]
    assert (scanned[1].sentence_ids, scanned[1].unmatched_ids) == (
        [*clauses, "no_warranty"],
        [],
    )
    assert scanned[2].unmatched_ids == [*clauses, "unknown", "no_warranty"]


def test_detects_every_supported_license_by_spdx_tag(spark):
    spdx_ids = sorted(
        {rule.license for rule in RULES if not rule.license.startswith("LicenseRef")}
    )
    docs = documents(
        spark,
        enumerate(f"// SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids),
    )
    actual = sorted(
        scan_licenses(docs).select("doc_id", "licensing.licenses").collect()
    )
    assert [licenses for _, licenses in actual] == [[spdx_id] for spdx_id in spdx_ids]


def test_notice_is_permissive_only_with_standard_wording(spark):
    def normalize_notice(text):
        """Return the lowercase words, dropping the disclaimer's party name unless it adds a restriction."""
        words = " ".join(re.findall("[a-z]+", text.lower()))
        return re.sub(
            r"(?<=no event shall)( (?!non |only )\w+)+?(?= be liable)", "", words
        )

    # Synthetic edits, inserted after each word of the notice in turn.
    insertions = (" for non-commercial research use only", " schools", " *", "\n #")
    word_ends = [word.end() for word in re.finditer(r"\w+\b(?!\W*\n)", MIT_FULL_TEXT)]
    texts = [
        MIT_FULL_TEXT[:end] + insertion + MIT_FULL_TEXT[end:]
        for end in word_ends
        for insertion in insertions
    ]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        is_standard = normalize_notice(row.text) == normalize_notice(MIT_FULL_TEXT)
        assert (row.licensing.family == "permissive") == is_standard, row.text


def test_custom_sentence_pattern_matches_without_legal_keyword(spark):
    scanned_df = scan_licenses(
        documents(spark, [(0, "Share it freely!")]), {"share": "share it.*"}
    )
    assert scanned_df.first().licensing.sentence_ids == ["share"]


def test_edge_case_rows(odd_docs):
    rows = scan_licenses(odd_docs).collect()
    assert [row.licensing for row in rows] == [([], "none", [], [])] * len(
        EDGE_CASE_ROWS
    )
    assert extra_columns_preserved(rows, "licensing")


def test_empty_table(no_docs):
    assert scan_licenses(no_docs).collect() == []

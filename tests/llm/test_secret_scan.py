import random
import re
from hashlib import sha256

from reelsync.llm.jobs import secret_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "Q7W8E9R1T2Y3U4I5"
HEX_KEY = "0123456789abcdef" * 2
VENDOR_TOKEN = "ghp_" + "m4d3upT0k3nF0rT3st1ng"
EDGE_CASE_TEXTS = [
    f'😀é token = "{HEX_KEY}" and {ACCESS_KEY}{"7" * 30} 😀 PassWd:\'hunter22\'',
    "token:token: abcdefg secret=short api_key  =  abc.def apikey=a=b=c=d ſecret=abcdefgh",
    f"AKIA123 {ACCESS_KEY[:-1]} {HEX_KEY[:23]} {HEX_KEY[:24]}\npassword=\nabcdefgh",
    f"{HEX_KEY} " * 5000,
    "password" + " " * 50_000 + "=" + "z" * 50_000,
]

BASE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_base_spans(text):
    return sorted(
        (match.start(), kind_index, kind, match.end())
        for kind_index, (kind, (pattern, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    )


def test_base_spans_match_reference_regex_search(spark, sample, tmp_path):
    rows = [
        (doc["doc_id"] + 100, doc["text"])
        for doc in read_sample_rows(sample, "documents")
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 20),
        (20, EDGE_CASE_TEXTS[0]),
        (None, EDGE_CASE_TEXTS[0]),
    ]
    rows += [row[:2] for row in EDGE_CASE_ROWS]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = []
    for doc_id, text in rows:
        spans = find_base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in BASE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = secret_spans(spark, str(tmp_path))
    assert sorted((row[:6] for row in report.collect()), key=str) == sorted(
        expected, key=str
    )
    assert "Python" not in get_physical_plan(report)

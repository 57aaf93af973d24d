"""The text analyzer: a tokenizer and a chain of token filters in a single row-level expression.

Analysis needs no shuffle, join or Python UDF, so it works the same in batch and streaming jobs and
is not affected by skew from frequent terms.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelsync.functions.sql import is_in, transform_chain
from reelsync.functions.stemmers import english_stem, russian_stem, strip_possessive
from reelsync.functions.tokens import words
from reelsync.mapping import BILINGUAL_ANALYZER, MOVIES_MAPPING

# Stop words are inlined as literals in the query plan, so their number is capped.
MAX_STOP_WORDS = 100_000


@dataclass(frozen=True)
class StopWords:
    """Stop word lists by language. The analyzer applies the English and Russian lists."""

    english: tuple[str, ...] = ()
    russian: tuple[str, ...] = ()
    other: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> StopWords:
        """Load the stop word lists from a DataFrame with ``word`` and ``lang`` columns."""
        rows = table.limit(MAX_STOP_WORDS + 1).collect()
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"An analyser takes at most {MAX_STOP_WORDS} stop words")
        english, russian, other = set(), set(), set()
        for row in rows:
            {"en": english, "ru": russian}.get(row.lang, other).add(row.word)
        return cls(*(tuple(sorted(word_set)) for word_set in (english, russian, other)))

    @property
    def all(self) -> tuple[str, ...]:
        return self.english + self.russian + self.other


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes text and applies each filter to every token in order, with no language detection."""

    stop_words: StopWords
    filters: tuple[str, ...] = MOVIES_MAPPING.analyzers[BILINGUAL_ANALYZER]
    tokenizer: Callable[[str], str] = words

    def terms(self, text: str) -> str:
        """Return the terms of ``text``. Removed tokens become nulls to preserve token positions."""
        filter_exprs = {
            "english_stop": f"if({is_in('token', self.stop_words.english)}, NULL, token)",
            "english_stemmer": english_stem("token"),
            "english_possessive_stemmer": strip_possessive("token"),
            "russian_stop": f"if({is_in('token', self.stop_words.russian)}, NULL, token)",
            "russian_stemmer": russian_stem("token"),
        }
        return transform_chain(
            self.tokenizer(text), "token", (filter_exprs[name] for name in self.filters)
        )

    def distinct_terms(self, text: str) -> str:
        """Return the distinct non-null terms of ``text``."""
        return f"array_except({self.terms(text)}, array(NULL))"

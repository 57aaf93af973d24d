"""Text analysis on DataFrames.

Inputs have a ``text`` column. Any other columns identify the source of each text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.functions.analyzer import Analyzer, StopWords
from reelsync.functions.sql import is_in, let
from reelsync.functions.stemmers import english_stem, russian_stem, strip_possessive
from reelsync.functions.tokens import counted, located, words
from reelsync.operators.skew import repartition_if_small

TEXT_FIELDS = ("title", "description")
FULL_TEXT_EXPR = f"concat_ws(' ', {', '.join(TEXT_FIELDS)})"


def extract_film_texts(
    films: DataFrame, *extra_columns: str, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Unpivot ``fields`` into ``(id, field, text)`` rows, dropping null texts."""
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    stack_expr = f"stack({len(fields)}, {stack_args}) AS (field, text)"
    return (
        repartition_if_small(films, "id")
        .selectExpr("id", *extra_columns, stack_expr)
        .where("text IS NOT NULL")
    )


def tokens(texts: DataFrame) -> DataFrame:
    """Return one row per lower-cased ``token``, with its zero-based ``position``."""
    return _replace_text_column(
        texts, f"posexplode({words('text')}) AS (position, token)"
    )


def filter_stop_words(texts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return each text's remaining ``tokens``, original ``positions`` and ``removed`` count."""
    is_stop_word = is_in("token", stop_words.english + stop_words.russian)
    masked_tokens = (
        f"transform(words, (token, at) -> if({is_stop_word}, NULL, struct(token, at)))"
    )
    return (
        _replace_text_column(texts, f"{words('text')} AS words")
        .selectExpr("*", f"array_compact({masked_tokens}) AS kept")
        .selectExpr(
            "* EXCEPT (words, kept)",
            "kept.token AS tokens",
            "kept.at AS positions",
            "size(words) - size(kept) AS removed",
        )
    )


def build_stemmed_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each distinct token with its stems and occurrence count.

    ``forms`` is the number of distinct tokens that share its stem.
    """
    vocabulary = tokens(texts).groupBy("token").agg(expr("count(*) AS occurrences"))
    english_expr = let("stemmed", english_stem("token"), strip_possessive("stemmed"))
    stems_expr = let(
        "english", english_expr, f"struct(english, {russian_stem('english')})"
    )
    stemmed = vocabulary.selectExpr(
        "token", f"inline(array({stems_expr})) AS (english_stem, stem)", "occurrences"
    )
    # Window partitions are bounded: the forms of a stem differ only by a finite set of suffixes.
    return stemmed.selectExpr("*", "count(*) OVER (PARTITION BY stem) AS forms")


def terms(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per ``term``. ``position`` counts all tokens, so stop words leave gaps."""
    exploded = _replace_text_column(
        texts, f"posexplode({analyzer.terms('text')}) AS (position, term)"
    )
    return exploded.where("term IS NOT NULL")


def term_counts(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per text, with its distinct terms in ``counts``, an array of ``(term, tf)``."""
    return _replace_text_column(texts, f"{counted(analyzer.terms('text'))} AS counts")


def term_frequencies(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the frequency ``tf`` of each distinct ``term`` per text, without a shuffle."""
    return _replace_text_column(texts, f"inline({counted(analyzer.terms('text'))})")


def extract_term_positions(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the ``positions`` of each distinct ``term`` per text, without a shuffle."""
    return _replace_text_column(texts, f"inline({located(analyzer.terms('text'))})")


def _replace_text_column(texts: DataFrame, expression: str) -> DataFrame:
    return texts.selectExpr(
        *(column for column in texts.columns if column != "text"), expression
    )

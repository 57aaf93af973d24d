"""Batch search, implemented as joins between query terms and catalog terms.

Every function takes ``queries`` with a ``case_id`` and either ``query_text`` or listing filters.
Text is analyzed in the scan stage, and only terms that appear in a query are passed downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import GENRES, PEOPLE_FIELD_ROLES, PERSONS, Catalog
from reelsync.functions.analyzer import Analyzer
from reelsync.functions.lists import empty_if_null
from reelsync.functions.sql import map_of, quoted
from reelsync.functions.tokens import words
from reelsync.operators import analysis
from reelsync.operators.links import filter_to_existing_films, resolve_links
from reelsync.operators.ordering import top_k
from reelsync.operators.postings import idf
from reelsync.operators.skew import skew_join, repartition_if_small
from reelsync.workspace import materialize

# BM25 parameters: term frequency saturation (K1) and field length normalization (B).
K1, B = 1.2, 0.75


def ranked(
    queries: DataFrame, films: DataFrame, analyzer: Analyzer, size: int = 10
) -> DataFrame:
    """Return the top films for each query, ranked by BM25 summed over title and description."""
    term_counts = analysis.term_counts(analysis.extract_film_texts(films), analyzer)
    query_terms = _extract_query_terms(queries, analyzer)
    # Materialize only the query terms, plus an empty sentinel term that represents the whole text.
    required_terms = query_terms.select("term").union(
        films.sparkSession.sql("SELECT ''")
    )
    all_postings = term_counts.selectExpr(
        "*", "reduce(counts.tf, 0, (a, b) -> a + b) AS length"
    ).selectExpr(
        "id",
        "field",
        "length",
        "inline(array_append(counts, struct('' AS term, 0 AS tf)))",
    )
    postings = materialize(all_postings.join(required_terms, "term", "left_semi"))
    field_stats = (
        postings.where("term = '' AND length > 0")
        .groupBy("field")
        .agg(expr("count(*) AS documents"), expr("avg(length) AS mean_length"))
    )
    postings = postings.where("term != ''")
    doc_frequencies = postings.groupBy("field", "term").agg(
        expr("count(*) AS doc_freq")
    )
    weights = materialize(
        query_terms.join(doc_frequencies, "term")
        .join(field_stats, "field")
        .selectExpr(
            "field",
            "term",
            "case_id",
            "mean_length",
            f"{idf('documents', 'doc_freq')} AS idf",
        )
    )
    saturation = f"tf + {K1}d * (1 - {B}d + {B}d * length / mean_length)"
    scores = (
        skew_join(postings, weights, ["field", "term"])
        .groupBy("case_id", "id")
        .agg(expr(f"sum(idf * ({K1}d + 1) * tf / ({saturation})) AS score"))
    )
    top_hits = top_k(scores, ["case_id"], "round(score, 6) DESC, id", size)
    return top_hits.select("case_id", "id", "rank", "score")


def phrases(queries: DataFrame, films: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Find titles and descriptions containing each query's terms at the same relative positions."""
    query_terms = analysis.terms(
        queries.selectExpr("case_id", "query_text AS text"), analyzer
    ).selectExpr(
        "case_id",
        "term",
        "position - min(position) OVER (PARTITION BY case_id) AS distance",
        "count(*) OVER (PARTITION BY case_id) AS needed",
    )
    occurrences = analysis.terms(analysis.extract_film_texts(films), analyzer)
    # Group occurrences by the phrase start position they imply; a match needs every query term.
    phrase_starts = (
        skew_join(occurrences, query_terms, "term")
        .groupBy(
            "case_id", "id", "field", "needed", expr("position - distance AS start")
        )
        .count()
        .where("count = needed")
    )
    return phrase_starts.groupBy("case_id", "id", "field").agg(
        expr("int(count(*)) AS hits"), expr("min(start) AS first_position")
    )


def search_nested_people(
    queries: DataFrame, catalog: Catalog, analyzer: Analyzer
) -> DataFrame:
    """Return the actors and writers whose name contains every query term, with their films."""
    query_terms = _extract_query_terms(queries, analyzer).selectExpr(
        "*", "count(*) OVER (PARTITION BY case_id) AS needed"
    )
    name_terms = repartition_if_small(catalog.persons, "id").selectExpr(
        "id AS person_id", "full_name", _explode_terms_expr(analyzer, "full_name")
    )
    matches = materialize(
        skew_join(name_terms, query_terms, "term")
        .groupBy("case_id", "person_id", "full_name", "needed")
        .count()
        .where("count = needed")
    )
    credits = skew_join(
        catalog.in_roles(*PEOPLE_FIELD_ROLES.values()).credits, matches, "person_id"
    )
    path_by_role = map_of(
        {role: quoted(path) for path, role in PEOPLE_FIELD_ROLES.items()}
    )
    hits = filter_to_existing_films(catalog, PERSONS, credits).selectExpr(
        "case_id",
        "film_work_id AS id",
        f"{path_by_role}[role] AS path",
        "person_id AS child_id",
        "full_name AS child_name",
    )
    return hits.distinct()


def build_listings(queries: DataFrame, catalog: Catalog, size: int = 50) -> DataFrame:
    """Return the first page of films and the total count per ``genre`` and ``min_rating`` filter.

    Films are ranked once per genre. A minimum rating only truncates that ranking, so queries are
    joined to one page and one histogram per genre rather than to the full films table.
    """
    films_by_genre = _expand_by_genre(
        catalog, catalog.films.select("id", "title", "rating")
    )
    pages = top_k(
        films_by_genre, ["genre"], "rating DESC NULLS LAST, title NULLS LAST, id", size
    )
    histogram = films_by_genre.groupBy("genre", "rating").count()
    filters = queries.selectExpr("case_id", "genre AS wanted", "min_rating")
    join_condition = expr(
        "genre <=> wanted AND (min_rating IS NULL OR rating >= min_rating)"
    )
    totals = (
        histogram.join(filters, join_condition)
        .groupBy("case_id")
        .agg(expr("sum(count) AS total"))
    )
    listings = pages.join(filters, join_condition).join(totals, "case_id")
    return listings.select("case_id", "id", "rank", "title", "rating", "total")


def compute_facets(
    queries: DataFrame, catalog: Catalog, analyzer: Analyzer
) -> DataFrame:
    """Aggregate all hits of each query into a film count and mean rating per genre name."""
    postings = repartition_if_small(catalog.films, "id").selectExpr(
        "id", "rating", _explode_terms_expr(analyzer, analysis.FULL_TEXT_EXPR)
    )
    hits = (
        skew_join(postings, _extract_query_terms(queries, analyzer), "term")
        .drop("term")
        .distinct()
    )
    buckets = (
        _expand_by_genre(catalog, hits)
        .groupBy("case_id", "genre")
        .agg(expr("count(*) AS films"), expr("avg(rating) AS mean_rating"))
    )
    total_expr = (
        "max(if(genre IS NULL, films, NULL)) OVER (PARTITION BY case_id) AS total"
    )
    return buckets.selectExpr("*", total_expr).where("genre IS NOT NULL")


def suggest_fuzzy_matches(
    queries: DataFrame, films: DataFrame, max_distance: int = 2, size: int = 5
) -> DataFrame:
    """Return the catalog words closest to each query token by edit distance.

    Each word is split into ``max_distance + 1`` segments, so at least one is left unedited and is
    only slightly shifted. Joining on segments finds every match without a cross join.
    """
    vocabulary = (
        repartition_if_small(films, "id")
        .selectExpr(
            f"explode(array_distinct({words(analysis.FULL_TEXT_EXPR)})) AS suggestion"
        )
        .groupBy("suggestion")
        .agg(expr("count(*) AS films"))
    )
    query_tokens = queries.selectExpr(
        "case_id", f"explode(array_distinct({words('query_text')})) AS token"
    )

    def explode_segments(df: DataFrame, word_col: str, tolerance: int) -> DataFrame:
        num_segments = max_distance + 1
        start = f"piece_no * length div {num_segments}"
        end = f"(piece_no + 1) * length div {num_segments}"
        return (
            df.selectExpr("*", f"explode(sequence(0, {max_distance})) AS piece_no")
            .selectExpr("*", f"explode(sequence(-{tolerance}, {tolerance})) AS shift")
            .selectExpr("*", f"explode(sequence(-{tolerance}, {tolerance})) AS growth")
            .selectExpr("*", f"length({word_col}) + growth AS length")
            .where(
                f"length > 0 AND {start} + shift >= 0 AND {end} + shift <= length({word_col})"
            )
            .selectExpr(
                *df.columns,
                "length",
                "piece_no",
                f"substr({word_col}, int({start} + shift + 1), int({end} - {start})) AS piece",
            )
        )

    query_segments = explode_segments(
        query_tokens.select("token"), "token", max_distance
    ).distinct()
    candidates = skew_join(
        explode_segments(vocabulary, "suggestion", 0),
        query_segments,
        ["length", "piece_no", "piece"],
    )
    distance_expr = f"levenshtein(token, suggestion, {max_distance}) AS distance"
    matches = candidates.selectExpr(
        "token", "suggestion", distance_expr, "films"
    ).where("distance >= 0")
    top_matches = top_k(
        matches.distinct(), ["token"], "distance, films DESC, suggestion", size
    )
    return query_tokens.join(top_matches, "token").select(
        "case_id", "token", "suggestion", "rank", "distance", "films"
    )


def _explode_terms_expr(analyzer: Analyzer, text_expr: str) -> str:
    return f"explode({analyzer.distinct_terms(text_expr)}) AS term"


def _extract_query_terms(queries: DataFrame, analyzer: Analyzer) -> DataFrame:
    return queries.selectExpr("case_id", _explode_terms_expr(analyzer, "query_text"))


def _expand_by_genre(catalog: Catalog, df: DataFrame) -> DataFrame:
    """Explode each row into one per ``genre`` name of its film, plus a null one for "any genre"."""
    links = filter_to_existing_films(catalog, GENRES, resolve_links(catalog, GENRES))
    genre_names = links.groupBy(expr("film_work_id AS id")).agg(
        expr("collect_set(name) AS names")
    )
    return df.join(genre_names, "id", "left").selectExpr(
        *df.columns, f"explode(concat({empty_if_null('names')}, array(NULL))) AS genre"
    )

"""Tests that compare jobs that use stemming with a row-by-row Python reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from reelsync.operators.postings import POSTING_KEY
from reelsync.plans import documents_sql, indexing, indexing_sql
from reelsync.sinks.journal import Journal
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.streaming.dictionary import stream_term_counts
from tests.support import plain_text
from tests.support.compare import assert_matches_sql, assert_same_rows, records
from tests.support.crashes import crash_in
from tests.support.data import TableFolder


def extract_text_fields(data):
    """Yield ``(id, field, texts)`` for the seven analysed fields of every document."""
    for document in records(data.sql(documents_sql.CANONICAL_DOCUMENTS)):
        fields = {name: [document[name]] for name in ("title", "description")}
        fields |= {
            name: document[name]
            for name in ("director", "actors_names", "writers_names")
        }
        fields |= {
            f"{n}.name": [p["name"] for p in document[n]] for n in ("actors", "writers")
        }
        yield from ((document["id"], field, texts) for field, texts in fields.items())


def expected_text_postings(data):
    stop_words = data.stop_words
    positions = defaultdict(list)
    for film_id, field, texts in extract_text_fields(data):
        for element_index, text in enumerate(texts):
            for position, term in plain_text.terms(text, stop_words):
                positions[field, term, film_id].append((element_index, position))
    return [
        (*key, len(occurrences), occurrences) for key, occurrences in positions.items()
    ]


def frequencies_by_term(films, stop_words):
    by_term = defaultdict(list)
    for (field, term, _), tf in plain_text.count_term_frequencies(
        films, stop_words
    ).items():
        by_term[field, term].append(tf)
    return by_term


def test_analyze_text(spark, data):
    expected = plain_text.extract_film_terms(data.rows("film_work"), data.stop_words)
    assert_same_rows(indexing.analyze_text(spark, data.path), expected)


def test_stem_corpus(spark, data):
    texts = [
        text
        for film in data.rows("film_work")
        for text in (film.title, film.description)
    ]
    token_counts = Counter(token for text in texts for token in plain_text.tokens(text))
    stems = {
        token: plain_text.russian(plain_text.english(token)) for token in token_counts
    }
    forms_per_stem = Counter(stems.values())
    expected = [
        (
            token,
            plain_text.english(token),
            stem,
            token_counts[token],
            forms_per_stem[stem],
        )
        for token, stem in stems.items()
    ]
    assert_same_rows(indexing.stem_corpus(spark, data.path), expected)


def test_term_statistics(spark, data):
    films = data.rows("film_work")
    stop_words = data.stop_words
    field_docs = {
        (field, film_id)
        for field, _, film_id in plain_text.count_term_frequencies(films, stop_words)
    }
    doc_counts = Counter(field for field, _ in field_docs)
    expected = []
    for (field, term), tfs in frequencies_by_term(films, stop_words).items():
        idf = math.log(1 + (doc_counts[field] - len(tfs) + 0.5) / (len(tfs) + 0.5))
        expected.append((field, term, len(tfs), sum(tfs), max(tfs), idf))
    assert_same_rows(indexing.term_statistics(spark, data.path), expected)


def test_text_postings(spark, data):
    assert_same_rows(
        indexing.text_postings(spark, data.path), expected_text_postings(data)
    )


def test_build_search_index_writes_tables_and_returns_summary(spark, data, work_dir):
    summary_df = indexing.build_search_index(spark, data.path, work_dir)

    by_field = defaultdict(list)
    for field, term, film_id, tf, _ in expected_text_postings(data):
        by_field[field, "text"].append((film_id, term, tf))
    for posting in records(data.sql(indexing_sql.KEYWORD_POSTINGS)):
        by_field[posting["field"], "keyword"].append(
            (posting["id"], posting["value"], 1)
        )
    expected = []
    for key, postings in by_field.items():
        film_ids, terms, tfs = zip(*postings)
        expected.append(
            (*key, len(set(film_ids)), len(set(terms)), len(postings), sum(tfs))
        )
    assert_same_rows(summary_df, expected)

    folder = Journal(spark, f"{work_dir}/index").published_folder()
    for table, query in {
        "documents": documents_sql.CANONICAL_DOCUMENTS,
        "children": documents_sql.NESTED_CHILDREN,
        "keyword_postings": indexing_sql.KEYWORD_POSTINGS,
    }.items():
        assert_matches_sql(spark.read.parquet(f"{folder}/{table}"), data, query)
    assert_same_rows(
        spark.read.parquet(f"{folder}/text_postings"), expected_text_postings(data)
    )


def test_partially_written_index_is_not_published(spark, small, work_dir):
    with crash_in(indexing, "store", when=lambda df, path: path.endswith("children")):
        indexing.build_search_index(spark, small.path, work_dir)
    with pytest.raises(FileNotFoundError):
        Journal(spark, f"{work_dir}/index").published_folder()


def test_empty_catalog_has_zero_counts_for_every_field(spark, empty):
    summary_df = indexing.build_search_index(spark, empty.path)
    assert_same_rows(summary_df.drop("field", "kind"), [(0, 0, 0, 0)] * 12)


def test_incremental_postings_update_matches_full_rebuild(spark, data, work_dir):
    old = plain_text.count_term_frequencies(data.rows("film_work"), data.stop_words)
    new = plain_text.count_term_frequencies(data.final_films(), data.stop_words)
    expected = [
        (
            *key,
            "add" if not old[key] else "update" if new[key] else "remove",
            old[key],
            new[key],
        )
        for key in old | new
        if old[key] != new[key]
    ]
    assert_same_rows(indexing.postings_update(spark, data.path, work_dir), expected)

    tf_table = KeyedTable(
        spark,
        f"{work_dir}/term_frequencies",
        indexing.TERM_FREQUENCY_SCHEMA,
        POSTING_KEY,
    )
    assert_same_rows(tf_table.read(), [(*key, tf) for key, tf in new.items()])
    assert indexing.postings_update(spark, data.path, work_dir).isEmpty()


def test_stream_term_counts_uses_only_latest_texts(spark, data):
    by_term = frequencies_by_term(data.final_films(), data.stop_words)
    expected = [(*key, len(tfs), sum(tfs)) for key, tfs in by_term.items()]
    assert_same_rows(stream_term_counts(spark, data.path), expected)


def test_server_postings(spark, data):
    stop_words = data.stop_words
    positions = defaultdict(list)
    for film_id, field, texts in extract_text_fields(data):
        offset = 0
        for element_index, text in enumerate(texts):
            child_no = element_index if field.endswith(".name") else None
            for position, term in plain_text.terms(
                text, stop_words, plain_text.standard_tokens
            ):
                positions[field, term, film_id, child_no].append(offset + position)
            if child_no is None:
                offset += len(plain_text.standard_tokens(text)) + 100
    expected = [
        (*key, len(occurrences), occurrences) for key, occurrences in positions.items()
    ]
    assert_same_rows(indexing.server_exact_analysis(spark, data.path), expected)


@pytest.mark.usefixtures("as_if_large")
def test_server_positions_have_gaps_in_arrays_and_reset_in_nested_documents(
    spark, tmp_path
):
    data = TableFolder.create(
        tmp_path,
        film_work=[("f", "The 3.14 ships", None, None, None)],
        person=[("p1", "Bo the Ray", None), ("p2", None, None), ("p3", "Al Ray", None)],
        person_film_work=[("f", person, "actor") for person in ("p1", "p2", "p3")],
        stop_words=[("the", "en")],
    )
    postings_df = indexing.server_exact_analysis(spark, data.path)
    expected = [
        ("title", "3.14", None, [1]),
        ("title", "ship", None, [2]),
        ("actors_names", "al", None, [0]),
        ("actors_names", "bo", None, [102]),
        ("actors_names", "rai", None, [1, 104]),
        ("actors.name", "bo", 0, [0]),
        ("actors.name", "rai", 0, [2]),
        ("actors.name", "al", 2, [0]),
        ("actors.name", "rai", 2, [1]),
    ]
    assert_same_rows(
        postings_df.select("field", "term", "child_no", "positions"), expected
    )

"""Jobs that analyse the catalogue's text and build its inverted index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import FILMS_TABLE
from reelsync.definition import load_configured_mapping
from reelsync.functions.analyzer import Analyzer
from reelsync.functions.word_boundaries import standard_tokens
from reelsync.operators import analysis, logs, postings
from reelsync.operators.documents import build_documents
from reelsync.sinks.journal import Journal
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sinks.targets import search_index
from reelsync.sources.tables import (
    read_analyzer,
    read_catalog,
    read_stop_words,
    read_table,
)
from reelsync.workspace import (
    materialize,
    eager_shuffle_cleanup,
    run_concurrently,
    store,
    resolve_work_folder,
)

TERM_FREQUENCY_SCHEMA = "field string, term string, id string, tf int"


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every title and description into lowercase words with positions."""
    return analysis.tokens(_read_film_texts(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from titles and descriptions, keeping position gaps for phrase queries."""
    return analysis.filter_stop_words(
        _read_film_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with its English and Russian stems, showing which forms share one."""
    return analysis.build_stemmed_vocabulary(_read_film_texts(spark, data_dir))


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mapping's full analyser to titles and descriptions; return one row per term."""
    return analysis.terms(
        _read_film_texts(spark, data_dir), read_analyzer(spark, data_dir)
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary of titles and descriptions, with frequencies for ranking."""
    term_counts = analysis.term_counts(
        _read_film_texts(spark, data_dir), read_analyzer(spark, data_dir)
    )
    return postings.build_term_dictionary(term_counts)


def text_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build positional postings for the seven analysed fields of every film."""
    catalog = read_catalog(spark, data_dir)
    return postings.build_positional_postings(catalog, read_analyzer(spark, data_dir))


def keyword_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exact-match postings for the five keyword fields of every film."""
    return postings.build_keyword_postings(read_catalog(spark, data_dir))


def server_exact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build postings with a search server's word boundaries, position gaps and nested records."""
    analyzer = Analyzer(read_stop_words(spark, data_dir), tokenizer=standard_tokens)
    return postings.build_server_postings(read_catalog(spark, data_dir), analyzer)


def build_search_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store documents, child records, and text and keyword postings; summarise each field.

    The four tables are published together, once all of them are complete.
    """
    catalog = read_catalog(spark, data_dir)
    analyzer = read_analyzer(spark, data_dir)
    journal = Journal(spark, f"{resolve_work_folder(spark, work_dir)}/index")
    with journal.publishing() as output_dir, eager_shuffle_cleanup(spark):
        documents = store(build_documents(catalog), f"{output_dir}/documents")
        tables = {
            "text_postings": postings.build_positional_postings(
                catalog, analyzer, documents=documents
            ),
            "keyword_postings": postings.build_keyword_postings(
                catalog, documents=documents
            ),
            "children": postings.build_child_records(catalog, documents=documents),
        }
        write_tasks = (
            partial(store, df, f"{output_dir}/{name}") for name, df in tables.items()
        )
        stored = dict(zip(tables, run_concurrently(spark, *write_tasks)))
    return postings.summarize_fields(
        stored["text_postings"], stored["keyword_postings"]
    )


def index_from_definition(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create and populate an index from the configured definition; return its postings.

    The documents are sent to the configured endpoint and stored together with their postings.
    """
    mapping = load_configured_mapping(spark)
    work_dir = resolve_work_folder(spark, work_dir)
    catalog = read_catalog(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    journal = Journal(spark, f"{work_dir}/{mapping.index}_index")
    with journal.publishing() as output_dir, eager_shuffle_cleanup(spark):
        documents = store(build_documents(catalog), f"{output_dir}/documents")
        declared_postings = postings.build_declared_postings(
            catalog, stop_words, mapping, documents
        )
        stored_postings = store(declared_postings, f"{output_dir}/postings")
        search_index(spark, work_dir, mapping).load(documents)
    return stored_postings


def postings_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored term frequencies from the row changes; return the applied diff.

    Only the changed films are analysed, and only the postings that differ are written.
    """
    analyzer = read_analyzer(spark, data_dir)
    path = f"{resolve_work_folder(spark, work_dir)}/term_frequencies"
    target = KeyedTable(spark, path, TERM_FREQUENCY_SCHEMA, postings.POSTING_KEY)
    if not target.is_loaded():
        target.load(
            analysis.term_frequencies(_read_film_texts(spark, data_dir), analyzer)
        )

    changed_films = logs.rows_for(
        FILMS_TABLE, logs.latest_changes(read_table(spark, data_dir, "row_changes"))
    )
    new_frequencies = analysis.term_frequencies(
        analysis.extract_film_texts(changed_films), analyzer
    )
    diff = materialize(
        postings.diff_term_frequencies(
            target.read(changed_films.select("id")), new_frequencies
        )
    )
    target.upsert(
        diff.where("new_tf > 0").selectExpr(*postings.POSTING_KEY, "new_tf AS tf"),
        deleted=diff.where("new_tf = 0"),
    )
    return diff


def _read_film_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.extract_film_texts(read_table(spark, data_dir, FILMS_TABLE))

"""Build an inverted index of the film documents according to the index mapping.

Field values are read directly from the tables as rows, so a film with a very large cast is spread
across tasks and never collected in one. Jobs that have already materialized the documents can pass
them in, so that each film's postings are computed within its row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, broadcast, expr

from reelsync.catalog import (
    GENRES,
    NAME_FIELD_ROLES,
    PEOPLE_FIELD_ROLES,
    PERSONS,
    Catalog,
)
from reelsync.functions.analyzer import Analyzer, StopWords
from reelsync.functions.sql import is_in, map_of, matching_names, quoted
from reelsync.functions.tokens import counted, nested_term_positions
from reelsync.mapping import KEYWORD, MOVIES_MAPPING, TEXT, IndexMapping
from reelsync.operators import analysis
from reelsync.operators.documents import build_documents
from reelsync.operators.links import filter_to_existing_films, resolve_links, union_all
from reelsync.operators.ordering import OrderedRows, RunningAggregate
from reelsync.operators.skew import HotKeys, skew_join, repartition_if_small
from reelsync.workspace import materialize

POSTING_KEY = ["field", "term", "id"]

# Position increment gap that a search server inserts between the values of a multi-valued field.
POSITION_GAP = 100

_ROLES = PEOPLE_FIELD_ROLES | NAME_FIELD_ROLES


def build_child_records(
    catalog: Catalog,
    mapping: IndexMapping = MOVIES_MAPPING,
    documents: DataFrame | None = None,
) -> DataFrame:
    """Return one row per element of each nested field, keeping each id paired with its name."""
    if documents is not None:
        nested_fields_expr = map_of(
            {field.name: field.name for field in mapping.nested}
        )
        return (
            documents.selectExpr(
                "id", f"explode({nested_fields_expr}) AS (path, children)"
            )
            .selectExpr("id", "path", "posexplode(children) AS (child_no, child)")
            .selectExpr(
                "* EXCEPT (child)", "child.id AS child_id", "child.name AS child_name"
            )
        )
    return _build_list_entries(
        catalog, [field.name for field in mapping.nested]
    ).rows.selectExpr(
        "id",
        "field AS path",
        "int(element) AS child_no",
        "person_id AS child_id",
        "full_name AS child_name",
    )


def build_positional_postings(
    catalog: Catalog,
    analyzer: Analyzer,
    mapping: IndexMapping = MOVIES_MAPPING,
    documents: DataFrame | None = None,
) -> DataFrame:
    """Return ``tf`` and ``positions``, as (element, position), per text field, term and film.

    The element is the value's array index, which prevents a phrase from matching across two names.
    """
    if documents is not None:
        term_positions_expr = nested_term_positions(
            f"transform(texts, text -> {analyzer.terms('text')})"
        )
        texts = _extract_field_texts(
            repartition_if_small(documents, "id"), mapping, TEXT
        )
        postings = texts.selectExpr("field", "id", f"inline({term_positions_expr})")
        return _with_tf(postings.select(*POSTING_KEY, "positions"))
    scalar_postings = _build_scalar_text_postings(
        catalog, analyzer, mapping
    ).selectExpr(
        *POSTING_KEY,
        "transform(positions, at -> struct(0 AS element, at AS position)) AS positions",
    )
    names = _analyse_names(catalog, analyzer, mapping).rows
    list_postings = _collect_positions(
        names, "struct(int(element) AS element, position)"
    )
    return _with_tf(scalar_postings.unionByName(list_postings))


def build_server_postings(
    catalog: Catalog, analyzer: Analyzer, mapping: IndexMapping = MOVIES_MAPPING
) -> DataFrame:
    """Build text postings in a search server's layout, with integer ``positions``.

    Positions continue across the values of a list, separated by ``POSITION_GAP``. Each nested
    person is a separate record identified by ``child_no``, which is null for all other fields.
    """
    names = _analyse_names(catalog, analyzer, mapping).with_running(
        start=RunningAggregate("sum", f"array_size(terms) + {POSITION_GAP}")
    )
    is_nested = is_in(
        "substring_index(field, '.', 1)", [field.name for field in mapping.nested]
    )
    records = names.rows.selectExpr(
        "*", f"if({is_nested}, int(element), NULL) AS child_no"
    )
    list_postings = _collect_positions(
        records, "int(if(child_no IS NULL, start, 0)) + position", "child_no"
    )
    scalar_postings = _build_scalar_text_postings(catalog, analyzer, mapping)
    return _with_tf(
        scalar_postings.unionByName(list_postings, allowMissingColumns=True)
    )


def build_keyword_postings(
    catalog: Catalog,
    mapping: IndexMapping = MOVIES_MAPPING,
    documents: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct ``(field, value, id)`` rows of the keyword fields, excluding nulls."""
    if documents is not None:
        value_expr = "explode(array_except(texts, array(NULL))) AS value"
        return _extract_field_texts(documents, mapping, KEYWORD).selectExpr(
            "field", value_expr, "id"
        )
    film_exprs, person_exprs, genre_exprs = {}, {}, {}
    for path in mapping.paths(KEYWORD):
        root, _, subfield = path.partition(".")
        if root in _ROLES:
            person_exprs[path] = (
                f"if(role = '{_ROLES[root]}', {subfield or 'name'}, NULL)"
            )
        elif root == GENRES.table:
            genre_exprs[path] = "name"
        else:
            film_exprs[path] = root

    def to_postings(
        df: DataFrame, id_column: str, field_exprs: dict[str, str]
    ) -> DataFrame:
        unpivot_expr = f"explode({map_of(field_exprs)}) AS (field, value)"
        return df.selectExpr(unpivot_expr, f"{id_column} AS id").where(
            "value IS NOT NULL"
        )

    link_postings = union_all(
        to_postings(
            filter_to_existing_films(
                catalog, relation, resolve_links(catalog, relation)
            ),
            "film_work_id",
            field_exprs,
        )
        for relation, field_exprs in ((PERSONS, person_exprs), (GENRES, genre_exprs))
    )
    return to_postings(catalog.films, "id", film_exprs).unionByName(
        link_postings.distinct()
    )


def build_declared_postings(
    catalog: Catalog,
    stop_words: StopWords,
    mapping: IndexMapping,
    documents: DataFrame | None = None,
) -> DataFrame:
    """Return ``(field, kind, term, id, tf)`` for any mapping, using each text field's analyzer.

    A keyword value is indexed as a single term and counted once, even if it repeats in a list.
    """
    if documents is None:
        documents = build_documents(catalog)
    analyzer_cases = " ".join(
        f"WHEN analyzer = {quoted(name)} "
        f"THEN flatten(transform(texts, text -> {Analyzer(stop_words, filters).terms('text')}))"
        for name, filters in mapping.analyzers.items()
    )
    terms_expr = (
        f"CASE WHEN kind = '{KEYWORD}' THEN array_distinct(texts) {analyzer_cases} END"
    )
    return (
        _extract_field_texts(
            repartition_if_small(documents, "id"), mapping, TEXT, KEYWORD
        )
        .withColumn("texts", array_compact("texts"))
        .selectExpr("field", "kind", "id", f"inline({counted(terms_expr)})")
        .select("field", "kind", "term", "id", "tf")
    )


def summarize_fields(
    text_postings: DataFrame,
    keyword_postings: DataFrame,
    mapping: IndexMapping = MOVIES_MAPPING,
) -> DataFrame:
    """Return document, term, posting and occurrence counts for each indexed field."""
    field_rows_sql = ", ".join(
        f"('{path}', '{kind}')"
        for kind in (TEXT, KEYWORD)
        for path in mapping.paths(kind)
    )
    postings = text_postings.select(*POSTING_KEY, "tf").unionByName(
        keyword_postings.selectExpr("field", "value AS term", "id", "1 AS tf")
    )
    # A film's postings are co-located, so partial aggregation reduces them to one row of field flags.
    paths = [path for path, _, _ in mapping.indexed]
    field_flags = postings.groupBy("id").agg(
        *(
            expr(f"bool_or(field = {quoted(path)}) AS has_{i}")
            for i, path in enumerate(paths)
        )
    )
    populated_fields_expr = matching_names(
        {path: f"has_{i}" for i, path in enumerate(paths)}
    )
    doc_counts = (
        field_flags.selectExpr(f"explode({populated_fields_expr}) AS field")
        .groupBy("field")
        .count()
    )
    term_stats = postings.groupBy("field", "term").agg(
        expr("count(*) n"), expr("sum(tf) tf")
    )
    field_stats = term_stats.groupBy("field").agg(
        expr("count(*) AS terms"),
        expr("sum(n) AS postings"),
        expr("sum(tf) AS occurrences"),
    )
    fields = text_postings.sparkSession.sql(
        f"VALUES {field_rows_sql} AS fields(field, kind)"
    )
    with_doc_counts = fields.join(
        doc_counts.toDF("field", "documents"), "field", "left"
    )
    return with_doc_counts.join(field_stats, "field", "left").fillna(0)


def idf(documents: str, doc_freq: str) -> str:
    """Return the SQL expression for BM25 inverse document frequency."""
    return f"ln(1 + ({documents} - {doc_freq} + 0.5d) / ({doc_freq} + 0.5d))"


def build_term_dictionary(term_counts: DataFrame) -> DataFrame:
    """Compute frequency statistics per field and term from :func:`analysis.term_counts`."""
    # Add a null sentinel term to each text so the same pass also yields document counts per field.
    counts_with_sentinel = (
        "array_append(counts, struct(string(NULL) AS term, size(counts) AS tf))"
    )
    frequencies = (
        term_counts.selectExpr("field", f"inline({counts_with_sentinel})")
        .where("tf > 0")
        .groupBy("field", "term")
        .agg(
            expr("count(*) AS doc_freq"),
            expr("sum(tf) AS total_freq"),
            expr("max(tf) AS max_tf"),
        )
    )
    frequencies = materialize(frequencies)
    doc_counts = frequencies.where("term IS NULL").selectExpr(
        "field", "doc_freq AS documents"
    )
    # Safe to broadcast: ``doc_counts`` has one row per field.
    with_doc_counts = frequencies.where("term IS NOT NULL").join(
        broadcast(doc_counts), "field"
    )
    return with_doc_counts.selectExpr(
        *frequencies.columns, f"{idf('documents', 'doc_freq')} AS idf"
    )


def diff_term_frequencies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the additions, removals and updates between two term frequency tables."""
    joined = old_df.withColumnRenamed("tf", "old_tf").join(
        new_df.withColumnRenamed("tf", "new_tf"), POSTING_KEY, "full"
    )
    return joined.where("NOT old_tf <=> new_tf").selectExpr(
        *POSTING_KEY,
        "CASE WHEN old_tf IS NULL THEN 'add' WHEN new_tf IS NULL THEN 'remove' ELSE 'update' END"
        " AS action",
        "coalesce(old_tf, 0) AS old_tf",
        "coalesce(new_tf, 0) AS new_tf",
    )


def _extract_field_texts(
    documents: DataFrame, mapping: IndexMapping, *kinds: str
) -> DataFrame:
    """Return ``(id, field, kind, analyzer, texts)`` per canonical document and field of ``kinds``.

    ``texts`` holds the field's values in order, including nulls.
    """
    repeated_fields = {field.name for field in MOVIES_MAPPING.fields if field.repeated}
    array_exprs = {
        s: s if _get_root_field(s) in repeated_fields else f"array({s})"
        for _, s, _ in MOVIES_MAPPING.indexed
    }
    field_structs = ", ".join(
        f"struct({quoted(path)} AS field, '{field.kind}' AS kind, "
        f"{quoted(field.analyzer or '')} AS analyzer, {array_exprs[source]} AS texts)"
        for path, source, field in mapping.indexed
        if field.kind in kinds and source in array_exprs
    )
    schema = "array<struct<field: string, kind: string, analyzer: string, texts: array<string>>>"
    return documents.selectExpr(
        "id", f"inline(CAST(array({field_structs}) AS {schema}))"
    )


def _get_root_field(path: str) -> str:
    return path.partition(".")[0]


def _with_tf(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "* EXCEPT (positions)", "size(positions) AS tf", "positions"
    )


def _build_scalar_text_postings(
    catalog: Catalog, analyzer: Analyzer, mapping: IndexMapping
) -> DataFrame:
    """Build postings for the text fields that are film columns, computed within each row."""
    fields = [
        path for path in mapping.paths(TEXT) if _get_root_field(path) not in _ROLES
    ]
    texts = analysis.extract_film_texts(catalog.films, fields=fields)
    return analysis.extract_term_positions(texts, analyzer).select(
        *POSTING_KEY, "positions"
    )


def _analyse_names(
    catalog: Catalog, analyzer: Analyzer, mapping: IndexMapping
) -> OrderedRows:
    """Return the entries of the name text fields, analyzed once per person rather than per credit."""
    fields = [path for path in mapping.paths(TEXT) if _get_root_field(path) in _ROLES]
    return _build_list_entries(
        catalog, fields, f"{analyzer.terms('full_name')} AS terms"
    )


def _collect_positions(
    names: DataFrame, position_expr: str, *extra_keys: str
) -> DataFrame:
    occurrences = names.selectExpr("*", "posexplode_outer(terms) AS (position, term)")
    # The aggregation sorts by the grouping key, which is much faster with the highest-cardinality column first.
    return (
        occurrences.where("term IS NOT NULL")
        .groupBy("id", "term", "field", *extra_keys)
        .agg(expr(f"sort_array(collect_list({position_expr})) AS positions"))
    )


def _build_list_entries(
    catalog: Catalog, fields: Sequence[str], *person_columns: str
) -> OrderedRows:
    """Return one row per film ``id``, list field in ``fields`` and 0-based ``element`` index."""
    persons = (
        repartition_if_small(catalog.persons, "id")
        if person_columns
        else catalog.persons
    )
    persons = persons.selectExpr("id AS person_id", "full_name", *person_columns)
    credits = catalog.in_roles(
        *sorted({_ROLES[_get_root_field(field)] for field in fields})
    ).credits
    credited_persons = skew_join(
        credits, persons, "person_id", keys_from=catalog.credits
    )
    hot_keys = HotKeys.of(catalog.credits, "film_work_id")
    credited_persons = hot_keys.join(
        hot_keys.cluster(credited_persons), catalog.film_keys()
    )

    # Name-only lists have no person ids, so they are deduplicated and ordered by name.
    def build_stack_args(field: str) -> str:
        is_people_field = _get_root_field(field) in PEOPLE_FIELD_ROLES
        condition = f"role = '{_ROLES[_get_root_field(field)]}' AND ({is_people_field} OR full_name IS NOT NULL)"
        return f"if({condition}, '{field}', NULL), {'person_id' if is_people_field else 'NULL'}"

    entries = credited_persons.selectExpr(
        "film_work_id AS id",
        f"stack({len(fields)}, {', '.join(map(build_stack_args, fields))}) AS (field, person_id)",
        *persons.columns[1:],
    )
    group_by = ["id", "field"]
    order_by = ["person_id", "full_name"]
    # The other columns are derived from the name, so they can be left out of the deduplication key.
    deduplicated = entries.where("field IS NOT NULL").dropDuplicates(
        [*group_by, *order_by]
    )
    ordered = OrderedRows.of(deduplicated, group_by, order_by, hot_keys)
    return ordered.with_running(element=RunningAggregate("sum", "1"))

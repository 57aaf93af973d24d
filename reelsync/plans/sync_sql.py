"""DuckDB reference queries for the refresh jobs in :mod:`reelsync.plans.sync`."""

from reelsync.plans.documents_sql import CANONICAL_DOCUMENTS, REFRESH_DOCUMENTS
from reelsync.plans.polling_sql import AFFECTED_FILMS


def _affected_documents_sql(documents_sql: str, predicate: str) -> str:
    film_ids_sql = f"SELECT id FROM ({AFFECTED_FILMS}) WHERE {predicate}"
    return f"SELECT * FROM ({documents_sql}) WHERE id IN ({film_ids_sql})"


DOCUMENTS_OF_CHANGED_FILMS = _affected_documents_sql(REFRESH_DOCUMENTS, "direct")

DOCUMENTS_OF_CHANGED_PERSONS = _affected_documents_sql(REFRESH_DOCUMENTS, "by_person")

DOCUMENTS_OF_CHANGED_GENRES = _affected_documents_sql(REFRESH_DOCUMENTS, "by_genre")

DOCUMENTS_OF_ALL_CHANGES = _affected_documents_sql(CANONICAL_DOCUMENTS, "true")

"""Helpers for writing input tables and reading them without Spark."""

from __future__ import annotations

from collections import namedtuple
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelsync.functions.analyzer import StopWords
from reelsync.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(day, **offset):
    """Return midnight UTC on the given day of June 2024, plus an optional offset."""
    return datetime(2024, 6, day, tzinfo=timezone.utc) + timedelta(**offset)


class TableFolder:
    """A directory of Parquet input tables."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.path = str(folder)

    @classmethod
    def create(cls, folder, **tables):
        """Write each table as a single Parquet file. Tables not provided are written empty."""
        data = cls(folder)
        data.folder.mkdir(parents=True, exist_ok=True)
        for table in SCHEMAS:
            data.write(table, tables.get(table, []))
        return data

    def write(self, table, rows):
        pq.write_table(_to_arrow_table(table, rows), self._file(table))

    def append(self, table, rows):
        """Append a Parquet file to a table stored as a directory."""
        folder = self._file(table)
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def rows(self, table):
        arrow_table = pq.read_table(self._file(table))
        row_type = namedtuple(table, arrow_table.column_names)
        return [row_type(**row) for row in arrow_table.to_pylist()]

    def sql(self, query):
        """Run DuckDB SQL with every table as a view, and return an Arrow table."""
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{self._file(table)}'"
                )
            return pa.table(connection.sql(query))

    def final_films(self):
        """Return the latest record for each film after applying the full change log."""
        changes = [c for c in self.rows("row_changes") if c.source == "film_work"]
        versions = self.rows("film_work") + sorted(
            changes, key=lambda change: change.change_id
        )
        return list({film.id: film for film in versions}.values())

    def sound_credits(self, *roles):
        """Return distinct credits whose film and person exist, optionally filtered by role."""
        films, persons = (
            {row.id for row in self.rows(table)} for table in ("film_work", "person")
        )
        return {
            (film, person, role)
            for film, person, role in self.rows("person_film_work")
            if film in films and person in persons and (not roles or role in roles)
        }

    @property
    def stop_words(self):
        rows = self.rows("stop_words")
        return StopWords(
            english=tuple(row.word for row in rows if row.lang == "en"),
            russian=tuple(row.word for row in rows if row.lang == "ru"),
            other=tuple(row.word for row in rows if row.lang not in ("en", "ru")),
        )

    def _file(self, table):
        return self.folder / f"{table}.parquet"


def _to_arrow_table(table, rows):
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def evaluate_expression(spark, expression, texts):
    """Map each of ``texts`` to the result of a SQL expression over the ``text`` column."""
    result_df = create_df(spark, text=list(texts)).selectExpr(
        "text", f"{expression} AS value"
    )
    return {row["text"]: row["value"] for row in result_df.toArrow().to_pylist()}

"""Incremental maintenance of the term dictionary from film changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelsync.catalog import FILMS_TABLE
from reelsync.functions.analyzer import Analyzer
from reelsync.operators import analysis
from reelsync.operators.ordering import get_latest_records
from reelsync.sinks.keyed_table import MicroBatch, KeyedTable
from reelsync.sources.streams import read_log_stream
from reelsync.sources.tables import read_analyzer, read_table
from reelsync.streaming.runner import run_stream
from reelsync.workspace import ScratchSpace, resolve_work_folder

_DICTIONARY_SCHEMA = "field string, term string, doc_freq bigint, total_freq bigint"
_COUNTED_TEXT_SCHEMA = "id string, change_id bigint, title string, description string"


class TermDictionary:
    """Maintains term frequencies by adding counts for new text and retracting replaced text.

    The change log has no before images, so the last counted text of each film is stored as well.
    """

    def __init__(self, films_df: DataFrame, analyzer: Analyzer, folder: str):
        self._spark = films_df.sparkSession
        self._films = films_df
        self._analyzer = analyzer
        self._checkpoint = f"{folder}/checkpoint"
        self._counted, self.table = (
            KeyedTable(self._spark, f"{folder}/{name}", schema, key, looked_up_by=key)
            for name, schema, key in (
                ("counted_texts", _COUNTED_TEXT_SCHEMA, ["id"]),
                ("table", _DICTIONARY_SCHEMA, ["field", "term"]),
            )
        )

    def run(self, changes_df: DataFrame) -> None:
        """Run the initial load from the film extract if needed, then process the change stream."""
        if not self._counted.is_loaded():
            counted_df = self._counted.read()
            missing_films_df = self._films.join(counted_df, "id", "left_anti")
            texts_df = counted_df.unionByName(
                missing_films_df, allowMissingColumns=True
            )
            self._counted.load(texts_df.select(*counted_df.columns))
        if not self.table.is_loaded():
            self.table.load(
                _sum_term_frequencies(
                    self._counts(self._films.selectExpr("*", "1L AS sign"))
                )
            )
        texts_df = changes_df.where(f"source = '{FILMS_TABLE}'").select(
            *self._counted.schema.names
        )
        run_stream(texts_df, self._checkpoint, self._apply)

    def _apply(self, texts_df: DataFrame, batch: MicroBatch) -> None:
        with ScratchSpace(self._spark) as scratch:
            signed_df = scratch.materialize(
                self._replacements(get_latest_records(texts_df, ["id"], "change_id"))
            )
            # Write the dictionary first: until it commits, a replay still needs the old texts.
            if not self.table.has_applied(batch):
                deltas_df = scratch.materialize(
                    _sum_term_frequencies(self._counts(signed_df))
                )
                totals_df = _sum_term_frequencies(
                    self.table.read(deltas_df.select("field", "term")).unionByName(
                        deltas_df
                    )
                )
                self.table.upsert(
                    totals_df.where("doc_freq > 0"),
                    totals_df.where("doc_freq = 0"),
                    batch,
                )
            self._counted.upsert(signed_df.where("sign > 0").drop("sign"))

    def _replacements(self, incoming_df: DataFrame) -> DataFrame:
        """Return texts newer than the stored ones (``sign`` 1) and the texts they replace (-1)."""
        stored_df = self._counted.read(incoming_df.select("id"))

        def to_signed_struct(df: DataFrame, alias: str, sign: int) -> DataFrame:
            return df.selectExpr(
                "id",
                f"struct(change_id, title, description, {sign}L AS sign) AS {alias}",
            )

        pairs_df = to_signed_struct(incoming_df, "new", 1).join(
            to_signed_struct(stored_df, "old", -1), "id", "left"
        )
        newer_df = pairs_df.where(
            "old.change_id IS NULL OR old.change_id < new.change_id"
        )
        return newer_df.selectExpr("id", "inline(array_compact(array(new, old)))")

    def _counts(self, signed_df: DataFrame) -> DataFrame:
        terms_df = analysis.term_frequencies(
            analysis.extract_film_texts(signed_df, "sign"), self._analyzer
        )
        return terms_df.selectExpr(
            "field", "term", "sign AS doc_freq", "sign * tf AS total_freq"
        )


def _sum_term_frequencies(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("field", "term").agg(
        expr("sum(doc_freq) AS doc_freq"), expr("sum(total_freq) AS total_freq")
    )


def stream_term_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the dictionary of title and description terms from the stream of film changes."""
    work_dir = resolve_work_folder(spark, work_dir)
    films_df = read_table(spark, data_dir, FILMS_TABLE)
    analyzer = read_analyzer(spark, data_dir)
    dictionary = TermDictionary(films_df, analyzer, f"{work_dir}/term_counts")
    dictionary.run(read_log_stream(spark, data_dir, "row_changes", work_dir))
    return dictionary.table.read()

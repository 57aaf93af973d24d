"""Helpers for reading corpus tables and joining them on the document key.

A document is identified by ``(doc_id, text_crc32)``. IDs may be null or non-unique: exact duplicate
rows are the same document and get the same result, while different texts with the same ID, or with
a null ID, are different documents.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelsync.sources.tables import get_table_path
from reelsync.workspace import session_settings

KEY_COLUMNS = ("doc_id", "text_crc32")
TEXT_BATCH_BYTES = 8 * 2**20

# Replaces null IDs in comparisons so that they sort last.
_MAX_DOC_ID = 2**63 - 1

_MOST_FILTER_WORDS, _KEYS_PER_WORD = 2**20, 4


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, such as ``documents`` or ``labels``, with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def limit_text_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to ``TEXT_BATCH_BYTES`` plus one row.

    Several copies of each batch are held off-heap, where Spark neither tracks nor spills them.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return session_settings(spark, {config_key: str(TEXT_BATCH_BYTES)})


def key_columns() -> list[Column]:
    """Return the expressions that compute ``KEY_COLUMNS`` for each corpus row."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        crc32("text").alias("text_crc32"),
    ]


def document_sort_key() -> Column:
    """Return ``KEY_COLUMNS`` as a null-free ``(id, version)`` struct for sorting."""
    return struct(
        coalesce("doc_id", lit(_MAX_DOC_ID)).alias("id"),
        coalesce("text_crc32", lit(-1)).alias("version"),
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join a corpus to ``results`` on ``KEY_COLUMNS`` using null-safe equality.

    Columns are nested in the ``key``, ``doc`` and ``result`` structs to avoid name collisions.
    """
    left = docs.select(struct(*key_columns()).alias("key"), struct("*").alias("doc"))
    right = results.select(
        struct(*KEY_COLUMNS).alias("key"), struct("*").alias("result")
    )
    return left.join(right, "key", how)


def split_by_candidate_keys(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a corpus, without shuffling it, into rows whose key may be in ``keys`` and the rest.

    Only the candidates then need to be joined, which avoids shuffling every text. Membership is
    tested with a Bloom filter of at most ``_MOST_FILTER_WORDS`` 64-bit words; exceeding its
    capacity only increases the false positive rate.
    """
    num_words = min(_MOST_FILTER_WORDS, keys.count() // _KEYS_PER_WORD + 1)
    word_index = pmod(xxhash64(*KEY_COLUMNS), num_words).alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash({n}, {', '.join(KEY_COLUMNS)}))" for n in range(4)
        )
    )
    bloom = keys.groupBy(word_index).agg(bit_or(bitmask).alias("set_bits"))
    keyed_docs = docs.select(*key_columns(), struct("*").alias("doc")).withColumn(
        "word", word_index
    )
    probed = keyed_docs.join(broadcast(bloom), "word", "left")
    is_candidate = col("set_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(is_candidate).select("doc.*"), probed.where(
        ~is_candidate
    ).select("doc.*")


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the corpus rows, unchanged, whose key is not in ``excluded_keys`` (an anti join)."""
    candidates, non_candidates = split_by_candidate_keys(docs, excluded_keys)
    return non_candidates.union(
        join_results(
            candidates, excluded_keys.select(*KEY_COLUMNS), "left_anti"
        ).select("doc.*")
    )

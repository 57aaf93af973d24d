"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes the previous stage's output and the data directory that holds its labels or
benchmark table. Results are materialized between stages. Every stage passes extra columns through
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.llm.corpus import read_corpus_table
from reelsync.llm.decontamination import decontaminate
from reelsync.llm.jobs import RECIPE, NUM_SHARDS, toxicity_model
from reelsync.llm.mixing import get_mixed_documents
from reelsync.llm.near_duplicates import drop_near_duplicates
from reelsync.llm.sharding import assign_shards
from reelsync.workspace import ScratchSpace, materialize, eager_shuffle_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, long texts are scored without truncation, and duplicate rows are
    either all kept or all dropped.
    """
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% five-word shingle similarity.

    Texts without words are kept, null ids sort last, and duplicate rows are reduced to one copy.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of five or more words from the benchmark in ``sf_dir``.

    Null and empty texts are kept, long texts are searched without truncation, and duplicate rows
    are either all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the recipe's weights, with one row per epoch a document is used in.

    Null and empty texts have no tokens and are dropped. A null language or source forms its own
    group.
    """
    return get_mixed_documents(docs, RECIPE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns from a deterministic shuffle.

    Every row gets a slot, including duplicates and rows with nulls. Existing columns with those
    names are overwritten.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Null and empty texts pass the three filters but are dropped during mixing because they have no
    tokens. Duplicate rows are removed by deduplication. Extra columns are passed through, except
    that the final stage overwrites ``shard`` and ``slot``. Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(spark):
        for _, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))

"""Jobs that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
)

from reelsync.llm.conversations import repair_conversations
from reelsync.llm.corpus import KEY_COLUMNS, key_columns, read_corpus_table
from reelsync.llm.decontamination import find_leaks
from reelsync.llm.language_id import train_language_identifier
from reelsync.llm.licenses import scan_licenses
from reelsync.llm.mixing import MixRecipe, mix_sources
from reelsync.llm.near_duplicates import MinHashJoin, find_near_duplicate_clusters
from reelsync.llm.nearest import build_graph
from reelsync.llm.repeats import remove_repeats
from reelsync.llm.secret_scan import DETECTORS, find_secrets
from reelsync.llm.sharding import write_shards
from reelsync.llm.spelling import group_variants, extract_words
from reelsync.llm.token_counts import count_tokens, load_model
from reelsync.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from reelsync.sinks.journal import Journal
from reelsync.workspace import resolve_work_folder

NUM_SHARDS = 24
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_VARIANT_LENGTH = 6

_DOMAIN_SOURCES = {"web": range(10), "books": range(10, 16), "reference": range(16, 20)}
_DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "reference": 0.2}
_LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}

# Sources are weighted equally within a language. Unlisted domains and languages get a small
# default weight.
RECIPE = MixRecipe(
    weights={
        **{(domain,): weight for domain, weight in _DOMAIN_WEIGHTS.items()},
        **{
            (domain, lang): weight
            for domain in _DOMAIN_WEIGHTS
            for lang, weight in _LANGUAGE_WEIGHTS.items()
        },
    },
    domains={
        f"src{n}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for n in source_ids
    },
    default_weight=0.02,
    corpus_share=0.8,
    max_epochs=2,
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    predictions = train_language_identifier(docs.where(~_is_held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        col("language.confidence").alias("score"),
        "language.cross_entropy",
        "language.accepted",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and any legal sentences that match no rule."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licensing.*"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbors for each vector whose ID is a multiple of 100.

    A vector is never returned as its own neighbor.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    neighbors = build_graph(vectors).checked_search(
        vectors.where("vec_id % 100 = 0"), k=10
    )
    return neighbors.withColumnRenamed("distance", "score")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mix with the recipe's domain and language weights, one row per document use."""
    mixed = mix_sources(_read_documents(spark, data_dir), RECIPE)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items with edit distances."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    matches = array_sort(collect_list(struct("item_id", "distance", "end_word")))
    return _collect_findings_per_document(
        docs, leaks.groupBy(*KEY_COLUMNS).agg(matches.alias("found"))
    ).select(
        "doc_id",
        (size("found") > 0).alias("contaminated"),
        size("found").alias("n_items"),
        to_json("found").alias("matches"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_toxicity_model(_read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its offending sentences."""
    scored = toxicity_model(spark, data_dir).score(_read_documents(spark, data_dir))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("toxicity.sentences"), "start", "end").alias(
            "offending_spans"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by transitively linking texts that share 80% of their word bigrams."""
    clusters = find_near_duplicate_clusters(
        _read_documents(spark, data_dir), MinHashJoin(shingle_words=2)
    )
    return clusters.drop("text_crc32")


def shuffled_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts and return their manifest."""
    with Journal(
        spark, f"{resolve_work_folder(spark, work_dir)}/shards"
    ).publishing() as output_dir:
        written_docs = write_shards(
            _read_documents(spark, data_dir), output_dir, NUM_SHARDS
        )
    return written_docs.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts by kind and verdict.

    ``source`` is used as the owner and ``doc_id`` as the repository.
    """
    docs = _read_documents(spark, data_dir)
    secrets = find_secrets(docs, owner=col("source"), repository=col("doc_id"))
    kind_rank = array_position(
        lit([detector.kind for detector in DETECTORS]), col("kind")
    )
    span = struct("start", kind_rank, "kind", "end", "is_base", "verdict")
    sorted_spans = secrets.groupBy(*KEY_COLUMNS).agg(
        array_sort(collect_list(span)).alias("found")
    )

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("found", lambda finding: finding[field] == value)

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    fields = ("kind", "start", "end")
    return _collect_findings_per_document(docs, sorted_spans).select(
        "doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        sha2(_format_spans(filter_findings("is_base", True), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("found"), *fields).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
        _format_spans(filter_findings("verdict", "live"), *fields).alias("live_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document repeats earlier 100-byte substrings, and hash the rest."""
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(repeats.kept) AS n_removed",
        "bigint(size(repeats.spans)) AS n_spans",
        "sha2(repeats.kept, 256) AS kept_sha256",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words of at least ``MIN_VARIANT_LENGTH`` to a similar, much more frequent spelling."""
    words = extract_words(_read_documents(spark, data_dir), MIN_VARIANT_LENGTH)
    return group_variants(words, MIN_VARIANT_LENGTH)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations after the minimum-cost edits that make their turns alternate."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).turns()


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), load_model(tokenizer, tokenizer_dir)
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Return a predicate for the third of document IDs held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _collect_findings_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``found`` array for every row, defaulting to an empty array."""
    keys = docs.select(struct(*key_columns()).alias("key"))
    joined = keys.join(
        findings.select(struct(*KEY_COLUMNS).alias("key"), "found"), "key", "left"
    )
    return joined.select("key.doc_id", coalesce("found", array()).alias("found"))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")

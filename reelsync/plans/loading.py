"""Index ingestion jobs: exporting, delivering and validating documents."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelsync.functions.instants import timestamp_literal
from reelsync.functions.json_values import parse_json
from reelsync.mapping import MOVIES_MAPPING
from reelsync.operators import validation
from reelsync.operators.ordering import get_latest_records
from reelsync.operators.skew import repartition_if_small
from reelsync.plans.documents import film_documents
from reelsync.settings import load_settings
from reelsync.sinks.bulk_endpoint import EndpointSettings, build_request_log
from reelsync.sinks.bulk_files import BulkExport
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sinks.targets import search_index
from reelsync.sources.tables import read_table
from reelsync.workspace import ScratchSpace, run_concurrently, resolve_work_folder

BATCH_START = datetime(2024, 6, 8, tzinfo=timezone.utc)


def bulk_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the initial load's documents as bulk files; read back each action/body line pair."""
    body_fields = parse_json("body_line", "map<string, variant>")
    null_fields = f"map_filter({body_fields}, (key, value) -> value IS NULL OR is_variant_null(value))"
    return (
        _export_documents(spark, data_dir, work_dir)
        .read()
        .selectExpr(
            "get_json_object(action_line, '$.index._id') AS id",
            "get_json_object(action_line, '$.index._index') AS index_name",
            "action_line",
            "body_line",
            f"sort_array(map_keys({null_fields})) AS null_fields",
        )
    )


def bulk_export_manifest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the bulk files, and list each with its size and whether it fits in one request."""
    max_bytes = load_settings(spark, "endpoint", EndpointSettings).max_bytes
    manifest = _export_documents(spark, data_dir, work_dir).manifest()
    return manifest.selectExpr("*", f"bytes <= {max_bytes} AS fits_request")


def bulk_delivery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Send the initial load's documents to the configured endpoint; return each one's outcome."""
    return _deliver(spark, data_dir, work_dir).select(
        "id", "status", "request_key", "attempts"
    )


def bulk_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Send the initial load's documents to the configured endpoint; return one row per request."""
    return build_request_log(_deliver(spark, data_dir, work_dir))


def strict_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted document against the strict mapping and list its invalid fields."""
    validated = validation.with_verdicts(_read_bulk_actions(spark, data_dir))
    return validated.select("action_id", "doc_id", "verdict", "bad_fields").distinct()


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the submitted fields that the mapping rejects, and how often they occur."""
    return validation.find_unknown_fields(_read_bulk_actions(spark, data_dir))


def rename_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted document's people, renaming the keys f1 and f2 to id and name."""
    bodies = _read_bulk_actions(spark, data_dir).select("action_id", "doc_id", "body")
    return validation.normalize_people_fields(bodies).distinct()


def validated_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid documents; merge each document's latest valid version into a typed table."""
    work_dir = resolve_work_folder(spark, work_dir)
    with ScratchSpace(spark) as scratch:
        validated = scratch.materialize(
            validation.with_verdicts(_read_bulk_actions(spark, data_dir))
        )
        invalid = validated.where("verdict != 'ok'").distinct()
        latest_valid = get_latest_records(
            validated.where("verdict = 'ok'"), ["doc_id"], "action_id"
        )
        # Store action_id in the target so that replaying an older action cannot overwrite a row.
        documents = validation.parse_typed_documents(latest_valid, keep=["action_id"])
        target = KeyedTable(spark, f"{work_dir}/validated", documents.schema, ["id"])
        quarantine = KeyedTable(
            spark, f"{work_dir}/quarantine", invalid.schema, ["action_id"]
        )
        run_concurrently(
            spark,
            lambda: quarantine.upsert(invalid),
            lambda: target.merge(
                documents, lambda df: get_latest_records(df, ["id"], "action_id")
            ),
        )
    return target.read().drop("action_id")


def upsert_by_key(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    moment: datetime = BATCH_START,
) -> DataFrame:
    """Upsert the documents sent at or after ``moment`` into a table of those sent before it."""
    actions = read_table(spark, data_dir, "bulk_actions")
    actions = actions.select("doc_id", "action_id", "sent_at", "body")

    def get_latest_actions(comparison: str) -> DataFrame:
        filtered_actions = actions.where(
            f"sent_at {comparison} {timestamp_literal(moment)}"
        )
        return get_latest_records(filtered_actions, ["doc_id"], "action_id")

    path = f"{resolve_work_folder(spark, work_dir)}/submitted"
    target = KeyedTable(spark, path, actions.schema, ["doc_id"])
    existing = (
        target.read() if target.is_loaded() else target.load(get_latest_actions("<"))
    )
    batch = target.upsert(get_latest_actions(">="))
    return (
        target.read()
        .join(existing.selectExpr("doc_id", "true AS existed"), "doc_id", "left")
        .join(batch.selectExpr("doc_id", "true AS written"), "doc_id", "left")
        .selectExpr(
            *actions.columns,
            "if(written, if(existed, 'replaced', 'inserted'), 'kept') AS outcome",
        )
    )


def _read_bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "bulk_actions"), "action_id"
    )


def _export_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> BulkExport:
    export = BulkExport(spark, f"{resolve_work_folder(spark, work_dir)}/export")
    max_bytes = load_settings(spark, "endpoint", EndpointSettings).max_bytes
    export.write(
        film_documents(spark, data_dir), MOVIES_MAPPING.index, max_bytes=max_bytes
    )
    return export


def _deliver(spark: SparkSession, data_dir: str, work_dir: str | None) -> DataFrame:
    return search_index(spark, resolve_work_folder(spark, work_dir)).load(
        film_documents(spark, data_dir)
    )

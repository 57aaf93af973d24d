"""The NDJSON bulk format: an action line followed by a body line for each document."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelsync.functions.sql import quoted
from reelsync.sinks.journal import Journal

T = TypeVar("T")

MAX_REQUEST_BYTES = 10 * 2**20

# JSON escapes newlines inside values, and no document has a field named "index", so the
# delimiter only occurs between commands.
_ACTION_PREFIX = '{"index":'
_COMMAND_DELIMITER = "\n" + _ACTION_PREFIX

logger = logging.getLogger(__name__)


def serialize_documents(documents: DataFrame) -> DataFrame:
    """Return ``(id, body)`` rows, where the body is the document as JSON, including null fields.

    JSON cannot represent NaN or infinity, so those values are serialized as null.
    """
    field_exprs = ", ".join(
        (
            f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in documents.dtypes
    )
    body_expr = f"to_json(struct({field_exprs}), map('ignoreNullFields', 'false'))"
    return documents.selectExpr("id", f"{body_expr} AS body")


def build_index_commands(documents: DataFrame, index: str) -> DataFrame:
    """Return ``(id, command)`` rows that index each document.

    The action and body lines form a single value, so they are never split across files or requests.
    """
    return build_index_commands_from_json(serialize_documents(documents), index)


def build_index_commands_from_json(json_df: DataFrame, index: str) -> DataFrame:
    """Like :func:`build_index_commands`, for ``(id, body)`` rows with single-line JSON bodies."""
    return json_df.selectExpr(
        "id", f"concat({_build_action_expr('index', index)}, '\\n', body) AS command"
    )


def build_delete_commands(ids: DataFrame, index: str) -> DataFrame:
    """Return ``(id, command)`` rows that delete each document."""
    return ids.selectExpr("id", f"{_build_action_expr('delete', index)} AS command")


def batch_commands(
    commands: Iterable[T],
    size_fn: Callable[[T], int],
    max_documents: int,
    max_bytes: int,
) -> Iterator[list[T]]:
    """Batch commands in order by count and byte size. An oversized command gets its own batch."""
    batch, batch_bytes = [], 0
    for command in commands:
        command_bytes = size_fn(command)
        if batch and (
            len(batch) == max_documents or batch_bytes + command_bytes > max_bytes
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(command)
        batch_bytes += command_bytes
    if batch:
        yield batch


def _build_action_expr(operation: str, index: str) -> str:
    metadata_expr = f"named_struct('_index', {quoted(index)}, '_id', id)"
    return f"to_json(named_struct('{operation}', {metadata_expr}))"


class BulkExport:
    """A folder of bulk files. Each completed export replaces the previous one.

    The previous export is deleted if this process wrote it. Exports from earlier runs are only
    listed in a warning.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = Journal(spark, path, kept_versions=1)

    def write(
        self,
        documents: DataFrame,
        index: str,
        documents_per_file: int = 20_000,
        max_bytes: int = MAX_REQUEST_BYTES,
    ) -> None:
        """Write files that can each be sent as one bulk request.

        Only a single-document file can exceed ``max_bytes``. Documents are batched within each
        partition, so enforcing the limit requires no shuffle.
        """

        def pack_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            commands = (
                command for batch in batches for command in batch["pair"].to_pylist()
            )
            for file_commands in batch_commands(
                commands, len, documents_per_file, max_bytes
            ):
                # Strip the trailing newline, since the text writer appends one.
                yield pa.record_batch(
                    {"value": pa.array([b"".join(file_commands)[:-1]], pa.string())}
                )

        commands_df = build_index_commands(documents, index).selectExpr(
            "binary(command || '\\n') AS pair"
        )
        with self._journal.publishing() as folder:
            files_df = commands_df.mapInArrow(pack_files, "value string")
            files_df.write.option("maxRecordsPerFile", 1).text(folder)
        if stale_folders := self._journal.unused_folders():
            logger.warning(
                "Send only %s. These can be removed: %s",
                folder,
                ", ".join(stale_folders),
            )

    def folder(self) -> str:
        """Return the path of the current export."""
        return self._journal.published_folder()

    def manifest(self) -> DataFrame:
        """Scan the export and return ``(file, documents, bytes)`` for each non-empty file."""
        records = self._spark.read.text(self.folder(), lineSep=_COMMAND_DELIMITER)
        metadata_df = records.selectExpr(
            "_metadata.file_name AS file", "_metadata.file_size AS bytes"
        )
        counts_df = metadata_df.groupBy("file", "bytes").count()
        return counts_df.selectExpr("file", "count AS documents", "bytes")

    def read(self) -> DataFrame:
        """Return ``(action_line, body_line)`` per document. Input splits never break up a command."""
        records = self._spark.read.text(self.folder(), lineSep=_COMMAND_DELIMITER)
        prefix = quoted(_ACTION_PREFIX)
        command_expr = (
            f"if(startswith(value, {prefix}), value, concat({prefix}, value))"
        )
        lines_df = records.selectExpr(f"split({command_expr}, '\\n') AS lines")
        return lines_df.selectExpr("lines[0] AS action_line", "lines[1] AS body_line")

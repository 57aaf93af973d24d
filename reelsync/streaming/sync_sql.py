"""DuckDB SQL for the expected final state of the jobs in :mod:`reelsync.streaming.sync`."""

from reelsync.plans.documents_sql import CANONICAL_DOCUMENTS
from reelsync.plans.history_sql import apply_change_logs

TARGET_AFTER_ROW_CHANGES = apply_change_logs(CANONICAL_DOCUMENTS)

TARGET_AFTER_BOTH_LOGS = apply_change_logs(CANONICAL_DOCUMENTS, edits="true")

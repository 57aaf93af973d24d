"""Repair the turn structure of conversations with minimum-cost edits.

Turns are grouped into segments of bounded size, and only one character per turn is passed to the
search in :mod:`reelsync.llm.turn_edits`. Most conversations fit in one segment. Longer ones are
distributed across tasks: each segment is reduced to the cheapest transitions between its boundary
states, these are merged by tree reduction, and the states on the shortest path are propagated back
down. The resulting edits are identical to those of a single search.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from reelsync.functions.sql import let
from reelsync.llm.cheapest_paths import Transition, find_shortest_path, condense_layers
from reelsync.llm.turn_edits import (
    CLOSING,
    OPEN,
    UNWANTED,
    cheapest_edits,
    build_layers,
)
from reelsync.operators.links import union_all
from reelsync.operators.ordering import OrderedRows, RunningAggregate
from reelsync.operators.skew import skew_join
from reelsync.workspace import (
    Materialize,
    ScratchSpace,
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_LAST_CHARACTER_EXPR = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_FAULT_EXPR = (
    "CASE WHEN ending = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'"
    " WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"
)
_REPAIRED_TURNS_EXPR = (
    "transform(filter(edits, e -> e.edit != 'D'),"
    " e -> struct(coalesce(e.new_role, e.role) AS role, coalesce(e.text, '') AS text))"
)

_ENDPOINT_FIELDS = {"source": pa.int32(), "target": pa.int32()}
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({**_ENDPOINT_FIELDS, "cost": pa.int64(), "digits": pa.string()})
)
_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "cost": pa.int64(),
            "new_role": pa.string(),
            "row": pa.int32(),
        }
    )
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)


@dataclass(frozen=True)
class RepairResult:
    """Edited segments of short conversations (``whole``) and of long ones, if any (``parts``)."""

    whole: DataFrame
    parts: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit; ``(segment, step)`` gives the order within a conversation.

        ``edit`` is K (keep), R (reassign role), D (delete) or I (insert). ``turn``, ``role``,
        ``text`` and ``fault`` describe the edited row and are null for an insert. ``new_role`` is
        set by R and I. ``cost`` is the cost of the individual edit.
        """
        segments = union_all(df for df in (self.whole, self.parts) if df is not None)
        steps = segments.selectExpr(
            "conv_id", "segment", "posexplode(edits) AS (step, made)"
        )
        return steps.select("conv_id", "segment", "step", "made.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``(conv_id, turn, role, text)``, numbered from 0."""

        def apply_edits(segments: DataFrame) -> DataFrame:
            return segments.selectExpr(
                "struct(conv_id) AS key", "segment", f"{_REPAIRED_TURNS_EXPR} AS turns"
            )

        with_offsets = apply_edits(self.whole).selectExpr("*", "0L AS earlier")
        if self.parts is not None:
            ordered = OrderedRows.of(apply_edits(self.parts), ["key"], ["segment"])
            turn_offset = RunningAggregate("sum", "size(turns)")
            with_offsets = with_offsets.unionByName(
                ordered.with_running(earlier=turn_offset).rows
            )
        turns = with_offsets.selectExpr(
            "key.conv_id", "earlier", "posexplode(turns) AS (place, kept)"
        )
        return turns.selectExpr("conv_id", "earlier + place AS turn", "kept.*")

    def report(self) -> DataFrame:
        """Return one row per conversation summarizing its faults and the edits applied.

        ``gaps`` counts the missing turn numbers between the first and last turn. ``illegal`` counts
        adjacent role pairs other than system-user, user-assistant and assistant-user. Each fault
        column counts the rows with that fault. ``audit`` concatenates the edit codes and ``cost``
        sums their costs. ``repaired_sha256`` hashes the repaired turns as lines of ``role:text``.
        The digest must be computed sequentially, so the segments of a long conversation are
        streamed through a single task, one batch at a time.
        """
        digest_expr = "sha2(transcript, 256) AS repaired_sha256"
        report = _summarize_segments(self.whole).selectExpr(
            "conv_id", *COUNT_COLUMNS, "audit", digest_expr
        )
        if self.parts is None:
            return report
        summaries = _summarize_segments(self.parts).repartition("conv_id")
        summaries = summaries.sortWithinPartitions("conv_id", "segment")
        return report.union(
            summaries.mapInArrow(_merge_summaries, from_arrow_schema(_REPORT_SCHEMA))
        )


def repair_conversations(
    turns: DataFrame, segment_turns: int = 256, segment_bytes: int = 2**20
) -> RepairResult:
    """Find the cheapest edits that make each conversation in ``(conv_id, turn, role, text)`` valid.

    A row's fault is the first match among ``blank``, ``duplicate`` (the same role and text occurred
    earlier) and ``truncated`` (it does not end in ``.``, ``!`` or ``?``). Keeping a row costs 0,
    reassigning it to the user or assistant 1, deleting it 2, and inserting an empty turn 5. Blank
    and duplicate rows are always deleted, and retaining a truncated row adds 5. Ties are broken in
    favor of the lexicographically smallest sequence of edit codes.

    A null role or text is treated as a single space. Rows are ordered by turn (nulls first), then
    by role and text, so a repeated row is a duplicate. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input produces empty output. A segment holds
    at most ``segment_turns`` rows, and ``segment_bytes`` of text plus one row; neither limit
    affects the result.
    """
    if not 2 <= segment_turns <= segment_bytes:
        raise ValueError("A segment must have room for two turns, and a byte for each")
    min_weight = -(-segment_bytes // segment_turns)
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key",
        "bigint(turn) AS turn",
        "coalesce(role, ' ') AS role",
        "coalesce(text, ' ') AS text",
    ).selectExpr("*", f"greatest(octet_length(text), {min_weight}) AS weight")
    totals = rows.groupBy("key").agg(F.sum("weight").alias("total"))
    long_conversations, metrics = materialize_with_metrics(
        totals.where(col("total") > segment_bytes), F.max("total").alias("longest")
    )
    if metrics["longest"] is None:
        return RepairResult(_repair_short_conversations(rows), None)
    spark = turns.sparkSession
    with ScratchSpace(spark) as scratch, eager_shuffle_cleanup(spark):
        materialize_fn = scratch.materialize
        segments = materialize_fn(
            _split_long_conversations(
                skew_join(rows, long_conversations, "key"),
                segment_bytes,
                materialize_fn,
            )
        )
        transitions = _apply_row_udf(
            lambda kinds: condense_layers(build_layers(kinds)),
            _TRANSITIONS_TYPE,
            "kinds",
        )
        layers = segments.select("key", "segment", transitions.alias("moves"))
        endpoints = _resolve_segment_endpoints(
            layers, metrics["longest"] // segment_bytes, segment_turns, materialize_fn
        )
        segments = materialize(
            _compute_edits(segments.join(endpoints, ["key", "segment"]))
        )
    return RepairResult(
        _repair_short_conversations(
            skew_join(rows, long_conversations, "key", "left_anti")
        ),
        segments,
    )


def _repair_short_conversations(rows: DataFrame) -> DataFrame:
    """Repair each short conversation as a single segment, using only one shuffle."""
    annotated = rows.repartition("key").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key, role, text ORDER BY turn) > 1 AS is_repeat",
        "0L AS segment",
        "true AS closes",
        "CAST(NULL AS struct<turn: bigint, role: string>) AS before",
    )
    return _compute_edits(
        _build_segments(annotated).selectExpr(
            "*", f"{OPEN} AS source", f"{OPEN} AS target"
        )
    )


def _split_long_conversations(
    rows: DataFrame, segment_bytes: int, materialize_fn: Materialize
) -> DataFrame:
    """Split long conversations into segments without sorting or collecting any in a single task."""
    # Salt with the partition ID, since a row may have too many exact duplicates for one block.
    salted = rows.selectExpr("*", "spark_partition_id() AS lot")
    ordered = OrderedRows.of(
        salted, ["key"], ["turn", "role", "text", "lot"], keep=materialize_fn
    )
    with_offsets = ordered.with_running(
        start=RunningAggregate("sum", "weight"),
        before=RunningAggregate("max", "struct(turn, role)"),
    )
    content_expr = "struct(role, unhex(sha2(text, 256)) AS digest) AS content"
    with_offsets = materialize_fn(with_offsets.rows.selectExpr("*", content_expr))
    first_occurrences = with_offsets.groupBy("key", "content").agg(
        F.min("start").alias("first_start")
    )
    annotated = skew_join(
        with_offsets, first_occurrences, ["key", "content"]
    ).selectExpr(
        "*",
        "start > first_start AS is_repeat",
        f"start div {segment_bytes} AS segment",
        "start + weight = total AS closes",
    )
    return _build_segments(annotated, "min_by(before, start)")


def _build_segments(
    annotated: DataFrame, before_expr: str = "first(before)"
) -> DataFrame:
    """Aggregate rows into one row per segment.

    Each segment has its sorted ``turns``, their ``kinds``, and the turn and role ``before`` it.
    """
    with_endings = annotated.selectExpr("*", f"{_LAST_CHARACTER_EXPR} AS ending")
    turn_expr = f"struct(turn, role, text, is_repeat, {_FAULT_EXPR} AS fault)"
    segments = with_endings.groupBy("key", "segment").agg(
        expr(f"sort_array(collect_list({turn_expr})) AS turns"),
        expr(f"if(bool_or(closes), '{CLOSING}', '') AS closing"),
        expr(f"{before_expr} AS before"),
    )
    role_code_expr = "if(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), 'o')"
    kind_expr = (
        f"CASE WHEN t.fault IS NULL THEN {role_code_expr}"
        f" WHEN t.fault = 'truncated' THEN upper({role_code_expr}) ELSE '{UNWANTED}' END"
    )
    kinds_expr = f"concat_ws('', transform(turns, t -> {kind_expr}), closing) AS kinds"
    return segments.selectExpr("key", "segment", "before", "turns", kinds_expr)


def _resolve_segment_endpoints(
    layers: DataFrame, last_segment: int, fan_in: int, materialize_fn: Materialize
) -> DataFrame:
    """Find each segment's ``source`` and ``target`` state on its conversation's shortest path."""
    groups = materialize_fn(
        layers.groupBy("key", expr(f"segment div {fan_in} AS parent"))
        .agg(expr("sort_array(collect_list(struct(segment, moves))) AS members"))
        .selectExpr(
            "key", "parent AS segment", "members.segment AS members", "members.moves"
        )
    )
    if last_segment < fan_in:
        with_endpoints = groups.selectExpr(
            "*", f"{OPEN} AS source", f"{OPEN} AS target"
        )
    else:
        merged = _apply_row_udf(
            lambda stored: condense_layers(_deserialize_layers(stored)),
            _TRANSITIONS_TYPE,
            "moves",
        )
        parent_layers = groups.select("key", "segment", merged.alias("moves"))
        endpoints = _resolve_segment_endpoints(
            parent_layers, last_segment // fan_in, fan_in, materialize_fn
        )
        with_endpoints = groups.join(endpoints, ["key", "segment"])
    path = _apply_row_udf(_path, _TRANSITIONS_TYPE, "moves", "source", "target")
    steps = with_endpoints.select(
        "key", "members", posexplode(path).alias("place", "move")
    )
    return steps.selectExpr(
        "key", "members[place] AS segment", "move.source", "move.target"
    )


def _deserialize_layers(stored: list[list[dict]]) -> list[list[Transition]]:
    return [[Transition(**transition) for transition in layer] for layer in stored]


def _path(stored: list[list[dict]], source: int, target: int) -> list[Transition]:
    return list(find_shortest_path(_deserialize_layers(stored), source, target))


def _compute_edits(segments: DataFrame) -> DataFrame:
    """Return ``(conv_id, segment, before, edits)`` for segments with ``source`` and ``target``."""
    plan = _apply_row_udf(cheapest_edits, _EDITS_TYPE, "kinds", "source", "target")
    edit_expr = "struct(e.edit, t.turn, t.role, t.text, t.fault, e.new_role, e.cost)"
    edits_expr = f"transform(plan, e -> {let('t', 'turns[e.row]', edit_expr)}) AS edits"
    return segments.withColumn("plan", plan).selectExpr(
        "key.conv_id", "segment", "before", edits_expr
    )


def _apply_row_udf(func: Callable, return_type: pa.DataType, *columns: str) -> Column:
    """Apply ``func`` row by row to ``columns`` using an Arrow UDF."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), return_type
        )

    return arrow_udf(apply, from_arrow_type(return_type))(*columns)


def _summarize_segments(segments: DataFrame) -> DataFrame:
    """Compute the partial report metrics and repaired ``transcript`` for each segment."""
    input_turns_expr = (
        "transform(filter(edits, e -> e.edit != 'I'), e -> struct(e.turn, e.role))"
    )
    previous_turns_expr = "slice(array_prepend(given, before), 1, size(given))"

    def sum_array(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0L, (so_far, value) -> so_far + coalesce(value, 0))"

    def sum_adjacent_pairs(pair_expr: str) -> str:
        return sum_array(
            f"zip_with({previous_turns_expr}, given, (a, b) -> {pair_expr})"
        )

    is_legal_expr = "concat(left(a.role, 1), left(b.role, 1)) IN ('su', 'ua', 'au')"
    lines_expr = f"transform({_REPAIRED_TURNS_EXPR}, t -> concat(t.role, ':', t.text))"
    return segments.selectExpr("*", f"{input_turns_expr} AS given").selectExpr(
        "conv_id",
        "segment",
        f"{sum_adjacent_pairs('greatest(b.turn - a.turn - 1, 0)')} AS gaps",
        *(
            f"bigint(size(filter(edits, e -> e.fault = '{fault}'))) AS {fault}"
            for fault in FAULT_TYPES
        ),
        f"{sum_adjacent_pairs(f'int(NOT {is_legal_expr})')} AS illegal",
        f"{sum_array('edits.cost')} AS cost",
        "array_join(edits.edit, '') AS audit",
        f"binary(array_join({lines_expr}, '\\n')) AS transcript",
    )


def _merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = (summary for batch in batches for summary in batch.to_pylist())
    for conv_id, conv_summaries in groupby(summaries, itemgetter("conv_id")):
        counts = Counter()
        audits = []
        digest = sha256()
        separator = b""
        for summary in conv_summaries:
            counts.update({name: summary[name] for name in COUNT_COLUMNS})
            audits.append(summary["audit"])
            if summary["transcript"]:
                digest.update(separator + summary["transcript"])
                separator = b"\n"
        string_fields = {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **string_fields}], _REPORT_SCHEMA
        )

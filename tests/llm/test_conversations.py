"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map

from reelsync.llm.cheapest_paths import find_shortest_path, condense_layers
from reelsync.llm.conversations import repair_conversations
from reelsync.llm.turn_edits import CLOSING, OPEN, cheapest_edits, build_layers
from tests.llm.plain import (
    find_min_cost_repair,
    group_conversations,
    build_repair_report,
)
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
TEXTS = ["Hello.", "Yes!\v\f\r\n", "so", "Why? ", "", " \t", None, "Да 😀?"]


def generate_random_rows(seed, conversation_sizes):
    rng, rows = random.Random(seed), []
    for conv_id, size in conversation_sizes.items():
        for _ in range(size):
            turn = rng.choice([None, *[rng.randrange(-2, 2 * size)] * 15])
            text = rng.choice(
                [*TEXTS, *[f"Turn {rng.random()}{rng.choice('...,')}"] * 16]
            )
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return rng.sample(rows, len(rows))


def assert_matches_reference_repair(repairs, rows):
    conversations = group_conversations(rows).items()
    assert_same_rows(
        repairs.report(),
        [(conv_id, *build_repair_report(turns)) for conv_id, turns in conversations],
    )
    expected_turns = [
        (conv_id, turn_number, *turn)
        for conv_id, turns in conversations
        for turn_number, turn in enumerate(find_min_cost_repair(turns)[2])
    ]
    assert_same_rows(repairs.turns(), expected_turns)


def enumerate_edit_scripts(kinds):
    """Yield ``(cost, audit)`` for every valid edit script with up to two inserts per position."""
    inserts = [
        (5 * len(added), "I" * len(added), added)
        for added in ("", "u", "a", "ua", "au")
    ]
    options_per_position = [inserts]
    for kind in kinds:
        penalty = 5 * kind.isupper()
        keep_or_relabel = [
            (penalty, "K", kind.lower()),
            (1 + penalty, "R", "u"),
            (1 + penalty, "R", "a"),
        ]
        options_per_position += [
            [(2, "D", ""), *(keep_or_relabel if kind != "x" else [])],
            inserts,
        ]
    for script in product(*options_per_position):
        costs, audit, initials = zip(*script)
        if re.fullmatch("(s?(ua)+)?", "".join(initials)):
            yield sum(costs), "".join(audit)


def test_cheapest_edits_match_brute_force():
    short_sequences = [
        "".join(kinds)
        for size in (0, 1, 2)
        for kinds in product("suaoSUAx", repeat=size)
    ]
    for kinds in [*short_sequences, "uau", "aua", "sus", "uUa", "oxo", "aaa", "SAU"]:
        edits = cheapest_edits(kinds + CLOSING)
        actual = sum(edit.cost for edit in edits), "".join(edit.edit for edit in edits)
        assert actual == min(enumerate_edit_scripts(kinds)), kinds


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("suuuaaaoUAx", min_size=1, max_size=5), min_size=1, max_size=6))
def test_segmented_edits_match_unsegmented_edits(segments):
    segments = [*segments[:-1], segments[-1] + CLOSING]
    moves = find_shortest_path(
        [condense_layers(build_layers(kinds)) for kinds in segments], OPEN, OPEN
    )
    segmented_edits = [
        e
        for k, m in zip(segments, moves)
        for e in cheapest_edits(k, m.source, m.target)
    ]
    assert [edit[:3] for edit in segmented_edits] == [
        e[:3] for e in cheapest_edits("".join(segments))
    ]


def test_edits_reference_their_source_rows(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Hello!"),
        (1, 1, "user", "Hello!"),
        (1, 4, "assistant", "It was"),
        (2, 0, "system", "Be brief."),
    ]
    edits_df = repair_conversations(spark.createDataFrame(rows, SCHEMA)).edits()
    assert_same_rows(
        edits_df.select("conv_id", "step", "edit", "turn", "fault", "new_role", "cost"),
        [
            (1, 0, "K", 0, None, None, 0),
            (1, 1, "R", 1, None, "assistant", 1),
            (1, 2, "D", 1, "duplicate", None, 2),
            (1, 3, "D", 4, "truncated", None, 2),
            (2, 0, "D", 0, None, None, 2),
        ],
    )


def test_edge_cases_match_reference_with_one_shuffle(spark):
    rows = generate_random_rows(
        0, {None: 9, **{conv_id: 1 + conv_id % 12 for conv_id in range(300)}}
    )
    conflicting_columns = dict.fromkeys(
        ["segment", "total", "edits", "kinds", "before"], create_map()
    )
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA)
    ).withColumns(conflicting_columns)
    repairs = repair_conversations(turns_df)
    assert_matches_reference_repair(repairs, rows)
    assert len(re.findall(r"\) Exchange", get_physical_plan(repairs.report()))) == 1


def test_segmenting_long_conversations_preserves_edits(spark, as_if_large):
    rows = generate_random_rows(
        1, {None: 30, 0: 300, **dict.fromkeys(range(1, 30), 9), 30: 2}
    )
    rows += [(0, 7, "user", "Again.")] * 150
    repairs = repair_conversations(spark.createDataFrame(rows, SCHEMA), segment_turns=6)
    assert repairs.parts.agg(F.max(F.size(F.filter("edits", is_row)))).first()[0] <= 6
    assert_matches_reference_repair(repairs, rows)


def is_row(edit):
    return edit["edit"] != "I"


def test_very_long_texts_get_separate_segments(spark):
    rows = [(1, n, ROLES[n % 2], f"{n} {'word ' * 300_000}.") for n in range(5)]
    repairs = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert repairs.parts.count() == 5
    assert_matches_reference_repair(repairs, rows)


def test_empty_input_returns_empty_output(spark):
    repairs = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        repairs.report().isEmpty()
        and repairs.turns().isEmpty()
        and repairs.edits().isEmpty()
    )


def test_rejects_segment_turns_below_two(spark):
    with pytest.raises(ValueError, match="two turns"):
        repair_conversations(spark.createDataFrame([], SCHEMA), segment_turns=1)

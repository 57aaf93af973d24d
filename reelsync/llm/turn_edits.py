"""Edits that repair the turn order of a conversation, modelled as a layered graph.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Roles are identified by their first letter. A state machine tracks progress through a conversation.

Each turn is encoded as one character, its kind: ``s``, ``u`` or ``a`` for those roles, or ``o``
for any other, in upper case if the text is truncated; or ``UNWANTED``. ``CLOSING`` follows the last
turn of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

from reelsync.llm.cheapest_paths import Layer, Transition, find_shortest_path

UNWANTED, CLOSING = "x", "."

# The end of a conversation resets the state machine to OPEN.
OPEN, _INSTRUCTED, _ASKED, _ANSWERED = range(4)
_ACCEPTING_STATES = (OPEN, _ANSWERED)
_TRANSITIONS = {
    (OPEN, "s"): _INSTRUCTED,
    (OPEN, "u"): _ASKED,
    (_INSTRUCTED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}

# Delete, insert, keep and reassign role, in tie-breaking order.
_EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
_TRUNCATION_COST = 5
_EDIT_DIGITS = dict(zip(_EDIT_COSTS, "1234"))
# A third consecutive insert would only return to the state reached after the first.
_MAX_INSERTS = 2


class Edit(NamedTuple):
    """An edit operation.

    ``new_role`` is set for inserts and role changes. ``row`` is the edited turn's index, if any.
    """

    edit: str
    cost: int
    new_role: str | None = None
    row: int | None = None


def build_layers(kinds: str) -> list[Layer]:
    return [_get_edits_by_move(kind).keys() for kind in kinds]


@lru_cache(maxsize=4096)
def cheapest_edits(kinds: str, source: int = OPEN, target: int = OPEN) -> list[Edit]:
    """Return the minimum-cost edit sequence for ``kinds`` from state ``source`` to ``target``."""
    path = find_shortest_path(build_layers(kinds), source, target)
    return [
        edit if edit.edit == "I" else edit._replace(row=row)
        for row, (kind, transition) in enumerate(zip(kinds, path))
        for edit in _get_edits_by_move(kind)[transition]
    ]


@cache
def _get_edits_by_move(kind: str) -> dict[Transition, list[Edit]]:
    """Map each transition that consumes one turn to its edits, including any preceding inserts."""
    edits_by_transition = {}
    for source in (OPEN, _INSTRUCTED, _ASKED, _ANSWERED):
        state, inserts = source, []
        while len(inserts) <= _MAX_INSERTS:
            for target, turn_edits in _iter_turn_transitions(kind, state):
                edits = [*inserts, *turn_edits]
                digits = "".join(_EDIT_DIGITS[edit.edit] for edit in edits)
                edits_by_transition[
                    Transition(source, target, sum(edit.cost for edit in edits), digits)
                ] = edits
            if kind == CLOSING and state in _ACCEPTING_STATES:
                break
            role, state = _get_expected_turn(state)
            inserts.append(Edit("I", _EDIT_COSTS["I"], role))
    return edits_by_transition


def _iter_turn_transitions(kind: str, state: int) -> Iterator[tuple[int, list[Edit]]]:
    if kind == CLOSING:
        if state in _ACCEPTING_STATES:
            yield OPEN, []
        return
    yield state, [Edit("D", _EDIT_COSTS["D"])]
    if kind != UNWANTED:
        penalty = _TRUNCATION_COST if kind.isupper() else 0
        role, next_state = _get_expected_turn(state)
        yield next_state, [Edit("R", _EDIT_COSTS["R"] + penalty, role)]
        if (state, kind.lower()) in _TRANSITIONS:
            yield _TRANSITIONS[state, kind.lower()], [
                Edit("K", _EDIT_COSTS["K"] + penalty)
            ]


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", _ANSWERED) if state == _ASKED else ("user", _ASKED)

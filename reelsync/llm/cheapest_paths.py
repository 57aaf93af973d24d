"""Shortest paths through a layered graph, with lexicographic tie-breaking.

A path's weight is packed into one integer. The high bits hold the cost. The low bits are a
fixed-width field that holds the path's label in octal digits 1 to 7, left-aligned and padded with
zeros. The minimum of two weights is therefore the cheaper path or, at equal cost, the one with the
lexicographically smaller label. A label sorts before any longer label it is a prefix of.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

_DIGIT_BITS = 3


class Transition(NamedTuple):
    """An edge across one or more layers. The ``digits`` of edges from one source are prefix-free."""

    source: int
    target: int
    cost: int
    digits: str


Layer = Collection[Transition]


def find_shortest_path(
    layers: Sequence[Layer], source: int, target: int
) -> Iterator[Transition]:
    """Yield each layer's transition on the shortest path between two states. A path must exist."""
    label = _shortest_paths_to(layers, target)[source].digits
    for layer in layers:
        (transition,) = (
            t for t in layer if t.source == source and label.startswith(t.digits)
        )
        source, label = transition.target, label.removeprefix(transition.digits)
        yield transition


def condense_layers(layers: Sequence[Layer]) -> list[Transition]:
    """Collapse several layers into one equivalent layer, for a graph of up to seven states.

    The result has the shortest path between each pair of states, labeled with its rank among the
    paths from the same source. The original labels are prefix-free, so the ranks break ties in the
    same way.
    """
    targets = {transition.target for transition in layers[-1]}
    paths = [
        path
        for target in targets
        for path in _shortest_paths_to(layers, target).values()
    ]
    paths.sort(key=attrgetter("source", "digits"))
    return [
        path._replace(digits=str(rank))
        for _, source_paths in groupby(paths, attrgetter("source"))
        for rank, path in enumerate(source_paths, 1)
    ]


def _shortest_paths_to(layers: Sequence[Layer], target: int) -> dict[int, Transition]:
    """Return the shortest path from each state that can reach ``target``, using a backward pass."""
    label_bits = _DIGIT_BITS * sum(
        max(len(t.digits) for t in layer) for layer in layers
    )
    label_mask = (1 << label_bits) - 1
    weights = {target: 0}
    for layer in reversed(layers):
        next_weights, weights = weights, {}
        for source, next_state, cost, digits in layer:
            if next_state in next_weights:
                suffix_weight = next_weights[next_state]
                prefix = int(digits or "0", 8) << label_bits
                label = (prefix | suffix_weight & label_mask) >> _DIGIT_BITS * len(
                    digits
                )
                weight = (cost + (suffix_weight >> label_bits)) << label_bits | label
                weights[source] = min(weight, weights.get(source, weight))
    return {
        source: Transition(
            source, target, weight >> label_bits, f"{weight & label_mask:o}".rstrip("0")
        )
        for source, weight in weights.items()
    }

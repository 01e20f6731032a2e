"""Find the minimum-cost path through a long sequence whose blocks were searched independently.

A block's entry state is not known in advance, so each block provides its best path for every
entry/exit state pair. Chaining these candidates gives exactly the same result as a single search
over the whole sequence.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

START, END = 0, -1

MOVES_SCHEMA = (
    "array<struct<entry: int, path: string, exit: int, cost: double, turns: int>>"
)


class BlockMove(NamedTuple):
    """A candidate path through one block, with the number of ``turns`` it produces."""

    entry: int
    path: str
    exit: int
    cost: float
    turns: int


def cheapest_route(offers: Iterable[Sequence[Mapping]]) -> list[tuple[int, int]]:
    """Return each block's (move index, preceding turn count) on the cheapest start-to-end route.

    Cost ties go to the lexicographically smallest path. The paths themselves are not needed: each
    block lists its moves in sorted order, and partial routes are kept in sorted order too.
    """
    routes = {START: (0, None)}
    for moves in offers:
        ranks = {state: rank for rank, state in enumerate(routes)}
        best_by_exit = {}
        for move_index, move in enumerate(moves):
            if move["entry"] in routes:
                cost, backpointer = routes[move["entry"]]
                sort_key = ranks[move["entry"]], move_index
                candidate = (
                    cost + move["cost"],
                    sort_key,
                    (backpointer, move_index, move["turns"]),
                )
                best_by_exit[move["exit"]] = min(
                    best_by_exit.get(move["exit"], candidate), candidate
                )
        sorted_routes = sorted(best_by_exit.items(), key=lambda route: route[1][1])
        routes = {
            state: (cost, backpointer)
            for state, (cost, _, backpointer) in sorted_routes
        }

    move_indices, turn_counts, (_, backpointer) = [], [], routes[END]
    while backpointer:
        backpointer, move_index, turn_count = backpointer
        move_indices.append(move_index)
        turn_counts.append(turn_count)
    return list(
        zip(
            reversed(move_indices),
            accumulate(reversed(turn_counts), initial=0),
            strict=False,
        )
    )

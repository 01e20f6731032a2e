"""Find the minimum-cost edits that make a role sequence well formed, using generalised LR parsing.

    chat  ->  (empty)  |  pairs  |  s pairs
    pairs ->  pair  |  pairs pair
    pair  ->  u a

At each row the parser branches on keeping it, deleting it or changing its role, and on inserting
turns before it. Branches share the nodes below their tops in a graph-structured stack. In this
grammar the top state alone determines what may follow, so only the branch with the smallest
(cost, path) is retained per top state. At most five branches are active at once, so the running
time is linear in the number of rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from typing import NamedTuple

from daybrief.llm.routes import END, START, BlockMove

KEEP, REROLE, DELETE, INSERT = "KRDI"

# Each row is encoded as one token: its role's initial or ``OTHER``, uppercased if its text is
# truncated, or ``UNUSABLE`` if it must be deleted.
INITIALS, OTHER, UNUSABLE = "sua", "o", "-"
ROLE_BY_SYMBOL = {"u": "user", "a": "assistant"}

# The parse table: the next state for each symbol, the rule (and its length) that each state
# reduces by, and the accepting states.
_TRANSITIONS = {
    START: {"s": 1, "u": 2, "pairs": 4, "pair": 6},
    1: {"u": 2, "pairs": 5, "pair": 6},
    2: {"a": 3},
    4: {"u": 2, "pair": 7},
    5: {"u": 2, "pair": 7},
}
_REDUCTIONS = {3: ("pair", 2), 6: ("pairs", 1), 7: ("pairs", 2)}
_ACCEPTING_STATES = (START, 4, 5)

# A shortest input prefix that reaches each possible top state.
_STACK_PREFIXES = ("", "s", "u", "ua", "sua")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a ``truncated`` row. Keep edits cost 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        all_non_negative_ints = all(
            isinstance(cost, int) and cost >= 0 for cost in astuple(self)
        )
        if not all_non_negative_ints or not self.insert:
            raise ValueError(
                "costs are whole numbers of 0 or more, and inserting cannot be free"
            )


class _Node(NamedTuple):
    state: int
    below: "_Node | None"


class _ParseBranch(NamedTuple):
    """A candidate parse. ``path`` has two characters per edit: its code and the resulting symbol."""

    cost: int
    path: str
    top: _Node


@lru_cache(maxsize=1024)
def repairs(
    tokens: str, whole: bool, costs: EditCosts = EditCosts()
) -> list[BlockMove]:
    """Return a block's best edits for each entry/exit state pair, or start to end if ``whole``.

    Turns are inserted only before a row or at the very end. A path that continues into the next
    block is therefore never a prefix of another, so later edits cannot change their sort order.
    """
    moves = []
    for prefix in _STACK_PREFIXES[:1] if whole else _STACK_PREFIXES:
        entry_node = _Node(START, None)
        for symbol in prefix:
            entry_node = _shift_reduce(entry_node, symbol)
        branches = {entry_node.state: _ParseBranch(0, "", entry_node)}
        for token in tokens:
            expanded = _expand_inserts(branches, costs).values()
            branches = _merge_branches(
                child
                for branch in expanded
                for child in _expand_edits(branch, token, costs)
            )
        final_branches = _expand_inserts(branches, costs)
        best_accepted = min(
            branch
            for state, branch in final_branches.items()
            if state in _ACCEPTING_STATES
        )
        for state, (cost, path, _) in {
            END: best_accepted,
            **({} if whole else branches),
        }.items():
            moves.append(
                BlockMove(
                    entry_node.state,
                    path,
                    state,
                    cost,
                    len(path) // 2 - path.count(DELETE),
                )
            )
    return sorted(moves)


def _expand_edits(
    branch: _ParseBranch, token: str, costs: EditCosts
) -> Iterator[_ParseBranch]:
    yield _ParseBranch(
        branch.cost + costs.delete, branch.path + DELETE + UNUSABLE, branch.top
    )
    if token != UNUSABLE:
        retained = branch._replace(cost=branch.cost + costs.truncated * token.isupper())
        yield from _expand_shifts(retained, KEEP, 0, token.lower())
        yield from _expand_shifts(retained, REROLE, costs.rerole, *ROLE_BY_SYMBOL)


def _expand_inserts(
    branches: dict[int, _ParseBranch], costs: EditCosts
) -> dict[int, _ParseBranch]:
    """Insert turns until no insertion improves the best branch for any top state."""
    frontier = list(branches.values())
    while frontier:
        candidates = (
            child
            for branch in frontier
            for child in _expand_shifts(branch, INSERT, costs.insert, *ROLE_BY_SYMBOL)
        )
        previous, branches = branches, _merge_branches(
            [*branches.values(), *candidates]
        )
        frontier = [
            branch
            for state, branch in branches.items()
            if branch is not previous.get(state)
        ]
    return branches


def _expand_shifts(
    branch: _ParseBranch, edit: str, cost: int, *symbols: str
) -> Iterator[_ParseBranch]:
    for symbol in symbols:
        if symbol in _TRANSITIONS[branch.top.state]:
            top = _shift_reduce(branch.top, symbol)
            yield _ParseBranch(branch.cost + cost, branch.path + edit + symbol, top)


def _shift_reduce(top: _Node, symbol: str) -> _Node:
    """Shift a symbol onto the stack and apply every reduction it triggers."""
    top = _Node(_TRANSITIONS[top.state][symbol], top)
    if top.state not in _REDUCTIONS:
        return top
    nonterminal, length = _REDUCTIONS[top.state]
    for _ in range(length):
        top = top.below
    return _shift_reduce(top, nonterminal)


def _merge_branches(branches: Iterable[_ParseBranch]) -> dict[int, _ParseBranch]:
    """Return the branch with the smallest (cost, path) for each top state."""
    return {branch.top.state: branch for branch in sorted(branches, reverse=True)}

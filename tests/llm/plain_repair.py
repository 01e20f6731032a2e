"""Single-node reference for conversation repair, using backward dynamic programming, no parser."""

from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

ROLE_NAMES = {"u": "user", "a": "assistant"}

# Valid role transitions, keyed by the previous role's initial ("" is the conversation start).
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted (turn, role, text, defect) tuples."""
    filled_rows = (
        (conv_id, turn, *(" " if v is None else v for v in fields))
        for conv_id, turn, *fields in rows
    )
    conversations, seen = defaultdict(list), set()
    for conv_id, turn, role, text in sorted(
        filled_rows, key=lambda row: (row[1] is not None, *row[1:])
    ):
        last_byte = text.encode().rstrip()[-1:]
        defects = {"blank": not last_byte, "duplicate": (conv_id, role, text) in seen}
        defects["truncated"] = last_byte not in b".!?"
        conversations[conv_id].append(
            (turn, role, text, next(filter(defects.get, defects), None))
        )
        seen.add((conv_id, role, text))
    return conversations


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str]:
    """Return the minimum repair cost and its edit script.

    ``best_suffix`` holds the same pair for the remaining rows, keyed by the previous role's initial.
    """
    best_suffix = {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for _, role, _, defect in reversed(rows):
        candidates = {
            prev_role: [(4 + cost, "D" + edits)]
            for prev_role, (cost, edits) in best_suffix.items()
        }
        for prev_role, next_roles in (
            ALLOWED_NEXT_ROLES.items() if defect in (None, "truncated") else ()
        ):
            for next_role in next_roles:
                cost, edits = (
                    best_suffix[next_role][0] + 3 * bool(defect),
                    best_suffix[next_role][1],
                )
                candidates[prev_role] += [(cost, "K" + edits)] * (role[:1] == next_role)
                candidates[prev_role] += [(cost + 3, "R" + edits)] * (
                    next_role in ROLE_NAMES
                )
        for prev_role in [*ALLOWED_NEXT_ROLES] * 3:
            cost, edits = min(candidates[ALLOWED_NEXT_ROLES[prev_role][-1]])
            candidates[prev_role].append((cost + 3, "I" + edits))
        best_suffix = {
            prev_role: min(repairs) for prev_role, repairs in candidates.items()
        }
    return best_suffix[""]


def repair_turns(rows: list[tuple]) -> list[tuple[str, str]]:
    turns, remaining_rows = [], iter(rows)
    for edit in find_min_cost_repair(rows)[1]:
        expected_role = ROLE_NAMES[
            ALLOWED_NEXT_ROLES[turns[-1][0][0] if turns else ""][-1]
        ]
        role, text = (expected_role, "") if edit == "I" else next(remaining_rows)[1:3]
        turns += [(expected_role if edit == "R" else role, text)] * (edit != "D")
    return turns


def build_repair_report(rows: list[tuple]) -> tuple:
    turn_numbers = {row[0] for row in rows} - {None}
    defects = [row[3] for row in rows]
    transitions = (
        prev_row[1][:1] + next_row[1][:1] for prev_row, next_row in pairwise(rows)
    )
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        *find_min_cost_repair(rows),
        sha256("\n".join(map(":".join, repair_turns(rows))).encode()).hexdigest(),
    )

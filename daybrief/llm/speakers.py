"""A hidden Markov model that assigns a speaker to each line of a plain-text transcript.

A line's hidden state encodes its role, whether it starts or continues a turn, and whether it leaves
a code fence open. A turn cannot start inside a fence, and a transcript cannot end inside one. The
same search that assigns roles therefore also decides which fences are paired and which unmatched.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from typing import Self

import numpy as np

from daybrief.llm import transcript_lines as seen
from daybrief.llm.routes import END, START, BlockMove
from daybrief.llm.transcript_lines import (
    ROLES,
    NUM_STATES,
    BlockContext,
    Line,
    Look,
    TurnStarts,
)

# The number of values in each count table: first the transitions, with an extra source state for
# the start of a transcript, then the emission features.
_TABLE_SIZES = (
    NUM_STATES + 1,
    math.prod(seen.CUE_CARDINALITIES),
    seen.NUM_LENGTH_BUCKETS,
    len(seen.END_PUNCTUATION) + 1,
)

# Log probabilities are rounded to multiples of this, so sums are exact regardless of order.
_LOG_PROB_RESOLUTION = 2.0**-10

# Penalties, in nats, for an unmatched fence and for a speaker marker inside a code block.
_STRAY_FENCE, _QUOTED_MARKER = 30, 8

# Hidden state layout: the start state, the states outside a fence, then the states inside one.
NUM_HIDDEN_STATES = 1 + 2 * NUM_STATES
_OUTSIDE = slice(1, 1 + NUM_STATES)
_INSIDE = slice(1 + NUM_STATES, None)
_UNFENCED_STATES = slice(START, 1 + NUM_STATES)
_STATE_CHAR_OFFSET = ord("a")

# Terminal cost for each (hidden state, block exit) pair. The last exit is the end of the transcript.
_EXIT_COSTS = np.where(np.eye(NUM_HIDDEN_STATES, NUM_HIDDEN_STATES + 1), 0, np.inf)
_EXIT_COSTS[_UNFENCED_STATES, END] = 0

_LEADING_BLANK_LINES = re.compile(r"\A\s*\n")


@dataclass(frozen=True)
class SpeakerModel:
    """The model's transition and per-feature emission log probabilities."""

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]
    _steps: dict[Look, np.ndarray] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def from_counts(
        cls, counts: Mapping[tuple[int, int, int], int] | None = None
    ) -> Self:
        """Estimate a model from ``events`` counts plus a prior that is usable on its own."""
        tables = _prior_counts()
        for (table_index, value, state), count in (counts or {}).items():
            tables[table_index][value, state] += count
        transition_counts, *emission_counts = tables
        return cls(
            _log_probabilities(transition_counts, 1),
            tuple(_log_probabilities(table, 0) for table in emission_counts),
        )

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Split a transcript into (role, content) turns, removing only the turn markers."""
        rows = seen.split_rows(transcript)
        lines = seen.observe(rows)
        (best_move,) = self.moves(lines, whole=True)
        return join_segments(
            segment[:2] for segment in split_segments(rows, lines, best_move.path)
        )

    def moves(self, lines: Sequence[Line], whole: bool) -> list[BlockMove]:
        """Return a block's most likely path per entry/exit state pair, or start to end if ``whole``.

        The Viterbi algorithm runs backwards from the last line, so ties go to the lexicographically
        smallest path.
        """
        exits = np.array([END] if whole else [*range(NUM_HIDDEN_STATES), END])
        cost_to_go = _EXIT_COSTS[:, exits]
        next_states = np.empty((len(lines), *cost_to_go.shape), np.uint8)
        for position in reversed(range(len(lines))):
            totals = self.step_costs(lines[position].look)[:, :, None] + cost_to_go
            next_states[position], cost_to_go = totals.argmin(axis=1), totals.min(
                axis=1
            )

        entries, exit_indices = np.nonzero(
            np.isfinite(cost_to_go[: START + 1] if whole else cost_to_go)
        )
        paths = np.empty((len(entries), len(lines)), np.uint8)
        states = entries
        for position, next_state in enumerate(next_states):
            paths[:, position] = states = next_state[states, exit_indices]
        encoded_paths = (path.tobytes().decode() for path in paths + _STATE_CHAR_OFFSET)
        numeric_fields = (
            exits[exit_indices],
            cost_to_go[entries, exit_indices],
            (paths % 2).sum(axis=1),
        )
        return sorted(
            map(
                BlockMove,
                entries.tolist(),
                encoded_paths,
                *(values.tolist() for values in numeric_fields)
            )
        )

    def best_paths(self, transcripts: Sequence[Sequence[Line]]) -> list[str]:
        """Decode a batch of whole transcripts, returning the same paths as ``moves``.

        Each step is vectorised over the lines at one position. Transcripts are sorted longest
        first, so those still active at a position always form a prefix of the batch.
        """
        id_by_look = {}
        look_ids = np.array(
            [
                id_by_look.setdefault(line.look, len(id_by_look))
                for line in chain(*transcripts)
            ]
        )
        cost_matrices = np.array([self.step_costs(look) for look in id_by_look])
        offsets = np.cumsum([0, *map(len, transcripts)])
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        starts = offsets[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        ).tolist()

        cost_to_go = np.tile(_EXIT_COSTS[:, END], (len(lengths), 1))
        next_states = np.empty((len(look_ids), NUM_HIDDEN_STATES), np.uint8)
        for position in reversed(range(len(active_counts))):
            indices = starts[: active_counts[position]] + position
            totals = (
                cost_matrices[look_ids[indices]] + cost_to_go[: len(indices), None]
            ).reshape(-1, NUM_HIDDEN_STATES)
            best_states = totals.argmin(axis=1)
            next_states[indices] = best_states.reshape(len(indices), -1)
            cost_to_go[: len(indices)] = totals[
                np.arange(len(best_states)), best_states
            ].reshape(len(indices), -1)

        flat_paths = np.empty(len(look_ids), np.uint8)
        states = np.full(len(lengths), START)
        for position, num_active in enumerate(active_counts):
            indices = starts[:num_active] + position
            flat_paths[indices] = states = next_states[indices, states[:num_active]]
        encoded_paths = (flat_paths + _STATE_CHAR_OFFSET).tobytes().decode()
        return [encoded_paths[start:end] for start, end in pairwise(offsets.tolist())]

    def step_costs(self, look: Look) -> np.ndarray:
        """Return a line's negative log likelihood, indexed by previous and next hidden state."""
        if look not in self._steps:
            cost_matrix = self._steps[look] = np.full(
                (NUM_HIDDEN_STATES, NUM_HIDDEN_STATES), np.inf
            )
            text_costs = np.roll(self._costs(look), 1, axis=0)
            cost_matrix[_UNFENCED_STATES, _OUTSIDE] = text_costs + _STRAY_FENCE * (
                look.fence != seen.NO_FENCE
            )
            if look.fence != seen.NO_FENCE:
                cost_matrix[_UNFENCED_STATES, _INSIDE] = text_costs

            code_costs = self._costs(
                look._replace(marker=seen.UNMARKED, gap=seen.AFTER_TEXT)
            )[:NUM_STATES]
            code_costs += _QUOTED_MARKER * (look.marker < seen.OTHER_LABEL)
            code_costs += _STRAY_FENCE * (look.fence == seen.OPENING_FENCE)
            code_costs[:, ::2] = np.inf
            cost_matrix[
                _INSIDE, _OUTSIDE if look.fence == seen.BARE_FENCE else _INSIDE
            ] = code_costs
        return self._steps[look]

    def _costs(self, look: Look) -> np.ndarray:
        features = zip(self.emissions, look.features, strict=True)
        return -self.transitions - sum(table[value] for table, value in features)


def decode_path_states(path: str) -> list[int]:
    """Decode a move's path into one state per line, ignoring fence status."""
    return [(ord(char) - _STATE_CHAR_OFFSET - 1) % NUM_STATES for char in path]


def split_segments(
    rows: Sequence[str], lines: Sequence[Line], path: str
) -> list[tuple[str | None, str, range]]:
    """Split rows into one (role, text, row range) segment per turn.

    The first segment has no role because it continues the preceding turn.
    """
    decoded = zip(lines, decode_path_states(path), strict=True)
    turn_starts = [(None, 0, 0)]
    turn_starts += (
        (ROLES[state // 2], *line[:2]) for line, state in decoded if state % 2 == 0
    )
    turn_ends = [*(start for _, start, _ in turn_starts[1:]), len(rows)]
    return [
        (role, "\n".join([*rows[start:end], ""])[marker_end:], range(start, end))
        for (role, start, marker_end), end in zip(turn_starts, turn_ends, strict=True)
    ]


def join_segments(segments: Iterable[tuple[str | None, str]]) -> list[tuple[str, str]]:
    """Merge segments into turns, trimming outer blank lines but keeping first-line indentation."""
    turns = []
    for role, text in segments:
        if role:
            turns.append((role, []))
        if turns:
            turns[-1][1].append(text)
    return [(role, _strip_blank_lines("".join(texts))) for role, texts in turns]


def events(
    rows: Sequence[str], openings: TurnStarts, context: BlockContext | None = None
) -> list[tuple[int, int, int]]:
    """Extract training events from labelled rows as (table, feature value or source state, state)."""
    lines = seen.observe(rows, context)
    states = seen.labelled_states((line.number for line in lines), openings)
    source_states = [context.state if context else NUM_STATES, *states]
    looks = [line.look for line in lines]
    return list(
        chain.from_iterable(map(_line_observations, source_states, looks, states))
    )


@lru_cache(maxsize=8192)
def _line_observations(
    source: int | None, look: Look, state: int | None
) -> tuple[tuple, ...]:
    return tuple(
        (table_index, value, state)
        for table_index, value in enumerate([source, *look.features])
        if value is not None and state is not None
    )


def _strip_blank_lines(content: str) -> str:
    content = content.rstrip().removesuffix(seen.TURN_END).rstrip()
    leading_blanks = _LEADING_BLANK_LINES.match(content)
    return content[leading_blanks.end() :] if leading_blanks else content


def _log_probabilities(counts: np.ndarray, axis: int) -> np.ndarray:
    with np.errstate(divide="ignore"):
        log_probs = np.log(counts / counts.sum(axis=axis, keepdims=True))
    return np.round(log_probs / _LOG_PROB_RESOLUTION) * _LOG_PROB_RESOLUTION


def _prior_counts() -> list[np.ndarray]:
    """Build prior pseudo-counts: markers start turns, roles alternate, and a turn keeps its role."""
    transition_counts, cue_counts, *other_counts = (
        np.ones((size, NUM_STATES)) for size in _TABLE_SIZES
    )
    system, user, assistant, tool = opening_states = np.arange(0, NUM_STATES, 2)
    transition_counts[:, opening_states], transition_counts[:, opening_states + 1] = (
        0.1,
        0,
    )
    transition_counts[opening_states, opening_states + 1] = transition_counts[
        opening_states + 1, opening_states + 1
    ] = 5
    for source, target in (
        (system, user),
        (user, assistant),
        (assistant, user),
        (tool, assistant),
    ):
        transition_counts[source : source + 2, target] = 5
    transition_counts[NUM_STATES, [system, user]] = 2, 8

    by_cue = cue_counts.reshape(*seen.CUE_CARDINALITIES, NUM_STATES)
    by_cue *= 1e-4
    by_cue[range(len(ROLES)), :, :, opening_states] = 5
    by_cue[seen.FIRST_STRANGER : seen.UNMARKED] = 0.05
    # When turns have markers, the speaker's name must outweigh the prior that roles alternate.
    by_cue[seen.FIRST_STRANGER : seen.OTHER_LABEL, :, 1] = 1e-4
    by_cue[[seen.FIRST_STRANGER, seen.SECOND_STRANGER], :, 1, [user, assistant]] = 2
    by_cue[seen.OTHER_LABEL :, :, :, 1::2] = 5
    by_cue[seen.OTHER_LABEL :, : seen.AFTER_TEXT, 0] = np.tile([5, 0.5], len(ROLES))
    return [transition_counts, cue_counts, *other_counts]

"""Per-line feature extraction for plain-text transcripts: markers, gaps, length and ending.

A transcript may be split into blocks. A ``BlockContext`` holds all that a block needs from the others.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

ROLES = ("system", "user", "assistant", "tool")

# A line's state is ``2 * role`` if it starts a turn, and ``2 * role + 1`` if it continues one.
NUM_STATES = 2 * len(ROLES)

# Lowercase speaker labels for each role.
ROLE_ALIASES = {
    "system": ("system", "instructions", "context", "système", "sistema"),
    "user": (
        "user",
        "human",
        "customer",
        "q",
        "question",
        "benutzer",
        "utilisateur",
        "usuario",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "a",
        "answer",
        "assistent",
        "asistente",
    ),
    "tool": ("tool", "tool result", "observation"),
}
# Line prefixes that look like speaker labels but are only headings within a turn.
_NON_SPEAKER_LABELS = frozenset(
    "note warning tip hint example summary source subject date title topic edit update ps step "
    "option hinweis beispiel remarque exemple nota ejemplo debug info warn error fatal".split()
)
# The delimiters of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Maximum number of unknown names considered for user and assistant, and maximum votes (lines) per name.
_CANDIDATES, _VOTES = 8, 4

# The first marker ids are the roles. Unknown speakers are distinguished by order of appearance.
FIRST_STRANGER, SECOND_STRANGER, OTHER_LABEL, UNMARKED = range(
    len(ROLES), len(ROLES) + 4
)
AT_TOP, AFTER_BLANK, AFTER_TEXT = range(3)
NO_FENCE, OPENING_FENCE, BARE_FENCE = range(3)

CUE_CARDINALITIES = (UNMARKED + 1, 3, 2)
NUM_LENGTH_BUCKETS = 12
END_PUNCTUATION = "?.:"

_DATE_PATTERN = r"\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}"
_TIME_PATTERN = r"\d{1,2}:\d\d(?::\d\d)?(?:Z|\s?[AaPp][Mm])?"
_TIMESTAMP_PATTERN = rf"[\[(]?(?:{_DATE_PATTERN}(?:T|,?\ ))?{_TIME_PATTERN}[\])]?"
_NAME_PATTERN = r"(?:(?:Dr|Mrs?|Ms|Prof)\.\ )?\w[\w'’-]{0,23}+(?:\ \w[\w'’-]{0,23}+)?"
_ENCLOSED_NAME_PATTERN = r"\w[\w ]{0,23}"
_MARKER_RE = re.compile(
    rf"""\s{{0,3}} (?:{_TIMESTAMP_PATTERN}\s(?:-\ )?)?
    (?: {re.escape(TURN_START)}(?P<delimited>\w+)
      | \#{{1,4}}\s(?P<heading>{_ENCLOSED_NAME_PATTERN})(?::|$)
      | \*\*(?P<bold>{_ENCLOSED_NAME_PATTERN})(?::\*\*|\*\*:)
      | [\[<]\|?(?P<bracketed>{_ENCLOSED_NAME_PATTERN})\|?[\]>]:?
      | (?P<plain>{_NAME_PATTERN})(?:\ {_TIMESTAMP_PATTERN})?\ ?[:：]
    ) (?:\ |$|(?<=：))""",
    re.VERBOSE,
)
_TIME_RE = re.compile(_TIME_PATTERN)
_CODE_FENCE_RE = re.compile(r"\s*+`{3,}+(?P<language>[^`]*+)")
_ROLE_BY_ALIAS = {
    alias: ROLES.index(role) for role, names in ROLE_ALIASES.items() for alias in names
}

TurnStarts = Mapping[int, str | None]


class Look(NamedTuple):
    """A line's features. ``is_marked`` is true if markers, rather than gaps, delimit the turns."""

    marker: int
    gap: int
    is_marked: bool
    length: int
    ending: int
    fence: int

    @property
    def features(self) -> tuple[int, int, int]:
        cue = (self.marker * CUE_CARDINALITIES[1] + self.gap) * CUE_CARDINALITIES[
            2
        ] + self.is_marked
        return cue, self.length, self.ending


# There are only a few thousand feature combinations, so lines share cached instances.
_cached_line_features = cache(Look)


class Line(NamedTuple):
    """A non-blank line. If it starts a turn, its content begins at ``marker_end``."""

    number: int
    marker_end: int
    look: Look


class BlockContext(NamedTuple):
    """The ``names`` that prefix lines, and the ``gap`` and labelled ``state`` at a block boundary.

    ``is_timed`` is whether the first speaker label has a timestamp, or None if there is none yet.
    """

    names: Sequence[str | None]
    gap: int = AT_TOP
    state: int | None = NUM_STATES
    is_timed: bool | None = None


def split_rows(transcript: str) -> list[str]:
    return [row.removesuffix("\r") for row in transcript.split("\n")]


def observe(rows: Sequence[str], context: BlockContext | None = None) -> list[Line]:
    """Featurize the non-blank lines of a block, or of a whole transcript if there is no context."""
    labels = list(_parse_speaker_labels(rows))
    if context is None:
        context = BlockContext(
            _select_speaker_votes(name for _, name, _ in labels),
            is_timed=_first_label_has_timestamp(rows, labels),
        )
    markers, is_marked, allows_new_speakers = _infer_conventions(
        tuple(context.names), context.is_timed
    )
    lines = []
    prev_number = {AT_TOP: None, AFTER_TEXT: -1, AFTER_BLANK: -2}[context.gap]
    for number, name, label_end in labels:
        marker = markers.get(name, OTHER_LABEL)
        # In a timestamped transcript, any timestamped label is a speaker, however many there are.
        if marker == OTHER_LABEL and allows_new_speakers:
            marker = (
                SECOND_STRANGER
                if _first_label_has_timestamp(rows, [(number, name, label_end)])
                else marker
            )
        marker_end = label_end if marker < OTHER_LABEL else 0
        content = rows[number][marker_end:].rstrip()
        gap = (
            AFTER_TEXT
            if prev_number == number - 1
            else AT_TOP if prev_number is None else AFTER_BLANK
        )
        length_bucket = min(len(content).bit_length(), NUM_LENGTH_BUCKETS - 1)
        ending = END_PUNCTUATION.find(content[-1:] or " ") + 1
        fence = NO_FENCE
        if "`" in content and (match := _CODE_FENCE_RE.fullmatch(content)):
            fence = OPENING_FENCE if match["language"] or marker_end else BARE_FENCE
        lines.append(
            Line(
                number,
                marker_end,
                _cached_line_features(
                    marker, gap, is_marked, length_bucket, ending, fence
                ),
            )
        )
        prev_number = number
    return lines


def labelled_states(
    line_numbers: Iterable[int], openings: TurnStarts
) -> list[int | None]:
    """Return the state of each non-blank line, given each turn's role keyed by its first line number.

    The state is None for lines outside any turn, or in a turn whose role is not in ``ROLES``.
    """
    states = []
    role = None
    pending_starts = sorted(openings, reverse=True)
    for number in line_numbers:
        is_continuation = True
        while pending_starts and pending_starts[-1] <= number:
            role = openings[pending_starts.pop()]
            is_continuation = False
        states.append(
            2 * ROLES.index(role) + is_continuation if role in ROLES else None
        )
    return states


def outline(rows: Sequence[str], openings: TurnStarts) -> BlockContext:
    """Return the context at the end of a block, computed as if it were the first block."""
    if not (labels := list(_parse_speaker_labels(rows))):
        return BlockContext([])
    line_numbers, names, _ = zip(*labels, strict=True)
    gap = AFTER_TEXT if line_numbers[-1] == len(rows) - 1 else AFTER_BLANK
    state = labelled_states(line_numbers, openings)[-1]
    return BlockContext(
        _select_speaker_votes(names, candidates=len(names)),
        gap,
        state,
        _first_label_has_timestamp(rows, labels),
    )


def propagate_contexts(block_summaries: Iterable[BlockContext]) -> list[BlockContext]:
    """Return the starting context of each block of a transcript."""
    names, gap, state, is_timed, boundaries = [], AT_TOP, NUM_STATES, None, []
    for block in block_summaries:
        boundaries.append((gap, state))
        names = _select_speaker_votes([*names, *block.names])
        is_timed = block.is_timed if is_timed is None else is_timed
        if block.gap != AT_TOP:
            gap, state = block.gap, block.state
        elif gap != AT_TOP:
            gap = AFTER_BLANK
    return [BlockContext(names, *boundary, is_timed) for boundary in boundaries]


def _parse_speaker_labels(rows: Sequence[str]) -> Iterator[tuple[int, str | None, int]]:
    """Yield the line number, candidate speaker name and label end offset of each non-blank row."""
    for number, row in enumerate(rows):
        if match := _MARKER_RE.match(row):
            name = match[match.lastgroup].strip().lower()
            base_name = name.rstrip(" 0123456789")
            yield number, (
                base_name if base_name in _NON_SPEAKER_LABELS else name
            ), match.end()
        elif row.strip():
            yield number, None, 0


def _first_label_has_timestamp(
    rows: Sequence[str], labels: Iterable[tuple[int, str | None, int]]
) -> bool | None:
    """Return whether the first candidate speaker label has a timestamp, or None if there is none."""
    for number, name, label_end in labels:
        if name and name not in _NON_SPEAKER_LABELS:
            return bool(_TIME_RE.search(rows[number], 0, label_end))
    return None


def _select_speaker_votes(
    names: Iterable[str | None], candidates: int = _CANDIDATES
) -> list[str | None]:
    """Return a bounded list of the names that determine the markers, in order and once per vote."""
    roll = []
    vote_counts = {}
    unknown_speakers = set()
    for name in names:
        if name not in vote_counts and _is_unknown_speaker(name):
            if len(unknown_speakers) == candidates:
                continue
            unknown_speakers.add(name)
        if (count := vote_counts.get(name, 0)) < _VOTES:
            vote_counts[name] = count + 1
            roll.append(name)
    return roll


@lru_cache(maxsize=8192)
def _infer_conventions(
    roll: tuple[str | None, ...], is_timed: bool | None
) -> tuple[Mapping, bool, bool]:
    """Return each name's marker, whether markers start turns, and whether new speakers are allowed."""
    markers = _assign_markers(roll, is_timed)
    starts_with_marker = bool(roll) and markers[roll[0]] < OTHER_LABEL
    allows_new_speakers = (
        bool(is_timed) and len(markers.keys() - _NON_SPEAKER_LABELS) > 2
    )
    return markers, starts_with_marker or _is_dialogue(roll), allows_new_speakers


def _assign_markers(
    roll: Sequence[str | None], is_timed: bool | None
) -> dict[str | None, int]:
    """Map each name to a marker.

    In a labelled dialogue, a user or assistant role that no known alias fills goes to the most
    frequent unknown speakers. A first speaker with a timestamped label takes priority.
    """
    markers = {name: _ROLE_BY_ALIAS.get(name, OTHER_LABEL) for name in roll if name}
    if len(markers.keys() - _NON_SPEAKER_LABELS) > 1 and (
        roll[0] or _is_dialogue(roll)
    ):
        fallback_markers = (("user", FIRST_STRANGER), ("assistant", SECOND_STRANGER))
        unassigned = [
            marker
            for role, marker in fallback_markers
            if ROLES.index(role) not in markers.values()
        ]
        vote_counts = Counter(filter(_is_unknown_speaker, roll))
        first_speaker = next(
            name for name in markers if name not in _NON_SPEAKER_LABELS
        )
        if is_timed and first_speaker in vote_counts:
            vote_counts[first_speaker] = _VOTES
        top_speakers = dict(vote_counts.most_common(len(unassigned)))
        markers.update(
            zip(
                (name for name in vote_counts if name in top_speakers),
                unassigned,
                strict=False,
            )
        )
    return {**markers, None: UNMARKED}


def _is_dialogue(roll: Sequence[str | None]) -> bool:
    """Return whether at least two speakers each label multiple lines, regardless of any preamble."""
    vote_counts = Counter(
        name for name in roll if name and name not in _NON_SPEAKER_LABELS
    )
    return sum(count > 1 for count in vote_counts.values()) > 1


def _is_unknown_speaker(name: str | None) -> bool:
    return bool(name) and name not in _ROLE_BY_ALIAS and name not in _NON_SPEAKER_LABELS

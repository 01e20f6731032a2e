"""Parse plain-text transcripts into canonical chat turns.

A transcript stored as a single value is parsed without a shuffle. One that spans many rows may be
too large for a task, so it is decoded in blocks. Speaker names and all state scores are propagated
across block boundaries, giving the same Viterbi path as a single pass. Single-block conversations
are decoded in batches. Model fitting only aggregates a few hundred counts.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    collect_list,
    flatten,
    forall,
    format_string,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
)

from daybrief.functions.rows import record
from daybrief.llm import speakers
from daybrief.llm import transcript_lines as seen
from daybrief.llm.blocks import BLOCK_ROWS, ConversationBlocks
from daybrief.llm.columns import is_held_out, valid_utf8_text
from daybrief.llm.routes import MOVES_SCHEMA, BlockMove
from daybrief.llm.speakers import SpeakerModel
from daybrief.llm.transcript_lines import (
    TURN_END,
    TURN_START,
    BlockContext,
    TurnStarts,
    split_rows,
)
from daybrief.llm.workers import (
    ddl_to_arrow_type,
    make_arrow_udf,
    detach_result,
    python_values,
    ship_library,
    make_scalar_udf,
)
from daybrief.storage.scratch import ScratchDir

_TURNS_TYPE = "array<struct<role: string, content: string>>"
_COUNTS_SCHEMA = "table int, value int, state int, count long"
_CONTEXT_TYPE = "struct<names: array<string>, gap: int, state: int, is_timed: boolean>"
_SEGMENTS_TYPE = "array<struct<role: string, text: string, as_labelled: boolean>>"
_PARTS_TYPE = f"array<struct<part: long, segments: {_SEGMENTS_TYPE}>>"
_CHATS_TYPE = (
    f"array<struct<part: long, turns: {_TURNS_TYPE}, roles_recovered: boolean>>"
)

_DECODE_BATCH_SIZE = 256


def fit_speaker_model(labelled_df: DataFrame) -> SpeakerModel:
    """Fit a model on all rows of ``transcript`` and ``openings``, an array of (``line``, ``role``).

    ``line`` is the zero-based index of a turn's first line. Null transcripts, openings and roles
    are ignored. Empty input returns the prior.
    """
    training_df = labelled_df.select(
        valid_utf8_text("transcript").alias("transcript"), "openings"
    )
    return _fit_model(training_df.withColumn("context", lit(None).cast(_CONTEXT_TYPE)))


def parse_turns(
    spark: SparkSession, transcript: str, model: SpeakerModel | None = None
) -> Column:
    """Parse the named transcript column into an array of (``role``, ``content``) turns.

    A null or blank transcript has no turns. Otherwise, each line is assigned to exactly one turn.
    """
    model = model or SpeakerModel.from_counts()
    return make_scalar_udf(spark, model.turns, _TURNS_TYPE)(valid_utf8_text(transcript))


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping embedded delimiters with a space to prevent injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn["content"], r"<\|(?=im_(?:start|end)\|>)", "< |")
        return format_string(f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def format_transcripts(
    transcripts_df: DataFrame, model: SpeakerModel | None = None
) -> DataFrame:
    """Parse each row's ``transcript``, adding ``turns`` and their ChatML rendering ``chat``.

    Existing columns with those names are overwritten, and all others are preserved. A null or blank
    transcript yields no turns and an empty chat. Long transcripts are decoded in full, and ties
    between paths go to the role listed first. Rows are not deduplicated, and empty input returns
    an empty DataFrame.

    Speaker markers may include a timestamp, and ChatML input is supported. Of the first eight
    unknown names, the two that start the most lines are treated as the speakers, and each may take
    consecutive turns. If the first label has a timestamp, any number of additional speakers with
    timestamped labels are assigned the assistant role. Markers inside fenced code blocks do not
    start a turn. A fence is recognized only at the start of a line and only if it is closed.
    """
    turns = parse_turns(transcripts_df.sparkSession, "transcript", model)
    return transcripts_df.withColumn("turns", turns).withColumn(
        "chat", render_turns("turns")
    )


def recover_chats(
    passages_df: DataFrame,
    model: SpeakerModel | None = None,
    block_rows: int = BLOCK_ROWS,
    turns_per_row: int = 100_000,
) -> DataFrame:
    """Build ``turns`` and ``chat`` for multi-row conversations, matching ``format_transcripts``.

    A transcript is the newline-joined ``text`` of a ``conv_id``'s rows, ordered by ``turn`` (nulls
    first) and then by text. A row may be labelled as a single turn with a ``role``. Labels are not
    used for decoding, but if ``model`` is omitted, one is fitted on the conversations that are not
    ``held_out``. ``roles_recovered`` is true if every labelled line's prediction matches its label.

    Null and unknown roles count as unlabelled, null text is a blank line, and null ids form one
    conversation. Duplicate rows become duplicate lines, other columns are ignored, and empty input
    returns an empty DataFrame. ``block_rows`` controls task size and does not affect results. To
    bound the size of output values, a new ``part`` starts every ``turns_per_row`` decoded turns.
    """
    spark = passages_df.sparkSession
    held_out = is_held_out("conv_id")
    role = (
        make_valid_utf8("role")
        if "role" in passages_df.columns
        else lit(None).cast("string")
    )
    rows_df = passages_df.select(
        "conv_id", "turn", valid_utf8_text().alias("text"), role.alias("role")
    )
    summarize_udf = make_scalar_udf(spark, _summarize_block, _CONTEXT_TYPE)
    with ScratchDir(spark, "chats") as scratch:
        blocks = (
            ConversationBlocks.of(
                rows_df, ["turn", "text", "role"], block_rows, scratch
            )
            .with_columns(
                transcript=array_join("rows.text", "\n"), openings=_turn_openings()
            )
            .drop("rows")
            .scan(
                "context",
                summarize_udf("transcript", "openings"),
                _propagate_context,
                _CONTEXT_TYPE,
            )
        )
        model = model or _fit_model(blocks.all().filter(~held_out))

        decode_udf = make_scalar_udf(spark, partial(_decode, model), MOVES_SCHEMA)
        split_udf = make_scalar_udf(
            spark, partial(_split_block, turns_per_row), _PARTS_TYPE
        )
        parts = split_udf(
            "transcript", "context", "openings", "move.path", "turns_before"
        )
        decoded_blocks = blocks.along_cheapest_route(
            decode_udf("transcript", "context", "whole")
        )
        multi_block_df = _assemble_turns(decoded_blocks.cut.withColumn("parts", parts))

        recover_fn = partial(
            _recover_single_block_chats,
            model,
            turns_per_row,
            ddl_to_arrow_type(_CHATS_TYPE),
        )
        chat_parts = make_arrow_udf(spark, recover_fn, _CHATS_TYPE)(
            "transcript", "openings"
        )
        single_block_df = blocks.whole.withColumn("found", chat_parts).select(
            "conv_id", inline("found")
        )
        chats_df = detach_result(multi_block_df.unionByName(single_block_df), "chats")
    return chats_df.select(
        *("conv_id", "part", held_out.alias("held_out")),
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.role", ",").alias("roles"),
        *("roles_recovered", render_turns("turns").alias("chat"), "turns"),
    )


def _turn_openings() -> Column:
    def add_turn(acc: Column, passage: Column) -> Column:
        opening = record(line=acc["lines"], role=passage["role"])
        line_count = acc["lines"] + regexp_count(passage["text"], lit("\n")) + 1
        return record(lines=line_count, openings=array_append(acc["openings"], opening))

    initial = record(
        lines=0, openings=array().cast("array<struct<line: int, role: string>>")
    )
    return aggregate("rows", initial, add_turn)["openings"]


def _fit_model(labelled_df: DataFrame) -> SpeakerModel:
    ship_library(labelled_df.sparkSession)
    counts_df = (
        labelled_df.select("transcript", "openings", "context")
        .mapInArrow(
            partial(_count_events, ddl_to_arrow_type(_COUNTS_SCHEMA)), _COUNTS_SCHEMA
        )
        .groupBy("table", "value", "state")
        .sum("count")
    )
    return SpeakerModel.from_counts(
        {tuple(event): count for *event, count in counts_df.collect()}
    )


def _assemble_turns(blocks_df: DataFrame) -> DataFrame:
    """Sort the segments of each conversation ``part`` by block and merge them into turns."""
    sorted_segments = sort_array(collect_list(struct("block", "segments")))["segments"]
    exploded_df = blocks_df.select("conv_id", "block", inline("parts"))
    parts_df = exploded_df.groupBy("conv_id", "part").agg(
        flatten(sorted_segments).alias("segments")
    )
    turns = make_scalar_udf(parts_df.sparkSession, _join_segments, _TURNS_TYPE)(
        "segments"
    ).alias("turns")
    roles_recovered = forall("segments", lambda segment: segment["as_labelled"])
    return parts_df.select(
        "conv_id", "part", turns, roles_recovered.alias("roles_recovered")
    )


def _summarize_block(transcript: str, openings: list[dict]) -> BlockContext:
    return seen.outline(split_rows(transcript), _index_roles_by_line(openings))


def _propagate_context(outlines: Iterable[dict]) -> list[BlockContext]:
    return seen.propagate_contexts(BlockContext(**outline) for outline in outlines)


def _count_events(
    row_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        labelled_rows = _iter_labelled_rows(batch["transcript"], batch["openings"])
        for (rows, roles), context in zip(
            labelled_rows, python_values(batch["context"]), strict=True
        ):
            counts.update(
                speakers.events(rows, roles, context and BlockContext(**context))
            )
    totals = [(*event, count) for event, count in counts.items()]
    yield pa.RecordBatch.from_struct_array(pa.array(totals, row_type))


def _recover_single_block_chats(
    model: SpeakerModel,
    per_part: int,
    returns: pa.DataType,
    texts: pa.Array,
    openings: pa.Array,
) -> pa.Array:
    """Decode single-block conversations in batches and return the final parts of each."""
    labelled_rows = _iter_labelled_rows(texts, openings)
    chats = []
    while batch := list(islice(labelled_rows, _DECODE_BATCH_SIZE)):
        batch_lines = [seen.observe(rows) for rows, _ in batch]
        for (rows, roles), lines, path in zip(
            batch, batch_lines, model.best_paths(batch_lines), strict=True
        ):
            chats.append(
                [
                    _finalize_part(*part)
                    for part in _group_segments_by_part(
                        per_part, rows, lines, roles, path, 0
                    )
                ]
            )
    return pa.array(chats, returns)


def _finalize_part(part: int, segments: list[tuple]) -> tuple:
    roles, texts, label_matches = zip(*segments, strict=True)
    return (
        part,
        speakers.join_segments(zip(roles, texts, strict=True)),
        all(label_matches),
    )


def _decode(
    model: SpeakerModel, transcript: str, context: dict | None, whole: bool
) -> list[BlockMove]:
    return model.moves(
        seen.observe(split_rows(transcript), context and BlockContext(**context)), whole
    )


def _split_block(
    per_part: int,
    transcript: str,
    context: dict | None,
    openings: list,
    path: str,
    before: int,
) -> list[tuple]:
    rows = split_rows(transcript)
    lines = seen.observe(rows, context and BlockContext(**context))
    return _group_segments_by_part(
        per_part, rows, lines, _index_roles_by_line(openings), path, before
    )


def _group_segments_by_part(
    per_part: int,
    rows: list[str],
    lines: list[seen.Line],
    roles: TurnStarts,
    path: str,
    before: int,
) -> list[tuple]:
    """Group a decoded block's segments by the conversation part their turns belong to."""
    line_numbers = [line.number for line in lines]
    labels = seen.labelled_states(line_numbers, roles)
    decoded_lines = zip(
        line_numbers, labels, speakers.decode_path_states(path), strict=True
    )
    mismatched_lines = {
        number for number, label, state in decoded_lines if label not in (None, state)
    }
    indexed_segments = enumerate(speakers.split_segments(rows, lines, path), before - 1)
    return [
        (
            part,
            [
                (role, text, mismatched_lines.isdisjoint(span))
                for _, (role, text, span) in group
            ],
        )
        for part, group in groupby(
            indexed_segments, lambda segment: max(segment[0], 0) // per_part
        )
    ]


def _join_segments(segments: list[dict]) -> list[tuple[str, str]]:
    return speakers.join_segments(
        (segment["role"], segment["text"]) for segment in segments
    )


def _iter_labelled_rows(
    texts: pa.Array, openings: pa.Array
) -> Iterator[tuple[list[str], TurnStarts]]:
    """Yield each transcript's rows and a mapping from line number to role.

    Struct fields are converted to Python separately, which is much faster than converting structs.
    """
    fields = (pc.struct_field(openings.flatten(), name) for name in ("line", "role"))
    turn_starts = zip(*map(python_values, fields), strict=True)
    turn_counts = pc.list_value_length(openings).fill_null(0).to_pylist()
    for transcript, turn_count in zip(python_values(texts), turn_counts, strict=True):
        roles = {
            line: role
            for line, role in islice(turn_starts, turn_count)
            if line is not None
        }
        yield split_rows(transcript), roles


def _index_roles_by_line(openings: list[dict | None] | None) -> TurnStarts:
    valid_openings = (
        opening for opening in openings or () if opening and opening["line"] is not None
    )
    return {opening["line"]: opening["role"] for opening in valid_openings}

"""Repair conversation structure with minimum-cost edits.

A valid conversation is either empty, or has at most one system turn followed by alternating user
and assistant turns that start with the user and end with the assistant. Roles are identified by
their first letter. Each row is classified by the first of these faults that applies:

- *blank*: the text contains no words. The row is deleted.
- *duplicate*: an earlier row in the conversation has the same role and text. The row is deleted.
- *truncated*: the text does not end in ``.``, ``!`` or ``?``. Keeping the row incurs a penalty.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``, and are ordered by turn (nulls first),
then by role and text. A null role or text is treated as a single space, and a null id forms its own
conversation. Texts and conversations of any length are processed in full, repeated rows count as
duplicates, other columns are ignored, and empty input produces empty output. ``block_rows``
controls task size and does not affect the result.
"""

import hashlib
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    contains,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    rtrim,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from daybrief.functions.rows import record
from daybrief.llm import role_grammar as grammar
from daybrief.llm.blocks import BLOCK_ROWS, ConversationBlocks
from daybrief.llm.columns import let
from daybrief.llm.role_grammar import EditCosts
from daybrief.llm.routes import MOVES_SCHEMA
from daybrief.llm.workers import detach_result, make_scalar_udf
from daybrief.storage.scratch import ScratchDir

FAULTS = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")

_SENTENCE_ENDS = b".!?"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_COLUMN_TYPES = {
    **dict.fromkeys(_COUNT_COLUMNS, "long"),
    "audit": "string",
    "repaired_sha256": "string",
}
_STEPS_SCHEMA = "array<struct<edit: string, row: int, position: int, new_role: string>>"
_MAX_LONG = 2**63 - 1


def repair_conversations(
    df: DataFrame, block_rows: int = BLOCK_ROWS, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return one row per ``edit``: K (keep), R (change role), D (delete) or I (insert empty turn).

    ``conv_id``, ``position``, ``role`` and ``text`` describe the repaired turns, with consecutive
    positions from 0. Deleted rows have a null position. ``turn`` and ``fault`` come from the input
    row, if any. Among repairs of equal cost under ``costs``, the edit sequence that sorts first is
    chosen.
    """
    with ScratchDir(df.sparkSession, "repair") as scratch:
        blocks = _repair_blocks(df, block_rows, costs, scratch)
        return detach_result(
            blocks.all().select("conv_id", inline("edits")), "repaired"
        )


def report_repairs(
    df: DataFrame,
    expected_df: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Return one row per ``conv_id`` summarising its faults and its repair.

    The report counts ``gaps`` in the turn numbers, rows with each fault and ``illegal`` pairs of
    adjacent roles. It also includes the repair's ``cost``, its edit sequence as ``audit``, and
    ``repaired_sha256``, a digest of the ``role:text`` lines. The digest cannot be computed in
    parallel, so a long conversation is streamed through a single task. Ids in ``expected_df`` that
    have no rows are reported as empty conversations.
    """
    turns = F.filter("edits", lambda edit: edit["position"].isNotNull())
    lines = transform(turns, lambda turn: concat_ws(":", turn["role"], turn["text"]))
    block_summary = record(
        lines=array_join(lines, "\n").cast("binary"),
        turns=array_compact("rows.turn"),
        initials=array_join(
            transform("rows.role", lambda role: _role_initial(role)), ""
        ),
        faults=array_compact("faults"),
        cost=col("move.cost").cast("long"),
        audit=array_join("edits.edit", ""),
    )
    report_schema = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _REPORT_COLUMN_TYPES.items())}>"
    with ScratchDir(df.sparkSession, "repair") as scratch:
        report_df = _repair_blocks(df, block_rows, costs, scratch).fold(
            block_summary, _merge_block_reports, report_schema
        )
        if expected_df is not None:
            report_df = _add_missing_conversations(scratch.keep(report_df), expected_df)
        return detach_result(report_df, "repair-report")


def _repair_blocks(
    df: DataFrame, block_rows: int, costs: EditCosts, scratch: ScratchDir
) -> ConversationBlocks:
    """Return blocks with their per-row ``faults``, selected ``move`` and resulting ``edits``."""
    spark = df.sparkSession
    cleaned_cols = (
        make_valid_utf8(coalesce(c, lit(" "))).alias(c) for c in ("role", "text")
    )
    df = df.select("conv_id", col("turn").cast("long"), *cleaned_cols)
    blocks = _with_first_occurrences(
        ConversationBlocks.of(df, ["turn", "role", "text"], block_rows, scratch)
    )

    tokens = array_join(zip_with("rows.role", "faults", _grammar_token), "")
    parse_udf = make_scalar_udf(
        spark, partial(grammar.repairs, costs=costs), MOVES_SCHEMA
    )
    steps_udf = make_scalar_udf(spark, _steps, _STEPS_SCHEMA)
    return (
        blocks.with_columns(faults=let(col("originals"), _detect_faults))
        .along_cheapest_route(parse_udf(tokens, "whole"))
        .with_columns(steps=steps_udf("move.path"))
        .with_columns(edits=let(col("faults"), _build_edits))
    )


def _with_first_occurrences(blocks: ConversationBlocks) -> ConversationBlocks:
    """Add ``originals``, the in-block indices of rows that do not duplicate an earlier row."""

    def find_first_indices(messages: Column) -> Column:
        return transform(
            messages,
            lambda message: (array_position(messages, message) - 1).cast("int"),
        )

    messages = transform("rows", lambda row: row.dropFields("turn"))
    first_occurrences_df = (
        blocks.cut.select(
            "conv_id", "block", posexplode(messages).alias("place", "said")
        )
        .groupBy("conv_id", "said")
        .agg(F.min(struct("block", "place")).alias("first"))
        .groupBy("first.block")
        .agg(collect_list("first.place").alias("originals"))
    )
    return replace(
        blocks,
        whole=blocks.whole.withColumn("originals", let(messages, find_first_indices)),
        cut=blocks.cut.join(first_occurrences_df, "block", "left"),
    )


def _detect_faults(originals: Column) -> Column:
    def classify_row(text: Column, index: Column) -> Column:
        last_byte = substring(rtrim(text, lit(string.whitespace)).cast("binary"), -1, 1)
        return (
            when(last_byte == lit(b""), BLANK)
            .when(~array_contains(originals, index).eqNullSafe(True), DUPLICATE)
            .when(~contains(lit(_SENTENCE_ENDS), last_byte), TRUNCATED)
        )

    return transform("rows.text", classify_row)


def _role_initial(role: Column) -> Column:
    initial = substring(role, 1, 1)
    return when(initial.isin(*grammar.INITIALS), initial).otherwise(grammar.OTHER)


def _grammar_token(role: Column, fault: Column) -> Column:
    return (
        when(fault.isNull(), _role_initial(role))
        .when(fault == TRUNCATED, upper(_role_initial(role)))
        .otherwise(grammar.UNUSABLE)
    )


def _steps(path: str) -> list[tuple]:
    """Decode a path into (edit, input row index, output position, new role) tuples."""
    row_indices, positions = count(), count()
    return [
        (
            edit,
            None if edit == grammar.INSERT else next(row_indices),
            None if edit == grammar.DELETE else next(positions),
            None if edit == grammar.KEEP else grammar.ROLE_BY_SYMBOL.get(symbol),
        )
        for edit, symbol in zip(path[::2], path[1::2], strict=True)
    ]


def _build_edits(faults: Column) -> Column:
    def build_edit(step: Column) -> Column:
        row = get("rows", step["row"])
        return record(
            position=col("turns_before") + step["position"],
            role=coalesce(step["new_role"], row["role"]),
            text=coalesce(row["text"], lit("")),
            edit=step["edit"],
            turn=row["turn"],
            fault=get(faults, step["row"]),
        )

    return transform("steps", build_edit)


def _merge_block_reports(blocks: Iterable[Mapping]) -> tuple:
    """Aggregate one conversation's blocks, including row pairs that span a block boundary."""
    counts = Counter()
    audit_parts = []
    digest = hashlib.sha256()
    turns, initials, separator = [], "", b""
    for block in blocks:
        turns, initials = turns[-1:] + block["turns"], initials[-1:] + block["initials"]
        counts["gaps"] += sum(
            max(turn - prev_turn - 1, 0) for prev_turn, turn in pairwise(turns)
        )
        counts["illegal"] += sum(
            "".join(pair) not in _VALID_ROLE_PAIRS for pair in pairwise(initials)
        )
        counts.update(block["faults"], cost=block["cost"])
        audit_parts.append(block["audit"])
        if block["lines"]:
            digest.update(separator + block["lines"])
            separator = b"\n"
    totals = (min(counts[name], _MAX_LONG) for name in _COUNT_COLUMNS)
    return *totals, "".join(audit_parts), digest.hexdigest()


def _add_missing_conversations(
    report_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Append an empty report row for each expected conversation missing from the report."""
    expected_ids_df = expected_df.select(col("conv_id").cast("long")).distinct()
    missing_df = expected_ids_df.subtract(report_df.select("conv_id"))
    return report_df.union(
        missing_df.select("conv_id", *map(lit, _merge_block_reports([])))
    )

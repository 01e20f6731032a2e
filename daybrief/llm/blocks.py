"""Order-dependent work on conversations, any of which may be too long for one task.

Rows are range-sorted once and cut into blocks of bounded length. A conversation that fills just
one block is finished where it lies. The blocks of the others are still worked on side by side,
and only a small summary of each goes to the task that chains them up. Both kinds pass through the
same functions, so where the cuts fall changes no result.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    transform,
    zeroifnull,
)

from daybrief.llm.routes import cheapest_route
from daybrief.llm.workers import (
    ddl_to_arrow_type,
    python_values,
    ship_library,
    make_scalar_udf,
)
from daybrief.storage.scratch import ScratchDir

BLOCK_ROWS = 512

_PARTITION_KEY_CHARS = 32
_RESULTS_PER_BATCH = 256


@dataclass(frozen=True)
class ConversationBlocks:
    """Blocks of ``conv_id``, an ascending ``block`` number, ``rows`` and the flag ``whole``.

    They are readable for as long as ``scratch`` is.
    """

    whole: DataFrame
    cut: DataFrame
    scratch: ScratchDir

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str], block_rows: int, scratch: ScratchDir
    ) -> Self:
        """Cut up rows with an integer ``conv_id``; null is an id of its own. Nulls sort first."""
        if block_rows < 1:
            raise ValueError(f"a block has at least one row, got {block_rows}")
        ship_library(rows.sparkSession)
        numbered = (
            rows.repartitionByRange("conv_id", *_range_partition_keys(order))
            .sortWithinPartitions("conv_id", *order)
            .select(
                col("conv_id").cast("long"),
                monotonically_increasing_id().alias("place"),
                struct(*rows.drop("conv_id").columns).alias("row"),
            )
        )
        schema = f"conv_id long, block long, whole boolean, rows array<{numbered.dtypes[-1][1]}>"
        cutter = partial(
            _split_into_blocks, block_rows, pa.schema(ddl_to_arrow_type(schema))
        )
        blocks = scratch.keep(numbered.mapInArrow(cutter, schema))
        return cls(
            blocks.filter("whole"), scratch.keep(blocks.filter("NOT whole")), scratch
        )

    def all(self) -> DataFrame:
        return self.whole.unionByName(self.cut)

    def with_columns(self, **columns: Column) -> Self:
        whole, cut = (blocks.withColumns(columns) for blocks in (self.whole, self.cut))
        return replace(self, whole=whole, cut=cut)

    def drop(self, name: str) -> Self:
        return replace(self, whole=self.whole.drop(name), cut=self.cut.drop(name))

    def scan(
        self,
        name: str,
        summary: Column,
        resolve: Callable[[Iterable], Sequence],
        returns: str,
    ) -> Self:
        """Add ``name``: what ``resolve`` tells each block, given its conversation's summaries.

        A whole conversation has nothing to learn from other blocks, and gets null.
        """
        cut = self.scratch.keep(self.cut)
        schema = f"block long, {name} {returns}"
        resolved = _map_conversations(
            cut, summary, partial(_scan_summaries, resolve), schema
        )
        whole = self.whole.withColumn(name, lit(None).cast(returns))
        return replace(
            self, whole=whole, cut=self.scratch.keep(cut.join(resolved, "block"))
        )

    def fold(self, summary: Column, combine: Callable, returns: str) -> DataFrame:
        """Each ``conv_id`` with the fields that ``combine`` gives for its stream of summaries."""
        alone = make_scalar_udf(
            self.whole.sparkSession, lambda own: combine([own]), returns
        )
        schema = f"conv_id long, result {returns}"
        folded = _map_conversations(
            self.cut, summary, partial(_reduce_summaries, combine), schema
        )
        whole = self.whole.select("conv_id", alone(summary).alias("result"))
        return whole.union(folded).select("conv_id", "result.*")

    def along_cheapest_route(self, moves: Column) -> Self:
        """Add each block's ``move`` on its conversation's best route, and the ``turns_before``."""
        offer = transform("moves", lambda move: move.dropFields("path"))
        chosen = self.with_columns(moves=moves).scan(
            "choice", offer, cheapest_route, "struct<number: int, turns_before: long>"
        )
        # A whole conversation offers a single move, from start to end.
        number = zeroifnull("choice.number")
        turns_before = zeroifnull("choice.turns_before")
        return chosen.with_columns(move=col("moves")[number], turns_before=turns_before)


def _range_partition_keys(order: Sequence[str]) -> Iterator[Column]:
    """Sampled keys are collected, so a text routes by its beginning, and nothing after it."""
    for name in order:
        if name == "text":
            yield substring(name, 1, _PARTITION_KEY_CHARS)
            return
        yield col(name)


def _split_into_blocks(
    block_rows: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A batch's first and last conversation may go on elsewhere, so neither counts as whole."""
    for batch in batches:
        ids = (
            batch["conv_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        changes = np.flatnonzero(np.diff(ids)) + 1
        rows_before = np.arange(len(ids)) - np.append(0, changes)[ids]
        starts = np.flatnonzero(rows_before % block_rows == 0)
        bounds = np.append(starts, len(ids))
        at_change = np.isin(bounds, changes)
        rows = pa.ListArray.from_arrays(bounds.astype(np.int32), batch["row"])
        names = [batch[name].take(starts) for name in ("conv_id", "place")]
        yield pa.record_batch(
            [*names, pa.array(at_change[:-1] & at_change[1:]), rows], schema
        )


def _map_conversations(
    blocks: DataFrame, summary: Column, emit: Callable, schema: str
) -> DataFrame:
    """Stream each conversation's summaries, in order, through ``emit``."""
    return (
        blocks.select("conv_id", "block", summary.alias("summary"))
        .repartition("conv_id")
        .sortWithinPartitions("block")
        .mapInArrow(partial(_emit_batches, emit, ddl_to_arrow_type(schema)), schema)
    )


def _emit_batches(
    emit: Callable, row_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*map(python_values, batch.columns)))
    results = (row for group in groupby(rows, itemgetter(0)) for row in emit(*group))
    while some := list(islice(results, _RESULTS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(some, row_type))


def _scan_summaries(
    resolve: Callable, conv_id: int | None, rows: Iterator[tuple]
) -> Iterator[tuple]:
    blocks = []

    def summaries() -> Iterator:
        for _, block, summary in rows:
            blocks.append(block)
            yield summary

    values = resolve(summaries())
    return zip(blocks, values, strict=True)


def _reduce_summaries(
    combine: Callable, conv_id: int | None, rows: Iterator[tuple]
) -> list[tuple]:
    return [(conv_id, combine(summary for _, _, summary in rows))]

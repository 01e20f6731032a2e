"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Needs no shuffle or Python UDF. Null text is treated as empty, and a ratio with a zero denominator
is zero.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from daybrief.functions.rows import record
from daybrief.llm.columns import WORD_PATTERN, let, text_or_empty
from daybrief.llm.languages import STOP_WORDS


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count from ``_counts``, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self) -> Column:
        value = col(self.count)
        if self.per:
            value = coalesce(try_divide(value, col(self.per)), lit(0.0))
        return ((value < lit(self.at_least)) | (value > lit(self.at_most))).eqNullSafe(
            True
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("many_symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("mostly_bullets", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("truncated_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)
ALL_STOP_WORDS = frozenset(chain.from_iterable(STOP_WORDS.values()))

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]"
_ELLIPSES = ("...", "…")
_REPEAT_WINDOW = 3
_START_BITS = 31


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts, ``broken_rules`` and ``kept`` for each input row.

    Null or empty text fails as too short, there is no maximum length, and bounds are inclusive.
    Duplicate rows are evaluated separately, other columns are ignored, and empty input gives empty
    output.
    """
    return _apply_rules(docs, col("doc_id"), rules, stop_words)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    assessed = _apply_rules(docs, struct("*").alias("row"), rules, stop_words)
    return assessed.filter("kept").select("row.*")


def _apply_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[QualityRule],
    stop_words: Iterable[str],
) -> DataFrame:
    # ``inline`` blocks predicate pushdown, so counts are computed once however many rules use them.
    with_counts = docs.select(
        passthrough, inline_outer(array(_counts(text_or_empty(), stop_words)))
    )
    rule_names = array(*(when(rule.is_broken(), rule.name) for rule in rules))
    broken_rules = array_compact(rule_names.cast("array<string>"))
    return with_counts.withColumns(
        {"broken_rules": broken_rules, "kept": size(broken_rules) == 0}
    )


def _counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return exists(lit(list(_ELLIPSES)), lambda suffix: rtrim(line).endswith(suffix))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return record(**{name: count.cast("long") for name, count in counts.items()})

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: compute_counts(words, lines)),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Only n-grams that share a hash are compared as strings, because integers sort much faster.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), _START_BITS).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return record(phrase=concat_ws(" ", *ngram_at(start)), start=start)

    def word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + (_REPEAT_WINDOW - 1))

    last_start = size(words) - _REPEAT_WINDOW
    packed_hashes = transform(sequence(lit(0), last_start), pack_hash_and_start)
    candidates = _filter_duplicate_keys(
        packed_hashes, lambda packed: shiftright(packed, _START_BITS)
    )
    repeats = _filter_duplicate_keys(
        transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
    )
    covered_positions = array_distinct(flatten(transform(repeats, word_positions)))
    return when(last_start > 0, size(covered_positions)).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``, in O(n log n). Items must sort by key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)

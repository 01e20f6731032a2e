import re
from collections import Counter

import pyarrow.parquet as pq

from daybrief.llm import queries
from daybrief.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm.corpora import (
    assert_same_documents,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    write_documents,
)
from tests.support import collect_tuples

CLEAN_TEXT = prose(1, 200)
LINES = [prose(seed, 12).replace("\n", " ") for seed in range(12)]

# Synthetic low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repetitive": f"{prose(2, 40)} {prose(2, 40)}".replace("\n", " "),
    "odd_word_length": " ".join(f"the {'long' * 8}{i}" for i in range(40)),
    "many_symbols": f"{CLEAN_TEXT} {'#' * 30}",
    "few_stop_words": " ".join(f"word{i}" for i in range(80)),
    "repeated_lines": CLEAN_TEXT + "\nMenu" * 20,
    "mostly_bullets": "\n".join(f"- {line}" for line in LINES),
    "truncated_lines": "\n".join(f"{line}…" for line in LINES),
}


def reference_quality_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_brute_force(spark, tmp_path, sample_dir):
    unique_text = " ".join(f"the{i}" for i in range(30))
    edge_cases = [
        "a a a",
        "a a a a",
        "x\n \n \nx\nx\r\n",
        unique_text + " b" * 30,
        unique_text + " b" * 31,
    ]
    rows = [
        *read_sample_rows(sample_dir),
        *make_edge_case_rows(),
        *enumerate(edge_cases, 20_000),
    ]
    verdicts = collect_tuples(
        queries.quality_verdicts(spark, write_documents(tmp_path, rows))
    )
    expected = Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert Counter(row[:7] for row in verdicts) == expected
    assert not any(base_failed and kept for *_, base_failed, kept, _ in verdicts)


def test_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    """Shrink the hash to two bits so that nearly every n-gram collides with others."""
    monkeypatch.setattr("daybrief.llm.quality._START_BITS", 62)
    texts = [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]
    results = (
        assess_quality(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_repeat_words for row in results] == [
        reference_quality_counts(text)[4] for text in texts
    ]


def test_each_rule_flags_only_its_own_example(spark):
    assessed_df = assess_quality(
        make_documents_df(spark, enumerate(LOW_QUALITY_TEXTS.values()))
    ).orderBy("doc_id")
    assert [row.broken_rules for row in assessed_df.collect()] == [
        [name] for name in LOW_QUALITY_TEXTS
    ]


def test_verdicts_match_labels(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/labels.parquet", columns=["doc_id", "quality"])
    labels = dict(collect_tuples(table))
    verdicts = (
        queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50").collect()
    )
    assert all(
        row.kept == labels[row.doc_id] for row in verdicts if row.doc_id in labels
    )


def test_filter_keeps_clean_rows_unchanged(spark):
    clean_rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, prose(3, 50, "de")),
        (4, prose(4, 30_000, "es")),
    ]
    rows = [*clean_rows, (5, None), (6, ""), *enumerate(LOW_QUALITY_TEXTS.values(), 10)]
    assert_same_documents(drop_low_quality(make_documents_df(spark, rows)), clean_rows)
    assert_same_documents(drop_low_quality(make_documents_df(spark, [])), [])


def test_supports_custom_rules(spark):
    rules = [QualityRule("long", "n_words", at_most=2)]
    filtered_df = drop_low_quality(
        make_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)]), rules
    )
    assert_same_documents(filtered_df, [(1, "a b"), (3, None)])


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    drop_low_quality(queries.read_table(spark, sample_dir)).explain()
    assert not re.search("Exchange|Python", capsys.readouterr().out)

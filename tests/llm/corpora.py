"""Small synthetic corpora for testing the text operators."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from daybrief import plain_sql
from daybrief.llm.languages import STOP_WORDS
from tests.support import assert_rows_equal, collect_tuples

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row range content position edge opens kept size order total shard identity fingerprint "
    "mentions entities number n_words piece_id copy a.b tree rank digest pool start taken block "
    "rows whole edits tie"
).split()

_SYLLABLES = "ka lo mi nu pe ra si to vu ze an er il om ut".split()


def prose(seed: int, words: int, language: str = "en") -> str:
    """Generate text with stop words, sentences and line breaks. Different seeds share no passages."""
    rng, tokens = Random(seed), []
    for _ in range(words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS[language]) if rng.random() < 0.3 else pseudo_word
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(tokens).strip()


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls, blanks, unusual characters, long texts, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "ONE",
        "two words",
        "Émile ÉMILE émile İi ß",
        "no break em\u0085next\x1cunit\x00nul   line",
        "你好，世界 🙂🙂 مرحبا",
        "<|endoftext|> it's they'll 'S  \n\n  x\n",
        "x" * 30_000,
        "again " * 3000,
        prose(first_id, 30_000),
    ]
    duplicate_text = prose(first_id + 1, 80)
    return [
        *enumerate(texts, first_id),
        *[(first_id + 100, duplicate_text)] * 2,
        *((first_id + 101, prose(first_id + seed, 70)) for seed in (2, 3)),
        (None, prose(first_id + 4, 60)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), prose(first_id + 5, 60)),
    ]


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def with_extra_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with the operators' internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame and apply ``with_extra_columns``."""
    return with_extra_columns(
        spark.createDataFrame(to_arrow_table(rows)).repartition(3, "doc_id")
    )


def make_conversations_df(spark, rows: Iterable[tuple]) -> DataFrame:
    schema = "conv_id long, turn long, role string, text string"
    return with_extra_columns(spark.createDataFrame(list(rows), schema))


def assert_same_documents(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ids and texts match and the extra columns from ``make_documents_df`` are intact."""
    assert result.columns == [*SCHEMA.names, *COLLIDING_COLUMN_NAMES]
    assert Counter(collect_tuples(result)) == Counter(
        (*row, *COLLIDING_COLUMN_NAMES) for row in expected
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    )


def write_documents(data_dir, rows: Iterable[tuple]) -> str:
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def assert_query_matches_sql(query, spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            plain_sql.load_statement(query.__name__)
        ).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_tuples(expected))

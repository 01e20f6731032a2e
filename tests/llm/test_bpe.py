from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from daybrief.llm import queries
from daybrief.llm.bpe import BytePairCodec, Vocabulary, merge_pairs, read_ranks
from daybrief.llm.chunks import (
    TOKEN_IDS_TYPE,
    SPLIT_PATTERN,
    ChunkCache,
    get_tokenizer_path,
)
from daybrief.llm.settings import RANKS_FILE
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    write_documents,
)
from tests.support import collect_tuples

EDGE_CASE_TEXTS = strategies.lists(
    strategies.text(" \n\t\r'stdlA1.,!é\xa0\x85\x1c à你") | strategies.text(),
    max_size=4,
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks) -> Vocabulary:
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_query_matches_tiktoken_and_round_trips(spark, tmp_path, sample_dir, library):
    def build_expected_row(doc_id, text: str) -> tuple:
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        return doc_id, len(token_ids), *digests

    rows = [*read_sample_rows(sample_dir)[:300], *make_edge_case_rows()]
    result_df = queries.bpe_round_trip(spark, write_documents(tmp_path, rows))
    assert Counter(collect_tuples(result_df)) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )


@given(texts=EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=400, derandomize=True)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    token_ids = vocabulary.encode(pa.array(["sliced off", *texts])[1:])
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_across_code_points(vocabulary, library):
    code_points = [code for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = [f"{chr(code)}'s" for code in code_points]
    token_ids = vocabulary.encode(pa.array(texts)).to_pylist()
    pairs = zip(texts, token_ids, strict=True)
    assert not [
        text
        for text, actual_ids in pairs
        if actual_ids != library.encode_ordinary(text)
    ]


def test_rank_ties_merge_leftmost_pair_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    assert merge_pairs(b"aaa", ranks) == [2, 0]
    assert merge_pairs(b"aaab", ranks) == [2, 3]


def test_cache_eviction_does_not_change_token_ids():
    def encode_as_bytes(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [list(chunk.encode()) for chunk in chunks.to_pylist()], TOKEN_IDS_TYPE
        )

    cache = ChunkCache(encode_as_bytes, max_bytes=500)
    for text in (prose(seed % 3, 200) for seed in range(6)):
        assert cache.encode(pa.array([text, None])).to_pylist() == [
            list(text.encode()),
            [],
        ]


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], [], None, [-1], [10**6], [None]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded_df = ids_df.select(BytePairCodec(spark, ranks).decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input(spark, ranks, tmp_path):
    assert not queries.bpe_round_trip(spark, write_documents(tmp_path, [])).collect()
    assert (
        not make_documents_df(spark, [])
        .select(BytePairCodec(spark, ranks).encode("text"))
        .collect()
    )

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from daybrief.llm import queries
from daybrief.llm.chunks import get_tokenizer_path
from daybrief.llm.packing import assemble_sequences, pack
from daybrief.llm.pieces import TOKEN_ID_DTYPE, TokenEncoder, tokenize_into_pieces
from daybrief.llm.settings import TOKENIZER_FILE
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    write_documents,
)
from tests.llm.test_bpe import EDGE_CASE_TEXTS

RNG = Random(5)
LENGTHS = {
    "uniform": [RNG.randint(1, 128) for _ in range(3000)],
    "thirds": [RNG.randint(30, 64) for _ in range(3000)],
    "mostly tiny": [1] * 3000 + [RNG.randint(1, 12) for _ in range(3000)] + [65] * 40,
    "all long": [128, 65, 65, 100],
}


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_tightly_packed(pieces: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    baseline_count = best_fit_decreasing([piece.length for piece in pieces], capacity)
    assert len(sequence_lengths) <= 1.01 * baseline_count


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[TokenEncoder, Tokenizer]:
    return TokenEncoder(
        get_tokenizer_path(request.param).read_text("utf-8")
    ), load_reference_tokenizer(request.param)


@given(texts=EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=200, derandomize=True)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    cached_encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert cached_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_query_splits_and_packs_all_tokens(spark, tmp_path, sample_dir):
    boundary_rows = [
        (20_000 + n_words, " a" * n_words) for n_words in (1022, 1023, 1024, 2047)
    ]
    rows = [*read_sample_rows(sample_dir), *make_edge_case_rows(), *boundary_rows]
    tokenizer = load_reference_tokenizer(TOKENIZER_FILE)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected[
                doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    pieces = queries.packed_pieces(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    assert_tightly_packed(pieces, 1024)


@pytest.mark.parametrize("kind", LENGTHS)
def test_packing_is_as_tight_as_sequential_best_fit(spark, kind):
    lengths_df = spark.createDataFrame(pa.table({"length": LENGTHS[kind]}))
    pieces = pack(lengths_df.withColumn("size", lit("own")), 128).collect()
    assert Counter(piece[:2] for piece in pieces) == Counter(
        (n, "own") for n in LENGTHS[kind]
    )
    assert_tightly_packed(pieces, 128)


def test_assembled_sequences_decode_to_original_documents(spark):
    rows = [(i, prose(i, 4 * i)) for i in range(12)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(TOKENIZER_FILE), 64, 2
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        for offset, length, doc_id, piece_index in sequence.pieces:
            pieces_by_doc[doc_id][piece_index] = ids[offset : offset + length]
    tokenizer = load_reference_tokenizer(TOKENIZER_FILE)
    for doc_id, text in rows:
        *ids, eos_id = (
            token
            for _, piece_tokens in sorted(pieces_by_doc[doc_id].items())
            for token in piece_tokens
        )
        assert (tokenizer.decode(ids), eos_id) == (text, 2)


@pytest.mark.parametrize("length", [0, 129, None])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 128"):
        pack(spark.range(1).select(lit(length).cast("int").alias("length")), 128)


def test_repacking_overwrites_existing_assignments(spark):
    schema = "length int, sequence_id string, offset int"
    pieces_df = spark.createDataFrame([(6, "old", -1), (4, "old", -1)], schema)
    packed_df = pack(pieces_df, 10)
    assert packed_df.columns == pieces_df.columns
    assert sorted((row.length, row.offset) for row in packed_df.collect()) == [
        (4, 6),
        (6, 0),
    ]


def test_empty_input(spark, tmp_path):
    assert queries.packed_pieces(spark, write_documents(tmp_path, [])).isEmpty()

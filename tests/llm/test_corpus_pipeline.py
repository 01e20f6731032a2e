from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from daybrief.llm.chunks import get_tokenizer_path
from daybrief.llm.pieces import TOKEN_ID_DTYPE
from daybrief.llm.settings import SURROGATE_SECRET_CONF, TOKENIZER_FILE
from daybrief.llm.workers import ship_library
from daybrief.storage.scratch import materialize, get_shared_dir
from tests.llm import plain_pii
from tests.llm.corpora import make_documents_df, prose, write_documents
from tests.llm.test_simhash import reference_hamming_components, reference_fingerprint
from tests.support import collect_tuples

pytestmark = pytest.mark.filterwarnings("ignore:the surrogates' key is public")

# Synthetic email address, not real PII.
EMAIL_ADDRESS = "kim.42@mail7.example.com"
ROWS = [
    (1, prose(1, 120)),
    (2, prose(1, 120).capitalize()),
    (3, prose(3, 4000)),
    (4, prose(3, 4000) + " more"),
    *[(5, f"{prose(5, 80)} {EMAIL_ADDRESS} Dr. Li")] * 2,
    (6, "too short"),
    (7, None),
    (None, prose(8, 90)),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = make_documents_df(spark, ROWS).withColumn("n_chars", length("text"))
    expected_dtypes = docs_df.dtypes
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        assert docs_df.dtypes == expected_dtypes
        ids_per_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_per_stage == [
        [0, 1, 2, 3, 4, 5, 5],
        [0, 2, 3, 4, 5],
        [0, 2, 3, 5],
        [0, 2, 3, 5],
    ]
    assert all(
        row.n_chars == len(row.text) and EMAIL_ADDRESS not in row.text
        for row in docs_df.collect()
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in pieces_df.collect()} == {None, 2, 3, 5}


def reference_pipeline(rows: list[tuple]) -> dict[int | None, list[int]]:
    """Return the token IDs of each retained document.

    Only the minimum-length quality rule is applied, since the test rows violate no other.
    """
    valid_rows = [(i, text) for i, text in rows if len((text or "").split()) >= 50]
    sorted_rows = sorted(valid_rows, key=lambda row: row[0] or 0)
    distinct_rows = {
        text.encode().lower(): (i, text) for i, text in sorted_rows
    }.values()
    fingerprints = {
        row: reference_fingerprint(row[1])
        for row in sorted_rows
        if row in distinct_rows
    }
    components = reference_hamming_components(list(fingerprints.values()), 4)
    deduplicated = dict(
        {
            components[simhash]: row for row, simhash in reversed(fingerprints.items())
        }.values()
    )
    texts = plain_pii.pseudonymise(
        list(deduplicated.values()), SURROGATE_SECRET_CONF[1].encode()
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {
        doc_id: [*encoding.ids, 2]
        for doc_id, encoding in zip(deduplicated, encodings, strict=True)
    }


def list_scratch_dirs(spark) -> set[Path]:
    ship_library(spark)
    return set(Path(get_shared_dir(spark).removeprefix("file:")).glob("*"))


def test_run_matches_reference_and_cleans_up_scratch_dirs(spark, tmp_path):
    initial_dirs = list_scratch_dirs(spark)
    output_path = str(tmp_path / "packed")
    pieces_df = corpus_pipeline.run(spark, write_documents(tmp_path, ROWS), output_path)
    assert list_scratch_dirs(spark) == initial_dirs

    token_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in pieces_df.orderBy("piece").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    assert token_ids == reference_pipeline(ROWS) and set(token_ids) == {None, 2, 3, 5}
    for piece in pieces_df.orderBy("offset").collect():
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 1024 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length


def test_restart_skips_completed_stages_and_rejects_non_empty_output(
    spark, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], {"third"}

    def make_stage(name: str):
        def apply(spark, docs_df, sf_dir):
            executed_stages.append(name)
            if name in failing_stages:
                raise OSError("stage died")
            return docs_df.withColumn("text", concat_ws(" ", "text", lit(name)))

        return name, apply

    def run_pipeline():
        return corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    stage_names = ["first", "second", "third", "last"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stage, stage_names)])
    initial_dirs = list_scratch_dirs(spark)
    for text in ("stale", "revised text"):
        input_dir = write_documents(tmp_path, [(1, text)])
        with pytest.raises(OSError, match="stage died"):
            run_pipeline()
    checkpoints = list_scratch_dirs(spark) - initial_dirs
    assert (
        executed_stages == stage_names[:3] * 2
        and ["after-second" in path.name for path in checkpoints] == [True] * 2
    )

    failing_stages.clear()
    with pytest.warns(UserWarning, match="resuming from"):
        assert collect_tuples(run_pipeline()) == [
            (1, "revised text first second third last")
        ]
    with pytest.raises(ValueError, match="is not empty"):
        run_pipeline()
    assert (
        executed_stages[6:] == stage_names[2:]
        and list_scratch_dirs(spark) - initial_dirs == checkpoints
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybrief.llm import convnet, queries
from daybrief.llm.toxicity import calibrate_thresholds, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    write_documents,
)
from tests.support import collect_tuples

# Synthetic data: every fourth text contains a made-up toxic word.
TOXIC_WORD = "blorfwit"
ROWS = [
    (
        n,
        f"{prose(n, 30, language)} {TOXIC_WORD * (n % 4 == 0)} {prose(-n, 10, language)}",
    )
    for n, language in enumerate(["en", "de", "fr"] * 120)
]
LABELS = [(doc_id, int(TOXIC_WORD in text)) for doc_id, text in ROWS]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, [*LABELS, *LABELS[:9], (None, 1), (1, None), (10**9, 1)]
    )
    return fit_toxicity(
        make_documents_df(spark, [*ROWS, *make_edge_case_rows()]), labels_df
    )


def test_held_out_accuracy(spark, large_sample_dir):
    label_rows = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    labels = {label["doc_id"]: label for label in label_rows}
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    test_set = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == label["toxic"] for row, label in test_set]) > 0.98
    assert np.mean([label["toxic"] for row, label in test_set if row.predicted]) > 0.93
    assert np.mean([row.predicted for row, label in test_set if label["toxic"]]) >= 0.9
    high_quality_toxic_preds = [
        row.predicted for row, label in test_set if label["toxic"] and label["quality"]
    ]
    assert np.mean(high_quality_toxic_preds) > 0.93


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(labels: list[tuple]) -> list[tuple]:
        columns = dict(zip(("doc_id", "toxic"), zip(*labels, strict=True), strict=True))
        pq.write_table(pa.table(columns), tmp_path / "labels.parquet")
        return sorted(
            collect_tuples(
                queries.toxicity_scores(spark, write_documents(tmp_path, ROWS))
            )
        )

    assert compute_scores(LABELS) == compute_scores(
        [(i, toxic ^ is_held_out(i)) for i, toxic in LABELS]
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in rows
    )


def test_detects_uppercase_toxic_word_at_end_of_long_text(spark, model):
    text = prose(7, 70_000, "de")
    rows = [(1, text), (2, f"{text} «{TOXIC_WORD.upper()}»!!")]
    scored_df = score_toxicity(make_documents_df(spark, rows), model).orderBy("doc_id")
    assert collect_tuples(scored_df.select("predicted", "language")) == [
        (0, "de"),
        (1, "de"),
    ]


def test_thresholds_are_calibrated_per_language():
    labels = np.tile([0, 1], 200)
    logits = 6.0 * labels - 3 + np.repeat([2.0, -2.0], 200)
    thresholds = calibrate_thresholds(logits, labels, ["en"] * 200 + ["de"] * 200)
    assert [thresholds[language] for language in ("en", "de", "fr")] == pytest.approx(
        [2, -2, 0], abs=0.2
    )


@pytest.mark.parametrize("length", [1, 2, 7, 8, 9, 10, 30])
def test_logits_match_naive_forward_pass_across_blocks(monkeypatch, length):
    monkeypatch.setattr(convnet, "_BLOCK_WORDS", 8)
    rng = np.random.default_rng(length)
    architecture = convnet.Architecture(50, 4, (1, 2, 3), 2)
    net = convnet.ConvNet.untrained(architecture, rng)
    for param in (net.embeddings, net.filter_bias, net.weights, net.bias):
        param[:] = rng.normal(size=param.shape)
    embedding_ids = rng.integers(50, size=(length, 2))
    vectors = np.vstack([net.embeddings[embedding_ids].sum(axis=1), np.zeros((2, 4))])

    logit = net.bias[0] + net.bias[1] * np.log1p(length / 300)
    for filter_index, width in enumerate(np.repeat(architecture.widths, 2)):
        kernel, bias = (
            net.filters[filter_index, : 4 * width],
            net.filter_bias[filter_index],
        )
        activations = (
            kernel @ vectors[start : start + width].ravel() + bias
            for start in range(length)
        )
        top_k = zip(
            net.weights[filter_index], sorted(activations, reverse=True), strict=False
        )
        logit += sum(weight * max(activation, 0) for weight, activation in top_k)
    assert net.logits(embedding_ids, [np.arange(length)])[0] == pytest.approx(
        logit, abs=1e-4
    )


def test_training_skips_text_exceeding_max_bytes(spark):
    def fit_network(rows: list[tuple]):
        labels_df = make_labels_df(spark, [*LABELS, (-1, 1)])
        return fit_toxicity(
            make_documents_df(spark, rows), labels_df, max_bytes=50_000, epochs=1
        ).network

    with_long_text = fit_network([*ROWS[:40], (-1, prose(1, 10_000))])
    baseline = fit_network(ROWS[:40])
    assert np.array_equal(with_long_text.embeddings, baseline.embeddings)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = convnet.ConvNet.untrained(convnet.Architecture(50, 4, (1, 3), 2), rng)
    net.embeddings[:] = rng.normal(size=net.embeddings.shape)
    embedding_ids = rng.integers(50, size=(9, 2))
    row_indices, (row_grads, *dense_grads) = net.gradients(embedding_ids, 1)
    embedding_grad = np.zeros_like(net.embeddings)
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_loss() -> float:
        return np.logaddexp(
            0, -net.logits(embedding_ids, [np.arange(len(embedding_ids))])[0]
        )

    params = (net.embeddings, net.filters, net.filter_bias, net.weights, net.bias)
    for param, gradient in zip(params, [embedding_grad, *dense_grads], strict=True):
        initial_loss = compute_loss()
        step = 1e-3 * np.sign(gradient)
        param += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=0.05
        )
        param -= step


def test_empty_training_set_warns_and_still_scores(spark):
    with pytest.warns(UserWarning, match="both labels"):
        model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert (
        score_toxicity(make_documents_df(spark, [(1, "text")]), model).first().predicted
        == 0
    )
    assert not score_toxicity(make_documents_df(spark, []), model).collect()

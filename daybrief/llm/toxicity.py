"""Document-level toxicity scoring with a convolutional network, calibrated per language.

The network is trained on a bounded sample of labelled texts and then broadcast to the executors.
A score depends only on the text, since the language is detected from its stop words. The language's
threshold is subtracted from the logit so that the decision boundary is always a score of 0.5.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from daybrief.llm import convnet
from daybrief.llm.columns import valid_utf8_text
from daybrief.llm.hashed_words import UNKNOWN_LANGUAGE, HashedWords
from daybrief.llm.languages import STOP_WORDS
from daybrief.llm.workers import make_arrow_udf

_TEXT_BATCH_SIZE = 500
_CALIBRATION_FOLDS = 8
# L2 penalty that shrinks a language's threshold towards the global one, in log loss per squared logit.
_SHRINKAGE = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the per-language logit thresholds at which a text counts as toxic."""

    network: convnet.ConvNet
    thresholds: Mapping[str, float]

    def score(self, texts: pa.Array) -> pa.Array:
        words = HashedWords.of(texts)
        logits = self.network.logits(
            words.rows(len(self.network.embeddings)), list(words)
        )
        languages = words.languages()
        scores = convnet.sigmoid(
            logits - [self.thresholds[language] for language in languages]
        )
        columns = [pa.array(scores), pa.array(languages, pa.string())]
        return pa.StructArray.from_arrays(columns, ["score", "language"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_bytes: int = 48 << 20,
    epochs: int = 3,
    architecture: convnet.Architecture | None = None,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic``) and the matching texts in ``docs``.

    Texts are sampled by hash, up to ``max_examples`` distinct texts and ``max_bytes``. A text that
    exceeds the remaining byte budget is skipped, never truncated. One eighth is held out to calibrate
    the thresholds. Null ids and labels are ignored, and a text with conflicting labels is toxic. If
    only one class is present, a warning is issued and all scores are biased towards that class.
    """
    architecture = architecture or convnet.Architecture()
    embedding_ids, texts, languages, toxic = _featurize_examples(
        _sample_training_data(docs, labels, max_examples, max_bytes),
        architecture.buckets,
    )
    pa.default_memory_pool().release_unused()
    if len(set(toxic)) < 2:
        warnings.warn(
            "toxicity cannot be learned without examples of both labels", stacklevel=2
        )

    num_holdout = len(texts) // _CALIBRATION_FOLDS
    network = convnet.train(
        embedding_ids, texts[num_holdout:], toxic[num_holdout:], architecture, epochs
    )
    logits = network.logits(embedding_ids, texts[:num_holdout])
    return ToxicityModel(
        network,
        calibrate_thresholds(logits, toxic[:num_holdout], languages[:num_holdout]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``language`` and ``predicted`` for each input row.

    Null text is scored as empty, long text is scored in full, and a score of exactly 0.5 is toxic.
    Duplicate rows get the same score, other columns are ignored, and empty input gives empty output.
    The broadcast size is bounded by the architecture: 32 MB by default.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        spark,
        lambda texts: broadcast_model.value.score(texts),
        "struct<score: double, language: string>",
    )
    scored = docs.select("doc_id", score_udf(_text_bytes()).alias("result")).select(
        "doc_id", "result.*"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def calibrate_thresholds(
    logits: np.ndarray, toxic: np.ndarray, languages: Sequence[str]
) -> dict[str, float]:
    """Return the threshold that minimizes log loss per language, shrunk towards the global one."""
    signs, languages = 2 * toxic - 1, np.array(languages, str)

    def fit_threshold(mask: np.ndarray, prior: float) -> float:
        shifts = np.linspace(-10, 10, 401)
        margins = signs[mask] * (logits[mask] - prior - shifts[:, None])
        loss = np.logaddexp(0, -margins).sum(axis=1) + _SHRINKAGE * shifts**2
        return prior + float(shifts[loss.argmin()])

    global_threshold = fit_threshold(np.ones(len(logits), bool), 0.0)
    all_languages = (*STOP_WORDS, UNKNOWN_LANGUAGE)
    return {
        language: fit_threshold(languages == language, global_threshold)
        for language in all_languages
    }


def _text_bytes() -> Column:
    return valid_utf8_text().cast("binary")


def _featurize_examples(
    sample: pa.Table, num_buckets: int
) -> tuple[np.ndarray, list[np.ndarray], list[str], np.ndarray]:
    """Return the embedding indices of all words, and each text's word ids, language and label.

    Examples are ordered by ``draw``. Tokenizing a text takes many times its size in memory, so the
    sample is processed in small batches.
    """
    order = np.argsort(sample["draw"].to_numpy())
    embedding_ids, texts, languages, vocab_offset = [], [], [], 0
    for batch_indices in np.array_split(order, len(order) // _TEXT_BATCH_SIZE + 1):
        batch_texts = (sample["text"][index].as_py() for index in batch_indices)
        words = HashedWords.of(pa.array(batch_texts, pa.binary()))
        embedding_ids.append(words.rows(num_buckets))
        texts += (text + vocab_offset for text in words)
        languages += words.languages()
        vocab_offset += len(words.vocabulary)
    return (
        np.concatenate(embedding_ids),
        texts,
        languages,
        sample["toxic"].to_numpy()[order].astype(int),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample on hashes and sizes first, so only the selected texts are shuffled and collected."""
    texts = docs.select("doc_id", _text_bytes().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    candidates = (
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(doc_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy("draw")
        .take(max_examples)
    )
    selected = {}
    for text_hash, size, toxic in candidates:
        if size <= max_bytes:
            selected[text_hash], max_bytes = toxic, max_bytes - size
    columns = {
        "draw": pa.array(selected, pa.int64()),
        "toxic": pa.array(selected.values(), pa.bool_()),
    }
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(pa.table(columns))), "draw"
    )
    return sample.select("draw", "text", "toxic").distinct().toArrow()

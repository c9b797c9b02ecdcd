"""A text classifier that estimates a probability for each of a small set of domains."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.batches import list_array_to_matrix, map_texts, matrix_to_list_array
from reelpulse.llm.fitting import minimise_lbfgs
from reelpulse.llm.rows import sample_labelled_docs
from reelpulse.llm.words import TokenizedTexts

MAX_TRAINING_ROWS = 5_000
WORD_BUCKETS = 1024
WORD_LENGTH_BUCKETS = 16
# Fallback domain for a classifier trained without any labels.
UNLABELLED = "unlabelled"

_L2_PENALTY = 0.02


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed word, word length and byte frequencies, plus text length."""

    domains: list[str]
    weights: list[list[float]]

    def classify(self, text: Column | str) -> Column:
        """Return the full text's ``posterior``, in ``domains`` order, and its whitespace-delimited ``n_tokens``."""
        weights = np.array(self.weights)

        def predict_batch(texts: list[bytes]) -> pa.Array:
            words = TokenizedTexts(texts)
            columns = [
                matrix_to_list_array(
                    np.exp(_log_softmax(_extract_features(texts, words) @ weights))
                ),
                pa.array(words.counts),
            ]
            return pa.StructArray.from_arrays(columns, ["posterior", "n_tokens"])

        return map_texts(text, predict_batch, "posterior array<double>, n_tokens long")


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DomainClassifier:
    """Fit a classifier to a sample of at most ``max_rows`` documents that have a ``domain`` in ``labels``."""
    sample = sample_labelled_docs(
        docs,
        labels.select("doc_id", F.col("domain").cast("string").alias("label")),
        max_rows,
    )
    features_col = map_texts(
        "text",
        lambda texts: matrix_to_list_array(
            _extract_features(texts, TokenizedTexts(texts))
        ),
        "array<float>",
    )
    examples = (
        sample.select("doc_id", "label", features_col.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not examples.num_rows:
        return DomainClassifier(
            [UNLABELLED], [[0.0]] * _extract_features([], TokenizedTexts([])).shape[1]
        )

    domains, label_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    features = list_array_to_matrix(examples["features"])
    targets = np.eye(len(domains), dtype=np.float32)[label_ids]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(
            features @ params.reshape(-1, len(domains)).astype(np.float32)
        )
        loss = _L2_PENALTY * params @ params - (targets * log_probs).sum(
            dtype=np.float64
        )
        return (
            loss,
            (features.T @ (np.exp(log_probs) - targets)).ravel()
            + 2 * _L2_PENALTY * params,
        )

    weights = minimise_lbfgs(objective, np.zeros(features.shape[1] * len(domains)), 80)
    return DomainClassifier(
        domains.tolist(), weights.reshape(-1, len(domains)).tolist()
    )


def _extract_features(texts: list[bytes], words: TokenizedTexts) -> np.ndarray:
    def build_histograms(buckets: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(
            words.owners() * size + buckets, minlength=len(texts) * size
        ).reshape(-1, size)

    histograms = [
        build_histograms(
            (words.hashes() & (WORD_BUCKETS - 1)).astype(np.int64), WORD_BUCKETS
        ),
        build_histograms(
            np.minimum(words.ends - words.starts, WORD_LENGTH_BUCKETS) - 1,
            WORD_LENGTH_BUCKETS,
        ),
        np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        ).reshape(-1, 256),
    ]
    sqrt_frequencies = [
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        for counts in histograms
    ]
    return np.column_stack(
        [*sqrt_frequencies, np.log1p(words.counts) / 5, np.ones(len(texts))]
    ).astype(np.float32)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

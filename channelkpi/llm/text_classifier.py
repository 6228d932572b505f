"""Logistic regression on surface features to classify text quality in any space-delimited language."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.batches import map_texts
from channelkpi.llm.fluency import RATIO_COLUMNS, FluencyModel

# Each character class yields one feature: its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>\"'",
    "separators": "|/\\_-\t",
    "symbols": "#$%&*+=@^`~",
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    np.float64,
)
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "top_word_repeats",
    "compressed_size",
)

# A chunk's n-grams use about 30 times its size in memory.
_CHUNK_BYTES = 1 << 19

_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50
# Standardised features are clipped to this bound so that a single outlier cannot dominate the score.
_MAX_Z_SCORE = 6.0
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model whose weights are the intercept, then one per standardised `FEATURES` column."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def log_odds(self) -> Column:
        """Return the log-odds that a row is high quality, computed from its feature columns."""
        logit = F.lit(float(self.weights[0]))
        bound = F.lit(_MAX_Z_SCORE)
        terms = zip(FEATURES, self.means, self.spreads, self.weights[1:], strict=True)
        for name, mean, stddev, weight in terms:
            z_score = (F.col(name).cast("double") - float(mean)) / float(stddev)
            logit += F.greatest(F.least(z_score, bound), -bound) * float(weight)
        return logit


def with_features(docs: DataFrame, fluency_model: FluencyModel) -> DataFrame:
    """Replace ``text`` with `FEATURES` and `RATIO_COLUMNS` of the full text (0 if it has no words)."""

    def featurize_batch(texts: pa.Array) -> list[np.ndarray]:
        compressor = zstandard.ZstdCompressor(level=1)
        rows = [
            _extract_features(text, compressor)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [
            *np.array(rows, np.float32).T,
            *np.array(fluency_model.ratios(texts), np.float32),
        ]

    schema = ", ".join(f"{name} float" for name in (*FEATURES, *RATIO_COLUMNS))
    return map_texts(docs, featurize_batch, schema, _CHUNK_BYTES)


def fit_classifier(examples: DataFrame, max_examples: int) -> TextClassifier:
    """Fit on at most ``max_examples`` rows of `FEATURES`, ``doc_id`` and a ``label`` from 0 to 1.

    Rows are sampled by a hash of the id. The L2 penalty guarantees a solution: with no examples
    every prediction is 0.5, and with a single class all predictions are biased towards it.
    """
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(examples.count(), 1)))
    sample = examples.filter(hash_bucket < max_examples).orderBy(
        hash_bucket, "doc_id", *FEATURES
    )
    table = sample.limit(max_examples).select("label", *FEATURES).toArrow()
    labels, *feature_columns = [
        column.to_numpy().astype(np.float64) for column in table.columns
    ]
    features = np.column_stack(feature_columns)

    n_samples = max(len(labels), 1)
    means = features.sum(axis=0) / n_samples
    stddevs = np.maximum(
        np.sqrt(((features - means) ** 2).sum(axis=0) / n_samples), _MIN_STDDEV
    )
    z_scores = np.clip((features - means) / stddevs, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    design_matrix = np.column_stack([np.ones(len(labels)), z_scores])
    return TextClassifier(
        means, stddevs, _fit_logistic_regression(design_matrix, labels)
    )


def _extract_features(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    word_counts = Counter(text.split())
    n_words = word_counts.total()
    if not n_words:
        return [0.0] * len(FEATURES)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_CHARACTER_CLASS_MASKS @ byte_counts / len(text)),
        math.log1p(n_words),
        math.log(len(text) / n_words),
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        min(len(compressor.compress(text)) / len(text), 1.0),
    ]


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised log loss using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) + _L2_PENALTY * weights
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights

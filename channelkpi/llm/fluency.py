"""Character n-gram model, fitted on reference texts, that detects gibberish and shuffled words.

Two log-likelihood ratios are summed over each text. ``spelling`` compares each letter's probability
given the previous two characters with a uniform baseline. ``word_order`` compares the probability
of a word's first byte given the previous word's last byte with a shuffled-order baseline. Both are
0 where the training data provides no evidence, such as for spelling in a non-Latin script.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.batches import (
    CHUNK_BYTES,
    flatten_to_bytes,
    iter_text_chunks,
    with_valid_text,
)
from channelkpi.llm.rows import WHITESPACE

RATIO_COLUMNS = ("spelling", "word_order")

# Map each byte to a symbol: 1 to 26 for letters (case-insensitive) and 0 for everything else.
_ALPHABET_SIZE = len(string.ascii_lowercase)
_BYTE_TO_SYMBOL = np.zeros(256, np.uint16)
_BYTE_TO_SYMBOL[list(string.ascii_letters.encode())] = (
    1 + np.arange(2 * _ALPHABET_SIZE) % _ALPHABET_SIZE
)
_IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))

_NUM_TRIGRAMS = (_ALPHABET_SIZE + 1) ** 3
_NUM_BOUNDARY_BIGRAMS = 256 * 256

# Pseudo-count given to the lower-order distribution when smoothing a higher-order one.
_SMOOTHING = 20.0

# Floor on each n-gram's log ratio, so that a single name or key cannot get a text rejected.
_MIN_LOG_RATIO = -3.0

# The prior log-odds that a text is fluent, and the weight of each ratio.
# Spelling is down-weighted because the letters of a word are strongly correlated.
_PRIOR_LOG_ODDS = 7.0
_WEIGHTS = {"spelling": 0.25, "word_order": 1.0}


@dataclass(frozen=True)
class FluencyModel:
    """Log-likelihood ratios for letter trigrams and for word-boundary bigrams (``joints``)."""

    trigrams: np.ndarray
    joints: np.ndarray

    def ratios(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of per-text log-likelihood ratios for each of `RATIO_COLUMNS`."""
        pairs = zip((self.trigrams, self.joints), _extract_ngrams(texts), strict=True)
        return [
            np.diff(np.append(0, table[ngrams].cumsum())[offsets])
            for table, (ngrams, offsets) in pairs
        ]


def fluency_log_odds() -> Column:
    """Return the log-odds, from `RATIO_COLUMNS`, that a text is neither gibberish nor shuffled."""
    return _PRIOR_LOG_ODDS + F.least(
        *[F.col(name) * _WEIGHTS[name] for name in RATIO_COLUMNS]
    )


def fit_fluency_model(reference_df: DataFrame) -> FluencyModel:
    """Fit a model on the n-grams of each full ``text``. Tasks emit only bounded count tables."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_TRIGRAMS + _NUM_BOUNDARY_BIGRAMS, np.int64)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            (trigrams, _), (boundary_bigrams, _) = _extract_ngrams(chunk["text"])
            counts[:_NUM_TRIGRAMS] += np.bincount(trigrams, minlength=_NUM_TRIGRAMS)
            counts[_NUM_TRIGRAMS:] += np.bincount(
                boundary_bigrams, minlength=_NUM_BOUNDARY_BIGRAMS
            )
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = with_valid_text(reference_df.select("text")).mapInArrow(
        count_ngrams, "gram bigint, seen bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(_NUM_TRIGRAMS + _NUM_BOUNDARY_BIGRAMS)
    counts[totals["gram"].to_numpy()] = totals["seen"].to_numpy()
    return _counts_to_log_ratios(counts[:_NUM_TRIGRAMS], counts[_NUM_TRIGRAMS:])


def _counts_to_log_ratios(
    trigram_counts: np.ndarray, boundary_counts: np.ndarray
) -> FluencyModel:
    """Convert counts to log ratios, interpolating each n-gram order with the next lower one."""
    letter_counts = trigram_counts.reshape((_ALPHABET_SIZE + 1,) * 3)[..., 1:]
    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for counts in (
        letter_counts.sum(axis=(0, 1)),
        letter_counts.sum(axis=0),
        letter_counts,
    ):
        probs = _smooth_counts(counts, probs)
    spelling = np.insert(
        _bias_corrected_log(probs * _ALPHABET_SIZE, letter_counts), 0, 0, axis=2
    )

    boundary_counts = boundary_counts.reshape(256, 256)
    start_probs = _smooth_counts(boundary_counts.sum(axis=0), np.full(256, 1 / 256))
    word_order = _bias_corrected_log(
        _smooth_counts(boundary_counts, start_probs) / start_probs, boundary_counts
    )
    return FluencyModel(spelling.ravel(), word_order.ravel())


def _bias_corrected_log(ratios: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return clipped log ratios, corrected for the small-sample bias against unseen text."""
    bias_correction = np.count_nonzero(counts) / max(counts.sum(), 1)
    return np.maximum(np.log(ratios), _MIN_LOG_RATIO) + bias_correction


def _smooth_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return (counts + _SMOOTHING * prior) / (
        counts.sum(axis=-1, keepdims=True) + _SMOOTHING
    )


def _extract_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return flat arrays of trigrams and word-boundary bigrams, each with per-text offsets."""
    data, offsets = flatten_to_bytes(texts)
    data = np.insert(data, np.repeat(offsets, 2), ord(" "))
    offsets = offsets + 2 * np.arange(len(offsets))
    symbols = _BYTE_TO_SYMBOL[data]
    trigrams = (symbols[:-2] * (_ALPHABET_SIZE + 1) + symbols[1:-1]) * (
        _ALPHABET_SIZE + 1
    ) + symbols[2:]

    word_starts, word_ends = (
        (np.flatnonzero(np.diff(_IS_WHITESPACE[data])) + 1).reshape(-1, 2).T
    )
    has_previous_word = np.ones(len(word_starts) + 1, bool)
    has_previous_word[np.searchsorted(word_starts, offsets)] = False
    word_idx = np.flatnonzero(has_previous_word)
    boundary_bigrams = (
        data[word_ends[word_idx - 1] - 1].astype(np.uint16) << 8
        | data[word_starts[word_idx]]
    )
    return [
        (trigrams, offsets),
        (boundary_bigrams, np.searchsorted(word_starts[word_idx], offsets)),
    ]

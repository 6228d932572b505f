"""Word shingles of texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from channelkpi.llm.batches import lengths_to_offsets

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_MAX_MATRIX_CELLS = 1 << 22


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to pseudorandom unsigned 64-bit values."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all of them. A text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts reach the full width.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    hashes = mix_hash64(hashes)
    starts = lengths_to_offsets(word_counts + width)[:-1]
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_unique(hashes[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def build_inverted_index(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, how many ``sets`` contain each, and the indices of those sets."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    return *np.unique_counts(shingles[order]), set_indices


def compute_overlap_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of ``sets``."""
    _, counts, set_indices = build_inverted_index(sets)
    set_indices = set_indices[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)

    overlap = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(min(_MAX_MATRIX_CELLS // len(sets), len(counts)), 1)
    for start, stop in pairwise(
        [*lengths_to_offsets(counts)[:-1:chunk_size], len(columns)]
    ):
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[set_indices[start:stop], columns[start:stop] % chunk_size] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, [len(shingle_set) for shingle_set in sets])
    return overlap


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts, and each text's word count."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = dict_encoded.indices.to_numpy()
    is_word = pc.binary_length(dict_encoded.dictionary).to_numpy()[codes] > 0
    return hashes[codes[is_word]], np.diff(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]

"""Vectorised byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array. Each round finds every word's best-ranked
pair with a segmented minimum, merges the leftmost such pair in all words at once, and compacts the
array. A word is removed from the array when it has no mergeable pair left.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from channelkpi.llm.batches import to_binary_array, flatten_to_bytes, lengths_to_offsets
from channelkpi.llm.tokens import TOKEN_ID_DTYPE

TokenIds = tuple[int, ...]

_NO_PAIR = np.iinfo(np.int32).max
_POSITION_BITS = 32

# Initial number of tokens to re-merge on each side of a chunk boundary.
_BOUNDARY_WINDOW = 4


class BpeMerger:
    """Merges adjacent tokens that form a vocabulary entry, highest score first, then leftmost.

    A word needs one round per merge, so words of more than ``chunk_size`` symbols are merged in
    chunks of that length, which are then joined. This gives the same result in linear time.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], chunk_size: int = 64
    ) -> None:
        """Build the merge table from a text-to-id map of mergeable tokens and every id's score."""
        self._stretch = chunk_size
        self._ids = ids
        self._texts = {token_id: text for text, token_id in ids.items()}
        self._separator = len(scores)
        merge_rules = [
            (ids[text[:split]], ids[text[split:]], token_id)
            for text, token_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        ]
        left, right, self._merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(self._pair_keys(left, right))
        ranks = np.unique(-np.asarray(scores), return_inverse=True)[1]
        # A failed pair lookup returns index -1, which selects the trailing _NO_PAIR sentinel.
        self._priorities = np.append(ranks[self._merged], _NO_PAIR) << _POSITION_BITS

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each word's token ids as raw bytes. ``offsets`` must delimit non-empty words."""
        chunk_counts = -(-np.diff(offsets) // self._stretch)
        word_offsets = lengths_to_offsets(chunk_counts)
        chunk_indices = np.arange(word_offsets[-1]) - np.repeat(
            word_offsets[:-1], chunk_counts
        )
        chunk_starts = (
            np.repeat(offsets[:-1], chunk_counts) + self._stretch * chunk_indices
        )
        chunks = self._rounds(symbols, np.append(chunk_starts, len(symbols)))

        long_words = np.flatnonzero(chunk_counts > 1)
        chunked_words = [
            _as_tuples(chunks[word_offsets[word] : word_offsets[word + 1]])
            for word in long_words
        ]
        boundary_cache = self._merged_again(
            left[-_BOUNDARY_WINDOW:] + right[:_BOUNDARY_WINDOW]
            for word in chunked_words
            for left, right in pairwise(word)
        )
        joined_words = [
            np.array(self._stitched(word, boundary_cache), TOKEN_ID_DTYPE).tobytes()
            for word in chunked_words
        ]
        word_offsets[long_words] = len(chunks) + np.arange(len(long_words))
        return pa.concat_arrays([chunks, pa.array(joined_words, pa.binary())]).take(
            word_offsets[:-1]
        )

    def _rounds(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Merge until no pair remains. Each word is followed by a separator, which never merges."""
        symbols = np.insert(symbols, offsets[1:], self._separator)
        lengths = np.diff(offsets) + 1
        word_indices = np.arange(len(offsets) - 1)
        starts = lengths_to_offsets(lengths)[:-1]
        pair_indices = self._find(symbols, np.roll(symbols, -1))
        results = [pa.array([], pa.binary())]
        finished_indices = [word_indices[:0]]
        while len(word_indices):
            best_priorities = np.minimum.reduceat(
                self._priorities[pair_indices] | np.arange(len(pair_indices)), starts
            )
            ranks, positions = np.divmod(best_priorities, 1 << _POSITION_BITS)
            can_merge = ranks != _NO_PAIR
            keep_mask = np.repeat(can_merge, lengths)

            finished_symbols = symbols[~keep_mask]
            finished_lengths = lengths[~can_merge] - 1
            results.append(
                to_binary_array(
                    finished_symbols[finished_symbols != self._separator],
                    lengths_to_offsets(finished_lengths),
                )
            )
            finished_indices.append(word_indices[~can_merge])

            positions = positions[can_merge]
            symbols[positions] = self._merged[pair_indices[positions]]
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            pair_indices = pair_indices[keep_mask]
            positions -= starts[can_merge]
            word_indices = word_indices[can_merge]
            lengths = lengths[can_merge] - 1
            starts = lengths_to_offsets(lengths)[:-1]

            # Only the pairs on either side of a new symbol have changed.
            changed = np.concatenate([starts + positions - 1, starts + positions])
            pair_indices[changed] = self._find(symbols[changed], symbols[changed + 1])
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(finished_indices))
        )

    def _stitched(
        self, chunks: list[TokenIds], boundary_cache: dict[TokenIds, TokenIds]
    ) -> list[int]:
        """Join the merged chunks of one word, memoising re-merged windows in ``boundary_cache``.

        A token sequence is a valid BPE result if and only if every adjacent pair is. The window
        around each boundary is therefore re-merged, doubling until its outermost tokens are stable.
        """
        word = list(chunks[0])
        for next_chunk in chunks[1:]:
            radius = _BOUNDARY_WINDOW
            while True:
                window = (*word[-radius:], *next_chunk[:radius])
                if window not in boundary_cache:
                    boundary_cache |= self._merged_again([window])
                remerged = boundary_cache[window]
                is_left_stable = radius >= len(word) or remerged[0] == window[0]
                is_right_stable = (
                    radius >= len(next_chunk) or remerged[-1] == window[-1]
                )
                if is_left_stable and is_right_stable:
                    break
                radius *= 2
            word[-radius:] = remerged + next_chunk[radius:]
        return word

    def _merged_again(self, windows: Iterable[TokenIds]) -> dict[TokenIds, TokenIds]:
        """Split each window of tokens into characters and re-merge it as a single word."""
        windows = list(set(windows))
        words = [
            list(chain.from_iterable(map(self._spelled, window))) for window in windows
        ]
        symbols = np.fromiter(chain.from_iterable(words), TOKEN_ID_DTYPE)
        merged = self._rounds(
            symbols, lengths_to_offsets([len(word) for word in words])
        )
        return dict(zip(windows, _as_tuples(merged), strict=True))

    def _spelled(self, token_id: int) -> Iterable[int]:
        """Return a token's character ids. Unmergeable tokens, such as bytes, are not split."""
        return (
            map(self._ids.get, self._texts[token_id])
            if token_id in self._texts
            else (token_id,)
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(self._pair_keys(left, right))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._separator + 1) + right


def _as_tuples(rows: pa.Array) -> list[TokenIds]:
    data, byte_offsets = flatten_to_bytes(rows)
    ids = data.view(TOKEN_ID_DTYPE).tolist()
    token_offsets = (byte_offsets // TOKEN_ID_DTYPE.itemsize).tolist()
    return [tuple(ids[start:end]) for start, end in pairwise(token_offsets)]

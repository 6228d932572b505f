"""Encode full texts into token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from channelkpi.llm.batches import to_binary_array, flatten_to_bytes, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The type of the ids packed into a binary ``token_ids`` column.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger chunks amortise the cost of scanning the fragment cache.
ENCODER_CHUNK_BYTES = 1 << 23

_FRAGMENTS_PER_CALL = 1 << 14
_FRAGMENTS_PER_TEXT = 128


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# UTF-8 lead bytes of all whitespace characters. Some other characters share these bytes.
_MAYBE_WHITESPACE_MASK = _build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_ALPHANUMERIC_MASK = _build_byte_mask((string.ascii_letters + string.digits).encode())
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation.encode())


class Encoder:
    """A faster encoder that exactly matches the library's output without special tokens.

    Byte-level BPE never merges across word boundaries, so texts are split there into fragments. The
    library encodes each distinct fragment once, and the ids are reassembled with array operations.
    Each task caches about ``max_fragments`` fragments. Other tokenizer types fall back to encoding
    whole texts.
    """

    def __init__(self, path: str | None = None, max_fragments: int = 1_000_000) -> None:
        """Load the vocabulary at ``path``, by default `DEFAULT_VOCABULARY` in ``TOKENIZER_DIR``."""
        vocabulary_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = vocabulary_path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._splits_at_words = _splits_at_words(config)
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._max_fragments = max_fragments
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all ``texts``, and their start offsets plus the end offset.

        If given, ``eos_id`` is appended to every text, including empty ones.
        """
        encode_fn = (
            self._encode_fragments if self._splits_at_words else self._encode_whole
        )
        ids, offsets = encode_fn(texts)
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        for row in np.flatnonzero(self._holds_added_token(texts)):
            is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        # Frequent fragments appear early, so evict the most recently added cache entries.
        cached = self._known[: self._max_fragments]
        dict_encoded = pa.concat_arrays(
            [cached, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._known = dict_encoded.dictionary
        batch_starts = range(len(cached), len(self._known), _FRAGMENTS_PER_CALL)
        new_ids = [
            self._learn(self._known.slice(start, _FRAGMENTS_PER_CALL))
            for start in batch_starts
        ]
        self._known_ids = pa.concat_arrays([self._known_ids[: len(cached)], *new_ids])

        id_bytes, fragment_offsets = flatten_to_bytes(
            self._known_ids.take(dict_encoded.indices[len(cached) :])
        )
        offsets = (
            fragment_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return id_bytes.view(TOKEN_ID_DTYPE), offsets

    def _learn(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's ids. Adjacent fragments that cannot merge are encoded as one text."""
        data, offsets = flatten_to_bytes(fragments)
        lengths = np.diff(offsets)
        first_two_bytes = np.append(data, np.uint8(0))[
            offsets[:-1] + np.arange(2)[:, None]
        ]
        is_word_start = (
            (lengths > 1)
            & (first_two_bytes[0] == ord(" "))
            & ~_MAYBE_WHITESPACE_MASK[first_two_bytes[1]]
        )
        has_added_token = self._holds_added_token(fragments)
        is_text_start = ~is_word_start | has_added_token | np.roll(has_added_token, 1)
        is_text_start[::_FRAGMENTS_PER_TEXT] = True

        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[np.append(is_text_start, True)])
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added_tokens:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        return has_added_token


def _splits_at_words(config: dict) -> bool:
    """Return whether a tokenizer is a plain byte-level BPE, whose tokens concatenate to the text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and all(
            token["content"].isascii() and not token["lstrip"] and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 offsets where the byte-level pre-tokenizer splits in any context.

    These are: before a space that starts a word, between a letter or digit and punctuation, and
    after a single newline between punctuation and a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_non_space = ~_MAYBE_WHITESPACE_MASK[data]
    is_punctuation = _PUNCTUATION_MASK[data]
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= _ALPHANUMERIC_MASK[data[:-1]] & is_punctuation[1:]
    is_boundary[2:-1] |= (
        is_punctuation[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    return is_boundary

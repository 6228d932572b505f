"""SentencePiece encoding and decoding of full texts, matching the reference library's output.

A merge never joins two bytes that are not adjacent in some piece, so texts can be split at those
boundaries into words that are encoded independently. Each task encodes the distinct words of a few
megabytes of text as one batch, using `merge_rounds`. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from channelkpi.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    iter_bounded_ranges,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
)
from channelkpi.llm.merge_rounds import BpeMerger
from channelkpi.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    SentencePieceModel,
)
from channelkpi.llm.tokens import TOKEN_ID_DTYPE

_IS_CONTINUATION_BYTE = np.arange(256) >> 6 == 0b10
_INVALID_UTF8_BYTE = 0xFF
_ESCAPED_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame, model: SentencePieceModel, add_bos_eos: bool = True
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, as little-endian unsigned 32-bit integers.

    ``add_bos_eos`` wraps the ids in the BOS and EOS ids; a null or empty text yields only those.
    Texts are never truncated, and invalid UTF-8 bytes are treated as U+FFFD. Among pairs with equal
    scores, the leftmost merges first. Every input row produces an output row, including duplicates,
    and empty input gives empty output. Other columns are not read.
    """
    encoder = SentencePieceEncoder(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_binary_array(*encoder.encode(texts, add_bos_eos))]

    return map_texts(docs.select("doc_id", "text"), encode_batch, "token_ids binary")


def decode_ids(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids`` with the decoded ``text``.

    Null ids decode to an empty text. An out-of-vocabulary id decodes to the unknown piece, and each
    byte piece that is not part of a valid character to U+FFFD. Trailing bytes after the last
    complete id are ignored. Every input row produces an output row, and other columns are not read.
    """
    decoder = SentencePieceDecoder(model)
    aligned_length = (
        f"length(token_ids) - length(token_ids) % {TOKEN_ID_DTYPE.itemsize}"
    )
    aligned_df = encoded_df.selectExpr(
        "doc_id", f"nvl(substr(token_ids, 1, {aligned_length}), X'') AS token_ids"
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_bounded_ranges(
                flatten_to_bytes(batch["token_ids"])[1], CHUNK_BYTES
            ):
                chunk = batch.slice(start, stop - start)
                data, offsets = flatten_to_bytes(chunk["token_ids"])
                texts = decoder.decode(
                    data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
                )
                yield chunk.append_column("text", texts)

    return aligned_df.mapInArrow(
        decode_partition,
        StructType([*aligned_df.schema, *StructType.fromDDL("text string")]),
    )


class SentencePieceEncoder:
    """Encodes a batch of texts into token ids."""

    def __init__(
        self, model: SentencePieceModel, merger: BpeMerger | None = None
    ) -> None:
        piece_ids = model.ids_of(NORMAL)
        self._marks = [model.begin_id, model.end_id]
        self._leading_space = model.leading_space
        self._merger = merger or BpeMerger(piece_ids, model.scores)
        char_pieces = sorted(
            (ord(text), piece_id)
            for text, piece_id in piece_ids.items()
            if len(text) == 1
        )
        self._code_points, self._character_ids = np.array(char_pieces, TOKEN_ID_DTYPE).T
        byte_ids = model.ids_of(BYTE)
        self._byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], TOKEN_ID_DTYPE
        )

        # Lookup table indexed by two adjacent bytes: True if there is a word boundary between them.
        self._splits = np.tile(~_IS_CONTINUATION_BYTE, (256, 1))
        piece_bytes = np.frombuffer(
            bytes([_INVALID_UTF8_BYTE]).join(map(str.encode, piece_ids)), np.uint8
        )
        self._splits[piece_bytes[:-1], piece_bytes[1:]] = False

    def encode(
        self, texts: pa.Array, add_bos_eos: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, and their start offsets plus the end offset."""
        data, text_offsets = self._normalized(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        word_token_ids = self._merger.merge(*self._symbols(words.dictionary))
        id_bytes, word_offsets = flatten_to_bytes(word_token_ids.take(words.indices))
        ids = id_bytes.view(TOKEN_ID_DTYPE)
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if not add_bos_eos:
            return ids, offsets
        ids_with_bos_eos = np.insert(
            ids, np.repeat(offsets, 2)[1:-1], np.tile(self._marks, len(texts))
        )
        return ids_with_bos_eos, offsets + 2 * np.arange(len(offsets))

    def _normalized(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace the space symbol with a space, and add any dummy prefix to non-empty texts."""
        data, offsets = flatten_to_bytes(pc.replace_substring(texts, SPACE_SYMBOL, " "))
        needs_prefix = (np.diff(offsets) > 0) & self._leading_space
        return np.insert(
            data, offsets[:-1][needs_prefix], ord(" ")
        ), offsets + lengths_to_offsets(needs_prefix)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to one id per character, with byte fallback for unknown characters."""
        data, offsets = flatten_to_bytes(words)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        vocab_index = np.searchsorted(self._code_points, code_points) % len(
            self._code_points
        )
        is_char_start = ~_IS_CONTINUATION_BYTE[data]
        char_index = np.cumsum(is_char_start) - 1
        in_vocab = (self._code_points[vocab_index] == code_points)[char_index]
        symbols = np.where(
            in_vocab, self._character_ids[vocab_index][char_index], self._byte_ids[data]
        )
        emits_symbol = is_char_start | ~in_vocab
        return symbols[emits_symbol], lengths_to_offsets(emits_symbol)[offsets]


class SentencePieceDecoder:
    """Decodes a batch of token id sequences into texts."""

    def __init__(self, model: SentencePieceModel) -> None:
        converters = {NORMAL: str.encode, BYTE: lambda text: bytes.fromhex(text[3:5])}
        fixed_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_text.encode()}
        pieces = list(zip(model.texts, model.kinds, strict=True))
        self._surfaces = pa.array(
            [
                (
                    fixed_surfaces[kind]
                    if kind in fixed_surfaces
                    else converters[kind](text)
                )
                for text, kind in pieces
            ]
        )
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._loses_space = model.leading_space & np.array(
            [kind == NORMAL and text.startswith(" ") for text, kind in pieces]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between each pair of consecutive ``offsets`` into a text."""
        ids = np.where(ids < len(self._surfaces), ids, self._unknown_id)
        data, piece_offsets = flatten_to_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]

        # A control piece produces no output, but a multi-byte character must not span it.
        after_control = piece_offsets[:-1][
            (np.diff(piece_offsets) == 0) & (piece_offsets[:-1] < len(data))
        ]
        data = data.copy()
        data[after_control[_IS_CONTINUATION_BYTE[data[after_control]]]] = (
            _INVALID_UTF8_BYTE
        )

        # Strip the dummy prefix (the leading space added by encoding) from the first non-empty piece.
        strip_prefix = np.diff(text_offsets) > 0
        first_nonempty = (
            np.searchsorted(piece_offsets, text_offsets[:-1][strip_prefix], "right") - 1
        )
        strip_prefix[strip_prefix] = self._loses_space[ids[first_nonempty]]
        data = np.delete(data, text_offsets[:-1][strip_prefix])
        texts = to_binary_array(data, text_offsets - lengths_to_offsets(strip_prefix))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE_PATTERN.sub("\ufffd", text) for text in escaped],
                pa.string(),
            )

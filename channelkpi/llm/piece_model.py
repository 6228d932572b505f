"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Protobuf enum values for the piece types and the byte-pair encoding (BPE) model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Fields to parse from each protobuf message, as (name, field number, default value).
_MODEL_PROTO_FIELDS = (
    ("trainer", 2, b""),
    ("normalizer", 3, b""),
    ("denormalizer", 5, b""),
)
_PIECE_PROTO_FIELDS = (("text", 1, b""), ("score", 2, bytes(4)), ("kind", 3, NORMAL))
_TRAINER_SPEC_FIELDS = (
    ("model_type", 3, 1),
    ("space_as_suffix", 24, False),
    ("byte_fallback", 35, False),
    ("unknown_text", 44, " \N{DOUBLE QUESTION MARK} ".encode()),
    ("begin", 46, b"<s>"),
    ("end", 47, b"</s>"),
)
_NORMALIZER_SPEC_FIELDS = (
    ("character_map", 2, b""),
    ("leading_space", 3, True),
    ("squeezes_spaces", 4, True),
    ("escapes_spaces", 5, True),
)
_PIECES_FIELD_NUMBER = 1

# The symbol SentencePiece uses to represent a space.
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class SentencePieceModel:
    """Piece texts, scores and types, indexed by token id. Texts use spaces for `SPACE_SYMBOL`."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    leading_space: bool
    unknown_text: str

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece text to token id for all pieces of the given type."""
        return {
            text: token_id
            for token_id, text in enumerate(self.texts)
            if self.kinds[token_id] == kind
        }


def read_sentencepiece_model(path: str | None = None) -> SentencePieceModel:
    """Load the model at ``path``, which defaults to `DEFAULT_MODEL` in ``TOKENIZER_DIR``.

    Only BPE models with byte fallback and no text normalization are supported, which covers most
    language models. Others raise ``ValueError``, as the token ids would not match SentencePiece's.
    """
    data = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    pieces = [
        _parse_message(value, _PIECE_PROTO_FIELDS)
        for field_number, value in _iter_proto_fields(data)
        if field_number == _PIECES_FIELD_NUMBER
    ]
    specs = _parse_message(data, _MODEL_PROTO_FIELDS)
    trainer = _parse_message(specs["trainer"], _TRAINER_SPEC_FIELDS)
    normalizer = _parse_message(specs["normalizer"], _NORMALIZER_SPEC_FIELDS)
    denormalizer = _parse_message(specs["denormalizer"], _NORMALIZER_SPEC_FIELDS)
    texts = [piece["text"].decode().replace(SPACE_SYMBOL, " ") for piece in pieces]
    kinds = [piece["kind"] for piece in pieces]
    normal_pieces = {
        text for text, kind in zip(texts, kinds, strict=True) if kind == NORMAL
    }
    special_tokens = trainer["begin"].decode(), trainer["end"].decode()
    error_conditions = {
        "is not a BPE": trainer["model_type"] != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer["byte_fallback"],
        "maps characters": normalizer["character_map"] or denormalizer["character_map"],
        "squeezes spaces": normalizer["squeezes_spaces"],
        "does not mark spaces": not normalizer["escapes_spaces"]
        or " " not in normal_pieces,
        "puts spaces last": trainer["space_as_suffix"],
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "spells pieces with unknown characters": set("".join(normal_pieces))
        - normal_pieces,
        "lacks a begin or end piece": set(special_tokens) - set(texts),
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise ValueError(f"Cannot use a model that {', '.join(errors)}")
    return SentencePieceModel(
        texts,
        [struct.unpack("<f", piece["score"])[0] for piece in pieces],
        kinds,
        *map(texts.index, special_tokens),
        bool(normalizer["leading_space"]),
        trainer["unknown_text"].decode(),
    )


def _parse_message(
    data: bytes, field_specs: tuple[tuple[str, int, object], ...]
) -> dict:
    values = dict(_iter_proto_fields(data))
    return {
        name: values.get(field_number, default)
        for name, field_number, default in field_specs
    }


def _iter_proto_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(data)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )

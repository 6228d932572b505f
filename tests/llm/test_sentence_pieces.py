"""Parity tests for BPE encoding and decoding against the sentencepiece library."""

import os
import random
import string
from hashlib import sha256
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from channelkpi.llm.batches import lengths_to_offsets
from channelkpi.llm.merge_rounds import BpeMerger
from channelkpi.llm.piece_model import (
    DEFAULT_MODEL,
    NORMAL,
    SPACE_SYMBOL,
    read_sentencepiece_model,
)
from channelkpi.llm.queries import piece_round_trips
from channelkpi.llm.sentence_pieces import (
    SentencePieceDecoder,
    SentencePieceEncoder,
    decode_ids,
    encode_texts,
)
from tests.llm.corpus import make_docs_df, make_edge_case_docs, count_by_columns

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x00aetn.=-1é世界🙂\u0301\ufffd\U0010ffff",
    SPACE_SYMBOL,
    "<s>",
    "<0x41>",
    "   ",
]
DETERMINISTIC_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return read_sentencepiece_model()


@pytest.fixture(scope="module")
def piece_encoder(model):
    return SentencePieceEncoder(model)


@pytest.fixture(scope="module")
def piece_decoder(model):
    return SentencePieceDecoder(model)


def encoded(encoder, texts, add_bos_eos=False):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), add_bos_eos)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def decode_rows(decoder, rows):
    ids = np.fromiter(chain.from_iterable(rows), "<u4")
    return decoder.decode(
        ids, lengths_to_offsets([len(row) for row in rows])
    ).to_pylist()


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    st.booleans(),
)
def test_encode_matches_sentencepiece(piece_encoder, library, texts, add_bos_eos):
    expected = [
        library.encode(text, add_bos=add_bos_eos, add_eos=add_bos_eos) for text in texts
    ]
    assert encoded(piece_encoder, texts, add_bos_eos) == expected


@DETERMINISTIC_SETTINGS
@given(st.data())
def test_decode_matches_sentencepiece(piece_decoder, library, data):
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        SPACE_SYMBOL,
        SPACE_SYMBOL * 2,
        f"{SPACE_SYMBOL}the",
    ]
    pieces += [
        f"<0x{byte:02X}>"
        for byte in f" é世{SPACE_SYMBOL}🙂".encode() + b"\xc0\xed\xa0\xff"
    ]
    id_strategy = st.sampled_from(
        [library.piece_to_id(piece) for piece in pieces]
    ) | st.integers(0, 31_999)
    rows = data.draw(st.lists(st.lists(id_strategy)))
    rows.append([library.piece_to_id(piece) for piece in ("<0xC3>", "<s>", "<0xA9>")])
    assert decode_rows(piece_decoder, rows) == [library.decode(row) for row in rows]


def test_long_unsegmented_texts_encode_exactly_in_linear_time(
    model, library, monkeypatch
):
    rng, size = random.Random(1), 60_000
    texts = [
        unit * (size // len(unit)) for unit in (" ", "a", "=", "-", "ab", "the", "世界")
    ]
    texts += ["x" + " " * size + "y", "".join(rng.choices(" " * 30 + "a", k=size))]
    texts += [
        "".join(rng.choices(letters, k=size))
        for letters in ("ACGT", string.ascii_lowercase)
    ]
    merger = BpeMerger(model.ids_of(NORMAL), model.scores)
    lookups = []
    original_find = merger._find
    monkeypatch.setattr(
        merger, "_find", lambda *pair: lookups.append(1) or original_find(*pair)
    )
    assert encoded(SentencePieceEncoder(model, merger), texts) == library.encode(texts)
    assert len(lookups) < size / 10


def test_encodes_unknown_characters_at_chunk_boundaries_of_long_words(
    piece_encoder, library
):
    rng = random.Random(2)
    cyrillic = [chr(code_point) for code_point in range(0x400, 0x480)]
    texts = [
        " " * indent + "\N{N-ARY CIRCLED PLUS OPERATOR}" for indent in range(55, 135)
    ]
    texts += [
        "".join(rng.choices([*"ронат" * 200, *cyrillic], k=500)) for _ in range(50)
    ]
    assert encoded(piece_encoder, texts) == library.encode(texts)


@pytest.mark.parametrize("seed", range(12))
def test_synthetic_vocabularies_with_tied_and_unordered_scores(
    model_file, tmp_path, seed
):
    rng = random.Random(seed)
    letters = f"ab{SPACE_SYMBOL}"
    proto = ModelProto.FromString(model_file.read_bytes())
    del proto.pieces[259:]
    multi_char_pieces = [
        "".join(text) for size in (2, 3, 4, 5) for text in product(letters, repeat=size)
    ]
    for text in [*letters, *(text for text in multi_char_pieces if rng.random() < 0.7)]:
        proto.pieces.add(piece=text, score=-rng.randrange(4 if seed % 2 else 1000))
    proto.normalizer_spec.add_dummy_prefix = seed % 3 > 0
    path = tmp_path / "made_up.model"
    path.write_bytes(proto.SerializeToString())

    model = read_sentencepiece_model(str(path))
    library = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices("aab ", k=rng.randrange(200))) for _ in range(40)]
    expected = library.encode(texts)
    for chunk_size in (3, 17, 1000):
        merger = BpeMerger(model.ids_of(NORMAL), model.scores, chunk_size)
        assert encoded(SentencePieceEncoder(model, merger), texts) == expected
    assert decode_rows(SentencePieceDecoder(model), expected) == texts


def test_rejects_unsupported_model(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="is not a BPE, squeezes spaces"):
        read_sentencepiece_model(str(tmp_path / "other.model"))


def test_piece_round_trips_digests_match_sentencepiece(
    spark, sample_dir, sample_docs, library
):
    expected = []
    for doc in sample_docs:
        ids = library.encode(doc["text"] or "", add_bos=True, add_eos=True)
        digests = (
            sha256(raw).hexdigest()
            for raw in (pack_ids(ids), library.decode(ids).encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = piece_round_trips(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_edge_case_rows_round_trip(spark, model, library):
    docs = make_docs_df(spark, make_edge_case_docs()).selectExpr(
        "*", "'extra' AS token_ids"
    )
    actual = decode_ids(
        encode_texts(docs, model).selectExpr("*", "0 AS text"), model
    ).collect()
    expected = [{**doc, "text": doc["text"] or ""} for doc in make_edge_case_docs()]
    for doc in expected:
        doc["token_ids"] = pack_ids(
            library.encode(doc["text"], add_bos=True, add_eos=True)
        )
    columns = ("doc_id", "text", "token_ids")
    assert count_by_columns(actual, *columns) == count_by_columns(expected, *columns)
    assert decode_ids(encode_texts(make_docs_df(spark, []), model), model).isEmpty()


def test_handles_corrupt_input(spark, model, library):
    # Deliberately corrupt input: invalid UTF-8 text, and truncated or out-of-range token ids.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        decode_ids(encode_texts(invalid_utf8_df, model), model).first().text
        == "a\ufffdb"
    )
    word_ids = pack_ids(library.encode("word"))
    rows = [(1, None), (2, word_ids + b"\x01\x02"), (3, word_ids + pack_ids([2**31]))]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, token_ids binary"), model
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "word",
        "word" + model.unknown_text,
    ]

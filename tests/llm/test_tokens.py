"""Tests for encoder parity with the reference tokenizer and for reading token files as a trainer would."""

from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelkpi.llm.queries import token_file_contents
from channelkpi.llm.token_files import read_token_files, write_token_files
from channelkpi.llm.tokens import Encoder
from tests.llm.corpus import make_doc, make_docs_df, make_edge_case_docs, generate_text
from tests.llm.plain import (
    checksum,
    ids_of,
    tokenizer,
    unpack_token_ids,
    vocabulary_path,
)

FRAGMENTS = (
    *(
        "the",
        "A",
        "s",
        "7",
        "'",
        "'s",
        "'ll",
        ".",
        "!",
        "é",
        "×",
        "世",
        "🙂",
        "\x00",
        "\x1c",
    ),
    *(
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
    ),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(max_fragments=50)


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_fragment_encoding_matches_full_text_encoding(forgetful_encoder, texts):
    assert encode_texts(forgetful_encoder, texts, 2) == [
        [*ids_of(text), 2] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocab_file = "word_bpe_49k.json"
    texts = ["Hello,  World.\nAgain", ""]
    expected = [
        tokenizer(vocab_file).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(Encoder(vocabulary_path(vocab_file)), texts) == expected


@pytest.mark.parametrize("end_id", [0, 70_000], ids=["16 bits", "32 bits"])
def test_token_files_contain_all_documents_in_order(
    scattered, encoder, tmp_path, end_id
):
    rows = [
        *make_edge_case_docs(),
        *(make_doc(n * 7 % 40 - 5, generate_text(n, n)) for n in range(40)),
    ]
    output_dir = write_token_files(
        make_docs_df(scattered, rows), encoder, end_id, str(tmp_path / "a corpus")
    )
    # Simulate an orphaned part file left by a lost executor.
    Path(output_dir, "parts", "unfinished.bin").write_bytes(b"\x01")

    actual = read_token_files(scattered, output_dir).orderBy("start").collect()
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda n: (n is None, n or 0))
    expected = Counter((row["doc_id"], *ids_of(row["text"]), end_id) for row in rows)
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.token_ids)) for row in actual)
        == expected
    )

    parts = pq.read_table(f"{output_dir}/manifest").sort_by("first_token").to_pylist()
    assert len(parts) > 1
    corpus_tokens = np.concatenate(
        [
            np.memmap(f"{output_dir}/parts/{p['name']}.bin", f"<u{p['id_bytes']}", "r")
            for p in parts
        ]
    )
    assert len(corpus_tokens) == sum(row.n_tokens for row in actual)
    for row in actual:
        assert corpus_tokens[
            row.start : row.start + row.n_tokens
        ].tolist() == unpack_token_ids(row.token_ids)
    for part in parts:
        assert actual[part["first_document"]].start == part["first_token"]

    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(scattered, rows), encoder, end_id, output_dir)


def test_token_file_contents_reports_offsets_lengths_and_checksums(
    spark, small_dir, small_docs
):
    expected, start = [], 0
    for row in sorted(small_docs, key=lambda row: row["doc_id"]):
        ids = [*ids_of(row["text"]), 0]
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(token_file_contents(spark, small_dir).collect()) == expected

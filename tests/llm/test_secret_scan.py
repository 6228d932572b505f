"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelkpi.llm.queries import secret_findings
from channelkpi.llm.secret_scan import (
    PLAIN_SECRET_KINDS,
    NoveltyConfig,
    find_secrets,
    get_top_identifier_words,
    find_novel_strings,
    find_plain_secrets,
    build_compression_dictionary,
)
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    count_by_columns,
)
from tests.support.compare import collect_by_key

FAKE_SECRET = "q7Zx2LmP9vRt4KwY8bNc3HsJ"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = (
    *(
        "password",
        "PassWD",
        "api_key",
        "apikey",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "token",
    ),
    *("=", ":", " ", "'", '"', "\n", "é", "abc", "AKIA", "ABCDEFG1", "0123456789ab"),
)


def find_spans_with_regex(text):
    rules = [
        (ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PLAIN_SECRET_KINDS, rules, strict=True)
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def novel(text, words=()):
    return [
        text[s.start : s.end]
        for s in find_novel_strings(
            text, build_compression_dictionary(words), NoveltyConfig()
        )
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_plain_spans_match_reference_regex(text):
    assert sorted(span[:3] for span in find_plain_secrets(text)) == sorted(
        find_spans_with_regex(text)
    )


@pytest.mark.parametrize(
    "text",
    [
        f"Authorization: Bearer {FAKE_SECRET}",
        f'signing_key = "{FAKE_SECRET}"',
        f"postgres://app:{FAKE_SECRET}@db/main",
    ],
)
def test_detects_random_string_after_sensitive_keyword(text):
    assert novel(text) == [FAKE_SECRET]


@pytest.mark.parametrize(
    "alphabet", ["0123456789abcdef", string.ascii_letters + string.digits]
)
@pytest.mark.parametrize("length", [20, 40, 64, 128, 1000])
def test_detects_random_keys_of_any_length(alphabet, length):
    keys = ["".join(random.Random(n).choices(alphabet, k=length)) for n in range(100)]
    assert (
        sum(novel(f"{generate_text(80, key)} key: {key} ") == [key] for key in keys)
        >= 98
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters + string.digits + "!@#$%^&*",
        string.ascii_letters + string.digits + string.punctuation,
    ],
    ids=["lower case", "upper case", "symbols", "all punctuation"],
)
@pytest.mark.parametrize(
    "place", ["Authorization: Bearer %s\n", "key: %s ", '{"password":"%s"}']
)
def test_detects_full_span_of_random_keys_in_any_alphabet(alphabet, place):
    keys = ["".join(random.Random(n).choices(alphabet, k=32)) for n in range(200)]
    assert (
        sum(novel(f"{generate_text(80, key)} {place % key}") == [key] for key in keys)
        >= 196
    )


def test_detects_password_with_symbols_in_url():
    assert novel("postgres://app:q7Z!x2Lm$P9v*Rt4K#w@db/main") == [
        "q7Z!x2Lm$P9v*Rt4K#w"
    ]


@pytest.mark.parametrize("unit", ["key=", "key ", 'key:"', "://a:", "key"])
def test_repeated_keywords_scan_in_linear_time_without_findings(unit):
    assert novel(unit * 50_000) == []


def test_detects_both_occurrences_of_repeated_key():
    assert novel(f"key = {FAKE_SECRET}\nbackup_key = {FAKE_SECRET}") == [
        FAKE_SECRET,
        FAKE_SECRET,
    ]


@pytest.mark.parametrize(
    "text",
    [
        f"The build id is {FAKE_SECRET}",
        f"The author of {FAKE_SECRET}",
        "token = getDefaultAccessToken()",
        "token = default_service_account_token_v2",
        "The key responsibilities, and other key characteristics",
        'api_key = os.environ["SERVICE_API_KEY"]',
        "password: <your-password-here>",
        "secret: XXXXXXXXXXXXXXXXXXXX1234",
        "key = 121212121212121212121212",
        "def fetch_x509_bundle(zone9_quorum): ...\nkey = fetch_x509_bundle_zone9_quorum",
    ],
)
def test_ignores_identifiers_placeholders_and_strings_without_keyword(text):
    assert novel(text) == []


def test_learned_words_suppress_false_positives_on_corpus_identifiers(spark):
    identifiers = (
        "kubelet_probe kubeletDrain evict_kubelet quorum_size quorumLost zone_quorum"
    )
    docs = make_docs_df(
        spark,
        [
            make_doc(1, identifiers),
            *[make_doc(n, "copied_often") for n in range(9)],
            make_doc(2, None),
        ],
    )
    words = get_top_identifier_words(docs)
    assert words == ["kubelet", "quorum"]
    assert novel("key = kubelet_quorum_2b") and not novel(
        "key = kubelet_quorum_2b", words
    )


def test_handles_edge_case_rows_and_redacts_secrets(spark):
    long_text = "a" * 300_000 + f" 🙂 token={FAKE_SECRET}"
    rows = [
        *make_edge_case_docs(),
        make_doc(1, long_text),
        make_doc(2, f"Bearer {FAKE_SECRET}!"),
    ]
    result_df = find_secrets(make_docs_df(spark, rows), redact=True)
    assert count_by_columns(result_df.collect(), "doc_id") == count_by_columns(
        rows, "doc_id"
    )
    assert collect_by_key(
        result_df.filter("size(spans) > 0"), "doc_id", "spans", "redacted"
    ) == {
        1: (
            [
                ("hex", 0, 300_000, True),
                ("assign", 300_003, 300_033, True),
                ("novel", 300_009, 300_033, False),
            ],
            "[HEX] 🙂 [ASSIGN]",
        ),
        2: ([("novel", 7, 31, False)], "Bearer [NOVEL]!"),
    }


def test_secret_findings_lists_all_plain_spans_and_does_not_flag_clean_texts(
    spark, sample_dir, sample_docs
):
    findings_by_id = {
        row.doc_id: row for row in secret_findings(spark, sample_dir).collect()
    }
    assert any(row.spans for row in findings_by_id.values())
    for document in sample_docs:
        row, spans = findings_by_id[document["doc_id"]], find_spans_with_regex(
            document["text"]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PLAIN_SECRET_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(serialized_spans)

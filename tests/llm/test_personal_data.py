"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelkpi.llm.deobfuscation import NormalisedText
from channelkpi.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    find_pii_spans,
    personal_spans,
)
from channelkpi.llm.queries import personal_data_findings
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    count_by_columns,
)
from tests.support.compare import collect_by_key

FRAGMENTS = (
    *(
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "é",
        "1",
        "007",
        "255",
        "256",
    ),
    *(
        "1.2.3",
        "4111 1111",
        "11111111",
        "+1 555",
        " dot ",
        "[at]",
        "one",
        "\N{ZERO WIDTH SPACE}",
    ),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)

OBFUSCATED_CASES = [
    ("email", "jane  [at]  example  [dot]  org"),
    ("email", "jane@example . org"),
    ("email", "jane [at] example [dot] org"),
    ("email", "jane dot roe AT mail DOT example DOT org"),
    ("email", "jane(at)example.org"),
    ("email", "jane%40example.org"),
    ("email", "jane\N{FULLWIDTH COMMERCIAL AT}ex\N{CYRILLIC SMALL LETTER A}mple.org"),
    ("email", "ja\N{SOFT HYPHEN}ne\N{ZERO WIDTH SPACE}@example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four" + " one" * 15),
    ("card", "４１１１ 𝟏𝟏𝟏𝟏 ١١١١ ①①①①"),
    ("phone", "plus one, two zero two, five five five, zero one four three"),
    ("phone", "+1 202 five-five-five 0143"),
]


def find_spans_with_regex(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.sub("[^0-9]", "", candidate)]

    def passes_luhn(candidate):
        weighted = [
            digit << position % 2
            for position, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, rules, strict=True)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_plain_spans_match_reference_regex_and_are_always_retained(text):
    assert sorted(span[:3] for span in find_pii_spans(text)) == sorted(
        find_spans_with_regex(text)
    )
    assert {span[:3] for span in personal_spans(text) if span.plain} == set(
        find_spans_with_regex(text)
    )


@settings(deadline=None)
@given(TEXTS)
def test_normalised_characters_map_to_ordered_source_spans(text):
    normalised, previous_end = NormalisedText(text), 0
    for position, character in enumerate(normalised.text):
        start, end = normalised.source_span(position, position + 1)
        assert previous_end <= start < end <= len(text)
        assert text[start:end] == character or end - start > 1
        previous_end = end


def test_redacts_obfuscated_pii_with_exact_spans(spark):
    rows = [
        make_doc(n, f"Né 🙂: {obfuscated} ; bye")
        for n, (_, obfuscated) in enumerate(OBFUSCATED_CASES)
    ]
    result_df = find_personal_data(make_docs_df(spark, rows), redact=True)
    assert collect_by_key(result_df, "doc_id", "spans", "redacted") == {
        n: ([(kind, 6, 6 + len(obfuscated), False)], f"Né 🙂: [{kind.upper()}] ; bye")
        for n, (kind, obfuscated) in enumerate(OBFUSCATED_CASES)
    }


@pytest.mark.parametrize(
    "text",
    [
        "Visit us at example.org at nine",
        "3 @ 4.50 each",
        "I worked at a dot com startup",
        "one two three, on the dot",
        "four" + " one" * 14 + " two",
        "two five six dot one dot one dot one",
        "Привет, мир. Хорошо",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert personal_spans(text) == set()


def test_handles_edge_case_rows_and_regex_backtracking_inputs(spark):
    long_text = "a" * 200_000 + " " + "1" * 200_000 + ".1.1.1 jane@example.org"
    rows = [*make_edge_case_docs(), make_doc(1, long_text)]
    actual = find_personal_data(make_docs_df(spark, rows)).collect()
    assert count_by_columns(actual, "doc_id") == count_by_columns(rows, "doc_id")
    assert [row for row in actual if row.spans] == [
        (1, [("email", 400_008, 400_024, True)])
    ]


def test_personal_data_findings_lists_exactly_the_plain_spans(
    spark, sample_dir, sample_docs
):
    findings_by_id = {
        row.doc_id: row for row in personal_data_findings(spark, sample_dir).collect()
    }
    assert any(row.spans for row in findings_by_id.values())
    for document in sample_docs:
        spans = find_spans_with_regex(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert findings_by_id[document["doc_id"]][1:] == (
            *counts,
            digest,
            serialized_spans,
        )

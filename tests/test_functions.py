"""Tests for column functions against exact arithmetic and Python's built-in parsers."""

import json
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelkpi.config import Period, Run
from channelkpi.functions.numbers import count_percent, format_fixed_point, percent
from channelkpi.functions.strict_json import to_json_text, get_string_member, with_json
from channelkpi.functions.text import decimal_number, iso_date, pad_right, strip


def exact_percent(numerator, denominator):
    if not denominator:
        return None
    basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
    return (
        math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
        / 100
    )


def apply(spark, column_func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_func("value")).collect()]


def parse_json_texts(spark, texts):
    df = with_json(
        spark.createDataFrame([(t,) for t in texts], "text string"), "value", "text"
    )
    return [
        row[0]
        for row in df.select(F.nvl(to_json_text("value"), F.to_json("value"))).collect()
    ]


def test_percent_rounds_half_away_from_zero_at_any_magnitude(spark):
    pairs = [
        (numerator * scale, denominator * scale)
        for numerator in range(-205, 206, 7)
        for denominator in (0, 3, -32, 160, 800, 20_000)
        for scale in (Decimal("0.0001"), Decimal("1.37"), Decimal("99999999999.9999"))
    ]
    df = spark.createDataFrame(pairs, "part decimal(28,4), whole decimal(28,4)")
    actual = [row[0] for row in df.select(percent("part", "whole", 2)).collect()]
    assert actual == [exact_percent(*pair) for pair in pairs]


def test_count_percent_is_exact(spark):
    pairs = [
        (count, total)
        for total in (3, 32, 160, 4000, 20_000)
        for count in range(total + 1)
    ]
    df = spark.createDataFrame(pairs, "part bigint, whole bigint")
    actual = [row[0] for row in df.select(count_percent("part", "whole")).collect()]
    assert actual == [exact_percent(*pair) for pair in pairs]


def test_fixed_point_has_no_exponent_and_no_negative_zero(spark):
    values = [
        Decimal(text) for text in ("-0.0049", "1.005", "-1234.5", "123456789012.0")
    ]
    actual = apply(
        spark, lambda value: format_fixed_point(value, 2), values, "decimal(28,4)"
    )
    assert actual == ["0.00", "1.01", "-1234.50", "123456789012.00"]


def test_strip_removes_ascii_and_unicode_whitespace(spark):
    texts = ["\t a b\r\n", "\N{NO-BREAK SPACE}a\N{IDEOGRAPHIC SPACE}", " ", ""]
    assert apply(spark, strip, texts) == [text.strip() for text in texts]


def test_pad_right_counts_code_points_and_never_truncates(spark):
    texts = ["", "é\N{AUTOMOBILE}", "longer"]
    assert apply(spark, lambda text: pad_right(text, 4), texts) == [
        text.ljust(4) for text in texts
    ]


def test_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid = [
        "2026-02-29",
        "2026-6-1",
        "2026-06-01\n",
        "2026-06-01T10:00",
        "0000-01-01",
        None,
    ]
    assert (
        apply(spark, iso_date, ["2024-02-29", *invalid])
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_decimal_number_accepts_only_finite_decimals(spark):
    assert apply(spark, decimal_number, ["-1.5e2", "+.5", "3."]) == [-150, 0.5, 3]
    assert set(
        apply(spark, decimal_number, ["1d", "inf", "NaN", "1e999", ".", ""])
    ) == {None}


def test_malformed_json_parses_to_null(spark):
    # Synthetic inputs: each violates one JSON syntax rule or tries to end parsing early.
    malformed = [
        "",
        " ",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        "{a: 1}",
    ]
    trailing = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "{} // note",
        '{"a": "cut',
        None,
    ]
    assert set(parse_json_texts(spark, malformed + trailing)) == {None}


def test_duplicate_json_key_uses_last_value(spark):
    texts = [
        '{"a": "x", "a": "y"}',
        '{"a": "x", "a": 1}',
        '{"b": {"c": 1, "c": 2}, "a": "z"}',
    ]
    df = with_json(
        spark.createDataFrame([(t,) for t in texts], "text string"), "value", "text"
    )
    assert df.select(get_string_member("value", "a")).collect() == [
        ("y",),
        (None,),
        ("z",),
    ]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=15, max_size=25))
def test_json_values_round_trip(spark, values):
    texts = [f" {json.dumps(value, indent=1)}\n" for value in values]
    assert [json.loads(text) for text in parse_json_texts(spark, texts)] == values


def test_month_offsets_cross_year_boundary():
    run = Run(date(2026, 1, 31))
    assert run.month(1) == date(2025, 12, 1)
    assert run.last_months(13) == Period(date(2024, 12, 1), date(2026, 1, 1))
    assert Period.of_month(date(2024, 2, 9)).last_day == date(2024, 2, 29)


def test_run_rejects_single_string_as_regions():
    with pytest.raises(TypeError):
        Run(date(2026, 1, 31), "UK IR")

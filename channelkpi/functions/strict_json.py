"""Strict JSON parsing with typed member access, built on Spark's VARIANT type.

`from_json` and `get_json_object` accept single quotes and coerce numbers to strings. Parsing save
requests and model responses requires rejecting single quotes and distinguishing ``7`` from ``"7"``.

VARIANT itself would round long numbers and replace unpaired surrogates. Such values are therefore
escaped with a sentinel before parsing, and `to_json_text` restores their original representation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.functions.columns import Expression, to_column

# A Unicode non-character. Occurrences in the input are escaped like unpaired surrogates.
_SENTINEL = "\ufdd0"
_ESCAPED_SENTINEL = f"{_SENTINEL}fdd0"
_NUMBER_KEY = f"{_SENTINEL}number"

# Both \G patterns resume at the end of the previous match, so they never lose track of string or
# escape boundaries. Group 1 captures the skipped prefix, and group 2 the token to escape.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_LONG_NUMBER_PREFIX = r"[-.0-9]++[eE]|[-.0-9]{38}"
_LONG_NUMBER_PREFILTER = r"[0-9](?:[eE]|[.0-9]{36})"
_LONG_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_NUMBER_PREFIX}){_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})'
_SURROGATE_PAIR = r"\\ud[89ab]\p{XDigit}{2}\\ud[c-f]\p{XDigit}{2}"
_UNPAIRED_SURROGATE = r"d[89a-f]\p{XDigit}{2}|fdd0"
_UNPAIRED_ESCAPE_PATTERN = rf"\G((?:[^\\]++|(?i:{_SURROGATE_PAIR})|\\(?!u(?i:{_UNPAIRED_SURROGATE})).)*+)\\u((?i:{_UNPAIRED_SURROGATE}))"


def with_json(frame: DataFrame, name: str, text: Expression) -> DataFrame:
    """Parse ``text`` into the VARIANT column ``name``, or null if it is not exactly one JSON value.

    Enables duplicate object keys for the whole session; the last occurrence wins. Values nested
    1,000 levels deep are rejected, as the JSON standard permits.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the
    input is wrapped in an array that ends with the input's own hash: the hash is the second
    element only if nothing follows the value.
    """
    frame.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parse_with_hash_sql = (
        "try_parse_json(concat('[', _text, ',', xxhash64(_text), ']'))"
    )
    extract_value_sql = (
        "CASE WHEN try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(_text) "
        "THEN try_variant_get(_sealed, '$[0]') END"
    )
    return (
        frame.transform(_with_column_evaluated_once, "_raw", to_column(text))
        .transform(
            _with_column_evaluated_once, "_text", _escape_for_variant(F.col("_raw"))
        )
        .transform(_with_column_evaluated_once, "_sealed", F.expr(parse_with_hash_sql))
        .transform(_with_column_evaluated_once, name, F.expr(extract_value_sql))
        .drop("_raw", "_text", "_sealed")
    )


def _escape_for_variant(text: Column) -> Column:
    """Escape values VARIANT cannot represent. Invalid JSON stays invalid; distinct inputs stay distinct."""
    sentinels_escaped = F.replace(text, F.lit(_SENTINEL), F.lit(_ESCAPED_SENTINEL))
    surrogates_escaped = F.regexp_replace(
        sentinels_escaped, _UNPAIRED_ESCAPE_PATTERN, f"$1{_SENTINEL}$2"
    )
    case_normalized = F.regexp_replace(
        surrogates_escaped, f"(?i){_ESCAPED_SENTINEL}", _ESCAPED_SENTINEL
    )
    strings_escaped = F.when(text.contains("\\u"), case_normalized).otherwise(
        sentinels_escaped
    )
    numbers_escaped = F.regexp_replace(
        strings_escaped, _LONG_NUMBER_PATTERN, f'$1{{"{_NUMBER_KEY}":"$2"}}'
    )
    return F.when(text.rlike(_LONG_NUMBER_PREFILTER), numbers_escaped).otherwise(
        strings_escaped
    )


def _with_column_evaluated_once(
    frame: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add a column via a generator so that its expression is not inlined into downstream filters."""
    return frame.select("*", F.explode(F.array(value)).alias(name))


def is_object(value: Expression) -> Column:
    """Test whether a JSON value is an object, the only type that can be cast to a struct."""
    struct_value = F.try_variant_get(value, "$", f"struct<`{_NUMBER_KEY}`: string>")
    return struct_value.isNotNull() & struct_value[_NUMBER_KEY].isNull()


def get_member(value: Expression, path: str) -> Column:
    """Return the member at ``path`` as VARIANT. The result is SQL null only if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type.

    An unpaired surrogate, which UTF-8 cannot encode, becomes U+FDD0 plus its four hex digits.
    """
    return F.replace(
        _as_escaped_string(value), F.lit(_ESCAPED_SENTINEL), F.lit(_SENTINEL)
    )


def as_key(value: Column) -> Column:
    """Like `as_string`, but avoid collisions between literal text and escaped unpaired surrogates."""
    return F.regexp_replace(
        _as_escaped_string(value),
        f"{_ESCAPED_SENTINEL}(?!(?i:{_UNPAIRED_SURROGATE}))",
        _SENTINEL,
    )


def _as_escaped_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_string_member(value: Expression, path: str) -> Column:
    """Return the member at ``path`` if it is a JSON string, otherwise null."""
    return as_string(get_member(value, path))


def get_int_member(value: Expression, path: str) -> Column:
    """Return the member at ``path`` if it is a JSON integer that fits in 32 bits, otherwise null."""
    member = get_member(value, path)
    return F.when(F.schema_of_variant(member) == "BIGINT", member.try_cast("int"))


def member_is_true(value: Expression, path: str) -> Column:
    """Test whether a member is the JSON literal ``true``."""
    return F.to_json(get_member(value, path)).eqNullSafe("true")


def get_list_member(value: Expression, path: str) -> Column:
    """Return a member as an array of VARIANTs, or an empty array if it is missing or not an array."""
    return F.coalesce(
        F.try_variant_get(value, f"$.{path}", "array<variant>"), F.array()
    )


def to_json_text(value: Expression) -> Column:
    """Serialize a JSON value, restoring escaped values; the literal ``null`` becomes SQL null."""
    text = F.when(~F.is_variant_null(value), F.to_json(value))
    numbers_restored = F.regexp_replace(text, rf'\{{"{_NUMBER_KEY}":"([^"]*)"\}}', "$1")
    return F.replace(numbers_restored, F.lit(_SENTINEL), F.lit("\\u"))

"""Detect credentials using regex patterns and a compression-based randomness test.

An identifier such as ``default_access_token`` reuses words from nearby code or other identifiers,
so zstandard compresses it to a few bytes given a dictionary of both. A random key has no dictionary
matches and is incompressible. Incompressible strings are reported if they follow a sensitive keyword.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.spans import Span, scan_texts

PLAIN_SECRET_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PLAIN_SECRET_KINDS, "novel")

# Words commonly found in identifiers and placeholders near credentials.
COMMON_WORDS = tuple("""
    access account address admin api_key application authentication authorization bearer cache
    certificate change client config connection context create credentials current database default
    development dummy encoded encryption environment example expired factory file from generate
    handler header here identifier insert internal invalid load local manager master method name
    number options parameter password path placeholder primary private production property provider
    public random read refresh replace request required response sample secret security server
    service session settings signature signing storage store string test token update user valid
    value variable your
    """.split())

# Common prefixes and suffixes that make long natural-language words compressible.
COMMON_SUBWORDS = tuple("""
    ability alization aneous archi ations atively atory cation character communi compat compre
    confid counter depend determin distrib entation ential esque iation ibilit ically ication ifying
    implement inform ingly initial inter ional isation istic itive ization lessness mental micro
    multi ological present struct super tional trans ually ulation under
    """.split())

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE_KEYWORD_PATTERN = re.compile(
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|auth(?:oriz|[^a-z])|bearer|credential"
    r"|signature|://[^ /:@]{1,64}:)",
    re.ASCII,
)
# Matches a run of base64 or base64url characters, the usual alphabet for keys.
_CANDIDATE_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]++={0,2}")
# Matches the value assigned to a sensitive keyword, which may contain any non-whitespace characters.
_VALUE_PATTERN = re.compile(
    r"""(?<=:)(?P<in_address>[^\s/@]++)(?=@)"""
    r"""|[\w.-]{0,64}+["']?\]?(?:\s{0,16}+(?::=|=>|[:=])\s{0,16}+|\s{1,16}+(?:is\s)?)"""
    r"""(?:(["'])(?P<quoted>\S+?)\2(?=[,;)\]}]*+(?:\s|$)|,\2)|(?P<bare>\S++))"""
)
_TRAILING_PUNCTUATION = ".,;:!?)]}>\"'`"
_PREFILTER_PATTERN = "|".join(
    pattern.pattern
    for pattern in (_SENSITIVE_KEYWORD_PATTERN, _ACCESS_KEY_PATTERN, _HEX_PATTERN)
)

# Approximate overhead of the code table that zstandard stores for an entropy-coded string.
_CODE_TABLE_BYTES = 24


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for compression-based secret detection.

    A candidate must start within ``reach`` characters of a preceding sensitive keyword or be that
    keyword's value. It is compressed with a dictionary of identifier words plus ``surroundings``
    characters of context on each side. To count as a secret, its compressed size must be at least
    ``min_bytes`` and at least ``min_novelty`` times that of a random string with the same length and
    alphabet. There are no other criteria, so only keys shorter than ``min_bytes`` are never tested.
    """

    reach: int = 48
    surroundings: int = 1024
    min_bytes: int = 14
    min_novelty: float = 0.9

    def is_novel(self, candidate: str, dict_bytes: bytes) -> bool:
        """Return whether ``candidate`` is incompressible with ``dict_bytes`` as the dictionary."""
        entropy_coded_size = (
            len(candidate) * math.log2(len(set(candidate))) / 8 + _CODE_TABLE_BYTES
        )
        size_threshold = max(
            self.min_bytes, self.min_novelty * min(len(candidate), entropy_coded_size)
        )
        return (
            marginal_compressed_size(candidate.encode(), dict_bytes) >= size_threshold
        )


def find_secrets(
    docs_df: DataFrame,
    words: Sequence[str] | None = None,
    config: NoveltyConfig = NoveltyConfig(),
    redact: bool = False,
) -> DataFrame:
    """Scan ``docs_df`` (``doc_id``, ``text``) for secrets and return the `scan_texts` output.

    The regex-based (plain) kinds are ``assign`` (a password, secret, token or API key assignment),
    ``access`` (a cloud access key id) and ``hex`` (24 or more hex digits). ``novel`` spans come
    from the compression test and may be nested in plain spans. ``words`` seed the compression
    dictionary; by default they are extracted from ``docs_df`` by `get_top_identifier_words`.

    Null and empty texts have no spans. Texts are scanned in full, in linear time. Each input row
    produces one output row, including duplicates and null ids. Empty input produces an empty
    result.
    """
    dict_bytes = build_compression_dictionary(
        get_top_identifier_words(docs_df) if words is None else words
    )

    def find_spans(text: str) -> list[Span]:
        return [
            *find_plain_secrets(text),
            *find_novel_strings(text, dict_bytes, config),
        ]

    return scan_texts(docs_df, find_spans, SECRET_KINDS, _PREFILTER_PATTERN, redact)


def get_top_identifier_words(
    docs_df: DataFrame, limit: int = 4000, min_identifiers: int = 3
) -> list[str]:
    """Return the top ``limit`` words in the snake_case and camelCase identifiers of ``docs_df``.

    Identifiers are deduplicated first, so a widely copied key cannot skew the counts. Texts with no
    underscore or mid-word capital are filtered out before running the expensive regex.
    """
    identifier_pattern = (
        r"(?<!\w)[A-Za-z][a-z]++(?:_[a-z]{2,}+|[A-Z][a-z]{2,}+){1,12}+(?!\w)"
    )
    word_counts_df = (
        docs_df.filter(
            F.col("text").contains("_") | F.col("text").rlike("[A-Z](?<=[a-z].)")
        )
        .select(
            F.explode(F.regexp_extract_all("text", F.lit(identifier_pattern), 0)).alias(
                "name"
            )
        )
        .distinct()
        .selectExpr(
            "explode(regexp_extract_all(name, '[A-Za-z][a-z]{3,31}', 0)) AS word"
        )
        .groupBy(F.lower("word").alias("word"))
        .count()
        .filter(F.col("count") >= min_identifiers)
    )
    return [
        row.word for row in word_counts_df.orderBy(F.desc("count"), "word").take(limit)
    ]


def build_compression_dictionary(words: Sequence[str]) -> bytes:
    """Build a raw dictionary of ``words`` and the built-in words in lower, title and upper case."""
    vocabulary = (*words, *COMMON_SUBWORDS, *COMMON_WORDS)
    return "".join(
        f"{word}_{word.title()}_{word.upper()}_" for word in vocabulary
    ).encode()


def find_plain_secrets(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches for each plain secret kind."""
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def find_novel_strings(
    text: str, dict_bytes: bytes, config: NoveltyConfig
) -> Iterator[Span]:
    """Yield spans of incompressible strings after sensitive keywords, skipping nested spans."""
    last_reported_end = 0
    for start, end in sorted(
        _find_candidate_spans(text, config), key=lambda span: (span[0], -span[1])
    ):
        if end > last_reported_end and end - start >= config.min_bytes:
            # Mask the candidate in its context so a repeated key cannot compress against itself.
            candidate = text[start:end]
            context = text[
                max(start - config.surroundings, 0) : end + config.surroundings
            ]
            if config.is_novel(
                candidate, dict_bytes + context.replace(candidate, " ").encode()
            ):
                last_reported_end = end
                yield Span("novel", start, end, plain=False)


def _find_candidate_spans(text: str, config: NoveltyConfig) -> set[tuple[int, int]]:
    """Return spans of sensitive keyword values and of tokens within ``reach`` after a keyword."""
    spans = {
        token_match.span()
        for token_match in _CANDIDATE_TOKEN_PATTERN.finditer(text)
        if len(token_match[0]) >= config.min_bytes
        and _SENSITIVE_KEYWORD_PATTERN.search(
            text, max(token_match.start() - config.reach, 0), token_match.start()
        )
    }
    pos = 0
    while keyword_match := _SENSITIVE_KEYWORD_PATTERN.search(text, pos):
        value_match = _VALUE_PATTERN.match(text, keyword_match.end())
        meets_min_length = (
            value_match and len(value_match[value_match.lastgroup]) >= config.min_bytes
        )
        pos = value_match.end() if meets_min_length else keyword_match.end()
        # An unquoted token followed only by trailing punctuation is already a candidate.
        if meets_min_length and not _CANDIDATE_TOKEN_PATTERN.fullmatch(
            (value_match["bare"] or "").rstrip(_TRAILING_PUNCTUATION)
        ):
            spans.add(value_match.span(value_match.lastgroup))
    return spans


def marginal_compressed_size(data: bytes, dict_bytes: bytes) -> int:
    """Return how many bytes ``data`` adds to a zstandard frame with dictionary ``dict_bytes``."""
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        level=6, dict_data=dictionary, write_content_size=False
    )
    # Pad the input because the compressor does not search its last few bytes for matches.
    padding = bytes(range(1, 13))
    return len(compressor.compress(data + padding)) - len(compressor.compress(padding))

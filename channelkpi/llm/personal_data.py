"""PII detection for plain or obfuscated e-mail and IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame

from channelkpi.llm.deobfuscation import OBFUSCATION_PATTERN, NormalisedText
from channelkpi.llm.spans import Span, scan_texts

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,}$")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_OCTET_PATTERN = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Scan ``docs`` (``doc_id``, ``text``) for PII; see `scan_texts` for the output schema.

    Each text is scanned as is, which yields the plain spans, and again after normalising
    homoglyphs, spelled-out digits and "at" and "dot" obfuscations. All spans are character offsets
    into the original text.

    Null and empty texts have no spans. Texts of any length are scanned in full, in linear time.
    Every row gets one result, including duplicates and rows with null ids. Empty input produces an
    empty result.
    """
    return scan_texts(
        docs, personal_spans, PII_KINDS, f"[0-9@]|{OBFUSCATION_PATTERN}", redact
    )


def personal_spans(text: str) -> set[Span]:
    """Return the plain PII spans of a text, plus those found only after normalisation."""
    spans = set(find_pii_spans(text))
    normalised = NormalisedText(text)
    if normalised.text != text:
        for kind, start, end, _ in find_pii_spans(normalised.text):
            # Require a TLD so that a price such as "3 @ 4.50" is not read as an obfuscated address.
            is_plausible = kind != "email" or _TLD_PATTERN.search(
                normalised.text, start, end
            )
            span = Span(kind, *normalised.source_span(start, end))
            if is_plausible and span not in spans:
                spans.add(span._replace(plain=False))
    return spans


def find_pii_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass its validation."""
    yield from _find_emails(text)
    numeric_rules = (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first and scan backwards; a forward scan is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _is_valid_ip(candidate: str) -> bool:
    return all(map(_OCTET_PATTERN.fullmatch, candidate.split(".")))


def _is_valid_card(candidate: str) -> bool:
    """Validate the digit count and the Luhn checksum."""
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_valid_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15

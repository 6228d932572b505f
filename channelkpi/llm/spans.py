"""Character span detection and redaction, shared by the secret and PII scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from channelkpi.llm.batches import map_texts

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>"
)


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``plain`` is true if a fixed pattern matched it."""

    kind: str
    start: int
    end: int
    plain: bool = True


def scan_texts(
    docs: DataFrame,
    find_spans: Callable[[str], Iterable[Span]],
    kinds: Sequence[str],
    prefilter_pattern: str,
    redact: bool,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start and then by order in ``kinds``.

    ``prefilter_pattern`` is an RE2 pattern that must match every text in which ``find_spans`` could
    find a span; it is far cheaper and lets most texts skip the full scan. If ``redact`` is set, the
    ``redacted`` column holds the text with its spans masked.
    """

    def sort_key(span: Span) -> tuple[int, int, int]:
        return span.start, kinds.index(span.kind), span.end

    def scan_batch(texts: pa.Array) -> list[list]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            spans_by_row[row] = sorted(find_spans(texts[row].as_py()), key=sort_key)
        return (
            [spans_by_row, list(map(masked, texts.to_pylist(), spans_by_row))]
            if redact
            else [spans_by_row]
        )

    schema = f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA
    return map_texts(docs.select("doc_id", "text"), scan_batch, schema)


def masked(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with ``[KIND]``. Overlapping spans are merged and use the first's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

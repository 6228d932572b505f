"""Normalise obfuscated addresses and numbers while tracking offsets into the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_CONFUSABLES = dict(
    zip(
        "аеіјорсѕухԁһАВЕІЈКМНОРСЅТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。",
        "aeijopcsyxdhABEIJKMHOPCSTXaikvopuABEZHIKMNOPTYX------.",
        strict=True,
    )
)
_INVISIBLE_CHARS = (
    "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}]"
)

_DIGIT_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
_ROOM, _GAP = r"[ \t]{0,8}", r"[ \t]{1,8}"
_OPEN = rf"{_ROOM}[\[({{<]{_ROOM}"
_CLOSE = rf"{_ROOM}[\])}}>]{_ROOM}"
_AT_PATTERN = rf"{_OPEN}(?:at|@){_CLOSE}|_at_|%40|&#0?64;|{_GAP}@{_GAP}"
_DOT_PATTERN = rf"{_OPEN}(?:dot|\.){_CLOSE}|_dot_|&#0?46;|{_GAP}dot{_GAP}"

# Words after which "dot" is a noun, as in "at a dot com startup".
_DETERMINERS = "a|an|another|any|each|every|my|our|some|that|the|their|this|your"


class Edit(NamedTuple):
    """A length-changing replacement: its span in the rewritten text and in the source text."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of ``pattern`` with ``output(match)`` in a single pass."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted character offsets."""
        edits: list[Edit] = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


def _build_homoglyph_map() -> dict[int, str]:
    """Map fullwidth, styled and circled forms, Unicode digits and confusables to one ASCII char."""
    table = str.maketrans(_CONFUSABLES)
    for code_point in range(0x80, 0x20000):
        normalised = str(
            unicodedata.digit(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(normalised) == 1 and normalised.isascii():
            table[code_point] = normalised
    return table


def _compile_rule(pattern: str, replacer: Callable[[re.Match], str]) -> Transducer:
    return Transducer(re.compile(pattern, re.IGNORECASE | re.ASCII), replacer)


_HOMOGLYPHS = _build_homoglyph_map()

# A bare "at" is treated as an ordinary word unless the domain after it is also obfuscated.
TRANSDUCERS = (
    _compile_rule(f"{_INVISIBLE_CHARS}+", lambda match: ""),
    _compile_rule(r"[^\x00-\x7f]+", lambda match: match[0].translate(_HOMOGLYPHS)),
    _compile_rule(
        rf"\b({_DIGIT_WORD})\b(?:[ ,-]{{1,2}}(?={_DIGIT_WORD}\b))?",
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    ),
    _compile_rule(r"\bplus ?(?=[0-9])", lambda match: "+"),
    _compile_rule(
        rf"{_AT_PATTERN}|{_GAP}at{_GAP}(?!(?:{_DETERMINERS}){_GAP}dot)(?=[a-z0-9.-]{{1,253}}(?:{_DOT_PATTERN}))",
        lambda match: "@",
    ),
    _compile_rule(
        rf"{_DOT_PATTERN}|(?<=[a-z0-9]){_GAP}\.{_GAP}(?=(?-i:[a-z0-9]))",
        lambda match: ".",
    ),
)

# RE2 prefilter: normalisation can only add an "@" or a run of digits to text that matches this.
OBFUSCATION_PATTERN = (
    f"[{''.join(map(chr, _HOMOGLYPHS))}]|{_INVISIBLE_CHARS}"
    rf"|(?i:{_AT_PATTERN}|{_DOT_PATTERN}|\b{_DIGIT_WORD}\W+{_DIGIT_WORD}\b)"
)


class NormalisedText:
    """A ``text`` rewritten by transducers, with spans that can be mapped back to the source."""

    def __init__(
        self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS
    ) -> None:
        self.text = source
        self._steps: list[list[Edit]] = []
        for transducer in transducers:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced ``text[start:end]``."""
        for edits in reversed(self._steps):
            start = _find_source_span(edits, start)[0]
            end = _find_source_span(edits, end - 1)[1]
        return start, end


def _find_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the source span of the character at ``offset``, given the edits from one pass."""
    num_preceding = bisect_right(edits, offset, key=lambda edit: edit.start)
    edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + offset - edit.end
    return source_offset, source_offset + 1

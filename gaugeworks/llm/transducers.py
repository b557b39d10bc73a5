"""Deobfuscate text and track the source offsets of every rewritten span."""

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

# An edit is (start, end, replacement), with end exclusive. A transducer yields edits in order, without overlaps.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic and Greek letters, and some punctuation, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("аеіјорсухѕԁһӏ", "aeijopcyxsdhl"),
    ("АВЕІЈКМНОРСТУХЅ", "ABEIJKMHOPCTYXS"),
    ("αικνορυχ", "aikvopux"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("‐‑‒–−。｡", "-----.."),
)

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DOT_NAMES = "dot punkt point punto".split()

_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = rf"(?:{'|'.join(_DIGIT_BY_NAME)})\b"
_DOT_NAME_PATTERN = f"(?:{'|'.join(_DOT_NAMES)})"
_NUMERAL_PATTERN = rf"(?:{_DIGIT_NAME_PATTERN}|[0-9]++)"
_NUMBER_PATTERN = re.compile(
    rf"\b(?:plus )?{_NUMERAL_PATTERN}(?:(?: {_DOT_NAME_PATTERN} |[ ,.()-]{{1,3}}){_NUMERAL_PATTERN})++",
    re.IGNORECASE,
)
_NUMBER_PART_PATTERN = re.compile(
    rf"(?P<plus>plus )|(?P<dot> {_DOT_NAME_PATTERN} )|(?P<digit>{_DIGIT_NAME_PATTERN})(?:[ ,-]{{1,2}}(?={_NUMERAL_PATTERN}))?",
    re.IGNORECASE,
)
_BRACKETED_SYMBOL_PATTERN = re.compile(
    rf"[(\[{{<] ?(?:(?P<at>at|@)|{_DOT_NAME_PATTERN}|\.) ?[)\]}}>] ?", re.IGNORECASE
)
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"
# A bare "at" is a common word, so it matches only before a domain whose last dot is also spelled out.
_SPELLED_DOMAIN_PATTERN = re.compile(
    rf"(?: at | ?@ ?){_DOMAIN_LABEL_PATTERN}(?:(?: dot |\.){_DOMAIN_LABEL_PATTERN})* dot [A-Za-z]{{2,}}\b"
    rf"| @ {_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})*\.[A-Za-z]{{2,}}\b",
    re.IGNORECASE,
)
_SPELLED_LOCAL_PART_PATTERN = re.compile(
    r"(?: dot [A-Za-z0-9_%+-]++)+\Z", re.IGNORECASE
)
_SEPARATOR_PATTERN = re.compile(r"(?P<at> at | ?@ ?)| dot ", re.IGNORECASE)
_COMPLETE_NUMBER_PATTERN = re.compile(
    r"[0-9](?<![0-9.][0-9])(?:[0-9]{13,18}|[0-9]{0,2}(?:\.[0-9]{1,3}){3})(?![0-9])"
)
_WORD_BREAK_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# An email local part has at most 64 characters, or at most this many with its dots spelled out.
_MAX_LOCAL_PART_LENGTH = 200


@dataclass
class Rewrite:
    """A transducer's output text, with the output and source offsets of each edit."""

    text: str = ""
    starts: list[int] = field(default_factory=list)
    edits: list[tuple[int, int, int]] = field(default_factory=list)

    @classmethod
    def of(cls, source: str, transducer: Transducer) -> "Rewrite":
        rewrite, parts, prev_end, offset = cls(), [], 0, 0
        for start, end, replacement in transducer(source):
            parts += source[prev_end:start], replacement
            rewrite.starts.append(start + offset)
            offset += len(replacement) - (end - start)
            rewrite.edits.append((end + offset, start, end))
            prev_end = end
        rewrite.text = "".join(parts) + source[prev_end:]
        return rewrite

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the source span of the output character at `position`."""
        if index := bisect_right(self.starts, position):
            output_end, start, end = self.edits[index - 1]
            if position < output_end:
                return start, end
            position += end - output_end
        return position, position + 1

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


@cache
def _build_ascii_mapping() -> tuple[dict[str, str], re.Pattern]:
    """Build a mapping to ASCII and a regex that finds candidate characters to replace.

    Covers homoglyphs, digits of all scripts and compatibility forms. Invisible characters map to an empty string.
    """
    mapping = {
        glyph: ascii_char
        for glyphs, ascii_chars in _HOMOGLYPHS
        for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
    }
    for character in map(chr, range(128, sys.maxunicode + 1)):
        category = unicodedata.category(character)
        if category == "Cf":
            mapping[character] = ""
        elif category == "Nd":
            mapping[character] = str(unicodedata.digit(character))
        elif (
            category[0] != "C"
            and len(normalised := unicodedata.normalize("NFKC", character)) == 1
            and normalised.isascii()
        ):
            mapping[character] = normalised
    # Outside the Basic Multilingual Plane, matching a single range is much faster than a character list.
    bmp_chars = "".join(character for character in mapping if character <= "\uffff")
    return mapping, re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")


def homoglyphs(text: str) -> Iterator[Edit]:
    if not text.isascii():
        mapping, pattern = _build_ascii_mapping()
        yield from (
            (*match.span(), mapping[match[0]])
            for match in pattern.finditer(text)
            if match[0] in mapping
        )


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace `[at]`, `(dot)`, `[.]` and similar, including an optional space on each side."""
    prev_end = 0
    for match in _BRACKETED_SYMBOL_PATTERN.finditer(text):
        start, end = match.span()
        yield start - (start > prev_end and text[start - 1] == " "), end, (
            "@" if match["at"] else "."
        )
        prev_end = end


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that replace spelled-out digits in a sequence of numerals. An isolated "one" is unchanged."""
    if _DIGIT_BY_NAME.keys().isdisjoint(
        text.lower().encode().translate(_WORD_BREAK_TABLE).decode().split()
    ):
        if not re.search(rf"[0-9] {_DOT_NAME_PATTERN} [0-9]", text, re.IGNORECASE):
            return
    for number in _NUMBER_PATTERN.finditer(text):
        for part in _NUMBER_PART_PATTERN.finditer(text, *number.span()):
            yield *part.span(), (
                "+"
                if part["plus"]
                else (
                    "."
                    if part["dot"]
                    else _DIGIT_BY_NAME.get(part["digit"].lower(), "?")
                )
            )


def spelled_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace "at", "dot" and a space-padded "@" in email addresses."""
    if " @ " not in text and " dot " not in text.lower():
        return
    prev_end = 0
    for domain in _SPELLED_DOMAIN_PATTERN.finditer(text):
        local_part = _SPELLED_LOCAL_PART_PATTERN.search(
            text, max(prev_end, domain.start() - _MAX_LOCAL_PART_LENGTH), domain.start()
        )
        prev_end = domain.end()
        for separator in _SEPARATOR_PATTERN.finditer(
            text, (local_part or domain).start(), prev_end
        ):
            yield *separator.span(), "@" if separator["at"] else "."


def run_on_numbers(text: str) -> Iterator[Edit]:
    """Yield edits that delimit a card number or IPv4 address from adjacent digits, so they don't match as one."""
    boundaries = {
        boundary
        for number in _COMPLETE_NUMBER_PATTERN.finditer(text)
        for boundary in (number.start() - 1, number.end())
    }
    for boundary in sorted(boundaries):
        if re.fullmatch("[0-9] [0-9]", text[max(boundary - 1, 0) : boundary + 2]):
            yield boundary, boundary + 1, ";"


CASCADE: tuple[Transducer, ...] = (
    homoglyphs,
    bracketed_signs,
    spelled_digits,
    spelled_signs,
    run_on_numbers,
)


class DeobfuscatedText:
    """Text with all transducers applied, whose spans can be mapped back to source offsets."""

    def __init__(self, text: str):
        self.rewrites: list[Rewrite] = []
        for transducer in CASCADE:
            rewrite = Rewrite.of(text, transducer)
            if rewrite.edits:
                self.rewrites.append(rewrite)
                text = rewrite.text
        self.text = text

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        for rewrite in reversed(self.rewrites):
            start, end = rewrite.to_source(start, end)
        return start, end

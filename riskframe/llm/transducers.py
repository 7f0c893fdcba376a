"""Transducers that deobfuscate text and map output offsets back to the input."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

# Cyrillic letters, Greek letters and punctuation marks, paired by position with ASCII lookalikes.
_HOMOGLYPHS = (
    "аеорсухіјѕԁһӏԛԝАВЕКМНОРСТУХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。｡‐‑‒–−",
    "aeopcyxijsdhlqwABEKMHOPCTYXIJSaikvopuABEZHIKMNOPTYX..-----",
)
# Soft hyphen, zero-width spaces and joiners, direction marks and the byte-order mark.
_INVISIBLE_CHARS = "[\u00ad\u200b-\u200f\u202a-\u202e\u2060\ufeff]"
# Combining marks for underline, strikethrough and keycap emoji.
_OVERLAY_CHARS = "[\u0332-\u0338\ufe0f\u20e3]"
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_WORDS = _DIGIT_NAMES[0].split()
# Lookup tables for parsing spelled-out numbers.
_WORD_TO_DIGIT = {"oh": "0"} | {
    w: str(n) for names in _DIGIT_NAMES for n, w in enumerate(names.split())
}
_DOT_WORDS = dict.fromkeys(("dot", "point", "punkt", "punto"), ".")
_REPEAT_WORDS = {"double": 2, "triple": 3}


@dataclass
class Alignment:
    """The output and input spans of each replacement made by a transducer."""

    outputs: list[tuple[int, int]] = field(default_factory=list)
    inputs: list[tuple[int, int]] = field(default_factory=list)

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        edit_index = bisect_right(self.outputs, position, key=lambda span: span[0]) - 1
        if edit_index >= 0:
            if position < self.outputs[edit_index][1]:
                return self.inputs[edit_index]
            position += self.inputs[edit_index][1] - self.outputs[edit_index][1]
        return position, position + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


@dataclass(frozen=True)
class Rewrite:
    """Replaces every match of ``pattern``, which must not match across a line break.

    ``cue`` is an RE2 prefilter that must match every line on which ``pattern`` matches.
    """

    pattern: re.Pattern
    replacement: Callable[[re.Match], str]
    cue: str

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment, offset_shift = Alignment(), 0

        def replace_match(match: re.Match) -> str:
            nonlocal offset_shift
            new_text, start = self.replacement(match), match.start() + offset_shift
            alignment.outputs.append((start, start + len(new_text)))
            alignment.inputs.append(match.span())
            offset_shift += len(new_text) - len(match[0])
            return new_text

        return self.pattern.sub(replace_match, text), alignment


@dataclass(frozen=True)
class Substitution:
    """Replaces characters one-to-one, preserving offsets."""

    table: dict[int, str]

    @property
    def cue(self) -> str:
        return "[" + "".join(f"\\x{{{code:x}}}" for code in self.table) + "]"

    def apply(self, text: str) -> tuple[str, Alignment]:
        return text if text.isascii() else text.translate(self.table), Alignment()


Transducer = Rewrite | Substitution


def _build_homoglyph_map() -> dict[int, str]:
    """Map Unicode digits, fullwidth and styled characters, and known homoglyphs to ASCII."""
    table = dict(zip(map(ord, _HOMOGLYPHS[0]), _HOMOGLYPHS[1], strict=True))
    for code in range(0x80, 0x20000):
        normalized = str(
            unicodedata.digit(chr(code), unicodedata.normalize("NFKC", chr(code)))
        )
        if len(normalized) == 1 and normalized.isascii():
            table[code] = normalized
    return table


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{word}) ?[\])}}>] {{0,3}}"


def _rule(
    pattern: str, replacement: Callable[[re.Match], str], cue: str | None = None
) -> Rewrite:
    return Rewrite(
        re.compile(pattern, re.IGNORECASE), replacement, f"(?i:{cue or pattern})"
    )


def _unescape(match: re.Match) -> str:
    """Decode an HTML entity or percent escape, unless it encodes a control character."""
    escaped = match[0]
    decoded = chr(int(escaped[1:], 16)) if escaped[0] == "%" else html.unescape(escaped)
    return decoded if decoded >= " " else escaped


def _build_spelled_digits_rewrite() -> Rewrite:
    """Build a rule that converts three or more consecutive digit words to digits.

    Shorter sequences are skipped because "un", "null" and "oh" are common words on their own.
    """

    def convert_to_digits(match: re.Match) -> str:
        words = re.split("[ -]", match[0].lower())
        return "".join(
            (_WORD_TO_DIGIT.get(word) or _DOT_WORDS.get(word, ""))
            * _REPEAT_WORDS.get(prev_word, 1)
            for prev_word, word in zip(["", *words], words)
        )

    digit = f"(?:(?:{'|'.join(_REPEAT_WORDS)}) )?(?:{'|'.join(_WORD_TO_DIGIT)})"
    separator = f"(?: (?:{'|'.join(_DOT_WORDS)}) |[ -])"
    pattern = rf"\b(?a:{digit})(?:(?a:{separator}{digit})\b){{2,}}+"
    return _rule(pattern, convert_to_digits, cue=digit + separator + digit)


@cache
def standard_transducers() -> tuple[Transducer, ...]:
    """Return the default transducers in the order they are applied.

    They normalize escapes, invisible characters, homoglyphs, and spelled-out digits and symbols.
    """
    digit = "(?a:" + "|".join(_DIGIT_WORDS) + ")"
    dot = (
        _bracketed_pattern("|".join([*_DOT_WORDS, r"\."]))
        + "| (?:dot|punkt|punto) |_dot_"
    )
    return (
        _rule(
            "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);|%[2-7][0-9a-f]",
            _unescape,
        ),
        _rule(_INVISIBLE_CHARS + "+", lambda _: ""),
        Substitution(_build_homoglyph_map()),
        _rule(f"([ -~]){_OVERLAY_CHARS}+", lambda match: match[1], cue=_OVERLAY_CHARS),
        _build_spelled_digits_rewrite(),
        # Skip a digit word that follows a number and a period, since it starts a new sentence.
        _rule(
            rf"\b(?<![0-9]\. )({digit})\b(?:[ -](?={digit}\b))?",
            lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
            cue=rf"\b({'|'.join(_DIGIT_WORDS)})\b",
        ),
        _rule(r"\bplus ?(?=[0-9])", lambda _: "+", cue=r"\bplus ?[0-9]"),
        _rule(
            r"(?<!\S)(?:[a-z0-9._+-] ){1,64}+@(?: [a-z0-9.-](?!\w)){3,}+",
            lambda match: match[0].replace(" ", ""),
            cue=" @ ",
        ),
        _rule(_bracketed_pattern("dash|hyphen|minus"), lambda _: "-"),
        _rule(_bracketed_pattern("underscore"), lambda _: "_"),
        _rule(
            _bracketed_pattern("at|ät|arobase|arroba|@")
            + "| (?:@|arobase|arroba) |_at_",
            lambda _: "@",
        ),
        # A bare "at" is a common word, so replace it only when it is uppercase within lowercase
        # text or precedes a domain that is also obfuscated.
        _rule(r"(?-i:(?<=[a-z0-9]) AT (?=[a-z]))", lambda _: "@", cue="(?-i: AT )"),
        _rule(
            rf" at (?!(?:the|an?|this|that) )(?=[a-z0-9.-]++(?:{dot}))",
            lambda _: "@",
            cue=dot,
        ),
        _rule(dot, lambda _: "."),
    )

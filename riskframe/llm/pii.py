"""Detect and mask plain or obfuscated PII: emails, IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from riskframe.llm.batches import (
    lengths_to_offsets,
    from_list_array,
    map_texts,
    row_indices,
)
from riskframe.llm.corpus import clean_text_column
from riskframe.llm.transducers import Transducer, standard_transducers

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "value": pa.string(),
    "disguised": pa.bool_(),
}
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, disguised: boolean>>"


class Span(NamedTuple):
    """A PII match with its code point offsets (end exclusive) and deobfuscated value."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= sum(map(str.isdigit, value)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the valid leftmost non-overlapping matches of each PII kind, in linear time."""
    # Match emails backwards from the @, since a forward search would rescan every long word.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_plausible(kind: str, deobfuscated: str) -> bool:
    """Check that a deobfuscated match is not a false positive like "3 @ 4.50" or repeated "oh"."""
    if kind == "email":
        return deobfuscated.rpartition(".")[2].isalpha()
    return len(set(filter(str.isdigit, deobfuscated))) > 1 or kind == "ip"


def _find_line_spans(line: str, transducers: Sequence[Transducer]) -> list[Span]:
    spans = {
        match: Span(*match, line[match[1] : match[2]], False)
        for match in _find_identifiers(line)
    }
    deobfuscated, alignments = line, []
    for transducer in transducers:
        deobfuscated, alignment = transducer.apply(deobfuscated)
        alignments.append(alignment)
    for kind, start, end in (
        _find_identifiers(deobfuscated) if deobfuscated != line else ()
    ):
        value = deobfuscated[start:end]
        if _is_plausible(kind, value):
            for alignment in reversed(alignments):
                start, end = alignment.source_span(start, end)
            spans.setdefault((kind, start, end), Span(kind, start, end, value, True))
    return sorted(
        spans.values(),
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _find_spans(
    texts: pa.Array, transducers: Sequence[Transducer], cue: str
) -> list[list[Span]]:
    """Return the PII spans for each text.

    Spans never cross line breaks, so only lines matching the ``cue`` prefilter regex are scanned.
    """
    lines, bounds = from_list_array(pc.split_pattern(texts, "\n"))
    candidate_indices = np.flatnonzero(pc.match_substring_regex(lines, cue))
    text_indices = row_indices(bounds)[candidate_indices]
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = line_starts[candidate_indices] - line_starts[bounds[text_indices]]
    spans = [[] for _ in range(len(texts))]
    for line, text_index, offset in zip(
        lines.take(candidate_indices).to_pylist(), text_indices, offsets.tolist()
    ):
        for span in _find_line_spans(line, transducers):
            spans[text_index].append(
                span._replace(start=span.start + offset, end=span.end + offset)
            )
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _build_span_finder(transducers: Sequence[Transducer] | None) -> partial:
    transducers = standard_transducers() if transducers is None else transducers
    prefilter_pattern = "|".join(
        ["[0-9@]", *(transducer.cue for transducer in transducers)]
    )
    return partial(_find_spans, transducers=transducers, cue=prefilter_pattern)


def _map_text_column(text_column: str, func, return_type: str) -> Column:
    # Use large slices because the prefilter regex is recompiled for each one.
    return map_texts(clean_text_column(text_column), func, return_type, size=8 << 20)


def find_personal_data(
    docs: DataFrame,
    transducers: Sequence[Transducer] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` with the kind, start, end and deobfuscated value of each PII match.

    Each text is scanned as is, then again after deobfuscation by ``transducers``. Spans found only
    in the second pass are flagged as ``disguised`` and mapped back to offsets in the original text.
    IP addresses must have octets of at most 255, card numbers 14 to 19 digits that pass the Luhn
    check, and phone numbers a plus sign and 10 to 15 digits.

    Spans may overlap and are sorted by start, kind (in ``PII_KINDS`` order) and end. Null or empty
    text has no spans. Rows are processed independently, without a shuffle.
    """
    find_spans = _build_span_finder(transducers)
    arrow_type = pa.list_(pa.struct(_SPAN_FIELDS))
    spans = _map_text_column(
        text_column,
        lambda texts: pa.array(find_spans(texts), arrow_type),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("pii_spans", spans)


def mask_personal_data(
    docs: DataFrame,
    transducers: Sequence[Transducer] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace the PII detected by ``find_personal_data`` with placeholders such as ``<EMAIL>``.

    Overlapping spans merge into one placeholder of the first span's kind. Null text becomes empty.
    """
    find_spans = _build_span_finder(transducers)

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), find_spans(texts)), pa.string()
        )

    return docs.withColumn(
        text_column, _map_text_column(text_column, mask_texts, "string")
    )

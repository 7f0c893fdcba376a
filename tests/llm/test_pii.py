"""Test detection and masking of plain and obfuscated PII. All addresses and numbers are fake."""

import hashlib
import random
import re

from riskframe.llm.pii import PII_KINDS, find_personal_data, mask_personal_data
from riskframe.llm.queries import personal_data_report
from tests.llm.support import collect_sorted, make_documents_df, read_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATED_PII_CASES = [
    ("email", "jane [at] example [dot] org", "jane@example.org"),
    ("email", "jane DOT doe at mail dot example dot com", "jane.doe@mail.example.com"),
    ("email", "jаne＠exа\u200bmple．org", "jane@example.org"),
    ("email", "jane(аt)example.org", "jane@example.org"),
    ("email", "jane AT example.org", "jane@example.org"),
    ("ip", "one nine two dot zero dot two dot Seven", "192.0.2.7"),
    ("ip", "192[.]0[.]2[.]1", "192.0.2.1"),
    ("card", "four one one one 1111 １１１１ 𝟏𝟏𝟏𝟏", "4111 1111 1111 1111"),
    ("phone", "plus one (two-zero-two) 555 ٠١٤٣", "+1 (202) 555 0143"),
    ("email", "&#106;ane&#x40;example&period;or&#103;", "jane@example.org"),
    ("email", "jane%40example%2Eorg", "jane@example.org"),
    ("email", "j a n e @ e x a m p l e . o r g", "jane@example.org"),
    (
        "email",
        "j [underscore] doe arroba my (dash) example punto org",
        "j_doe@my-example.org",
    ),
    ("email", "jane (ät) example (Punkt) org", "jane@example.org"),
    (
        "email",
        "".join(f"{letter}\u0336" for letter in "jane@example.org"),
        "jane@example.org",
    ),
    ("ip", "un neuf deux point zéro point deux point sept", "192.0.2.7"),
    ("ip", "❶❾❷.0.2.7\ufe0f\u20e3", "192.0.2.7"),
    ("card", "cuatro uno uno uno 1111 1111 1111", "4111 1111 1111 1111"),
    ("phone", "plus one two oh two triple five oh one four three", "+12025550143"),
    ("phone", "plus eins zwei null zwei fünf fünf fünf 0143", "+1202555 0143"),
]


def reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (k, m) for k, pattern in PATTERNS.items() for m in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@@...+-_ (é😀\na0",
        "25",
        "256",
        "b.c",
        "4111111111111111",
        "+1 202 555",
        " one ",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)] + [
        "1.2.3.4.5.6.7.0008"
    ]
    spans_per_doc = collect_sorted(
        find_personal_data(make_documents_df(spark, texts)), "pii_spans"
    )
    plain_spans = [
        [span[:3] for span in spans if not span.disguised] for spans in spans_per_doc
    ]
    assert plain_spans == [reference_pii_spans(text) for text in texts]
    assert {span[0] for spans in plain_spans for span in spans} == set(PII_KINDS)


def test_obfuscated_spans_have_exact_source_offsets(spark):
    prefix = "😀 é\u200b two dot\nsix\u00ad lines, write: "
    texts = [
        f"{prefix}{obfuscated}\u200b, or not"
        for _, obfuscated, _ in OBFUSCATED_PII_CASES
    ]
    spans_per_doc = collect_sorted(
        find_personal_data(make_documents_df(spark, texts)), "pii_spans"
    )
    assert spans_per_doc == [
        [(kind, len(prefix), len(prefix) + len(obfuscated), plain, True)]
        for kind, obfuscated, plain in OBFUSCATED_PII_CASES
    ]


def test_no_false_positives_on_prose_or_very_long_tokens(spark):
    texts = [
        "Look at example.com, or at the dot com bubble: one or two of 3 @ 4.50, ſix plus five.",
        "a" * 1_000_000 + "@",
        "1" * 1_000_000 + ".2.3.4",
        " " * 500_000 + "@a" * 100_000,
        None,
    ]
    assert (
        collect_sorted(find_personal_data(make_documents_df(spark, texts)), "pii_spans")
        == [[]] * 5
    )


def test_digit_words_in_prose_do_not_create_or_extend_matches(spark):
    texts = [
        "oh " * 16
        + "and "
        + "null " * 16
        + "we look at some point later, 50%40 &#10; &#0;",
        "Call +1 202 555 0143. One of us will answer.",
        "Au +1 202 555 0143 un ami répond.",
        "uno dos " * 100_000 + "a " * 100_000 + "@ b",
    ]
    spans_per_doc = collect_sorted(
        find_personal_data(make_documents_df(spark, texts)), "pii_spans"
    )
    phone = ["+1 202 555 0143"]
    assert [[span.value for span in spans] for spans in spans_per_doc] == [
        [],
        phone,
        phone,
        [],
    ]


def test_masking_merges_overlapping_spans(spark):
    texts = ["To jоhn@example.org\nfrom 192.0.2.1.", "nothing", None]
    masked = collect_sorted(mask_personal_data(make_documents_df(spark, texts)), "text")
    assert masked == ["To <EMAIL>\nfrom <IP>.", "nothing", ""]


def test_report_lists_hashes_and_counts_plain_spans(spark, medium_dir):
    for row, text in zip(
        collect_sorted(personal_data_report(spark, medium_dir)), read_texts(medium_dir)
    ):
        spans = reference_pii_spans(text)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            spans_str,
            hashlib.sha256(spans_str.encode()).hexdigest(),
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )

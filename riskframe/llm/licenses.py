"""Licence notice detection using conditional compression.

Candidate blocks are extracted around legal keywords. Each block is compressed without a dictionary,
then with each template as a raw zstandard dictionary. A smaller output means that the template
shares wording with the block. Templates with enough compression gain are ranked and then verified
with a word-level diff.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import Match, SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from riskframe.llm.batches import map_texts
from riskframe.llm.corpus import clean_text_column
from riskframe.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W0-9_]+")
_SPELLING_VARIANTS = {"licence": "license", "v": "version", "https": "http"}
# Matches a negation just before a licence statement, as in "this is not released under ...".
_NEGATION = re.compile(r"\b(not|never|no longer) (\w+ )?\Z", re.IGNORECASE)
# Adding or removing any of these words changes which licence is meant or what it grants.
_DISTINGUISHING_WORDS = frozenset(
    "no not never neither nor without only later lesser affero apache mozilla gnu mit isc bsd nc nd"
    " sa attribution commercial noncommercial noderivatives sharealike advertising".split()
)
# Templates up to this length use smaller blocks so that their small byte savings are detectable.
_SHORT_TEMPLATE_LENGTH = 120
# Faster compression levels skip input positions and can miss a short statement.
_COMPRESSION_LEVEL = 12
# Pad the input: zstandard does not search the last bytes for matches, and stores the input
# uncompressed if the gain is small.
_PADDING = bytes(32)
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "gain": pa.float64(),
        "rank": pa.int32(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
    }
)
_NOTICES_SCHEMA = (
    "array<struct<license: string, form: string, start: int, end: int, gain: double, rank: int,"
    " missing_words: array<string>, added_words: array<string>>>"
)


@dataclass(frozen=True)
class LicenseScan:
    """Templates and matching thresholds for licence detection.

    ``cues`` is a regex for the keywords around which blocks are extracted, and must match in every
    template. A template is a candidate if it saves at least ``min_gain`` times as many bytes on a
    block as on its own text. A match is confirmed if the missing and added words total at most
    ``max_difference`` of the template's length, and none of them is a version number, a negation or
    part of a licence name.
    """

    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES
    cues: str = (
        r"licen[cs]|copyright|rights\W+reserved|permission|redistribut|warrant|liab(le|ility)"
        r"|public\W+domain|creative\W+commons|\bcc(0|\W+by)"
    )
    min_gain: float = 0.15
    max_difference: float = 0.15

    def __post_init__(self):
        for template in self.templates:
            if not re.search(self.cues, template.wording, re.IGNORECASE):
                raise ValueError(
                    f"no cue matches the {template.form} of {template.license}"
                )


class Notice(NamedTuple):
    license: str
    form: str
    start: int
    end: int
    gain: float
    rank: int
    missing_words: list[str]
    added_words: list[str]


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _SPELLING_VARIANTS.get(word, word)


def _best_match_sequence(matches: list[Match]) -> list[Match]:
    """Return the consecutive matches that minimize the number of missing and added words."""
    best_matches = []
    best_score = 0
    start = 0
    score = 0
    for index, match in enumerate(matches):
        gap = match.b - matches[index - 1].b - matches[index - 1].size if index else 0
        if score <= gap:
            start, score, gap = index, 0, 0
        score += match.size - gap
        if score > best_score:
            best_matches = matches[start : index + 1]
            best_score = score
    return best_matches


def _diff_words(
    template_words: list[str], block_words: list[str], matches: list[Match]
) -> tuple[list, list]:
    """Return the unmatched template words and the block words inserted between ``matches``."""
    matched_indices = {
        match.a + offset for match in matches for offset in range(match.size)
    }
    missing = [
        word
        for index, word in enumerate(template_words)
        if index not in matched_indices
    ]
    added = [
        word
        for prev, curr in pairwise(matches)
        for word in block_words[prev.b + prev.size : curr.b]
    ]
    return missing, added


class _Scanner:
    """Scanner for templates of similar length, built inside the task that uses its compressors."""

    def __init__(self, scan: LicenseScan):
        self.scan = scan
        self.cues = re.compile(scan.cues, re.IGNORECASE)
        self.wordings = [
            list(map(_normalize_word, _WORD.findall(t.wording))) for t in scan.templates
        ]
        self.longest = round(max(map(len, self.wordings)) * (1 + scan.max_difference))
        # Add 50% to the maximum keyword distance to allow for indentation and comment markers.
        self.reach = 3 * max(map(self._longest_reach, scan.templates)) // 2
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=32 * self.longest,
            min_match=5,
            write_content_size=False,
        )
        self.alone = zstandard.ZstdCompressor(compression_params=params)
        self.primed, self.own_savings = [], []
        for template_words in self.wordings:
            content = self._content(template_words)
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            bytes_saved = len(self.alone.compress(content)) - len(
                compressor.compress(content)
            )
            self.primed.append(compressor)
            self.own_savings.append(max(bytes_saved, 1))

    @staticmethod
    def _content(words: list[str]) -> bytes:
        return _PADDING + f" {' '.join(words)} ".encode() + _PADDING

    def _longest_reach(self, template: LicenseTemplate) -> int:
        """Return the maximum distance from any character in a template to its nearest keyword."""
        starts = [keyword.start() for keyword in self.cues.finditer(template.wording)]
        half_gaps = ((curr - prev + 1) // 2 for prev, curr in pairwise(starts))
        return max(starts[0], len(template.wording) - starts[-1], *half_gaps)

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield blocks of words around keywords, overlapping by the maximum notice length."""
        regions = []
        for keyword in self.cues.finditer(text):
            if not regions or keyword.start() - self.reach > regions[-1][1]:
                regions.append([max(keyword.start() - self.reach, 0), 0])
            regions[-1][1] = keyword.end() + self.reach
        for start, end in regions:
            words = list(_WORD.finditer(text, start, end))
            for offset in range(0, max(len(words) - self.longest, 1), self.longest):
                yield words[offset : offset + 2 * self.longest]

    def _winners(self, words: list[str]) -> list[tuple[int, float]]:
        """Return ``(index, gain)`` for each template that meets ``min_gain``, highest gain first."""
        content = self._content(words)
        sizes = np.array(
            [len(compressor.compress(content)) for compressor in self.primed]
        )
        gains = (len(self.alone.compress(content)) - sizes) / self.own_savings
        ranked = np.argsort(-gains, kind="stable")
        return [
            (index, gains[index])
            for index in ranked
            if gains[index] >= self.scan.min_gain
        ]

    def _confirm(self, template_words: list[str], words: list[str]) -> Iterator[tuple]:
        """Yield each template match's first and last word index and its missing and added words."""
        max_edits = self.scan.max_difference * len(template_words)
        remaining = list(words)
        while len(set(template_words).difference(remaining)) <= max_edits:
            matcher = SequenceMatcher(None, template_words, remaining, autojunk=False)
            matches = _best_match_sequence(matcher.get_matching_blocks()[:-1])
            missing, added = _diff_words(template_words, remaining, matches)
            if not matches or len(missing) + len(added) > max_edits:
                return
            start = matches[0].b
            end = matches[-1].b + matches[-1].size
            if _DISTINGUISHING_WORDS.isdisjoint(missing + added) and not any(
                w[0].isdigit() for w in missing
            ):
                yield start, end - 1, missing, added
            remaining[start:end] = [""] * (end - start)

    def confirmed(self, text: str) -> Iterator[tuple[int, Notice]]:
        """Yield ``(score, notice)`` for each confirmed notice.

        The score is the number of matched words minus the number of missing and added words.
        """
        for block in self._blocks(text):
            words = [_normalize_word(word[0]) for word in block]
            for rank, (index, gain) in enumerate(self._winners(words), 1):
                (spdx, form, _), template_words = (
                    self.scan.templates[index],
                    self.wordings[index],
                )
                for first, last, missing, added in self._confirm(template_words, words):
                    start = block[first].start()
                    end = block[last].end()
                    if form == "statement" and _NEGATION.search(
                        text, max(start - 40, 0), start
                    ):
                        continue
                    notice = Notice(spdx, form, start, end, gain, rank, missing, added)
                    yield len(template_words) - 2 * len(missing) - len(added), notice


def _build_scanners(scan: LicenseScan) -> list[_Scanner]:
    short = [
        template
        for template in scan.templates
        if len(template.wording) <= _SHORT_TEMPLATE_LENGTH
    ]
    long = [template for template in scan.templates if template not in short]
    return [
        _Scanner(replace(scan, templates=group)) for group in (short, long) if group
    ]


def _find_notices(text: str, scanners: list[_Scanner]) -> list[Notice]:
    """Return the confirmed notices in a text, keeping the highest-scoring where they overlap."""
    scored_notices = [item for scanner in scanners for item in scanner.confirmed(text)]
    covered, selected = np.zeros(len(text), bool), []
    for _, notice in sorted(scored_notices, key=lambda item: (-item[0], item[1].rank)):
        if not covered[notice.start : notice.end].any():
            covered[notice.start : notice.end] = True
            selected.append(notice)
    return sorted(selected, key=lambda notice: notice.start)


def find_licenses(
    docs: DataFrame, scan: LicenseScan = LicenseScan(), text_column: str = "text"
) -> DataFrame:
    """Add a ``license_notices`` column with each text's confirmed notices, ordered by position.

    Each notice has its ``license`` and ``form``, its ``start`` and ``end`` offsets in code points,
    its template's compression ``gain`` and ``rank``, and the ``missing_words`` and ``added_words``
    relative to the template. Matching ignores case, punctuation, line breaks and comment markers.
    Ties between templates are broken by rank, then by their order in ``scan``.

    Null or empty texts have no notices. Rows are processed independently, without a shuffle.
    """

    def detect_notices(texts: pa.Array) -> pa.Array:
        notices = [[] for _ in range(len(texts))]
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, scan.cues, ignore_case=True)
        )
        scanners = _build_scanners(scan)
        for row in candidate_rows:
            notices[row] = _find_notices(texts[row].as_py(), scanners)
        return pa.array(notices, pa.list_(_NOTICE_TYPE))

    # Use large slices because the compressors are rebuilt for each one.
    notices = map_texts(
        clean_text_column(text_column), detect_notices, _NOTICES_SCHEMA, size=32 << 20
    )
    return docs.withColumn("license_notices", notices)

"""Test the filtered set join against a brute-force comparison of all windows and passages."""

import random

import pytest

from riskframe.llm.decontamination import ContainmentRule, mark_contamination
from tests.llm.support import (
    make_df,
    collect_sorted,
    make_documents_df,
    make_text,
    words,
)


def reference_contamination_matches(text, items, rule):
    def ngrams(sequence, width):
        return [
            tuple(sequence[i : i + width])
            for i in range(max(len(sequence) - width + 1, 1))
        ]

    spans, matched_ids = set(), set()
    for item_id, item in items:
        for passage in ngrams(item.split(), rule.passage_words or 1000):
            width = min(rule.shingle_words, len(passage))
            passage_shingles = set(ngrams(passage, width))
            for start, window in enumerate(ngrams(text.split(), len(passage))):
                overlap = len(passage_shingles & set(ngrams(window, width)))
                if 100 * overlap >= rule.min_percent * len(passage_shingles):
                    if window == passage or not rule.verbatim:
                        spans.add((start, start + len(window)))
                        matched_ids.add(item_id)
    return (
        sorted(spans),
        sorted(matched_ids),
        len({pos for span in spans for pos in range(*span)}),
    )


@pytest.mark.parametrize(
    "rule",
    [
        ContainmentRule(),
        ContainmentRule(None, 3, 60, False),
        ContainmentRule(6, 2, 80, False),
    ],
    ids=["verbatim runs", "whole items", "loose runs"],
)
def test_filtered_join_matches_brute_force(spark, rule):
    rng = random.Random(3)

    def random_words(n):
        return rng.choices("abcd", [5, 3, 1, 1], k=n)

    items = [
        (n, " ".join(random_words(size)))
        for n, size in enumerate([4, 7, 10, 11, 18, 30])
    ]
    texts = []
    for _ in range(60):
        excerpt = rng.choice(items)[1].split()[rng.randrange(3) :]
        excerpt[rng.randrange(len(excerpt))] = rng.choice("ab")
        prefix = random_words(rng.choice([0, 9, 33]))
        suffix = random_words(rng.choice([0, 20]))
        texts.append(" ".join(prefix + excerpt + suffix))
    marked_df = mark_contamination(
        make_documents_df(spark, texts), make_df(spark, "benchmark", items), rule
    )
    actual = [
        (row.hit_spans, row.item_ids, row.n_hit) for row in collect_sorted(marked_df)
    ]
    assert actual == [
        reference_contamination_matches(text, items, rule) for text in texts
    ]
    assert 10 < sum(n_hit > 0 for *_, n_hit in actual) < 60


def test_matching_ignores_case_and_punctuation_and_requires_ten_words(spark):
    item = [word.replace("é", "e").replace("ß", "s") for word in words(12, "item")]
    texts = [
        f"{make_text(50_000, 0)} {'-, '.join(item[1:]).upper()}",
        " ".join(item[:9] + ["other"] + item[3:]),
        None,
    ]
    benchmark = make_df(spark, "benchmark", [(7, " ".join(item))] * 2)
    hit_row, clean_row, null_row = collect_sorted(
        mark_contamination(make_documents_df(spark, texts), benchmark)
    )
    assert (hit_row.hit_spans, hit_row.n_hit) == (
        [(50_000, 50_010), (50_001, 50_011)],
        11,
    )
    assert (hit_row.item_ids, hit_row.containment) == ([7], 1.0)
    assert not clean_row.contaminated and (
        null_row.n_words,
        null_row.n_hit,
        null_row.item_ids,
    ) == (0, 0, [])

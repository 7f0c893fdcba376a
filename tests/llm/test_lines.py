"""Test quality rules and per-host boilerplate removal against hand-computed results."""

import pyarrow as pa
import pytest

from riskframe.llm.batches import map_texts
from riskframe.llm.line_dedup import drop_boilerplate
from riskframe.llm.quality import QUALITY_METRICS, QualityRules, apply_quality_rules
from tests.llm.support import make_df, collect_sorted, make_documents_df, make_text
from tests.support import LARGE_DATA_CONF, settings


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    rows = [
        (0, "menu\nfirst\n menu\t\n", "a"),
        (1, "menu", "a"),
        (2, "tie\nmenu\n", "a"),
        (3, "tie\n", "a"),
        (4, "menu\nelsewhere", "b"),
        (5, None, None),
        (6, "ad\nsix", None),
        (7, "seven\nad", None),
    ]
    pages = collect_sorted(
        drop_boilerplate(make_df(spark, "documents", rows), max_ratio=0.5, min_pages=2)
    )
    expected = [
        "first\n",
        "",
        "tie\n",
        "tie\n",
        "menu\nelsewhere",
        None,
        "six",
        "seven",
    ]
    assert [page.text for page in pages] == expected
    assert [page.removed_lines for page in pages] == [
        [0, 2],
        [0],
        [1],
        [],
        [],
        [],
        [0],
        [1],
    ]


def test_duplicate_pages_can_count_once_without_python_udfs(spark):
    pages = make_documents_df(spark, ["much copied"] * 6 + ["other"])
    assert collect_sorted(drop_boilerplate(pages), "text") == [""] * 6 + ["other"]
    result_df = drop_boilerplate(pages, copies_count_once=True)
    assert collect_sorted(result_df, "text") == ["much copied"] * 6 + ["other"]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_reassembles_text_with_many_lines_without_truncation(spark):
    lines = [f"line {n}" for n in range(100_000)]
    pages = make_documents_df(spark, ["\n".join(lines), "\n".join(lines[::2])])
    pages = drop_boilerplate(pages, 0.9, min_pages=2)
    assert collect_sorted(pages, "text") == ["\n".join(lines[1::2]), ""]


def test_map_texts_limits_arrow_batch_size(spark):
    docs = spark.range(20, numPartitions=1).selectExpr("repeat('x', 1000000) AS text")
    batch_sizes = map_texts(
        docs.text, lambda texts: pa.array([len(texts)] * len(texts)), "long", 1 << 30
    )
    assert max(docs.select(batch_sizes).collect()) <= (5,)


def test_quality_metrics_match_hand_computed_values(spark):
    phrase = "a b c d e f g h"
    docs = make_documents_df(
        spark,
        [
            f"{phrase} é#\n\n{phrase} é#\n\n<x>",
            None,
            make_text(19, 0),
            make_text(20, 0),
        ],
    )
    example_doc, null_doc, short_doc, min_length_doc = collect_sorted(
        apply_quality_rules(docs)
    )
    assert [example_doc[name] for name in QUALITY_METRICS] == [19, 23, 4, 1, 18]
    assert [null_doc[name] for name in QUALITY_METRICS] == [
        0
    ] * 5 and null_doc.clean_text == ""
    assert [doc.kept for doc in (example_doc, null_doc, short_doc, min_length_doc)] == [
        False,
        False,
        False,
        True,
    ]


def test_removes_frequent_lines_and_rejects_depleted_documents(spark):
    banner = (
        "Posted on {} March: do subscribe to our newsletter, and tell all your friends"
    )
    long_notice = make_text(30, "notice")
    rows = [
        (0, f"{banner.format(11)}\n{make_text(25, 0)}", "a"),
        (1, f"{make_text(19, 1)}\n  {banner.format(27).upper()}!!", "a"),
        (2, f"{banner.format(30)}\n{long_notice}\n{make_text(43, 2)}", "a"),
        (3, f"{long_notice}\n{make_text(30, 3)}\n---", "a"),
        (4, f"{long_notice}\n{make_text(40, 4)}\ntwice only\n---", "a"),
        (5, f"{make_text(20, 5)}\ntwice only\n---", "a"),
        (6, f"{banner.format(11)}\n{make_text(10, 6)}", "b"),
        *((n, make_text(30, "copied"), "a") for n in range(7, 12)),
    ]
    docs = collect_sorted(
        apply_quality_rules(make_df(spark, "documents", rows), QualityRules(2))
    )
    assert [doc.removed_lines for doc in docs] == [[0], [1], [0, 1], [0], [0]] + [
        []
    ] * 7
    assert [doc.doc_id for doc in docs if doc.depleted] == [1, 2]
    assert [doc.doc_id for doc in docs if not doc.kept] == [1, 2]
    assert (docs[0].clean_text, docs[2].n_removed_words) == (make_text(25, 0), 44)


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_large_host_uses_only_document_count_threshold(spark, limits):
    notices = (
        [make_text(25, "over the limit")] * 11
        + [make_text(25, "at the limit")] * 10
        + [""] * 400
    )
    texts = [f"{make_text(20, n)}\n{notice}" for n, notice in enumerate(notices)]
    with settings(spark, limits):
        docs = collect_sorted(apply_quality_rules(make_documents_df(spark, texts)))
    assert [doc.removed_lines for doc in docs] == [[1]] * 11 + [[]] * 410
    assert [doc.doc_id for doc in docs if doc.depleted] == [*range(11)]

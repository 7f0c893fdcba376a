"""Test reports against their reference SQL, and operator invariants on edge-case input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.llm import queries, queries_sql
from riskframe.llm.decontamination import mark_contamination
from riskframe.llm.language_model import LanguageModelTrainer
from riskframe.llm.licenses import find_licenses
from riskframe.llm.line_dedup import drop_boilerplate
from riskframe.llm.near_duplicates import group_near_duplicates
from riskframe.llm.pii import find_personal_data
from riskframe.llm.quality import apply_quality_rules
from riskframe.llm.toxicity import ToxicityTrainer
from tests.llm.support import EDGE_CASE_TEXTS, make_df, make_text, run_sql
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

QUERIES_WITH_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.contamination_report: queries_sql.CONTAMINATION,
    queries.archive_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.texts_without_boilerplate: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
}
QUERIES_WITHOUT_SQL = [
    queries.personal_data_report,
    queries.license_report,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.token_round_trip,
]
# Each operator is keyed by the name of one column it adds.
OPERATORS = {
    "pii_spans": find_personal_data,
    "component_id": group_near_duplicates,
    "kept": apply_quality_rules,
    "license_notices": find_licenses,
    "n_hit": lambda docs: mark_contamination(
        docs, docs.filter("doc_id = 3"), item_id_column="id"
    ),
    "removed_lines": drop_boilerplate,
    "score": lambda docs: LanguageModelTrainer(hash_bits=8, n_rounds=1)
    .fit(docs)
    .score(docs),
    "toxicity": lambda docs: ToxicityTrainer().fit(docs, "doc_id").score(docs),
    "token_ids": lambda docs: queries.load_tokenizer().encode(docs),
}
PASSTHROUGH_COLUMNS = (
    "key",
    "_key",
    "_KEY_",
    "_found",
    "_value",
    "_shard",
    "id",
    "host",
    "lines",
    "a.b",
)


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_reports_match_reference_sql(spark, medium_dir, report):
    assert_same_rows(
        report(spark, medium_dir), run_sql(QUERIES_WITH_SQL[report], medium_dir)
    )


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_reports_match_reference_sql_on_edge_cases_without_broadcasts(
    spark, odd_corpus, report
):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            report(spark, odd_corpus), run_sql(QUERIES_WITH_SQL[report], odd_corpus)
        )


@pytest.mark.parametrize("report", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_tables_produce_empty_reports(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(spark, added):
    duplicate_row = (50, make_text(30, 1), "host")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (50, "other"),
        (None, None),
        (None, "x"),
    ]
    # The last text deliberately contains invalid UTF-8.
    docs = make_df(spark, "documents", rows).unionByName(
        spark.sql("SELECT 60L AS doc_id, string(X'61FF20C3') AS text"),
        allowMissingColumns=True,
    )
    docs = docs.withColumns(
        {name: F.lit(name) for name in (*PASSTHROUGH_COLUMNS, added.upper())}
    )
    result_df = OPERATORS[added](docs)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    result_rows = result_df.collect()
    assert Counter(row[:-1] for row in docs.collect()) == Counter(
        tuple(row[name] for name in docs.columns[:-1]) for row in result_rows
    )
    first, second = (row[added] for row in result_rows if row.text == duplicate_row[1])
    assert first == second != added.upper()

"""Test the pipeline from raw documents to tokens, both end to end and per stage."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from riskframe.llm.queries import load_tokenizer
from riskframe.sources.outputs import Output, StaleOutputError
from tests.llm.support import make_df, collect_sorted, make_text, write_corpus


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    bodies = [make_text(40, n) for n in range(17)]
    documents = [
        *((n, f"Comments: {n % 10}\n{bodies[n]}", "large", "en") for n in range(12)),
        *((n, f"{bodies[n]}\nHome", "small", "en") for n in range(12, 17)),
        (20, "too short", "large"),
        (21, f"{bodies[0]} and a tail", "small"),
        *((n, bodies[1], "small") for n in range(22, 30)),
        (30, f"{make_text(30, 'own')} {make_text(12, 'item')}", "small"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(1, make_text(12, "item"))]
    )
    tokens_df = run(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted(load_tokenizer().decode(tokens_df), "decoded") == bodies
    assert all(collect_sorted(tokens_df, "round_trips"))
    outputs = [
        collect_sorted(Output(spark, f"{tmp_path}/out").table(name).read())
        for name, _ in STAGES
    ]
    assert [len(rows) for rows in outputs] == [27, 27, 18, 17, 17]
    assert (outputs[0][0].text, outputs[0][12].text) == (
        bodies[0],
        f"{bodies[12]}\nHome",
    )
    assert (outputs[1][12].text, outputs[1][12].n_chars) == (
        bodies[12],
        len(bodies[12]),
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_nulls_duplicates_and_extra_columns(
    spark, odd_corpus, name, stage
):
    expected_ids = {"quality_rules": [3, 3, None], "near_dedup": [1, 2, 3, None]}
    rows = [
        (1, None),
        (2, ""),
        *[(3, make_text(30, "twice"))] * 2,
        (None, make_text(60_000, "long")),
    ]
    extra_columns = (
        "kept",
        "key",
        "row",
        "removed_lines",
        "contaminated",
        "token_ids",
        "decoded",
    )
    docs = make_df(spark, "documents", rows).withColumns(
        dict.fromkeys(extra_columns, F.lit("foreign"))
    )
    result_df = stage(spark, docs, odd_corpus)
    assert collect_sorted(result_df, "doc_id") == expected_ids.get(
        name, [1, 2, 3, 3, None]
    )
    assert stage is STAGES[-1][1] or tuple(result_df.columns) == DOCUMENT_COLUMNS


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert run(spark, empty_corpus).collect() == []


def test_failed_run_resumes_unless_inputs_changed(spark, tmp_path, monkeypatch):
    def fail_while_writing(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped here").cast("string"))

    def run_stages(*stages):
        monkeypatch.setattr(
            "corpus_pipeline.STAGES", list(zip(("first", "last"), stages))
        )
        return run(spark, data_dir, f"{tmp_path}/out")

    documents = [(1, make_text(30, "kept")), (2, "too short")]
    data_dir = write_corpus(tmp_path, documents=documents)
    with pytest.raises(Exception, match="stopped here"):
        run_stages(STAGES[0][1], fail_while_writing)
    assert collect_sorted(run_stages(fail_while_writing, STAGES[-1][1]), "doc_id") == [
        1
    ]
    write_corpus(tmp_path, documents=documents, benchmark=[(1, "a new item")])
    with pytest.raises(StaleOutputError):
        run_stages(STAGES[0][1], STAGES[-1][1])

"""Test learning sentence toxicity scores from document labels. All toxic words are made up."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm.queries import toxicity_scores
from riskframe.llm.toxicity import NoisyOrLoss, ToxicityModel, ToxicityTrainer
from tests.llm.support import (
    collect_sorted,
    make_documents_df,
    read_texts,
    words,
    write_corpus,
)

VOCABULARY = words(300, "plain")


def make_labelled_docs(spark):
    """Build labelled documents; every fourth is toxic and has one word starting with "zorgl"."""
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        sentences = [rng.choices(VOCABULARY, k=6) for _ in range(rng.randint(1, 12))]
        if doc_id % 4 == 0:
            rng.choice(sentences).append("zorgl" + rng.choice(VOCABULARY))
        texts.append(". ".join(map(" ".join, sentences)))
    return make_documents_df(spark, texts).withColumn(
        "toxic", F.expr("int(doc_id % 4 = 0)")
    )


@pytest.mark.parametrize("bound", [100_000, 150], ids=["all rows", "a sample"])
def test_locates_toxic_sentence_in_very_long_text(spark, tmp_path, bound):
    ToxicityTrainer(max_documents=bound).fit(make_labelled_docs(spark)).save(
        spark, f"{tmp_path}/m.json"
    )
    padding = f"{' '.join(VOCABULARY[:5])} İ😀! " * 5000
    texts = [
        f"{padding}You ZORGLESQUE thing, v1.2\n{padding}",
        padding,
        "",
        None,
        "...",
    ]
    model = ToxicityModel.load(spark, f"{tmp_path}/m.json")
    toxic_row, *clean_rows = collect_sorted(
        model.score(make_documents_df(spark, texts))
    )
    ((start, end, score),) = toxic_row.toxic_sentences
    assert (
        texts[0][start:end] == "You ZORGLESQUE thing, v1.2"
        and toxic_row.toxicity >= score > 0.9
    )
    assert [(row.is_toxic, row.toxic_sentences) for row in clean_rows] == [
        (False, [])
    ] * 4
    assert [row.toxicity for row in clean_rows[1:]] == pytest.approx(
        [1 - np.exp(-model.leak)] * 3
    )


def test_learns_toxic_word_that_only_cooccurs_with_more_frequent_one(spark):
    docs = make_labelled_docs(spark)
    paired_text = F.expr(
        "if(doc_id % 8 = 0, replace(text, 'zorgl', 'quibbuxo zorgl'), text)"
    )
    model = ToxicityTrainer().fit(docs.withColumn("text", paired_text))
    word_score, empty_score = collect_sorted(
        model.score(make_documents_df(spark, ["quibbuxo", ""])), "toxicity"
    )
    assert word_score > 100 * empty_score


def test_loss_matches_noisy_or_likelihood_and_numerical_gradient():
    bags = {
        "label": [True, False, True],
        "sentences": [[0, 0, 2], [1], []],
        "features": [[0, 1, 1], [0], []],
    }
    loss = NoisyOrLoss(pa.table(bags))
    parameters = np.array([0.7, 1.9, np.log(0.1)])
    p_sentence_clean = [
        (1 + np.exp(-4)) / (1 + np.exp(logits)) for logits in ([-1.4, -2.1], [-3.3], [])
    ]
    p_doc_clean = [np.exp(-0.1) * np.prod(probs) for probs in p_sentence_clean]
    value, gradient = loss(parameters)
    assert value == pytest.approx(
        -np.log([1 - p_doc_clean[0], p_doc_clean[1], 1 - p_doc_clean[2]]).sum()
    )
    numerical_gradient = [
        (loss(parameters + step)[0] - value) / 1e-7 for step in 1e-7 * np.eye(3)
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = (
        toxicity_scores(spark, medium_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    labelled = scores.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    test_set = labelled[labelled.held_out]
    positive_rates = test_set.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.5 and positive_rates[0] < 0.05

    flipped_labels = zip(
        labelled.doc_id, labelled.toxic ^ labelled.held_out.astype(int)
    )
    flipped_dir = write_corpus(
        tmp_path, documents=enumerate(read_texts(medium_dir)), labels=flipped_labels
    )
    assert collect_sorted(toxicity_scores(spark, flipped_dir), "score") == list(
        scores.score
    )

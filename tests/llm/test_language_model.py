"""Test the language model's token counts, probability normalisation and held-out likelihood."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from riskframe.llm.language_model import LanguageModel, LanguageModelTrainer
from riskframe.llm.maxent import FAN_OUT, MaxEnt, WordClasses
from riskframe.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    read_texts,
)

SMALL_TRAINER = LanguageModelTrainer(hash_bits=12, listed_words=60, n_rounds=2)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def assert_counts_are_exact(rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        expected = sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        assert row.base_score == pytest.approx(expected, 1e-11)
    return counts.total()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = collect_sorted(language_model_scores(spark, medium_dir))
    texts = read_texts(medium_dir)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    train_texts = [text for row, text in zip(rows, texts) if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        assert_counts_are_exact(rows, texts, train_texts)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8


def test_unlisted_tokens_are_counted_and_untrained_model_matches_baseline(spark):
    model = replace(SMALL_TRAINER, n_rounds=0).fit(
        make_documents_df(spark, EDGE_CASE_TEXTS[:-2] + EDGE_CASE_TEXTS[-1:])
    )
    rows = collect_sorted(model.score(make_documents_df(spark, EDGE_CASE_TEXTS)))
    assert_counts_are_exact(
        rows, EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[:-2] + EDGE_CASE_TEXTS[-1:]
    )
    assert len(model.lexicon.tokens) <= 60
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], 1e-6
    )


def test_learns_skip_grams_with_same_scores_after_repartition_and_reload(
    spark, tmp_path
):
    rng = random.Random(0)
    trigrams = [
        f"open{n % 9} noise{rng.randrange(20)} close{n % 9}" for n in range(30_000)
    ]
    docs = make_documents_df(
        spark, [" ".join(rng.sample(trigrams, 30)) for _ in range(1000)]
    )
    eval_docs = make_documents_df(
        spark, ["open1 unheard close1", "open1 unheard close2"]
    )
    model = SMALL_TRAINER.fit(docs)
    matched_score, mismatched_score = collect_sorted(model.score(eval_docs), "score")
    assert matched_score > mismatched_score + 1
    SMALL_TRAINER.fit(docs.repartition(7)).save(str(tmp_path))
    reloaded = LanguageModel.load(spark, str(tmp_path))
    assert collect_sorted(reloaded.score(eval_docs), "score") == [
        matched_score,
        mismatched_score,
    ]


def test_learns_bigrams_of_unlisted_words_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    bigrams = [f"first{n} second{n}" for n in range(100)]
    docs = make_documents_df(
        spark, [" ".join(rng.choices(bigrams, k=30)) + " stop" for _ in range(1000)]
    )
    model = replace(
        SMALL_TRAINER, features=((1,),), listed_words=2, sub_classes=1000
    ).fit(docs)
    assert len(model.lexicon.tokens) == 2
    next_tokens = [*" ".join(bigrams).split(), "stop", "unheard"]
    eval_texts = ["first1 second1 first2 second2", "first1 second2 first2 second1"]
    matched_score, swapped_score = collect_sorted(
        model.score(make_documents_df(spark, eval_texts)), "score"
    )
    assert matched_score > swapped_score + 1

    # An offset longer than the text makes all contexts identical, so end-token scores cancel out.
    no_context_model = replace(
        model, settings=replace(model.settings, features=((9,),))
    )
    end_score, *scores = collect_sorted(
        no_context_model.score(make_documents_df(spark, ["", *next_tokens])), "score"
    )
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in scores
    ) == pytest.approx(1, 1e-5)
    oov_scores = collect_sorted(
        no_context_model.score(
            make_documents_df(spark, [f"new{n}" for n in range(50)])
        ),
        "score",
    )
    assert oov_scores == pytest.approx([scores[-1]] * 50)


def test_words_in_large_vocabulary_get_distinct_scores(spark):
    vocabulary = [f"word{n}" for n in range(100_000)]
    docs = make_documents_df(spark, [" ".join(vocabulary[n::500]) for n in range(500)])
    model = LanguageModelTrainer(hash_bits=12, n_rounds=1).fit(docs)
    assert (
        len(
            set(
                collect_sorted(
                    model.score(make_documents_df(spark, vocabulary[-100:])), "score"
                )
            )
        )
        == 100
    )


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = replace(SMALL_TRAINER, n_rounds=1).fit(make_documents_df(spark, []))
    (row,) = model.score(make_documents_df(spark, ["some words"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )


@pytest.mark.parametrize("n_words", [1, 2, FAN_OUT, FAN_OUT + 1, 700])
def test_next_word_probabilities_sum_to_one(n_words):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(256, FAN_OUT)).astype(np.float32)
    model = MaxEnt(
        WordClasses.of(1 / np.arange(1, n_words + 1)), SMALL_TRAINER.features, weights
    )
    sequences = np.column_stack(
        [np.tile(rng.integers(0, n_words, 3), (n_words, 1)), range(n_words)]
    )
    scores = model.log10_probabilities(sequences.ravel(), np.arange(n_words + 1) * 4)
    assert (10 ** scores[3::4]).sum() == pytest.approx(1, 1e-5)

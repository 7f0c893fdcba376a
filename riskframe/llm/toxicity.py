"""Toxicity scoring and toxic sentence detection using multiple-instance learning.

Labels are document-level only. A logistic model scores each sentence, and a document is toxic if
any of its sentences is (noisy-OR; Maron and Lozano-Pérez, 1998). Fitting that probability to the
labels trains the sentence model to identify the toxic sentences. One *leak* term per document
accounts for labels that no sentence explains, so that length alone never makes a text toxic.

Sentence features are lowercased words plus their prefixes and suffixes, so the model generalizes
to unseen forms of an abusive stem.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.draws import SEED, uniform
from riskframe.llm.batches import (
    from_list_array,
    map_slices,
    map_texts,
    row_indices,
    row_sums,
    to_list_array,
)
from riskframe.llm.corpus import (
    column,
    row_key,
    clean_text_column,
    with_derived_columns,
)
from riskframe.llm.words import ALPHANUMERIC_LOWER_TABLE, BYTE_MASKS, WordBatch, mix64
from riskframe.sources.folders import ScratchSpace, read_json, write_json

_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = (4, 6)
# Bits left unused by a feature hash, so that feature selection can pack a document index with it.
_SPARE_BITS = 22
# Intercept of the sentence model: the logit when no feature matches.
_BIAS = -4.0
_SLICE_BYTES = 1 << 20
_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_RESULT_SCHEMA = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
_BAG_SCHEMA = "draw double, content long, label boolean, sentences array<int>, features array<int>"


class _Sentences:
    """A batch of texts split into sentences at newlines and at .!? followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = words = WordBatch(pc.utf8_lower(texts), ALPHANUMERIC_LOWER_TABLE)
        raw = words.raw
        terminators = np.flatnonzero(
            ((raw == ord(".")) | (raw == ord("!")) | (raw == ord("?")))[:-1]
        )
        breaks = np.append(
            terminators[raw[terminators + 1] <= ord(" ")],
            np.flatnonzero(raw == ord("\n")),
        )
        self.word_bounds = np.union1d(
            np.searchsorted(words.starts, breaks), words.bounds
        )
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ID and the feature hashes of each distinct word, with -1 if absent."""
        word_ids, hashes = pd.factorize(self.words.hashes)
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))
        starts = self.words.starts[word_positions]
        ends = self.words.ends[word_positions]
        prefixes = self.words.lanes(starts, ends)
        candidates = [
            (hashes, 0),
            *((prefixes & BYTE_MASKS[n], n) for n in _PREFIX_BYTES),
        ]
        candidates += [
            (~self.words.lanes(np.maximum(ends - n, starts), ends), n)
            for n in _SUFFIX_BYTES
        ]
        features = [
            np.where(
                ends - starts > n,
                (mix64(values) >> np.uint64(_SPARE_BITS + 1)).view(int),
                -1,
            )
            for values, n in candidates
        ]
        return word_ids, np.column_stack(features)

    def spans(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the ``chosen`` sentences, from first to last word.

        Offsets are in code points, relative to the text that contains the sentence.
        """
        continuations = np.flatnonzero(self.words.raw & 0xC0 == 0x80)
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (
                self.words.byte_bounds[row_indices(self.bounds)[chosen]],
                self.words.starts[self.word_bounds[chosen]],
                self.words.ends[self.word_bounds[chosen + 1] - 1],
            )
        )
        return starts - text_starts, ends - text_starts


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    """Count the total and toxic documents in a batch that contain each feature."""
    sentences = _Sentences(batch["text"])
    word_ids, features = sentences.features()
    nonempty_docs = np.flatnonzero(sentences.words.counts)
    doc_indices = np.repeat(
        np.arange(len(nonempty_docs)), sentences.words.counts[nonempty_docs]
    )
    pairs = features[word_ids] << _SPARE_BITS | doc_indices[:, None]
    pairs = np.sort(pairs[pairs >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.flatnonzero(np.diff(pairs >> _SPARE_BITS, prepend=-1, append=-2))
    is_toxic = np.asarray(batch["label"])[nonempty_docs][
        pairs & ((1 << _SPARE_BITS) - 1)
    ]
    return {
        "feature": pairs[offsets[:-1]] >> _SPARE_BITS,
        "n": np.diff(offsets),
        "n_toxic": row_sums(is_toxic, offsets),
    }


def _build_bags(batch: pa.RecordBatch, chosen: pd.Index) -> dict:
    """Encode each document as occurrences of the ``chosen`` features and their sentence IDs."""
    sentences = _Sentences(batch["text"])
    word_ids, features = sentences.features()
    feature_ids = chosen.get_indexer(features.ravel()).reshape(features.shape)
    word_positions = np.flatnonzero((feature_ids >= 0).any(axis=1)[word_ids])
    rows, cols = np.nonzero(feature_ids[word_ids[word_positions]] >= 0)
    word_positions = word_positions[rows]
    sentence_ids = np.searchsorted(sentences.word_bounds, word_positions, "right")
    offsets = np.searchsorted(word_positions, sentences.words.bounds)
    return {
        **{name: batch[name] for name in ("draw", "content", "label")},
        "sentences": to_list_array(sentence_ids.astype(np.int32), offsets),
        "features": to_list_array(
            feature_ids[word_ids[word_positions], cols].astype(np.int32), offsets
        ),
    }


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's -log(1 - p) under the logistic model, shifted to 0 at zero weight."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


class NoisyOrLoss:
    """Negative log-likelihood of labeled bags under the noisy-OR model.

    A document is toxic with probability 1 - exp(-H), where H is the leak term plus the sum of its
    sentence hazards.
    """

    def __init__(self, bags: pa.Table):
        self.labels = bags["label"].to_numpy()
        sentence_ids, offsets = from_list_array(bags["sentences"].combine_chunks())
        keys = row_indices(offsets) << 32 | sentence_ids.to_numpy()
        unique_keys, self.sentences = np.unique(keys, return_inverse=True)
        self.owners = unique_keys >> 32
        self.features = (
            from_list_array(bags["features"].combine_chunks())[0]
            .to_numpy()
            .astype(np.intp)
        )

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and gradient. ``parameters`` holds the weights followed by log(leak)."""
        weights = parameters[:-1]
        leak = np.exp(parameters[-1])
        weight_sums = np.bincount(self.sentences, weights[self.features])
        doc_hazards = leak + np.bincount(
            self.owners, _compute_hazards(weight_sums), len(self.labels)
        )
        toxic_probs = -np.expm1(-doc_hazards)
        hazard_grad = np.where(self.labels, 1 - 1 / toxic_probs, 1)
        logit_grad = hazard_grad[self.owners] / (1 + np.exp(-_BIAS - weight_sums))
        weight_grad = np.bincount(
            self.features, logit_grad[self.sentences], len(weights)
        )
        gradient = np.append(weight_grad, hazard_grad.sum() * leak)
        return np.where(self.labels, -np.log(toxic_probs), doc_hazards).sum(), gradient


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains the sentence-level toxicity model.

    Feature selection runs in Spark on all labeled rows. It keeps up to ``max_features`` features
    that are overrepresented in toxic documents, with a likelihood-ratio statistic of at least
    ``min_evidence``. Weights are then fitted on a hash-based sample of at most ``max_documents``
    rows and about ``max_entries`` feature occurrences. Weights are non-negative, so padding cannot
    lower a sentence's score. The L2 term, ``penalty`` times half the sum of squared weights,
    spreads weight across words that co-occur in training, so each is still detected on its own.
    """

    max_features: int = 2_000
    min_evidence: float = 12.0
    max_documents: int = 100_000
    max_entries: int = 2_000_000
    penalty: float = 0.002
    n_steps: int = 300

    def fit(
        self,
        labeled_docs: DataFrame,
        label_column: str = "toxic",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "ToxicityModel":
        """Fit a model on rows labeled 1 or 0, ignoring rows with a null label.

        Rows are not deduplicated, and IDs are used only for sampling. If there are no toxic rows,
        the model scores every text close to 0.
        """
        text = clean_text_column(text_column)
        label = column(label_column).cast("boolean")
        train_df = labeled_docs.select(
            uniform(SEED, "toxicity sample", row_key(id_column, text)).alias("draw"),
            F.xxhash64(text, label).alias("content"),
            label.alias("label"),
            text.alias("text"),
        ).where("label IS NOT NULL")
        with ScratchSpace(labeled_docs.sparkSession) as scratch:
            features = self._screen(train_df)
            bags = map_slices(
                train_df, partial(_build_bags, chosen=pd.Index(features)), _BAG_SCHEMA
            )
            sample = self._sample(scratch.store(bags))
        *weights, log_leak = self._descend(NoisyOrLoss(sample), len(features)).tolist()
        nonzero_weights = {
            feature: weight
            for feature, weight in zip(features.tolist(), weights)
            if weight
        }
        return ToxicityModel(nonzero_weights, math.exp(log_leak))

    def _screen(self, train_df: DataFrame) -> np.ndarray:
        (toxic_rate,) = train_df.select(F.avg(F.col("label").cast("int"))).first()
        if not toxic_rate or toxic_rate == 1:
            return np.zeros(0, np.int64)
        counts = map_slices(
            train_df,
            _count_document_frequencies,
            "feature long, n long, n_toxic long",
            size=_SLICE_BYTES,
        )
        n, n_toxic = F.sum("n"), F.sum("n_toxic")

        def g_test_term(observed: Column, expected: Column) -> Column:
            return F.when(
                observed > 0, 2 * observed * F.log(observed / expected)
            ).otherwise(0)

        g_statistic = g_test_term(n_toxic, n * toxic_rate) + g_test_term(
            n - n_toxic, n * (1 - toxic_rate)
        )
        top_features = (
            counts.groupBy("feature")
            .agg(F.when(n_toxic > n * toxic_rate, g_statistic).alias("evidence"))
            .where(F.col("evidence") >= self.min_evidence)
            .orderBy(F.desc("evidence"), "feature")
            .limit(self.max_features)
        )
        return np.array([row.feature for row in top_features.collect()], np.int64)

    def _sample(self, bags: DataFrame) -> pa.Table:
        n_bags, n_entries = bags.select(F.count("*"), F.sum(F.size("features"))).first()
        fraction = min(
            self.max_documents / max(n_bags, 1), self.max_entries / (n_entries or 1)
        )
        sampled_bags = (
            bags.where(F.col("draw") < fraction)
            .orderBy("draw")
            .limit(self.max_documents)
        )
        return sampled_bags.toArrow().sort_by("content")

    def _descend(self, loss: NoisyOrLoss, n_features: int) -> np.ndarray:
        """Minimize the regularized loss with Rprop (Riedmiller and Braun, 1993)."""
        penalties = np.append(np.full(n_features, self.penalty), 0)
        lower_bounds = np.append(np.zeros(n_features), -12)
        parameters = np.append(np.zeros(n_features), -3)
        step_sizes = np.full(len(parameters), 0.1)
        prev_signs = np.zeros(len(parameters))
        for _ in range(self.n_steps):
            signs = np.sign(loss(parameters)[1] + penalties * parameters + 1e-12)
            sign_product = signs * prev_signs
            step_sizes = (
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1)
            ).clip(1e-6, 0.5)
            prev_signs = np.where(sign_product < 0, 0, signs)
            parameters = (parameters - prev_signs * step_sizes).clip(lower_bounds, 30)
        return parameters


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model that scores a sentence from the sum of its ``weights``, keyed by feature hash."""

    weights: dict[int, float]
    leak: float

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self.weights), np.int64), np.array(
            [*self.weights.values(), 0.0]
        )

    def _judge(
        self, texts: pa.Array, threshold: float, sentence_threshold: float
    ) -> pa.Array:
        sentences = _Sentences(texts)
        word_ids, features = sentences.features()
        index, weights = self._table
        word_weights = (
            weights[index.get_indexer(features.ravel())]
            .reshape(features.shape)
            .sum(axis=1)
        )
        weight_sums = row_sums(word_weights[word_ids], sentences.word_bounds)
        hazards = _compute_hazards(weight_sums)
        doc_scores = -np.expm1(-self.leak - row_sums(hazards, sentences.bounds))

        doc_indices = row_indices(sentences.bounds)
        sentence_scores = -np.expm1(-hazards)
        is_toxic_sentence = sentence_scores >= sentence_threshold
        needs_fallback = (doc_scores >= threshold) & (
            row_sums(is_toxic_sentence, sentences.bounds) == 0
        )
        flagged = np.flatnonzero(
            is_toxic_sentence | needs_fallback[doc_indices] & (weight_sums > 0)
        )
        fields = [*sentences.spans(flagged), sentence_scores[flagged]]
        spans = pa.StructArray.from_arrays(fields, _SENTENCE_TYPE.names).cast(
            _SENTENCE_TYPE
        )
        spans = to_list_array(spans, np.searchsorted(flagged, sentences.bounds))
        return pa.StructArray.from_arrays([doc_scores, spans], ["score", "sentences"])

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.7,
        sentence_threshold: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Add ``toxicity`` (0 to 1), ``is_toxic`` (score >= ``threshold``) and ``toxic_sentences``.

        ``toxic_sentences`` holds the code point offsets and score of each sentence that reaches
        ``sentence_threshold``. If a toxic document has none, it falls back to all sentences that
        contribute to the score. Null or empty text is scored from the leak term alone. Rows are
        processed independently, without a shuffle.
        """
        score_batch = partial(
            self._judge, threshold=threshold, sentence_threshold=sentence_threshold
        )

        def build_output_columns(prediction: Column) -> dict[str, Column]:
            return {
                "toxicity": prediction.score,
                "is_toxic": prediction.score >= threshold,
                "toxic_sentences": prediction.sentences,
            }

        predictions = map_texts(
            clean_text_column(text_column), score_batch, _RESULT_SCHEMA, _SLICE_BYTES
        )
        return with_derived_columns(docs, predictions, build_output_columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(
            spark, path, {"weights": list(self.weights.items()), "leak": self.leak}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = read_json(spark, path)
        return cls(dict(saved["weights"]), saved["leak"])

"""Train a maximum-entropy language model on a full corpus and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token
appended. Tokens are identified by a 64-bit hash. Every training token is counted in a table that
grows with the corpus, and context features use each token's own hash. The softmax outputs are the
frequent tokens, hash buckets (sub-classes) for the remaining rare tokens, and one unknown token.
Tokens in the same bucket split its probability in proportion to their count + 0.5, so all
probabilities sum to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.cluster import materialize
from riskframe.llm.batches import (
    from_binary,
    map_slices,
    row_sums,
    slice_batches,
    to_binary,
    to_list_array,
)
from riskframe.llm.corpus import row_key, clean_text_column, join_results
from riskframe.llm.maxent import FAN_OUT, MaxEnt, WordClasses
from riskframe.llm.words import WHITESPACE_LOWER_TABLE, WordBatch
from riskframe.sources.folders import ScratchSpace, read_json, write_json

_EOS_TOKEN = 0
_SMOOTHING = 0.5
# Weight updates are shuffled in _N_BLOCKS blocks; a task sums at most _FAN_IN updates per block.
_N_BLOCKS, _FAN_IN = 32, 128
# Bytes of token hashes that a shard permutes and trains on at a time.
_STEP_BYTES = 2 << 20
_UPDATE_SCHEMA = "block long, shard long, change binary"
_SCORED_SCHEMA = (
    "key string, n_tokens long, n_known long, base_score double, score double, "
    "rest array<struct<token: long, lift: float>>"
)

_FeatureOffsets = tuple[tuple[int, ...], ...]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(texts, WHITESPACE_LOWER_TABLE)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _EOS_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=8 << 20):
        tokens = np.concatenate(
            [_tokenize(sub_batch["text"])[0] for sub_batch in slice_batches([batch])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "n"]
        )


@dataclass(frozen=True)
class _Vocabulary:
    """The broadcast vocabulary: frequent tokens by descending count, and buckets for rare tokens.

    Word IDs are assigned to the frequent tokens, then the non-empty buckets, then the unknown
    token. ``masses`` holds their smoothed counts, and ``hashed`` maps each bucket to its word ID.
    """

    tokens: np.ndarray
    hashed: np.ndarray
    masses: np.ndarray
    classes: WordClasses
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, counts: DataFrame, max_frequent: int, n_buckets: int) -> Self:
        # Include whole frequency levels at a time to cap the vocabulary size without a sort.
        level = F.floor(8 * F.log2("n"))
        histogram = counts.groupBy(level).agg(F.count("*"), F.sum("n")).collect()
        min_level, n_distinct = math.inf, 0
        for level_value, level_size, _ in sorted(histogram, reverse=True):
            n_distinct += level_size
            if n_distinct <= max_frequent:
                min_level = level_value
        smoothed = counts.withColumn("mass", F.col("n") + _SMOOTHING)
        frequent = smoothed.where(level >= min_level).select("token", "mass").toArrow()
        frequent = frequent.sort_by([("mass", "descending"), ("token", "ascending")])
        bucket = F.pmod("token", F.lit(n_buckets)).alias("sub_class")
        buckets = (
            smoothed.where(level < min_level)
            .groupBy(bucket)
            .agg(F.sum("mass").alias("mass"))
        )
        buckets = buckets.toArrow().sort_by("sub_class")
        masses = np.concatenate([frequent["mass"], buckets["mass"], [_SMOOTHING]])
        bucket_word_ids = np.full(n_buckets, len(masses) - 1, np.int32)
        bucket_word_ids[buckets["sub_class"].to_numpy()] = len(frequent) + np.arange(
            len(buckets)
        )
        tokens = frequent["token"].to_numpy()
        n_tokens = sum(total for *_, total in histogram)
        return cls(
            tokens,
            bucket_word_ids,
            masses,
            WordClasses.of(masses),
            n_tokens,
            n_distinct,
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @property
    def total_mass(self) -> float:
        return self.n_tokens + _SMOOTHING * (self.n_distinct + 1)

    @property
    def unknown(self) -> int:
        return len(self.masses) - 1

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        """Map token hashes to the model's word IDs."""
        word_ids = self._index.get_indexer(tokens)
        rare_indices = np.flatnonzero(word_ids < 0)
        word_ids[rare_indices] = self.hashed[tokens[rare_indices] % len(self.hashed)]
        return word_ids


def _encode(batch: pa.RecordBatch) -> dict:
    return {"draw": batch["draw"], "tokens": to_binary(*_tokenize(batch["text"]))}


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    shared_lexicon: Broadcast,
    features: _FeatureOffsets,
    weights: Broadcast,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Run one training pass over a shard and yield the weight delta, split into blocks."""
    vocab = shared_lexicon.value
    local_model = MaxEnt(vocab.classes, features, weights.value.copy())
    shard_id = None
    usage_counts = np.ones(len(local_model.weights), np.float32)
    for batch in slice_batches(batches, "tokens", _STEP_BYTES):
        tokens, offsets = from_binary(batch["tokens"], np.int64)
        local_model.learn(vocab.look_up(tokens), offsets, tokens, rate, usage_counts)
        shard_id = batch["shard"][0].as_py()
    if shard_id is not None:
        delta = (local_model.weights - weights.value).ravel()
        blocks = to_binary(delta, np.arange(_N_BLOCKS + 1) * (len(delta) // _N_BLOCKS))
        columns = [np.arange(_N_BLOCKS), np.full(_N_BLOCKS, shard_id), blocks]
        yield pa.record_batch(columns, ["block", "shard", "change"])


def _sum_updates(key: tuple[pa.Scalar, ...], updates: pa.Table) -> pa.Table:
    deltas, _ = from_binary(
        updates.sort_by("shard")["change"].combine_chunks(), np.float32
    )
    total = deltas.reshape(len(updates), -1).sum(axis=0)
    block, group = (value.as_py() for value in key)
    return pa.table({"block": [block], "shard": [group], "change": [total.tobytes()]})


def _average_updates(updates: DataFrame, n_shards: int) -> np.ndarray | float:
    """Average the shards' weight deltas by tree aggregation; only the result reaches the driver."""
    n_groups = n_shards
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _FAN_IN)
        grouped = updates.withColumn("group", F.col("shard") % n_groups).groupBy(
            "block", "group"
        )
        updates = grouped.applyInArrow(_sum_updates, _UPDATE_SCHEMA)
    blocks = updates.toArrow().sort_by("block")["change"].combine_chunks()
    total, _ = from_binary(blocks, np.float32)
    return total.reshape(-1, FAN_OUT) / n_shards if len(total) else 0.0


def _score(
    batch: pa.RecordBatch,
    shared_lexicon: Broadcast,
    features: _FeatureOffsets,
    weights: np.ndarray,
) -> dict:
    """Score texts, treating all but the frequent tokens as unknown.

    ``rest`` lists the rare tokens that may have been seen in training, for later correction. A
    token's ``lift`` is how much more its context favours its bucket than the unknown token.
    """
    vocab = shared_lexicon.value
    model = MaxEnt(vocab.classes, features, weights)
    tokens, offsets = _tokenize(batch["text"])
    word_ids = vocab.look_up(tokens)
    is_frequent = word_ids < len(vocab.tokens)
    masked_ids = np.where(is_frequent, word_ids, vocab.unknown)
    log_masses = np.log10(vocab.masses[masked_ids])
    scores = model.log10_probabilities(masked_ids, offsets, tokens)
    rare_indices = np.flatnonzero(word_ids != masked_ids)
    lifts = (
        model.log10_probabilities(word_ids, offsets, tokens, rare_indices)
        - scores[rare_indices]
    )
    lifts -= np.log10(vocab.masses[word_ids[rare_indices]] / _SMOOTHING)
    rare_tokens = pa.record_batch(
        {"token": tokens[rare_indices], "lift": lifts.astype(np.float32)}
    )
    return {
        "key": batch["key"],
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(is_frequent, offsets),
        "base_score": row_sums(log_masses - math.log10(vocab.total_mass), offsets),
        "score": row_sums(scores, offsets),
        "rest": to_list_array(
            rare_tokens.to_struct_array(), np.searchsorted(rare_indices, offsets)
        ),
    }


@dataclass(frozen=True)
class LanguageModelTrainer:
    """Model and training hyperparameters.

    ``features`` lists the context word offsets of each feature: by default a bigram, a trigram and
    two skip-bigrams. Features are hashed into ``2 ** hash_bits`` rows of weights. Counts for at
    most ``listed_words`` frequent tokens are broadcast; the rest are looked up with a join. These
    rare tokens are also predicted from context, through ``sub_classes`` hash buckets.

    Each text is trained on once, in one of ``n_rounds`` rounds. A round is partitioned into at
    least ``min_shards`` shards of up to roughly ``shard_tokens`` tokens. Every shard takes gradient
    steps from the same initial weights, and the deltas are averaged (McDonald et al., "Distributed
    Training Strategies for the Structured Perceptron", 2010).
    """

    features: _FeatureOffsets = ((1,), (1, 2), (2,), (3,))
    hash_bits: int = 17
    listed_words: int = 500_000
    sub_classes: int = 1 << 20
    n_rounds: int = 3
    min_shards: int = 4
    shard_tokens: int = 3_000_000
    rate: float = 0.2

    def __post_init__(self):
        if self.sub_classes < 1:
            raise ValueError("sub_classes must be positive")

    def fit(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. A null or empty text is a single EOS token.

        Shard assignment and ordering are derived from row hashes, so the model is unaffected by the
        partitioning of ``docs`` or by task retries.
        """
        text = clean_text_column(text_column)
        texts = docs.select(
            F.xxhash64(row_key(id_column, text)).alias("draw"), text.alias("text")
        )
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token long, n long"
        )
        counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
        vocab = _Vocabulary.of(counts, self.listed_words, self.sub_classes)
        weights = np.zeros((1 << self.hash_bits, FAN_OUT), np.float32)
        broadcast = docs.sparkSession.sparkContext.broadcast
        broadcast_vocab = broadcast(vocab)
        n_shards = math.ceil(vocab.n_tokens / max(self.n_rounds, 1) / self.shard_tokens)
        n_shards = max(n_shards, self.min_shards)
        train = partial(
            _train_shard, shared_lexicon=broadcast_vocab, features=self.features
        )
        for round_index in range(self.n_rounds):
            round_texts = texts.where(
                F.pmod("draw", F.lit(self.n_rounds)) == round_index
            )
            encoded = map_slices(round_texts, _encode, "draw long, tokens binary")
            encoded = encoded.withColumn(
                "shard", F.pmod(F.hash("draw"), F.lit(n_shards))
            )
            shards = encoded.repartitionById(n_shards, "shard").sortWithinPartitions(
                "draw"
            )
            broadcast_weights = broadcast(weights)
            train_round = partial(
                train,
                weights=broadcast_weights,
                rate=self.rate / math.sqrt(1 + round_index),
            )
            weights = weights + _average_updates(
                shards.mapInArrow(train_round, _UPDATE_SCHEMA), n_shards
            )
            broadcast_weights.destroy()
        return LanguageModel(self, counts, broadcast_vocab, weights)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, consisting of the full token count table and a fixed-size weight matrix."""

    settings: LanguageModelTrainer
    counts: DataFrame
    shared_lexicon: Broadcast
    weights: np.ndarray

    @property
    def lexicon(self) -> _Vocabulary:
        return self.shared_lexicon.value

    @property
    def train_tokens(self) -> int:
        return self.lexicon.n_tokens

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` (the log10 probability of the full text) and ``perplexity`` columns.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the
        smoothed unigram log10 probability. A null or empty text is a single EOS token, and
        duplicate rows get the same score. A model fitted on empty input has only the unknown token
        and gives every text a score of 0.
        """
        text = clean_text_column(text_column)
        key = row_key(id_column, text)
        texts = docs.select(key.alias("key"), text.alias("text"))
        with ScratchSpace(docs.sparkSession) as scratch:
            score_batch = partial(
                _score,
                shared_lexicon=self.shared_lexicon,
                features=self.settings.features,
                weights=self.weights,
            )
            scores = scratch.store(
                map_slices(texts, score_batch, _SCORED_SCHEMA).dropDuplicates(["key"])
            )
            rare_tokens = scores.select("key", F.inline("rest"))
            matched_tokens = rare_tokens.join(self.counts, "token")
            # Cast to decimal so that the sum does not depend on aggregation order.
            gain = F.log10(F.col("n") / _SMOOTHING + 1).cast("decimal(18, 15)")
            corrections = matched_tokens.groupBy("key").agg(
                F.count("*").alias("n_found"),
                F.sum(gain).cast("double").alias("gain"),
                F.sum(F.col("lift").cast("decimal(18, 12)"))
                .cast("double")
                .alias("lift"),
            )
            results = scratch.keep(
                scores.drop("rest").join(corrections, "key", "left").fillna(0)
            )

        def build_output_columns(result: Column) -> dict[str, Column]:
            total_score = result.score + result.gain + result.lift
            return {
                "n_tokens": result.n_tokens,
                "n_known": result.n_known + result.n_found,
                "base_score": result.base_score + result.gain,
                "score": total_score,
                "perplexity": F.pow(F.lit(10), -total_score / result.n_tokens),
            }

        return join_results(docs, key, results, build_output_columns)

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already exist."""
        spark = self.counts.sparkSession
        self.counts.write.parquet(f"{folder}/counts")
        blocks = enumerate(
            block.tobytes() for block in self.weights.reshape(_N_BLOCKS, -1)
        )
        weights = spark.createDataFrame(blocks, "block long, weights binary")
        weights.write.parquet(f"{folder}/weights")
        write_json(spark, f"{folder}/settings.json", asdict(self.settings))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings = LanguageModelTrainer(**read_json(spark, f"{folder}/settings.json"))
        counts = spark.read.parquet(f"{folder}/counts")
        vocab = _Vocabulary.of(counts, settings.listed_words, settings.sub_classes)
        blocks = spark.read.parquet(f"{folder}/weights").toArrow().sort_by("block")
        weights, _ = from_binary(blocks["weights"].combine_chunks(), np.float32)
        broadcast_vocab = spark.sparkContext.broadcast(vocab)
        return cls(settings, counts, broadcast_vocab, weights.reshape(-1, FAN_OUT))

"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), on signatures truncated to one byte per hash (Li and König, 2010).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from riskframe.llm.words import WHITESPACE_LOWER_TABLE, WordBatch, hash_combine, mix64


def _binomial_pmf(k: int, n: int, p: float) -> float:
    return math.exp(
        math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts with a Jaccard similarity of at least ``min_percent``.

    Similarity is computed over shingles of ``shingle_words`` words. The false negative rate for a
    pair exactly at the threshold is at most ``miss_probability``, split evenly between banding and
    pruning, and is much lower for more similar pairs. Each band has ``band_rows`` hashes. Pruning
    uses up to ``n_batches`` batches of ``batch_hashes`` separate hashes, so a band collision does
    not bias the test.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_probability: float = 1e-6
    band_rows: int = 4
    batch_hashes: int = 32
    n_batches: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must be 1 to 99, and miss_probability between 0 and 1"
            )

    @property
    def n_bands(self) -> int:
        band_miss_probability = 1 - (self.min_percent / 100) ** self.band_rows
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log(band_miss_probability)
        )

    @cached_property
    def min_matches(self) -> list[int]:
        """Minimum cumulative hash matches a pair needs to remain a candidate after each batch.

        Under a uniform prior and given m matches in n hashes, the posterior probability that the
        match rate is at least p is P(Binomial(n + 1, p) <= m). A pair is pruned when this falls
        below a cutoff. For a pair at the similarity threshold, that happens with probability at
        most cutoff / (1 - p).
        """
        similarity = self.min_percent / 100
        match_rate = similarity + (1 - similarity) / 256
        cutoff = self.miss_probability / 2 / self.n_batches * (1 - match_rate)
        thresholds = []
        for batch in range(1, self.n_batches + 1):
            n = batch * self.batch_hashes
            posteriors = accumulate(
                _binomial_pmf(m, n + 1, match_rate) for m in range(n + 1)
            )
            thresholds.append(sum(posterior < cutoff for posterior in posteriors))
        return thresholds

    def is_alike(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold, given their sizes and overlap."""
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count, LSH bucket per band, and signature."""
        words = WordBatch(texts, WHITESPACE_LOWER_TABLE)
        shingle_starts, shingles = words.ngrams(self.shingle_words, keep_short=True)
        bounds = np.searchsorted(shingle_starts, words.bounds)
        nonempty = np.flatnonzero(words.counts)
        sizes = np.zeros(len(texts), np.int64)
        for text_index in nonempty:
            sorted_shingles = np.sort(
                shingles[bounds[text_index] : bounds[text_index + 1]]
            )
            sizes[text_index] = 1 + np.count_nonzero(
                sorted_shingles[1:] != sorted_shingles[:-1]
            )

        n_band_hashes = self.n_bands * self.band_rows
        hash_ids = np.arange(1, n_band_hashes + self.n_batches * self.batch_hashes + 1)
        seeds = np.full(len(hash_ids), self.seed, np.uint64)
        values = shingles.astype(np.uint32)
        starts = bounds[nonempty]
        min_hashes = np.zeros((len(hash_ids), len(texts)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, hash_combine(seeds, hash_ids).astype(np.uint32) | 1
        ):
            row[nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )

        buckets = mix64(np.arange(self.n_bands, dtype=np.uint64))[:, None]
        for row in min_hashes[:n_band_hashes].reshape(self.band_rows, self.n_bands, -1):
            buckets = hash_combine(buckets, row)
        return (
            sizes,
            buckets.T.view(np.int64),
            mix64(min_hashes[n_band_hashes:]).T.astype(np.uint8),
        )

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate ``pairs`` (row indices into ``signatures``) that pass pruning.

        Most pairs are rejected after a single batch.
        """
        batches = signatures.reshape(len(signatures), self.n_batches, -1).swapaxes(0, 1)
        matches = np.zeros(len(pairs), np.int64)
        for batch, threshold in zip(batches, self.min_matches):
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            pairs = pairs[matches >= threshold]
            matches = matches[matches >= threshold]
            if not len(pairs):
                break
        return pairs

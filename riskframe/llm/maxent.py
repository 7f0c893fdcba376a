"""A hashed maximum-entropy language model, trained and evaluated within a single task.

Uses a class-based hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training",
2001): the model descends a tree of word classes until it reaches a word. Each node is a softmax
over ``FAN_OUT`` children. Their logits are their log frequencies plus one weight row per context
feature, indexed by hashing the feature with the class (Mikolov et al., "Strategies for Training
Large Scale Neural Network Language Models", 2011).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from riskframe.llm.batches import positions_in_row
from riskframe.llm.words import hash_combine, mix64

# Sixteen single-precision weights fill one cache line.
FAN_OUT = 16
_BATCH_TOKENS = 2048
# Reduces the step size for weight rows shared by many tokens in a batch, to avoid overshooting.
_DAMPING = 0.05


@dataclass(frozen=True)
class WordClasses:
    """A hierarchy of word classes, built as a Huffman tree so frequent words have short paths.

    Node ids cover words first, then classes. Node ``i`` is child ``seats[i] % FAN_OUT`` of class
    ``seats[i] // FAN_OUT``; the root's entry in ``seats`` is -1.
    """

    seats: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, frequencies: np.ndarray) -> Self:
        n_classes = max(1, -(-(len(frequencies) - 1) // (FAN_OUT - 1)))
        slots = np.full(len(frequencies) + n_classes, -1, np.int32)
        priors = np.zeros((n_classes, FAN_OUT))
        queue = np.argsort(frequencies, kind="stable")
        queue_freqs, n_built = frequencies[queue], 0
        n_children = len(frequencies) - (n_classes - 1) * (FAN_OUT - 1)
        while n_built < n_classes:
            # Nodes no more frequent than the next class are merged before it, so batch them.
            n_eligible = np.searchsorted(
                queue_freqs, queue_freqs[:n_children].sum(), "right"
            )
            class_ids = n_built + np.arange(n_eligible // FAN_OUT if n_built else 1)
            n_assigned = len(class_ids) * n_children
            slots[queue[:n_assigned]] = n_built * FAN_OUT + np.arange(n_assigned)
            child_freqs = queue_freqs[:n_assigned].reshape(len(class_ids), n_children)
            class_freqs = child_freqs.sum(axis=1)
            priors[class_ids, :n_children] = child_freqs / class_freqs[:, None]
            insert_indices = np.searchsorted(
                queue_freqs[n_assigned:], class_freqs, "right"
            )
            queue_freqs = np.insert(
                queue_freqs[n_assigned:], insert_indices, class_freqs
            )
            queue = np.insert(
                queue[n_assigned:], insert_indices, len(frequencies) + class_ids
            )
            n_built = n_built + len(class_ids)
            n_children = FAN_OUT
        with np.errstate(divide="ignore"):
            return cls(slots, np.log(priors).astype(np.float32))

    def choices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word position, class and child index of every step on each word's path."""
        class_slots = self.seats[-len(self.log_shares) :]
        positions = [np.arange(len(words))]
        slots = [self.seats[words]]
        while len(slots[-1]):
            parent_slots = class_slots[slots[-1] // FAN_OUT]
            positions.append(positions[-1][parent_slots >= 0])
            slots.append(parent_slots[parent_slots >= 0])
        return np.concatenate(positions), *np.divmod(np.concatenate(slots), FAN_OUT)


class _Decisions(NamedTuple):
    positions: np.ndarray
    members: np.ndarray
    rows: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy next-word model with hashed context features.

    ``features`` lists the lookback offsets of the context tokens for each feature template.
    Prediction targets are ``words``, using the ids in ``classes``. Contexts are built from
    ``tokens``, which can be arbitrary 64-bit integers and therefore need no vocabulary.
    """

    classes: WordClasses
    features: Sequence[Sequence[int]]
    weights: np.ndarray

    def _contexts(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Hash each token's context per feature template, without crossing text boundaries."""
        positions = positions_in_row(bounds)
        token_ids = tokens.astype(np.int64) + 1
        feature_seeds = mix64(np.arange(1, len(self.features) + 1, dtype=np.uint64))
        contexts = np.repeat(feature_seeds[:, None], len(tokens), axis=1)
        for context, lags in zip(contexts, self.features):
            for lag in lags:
                context[:] = hash_combine(
                    context, np.roll(token_ids, lag) * (positions >= lag)
                )
        return contexts

    def _batches(
        self, words: np.ndarray, contexts: np.ndarray, mixed: bool
    ) -> Iterator[_Decisions]:
        """Yield predictions in batches. With ``mixed``, each batch is strided across all texts."""
        n_batches = -(-len(words) // _BATCH_TOKENS)
        shift = np.uint64(65 - len(self.weights).bit_length())
        for index in range(n_batches):
            start, stride = (index, n_batches) if mixed else (index * _BATCH_TOKENS, 1)
            batch = slice(start, start + stride * _BATCH_TOKENS, stride)
            positions, classes, children = self.classes.choices(words[batch])
            multipliers = mix64(classes.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
            rows = (
                contexts[:, batch].take(positions, axis=1) * multipliers >> shift
            ).view(np.int64)
            scores = self.classes.log_shares.take(classes, axis=0)
            for feature_rows in rows:
                scores += self.weights.take(feature_rows, axis=0)
            np.exp(scores.clip(-50, 30, out=scores), out=scores)
            scores /= np.einsum("ij->i", scores)[:, None]
            yield _Decisions(start + stride * positions, children, rows, scores)

    def log10_probabilities(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        tokens: np.ndarray | None = None,
        indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return the log10 probability of each word at ``indices`` given the preceding tokens.

        By default, all words are scored and ``words`` also serves as the context tokens.
        """
        contexts = self._contexts(words if tokens is None else tokens, bounds)[
            :, indices
        ]
        log_probs = np.zeros(contexts.shape[1])
        for positions, targets, _, probs in self._batches(
            words[indices], contexts, mixed=False
        ):
            target_probs = probs[np.arange(len(targets)), targets]
            np.add.at(log_probs, positions, np.log10(target_probs, dtype=np.float64))
        return log_probs

    def learn(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        tokens: np.ndarray,
        rate: float,
        update_counts: np.ndarray,
    ) -> None:
        """Update the weights in place by gradient ascent on the log likelihood.

        Each row's step size decays with its entry in ``update_counts``, also updated in place.
        """
        # View pairs of weights as complex numbers to halve the number of scatter-adds.
        columns = self.weights.view(np.complex64).T
        contexts = self._contexts(tokens, bounds)
        for _, targets, rows, errors in self._batches(words, contexts, mixed=True):
            errors[np.arange(len(targets)), targets] -= 1
            old_counts = update_counts[rows]
            np.add.at(update_counts, rows.ravel(), np.float32(1))
            new_counts = update_counts[rows]
            steps = -rate / (np.sqrt(new_counts) + _DAMPING * (new_counts - old_counts))
            for feature_rows, step in zip(rows, steps):
                deltas = (errors * step[:, None]).view(np.complex64).T
                for column, delta in zip(columns, deltas):
                    np.add.at(column, feature_rows, delta)

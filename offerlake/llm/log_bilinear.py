"""A log-bilinear trigram language model, trained with noise-contrastive estimation (NCE).

See Mnih and Hinton, "A Scalable Hierarchical Distributed Language Model", 2008, and Mnih and Teh, "A Fast and Simple
Algorithm for Training Neural Probabilistic Language Models", 2012. A word is predicted as its path through a `WordTree`.
With an embedding r for each word and node, a bias b for each node, and a matrix C for each context position,

    P(child | node, u, v) = prior(child | node) * exp((r[u] C1 + r[v] C2) . r[child] + b[child]) / Z(node, u, v)

where u is the nearer context word and the prior is the unigram distribution. The prior is also the noise distribution,
so it cancels in training, which treats Z as 1. Scoring computes every Z exactly, at a cost independent of vocabulary size.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from offerlake.llm.word_tree import EncodedWords, WordTree

_NOISE_SAMPLES = 16
_NOISE_GROUP_SIZE = 128
_STEPS_PER_PASS = 256
_LEARNING_RATE = 0.1
_ADAGRAD_INITIAL_ACCUMULATOR = 4.0

# Added to every leaf so that the children of an empty node still have well-defined priors.
_EPSILON = 1e-15

# Sizes chosen for CPU cache locality: examples are shuffled in short contiguous runs, and contexts are sorted and then
# normalised in fixed-size batches.
_RUN_LENGTH = 8
_CONTEXT_SORT_SIZE = 65_536
_CONTEXT_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters, stored in one `table` so replicas can be averaged: the `tree` rows, then C1 and C2."""

    tree: WordTree
    table: np.ndarray

    @classmethod
    def untrained(cls, tree: WordTree, dimensions: int, seed: int) -> "LogBilinear":
        """Initialise a model close to its prior, in which each word weakly predicts similar words."""
        model = cls(
            tree, np.zeros((tree.n_rows + 2 * dimensions, dimensions + 1), np.float32)
        )
        embeddings, _, context_weights = model.parts()
        embeddings[:] = np.random.default_rng(seed).normal(0, 0.02, embeddings.shape)
        context_weights[:] = np.tile(np.eye(dimensions), (2, 1))
        return model

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embeddings, the biases, and C1 stacked on C2."""
        n_rows = self.tree.n_rows
        return (
            self.table[:n_rows, :-1],
            self.table[:n_rows, -1],
            self.table[n_rows:, :-1],
        )


class NoiseContrastiveTrainer:
    """Trains a copy of `model` with Adagrad to distinguish observed words from noise words sampled from the text."""

    def __init__(self, model: LogBilinear, seed: tuple[int, ...]):
        # An unpickled array has its own dtype instance, which sends `add.at` down a path that is ten times slower.
        self.model = replace(model, table=model.table.view(np.float32).copy())
        self._position_rows = np.arange(model.tree.n_rows, len(model.table))
        self._squares = np.full(
            len(model.table), _ADAGRAD_INITIAL_ACCUMULATOR, np.float32
        )
        self._row_slots = np.zeros(len(model.table), np.int32)
        self._random = np.random.default_rng(seed)

    @property
    def evidence(self) -> np.ndarray:
        """The accumulated squared gradients of each table row, a measure of how much it has been trained."""
        return self._squares - _ADAGRAD_INITIAL_ACCUMULATOR

    def learn(self, words: EncodedWords, trigrams: np.ndarray) -> None:
        """Train for one shuffled epoch. Each trigram holds indices into `words`: target, previous, second previous."""
        n_groups = math.ceil(len(trigrams) / _NOISE_GROUP_SIZE)
        word_slots = np.zeros(len(words.rows), np.int32)
        # Pad the last group with examples from the first.
        runs = np.resize(
            trigrams, (n_groups * _NOISE_GROUP_SIZE // _RUN_LENGTH, _RUN_LENGTH, 3)
        )
        groups = runs.take(self._random.permutation(len(runs)), axis=0).reshape(
            n_groups, -1, 3
        )
        noise = self._random.choice(trigrams[:, 0], (n_groups, _NOISE_SAMPLES))
        groups_per_step = math.ceil(n_groups / _STEPS_PER_PASS)
        for start in range(0, n_groups, groups_per_step):
            batch = groups[start : start + groups_per_step]
            word_ids, inverse = _unique_with_inverse(
                word_slots,
                batch[..., 0],
                batch[..., 1:],
                noise[start : start + groups_per_step],
            )
            self._step(words.rows.take(word_ids, axis=0).T, *inverse)

    def _step(
        self,
        word_rows: np.ndarray,
        targets: np.ndarray,
        contexts: np.ndarray,
        noise: np.ndarray,
    ) -> None:
        """Take one Adagrad step on groups of examples that share noise samples, updating only the rows they use."""
        table = self.model.table
        width = self.model.table.shape[1]
        rows, (node_indices,) = _unique_with_inverse(self._row_slots, word_rows)
        node_vectors = table.take(rows, axis=0)
        context_vectors = (
            node_vectors.take(node_indices, axis=0)
            .sum(axis=0)
            .take(contexts, axis=0)
            .reshape(-1, 2 * width)
        )
        # Pad for the bias column: biases are ignored in the context and multiplied by a constant 1 in the prediction.
        context_weights = np.zeros((2, width, width), np.float32)
        context_weights[:, :-1, :-1] = table[self._position_rows, :-1].reshape(
            2, width - 1, width - 1
        )
        context_weights = context_weights.reshape(-1, width)
        predicted = (context_vectors @ context_weights).reshape(*targets.shape, width)
        predicted[..., -1] = 1

        node_grads = np.zeros_like(node_vectors)
        word_grads = np.zeros((node_indices.shape[1], width), np.float32)
        level_grads = (
            _nce_gradients(
                predicted, node_vectors, level[targets], level[noise], node_grads
            )
            for level in node_indices[:-1]
        )
        predicted_grads = sum(level_grads).reshape(-1, width)
        _scatter_add_rows(word_grads, contexts, predicted_grads @ context_weights.T)
        _scatter_add_rows(
            node_grads, node_indices, np.tile(word_grads, (len(node_indices), 1))
        )
        weight_grads = (
            (context_vectors.T @ predicted_grads)
            .reshape(2, width, width)[:, :-1]
            .reshape(-1, width)
        )
        weight_grads[:, -1] = 0

        rows = np.append(rows, self._position_rows)
        grads = np.concatenate([node_grads, weight_grads])
        self._squares[rows] += np.einsum("ij,ij->i", grads, grads) / width
        table[rows] = (
            table.take(rows, axis=0)
            + grads * (_LEARNING_RATE / np.sqrt(self._squares[rows]))[:, None]
        )


class Normaliser:
    """Computes exact log-probabilities for a model, given the prior `masses` of its tree's leaves.

    Each first-level node gets an extra mass of 1 to cover all its unseen words, whose paths end at that node.
    """

    def __init__(self, model: LogBilinear, masses: np.ndarray):
        self._model = model
        self._shares = []
        masses = masses + _EPSILON
        for level, fanout in reversed(list(enumerate(model.tree.fanouts))):
            child_masses = masses.reshape(-1, fanout) + (level == 0)
            masses = child_masses.sum(axis=1)
            self._shares.insert(0, (child_masses / masses[:, None]).astype(np.float32))

    def log_lifts(self, words: EncodedWords, trigrams: np.ndarray) -> np.ndarray:
        """Return ln(P / prior) at each level of w's path, for each trigram (w, u, v) of indices into `words`."""
        table = self._model.table
        context_weights = self._model.parts()[2]
        lifts = []
        word_vectors = sum(table.take(rows, axis=0) for rows in words.rows.T)[
            :, :-1
        ].copy()
        for batch in _split_batches(trigrams, _CONTEXT_SORT_SIZE):
            predicted = np.ones((len(batch), table.shape[1]), np.float32)
            predicted[:, :-1] = (
                word_vectors.take(batch[:, 1:], axis=0).reshape(
                    -1, len(context_weights)
                )
                @ context_weights
            )
            lifts.append(self._leaf_lifts(predicted, words.leaves[batch[:, 0]]))
        return np.concatenate(lifts)

    def _leaf_lifts(self, predicted: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        tree = self._model.tree
        lifts = np.zeros((len(self._shares), len(nodes)))
        for level, fanout in reversed(list(enumerate(tree.fanouts))):
            nodes, children = np.divmod(nodes, fanout)
            # Group contexts by their block of child rows, so each block is scored with one matrix product.
            blocks = tree.blocks(level, nodes).astype(
                np.min_scalar_type(tree.max_blocks)
            )
            order = np.argsort(blocks, kind="stable")
            block_starts = tree.first_child_rows(level, nodes)
            for batch in _split_batches(order, _CONTEXT_BATCH_SIZE):
                scores = self._scores(
                    predicted.take(batch, axis=0), block_starts[batch], fanout
                )
                log_z = _log_partition_function(
                    scores, self._shares[level].take(nodes[batch], axis=0)
                )
                lifts[level, batch] = (
                    scores[np.arange(len(batch)), children[batch]] - log_z
                )
        return lifts.T

    def _scores(
        self, predicted: np.ndarray, block_starts: np.ndarray, fanout: int
    ) -> np.ndarray:
        """Score each prediction against its block of table rows. `block_starts` must be sorted."""
        scores = np.empty((len(block_starts), fanout), np.float32)
        group_starts = np.flatnonzero(np.diff(block_starts, prepend=-1))
        for (start, end), block_start in zip(
            pairwise([*group_starts.tolist(), len(block_starts)]),
            block_starts[group_starts].tolist(),
        ):
            np.dot(
                predicted[start:end],
                self._model.table[block_start : block_start + fanout].T,
                out=scores[start:end],
            )
        return scores


def _split_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(rows, range(batch_size, len(rows), batch_size))


def _log_partition_function(scores: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return log Z for each row of `scores`, weighted by `priors`."""
    with np.errstate(over="ignore", invalid="ignore"):
        totals = np.einsum("ij,ij->i", np.exp(scores), priors).astype(float)
    # Recompute sums that overflow or underflow float32 with the slower log-sum-exp.
    unstable_rows = np.flatnonzero(~((totals > 1e-30) & np.isfinite(totals)))
    totals[unstable_rows] = 1
    log_z = np.log(totals)
    log_z[unstable_rows] = np.logaddexp.reduce(
        scores[unstable_rows] + np.log(priors[unstable_rows]), axis=1, dtype=float
    )
    return log_z


def _unique_with_inverse(
    slots: np.ndarray, *arrays: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the unique values across `arrays` and each array's inverse indices, without sorting."""
    values = np.concatenate(arrays, axis=None, dtype=np.intp)
    slots[values] = indices = np.arange(len(values), dtype=np.int32)
    unique_values = values.compress(slots.take(values) == indices)
    slots[unique_values] = indices[: len(unique_values)]
    return unique_values, [slots.take(array).astype(np.intp) for array in arrays]


def _nce_gradients(
    predicted: np.ndarray,
    vectors: np.ndarray,
    target_rows: np.ndarray,
    noise_rows: np.ndarray,
    vector_grads: np.ndarray,
) -> np.ndarray:
    """Return the NCE log-likelihood gradient for `predicted`, and add the gradient for `vectors` to `vector_grads`."""
    target_vectors = vectors.take(target_rows, axis=0)
    noise_vectors = vectors.take(noise_rows, axis=0)
    target_errors = (
        1
        - _nce_posterior(np.einsum("gnd,gnd->gn", predicted, target_vectors))[..., None]
    )
    noise_errors = _nce_posterior(predicted @ noise_vectors.mT)
    _scatter_add_rows(vector_grads, target_rows, target_errors * predicted)
    _scatter_add_rows(vector_grads, noise_rows, -(noise_errors.mT @ predicted))
    return target_errors * target_vectors - noise_errors @ noise_vectors


def _scatter_add_rows(sums: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    # Treat adjacent floats as one complex number to halve the number of scatter operations.
    dtype = np.float32 if sums.shape[1] % 2 else np.complex64
    sums = sums.view(dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape)
    np.add.at(
        sums.ravel(),
        flat_indices.take(rows, axis=0).ravel(),
        updates.ravel().view(dtype),
    )


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Compute sigmoid(scores - log k) in place, where k is the number of noise samples."""
    with np.errstate(over="ignore"):
        np.exp(np.subtract(math.log(_NOISE_SAMPLES), scores, out=scores), out=scores)
    return np.reciprocal(np.add(scores, 1, out=scores), out=scores)

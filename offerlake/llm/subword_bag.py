"""A bag-of-subwords text classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).

A word's embedding is the sum of the embeddings of its hashed character n-grams, so an out-of-vocabulary spelling still
shares most of its embedding with a similar word seen in training. A text's embedding is the mean over its words, and a
linear softmax layer maps it to the probability of label 1. The embeddings and the softmax layer are trained jointly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlake.llm.arrays import (
    flatten_code_points,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
    split_words,
)

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22

# Smoothing term added to each text's word count, so that one unusual word cannot dominate a very short text.
NEUTRAL_WORDS = 20

# The odd 64-bit multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_MASK = 2**BUCKET_BITS - 1
_BYTES_PER_BATCH = 256 * 1024
_WORDS_PER_BATCH = 8_192
_CONTRAST = np.array([-1.0, 1.0])


class SparseMatrix(NamedTuple):
    """A text-by-bucket matrix in COO format. `shares` holds n-gram counts normalised by smoothed word count."""

    rows: np.ndarray
    columns: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Every n-gram in the training data has an embedding. Mean pooling would dilute the few discriminative words, so
    n-grams more strongly associated with one class learn faster, and a group lasso penalty of strength `sparsity`
    keeps an embedding at zero while its loss gradient is below that threshold. Training steps skip these inactive
    embeddings. Every `review_every` steps, gradients are computed for all n-grams, and those above the threshold are
    added to the active set.
    """

    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.1
    sparsity: float = 3e-4
    review_every: int = 20
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier. `vectors` has one embedding per entry in `buckets`; all other n-gram embeddings are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "SubwordClassifier":
        """Minimise cross-entropy with Adam. With fewer than two classes, the model predicts the smoothed prior."""
        bags = NgramBags(texts)
        class_counts = np.bincount(labels, minlength=2)
        scales = bags.favour(labels)
        buckets = np.zeros(0, int)
        matrix = bags.matrix(buckets)
        vectors = np.zeros((0, config.dimensions))
        weights = np.random.default_rng(config.seed).normal(
            0, 0.5, (config.dimensions, 2)
        )
        bias = np.log(class_counts + [2.0, 1.0])
        optimiser = _Adam([vectors, weights, bias])
        for step in range(config.steps if class_counts.all() else 0):
            if step % config.review_every == 0:
                errors = cls(
                    buckets, vectors * scales[buckets, None], weights, bias
                ).errors(matrix, labels)
                threshold = float(config.sparsity / np.linalg.norm(weights @ _CONTRAST))
                activated = np.setdiff1d(
                    np.flatnonzero(
                        abs(bags.sums_by_bucket(errors)) * scales > threshold
                    ),
                    buckets,
                )
                matrix = SparseMatrix(
                    *map(
                        np.append,
                        matrix,
                        bags.matrix(activated, first_column=len(buckets)),
                    )
                )
                buckets = np.append(buckets, activated)
                vectors = optimiser.add_vectors(len(activated))
            model = cls(buckets, vectors * scales[buckets, None], weights, bias)
            vector_grads, *other_grads = model.gradients(matrix, labels)
            lasso_grads = (
                config.sparsity
                * vectors
                / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)
            )
            learning_rate = config.learning_rate * (1 - step / config.steps)
            optimiser.step(
                (vector_grads * scales[buckets, None] + lasso_grads, *other_grads),
                learning_rate,
            )
        return cls(buckets, vectors * scales[buckets, None], weights, bias)

    def errors(self, matrix: SparseMatrix, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy with respect to each text's margin.

        The columns of `matrix` must correspond to `buckets`.
        """
        # Binary softmax depends only on the margin, so a pass over the matrix needs a scalar per n-gram, not a vector.
        bucket_margins = self.vectors @ (self.weights @ _CONTRAST)
        margins = np.bincount(
            matrix.rows, matrix.shares * bucket_margins[matrix.columns], len(labels)
        )
        return (_sigmoid(margins + self.bias @ _CONTRAST) - labels) / len(labels)

    def gradients(
        self, matrix: SparseMatrix, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to `vectors`, `weights` and `bias`."""
        errors = self.errors(matrix, labels)
        bucket_grads = np.bincount(
            matrix.columns, matrix.shares * errors[matrix.rows], len(self.buckets)
        )
        weight_grads = np.outer(bucket_grads @ self.vectors, _CONTRAST)
        return (
            np.outer(bucket_grads, self.weights @ _CONTRAST),
            weight_grads,
            errors.sum() * _CONTRAST,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        # Logits are linear in the mean embedding, so project the n-gram embeddings first and score each word only once.
        logits = self.vectors @ self.weights
        bucket_margins = np.zeros(2**BUCKET_BITS, np.float32)
        bucket_margins[self.buckets] = logits[:, 1] - logits[:, 0]
        words, offsets = _words(texts)
        encoded = words.dictionary_encode()
        word_margins = np.zeros(len(encoded.dictionary))
        for word_ids, buckets in _hash_ngrams(encoded.dictionary):
            word_margins += np.bincount(
                word_ids, bucket_margins[buckets], len(word_margins)
            )
        margin_sums = np.bincount(
            parent_indices(offsets),
            word_margins[encoded.indices.to_numpy()],
            len(texts),
        )
        return _sigmoid(
            margin_sums / (np.diff(offsets) + NEUTRAL_WORDS)
            + self.bias[1]
            - self.bias[0]
        )


class NgramBags:
    """Bag-of-n-grams features, stored as the word ids of each text and the hash buckets of each distinct word."""

    def __init__(self, texts: pa.Array):
        chunks = [
            _words(texts[span])
            for span in slice_by_size(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
            )
        ]
        self._offsets = lengths_to_offsets(
            [length for _, offsets in chunks for length in np.diff(offsets)]
        )
        encoded = (
            pa.chunked_array([words for words, _ in chunks], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        del chunks
        pa.default_memory_pool().release_unused()
        self._words, self._per_word = encoded.indices.to_numpy(), 1 / (
            np.diff(self._offsets) + NEUTRAL_WORDS
        )
        ngram_counts = [np.zeros(0, int)]
        buckets = [np.zeros(0, np.int32)]
        for start in range(0, len(encoded.dictionary), _WORDS_PER_BATCH):
            batch = encoded.dictionary[start : start + _WORDS_PER_BATCH]
            keys = np.sort(
                np.concatenate(
                    [ids << BUCKET_BITS | hashes for ids, hashes in _hash_ngrams(batch)]
                )
            )
            ngram_counts.append(np.bincount(keys >> BUCKET_BITS, minlength=len(batch)))
            buckets.append((keys & _BUCKET_MASK).astype(np.int32))
        self._sizes = np.concatenate(ngram_counts)
        self._buckets = np.concatenate(buckets)

    def favour(self, labels: np.ndarray) -> np.ndarray:
        """Return each bucket's absolute log ratio of smoothed document frequencies between the two classes."""
        doc_freqs = np.zeros((2, 2**BUCKET_BITS), np.float32)
        for rows, buckets, _ in self._occurrences(self._sizes, self._buckets):
            np.add.at(
                doc_freqs.ravel(),
                (labels[rows] << BUCKET_BITS) | buckets,
                np.float32(1),
            )
        doc_freqs /= np.maximum(np.bincount(labels, minlength=2), 1)[:, None]
        doc_freqs += 1 / max(len(labels), 1)
        log_ratios = np.subtract(*np.log(doc_freqs, out=doc_freqs))
        return np.abs(log_ratios, out=log_ratios)

    def sums_by_bucket(self, text_values: np.ndarray) -> np.ndarray:
        """Sum `text_values` by bucket, weighted by the bucket's normalised count in each text."""
        word_sums = _scatter_add(
            text_values * self._per_word,
            np.diff(self._offsets),
            self._words,
            len(self._sizes),
        )
        return _scatter_add(word_sums, self._sizes, self._buckets, 2**BUCKET_BITS)

    def matrix(self, buckets: np.ndarray, first_column: int = 0) -> SparseMatrix:
        """Build the feature matrix for `buckets`, which must be sorted, numbering columns from `first_column`."""
        is_selected = np.zeros(2**BUCKET_BITS, bool)
        is_selected[buckets] = True
        selected = np.flatnonzero(is_selected[self._buckets])
        sizes = np.diff(np.searchsorted(selected, lengths_to_offsets(self._sizes)))
        empty = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        rows, bucket_ids, freqs = map(
            np.concatenate,
            zip(empty, *self._occurrences(sizes, self._buckets[selected])),
        )
        return SparseMatrix(
            rows, first_column + np.searchsorted(buckets, bucket_ids), freqs
        )

    def _occurrences(
        self, sizes: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text indices, buckets, normalised counts). Word `i` has `sizes[i]` entries in `buckets`."""
        starts = lengths_to_offsets(sizes)
        for span in slice_by_size(np.diff(self._offsets), _WORDS_PER_BATCH):
            offsets = self._offsets[span.start : span.stop + 1]
            words = self._words[offsets[0] : offsets[-1]]
            keys = np.repeat(parent_indices(offsets) << BUCKET_BITS, sizes[words])
            keys, counts = np.unique(
                keys | buckets[concat_ranges(starts[words], sizes[words])],
                return_counts=True,
            )
            rows = span.start + (keys >> BUCKET_BITS)
            yield rows, keys & _BUCKET_MASK, counts * self._per_word[rows]


class _Adam:
    """Adam with one step size per parameter array, so that rare n-grams get smaller updates than common ones."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = np.zeros(len(parameters))

    def add_vectors(self, count: int) -> np.ndarray:
        """Append `count` zero rows to the first parameter array and return the new array, which later steps update."""
        for arrays in (self._parameters, self._means):
            arrays[0] = np.pad(arrays[0], [(0, count), (0, 0)])
        return self._parameters[0]

    def step(self, gradients: tuple[np.ndarray, ...], learning_rate: float) -> None:
        self._steps += 1
        self._squares += 0.1 * (
            [np.square(grad).max(initial=0) for grad in gradients] - self._squares
        )
        bias_correction = 1 - 0.9**self._steps
        for param, mean, mean_square, grad in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            mean += 0.1 * (grad - mean)
            param -= (
                learning_rate
                * (mean / bias_correction)
                / (np.sqrt(mean_square / bias_correction) + 1e-12)
            )


def _scatter_add(
    values: np.ndarray, sizes: np.ndarray, indices: np.ndarray, output_size: int
) -> np.ndarray:
    """Add each `values[i]` to the output at the next `sizes[i]` entries of `indices`, in batches to limit memory."""
    sums = np.zeros(output_size, np.float32)
    starts = lengths_to_offsets(sizes)
    for span in slice_by_size(sizes, _BYTES_PER_BATCH):
        updates = np.repeat(values[span].astype(np.float32), sizes[span])
        np.add.at(sums, indices[starts[span.start] : starts[span.stop]], updates)
    return sums


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.utf8_lower(texts))


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hash buckets) for each n-gram length, after adding the boundary markers `<` and `>`."""
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise("<", words, ">", "")
    )
    word_ids = parent_indices(offsets)
    hashes = code_points.astype(np.uint64) * _HASH_MULTIPLIER
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            yield word_ids[valid_starts], (
                hashes[valid_starts] >> (64 - BUCKET_BITS)
            ).view(np.int64)

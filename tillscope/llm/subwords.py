"""A binary text classifier on bags of character n-grams (Joulin et al., 2017; Bojanowski et al., 2017), in NumPy.

Each word is wrapped in boundary markers and represented by its n-grams of 3 to 6 characters. A text's embedding is the
mean of its n-gram embeddings, which a linear softmax layer maps to probabilities. Both are trained jointly. An unseen
or obfuscated spelling still shares most of its n-grams, and therefore their embeddings, with the original word.

Clean text dilutes the mean, so long texts are also scored over sliding windows and take the maximum score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import (
    code_points,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from tillscope.llm.tasks import iter_slices
from tillscope.llm.words import EncodedWords, extract_normalised_words

NGRAM_SIZES = range(3, 7)
NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
BUCKET_BITS = 21
NUM_BUCKETS = 2**BUCKET_BITS
# Pad every bag with this many blank n-grams (about a dozen words) so that one word cannot dominate a very short text.
PADDING_NGRAMS = 250
# For the initial n-gram log odds: the smoothing pseudocount per n-gram, and the cap on words contributed per text.
SMOOTHING_PSEUDOCOUNT = 50
WORDS_PER_WITNESS = 300
TRAINING_SLICE_BYTES = 512 * 1024
# (width in words, weight) per window. Short windows are downweighted because a few words can dominate them by chance.
WINDOWS = ((300, 1.0), (100, 0.45))
PRECISION = 2**20


@dataclass(frozen=True)
class Bags:
    """A sparse text-by-n-gram matrix, factored into much smaller text-by-word and word-by-n-gram matrices."""

    n_texts: int
    n_words: int
    texts: np.ndarray
    text_words: np.ndarray
    shares: np.ndarray
    gram_words: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords) -> "Bags":
        """Build one bag per text, hashing n-grams into `NUM_BUCKETS` buckets."""
        marked = pc.binary_join_element_wise("<", words.vocabulary, ">", "")
        chars = code_points(marked)
        char_words = parent_indices(pc.utf8_length(marked).to_numpy()).astype(np.int32)
        hashes = chars.astype(np.uint64)
        gram_words = []
        grams = []
        for size in range(2, NGRAM_SIZES.stop):
            hashes = hashes[:-1] * NGRAM_HASH_BASE + chars[size - 1 :]
            if size in NGRAM_SIZES:
                within_word = np.flatnonzero(
                    char_words[: len(hashes)] == char_words[size - 1 :]
                )
                gram_words.append(char_words[within_word])
                grams.append(
                    (splitmix64(hashes[within_word]) >> (64 - BUCKET_BITS)).astype(
                        np.int32
                    )
                )
        gram_words = np.concatenate(gram_words)
        n_words = max(len(marked), 1)
        n_texts = len(words.lengths)
        flat_indices, counts = np.unique(
            parent_indices(words.lengths) * n_words + words.codes, return_counts=True
        )
        text_ids, word_ids = np.divmod(flat_indices, n_words)
        sizes = (
            np.bincount(
                text_ids,
                counts * np.bincount(gram_words, minlength=n_words)[word_ids],
                n_texts,
            )
            + PADDING_NGRAMS
        )
        return cls(
            n_texts,
            n_words,
            text_ids,
            word_ids,
            counts / sizes[text_ids],
            gram_words,
            np.concatenate(grams),
        )

    def restricted_to(self, buckets: np.ndarray) -> "Bags":
        """Keep only the n-grams in `buckets`, reindexed by position. Dropped n-grams still count toward bag sizes."""
        bucket_positions = np.zeros(NUM_BUCKETS, np.int32)
        bucket_positions[buckets] = np.arange(1, len(buckets) + 1)
        grams = bucket_positions[self.grams]
        words, gram_words = np.unique(self.gram_words[grams > 0], return_inverse=True)
        mask = np.isin(self.text_words, words)
        entries = (
            self.texts[mask],
            np.searchsorted(words, self.text_words[mask]),
            self.shares[mask],
        )
        return Bags(
            self.n_texts, len(words), *entries, gram_words, grams[grams > 0] - 1
        )

    def mean(self, per_gram: np.ndarray, word_weights: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the per-n-gram values for each text."""
        per_word = np.bincount(self.gram_words, per_gram[self.grams], self.n_words)
        return np.bincount(
            self.texts, word_weights * per_word[self.text_words], self.n_texts
        )

    def spread(
        self, per_text: np.ndarray, word_weights: np.ndarray, n_grams: int
    ) -> np.ndarray:
        """Apply the transpose of `mean`, distributing per-text values over their n-grams."""
        per_word = np.bincount(
            self.text_words, word_weights * per_text[self.texts], self.n_words
        )
        return np.bincount(self.grams, per_word[self.gram_words], n_grams)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """Embedding `vectors` for the n-grams in `buckets` (all others are zero), plus softmax `weights` and `biases`."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, bags: Bags, word_weights: np.ndarray) -> np.ndarray:
        """Return both class probabilities. Mean pooling is linear, so it runs after projection, on fewer dimensions."""
        logits = [
            bags.mean(per_gram, word_weights)
            for per_gram in (self.vectors @ self.weights).T
        ]
        return _softmax(np.column_stack(logits) + self.biases)

    def gradients(
        self,
        bags: Bags,
        word_weights: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted cross-entropy loss with respect to `vectors`, `weights` and `biases`."""
        errors = (
            self.probabilities(bags, word_weights) - np.eye(2)[labels]
        ) * sample_weights[:, None]
        per_gram = np.column_stack(
            [
                bags.spread(column, word_weights, len(self.buckets))
                for column in errors.T
            ]
        )
        return [
            per_gram @ self.weights.T,
            self.vectors.T @ per_gram,
            errors.sum(axis=0),
        ]

    def scores(
        self, texts: pa.Array, windows: Sequence[tuple[int, float]] = WINDOWS
    ) -> pa.Array:
        """Return each text's class 1 probability, taking the maximum over the full text and its sliding `windows`."""
        words = extract_normalised_words(texts)
        bags = Bags.of(words)
        bucket_logits = np.zeros(NUM_BUCKETS)
        bucket_logits[self.buckets] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        per_word = (
            np.bincount(bags.gram_words, values, bags.n_words)
            for values in (bucket_logits[bags.grams], None)
        )
        # Fixed-point prefix sums are exact, so a text's score does not depend on the texts before it in the batch.
        cum_logits, cum_grams = (
            lengths_to_offsets(np.rint(x * PRECISION).astype(np.int64)[words.codes])
            for x in per_word
        )

        def mean_logit(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return (cum_logits[stops] - cum_logits[starts]) / (
                cum_grams[stops] - cum_grams[starts] + PADDING_NGRAMS * PRECISION
            )

        max_logits = mean_logit(words.offsets[:-1], words.offsets[1:])
        for width, weight in windows:
            n_windows = np.maximum(words.lengths - width + 1, 0)
            starts = concat_ranges(words.offsets[:-1], n_windows)
            np.maximum.at(
                max_logits,
                parent_indices(n_windows),
                weight * mean_logit(starts, starts + width),
            )
        return pa.array(
            _softmax(np.column_stack([np.zeros(len(texts)), max_logits]) + self.biases)[
                :, 1
            ]
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place, each with its own learning rate."""

    DECAYS = 0.9, 0.99

    def __init__(
        self, params: Sequence[np.ndarray], learning_rates: Sequence[float | np.ndarray]
    ):
        self._state = [
            (param, lr, np.zeros_like(param), np.zeros_like(param))
            for param, lr in zip(params, learning_rates)
        ]
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Apply one update step, given one gradient per parameter array."""
        self._steps += 1
        first_rate, second_rate = (
            (1 - decay) / (1 - decay**self._steps) for decay in self.DECAYS
        )
        for (param, lr, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += first_rate * (gradient - first_moment)
            second_moment += second_rate * (gradient**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-12)


def _bucket_log_odds(
    texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return how much one occurrence of each bucket raises the class 1 log odds, smoothed toward 0 for rare buckets."""
    pos_counts, neg_counts = np.zeros((2, NUM_BUCKETS), np.float32)
    for rows in iter_slices(texts, TRAINING_SLICE_BYTES):
        bags = Bags.of(extract_normalised_words(texts[rows]))
        weights = (
            np.minimum(1, WORDS_PER_WITNESS / np.bincount(bags.texts)[bags.texts])
            * sample_weights[rows][bags.texts]
        )
        pos_counts += bags.spread(labels[rows], weights, NUM_BUCKETS)
        neg_counts += bags.spread(1 - labels[rows], weights, NUM_BUCKETS)
    pos_rate = (float(pos_counts.sum()) + 1) / (
        float(pos_counts.sum() + neg_counts.sum()) + 2
    )
    pseudocount = min(SMOOTHING_PSEUDOCOUNT, 1 + sample_weights.sum() / 4)
    return np.log(
        (pos_counts / pos_rate + pseudocount)
        / (neg_counts / (1 - pos_rate) + pseudocount)
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    embedding_dim: int = 8,
    epochs: int = 100,
    min_word_scale: float = 0.2,
    min_log_odds: float = 0.5,
) -> SubwordClassifier:
    """Fit the embeddings and softmax layer to binary labels, minimising cross-entropy weighted by `sample_weights`.

    Assumes that class 1 is signalled by a few words in otherwise ordinary text. Embedding every n-gram would overfit
    to the ordinary words, so an n-gram is embedded only if it raises the class 1 log odds by more than `min_log_odds`,
    and its learning rate grows with that increase. Each epoch also scales every word's weight in a text by a random
    factor between `min_word_scale` and 1, so that the model generalises to milder texts than the training examples.
    Training is deterministic.
    """
    log_odds = _bucket_log_odds(texts, labels, sample_weights)
    buckets = np.flatnonzero(log_odds > min_log_odds)
    slices = list(iter_slices(texts, TRAINING_SLICE_BYTES))
    batches = [
        Bags.of(extract_normalised_words(texts[rows])).restricted_to(buckets)
        for rows in slices
    ]

    rng = np.random.default_rng(0)
    loss_weights = sample_weights / max(sample_weights.sum(), 1)
    vectors = np.zeros((len(buckets), embedding_dim))
    weights = rng.normal(scale=0.7, size=(embedding_dim, 2))
    model = SubwordClassifier(
        buckets, vectors, weights, np.log(np.bincount(labels, sample_weights, 2) + 1)
    )
    vector_lrs = (
        10
        * (log_odds[buckets, None] / log_odds[buckets].max(initial=min_log_odds)) ** 3
    )
    optimiser = Adam([vectors, weights, model.biases], [vector_lrs, 0.025, 0.025])
    for _ in range(epochs):
        gradient_sums = [
            np.zeros_like(param) for param in (vectors, weights, model.biases)
        ]
        for rows, bags in zip(slices, batches):
            word_weights = bags.shares * rng.uniform(
                min_word_scale, 1, len(bags.shares)
            )
            for total, gradient in zip(
                gradient_sums,
                model.gradients(bags, word_weights, labels[rows], loss_weights[rows]),
            ):
                total += gradient
        optimiser.step(*gradient_sums)
    return model

"""A fastText-style classifier: averaged character n-gram embeddings and a linear softmax layer.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.texts import (
    EncodedWords,
    lengths_to_offsets,
    mix_hash64,
    segment_prefix_indices,
    segment_ids,
    segment_sums,
    split_words,
)

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 24
# Stripped from both ends of each word. Symbols used as letter substitutes ($, @) are kept.
PUNCTUATION = ".,;:!?\"'()[]{}"


class Subwords(NamedTuple):
    """Hashed n-grams: vocabulary entry ``entries[i]`` has an n-gram in bucket ``buckets[i]``."""

    words: EncodedWords
    entries: np.ndarray
    buckets: np.ndarray

    def bag_sizes(self) -> np.ndarray:
        """Return the number of n-grams in each text, with a minimum of 1."""
        ngrams_per_word = np.bincount(
            self.entries, minlength=len(self.words.vocabulary)
        )
        return np.maximum(self.words.totals(ngrams_per_word), 1)

    def word_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as (text index, vocabulary index, count) arrays."""
        vocab_size = max(len(self.words.vocabulary), 1)
        pair_keys = segment_ids(self.words.offsets) * vocab_size + self.words.codes
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        return *np.divmod(pair_keys, vocab_size), counts


class NgramBags(NamedTuple):
    """A CSR matrix of the relative frequency of each embedded n-gram in each text."""

    offsets: np.ndarray
    grams: np.ndarray
    shares: np.ndarray


def hash_subwords(texts: pa.Array) -> Subwords:
    """Hash the character n-grams of each lowercased word, including word boundary markers."""
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.utf8_trim(words.vocabulary, PUNCTUATION).dictionary_encode()
    words = EncodedWords(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.codes], words.offsets
    )
    marked_words = "".join(
        map("<{}>".format, words.vocabulary.to_numpy(zero_copy_only=False))
    )
    code_points = np.frombuffer(marked_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_idx = segment_ids(
        lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy() + 2)
    )
    entries = []
    buckets = []
    hashes = mix_hash64(code_points)
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = mix_hash64(hashes[:-1] + code_points[size - 1 :])
        if size in NGRAM_SIZES:
            within_word = word_idx[: len(hashes)] == word_idx[size - 1 :]
            entries.append(word_idx[: len(hashes)][within_word])
            buckets.append((hashes[within_word] >> (64 - BUCKET_BITS)).astype(np.int32))
    return Subwords(words, np.concatenate(entries), np.concatenate(buckets))


def _lookup_buckets(
    model_buckets: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match ``buckets`` against the sorted ``model_buckets`` and return the indices into each."""
    matched_idx = np.flatnonzero(np.isin(buckets, model_buckets, kind="table"))
    return matched_idx, model_buckets.searchsorted(buckets[matched_idx])


def build_ngram_bags(texts: pa.Array, model_buckets: np.ndarray) -> NgramBags:
    """Build a bag of n-grams for each text, restricted to the sorted ``model_buckets``."""
    subwords = hash_subwords(texts)
    matched_idx, ngram_ids = _lookup_buckets(model_buckets, subwords.buckets)
    entries = subwords.entries[matched_idx]
    ngram_ids = ngram_ids[np.argsort(entries, kind="stable")]
    ngram_counts = np.bincount(entries, minlength=len(subwords.words.vocabulary))
    text_idx, word_idx, word_counts = subwords.word_counts()
    num_features = max(len(model_buckets), 1)
    pair_keys = np.repeat(text_idx, ngram_counts[word_idx]) * num_features
    pair_keys += ngram_ids[
        segment_prefix_indices(
            lengths_to_offsets(ngram_counts)[word_idx], ngram_counts[word_idx]
        )
    ]
    pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
    totals = np.bincount(
        inverse, np.repeat(word_counts, ngram_counts[word_idx]), len(pair_keys)
    )
    text_idx, feature_idx = np.divmod(pair_keys, num_features)
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    return NgramBags(offsets, feature_idx, totals / subwords.bag_sizes()[text_idx])


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings for the n-gram ``buckets`` (all others are zero) and a two-class softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def accepting_all(cls) -> "SubwordModel":
        """Return a constant model that predicts class 0 for every text."""
        return cls(
            np.array([], np.int32),
            np.zeros((0, 1)),
            np.zeros((1, 2)),
            np.array([20.0, 0]),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the class 1 probability of each text. Texts without words use the zero vector."""
        subwords = hash_subwords(texts)
        matched_idx, ngram_ids = _lookup_buckets(self.buckets, subwords.buckets)
        # The layer is linear, so it can be applied to the embeddings before averaging.
        margins = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        word_margins = np.bincount(
            subwords.entries[matched_idx],
            margins[ngram_ids],
            len(subwords.words.vocabulary),
        )
        mean_margins = (
            subwords.words.totals(word_margins.astype(float)) / subwords.bag_sizes()
        )
        return _positive_class_probability(mean_margins + self.bias[1] - self.bias[0])


def _positive_class_probability(margin: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax (sigmoid) from the difference between the logits."""
    return 0.5 * (1 + np.tanh(margin / 2))


def train(
    buckets: np.ndarray,
    bags: NgramBags,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    embedding_dim: int = 8,
    num_steps: int = 200,
    learning_rate: float = 0.1,
    l1_penalty: float = 0.3,
    seed: int = 0,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with Adam on the weighted cross-entropy loss.

    The class of a long text depends on only a few words, so ``l1_penalty`` keeps the embeddings of
    all other n-grams at zero. They would otherwise add noise or overfit the training texts.
    """
    num_samples = len(labels)
    text_idx = segment_ids(bags.offsets)
    sample_weights = sample_weights / max(sample_weights.sum(), 1)
    # Scale each feature by the geometric mean of its nonzero values, so step sizes are comparable.
    doc_freq = np.maximum(np.bincount(bags.grams, minlength=len(buckets)), 1)
    scale = np.exp(
        np.bincount(bags.grams, np.log(bags.shares), len(buckets)) / doc_freq
    )
    features = bags.shares / scale[bags.grams]
    embeddings = np.zeros((len(buckets), embedding_dim))
    bias = np.zeros(2)
    weights = np.random.default_rng(seed).normal(
        0, 1 / embedding_dim, (embedding_dim, 2)
    )
    parameters = embeddings, weights, bias
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    signs = np.array([-1.0, 1.0])
    reg_strength = l1_penalty / max(num_samples, 1)
    for step in range(1, num_steps + 1):
        weight_diff = weights @ signs
        margins = segment_sums(
            features * (embeddings @ weight_diff)[bags.grams], bags.offsets
        )
        errors = (
            _positive_class_probability(margins + bias @ signs) - labels
        ) * sample_weights
        ngram_grads = np.bincount(bags.grams, features * errors[text_idx], len(buckets))
        gradients = (
            np.outer(ngram_grads, weight_diff),
            np.outer(ngram_grads @ embeddings, signs)
            + reg_strength * np.abs(embeddings).sum() * weights,
            errors.sum() * signs,
        )
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            step_size = (
                learning_rate
                * (1 - step / (num_steps + 1))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            parameter -= step_size * exp_avg / (1 - 0.9**step)
            if parameter is embeddings:
                parameter -= np.clip(
                    parameter, -step_size * reg_strength, step_size * reg_strength
                )
    nonzero = embeddings.any(axis=1)
    return SubwordModel(
        buckets[nonzero], (embeddings / scale[:, None])[nonzero], weights, bias
    )

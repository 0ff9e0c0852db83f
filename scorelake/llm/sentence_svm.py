"""Sentence-level support vector machine (SVM) trained on document-level labels.

The kernel between two sentences is the sum of the subsequence kernel over their words. The Nystroem
method (Williams and Seeger, 2001) approximates it with a feature map based on a set of landmark words,
in which the SVM is linear. A sentence's margin then reduces to a sum of per-word scores.

Training uses multiple-instance learning (Andrews et al., 2002). Every sentence of a clean text is a
negative example. A toxic text has at least one toxic sentence, but most are harmless, so only its
highest-scoring sentences are used as positives, and they are reselected after each fit.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from scorelake.llm.arrays import (
    bounded_slices,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from scorelake.llm.string_kernel import Landmarks
from scorelake.llm.texts import SPACE, WHITE_SPACE, Texts, Words, to_binary_column

# Each round uses up to _TOXIC_SENTENCES positives and adds up to _CLEAN_SENTENCES hard negatives.
_TRAINING_ROUNDS = 3
_TOXIC_SENTENCES, _CLEAN_SENTENCES = 2000, 1200

# Between rounds, only the words most similar to the landmarks are rescored.
_MAX_NEIGHBOR_WORDS = 30_000

_MACHINE_COST, _SIGMOID_COST = 4.0, 10.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences, with ``words`` dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Tokenize texts. Fragmented words such as ``id.iot`` or ``i d i o t`` are also emitted in merged form."""
        texts = Texts.of(column)
        words = Words.normalised(texts)
        lengths = words.ends - words.starts
        word_bytes = words.folded[words.folded != SPACE]
        byte_offsets = lengths_to_offsets(lengths)

        space_counts = np.cumsum(WHITE_SPACE[texts.data], dtype=np.int32)
        is_single_char = (lengths == 1) | (
            (lengths == 2) & (words.folded[words.starts] >= 0xC0)
        )
        is_continuation = np.zeros(len(lengths) + 1, bool)
        is_continuation[1:-1] = (
            space_counts[words.starts[1:]] == space_counts[words.starts[:-1]]
        ) | (is_single_char[1:] & is_single_char[:-1])
        is_continuation[words.offsets] = False
        group_offsets = np.flatnonzero(~is_continuation)
        merged_groups = np.flatnonzero(np.diff(group_offsets) > 1)

        merged_words = to_binary_column(word_bytes, byte_offsets[group_offsets]).take(
            merged_groups
        )
        encoded = pa.concat_arrays(
            [to_binary_column(word_bytes, byte_offsets), merged_words]
        ).dictionary_encode()
        starts = np.concatenate(
            [words.starts, words.starts[group_offsets[merged_groups]]]
        )
        order = np.argsort(starts, kind="stable")
        sentence_offsets = texts.sentence_offsets()
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy()[order],
            np.searchsorted(starts[order], sentence_offsets),
            np.searchsorted(sentence_offsets, texts.offsets),
        )

    def owners(self) -> np.ndarray:
        """Return the parent text index of each sentence. Every text, even an empty one, has a sentence."""
        return parent_indices(np.diff(self.text_offsets))

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        """Sum the word scores in each sentence, given one score per vocabulary entry."""
        lengths = np.diff(self.word_offsets)
        return np.bincount(
            parent_indices(lengths), word_scores[self.words], len(lengths)
        )

    def highest(self, sentence_scores: np.ndarray) -> np.ndarray:
        """Return the maximum sentence score in each text."""
        return np.maximum.reduceat(sentence_scores, self.text_offsets[:-1])


@dataclass(frozen=True)
class SentenceSvm:
    """A sentence-level SVM with Platt-style calibration that maps a text's margins to a probability."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, texts: pa.Array, is_toxic: np.ndarray, num_landmarks: int) -> Self:
        """Train on labelled texts. If no word is associated with toxicity, the model scores every text as 0."""
        sentences = Sentences.of(texts)
        initial_scores = _initial_word_scores(sentences, is_toxic)
        if not initial_scores.any():
            return cls(Landmarks.of([]), np.zeros(0), 0.0, np.zeros(2), -np.inf)

        landmarks, neighbor_ids = _choose_landmarks(
            sentences, initial_scores, num_landmarks
        )
        coefficients, bias, word_scores = _fit_svm(
            sentences, is_toxic, landmarks, neighbor_ids, initial_scores
        )
        slopes, intercept = _fit_linear(
            _compute_margin_features(sentences, word_scores, bias),
            is_toxic,
            _logistic_loss_derivatives,
            _SIGMOID_COST,
        )
        return cls(landmarks, coefficients, bias, slopes, intercept)

    def word_values(self, words: list[bytes]) -> list[float]:
        """Return each word's contribution to a sentence's margin."""
        return self.landmarks.project(words, self.coefficients).tolist()

    def scores(self, sentences: Sentences, word_scores: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given a score for each word in the vocabulary."""
        return _sigmoid(
            _compute_margin_features(sentences, word_scores, self.bias) @ self.slopes
            + self.intercept
        )


def _compute_margin_features(
    sentences: Sentences, word_scores: np.ndarray, bias: float
) -> np.ndarray:
    """Compute two features per text: the maximum margin and the total excess over a clearly harmless margin.

    The excess is normalised by the square root of the text length, since longer texts have more chance matches.
    """
    margins = sentences.sums(word_scores) + bias
    excess = np.add.reduceat(np.maximum(margins + 0.5, 0), sentences.text_offsets[:-1])
    length_factors = 1 + np.diff(sentences.word_offsets[sentences.text_offsets]) / 200
    return np.stack(
        [
            np.minimum(sentences.highest(margins), 2),
            np.log1p(excess / np.sqrt(length_factors)),
        ],
        axis=1,
    )


def _fit_svm(
    sentences: Sentences,
    is_toxic: np.ndarray,
    landmarks: Landmarks,
    neighbor_ids: np.ndarray,
    initial_scores: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit the SVM and return the landmark coefficients, bias and word scores (zero outside ``neighbor_ids``)."""
    whitening = _inverse_sqrt_matrix(landmarks.kernel(landmarks.words))
    rng = np.random.default_rng(0)
    clean_indices = np.flatnonzero(~is_toxic[sentences.owners()])
    word_scores = initial_scores
    negatives = rng.permutation(clean_indices)[:_CLEAN_SENTENCES]
    for _ in range(_TRAINING_ROUNDS):
        sentence_scores = sentences.sums(word_scores)
        positives = rng.permutation(
            _select_positive_sentences(sentences, is_toxic, sentence_scores)
        )[:_TOXIC_SENTENCES]
        negatives = np.union1d(
            negatives,
            clean_indices[
                np.argsort(-sentence_scores[clean_indices], kind="stable")[
                    :_CLEAN_SENTENCES
                ]
            ],
        )

        examples = _build_training_examples(
            sentences, positives, negatives, word_scores, rng
        )
        weights, bias = _fit_linear(
            examples.kernel(landmarks) @ whitening,
            examples.toxic,
            _squared_hinge_derivatives,
            _MACHINE_COST,
        )
        coefficients = whitening @ weights
        word_scores = np.zeros(len(initial_scores))
        word_scores[neighbor_ids] = landmarks.project(
            sentences.vocabulary[neighbor_ids], coefficients
        )
    return coefficients, bias, word_scores


def _select_positive_sentences(
    sentences: Sentences, is_toxic: np.ndarray, sentence_scores: np.ndarray
) -> np.ndarray:
    """Select each toxic text's top-scoring sentence, plus any not far below the top score of most toxic texts.

    A positive must outscore nearly all clean sentences and be comparable to the positives from other
    toxic texts, so a mislabelled text contributes none.
    """
    text_indices = sentences.owners()
    max_scores = sentences.highest(sentence_scores)
    reference_score = np.quantile(max_scores[is_toxic], 0.25)
    thresholds = np.maximum(
        np.clip(max_scores, 0.2 * reference_score, 0.4 * reference_score),
        np.quantile(sentence_scores[~is_toxic[text_indices]], 0.995),
    )
    return np.flatnonzero(
        is_toxic[text_indices] & (sentence_scores >= thresholds[text_indices])
    )


@dataclass(frozen=True)
class _TrainingExamples:
    """Labelled sentences, with ``words`` dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: list[bytes]
    words: np.ndarray
    lengths: np.ndarray
    toxic: np.ndarray

    def kernel(self, landmarks: Landmarks) -> np.ndarray:
        """Compute the kernel matrix between the sentences and the landmarks."""
        offsets = lengths_to_offsets(self.lengths)
        sentence_kernel = np.zeros(
            (len(self.lengths), len(landmarks.words)), np.float32
        )
        for batch in bounded_slices(self.lengths + 1, 16_384):
            unique_ids, inverse = np.unique(
                self.words[offsets[batch.start] : offsets[batch.stop]],
                return_inverse=True,
            )
            non_empty = batch.start + np.flatnonzero(self.lengths[batch])
            word_kernel = landmarks.kernel(
                [self.vocabulary[word_id] for word_id in unique_ids]
            )
            sentence_kernel[non_empty] = np.add.reduceat(
                word_kernel[inverse], offsets[non_empty] - offsets[batch.start]
            )
        return sentence_kernel


def _build_training_examples(
    sentences: Sentences,
    positives: np.ndarray,
    negatives: np.ndarray,
    word_scores: np.ndarray,
    rng: np.random.Generator,
) -> _TrainingExamples:
    """Build the training set, augmented with each positive's top-scoring word with a random letter inserted."""
    selected = np.concatenate([negatives, positives])
    lengths = np.diff(sentences.word_offsets)[selected]
    word_ids = sentences.words[concat_ranges(sentences.word_offsets[selected], lengths)]
    offsets = lengths_to_offsets(lengths)
    augmented_words = []
    for sentence_word_ids in filter(
        len, np.split(word_ids, offsets[len(negatives) : -1])[1:]
    ):
        letters = list(
            sentences.vocabulary[
                sentence_word_ids[np.argmax(word_scores[sentence_word_ids])]
            ].decode(errors="replace")
        )
        letters.insert(
            rng.integers(1, len(letters) + 1), chr(rng.integers(ord("a"), ord("z") + 1))
        )
        augmented_words.append("".join(letters).encode())
    return _TrainingExamples(
        [*sentences.vocabulary, *augmented_words],
        np.append(
            word_ids, len(sentences.vocabulary) + np.arange(len(augmented_words))
        ),
        np.append(lengths, np.ones(len(augmented_words), int)),
        np.arange(len(selected) + len(augmented_words)) >= len(negatives),
    )


def _initial_word_scores(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word by its smoothed toxic-to-clean log odds, clipped at zero and raised to the fourth power."""
    vocab_size = len(sentences.vocabulary)
    text_word_keys = np.sort(
        np.repeat(sentences.owners(), np.diff(sentences.word_offsets)) * vocab_size
        + sentences.words
    )
    text_indices, word_ids = np.divmod(
        text_word_keys[run_start_mask(text_word_keys)], max(vocab_size, 1)
    )
    toxic_doc_freq = np.bincount(word_ids, is_toxic[text_indices], vocab_size)
    doc_freq = np.bincount(word_ids, minlength=vocab_size)
    if is_toxic.all() or not toxic_doc_freq.any():
        return np.zeros(vocab_size)
    toxic_prior = toxic_doc_freq.sum() / (doc_freq.sum() + 1)
    return (
        np.maximum(
            np.log(
                (toxic_doc_freq / toxic_prior + 2)
                / ((doc_freq - toxic_doc_freq) / (1 - toxic_prior) + 2)
            ),
            0,
        )
        ** 4
    )


def _choose_landmarks(
    sentences: Sentences, word_scores: np.ndarray, num_landmarks: int
) -> tuple[Landmarks, np.ndarray]:
    """Return the landmarks (top-scoring words and similar harmless ones) and the IDs of these and their neighbors."""
    top_ids = np.argsort(-word_scores, kind="stable")[
        : num_landmarks - num_landmarks // 3
    ]
    similarity = Landmarks.of(sentences.vocabulary[top_ids]).project(
        sentences.vocabulary, word_scores[top_ids]
    )
    neighbor_ids = np.argsort(
        -similarity * np.log1p(np.bincount(sentences.words)), kind="stable"
    )[:_MAX_NEIGHBOR_WORDS]
    landmark_ids = np.union1d(
        top_ids, neighbor_ids[word_scores[neighbor_ids] == 0][: num_landmarks // 3]
    )
    return Landmarks.of(sentences.vocabulary[landmark_ids].tolist()), np.union1d(
        landmark_ids, neighbor_ids
    )


def _inverse_sqrt_matrix(kernel: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.astype(np.float64))
    return (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)


def _fit_linear(
    features: np.ndarray, labels: np.ndarray, loss_derivatives: Callable, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``0.5 * ||w||^2 + cost * loss``, using Newton's method."""
    signed_features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    signed_features[~labels] *= -1
    penalty = np.append(np.ones(features.shape[1]), 1e-3)
    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        gradients, curvatures = loss_derivatives(
            signed_features @ weights.astype(signed_features.dtype)
        )
        active_rows = signed_features[curvatures > 0]
        hessian = np.diag(penalty) + cost * (
            active_rows.T @ (active_rows * curvatures[curvatures > 0, None])
        )
        step = np.linalg.solve(
            hessian, penalty * weights + cost * (gradients @ signed_features)
        )
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights[:-1], weights[-1]


def _squared_hinge_derivatives(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of the squared hinge loss."""
    return -2 * np.maximum(1 - margins, 0), 2 * (margins < 1).astype(margins.dtype)


def _logistic_loss_derivatives(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of the logistic loss."""
    error_prob = _sigmoid(-margins)
    return -error_prob, error_prob * (1 - error_prob)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

"""Gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Words are similar if they share three-character subsequences. Each occurrence is down-weighted by
:data:`DECAY` per skipped character, so ``idiot`` is still similar to ``idxiot`` and ``idiiot``.
The kernel is normalised and raised to the fourth power so that unrelated words score close to zero.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    find,
    parent_indices,
    concat_ranges,
    run_offsets,
)

DECAY = 0.7
MAX_SKIPPED = 2

# Offsets of a subsequence's second and third characters relative to its first.
_SKIP_PATTERNS = list(combinations(range(1, 3 + MAX_SKIPPED), 2))

# Each occurrence is packed into one integer, from high to low bits: word index, subsequence hash, skip count.
_HASH_BITS, _SKIP_BITS = 44, 2
_CHARS_PER_BATCH = 4096


@dataclass(frozen=True)
class Landmarks:
    """An inverted index from subsequences to landmark words, used to evaluate the kernel against other words."""

    words: Sequence[bytes]
    subsequences: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Sequence[bytes]) -> Self:
        """Build the index from UTF-8 encoded words."""
        word_indices, subsequences, weights = _subsequence_features(words)
        order = np.argsort(subsequences, kind="stable")
        offsets = run_offsets(subsequences[order])
        return cls(
            words,
            subsequences[order[offsets[:-1]]],
            offsets,
            word_indices[order],
            weights[order],
        )

    def kernel(self, words: Sequence[bytes]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        return np.concatenate(
            [np.zeros((0, len(self.words))), *self._kernel_rows(words)],
            dtype=np.float32,
        )

    def project(self, words: Sequence[bytes], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` in batches, without materializing the full kernel matrix."""
        return np.concatenate(
            [
                coefficients[:0],
                *(rows @ coefficients for rows in self._kernel_rows(words)),
            ]
        )

    def _kernel_rows(self, words: Sequence[bytes]) -> Iterator[np.ndarray]:
        for batch in bounded_slices(
            np.fromiter(map(len, words), np.int64) + 2, _CHARS_PER_BATCH
        ):
            word_indices, subsequences, weights = _subsequence_features(words[batch])
            matched, positions = find(self.subsequences, subsequences)
            counts = self.offsets[positions + 1] - self.offsets[positions]
            postings = concat_ranges(self.offsets[positions], counts)
            shape = (batch.stop - batch.start, len(self.words))
            flat_indices = (
                np.repeat(word_indices[matched] * shape[1], counts)
                + self.holders[postings]
            )
            products = np.repeat(weights[matched], counts) * self.weights[postings]
            yield np.square(
                np.square(
                    np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(
                        shape
                    )
                )
            )


def _subsequence_features(
    words: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised vectors as (word index, subsequence hash, weight) arrays. Words are space-padded."""
    padded_words = [f" {word.decode(errors='replace')} " for word in words]
    code_points = np.frombuffer(
        "".join(padded_words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    char_to_word = parent_indices(np.fromiter(map(len, padded_words), np.int64)).astype(
        np.uint64
    )

    occurrences_by_pattern = []
    for second_offset, third_offset in _SKIP_PATTERNS:
        starts = np.flatnonzero(
            char_to_word[third_offset:] == char_to_word[:-third_offset]
        )
        packed_chars = (
            code_points[starts] << 42
            | code_points[starts + second_offset] << 21
            | code_points[starts + third_offset]
        )
        hashes = packed_chars * GOLDEN_RATIO_64 >> 64 - _HASH_BITS
        occurrences_by_pattern.append(
            (char_to_word[starts] << _HASH_BITS | hashes) << _SKIP_BITS
            | third_offset - 2
        )
    occurrences = np.sort(np.concatenate(occurrences_by_pattern)).view(np.int64)

    feature_keys = occurrences >> _SKIP_BITS
    skip_counts = occurrences & (1 << _SKIP_BITS) - 1
    starts = run_offsets(feature_keys)[:-1]
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[skip_counts], starts
    )
    word_indices = feature_keys[starts] >> _HASH_BITS
    norms = np.sqrt(np.bincount(word_indices, weights**2))
    return (
        word_indices,
        feature_keys[starts] & (1 << _HASH_BITS) - 1,
        weights / norms[word_indices],
    )

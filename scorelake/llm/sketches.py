"""MinHash and bitmap sketches for near-duplicate lines with up to 20% edits, too many for SimHash block matching.

A *feature* is a character n-gram plus its approximate position in the line. Two lines are *candidates* if they
match in one of :data:`NUM_BANDS` MinHash bands (Broder, 1997), have compatible lengths, and their feature bitmaps
overlap about as much as expected after the edits. Longer unrelated lines share more n-grams by chance, so n-gram
and bitmap sizes grow with a line's *level*, which increases by one for each doubling of its length.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

NUM_BANDS = 64

_MIN_LEVEL_BITS = 6

# Position bucket width as a fraction of the line length, and its minimum in characters. Equal n-grams match within a bucket.
_DRIFT = 0.25
_MIN_DRIFT = 16

# Required fraction of the expected overlap. The slack allows for random variation in the edits and the bitmaps.
_MARGIN = 0.65

_COMPARE_BATCH_WORDS = 1 << 15

# Rows with at least _MATMUL_MIN_REACH potential matches use matrix multiplication, with the batch limits below.
_MATMUL_MIN_REACH = 48
_LEAST_FACTORS, _MOST_FACTORS = 96, 256
_MATMUL_BATCH_BITS = 1 << 19
_EXACT_FLOAT_BITS = 24

# The sort key is the bucket hash with these low bits replaced by the line length.
_LENGTH_MASK = (1 << 24) - 1


def group_by_level(
    lengths: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with its row indices. Pairs use the shorter line's level, so a line can be in several."""
    max_levels, min_levels = (
        np.maximum(np.frexp(length)[1] - _MIN_LEVEL_BITS, 0)
        for length in (lengths, lengths - lengths * (100 - percent) // 100)
    )
    for level in range(max_levels.max(initial=0) + 1):
        if len(rows := np.flatnonzero((min_levels <= level) & (level <= max_levels))):
            yield level, rows


def level_length_bounds(levels: range, percent: int) -> tuple[int, int]:
    """Return the lower and upper bounds on line length for a range of levels."""
    start, end = (
        1 << level + _MIN_LEVEL_BITS - 1 for level in (levels.start, levels.stop)
    )
    return start if levels.start else 0, _max_partner_length(end, percent)


def compute_band_keys(lines: Sequence[str], level: int) -> np.ndarray:
    """Compute the MinHash LSH band keys, with one row per band and one column per line."""
    ngram_size, rows_per_band = (
        (3, 2) if level == 0 else (4, 2) if level <= 2 else (10, 1)
    )
    features, counts = _hash_ngram_features(lines, ngram_size)
    features = _number_repeated_features(features, counts)
    starts = lengths_to_offsets(counts)[:-1]
    keys = np.zeros((NUM_BANDS, len(lines)), np.uint64)
    for multipliers in (
        mix64(np.arange(1, NUM_BANDS * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    ).reshape(rows_per_band, NUM_BANDS):
        keys = mix64(
            keys
            + np.stack(
                [
                    np.minimum.reduceat(features * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
        )
    return keys.astype(np.uint32)


def bitmap_words(level: int) -> int:
    """Return the bitmap size in 64-bit words. Smaller bitmaps would let many unrelated lines overlap by chance."""
    return 8 if level < 2 else max(16, 2 << level)


def compute_bitmaps(lines: Sequence[str], level: int) -> np.ndarray:
    """Compute the feature bitmaps, with one row per line."""
    features, counts = _hash_ngram_features(lines, _bitmap_width(level))
    num_bits = 64 * bitmap_words(level)
    is_set = np.zeros(len(lines) * num_bits, bool)
    is_set[parent_indices(counts) * num_bits + (features & num_bits - 1)] = True
    return np.packbits(is_set).view(np.uint64).reshape(len(lines), -1)


class Bitmaps:
    """Feature bitmaps for lines at one level, used to filter near-duplicate candidate pairs."""

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, level: int, percent: int
    ) -> None:
        self._words = words
        self._lengths = lengths.astype(np.int64)
        self._percent = percent
        self._bits = 64 * words.shape[1]
        self._ones = _ones(words.T).astype(np.int32)
        self._sizes = self._feature_counts(self._ones)
        self._overlap = _MARGIN * (percent / 100) ** _bitmap_width(level)

    def lengths_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's length difference is within the allowed edit distance."""
        left_lengths = self._lengths[left]
        right_lengths = self._lengths[right]
        return 100 * np.minimum(
            left_lengths, right_lengths
        ) >= self._percent * np.maximum(left_lengths, right_lengths)

    def overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the feature overlap threshold."""
        union_popcounts = np.empty(len(left), np.float32)
        batch_size = max(_COMPARE_BATCH_WORDS // self._words.shape[1], 1)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            union_popcounts[batch] = _ones(
                (self._words[left[batch]] | self._words[right[batch]]).T
            )
        return self._share_enough(
            self._sizes[left], self._sizes[right], union_popcounts
        )

    def candidates(self, buckets: np.ndarray, group_ids: np.ndarray) -> Pairs:
        """Yield all pairs in the same bucket but different groups that pass the length and overlap filters."""
        order, window_sizes = self._line_up(buckets, group_ids)
        large_windows = np.flatnonzero(window_sizes >= _MATMUL_MIN_REACH)
        split = (
            large_windows[-1] + 1
            if len(large_windows) and self._bits <= _MATMUL_BATCH_BITS // _MOST_FACTORS
            else 0
        )
        for left, right in chain(
            self._multiplied(order, window_sizes[:split]),
            self._shifted(order[split:], window_sizes[split:]),
        ):
            is_candidate = (
                (buckets[left] == buckets[right])
                & (group_ids[left] != group_ids[right])
                & self.lengths_fit(left, right)
            )
            yield left[is_candidate], right[is_candidate]

    def _multiplied(self, order: np.ndarray, window_sizes: np.ndarray) -> Pairs:
        """Yield overlapping pairs for rows with large windows, counting shared bits by matrix multiplication."""
        start = 0
        right_batch_size = _MATMUL_BATCH_BITS // self._bits
        while start < len(window_sizes):
            left_batch_size = min(
                max(
                    window_sizes[start : start + _LEAST_FACTORS].max() // 2,
                    _LEAST_FACTORS,
                ),
                _MOST_FACTORS,
            )
            stop = min(start + left_batch_size, len(window_sizes))
            left_rows = order[start:stop]
            window_end = stop + window_sizes[stop - 1]
            count_shared_bits = _make_shared_bit_counter(
                self._words[left_rows], self._ones[left_rows].max()
            )
            min_shared = _min_shared_bits(self._bits, self._overlap)[
                self._ones[left_rows]
            ].T.copy()
            for right_start in range(start + 1, window_end, right_batch_size):
                right_rows = order[
                    right_start : min(right_start + right_batch_size, window_end)
                ]
                shared_counts = count_shared_bits(self._words[right_rows])
                right_indices, left_indices = np.divmod(
                    np.flatnonzero(
                        shared_counts >= min_shared.take(self._ones[right_rows], 0)
                    ),
                    len(left_rows),
                )
                left = left_rows[left_indices]
                right = right_rows[right_indices]
                union_popcounts = (
                    self._ones[left]
                    + self._ones[right]
                    - shared_counts[right_indices, left_indices]
                )
                is_match = self._share_enough(
                    self._sizes[left], self._sizes[right], union_popcounts
                )
                is_match &= right_start + right_indices > start + left_indices
                yield left[is_match], right[is_match]
            start = stop

    def _shifted(self, order: np.ndarray, window_sizes: np.ndarray) -> Pairs:
        """Yield overlapping pairs for rows with small windows.

        Each batch of bitmaps is compared with itself at increasing offsets, which avoids
        gathering bitmaps separately for every pair.
        """
        batch_size = max(_COMPARE_BATCH_WORDS // self._words.shape[1], 1)
        for start in range(0, len(order), batch_size):
            max_shift = window_sizes[start : start + batch_size].max()
            rows = order[start : start + batch_size + max_shift]
            words = np.ascontiguousarray(self._words[rows].T)
            sizes = self._sizes[rows]
            for shift in range(1, max_shift + 1):
                left = slice(min(batch_size, len(rows) - shift))
                right = slice(shift, shift + batch_size)
                is_match = self._share_enough(
                    sizes[left], sizes[right], _ones(words[:, left] | words[:, right])
                )
                if len(match_indices := is_match.nonzero()[0]):
                    yield rows[match_indices], rows[match_indices + shift]

    def _line_up(
        self, buckets: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that may have matches, in order, and how many following rows each must be compared with.

        Runs with similar window sizes are placed together, so a batch is rarely shifted further than its rows need.
        """
        sort_keys = buckets.view(np.int64) & ~_LENGTH_MASK | np.minimum(
            self._lengths, _LENGTH_MASK
        )
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        max_lengths = np.minimum(
            _max_partner_length(self._lengths[order], self._percent), _LENGTH_MASK
        )
        window_sizes = (
            np.searchsorted(sort_keys, sort_keys & ~_LENGTH_MASK | max_lengths, "right")
            - np.arange(len(order))
            - 1
        )

        offsets = np.append(0, np.flatnonzero(window_sizes == 0) + 1)
        runs = np.flatnonzero(
            np.add.reduceat(
                np.roll(run_start_mask(group_ids[order]), -1) & (window_sizes > 0),
                offsets[:-1],
            )
        )
        runs = runs[
            np.argsort(np.maximum.reduceat(window_sizes, offsets[:-1])[runs])[::-1]
        ]
        selected = concat_ranges(offsets[runs], np.diff(offsets)[runs])
        return order[selected], window_sizes[selected]

    def _share_enough(
        self,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
        union_popcounts: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair's intersection, estimated by inclusion-exclusion, meets the overlap threshold."""
        return left_sizes + right_sizes - self._feature_counts(
            union_popcounts
        ) >= self._overlap * np.minimum(left_sizes, right_sizes)

    def _feature_counts(self, popcounts: np.ndarray) -> np.ndarray:
        """Estimate distinct feature counts from popcounts using linear counting (Whang et al., 1990)."""
        return -self._bits * np.log(
            1 - np.minimum(popcounts.astype(np.float32), self._bits - 1) / self._bits
        )


def _ones(words: np.ndarray) -> np.ndarray:
    """Return the popcount (number of set bits) of each column."""
    return np.add.reduce(
        np.bitwise_count(words), dtype=np.min_scalar_type(64 * len(words))
    )


@lru_cache(maxsize=8)
def _min_shared_bits(num_bits: int, min_overlap: float) -> np.ndarray:
    """Build a lookup table of lower bounds on the shared bits needed for ``min_overlap``, indexed by both popcounts."""
    popcounts = np.arange(num_bits + 1, dtype=np.int16)
    unset_fraction = np.maximum(num_bits - popcounts, 1).astype(np.float32) / num_bits
    unset_in_both = (
        np.outer(num_bits * unset_fraction ** (1 - min_overlap), unset_fraction).astype(
            np.int16
        )
        - 1
    )
    return (
        np.minimum(unset_in_both, unset_in_both.T)
        + popcounts[:, None]
        + popcounts
        - num_bits
    )


def _make_shared_bit_counter(
    words: np.ndarray, max_popcount: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that counts the bits other bitmaps share with ``words``, with one row per other bitmap.

    Several bitmaps are multiplied at once as bit fields of an exact float. Counts must not exceed ``max_popcount``.
    """
    field_width = max(int(max_popcount).bit_length(), 8)
    shifts = np.arange(
        0, _EXACT_FLOAT_BITS - field_width + 1, field_width, dtype=np.int32
    )
    bits = np.zeros(
        (len(words) + -len(words) % len(shifts), 64 * words.shape[1]), np.float32
    )
    bits[: len(words)] = np.unpackbits(words.view(np.uint8), axis=1)
    packed = (
        ((1 << shifts).astype(np.float32) @ bits.reshape(len(shifts), -1))
        .reshape(-1, bits.shape[1])
        .T
    )

    def count_shared_bits(other_words: np.ndarray) -> np.ndarray:
        products = (
            np.unpackbits(other_words.view(np.uint8), axis=1).astype(np.float32)
            @ packed
        ).astype(np.int32)
        return np.hstack(
            [products >> shift & (1 << field_width) - 1 for shift in shifts]
        )[:, : len(words)]

    return count_shared_bits


def _max_partner_length(length: np.ndarray | int, percent: int) -> np.ndarray | int:
    return length * 100 // percent if percent else sys.maxsize


def _bitmap_width(level: int) -> int:
    return 3 + (level + 1) // 2


def _number_repeated_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rehash each feature with its occurrence index in the line, so a few edits don't dominate repetitive text."""
    sorted_features = np.sort(parent_indices(counts) << 32 | features)
    occurrence_indices = concat_ranges(0, np.diff(run_offsets(sorted_features)))
    return mix64(
        (occurrence_indices << 32 | sorted_features.astype(np.uint32)).view(np.uint64)
    ).astype(np.uint32)


def _hash_ngram_features(
    lines: Sequence[str], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each n-gram, including padded ones at either end, and the n-gram count per line."""
    padding = "\n" * (ngram_size - 1)
    code_points = np.frombuffer(
        padding.join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    counts = np.fromiter(map(len, lines), np.int64) + ngram_size - 1
    hashes = np.zeros(counts.sum(), np.uint64)
    for offset in range(ngram_size):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64

    # Jitter the position bucket boundaries by each n-gram's hash, so a small shift moves only a few n-grams across one.
    positions = concat_ranges(0, counts) * np.repeat(
        2**16 / np.maximum(_DRIFT * counts, _MIN_DRIFT), counts
    )
    hashes += (positions.astype(np.uint64) + (hashes >> 48)) >> 16
    return mix64(hashes).astype(np.uint32), counts

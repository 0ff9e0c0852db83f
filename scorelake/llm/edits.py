"""Levenshtein distance checks optimised for near-duplicate texts."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
)

_ANCHOR_LENGTH = 12

# Vectorisation pays off at this many pairs, plus two per strip. Batch arrays are limited to roughly this many cells.
_MIN_BATCH_PAIRS = 16
_MAX_BATCH_CELLS = 1 << 19

# The distance matrix is computed in horizontal strips, with one row per bit of a 64-bit word.
_STRIP_HEIGHT = 64
_ROW_BITS = np.uint64(1) << np.arange(_STRIP_HEIGHT, dtype=np.uint64)

# Minimum text length and segment size for the pigeonhole filter, which is much cheaper than the distance on long texts.
_SCREENED_FROM, _PIECE = 320, 4

# Bigram histograms have 2 ** _BIN_BITS bins.
_BIN_BITS = 9

# Number of 64-bit words per character histogram, at one byte per bin.
CHAR_HISTOGRAM_WORDS = 4


def char_histograms(texts: np.ndarray) -> np.ndarray:
    """Return each text's binned character counts, modulo 256, packed into :data:`CHAR_HISTOGRAM_WORDS` words."""
    num_bins = 8 * CHAR_HISTOGRAM_WORDS
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bin_indices = parent_indices(np.fromiter(map(len, texts), np.int64)) * num_bins + (
        code_points & num_bins - 1
    )
    return (
        np.bincount(bin_indices, minlength=len(texts) * num_bins)
        .astype(np.uint8)
        .view(np.uint64)
        .reshape(-1, CHAR_HISTOGRAM_WORDS)
    )


def letters_fit(
    counts: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Prefilter pairs of :func:`char_histograms` rows, never rejecting a pair that :func:`is_similar` accepts.

    An edit changes two counts by one, or one count and the length. Bin collisions and overflow only loosen the bound.
    """
    count_diffs = counts[left].view(np.uint8) - counts[right].view(np.uint8)
    left_lengths = lengths[left].astype(np.int64)
    right_lengths = lengths[right].astype(np.int64)
    total_diffs = np.minimum(count_diffs, -count_diffs).sum(
        axis=1, dtype=np.int64
    ) + np.abs(left_lengths - right_lengths)
    return total_diffs <= 2 * (
        np.maximum(left_lengths, right_lengths) * (100 - percent) // 100
    )


class BigramCounts:
    """Character bigram histograms that give a lower bound on the edit distance between texts (Ukkonen, 1992).

    An edit removes at most two bigrams from a text. Bin collisions only loosen the bound.
    """

    def __init__(self, texts: np.ndarray) -> None:
        self._lengths = np.fromiter(map(len, texts), np.int64)
        num_bins = 1 << _BIN_BITS
        self._counts = np.empty(
            (len(texts), num_bins), np.min_scalar_type(self._lengths.max(initial=0) + 1)
        )
        for chunk in bounded_slices(self._lengths + num_bins, _MAX_BATCH_CELLS):
            joined = "\n".join(["", *texts[chunk], ""]).encode("utf-32-le")
            code_points = np.frombuffer(joined, np.uint32).astype(np.uint64)
            hashes = (
                code_points[:-1] << 32 | code_points[1:]
            ) * GOLDEN_RATIO_64 >> 64 - _BIN_BITS
            bin_indices = parent_indices(
                self._lengths[chunk] + 1
            ) * num_bins + hashes.view(np.int64)
            self._counts[chunk] = np.bincount(
                bin_indices, minlength=self._counts[chunk].size
            ).reshape(-1, num_bins)

    def may_be_similar(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> np.ndarray:
        """Prefilter pairs of text indices, never rejecting a pair that :func:`is_similar` accepts."""
        overlaps = np.empty(len(left), np.int64)
        chunk_size = _MAX_BATCH_CELLS >> _BIN_BITS
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            overlaps[chunk] = np.minimum(
                self._counts[left[chunk]], self._counts[right[chunk]]
            ).sum(axis=1, dtype=np.uint32)
        max_lengths = np.maximum(self._lengths[left], self._lengths[right])
        return max_lengths + 1 - overlaps <= 2 * (max_lengths * (100 - percent) // 100)


def is_similar(first: str, second: str, percent: int) -> bool:
    """Return whether the edit distance is at most ``100 - percent`` percent of the longer text's length."""
    max_edits = max(len(first), len(second)) * (100 - percent) // 100
    if abs(len(first) - len(second)) > max_edits:
        return False
    return (
        _edit_distance_upper_bound(first, second) <= max_edits
        or edit_distance(first, second) <= max_edits
    )


def are_similar(
    left_texts: np.ndarray, right_texts: np.ndarray, percent: int
) -> np.ndarray:
    """Apply :func:`is_similar` element-wise to two string arrays, batching pairs of similar length."""
    left_lengths, right_lengths = (
        np.fromiter(map(len, texts), np.int64) for texts in (left_texts, right_texts)
    )
    longer = np.where(left_lengths >= right_lengths, left_texts, right_texts)
    shorter = np.where(left_lengths >= right_lengths, right_texts, left_texts)
    lengths = np.maximum(left_lengths, right_lengths)
    similar = np.zeros(len(left_texts), bool)
    max_edits = lengths * (100 - percent) // 100
    candidates = np.flatnonzero(np.abs(left_lengths - right_lengths) <= max_edits)
    candidates = candidates[np.argsort(lengths[candidates])]
    length_buckets = np.frexp(lengths[candidates] // _STRIP_HEIGHT)[1]
    for bucket_rows in (
        candidates[length_buckets == bucket] for bucket in np.unique(length_buckets)
    ):
        for rows in (
            bucket_rows[chunk]
            for chunk in bounded_slices(
                2 * _STRIP_HEIGHT + max_edits[bucket_rows], 4 * _MAX_BATCH_CELLS
            )
        ):
            if len(rows) >= _MIN_BATCH_PAIRS + 2 * lengths[rows[-1]] // _STRIP_HEIGHT:
                similar[rows] = _within_edit_distance(
                    longer[rows], shorter[rows], max_edits[rows]
                )
                continue
            for row in rows:
                if lengths[row] < _SCREENED_FROM or _passes_pigeonhole_filter(
                    longer[row], shorter[row], max_edits[row].item()
                ):
                    similar[row] = is_similar(
                        left_texts[row], right_texts[row], percent
                    )
    return similar


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance, encoding each matrix column as two bit vectors (Myers, 1999)."""
    match_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        match_masks[character] = match_masks.get(character, 0) | 1 << position

    all_ones = (1 << len(first)) - 1
    vertical_pos, vertical_neg = all_ones, 0
    for character in second:
        match_mask = match_masks.get(character, 0) | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) << 1 | 1
        vertical_pos = (
            (vertical_pos & diagonal_zero) << 1 | ~(diagonal_zero | horizontal_pos)
        ) & all_ones
        vertical_neg = horizontal_pos & diagonal_zero & all_ones
    return len(second) + vertical_pos.bit_count() - vertical_neg.bit_count()


def _passes_pigeonhole_filter(longer: str, shorter: str, max_edits: int) -> bool:
    """Reject only pairs over ``max_edits`` apart: an edit alters at most one segment and shifts the rest by at most one."""
    length_diff = len(longer) - len(shorter)
    lookbehind = (max_edits + length_diff) // 2
    lookahead = (max_edits - length_diff) // 2 + _PIECE
    starts = range(0, len(longer), _PIECE)
    return (
        sum(
            longer[start : start + _PIECE]
            not in shorter[max(start - lookbehind, 0) : start + lookahead]
            for start in starts
        )
        <= max_edits
    )


def _within_edit_distance(
    longer: np.ndarray, shorter: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's :func:`edit_distance` is within ``max_edits``, which its length difference must not exceed.

    A qualifying alignment stays in a band of about ``max_edits`` diagonals, so only that band is computed (Ukkonen, 1985).
    Along the diagonal that ends in the last cell, distances never decrease and grow by at most one per row.
    Each pair exits early once these bounds determine its result.
    """
    codes, (row_starts, col_starts) = _encode_texts(
        longer, shorter, margin=2 * _STRIP_HEIGHT + max_edits.max().item()
    )
    alphabet_size = int(codes.max()) + 1
    if (
        len(max_edits) > 1
        and len(np.unique(row_starts)) * alphabet_size > 4 * _MAX_BATCH_CELLS
    ):
        halves = slice(len(max_edits) // 2), slice(len(max_edits) // 2, None)
        return np.concatenate(
            [
                _within_edit_distance(longer[half], shorter[half], max_edits[half])
                for half in halves
            ]
        )

    heights, widths = (
        np.fromiter(map(len, texts), np.int64) for texts in (longer, shorter)
    )
    band_left, band_right = (max_edits + heights - widths) // 2, (
        max_edits - heights + widths
    ) // 2
    # Pad with a common prefix, which does not change the distance, so the longer text ends on a strip boundary.
    padding = -heights % _STRIP_HEIGHT
    row_starts, col_starts, remaining_rows = (
        row_starts - padding,
        col_starts - padding - band_left,
        heights + padding,
    )

    # Store each strip boundary as a corner distance plus horizontal deltas. Left of the matrix, distances increase outwards.
    corner_distances, deltas = band_left, np.where(
        np.arange(max_edits.max())[:, None] < band_left, np.int8(-1), np.int8(1)
    )
    pair_indices, within_limit = np.arange(len(max_edits)), np.zeros(
        len(max_edits), bool
    )
    while True:
        lower_bounds = corner_distances + (
            deltas * (np.arange(len(deltas))[:, None] < band_right)
        ).sum(axis=0, dtype=np.int32)
        within_limit[pair_indices] = lower_bounds + remaining_rows <= max_edits
        if not len(
            active := np.flatnonzero(
                (lower_bounds <= max_edits) & ~within_limit[pair_indices]
            )
        ):
            return within_limit
        (
            pair_indices,
            max_edits,
            band_right,
            corner_distances,
            row_starts,
            col_starts,
            remaining_rows,
        ) = (
            values[active]
            for values in (
                pair_indices,
                max_edits,
                band_right,
                corner_distances,
                row_starts,
                col_starts,
                remaining_rows,
            )
        )
        deltas = np.vstack(
            [
                deltas[: max_edits.max()].take(active, axis=1),
                np.ones((_STRIP_HEIGHT, len(pair_indices)), np.int8),
            ]
        )
        deltas = _compute_bottom_deltas(
            _iter_match_masks(
                codes, alphabet_size, row_starts, col_starts, len(deltas)
            ),
            deltas,
        )
        corner_distances, deltas = (
            corner_distances
            + _STRIP_HEIGHT
            + deltas[:_STRIP_HEIGHT].sum(axis=0, dtype=np.int8),
            deltas[_STRIP_HEIGHT:],
        )
        row_starts, col_starts, remaining_rows = (
            row_starts + _STRIP_HEIGHT,
            col_starts + _STRIP_HEIGHT,
            remaining_rows - _STRIP_HEIGHT,
        )


def _encode_texts(
    *text_arrays: np.ndarray, margin: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct texts as dense character codes, each padded by ``margin`` separators, and every text's offset."""
    distinct_texts = list(dict.fromkeys(np.concatenate(text_arrays).tolist()))
    code_points = np.frombuffer(
        ("\n" * margin).join(["", *distinct_texts, ""]).encode("utf-32-le"), np.uint32
    )
    is_used = np.zeros(code_points.max() + 1, bool)
    is_used[code_points] = True
    code_table = np.cumsum(is_used) - 1
    offsets = (
        lengths_to_offsets(np.fromiter(map(len, distinct_texts), np.int64) + margin)[
            :-1
        ]
        + margin
    )
    offset_by_text = dict(zip(distinct_texts, offsets.tolist(), strict=True))
    codes = code_table.astype(np.min_scalar_type(code_table[-1])).take(code_points)
    return codes, [
        np.fromiter(map(offset_by_text.__getitem__, texts), np.int64)
        for texts in text_arrays
    ]


def _iter_match_masks(
    codes: np.ndarray,
    alphabet_size: int,
    row_starts: np.ndarray,
    col_starts: np.ndarray,
    num_columns: int,
) -> Iterator[np.ndarray]:
    """For each column from ``col_starts``, yield per-pair bitmasks of the rows from ``row_starts`` that match its character."""
    strip_starts, strip_indices = np.unique(row_starts, return_inverse=True)
    mask_table = np.zeros(len(strip_starts) * alphabet_size, np.uint64)
    mask_indices = (
        sliding_window_view(codes, _STRIP_HEIGHT)[strip_starts]
        + alphabet_size * np.arange(len(strip_starts))[:, None]
    )
    np.add.at(mask_table, mask_indices.ravel(), np.tile(_ROW_BITS, len(strip_starts)))
    table_offsets = alphabet_size * strip_indices
    return (
        mask_table.take(table_offsets + column)
        for column in sliding_window_view(codes, num_columns)[col_starts].T.copy()
    )


def _compute_bottom_deltas(
    match_masks: Iterator[np.ndarray], top_deltas: np.ndarray
) -> np.ndarray:
    """Compute the horizontal deltas on a strip's bottom edge from its top edge, assuming all left-edge deltas are +1."""
    edge_pos = top_deltas > 0
    edge_neg = top_deltas < 0
    vertical_pos = ~np.zeros_like(top_deltas[0], np.uint64)
    vertical_neg = np.zeros_like(top_deltas[0], np.uint64)
    for match_mask, carry_pos, carry_neg in zip(
        match_masks, edge_pos, edge_neg, strict=True
    ):
        carry_neg_bit = carry_neg.astype(np.uint64)
        match_mask |= vertical_neg | carry_neg_bit
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        shifted_pos = horizontal_pos + horizontal_pos | carry_pos.astype(np.uint64)
        vertical_pos = (
            horizontal_neg + horizontal_neg
            | carry_neg_bit
            | ~(diagonal_zero | shifted_pos)
        )
        vertical_neg = shifted_pos & diagonal_zero
        np.less(horizontal_pos.view(np.int64), 0, out=carry_pos)
        np.less(horizontal_neg.view(np.int64), 0, out=carry_neg)
    return edge_pos.view(np.int8) - edge_neg.view(np.int8)


def _edit_distance_upper_bound(first: str, second: str) -> int:
    """Return an upper bound on the edit distance by recursively anchoring the alignment on common substrings."""
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:][::-1]
    second = second[prefix_length:][::-1]
    suffix_length = len(commonprefix([first, second]))
    first = first[suffix_length:]
    second = second[suffix_length:]
    if len(first) > 3 * _ANCHOR_LENGTH:
        for anchor_start in (len(first) // 2, len(first) // 3, len(first) * 2 // 3):
            if (
                match_start := second.find(
                    first[
                        anchor_start : anchor_start
                        + _ANCHOR_LENGTH
                        + len(first).bit_length()
                    ]
                )
            ) >= 0:
                return _edit_distance_upper_bound(
                    first[:anchor_start], second[:match_start]
                ) + _edit_distance_upper_bound(
                    first[anchor_start:], second[match_start:]
                )
    return max(len(first), len(second))

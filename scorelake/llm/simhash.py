"""128-bit SimHash fingerprints and pigeonhole near-duplicate search (Charikar, 2002; Manku et al., 2007).

Each fingerprint is split into ten blocks. Two fingerprints are *candidates* if at least two blocks match
exactly and their Hamming distance is at most :data:`MAX_HAMMING_DISTANCE`. Two matching blocks are
guaranteed up to a distance of eight; beyond that, most pairs still have them.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    pairs_in_runs,
    concat_ranges,
    run_offsets,
)

FEATURE_BYTES = 6
MAX_HAMMING_DISTANCE = 22

SIMHASH_COLUMNS = ("simhash_low", "simhash_high")

# Each block is (index of its 64-bit half of the fingerprint, bit mask within that half).
BLOCKS = [
    (half, ((1 << 13) - 1 << shift) % 2**64)
    for half in range(2)
    for shift in range(0, 64, 13)
]
BLOCK_PAIRS = list(combinations(range(len(BLOCKS)), 2))

_BLOCK_HALVES = [half for half, _ in BLOCKS]
_BLOCK_MASKS = np.array([[mask] for _, mask in BLOCKS], np.uint64)

_COMPARE_BATCH_ROWS = 1024
_FEATURE_BITS = 40
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def compute_simhashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute both halves of each span's SimHash by bitwise majority over its distinct six-byte shingle hashes."""
    shingle_counts = np.maximum(lengths - FEATURE_BYTES + 1, 1)
    shingles = (
        sliding_uint64_view(data)[concat_ranges(starts, shingle_counts)]
        << 64 - 8 * FEATURE_BYTES
    )
    shingles[lengths_to_offsets(shingle_counts)[:-1]] <<= (
        8 * np.maximum(FEATURE_BYTES - lengths, 0)
    ).astype(np.uint64)

    span_prefixes = np.arange(len(starts) + 1, dtype=np.uint64) << _FEATURE_BITS
    features = np.sort(
        np.repeat(span_prefixes[:-1], shingle_counts)
        | (shingles * GOLDEN_RATIO_64) >> 64 - _FEATURE_BITS
    )
    features = features[run_start_mask(features)]
    offsets = np.searchsorted(features, span_prefixes)
    low_hashes = mix64(features << 64 - _FEATURE_BITS)
    return np.stack(
        [
            _bitwise_majority(low_hashes, offsets),
            _bitwise_majority(mix64(low_hashes), offsets),
        ]
    )


def block_value(number: int) -> Column:
    """Extract the given block from the fingerprint stored in :data:`SIMHASH_COLUMNS`."""
    half, mask = BLOCKS[number]
    return F.col(SIMHASH_COLUMNS[half]).bitwiseAND(int(np.uint64(mask).view(np.int64)))


def find_candidate_indices(fingerprints: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the indices of the fingerprints that are near-duplicate candidates for ``query``."""
    diff_bits = fingerprints ^ query[:, None]
    near_indices = np.flatnonzero(_within_hamming_distance(diff_bits))
    return near_indices[_matching_blocks(diff_bits[:, near_indices]).sum(axis=0) >= 2]


def may_have_candidate(
    group_ids: np.ndarray, fingerprints: np.ndarray, searched: np.ndarray
) -> np.ndarray:
    """Flag rows with a candidate in their group, counting each pair only under its first two matching blocks.

    ``searched`` is a per-row bit mask: bit ``n`` includes the row in the search on ``BLOCK_PAIRS[n]``.
    All rows in an oversized bucket are flagged without being compared, so false positives are possible.
    """
    blocks = fingerprints[_BLOCK_HALVES] & _BLOCK_MASKS
    has_candidate = np.zeros(len(group_ids), bool)
    for pair_index, (first_block, second_block) in enumerate(BLOCK_PAIRS):
        rows = np.flatnonzero(searched & (1 << pair_index))
        bucket_keys = mix64(
            mix64(group_ids[rows].view(np.uint64) + blocks[first_block, rows])
            + blocks[second_block, rows]
        )
        order = np.argsort(bucket_keys)
        bucket_sizes = np.diff(run_offsets(bucket_keys[order]))
        is_oversized = np.repeat(bucket_sizes > _COMPARE_BATCH_ROWS, bucket_sizes)
        has_candidate[rows[order[is_oversized]]] = True

        rows = rows[order[~is_oversized]]
        bucket_keys = bucket_keys[order[~is_oversized]]
        for left, right in pairs_in_runs(bucket_keys):
            diff_bits = fingerprints[:, rows[left]] ^ fingerprints[:, rows[right]]
            if len(near_pairs := np.flatnonzero(_within_hamming_distance(diff_bits))):
                new_pairs = near_pairs[
                    _matching_blocks(diff_bits[:, near_pairs])[:second_block].sum(
                        axis=0
                    )
                    == 1
                ]
                has_candidate[rows[left[new_pairs]]] = has_candidate[
                    rows[right[new_pairs]]
                ] = True
    return has_candidate


def _within_hamming_distance(diff_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(diff_bits).sum(axis=0) <= MAX_HAMMING_DISTANCE


def _matching_blocks(diff_bits: np.ndarray) -> np.ndarray:
    return diff_bits[_BLOCK_HALVES] & _BLOCK_MASKS == 0


def _bitwise_majority(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each span's bitwise majority, counting in eight byte lanes over chunks of 255 to avoid overflow."""
    counts = np.diff(offsets)
    chunk_counts = (counts + 254) // 255
    chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 255 * concat_ranges(
        0, chunk_counts
    )
    lanes = np.stack(
        [
            np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_starts)
            for bit in range(8)
        ],
        axis=1,
    )
    bit_counts = np.add.reduceat(
        lanes.view(np.uint8), lengths_to_offsets(chunk_counts)[:-1], dtype=np.int32
    )
    return np.packbits(2 * bit_counts > counts[:, None], axis=1).view(np.uint64).ravel()

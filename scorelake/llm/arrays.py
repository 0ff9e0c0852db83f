"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array.

*Offsets* have one more element than there are lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` with the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``queries`` and return the indices of the matches in ``queries`` and in ``sorted_keys``."""
    key_indices = np.searchsorted(sorted_keys, queries)
    query_indices = np.flatnonzero(key_indices < len(sorted_keys))
    query_indices = query_indices[
        sorted_keys[key_indices[query_indices]] == queries[query_indices]
    ]
    return query_indices, key_indices[query_indices]


def pairs_in_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs within each run of equal keys, batched by increasing distance."""
    left = np.flatnonzero(keys[1:] == keys[:-1])
    distance = 1
    while len(left):
        yield left, left + distance
        distance += 1
        left = left[left + distance < len(keys)]
        left = left[keys[left + distance] == keys[left]]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their starts and ends in sorted order."""
    order = np.argsort(starts, kind="stable")
    order = order[ends[order] > starts[order]]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges. Input and output ``roots`` map each node to its component's lowest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        edge_roots = roots[left], roots[right]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def union_components_batched(
    roots: np.ndarray,
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
    batch_size: int,
    verify: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    prefilter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Run :func:`union_components` on a stream of pairs. Only unconnected pairs passing ``prefilter`` go to ``verify``."""

    def merge_pending() -> np.ndarray:
        edges = np.hstack(pending)
        return (
            _union_verified_pairs(roots, edges, verify)
            if verify
            else union_components(roots, *edges)
        )

    pending, num_pending = [], 0
    for left, right in pairs:
        disjoint_indices = (roots[left] != roots[right]).nonzero()[0]
        if prefilter and len(disjoint_indices):
            disjoint_indices = disjoint_indices[
                prefilter(left[disjoint_indices], right[disjoint_indices])
            ]
        if len(disjoint_indices):
            pending.append((left[disjoint_indices], right[disjoint_indices]))
            num_pending += len(disjoint_indices)
            if num_pending >= batch_size:
                roots, pending, num_pending = merge_pending(), [], 0
    return merge_pending() if pending else roots


def _union_verified_pairs(
    roots: np.ndarray,
    edges: np.ndarray,
    verify: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Union verified edges. Check one per component while each round prunes over half of them, then check the rest."""
    one_per_component = True
    while num_edges := edges.shape[1]:
        to_verify = np.full(num_edges, not one_per_component)
        to_verify[np.unique(roots[edges].max(axis=0), return_index=True)[1]] = True
        roots = union_components(
            roots, *edges[:, to_verify][:, verify(*edges[:, to_verify])]
        )
        edges = edges[:, ~to_verify & (roots[edges[0]] != roots[edges[1]])]
        one_per_component = edges.shape[1] < num_edges / 2
    return roots


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i:i + 8]`` read as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. ``data`` must have seven bytes of padding after the last span."""
    word_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(word_counts)
    word_indices = concat_ranges(0, word_counts)
    values = sliding_uint64_view(data)[
        np.repeat(starts, word_counts) + (word_indices << 3)
    ]
    non_empty = lengths > 0
    values[offsets[1:][non_empty] - 1] <<= ((-lengths[non_empty] & 7) << 3).astype(
        np.uint64
    )
    values += (word_indices + (seed << 40) + 1).view(np.uint64) * GOLDEN_RATIO_64
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix64(values), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]) + lengths.astype(np.uint64))


def hash_lists(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each span of 64-bit values."""
    return hash_spans(
        np.append(values, np.zeros(1, values.dtype)).view(np.uint8),
        starts * 8,
        lengths * 8,
        seed,
    )


def value_counts_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, their counts, and the number of distinct values per list."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_run_start = np.append(run_start_mask(sorted_values), True)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(np.searchsorted(run_starts, offsets)),
    )

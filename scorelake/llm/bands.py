"""Executor-side functions for the MinHash LSH self-join of lines on their band keys.

Each line is shuffled once per band, so many lines of the same level are packed into one row. Its ``records`` column is
a matrix of 64-bit words, one row per line: bucket (set when partitioning), ID, group, length, character histogram and bitmap.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorelake.llm.arrays import (
    bounded_slices,
    run_start_mask,
    find,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    union_components_batched,
)
from scorelake.llm.edits import CHAR_HISTOGRAM_WORDS, char_histograms, letters_fit
from scorelake.llm.sketches import (
    NUM_BANDS,
    Bitmaps,
    compute_band_keys,
    bitmap_words,
    compute_bitmaps,
    group_by_level,
)
from scorelake.llm.tasks import Batches, to_record_batch, columns_to_numpy
from scorelake.llm.texts import to_binary_column, from_binary_column, text_slices

BAND_COLUMNS = [f"band_{band}" for band in range(NUM_BANDS)]

SKETCH_SCHEMA = "level int, records binary, " + ", ".join(
    f"{key} binary" for key in BAND_COLUMNS
)
BAND_CHUNK_SCHEMA = "part int, level int, records binary"
HOT_BUCKET_SCHEMA = "bucket long, blocks long"
MEMBER_SCHEMA = "bucket long, id long, line_id long"

# Buckets are split into blocks, and each pair of blocks is searched together. A two-block bucket is therefore
# searched in full, while a single-block bucket has no pairs and is handled by :func:`family_members`.
FAMILY, _WHOLE = 1, 2

_BUCKET, _ID, _GROUP, _LENGTH, _LETTERS = range(5)
_BITMAP_OFFSET = _LETTERS + CHAR_HISTOGRAM_WORDS
_PACKED_BYTES = 4 << 20
_SKETCH_BATCH_CHARS = 1 << 16


class HotBuckets(NamedTuple):
    """The sorted IDs of skewed ``buckets`` that need special handling, and the number of ``blocks`` in each."""

    buckets: np.ndarray = np.zeros(0, np.int64)
    blocks: np.ndarray = np.zeros(0, np.int64)

    def blocks_of(self, buckets: np.ndarray) -> np.ndarray:
        block_counts, (hot_rows, hot_indices) = np.full(len(buckets), _WHOLE), find(
            self.buckets, buckets.view(np.int64)
        )
        block_counts[hot_rows] = self.blocks[hot_indices]
        return block_counts


def record_size_words(level: int) -> int:
    """Return the size in 64-bit words of one line's shuffle record for one band."""
    return _BITMAP_OFFSET + bitmap_words(level)


def sketch_ids(line_ids: np.ndarray, level: int) -> np.ndarray:
    """Derive a separate ID for each line at the given level."""
    return mix64(line_ids.view(np.uint64) + (level + 1))


def sketch_lines(batches: Batches, levels: Sequence[int], percent: int) -> Batches:
    """Sketch lines (``id``, ``group``, ``line``) at the given levels, yielding :data:`SKETCH_SCHEMA` batches."""
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["line"], _PACKED_BYTES)
    ):
        lines = batch["line"].to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, lines), np.int64)
        headers = np.column_stack(
            [np.zeros_like(lengths), *columns_to_numpy(batch, "id", "group"), lengths]
        ).view(np.uint64)
        for level, rows in group_by_level(lengths, percent):
            if level in levels:
                chunks = [
                    lines[rows[row_slice]]
                    for row_slice in bounded_slices(lengths[rows], _SKETCH_BATCH_CHARS)
                ]
                signatures = np.block(
                    [
                        [char_histograms(chunk), compute_bitmaps(chunk, level)]
                        for chunk in chunks
                    ]
                )
                records = np.hstack([headers[rows], signatures])
                band_keys = np.hstack(
                    [compute_band_keys(chunk, level) for chunk in chunks]
                )
                packed = (
                    pa.array([values.tobytes()]) for values in (records, *band_keys)
                )
                yield pa.record_batch(
                    [pa.array([level], pa.int32()), *packed],
                    ["level", "records", *BAND_COLUMNS],
                )


def deal(batches: Batches, parts: int, crowds: HotBuckets, one_in: int) -> Batches:
    """Hash-partition sketches into ``parts`` partitions by bucket or block pair, as :data:`BAND_CHUNK_SCHEMA` batches."""
    for level, records, buckets in _iter_bands(batches, one_in):
        block_counts = crowds.blocks_of(buckets)
        if len(rows := parent_indices(block_counts - 1)):
            own_block = records[rows, _ID].view(np.int64) % block_counts[rows]
            other_block = (
                own_block + concat_ranges(1, block_counts - 1)
            ) % block_counts[rows]
            salted_keys = mix64(
                buckets[rows]
                + (
                    np.minimum(own_block, other_block) << 32
                    | np.maximum(own_block, other_block)
                ).view(np.uint64)
            )
            order = np.argsort(partition_ids := (salted_keys % parts).astype(np.int32))
            offsets = run_offsets(partition_ids[order])
            sorted_records = records.take(rows[order], 0)
            sorted_records[:, _BUCKET] = salted_keys[order]
            yield to_record_batch(
                part=partition_ids[order[offsets[:-1]]],
                level=np.full(len(offsets) - 1, level, np.int32),
                records=to_binary_column(
                    sorted_records.ravel(), offsets * record_size_words(level)
                ),
            )


def find_crowds(
    pieces: pa.Table, percent: int, family_lines: float, searched_lines: float
) -> pa.Table:
    """Find skewed buckets and return them as :data:`HOT_BUCKET_SCHEMA` rows.

    A bucket is skewed if it has more than ``searched_lines`` lines, or if more than ``family_lines``
    of its lines are similar to their neighbor when sorted by length.
    """
    _, buckets, records, bitmaps = _opened(pieces, percent)
    order = np.lexsort((records[:, _ID], records[:, _LENGTH], buckets))
    offsets = run_offsets(buckets[order])
    similar_to_previous = ~run_start_mask(buckets[order]) & bitmaps.overlap(
        order, np.roll(order, 1)
    )
    block_counts = np.maximum(
        np.ceil(2 * np.diff(offsets) / searched_lines).astype(np.int64), _WHOLE
    )
    block_counts[np.add.reduceat(similar_to_previous, offsets[:-1]) > family_lines] = (
        FAMILY
    )
    return pa.table(
        to_record_batch(
            bucket=buckets[order[offsets[:-1]]], blocks=block_counts
        ).filter(block_counts != _WHOLE)
    )


def find_candidates(pieces: pa.Table, percent: int) -> pa.Table:
    """Return the connected components of candidate pairs within each bucket as :data:`MEMBER_SCHEMA` rows.

    Each component becomes a bucket keyed by a hash of its members, so it is verified once even if several bands find it.
    Bitmap false positives grow quadratically with bucket size; the character histogram filter removes most of them.
    """
    level, buckets, records, bitmaps = _opened(pieces, percent)
    pairs = bitmaps.candidates(buckets, records[:, _GROUP].copy())
    histogram_filter = partial(
        letters_fit,
        records[:, _LETTERS:_BITMAP_OFFSET],
        records[:, _LENGTH],
        percent=percent,
    )
    roots = union_components_batched(
        np.arange(len(buckets)), pairs, len(buckets), histogram_filter
    )
    ids = sketch_ids(records[:, _ID], level)
    member_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    component_keys = np.zeros(len(roots), np.uint64)
    np.bitwise_xor.at(component_keys, roots[member_rows], ids[member_rows])
    return pa.table(
        to_record_batch(
            bucket=component_keys[roots[member_rows]],
            id=ids[member_rows],
            line_id=records[member_rows, _ID],
        )
    )


def family_members(batches: Batches, crowds: HotBuckets) -> Batches:
    """Yield :data:`MEMBER_SCHEMA` rows for buckets with a large near-duplicate cluster. All their lines get verified."""
    for level, records, buckets in _iter_bands(batches):
        rows = np.flatnonzero(crowds.blocks_of(buckets) == FAMILY)
        yield to_record_batch(
            bucket=buckets[rows],
            id=sketch_ids(records[rows, _ID], level),
            line_id=records[rows, _ID],
        )


def _iter_bands(
    batches: Batches, one_in: int = 1
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(level, records, buckets)`` for each band column present, sampling one in ``one_in`` lines."""
    for row in (
        batch[row_index : row_index + 1]
        for batch in batches
        for row_index in range(len(batch))
    ):
        level = row["level"][0].as_py()
        records = from_binary_column(row["records"], np.uint64)[0].reshape(
            -1, record_size_words(level)
        )
        sampled = records[:, _ID] % one_in == 0 if one_in > 1 else slice(None)
        records = records[sampled]
        column_names = set(row.schema.names)
        for band, column in enumerate(BAND_COLUMNS):
            if column in column_names:
                band_keys = from_binary_column(row[column], np.uint32)[0][
                    sampled
                ].astype(np.uint64)
                yield level, records, mix64(
                    band_keys + (level * NUM_BANDS + band + 1 << 32)
                )


def _opened(
    pieces: pa.Table, percent: int
) -> tuple[int, np.ndarray, np.ndarray, Bitmaps]:
    """Unpack the band chunks of a single level into ``(level, buckets, records, bitmaps)``."""
    level = pieces["level"][0].as_py()
    records = from_binary_column(pieces["records"], np.uint64)[0].reshape(
        -1, record_size_words(level)
    )
    bitmaps = Bitmaps(records[:, _BITMAP_OFFSET:], records[:, _LENGTH], level, percent)
    return level, records[:, _BUCKET].copy(), records, bitmaps

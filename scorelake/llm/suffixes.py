"""Exact substring deduplication with a distributed sparse suffix array.

A *window* is a substring of the given length. Sorting one suffix per window would shuffle hundreds of
times the corpus size. Instead, each window is represented by the suffix within it whose prefix has
the minimum hash (a minimizer: Roberts et al., 2004). Equal windows select the same offset, and about
70 neighbouring windows share one suffix. This sampling misses no duplicates.

1. Suffixes whose prefix occurs only once are dropped.
2. The rest are range-partitioned on sampled boundaries. Equal suffixes are split by document and
   position, so a very frequent passage spreads over many buckets instead of skewing one.
3. Each bucket sorts its suffixes, and their reversed left contexts, with multikey quicksort. Two
   windows are equal if they fall in the same run in both sort orders.
4. A run that includes the bucket's first or last suffix may continue in the adjacent bucket. Its
   windows are compared across bucket boundaries by 128-bit digests.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64_view,
    hash_spans,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from scorelake.llm.cuts import remove_spans
from scorelake.llm.tasks import (
    Batches,
    to_record_batch,
    select_id_and_text,
    columns_to_numpy,
    get_num_partitions,
)
from scorelake.llm.texts import (
    Texts,
    to_binary_column,
    from_binary_column,
    split_batches,
)
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

BUCKET_SUFFIXES = 50_000

_WINDOWS_PER_BATCH = 1 << 16
_SUFFIXES_PER_BATCH = 4096
_POSITION_BITS = 24

# A suffix starts at byte offset ``place`` and represents the windows that start ``least`` to ``most`` bytes before it.
_SUFFIX_SCHEMA = "doc_id long, place long, least long, most long"
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def remove_repeated_strings(docs: DataFrame, *, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings
    never span documents. A duplicate row counts as another occurrence of its text. Null texts stay null.

    Returns:
        The documents with the remaining UTF-8 bytes in ``text``, which is binary because a removal may
        split a character, and the removed spans in ``removed``, as byte offsets into the original text.
    """
    if not 8 <= length <= 4096:
        raise ValueError("length must be from 8 to 4096 bytes")
    processor = _WindowProcessor(length)
    docs = docs.withColumn("text", F.col("text").cast("binary"))
    texts = select_id_and_text(docs)
    minimizers = write_scratch_table(
        texts.mapInArrow(
            processor.pick_suffixes, f"{_SUFFIX_SCHEMA}, lead long, periodic_end long"
        )
    )

    duplicate_prefixes = (
        minimizers.groupBy("lead").count().filter("count > 1").select("lead")
    )
    suffix_struct = F.struct("place", "least", "most")
    candidates = (
        lookup(minimizers, duplicate_prefixes, "lead")
        .groupBy("doc_id")
        .agg(F.collect_list(suffix_struct).alias("wanted"))
    )
    candidates = write_scratch_table(candidates)
    num_buckets = get_num_partitions(
        docs.sparkSession,
        candidates.agg(F.sum(F.size("wanted"))).first()[0] or 0,
        BUCKET_SUFFIXES,
    )

    suffixes = texts.join(candidates, "doc_id").mapInArrow(
        processor.cut_suffixes, f"{_SUFFIX_SCHEMA}, before binary, suffix binary"
    )
    bucket_spans = suffixes.repartitionByRange(
        num_buckets, "suffix", "doc_id", "place"
    ).mapInArrow(
        processor.compare_bucket,
        "doc_id long, start long, end long, digest_a long, digest_b long",
    )
    bucket_spans = write_scratch_table(bucket_spans)

    boundary_windows = bucket_spans.filter("digest_a IS NOT NULL")
    cross_bucket_spans = lookup(
        boundary_windows,
        boundary_windows.groupBy(*_DIGEST_COLUMNS).count().filter("count > 1"),
        _DIGEST_COLUMNS,
        "left_semi",
    )
    periodic_spans = minimizers.filter("periodic_end IS NOT NULL").select(
        "doc_id", F.col("place") - F.col("most"), "periodic_end"
    )
    spans = (
        bucket_spans.filter("digest_a IS NULL")
        .union(cross_bucket_spans)
        .drop(*_DIGEST_COLUMNS)
        .union(periodic_spans)
    )
    return remove_spans(docs, spans)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each group of rows is three-way partitioned around a pivot on its next eight bytes, and only the rows
    equal to the pivot advance to the following bytes. Each step is vectorised over all unsorted groups.
    """
    keys = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        groups = parent_indices(sizes)
        rows = order[positions]
        values = keys[rows, depths[groups]]
        pivots = values[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][groups]
        partition_ids = 3 * groups + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


@dataclass(frozen=True)
class _SortedStrings:
    """The sort rank of each string and, in ``common``, the longest common prefix (LCP) array, indexed by rank."""

    ranks: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> Self:
        order = multikey_quicksort(strings)
        sorted_strings = strings[order]
        mismatches = np.pad(
            sorted_strings[1:] != sorted_strings[:-1],
            ((1, 0), (0, 1)),
            constant_values=True,
        )
        return cls(np.argsort(order), mismatches.argmax(axis=1))

    def runs(self, prefix: int) -> np.ndarray:
        """Return a run id for each rank. Strings share an id if and only if their first ``prefix`` bytes match."""
        return np.cumsum(self.common < prefix)


@dataclass(frozen=True)
class _WindowProcessor:
    """The ``mapInArrow`` functions that find duplicate windows of a given length."""

    length: int

    @property
    def lead(self) -> int:
        """The length in bytes of a suffix's hashed prefix: a power of two, about a third of a window."""
        return max(8, 1 << (self.length // 3).bit_length() - 1)

    @property
    def choices(self) -> int:
        """The number of candidate minimizer positions in a window."""
        return self.length - self.lead + 1

    def pick_suffixes(self, batches: Batches) -> Batches:
        """Yield the minimizer suffixes that represent all windows, with their prefix hash in ``lead``."""
        for batch in split_batches(batches):
            texts = Texts.of(batch["text"])
            for offset in range(0, texts.offsets[-1] - self.length, _WINDOWS_PER_BATCH):
                yield self._pick_from(texts, batch["doc_id"], offset)

    def cut_suffixes(self, batches: Batches) -> Batches:
        """Extract each suffix in ``wanted`` up to the end of its last window, with its left context in ``before``."""
        for batch in split_batches(batches):
            texts = Texts.of(batch["text"])
            candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            candidates = candidates.append_column(
                "owner", batch["wanted"].value_parent_indices()
            )
            for offset in range(0, len(candidates), _SUFFIXES_PER_BATCH):
                chunk = candidates.slice(offset, _SUFFIXES_PER_BATCH)
                positions, min_shifts, max_shifts, doc_indices = columns_to_numpy(
                    chunk, "place", "least", "most", "owner"
                )
                starts = texts.starts[doc_indices] + positions
                binary_columns = {
                    name: to_binary_column(
                        texts.data.take(concat_ranges(start, size), mode="clip"),
                        lengths_to_offsets(size),
                    )
                    for name, start, size in (
                        ("before", starts - max_shifts, max_shifts),
                        ("suffix", starts, self.length - min_shifts),
                    )
                }
                yield to_record_batch(
                    doc_id=batch["doc_id"].take(doc_indices),
                    place=positions,
                    least=min_shifts,
                    most=max_shifts,
                    **binary_columns,
                )

    def compare_bucket(self, batches: Batches) -> Batches:
        """Yield the spans duplicated within a bucket, plus digests of windows that may have duplicates in other buckets."""
        if not (buffered_batches := list(batches)):
            return
        bucket = pa.Table.from_batches(buffered_batches)
        doc_ids, positions, min_shifts, max_shifts = columns_to_numpy(
            bucket, "doc_id", "place", "least", "most"
        )
        suffix_start = self.choices - 1
        context = self._aligned(bucket)
        forward = _SortedStrings.of(context[:-1, suffix_start:])
        backward = _SortedStrings.of(context[:-1, :suffix_start][:, ::-1])

        starts, ends = positions.copy(), positions.copy()
        for shift in range(self.choices):
            rows = np.flatnonzero((min_shifts <= shift) & (shift <= max_shifts))
            run_ids = forward.runs(self.length - shift)
            forward_runs = run_ids[forward.ranks[rows]]
            backward_runs = backward.runs(shift)[backward.ranks[rows]]
            order = np.argsort(forward_runs * (len(bucket) + 1) + backward_runs)
            rows, forward_runs, is_run_start = (
                rows[order],
                forward_runs[order],
                run_start_mask(forward_runs[order], backward_runs[order]),
            )

            duplicates = rows[~(is_run_start & np.roll(is_run_start, -1))]
            starts[duplicates] = positions[duplicates] - shift
            ends[duplicates] = np.maximum(
                ends[duplicates], positions[duplicates] - shift + self.length
            )

            if len(
                boundary_rows := rows[
                    is_run_start
                    & ((forward_runs == run_ids[0]) | (forward_runs == run_ids[-1]))
                ]
            ):
                spans = boundary_rows * context.shape[
                    1
                ] + suffix_start - shift, np.full(len(boundary_rows), self.length)
                digests = {
                    name: hash_spans(context.ravel(), *spans, seed)
                    for seed, name in enumerate(_DIGEST_COLUMNS)
                }
                window_starts = positions[boundary_rows] - shift
                yield to_record_batch(
                    doc_id=doc_ids[boundary_rows],
                    start=window_starts,
                    end=window_starts + self.length,
                    **digests,
                )

        null_digests = dict.fromkeys(_DIGEST_COLUMNS, pa.nulls(len(bucket), pa.int64()))
        yield to_record_batch(
            doc_id=doc_ids, start=starts, end=ends, **null_digests
        ).filter(ends > starts)

    def _aligned(self, bucket: pa.Table) -> np.ndarray:
        """Build a byte matrix with one row per suffix, all starting in the same column, plus a padding row."""
        context = np.zeros((len(bucket) + 1, self.choices - 1 + self.length), np.uint8)
        left_context, offsets = from_binary_column(bucket["before"], np.uint8)
        context[:-1, : self.choices - 1][
            np.arange(self.choices - 1, 0, -1) <= np.diff(offsets)[:, None]
        ] = left_context
        suffixes, offsets = from_binary_column(bucket["suffix"], np.uint8)
        context[:-1, self.choices - 1 :][
            np.arange(self.length) < np.diff(offsets)[:, None]
        ] = suffixes
        return context

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix hash of each suffix and, for each window, the leftmost position with the minimum hash."""
        prefix_hashes = mix64(sliding_uint64_view(data))
        size = 8
        while size < self.lead:
            prefix_hashes = (
                prefix_hashes[:-size] * (GOLDEN_RATIO_64 + np.uint64(size))
                + prefix_hashes[size:]
            )
            size = 2 * size
        min_keys = prefix_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.choices - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        return prefix_hashes, min_keys.view(np.int64) & (1 << _POSITION_BITS) - 1

    def _pick_from(self, texts: Texts, doc_ids: pa.Array, first: int) -> pa.RecordBatch:
        prefix_hashes, minimizers = self._minimizers(
            texts.data[first : first + _WINDOWS_PER_BATCH + self.length - 1]
        )
        is_boundary = np.append(run_start_mask(minimizers), True)
        doc_bounds = (
            np.concatenate([texts.offsets, texts.ends - self.length + 1]) - first
        )
        is_boundary[doc_bounds[(doc_bounds >= 0) & (doc_bounds < len(minimizers))]] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary) + first
        doc_indices = np.minimum(texts.owners(boundaries[:-1]), len(doc_ids) - 1)
        starts, ends = boundaries[:-1], boundaries[1:] - 1 + self.length
        in_bounds = ends <= texts.ends[doc_indices]
        starts, ends, doc_indices = (
            starts[in_bounds],
            ends[in_bounds],
            doc_indices[in_bounds],
        )
        positions = minimizers[starts - first] + first

        # In periodic text, consecutive suffixes have identical windows. All are duplicates, so keep only the first suffix.
        prefix_hashes = prefix_hashes[positions - first]
        periodic_rows = np.flatnonzero(
            ~run_start_mask(doc_indices, prefix_hashes, ends - starts)
        )
        span_hashes = (
            hash_spans(texts.data, starts[rows], (ends - starts)[rows])
            for rows in (periodic_rows, periodic_rows - 1)
        )
        periodic_rows = periodic_rows[np.equal(*span_hashes)]
        run_starts, run_ends = merge_spans(periodic_rows, periodic_rows + 1)
        periodic_ends = np.zeros(len(starts), np.int64)
        periodic_ends[run_starts - 1] = (ends - texts.starts[doc_indices])[run_ends - 1]

        suffixes = to_record_batch(
            doc_id=doc_ids.take(doc_indices),
            place=positions - texts.starts[doc_indices],
            least=positions - ends + self.length,
            most=positions - starts,
            lead=prefix_hashes,
            periodic_end=pa.array(periodic_ends, mask=periodic_ends == 0),
        )
        return suffixes.take(np.delete(np.arange(len(suffixes)), periodic_rows))

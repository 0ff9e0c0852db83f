"""Linking near-duplicate lines whose fingerprints are far apart, using the sketches in :mod:`scorelake.llm.sketches`.

Sketches are joined band by band, in the format packed by :mod:`scorelake.llm.bands`. Only lines that have a
candidate match in another group are verified by edit distance.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm import bands
from scorelake.llm.arrays import bounded_slices, union_components_batched
from scorelake.llm.edits import BigramCounts, are_similar
from scorelake.llm.sketches import (
    NUM_BANDS,
    Bitmaps,
    compute_bitmaps,
    level_length_bounds,
    group_by_level,
)
from scorelake.llm.tasks import (
    Batches,
    to_record_batch,
    map_groups,
    columns_to_numpy,
    limit_arrow_batch_size,
)
from scorelake.llm.texts import to_binary_column, from_binary_column, text_slices
from scorelake.llm.tiles import find_bucket_components
from scorelake.operators.components import find_connected_components
from scorelake.operators.frames import union_by_name
from scorelake.operators.joins import lookup
from scorelake.session import temporary_table, write_scratch_table

TILE_LINES = 4096
TILE_BYTES = 8 << 20

# Approximate per-task limits for bitmap comparison: lines from one bucket, and bytes across all buckets.
SEARCHED_LINES = 16_384
SEARCH_TASK_BYTES = 24 << 20

# To bound disk usage, bands are joined in waves that each shuffle about this much, or one band of all lines if larger.
WAVE_BYTES = 256 << 20

# Sampling fraction for detecting hot buckets. It affects where lines are compared, not which ones.
_SAMPLED = 1 / 256

_VERIFY_BATCH_PAIRS = 32_768


def link_variants(
    lines: DataFrame, with_texts: Callable[[DataFrame], DataFrame], percent: int
) -> DataFrame:
    """Return edges that connect groups containing similar lines, via synthetic nodes that are not lines.

    ``lines`` has an ``id`` and the ``group`` it is already assigned to. ``with_texts`` adds the ``line`` column.
    """
    lines_with_text = with_texts(lines).select(
        "id", "group", "line", F.length("line").alias("length")
    )
    with limit_arrow_batch_size(lines.sparkSession), temporary_table(
        lines_with_text
    ) as texts:
        level_groups = list(_plan_level_groups(texts, percent))
        members = union_by_name(
            _find_bucket_members(texts, *level_group, percent)
            for level_group in level_groups
        )
        candidate_lines = texts.join(
            members.select(F.col("line_id").alias("id")).distinct(), "id", "left_semi"
        )
        schema = (
            "id long, group long, level int, length long, bitmap binary, line string"
        )
        candidates = write_scratch_table(
            candidate_lines.mapInArrow(
                partial(_emit_line_bitmaps, percent=percent), schema
            )
        )

    def find_edges_for_levels(tiles: DataFrame, levels: range) -> DataFrame:
        tiled_candidates = tiles.join(
            candidates.filter(F.col("level").isin(*levels)), "id"
        )
        return map_groups(
            tiled_candidates,
            "tile",
            partial(_verify_candidates, percent=percent),
            "line_a long, line_b long",
            order=["id"],
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return union_by_name(
            write_scratch_table(find_edges_for_levels(tiles, levels).distinct())
            for levels, _, _ in level_groups
        )

    weight = F.least(
        F.greatest("length", F.lit(TILE_BYTES // TILE_LINES)), F.lit(TILE_BYTES // 2)
    )
    weighted_members = _merge_buckets(members.drop("line_id")).join(
        candidates.select("id", weight.alias("weight")), "id"
    )
    components = find_bucket_components(
        write_scratch_table(weighted_members), TILE_BYTES, find_edges
    )
    return components.join(
        candidates.select(F.col("id").alias("node"), "group"), "node"
    ).select("group", "component")


def _plan_level_groups(
    texts: DataFrame, percent: int
) -> Iterator[tuple[range, int, int]]:
    """Yield each range of levels to sketch together, with its shuffle bytes per band and its number of waves."""
    lengths, counts = columns_to_numpy(
        texts.groupBy("length").count().toArrow(), "length", "count"
    )
    lines_per_level = {
        level: counts[rows].sum()
        for level, rows in group_by_level(lengths.astype(np.int64), percent)
    }
    levels = range(max(lines_per_level, default=0) + 1)
    level_bytes = np.array(
        [
            8 * bands.record_size_words(level) * lines_per_level.get(level, 0)
            for level in levels
        ]
    )
    wave_bytes = max(WAVE_BYTES, level_bytes.sum())
    for level_slice in bounded_slices(NUM_BANDS * level_bytes, wave_bytes):
        band_bytes = max(int(level_bytes[level_slice].sum()), 1)
        yield levels[level_slice], band_bytes, math.ceil(
            NUM_BANDS * band_bytes / wave_bytes
        )


def _find_bucket_members(
    texts: DataFrame, levels: range, band_bytes: int, num_waves: int, percent: int
) -> DataFrame:
    """Return the ``bucket``, ``id`` and ``line_id`` of the lines to verify at the given levels."""
    eligible_lines = texts.filter(
        F.col("length").between(*level_length_bounds(levels, percent))
    )
    sketched_lines = eligible_lines.mapInArrow(
        partial(bands.sketch_lines, levels=levels, percent=percent), bands.SKETCH_SCHEMA
    )
    num_cores = texts.sparkSession.sparkContext.defaultParallelism

    def get_num_tasks(num_bytes: float) -> int:
        return num_cores * math.ceil(num_bytes / SEARCH_TASK_BYTES / num_cores)

    with temporary_table(sketched_lines) as sketch_table:
        # Spark would size input partitions by all columns, but each wave reads only a few.
        sketches = sketch_table.coalesce(get_num_tasks(band_bytes))

        def join_bands(
            band_columns: list[str],
            hot_buckets: bands.HotBuckets,
            func: Callable,
            schema: str,
            sample_every: int = 1,
        ) -> DataFrame:
            num_partitions = get_num_tasks(
                len(band_columns) * band_bytes / sample_every
            )
            partition_bands = partial(
                bands.deal,
                parts=num_partitions,
                crowds=hot_buckets,
                one_in=sample_every,
            )
            chunks = sketches.select("level", "records", *band_columns).mapInArrow(
                partition_bands, bands.BAND_CHUNK_SCHEMA
            )
            grouped = chunks.repartitionById(num_partitions, "part").groupBy(
                "part", "level"
            )
            return grouped.applyInArrow(lambda group: func(group, percent), schema)

        thresholds = {
            "family_lines": TILE_LINES * _SAMPLED,
            "searched_lines": SEARCHED_LINES * _SAMPLED,
        }
        detect_hot_buckets = partial(bands.find_crowds, **thresholds)
        hot_buckets_df = write_scratch_table(
            join_bands(
                bands.BAND_COLUMNS,
                bands.HotBuckets(),
                detect_hot_buckets,
                bands.HOT_BUCKET_SCHEMA,
                round(1 / _SAMPLED),
            )
        )
        hot_buckets = bands.HotBuckets(
            *columns_to_numpy(
                hot_buckets_df.toArrow().sort_by("bucket"), "bucket", "blocks"
            )
        )

        member_dfs = [
            join_bands(
                bands.BAND_COLUMNS[wave::num_waves],
                hot_buckets,
                bands.find_candidates,
                bands.MEMBER_SCHEMA,
            )
            for wave in range(num_waves)
        ]
        if bands.FAMILY in hot_buckets.blocks:
            member_dfs.append(
                sketches.mapInArrow(
                    partial(bands.family_members, crowds=hot_buckets),
                    bands.MEMBER_SCHEMA,
                )
            )
        with ExitStack() as stack:
            return write_scratch_table(
                union_by_name(
                    stack.enter_context(temporary_table(df)) for df in member_dfs
                ).distinct()
            )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same merge target, unless the result both has more pairs in total and exceeds a tile.

    Each band finds a different subset of a cluster of similar lines, so unmerged buckets would verify the same pairs repeatedly.
    A bucket's merge target (``home``) is the largest bucket that it shares a line with. Following only that one hop
    keeps false-positive candidates from chaining unrelated clusters together, and takes a fixed number of joins.
    """
    size_rank = F.shiftleft(F.count("*"), 32) + F.pmod(F.xxhash64("bucket"), 1 << 32)
    ranked_members = lookup(
        members, members.groupBy("bucket").agg(size_rank.alias("home")), "bucket"
    )
    largest_bucket = F.max("home").alias("home")
    member_targets = lookup(
        members, ranked_members.groupBy("id").agg(largest_bucket), "id"
    )
    bucket_targets = write_scratch_table(
        member_targets.groupBy("bucket").agg(largest_bucket, F.count("*").alias("size"))
    )
    target_members = write_scratch_table(
        lookup(members, bucket_targets, "bucket").select("home", "id").distinct()
    )

    break_even_sizes = bucket_targets.groupBy("home").agg(
        F.sqrt(F.sum(F.pow("size", 2))).alias("size")
    )
    mergeable_targets = break_even_sizes.join(
        target_members.groupBy("home").count(), "home"
    )
    mergeable_targets = write_scratch_table(
        mergeable_targets.filter(
            F.col("count") <= F.greatest("size", F.lit(TILE_LINES))
        )
    )
    merged = lookup(target_members, mergeable_targets, "home", "left_semi").select(
        F.xxhash64("home"), "id"
    )
    return lookup(
        members,
        lookup(bucket_targets, mergeable_targets, "home", "left_anti"),
        "bucket",
        "left_semi",
    ).union(merged)


def _emit_line_bitmaps(batches: Batches, percent: int) -> Batches:
    """Yield one row per line and level, with the line's text and bitmap."""
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["line"])
    ):
        lines, ids, groups = columns_to_numpy(batch, "line", "id", "group")
        lengths = np.fromiter(map(len, lines), np.int64)
        for level, rows in group_by_level(lengths, percent):
            bitmap_words = compute_bitmaps(lines[rows], level)
            yield to_record_batch(
                id=bands.sketch_ids(ids[rows], level),
                group=groups[rows],
                level=np.full(len(rows), level, np.int32),
                length=lengths[rows],
                bitmap=to_binary_column(
                    bitmap_words.ravel(),
                    np.arange(len(rows) + 1) * bitmap_words.shape[1],
                ),
                line=batch["line"].take(rows),
            )


def _iter_level_bitmaps(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[np.ndarray, Bitmaps]]:
    """Yield the row indices and bitmaps of each level."""
    levels, lengths = columns_to_numpy(batch, "level", "length")
    for level in np.unique(levels).tolist():
        rows = np.flatnonzero(levels == level)
        bitmap_words, _ = from_binary_column(batch["bitmap"].take(rows), np.uint64)
        yield rows, Bitmaps(
            bitmap_words.reshape(len(rows), -1), lengths[rows], level, percent
        )


def _verify_candidates(batch: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Verify the candidate pairs in each tile and return edges that connect the similar lines.

    Pairs that are already connected are skipped, so a cluster of near-duplicates costs about one verification per line.
    A line that repeats a few words has so few features that its bitmap overlaps those of many unrelated lines.
    A bigram-count prefilter rejects such pairs before any edit distance is computed.
    """
    tiles, ids, groups, lines = columns_to_numpy(batch, "tile", "id", "group", "line")
    _, first_indices, inverse = np.unique(
        groups, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    prefilter = partial(BigramCounts(lines).may_be_similar, percent=percent)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return are_similar(lines[left], lines[right], percent)

    for rows, bitmaps in _iter_level_bitmaps(batch, percent):
        pairs = (
            (rows[left], rows[right])
            for left, right in bitmaps.candidates(tiles[rows], groups[rows])
        )
        roots = union_components_batched(
            roots, pairs, _VERIFY_BATCH_PAIRS, verify_pairs, prefilter
        )
    return to_record_batch(line_a=ids, line_b=ids[roots]).filter(ids != ids[roots])

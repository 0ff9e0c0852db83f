"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised, deduplicated, and self-joined on SimHash blocks using only their fingerprints.
Text is fetched and verified by edit distance only for lines that have a candidate match. This clusters
close duplicates cheaply; :mod:`scorelake.llm.variants` then searches all lines for more heavily edited
variants. The first occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import hash_spans, lengths_to_offsets, run_offsets
from scorelake.llm.cuts import remove_spans
from scorelake.llm.edits import is_similar
from scorelake.llm.simhash import (
    BLOCK_PAIRS,
    BLOCKS,
    SIMHASH_COLUMNS,
    block_value,
    find_candidate_indices,
    compute_simhashes,
    may_have_candidate,
)
from scorelake.llm.tasks import (
    Batches,
    to_record_batch,
    select_id_and_text,
    map_groups,
    columns_to_numpy,
)
from scorelake.llm.texts import SPACE, Texts, Words, split_batches
from scorelake.llm.tiles import find_bucket_components
from scorelake.llm.variants import link_variants
from scorelake.operators.components import find_connected_components
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

# Approximate maximum lines per task for buckets keyed on one block (BLOCK_LINES) or two (TILE_LINES).
BLOCK_LINES = 65_536
TILE_LINES = 4096
TILE_BYTES = 8 << 20

# Sample fraction for detecting skewed buckets. It affects where lines are compared, not which ones.
_SAMPLED = 1 / 256


def remove_repeated_lines(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence in each group by ``doc_id`` and offset.

    Lines are normalised to lowercase words separated by single spaces. Identical lines are always grouped.
    Other lines match if their edit distance is at most ``100 - percent`` percent of the longer line's
    length. Candidates are found by hashing (see :mod:`scorelake.llm.simhash` and :mod:`scorelake.llm.sketches`),
    which can miss a pair that is near the threshold and has edits spread across the whole line.

    Lines without words are preserved, as are null and empty texts. Duplicate rows count as one document.

    Returns:
        The documents with the remaining ``text`` and the ``removed`` spans, as code point offsets
        into the original text. A removed line includes its trailing line break.
    """
    texts = select_id_and_text(docs)
    schema = "id long, doc_id long, start long, length long, " + ", ".join(
        f"{name} long" for name in SIMHASH_COLUMNS
    )
    occurrences = write_scratch_table(texts.mapInArrow(_fingerprint_lines, schema))
    location = F.struct("doc_id", "start", "length")
    lines = write_scratch_table(
        occurrences.groupBy("id", *SIMHASH_COLUMNS).agg(
            F.min(location).alias("first"), F.count("*").alias("occurrences")
        )
    )

    members = write_scratch_table(
        map_groups(
            _buckets(lines), "bucket", _filter_candidate_lines, "bucket long, id long"
        )
    )
    candidates = write_scratch_table(
        _attach_line_text(lines.join(members, "id", "left_semi"), texts)
    )
    simhash_clusters = write_scratch_table(
        _cluster_similar_lines(members, candidates, percent)
    )
    clustered_lines = lines.join(
        simhash_clusters.toDF("id", "group"), "id", "left"
    ).withColumn("group", F.coalesce("group", "id"))
    components = find_connected_components(
        simhash_clusters.union(
            link_variants(
                clustered_lines, partial(_attach_line_text, texts=texts), percent
            )
        )
    )

    # A component's first occurrence may belong to any of its lines.
    line_components = lines.select("id", "first").join(
        components.withColumnRenamed("node", "id"), "id"
    )
    near_duplicates = lookup(
        line_components,
        line_components.groupBy("component").agg(F.min("first").alias("kept")),
        "component",
    )
    exact_duplicates = lines.filter("occurrences > 1").select(
        "id", F.col("first").alias("kept")
    )
    first_occurrences = (
        exact_duplicates.union(near_duplicates.select("id", "kept"))
        .groupBy("id")
        .agg(F.min("kept").alias("kept"))
    )
    later_occurrences = lookup(occurrences, first_occurrences, "id").filter(
        location > F.col("kept")
    )
    spans = later_occurrences.select(
        "doc_id", "start", (F.col("start") + F.col("length")).alias("end")
    )
    return remove_spans(docs, write_scratch_table(spans))


@dataclass(frozen=True)
class _Lines:
    """A batch's lines that contain a word, with their offsets in the ``normalised`` buffer and the original texts."""

    normalised: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    original_starts: np.ndarray
    original_ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        texts = Texts.of(batch["text"])
        words = Words.normalised(texts)
        keep_mask = words.folded != SPACE
        keep_mask[words.ends] = keep_mask[-8:] = True

        line_offsets = texts.line_offsets()
        offsets = lengths_to_offsets(words.ends - words.starts + 1)[
            np.searchsorted(words.starts, line_offsets)
        ]
        non_empty = np.flatnonzero(np.diff(offsets))
        doc_indices = texts.owners(line_offsets[non_empty])
        original_bounds = (
            texts.characters_before(line_offsets[non_empty + shift], doc_indices)
            for shift in (0, 1)
        )
        return cls(
            words.folded[keep_mask],
            offsets[non_empty],
            np.diff(offsets)[non_empty] - 1,
            doc_indices,
            *original_bounds,
        )

    def text(self, line: int) -> str:
        return (
            self.normalised[self.starts[line] :][: self.lengths[line]]
            .tobytes()
            .decode(errors="replace")
        )


def _fingerprint_lines(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        lines = _Lines.of(batch)
        if len(lines.starts):
            yield to_record_batch(
                id=hash_spans(lines.normalised, lines.starts, lines.lengths),
                doc_id=batch["doc_id"].take(lines.owners),
                start=lines.original_starts,
                length=lines.original_ends - lines.original_starts,
                **dict(
                    zip(
                        SIMHASH_COLUMNS,
                        compute_simhashes(
                            lines.normalised, lines.starts, lines.lengths
                        ),
                        strict=True,
                    )
                ),
            )


def _buckets(lines: DataFrame) -> DataFrame:
    """Assign each line a ``bucket`` per leading block, with a ``searched`` bitmask of the block pairs starting there.

    Skewed buckets are split by the second block. If a sub-bucket is still skewed, its key is saved in
    ``crowd`` and salted with the line id, and all of its lines go on to verification.
    """

    def bucket_struct(*blocks: int) -> Column:
        pair_mask = sum(
            1 << index
            for index, pair in enumerate(BLOCK_PAIRS)
            if pair[: len(blocks)] == blocks
        )
        key = F.xxhash64(F.lit(pair_mask), *map(block_value, blocks))
        return F.struct(
            key.alias("bucket"), F.lit(pair_mask).cast("long").alias("searched")
        )

    def find_skewed_buckets(buckets: Column, max_lines: int) -> DataFrame:
        sample = lines.filter(F.pmod("id", F.lit(round(1 / _SAMPLED))) == 0).select(
            F.inline(buckets)
        )
        skew_flags = sample.groupBy("bucket").agg(
            (F.count("*") > max_lines * _SAMPLED).alias("crowded")
        )
        return write_scratch_table(skew_flags.filter("crowded"))

    single_block_buckets = F.array(
        *(bucket_struct(block) for block in range(len(BLOCKS) - 1))
    )
    block_pair_buckets = F.array(*(bucket_struct(*pair) for pair in BLOCK_PAIRS))
    bucketed_lines = lines.select(
        "id", *SIMHASH_COLUMNS, F.inline(single_block_buckets)
    )
    skewed_buckets = find_skewed_buckets(single_block_buckets, BLOCK_LINES)
    if skewed_buckets.isEmpty():
        return bucketed_lines.withColumn("crowd", F.lit(None).cast("long"))

    sub_buckets = F.filter(
        block_pair_buckets,
        lambda bucket: bucket["searched"].bitwiseAND(F.col("searched")) != 0,
    )
    split_lines = lookup(bucketed_lines, skewed_buckets, "bucket", "left_semi").select(
        "id", *SIMHASH_COLUMNS, F.inline(sub_buckets)
    )
    split_lines = lookup(
        split_lines,
        find_skewed_buckets(block_pair_buckets, TILE_LINES),
        "bucket",
        "left",
    )
    salted_lines = split_lines.withColumn(
        "crowd", F.when(F.col("crowded"), F.col("bucket"))
    ).withColumn(
        "bucket",
        F.when(F.col("crowded"), F.xxhash64("bucket", "id")).otherwise(F.col("bucket")),
    )
    unsplit_lines = lookup(bucketed_lines, skewed_buckets, "bucket", "left_anti")
    return unsplit_lines.unionByName(
        salted_lines.drop("crowded"), allowMissingColumns=True
    )


def _filter_candidate_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep lines that are in a salted bucket or may have a candidate match in their bucket."""
    buckets, pair_masks = columns_to_numpy(batch, "bucket", "searched")
    is_candidate = batch["crowd"].is_valid().to_numpy(zero_copy_only=False)
    is_candidate |= may_have_candidate(
        buckets, _extract_fingerprints(batch), pair_masks
    )
    return to_record_batch(
        bucket=batch["crowd"].fill_null(batch["bucket"]), id=batch["id"]
    ).filter(is_candidate)


def _extract_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(columns_to_numpy(batch, *SIMHASH_COLUMNS)).view(np.uint64)


def _attach_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``line`` column with the normalised text of each line's first occurrence."""

    def extract_line_text(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            parsed_lines, requested_lines = _Lines.of(
                batch
            ), pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            doc_indices = batch["wanted"].value_parent_indices().to_numpy()
            starts = requested_lines["first"].field("start").to_numpy()
            line_indices = np.searchsorted(
                parsed_lines.owners << 32 | parsed_lines.original_starts,
                doc_indices << 32 | starts,
            )
            line_texts = [
                parsed_lines.text(index) if index < len(parsed_lines.starts) else ""
                for index in line_indices
            ]
            yield requested_lines.append_column(
                "line", pa.array(line_texts, pa.string())
            )

    lines = lines.drop("occurrences")
    lines_by_doc = lines.groupBy("first.doc_id").agg(
        F.collect_list(F.struct(*lines.columns)).alias("wanted")
    )
    return texts.join(lines_by_doc, "doc_id").mapInArrow(
        extract_line_text, lines.withColumn("line", F.lit("")).schema
    )


def _cluster_similar_lines(
    members: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_lines = tiles.join(candidates.drop("first"), "id")
        return map_groups(
            tile_lines,
            "tile",
            partial(_verify_candidates, percent=percent),
            "line_a long, line_b long",
            order=["id"],
        )

    weight = F.least(
        F.greatest("first.length", F.lit(TILE_BYTES // TILE_LINES)),
        F.lit(TILE_BYTES // 2),
    )
    return find_bucket_components(
        members.join(candidates.select("id", weight.alias("weight")), "id"),
        TILE_BYTES,
        find_edges,
    )


def _verify_candidates(batch: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Verify each tile's candidates by edit distance and return edges that connect the similar lines.

    Each component is traversed from a seed line, comparing its members only with unvisited lines.
    A cluster of near-duplicates therefore costs about one verification per line.
    """
    tiles, ids = columns_to_numpy(batch, "tile", "id")
    lines = batch["line"].to_pylist()
    fingerprints = _extract_fingerprints(batch)
    roots = np.arange(len(batch))
    for start, end in pairwise(run_offsets(tiles)):
        unvisited, stack = np.arange(start, end), []
        while len(unvisited):
            if not stack:
                stack, unvisited = [unvisited[0]], unvisited[1:]
            current = stack.pop()
            candidates = unvisited[
                find_candidate_indices(
                    fingerprints[:, unvisited], fingerprints[:, current]
                )
            ]
            matches = [
                candidate
                for candidate in candidates
                if is_similar(lines[current], lines[candidate], percent)
            ]
            roots[matches] = roots[current]
            stack += matches
            unvisited = unvisited[roots[unvisited] == unvisited]
    return to_record_batch(line_a=ids, line_b=ids[roots]).filter(
        roots != np.arange(len(batch))
    )

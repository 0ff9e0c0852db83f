"""Exact Jaccard similarity self-join of documents, implemented as a blocked sparse matrix product.

Let ``A`` have a row per document and a column per word n-gram, or *shingle*. ``A @ A.T`` holds the
intersection size of every document pair. Only blocks that can contain a similar pair are computed:

1. Count each shingle's document frequency, partitioned by chunk of rows and range of columns.
2. Sort each row's shingles by ascending frequency. Two similar rows must share a shingle in their
   prefixes (prefix filtering; Xiao et al., 2008). Most prefixes hold only unique shingles and are pruned.
3. Deduplicate the remaining rows by shingle set and block them by a median-frequency shingle, ``core``.
   Two blocks are multiplied only if their prefixes overlap, and only for the overlapping rows.
4. Compute exact intersection sizes and discard pairs below the minimum overlap for their set sizes.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from scorelake.llm.arrays import (
    value_counts_per_list,
    hash_lists,
    lengths_to_offsets,
    parent_indices,
    pairs_in_runs,
    run_offsets,
    union_components,
)
from scorelake.llm.tasks import (
    to_record_batch,
    select_id_and_text,
    to_list_column,
    map_groups,
    columns_to_numpy,
    get_num_partitions,
)
from scorelake.llm.texts import (
    Texts,
    Words,
    to_binary_column,
    from_binary_column,
    ngram_hashes,
    text_slices,
)
from scorelake.llm.tiles import find_bucket_components, assign_tiles
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

CHUNK_BYTES = 8 << 20
TILE_SHINGLES = 1 << 20
TILE_ROWS = 2048

# Columns with more than _SPARSE_HEIGHT non-zeros use dense multiplication, in panels of _PANEL_COLUMNS columns.
_SPARSE_HEIGHT = 16
_PANEL_COLUMNS = 1024

_ROW_OVERHEAD_BYTES = 64
_SET_KEY = ["digest", "core"]
_MATRIX_ROW_SCHEMA = "doc_id long, size long, digest long, core long, unshared long, front array<long>, shingles binary"


def near_duplicate_groups(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents into connected components by the Jaccard similarity of their shingles.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text of fewer than ``width`` words is one
    shingle. Null texts and texts without words have no shingles and match nothing. Duplicate rows yield one row.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        width: Number of words per shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two documents to match.

    Returns:
        A DataFrame with ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the document's group.
    """
    similarity_join = _SimilarityJoin.of(docs, width, percent)
    components = find_bucket_components(
        similarity_join.members,
        TILE_SHINGLES,
        lambda tiles: similarity_join.multiply(tiles, all_links=False),
    )
    set_components = similarity_join.sets.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    doc_components = lookup(
        similarity_join.rows.select("doc_id", "size", *_SET_KEY),
        set_components,
        _SET_KEY,
        "left",
    )
    component_id = F.min(F.coalesce("component", "id", "doc_id")).alias("component_id")
    return doc_components.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"), component_id
    )


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the edges used by :func:`near_duplicate_groups`, as ``doc_a`` < ``doc_b`` with their ``similarity``.

    Documents with identical shingle sets are paired with the lowest id among them, which represents them in all other pairs.
    """
    similarity_join = _SimilarityJoin.of(docs, width, percent)
    duplicates = lookup(
        similarity_join.rows.select("doc_id", *_SET_KEY), similarity_join.sets, _SET_KEY
    ).filter("id < doc_id")
    edges = similarity_join.multiply(
        assign_tiles(similarity_join.members, TILE_SHINGLES), all_links=True
    )
    return edges.union(duplicates.select("id", "doc_id", F.lit(1.0))).distinct()


@dataclass(frozen=True)
class _SimilarityJoin:
    """Intermediate join tables: matrix ``rows``, candidate shingle ``sets`` with their lowest ``id``, and block ``members``."""

    rows: DataFrame
    sets: DataFrame
    members: DataFrame
    percent: int

    @classmethod
    def of(cls, docs: DataFrame, width: int, percent: int) -> Self:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")
        rows = write_scratch_table(
            _build_matrix_rows(select_id_and_text(docs), width, percent)
        )
        sets = (
            rows.filter("unshared IS NOT NULL")
            .groupBy(*_SET_KEY)
            .agg(F.min("doc_id").alias("id"))
        )
        distinct_rows = (
            rows.filter("unshared IS NOT NULL")
            .withColumnRenamed("doc_id", "id")
            .join(sets, "id", "left_semi")
        )
        return cls(
            rows,
            sets,
            write_scratch_table(_assign_block_members(distinct_rows, percent)),
            percent,
        )

    def multiply(self, tiles: DataFrame, *, all_links: bool) -> DataFrame:
        """Return each tile's similar pairs: all with their similarity if ``all_links``, otherwise a spanning forest."""
        shingles = self.rows.filter("unshared IS NOT NULL").select(
            F.col("doc_id").alias("id"), "shingles"
        )
        schema = "doc_a long, doc_b long" + (", similarity double" if all_links else "")
        find_edges = partial(_find_links, percent=self.percent, all_links=all_links)
        return map_groups(
            tiles.join(shingles, "id"), "tile", find_edges, schema, order=["id"]
        )


def shingle_sets(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    parts = []
    for text_slice in text_slices(column):
        words = Words.between_spaces(Texts.of(column[text_slice]))
        hashes = words.hashes()
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        shingles, _, sizes = value_counts_per_list(
            *ngram_hashes(padded, lengths_to_offsets(words.counts + padding), width)
        )
        parts.append((shingles, sizes))
    shingles, sizes = map(np.concatenate, zip(*parts, strict=True))
    return shingles, lengths_to_offsets(sizes)


def intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the strict upper triangle of ``A @ A.T``, where ``A`` is the incidence matrix of the concatenated sets."""
    num_sets = len(sizes)
    order = np.argsort(shingles)
    rows = parent_indices(sizes)[order]
    columns = shingles[order]
    column_counts = np.diff(run_offsets(columns))
    is_dense = np.repeat(column_counts > _SPARSE_HEIGHT, column_counts)

    product = np.zeros((num_sets, num_sets), np.int32)
    sparse_rows = rows[~is_dense]
    for left, right in pairs_in_runs(columns[~is_dense]):
        row_pairs = sparse_rows[left], sparse_rows[right]
        np.add.at(
            product.ravel(),
            np.minimum(*row_pairs) * num_sets + np.maximum(*row_pairs),
            np.int32(1),
        )

    dense_rows = rows[is_dense]
    dense_columns = parent_indices(column_counts[column_counts > _SPARSE_HEIGHT])
    for start, end in pairwise(run_offsets(dense_columns // _PANEL_COLUMNS)):
        panel_columns = dense_columns[start:end] % _PANEL_COLUMNS
        panel = np.zeros((num_sets, panel_columns[-1] + 1), np.float32)
        panel[dense_rows[start:end], panel_columns] = 1
        product += np.triu(panel @ panel.T, 1).astype(np.int32)
    return product


def _build_matrix_rows(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Count shingles per chunk, merge the counts across the corpus, and order each row's shingles by global frequency."""
    total_bytes = (
        texts.agg(
            F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    parts = get_num_partitions(texts.sparkSession, total_bytes, CHUNK_BYTES)

    def partition_and_group(key: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(parts, key).groupBy(key)

    chunks = partition_and_group(
        "chunk",
        texts.withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
        ),
    )
    partial_counts = chunks.applyInArrow(
        lambda chunk: _count_chunk_shingles(chunk, width, parts),
        "chunk int, range int, columns binary, sums binary",
    )
    log_counts = partition_and_group("range", partial_counts).applyInArrow(
        _merge_shingle_counts, "chunk int, range int, levels binary"
    )
    return chunks.cogroup(partition_and_group("chunk", log_counts)).applyInArrow(
        lambda chunk, answers: _order_rows(chunk, answers, width, percent),
        _MATRIX_ROW_SCHEMA,
    )


def _count_chunk_shingles(chunk: pa.Table, width: int, parts: int) -> pa.Table:
    """Count each shingle's document frequency within a chunk, partitioned by hash range.

    Hashes are truncated to 32 bits within a range, and per-chunk counts are capped at 255. Both can skew a
    frequency but never make a shared shingle appear unique, and any shingle ordering yields the same pairs.
    """
    hashes, counts = np.unique(
        shingle_sets(chunk["text"], width)[0], return_counts=True
    )
    range_ids = ((hashes >> 32) * np.uint64(parts)) >> 32
    offsets = run_offsets(range_ids)
    batch = to_record_batch(
        chunk=np.full(len(offsets) - 1, chunk["chunk"][0].as_py(), np.int32),
        range=range_ids[offsets[:-1]].astype(np.int32),
        columns=to_binary_column(hashes.astype(np.uint32), offsets),
        sums=to_binary_column(np.minimum(counts, 255).astype(np.uint8), offsets),
    )
    return pa.table(batch)


def _merge_shingle_counts(sums: pa.Table) -> pa.Table:
    """Merge the partial counts and return each chunk's ``levels``: the floored log2 of its shingles' corpus-wide counts."""
    hashes, offsets = from_binary_column(sums["columns"], np.uint32)
    inverse = np.unique(hashes, return_inverse=True)[1]
    log_counts = np.log2(
        np.bincount(inverse, from_binary_column(sums["sums"], np.uint8)[0])
    ).astype(np.uint8)
    return sums.select(["chunk", "range"]).append_column(
        "levels", to_binary_column(log_counts[inverse], offsets)
    )


def _order_rows(
    chunk: pa.Table, answers: pa.Table, width: int, percent: int
) -> pa.Table:
    """Build a chunk's matrix rows. Only the first row of each candidate set in the chunk stores its prefix and shingles."""
    chunk = chunk.sort_by("doc_id")
    shingles, offsets = shingle_sets(chunk["text"], width)
    sizes = np.diff(offsets)
    log_counts = from_binary_column(answers.sort_by("range")["levels"], np.uint8)[0][
        np.unique(shingles, return_inverse=True)[1]
    ]
    num_unshared = np.diff(lengths_to_offsets(log_counts == 0)[offsets])
    prefix_sizes = sizes * (100 - percent) // 100 + 1

    digests = hash_lists(shingles, offsets[:-1], sizes)
    block_keys = chunk["doc_id"].to_numpy().astype(np.uint64)
    is_representative = np.zeros(len(sizes), bool)
    prefixes = [shingles[:0]]
    block_key_by_digest = {}
    for row in np.flatnonzero((num_unshared < prefix_sizes) & (sizes > 0)):
        if digests[row] not in block_key_by_digest:
            row_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(log_counts[row_slice], kind="stable")
            prefixes.append(
                shingles[row_slice][order[num_unshared[row] : prefix_sizes[row]]]
            )
            block_key_by_digest[digests[row]] = shingles[row_slice][
                np.argmax(
                    log_counts[row_slice]
                    == log_counts[row_slice][order[len(order) // 2]]
                )
            ]
            is_representative[row] = True
        block_keys[row] = block_key_by_digest[digests[row]]

    batch = to_record_batch(
        doc_id=chunk["doc_id"].combine_chunks(),
        size=sizes,
        digest=digests,
        core=block_keys,
        unshared=pa.array(num_unshared, mask=~is_representative),
        front=to_list_column(
            np.concatenate(prefixes),
            lengths_to_offsets((prefix_sizes - num_unshared) * is_representative),
        ),
        shingles=to_binary_column(
            shingles[np.repeat(is_representative, sizes)],
            lengths_to_offsets(sizes * is_representative),
        ),
    )
    return pa.table(batch)


def _assign_block_members(rows: DataFrame, percent: int) -> DataFrame:
    """For each pair of blocks, select the rows that share a prefix shingle with the other block within the size bounds."""
    entries = rows.select(
        "id",
        "size",
        "core",
        "unshared",
        F.posexplode("front").alias("place", "shingle"),
    )
    # Positional filter: the largest set that can still match if this is the first shared shingle.
    max_match_size = F.expr(
        f"((size - unshared - place) * {100 + percent}) div {percent} - size"
    )
    entries = entries.select(
        "shingle", "id", "size", "core", max_match_size.alias("reach")
    )
    block_stats = entries.groupBy("shingle", F.col("core").alias("other")).agg(
        F.count("*").alias("rows"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    candidates = lookup(entries, block_stats, "shingle").filter(
        "(core != other OR rows > 1) AND least_size <= reach AND size <= most_reach"
    )
    bucket = F.xxhash64(F.least("core", "other"), F.greatest("core", "other"))
    weight = F.least(
        F.greatest("size", F.lit(TILE_SHINGLES // TILE_ROWS)), F.lit(TILE_SHINGLES // 2)
    )
    return candidates.select(
        bucket.alias("bucket"), "id", weight.alias("weight")
    ).distinct()


def _find_links(batch: pa.RecordBatch, percent: int, all_links: bool) -> pa.RecordBatch:
    tiles, ids = columns_to_numpy(batch, "tile", "id")
    shingles, offsets = from_binary_column(batch["shingles"], np.uint64)
    tile_edges = []
    for start, end in pairwise(run_offsets(tiles)):
        sizes = np.diff(offsets[start : end + 1])
        overlap_matrix = intersection_sizes(
            shingles[offsets[start] : offsets[end]], sizes
        )
        left, right = np.nonzero(
            overlap_matrix >= -(-percent * (sizes[:, None] + sizes) // (100 + percent))
        )
        if all_links:
            overlaps = overlap_matrix[left, right]
            tile_edges.append(
                (
                    start + left,
                    start + right,
                    overlaps / (sizes[left] + sizes[right] - overlaps),
                )
            )
        else:
            roots = union_components(np.arange(len(sizes)), left, right)
            leaves = np.flatnonzero(roots != np.arange(len(sizes)))
            tile_edges.append((start + roots[leaves], start + leaves))
    left, right, *similarity = map(np.concatenate, zip(*tile_edges, strict=True))
    edges = to_record_batch(
        doc_a=np.minimum(ids[left], ids[right]), doc_b=np.maximum(ids[left], ids[right])
    )
    return (
        edges.append_column("similarity", pa.array(*similarity)) if all_links else edges
    )

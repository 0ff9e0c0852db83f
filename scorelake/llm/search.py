"""Exact top-k BM25 search over a sharded inverted index with block-max WAND pruning.

Each task indexes its own documents into shards, without a shuffle. Document frequencies and the mean
document length are aggregated over all shards, so scores don't depend on how documents are sharded.
Query blocks are then cross-joined with the shards, and the per-shard top hits are merged. Shards are
searched in waves of increasing size, each starting from the score thresholds reached by earlier waves.

Within a shard, a document is scored only if the block maxima of the query's posting lists sum to at
least the threshold (Ding and Suel, 2011). Queries may be whole documents with hundreds of terms, so
advancing cursors one posting at a time is too slow in Python. Instead, upper bounds are vectorised over
the whole shard, and candidates are scored in descending order of bound while the threshold rises.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake.llm.arrays import (
    bounded_slices,
    value_counts_per_list,
    find,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from scorelake.llm.tasks import (
    Batches,
    to_record_batch,
    select_id_and_text,
    columns_to_numpy,
)
from scorelake.llm.texts import Texts, Words, from_binary_column, split_batches
from scorelake.operators.frames import create_empty_df
from scorelake.operators.joins import lookup
from scorelake.session import setting, write_scratch_table

SHARD_POSTINGS = 1_500_000
SHARD_DOCUMENTS = 16_384
QUERY_BLOCK_TERMS = 750_000

# A posting list covering more than this fraction of a shard's documents stores one maximum per block
# of documents. In shorter lists, each posting is its own block.
_LONG_LIST_SHARE = 1 / 10
_BLOCK_DOCUMENTS = 4

_QUERIES_AT_ONCE = 64
_PIVOTS_AT_ONCE = 512
_CHUNK_POSTINGS = 16

_FIRST_WAVE_FILES, _WAVE_GROWTH = 4, 10

# Scores are rounded so that ties don't depend on floating-point summation order.
_DECIMALS = 6
_TOLERANCE = 10.0**-_DECIMALS

# Each shard or query block is a single row of packed arrays, which Spark passes through without decoding.
_SHARD_ARRAYS = {
    "doc_ids": "i8",
    "lengths": "i8",
    "terms": "i8",
    "frequencies": "i4",
    "postings": "i4",
    "counts": "i4",
}
_QUERY_ARRAYS = {
    "query_ids": "i8",
    "thresholds": "f8",
    "sizes": "i4",
    "asked": "i8",
    "numbers": "i4",
    "weights": "f8",
}

_HIT_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index backed by Parquet files with one row per shard. Write ``shards`` elsewhere to persist it."""

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> Self:
        """Index the lowercased words of every row. A null or empty text counts as a document but never matches."""
        schema = f"documents long, words long, {_build_packed_schema(_SHARD_ARRAYS)}"
        return cls(
            _materialize(select_id_and_text(docs).mapInArrow(_index_batches, schema))
        )

    def search(
        self, queries: DataFrame, k: int = 10, *, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top ``k`` documents for each row of ``queries``, which has ``query_id`` and ``text`` columns.

        A document scores ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))`` for each
        distinct query term, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Only documents sharing a term
        with the query match, so a query can have fewer than ``k`` hits, or none. Duplicate queries are
        deduplicated, but a document that was indexed twice can appear twice in the results.

        Returns:
            ``query_id``, 1-based ``rank``, ``doc_id`` and ``score`` rounded to six decimals. Ties are broken
            by ascending ``doc_id``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        num_docs, num_words = self.shards.agg(
            F.sum("documents"), F.sum("words")
        ).first()
        params = _RankingParams(
            k, k1, b, mean_length=(num_words or 1) / (num_docs or 1)
        )
        weighted_df = _materialize(self._weigh(queries, num_docs or 0))
        num_blocks = math.ceil(
            (weighted_df.agg(F.sum(F.size("terms") + k)).first()[0] or 1)
            / QUERY_BLOCK_TERMS
        )

        spark = queries.sparkSession
        files = sorted(self.shards.inputFiles())
        top_k_df = create_empty_df(
            spark, StructType.fromDDL(f"{_HIT_SCHEMA}, rank int")
        )
        wave_start = 0
        wave_end = _FIRST_WAVE_FILES
        while wave_start < len(files):
            shards_df = spark.read.schema(self.shards.schema).parquet(
                *files[wave_start:wave_end]
            )
            # Cross join shards with query blocks. Both are files of a few large rows, which tasks read directly.
            tiles_df = shards_df.hint("shuffle_replicate_nl").join(
                write_scratch_table(
                    _group_query_blocks(weighted_df, top_k_df, num_blocks, k)
                )
            )
            hits_df = top_k_df.drop("rank").union(
                tiles_df.mapInArrow(params.search_tiles, _HIT_SCHEMA)
            )
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
            )
            top_k_df = _materialize(
                hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            wave_start = wave_end
            wave_end = wave_end * _WAVE_GROWTH
        return top_k_df.select("query_id", "rank", "doc_id", "score")

    def _weigh(self, queries: DataFrame, documents: int) -> DataFrame:
        """Return each query's ``terms`` that occur in the corpus, with their IDF as ``weight``."""
        texts_df = select_id_and_text(
            queries.select(F.col("query_id").alias("doc_id"), "text")
        ).distinct()
        query_terms_df = texts_df.mapInArrow(
            _tokenize_queries, "query_id long, term long"
        )
        shard_freqs_df = self.shards.select("terms", "frequencies").mapInArrow(
            _emit_term_frequencies, "term long, frequency int"
        )
        doc_freq = F.sum("frequency")
        idf_df = shard_freqs_df.groupBy("term").agg(
            F.log1p((documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
        )
        terms_by_query = lookup(query_terms_df, idf_df, "term").groupBy("query_id")
        return terms_by_query.agg(
            F.collect_list(F.struct("term", "weight")).alias("terms")
        )


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table, limiting Arrow batches to about one shard to keep task buffers small."""
    with setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4194304b"
    ):
        return write_scratch_table(df)


def _build_packed_schema(dtypes: Mapping[str, str]) -> str:
    return ", ".join(f"{name} binary" for name in dtypes)


def _pack(dtypes: Mapping[str, str], *arrays: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pa.array([array.astype(dtypes[name]).tobytes()])
        for name, array in zip(dtypes, arrays, strict=True)
    }


def _unpack_arrays(
    dtypes: Mapping[str, str], batch: pa.RecordBatch
) -> list[np.ndarray]:
    return [
        from_binary_column(batch[name], dtype)[0]
        for name, dtype in dtypes.items()
        if name in batch.schema.names
    ]


def _emit_term_frequencies(batches: Batches) -> Batches:
    for terms, frequencies in (
        _unpack_arrays(_SHARD_ARRAYS, batch) for batch in batches
    ):
        yield to_record_batch(term=terms, frequency=frequencies)


def _group_query_blocks(
    queries: DataFrame, best: DataFrame, blocks: int, k: int
) -> DataFrame:
    """Hash-partition ``queries`` into one row per block, with each query's k-th best score so far as its threshold."""
    with_threshold_df = queries.join(
        best.filter(F.col("rank") == k).select("query_id", "score"), "query_id", "left"
    ).fillna(0.0)
    with_block_df = with_threshold_df.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    )
    return (
        with_block_df.repartitionById(blocks, "block")
        .groupBy("block")
        .applyInArrow(_block, _build_packed_schema(_QUERY_ARRAYS))
    )


def _block(queries: pa.Table) -> pa.Table:
    """Pack a query block into one row, dictionary-encoding its terms.

    ``asked`` and ``weights`` store each distinct term once, and ``numbers`` holds each query's indices into them.
    """
    term_lists = queries["terms"].combine_chunks()
    terms, weights = (column.to_numpy() for column in term_lists.flatten().flatten())
    unique_terms, first_idx, term_idx = np.unique(
        terms, return_index=True, return_inverse=True
    )
    query_arrays = (
        *columns_to_numpy(queries, "query_id", "score"),
        term_lists.value_lengths().to_numpy(),
    )
    return pa.table(
        _pack(_QUERY_ARRAYS, *query_arrays, unique_terms, term_idx, weights[first_idx])
    )


def _tokenize_queries(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words = Words.normalised(Texts.of(batch["text"]))
        terms, _, sizes = value_counts_per_list(words.hashes(), words.offsets)
        yield to_record_batch(
            query_id=batch["doc_id"].take(parent_indices(sizes)), term=terms
        )


def _index_batches(batches: Batches) -> Batches:
    buffer, num_postings, num_docs = [], 0, 0
    for batch in split_batches(batches):
        words = Words.normalised(Texts.of(batch["text"]))
        terms, counts, sizes = value_counts_per_list(
            words.hashes().view(np.int64), words.offsets
        )
        buffer.append(
            (
                batch["doc_id"].to_numpy().copy(),
                words.counts,
                sizes,
                terms,
                counts.astype(np.int32),
            )
        )
        num_postings = num_postings + len(terms)
        num_docs = num_docs + len(batch)
        if num_postings >= SHARD_POSTINGS or num_docs >= SHARD_DOCUMENTS:
            yield _build_inverted_index(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer, num_postings, num_docs = [], 0, 0
    if buffer:
        yield _build_inverted_index(*map(np.concatenate, zip(*buffer, strict=True)))


def _build_inverted_index(
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build one shard: sorted terms, each with a posting list of document indices and term frequencies.

    Documents are ordered by length, so adjacent ones have similar impacts and block maxima stay tight.
    """
    term_order = np.argsort(terms)
    length_order = np.argsort(lengths, kind="stable")
    offsets = run_offsets(terms[term_order])
    postings = np.repeat(np.argsort(length_order).astype(np.int32), sizes)[term_order]
    posting_arrays = (
        terms[term_order[offsets[:-1]]],
        np.diff(offsets),
        postings,
        counts[term_order],
    )
    packed = _pack(
        _SHARD_ARRAYS, doc_ids[length_order], lengths[length_order], *posting_arrays
    )
    return to_record_batch(
        documents=np.array([len(doc_ids)]), words=lengths.sum(keepdims=True), **packed
    )


@dataclass(frozen=True)
class _RankingParams:
    """BM25 scoring parameters and the number of hits to return per query."""

    k: int
    k1: float
    b: float
    mean_length: float

    def impacts(
        self, counts: np.ndarray, lengths: np.ndarray, postings: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return counts * (self.k1 + 1) / (counts + length_norm.take(postings))

    def search_tiles(self, batches: Batches) -> Batches:
        for tile in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            yield _Shard(tile, self).search(tile)


class _Shard:
    """A shard loaded for search: short posting lists are chunked, long ones are stored densely with block maxima.

    Documents are renumbered in interleaved order: the first of every block, then the second, and so on.
    """

    def __init__(self, row: pa.RecordBatch, params: _RankingParams) -> None:
        self.k = params.k
        doc_ids, lengths, self.terms, self.frequencies, postings, counts = (
            _unpack_arrays(_SHARD_ARRAYS, row)
        )
        self.blocks = math.ceil(len(lengths) / _BLOCK_DOCUMENTS)
        interleaved_order = (
            np.arange(self.blocks * _BLOCK_DOCUMENTS).reshape(self.blocks, -1).T.ravel()
        )
        self.doc_ids = doc_ids.take(interleaved_order, mode="clip")
        self.postings = np.argsort(interleaved_order).take(postings)
        self.impacts = params.impacts(counts, lengths, postings)

        self.is_long = self.frequencies > _LONG_LIST_SHARE * len(lengths)
        self.long_numbers = np.cumsum(self.is_long) - 1
        in_long_list = np.repeat(self.is_long, self.frequencies)
        block_impacts = np.zeros((_BLOCK_DOCUMENTS, self.blocks, self.is_long.sum()))
        self.long_impacts = block_impacts.reshape(len(interleaved_order), -1)
        self.long_impacts[
            self.postings[in_long_list], parent_indices(self.frequencies[self.is_long])
        ] = self.impacts[in_long_list]
        # Inflate the maxima slightly so that their sums remain upper bounds in float32.
        self.block_maxima = (block_impacts.max(axis=0) * 1.001).astype(np.float32)

    def search(self, query_block: pa.RecordBatch) -> pa.RecordBatch:
        query_ids, thresholds, sizes, query_terms, term_idx, term_weights = (
            _unpack_arrays(_QUERY_ARRAYS, query_block)
        )
        matched, positions = find(self.terms, query_terms)
        term_to_list = np.full(len(query_terms), -1)
        weights = np.zeros(len(self.terms))
        offsets = lengths_to_offsets(sizes)
        hits = []
        term_to_list[matched], weights[positions] = positions, term_weights[matched]
        short_lists = _ShortPostingLists(
            self, positions[~self.is_long[positions]], weights
        )
        for query_slice in bounded_slices(np.ones(len(sizes), int), _QUERIES_AT_ONCE):
            list_idx = term_to_list.take(
                term_idx[offsets[query_slice.start] : offsets[query_slice.stop]]
            )
            query_idx = parent_indices(sizes[query_slice])[list_idx >= 0]
            list_idx = list_idx[list_idx >= 0]
            is_long = self.is_long[list_idx]
            long_weights = np.zeros(
                (len(sizes[query_slice]), self.long_impacts.shape[1])
            )
            long_weights[query_idx[is_long], self.long_numbers[list_idx[is_long]]] = (
                weights[list_idx[is_long]]
            )
            short_scores = short_lists.sums(query_idx, list_idx, len(long_weights))
            hit_query_idx, hit_doc_idx, scores = self._top(
                short_scores, long_weights, thresholds[query_slice].copy()
            )
            hits.append(
                (
                    query_ids[query_slice][hit_query_idx],
                    self.doc_ids[hit_doc_idx],
                    scores,
                )
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*hits, strict=True))),
            ["query_id", "doc_id", "score"],
        )

    def _pivots(
        self, short_scores: np.ndarray, block_bounds: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (query, document) pairs whose score upper bound reaches the query's threshold."""
        min_short_scores = (
            np.maximum(thresholds - _TOLERANCE, 0)[:, None] - block_bounds
        )
        return (
            short_scores.reshape(len(short_scores), -1, self.blocks)
            > min_short_scores[:, None]
        ).reshape(short_scores.shape)

    def _assured(
        self,
        short_scores: np.ndarray,
        block_bounds: np.ndarray,
        long_weights: np.ndarray,
    ) -> float:
        """Return a query's initial threshold: just below the k-th best score of the ``2 * k`` highest-bound documents."""
        candidates = np.argpartition(
            short_scores + np.tile(block_bounds, _BLOCK_DOCUMENTS), -2 * self.k
        )[-2 * self.k :]
        return (
            np.sort(
                short_scores[candidates] + self.long_impacts[candidates] @ long_weights
            )[-self.k]
            - _TOLERANCE
        )

    def _top(
        self, short_scores: np.ndarray, long_weights: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, document index and score of each query's top-k hits that reach its threshold."""
        block_bounds = long_weights.astype(np.float32) @ self.block_maxima.T
        if short_scores.shape[1] > 2 * self.k:
            for i in np.flatnonzero(thresholds == 0):
                thresholds[i] = self._assured(
                    short_scores[i], block_bounds[i], long_weights[i]
                )

        query_idx, doc_idx = np.divmod(
            np.flatnonzero(self._pivots(short_scores, block_bounds, thresholds)),
            short_scores.shape[1],
        )
        upper_bounds = (
            short_scores[query_idx, doc_idx]
            + block_bounds[query_idx, doc_idx % self.blocks]
        )
        bound_ranks = _ranks(query_idx, -upper_bounds)

        top_k, rank_limit = (query_idx[:0], doc_idx[:0], upper_bounds[:0]), 4 * self.k
        while len(query_idx):
            candidates = (
                query_idx[bound_ranks < rank_limit],
                doc_idx[bound_ranks < rank_limit],
            )
            exact_scores = short_scores[candidates] + np.einsum(
                "ij,ij->i",
                long_weights[candidates[0]],
                self.long_impacts[candidates[1]],
            )
            scored = (*candidates, exact_scores.round(_DECIMALS))
            meets_threshold = (exact_scores > 0) & (
                scored[2] >= thresholds[candidates[0]]
            )
            top_k = [
                np.append(old, new[meets_threshold])
                for old, new in zip(top_k, scored, strict=True)
            ]
            ranks = _ranks(top_k[0], -top_k[2], self.doc_ids[top_k[1]])
            thresholds[top_k[0][ranks == self.k - 1]] = top_k[2][ranks == self.k - 1]
            top_k = [values[ranks < self.k] for values in top_k]

            is_pending = (bound_ranks >= rank_limit) & (
                upper_bounds > thresholds[query_idx] - _TOLERANCE
            )
            query_idx, doc_idx, upper_bounds, bound_ranks = (
                values[is_pending]
                for values in (query_idx, doc_idx, upper_bounds, bound_ranks)
            )
            rank_limit = min(2 * rank_limit, rank_limit + _PIVOTS_AT_ONCE)
        return top_k


class _ShortPostingLists:
    """Selected posting lists of a shard with their weighted impacts, padded to fixed-size chunks for bulk reads."""

    def __init__(
        self, shard: _Shard, list_idx: np.ndarray, weights: np.ndarray
    ) -> None:
        sizes = shard.frequencies[list_idx]
        self._width = len(shard.doc_ids)
        self._chunks = np.zeros(len(shard.terms), np.int64)
        self._chunks[list_idx] = (sizes + _CHUNK_POSTINGS - 1) // _CHUNK_POSTINGS
        self._offsets = lengths_to_offsets(self._chunks)
        self._postings, self._scores = (
            np.zeros((self._offsets[-1], _CHUNK_POSTINGS), dtype)
            for dtype in ("i4", "f8")
        )

        source_idx = concat_ranges(
            lengths_to_offsets(shard.frequencies)[list_idx], sizes
        )
        target_idx = concat_ranges(self._offsets[list_idx] * _CHUNK_POSTINGS, sizes)
        self._postings.ravel()[target_idx] = shard.postings.take(source_idx)
        self._scores.ravel()[target_idx] = np.repeat(
            weights[list_idx], sizes
        ) * shard.impacts.take(source_idx)

    def sums(
        self, query_idx: np.ndarray, list_idx: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Sum the given lists' score contributions per query and document, ignoring lists not stored here."""
        chunk_counts = self._chunks[list_idx]
        short_scores = np.zeros((num_queries, self._width))
        split_points = lengths_to_offsets(chunk_counts)[
            np.searchsorted(query_idx, np.arange(1, num_queries))
        ]
        for query_scores, chunk_idx in zip(
            short_scores,
            np.split(
                concat_ranges(self._offsets[list_idx], chunk_counts), split_points
            ),
            strict=True,
        ):
            np.add.at(
                query_scores,
                self._postings.take(chunk_idx, 0).ravel(),
                self._scores.take(chunk_idx, 0).ravel(),
            )
        return short_scores


def _ranks(groups: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Return each row's 0-based rank within its group, sorted by the ``order`` keys."""
    ranks = np.empty(len(groups), np.int64)
    ranks[np.lexsort((*order[::-1], groups))] = concat_ranges(0, np.bincount(groups))
    return ranks

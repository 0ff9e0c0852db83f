"""Detect benchmark contamination in training documents, including edited or reworded copies.

The search uses seed-and-extend. An item's *seeds* are its word n-grams that are unlikely to occur
by chance, based on corpus word frequencies. This rarity estimate holds up even when an item has
leaked into many documents. Seeds are joined to the document n-grams, and the passages around the
hits are aligned with the item using word-level Smith-Waterman alignment.

The corpus is scanned twice: once to count words and once to find seeds. Both scans apply a map-side
Bloom filter built from the benchmark, so only the few documents with a seed hit are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.arrays import merge_spans
from scorelake.llm.bloom import BloomFilter
from scorelake.llm.tasks import (
    Batches,
    to_record_batch,
    select_id_and_text,
    to_list_column,
    join_doc_results,
)
from scorelake.llm.texts import Texts, Words, ngram_hashes, split_batches
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

MATCH, MISMATCH, GAP = 2, -1, -1

# Always use an item's rarest n-grams as seeds, even if it contains only common words.
_MIN_SEEDS = 4

_ALIGNMENT_SCHEMA = (
    "doc_id long, item_id long, item_words long, points long, start long, end long"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    seed_words: int = 3,
    max_chance: float = 1e-8,
    min_score: float = 0.5,
    min_words: int = 8,
    sure_words: int = 13,
) -> DataFrame:
    """Return one row for each document and benchmark item it contains.

    Matching ignores case and punctuation. Items with a null ID or fewer than ``seed_words`` words
    never match, nor do null or empty documents. Duplicate rows in either input count once.

    Args:
        docs_df: Documents with ``doc_id`` and ``text`` columns.
        benchmark_df: Benchmark items with ``item_id`` and ``text`` columns.
        seed_words: Seed n-gram length. A document must match two distinct seeds unless the item has only one.
        max_chance: Maximum probability of a seed n-gram, assuming its words are independent.
        min_score: Minimum alignment score, as a fraction of the score of a verbatim copy.
        min_words: The alignment must also score at least this many matching words, or fully match a shorter item.
        sure_words: An alignment scoring at least this many matching words is accepted regardless of item length.

    Returns:
        ``doc_id``, ``item_id``, ``score`` (1 for a verbatim copy), and the ``start`` and ``end`` of the
        best-aligned passage in code points. Ties go to the first passage.
    """
    texts = select_id_and_text(docs_df)
    items_df = select_id_and_text(
        benchmark_df.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    items_df = write_scratch_table(
        _hash_benchmark_items(items_df, seed_words).withColumn(
            "item", F.xxhash64("item_id", "words")
        )
    )
    seeds_df = write_scratch_table(
        _select_rare_seeds(
            items_df, _compute_word_frequencies(texts, items_df), seed_words, max_chance
        )
    )
    candidate_docs_df = write_scratch_table(
        _find_candidate_docs(texts, seeds_df, seed_words)
    )

    ngrams_df = candidate_docs_df.select(
        "doc_id", F.inline(F.arrays_zip("places", "grams")).alias("place", "gram")
    )
    seed_hits_df = (
        lookup(ngrams_df, seeds_df, "gram")
        .groupBy("doc_id", "item", "seeds")
        .agg(
            F.collect_set(F.col("place") - F.col("item_place")).alias("diagonals"),
            (F.min("item_place") < F.max("item_place")).alias("two_seeds"),
        )
    )
    items_by_doc = lookup(
        seed_hits_df.filter("two_seeds OR seeds = 1"), items_df, "item"
    ).groupBy("doc_id")
    items_by_doc = items_by_doc.agg(
        F.collect_list(F.struct("item_id", "words", "diagonals")).alias("items")
    )
    alignments_df = (
        candidate_docs_df.select("doc_id", "text")
        .join(items_by_doc, "doc_id")
        .mapInArrow(_align_batches, _ALIGNMENT_SCHEMA)
    )

    item_length = F.col("item_words")
    required_words = F.least(
        F.greatest(min_score * item_length, F.least(item_length, F.lit(min_words))),
        F.lit(sure_words),
    )
    matches_df = alignments_df.filter(
        F.col("points") >= MATCH * required_words
    ).withColumn("score", F.col("points") / (MATCH * item_length))
    best_matches_df = matches_df.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "start", "end")).alias("best")
    )
    return write_scratch_table(best_matches_df.select("doc_id", "item_id", "best.*"))


def flag_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Annotate each document with its matches from :func:`find_contamination`.

    Adds ``contaminated``, ``n_items``, and the ``item_id``, ``score``, ``start`` and ``end`` of the best
    match, breaking ties by lowest item ID. Clean documents get a score of 0 and a null ``item_id``.
    """
    best_match = F.min(
        F.struct(-F.col("score"), "item_id", "score", "start", "end")
    ).alias("best")
    summary_df = matches_df.groupBy("doc_id").agg(
        F.lit(True).alias("contaminated"), F.count("*").alias("n_items"), best_match
    )
    columns = [
        "doc_id",
        "contaminated",
        "n_items",
        "best.item_id",
        "best.score",
        "best.start",
        "best.end",
    ]
    return join_doc_results(docs_df, summary_df.select(*columns)).fillna(
        {"contaminated": False, "n_items": 0, "score": 0.0}
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in the passage.

    Each DP cell packs the score into the high 32 bits and the alignment start into the low 32 bits. With a
    linear gap penalty, horizontal gaps reduce to a running maximum, so each row takes a few vectorized operations.
    """
    positions = np.arange(len(passage) + 1)
    gap_penalties = positions * (GAP << 32)
    row, best = positions, positions
    for word in item:
        candidates = positions.copy()
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        candidates[1:] = np.maximum(
            candidates[1:], np.maximum(diagonal, row[1:] + (GAP << 32))
        )
        row = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best >> 32))
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end


def _hash_benchmark_items(items_df: DataFrame, seed_words: int) -> DataFrame:
    """Hash each item's words (``words``) and n-grams (``grams``), dropping items too short for an n-gram."""

    def hash_items(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = Words.normalised(Texts.of(batch["text"]))
            hashes = words.hashes()
            ngrams = to_list_column(*ngram_hashes(hashes, words.offsets, seed_words))
            yield to_record_batch(
                item_id=batch["doc_id"],
                words=to_list_column(hashes, words.offsets),
                grams=ngrams,
            )

    return items_df.mapInArrow(
        hash_items, "item_id long, words array<long>, grams array<long>"
    ).filter("size(grams) > 0")


def _compute_word_frequencies(texts: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the relative frequency (``share``) of each benchmark ``word`` that occurs in the corpus."""
    word_filter = BloomFilter.of(items_df.select(F.explode("words")))

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words, counts = np.unique(
                Words.normalised(Texts.of(batch["text"])).hashes(), return_counts=True
            )
            hits = word_filter.passing(words.view(np.int64))
            yield to_record_batch(word=words[hits], count=counts[hits])
            yield to_record_batch(
                word=pa.nulls(1, pa.int64()), count=counts.sum(keepdims=True)
            )

    counts_df = texts.mapInArrow(count_words, "word long, count long")
    counts_df = write_scratch_table(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_words = counts_df.filter("word IS NULL").agg(F.sum("count")).first()[0] or 1
    return counts_df.select("word", (F.col("count") / total_words).alias("share"))


def _find_candidate_docs(
    texts: DataFrame, seeds_df: DataFrame, seed_words: int
) -> DataFrame:
    """Return documents that may contain a seed, with the matching n-grams (``grams``) and their positions (``places``)."""
    seed_filter = BloomFilter.of(seeds_df.select("gram"))

    def filter_docs(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = Words.normalised(Texts.of(batch["text"]))
            ngrams, offsets = ngram_hashes(words.hashes(), words.offsets, seed_words)
            hits = seed_filter.passing(ngrams.view(np.int64))
            hit_offsets = np.searchsorted(hits, offsets)
            hit_counts = np.diff(hit_offsets)
            with_positions = batch.append_column(
                "places",
                to_list_column(hits - np.repeat(offsets[:-1], hit_counts), hit_offsets),
            )
            yield with_positions.append_column(
                "grams", to_list_column(ngrams[hits], hit_offsets)
            ).filter(hit_counts > 0)

    return texts.mapInArrow(
        filter_docs, "doc_id long, text string, places array<long>, grams array<long>"
    )


def _select_rare_seeds(
    items_df: DataFrame, frequencies_df: DataFrame, seed_words: int, max_chance: float
) -> DataFrame:
    """Return each item's seed n-grams (``gram``), their positions (``item_place``) and its seed count (``seeds``)."""
    exploded_df = items_df.select(
        "item",
        F.posexplode(F.arrays_zip("words", "grams")).alias("item_place", "hashes"),
    )
    words_df = exploded_df.select("item", "item_place", "hashes.*").withColumnsRenamed(
        {"words": "word", "grams": "gram"}
    )

    item_window = Window.partitionBy("item")
    probability = F.product(F.zeroifnull("share")).over(
        item_window.orderBy("item_place").rowsBetween(0, seed_words - 1)
    )
    ngrams_df = (
        lookup(words_df, frequencies_df, "word", "left")
        .withColumn("chance", probability)
        .filter("gram IS NOT NULL AND chance > 0")
    )
    ranked_df = ngrams_df.withColumn(
        "rank", F.row_number().over(item_window.orderBy("chance", "item_place"))
    )
    seeds_df = ranked_df.filter(
        (F.col("chance") <= max_chance) | (F.col("rank") <= _MIN_SEEDS)
    )
    return seeds_df.select(
        "gram", "item", "item_place", F.count("*").over(item_window).alias("seeds")
    )


def _align_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        words = Words.normalised(texts)
        hashes = words.hashes().view(np.int64)
        alignments = []
        for row, items in enumerate(batch["items"]):
            doc_start, doc_end = words.offsets[row : row + 2]
            for item in items.as_py():
                score, start, end = _find_best_alignment(
                    np.array(item["words"]),
                    hashes[doc_start:doc_end],
                    item["diagonals"],
                )
                if score:
                    alignments.append(
                        (
                            row,
                            item["item_id"],
                            len(item["words"]),
                            score,
                            doc_start + start,
                            doc_start + end - 1,
                        )
                    )
        rows, item_ids, item_lengths, scores, first_word_indices, last_word_indices = (
            np.array(alignments, np.int64).reshape(-1, 6).T
        )
        yield to_record_batch(
            doc_id=batch["doc_id"].take(rows),
            item_id=item_ids,
            item_words=item_lengths,
            points=scores,
            start=texts.characters_before(words.starts[first_word_indices], rows),
            end=texts.characters_before(words.ends[last_word_indices], rows),
        )


def _find_best_alignment(
    item: np.ndarray, document: np.ndarray, diagonals: list[int]
) -> tuple[int, int, int]:
    """Return the best alignment around the seed diagonals, padding by the longest gap the item's matches could offset."""
    padding = len(item) * MATCH // -GAP
    item_starts = np.array(diagonals, np.int64)
    best = (0, 0, 0)
    for window_start, window_end in zip(
        *merge_spans(
            np.maximum(item_starts - padding, 0), item_starts + len(item) + padding
        ),
        strict=True,
    ):
        score, start, end = smith_waterman(item, document[window_start:window_end])
        if score > best[0]:
            best = (score, window_start + start, window_start + end)
    return best

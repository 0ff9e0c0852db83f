"""Passage-level deduplication by hashing normalised units of text.

Each unit is hashed to a digest of its words. Digests are grouped across the corpus, the first
occurrence of each is kept, and the rest are removed from their documents. Only digests and offsets
are grouped, with partial aggregation before the shuffle, so very frequent passages don't cause skew.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import run_start_mask, hash_lists, parent_indices
from scorelake.llm.cuts import remove_spans
from scorelake.llm.tasks import to_record_batch, drop_null_ids
from scorelake.llm.texts import SPACE, Texts, Words, split_batches
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

Unit = Literal["paragraph", "line", "sentence"]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    unit: Unit = "sentence",
    min_words: int = 30,
    rank: Column | None = None
) -> DataFrame:
    """Deduplicate text units across and within documents, keeping the first occurrence of each.

    Units are compared by their words, ignoring case, punctuation and whitespace. Duplicate rows
    count as one document and get the same result. Texts shorter than ``min_words`` are unchanged.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and any other columns.
        unit: Split granularity. Paragraphs are separated by blank lines. ``sentence`` also splits lines
            after sentence punctuation and before capitals, so it detects passages pasted mid-line.
        min_words: Minimum passage length. A shorter unit is extended to this length, once with the
            following units and once with the preceding ones. Headings and stock phrases are therefore
            removed only as part of a longer duplicate.
        rank: Numeric sort key that decides which occurrence is first: ascending, nulls last. Ties are
            broken by ``doc_id``, then by offset.

    Returns:
        The documents with deduplicated ``text`` and a ``removed`` column listing the removed spans, in
        code points of the original text. Where duplicates overlap, part of the first occurrence may be
        removed along with a later one.
    """
    if unit not in ("paragraph", "line", "sentence") or min_words < 1:
        raise ValueError(
            "unit must be paragraph, line or sentence, and min_words positive"
        )
    rank_col = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    ranked_df = drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), rank_col.alias("rank"), "text"
    )
    units_df = write_scratch_table(
        ranked_df.mapInArrow(
            lambda batches: (
                _hash_units(batch, unit, min_words) for batch in split_batches(batches)
            ),
            "digest long, words long, rank double, doc_id long, start long, length long",
        )
    )

    sort_key = F.struct("rank", "doc_id", "start")
    groups_df = units_df.groupBy("digest", "words").agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("occurrences")
    )
    duplicates_df = lookup(
        units_df, groups_df.filter("occurrences > 1"), ["digest", "words"]
    ).filter(sort_key > F.col("earliest"))
    spans_df = duplicates_df.select(
        "doc_id", "start", (F.col("start") + F.col("length")).alias("end")
    )
    return remove_spans(docs, write_scratch_table(spans_df))


def _hash_units(batch: pa.RecordBatch, unit: Unit, min_words: int) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    words = Words.normalised(texts)
    boundaries = _find_unit_boundaries(texts, words, unit)
    word_offsets = np.searchsorted(words.starts, boundaries)
    non_empty = np.flatnonzero(np.diff(word_offsets))
    starts = boundaries[non_empty]
    ends = boundaries[non_empty + 1]
    first_words = word_offsets[non_empty]
    end_words = word_offsets[non_empty + 1]
    doc_idx = parent_indices(np.diff(np.searchsorted(starts, texts.offsets)))

    unit_idx = np.arange(len(non_empty))
    first_units = np.concatenate(
        [unit_idx, np.searchsorted(first_words, end_words - min_words, "right") - 1]
    )
    last_units = np.concatenate(
        [np.searchsorted(end_words, first_words + min_words), unit_idx]
    )
    order = np.lexsort((last_units, first_units))
    first_units = first_units[order]
    last_units = last_units[order]
    is_valid = (
        run_start_mask(first_units, last_units)
        & (first_units >= 0)
        & (last_units < len(non_empty))
    )
    is_valid[is_valid] = doc_idx[first_units[is_valid]] == doc_idx[last_units[is_valid]]
    first_units = first_units[is_valid]
    last_units = last_units[is_valid]

    doc_idx = doc_idx[first_units]
    word_counts = end_words[last_units] - first_words[first_units]
    char_starts = texts.characters_before(starts[first_units], doc_idx)
    return to_record_batch(
        digest=hash_lists(words.hashes(), first_words[first_units], word_counts),
        words=word_counts,
        rank=batch["rank"].take(doc_idx),
        doc_id=batch["doc_id"].take(doc_idx),
        start=char_starts,
        length=texts.characters_before(ends[last_units], doc_idx) - char_starts,
    )


def _find_unit_boundaries(texts: Texts, words: Words, unit: Unit) -> np.ndarray:
    """Return the byte offsets of all unit boundaries, including the boundaries between texts."""
    if unit == "sentence":
        case_diffs = (
            texts.data[words.starts + offset] != words.folded[words.starts + offset]
            for offset in (0, 1)
        )
        is_capitalised = next(case_diffs) | (
            next(case_diffs) & (texts.data[words.starts] >= 0xC0)
        )
        return np.union1d(
            texts.sentence_offsets(),
            words.starts[is_capitalised & (texts.data[words.starts - 1] <= SPACE)],
        )
    line_offsets = texts.line_offsets()
    if unit == "line":
        return line_offsets
    is_blank = np.maximum.reduceat(texts.data, line_offsets[:-1]) <= SPACE
    return np.union1d(texts.offsets, line_offsets[1:][is_blank])

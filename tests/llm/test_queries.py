"""Compare query results on the sample tables with plain Python reference implementations."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from scorelake.llm import queries
from tests.llm.corpus import (
    collect_sorted_by_id,
    reference_components,
    tokenize_normalized,
)
from tests.llm.test_jaccard import brute_force_similar_pairs, make_shingles
from tests.llm.test_privacy import REFERENCE_PATTERNS, entities
from tests.llm.test_suffixes import find_repeated_bytes


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_packed_sequences(spark, sample_dir, texts):
    token_ids = [
        [*encoding.ids, 0]
        for encoding in Tokenizer.from_file(queries.get_tokenizer_path()).encode_batch(
            texts
        )
    ]
    sequence_lengths = defaultdict(int)
    tokens_per_doc = Counter()
    for piece in sorted(
        queries.packed_sequences(spark, sample_dir).collect(),
        key=lambda piece: piece.offset,
    ):
        doc_token_ids = token_ids[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(doc_token_ids[piece.start :][: piece.length], "<u4").tobytes()
        )
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(doc_token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == dict(enumerate(map(len, token_ids)))
    assert (
        max(sequence_lengths.values())
        == 1024
        < np.mean(list(sequence_lengths.values())) + 3
    )


def test_near_duplicates(spark, sample_dir, texts):
    groups = reference_components(len(texts), brute_force_similar_pairs(texts, 3, 90))
    expected = [
        (doc_id, len(make_shingles(text, 3)), groups[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_by_id(queries.near_duplicates(spark, sample_dir)) == expected


def test_repeated_strings(spark, sample_dir, texts):
    rows = collect_sorted_by_id(queries.repeated_strings(spark, sample_dir))
    for row, (data, repeated_mask) in zip(
        rows, find_repeated_bytes(texts, 200), strict=True
    ):
        num_spans = sum(is_repeated for is_repeated, _ in groupby(repeated_mask))
        assert row[1:5] == (
            len(data),
            repeated_mask.sum(),
            num_spans,
            sha256(data[~repeated_mask].tobytes()),
        )


def test_personal_data(spark, sample_dir, texts):
    for row, doc_entities in zip(
        collect_sorted_by_id(queries.personal_data(spark, sample_dir)),
        map(entities, texts),
        strict=True,
    ):
        spans_by_kind = [
            [
                f"{kind}:{start}:{end}"
                for start, end, span_kind in doc_entities
                if span_kind == kind
            ]
            for kind in REFERENCE_PATTERNS
        ]
        expected_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert row[1:6] == (*map(len, spans_by_kind), sha256(expected_spans.encode()))
        assert row.spans.partition(",term")[0] == expected_spans


def test_benchmark_contamination(spark, sample_dir, texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    normalized_items, normalized_texts = (
        [" ".join(tokenize_normalized(text)) for text in corpus]
        for corpus in (items, texts)
    )
    expected = [
        any(item in text for item in normalized_items) for text in normalized_texts
    ]
    assert [
        row.contaminated
        for row in collect_sorted_by_id(
            queries.benchmark_contamination(spark, sample_dir)
        )
    ] == expected


def test_shuffled_shards(spark, sample_dir, texts):
    rows = collect_sorted_by_id(queries.shuffled_shards(spark, sample_dir))
    assert [row[1:3] for row in rows] == [
        (len(text.encode()) + 1, zlib.crc32(text.encode())) for text in texts
    ]
    assert sorted(8 * row.slot + row.shard for row in rows) == list(range(len(texts)))

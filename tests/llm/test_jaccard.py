import re
from itertools import combinations

import numpy as np
import pytest

from scorelake.llm import jaccard
from scorelake.llm.jaccard import (
    near_duplicate_groups,
    intersection_sizes,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    reference_components,
)


def make_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, width, percent):
    shingle_sets = [make_shingles(text, width) for text in texts]
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return {
        (a, b): intersection / union
        for a, b, intersection, union in pairs
        if intersection and 100 * intersection >= percent * union
    }


def make_near_duplicate_texts():
    generator = TextGenerator(1, vocabulary=60)
    texts = EDGE_CASE_TEXTS * 2
    for num_lines in (1, 2, 3, 5, 8, 13) * 3:
        text = generator.text(num_lines)
        for _ in range(8):
            texts += [text, generator.edited(text, generator.random.randint(0, 4))]
            text = generator.edited(text, 1)
    generator.random.shuffle(texts)
    return texts


def assert_groups_are_exact(spark, texts, width, percent):
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            make_documents(spark, texts), width=width, percent=percent
        )
    )
    assert [row.n_shingles for row in rows] == [
        len(make_shingles(text, width)) for text in texts
    ]
    assert [row.component_id for row in rows] == reference_components(
        len(texts), brute_force_similar_pairs(texts, width, percent)
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_groups_match_brute_force(spark, width, percent):
    assert_groups_are_exact(spark, make_near_duplicate_texts(), width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(words[:12]),
        " ".join(words[:11]),
        " ".join(words[12:23]),
        " ".join(words[12:22]),
    ]
    groups_df = near_duplicate_groups(make_documents(spark, texts), width=3, percent=90)
    assert [row.component_id for row in collect_sorted_by_id(groups_df)] == [0, 0, 2, 3]


def test_groups_are_exact_when_cluster_spans_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 16)
    generator = TextGenerator(2)
    original = generator.text(6)
    assert_groups_are_exact(
        spark, [generator.edited(original, 1 + i % 5) for i in range(250)], 3, 90
    )


def test_similar_pairs_include_all_edges_between_distinct_shingle_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 4)
    texts = make_near_duplicate_texts()
    expected = brute_force_similar_pairs(texts, 3, 90)
    canonical_ids = reference_components(
        len(texts), (pair for pair, similarity in expected.items() if similarity == 1)
    )
    canonical_pairs = {
        pair: similarity
        for pair, similarity in expected.items()
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    }
    duplicate_pairs = {
        (canonical_id, doc_id): 1.0
        for doc_id, canonical_id in enumerate(canonical_ids)
        if canonical_id != doc_id
    }
    actual = find_similar_pairs(
        make_documents(spark, texts), width=3, percent=90
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, similarity)
        for pair, similarity in (canonical_pairs | duplicate_pairs).items()
    )


def test_intersection_sizes_handles_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((60, 5000)) < rng.random(5000) ** 2
    actual = intersection_sizes(
        np.nonzero(matrix)[1].astype(np.uint64), matrix.sum(axis=1)
    )
    assert (actual == np.triu(matrix.astype(int) @ matrix.T, 1)).all()

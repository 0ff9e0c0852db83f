"""The insults, and the disguises in which they appear, are made up for the tests."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scorelake.llm.queries import read_table, toxicity_scores
from scorelake.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks
from scorelake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
)

INSULTS = ["nitwit", "blockhead", "numbskull", "halfwit"]


def subsequences(word):
    padded, weights = f" {word} ", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
            weights["".join(padded[index] for index in indices)] += DECAY**skipped
    return weights


def test_string_kernel_matches_brute_force_subsequence_enumeration():
    words = ["a", "aaaaaa", "nitwit", "nixtwit", "banana", "süßes", "日本語"]
    vectors = list(map(subsequences, words))
    gram_matrix = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    expected = (
        gram_matrix / np.sqrt(np.outer(gram_matrix.diagonal(), gram_matrix.diagonal()))
    ) ** 4
    encoded = [word.encode() for word in words]
    assert Landmarks.of(encoded).kernel(encoded) == pytest.approx(expected, abs=1e-6)


def test_model_trained_on_document_labels_detects_obfuscated_insults(spark):
    generator = TextGenerator(15)

    def make_text_with(word):
        return f"{generator.line(3)} {' '.join(generator.words(4))} {word} {generator.line(3)}"

    texts = [
        make_text_with(INSULTS[doc_id % 4] if doc_id < 100 else "")
        for doc_id in range(400)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 103)) for doc_id in range(400)], "doc_id long, toxic int"
    )
    model = train_toxicity_model(make_documents(spark, texts), labels)

    obfuscated_insults = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "h a l f w i t",
        "numb*skull",
        "blockxhead",
        "numbskulll",
        "blockhed",
    ]
    toxic_texts = [
        *map(make_text_with, obfuscated_insults),
        f"{generator.text(2000)} nitwit blockhead numbskull",
    ]
    scored_df = score_toxicity(
        make_documents(spark, [*toxic_texts, *EDGE_CASE_TEXTS, generator.text(2000)]),
        model,
    )
    scores = [row.score for row in collect_sorted_by_id(scored_df)]
    assert (
        min(scores[: len(toxic_texts)])
        >= 0.7
        > 0.1
        > max(scores[len(toxic_texts) :])
        >= min(scores)
        >= 0
    )


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    scored_df = toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = scored_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.predicted for row in rows) > 0.9
    assert true_positives / sum(row.toxic for row in rows) > 0.85

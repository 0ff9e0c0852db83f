from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from scorelake.llm import suffixes
from scorelake.llm.suffixes import multikey_quicksort, remove_repeated_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
)


def find_repeated_bytes(texts, length):
    """Yield each text's bytes and a mask of those inside a `length`-byte window that occurs more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        repeated_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                repeated_mask[start : start + length] = True
        yield np.frombuffer(data, np.uint8), repeated_mask


def assert_matches_brute_force(spark, texts, length):
    rows = collect_sorted_by_id(
        remove_repeated_strings(make_documents(spark, texts), length=length)
    )
    for row, (data, repeated_mask) in zip(
        rows, find_repeated_bytes(texts, length), strict=True
    ):
        assert bytes(row.text or b"") == data[~repeated_mask].tobytes()
        assert [end - start for start, end in row.removed] == [
            len(list(run)) for is_repeated, run in groupby(repeated_mask) if is_repeated
        ]


def test_substring_deduplication_matches_brute_force_across_lengths_and_offsets(spark):
    generator = TextGenerator(3)
    passage = "".join(generator.random.choices("abcdefgh", k=700))
    original = generator.text(12)
    substrings = (passage[:199], passage[200:400], passage[450:651])
    embedded = [
        f"{generator.line(2)}{delimiter}{substring}{delimiter}"
        for substring in substrings
        for delimiter in "<>"
    ]
    periodic = ["a" * 199, "b" * 200, "c" * 201, "d" * 70_000, "xy" * 100 + "x"]
    periodic += [generator.sentence(9) * 30, generator.line(3) * 3]
    halves = [
        passage[:150][::-1],
        passage[150:300][::-1],
        passage[:150][::-1] + "\n" + passage[150:300][::-1],
    ]
    copies = [original, original, generator.edited(original, 5), generator.text(500)]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *embedded, *periodic, *halves, *copies], 200
    )


@pytest.mark.parametrize("length", [12, 200])
def test_finds_repeats_across_bucket_boundaries(spark, monkeypatch, length):
    monkeypatch.setattr(suffixes, "BUCKET_SUFFIXES", 60)
    rng = TextGenerator(4).random
    shared_substring = "".join(rng.choices("cdefghij", k=length - 8))
    texts = [
        shared_substring.join(
            "".join(rng.choices("ab", k=rng.randint(0, 8))) for _ in "ab"
        )
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, length)


def test_multikey_quicksort_matches_builtin_sort():
    strings = np.random.default_rng(0).choice(
        np.array([0, 1, 255], np.uint8), (3000, 21), p=[0.9, 0.05, 0.05]
    )
    assert strings[multikey_quicksort(strings)].tolist() == sorted(strings.tolist())

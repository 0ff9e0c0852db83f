"""Test answer-sheet similarity search and connected components against brute-force references."""

import random
from itertools import combinations

import pytest

from scorelake.operators import joins, sequences, similarity
from scorelake.operators.components import find_connected_components
from scorelake.operators.similarity import matching_groups, similar_sheets
from tests.support import sort_rows, collect_sorted_rows


def create_wrong_answers_df(spark, sheets):
    rows = [
        (*attempt_key, *wrong_answer, False)
        for attempt_key, sheet in sheets.items()
        for wrong_answer in sheet.items()
    ]
    schema = "test_id bigint, student_id bigint, question_id bigint, final_answer_option string, is_correct boolean"
    return spark.createDataFrame(rows, schema)


def perturb_answer_sheet(rng, sheet):
    """Return a copy with roughly as many wrong answers dropped, changed or added as the similarity threshold allows."""
    perturbed = dict(sheet)
    for _ in range(rng.randrange(len(sheet) // 4 + 2)):
        if rng.random() < 0.6:
            del perturbed[rng.choice(list(perturbed))]
        else:
            perturbed[rng.randrange(300)] = rng.choice("BCD")
    return perturbed


@pytest.mark.parametrize("crowded", [False, True])
def test_finds_all_similar_pairs_across_sheet_lengths(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(joins, "TILE_ROWS", 2)
        monkeypatch.setattr(sequences, "_has_oversized_group", lambda *_: True)
    rng = random.Random(crowded)
    sheets = {}
    for length in (4, 5, 6, 8, 10, 20, 24, 26, 30, 39, 41, 48, 79, 82, 98, 150):
        base_sheet = {
            question_id: rng.choice("BCD")
            for question_id in rng.sample(range(2 * length), length)
        }
        for _ in range(12):
            sheets[rng.choice([1, 1, 1, 2]), len(sheets)] = perturb_answer_sheet(
                rng, base_sheet
            )

    expected, near_misses = [], 0
    for ((test_a, student_a), sheet_a), ((test_b, student_b), sheet_b) in combinations(
        sheets.items(), 2
    ):
        intersection_size = len(sheet_a.items() & sheet_b.items())
        union_size = len(sheet_a.items() | sheet_b.items())
        if test_a == test_b and min(len(sheet_a), len(sheet_b)) >= 5:
            near_misses += 0.75 <= intersection_size / union_size < 0.8
            expected += (
                [
                    (
                        test_a,
                        student_a,
                        student_b,
                        intersection_size,
                        intersection_size / union_size,
                    )
                ]
                if intersection_size / union_size >= 0.8
                else []
            )

    assert len(expected) > 200 and near_misses > 50
    assert collect_sorted_rows(
        similar_sheets(create_wrong_answers_df(spark, sheets))
    ) == sort_rows(expected)


def test_candidates_grow_subquadratically_with_high_recall_for_large_tests(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWD", 2)
    original_buckets = similarity._buckets
    candidate_counts = []

    def buckets_spy(wrong_answers_df):
        buckets_df = original_buckets(wrong_answers_df)
        candidate_counts.append(buckets_df.selectExpr("sum(count - 1)").first()[0])
        return buckets_df

    monkeypatch.setattr(similarity, "_buckets", buckets_spy)
    rng = random.Random(6)
    for num_students in (400, 3200):
        sheets = [
            {question_id: rng.choice("BC") for question_id in rng.sample(range(20), 10)}
            for _ in range(num_students)
        ]
        near_duplicates = [dict(list(sheet.items())[2:]) for sheet in sheets[:100]]
        sheets_by_attempt = {
            (1, student_id): sheet
            for student_id, sheet in enumerate(sheets + near_duplicates)
        }
        pairs = set(
            collect_sorted_rows(
                similar_sheets(create_wrong_answers_df(spark, sheets_by_attempt)),
                "student_a",
                "student_b",
            )
        )
        assert (
            len(
                pairs
                & {(student_id, num_students + student_id) for student_id in range(100)}
            )
            >= 95
        )

    quadratic_growth = (3300 / 500) ** 2
    assert candidate_counts[1] / candidate_counts[0] < quadratic_growth / 3


def test_identical_sheets_link_students_across_tests(spark):
    sheet, other_sheet, short_sheet = (
        dict.fromkeys(range(length), option)
        for length, option in ((5, "B"), (5, "C"), (4, "B"))
    )
    sheets = {
        (1, 7): sheet,
        (1, 8): sheet,
        (2, 8): other_sheet,
        (2, 3): other_sheet,
        (3, 1): sheet,
        (1, 4): short_sheet,
        (1, 5): short_sheet,
    }
    assert collect_sorted_rows(
        matching_groups(create_wrong_answers_df(spark, sheets))
    ) == [(3, 3, 3, 1), (7, 3, 3, 1), (8, 3, 3, 2)]


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 0), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in range(900, 1000)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(250)),
        (5000, 5000),
    ]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)

    expected = sort_rows(
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    )
    assert (
        collect_sorted_rows(
            find_connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint")
            )
        )
        == expected
    )

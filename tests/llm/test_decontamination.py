import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm import bloom
from scorelake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_contamination,
    smith_waterman,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    tokenize_normalized,
)


def reference_best_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_token in item:
        prev_row, row = row, [0]
        for column, passage_token in enumerate(passage):
            diagonal_score = prev_row[column] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            row.append(
                max(0, diagonal_score, prev_row[column + 1] + GAP, row[-1] + GAP)
            )
        best_score = max(best_score, *row)
    return best_score


def search(spark, texts, items):
    return find_contamination(
        make_documents(spark, texts),
        make_documents(spark, items).withColumnRenamed("doc_id", "item_id"),
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_best_score(item, passage)
        == reference_best_score(item, passage[start:end])
    )


@pytest.mark.parametrize("max_cells", [2, 1 << 22])
def test_seed_search_matches_brute_force_alignment(spark, monkeypatch, max_cells):
    monkeypatch.setattr(bloom, "MAX_CELLS", max_cells)
    generator = TextGenerator(12)
    items = [generator.sentence(40) for _ in range(8)]
    contaminated_texts = [
        f"{generator.line(2)} {generator.edited(item, num_edits)} {generator.line(2)}"
        for item in items
        for num_edits in (0, 4, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *contaminated_texts,
        items[0].upper() + items[1],
        *(generator.text() for _ in range(60)),
    ]

    reference_scores = {
        (doc_id, item_id): reference_best_score(
            tokenize_normalized(items[item_id]), tokenize_normalized(text)
        )
        for doc_id, text in enumerate(texts)
        for item_id in range(len(items))
    }
    actual = {
        (row.doc_id, row.item_id): row.score
        for row in search(spark, texts, [*items, None, "", "x y"]).collect()
    }
    assert actual == {
        pair: score / 80 for pair, score in reference_scores.items() if score >= 26
    }
    assert len(actual) == len(contaminated_texts) + 2


def test_finds_frequently_leaked_item_with_correct_offsets(spark):
    generator = TextGenerator(13)
    item = generator.sentence(20)
    texts = [
        f"😀 {generator.sentence()} {item} {generator.sentence()}" for _ in range(50)
    ]
    matches = search(spark, [*texts, generator.text()], [item]).collect()
    assert [texts[row.doc_id][row.start : row.end] for row in matches] == [
        item[:-1]
    ] * 50

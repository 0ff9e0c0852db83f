from pyspark.sql import functions as F

from scorelake.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    tokenize_normalized,
)


def deduplicate_texts(spark, texts, **options):
    return [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_passages(make_documents(spark, texts), **options)
        )
    ]


def test_line_deduplication_matches_single_pass_reference(spark):
    generator = TextGenerator(9, vocabulary=4)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(generator.sentence(4) for _ in range(5)) + "\n" for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    seen, expected = set(), []
    for text in texts:
        retained_lines = []
        for line in (text or "").replace("\n", "\n").split(""):
            words = tuple(tokenize_normalized(line))
            retained_lines += [line] * (not words or words not in seen)
            seen.add(words)
        expected.append(text and "".join(retained_lines))
    assert deduplicate_texts(spark, texts, unit="line", min_words=1) == expected


def test_removes_passage_within_a_line_and_reports_original_offsets(spark):
    generator = TextGenerator(10)
    passage = "É" + generator.line(7)
    boilerplate = generator.sentence(12)
    contexts = [
        (
            f"{boilerplate}\n😀 {' '.join(generator.words(9))} ",
            f"then{doc_id} {generator.line(3)}",
        )
        for doc_id in range(4)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            make_documents(
                spark, [f"{before}{passage} {after}" for before, after in contexts]
            )
        )
    )
    assert not rows[0].removed
    for row, (before, after) in zip(rows[1:], contexts[1:], strict=True):
        assert (row.text, list(map(tuple, row.removed))) == (
            before + after,
            [(len(before), len(before + passage) + 1)],
        )


def test_keeps_best_ranked_occurrence_and_breaks_ties_by_lowest_id(spark):
    texts = [
        "one two\nthree\n\nfour",
        "ONE two three\n \nfive",
        "one, two, three!",
        "six\n\none two three",
    ]
    rank = F.when(F.col("doc_id") > 1, 0).when(F.col("doc_id") == 1, 5)
    assert deduplicate_texts(
        spark, texts, unit="paragraph", min_words=1, rank=rank
    ) == ["four", "five", texts[2], "six\n\n"]

"""Test how each operator handles empty tables, nulls, duplicate rows and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorelake.llm.decontamination import find_contamination, flag_contaminated
from scorelake.llm.jaccard import near_duplicate_groups
from scorelake.llm.lines import remove_repeated_lines
from scorelake.llm.packing import pack_documents
from scorelake.llm.passages import remove_repeated_passages
from scorelake.llm.privacy import sanitise
from scorelake.llm.queries import get_tokenizer_path
from scorelake.llm.search import SearchIndex
from scorelake.llm.sharding import assign_shards
from scorelake.llm.suffixes import remove_repeated_strings
from scorelake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, TextGenerator


def toxicity(docs):
    return score_toxicity(
        docs,
        train_toxicity_model(
            docs, docs.withColumn("toxic", F.nullif("doc_id", F.lit(3)) % 2)
        ),
    )


def contamination(docs):
    benchmark = docs.filter("doc_id < 5 OR doc_id IS NULL").withColumnRenamed(
        "doc_id", "item_id"
    )
    return flag_contaminated(docs, find_contamination(docs, benchmark))


def search(docs):
    return SearchIndex.build(docs).search(
        docs.filter("doc_id < 5").withColumnRenamed("doc_id", "query_id")
    )


def first_pieces(docs):
    return pack_documents(docs, get_tokenizer_path()).filter("start = 0")


ALL_ROW_COUNTS = {None: 1, 1: 1, 2: 1, 3: 1, 4: 2, 5: 1}
NON_NULL_ID_COUNTS = {1: 1, 2: 1, 3: 1, 4: 2, 5: 1}

# (operator, expected row count per doc_id, overwritten columns or None if input columns are not passed through)
OPERATORS = [
    (first_pieces, ALL_ROW_COUNTS, None),
    (toxicity, ALL_ROW_COUNTS, {"score"}),
    (near_duplicate_groups, NON_NULL_ID_COUNTS | {4: 1}, None),
    (remove_repeated_lines, NON_NULL_ID_COUNTS, {"removed"}),
    (remove_repeated_strings, NON_NULL_ID_COUNTS, {"removed"}),
    (search, {4: 2, 5: 1}, None),
    (sanitise, NON_NULL_ID_COUNTS, {"spans"}),
    (contamination, NON_NULL_ID_COUNTS, {"score", "start", "end"}),
    (lambda docs: assign_shards(docs, 4), ALL_ROW_COUNTS, {"shard"}),
    (remove_repeated_passages, NON_NULL_ID_COUNTS, {"removed"}),
]


def make_edge_case_documents(spark):
    generator = TextGenerator(14)
    duplicate_row = (4, generator.text())
    rows = [
        (None, generator.text()),
        (1, None),
        (2, ""),
        (3, " \n"),
        duplicate_row,
        duplicate_row,
        (5, generator.text(4000)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return docs.select(
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
        "*",
        F.lit(None).cast("string").alias("lang")
    )


@pytest.mark.parametrize(("operator", "rows_per_id", "replaced"), OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, operator, rows_per_id, replaced
):
    rows = operator(make_edge_case_documents(spark)).collect()
    assert Counter(row.doc_id for row in rows) == rows_per_id
    if replaced:
        assert all(
            {name for name in CONFLICTING_COLUMN_NAMES if row[name] != name} == replaced
            for row in rows
        )


@pytest.mark.parametrize("operator", [operator for operator, _, _ in OPERATORS])
def test_empty_input_returns_empty_result(spark, operator):
    assert (
        operator(make_edge_case_documents(spark).filter("doc_id > 9")).collect() == []
    )


@pytest.mark.parametrize(("operator", "rows_per_id"), [case[:2] for case in OPERATORS])
def test_preserves_rows_when_all_texts_are_null_or_blank(spark, operator, rows_per_id):
    rows = operator(make_edge_case_documents(spark).filter("doc_id <= 3")).collect()
    assert {row.doc_id for row in rows} == rows_per_id.keys() & {1, 2, 3}

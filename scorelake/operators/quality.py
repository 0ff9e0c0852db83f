"""Checks of the constraints that a relational database would enforce and Parquet does not."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.predicates import all_not_null
from scorelake.functions.text import normalize_email
from scorelake.operators.directory import LookupTable
from scorelake.operators.frames import union_by_name
from scorelake.operators.joins import lookup


def audit_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a single row with the null and duplicate counts for a key."""
    is_complete = all_not_null(*key_columns)
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            _count_rows_where(F.lit(True)).alias("total_rows"),
            _count_rows_where(~is_complete).alias("null_key_rows"),
            F.count_if(is_complete & (F.col("count") > 1)).alias("duplicate_keys"),
            (_count_rows_where(is_complete) - F.count_if(is_complete)).alias(
                "surplus_rows"
            ),
        )
    )


def audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return a single row with the null and orphan counts for the foreign key ``column``.

    Rows are aggregated before the join, so each distinct value is looked up only once.
    """
    is_orphan = all_not_null(column) & F.col("found").isNull()
    return (
        child_df.groupBy(column)
        .count()
        .join(parent_df.select(column, F.lit(True).alias("found")), column, "left")
        .agg(
            _count_rows_where(F.lit(True)).alias("total_rows"),
            _count_rows_where(F.col(column).isNull()).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def shared_emails(accounts: DataFrame, id_column: str) -> DataFrame:
    """Return email addresses used by multiple accounts, ignoring case and surrounding whitespace."""
    return (
        accounts.withColumn("email_key", normalize_email("email"))
        .filter("email_key != ''")
        .groupBy("email_key")
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("email").alias("spellings"),
            F.min(id_column).alias("first_id"),
        )
        .filter("accounts > 1")
    )


def find_invalid_values(
    df: DataFrame, column: str, allowed_values: Sequence[str], id_column: str
) -> DataFrame:
    """Return the non-null values of ``column`` that do not exactly match any of ``allowed_values``."""
    return (
        df.filter(~F.col(column).isin(*allowed_values))
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count("*").alias("row_count"), F.min(id_column).alias("first_id"))
    )


def inconsistent_answers(
    answers: DataFrame,
    students: DataFrame,
    tests: DataFrame,
    questions: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return answers inconsistent with their student, test, question or session, with the first failure ``reason``."""
    parent_tables = {
        "student": students.select("student_id"),
        "test": tests.select("test_id"),
        "question": questions.select(
            "question_id", F.col("test_id").alias("question_test_id")
        ),
    }
    session_structs = sessions.drop("status").select(
        "session_id", F.struct("*").alias("session")
    )
    enriched = lookup(answers, session_structs, "session_id", "left")
    for name, parent_df in parent_tables.items():
        enriched = LookupTable(parent_df).lookup(enriched, "left", found=f"has_{name}")

    def differs_from_session(column: str) -> Column:
        return F.col("session")[column] != F.col(column)

    in_session = F.col("answered_at").between(
        F.col("session.start_time"), F.col("session.expiry_time")
    )
    reason = (
        F.when(
            ~all_not_null(
                *(f"{name}_id" for name in parent_tables), "session_id", "answered_at"
            ),
            "missing_value",
        )
        .when(
            ~all_not_null(
                *(f"has_{name}" for name in parent_tables), "session.session_id"
            ),
            "unknown_reference",
        )
        .when(F.col("question_test_id") != F.col("test_id"), "wrong_test")
        .when(
            differs_from_session("student_id") | differs_from_session("test_id"),
            "wrong_session",
        )
        .when(~in_session, "outside_session")
    )
    return enriched.select(*answers.columns, reason.alias("reason")).filter(
        all_not_null("reason")
    )


def reconcile_answer_counts(
    answers: DataFrame,
    questions: DataFrame,
    sessions: DataFrame,
    interactions: DataFrame,
    summaries: DataFrame,
) -> DataFrame:
    """Reconcile both fact tables' answer counts with the source row count and drop reasons, per test.

    The fact totals are computed from the fact tables alone, so a load that lost or duplicated
    answers shows up as a count mismatch.
    """
    is_incomplete = (~all_not_null("student_id", "test_id", "answered_at")).alias(
        "incomplete"
    )
    question_lookup = LookupTable(questions.select("question_id"))
    keys = ["test_id", "session_id", "question_id", is_incomplete]
    # Pre-aggregating the answers only pays off when the question lookup requires a shuffle.
    counts = (
        answers.select(*keys, F.lit(1).alias("count"))
        if question_lookup.is_broadcast
        else answers.groupBy(*keys).count()
    )
    enriched = question_lookup.lookup(counts, "left", found="has_question")
    invalid_reason = F.when(F.col("incomplete"), "missing_values").when(
        F.col("has_question").isNull(), "no_question"
    )
    per_session = enriched.groupBy(
        "test_id", "session_id", invalid_reason.alias("unusable")
    )
    per_session = per_session.agg(F.sum("count").alias("count"))
    per_session = lookup(
        per_session,
        sessions.select("session_id", F.lit(True).alias("found")),
        "session_id",
        "left",
    )
    drop_reason = F.coalesce("unusable", F.when(F.col("found").isNull(), "no_session"))

    count_dfs = [
        per_session.select("test_id", drop_reason.alias("dropped_for"), "count"),
        interactions.select("test_id", "answer_count"),
        summaries.select("test_id", "questions_answered"),
    ]
    reasons = ("missing_values", "no_question", "no_session")
    return (
        union_by_name(count_dfs)
        .groupBy("test_id")
        .agg(
            _count_rows_where(F.lit(True)).alias("source_rows"),
            *(
                _count_rows_where(F.col("dropped_for") == reason).alias(reason)
                for reason in reasons
            ),
            F.zeroifnull(F.sum("answer_count")).alias("interaction_fact_answers"),
            F.zeroifnull(F.sum("questions_answered")).alias("summary_fact_answers"),
        )
    )


def build_uppercase_key_corrections(questions: DataFrame) -> DataFrame:
    """Build uppercase corrections for lowercase answer keys, which cannot match any available option."""
    uppercased = F.translate(
        "correct_option", string.ascii_lowercase, string.ascii_uppercase
    )
    return questions.filter(uppercased != F.col("correct_option")).select(
        "question_id", uppercased.alias("correct_option")
    )


def _count_rows_where(condition: Column) -> Column:
    """Sum the ``count`` column of the pre-aggregated rows that match ``condition``, or return 0 if none do."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

"""The question interaction fact table: one row per student, test and question."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.predicates import all_not_null, matches_answer_key
from scorelake.functions.times import truncate_to_hour, seconds_between
from scorelake.operators.directory import LookupTable
from scorelake.operators.frames import union_by_name
from scorelake.operators.joins import is_broadcast, lookup
from scorelake.operators.sequences import repartition_unless_skewed
from scorelake.operators.submissions import get_latest_submissions
from scorelake.schemas import ATTEMPT_KEY, INTERACTION_HOUR_SCHEMA, INTERACTION_KEY


def filter_attributable_answers(answers: DataFrame) -> DataFrame:
    """Keep answers with a non-null student, test, question and timestamp. Only these enter the fact tables."""
    return answers.filter(all_not_null(*INTERACTION_KEY, "answered_at"))


def grade_answers(
    df: DataFrame,
    questions: DataFrame,
    option_column: str = "submitted_option",
    how: str = "inner",
) -> DataFrame:
    """Add the question's ``correct_option`` and an ``is_correct`` flag for ``option_column``.

    Rows with unknown questions are dropped, or graded as incorrect with ``how="left"``.
    """
    return (
        _build_answer_key_lookup(questions)
        .lookup(df, how)
        .withColumn("is_correct", matches_answer_key(option_column))
    )


def apply_key_corrections(questions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Override ``correct_option`` for questions that have a correction, even if the corrected value is null."""
    overrides = corrections.select(
        "question_id", F.struct("correct_option").alias("correction")
    )
    answer_key = F.coalesce("correction", F.struct("correct_option"))["correct_option"]
    return (
        questions.join(overrides, "question_id", "left")
        .withColumn("correct_option", answer_key)
        .drop("correction")
    )


def aggregate_graded_answers(
    answers: DataFrame,
    questions: DataFrame,
    *group_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Return graded answer counts with first and last answer times, by ``group_by``, question and option.

    If grading requires a shuffle, answers are pre-aggregated so that a device resending one answer
    adds only one row per task. If the answer keys are broadcast, aggregation is skipped and each
    answer keeps its own row with an ``answer_count`` of 1.
    """
    group_columns = [*group_by, "question_id", "submitted_option"]
    answer_keys = _build_answer_key_lookup(questions)
    if answer_keys.is_broadcast:
        counts = answers.select(
            *group_columns, "answered_at", "answered_at", F.lit(1).cast("bigint")
        )
    else:
        counts = answers.groupBy(*group_columns).agg(
            F.min("answered_at"), F.max("answered_at"), F.count("*")
        )
    counts = counts.toDF(
        *counts.columns[: len(group_columns)],
        "first_answer_time",
        "last_answer_time",
        "answer_count",
    )
    return answer_keys.lookup(counts, how).withColumn(
        "is_correct", matches_answer_key("submitted_option")
    )


def correct_count() -> Column:
    """Return an aggregate that counts correct answers in the output of :func:`aggregate_graded_answers`."""
    return F.sum(F.col("answer_count") * F.col("is_correct").cast("int")).alias(
        "correct_count"
    )


def build_question_interactions(
    answers: DataFrame, questions: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Aggregate answers per student, test and question, and grade the final answer.

    The final answer is the latest by time and then id, even if it cleared the option. Answers are
    aggregated before grading, so a device resending one answer adds only one row per task.
    ``extra_keys`` makes the grain finer, for example by hour.
    """
    last_answer = F.max(F.struct("answered_at", "answer_id", "submitted_option"))
    interactions = (
        filter_attributable_answers(answers)
        .groupBy(*INTERACTION_KEY, *extra_keys)
        .agg(
            F.min("answered_at").alias("first_answer_time"),
            F.max("answered_at").alias("last_answer_time"),
            last_answer["answer_id"].alias("last_answer_id"),
            last_answer["submitted_option"].alias("final_answer_option"),
            F.count("*").alias("answer_count"),
        )
    )
    return _with_derived_columns(
        grade_answers(interactions, questions, "final_answer_option").drop(
            "correct_option"
        )
    )


def merge_interactions(parts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge partial aggregates built from disjoint sets of answers into one fact row per key."""
    last_answer_columns = (
        "last_answer_time",
        "last_answer_id",
        "final_answer_option",
        "is_correct",
    )
    last_answer = F.max(F.struct(*last_answer_columns))
    merged = parts.groupBy(*INTERACTION_KEY).agg(
        F.min("first_answer_time").alias("first_answer_time"),
        *(last_answer[column].alias(column) for column in last_answer_columns),
        F.sum("answer_count").alias("answer_count"),
        *extra_aggregates,
    )
    return _with_derived_columns(merged)


def build_hourly_interactions(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Build hourly parts: one partial aggregate per interaction and clock hour with answers."""
    return build_question_interactions(
        answers, questions, truncate_to_hour("answered_at").alias("hour")
    ).drop("hour")


def merge_hourly_parts(parts: DataFrame) -> DataFrame:
    """Merge hourly parts into fact rows. The few rows with multiple parts keep them in ``hours`` to explode later."""
    # Each key has few parts, so map-side aggregation would only widen the shuffled rows.
    return merge_interactions(
        parts.repartition(*INTERACTION_KEY), _collect_hourly_parts()
    )


def build_interactions_with_hours(
    answers: DataFrame, questions: DataFrame, *other_parts: DataFrame
) -> DataFrame:
    """Build hourly parts from ``answers`` and merge them with ``other_parts``, which cover different answers.

    Unless the attempt key is skewed, both steps share one shuffle. An attempt's rows then stay
    co-located and compress well in the next shuffle.
    """
    new_parts = build_hourly_interactions(
        repartition_unless_skewed(filter_attributable_answers(answers), ATTEMPT_KEY),
        questions,
    )
    return merge_interactions(
        union_by_name(
            [new_parts, *(parts.repartition(*ATTEMPT_KEY) for parts in other_parts)]
        ),
        _collect_hourly_parts(),
    )


def explode_hourly_parts(interactions: DataFrame) -> DataFrame:
    """Explode stored fact rows into hourly parts, so some hours can be replaced without rereading the rest."""
    parts = F.coalesce("hours", F.array(F.struct(*INTERACTION_HOUR_SCHEMA.names)))
    return interactions.select(
        *interactions.drop("hours", *INTERACTION_HOUR_SCHEMA.names).columns,
        F.inline(parts),
    )


def compact_interactions(appended: DataFrame) -> DataFrame:
    """Compact a fact table appended to by every hourly run, including reruns, into one row per key.

    Reruns write identical rows, which are deduplicated. ``windows_merged`` counts the windows merged
    into a row; it is null for rows that have never been compacted.
    """
    windows_merged = F.sum(F.coalesce("windows_merged", F.lit(1))).alias(
        "windows_merged"
    )
    # Windows don't overlap, so timestamps alone identify the one with the final answer.
    return merge_interactions(
        appended.distinct().withColumn("last_answer_id", F.lit(0)), windows_merged
    )


def time_spent() -> Column:
    """Return the exact number of seconds between the first and last answer."""
    return seconds_between("first_answer_time", "last_answer_time")


def enriched_answers(
    answers: DataFrame,
    questions: DataFrame,
    sessions: DataFrame,
    submissions: DataFrame,
) -> DataFrame:
    """Enrich each answer to a known question with its grade, session times and latest submission.

    If sessions are too large to broadcast, sessions and submissions are joined once per distinct
    attempt and session, so that answers are shuffled once instead of twice.
    """
    session_times = sessions.select(
        "session_id", F.col("start_time").alias("session_start"), "expiry_time"
    )

    def join_session_and_submission(df: DataFrame) -> DataFrame:
        with_session = lookup(df, session_times, "session_id", "left")
        return lookup(
            with_session, get_latest_submissions(submissions), ATTEMPT_KEY, "left"
        )

    if is_broadcast(session_times):
        return join_session_and_submission(grade_answers(answers, questions))
    key_aliases = {name: f"_sitting_{name}" for name in (*ATTEMPT_KEY, "session_id")}
    attempt_sessions = join_session_and_submission(
        answers.select(*key_aliases).distinct()
    ).withColumnsRenamed(key_aliases)
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return (
        grade_answers(answers, questions)
        .join(attempt_sessions, join_condition, "left")
        .drop(*key_aliases.values())
    )


def _collect_hourly_parts() -> Column:
    return F.when(
        F.count("*") > 1, F.collect_list(F.struct(*INTERACTION_HOUR_SCHEMA.names))
    ).alias("hours")


def _build_answer_key_lookup(questions: DataFrame) -> LookupTable:
    return LookupTable(questions.select("question_id", "correct_option"))


def _with_derived_columns(interactions: DataFrame) -> DataFrame:
    return interactions.withColumns(
        {
            "revisited": F.col("answer_count") > 1,
            "time_spent": time_spent().cast("double"),
        }
    )

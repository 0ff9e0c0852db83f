"""Facts at attempt grain: one row per student and test.

An attempt consists of the answers whose question and session both exist. Its ``score`` is the fraction
of those answers, repeats included, that were correct.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scorelake.functions.id_sets import count_ids, id_bit, id_block
from scorelake.functions.measures import percent
from scorelake.operators.interactions import (
    filter_attributable_answers,
    correct_count,
    aggregate_graded_answers,
    build_question_interactions,
    time_spent,
)
from scorelake.operators.joins import lookup
from scorelake.operators.submissions import get_latest_submissions
from scorelake.schemas import ATTEMPT_KEY


def compute_attempt_scores(
    answers: DataFrame, questions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute each attempt's timings and score, the subset of the summary fact that most reports need."""
    session_totals = _aggregate_attempt_sessions(answers, questions, sessions)
    return _with_summary_columns(
        session_totals.groupBy(*ATTEMPT_KEY).agg(*_session_total_aggregates())
    )


def attempt_progress(
    answers: DataFrame, questions: DataFrame, sessions: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Pre-aggregate answers to about one row per session, with a bitmap of the questions answered.

    Distinct counts are not additive across loads, but these rows can be unioned and
    re-aggregated. ``extra_keys`` makes the grain finer, for example by hour.
    """
    return _aggregate_attempt_sessions(
        answers,
        questions,
        sessions,
        id_block("question_id").alias("question_block"),
        *extra_keys,
    )


def summarise_progress(progress: DataFrame) -> DataFrame:
    """Roll up any set of progress rows into the answer-derived columns of the summary fact."""
    subtotals = _group_by_session_and_column("question_block", progress).agg(
        *_session_total_aggregates(), F.bit_or("question_bits").alias("bits")
    )
    is_session = F.col("session_id").isNotNull()
    summary = subtotals.groupBy(*ATTEMPT_KEY).agg(
        *_session_total_aggregates(counted=is_session),
        F.count_if(is_session).alias("total_sessions"),
        count_ids(F.when(~is_session, F.col("bits"))).alias("total_questions"),
    )
    repeat_count = F.col("answer_count") - F.col("total_questions")
    return _with_summary_columns(
        summary.withColumn("questions_revisited", repeat_count)
    )


def with_latest_submission(attempts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add ``test_submit_time`` and ``completion_status`` from the attempt's latest submission."""
    latest_submissions = get_latest_submissions(submissions).withColumnRenamed(
        "submit_time", "test_submit_time"
    )
    return attempts.join(latest_submissions, list(ATTEMPT_KEY), "left")


def summary_fact(progress: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build the test summary fact. It counts answers, so a revisited question has more weight in the score."""
    return with_latest_submission(summarise_progress(progress), submissions)


def accuracy_fact(
    answers: DataFrame,
    questions: DataFrame,
    sessions: DataFrame,
    submissions: DataFrame,
) -> DataFrame:
    """Build the accuracy fact. It counts questions, and only the final answer to each is graded."""
    session_interactions = build_question_interactions(
        answers, questions, F.col("session_id")
    )
    subtotals = _group_by_session_and_column(
        "question_id",
        lookup(session_interactions, _select_session_starts(sessions), "session_id"),
    ).agg(
        F.min("session_start").alias("session_start"),
        F.min("first_answer_time").alias("first_answer_time"),
        F.max(F.struct("last_answer_time", "last_answer_id", "is_correct")).alias(
            "last"
        ),
        F.sum("answer_count").alias("answer_count"),
    )
    is_question = F.col("question_id").isNotNull()
    attempts = subtotals.groupBy(*ATTEMPT_KEY).agg(
        F.count_if(is_question).alias("questions_attempted"),
        F.count_if(is_question & (F.col("answer_count") > 1)).alias(
            "questions_revisited"
        ),
        F.count_if(is_question & F.col("last.is_correct")).alias("correct_answers"),
        F.count("session_id").alias("total_sessions"),
        F.min("session_start").alias("test_start_time"),
        F.min("first_answer_time").alias("first_answer_time"),
        F.max("last.last_answer_time").alias("last_answer_time"),
    )
    seconds_spent = time_spent().cast("double")
    return lookup(
        with_latest_submission(attempts, submissions),
        questions_per_test(questions),
        "test_id",
        "left",
    ).withColumns(
        {
            "total_questions": F.zeroifnull("questions_created"),
            "accuracy_percent": percent(
                F.col("correct_answers"), F.col("questions_attempted")
            ),
            "time_spent": seconds_spent,
            "avg_time_per_question": seconds_spent / F.col("questions_attempted"),
        }
    )


def compute_attempt_points(interactions: DataFrame) -> DataFrame:
    """Compute each attempt's ``points``: the number of questions whose final answer was correct."""
    return interactions.groupBy(*ATTEMPT_KEY).agg(
        F.count_if("is_correct").alias("points")
    )


def questions_per_test(questions: DataFrame) -> DataFrame:
    return questions.groupBy("test_id").agg(F.count("*").alias("questions_created"))


def _select_session_starts(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", F.col("start_time").alias("session_start"))


def _aggregate_attempt_sessions(
    answers: DataFrame, questions: DataFrame, sessions: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Aggregate answers per attempt and session. Sessions are joined after aggregation rather than to each answer."""
    group_keys = [*ATTEMPT_KEY, "session_id", *extra_keys]
    answer_totals = aggregate_graded_answers(
        filter_attributable_answers(answers), questions, *group_keys
    )
    session_totals = answer_totals.groupBy(
        *answer_totals.columns[: len(group_keys)]
    ).agg(
        F.min("first_answer_time").alias("first_answer_time"),
        F.max("last_answer_time").alias("last_answer_time"),
        F.sum("answer_count").alias("answer_count"),
        correct_count(),
        F.bit_or(id_bit("question_id")).alias("question_bits"),
    )
    return lookup(session_totals, _select_session_starts(sessions), "session_id")


def _group_by_session_and_column(column: str, df: DataFrame) -> GroupedData:
    """Group each attempt's rows into two grouping sets: by session, where ``column`` is null, and by ``column``."""
    return df.groupingSets(
        [[*ATTEMPT_KEY, "session_id"], [*ATTEMPT_KEY, column]],
        *ATTEMPT_KEY,
        "session_id",
        column,
    )


def _session_total_aggregates(counted: Column | None = None) -> list[Column]:
    """Return the aggregates that roll up session totals. If ``counted`` is given, the sums include only matching rows."""
    counted = F.lit(True) if counted is None else counted
    return [
        F.min("session_start").alias("session_start"),
        F.min("first_answer_time").alias("first_answer_time"),
        F.max("last_answer_time").alias("last_answer_time"),
        *(
            F.sum(F.when(counted, F.col(name))).alias(name)
            for name in ("answer_count", "correct_count")
        ),
    ]


def _with_summary_columns(totals: DataFrame) -> DataFrame:
    seconds_spent = time_spent().cast("double")
    return (
        totals.withColumns(
            {
                "total_time_spent": seconds_spent,
                "avg_time_per_question": seconds_spent / F.col("answer_count"),
                "score": F.col("correct_count") / F.col("answer_count"),
            }
        )
        .withColumnsRenamed(
            {"session_start": "test_start_time", "answer_count": "questions_answered"}
        )
        .drop("correct_count", "last_answer_time")
    )

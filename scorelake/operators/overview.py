"""Metrics per test, per teacher and for the whole platform.

``attempts`` is the result of :func:`~scorelake.operators.attempts.compute_attempt_scores`, or the stored
summary fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.measures import percent
from scorelake.functions.predicates import all_not_null, is_completed
from scorelake.functions.times import mean_seconds, seconds_between
from scorelake.operators.frames import combine_single_row_frames, with_overall_scope
from scorelake.operators.joins import lookup
from scorelake.operators.sequences import with_row_number
from scorelake.operators.submissions import (
    get_completed_attempts,
    completion_by_test,
    submissions_by_hour,
)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def overall_totals(sessions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return one row with counts of tests started, completed and not completed.

    A submission with a null status counts as neither completed nor not completed.
    """
    total = F.count("*")
    completed = F.count_if(is_completed())
    return combine_single_row_frames(
        sessions.agg(F.count("*").alias("tests_started")),
        submissions.agg(
            total.alias("total_submissions"),
            completed.alias("tests_completed"),
            F.count_if(~is_completed()).alias("tests_not_completed"),
            percent(completed, total).alias("completion_rate"),
        ),
    )


def headline_figures(
    tests: DataFrame, sessions: DataFrame, submissions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return one row with the dashboard's test metrics. ``attempts`` must include their latest submission."""
    session_counts = (
        sessions.groupBy("test_id").count().join(tests, "test_id", "left_semi")
    )
    rate = F.col("completion_rate")
    seconds = seconds_between("test_start_time", "test_submit_time")
    return combine_single_row_frames(
        overall_totals(sessions, submissions),
        session_counts.agg(
            F.min_by("test_id", F.struct(-F.col("count"), "test_id")).alias(
                "most_attempted_test_id"
            )
        ),
        completion_by_test(submissions).agg(
            F.min_by("test_id", F.struct(-rate, "test_id")).alias("best_test_id"),
            F.min_by("test_id", F.struct(rate, "test_id")).alias("worst_test_id"),
        ),
        submissions_by_hour(submissions)
        .filter("is_peak")
        .select(F.col("hour_of_day").alias("peak_submission_hour")),
        attempts.agg(
            F.avg("score").alias("avg_score"),
            mean_seconds(F.sum(seconds), F.count(seconds)).alias(
                "avg_completion_seconds"
            ),
        ),
    )


def build_overview_with_completion_rates(
    tests: DataFrame, sessions: DataFrame, submissions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Build the overview of every known or submitted test with its completion rate, flagging the highest and lowest."""
    rates = completion_by_test(submissions).select("test_id", "completion_rate")
    all_tests = tests.join(rates.select("test_id"), "test_id", "full")
    bounds = rates.agg(
        F.struct(
            F.max("completion_rate").alias("highest"),
            F.min("completion_rate").alias("lowest"),
        )
    )
    overview = overview_by_test(all_tests, sessions, submissions, attempts).join(
        rates, "test_id", "left"
    )
    flags = {
        f"has_{bound}_rate": F.col("completion_rate") == F.col("bounds")[bound]
        for bound in ("highest", "lowest")
    }
    return (
        overview.withColumn("bounds", bounds.scalar())
        .withColumns(flags)
        .fillna(False)
        .drop("bounds")
    )


def overview_by_test(
    tests: DataFrame, sessions: DataFrame, submissions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return every test with its counts of students started and completed, attempts, and mean score and time."""
    started_counts = sessions.groupBy("test_id").agg(
        F.count_distinct("student_id").alias("students_started")
    )
    completed_attempts = get_completed_attempts(submissions)
    completed_counts = completed_attempts.groupBy("test_id").agg(
        F.count("student_id").alias("students_completed")
    )
    attempt_stats = attempts.groupBy("test_id").agg(
        F.count("*").alias("total_attempts"),
        F.avg("score").alias("avg_score"),
        F.avg("total_time_spent").alias("avg_time_spent"),
    )
    return (
        tests.select("test_id", "title")
        .join(started_counts, "test_id", "left")
        .join(completed_counts, "test_id", "left")
        .join(attempt_stats, "test_id", "left")
        .fillna(0, ["students_started", "students_completed", "total_attempts"])
    )


def rank_by_attempts(tests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rank all tests by descending session count, breaking ties by the lower test id."""
    session_counts = sessions.groupBy("test_id").agg(
        F.count("*").alias("attempts"), F.count_distinct("student_id").alias("students")
    )
    counts = (
        tests.select("test_id", "title")
        .join(session_counts, "test_id", "left")
        .fillna(0, ["attempts", "students"])
    )
    return with_row_number(counts, [F.desc("attempts"), "test_id"], "place")


def completion_times(attempts: DataFrame) -> DataFrame:
    """Compute mean seconds from first session to submission, per test and overall, for attempts with both times."""
    durations = attempts.select(
        "test_id",
        seconds_between("test_start_time", "test_submit_time").alias("seconds"),
    )
    return (
        with_overall_scope(
            durations.filter(all_not_null("seconds")), "test", even_if_empty=True
        )
        .groupBy("scope", "test_id")
        .agg(
            F.count("seconds").alias("attempts"),
            mean_seconds(F.sum("seconds"), F.count("seconds")).alias(
                "avg_completion_seconds"
            ),
        )
    )


def compute_time_percentiles(attempts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 time spent, per test and overall, using mergeable quantile sketches."""
    estimates = F.percentile_approx(
        "total_time_spent", list(_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_overall_scope(attempts, "test")
        .groupBy("scope", "test_id")
        .agg(
            F.count("*").alias("attempts"),
            *(estimates[i].alias(name) for i, name in enumerate(_PERCENTILES)),
        )
    )


def teacher_scorecard(
    attempts: DataFrame, tests: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Roll up metrics per teacher, per department and overall, computing each level directly from the attempts."""
    test_owners = lookup(
        tests.select("test_id", "teacher_id"),
        teachers.select("teacher_id", "department"),
        "teacher_id",
    )
    scope = F.when(F.grouping("teacher_id") == 0, "teacher").when(
        F.grouping("department") == 0, "department"
    )
    return (
        lookup(attempts, test_owners, "test_id")
        .rollup("department", "teacher_id")
        .agg(
            scope.otherwise("all").alias("scope"),
            F.count_distinct("test_id").alias("tests_taken"),
            F.count_distinct("student_id").alias("students"),
            F.count("*").alias("attempts"),
            F.avg("score").alias("avg_score"),
        )
        .select(
            "scope",
            "department",
            "teacher_id",
            "tests_taken",
            "students",
            "attempts",
            "avg_score",
        )
    )

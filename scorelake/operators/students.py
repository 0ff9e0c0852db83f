"""Student-level metrics: rankings, score progression and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.measures import percent, zero_if_negligible
from scorelake.functions.predicates import all_not_null, is_completed
from scorelake.functions.times import day_of, mean_seconds, seconds_between
from scorelake.operators.attempts import compute_attempt_points
from scorelake.operators.frames import union_by_name, with_overall_scope
from scorelake.operators.interactions import (
    correct_count,
    aggregate_graded_answers,
    time_spent,
)
from scorelake.operators.joins import lookup
from scorelake.operators.sequences import with_row_number, with_preceding_aggregates
from scorelake.schemas import ATTEMPT_KEY
from scorelake.session import checkpoint

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def student_overview(
    sessions: DataFrame, submissions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Compute the headline KPIs for each student with any activity, using the platform-level definitions."""
    activity_dfs = [
        sessions.select("student_id", "session_id"),
        submissions.select("student_id", "submission_id", "completion_status"),
        attempts.select(
            "student_id",
            "score",
            seconds_between("test_start_time", "test_submit_time").alias("seconds"),
        ),
    ]
    return (
        union_by_name(activity_dfs)
        .filter(all_not_null("student_id"))
        .groupBy("student_id")
        .agg(
            F.count("session_id").alias("tests_started"),
            F.count_if(is_completed()).alias("tests_completed"),
            F.count_if(~is_completed()).alias("tests_not_completed"),
            percent(F.count_if(is_completed()), F.count("submission_id")).alias(
                "completion_rate"
            ),
            F.avg("score").alias("avg_score"),
            mean_seconds(F.sum("seconds"), F.count("seconds")).alias(
                "avg_completion_seconds"
            ),
        )
    )


def work_per_test(interactions: DataFrame) -> DataFrame:
    """Aggregate time spent, questions answered and correct final answers per student and test."""
    return interactions.groupBy(*ATTEMPT_KEY).agg(
        F.sum(time_spent()).cast("double").alias("total_time_spent"),
        F.count("*").alias("questions_touched"),
        F.count_if("is_correct").alias("total_correct"),
    )


def compute_answer_times(interactions: DataFrame) -> DataFrame:
    """Compute each student's question count and mean seconds between the first and last answer to a question."""
    return interactions.groupBy("student_id").agg(
        F.count("*").alias("questions_touched"),
        mean_seconds(F.sum(time_spent()), F.count("*")).alias("avg_time_spent_seconds"),
    )


def rank_students_per_test(interactions: DataFrame) -> DataFrame:
    """Rank students by points within each test. Ties share a rank.

    Ranks are computed on a histogram of points, which stays small regardless of the number of students.
    """
    points = compute_attempt_points(interactions)
    test_window = Window.partitionBy("test_id")
    total_count = F.sum("count").over(test_window)
    cumulative_count = F.sum("count").over(test_window.orderBy("points"))
    ranks = (
        points.groupBy("test_id", "points")
        .count()
        .select(
            "test_id",
            "points",
            total_count.alias("takers"),
            (total_count - cumulative_count + 1).alias("place"),
            ((cumulative_count - F.col("count")) / total_count).alias("share_below"),
        )
    )
    return lookup(
        points.select("test_id", "student_id", "points"), ranks, ["test_id", "points"]
    )


def count_daily_answers(
    answers: DataFrame, questions: DataFrame, *group_cols: str
) -> DataFrame:
    """Count total and correct answers by day and ``group_cols``, including non-final answers."""
    dated_answers = answers.filter(all_not_null("answered_at"))
    counts = aggregate_graded_answers(
        dated_answers,
        questions,
        *group_cols,
        day_of("answered_at").alias("answer_date"),
    )
    return counts.groupBy(*group_cols, "answer_date").agg(
        F.sum("answer_count").alias("answer_count"), correct_count()
    )


def accuracy_over_time(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute the daily percentage of correct answers, overall and per student."""
    return (
        with_overall_scope(
            count_daily_answers(answers, questions, "student_id"), "student"
        )
        .filter("scope = 'all' OR student_id IS NOT NULL")
        .groupBy("scope", "student_id", "answer_date")
        .agg(
            F.sum("answer_count").alias("answer_count"),
            F.sum("correct_count").alias("correct_count"),
        )
        .withColumn(
            "accuracy_percent", percent(F.col("correct_count"), F.col("answer_count"))
        )
    )


def assign_score_quartiles(attempts: DataFrame) -> DataFrame:
    """Assign students to quartiles by mean score, like ``ntile(4)`` but without a single-partition window."""
    students = attempts.groupBy("student_id").agg(
        F.count("*").alias("tests_taken"), F.avg("score").alias("mean_score")
    )
    students = checkpoint(students)
    bucket_size, remainder = divmod(students.count(), 4)
    upper_bounds = [
        bucket * bucket_size + min(bucket, remainder) for bucket in (1, 2, 3)
    ]
    quartile = sum(
        ((F.col("position") > bound).cast("int") for bound in upper_bounds), F.lit(1)
    )
    # Round so that floating-point summation order cannot break ties between equal means.
    ranked = with_row_number(
        students, [F.round("mean_score", 9), "student_id"], "position"
    )
    return ranked.select(*students.columns, quartile.alias("quartile"))


def score_changes(attempts: DataFrame) -> DataFrame:
    """Number each student's submitted attempts chronologically and add the score change from the previous one."""
    order_cols = ["test_submit_time", "test_id"]
    submitted = attempts.filter(all_not_null("test_submit_time")).select(
        "student_id", *order_cols, "score"
    )
    attempt_history = with_preceding_aggregates(
        checkpoint(submitted),
        ["student_id"],
        order_cols,
        sums={"earlier": F.lit(1)},
        maxima={"previous": F.struct(*order_cols, "score")},
    )
    return attempt_history.select(
        *ATTEMPT_KEY,
        (F.col("earlier") + 1).alias("attempt_no"),
        "test_submit_time",
        "score",
        (F.col("score") - F.col("previous.score")).alias("score_change"),
    )


def score_trends(attempts: DataFrame) -> DataFrame:
    """Classify each student's trend by the least-squares slope of score on attempt number."""
    slope = F.col("slope")
    trend = (
        F.when(slope > 0, "improving")
        .when(slope < 0, "declining")
        .when(slope == 0, "flat")
    )
    return (
        score_changes(attempts)
        .groupBy("student_id")
        .agg(
            F.count("*").alias("tests_taken"),
            zero_if_negligible(F.regr_slope("score", "attempt_no")).alias("slope"),
        )
        .withColumn("trend", trend)
    )


def weekly_retention(answers: DataFrame) -> DataFrame:
    """Compute weekly retention for student cohorts, defined by the week of their first answer.

    In both windows, each partition holds at most one row per calendar week.
    """
    active_weeks = (
        answers.filter(all_not_null("student_id", "answered_at"))
        .select("student_id", F.trunc(day_of("answered_at"), "week").alias("week"))
        .distinct()
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("bigint")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("student_id"))
        )
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("active_students"))
        .withColumn(
            "cohort_size",
            F.min_by("active_students", "weeks_later").over(
                Window.partitionBy("cohort_week")
            ),
        )
        .withColumn("retention", F.col("active_students") / F.col("cohort_size"))
    )


def estimate_active_students(answers: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct student counts.

    A single pass builds one HyperLogLog sketch per day, and longer ranges merge those sketches. The
    unpartitioned window therefore holds only one small row per calendar day.
    """
    daily_sketches = (
        answers.filter(all_not_null("student_id", "answered_at"))
        .groupBy(day_of("answered_at").alias("answer_date"))
        .agg(
            F.count("*").alias("answer_count"),
            F.hll_sketch_agg("student_id", SKETCH_PRECISION).alias("sketch"),
        )
    )

    def estimate_distinct_students(start_offset: int) -> Column:
        date_window = Window.orderBy(F.unix_date("answer_date")).rangeBetween(
            start_offset, Window.currentRow
        )
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(date_window))

    return daily_sketches.select(
        "answer_date",
        "answer_count",
        F.hll_sketch_estimate("sketch").alias("students_day"),
        estimate_distinct_students(-6).alias("students_7_days"),
        estimate_distinct_students(Window.unboundedPreceding).alias("students_to_date"),
    )

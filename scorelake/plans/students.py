"""Student queries: rankings, progress, engagement and answer sheet similarity."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators import similarity, students
from scorelake.plans.inputs import (
    load_attempts,
    load_interactions,
    load_attempts_with_submission,
)
from scorelake.sources.tables import Sources


def student_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tests started and completed, completion rate, mean score and mean completion time per student."""
    sources = Sources.parquet(spark, data_dir)
    return students.student_overview(
        sources.sessions, sources.submissions, load_attempts_with_submission(sources)
    )


def accuracy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy, overall and per student."""
    sources = Sources.parquet(spark, data_dir)
    return students.accuracy_over_time(sources.answers, sources.questions)


def standings_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students within each test by their number of correct final answers."""
    return students.rank_students_per_test(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def student_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to quartiles by mean score, from lowest to highest."""
    return students.assign_score_quartiles(
        load_attempts(Sources.parquet(spark, data_dir))
    )


def student_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's score change between consecutive submitted tests."""
    return students.score_changes(
        load_attempts_with_submission(Sources.parquet(spark, data_dir))
    )


def student_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each student's score trend as improving, declining or flat."""
    return students.score_trends(
        load_attempts_with_submission(Sources.parquet(spark, data_dir))
    )


def weekly_student_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for student cohorts, defined by the week of their first answer."""
    return students.weekly_retention(Sources.parquet(spark, data_dir).answers)


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active students per day, per trailing week and to date."""
    return students.estimate_active_students(Sources.parquet(spark, data_dir).answers)


def similar_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students with nearly identical incorrect answers on the same test."""
    return similarity.similar_sheets(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def matching_sheet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of students linked by identical incorrect answers, across all tests."""
    return similarity.matching_groups(
        load_interactions(Sources.parquet(spark, data_dir))
    )

"""Platform KPI queries."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.jobs import facts
from scorelake.jobs.environment import Environment
from scorelake.jobs.kpis import KPIS, compute_kpis
from scorelake.operators import overview, sessions, students, submissions
from scorelake.operators.question_stats import (
    compute_question_metrics,
    get_top_questions,
)
from scorelake.plans.defaults import AS_OF
from scorelake.plans.inputs import load_interactions
from scorelake.sources.tables import Sources


def kpi_overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of tests started, completed and not completed, with the completion rate."""
    sources = Sources.parquet(spark, data_dir)
    return overview.overall_totals(sources.sessions, sources.submissions)


def kpi_expired_unsubmitted_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the sessions per test that expired without a submission status."""
    sources = Sources.parquet(spark, data_dir)
    return sessions.expired_without_status(sources.sessions, sources.submissions, as_of)


def kpi_funnel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed and incomplete submission counts and the completion rate per test."""
    return submissions.completion_by_test(Sources.parquet(spark, data_dir).submissions)


def kpi_student_test_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time spent, questions answered and correct final answers per student and test."""
    return students.work_per_test(load_interactions(Sources.parquet(spark, data_dir)))


def kpi_question_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean seconds between a student's first and last answer, per question."""
    metrics = compute_question_metrics(
        load_interactions(Sources.parquet(spark, data_dir))
    )
    return metrics.select(
        "question_id", F.col("avg_time_spent").alias("avg_time_spent_seconds")
    )


def kpi_student_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean seconds between the first and last answer to a question, per student."""
    return students.compute_answer_times(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def kpi_slowest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 questions by mean time spent."""
    return get_top_questions(
        load_interactions(Sources.parquet(spark, data_dir)), "avg_time_spent"
    )


def kpi_most_correct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 questions by percentage of correct final answers."""
    interactions = load_interactions(Sources.parquet(spark, data_dir))
    return get_top_questions(
        interactions, "accuracy_percent", "total_attempts", "correct_attempts"
    )


def kpi_most_incorrect_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 questions by percentage of incorrect final answers."""
    interactions = load_interactions(Sources.parquet(spark, data_dir))
    return get_top_questions(
        interactions, "incorrect_percent", "total_attempts", "incorrect_attempts"
    )


def kpi_most_revisited_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 questions by percentage of students who revisited them."""
    interactions = load_interactions(Sources.parquet(spark, data_dir))
    return get_top_questions(
        interactions, "revisit_rate_percent", "total_attempts", "revisits"
    )


def kpi_top_revisit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 questions by number of repeat answers."""
    return get_top_questions(
        load_interactions(Sources.parquet(spark, data_dir)),
        "revisit_count",
        "total_attempts",
    )


def serve_kpis_from_facts(
    spark: SparkSession, data_dir: str, names: Iterable[str] = KPIS
) -> DataFrame:
    """Build the interaction and submission funnel fact tables, then compute the named KPIs from those alone."""
    env = Environment.trial(spark, data_dir)
    facts.build_interactions(env.warehouse, env.sources())
    facts.rebuild_submission_funnel(env.warehouse, env.sources())
    return compute_kpis(env, names)

"""Session and submission queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators import sessions, submissions
from scorelake.plans.defaults import AS_OF
from scorelake.sources.tables import Sources


def session_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count active, expired and abandoned sessions, per test and overall."""
    sources = Sources.parquet(spark, data_dir)
    return sessions.session_counts(sources.sessions, sources.submissions, as_of)


def session_status_list(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List every session with its test title and the status derived from its expiry time."""
    sources = Sources.parquet(spark, data_dir)
    return sessions.session_statuses(sources.sessions, sources.tests, as_of)


def average_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time from session start to last answer, per test and overall."""
    sources = Sources.parquet(spark, data_dir)
    return sessions.session_durations(sources.sessions, sources.answers)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions, per test and overall."""
    return sessions.peak_concurrency(Sources.parquet(spark, data_dir).sessions)


def submissions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions by hour of day and flag the peak hour."""
    return submissions.submissions_by_hour(Sources.parquet(spark, data_dir).submissions)


def submission_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submission to its session and flag those made after session expiry or the test deadline."""
    sources = Sources.parquet(spark, data_dir)
    return submissions.submission_timeliness(
        sources.submissions, sources.sessions, sources.tests
    )

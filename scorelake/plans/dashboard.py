"""Dashboard queries: refresh, filters and per-test metrics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.jobs.dashboard import TABS, DashboardRefresh, refresh_tabs
from scorelake.jobs.environment import Environment
from scorelake.operators import (
    filters,
    funnels,
    overview,
    question_stats,
    sessions,
    submissions,
)
from scorelake.operators.frames import union_by_name
from scorelake.plans.defaults import AS_OF, TAB_VIEWS, VIEWS
from scorelake.plans.inputs import (
    load_attempts,
    load_interactions,
    load_attempts_with_submission,
)
from scorelake.sources.tables import Sources

# KPIs shown above the tabs. Every other KPI belongs to a single tab.
_HEADLINE_COLUMNS = (
    "tests_started",
    "tests_completed",
    "most_attempted_test_id",
    "peak_submission_hour",
    "active_sessions",
    "expired_sessions",
    "avg_score",
)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the data for all four tabs and return the headline KPI row."""
    env = Environment.trial(spark, data_dir)
    return refresh_tabs(env.warehouse, env.sources(), as_of).select(*_HEADLINE_COLUMNS)


def publish_tab_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the KPIs for all four tabs and return those not in the headline row."""
    env = Environment.trial(spark, data_dir)
    return (
        DashboardRefresh(env.warehouse, env.sources(), as_of)
        .store_key_figures()
        .drop(*_HEADLINE_COLUMNS)
    )


def serve_filtered_tabs(
    spark: SparkSession,
    data_dir: str,
    views: Mapping[str, filters.DashboardFilter] = TAB_VIEWS,
) -> DataFrame:
    """Materialize the accuracy chart and test overview data once, then serve each saved view from it."""
    env = Environment.trial(spark, data_dir)
    DashboardRefresh(env.warehouse, env.sources(), AS_OF).store_results()
    tabs = union_by_name(
        TABS[tab](env.warehouse, views).withColumn("tab", F.lit(tab))
        for tab in ("accuracy", "tests")
    )
    return tabs.select(
        "view_name",
        "tab",
        "answer_date",
        "test_id",
        "row_count",
        "score",
        "avg_time_spent",
    )


def filtered_dashboard_views(
    spark: SparkSession,
    data_dir: str,
    views: Mapping[str, filters.DashboardFilter] = VIEWS,
) -> DataFrame:
    """Return the daily attempt count, student count and mean score for each saved view."""
    return filters.compute_daily_metrics_by_view(
        _load_filterable_attempts(Sources.parquet(spark, data_dir)), views
    )


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of attempt count, student count and mean score by day, test title and completion status."""
    return filters.build_attempt_cube(
        _load_filterable_attempts(Sources.parquet(spark, data_dir))
    )


def question_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the question tab's totals and KPIs by test title and difficulty."""
    sources = Sources.parquet(spark, data_dir)
    metrics = question_stats.compute_question_metrics(load_interactions(sources))
    return filters.build_question_cube(
        filters.build_filterable_questions(metrics, sources.questions, sources.tests)
    )


def session_filter_cube(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a cube of the session tab's counts and mean duration by day, test title and status."""
    sources = Sources.parquet(spark, data_dir)
    tables = (sources.sessions, sources.tests, sources.submissions, sources.answers)
    return filters.build_session_cube(
        sessions.build_filterable_sessions(*tables, as_of)
    )


def overview_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each test: students who started it, completions, attempts, mean score and mean time."""
    sources = Sources.parquet(spark, data_dir)
    return overview.overview_by_test(
        sources.tests, sources.sessions, sources.submissions, load_attempts(sources)
    )


def rank_tests_by_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tests by attempt count."""
    sources = Sources.parquet(spark, data_dir)
    return overview.rank_by_attempts(sources.tests, sources.sessions)


def completion_rate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tests with the highest and lowest completion rates."""
    sources = Sources.parquet(spark, data_dir)
    return submissions.completion_extremes(
        submissions.completion_by_test(sources.submissions), sources.tests
    )


def average_completion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time from a student's first session to submission, per test and overall."""
    return overview.completion_times(
        load_attempts_with_submission(Sources.parquet(spark, data_dir))
    )


def approx_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of time spent, per test and overall."""
    return overview.compute_time_percentiles(
        load_attempts(Sources.parquet(spark, data_dir))
    )


def teacher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results to the teacher, department and platform levels."""
    sources = Sources.parquet(spark, data_dir)
    return overview.teacher_scorecard(
        load_attempts(sources), sources.tests, sources.teachers
    )


def attempt_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each test's started attempts by outcome."""
    sources = Sources.parquet(spark, data_dir)
    return funnels.attempt_outcomes(
        sources.sessions, sources.submissions, sources.answers, as_of
    )


def daily_funnel_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel progress of each test."""
    sources = Sources.parquet(spark, data_dir)
    return funnels.daily_funnel_progress(sources.sessions, sources.submissions)


def _load_filterable_attempts(sources: Sources) -> DataFrame:
    return filters.build_filterable_attempts(
        load_attempts(sources), sources.submissions, sources.tests
    )

"""Scheduled refresh of the dashboard tables, and filtered queries for each tab."""

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.functions.times import timestamp_literal, floor_to_hour
from scorelake.models.topics import UNTAGGED, tag_questions
from scorelake.operators import filters, sessions
from scorelake.operators.attempts import compute_attempt_scores, with_latest_submission
from scorelake.operators.filters import DashboardFilter, explode_by_view
from scorelake.operators.frames import combine_single_row_frames
from scorelake.operators.interactions import (
    filter_attributable_answers,
    build_question_interactions,
)
from scorelake.operators.overview import (
    headline_figures,
    build_overview_with_completion_rates,
)
from scorelake.operators.question_stats import (
    headline_aggregates,
    compute_question_metrics,
)
from scorelake.operators.run_history import coverage_gaps
from scorelake.operators.sequences import repartition_unless_skewed
from scorelake.session import checkpoint, write_scratch_table
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse

Views = Mapping[str, DashboardFilter]


class IncompleteFactsError(RuntimeError):
    """Raised when an hour that has answers has not been loaded into the fact tables."""


class DashboardRefresh:
    """A single refresh of the dashboard tables. Each step overwrites the previous refresh's output.

    Metrics are computed from the raw answers by default. With ``from_facts`` they are read from the fact
    tables instead, which is cheaper but raises :class:`IncompleteFactsError` unless successful loads cover
    every answer up to the last full hour before ``as_of``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        as_of: datetime,
        *,
        from_facts: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._sources = sources
        self._as_of = as_of
        self._from_facts = from_facts
        if from_facts:
            self._require_coverage()
            self._stored_interactions = warehouse[schemas.INTERACTION_FACT].read()
            self._attempts = warehouse[schemas.SUMMARY_FACT].stored()
        else:
            attempts = compute_attempt_scores(
                sources.answers, sources.questions, sources.sessions
            )
            self._attempts = checkpoint(
                with_latest_submission(attempts, sources.submissions)
            )

    def store_all(self) -> DataFrame:
        """Write the tables for all four tabs and return the headline metrics row."""
        self.store_results()
        self.store_lists()
        return self.store_key_figures()

    def store_key_figures(self) -> DataFrame:
        """Write the per-test metrics and the single row of headline metrics, and return that row."""
        sources = self._sources
        headlines_table = self._warehouse[schemas.DASHBOARD_HEADLINES]
        input_dfs = (
            sources.tests,
            sources.sessions,
            sources.submissions,
            self._attempts,
        )
        status_counts = sessions.session_counts(
            sources.sessions, sources.submissions, self._as_of
        )
        durations = sessions.session_durations(sources.sessions, sources.answers)
        session_metrics = (
            df.filter("scope = 'all'") for df in (status_counts, durations)
        )
        self._warehouse[schemas.DASHBOARD_TESTS].replace(
            build_overview_with_completion_rates(*input_dfs)
        )
        question_metrics = self._question_figures.agg(*headline_aggregates())
        headlines_table.replace(
            combine_single_row_frames(
                headline_figures(*input_dfs), question_metrics, *session_metrics
            )
        )
        return headlines_table.read()

    def store_results(self) -> None:
        """Write answers and attempts at the grain that :func:`accuracy_tab` and :func:`results_tab` filter on."""
        sources = self._sources
        answers = filters.build_filterable_answers(
            sources.answers, sources.questions, sources.tests
        )
        attempts = filters.build_filterable_attempts(
            self._attempts, sources.submissions, sources.tests
        )
        self._warehouse[schemas.DASHBOARD_ACCURACY].replace(answers)
        self._warehouse[schemas.DASHBOARD_ATTEMPTS].replace(attempts)

    def store_lists(self) -> None:
        """Write the question and session tables. Topic tags are built on the first refresh and then reused."""
        sources = self._sources
        tags_table = self._warehouse[schemas.QUESTION_TAGS]
        if not tags_table.exists():
            rebuild_topic_tags(self._warehouse, sources)
        questions = filters.build_filterable_questions(
            self._question_figures, sources.questions, sources.tests
        )
        tagged_questions = questions.join(
            tags_table.read(), "question_id", "left"
        ).fillna(UNTAGGED, "topic")
        statuses = sessions.session_statuses(
            sources.sessions, sources.tests, self._as_of
        )
        self._warehouse[schemas.DASHBOARD_QUESTIONS].replace(tagged_questions)
        self._warehouse[schemas.DASHBOARD_SESSIONS].replace(statuses)

    @cached_property
    def _question_figures(self) -> DataFrame:
        """Per-question metrics, materialized once for both the headline metrics and the question table.

        Answers are repartitioned before aggregation because they are narrower to shuffle than their partial aggregates.
        """
        if self._from_facts:
            interactions = self._stored_interactions
        else:
            answers = repartition_unless_skewed(
                filter_attributable_answers(self._sources.answers), schemas.ATTEMPT_KEY
            )
            interactions = build_question_interactions(answers, self._sources.questions)
        return write_scratch_table(compute_question_metrics(interactions))

    def _require_coverage(self) -> None:
        expected_answers = self._sources.answers.filter(
            F.col("answered_at") < timestamp_literal(floor_to_hour(self._as_of))
        )
        job_names = [schemas.INTERACTION_FACT.name, schemas.SUMMARY_FACT.name]
        gaps = coverage_gaps(
            self._warehouse[schemas.ETL_RUNS].read(), expected_answers, job_names
        ).filter("covering_runs = 0")
        if first_gap := gaps.orderBy("hour_start", "job_name").first():
            raise IncompleteFactsError(
                f"{first_gap.job_name} was never loaded for the hour from {first_gap.hour_start}"
            )


def refresh_tabs(
    warehouse: Warehouse, sources: Sources, as_of: datetime, *, from_facts: bool = False
) -> DataFrame:
    """Overwrite the tables for all four tabs and return the headline metrics row. See :class:`DashboardRefresh`."""
    return DashboardRefresh(
        warehouse, sources, as_of, from_facts=from_facts
    ).store_all()


def rebuild_topic_tags(warehouse: Warehouse, sources: Sources) -> None:
    """Recompute the topics and tag all questions, including those added since the last rebuild."""
    warehouse[schemas.QUESTION_TAGS].replace(tag_questions(sources.questions))


def accuracy_tab(warehouse: Warehouse, views: Views) -> DataFrame:
    """Return the answer count and accuracy per view and day. Filters: date range, student and title."""
    answer_count = F.sum("answer_count")
    by_day = explode_by_view(
        warehouse[schemas.DASHBOARD_ACCURACY].read(), views
    ).groupBy("view_name", "answer_date")
    return by_day.agg(
        answer_count.alias("row_count"),
        (F.sum("correct_count") / answer_count).alias("score"),
    )


def results_tab(warehouse: Warehouse, views: Views) -> DataFrame:
    """Return the attempt count, mean score and mean time spent per view and test.

    Filters: date range, student, title and completion.
    """
    by_test = explode_by_view(
        warehouse[schemas.DASHBOARD_ATTEMPTS].read(), views
    ).groupBy("view_name", "test_id")
    averages = F.avg("score").alias("score"), F.avg("total_time_spent").alias(
        "avg_time_spent"
    )
    return by_test.agg(F.count("*").alias("row_count"), *averages)


def questions_tab(warehouse: Warehouse, views: Views) -> DataFrame:
    """Return the answered questions for each view. Filters: title, question, difficulty and topic."""
    return explode_by_view(warehouse[schemas.DASHBOARD_QUESTIONS].read(), views)


def sessions_tab(warehouse: Warehouse, views: Views) -> DataFrame:
    """Return the sessions for each view. Filters: date range, title and session status."""
    return explode_by_view(warehouse[schemas.DASHBOARD_SESSIONS].read(), views)


TABS = {
    "accuracy": accuracy_tab,
    "tests": results_tab,
    "questions": questions_tab,
    "sessions": sessions_tab,
}

"""Dashboard filters and metrics pre-aggregated for their combinations."""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.times import day_of, mean_seconds
from scorelake.operators.joins import lookup
from scorelake.operators.question_stats import headline_aggregates
from scorelake.operators.students import count_daily_answers
from scorelake.operators.submissions import get_completed_attempts
from scorelake.schemas import ATTEMPT_KEY, COMPLETED

# The date range applies to the first of these columns present in the DataFrame.
_DATE_COLUMNS = (
    "attempt_date",
    "answer_date",
    "session_date",
    "first_answer_time",
    "answered_at",
    "start_time",
    "submit_time",
)


@dataclass(frozen=True)
class DashboardFilter:
    """A set of dashboard filter values that can be applied to the data of any tab.

    A filter is ignored if it is unset or its column is missing. Both date bounds are inclusive.
    """

    first_day: date | None = None
    last_day: date | None = None
    student_id: int | None = None
    title: str | None = None
    completion: str | None = None
    question_id: int | None = None
    session_status: str | None = None
    difficulty: str | None = None
    topic: str | None = None

    def condition(self, columns: Collection[str]) -> Column:
        """Build the filter predicate for a DataFrame with the given columns."""
        filter_values = {
            "student_id": self.student_id,
            "title": self.title,
            "completion": self.completion,
            "question_id": self.question_id,
            "status": self.session_status,
            "difficulty": self.difficulty,
            "topic": self.topic,
        }
        predicates = [
            F.col(name) == value
            for name, value in filter_values.items()
            if value is not None and name in columns
        ]
        date_column = next((name for name in _DATE_COLUMNS if name in columns), None)
        if date_column and self.first_day:
            predicates.append(day_of(date_column) >= self.first_day)
        if date_column and self.last_day:
            predicates.append(day_of(date_column) <= self.last_day)
        return reduce(operator.and_, predicates, F.lit(True))

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition(df.columns))


def build_filterable_attempts(
    attempts: DataFrame, submissions: DataFrame, tests: DataFrame
) -> DataFrame:
    """Return attempts with their filter columns: date of first answer, title and completion status."""
    enriched = attempts.join(
        get_completed_attempts(submissions), list(ATTEMPT_KEY), "left"
    ).select(
        *ATTEMPT_KEY,
        "score",
        "total_time_spent",
        day_of("first_answer_time").alias("attempt_date"),
        F.when(F.col("completed"), COMPLETED)
        .otherwise("incomplete")
        .alias("completion"),
    )
    return lookup(enriched, tests.select("test_id", "title"), "test_id", "left")


def build_filterable_answers(
    answers: DataFrame, questions: DataFrame, tests: DataFrame
) -> DataFrame:
    """Count total and correct answers per date, student and test, and add the title for filtering."""
    return lookup(
        count_daily_answers(answers, questions, *ATTEMPT_KEY),
        tests.select("test_id", "title"),
        "test_id",
        "left",
    )


def build_filterable_questions(
    question_stats: DataFrame, questions: DataFrame, tests: DataFrame
) -> DataFrame:
    """Add the test id and title to question statistics so that the title filter applies."""
    with_test_id = question_stats.join(
        questions.select("question_id", "test_id"), "question_id"
    )
    return lookup(with_test_id, tests.select("test_id", "title"), "test_id", "left")


def explode_by_view(df: DataFrame, views: Mapping[str, DashboardFilter]) -> DataFrame:
    """Emit each row once per view whose filter it matches, tagged with ``view_name``, in a single pass."""
    matching_views = F.array(
        *(F.when(view.condition(df.columns), name) for name, view in views.items())
    )
    return df.select(F.explode(matching_views).alias("view_name"), "*").filter(
        "view_name IS NOT NULL"
    )


def compute_daily_metrics_by_view(
    attempts: DataFrame, views: Mapping[str, DashboardFilter]
) -> DataFrame:
    """Compute daily metrics of filterable attempts for each named view."""
    return (
        explode_by_view(attempts, views)
        .groupBy("view_name", "attempt_date")
        .agg(*_attempt_aggregates())
    )


def build_attempt_cube(attempts: DataFrame) -> DataFrame:
    """Aggregate filterable attempts over every combination of date, title and completion status."""
    return _build_cube(
        attempts, ["attempt_date", "title", "completion"], _attempt_aggregates()
    )


def build_question_cube(questions: DataFrame) -> DataFrame:
    """Aggregate filterable questions over every combination of title and difficulty."""
    aggregates = [
        F.count("*").alias("questions"),
        F.sum("total_attempts").alias("total_attempts"),
        F.sum("revisit_count").alias("revisit_count"),
        *headline_aggregates(),
    ]
    return _build_cube(questions, ["title", "difficulty"], aggregates)


def build_session_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate filterable sessions over every combination of date, title and status."""
    aggregates = [
        F.count("*").alias("sessions"),
        F.count_if(~F.col("expired")).alias("active_sessions"),
        F.count_if("expired").alias("expired_sessions"),
        F.count_if("abandoned").alias("abandoned_sessions"),
        mean_seconds(F.sum("seconds"), F.count("seconds")).alias(
            "avg_duration_seconds"
        ),
    ]
    return _build_cube(sessions, ["session_date", "title", "status"], aggregates)


def _build_cube(
    df: DataFrame, dimensions: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate over every combination of the dimensions, including subtotals and the grand total.

    ``rolled_up`` is the grouping id: one bit is set per rolled-up dimension, with the last dimension
    in the lowest bit. It distinguishes a rolled-up dimension from a null value.
    """
    cube = df.cube(*dimensions).agg(
        *aggregates, F.grouping_id().cast("int").alias("rolled_up")
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def _attempt_aggregates() -> list[Column]:
    return [
        F.count("*").alias("attempts"),
        F.count_distinct("student_id").alias("students"),
        F.avg("score").alias("avg_score"),
    ]

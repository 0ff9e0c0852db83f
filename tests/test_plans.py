"""Check that the physical plans of the main reports and loads run in the JVM and avoid unnecessary reads."""

import re

import pytest

from scorelake import schemas
from scorelake.jobs import facts
from scorelake.operators.attempts import accuracy_fact, compute_attempt_scores
from scorelake.operators.students import accuracy_over_time
from scorelake.plans import dashboard, kpis, questions, sessions, students
from scorelake.sources.tables import Sources
from scorelake.streaming.facts import keep_interaction_fact
from tests.support import (
    make_timestamp,
    capture_spark_events,
    get_final_plan,
    count_shuffle_write_rows,
    settings,
)


@pytest.mark.parametrize(
    "query",
    [
        kpis.kpi_overall_totals,
        kpis.kpi_expired_unsubmitted_sessions,
        kpis.kpi_student_test_stats,
        dashboard.overview_by_test,
        dashboard.completion_rate_extremes,
        dashboard.teacher_scorecard,
        questions.question_discrimination,
        sessions.submission_timeliness,
        students.standings_by_test,
    ],
)
def test_reports_avoid_broadcasts_cross_joins_and_python_udfs(spark, odd_dir, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(query(spark, odd_dir))
    assert not re.findall("Broadcast|Cartesian|Python|Pandas", plan)


def test_top_n_query_prunes_columns_and_avoids_full_sort(spark, odd_dir):
    plan = get_final_plan(kpis.kpi_slowest_questions(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(student_id)" in plan
    assert not re.findall("Sort|session_id|submitted_option|question_text", plan)


@pytest.mark.parametrize(
    "build",
    [
        lambda sources: compute_attempt_scores(
            sources.answers, sources.questions, sources.sessions
        ),
        lambda sources: accuracy_fact(
            sources.answers, sources.questions, sources.sessions, sources.submissions
        ),
        lambda sources: accuracy_over_time(sources.answers, sources.questions),
    ],
)
def test_answers_are_aggregated_before_first_shuffle(spark, odd_dir, build):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(build(Sources.parquet(spark, odd_dir)))
    plan_above_scan = re.split(r"FileScan parquet \[[^]]*submitted_option", plan)[0]
    assert "Aggregate" in plan_above_scan.rpartition("Exchange")[2]


def create_historical_answers(spark, num_rows):
    """Create answers dated in earlier weeks, with test IDs between 1 and 1000."""
    timestamp_expr = "TIMESTAMP_NTZ '2024-04-10 10:00:00' + make_dt_interval(id % 2)"
    df = spark.range(num_rows).selectExpr(
        "id + 10", "id", "id % 900 + 50", "1L", "1L", "'A'", timestamp_expr
    )
    return df.toDF(*schemas.ANSWERS.columns)


@pytest.mark.parametrize("stuck", [0, 30_000])
def test_interaction_fact_build_shuffles_once_to_group_and_once_to_write(
    spark, platform, tmp_path, stuck
):
    answers_df = create_historical_answers(spark, 5000).union(
        create_historical_answers(spark, 1).crossJoin(spark.range(stuck)).drop("id")
    )
    sources = platform.env.sources().replacing(answers=answers_df)
    warehouse = platform.env.warehouse
    events = capture_spark_events(
        spark, lambda: facts.build_interactions(warehouse, sources), tmp_path / "log"
    )
    # Repeated answers from a stuck device form a hot key and are pre-aggregated, which adds a third shuffle.
    assert count_shuffle_write_rows(events) < (3.5 if stuck else 2.5) * 5000
    assert (
        warehouse[schemas.INTERACTION_FACT]
        .read()
        .groupBy()
        .sum("answer_count")
        .first()[0]
        == 5000 + stuck
    )

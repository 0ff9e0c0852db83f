"""Tests for dashboard refresh and filters."""

from datetime import date

import pytest

from scorelake import schemas
from scorelake.jobs.dashboard import TABS, refresh_tabs
from scorelake.operators.filters import DashboardFilter
from scorelake.plans import dashboard, questions, sessions
from tests.support import (
    make_answer,
    make_timestamp,
    create_dataframe,
    collect_sorted_rows,
)


def test_each_filter_removes_rows_from_materialized_tab(spark, platform, warehouse):
    platform.add(
        tests=[(2, 1, "Verbs", None, None)],
        questions=[(3, 2, 1, None, None, "B")],
        sessions=[
            (
                4,
                2,
                2,
                make_timestamp("09:00", day=7),
                make_timestamp("10:00", day=7),
                None,
            )
        ],
        answers=[
            make_answer(1, "10:00"),
            make_answer(2, "09:30", student=2, test=2, question=3, session=4, day=7),
        ],
        submissions=[(1, 1, 1, None, "completed")],
    )
    warehouse[schemas.QUESTION_TAGS].replace(
        create_dataframe(spark, schemas.QUESTION_TAGS, [(3, "grammar")])
    )
    refresh_tabs(warehouse, platform.env.sources(), make_timestamp("09:45", day=7))

    common_filters = {"first_day": date(2024, 5, 7), "title": "Verbs"}
    filters_by_tab = {
        "accuracy": common_filters | {"student_id": 2},
        "tests": common_filters | {"student_id": 2, "completion": "incomplete"},
        "questions": {
            "title": "Verbs",
            "question_id": 3,
            "difficulty": "hard",
            "topic": "grammar",
        },
        "sessions": common_filters | {"session_status": "active"},
    }
    for tab, filter_values in filters_by_tab.items():
        views = {
            name: DashboardFilter(**{name: value})
            for name, value in filter_values.items()
        }
        counts = dict(
            TABS[tab](warehouse, views | {"all": DashboardFilter()})
            .groupBy("view_name")
            .count()
            .collect()
        )
        assert counts.pop("all") > 1
        assert counts == dict.fromkeys(views, 1)


def test_cube_grand_totals_match_tab_metrics(spark, odd_dir):
    def collect_single_row(df):
        (row,) = df.collect()
        return row.asDict()

    tab_metrics = collect_single_row(questions.question_headlines(spark, odd_dir))
    for query in (sessions.session_counts, sessions.average_session_duration):
        tab_metrics |= collect_single_row(
            query(spark, odd_dir)
            .filter("scope = 'all'")
            .drop("scope", "test_id", "timed_sessions")
        )
    cube_totals = collect_single_row(
        dashboard.question_filter_cube(spark, odd_dir).filter("rolled_up = 3")
    )
    cube_totals |= collect_single_row(
        dashboard.session_filter_cube(spark, odd_dir).filter("rolled_up = 7")
    )
    assert cube_totals["sessions"] == tab_metrics.pop("total_sessions")
    assert {name: cube_totals[name] for name in tab_metrics} == pytest.approx(
        tab_metrics, rel=1e-12
    )


@pytest.mark.parametrize(
    ("setting", "passing"),
    [
        ({}, [0, 1, 2]),
        ({"first_day": date(2024, 5, 7)}, [1]),
        ({"first_day": date(2024, 5, 6), "last_day": date(2024, 5, 6)}, [0]),
        ({"student_id": 0}, [0]),
        ({"title": "Fractions"}, [0, 1]),
        ({"title": "Fractions", "completion": "incomplete"}, [1]),
        ({"question_id": 8}, [1, 2]),
        ({"session_status": "expired"}, [2]),
        ({"difficulty": "hard", "topic": "no such column"}, [0, 1, 2]),
    ],
)
def test_filters_combine_and_are_ignored_when_column_is_missing(
    spark, setting, passing
):
    df = spark.createDataFrame(
        [
            (0, make_timestamp("23:59", day=6), "Fractions", "completed", 7, "active"),
            (1, make_timestamp("00:00", day=7), "Fractions", "incomplete", 8, "active"),
            (2, None, None, "incomplete", 8, "expired"),
        ],
        "student_id int, start_time timestamp_ntz, title string, completion string, question_id int, status string",
    )
    assert collect_sorted_rows(DashboardFilter(**setting).apply(df), "student_id") == [
        (student_id,) for student_id in passing
    ]

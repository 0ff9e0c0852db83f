"""Tests for fact table business rules, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.functions.times import truncate_to_hour
from scorelake.jobs.facts import compact_appended_interactions
from scorelake.operators.attempts import accuracy_fact, attempt_progress, summary_fact
from scorelake.operators.interactions import (
    merge_interactions,
    build_question_interactions,
)
from scorelake.operators.quality import reconcile_answer_counts
from scorelake.operators.submissions import submission_funnel
from scorelake.sources.tables import Sources
from tests.support import make_answer, make_timestamp, collect_sorted_rows


def build_interactions(sources):
    return build_question_interactions(sources.answers, sources.questions)


def build_summaries(sources):
    return summary_fact(
        attempt_progress(sources.answers, sources.questions, sources.sessions),
        sources.submissions,
    )


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        pytest.param(
            [make_answer(1, "10:00")], ("A", True, False, 0.0), id="single answer"
        ),
        pytest.param(
            [make_answer(2, "10:00", "B"), make_answer(1, "10:00")],
            ("B", False, True, 0.0),
            id="tie in time",
        ),
        pytest.param(
            [make_answer(1, "10:01"), make_answer(2, "10:00", "B")],
            ("A", True, True, 60.0),
            id="late arrival",
        ),
        pytest.param(
            [make_answer(1, "10:00"), make_answer(2, "10:00:02.75", None)],
            (None, False, True, 2.75),
            id="cleared",
        ),
        pytest.param(
            [make_answer(1, "10:00", "a")], ("a", False, False, 0.0), id="other case"
        ),
    ],
)
def test_final_answer_is_latest_by_timestamp_then_id(platform, answers, expected):
    platform.add(answers=answers)
    fact_df = build_interactions(platform.env.sources())
    assert collect_sorted_rows(
        fact_df, "final_answer_option", "is_correct", "revisited", "time_spent"
    ) == [expected]


def test_unknown_question_is_excluded_from_both_facts_and_unknown_session_from_summary(
    platform,
):
    platform.add(
        answers=[
            make_answer(1, "10:00"),
            make_answer(2, "10:01", question=99),
            make_answer(3, "10:02", session=99),
        ]
    )
    sources = platform.env.sources()
    assert collect_sorted_rows(
        build_interactions(sources), "question_id", "answer_count"
    ) == [(1, 2)]
    assert collect_sorted_rows(build_summaries(sources), "questions_answered") == [(1,)]


def test_summary_fact_counts_answers_and_accuracy_fact_counts_questions(platform):
    platform.add(
        answers=[
            make_answer(1, "10:00", "C"),
            make_answer(2, "10:10", "D"),
            make_answer(3, "10:20", "C", question=2),
            make_answer(4, "12:00", "A", session=2),
        ],
        submissions=[
            (1, 1, 1, make_timestamp("12:05"), "completed"),
            (2, 1, 1, make_timestamp("11:30"), "timeout"),
            (3, 1, 1, None, None),
        ],
    )
    sources = platform.env.sources()
    accuracy_df = accuracy_fact(
        sources.answers, sources.questions, sources.sessions, sources.submissions
    )

    assert collect_sorted_rows(
        build_summaries(sources), *schemas.SUMMARY_FACT.columns
    ) == [
        (
            1,
            1,
            make_timestamp("09:30"),
            make_timestamp("12:05"),
            "completed",
            2,
            2,
            4,
            2,
            1800.0,
            7200.0,
            0.25,
        )
    ]
    assert collect_sorted_rows(accuracy_df, *schemas.ACCURACY_FACT.columns) == [
        (
            1,
            1,
            2,
            2,
            1,
            1,
            3600.0,
            50.0,
            2,
            make_timestamp("09:30"),
            make_timestamp("12:05"),
            "completed",
            7200.0,
        )
    ]


def test_submission_funnel_counts_missing_status_as_incomplete(platform):
    platform.add(
        submissions=[
            (1, 1, 1, make_timestamp("09:40"), "completed"),
            (2, 2, 1, make_timestamp("09:40"), None),
            (3, 9, 1, make_timestamp("10:00"), ""),
        ]
    )
    sources = platform.env.sources()
    assert collect_sorted_rows(
        submission_funnel(sources.submissions, sources.sessions)
    ) == [(1, 3, 1, 2, 33.33, 150.0)]


def test_reconciliation_detects_missing_and_duplicated_answers(platform):
    platform.add(answers=[make_answer(1, "10:00"), make_answer(2, "10:01", question=2)])
    sources = platform.env.sources()
    incomplete_df = build_interactions(sources).filter("question_id = 1")
    duplicated_df = build_summaries(sources).union(build_summaries(sources))
    reconciliation_df = reconcile_answer_counts(
        sources.answers,
        sources.questions,
        sources.sessions,
        incomplete_df,
        duplicated_df,
    )
    assert collect_sorted_rows(
        reconciliation_df,
        "source_rows",
        "interaction_fact_answers",
        "summary_fact_answers",
    ) == [(2, 1, 4)]


def test_merging_partial_interactions_matches_full_aggregation(spark, odd_dir):
    sources = Sources.parquet(spark, odd_dir)
    columns = schemas.INTERACTION_FACT.columns
    partials_df = build_question_interactions(
        sources.answers, sources.questions, F.xxhash64("answer_id") % 4
    )
    assert collect_sorted_rows(
        merge_interactions(partials_df), *columns
    ) == collect_sorted_rows(build_interactions(sources), *columns)


def test_compaction_deduplicates_reruns_and_is_idempotent(platform, warehouse):
    platform.add(
        answers=[
            make_answer(1, "10:00"),
            make_answer(2, "10:30"),
            make_answer(3, "11:00", None),
        ]
    )
    sources = platform.env.sources()
    appended_table = warehouse[schemas.APPENDED_INTERACTIONS]
    for run_id in ("first", "rerun"):
        appended_table.append(
            build_question_interactions(
                sources.answers, sources.questions, truncate_to_hour("answered_at")
            ),
            run_id,
        )

    for _ in range(2):
        compact_appended_interactions(warehouse)
        assert collect_sorted_rows(appended_table.stored()) == [
            (
                1,
                1,
                1,
                make_timestamp("10:00"),
                make_timestamp("11:00"),
                3,
                None,
                False,
                True,
                3600.0,
                2,
            )
        ]

"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from scorelake.plans import (
    dashboard,
    ingestion,
    kpis,
    loads,
    models,
    operations,
    quality,
    questions,
    sessions,
    streams,
    students,
)
from scorelake.plans.catalog import discover_queries
from scorelake.plans.defaults import AS_OF, BACKFILL_BOUNDS, TERM_BOUNDS
from scorelake.plans.sql import statement
from tests.support import assert_same_table, run_duckdb_sql

REFERENCE_SQL = {
    ingestion.create_warehouse_tables: statement("warehouse_sizes"),
    ingestion.extract_enriched_answers: statement("enriched_answers"),
    ingestion.upsert_sessions: statement("updated_sessions"),
    loads.load_question_interaction_fact: statement("interaction_fact"),
    loads.load_test_summary_fact: statement("summary_fact"),
    loads.load_test_funnel_fact: statement("funnels_of_opened_tests"),
    loads.backfill_question_interaction_fact: statement(
        "interaction_fact", BACKFILL_BOUNDS
    ),
    loads.backfill_test_summary_fact: statement("summary_fact", BACKFILL_BOUNDS),
    loads.backfill_test_funnel_fact: statement(
        "funnels_of_opened_tests", BACKFILL_BOUNDS
    ),
    loads.run_all_fact_loads: statement("load_report", TERM_BOUNDS),
    loads.resume_after_failed_runs: statement("resumed_interactions", until=AS_OF),
    loads.merge_late_answers: statement("interactions_with_late_answers"),
    loads.load_with_look_back: statement("facts_after_look_back"),
    loads.refresh_summaries_on_submission: statement("summaries_after_submissions"),
    loads.repair_missed_windows: statement("repaired_gaps"),
    loads.regrade_corrected_keys: statement("regraded_attempts"),
    loads.build_submission_funnel_fact: statement("submission_funnel"),
    loads.build_test_accuracy_fact: statement("accuracy_fact"),
    operations.upsert_run_metadata: statement("run_metadata"),
    operations.last_runs_per_job: statement("last_runs"),
    operations.next_load_windows: statement("next_windows"),
    operations.consecutive_failure_alerts: statement("failure_streaks"),
    operations.load_coverage_gaps: statement("coverage_gaps"),
    operations.hourly_input_volume: statement("hourly_input_volume"),
    operations.answer_lateness: statement("answer_lateness"),
    kpis.kpi_overall_totals: statement("overall_totals"),
    kpis.kpi_expired_unsubmitted_sessions: statement("expired_without_status"),
    kpis.kpi_funnel_view: statement("completion_by_test"),
    kpis.kpi_student_test_stats: statement("work_per_test"),
    kpis.kpi_question_answer_time: statement("question_answer_times"),
    kpis.kpi_student_answer_time: statement("student_answer_times"),
    kpis.kpi_slowest_questions: statement("slowest_questions"),
    kpis.kpi_most_correct_questions: statement("most_correct_questions"),
    kpis.kpi_most_incorrect_questions: statement("most_incorrect_questions"),
    kpis.kpi_most_revisited_questions: statement("most_revisited_questions"),
    kpis.kpi_top_revisit_counts: statement("most_repeated_questions"),
    kpis.serve_kpis_from_facts: statement("named_figures"),
    dashboard.refresh_dashboard: statement("headline_figures"),
    dashboard.publish_tab_kpis: statement("tab_figures"),
    dashboard.serve_filtered_tabs: statement("filtered_tabs"),
    dashboard.filtered_dashboard_views: statement("saved_views"),
    dashboard.dashboard_filter_cube: statement("filter_cube"),
    dashboard.question_filter_cube: statement("question_filter_cube"),
    dashboard.session_filter_cube: statement("session_filter_cube"),
    dashboard.overview_by_test: statement("overview_by_test"),
    dashboard.rank_tests_by_attempts: statement("tests_by_attempts"),
    dashboard.completion_rate_extremes: statement("completion_extremes"),
    dashboard.average_completion_time: statement("completion_times"),
    dashboard.teacher_scorecard: statement("teacher_scorecard"),
    dashboard.attempt_outcomes: statement("attempt_outcomes"),
    dashboard.daily_funnel_progress: statement("daily_funnel_progress"),
    sessions.session_counts: statement("session_counts"),
    sessions.session_status_list: statement("session_statuses"),
    sessions.average_session_duration: statement("session_durations"),
    sessions.peak_concurrent_sessions: statement("peak_concurrency"),
    sessions.submissions_by_hour: statement("submissions_by_hour"),
    sessions.submission_timeliness: statement("submission_timeliness"),
    questions.question_insights: statement("question_insights"),
    questions.question_headlines: statement("question_headlines"),
    questions.question_dropoff: statement("question_dropoff"),
    questions.option_distribution: statement("option_distribution"),
    questions.approx_common_mistakes: statement("common_mistakes"),
    questions.answer_changes: statement("answer_changes"),
    questions.question_dwell_time: statement("dwell_times"),
    questions.question_discrimination: statement("discrimination"),
    questions.reliability_by_test: statement("reliability"),
    students.student_overview: statement("student_overview"),
    students.accuracy_over_time: statement("accuracy_over_time"),
    students.standings_by_test: statement("standings"),
    students.student_quartiles: statement("student_quartiles"),
    students.student_score_changes: statement("score_changes"),
    students.student_score_trend: statement("score_trends"),
    students.weekly_student_retention: statement("weekly_retention"),
    students.similar_answer_sheets: statement("similar_sheets"),
    students.matching_sheet_groups: statement("matching_groups"),
    quality.key_uniqueness_audit: statement("key_audit"),
    quality.orphan_references: statement("foreign_key_audit"),
    quality.duplicate_emails: statement("shared_emails"),
    quality.invalid_statuses: statement("invalid_statuses"),
    quality.repeated_submissions: statement("repeated_submissions"),
    quality.quarantine_inconsistent_answers: statement("inconsistent_answers"),
    quality.reconcile_facts: statement("fact_reconciliation"),
    streams.stream_question_interaction_fact: statement("interaction_fact"),
    streams.stream_test_summary_fact: statement("summary_fact"),
    streams.stream_test_funnel_fact: statement("funnels_of_all_tests"),
    streams.stream_hourly_test_activity: statement("hourly_activity"),
    streams.stream_activity_spells: statement("activity_spells"),
    streams.stream_unsubmitted_sessions: statement("unsubmitted_sessions"),
}

# These are tested in separate modules, against a brute-force reference or by holdout accuracy.
QUERIES_WITHOUT_SQL = (
    ingestion.ingest_answer_files,
    ingestion.reject_bad_answer_lines,
    streams.stream_answer_file_upserts,
    dashboard.approx_time_percentiles,
    students.approx_active_students,
    models.ability_and_difficulty,
    models.predict_completion,
    models.predict_student_score,
    models.predict_answer_correctness,
    models.predict_question_difficulty,
    models.student_behaviour_groups,
    models.question_topics,
    models.question_topic_tags,
    models.forecast_hourly_volume,
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Planning a small query uses only one core, so run several concurrently."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_is_tested():
    assert {*REFERENCE_SQL, *QUERIES_WITHOUT_SQL} == set(discover_queries().values())


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^- `(\w+)`", docs_text, re.MULTILINE)) == set(
        discover_queries()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_duckdb_sql(request.getfixturevalue(tables), REFERENCE_SQL[query])
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_table(results[query, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(results, query, tables):
    expected_rows = 7 * 24 if query is models.forecast_hourly_volume else 0
    assert results[query, tables].result().num_rows == expected_rows

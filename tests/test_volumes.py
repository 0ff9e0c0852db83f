"""Shuffle and write volumes stay bounded, even when tables and key sets are too large to broadcast."""

from datetime import datetime, timedelta
from itertools import product

import pytest

from scorelake import schemas
from scorelake.jobs import facts, repairs
from scorelake.jobs.dashboard import refresh_tabs
from scorelake.jobs.environment import Environment
from scorelake.operators import keys
from scorelake.operators.arrivals import filter_arrived_before, with_arrival_time
from scorelake.operators.keys import KeySet
from scorelake.plans.catalog import discover_queries
from scorelake.plans.defaults import AS_OF
from scorelake.sources.tables import Sources
from tests.support import (
    make_answer,
    assert_same_table,
    make_timestamp,
    capture_spark_events,
    create_dataframe,
    collect_sorted_rows,
    count_input_rows,
    count_shuffle_write_rows,
    run_duckdb_sql,
    settings,
    make_sample_tables,
    write_tables,
)
from tests.test_named_queries import REFERENCE_SQL

ATTEMPTS, QUESTIONS = 600, 50
NUM_ANSWERS = ATTEMPTS * QUESTIONS


@pytest.fixture(scope="module")
def term_dir(tmp_path_factory):
    """Write a synthetic term with an attempt every two hours. One answer per attempt arrives five hours late."""
    questions = [
        (question_id, question_id // QUESTIONS, question_id, None, None, "A")
        for question_id in range(10 * QUESTIONS)
    ]
    sessions, submissions, answers = [], [], []
    for attempt in range(ATTEMPTS):
        start = datetime(2024, 4, 10) + timedelta(hours=2 * attempt)
        test_id = attempt % 10
        sessions.append(
            (attempt, attempt, test_id, start, start + timedelta(hours=2), "expired")
        )
        submissions.append(
            (attempt, attempt, test_id, start + timedelta(minutes=70), "completed")
        )
        for position in range(QUESTIONS):
            answered_at = start + timedelta(minutes=position)
            arrived_at = answered_at + timedelta(hours=5 * (position == 7), seconds=1)
            answers.append(
                (
                    arrived_at,
                    attempt,
                    test_id,
                    test_id * QUESTIONS + position,
                    attempt,
                    "ABC"[position % 3],
                    answered_at,
                )
            )
    tables = {
        "questions": questions,
        "sessions": sessions,
        "submissions": submissions,
        "answers": [
            (1000 * index, *row[1:]) for index, row in enumerate(sorted(answers))
        ],
        "answer_arrivals": [
            (1000 * index, row[0]) for index, row in enumerate(sorted(answers))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("term"), tables)


@pytest.fixture
def run(spark, term_dir, tmp_path, monkeypatch):
    """Run a named query, check it against its reference SQL, and return its Spark events.

    Broadcast thresholds are lowered to simulate a large dataset.
    """
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 100)

    def run_and_verify(name):
        query, results = discover_queries()[name], []
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
            events = capture_spark_events(
                spark,
                lambda: results.append(query(spark, term_dir).toArrow()),
                tmp_path / "log",
            )
        assert_same_table(*results, run_duckdb_sql(term_dir, REFERENCE_SQL[query]))
        return events

    return run_and_verify


def count_output_bytes(events):
    return sum(
        event["Task Metrics"]["Output Metrics"]["Bytes Written"]
        for event in events
        if "Task Metrics" in event
    )


@pytest.mark.parametrize("limit", [1000, 100, 20, 0])
def test_key_set_split_preserves_all_rows_and_matches(spark, monkeypatch, limit):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", limit)
    df = spark.range(10_000).selectExpr(
        "NULLIF(id % 5000, 10) AS student_id", "INT(id % 5) AS test_id"
    )
    keys_df = df.filter("IFNULL(student_id, 0) % 20 = 0").selectExpr(
        "student_id", "BIGINT(test_id) AS test_id"
    )
    key_set = KeySet(keys_df, keys_df.columns)
    candidates_df, unmatched_df = key_set.split(df)
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert unmatched_df.filter("student_id % 20 = 0").isEmpty()
    assert collect_sorted_rows(key_set.matching(df)) == collect_sorted_rows(
        keys_df.dropna()
    )
    assert limit < 100 or candidates_df.count() < 700


def test_late_answer_merge_shuffles_on_time_answers_only_to_build_fact(run):
    # Two shuffles of (id, timestamp) to detect late answers, one to aggregate and one to write.
    assert count_shuffle_write_rows(run("merge_late_answers")) < 5 * NUM_ANSWERS


def test_interaction_fact_backfill_shuffles_once_to_aggregate_and_once_to_write(run):
    assert (
        count_shuffle_write_rows(run("backfill_question_interaction_fact"))
        < 4 * NUM_ANSWERS
    )


@pytest.mark.parametrize("limit", [1000, 4, 0])
def test_arrival_filter_uses_first_arrival_and_falls_back_to_event_time(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", limit)
    times = [None, *(datetime(2024, 5, 6, hour) for hour in (9, 10, 11))]
    cases = list(enumerate(product(times, [(), *product(times, times)])))
    rows = [
        *((id_, event_time) for id_, (event_time, _) in cases),
        *product([None, 20], times),
    ]
    df = spark.createDataFrame(rows, "id bigint, own timestamp_ntz")
    arrivals = [
        (id_, arrived_at)
        for id_, (_, arrival_times) in cases
        for arrived_at in arrival_times
    ]
    arrivals_df = spark.createDataFrame(arrivals, "id bigint, arrived_at timestamp_ntz")
    expected_df = with_arrival_time(df, arrivals_df, "own").filter(
        "hour(arrived_at) < 10"
    )
    assert collect_sorted_rows(
        filter_arrived_before(df, arrivals_df, "own", times[2])
    ) == collect_sorted_rows(expected_df, "id", "own")


@pytest.mark.parametrize("limit", [1000, 1])
def test_arrival_filter_on_window_scans_full_table_once(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", limit)
    history_df = spark.range(10_000).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-04-01 10:00:00' AS own"
    )
    on_time, at_cutoff, after_cutoff, redelivered, unlogged = range(10_000, 10_005)
    recent_rows = [
        (id_, make_timestamp("09:30"))
        for id_ in (
            None,
            on_time,
            on_time,
            at_cutoff,
            at_cutoff,
            after_cutoff,
            redelivered,
            unlogged,
        )
    ]
    history_df.union(
        spark.createDataFrame(recent_rows, "id bigint, own timestamp_ntz")
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows")).filter("month(own) = 5")
    arrivals = [
        (on_time, "09:31"),
        (at_cutoff, "10:00"),
        (after_cutoff, "12:00"),
        (redelivered, "09:40"),
        (redelivered, "11:00"),
    ]
    arrivals_df = spark.createDataFrame(
        [(id_, make_timestamp(time_str)) for id_, time_str in arrivals],
        "id bigint, arrived_at timestamp_ntz",
    )

    arrived_ids = []

    def collect_arrived_ids():
        arrived_ids.extend(
            id_
            for (id_,) in collect_sorted_rows(
                filter_arrived_before(df, arrivals_df, "own", make_timestamp("10:00")),
                "id",
            )
        )

    events = capture_spark_events(spark, collect_arrived_ids, tmp_path / "log")
    assert arrived_ids == [None, on_time, on_time, redelivered, unlogged]
    assert count_input_rows(events) < 10_100


def test_lookback_load_shuffles_only_candidate_answers_for_arrival_join(run):
    # One shuffle to aggregate, one to write and one to join with the summaries.
    assert count_shuffle_write_rows(run("load_with_look_back")) < 4.5 * NUM_ANSWERS


def test_loading_all_facts_shuffles_answers_twice(run):
    assert count_shuffle_write_rows(run("run_all_fact_loads")) < 2.6 * NUM_ANSWERS


def test_summary_backfill_writes_compact_extracts(run):
    assert count_output_bytes(run("backfill_test_summary_fact")) < 16 * NUM_ANSWERS


def test_stored_summaries_are_smaller_than_default_parquet(
    spark, warehouse, term_dir, tmp_path
):
    sources = Sources.parquet(spark, term_dir)
    fact = warehouse[schemas.SUMMARY_FACT]
    unique_student_answers_df = sources.answers.withColumn(
        "student_id", sources.answers["answer_id"]
    )
    facts.build_summaries(
        warehouse, sources.replacing(answers=unique_student_answers_df)
    )
    baseline_events = capture_spark_events(
        spark,
        lambda: fact.stored().write.parquet(str(tmp_path / "rows")),
        tmp_path / "plain",
    )
    assert (
        count_output_bytes(
            capture_spark_events(spark, fact.compact, tmp_path / "stored")
        )
        < count_output_bytes(baseline_events) / 2
    )


def test_summary_load_writes_compact_extracts(run):
    assert count_output_bytes(run("load_test_summary_fact")) < 10 * NUM_ANSWERS


def test_stream_replay_writes_compact_files(run):
    assert count_output_bytes(run("stream_test_summary_fact")) < 10 * NUM_ANSWERS


def test_dashboard_refresh_aggregates_answers_by_question_once(
    spark, warehouse, term_dir, tmp_path
):
    warehouse[schemas.QUESTION_TAGS].create_if_absent()
    sources = Sources.parquet(spark, term_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        events = capture_spark_events(
            spark, lambda: refresh_tabs(warehouse, sources, AS_OF), tmp_path / "log"
        )
    assert count_shuffle_write_rows(events) < 2 * NUM_ANSWERS
    assert (
        warehouse[schemas.DASHBOARD_QUESTIONS]
        .read()
        .groupBy()
        .sum("total_attempts")
        .first()[0]
        == NUM_ANSWERS
    )


def test_answers_join_sessions_and_submissions_in_one_shuffle(run):
    assert count_shuffle_write_rows(run("extract_enriched_answers")) < 1.5 * NUM_ANSWERS


def test_interaction_fact_build_reuses_sort_order_of_hourly_aggregates(
    spark, warehouse, term_dir, tmp_path
):
    sources = Sources.parquet(spark, term_dir)
    events = capture_spark_events(
        spark, lambda: facts.build_interactions(warehouse, sources), tmp_path / "log"
    )
    metric_names = {
        metric["Name"]
        for event in events
        for metric in event.get("Stage Info", {}).get("Accumulables", ())
    }
    assert "sort time" in metric_names
    assert "number of sort fallback tasks" not in metric_names
    assert warehouse[schemas.INTERACTION_FACT].read().count() == NUM_ANSWERS


@pytest.mark.parametrize("limit", [1000, 40])
def test_gap_backfill_report_shuffles_only_rows_in_gaps(
    spark, warehouse, term_dir, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", limit)
    env = Environment(warehouse, term_dir)
    jobs = (schemas.INTERACTION_FACT.name, schemas.SUMMARY_FACT.name)
    loaded_df = env.sources().answers.filter(
        "answered_at NOT BETWEEN '2024-05-06 10:00' AND '2024-05-06 11:00'"
    )
    for build in (facts.build_interactions, facts.build_summaries):
        build(warehouse, env.sources().replacing(answers=loaded_df))
    job_windows = product(
        jobs,
        [
            (datetime(2024, 4, 1), make_timestamp("10:00")),
            (make_timestamp("11:00"), AS_OF),
        ],
    )
    runs = [
        (run_id, job, *window, schemas.SUCCESS, AS_OF)
        for run_id, (job, window) in enumerate(job_windows)
    ]
    warehouse[schemas.ETL_RUNS].replace(create_dataframe(spark, schemas.ETL_RUNS, runs))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        report_df = repairs.backfill_gaps(env)
        assert (
            count_shuffle_write_rows(
                capture_spark_events(spark, report_df.collect, tmp_path / "log")
            )
            < NUM_ANSWERS / 20
        )
    assert collect_sorted_rows(report_df) == [
        (
            job,
            make_timestamp("10:00"),
            make_timestamp("11:00"),
            50,
            row_count,
            row_count,
            50,
        )
        for job, row_count in zip(jobs, (50, 1))
    ]


def test_regrade_does_not_buffer_unaffected_rows(spark, warehouse, term_dir, tmp_path):
    env = Environment(warehouse, term_dir)
    facts.build_interactions(warehouse, env.sources())
    corrections_df = create_dataframe(spark, schemas.KEY_CORRECTIONS, [(1, "B")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        events = capture_spark_events(
            spark, lambda: repairs.regrade(env, corrections_df), tmp_path / "log"
        )
    tasks = [event for event in events if "Task Metrics" in event]
    unbuffered_tasks = [
        task
        for task in tasks
        if all(m["Name"] != "peak memory" for m in task["Task Info"]["Accumulables"])
    ]
    assert (
        sum(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in unbuffered_tasks
        )
        > 0.99 * NUM_ANSWERS
    )
    fact_df = warehouse[schemas.INTERACTION_FACT].read()
    assert (
        fact_df.count(),
        fact_df.filter("question_id = 1 AND is_correct").count(),
    ) == (NUM_ANSWERS, ATTEMPTS / 10)


def test_regrade_report_shuffles_only_affected_attempts(spark, tmp_path):
    affected_rows = [
        make_answer(1, "10:00"),
        make_answer(1, "10:00"),
        make_answer(2, "10:05", None, question=2),
    ]
    null_key_rows = [
        make_answer(3, "10:00", student=2, session=None),
        make_answer(4, "10:00", student=None),
    ]
    unaffected_rows = [
        make_answer(id_, "10:00", "B", student=id_, question=2)
        for id_ in range(10, 1010)
    ]
    tables = {
        "questions": [(1, 1, 1, None, None, "a"), (2, 1, 2, None, None, "B")],
        "answers": affected_rows + null_key_rows + unaffected_rows,
    }
    report_df = discover_queries()["regrade_corrected_keys"](
        spark, write_tables(tmp_path / "tables", make_sample_tables() | tables)
    )
    assert (
        count_shuffle_write_rows(
            capture_spark_events(spark, report_df.collect, tmp_path / "log")
        )
        < 100
    )
    assert collect_sorted_rows(report_df) == [
        (1, 1, 1, 0, 1, 0.0, 2 / 3),
        (2, 1, 1, 0, 1, None, None),
    ]

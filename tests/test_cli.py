"""End-to-end CLI tests, from warehouse setup to querying."""

import pytest
from pyspark.errors import AnalysisException

from scorelake import schemas
from scorelake.cli import main
from scorelake.operators.answer_lines import HEADER
from tests.support import (
    make_answer,
    make_timestamp,
    create_dataframe,
    collect_sorted_rows,
)

MORNING_WINDOW_ARGS = ("--start", "2024:05:06 09", "--end", "2024:05:06 12")


@pytest.fixture
def run(platform, monkeypatch):
    """Return a function that runs a CLI command in an environment backed by the platform's tables."""
    monkeypatch.setenv("SCORELAKE_TRY_WAREHOUSE", platform.env.warehouse.root)
    monkeypatch.setenv("SCORELAKE_TRY_PARQUET", str(platform.folder))
    return lambda *args: main([*map(str, args), "--env", "try"])


def test_ingested_answers_and_sessions_propagate_to_facts_and_dashboard(
    spark, platform, run, monkeypatch, tmp_path
):
    monkeypatch.setenv("SCORELAKE_TRY_INGESTED", "answers,sessions")
    platform.add(
        answers=[make_answer(1, "10:00", "C")],
        session_updates=[
            (9, 5, 1, make_timestamp("10:00"), None, None, make_timestamp("11:00"))
        ],
    )
    (tmp_path / "site.csv").write_text(
        f"{HEADER}\n2,5,1,1,9,A,2024-05-06 10:30:00\njunk\n"
    )
    statement = "SELECT student_id, score FROM test_summary_fact"

    commands = [
        ("setup",),
        ("ingest", tmp_path / "site.csv"),
        ("update-sessions",),
        ("load", *MORNING_WINDOW_ARGS),
        ("compact", "test_summary_fact"),
        ("reconcile",),
        ("refresh", "--from-facts", "--as-of", "2024-05-06T12:00"),
        (
            "tab",
            "tests",
            "--student-id",
            5,
            "--first-day",
            "2024-05-06",
            "--output",
            tmp_path / "tab",
        ),
        ("kpis", "--kpi", "most_correct", "--output", tmp_path / "kpis"),
        ("sql", statement, "--output", tmp_path / "scores"),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)

    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "scores"))) == [
        (1, 0.0),
        (5, 1.0),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "tab"))) == [
        (1, 1, 1.0, 0.0)
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "kpis"))) == [
        ("most_correct", None, None, 1, 50.0)
    ]
    assert platform.stored(schemas.REJECTED_LINES, "line_no", "line") == [(3, "junk")]
    assert platform.stored(
        schemas.DASHBOARD_HEADLINES, "tests_started", "avg_score"
    ) == [(4, 0.5)]


def test_backfill_updates_last_run_metadata(platform, run):
    assert run("backfill", "test_funnel_fact", *MORNING_WINDOW_ARGS) == 0
    assert platform.stored(schemas.ETL_METADATA) == [
        ("test_funnel_fact", make_timestamp("12:00"), "success")
    ]


def test_merge_late_picks_up_answer_that_just_missed_its_load(platform, run):
    platform.add(answers=[make_answer(1, "11:58"), make_answer(2, "12:00", student=2)])
    run("load", *MORNING_WINDOW_ARGS)
    platform.add(answers=[make_answer(3, "11:59", "B")])
    run("merge-late")
    assert platform.stored(
        schemas.INTERACTION_FACT, "student_id", "answer_count", "is_correct"
    ) == [(1, 2, False)]
    assert run("reconcile", "--until", make_timestamp("12:00")) == 0


def test_reconcile_fails_when_answers_are_not_loaded(platform, run):
    platform.add(answers=[make_answer(1, "10:00")])
    assert [
        run("reconcile", "--until", make_timestamp(cutoff))
        for cutoff in ("10:00", "11:00")
    ] == [0, 1]


def test_stream_processes_files_in_landing_directory(spark, platform, run, tmp_path):
    create_dataframe(spark, schemas.ANSWERS, [make_answer(1, "10:00")]).write.parquet(
        str(tmp_path / "landing" / "answers")
    )
    run("stream", "activity_spells", "--landing", tmp_path / "landing")
    assert platform.stored(schemas.ACTIVITY_SPELLS) == [
        (1, make_timestamp("10:00"), make_timestamp("10:00"), 1)
    ]


def test_every_answer_is_either_valid_or_rejected(platform, run):
    valid_answer = make_answer(1, "11:30", None)
    after_expiry_answer = make_answer(2, "11:30:00.000001")
    platform.add(
        students=[(1, None, None)], answers=[valid_answer, after_expiry_answer]
    )
    run("rebuild", "valid_answers")
    assert platform.stored(schemas.VALID_ANSWERS) == [valid_answer]
    assert platform.stored(schemas.REJECTED_ANSWERS) == [
        (*after_expiry_answer, "outside_session")
    ]


def test_rebuild_is_idempotent_and_leaves_superseded_directory(platform, run, capsys):
    platform.add(submissions=[(1, 1, 1, make_timestamp("10:00"), "completed")])
    for _ in range(2):
        run("rebuild", "submission_funnel_fact")
    assert platform.stored(schemas.SUBMISSION_FUNNEL_FACT, "total_submissions") == [
        (1,)
    ]
    run("superseded")
    (superseded_dir,) = capsys.readouterr().out.split()
    assert "/submission_funnel_fact/00000001-" in superseded_dir


def test_failed_load_returns_nonzero_exit_code(platform, run):
    (platform.folder / "answers.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    assert run("load", "--job", "question_interaction_fact", *MORNING_WINDOW_ARGS) == 1


def test_non_load_job_failure_logs_alert_and_raises(run, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        run("ingest", tmp_path / "absent.csv")
    assert "The job ingest in try failed: AnalysisException" in caplog.text


def test_unknown_environment_is_rejected(spark, capsys):
    with pytest.raises(SystemExit):
        main(["load", "--env", "nowhere"])
    assert "unknown environment 'nowhere'" in capsys.readouterr().err


def test_malformed_window_bound_is_rejected_before_any_write(warehouse, run, capsys):
    with pytest.raises(SystemExit):
        run(
            "backfill",
            "test_funnel_fact",
            "--start",
            "2024-05-06",
            "--end",
            "2024:05:06 12",
        )
    assert "does not match format" in capsys.readouterr().err
    assert not warehouse.tables()


def test_named_query_runs_on_data_directory(platform, capsys):
    assert (
        main(["query", "rank_tests_by_attempts", "--data", str(platform.folder)]) == 0
    )
    assert "Fractions" in capsys.readouterr().out

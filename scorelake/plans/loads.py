"""Fact table loads, backfills and repairs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.functions.times import (
    HOUR,
    TimeWindow,
    truncate_to_hour,
    timestamp_literal,
)
from scorelake.jobs import facts, loads, repairs
from scorelake.jobs.environment import Environment
from scorelake.jobs.loads import (
    FUNNEL_LOAD,
    INTERACTION_LOAD,
    SUMMARY_LOAD,
    FactLoad,
    backfill,
    run_load,
    run_loads,
)
from scorelake.jobs.run_log import due_run
from scorelake.operators.arrivals import find_late_answers, with_arrival_time
from scorelake.operators.attempts import compute_attempt_points, summary_fact
from scorelake.operators.directory import LookupTable
from scorelake.operators.frames import union_by_name, with_change_action
from scorelake.operators.joins import lookup
from scorelake.operators.keys import KeySet
from scorelake.operators.quality import build_uppercase_key_corrections
from scorelake.operators.run_history import (
    filter_answers_in_windows,
    compute_coverage_intervals,
)
from scorelake.plans.defaults import (
    AS_OF,
    BACKFILL_BOUNDS,
    LOOK_BACK_HOURS,
    LOOK_BACK_RUN_TIMES,
    TERM_BOUNDS,
)
from scorelake.schemas import ATTEMPT_KEY, INTERACTION_KEY
from scorelake.session import write_scratch_table

# Number of incremental runs used to load the full history.
_CATCH_UP_RUNS = 3


def load_question_interaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load and return the interaction fact table (one row per student, test and question)."""
    return _run_incremental_loads(Environment.trial(spark, data_dir), INTERACTION_LOAD)


def load_test_summary_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load and return the summary fact table (one row per student and test)."""
    return _run_incremental_loads(Environment.trial(spark, data_dir), SUMMARY_LOAD)


def load_test_funnel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load and return the engagement funnel fact table (one row per test)."""
    return _run_incremental_loads(Environment.trial(spark, data_dir), FUNNEL_LOAD)


def backfill_question_interaction_fact(
    spark: SparkSession, data_dir: str, bounds: tuple[str, str] = BACKFILL_BOUNDS
) -> DataFrame:
    """Backfill a window of the interaction fact table twice and return the table."""
    return _backfill_twice(Environment.trial(spark, data_dir), INTERACTION_LOAD, bounds)


def backfill_test_summary_fact(
    spark: SparkSession, data_dir: str, bounds: tuple[str, str] = BACKFILL_BOUNDS
) -> DataFrame:
    """Backfill a window of the summary fact table twice and return the table."""
    return _backfill_twice(Environment.trial(spark, data_dir), SUMMARY_LOAD, bounds)


def backfill_test_funnel_fact(
    spark: SparkSession, data_dir: str, bounds: tuple[str, str] = BACKFILL_BOUNDS
) -> DataFrame:
    """Backfill the funnel fact table twice for tests that open within a window, and return the table."""
    return _backfill_twice(Environment.trial(spark, data_dir), FUNNEL_LOAD, bounds)


def run_all_fact_loads(
    spark: SparkSession, data_dir: str, bounds: tuple[str, str] = TERM_BOUNDS
) -> DataFrame:
    """Load all three fact tables for a window and return a run summary for each job."""
    env = Environment.trial(spark, data_dir)
    return union_by_name(
        env.warehouse[run.load.fact]
        .read()
        .agg(
            F.lit(run.load.name).alias("job_name"),
            timestamp_literal(run.window.start).alias("window_start"),
            timestamp_literal(run.window.end).alias("window_end"),
            F.lit(run.status).alias("status"),
            F.lit(run.input_rows).cast("bigint").alias("input_rows"),
            F.count("*").alias("fact_rows"),
        )
        for run in run_loads(env, *bounds)
    )


def resume_after_failed_runs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Resume the interaction fact load from its run history and return the rows changed by the catch-up run.

    The warehouse is first seeded to match the run history, with data loaded up to the last successful run.
    """
    env = Environment.trial(spark, data_dir)
    sources = env.sources()
    fact_table = env.warehouse[schemas.INTERACTION_FACT]
    env.warehouse[schemas.ETL_RUNS].replace(sources.etl_runs)
    watermark = due_run(env.warehouse, INTERACTION_LOAD.name, now).window.start
    loaded_answers = sources.answers.filter(
        F.col("answered_at") < timestamp_literal(watermark)
    )
    facts.build_interactions(env.warehouse, sources.replacing(answers=loaded_answers))

    before_df = fact_table.read()
    run_load(env, INTERACTION_LOAD, now=now)
    after_df = fact_table.read().filter(
        F.col("last_answer_time") >= timestamp_literal(watermark)
    )
    return with_change_action(after_df, before_df, INTERACTION_KEY)


def merge_late_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interaction fact table from on-time answers, merge late-arriving ones and return the affected rows."""
    env = Environment.trial(spark, data_dir)
    sources = env.sources()
    fact_table = env.warehouse[schemas.INTERACTION_FACT]
    late_answers = write_scratch_table(find_late_answers(sources.answers))
    late_ids = KeySet(late_answers, schemas.ANSWERS.key)
    candidates, non_candidates = late_ids.split(sources.answers)
    on_time_answers = union_by_name(
        [non_candidates, late_ids.others(candidates, schemas.ANSWERS.key)]
    )
    facts.build_interactions(env.warehouse, sources.replacing(answers=on_time_answers))

    facts.rebuild_interactions(env.warehouse, sources, late_answers)
    late_counts = late_answers.groupBy(*INTERACTION_KEY).agg(
        F.count("*").alias("late_answers")
    )
    return (
        KeySet(late_answers, INTERACTION_KEY)
        .split(fact_table.read())[0]
        .join(late_counts, list(INTERACTION_KEY))
    )


def load_with_look_back(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = LOOK_BACK_RUN_TIMES,
    hours: int = LOOK_BACK_HOURS,
) -> DataFrame:
    """Replay loads with a look-back window and return the interaction fact table joined to the attempt summaries."""
    env = Environment.trial(spark, data_dir, arrival_logs=True)
    for now in run_times:
        for run in loads.load_with_look_back(env, now, hours):
            if run.status != schemas.SUCCESS:
                raise loads.LoadFailed(run)
    interactions = (
        env.warehouse[schemas.INTERACTION_FACT].read().drop("revisited", "time_spent")
    )
    metric_cols = ("questions_answered", "total_questions", "total_sessions", "score")
    summaries = (
        env.warehouse[schemas.SUMMARY_FACT].read().select(*ATTEMPT_KEY, *metric_cols)
    )
    return lookup(interactions, summaries, ATTEMPT_KEY, "left")


def refresh_summaries_on_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update summaries with submissions that arrived after the attempt's last load, and return all summaries.

    The warehouse is first seeded with the state that hourly loads driven only by answers would produce.
    """
    env = Environment.trial(spark, data_dir, arrival_logs=True)
    sources = env.sources()
    fact_table = env.warehouse[schemas.SUMMARY_FACT]
    progress = write_scratch_table(
        facts.build_hourly_progress(
            sources.answers, sources.questions, sources.sessions
        )
    )
    submissions = write_scratch_table(
        with_arrival_time(
            sources.submissions, sources.submission_arrivals, "submit_time"
        )
    )
    last_hours = progress.groupBy(*ATTEMPT_KEY).agg(F.max("hour").alias("last_hour"))
    is_on_time = F.coalesce(
        truncate_to_hour("arrived_at") <= F.col("last_hour"), F.lit(True)
    )
    fact_table.replace(
        summary_fact(
            progress, lookup(submissions, last_hours, ATTEMPT_KEY).filter(is_on_time)
        )
    )

    output_cols = (
        *ATTEMPT_KEY,
        "test_submit_time",
        "completion_status",
        "questions_answered",
        "score",
    )
    before_df = fact_table.read().select(*output_cols)
    after_df = _run_incremental_loads(
        env, loads.SUBMISSION_REFRESH, submissions.select("arrived_at")
    ).select(*output_cols)
    return with_change_action(after_df, before_df, ATTEMPT_KEY)


def repair_missed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps left by failed runs in the interaction and summary fact tables, and report each gap's contents.

    The warehouse is first seeded to match the run history.
    """
    env = Environment.trial(spark, data_dir)
    sources = env.sources()
    env.warehouse[schemas.ETL_RUNS].replace(sources.etl_runs)
    covered_intervals = write_scratch_table(
        compute_coverage_intervals(sources.etl_runs).filter("covered")
    )
    for load, build_fact in (
        (INTERACTION_LOAD, facts.build_interactions),
        (SUMMARY_LOAD, facts.build_summaries),
    ):
        loaded_answers = filter_answers_in_windows(
            sources.answers, covered_intervals.filter(F.col("job_name") == load.name)
        )
        build_fact(env.warehouse, sources.replacing(answers=loaded_answers))
    return repairs.backfill_gaps(env)


def regrade_corrected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct lowercase answer keys and return the affected attempts' grades before and after regrading."""
    env = Environment.trial(spark, data_dir)
    sources = env.sources()
    key_cols = list(ATTEMPT_KEY)
    facts.build_interactions(env.warehouse, sources)
    facts.build_summaries(env.warehouse, sources)
    corrections = build_uppercase_key_corrections(sources.questions)
    interactions = env.warehouse[schemas.INTERACTION_FACT]
    affected_interactions = LookupTable(corrections).lookup(interactions.read())
    regraded_counts = write_scratch_table(
        affected_interactions.groupBy(key_cols).agg(
            F.count("*").alias("regraded_questions")
        )
    )
    affected_keys = KeySet(regraded_counts, key_cols)

    def read_grades(suffix: str) -> DataFrame:
        scores = affected_keys.split(env.warehouse[schemas.SUMMARY_FACT].read())[
            0
        ].select(*key_cols, "score")
        points = compute_attempt_points(affected_keys.split(interactions.read())[0])
        return union_by_name(
            [
                points.toDF(*key_cols, f"points_{suffix}"),
                scores.toDF(*key_cols, f"score_{suffix}"),
            ]
        )

    before_df = read_grades("before")
    repairs.regrade(env, corrections)
    # Each metric appears at most once per attempt, so a single groupBy replaces joins that would sort five inputs.
    metric_cols = (
        "regraded_questions",
        "points_before",
        "points_after",
        "score_before",
        "score_after",
    )
    by_attempt = union_by_name(
        [regraded_counts, before_df, read_grades("after")]
    ).groupBy(key_cols)
    return by_attempt.agg(*(F.max(name).alias(name) for name in metric_cols)).filter(
        "regraded_questions IS NOT NULL"
    )


def build_submission_funnel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-test fact table of submission counts, completion rate and time to submit."""
    env = Environment.trial(spark, data_dir)
    facts.rebuild_submission_funnel(env.warehouse, env.sources())
    return env.warehouse[schemas.SUBMISSION_FUNNEL_FACT].read()


def build_test_accuracy_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accuracy fact table per student and test, counting only final answers."""
    env = Environment.trial(spark, data_dir)
    facts.rebuild_accuracy_fact(env.warehouse, env.sources())
    return env.warehouse[schemas.ACCURACY_FACT].read()


def _run_incremental_loads(
    env: Environment, load: FactLoad, timestamps: DataFrame | None = None
) -> DataFrame:
    """Run a load incrementally from the earliest input timestamp. Later runs resume from the run history."""
    timestamps = (
        env.sources().read(load.source).select(load.source.dated_by)
        if timestamps is None
        else timestamps
    ).toDF("time")
    span = TimeWindow.covering(
        *(
            bound or AS_OF
            for bound in timestamps.agg(F.min("time"), F.max("time")).first()
        )
    )
    hours = (span.end - span.start) // HOUR
    first_end, *later_ends = (
        span.start + hours * run // _CATCH_UP_RUNS * HOUR
        for run in range(1, _CATCH_UP_RUNS + 1)
    )
    run_load(env, load, TimeWindow(span.start, first_end), now=first_end)
    for now in later_ends:
        run_load(env, load, now=now)
    return env.warehouse[load.fact].read()


def _backfill_twice(
    env: Environment, load: FactLoad, bounds: tuple[str, str]
) -> DataFrame:
    backfill(env, load, *bounds)
    backfill(env, load, *bounds)
    return env.warehouse[load.fact].read()

"""Operational queries for the load jobs: run history, scheduling and input profiling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas
from scorelake.functions.times import TimeWindow
from scorelake.jobs.environment import Environment
from scorelake.jobs.loads import FACT_LOADS
from scorelake.jobs.run_log import update_metadata
from scorelake.operators import arrivals, run_history
from scorelake.operators.frames import split_into_batches
from scorelake.plans.defaults import NOW
from scorelake.sources.tables import Sources


def upsert_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run history in batches into the metadata table, which holds each job's latest run."""
    env = Environment.trial(spark, data_dir)
    for batch in split_into_batches(env.sources().etl_runs, "run_id"):
        update_metadata(env.warehouse, batch)
    return (
        env.warehouse[schemas.ETL_METADATA]
        .stored()
        .select("job_name", "run_id", "last_run_time", "status")
    )


def last_runs_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most recent runs of each job."""
    return run_history.last_runs(Sources.parquet(spark, data_dir).etl_runs)


def next_load_windows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return each job's next load window and whether its last two runs failed."""
    return run_history.next_windows(
        Sources.parquet(spark, data_dir).etl_runs, now, TimeWindow.if_given(start, end)
    )


def consecutive_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of two or more consecutive failed runs of a job, with its recovery time."""
    return run_history.failure_streaks(Sources.parquet(spark, data_dir).etl_runs)


def load_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time ranges in which answers were never loaded or were loaded twice, for planning backfills."""
    sources = Sources.parquet(spark, data_dir)
    answer_job_names = [
        load.name for load in FACT_LOADS if load.source is schemas.ANSWERS
    ]
    return run_history.coverage_gaps(
        sources.etl_runs, sources.answers, answer_job_names
    )


def hourly_input_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows per hourly window, for sizing runs and skipping empty ones."""
    sources = Sources.parquet(spark, data_dir)
    return arrivals.hourly_input_volume(sources.answers, sources.tests)


def answer_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of answer lateness in hours, for sizing a load's look-back window."""
    return arrivals.compute_lateness_distribution(
        Sources.parquet(spark, data_dir).answers
    )

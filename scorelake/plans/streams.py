"""Streaming queries. Each replays full tables through a stream, with out-of-order data and restarts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas
from scorelake.jobs.environment import Environment
from scorelake.operators.frames import with_change_action
from scorelake.plans.defaults import AS_OF
from scorelake.streaming import facts, monitors
from scorelake.streaming.replay import replay


def stream_question_interaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interaction fact (one row per student, test and question) from a stream of answers."""
    env = Environment.trial(spark, data_dir)
    replay(env, facts.keep_interaction_fact, schemas.ANSWERS)
    return env.warehouse[schemas.INTERACTION_FACT].read()


def stream_test_summary_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary fact (one row per student and test) from a stream of answers."""
    env = Environment.trial(spark, data_dir)
    replay(env, facts.keep_summary_fact, schemas.ANSWERS)
    return env.warehouse[schemas.SUMMARY_FACT].read()


def stream_test_funnel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each test's engagement funnel from streams of sessions, submissions and answers."""
    env = Environment.trial(spark, data_dir)
    replay(
        env,
        facts.keep_funnel_fact,
        schemas.SESSIONS,
        schemas.SUBMISSIONS,
        schemas.ANSWERS,
    )
    return env.warehouse[schemas.FUNNEL_FACT].read()


def stream_answer_file_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of answer files and return the inserted or updated answers."""
    env = Environment.trial(spark, data_dir)
    original_df = env.sources().answers
    answers_table = env.warehouse[schemas.ANSWERS]
    answers_table.replace(original_df)
    replay(env, facts.keep_answers, schemas.ANSWER_LINES)
    upserted_df = (
        answers_table.stored()
        .filter("file_name IS NOT NULL")
        .select(*answers_table.spec.columns)
    )
    return with_change_action(upserted_df, original_df, answers_table.spec.key).filter(
        "action != 'unchanged'"
    )


def stream_hourly_test_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers, students and correct answers per test and hour, after deduplicating double clicks."""
    env = Environment.trial(spark, data_dir)
    replay(env, monitors.keep_hourly_activity, schemas.ANSWERS)
    return env.warehouse[schemas.HOURLY_ACTIVITY].read()


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session into activity windows separated by inactivity gaps of over ten minutes."""
    env = Environment.trial(spark, data_dir)
    replay(env, monitors.keep_activity_spells, schemas.ANSWERS)
    return env.warehouse[schemas.ACTIVITY_SPELLS].read()


def stream_unsubmitted_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find expired sessions with no submission between their start and expiry times."""
    env = Environment.trial(spark, data_dir)
    replay(
        env, monitors.keep_unsubmitted_sessions, schemas.SESSIONS, schemas.SUBMISSIONS
    )
    return monitors.find_expired_unsubmitted_sessions(env.warehouse, as_of)

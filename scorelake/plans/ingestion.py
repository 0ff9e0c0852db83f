"""Warehouse setup and raw data ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.jobs import ingest
from scorelake.jobs.environment import Environment
from scorelake.jobs.setup import WAREHOUSE_TABLES, set_up_warehouse
from scorelake.operators.frames import (
    split_into_batches,
    union_by_name,
    with_change_action,
)


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run warehouse setup twice to exercise idempotency, and return each table's column and row counts."""
    env = Environment.trial(spark, data_dir)
    set_up_warehouse(env)
    set_up_warehouse(env)
    tables = {spec.name: env.warehouse[spec].read() for spec in WAREHOUSE_TABLES}
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )


def ingest_answer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV lines into a typed, deduplicated answers table and quarantine invalid lines."""
    env = Environment.trial(spark, data_dir)
    ingest.ingest_answer_lines(env.warehouse, env.sources().answer_lines)
    return (
        env.warehouse[schemas.ANSWERS]
        .stored()
        .select(*schemas.ANSWERS.columns, "file_name")
    )


def reject_bad_answer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that fail schema validation and return them with the rejection reason."""
    env = Environment.trial(spark, data_dir)
    ingest.quarantine_lines(env.warehouse, env.sources().answer_lines)
    return env.warehouse[schemas.REJECTED_LINES].read().drop("received_at")


def extract_enriched_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every answer, enriched with its grade, session timestamps and the student's submission."""
    env = Environment.trial(spark, data_dir)
    ingest.stage_enriched_answers(env.warehouse, env.sources())
    return env.warehouse[schemas.ENRICHED_ANSWERS].read()


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert session change extracts in batches and return each session with its change action."""
    env = Environment.trial(spark, data_dir)
    sources = env.sources()
    sessions_table = env.warehouse[schemas.SESSIONS]
    sessions_table.replace(sources.sessions)
    for batch in split_into_batches(sources.session_updates, "extracted_at"):
        ingest.apply_session_updates(env.warehouse, batch)
    return with_change_action(
        sessions_table.stored(), sources.sessions, sessions_table.spec.key
    )

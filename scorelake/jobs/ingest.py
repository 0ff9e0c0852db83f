"""Ingestion of raw data into the warehouse, with invalid records quarantined."""

from pyspark.sql import DataFrame

from scorelake import schemas
from scorelake.operators.answer_lines import (
    DELIVERY_ORDER,
    find_malformed_lines,
    parse_answer_lines,
)
from scorelake.operators.frames import keep_latest
from scorelake.operators.interactions import enriched_answers
from scorelake.operators.quality import inconsistent_answers
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse


def ingest_answer_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert valid lines into ``answers`` and quarantine malformed lines in ``rejected_lines``.

    Each stored answer records the delivery it came from, so the latest version is kept even if
    files are loaded out of order or more than once.
    """
    quarantine_lines(warehouse, lines)
    answers_table = warehouse[schemas.ANSWERS]
    answers_table.merge(
        parse_answer_lines(lines),
        lambda df: keep_latest(df, answers_table.spec.key, DELIVERY_ORDER),
    )


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge malformed lines into ``rejected_lines``, dropping duplicates."""
    warehouse[schemas.REJECTED_LINES].merge(
        find_malformed_lines(lines), lambda df: df.distinct()
    )


def apply_session_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert extracts of changed sessions into ``sessions``. An older extract never overwrites a newer one."""
    warehouse[schemas.SESSIONS].merge(
        updates, lambda df: keep_latest(df, schemas.SESSIONS.key, ["extracted_at"])
    )


def stage_enriched_answers(warehouse: Warehouse, sources: Sources) -> None:
    """Overwrite ``enriched_answers`` with every answer and its grade, session times and submission."""
    enriched = enriched_answers(
        sources.answers, sources.questions, sources.sessions, sources.submissions
    )
    warehouse[schemas.ENRICHED_ANSWERS].replace(enriched)


def validate_answers(warehouse: Warehouse, sources: Sources) -> None:
    """Split the answers into ``valid_answers`` and ``rejected_answers``."""
    rejected_table = warehouse[schemas.REJECTED_ANSWERS]
    rejected_table.replace(
        inconsistent_answers(
            sources.answers,
            sources.students,
            sources.tests,
            sources.questions,
            sources.sessions,
        )
    )
    warehouse[schemas.VALID_ANSWERS].replace(
        sources.answers.join(rejected_table.read(), "answer_id", "left_anti")
    )

"""Streaming jobs for real-time activity monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorelake import schemas
from scorelake.functions.predicates import all_not_null, is_expired
from scorelake.jobs.environment import Environment
from scorelake.operators.arrivals import hourly_activity, deduplicate_answers
from scorelake.operators.frames import union_by_name
from scorelake.operators.keys import KeySet
from scorelake.operators.sessions import (
    build_activity_fragments,
    merge_spells,
    with_submitted_flag,
)
from scorelake.schemas import ATTEMPT_KEY
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming.runner import start_stream


def keep_hourly_activity(
    env: Environment, stream_sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Recompute activity for each test and hour with new answers. Double-click duplicates may span micro-batches."""
    activity_table = env.warehouse[schemas.HOURLY_ACTIVITY]
    distinct_answers_table = env.warehouse[schemas.DISTINCT_ANSWERS]

    def process_batch(answers_df: DataFrame, batch_name: str) -> None:
        deduplicated_df = deduplicate_answers(answers_df)
        distinct_answers_table.append(deduplicated_df, batch_name)
        affected_keys = KeySet.of(deduplicated_df, activity_table.spec.key)
        activity_table.upsert(
            hourly_activity(
                distinct_answers_table.matching(affected_keys), env.sources().questions
            ),
            affected_keys,
        )

    return start_stream(
        env.warehouse,
        activity_table.spec.name,
        stream_sources.answers,
        process_batch,
        every,
        ledger=distinct_answers_table,
    )


def keep_activity_spells(
    env: Environment, stream_sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Extend, insert or merge the stored activity spells of sessions with new answers."""
    spells_table = env.warehouse[schemas.ACTIVITY_SPELLS]

    def process_batch(answers_df: DataFrame, batch_name: str) -> None:
        spells_table.merge(
            build_activity_fragments(answers_df), merge_spells, batch_name
        )

    return start_stream(
        env.warehouse,
        spells_table.spec.name,
        stream_sources.answers,
        process_batch,
        every,
        ledger=spells_table,
    )


def keep_unsubmitted_sessions(
    env: Environment, stream_sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of sessions during which no submission was made, regardless of event arrival order.

    Open sessions are included, since no event arrives when a session expires.
    Use :func:`find_expired_unsubmitted_sessions` to read only the expired ones.
    """
    unsubmitted_table = env.warehouse[schemas.UNSUBMITTED_SESSIONS]
    submit_times_table = env.warehouse[schemas.SUBMIT_TIMES]

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        submit_times_table.append(
            batch_df.filter(all_not_null("submit_time")), batch_name
        )
        affected_keys = KeySet.of(batch_df, ATTEMPT_KEY)
        new_sessions_df = batch_df.filter(all_not_null("session_id")).select(
            *unsubmitted_table.spec.columns
        )
        sessions_df = union_by_name(
            [new_sessions_df, unsubmitted_table.matching(affected_keys)]
        ).distinct()
        flagged_df = with_submitted_flag(
            sessions_df, submit_times_table.matching(affected_keys)
        )
        unsubmitted_table.upsert(flagged_df.filter("NOT submitted"), affected_keys)

    sessions_df = stream_sources.sessions.filter(
        all_not_null(*unsubmitted_table.spec.columns)
    ).select(*unsubmitted_table.spec.columns)
    submissions_df = stream_sources.submissions.filter(
        all_not_null(*submit_times_table.spec.columns)
    ).select(*submit_times_table.spec.columns)
    events_df = union_by_name([sessions_df, submissions_df])
    return start_stream(
        env.warehouse,
        unsubmitted_table.spec.name,
        events_df,
        process_batch,
        every,
        ledger=submit_times_table,
    )


def find_expired_unsubmitted_sessions(
    warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Return sessions that expired before ``as_of`` with no submission made during the session."""
    return warehouse[schemas.UNSUBMITTED_SESSIONS].read().filter(is_expired(as_of))

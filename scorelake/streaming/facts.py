"""Streaming jobs that maintain the answers table and the three fact tables.

``stream_sources`` provides the streaming inputs; lookup tables are reloaded from the environment for
every micro-batch. Maintain each fact table with either its stream or its hourly load, never both.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorelake import schemas
from scorelake.jobs.environment import Environment
from scorelake.jobs.facts import (
    build_hourly_progress,
    refresh_funnels,
    refresh_summaries,
)
from scorelake.jobs.ingest import ingest_answer_lines
from scorelake.operators.funnels import funnel_events, participation
from scorelake.operators.interactions import (
    build_hourly_interactions,
    merge_hourly_parts,
    explode_hourly_parts,
)
from scorelake.operators.keys import prune_to_referenced_range
from scorelake.session import checkpoint
from scorelake.sources.tables import Sources
from scorelake.streaming.runner import start_stream


def keep_answers(
    env: Environment, stream_sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming answer file lines into the answers table and quarantine invalid ones."""

    def process_batch(lines_df: DataFrame, _batch_name: str) -> None:
        ingest_answer_lines(env.warehouse, lines_df)

    return start_stream(
        env.warehouse,
        schemas.ANSWERS.name,
        stream_sources.answer_lines,
        process_batch,
        every,
    )


def keep_interaction_fact(
    env: Environment, stream_sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of answers into the interaction fact rows for its students and questions."""
    fact_table = env.warehouse[schemas.INTERACTION_FACT]

    def process_batch(answers_df: DataFrame, batch_name: str) -> None:
        interactions_df = build_hourly_interactions(
            answers_df, *prune_to_referenced_range(answers_df, env.sources().questions)
        )
        fact_table.merge(
            interactions_df,
            lambda df: merge_hourly_parts(explode_hourly_parts(df)),
            batch_name,
        )

    return start_stream(
        env.warehouse,
        fact_table.spec.name,
        stream_sources.answers,
        process_batch,
        every,
        ledger=fact_table,
    )


def keep_summary_fact(
    env: Environment, stream_sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Append attempt progress for each micro-batch of answers and refresh the affected attempts' summaries."""
    progress_table = env.warehouse[schemas.ATTEMPT_PROGRESS]

    def process_batch(answers_df: DataFrame, batch_name: str) -> None:
        sources = env.sources()
        progress_df = checkpoint(
            build_hourly_progress(
                answers_df,
                *prune_to_referenced_range(
                    answers_df, sources.questions, sources.sessions
                )
            )
        )
        progress_table.append(progress_df, batch_name)
        refresh_summaries(env.warehouse, sources, progress_df)

    return start_stream(
        env.warehouse,
        schemas.SUMMARY_FACT.name,
        stream_sources.answers,
        process_batch,
        every,
        ledger=progress_table,
    )


def keep_funnel_fact(
    env: Environment, stream_sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Recompute the funnel for every test that receives a session, submission or answer, regardless of age.

    Tests without activity are initialised with zero counts when the stream starts.
    """
    fact_table = env.warehouse[schemas.FUNNEL_FACT]
    participation_table = env.warehouse[schemas.PARTICIPATION]

    def recompute_funnels(tests_df: DataFrame) -> None:
        refresh_funnels(
            env.warehouse,
            checkpoint(tests_df),
            env.sources().questions,
            participation_table.read(),
        )

    def process_batch(events_df: DataFrame, batch_name: str) -> None:
        participation_table.append(participation(events_df), batch_name)
        recompute_funnels(
            env.sources().tests.join(
                events_df.select("test_id").distinct(), "test_id", "left_semi"
            )
        )

    recompute_funnels(
        env.sources().tests.join(fact_table.read(), "test_id", "left_anti")
    )
    events_df = funnel_events(
        stream_sources.sessions, stream_sources.submissions, stream_sources.answers
    )
    return start_stream(
        env.warehouse,
        fact_table.spec.name,
        events_df,
        process_batch,
        every,
        ledger=participation_table,
    )

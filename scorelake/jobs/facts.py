"""Full and incremental loads for the fact tables.

Loads are idempotent: reloading the same or an overlapping window never double-counts an answer,
and picks up any answers that have arrived since.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.functions.predicates import all_not_null
from scorelake.functions.times import TimeWindow, truncate_to_hour, timestamp_literal
from scorelake.operators.attempts import (
    accuracy_fact,
    attempt_progress,
    summary_fact,
    with_latest_submission,
)
from scorelake.operators.frames import union_by_name
from scorelake.operators.funnels import engagement_funnel, funnel_events, participation
from scorelake.operators.interactions import (
    compact_interactions,
    build_hourly_interactions,
    build_interactions_with_hours,
    merge_hourly_parts,
    explode_hourly_parts,
)
from scorelake.operators.keys import KeySet
from scorelake.operators.submissions import submission_funnel
from scorelake.schemas import ATTEMPT_KEY, BIGINT, INTERACTION_KEY
from scorelake.session import (
    COMPACT_PARQUET_OPTIONS,
    checkpoint,
    setting,
    write_scratch_table,
)
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse

_FIRST = "first_answer_time"
_LAST = "last_answer_time"


class Extract:
    """A window's input rows, materialized once from the source. ``ids`` holds the row count and ID ranges."""

    def __init__(self, df: DataFrame, window: TimeWindow) -> None:
        self.rows = write_scratch_table(df, **COMPACT_PARQUET_OPTIONS)
        self.window = window
        self.ids = KeySet(
            self.rows, [field.name for field in df.schema if field.dataType == BIGINT]
        )

    def referenced(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` on its first column to the ID range referenced by this extract."""
        return df.filter(self.ids.in_range(df.columns[0]))


def build_interactions(warehouse: Warehouse, sources: Sources) -> None:
    """Fully rebuild the question interaction fact from all answers."""
    with _prefer_sort_aggregate(warehouse):
        warehouse[schemas.INTERACTION_FACT].replace(
            build_interactions_with_hours(sources.answers, sources.questions)
        )


def upsert_interactions(
    warehouse: Warehouse, sources: Sources, answers: Extract
) -> None:
    """Upsert a window's answers into the question interaction fact.

    Replaces the window's hourly partial aggregates in the stored rows without reading any other answers.
    Rows from earlier loads of the window are also recomputed, since a correction may have moved their answers.
    """
    fact_table = warehouse[schemas.INTERACTION_FACT]
    window = answers.window
    questions = answers.referenced(sources.questions)
    # Large extracts use attempt keys, which are far fewer than interaction keys. Unaffected rows pass through unchanged.
    keys = (
        KeySet(answers.rows, INTERACTION_KEY)
        if answers.ids.few
        else KeySet.of(answers.rows, ATTEMPT_KEY)
    )

    def recompute(existing: DataFrame) -> DataFrame:
        return build_interactions_with_hours(
            answers.rows,
            questions,
            explode_hourly_parts(existing).filter(~window.contains(_FIRST)),
        )

    fact_table.revise(
        keys,
        recompute,
        stale=_overlaps_window(window),
        focus=TimeWindow.since(window.start),
    )


def rebuild_interactions(
    warehouse: Warehouse, sources: Sources, answers: DataFrame
) -> None:
    """Merge ``answers``, a subset of the source answers, into the interaction fact without double-counting.

    Used for late-arriving answers. Only the partial aggregates for the affected keys and hours are rebuilt.
    """

    def merge_partials(df: DataFrame) -> DataFrame:
        same_hour_window = (
            Window.partitionBy(*INTERACTION_KEY)
            .orderBy(truncate_to_hour(_FIRST))
            .rangeBetween(0, 0)
        )
        partials = explode_hourly_parts(df).withColumn(
            "rebuilt", F.bool_or("fresh").over(same_hour_window)
        )
        return merge_hourly_parts(partials.filter("fresh OR rebuilt IS NULL"))

    keys = _get_hourly_keys(answers, INTERACTION_KEY)
    if keys.count:
        updates = build_hourly_interactions(
            _read_answers_for_keys(sources, keys),
            sources.questions.filter(keys.in_range("question_id")),
        )
        with _prefer_sort_aggregate(warehouse):
            warehouse[schemas.INTERACTION_FACT].merge(
                updates.withColumn("fresh", F.lit(True)), merge_partials
            )


def build_summaries(warehouse: Warehouse, sources: Sources) -> None:
    """Fully rebuild the attempt progress table and the test summary fact from all answers."""
    progress_table = warehouse[schemas.ATTEMPT_PROGRESS]
    progress_table.replace(
        build_hourly_progress(sources.answers, sources.questions, sources.sessions)
    )
    warehouse[schemas.SUMMARY_FACT].replace(
        summary_fact(progress_table.read(), sources.submissions)
    )


def upsert_summaries(warehouse: Warehouse, sources: Sources, answers: Extract) -> None:
    """Upsert a window's answers into the test summary fact.

    Replaces the window's hours in the much smaller progress table and recomputes the summary of each attempt
    that has, or previously had, answers in the window. No answers outside the window are read. Progress is
    written last so that a retry after a partial failure still finds the attempts that lost answers.
    """
    progress_table = warehouse[schemas.ATTEMPT_PROGRESS]
    window = answers.window
    new_progress = checkpoint(
        build_hourly_progress(
            answers.rows,
            *map(answers.referenced, (sources.questions, sources.sessions))
        )
    )
    keys = KeySet.of(
        union_by_name(
            [new_progress, progress_table.read(window).filter(window.contains(_FIRST))]
        ),
        ATTEMPT_KEY,
    )
    merged_progress = union_by_name(
        [new_progress, progress_table.matching(keys).filter(~window.contains(_FIRST))]
    )
    warehouse[schemas.SUMMARY_FACT].upsert(
        summary_fact(merged_progress, keys.matching(sources.submissions)), keys
    )
    progress_table.replace_window(new_progress, window)


def rebuild_summaries(
    warehouse: Warehouse, sources: Sources, answers: DataFrame
) -> None:
    """Merge ``answers``, a subset of the source answers, into the summary fact without double-counting.

    Only the progress rows for the affected attempts and hours are rebuilt.
    """
    keys = _get_hourly_keys(answers, ATTEMPT_KEY)
    if keys.count:
        progress = build_hourly_progress(
            _read_answers_for_keys(sources, keys), sources.questions, sources.sessions
        )
        warehouse[schemas.ATTEMPT_PROGRESS].upsert(progress, keys)
        refresh_summaries(warehouse, sources, keys.rows)


def refresh_summaries(
    warehouse: Warehouse, sources: Sources, attempts: DataFrame
) -> None:
    """Recompute the summaries of the given attempts from their stored progress and latest submission."""
    keys = KeySet.of(attempts, ATTEMPT_KEY)
    progress = warehouse[schemas.ATTEMPT_PROGRESS].matching(keys)
    warehouse[schemas.SUMMARY_FACT].upsert(
        summary_fact(progress, keys.matching(sources.submissions)), keys
    )


def update_summary_submissions(
    warehouse: Warehouse, sources: Sources, submissions: Extract
) -> None:
    """Update the existing summaries of submitted attempts with their latest submission. No rows are inserted."""
    fact_table = warehouse[schemas.SUMMARY_FACT]
    if fact_table.exists():
        keys = KeySet(submissions.rows, ATTEMPT_KEY)
        existing = fact_table.matching(keys).drop(
            "test_submit_time", "completion_status"
        )
        fact_table.upsert(
            with_latest_submission(existing, keys.matching(sources.submissions)), keys
        )


def build_hourly_progress(
    answers: DataFrame, questions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Aggregate attempt progress at hourly grain, so that any hour can be replaced independently."""
    return attempt_progress(
        answers, questions, sessions, truncate_to_hour("answered_at").alias("hour")
    )


def upsert_funnels(warehouse: Warehouse, sources: Sources, tests: Extract) -> None:
    """Upsert the engagement funnels of tests that open in the window, using all activity to date."""
    events = funnel_events(sources.sessions, sources.submissions, sources.answers)
    refresh_funnels(warehouse, tests.rows, sources.questions, events)


def refresh_funnels(
    warehouse: Warehouse, tests: DataFrame, questions: DataFrame, events: DataFrame
) -> None:
    """Recompute the funnels for ``tests``, which must be checkpointed, from the funnel events of all tests."""
    keys = KeySet(tests, schemas.FUNNEL_FACT.key)
    if keys.count:
        funnels = engagement_funnel(
            tests, keys.matching(questions), keys.matching(participation(events))
        )
        warehouse[schemas.FUNNEL_FACT].upsert(funnels, keys)


def rebuild_submission_funnel(warehouse: Warehouse, sources: Sources) -> None:
    """Rebuild the submission funnel fact: submissions, completion rate and time to submit per test."""
    warehouse[schemas.SUBMISSION_FUNNEL_FACT].replace(
        submission_funnel(sources.submissions, sources.sessions)
    )


def rebuild_accuracy_fact(warehouse: Warehouse, sources: Sources) -> None:
    """Rebuild the accuracy fact: a graded summary per student and test."""
    accuracy = accuracy_fact(
        sources.answers, sources.questions, sources.sessions, sources.submissions
    )
    warehouse[schemas.ACCURACY_FACT].replace(accuracy)


def compact_appended_interactions(warehouse: Warehouse) -> None:
    """Compact the append-loaded interaction fact to one row per key, without reading any other table."""
    appended_table = warehouse[schemas.APPENDED_INTERACTIONS]
    appended_table.replace(compact_interactions(appended_table.stored()))


def _prefer_sort_aggregate(warehouse: Warehouse) -> AbstractContextManager[None]:
    """Let Spark use a sort aggregate to merge hourly partial aggregates that are already sorted by key.

    The object hash aggregate used for lists would sort them twice more while the task still holds the upstream sort.
    """
    return setting(
        warehouse.spark, "spark.sql.execution.replaceHashWithSortAgg", "true"
    )


def _overlaps_window(window: TimeWindow) -> Column:
    """Check whether an interaction's time range overlaps the window, and so may have answers in it."""
    return (F.col(_FIRST) < timestamp_literal(window.end)) & (
        F.col(_LAST) >= timestamp_literal(window.start)
    )


def _get_hourly_keys(answers: DataFrame, key_columns: Sequence[str]) -> KeySet:
    valid_answers = answers.filter(all_not_null(*key_columns, "answered_at"))
    return KeySet.of(
        valid_answers.withColumn("hour", truncate_to_hour("answered_at")),
        [*key_columns, "hour"],
    )


def _read_answers_for_keys(sources: Sources, hourly_keys: KeySet) -> DataFrame:
    """Read the source answers that match ``hourly_keys`` on both key and hour."""
    window = TimeWindow.covering(
        *hourly_keys.rows.agg(F.min("hour"), F.max("hour")).first()
    )
    return hourly_keys.matching(
        sources.within(schemas.ANSWERS, window).withColumn(
            "hour", truncate_to_hour("answered_at")
        )
    ).drop("hour")

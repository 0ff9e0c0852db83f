"""Repair jobs for the answer fact tables: merge late-arriving data, backfill gaps and apply answer key corrections.

Each repair is idempotent and rewrites only the affected data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake import schemas
from scorelake.functions.predicates import matches_answer_key
from scorelake.jobs.environment import Environment
from scorelake.jobs.facts import rebuild_interactions, rebuild_summaries
from scorelake.jobs.run_log import record_successes
from scorelake.operators.arrivals import find_out_of_order_answers
from scorelake.operators.directory import LookupTable
from scorelake.operators.frames import union_by_name
from scorelake.operators.interactions import (
    filter_attributable_answers,
    merge_hourly_parts,
    explode_hourly_parts,
)
from scorelake.operators.joins import lookup
from scorelake.operators.keys import KeySet
from scorelake.operators.run_history import (
    filter_answers_in_windows,
    compute_coverage_intervals,
)
from scorelake.schemas import TableSpec
from scorelake.session import write_scratch_table
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse


def merge_late_answers(warehouse: Warehouse, sources: Sources) -> None:
    """Update both fact tables with late-arriving answers whose hour may already have been loaded.

    Answer IDs increase in arrival order, so only IDs above the previous merge's watermark are checked.
    """
    watermark_table = warehouse[schemas.LATE_MERGE_MARK]
    watermark = watermark_table.read().first()
    new_answers_df = (
        sources.answers.filter(F.col("answer_id") > watermark.answer_id)
        if watermark
        else sources.answers
    )
    # The watermark row represents all previously processed answers.
    arrivals_df = union_by_name([new_answers_df, watermark_table.read()])
    next_watermark_df = write_scratch_table(
        arrivals_df.agg(
            *(F.max(name).alias(name) for name in watermark_table.spec.columns)
        )
    )
    max_answer_id = next_watermark_df.first().answer_id
    if max_answer_id is None or (watermark and max_answer_id == watermark.answer_id):
        return

    late_df = write_scratch_table(
        find_out_of_order_answers(
            arrivals_df.filter(F.col("answer_id") <= max_answer_id)
        )
    )
    rebuild_interactions(warehouse, sources, late_df)
    rebuild_summaries(warehouse, sources, late_df)
    watermark_table.replace(next_watermark_df)


def backfill_gaps(env: Environment) -> DataFrame:
    """Backfill the uncovered time windows between each job's successful runs and record them in the run log.

    Returns:
        One row per job and gap, with counts of the ``recovered_answers``, the ``fact_rows`` they belong to,
        the ``new_rows`` among those fact rows, and the ``stored_answers`` in those fact rows after the backfill.
    """
    sources = env.sources()
    coverage_df = write_scratch_table(
        compute_coverage_intervals(env.warehouse[schemas.ETL_RUNS].read())
    )
    question_lookup = LookupTable(sources.questions.select("question_id").distinct())
    reports = []
    for spec, rebuild, count_column, required_dfs in (
        (schemas.INTERACTION_FACT, rebuild_interactions, "answer_count", []),
        (
            schemas.SUMMARY_FACT,
            rebuild_summaries,
            "questions_answered",
            [sources.sessions],
        ),
    ):
        job_coverage_df = coverage_df.filter(F.col("job_name") == spec.name)
        gaps_df = job_coverage_df.filter("NOT covered")
        missed_df = question_lookup.lookup(
            filter_answers_in_windows(
                filter_attributable_answers(sources.answers), gaps_df
            )
        )
        for required_df in required_dfs:
            # Avoid a semi join: Spark would push it below the gap filter, then shuffle and sort all answers.
            missed_df = lookup(
                missed_df,
                required_df.select(required_df.columns[0]).distinct(),
                required_df.columns[0],
            )
        missed_df = write_scratch_table(missed_df)
        before_df = env.warehouse[spec].read()
        if not gaps_df.isEmpty():
            # Hours are rebuilt in full, but must exclude answers from before the first run or after the last.
            in_range_df = filter_answers_in_windows(
                sources.answers, job_coverage_df
            ).drop("window_start")
            rebuild(
                env.warehouse.for_repairs(),
                sources.replacing(answers=in_range_df),
                missed_df,
            )
            record_successes(env.warehouse, gaps_df)
        reports.append(
            _build_gap_report(
                gaps_df,
                missed_df,
                spec,
                before_df,
                env.warehouse[spec].read(),
                count_column,
            )
        )
    return union_by_name(reports)


def regrade(env: Environment, corrections_df: DataFrame) -> None:
    """Regrade both fact tables using corrected answer keys (``question_id`` and ``correct_option``).

    Corrections are persisted and also apply to future loads. The latest correction for a question takes precedence.
    """
    corrections_df = write_scratch_table(
        corrections_df.select(*schemas.KEY_CORRECTIONS.columns).distinct()
    )
    question_keys = KeySet.of(corrections_df, ["question_id"])
    if question_keys.count < corrections_df.count():
        raise ValueError("a question has several corrected keys")
    if not question_keys.count:
        return
    env.warehouse[schemas.KEY_CORRECTIONS].upsert(corrections_df, question_keys)

    warehouse = env.warehouse.for_repairs()
    fact_table = warehouse[schemas.INTERACTION_FACT]
    progress_table = warehouse[schemas.ATTEMPT_PROGRESS]
    hourly_df = LookupTable(corrections_df).lookup(
        explode_hourly_parts(fact_table.matching(question_keys))
    )
    fact_table.upsert(
        merge_hourly_parts(
            hourly_df.withColumn(
                "is_correct", matches_answer_key("final_answer_option")
            )
        ),
        question_keys,
    )

    # Scores include every answer, so regrade all loaded hours of the affected attempts.
    sources = env.sources()
    loaded_hours_df = progress_table.matching(
        KeySet.of(question_keys.matching(sources.answers), schemas.ATTEMPT_KEY)
    )
    rebuild_summaries(
        warehouse,
        sources,
        loaded_hours_df.withColumnRenamed("first_answer_time", "answered_at"),
    )


def _build_gap_report(
    gaps_df: DataFrame,
    missed_df: DataFrame,
    spec: TableSpec,
    before_df: DataFrame,
    after_df: DataFrame,
    count_column: str,
) -> DataFrame:
    key_columns = list(spec.key)
    # Both fact snapshots hold the full history, so prefilter to potentially affected rows before joining.
    affected_keys = KeySet(missed_df, key_columns)
    before_df, after_df = (
        affected_keys.split(snapshot_df)[0] for snapshot_df in (before_df, after_df)
    )
    affected_df = (
        missed_df.groupBy("window_start", *key_columns)
        .count()
        .join(after_df, key_columns)
    )
    metrics_df = (
        affected_df.join(
            before_df.select(*key_columns, F.lit(True).alias("known")),
            key_columns,
            "left",
        )
        .groupBy("window_start")
        .agg(
            F.sum("count").alias("recovered_answers"),
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("known").isNull()).alias("new_rows"),
            F.sum(count_column).alias("stored_answers"),
        )
    )
    report_df = gaps_df.join(metrics_df, "window_start", "left").fillna(0)
    gap_bounds = F.col("window_start").alias("gap_start"), F.col("window_end").alias(
        "gap_end"
    )
    return report_df.select("job_name", *gap_bounds, *metrics_df.columns[1:])

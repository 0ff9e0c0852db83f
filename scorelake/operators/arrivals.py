"""Hourly input volume and analysis of late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.predicates import all_not_null
from scorelake.functions.times import (
    HOUR,
    truncate_to_hour,
    hours_between,
    timestamp_literal,
)
from scorelake.operators.frames import union_by_name
from scorelake.operators.interactions import grade_answers
from scorelake.operators.joins import lookup
from scorelake.operators.keys import KeySet
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.session import checkpoint, write_scratch_table


def count_answers_per_hour(answers: DataFrame) -> DataFrame:
    return _count_rows_per_hour(answers, "answered_at", "answer_rows")


def hourly_input_volume(answers: DataFrame, tests: DataFrame) -> DataFrame:
    """Count the answers given and the tests opened in every hour that has either."""
    test_counts = _count_rows_per_hour(tests, "start_time", "test_rows")
    return (
        count_answers_per_hour(answers)
        .join(test_counts, "window_start", "full")
        .fillna(0)
    )


def with_arrival_time(
    df: DataFrame, delivery_log: DataFrame, event_time_column: str
) -> DataFrame:
    """Add ``arrived_at``: the earliest time logged for the row's id in ``delivery_log``, or else its event time."""
    key = delivery_log.columns[0]
    joined = df.join(
        delivery_log.groupBy(key).agg(F.min("arrived_at").alias("arrived_at")),
        key,
        "left",
    )
    return joined.withColumn("arrived_at", F.coalesce("arrived_at", event_time_column))


def filter_arrived_before(
    df: DataFrame, delivery_log: DataFrame, event_time_column: str, cutoff: datetime
) -> DataFrame:
    """Return the rows that arrived before ``cutoff``, as defined by :func:`with_arrival_time`.

    A row always qualifies if its event time and all its deliveries precede the cutoff, so only the
    remaining rows need their deliveries looked up.
    """
    key = delivery_log.columns[:1]
    cutoff_time = timestamp_literal(cutoff)
    is_before_cutoff = (F.col(event_time_column) < cutoff_time).eqNullSafe(True)
    min_id, max_id, all_before_cutoff = df.agg(
        F.min(*key), F.max(*key), F.every(is_before_cutoff)
    ).first()
    # This filter drops no rows. When df is a time window of a table, it enables data skipping, which works on ids but not times.
    df = df.filter(F.col(*key).between(min_id, max_id) | F.col(*key).isNull())

    delivered_since = KeySet(
        checkpoint(
            delivery_log.filter(F.col("arrived_at") >= cutoff_time).select(*key)
        ),
        key,
    ).matching(df, key)
    candidate_keys = KeySet.of(
        (
            delivered_since
            if all_before_cutoff
            else union_by_name([delivered_since, df.filter(~is_before_cutoff)])
        ),
        key,
    )
    deliveries = candidate_keys.split(delivery_log)[0]
    is_on_time = F.col("arrived_at") < cutoff_time
    if candidate_keys.few:
        # Only the first delivery of each id is broadcast, and all rows are filtered in a single pass.
        return (
            with_arrival_time(df, F.broadcast(deliveries), event_time_column)
            .filter(is_on_time)
            .select(*df.columns)
        )
    candidates, non_candidates = candidate_keys.split(df)
    candidate_arrivals = with_arrival_time(candidates, deliveries, event_time_column)
    return union_by_name(
        [
            non_candidates.filter(is_before_cutoff),
            candidate_arrivals.filter(is_on_time).drop("arrived_at"),
        ]
    )


def find_late_answers(answers: DataFrame) -> DataFrame:
    """Return the answers that arrived after an answer whose event time is more than an hour later."""
    watermarked = _with_max_event_time(
        answers.filter(all_not_null("answered_at")).select("answer_id", "answered_at")
    )
    late_answers = watermarked.filter(
        F.col("front") - F.col("answered_at") > F.lit(HOUR)
    )
    return KeySet.of(late_answers, ["answer_id"]).matching(answers, ["answer_id"])


def find_out_of_order_answers(answers: DataFrame) -> DataFrame:
    """Return the answers that arrived after an answer from a later clock hour, and so may have missed their hourly load.

    The result is a superset of :func:`find_late_answers` and is far cheaper to compute, as the answers aren't sorted.
    """
    return _filter_out_of_order(answers, _get_first_arrival_per_hour(answers))


def compute_lateness_distribution(answers: DataFrame) -> DataFrame:
    """Count answers by clock hours of lateness, with the cumulative share that a lookback of that length would cover.

    Only an hour's first arrival can advance the high-water mark to that hour, so the late answers are
    sorted together with those rows only. The unpartitioned window holds one row per ``hours_late`` value.
    """
    first_arrivals = _get_first_arrival_per_hour(answers)
    late_answers = _filter_out_of_order(answers, first_arrivals).select(
        "answer_id", "answered_at", F.lit(True).alias("is_late")
    )
    timeline = checkpoint(union_by_name([first_arrivals, late_answers]))

    hours_late = hours_between(
        truncate_to_hour("answered_at"), truncate_to_hour("front")
    ).alias("hours_late")
    late_counts = (
        _with_max_event_time(timeline)
        .filter("is_late")
        .groupBy(hours_late)
        .agg(F.count("*").alias("answer_rows"))
    )
    on_time_counts = timeline.agg(
        F.lit(0).alias("hours_late"),
        (F.sum("answers") - F.count("is_late")).alias("answer_rows"),
    )
    counts = union_by_name([late_counts, on_time_counts.filter("answer_rows > 0")])

    cumulative_window = Window.orderBy("hours_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("answer_rows").over(cumulative_window) / F.sum(
        "answer_rows"
    ).over(total_window)
    return counts.withColumn("share_covered", cumulative_share)


def deduplicate_answers(answers: DataFrame) -> DataFrame:
    """Deduplicate the answers that have a test and a timestamp, ignoring ``answer_id``, and add ``hour_start``."""
    valid_answers = answers.filter(all_not_null("test_id", "answered_at")).drop(
        "answer_id"
    )
    return valid_answers.distinct().withColumn(
        "hour_start", truncate_to_hour("answered_at")
    )


def hourly_activity(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Count answers, students and correct answers per test and clock hour. Duplicates, such as double clicks, count once."""
    return (
        grade_answers(deduplicate_answers(answers), questions, how="left")
        .groupBy("test_id", "hour_start")
        .agg(
            F.count("*").alias("answer_count"),
            F.count_distinct("student_id").alias("students"),
            F.count_if("is_correct").alias("correct_count"),
        )
    )


def _count_rows_per_hour(
    df: DataFrame, time_column: str, output_column: str
) -> DataFrame:
    return (
        df.filter(all_not_null(time_column))
        .groupBy(truncate_to_hour(time_column).alias("window_start"))
        .agg(F.count("*").alias(output_column))
    )


def _get_first_arrival_per_hour(answers: DataFrame) -> DataFrame:
    """Return the minimum ``answer_id`` and the number of ``answers`` per clock hour, keyed by ``answered_at``.

    The result is materialised so that Spark knows it is small before shuffling the answers to join with it.
    """
    by_hour = answers.filter(all_not_null("answered_at")).groupBy(
        truncate_to_hour("answered_at").alias("answered_at")
    )
    return write_scratch_table(
        by_hour.agg(
            F.min("answer_id").alias("answer_id"), F.count("*").alias("answers")
        )
    )


def _filter_out_of_order(answers: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """Keep the answers that arrived after the first arrival of any later hour. The window holds one row per hour."""
    later_hours_window = Window.orderBy(F.desc("answered_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hour_cutoffs = first_arrivals.select(
        "answered_at", F.min("answer_id").over(later_hours_window)
    ).toDF("hour", "closed_by")
    joined = lookup(
        answers.withColumn("hour", truncate_to_hour("answered_at")),
        hour_cutoffs,
        "hour",
    )
    return joined.filter("answer_id > closed_by").select(*answers.columns)


def _with_max_event_time(arrivals: DataFrame) -> DataFrame:
    """Add the high-water mark as ``front``: the maximum event time among the rows with a lower ``answer_id``."""
    return with_preceding_aggregates(
        arrivals, [], ["answer_id"], maxima={"front": F.col("answered_at")}
    )

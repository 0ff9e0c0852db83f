"""Item analysis: distractors, answer changes, dwell times, discrimination and test reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.measures import widen_count, zero_if_negligible
from scorelake.functions.predicates import all_not_null, matches_answer_key
from scorelake.functions.text import json_entries
from scorelake.functions.times import mean_seconds, seconds_between
from scorelake.operators.attempts import compute_attempt_points
from scorelake.operators.interactions import filter_attributable_answers, grade_answers
from scorelake.operators.joins import lookup
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.schemas import ATTEMPT_KEY, INTERACTION_KEY
from scorelake.session import checkpoint

COMMON_MISTAKE_SHARE = 0.001

_ANSWER_ORDER = ("answered_at", "answer_id")


def explode_options(questions: DataFrame) -> DataFrame:
    """Explode ``options`` into one row per question and option key. Duplicate keys keep their last text."""
    entries = questions.select(
        "question_id", "correct_option", F.posexplode(json_entries("options"))
    )
    return entries.groupBy("question_id", F.col("col.key").alias("option_key")).agg(
        F.max_by("col.value", "pos").alias("option_text"),
        F.bool_or(matches_answer_key("col.key")).alias("is_key"),
    )


def option_distribution(interactions: DataFrame, questions: DataFrame) -> DataFrame:
    """Count how often each offered option was the final answer. All other answers are grouped under a null key."""
    option_counts = interactions.groupBy(
        "question_id", F.col("final_answer_option").alias("option_key")
    ).count()
    offered_key = F.when(F.col("is_key").isNotNull(), F.col("option_key"))
    return (
        explode_options(questions)
        .join(option_counts, ["question_id", "option_key"], "full")
        .groupBy(
            "question_id",
            offered_key.alias("option_key"),
            "option_text",
            F.coalesce("is_key", F.lit(False)).alias("is_key"),
        )
        .agg(F.zeroifnull(F.sum("count")).alias("chosen"))
    )


def common_mistakes(
    answers: DataFrame, questions: DataFrame, min_share: float = COMMON_MISTAKE_SHARE
) -> DataFrame:
    """Return the incorrect options that each account for at least ``min_share`` of all mistakes on the platform.

    Counts are exact: map-side aggregation by question and option reduces the data as effectively
    as a sketch would.
    """
    option_counts = answers.groupBy("question_id", "submitted_option").agg(
        F.count("*").alias("estimated_count")
    )
    incorrect = grade_answers(option_counts, questions).filter(
        "submitted_option != correct_option"
    )
    mistakes = checkpoint(incorrect.select(*option_counts.columns))
    with_total = mistakes.withColumn(
        "total_mistakes", mistakes.agg(F.sum("estimated_count")).scalar()
    )
    return with_total.filter(
        F.col("estimated_count") / F.col("total_mistakes") >= min_share
    )


def answer_changes(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Count revisits per question, broken down by how they changed the previous answer."""
    with_previous = with_preceding_aggregates(
        filter_attributable_answers(answers).drop("session_id"),
        INTERACTION_KEY,
        _ANSWER_ORDER,
        maxima={"previous": F.struct(*_ANSWER_ORDER, "submitted_option")},
    )
    changes = (
        with_previous.filter(all_not_null("previous"))
        .groupBy(
            "question_id",
            F.col("previous.submitted_option").alias("previous_option"),
            "submitted_option",
        )
        .count()
    )
    change_type = (
        F.when(
            F.col("previous_option").eqNullSafe(F.col("submitted_option")), "unchanged"
        )
        .when(F.col("is_correct"), "wrong_to_right")
        .when(matches_answer_key("previous_option"), "right_to_wrong")
        .otherwise("wrong_to_wrong")
    )
    change_types = ("unchanged", "wrong_to_right", "right_to_wrong", "wrong_to_wrong")
    return (
        grade_answers(changes, questions)
        .groupBy("question_id")
        .agg(
            F.sum("count").alias("revisits"),
            *(
                F.sum(F.when(change_type == name, F.col("count")).otherwise(0)).alias(
                    name
                )
                for name in change_types
            ),
        )
    )


def dwell_times(answers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the mean and exact median dwell time per question, in seconds since the session's previous event."""
    with_previous = with_preceding_aggregates(
        answers.filter(all_not_null("session_id", "answered_at")).select(
            "session_id", "question_id", *_ANSWER_ORDER
        ),
        ["session_id"],
        _ANSWER_ORDER,
        maxima={"previous_time": F.col("answered_at")},
    )
    dwell_times = (
        lookup(with_previous, sessions.select("session_id", "start_time"), "session_id")
        .withColumn("previous_time", F.coalesce("previous_time", "start_time"))
        .select(
            "question_id",
            seconds_between("previous_time", "answered_at").alias("seconds"),
        )
        .filter(all_not_null("question_id") & (F.col("seconds") >= 0))
    )
    return _compute_mean_and_median(dwell_times)


def _compute_mean_and_median(dwell_times: DataFrame) -> DataFrame:
    """Compute the mean and exact median seconds per question.

    Spark's ``median`` holds a whole group in memory, so the middle ranks are found from cumulative counts.
    """
    value_counts = checkpoint(dwell_times.groupBy("question_id", "seconds").count())
    group_sizes = value_counts.groupBy("question_id").agg(
        F.sum("count").alias("timed_answers")
    )
    cumulative_counts = with_preceding_aggregates(
        value_counts, ["question_id"], ["seconds"], sums={"below": F.col("count")}
    )
    midpoint = F.col("timed_answers") / 2
    middle_value = F.when(
        midpoint.between(F.col("below"), F.col("below") + F.col("count")),
        F.col("seconds"),
    )
    return (
        lookup(cumulative_counts, group_sizes, "question_id")
        .groupBy("question_id", "timed_answers")
        .agg(
            mean_seconds(
                F.sum(F.col("seconds") * F.col("count")), F.col("timed_answers")
            ).alias("mean_seconds"),
            mean_seconds(F.sum(middle_value), F.count(middle_value)).alias(
                "median_seconds"
            ),
        )
    )


def compute_item_discrimination(interactions: DataFrame) -> DataFrame:
    """Compute each question's item-rest correlation: its score against the points on the rest of the test.

    Uses exact integer sums, so zero variance yields null rather than floating-point noise.
    """
    item_score = F.col("is_correct").cast("bigint")
    rest_score = F.col("points") - item_score
    variance_product = _scaled_covariance(item_score, item_score) * _scaled_covariance(
        rest_score, rest_score
    )
    return (
        lookup(interactions, compute_attempt_points(interactions), ATTEMPT_KEY)
        .groupBy("question_id")
        .agg(
            F.count("*").alias("responses"),
            F.avg(item_score).alias("share_correct"),
            zero_if_negligible(
                F.try_divide(
                    _scaled_covariance(item_score, rest_score), F.sqrt(variance_product)
                )
            ).alias("discrimination"),
        )
    )


def compute_kr20_reliability(interactions: DataFrame) -> DataFrame:
    """Compute the Kuder-Richardson 20 coefficient per test. Unanswered questions count as incorrect."""
    marginal_totals = interactions.groupingSets(
        [ATTEMPT_KEY, ["test_id", "question_id"]], *INTERACTION_KEY
    ).agg(F.count_if("is_correct").alias("correct"))
    points = F.when(all_not_null("student_id"), F.col("correct"))
    item_correct = widen_count(F.when(all_not_null("question_id"), F.col("correct")))
    student_count = F.count("student_id")
    question_count = F.count("question_id")
    # Both variances are scaled by the squared student count, which cancels out.
    item_variance_sum = (
        widen_count(student_count) * F.sum(item_correct)
        - F.sum(item_correct * item_correct)
    ).cast("double")
    consistency = 1 - F.try_divide(
        item_variance_sum, _scaled_covariance(points, points)
    )
    return marginal_totals.groupBy("test_id").agg(
        student_count.alias("takers"),
        question_count.alias("question_count"),
        F.avg(points).alias("mean_points"),
        zero_if_negligible(
            F.try_divide(question_count, question_count - 1) * consistency
        ).alias("reliability"),
    )


def _scaled_covariance(x: Column, y: Column) -> Column:
    """Return an aggregate for the population covariance of two small-integer columns, times the squared count."""
    return (
        widen_count(F.count(x)) * widen_count(F.sum(x * y))
        - widen_count(F.sum(x)) * widen_count(F.sum(y))
    ).cast("double")

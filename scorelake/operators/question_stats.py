"""Per-question metrics and rankings over the question interaction fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.measures import percent
from scorelake.functions.times import mean_seconds
from scorelake.operators.interactions import time_spent

HARD_BELOW_PERCENT = 40
MEDIUM_BELOW_PERCENT = 70
RANKING_LENGTH = 10


def compute_question_metrics(interactions: DataFrame) -> DataFrame:
    """Compute all per-question report metrics. Spark prunes any that the caller does not select.

    ``total_attempts`` counts interactions, ``revisits`` counts interactions with multiple answers,
    and ``revisit_count`` counts the answers after the first in each interaction.
    """
    attempts = F.count("*")
    correct = F.count_if("is_correct")
    revisits = F.count_if("revisited")
    return interactions.groupBy("question_id").agg(
        attempts.alias("total_attempts"),
        correct.alias("correct_attempts"),
        percent(correct, attempts).alias("accuracy_percent"),
        (attempts - correct).alias("incorrect_attempts"),
        percent(attempts - correct, attempts).alias("incorrect_percent"),
        revisits.alias("revisits"),
        percent(revisits, attempts).alias("revisit_rate_percent"),
        (F.sum("answer_count") - attempts).alias("revisit_count"),
        mean_seconds(F.sum(time_spent()), attempts).alias("avg_time_spent"),
        _difficulty_level(percent(correct, attempts)).alias("difficulty"),
    )


def get_top_questions(
    interactions: DataFrame,
    metric: str,
    *extra_metrics: str,
    limit: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top questions by ``metric``, including ``extra_metrics``. Ties are broken by lowest ID."""
    metrics = compute_question_metrics(interactions).select(
        "question_id", *extra_metrics, metric
    )
    return metrics.orderBy(F.desc(metric), "question_id").limit(limit)


def question_insights(interactions: DataFrame) -> DataFrame:
    """Build the dashboard's question table, with a difficulty level derived from accuracy."""
    return compute_question_metrics(interactions).select(
        "question_id",
        "total_attempts",
        "accuracy_percent",
        "revisit_count",
        "avg_time_spent",
        "difficulty",
    )


def question_headlines(interactions: DataFrame) -> DataFrame:
    """Return a single row with the top question for each headline metric and the unweighted mean question accuracy."""
    return compute_question_metrics(interactions).agg(*headline_aggregates())


def headline_aggregates() -> list[Column]:
    """Return the question tab's headline aggregate expressions, for use on any set of question metrics."""

    def top_question_id(metric: str) -> Column:
        return F.min_by("question_id", F.struct(-F.col(metric), "question_id"))

    return [
        top_question_id("revisit_count").alias("most_revisited_question_id"),
        top_question_id("incorrect_percent").alias("most_incorrect_question_id"),
        top_question_id("avg_time_spent").alias("slowest_question_id"),
        F.avg(100 * F.col("correct_attempts") / F.col("total_attempts")).alias(
            "avg_question_accuracy"
        ),
    ]


def _difficulty_level(accuracy: Column) -> Column:
    levels = F.when(accuracy < HARD_BELOW_PERCENT, "hard").when(
        accuracy < MEDIUM_BELOW_PERCENT, "medium"
    )
    return levels.otherwise("easy")

"""Predict student outcomes after a cutoff, training only on data from before it.

Each prediction starts from a base rate and adds, on the log-odds scale, an effect for the test or
question and one for the student. Effects are shrunk towards zero, so unseen ids fall back to the base rate.
They are plain aggregates, so the model is a set of tables that scales with the data.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.measures import clamp, logistic
from scorelake.functions.predicates import all_not_null
from scorelake.functions.times import timestamp_literal
from scorelake.models.wording import (
    predict_accuracy_from_text,
    compute_question_accuracy,
)
from scorelake.operators.attempts import compute_attempt_scores
from scorelake.operators.interactions import build_question_interactions
from scorelake.operators.joins import lookup
from scorelake.operators.submissions import get_completed_attempts
from scorelake.schemas import ATTEMPT_KEY, INTERACTION_KEY
from scorelake.session import checkpoint

# Base rates are clamped this far from 0 and 1, where log-odds are infinite.
_PROBABILITY_MARGIN = 0.01


def completion_chances(
    sessions: DataFrame, submissions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the completion label and predicted probability for each attempt started at or after the cutoff."""
    attempts = (
        sessions.filter(all_not_null(*ATTEMPT_KEY))
        .groupBy(*ATTEMPT_KEY)
        .agg(F.min("start_time").alias("start"))
    )

    def label_attempts(start_filter: Column, known_submissions: DataFrame) -> DataFrame:
        joined = attempts.filter(start_filter).join(
            get_completed_attempts(known_submissions), list(ATTEMPT_KEY), "left"
        )
        return joined.fillna(False, "completed").drop("start")

    train = label_attempts(
        _is_before("start", cutoff),
        submissions.filter(_is_before("submit_time", cutoff)),
    )
    train = checkpoint(train.withColumn("outcome", F.col("completed").cast("double")))
    holdout = label_attempts(~_is_before("start", cutoff), submissions)
    base_rate = _mean_outcome(train)
    return _predict_with_effects(
        train, holdout, base_rate, {"test_id": 4.0, "student_id": 1.0}, "probability"
    )


def predict_scores(
    answers: DataFrame, questions: DataFrame, sessions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the actual and predicted score for each attempt first answered at or after the cutoff."""
    train = compute_attempt_scores(
        answers.filter(_is_before("answered_at", cutoff)), questions, sessions
    )
    train = checkpoint(train.select(*ATTEMPT_KEY, F.col("score").alias("outcome")))
    attempts = compute_attempt_scores(answers, questions, sessions)
    holdout = attempts.filter(~_is_before("first_answer_time", cutoff)).select(
        *ATTEMPT_KEY, "score"
    )
    # A score averages many answers, so it is far less noisy than a binary outcome and needs less shrinkage.
    shrinkage = {"test_id": 1.0, "student_id": 0.25}
    return _predict_with_effects(
        train, holdout, _mean_outcome(train), shrinkage, "predicted_score"
    )


def answer_chances(
    answers: DataFrame, questions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``is_correct`` and its predicted probability for each interaction started at or after the cutoff.

    Most holdout questions are unseen in training, so the base rate is predicted from the question text.
    """
    past_interactions = build_question_interactions(
        answers.filter(_is_before("answered_at", cutoff)), questions
    )
    past_interactions = checkpoint(
        past_interactions.select("student_id", "question_id", "is_correct")
    )
    text_predictions = checkpoint(
        predict_accuracy_from_text(
            questions, compute_question_accuracy(past_interactions)
        )
    )
    train = lookup(past_interactions, text_predictions, "question_id").withColumn(
        "outcome", F.col("is_correct").cast("double")
    )
    holdout = build_question_interactions(answers, questions).filter(
        ~_is_before("first_answer_time", cutoff)
    )
    holdout = lookup(
        holdout.select(*INTERACTION_KEY, "is_correct"), text_predictions, "question_id"
    )
    shrinkage = {"question_id": 1.5, "student_id": 1.5}
    return _predict_with_effects(
        train, holdout, F.col("predicted_share"), shrinkage, "probability"
    ).drop("predicted_share")


def predict_unseen_question_accuracy(
    answers: DataFrame, questions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the actual and predicted accuracy for each question with no answers before the cutoff."""
    train = build_question_interactions(
        answers.filter(_is_before("answered_at", cutoff)), questions
    )
    holdout = build_question_interactions(
        answers.filter(~_is_before("answered_at", cutoff)), questions
    )
    train_accuracy = checkpoint(compute_question_accuracy(train))
    return (
        predict_accuracy_from_text(questions, train_accuracy)
        .join(train_accuracy, "question_id", "left_anti")
        .join(compute_question_accuracy(holdout), "question_id", "left")
        .select("question_id", "share_correct", "predicted_share")
    )


def _is_before(time_column: str, cutoff: datetime) -> Column:
    return F.col(time_column) < timestamp_literal(cutoff)


def _mean_outcome(train: DataFrame) -> Column:
    return F.lit(train.agg(F.coalesce(F.avg("outcome"), F.lit(0.5))).first()[0])


def _predict_with_effects(
    train: DataFrame,
    holdout: DataFrame,
    base_rate: Column,
    shrinkage: Mapping[str, float],
    output_column: str,
) -> DataFrame:
    """Fit effects to the ``outcome`` column of ``train`` and add predictions to ``holdout`` as ``output_column``.

    The effects of each id column in ``shrinkage`` are fitted sequentially to the residuals,
    by one Newton step under a normal prior of the given precision.
    """
    clamped_rate = clamp(base_rate, _PROBABILITY_MARGIN, 1 - _PROBABILITY_MARGIN)
    probability = logistic(F.log(clamped_rate / (1 - clamped_rate)) + F.col("effects"))
    input_columns = holdout.columns
    train, holdout = (df.withColumn("effects", F.lit(0.0)) for df in (train, holdout))
    for id_column, precision in shrinkage.items():
        effect = F.sum(F.col("outcome") - probability) / (
            F.sum(probability * (1 - probability)) + precision
        )
        fitted_effects = checkpoint(
            train.groupBy(id_column).agg(effect.alias("effect"))
        )
        train, holdout = (
            _add_fitted_effect(df, fitted_effects, id_column) for df in (train, holdout)
        )
    return holdout.select(*input_columns, probability.alias(output_column))


def _add_fitted_effect(
    df: DataFrame, fitted_effects: DataFrame, id_column: str
) -> DataFrame:
    joined = lookup(df, fitted_effects, id_column, "left")
    return joined.withColumn("effects", F.col("effects") + F.zeroifnull("effect")).drop(
        "effect"
    )

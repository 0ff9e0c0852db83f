"""Predict question accuracy from the question text and options alone.

A prediction is the mean accuracy plus an effect for each of the question's terms. The
effects are aggregates, so the model is a table that scales with the vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.measures import clamp
from scorelake.functions.text import json_entries, words
from scorelake.operators.joins import lookup
from scorelake.session import checkpoint

# Term effects are soft-thresholded at this many standard errors. Most effects are therefore
# zero, so noise doesn't accumulate over a long text.
_NOISE_THRESHOLD = 3.0

# Number of interactions at which a question's observed accuracy gets a weight of 0.5.
_PRIOR_INTERACTIONS = 5.0


def compute_question_accuracy(interactions: DataFrame) -> DataFrame:
    """Return each question's number of ``responses`` and the fraction that were correct."""
    accuracy = F.avg(F.col("is_correct").cast("int"))
    return interactions.groupBy("question_id").agg(
        F.count("*").alias("responses"), accuracy.alias("share_correct")
    )


def predict_accuracy_from_text(
    questions: DataFrame, observed_accuracy: DataFrame
) -> DataFrame:
    """Predict every question's accuracy as ``predicted_share``, training on those in ``observed_accuracy``."""
    weight = F.col("responses") / (F.col("responses") + _PRIOR_INTERACTIONS)
    mean_accuracy = observed_accuracy.agg(
        F.coalesce(F.sum(weight * F.col("share_correct")) / F.sum(weight), F.lit(0.5))
    ).first()[0]
    terms = checkpoint(_extract_hashed_terms(questions))

    residual = weight * (F.col("share_correct") - mean_accuracy)
    threshold = _NOISE_THRESHOLD * F.sqrt(F.sum(residual * residual))
    effects = (
        terms.join(observed_accuracy, "question_id")
        .withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(
            (
                (F.sum(residual) - clamp(F.sum(residual), -threshold, threshold))
                / F.sum(weight)
            ).alias("effect")
        )
        .filter("effect != 0")
    )
    return (
        lookup(
            terms.select("question_id", F.explode("terms").alias("term")),
            effects,
            "term",
            "left",
        )
        .groupBy("question_id")
        .agg(
            clamp(mean_accuracy + F.zeroifnull(F.sum("effect")), 0.0, 1.0).alias(
                "predicted_share"
            )
        )
    )


def _extract_hashed_terms(questions: DataFrame) -> DataFrame:
    """Hash the words of the text and options, the option count, and whether the options include the correct one."""
    has_correct_option = F.coalesce(
        F.array_contains("offered.key", F.col("correct_option")), F.lit(False)
    )
    option_features = F.array(
        F.format_string("options=%s", F.size("offered")),
        F.format_string("key=%s", has_correct_option),
    )
    terms = F.concat(
        words(F.concat_ws(" ", "question_text", "offered.value")), option_features
    )
    parsed = questions.withColumn("offered", json_entries("options"))
    return parsed.select(
        "question_id", F.transform(terms, lambda term: F.xxhash64(term)).alias("terms")
    )

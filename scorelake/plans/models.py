"""Model queries. Predictions include the actual outcome so that they can be evaluated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorelake.models import ability, forecast, outcomes, segments, topics
from scorelake.plans.defaults import FORECAST_CUTOFF, PREDICTION_CUTOFF
from scorelake.plans.inputs import load_interactions
from scorelake.sources.tables import Sources


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student ability and question difficulty on a common scale, comparable across tests."""
    return ability.estimate_abilities_and_difficulties(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def predict_completion(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the completion probability of each newly started test."""
    sources = Sources.parquet(spark, data_dir)
    return outcomes.completion_chances(sources.sessions, sources.submissions, cutoff)


def predict_student_score(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict each student's score on upcoming tests."""
    sources = Sources.parquet(spark, data_dir)
    return outcomes.predict_scores(
        sources.answers, sources.questions, sources.sessions, cutoff
    )


def predict_answer_correctness(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the probability that a student answers an upcoming question correctly."""
    sources = Sources.parquet(spark, data_dir)
    return outcomes.answer_chances(sources.answers, sources.questions, cutoff)


def predict_question_difficulty(
    spark: SparkSession, data_dir: str, cutoff: datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict the correct-answer rate for questions that have not been answered yet."""
    sources = Sources.parquet(spark, data_dir)
    return outcomes.predict_unseen_question_accuracy(
        sources.answers, sources.questions, cutoff
    )


def student_behaviour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to four engagement segments by accuracy, revisits and questions per test."""
    return segments.segment_students(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def question_topics(
    spark: SparkSession, data_dir: str, max_topics: int = topics.MAX_TOPICS
) -> DataFrame:
    """Extract topics from the question text and return the answer accuracy per topic."""
    sources = Sources.parquet(spark, data_dir)
    return topics.accuracy_by_topic(
        topics.tag_questions(sources.questions, max_topics), load_interactions(sources)
    )


def question_topic_tags(
    spark: SparkSession, data_dir: str, max_topics: int = topics.MAX_TOPICS
) -> DataFrame:
    """Tag each question with its topic for the dashboard's topic filter."""
    return topics.tag_questions(Sources.parquet(spark, data_dir).questions, max_topics)


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast hourly answer volume for the next week."""
    return forecast.forecast_hourly_answers(
        Sources.parquet(spark, data_dir).answers, cutoff
    )

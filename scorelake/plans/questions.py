"""Question performance and item analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators import funnels, item_analysis, question_stats
from scorelake.plans.inputs import load_interactions
from scorelake.sources.tables import Sources


def question_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, revisit count, mean time and difficulty level for each answered question."""
    return question_stats.question_insights(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def question_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most revisited, most missed and slowest questions, plus the mean accuracy across all questions."""
    return question_stats.question_headlines(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def question_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student drop-off by question for each test."""
    sources = Sources.parquet(spark, data_dir)
    return funnels.question_dropoff(sources.questions, sources.answers)


def option_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each option was the final answer, to identify misleading and unused options."""
    sources = Sources.parquet(spark, data_dir)
    return item_analysis.option_distribution(
        load_interactions(sources), sources.questions
    )


def approx_common_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently chosen incorrect options across the platform."""
    sources = Sources.parquet(spark, data_dir)
    return item_analysis.common_mistakes(sources.answers, sources.questions)


def answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answer changes on revisits per question, to identify confusing questions."""
    sources = Sources.parquet(spark, data_dir)
    return item_analysis.answer_changes(sources.answers, sources.questions)


def question_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median time students take to answer each question."""
    sources = Sources.parquet(spark, data_dir)
    return item_analysis.dwell_times(sources.answers, sources.sessions)


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item discrimination: how well each question separates high and low scorers."""
    return item_analysis.compute_item_discrimination(
        load_interactions(Sources.parquet(spark, data_dir))
    )


def reliability_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KR-20 reliability (internal consistency) of each test."""
    return item_analysis.compute_kr20_reliability(
        load_interactions(Sources.parquet(spark, data_dir))
    )

"""Fact DataFrames shared by many queries, derived on the fly from the source tables."""

from pyspark.sql import DataFrame

from scorelake.operators.attempts import compute_attempt_scores, with_latest_submission
from scorelake.operators.interactions import build_question_interactions
from scorelake.sources.tables import Sources


def load_interactions(sources: Sources) -> DataFrame:
    return build_question_interactions(sources.answers, sources.questions)


def load_attempts(sources: Sources) -> DataFrame:
    return compute_attempt_scores(sources.answers, sources.questions, sources.sessions)


def load_attempts_with_submission(sources: Sources) -> DataFrame:
    return with_latest_submission(load_attempts(sources), sources.submissions)

"""Reconciliation of the fact tables against their sources."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.times import timestamp_literal
from scorelake.operators.quality import reconcile_answer_counts
from scorelake.schemas import INTERACTION_FACT, SUMMARY_FACT
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse


def find_answer_count_mismatches(
    warehouse: Warehouse, sources: Sources, loaded_until: datetime
) -> DataFrame:
    """Return tests whose fact table answer counts differ from the valid source answers before ``loaded_until``."""
    answers = sources.answers.filter(
        F.col("answered_at") < timestamp_literal(loaded_until)
    )
    facts = (warehouse[INTERACTION_FACT].read(), warehouse[SUMMARY_FACT].read())
    valid_count = F.col("source_rows") - F.col("missing_values") - F.col("no_question")
    return reconcile_answer_counts(
        answers, sources.questions, sources.sessions, *facts
    ).filter(
        (F.col("interaction_fact_answers") != valid_count)
        | (F.col("summary_fact_answers") != valid_count - F.col("no_session"))
    )

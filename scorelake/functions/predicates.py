"""Predicates for the platform's business rules on nulls, correctness, completion and expiry."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.times import timestamp_literal
from scorelake.schemas import COMPLETED


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def matches_answer_key(option_column: str) -> Column:
    """Check that ``option_column`` equals ``correct_option``. A cleared answer or missing answer key gives false."""
    return F.coalesce(F.col(option_column) == F.col("correct_option"), F.lit(False))


def is_completed() -> Column:
    """Check whether a submission is completed. The result is null, not false, if the status is null."""
    return F.col("completion_status") == COMPLETED


def is_expired(as_of: datetime) -> Column:
    """Check whether a session expired before ``as_of``. The result is null if the expiry time is null.

    The stored status is ignored because it can be stale.
    """
    return F.col("expiry_time") < timestamp_literal(as_of)

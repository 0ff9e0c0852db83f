"""Test submission reports: completion, timing and repeated submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.measures import percent
from scorelake.functions.predicates import all_not_null, is_completed
from scorelake.functions.times import mean_seconds, seconds_between
from scorelake.operators.joins import join_as_of, lookup
from scorelake.schemas import ATTEMPT_KEY


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the ``submit_time`` and ``completion_status`` of each attempt's latest submission."""
    return (
        submissions.filter(all_not_null(*ATTEMPT_KEY))
        .groupBy(*ATTEMPT_KEY)
        .agg(
            *(
                _latest_submission_struct()[column].alias(column)
                for column in ("submit_time", "completion_status")
            )
        )
    )


def get_completed_attempts(submissions: DataFrame) -> DataFrame:
    """Return the attempts with at least one completed submission, with a ``completed`` flag."""
    return (
        submissions.filter(is_completed())
        .select(*ATTEMPT_KEY)
        .distinct()
        .withColumn("completed", F.lit(True))
    )


def repeated_submissions(submissions: DataFrame) -> DataFrame:
    """Find attempts submitted more than once, with the latest submission and a flag for conflicting statuses."""
    # Wrap the status in a struct so that min and max treat null as a distinct value instead of ignoring it.
    status_struct = F.struct("completion_status")
    return (
        submissions.filter(all_not_null(*ATTEMPT_KEY))
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.count("*").alias("submission_count"),
            _latest_submission_struct()["submission_id"].alias("kept_submission_id"),
            _latest_submission_struct()["completion_status"].alias("kept_status"),
            (F.min(status_struct) != F.max(status_struct)).alias("conflicting"),
        )
        .filter("submission_count > 1")
    )


def completion_by_test(submissions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute submission counts and completion rate per test. A null status counts as incomplete."""
    total = F.count("*")
    completed = F.count_if(is_completed())
    return (
        submissions.filter(all_not_null("test_id"))
        .groupBy("test_id")
        .agg(
            total.alias("total_submissions"),
            completed.alias("completed_submissions"),
            (total - completed).alias("incomplete_submissions"),
            percent(completed, total).alias("completion_rate"),
            *extra_aggs,
        )
    )


def submission_funnel(submissions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute completion metrics per test, with the mean seconds from a student's first session to submission."""
    first_starts = sessions.groupBy(*ATTEMPT_KEY).agg(
        F.min("start_time").alias("first_start")
    )
    seconds_to_submit = seconds_between("first_start", "submit_time")
    return completion_by_test(
        lookup(submissions, first_starts, ATTEMPT_KEY, "left"),
        mean_seconds(F.sum(seconds_to_submit), F.count(seconds_to_submit)).alias(
            "avg_submit_time"
        ),
    )


def completion_extremes(completion: DataFrame, tests: DataFrame) -> DataFrame:
    """Return the tests with the highest and lowest completion rates, including ties."""
    bounds = completion.agg(
        F.create_map(
            F.lit("highest"),
            F.max("completion_rate"),
            F.lit("lowest"),
            F.min("completion_rate"),
        )
    )
    return (
        completion.withColumn("bounds", bounds.scalar())
        .select("*", F.explode("bounds").alias("extreme", "bound"))
        .filter("completion_rate = bound")
        .join(tests, "test_id", "left")
        .select("extreme", "test_id", "title", "total_submissions", "completion_rate")
    )


def submissions_by_hour(submissions: DataFrame) -> DataFrame:
    """Count submissions by hour of day and flag the peak hour. Ties go to the earliest hour."""
    hourly_counts = (
        submissions.filter(all_not_null("submit_time"))
        .groupBy(F.hour("submit_time").alias("hour_of_day"))
        .agg(F.count("*").alias("submission_count"))
    )
    peak_hour = hourly_counts.agg(
        F.min_by("hour_of_day", F.struct(-F.col("submission_count"), "hour_of_day"))
    )
    return hourly_counts.withColumn(
        "is_peak", F.col("hour_of_day") == peak_hour.scalar()
    )


def submission_timeliness(
    submissions: DataFrame, sessions: DataFrame, tests: DataFrame
) -> DataFrame:
    """As-of join submissions to sessions and flag those made after session expiry or the test deadline."""
    with_session = join_as_of(
        submissions.select("submission_id", *ATTEMPT_KEY, "submit_time"),
        sessions.select(*ATTEMPT_KEY, "start_time", "session_id", "expiry_time"),
        ATTEMPT_KEY,
        time="submit_time",
        name="session",
    )
    return lookup(
        with_session, tests.select("test_id", "deadline"), "test_id", "left"
    ).select(
        "submission_id",
        "session.session_id",
        seconds_between("session.start_time", "submit_time")
        .cast("double")
        .alias("seconds_into_session"),
        (F.col("submit_time") > F.col("session.expiry_time")).alias("after_expiry"),
        (F.col("submit_time") > F.col("deadline")).alias("after_deadline"),
    )


def _latest_submission_struct() -> Column:
    return F.max(F.struct("submit_time", "submission_id", "completion_status"))

"""Session monitoring: status, duration, concurrency and activity spells (periods of continuous activity)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.predicates import all_not_null, is_expired
from scorelake.functions.times import day_of, mean_seconds, seconds_between
from scorelake.operators.frames import with_overall_scope
from scorelake.operators.joins import join_as_of, lookup
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.schemas import ATTEMPT_KEY
from scorelake.session import checkpoint

# A gap longer than this between consecutive answers in a session ends an activity spell.
INACTIVITY_GAP_MINUTES = 10


def session_statuses(
    sessions: DataFrame, tests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every session of a known test, with its status derived from the expiry time."""
    status = _session_status(as_of)
    return lookup(sessions, tests.select("test_id", "title"), "test_id").select(
        "session_id",
        "test_id",
        "title",
        "start_time",
        "expiry_time",
        status.alias("status"),
        (~F.col("status").eqNullSafe(status)).alias("stored_status_differs"),
    )


def build_filterable_sessions(
    sessions: DataFrame,
    tests: DataFrame,
    submissions: DataFrame,
    answers: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return every session with its date, test title, status, duration, and expired and abandoned flags.

    As in :func:`session_counts`, sessions of unknown tests are included, and sessions
    without an expiry time have no status.
    """
    with_last_answer = sessions.join(
        _get_last_answer_times(answers), "session_id", "left"
    )
    with_submission = lookup(
        with_last_answer, _get_submitted_attempts(submissions), ATTEMPT_KEY, "left"
    )
    return lookup(
        with_submission, tests.select("test_id", "title"), "test_id", "left"
    ).select(
        "student_id",
        day_of("start_time").alias("session_date"),
        "title",
        F.when(all_not_null("expiry_time"), _session_status(as_of)).alias("status"),
        is_expired(as_of).alias("expired"),
        (is_expired(as_of) & F.col("submitted").isNull()).alias("abandoned"),
        seconds_between("start_time", "last_answer_time").alias("seconds"),
    )


def session_counts(
    sessions: DataFrame, submissions: DataFrame, as_of: datetime
) -> DataFrame:
    """Count active, expired and abandoned (expired and never submitted) sessions, per test and overall."""
    attempts = sessions.groupBy(*ATTEMPT_KEY).agg(
        F.count("*").alias("total_sessions"),
        F.count_if(~is_expired(as_of)).alias("active_sessions"),
        F.count_if(is_expired(as_of)).alias("expired_sessions"),
    )
    attempts = attempts.join(
        _get_submitted_attempts(submissions), list(ATTEMPT_KEY), "left"
    ).withColumn(
        "abandoned_sessions",
        F.when(F.col("submitted").isNull(), F.col("expired_sessions")),
    )
    count_columns = (
        "total_sessions",
        "active_sessions",
        "expired_sessions",
        "abandoned_sessions",
    )
    return (
        with_overall_scope(attempts, "test", even_if_empty=True)
        .groupBy("scope", "test_id")
        .agg(*(F.zeroifnull(F.sum(column)).alias(column) for column in count_columns))
    )


def expired_without_status(
    sessions: DataFrame, submissions: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the expired sessions that have no submission status, per test.

    A session counts once if its attempt has no submission, otherwise once per submission with a
    null status. Both sides are pre-aggregated and their counts multiplied to avoid a many-to-many join.
    """
    expired_counts = (
        sessions.filter(is_expired(as_of))
        .groupBy(*ATTEMPT_KEY)
        .agg(F.count("*").alias("sessions"))
    )
    null_counts = submissions.groupBy(*ATTEMPT_KEY).agg(
        F.count_if(F.col("completion_status").isNull()).alias("blanks")
    )
    return (
        expired_counts.join(null_counts, list(ATTEMPT_KEY), "left")
        .groupBy("test_id")
        .agg(
            F.sum(F.col("sessions") * F.coalesce("blanks", F.lit(1))).alias(
                "expired_sessions"
            )
        )
        .filter("expired_sessions > 0")
    )


def session_durations(sessions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute the mean seconds from a session's start to its last answer, per test and overall."""
    durations = (
        sessions.join(_get_last_answer_times(answers), "session_id")
        .select(
            "test_id",
            seconds_between("start_time", "last_answer_time").alias("seconds"),
        )
        .filter(all_not_null("seconds"))
    )
    return (
        with_overall_scope(durations, "test", even_if_empty=True)
        .groupBy("scope", "test_id")
        .agg(
            F.count("seconds").alias("timed_sessions"),
            mean_seconds(F.sum("seconds"), F.count("seconds")).alias(
                "avg_duration_seconds"
            ),
        )
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent sessions and when it was first reached, per test and overall."""

    def build_event(time_column: str, delta: int) -> Column:
        return F.struct(F.col(time_column).alias("time"), F.lit(delta).alias("change"))

    scope_keys = ["scope", "test_id"]
    events = sessions.filter(
        all_not_null("test_id") & (F.col("start_time") < F.col("expiry_time"))
    ).select(
        "test_id",
        F.inline(F.array(build_event("start_time", 1), build_event("expiry_time", -1))),
    )
    # Sum the deltas per timestamp first, so a session that ends as another starts is not counted as concurrent.
    net_deltas = (
        with_overall_scope(events, "test")
        .groupBy(*scope_keys, "time")
        .agg(F.sum("change").alias("change"))
    )
    open_count = F.col("open_before") + F.col("change")
    return (
        with_preceding_aggregates(
            checkpoint(net_deltas),
            scope_keys,
            ["time"],
            sums={"open_before": F.col("change")},
        )
        .groupBy(scope_keys)
        .agg(
            F.max(open_count).alias("peak_sessions"),
            F.min_by("time", F.struct(-open_count, "time")).alias("peak_time"),
        )
    )


def with_submitted_flag(sessions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add a ``submitted`` flag: whether the attempt was submitted between the session's start and expiry."""
    submit_times = submissions.select(*ATTEMPT_KEY, "submit_time")
    joined = join_as_of(
        sessions, submit_times, ATTEMPT_KEY, time="expiry_time", name="last"
    )
    is_submitted = F.coalesce(
        F.col("last.submit_time") >= F.col("start_time"), F.lit(False)
    )
    return joined.select(*sessions.columns, is_submitted.alias("submitted"))


def build_activity_fragments(answers: DataFrame) -> DataFrame:
    """Pre-aggregate each session's answers into partial spells, using time buckets too short to contain a gap."""
    time_bucket = F.floor(
        (F.hour("answered_at") * 60 + F.minute("answered_at")) / INACTIVITY_GAP_MINUTES
    )
    return (
        answers.filter(all_not_null("session_id", "answered_at"))
        .groupBy(
            "session_id", day_of("answered_at").alias("day"), time_bucket.alias("slot")
        )
        .agg(
            F.min("answered_at").alias("spell_start"),
            F.max("answered_at").alias("spell_end"),
            F.count("*").alias("answer_count"),
        )
        .drop("day", "slot")
    )


def merge_spells(pieces: DataFrame) -> DataFrame:
    """Merge a session's spells and fragments that overlap or are within the inactivity gap of each other.

    The input rows per session are bounded by the time buckets it spans, not by its number of answers.
    """
    session_window = Window.partitionBy("session_id").orderBy(
        "spell_start", "spell_end"
    )
    max_previous_end = F.max("spell_end").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_spell = (
        seconds_between("busy_until", "spell_start") > INACTIVITY_GAP_MINUTES * 60
    )
    return (
        pieces.withColumn("busy_until", max_previous_end)
        .withColumn("spell", F.count_if(starts_new_spell).over(session_window))
        .groupBy("session_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("answer_count").alias("answer_count"),
        )
        .drop("spell")
    )


def _session_status(as_of: datetime) -> Column:
    return F.when(is_expired(as_of), "expired").otherwise("active")


def _get_submitted_attempts(submissions: DataFrame) -> DataFrame:
    return (
        submissions.select(*ATTEMPT_KEY).distinct().withColumn("submitted", F.lit(True))
    )


def _get_last_answer_times(answers: DataFrame) -> DataFrame:
    return answers.groupBy("session_id").agg(
        F.max("answered_at").alias("last_answer_time")
    )

"""Queries over the job run history: latest runs, next load windows, failure streaks and coverage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.predicates import all_not_null
from scorelake.functions.times import (
    HOUR,
    TimeWindow,
    day_of,
    truncate_to_hour,
    hours_between,
    timestamp_literal,
    floor_to_hour,
)
from scorelake.operators.arrivals import count_answers_per_hour
from scorelake.operators.frames import union_by_name
from scorelake.operators.joins import lookup
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.schemas import SUCCESS

RUN_ORDER = ("recorded_at", "run_id")

# Number of consecutive failed runs at which a job's state becomes critical.
CRITICAL_FAILURE_THRESHOLD = 2

_WINDOW_COLUMNS = ("window_start", "window_end")


def last_runs(runs: DataFrame, limit: int = CRITICAL_FAILURE_THRESHOLD) -> DataFrame:
    """Return the latest ``limit`` runs of each job, where ``recency`` is 1 for the most recent."""
    recency_window = Window.partitionBy("job_name").orderBy(
        *(F.desc_nulls_last(column) for column in RUN_ORDER)
    )
    recency = F.row_number().over(recency_window).alias("recency")
    ranked = runs.select(
        "job_name", recency, "run_id", "window_end", "status", "recorded_at"
    )
    return ranked.filter(F.col("recency") <= limit)


def get_initial_window(now: datetime) -> TimeWindow:
    """Return the last complete hour, which is the load window for a job that has never succeeded."""
    return TimeWindow(floor_to_hour(now) - HOUR, floor_to_hour(now))


def next_windows(
    runs: DataFrame, now: datetime, override: TimeWindow | None = None
) -> DataFrame:
    """Compute each job's next load window and whether its latest runs all failed.

    Unless overridden, the window runs from the high-water mark of successful runs to the end of
    the last complete hour. Failed runs and backfills of earlier hours do not move its start.
    """
    return compute_job_states(runs, now, override).drop("reached", "first_tried")


def compute_job_states(
    runs: DataFrame, now: datetime, override: TimeWindow | None = None
) -> DataFrame:
    """Return the :func:`next_windows` columns plus ``reached`` and ``first_tried``.

    ``reached`` is the high-water mark of successful runs, and ``first_tried`` is the earliest
    window start of any run.
    """
    default_window = get_initial_window(now)
    end = timestamp_literal(default_window.end)
    start = F.least(
        F.coalesce(
            truncate_to_hour("reached"), timestamp_literal(default_window.start)
        ),
        end,
    )
    if override:
        start = timestamp_literal(override.start)
        end = timestamp_literal(override.end)

    state_dfs = [
        runs.select(
            "job_name",
            F.when(_is_successful(), F.col("window_end")).alias("reached"),
            "window_start",
        ),
        last_runs(runs).select("job_name", (~_is_successful()).alias("failed_lately")),
    ]
    return (
        union_by_name(state_dfs)
        .groupBy("job_name")
        .agg(
            F.max("reached").alias("reached"),
            F.min("window_start").alias("first_tried"),
            F.count_if("failed_lately").alias("failures"),
        )
        .select(
            "job_name",
            start.alias("window_start"),
            end.alias("window_end"),
            hours_between(start, end).alias("hours_due"),
            (F.col("failures") == CRITICAL_FAILURE_THRESHOLD).alias("critical"),
            "reached",
            "first_tried",
        )
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures that reached the critical threshold, with its recovery time."""
    is_failed = ~_is_successful()
    sort_key = F.struct(*RUN_ORDER)
    # The count of preceding successes identifies a streak: its failures plus the success that ends it.
    streaks = with_preceding_aggregates(
        runs, ["job_name"], RUN_ORDER, sums={"streak": _is_successful().cast("int")}
    )
    numbered = with_preceding_aggregates(
        streaks, ["job_name", "streak"], RUN_ORDER, sums={"failures_before": F.lit(1)}
    )
    triggers_alert = is_failed & (
        F.col("failures_before") == CRITICAL_FAILURE_THRESHOLD - 1
    )
    return (
        numbered.groupBy("job_name", "streak")
        .agg(
            F.min(sort_key)["run_id"].alias("first_run_id"),
            F.max(F.when(triggers_alert, F.col("run_id"))).alias("alert_run_id"),
            F.max(F.when(is_failed, sort_key))["run_id"].alias("last_run_id"),
            F.count_if(is_failed).alias("failed_runs"),
            F.max(F.when(~is_failed, F.col("recorded_at"))).alias("recovered_at"),
        )
        .filter(all_not_null("alert_run_id"))
        .drop("streak")
    )


def coverage_gaps(
    runs: DataFrame, answers: DataFrame, job_names: Sequence[str]
) -> DataFrame:
    """Return the hours with answers that each job's successful runs either missed or covered more than once.

    Coverage is a running sum of +1 at a run's first complete hour and -1 after its last, which
    avoids a range join of runs to hours. Each window partition has at most one row per clock hour.
    """
    first_hour = truncate_to_hour("window_start")
    first_hour = F.when(
        first_hour < F.col("window_start"), first_hour + F.lit(HOUR)
    ).otherwise(first_hour)
    end_hour = truncate_to_hour("window_end")
    covering_runs = runs.filter(
        _is_successful() & F.col("job_name").isin(*job_names) & (first_hour < end_hour)
    )
    event_dfs = [
        covering_runs.select(
            "job_name", first_hour.alias("hour_start"), F.lit(1).alias("change")
        ),
        covering_runs.select(
            "job_name", end_hour.alias("hour_start"), F.lit(-1).alias("change")
        ),
        count_answers_per_hour(answers).select(
            F.explode(F.lit(list(job_names))).alias("job_name"),
            F.col("window_start").alias("hour_start"),
            F.lit(0).alias("change"),
            "answer_rows",
        ),
    ]
    coverage = F.sum("change").over(
        Window.partitionBy("job_name").orderBy("hour_start")
    )
    problem = F.when(F.col("covering_runs") == 0, "missed").otherwise("repeated")
    return (
        union_by_name(event_dfs)
        .groupBy("job_name", "hour_start")
        .agg(F.sum("change").alias("change"), F.sum("answer_rows").alias("answer_rows"))
        .withColumn("covering_runs", coverage)
        .filter("answer_rows > 0 AND covering_runs != 1")
        .select(
            "job_name",
            "hour_start",
            "covering_runs",
            problem.alias("problem"),
            "answer_rows",
        )
    )


def compute_coverage_intervals(runs: DataFrame) -> DataFrame:
    """Split the time range spanned by each job's successful runs into ``covered`` intervals and gaps.

    Intervals never overlap, even if a period was loaded repeatedly, and each gap is one maximal interval.
    """
    successes = runs.filter(
        _is_successful() & (F.col("window_start") < F.col("window_end"))
    )
    with_watermark = with_preceding_aggregates(
        successes,
        ["job_name"],
        ["window_start"],
        maxima={"reached": F.col("window_end")},
    )

    def build_interval(start: Column, end: str, covered: bool) -> Column:
        return F.struct(
            start.alias("window_start"),
            F.col(end).alias("window_end"),
            F.lit(covered).alias("covered"),
        )

    gap = build_interval(F.col("reached"), "window_start", covered=False)
    new_coverage = build_interval(
        F.greatest("reached", "window_start"), "window_end", covered=True
    )
    return with_watermark.select(
        "job_name", F.inline(F.array(gap, new_coverage))
    ).filter("window_start < window_end")


def filter_answers_in_windows(answers: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the answers that fall within ``windows``, each with its ``window_start``.

    The windows must not overlap. They are exploded by day so that the date can be used as the join key.
    """
    days = windows.select(
        "window_start",
        "window_end",
        F.explode(F.sequence(*map(day_of, _WINDOW_COLUMNS))).alias("date"),
    )
    joined = lookup(answers.withColumn("date", day_of("answered_at")), days, "date")
    return joined.filter(
        "window_start <= answered_at AND answered_at < window_end"
    ).drop("date", "window_end")


def _is_successful() -> Column:
    """Check whether the status is exactly ``success``. Any other value, including null, is a failure."""
    return F.col("status").eqNullSafe(SUCCESS)

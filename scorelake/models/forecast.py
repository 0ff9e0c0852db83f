"""Forecast hourly answer volume, for sizing upcoming loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.times import HOUR, hours_between, timestamp_literal
from scorelake.operators.arrivals import count_answers_per_hour
from scorelake.session import checkpoint

HORIZON = timedelta(weeks=1)


def forecast_hourly_answers(answers: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual and predicted answer counts for each hour of the week starting at ``cutoff``.

    The prediction is the median of all hours before the cutoff with the same hour of day and day type
    (weekday or weekend). Unlike the mean, the median is robust to outliers such as exam mornings. History
    starts at the first answer. Weeks with no answers are excluded as holidays, which don't represent term time.
    """
    hour = F.col("window_start")
    cutoff_time = timestamp_literal(cutoff)
    hours_per_week = HORIZON // HOUR
    counts = checkpoint(
        count_answers_per_hour(
            answers.filter(F.col("answered_at") < timestamp_literal(cutoff + HORIZON))
        )
    )
    weeks = counts.select(
        F.floor(hours_between(cutoff_time, hour) / hours_per_week).alias("week")
    )
    week_start_offset = F.col("week") * hours_per_week
    hour_spine = (
        weeks.union(answers.sparkSession.range(1, numPartitions=1))
        .distinct()
        .select(
            F.explode(
                F.sequence(week_start_offset, week_start_offset + hours_per_week - 1)
            ).alias("number")
        )
        .select((cutoff_time + F.col("number") * F.lit(HOUR)).alias("window_start"))
    )
    filled_counts = hour_spine.join(counts, "window_start", "left").select(
        hour,
        F.zeroifnull("answer_rows").alias("actual_rows"),
        counts.agg(F.min(hour)).scalar().alias("first_hour"),
    )

    seasonal_window = Window.partitionBy(F.weekday(hour.cast("date")) < 5, F.hour(hour))
    median_rows = F.median(
        F.when(
            (hour < cutoff_time) & (hour >= F.col("first_hour")), F.col("actual_rows")
        )
    ).over(seasonal_window)
    return filled_counts.select(
        hour, "actual_rows", F.zeroifnull(median_rows).alias("predicted_rows")
    ).filter(hour >= cutoff_time)

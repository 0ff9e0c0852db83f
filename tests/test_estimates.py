"""Tests that sketch-based estimates stay within their error bounds."""

import numpy as np
import pytest

from scorelake.plans.dashboard import approx_time_percentiles
from scorelake.plans.sql import with_shared_definitions
from scorelake.plans.students import approx_active_students
from tests.support import collect_sorted_rows, run_duckdb_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_student_estimates_are_within_five_percent(spark, data_dir):
    answers = (
        run_duckdb_sql(
            data_dir, "SELECT answered_at::DATE AS day, student_id FROM answers"
        )
        .drop_null()
        .to_pandas()
    )
    student_ids_by_day = {day: rows.student_id for day, rows in answers.groupby("day")}

    def count_distinct_students(last_day, window_days):
        return len(
            set().union(
                *(
                    ids
                    for day, ids in student_ids_by_day.items()
                    if 0 <= (last_day - day).days < window_days
                )
            )
        )

    estimates = collect_sorted_rows(approx_active_students(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (day, len(ids)) for day, ids in student_ids_by_day.items()
    ]
    for day, _, *counts in estimates:
        assert counts == pytest.approx(
            [
                count_distinct_students(day, window_days)
                for window_days in (1, 7, np.inf)
            ],
            rel=0.05,
            abs=2,
        )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    attempts = run_duckdb_sql(
        data_dir, with_shared_definitions("FROM attempts")
    ).to_pandas()
    durations_by_group = {
        ("test", test_id): rows.total_time_spent
        for test_id, rows in attempts.groupby("test_id")
    }
    durations_by_group["all", None] = attempts.total_time_spent

    estimates = collect_sorted_rows(approx_time_percentiles(spark, data_dir))
    assert len(estimates) == len(durations_by_group)
    for scope, test_id, count, *percentiles in estimates:
        durations = durations_by_group[scope, test_id]
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (durations < estimate).mean() <= quantile + 0.005
            assert (durations <= estimate).mean() >= quantile - 0.005

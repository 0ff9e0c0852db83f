"""Tests that answers join to questions without a shuffle, even when questions exceed Spark's broadcast threshold."""

import random

import pytest

from scorelake.operators import directory
from scorelake.operators.directory import LookupTable
from scorelake.plans.catalog import discover_queries
from tests.support import (
    assert_same_table,
    capture_spark_events,
    sort_rows,
    collect_sorted_rows,
    run_duckdb_sql,
    settings,
)
from tests.test_named_queries import REFERENCE_SQL

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}

GRADING_QUERIES = [
    "serve_filtered_tabs",
    "predict_student_score",
    "repair_missed_windows",
    "load_with_look_back",
    "overview_by_test",
    "refresh_summaries_on_submission",
    "regrade_corrected_keys",
    "backfill_test_summary_fact",
    "merge_late_answers",
    "refresh_dashboard",
    "run_all_fact_loads",
    "reconcile_facts",
    "quarantine_inconsistent_answers",
    "stream_test_summary_fact",
    "load_test_summary_fact",
    "filtered_dashboard_views",
    "publish_tab_kpis",
    "backfill_question_interaction_fact",
    "extract_enriched_answers",
]


def has_lookup_shuffle(events):
    plans = (event.get("physicalPlanDescription", "") for event in events)
    return any("hashpartitioning(~_looked_up_question_id" in plan for plan in plans)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("case", ["packed", "repeated id", "too large"])
def test_lookup_table_matches_regular_join(spark, monkeypatch, tmp_path, case, how):
    rng = random.Random(1)
    ids = [None, -(2**63), 2**63 - 1, *range(-130, 200)]
    lookup_rows = [
        (id_, rng.choice([None, "", "A", "a", "é "]))
        for id_ in [*ids[:3], *rng.sample(range(-130, 64), 120)]
    ]
    lookup_rows += [(id_, str(id_)) for id_ in range(64, 128)] + [(70, "B")] * (
        case == "repeated id"
    )
    if case == "too large":
        monkeypatch.setattr(directory, "BROADCAST_BYTES", 500)
    expected = [(id_, key, True) for id_, key in lookup_rows if id_ is not None]
    if how == "left":
        expected += [
            (id_, None, None) for id_ in set(ids) - {row[0] for row in expected}
        ]

    probe_df = spark.createDataFrame(list(zip(ids)), "question_id bigint")
    actual = []
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined_df = LookupTable(
            spark.createDataFrame(lookup_rows, "question_id bigint, key string")
        ).lookup(probe_df, how, "found")
        events = capture_spark_events(
            spark,
            lambda: actual.extend(collect_sorted_rows(joined_df)),
            tmp_path / "log",
        )
    assert actual == sort_rows(expected)
    assert has_lookup_shuffle(events) == (case != "packed")


@pytest.mark.parametrize("name", GRADING_QUERIES)
def test_question_lookup_does_not_shuffle_answers(spark, odd_dir, tmp_path, name):
    query, results = discover_queries()[name], []
    expected = (
        run_duckdb_sql(odd_dir, REFERENCE_SQL[query])
        if query in REFERENCE_SQL
        else query(spark, odd_dir).toArrow()
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        events = capture_spark_events(
            spark,
            lambda: results.append(query(spark, odd_dir).toArrow()),
            tmp_path / "log",
        )
    assert_same_table(*results, expected)
    assert not has_lookup_shuffle(events)

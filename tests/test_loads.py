"""Tests for the hourly loads: load windows, reruns, late-arriving rows and failures."""

from dataclasses import replace
from datetime import datetime

import pytest
from scorelake.jobs.environment import Environment, UnknownEnvironmentError
from scorelake.plans.loads import load_question_interaction_fact
from scorelake.plans.sql import statement
from scorelake.schemas import (
    ETL_METADATA,
    ETL_RUNS,
    FUNNEL_FACT,
    INTERACTION_FACT,
    SUMMARY_FACT,
)
from tests.support import make_answer, make_timestamp, collect_sorted_rows


def raise_disk_error(*_):
    raise OSError("the disk is gone")


def alerts(caplog):
    return [
        record.levelname
        for record in caplog.records
        if record.name == "scorelake.alerts"
    ]


def test_loads_answer_with_max_timestamp(spark, platform):
    platform.add(
        answers=[
            make_answer(1, "10:00"),
            (2, 1, 1, 2, 1, "B", datetime(9999, 12, 31, 23, 59, 59)),
        ]
    )
    assert collect_sorted_rows(
        load_question_interaction_fact(spark, str(platform.folder)), "question_id"
    ) == [(1,), (2,)]


def test_environment_is_configured_from_prefixed_env_vars(spark):
    # The credentials are dummy test values.
    env_vars = {
        "SCORELAKE_PROD_WAREHOUSE": "/data/warehouse/",
        "SCORELAKE_PROD_JDBC_URL": "jdbc:postgresql://db.example.org/platform",
        "SCORELAKE_PROD_JDBC_PASSWORD": "made-up",
        "SCORELAKE_PROD_JDBC_COLUMNS": "answered_at=timestamp",
        "SCORELAKE_PROD_INGESTED": "answers, sessions",
    }
    env = Environment.named(spark, "prod", env_vars)
    assert (env.warehouse.root, env.ingested) == (
        "/data/warehouse",
        ["answers", "sessions"],
    )
    assert env.database.properties == {"password": "made-up"}
    assert env.database.column_names == {"answered_at": "timestamp"}
    assert "made-up" not in repr(env)
    with pytest.raises(UnknownEnvironmentError, match="SCORELAKE_DEV_WAREHOUSE"):
        Environment.named(spark, "dev", env_vars)

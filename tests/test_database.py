"""JDBC tests using the embedded Derby database bundled with Spark. It runs in the driver JVM, so no server is needed."""

import uuid
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from scorelake.schemas import ANSWERS
from scorelake.sources.database import Database
from tests.support import (
    make_answer,
    make_timestamp,
    create_dataframe,
    make_window,
    collect_sorted_rows,
)


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(
        spark,
        url,
        column_names={"answered_at": "timestamp", "job_name": "job"},
        connections=3,
    )


def test_read_is_parallel_and_returns_all_rows_for_any_partition_window(
    spark, database
):
    rows = [
        (-1, *[None] * 6),
        *(
            make_answer(2**40 + hour, f"{hour:02d}:00:00.000001", "é ")
            for hour in range(24)
        ),
    ]
    database.append(create_dataframe(spark, ANSWERS, rows), ANSWERS)
    for partition_window in (None, make_window(10, 16), make_window(10, 16, day=1)):
        assert collect_sorted_rows(database.read(ANSWERS, partition_window)) == rows

    in_window_df = database.read(ANSWERS, make_window(10, 16)).filter(
        make_window(10, 16).contains("answered_at")
    )
    assert (
        in_window_df.selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )


def test_upsert_is_atomic(spark, database):
    unchanged_row = make_answer(1, "10:00")
    updated_row = make_answer(2, "10:00", "B")
    inserted_row = make_answer(3, "10:00")
    database.upsert(
        create_dataframe(spark, ANSWERS, [unchanged_row, make_answer(2, "10:00")]),
        ANSWERS,
    )
    database.upsert(
        create_dataframe(spark, ANSWERS, [updated_row, inserted_row]), ANSWERS
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.upsert(
            create_dataframe(spark, ANSWERS, [make_answer(1, "11:00")] * 2), ANSWERS
        )
    assert collect_sorted_rows(database.read(ANSWERS)) == [
        unchanged_row,
        updated_row,
        inserted_row,
    ]

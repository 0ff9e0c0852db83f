"""Warehouse table writes are atomic and idempotent, and rewrite only the affected partitions."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from scorelake.operators import keys
from scorelake.operators.frames import keep_latest
from scorelake.operators.keys import KeySet
from scorelake.schemas import ANSWERS, DISTINCT_ANSWERS, SUBMISSIONS
from scorelake.sources.tables import SchemaMismatchError
from scorelake.sources.warehouse import Warehouse
from tests.support import (
    make_answer,
    make_timestamp,
    capture_spark_events,
    create_dataframe,
    make_window,
    sort_rows,
    collect_sorted_rows,
    count_shuffle_write_rows,
    settings,
)

UNDATED_ANSWER = (4, 1, 1, 1, 1, "A", None)
STORED_ANSWERS = [
    make_answer(1, "10:00", day=1),
    make_answer(2, "11:00", day=1),
    make_answer(3, "10:00", day=2),
    UNDATED_ANSWER,
]


@pytest.fixture
def answers(spark):
    return lambda *rows: create_dataframe(spark, ANSWERS, rows)


@pytest.fixture
def table(warehouse, answers):
    warehouse[ANSWERS].replace(answers(*STORED_ANSWERS))
    return warehouse[ANSWERS]


@pytest.fixture(params=[keys.BROADCAST_KEYS, 0], ids=["few keys", "many keys"])
def few_or_many_keys(request, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", request.param)


def upsert(table, df):
    table.upsert(df, KeySet(df, table.spec.key))


def get_rewritten_partitions(table):
    return [Path(folder).name for folder in table.folder.superseded()]


def test_missing_table_reads_as_empty_with_schema(warehouse):
    assert not warehouse[ANSWERS].exists()
    assert warehouse[ANSWERS].read().schema == ANSWERS.schema
    assert warehouse[ANSWERS].read().isEmpty()


def test_create_if_absent_is_noop_for_existing_table(table, answers):
    table.create_if_absent(answers(make_answer(9, "10:00")))
    assert collect_sorted_rows(table.read()) == STORED_ANSWERS


def test_upsert_rewrites_only_partitions_with_replaced_rows(
    table, answers, few_or_many_keys
):
    updated_row = make_answer(1, "10:00", "B", day=1)
    new_row = make_answer(5, "12:00", day=2)
    upsert(table, answers(updated_row, new_row))
    assert collect_sorted_rows(table.read()) == [
        updated_row,
        *STORED_ANSWERS[1:],
        new_row,
    ]
    assert get_rewritten_partitions(table) == ["day=2024-05-01"]


def test_upsert_removes_moved_rows_from_old_partition_even_if_left_empty(
    table, answers
):
    moved_rows = [make_answer(3, "10:00", day=1), make_answer(4, "10:00", day=9)]
    upsert(table, answers(*moved_rows))
    assert collect_sorted_rows(table.read()) == [*STORED_ANSWERS[:2], *moved_rows]


def test_upsert_deletes_key_without_replacement_row(table, answers):
    table.upsert(answers(), KeySet(answers(STORED_ANSWERS[0]), ANSWERS.key))
    assert collect_sorted_rows(table.read()) == STORED_ANSWERS[1:]


def test_merge_combines_changes_with_existing_rows_by_key(
    table, answers, few_or_many_keys
):
    older_row = make_answer(1, "09:00", "B", day=1)
    newer_row = make_answer(2, "09:00", "B", day=3)
    table.merge(
        answers(older_row, newer_row),
        lambda df: keep_latest(df, ANSWERS.key, ["answered_at"]),
    )
    assert collect_sorted_rows(table.read()) == [
        STORED_ANSWERS[0],
        newer_row,
        *STORED_ANSWERS[2:],
    ]


def test_replace_window_preserves_rest_of_partition(table, answers):
    new_row = make_answer(7, "10:30", day=1)
    table.replace_window(answers(new_row), make_window(10, 11, day=1))
    assert collect_sorted_rows(table.read()) == [*STORED_ANSWERS[1:], new_row]


def test_named_batch_is_idempotent_across_restart_and_compaction(
    spark, warehouse, table, answers
):
    appended_row = make_answer(8, "10:00")
    merged_row = make_answer(9, "10:00")
    for handle in (table, Warehouse(spark, warehouse.root)[ANSWERS]):
        handle.append(answers(appended_row), "batch-1")
        handle.merge(answers(merged_row), lambda df: df, "batch-11")
        handle.compact()
    assert collect_sorted_rows(table.read()) == [
        *STORED_ANSWERS,
        appended_row,
        merged_row,
    ]


def test_deleting_superseded_folders_preserves_rows_and_last_batch_id(
    spark, warehouse, table, answers
):
    appended_row = make_answer(8, "10:00")
    updated_row = make_answer(3, "10:00", "B", day=2)
    table.append(answers(appended_row), "batch-1")
    table.compact()
    upsert(table, answers(updated_row))

    for folder in reversed(table.folder.superseded()):
        shutil.rmtree(folder)
        reopened_table = Warehouse(spark, warehouse.root)[ANSWERS]
        reopened_table.append(answers(appended_row), "batch-1")
        assert collect_sorted_rows(reopened_table.read()) == [
            *STORED_ANSWERS[:2],
            updated_row,
            UNDATED_ANSWER,
            appended_row,
        ]
    assert reopened_table.folder.superseded() == []
    assert len(list(Path(warehouse.root, ANSWERS.name).iterdir())) == 3


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, answers):
    new_row = make_answer(9, "10:00")
    failing_df = answers(new_row).withColumn(
        "test_id", F.raise_error("lost").cast("bigint")
    )
    for write in (table.replace, lambda df: table.append(df, "batch")):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == STORED_ANSWERS

    table.append(answers(new_row), "batch")
    assert collect_sorted_rows(table.read()) == [*STORED_ANSWERS, new_row]


def test_read_snapshot_is_isolated_from_later_writes(table, answers):
    snapshot_df = table.read()
    table.replace(answers())
    assert collect_sorted_rows(snapshot_df) == STORED_ANSWERS
    assert table.exists() and table.read().isEmpty()


def test_write_rejects_mismatched_column_type(table, answers):
    with pytest.raises(
        SchemaMismatchError, match="test_id is string and should be bigint"
    ):
        table.replace(answers().withColumn("test_id", F.lit("1")))


def test_windowed_read_prunes_partitions(spark, warehouse):
    submissions = [
        (day, 1, 1, make_timestamp("10:00", day), None) for day in range(1, 22)
    ]
    warehouse[SUBMISSIONS].replace(create_dataframe(spark, SUBMISSIONS, submissions))
    for day in (8, 9, 15):
        week_df = warehouse[SUBMISSIONS].read(make_window(10, 11, day))
        assert submissions[day - 1] in collect_sorted_rows(week_df)
        assert week_df.count() == SUBMISSIONS.partition_days


def test_tables_can_be_queried_by_name(spark, warehouse, table):
    warehouse.register_views()
    assert sort_rows(spark.sql("SELECT * FROM answers").collect()) == STORED_ANSWERS


def test_upsert_does_not_shuffle_unchanged_rows_of_large_partition(
    spark, warehouse, answers, tmp_path
):
    existing_rows = [
        make_answer(answer_id, "10:00", day=1) for answer_id in range(2000)
    ]
    moved_row = make_answer(0, "11:00", day=2)
    table = warehouse[ANSWERS]
    table.replace(answers(*existing_rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert (
            count_shuffle_write_rows(
                capture_spark_events(
                    spark, lambda: upsert(table, answers(moved_row)), tmp_path / "log"
                )
            )
            < 100
        )
    assert collect_sorted_rows(table.read()) == sort_rows(
        [moved_row, *existing_rows[1:]]
    )


def test_repair_is_atomic_and_preserves_duplicate_and_null_key_rows(
    spark, warehouse, table, answers, few_or_many_keys
):
    edge_case_rows = [STORED_ANSWERS[1], make_answer(None, "12:00", None, day=1)]
    moved_row = make_answer(1, "11:00", day=2)
    table.append(answers(*edge_case_rows), "odd")
    repair_table = warehouse.for_repairs()[ANSWERS]
    failing_df = answers(moved_row).withColumn(
        "test_id", F.raise_error("lost").cast("bigint")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        affected_keys = KeySet(answers(moved_row, UNDATED_ANSWER), ANSWERS.key)
        with pytest.raises(SparkRuntimeException):
            repair_table.upsert(failing_df, affected_keys)
        assert collect_sorted_rows(table.read()) == sort_rows(
            [*STORED_ANSWERS, *edge_case_rows]
        )
        repair_table.upsert(answers(moved_row, UNDATED_ANSWER), affected_keys)
    assert collect_sorted_rows(table.read()) == sort_rows(
        [moved_row, *STORED_ANSWERS[1:], *edge_case_rows]
    )


def test_repair_keeps_each_file_sorted_by_test_id(spark, warehouse):
    def make_answers_df(test_ids):
        return create_dataframe(
            spark,
            DISTINCT_ANSWERS,
            [
                (
                    1,
                    test_id,
                    1,
                    1,
                    "A",
                    make_timestamp("10:00"),
                    make_timestamp("10:00"),
                )
                for test_id in test_ids
            ],
        )

    table = warehouse.for_repairs()[DISTINCT_ANSWERS]
    for offset in range(3):
        table.append(make_answers_df(range(offset, 30, 3)), f"batch-{offset}")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        upsert(table, make_answers_df([20, 10]))
    files = [
        file
        for folder in table.folder.current()["2024-05-06"]
        for file in Path(folder).glob("*.parquet")
    ]
    test_ids_per_file = [
        pq.ParquetFile(file).read()["test_id"].to_pylist() for file in files
    ]
    assert all(test_ids == sorted(test_ids) for test_ids in test_ids_per_file)
    assert sorted(
        test_id for test_ids in test_ids_per_file for test_id in test_ids
    ) == list(range(30))

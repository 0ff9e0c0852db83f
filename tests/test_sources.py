"""Tests for reading source tables from Parquet and CSV, and for the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from scorelake.functions.times import day_of
from scorelake.jobs.environment import Environment
from scorelake.jobs.setup import set_up_warehouse
from scorelake.schemas import ANSWERS, PARTITION_COLUMN, QUESTIONS, SUBMISSIONS
from scorelake.session import checkpoint, new_scratch_path, get_shared_folder
from scorelake.sources.tables import SchemaMismatchError, Sources
from tests.support import (
    make_answer,
    create_dataframe,
    make_window,
    collect_sorted_rows,
)


def test_window_read_prunes_date_partitions(spark, tmp_path):
    rows = [make_answer(day, "23:30", day=day) for day in (5, 6, 7)] + [
        make_answer(8, "10:00", day=6)
    ]
    table_path = tmp_path / "answers.parquet"
    create_dataframe(spark, ANSWERS, rows).withColumn(
        PARTITION_COLUMN, day_of("answered_at")
    ).write.parquet(str(table_path), partitionBy=PARTITION_COLUMN)
    for pruned_date in ("2024-05-05", "2024-05-07"):
        (
            table_path / f"{PARTITION_COLUMN}={pruned_date}" / "unreadable.parquet"
        ).write_text("made up for the test")

    assert collect_sorted_rows(
        Sources.parquet(spark, str(tmp_path)).within(ANSWERS, make_window(0, 23))
    ) == [rows[-1]]


def test_setup_validates_all_source_schemas_before_writing(platform, warehouse):
    (platform.folder / "submissions.parquet").write_bytes(
        (platform.folder / "sessions.parquet").read_bytes()
    )
    with pytest.raises(
        SchemaMismatchError,
        match="submissions: submission_id is absent and should be bigint",
    ):
        set_up_warehouse(platform.env)
    assert not warehouse.tables()


@pytest.mark.parametrize("spec", [ANSWERS, QUESTIONS], ids=lambda spec: spec.name)
def test_csv_round_trip_preserves_rows(spark, warehouse, odd_dir, tmp_path, spec):
    original_df = Sources.parquet(spark, odd_dir).read(spec)
    writer = original_df.write.option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(
        f"{tmp_path}/{spec.name}.csv",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    assert collect_sorted_rows(
        Environment(warehouse, csv_folder=str(tmp_path)).sources().read(spec)
    ) == collect_sorted_rows(original_df)


def test_csv_read_fails_on_header_mismatch(spark, tmp_path):
    swapped_header = "submission_id,test_id,student_id,submit_time,completion_status"
    (tmp_path / "submissions.csv").write_text(f"{swapped_header}\n1,2,3,,\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        Sources.csv(spark, str(tmp_path)).read(SUBMISSIONS).collect()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

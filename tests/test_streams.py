"""Tests for the streaming jobs: recovery from mid-batch failures and out-of-order data."""

import shutil
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorelake import schemas
from scorelake.sources.folders import TableFolder
from scorelake.sources.tables import Sources
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming import facts, monitors
from tests.support import (
    SOURCE_TABLES,
    make_answer,
    to_arrow_table,
    make_timestamp,
    collect_sorted_rows,
    make_sample_tables,
)


@pytest.fixture
def deliver(spark, platform, tmp_path):
    """Return a function that writes rows to the landing directory and runs a stream until they are processed."""
    landing_dir = tmp_path / "landing"
    for spec in SOURCE_TABLES:
        (landing_dir / spec.name).mkdir(parents=True)

    def run_stream(start_stream, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            pq.write_table(
                to_arrow_table(schemas.TABLES[table_name], rows),
                landing_dir / table_name / f"{uuid.uuid4().hex}.parquet",
            )
        start_stream(
            platform.env, Sources.landing(spark, str(landing_dir))
        ).awaitTermination()

    return run_stream


@pytest.mark.parametrize(
    ("start", "table", "counter", "stops_after"),
    [
        (facts.keep_interaction_fact, schemas.INTERACTION_FACT, "answer_count", 1),
        (facts.keep_summary_fact, schemas.SUMMARY_FACT, "questions_answered", 1),
        (facts.keep_summary_fact, schemas.SUMMARY_FACT, "questions_answered", 2),
        (monitors.keep_hourly_activity, schemas.HOURLY_ACTIVITY, "answer_count", 1),
        (monitors.keep_activity_spells, schemas.ACTIVITY_SPELLS, "answer_count", 1),
    ],
)
def test_batch_that_fails_after_write_is_counted_exactly_once(
    platform, deliver, monkeypatch, start, table, counter, stops_after
):
    original_write, writes = TableFolder.write, []

    def write_then_fail(*args):
        writes.append(original_write(*args))
        if len(writes) == stops_after:
            raise OSError("the machine is gone")

    deliver(start, answers=[make_answer(1, "10:00")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableFolder, "write", write_then_fail)
        deliver(start, answers=[make_answer(2, "10:01")])
    deliver(start, answers=[make_answer(3, "10:02")])

    assert platform.stored(table, counter) == [(3,)]


def test_stream_with_new_checkpoint_fails_instead_of_skipping_first_batch(
    platform, deliver, tmp_path
):
    deliver(facts.keep_interaction_fact, answers=[make_answer(1, "10:00")])
    warehouse = platform.env.warehouse
    restored_dir = tmp_path / "restored"
    shutil.copytree(
        warehouse.root, restored_dir, ignore=shutil.ignore_patterns("streams")
    )
    platform.env = replace(
        platform.env, warehouse=Warehouse(warehouse.spark, str(restored_dir))
    )
    with pytest.raises(StreamingQueryException, match="filled from another checkpoint"):
        deliver(facts.keep_interaction_fact, answers=[make_answer(2, "10:01")])


def test_funnel_starts_at_zero_and_accumulates_across_batches(platform, deliver):
    deliver(facts.keep_funnel_fact)
    assert platform.stored(schemas.FUNNEL_FACT) == [(1, 2, 0, 0, 0, 0, 0)]

    sessions = make_sample_tables()["sessions"]
    deliver(
        facts.keep_funnel_fact,
        sessions=sessions[:1],
        answers=[make_answer(1, "10:00"), make_answer(2, "10:01")],
    )
    assert platform.stored(schemas.FUNNEL_FACT) == [(1, 2, 1, 1, 0, 0, 0)]

    deliver(
        facts.keep_funnel_fact,
        sessions=sessions[1:],
        answers=[make_answer(3, "12:10", question=2, day=30)],
        submissions=[(1, 1, 1, None, "completed"), (2, 2, 1, None, "timeout")],
    )
    assert platform.stored(schemas.FUNNEL_FACT) == [(1, 2, 3, 2, 1, 1, 1)]


def test_deduplicates_answers_across_batches(platform, deliver):
    deliver(
        monitors.keep_hourly_activity,
        answers=[make_answer(1, "10:00"), make_answer(2, "10:05", None, student=None)],
    )
    deliver(
        monitors.keep_hourly_activity,
        answers=[make_answer(3, "10:00"), make_answer(4, "10:05", None, student=None)],
    )
    assert platform.stored(schemas.HOURLY_ACTIVITY) == [
        (1, make_timestamp("10:00"), 2, 1, 1)
    ]


def test_late_answer_merges_two_session_windows(platform, deliver):
    deliver(
        monitors.keep_activity_spells,
        answers=[make_answer(1, "23:50", day=8), make_answer(2, "00:10", day=9)],
    )
    assert len(platform.stored(schemas.ACTIVITY_SPELLS)) == 2

    deliver(
        monitors.keep_activity_spells,
        answers=[
            make_answer(3, "00:00", day=9),
            make_answer(4, "00:20:00.000001", day=9),
        ],
    )
    assert platform.stored(schemas.ACTIVITY_SPELLS, "spell_start", "answer_count") == [
        (make_timestamp("23:50", day=8), 3),
        (make_timestamp("00:20:00.000001", day=9), 1),
    ]


def test_submission_clears_unsubmitted_session_regardless_of_arrival_order(
    warehouse, deliver
):
    def get_flagged_sessions(as_of_time):
        return collect_sorted_rows(
            monitors.find_expired_unsubmitted_sessions(
                warehouse, make_timestamp(as_of_time)
            ),
            "session_id",
        )

    deliver(
        monitors.keep_unsubmitted_sessions,
        submissions=[(1, 1, 1, make_timestamp("11:30"), None)],
    )
    deliver(
        monitors.keep_unsubmitted_sessions, sessions=make_sample_tables()["sessions"]
    )
    assert (get_flagged_sessions("13:00"), get_flagged_sessions("13:01")) == (
        [(3,)],
        [(2,), (3,)],
    )

    deliver(
        monitors.keep_unsubmitted_sessions,
        submissions=[(2, 2, 1, make_timestamp("09:45"), "timeout")],
    )
    assert get_flagged_sessions("13:01") == [(2,)]

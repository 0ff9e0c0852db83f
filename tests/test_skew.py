"""Check that the skew-handling operators match naive implementations and spread hot keys across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from scorelake.operators import keys, sequences
from scorelake.operators.joins import join_as_of, tiled_join, lookup
from scorelake.operators.keys import KeySet, prune_to_referenced_range
from scorelake.operators.sequences import with_row_number, with_preceding_aggregates
from tests.support import get_final_plan, sort_rows, collect_sorted_rows, settings

# Simulate large tables on small data: disable automatic broadcast joins and lower the AQE partition size thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request, monkeypatch):
    if request.param == "sliced groups":
        monkeypatch.setattr(sequences, "SMALL_GROUP_ROWS", 0)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows have the hot key 0."""
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(60_000, numPartitions=8).withColumn(
            "key", F.expr("IF(id % 3 = 0, 0, id)")
        )


def get_max_task_row_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_running_aggregates_match_naive_loop(spark, either_way):
    rng = random.Random(1)
    group_keys = [rng.choice([None, 0, 0, 0, rng.randrange(40)]) for _ in range(900)]
    rows = [
        (group_key, position, rng.choice([None, *range(-5, 90)]))
        for position, group_key in enumerate(group_keys)
    ]
    expected = []
    for _, group_rows in groupby(sort_rows(rows), key=lambda row: row[0]):
        preceding_values = []
        for row in group_rows:
            expected.append(
                (*row, sum(preceding_values), max(preceding_values, default=None))
            )
            preceding_values += [] if row[2] is None else [row[2]]

    unordered_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "owner bigint, place bigint, value bigint"
    )
    value_col = F.col("value")
    result_df = with_preceding_aggregates(
        unordered_df,
        ["owner"],
        ["place"],
        sums={"total": value_col},
        maxima={"best": value_col},
    )
    assert collect_sorted_rows(result_df) == expected


def test_hot_key_is_not_sorted_in_single_task(skewed):
    numbered_df = with_preceding_aggregates(
        skewed, ["key"], ["id"], sums={"before": F.lit(1)}
    )
    assert numbered_df.where("before != IF(key = 0, id / 3, 0)").isEmpty()
    assert get_max_task_row_share(numbered_df) < 0.06


def test_global_row_number_avoids_single_partition_sort(skewed):
    numbered_df = with_row_number(skewed, [F.desc("id")], "place")
    assert numbered_df.where("place != 60000 - id").isEmpty()
    assert get_max_task_row_share(numbered_df) < 0.06


def test_as_of_join_matches_linear_search(spark, either_way):
    rng = random.Random(2)
    rows, events = (
        [
            (rng.choice([None, 0, 0, 1, 2]), rng.choice([None, *range(20)]), row_id)
            for row_id in range(150)
        ]
        for _ in range(2)
    )

    def find_latest_event(key, time):
        non_null_events = (event for event in events if None not in (*event, key, time))
        return max(
            (
                event[1:]
                for event in non_null_events
                if event[0] == key and event[1] <= time
            ),
            default=(None, None),
        )[1]

    input_dfs = (
        spark.createDataFrame(side, "key bigint, time bigint, number bigint")
        for side in (rows, events)
    )
    joined_df = join_as_of(*input_dfs, ["key"], time="time", name="event")
    expected = sort_rows(
        (row_id, find_latest_event(key, time)) for key, time, row_id in rows
    )
    assert collect_sorted_rows(joined_df, "number", "event.number") == expected


def test_lookup_uses_skew_join_after_grouping_by_join_key(skewed):
    joined_df = lookup(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df)
    assert collect_sorted_rows(joined_df.groupBy("count").agg(F.count("id"))) == [
        (1, 40_000),
        (20_000, 20_000),
    ]


def test_tiled_join_matches_plain_join_and_distributes_hot_key(skewed):
    left_df = skewed.where("id < 12").toDF("left", "key")
    right_df = skewed.toDF("right", "key")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert get_max_task_row_share(joined_df) < 0.2


@pytest.mark.parametrize("limit", [3, 2])
def test_key_set_is_broadcast_only_within_size_limit(spark, skewed, monkeypatch, limit):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", limit)
    key_set = KeySet(spark.createDataFrame([(4,), (4,), (8,)], "key bigint"), ["key"])
    assert ("Broadcast" in get_final_plan(key_set.matching(skewed))) == (limit == 3)
    assert collect_sorted_rows(key_set.matching(skewed)) == [(4, 4), (8, 8)]
    assert key_set.others(skewed).count() == 59_998


def test_prunes_table_to_referenced_id_range(spark):
    references_df = spark.createDataFrame([(3,), (None,), (5,)], "id bigint")
    assert collect_sorted_rows(
        *prune_to_referenced_range(references_df, spark.range(9))
    ) == [(3,), (4,), (5,)]
    assert (
        collect_sorted_rows(
            *prune_to_referenced_range(
                references_df.where("id IS NULL"), spark.range(9)
            )
        )
        == []
    )

import numpy as np
import pyarrow.parquet as pq
import pytest

from scorelake.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import collect_sorted_by_id


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, seed=-3)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_permutation_is_uncorrelated_across_positions_and_seeds():
    first, second = (
        Permutation(10**12, seed).forward(np.arange(10_000)) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([np.arange(10_000), first, second, np.roll(first, 1)])
            - np.identity(4)
        ).max()
        < 0.05
    )


def test_shard_assignment_depends_on_row_number_not_partitioning(spark):
    df = spark.range(203).selectExpr("id * id - 50 AS doc_id").repartition(5)
    assignments = [
        (row.slot, row.shard)
        for row in collect_sorted_by_id(assign_shards(df, 8, seed=4))
    ]
    assert assignments == [
        divmod(position, 8) for position in Permutation(203, 4).forward(np.arange(203))
    ]


def test_null_and_duplicate_keys_get_distinct_slots(spark):
    df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, None)],
        "doc_id long, text string",
    )
    assert sorted(
        2 * row.slot + row.shard for row in assign_shards(df, 2).collect()
    ) == [0, 1, 2, 3, 4]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))

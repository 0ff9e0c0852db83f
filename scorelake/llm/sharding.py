"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

A row's shard and slot depend only on its row number, the row count and a seed. A data loader can
therefore map rows to slots, and slots back to rows, without materializing the permutation.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.arrays import GOLDEN_RATIO_64, mix64
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.session import write_scratch_table

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudorandom permutation of ``range(size)`` (Black and Rogaway, 2002).

    A Feistel network permutes the range up to the next power of four. Out-of-range results are permuted
    again until they fall below ``size`` (cycle walking), which takes fewer than four steps on average.
    """

    size: int
    seed: int

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original row number at each shuffled position."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed + GOLDEN_RATIO_64 * np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to below {self.size} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, *, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add a zero-based ``shard`` column and ``slot``, the row's contiguous zero-based index within its shard.

    Rows are numbered in ``key`` order, so the result is independent of the physical data layout.
    Shard sizes differ by at most one row. Every row gets a unique slot: null keys sort first, and
    duplicate keys, which should be rare, are ordered by a hash of the row content.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # Wrap the key in a struct to make the join null-safe.
    keyed_df = df.select(
        F.struct(key).alias("key"),
        F.struct(*_columns_except(df, "shard", "slot")).alias("row"),
    )
    key_counts_df = write_scratch_table(keyed_df.groupBy("key").count())
    permutation = Permutation(key_counts_df.agg(F.sum("count")).first()[0] or 0, seed)
    key_offsets_df = with_preceding_aggregates(
        key_counts_df, [], ["key"], sums={"first": F.col("count")}
    ).select("key", "first")

    index_in_key = (
        F.row_number().over(
            Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
        )
        - 1
    )
    positioned_df = keyed_df.join(key_offsets_df, "key").select(
        "row",
        _make_shuffle_udf(permutation)(F.col("first") + index_in_key).alias("position"),
    )
    shard = (F.col("position") % shards).cast("int")
    slot = F.expr(f"position div {shards}")
    return positioned_df.select("row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Within a shard, file name order is slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [f"`{column}`" for column in df.drop(*excluded).columns]


def _make_shuffle_udf(permutation: Permutation) -> Callable:
    @F.arrow_udf("long")
    def shuffled_position(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return shuffled_position

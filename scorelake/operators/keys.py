"""Key-based pruning of full-history tables to the rows affected by one load or batch."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.operators.joins import get_broadcast_threshold, lookup
from scorelake.schemas import BIGINT, CLUSTER_COLUMN
from scorelake.session import checkpoint

# Maximum number of keys to broadcast. At a few ids per key, the hash table stays under 100 MB.
BROADCAST_KEYS = 1_000_000

# Larger key sets use a Bloom filter of BROADCAST_KEYS 64-bit words. Beyond this load, most non-matching keys would pass.
KEYS_PER_WORD = 32

# Maximum number of test id ranges in a filter predicate.
TEST_RANGES = 32


class KeySet:
    """The set of values of ``columns`` in a checkpointed ``df``.

    Key statistics are computed once. A small key set is broadcast, so the target table is not
    shuffled. For a large one, a Bloom filter is broadcast and only the rows that pass it are shuffled.
    The min/max range of each id is also pushed down, so Parquet and JDBC scans skip
    data that cannot match. Test ids get several narrow ranges because stored rows are clustered by
    test, which lets a scan skip the history of unaffected tests.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        self.rows = df.select(*columns)
        id_columns = [
            field.name for field in self.rows.schema if field.dataType == BIGINT
        ]
        self.count, *ranges = self.rows.agg(
            F.count("*"), *(F.array(F.min(name), F.max(name)) for name in id_columns)
        ).first()
        self._ranges = dict(zip(id_columns, ranges, strict=True))
        self.few = self.count <= BROADCAST_KEYS
        self._join_side = F.broadcast(self.rows) if self.few else self.rows.distinct()

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Build a key set from a DataFrame that is not checkpointed and may be expensive or change if recomputed."""
        return cls(checkpoint(df.select(*columns).distinct()), columns)

    def in_range(self, id_column: str) -> Column:
        """Return a predicate for whether ``id_column`` falls within the key ranges."""
        if (
            id_column == CLUSTER_COLUMN
            and self.few
            and self._ranges[id_column][0] is not None
        ):
            return F.expr(
                " OR ".join(
                    f"{CLUSTER_COLUMN} >= {low} AND {CLUSTER_COLUMN} <= {high}"
                    for low, high in self._tests
                )
            )
        return F.col(id_column).between(*self._ranges[id_column])

    def matching(self, table: DataFrame, unique_key: Sequence[str] = ()) -> DataFrame:
        """Return the rows of ``table`` that match a key (semi join). Pass the table's ``unique_key`` if it has one."""
        for id_column in self._ranges:
            table = table.filter(self.in_range(id_column))
        return self._join(
            table if self.few else self.split(table)[0], unique_key, "left_semi"
        )

    def others(self, table: DataFrame, unique_key: Sequence[str] = ()) -> DataFrame:
        """Return the rows of ``table`` that match no key (anti join)."""
        return self._join(table, unique_key, "left_anti")

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into candidate matches and definite non-matches without shuffling it.

        If there are too many keys or broadcast joins are disabled, no Bloom filter is built and every row is a candidate.
        """
        if self.few:
            return self.matching(table), self.others(table)
        if (
            self.count > KEYS_PER_WORD * BROADCAST_KEYS
            or get_broadcast_threshold(table.sparkSession) <= 0
        ):
            return table, table.limit(0)
        word_index, bit_mask = self._hashed()
        probed = table.join(
            F.broadcast(self._filter), word_index == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
        return probed.filter(might_match).select(*table.columns), probed.filter(
            ~might_match
        ).select(*table.columns)

    def _hashed(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and the mask of its three bits in that word."""
        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in self.rows.schema)
        )
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                F.shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
            )
            for offset in (46, 52, 58)
        )
        return F.pmod(key_hash, BROADCAST_KEYS), first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, bit_mask = self._hashed()
        return checkpoint(
            self.rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )

    def _join(self, table: DataFrame, unique_key: Sequence[str], how: str) -> DataFrame:
        """Join ``table`` to the keys. If uniqueness rules out skew, a plain join lets Spark reuse the partitioning."""
        if unique_key and set(unique_key) <= set(self.rows.columns):
            return table.join(self._join_side, self.rows.columns, how).select(
                *table.columns
            )
        return lookup(table, self._join_side, self.rows.columns, how)

    @cached_property
    def _tests(self) -> list[tuple[int, int]]:
        """Inclusive ranges covering the keys' test ids, split at the largest gaps."""
        test_ids = np.sort(
            [
                test_id
                for (test_id,) in self.rows.select(CLUSTER_COLUMN)
                .dropna()
                .distinct()
                .collect()
            ]
        )
        split_indices = (
            np.sort(
                np.argsort(-np.diff(test_ids.astype(float)), kind="stable")[
                    : TEST_RANGES - 1
                ]
            )
            + 1
        )
        return [
            (segment[0], segment[-1]) for segment in np.split(test_ids, split_indices)
        ]


def prune_to_referenced_range(df: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table on its first column to the id range referenced by ``df``."""
    id_columns = [table.columns[0] for table in tables]
    referenced_keys = KeySet(df, id_columns)
    return [
        table.filter(referenced_keys.in_range(name))
        for table, name in zip(tables, id_columns, strict=True)
    ]

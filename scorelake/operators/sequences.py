"""Skew-tolerant running aggregates over ordered groups.

A window function sorts each group in a single task, which fails when one session, student or test
holds a large share of the rows, or when there is only one group. :func:`with_preceding_aggregates`
computes the same values by splitting such groups across range partitions. Row numbers, running
totals, lag and as-of joins are all sums or maxima over preceding rows, and are built on it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorelake.session import checkpoint, get_shuffle_partitions

# Up to this many rows, sorting a group in one task is faster than range partitioning it.
SMALL_GROUP_ROWS = 10_000

_BUCKETS_PER_TASK = 8


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that come strictly before each row in its group.

    ``df`` is evaluated more than once, so checkpoint it first if it is expensive to compute.

    Args:
        df: The input DataFrame.
        group: The grouping columns. If empty, all rows form a single group.
        order: The sort order within a group. The order of ties is nondeterministic.
        sums: Output column names mapped to the expressions to sum; 0 for a group's first row.
        maxima: Output column names mapped to the expressions to take the maximum of; null for a group's first row.
    """
    terms = _AggregateSpec(sums or {}, maxima or {})
    if group and not _has_oversized_group(df, group):
        result = terms.accumulate(
            df.withColumns(terms.values), Window.partitionBy(*group).orderBy(*order)
        )
    else:
        result = _accumulate_by_range_partition(df, group, order, terms)
    return result.withColumns({name: F.zeroifnull(name) for name in terms.sums})


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, without a single-partition sort."""
    return with_preceding_aggregates(df, [], order, sums={name: F.lit(1)}).withColumn(
        name, F.col(name) + 1
    )


def repartition_unless_skewed(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Repartition by ``group``, or return ``df`` unchanged if a group is too large. ``df`` is evaluated twice."""
    return df if _has_oversized_group(df, group) else df.repartition(*group)


@dataclass(frozen=True)
class _AggregateSpec:
    """Input expressions for the running sums and maxima, keyed by output column name."""

    sums: Mapping[str, Column]
    maxima: Mapping[str, Column]

    @property
    def values(self) -> dict[str, Column]:
        return {**self.sums, **self.maxima}

    @property
    def aggregates(self) -> dict[str, Column]:
        return {name: F.sum(name) for name in self.sums} | {
            name: F.max(name) for name in self.maxima
        }

    def accumulate(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Replace each value column with its aggregate over the preceding rows in ``window``."""
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: aggregate.over(preceding_rows)
                for name, aggregate in self.aggregates.items()
            }
        )


def _accumulate_by_range_partition(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    terms: _AggregateSpec,
) -> DataFrame:
    """Compute running aggregates per range partition, carrying each group's totals across partition boundaries."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range bounds come from a sample, so checkpoint to fix the partitioning before it is reused.
    partitioned = checkpoint(
        df.repartitionByRange(num_partitions, *group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    derived_columns = terms.values | {"_group": F.struct(F.lit(0), *group)}

    # Only the last group of a partition can continue into the next, so both broadcasts below hold
    # at most two rows per partition, regardless of data size.
    boundary_rows = partitioned.withColumns(derived_columns)
    if group:
        last_groups = (
            boundary_rows.groupBy("_slice")
            .agg(F.max("_group").alias("_group"))
            .select("_group")
        )
        boundary_rows = boundary_rows.join(
            F.broadcast(last_groups), "_group", "left_semi"
        )
    totals = boundary_rows.groupBy("_group", "_slice").agg(
        *(total.alias(name) for name, total in terms.aggregates.items())
    )
    offsets = terms.accumulate(totals, Window.partitionBy("_group").orderBy("_slice"))
    offsets = offsets.select(
        "_group", "_slice", F.struct(*terms.values).alias("_carried")
    )

    # Repartition by ID, since hash partitioning would give some tasks several ranges and others none.
    repartitioned = partitioned.repartitionById(num_partitions, "_slice").withColumns(
        derived_columns
    )
    return (
        terms.accumulate(
            repartitioned, Window.partitionBy(*group, "_slice").orderBy(*order)
        )
        .join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")
                for name in terms.sums
            }
        )
        .withColumns(
            {name: F.greatest(name, f"_carried.{name}") for name in terms.maxima}
        )
        .drop("_group", "_slice", "_carried")
    )


def _has_oversized_group(df: DataFrame, group: Sequence[str]) -> bool:
    """Check whether any group may exceed both the average partition size and ``SMALL_GROUP_ROWS``.

    Counting hash buckets instead of groups gives an upper bound at almost no shuffle cost.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_counts = df.groupBy(
        F.pmod(F.xxhash64(*group), F.lit(num_partitions * _BUCKETS_PER_TASK))
    ).count()
    max_bucket_rows, total_rows = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    return total_rows is not None and max_bucket_rows > max(
        SMALL_GROUP_ROWS, total_rows / num_partitions
    )

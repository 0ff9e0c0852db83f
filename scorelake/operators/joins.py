"""Skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.predicates import all_not_null
from scorelake.operators.frames import union_by_name
from scorelake.operators.sequences import with_preceding_aggregates
from scorelake.schemas import BIGINT
from scorelake.session import get_shuffle_partitions

# Upper bound on the average number of right-side rows per tile (salt bucket) in a many-to-many join.
TILE_ROWS = 256


def lookup(
    df: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a table with few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only if the join has its own shuffles.
    Spark prefers to share them with an aggregation on the same key before or after the join, which
    leaves a hot key in one task. Joining on the bitwise complements of ids matches the same rows
    and prevents that reuse. A table that turns out to be small is still broadcast.
    """
    key_aliases = {
        name: f"_looked_up_{name}" for name in ([key] if isinstance(key, str) else key)
    }

    def keys_equal(name: str, alias: str) -> Column:
        to_operand = F.bitwise_not if table.schema[name].dataType == BIGINT else F.col
        return to_operand(name) == to_operand(alias)

    join_condition = [keys_equal(name, alias) for name, alias in key_aliases.items()]
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_as_of(
    df: DataFrame, events: DataFrame, key: Sequence[str], time: str, name: str
) -> DataFrame:
    """Add to each row, as struct ``name``, the latest event for its key at or before its ``time``.

    The first non-key column of ``events`` is the event time; the remaining columns break ties. Null keys
    and times never match. Rows and events are unioned into one timeline rather than joined pairwise,
    so the cost is linear in the number of rows and events per key.
    """
    event_columns = [column for column in events.columns if column not in key]
    event_side = events.filter(all_not_null(*key, event_columns[0])).select(
        *key,
        F.col(event_columns[0]).alias(time),
        F.lit(False).alias("_is_row"),
        F.struct(*event_columns).alias("_event"),
    )
    timeline = union_by_name([event_side, df.withColumn("_is_row", F.lit(True))])
    # The hash breaks ties so that many rows with the same timestamp can still be split across tasks.
    order_by = [time, "_is_row", F.xxhash64(*timeline.columns)]
    matched = with_preceding_aggregates(
        timeline, key, order_by, maxima={name: F.col("_event")}
    )
    return matched.filter("_is_row").select(*df.columns, name)


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a salted many-to-many inner join that spreads a hot key's output across tasks.

    AQE detects skew from input sizes, so it misses joins that are large only in their output.
    Each key's right rows are hashed into small tiles, and each left row is replicated to all of them.
    """
    tile_counts = right.groupBy(*key).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("_tiles")
    )
    salted_right = lookup(right, tile_counts, key).withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), "_tiles")
    )
    replicated_left = lookup(left, tile_counts, key).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    )

    salted_key = [*key, "_tile"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    replicated_left, salted_right = (
        side.drop("_tiles").repartition(num_partitions, *salted_key)
        for side in (replicated_left, salted_right)
    )
    return replicated_left.join(salted_right, salted_key).drop("_tile")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast join threshold."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= get_broadcast_threshold(table.sparkSession)
    )

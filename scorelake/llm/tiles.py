"""Pairwise comparison within skewed buckets, where one bucket may hold a large share of all rows.

``members`` has a ``bucket``, an ``id`` and the ``weight`` of that id's data. A *tile* is a set of ids that
one task compares pairwise, with a total weight of at most about ``capacity``. A bucket that fits is one
tile. A hot bucket is split into blocks of half that weight, and each pair of blocks forms a tile.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.operators.components import find_connected_components
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

_NO_GROUP = 0


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Return ``tile`` and ``id`` rows such that any two members of a bucket share a tile."""
    hot_buckets = _find_hot_buckets(members, capacity)
    hot_members = lookup(members, hot_buckets, "bucket", "left_semi").withColumn(
        "team", F.lit(_NO_GROUP).cast("long")
    )
    return _tile_small_buckets(members, hot_buckets).union(
        _tile_block_pairs(hot_members, capacity)
    )


def find_bucket_components(
    members: DataFrame, capacity: int, find_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the connected components, as ``node`` and ``component``, of all edges between members of a bucket.

    ``find_edges`` takes tiles and returns two id columns: edges that connect the matching members of each tile.

    A hot bucket is usually one cluster of near-duplicates. It is first randomly partitioned into tiles, twice,
    which connects most of such a cluster. Pairs within a large component can then be skipped, so the work
    stays linear. All other pairs are still compared, so no connection is missed.
    """
    hot_buckets = _find_hot_buckets(members, capacity)
    if hot_buckets.isEmpty():
        return find_connected_components(
            find_edges(members.select(F.col("bucket").alias("tile"), "id"))
        )

    hot_members = lookup(members, hot_buckets, "bucket")
    random_tiles = (
        F.xxhash64(
            "bucket", F.lit(seed), F.pmod(F.xxhash64("id", F.lit(seed)), "tiles")
        )
        for seed in range(2)
    )
    initial_components = find_connected_components(
        find_edges(
            hot_members.select(F.explode(F.array(*random_tiles)).alias("tile"), "id")
        )
    )

    labelled = lookup(
        hot_members, initial_components.withColumnRenamed("node", "id"), "id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    group_id = (
        F.when(F.sum("weight") > capacity / 2, F.xxhash64("component"))
        .otherwise(_NO_GROUP)
        .alias("team")
    )
    grouped_members = lookup(
        labelled,
        labelled.groupBy("bucket", "component").agg(group_id),
        ["bucket", "component"],
    )
    tiles = _tile_small_buckets(members, hot_buckets).union(
        _tile_block_pairs(write_scratch_table(grouped_members), capacity)
    )
    return find_connected_components(initial_components.union(find_edges(tiles)))


def _find_hot_buckets(members: DataFrame, capacity: int) -> DataFrame:
    tile_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / capacity).alias("tiles")
    )
    return write_scratch_table(tile_counts.filter("tiles > 1"))


def _tile_small_buckets(members: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    return lookup(members, hot_buckets, "bucket", "left_anti").select(
        F.col("bucket").alias("tile"), "id"
    )


def _tile_block_pairs(crowds: DataFrame, capacity: int) -> DataFrame:
    """Create a tile for each pair of blocks in a hot bucket, skipping pairs within one connected group (``team``)."""

    def block_id(index: Column) -> Column:
        return F.xxhash64("team", index.cast("long"))

    block_counts = crowds.groupBy("bucket", "team").agg(
        F.ceil(2 * F.sum("weight") / capacity).alias("blocks")
    )
    member_blocks = lookup(crowds, block_counts, ["bucket", "team"]).withColumn(
        "block", block_id(F.pmod(F.xxhash64("id"), "blocks"))
    )
    block_indices = block_counts.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    other_blocks = block_indices.select(
        "bucket",
        F.col("team").alias("other_team"),
        block_id(F.col("number")).alias("other"),
    )

    needs_comparison = (F.col("team") != F.col("other_team")) | (
        F.col("team") == _NO_GROUP
    )
    replicated_members = lookup(member_blocks, other_blocks, "bucket").filter(
        needs_comparison & (F.col("block") != F.col("other"))
    )
    tile_id = F.xxhash64(
        "bucket", F.least("block", "other"), F.greatest("block", "other")
    )
    return replicated_members.select(tile_id.alias("tile"), "id")

"""Bitmap expressions for exact, mergeable distinct counts of IDs.

Each ID maps to a block of 64 IDs and a bit within that block. Grouping by block and aggregating
with ``bit_or`` gives a bitmap that supports map-side aggregation and merging across loads, with
fixed-width rows at any cardinality. A test's question IDs are close together, so the questions a
student answered usually fit in one or two rows. Sparse IDs need more rows but are still exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_block(id_column: str) -> Column:
    return F.shiftright(id_column, 6)


def id_bit(id_column: str) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col(id_column).bitwiseAND(63).cast("int"),
    )


def count_ids(bitmap: Column) -> Column:
    """Aggregate bitmap blocks into a distinct ID count. Each block must appear only once per group."""
    return F.sum(F.bit_count(bitmap))


def id_rank(bitmap_column: str, id_column: str) -> Column:
    """Return the 1-based rank of an ID among the IDs set in its bitmap block."""
    return F.bit_count(
        F.call_function(
            "shiftleft",
            F.col(bitmap_column),
            63 - F.col(id_column).bitwiseAND(63).cast("int"),
        )
    )

"""Lookups of small values by id that avoid shuffling a large DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.id_sets import id_bit, id_block, id_rank
from scorelake.operators.joins import get_broadcast_threshold, is_broadcast, lookup
from scorelake.session import write_scratch_table

# Maximum estimated hash table size at which a packed table is broadcast.
BROADCAST_BYTES = 96 << 20

# Overhead per packed row (excluding its codes and values) and per value (excluding its text).
_ROW_BYTES, _VALUE_BYTES = 88, 16


class LookupTable:
    """A lookup ``table`` with an id column and at most one value column, such as each question's answer key.

    A table too large for Spark to broadcast is packed into one row per block of 64 ids, using one bit
    and a one-byte dictionary code per id. Dense ids with low-cardinality values compress about tenfold.
    If the result is small enough, it is broadcast and ``is_broadcast`` is true. The unpacked table is
    joined instead if its ids are duplicated or too sparse, or if broadcast joins are disabled.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table, self._packed = table, None
        self._id, *self._values = table.columns
        self.is_broadcast = is_broadcast(table)
        if not self.is_broadcast and get_broadcast_threshold(table.sparkSession) > 0:
            packed = write_scratch_table(self._pack())
            total_bytes, has_duplicates = packed.agg(
                F.sum("bytes"), F.bool_or(F.length("_codes") > F.bit_count("_ids"))
            ).first()
            if not has_duplicates and (total_bytes or 0) <= BROADCAST_BYTES:
                self._packed = F.broadcast(packed.drop("bytes"))
                self.is_broadcast = True

    def lookup(
        self, df: DataFrame, how: str = "inner", found: str | None = None
    ) -> DataFrame:
        """Join ``df`` to the table with an ``inner`` or ``left`` join.

        ``found`` names an optional indicator column that is true for matched rows and null otherwise.
        """
        if self._packed is None:
            return lookup(
                df,
                self._table.withColumn(found, F.lit(True)) if found else self._table,
                self._id,
                how,
            )
        is_match = F.col("_ids").bitwiseAND(id_bit(self._id)) != 0
        code = F.ascii(F.substring("_codes", id_rank("_ids", self._id), 1))
        new_columns = {name: F.get("_values", code - 2) for name in self._values} | (
            {found: F.lit(True)} if found else {}
        )
        joined = df.withColumn("_block", id_block(self._id)).join(
            self._packed, "_block", how
        )
        joined = joined.filter(is_match) if how == "inner" else joined
        return joined.withColumns(
            {name: F.when(is_match, new_columns[name]) for name in new_columns}
        ).drop(*self._packed.columns)

    def _pack(self) -> DataFrame:
        """Dictionary-encode the table into one row per id block.

        ``_codes`` is ordered by id. Code 1 means null, and codes from 2 index into the block's ``_values``.
        """

        def encode(entry: Column) -> Column:
            return F.char(
                1 + F.coalesce(F.array_position("_values", entry["value"]), F.lit(0))
            )

        value = F.col(*self._values) if self._values else F.lit(None).cast("boolean")
        entries = (
            self._table.select(F.col(self._id).cast("bigint"), value)
            .toDF("id", "value")
            .filter("id IS NOT NULL")
        )
        blocks = entries.groupBy(id_block("id").alias("_block")).agg(
            F.bit_or(id_bit("id")).alias("_ids"),
            F.collect_set("value").alias("_values"),
            F.collect_list(F.struct("id", "value")).alias("entries"),
        )
        text_bytes = F.octet_length(
            F.array_join(F.col("_values").cast("array<string>"), "")
        )
        block_bytes = (
            _ROW_BYTES
            + F.size("entries")
            + _VALUE_BYTES * F.size("_values")
            + text_bytes
        )
        codes = F.array_join(F.transform(F.sort_array("entries"), encode), "")
        return blocks.select(
            "_block",
            "_ids",
            "_values",
            codes.alias("_codes"),
            block_bytes.alias("bytes"),
        )

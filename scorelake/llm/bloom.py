"""A size-bounded Bloom filter for dropping most non-matching rows before a join."""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. Above two million hashes the false positive rate rises, which affects runtime but not results.
MAX_CELLS = 1 << 22

# The low bits of a hash select a 64-bit cell; the six bits at each of these shifts select a bit within that cell.
_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes, with a false positive rate of a few per million."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> Self:
        """Build a filter from a single-column DataFrame. Only the aggregated cells are collected to the driver."""
        hash_col = F.col(hashes_df.columns[0])
        cells = np.zeros(min(2 << hashes_df.count().bit_length(), MAX_CELLS), np.int64)
        bit_positions = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _SHIFTS
        )
        bit_masks = F.array(
            *(
                F.call_function("shiftleft", F.lit(1).cast("long"), position)
                for position in bit_positions
            )
        )
        cell_bits_df = hashes_df.select(
            hash_col.bitwiseAND(len(cells) - 1).alias("cell"),
            F.explode(bit_masks).alias("bit"),
        )
        populated_cells = (
            cell_bits_df.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        )
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``hashes`` that may be in the set."""
        bit_masks = reduce(
            operator.or_, (1 << (hashes >> shift & 63) for shift in _SHIFTS)
        )
        return np.flatnonzero(
            self.cells[hashes & len(self.cells) - 1] & bit_masks == bit_masks
        )

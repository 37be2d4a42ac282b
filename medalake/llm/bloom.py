"""A Bloom filter built on native Spark bitmaps, to avoid shuffling most rows of a large table."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalake.workspace import materialize

FILTER_BYTES = 256 * 2**20

# Blocked Bloom filter: all bits of a key fall in one block, stored as one bitmap. These sizes give
# a false positive rate of about 1 in 250.
_BIT_DIGITS = 15
_BLOCK_BITS = 2**_BIT_DIGITS
_BITS_PER_ROW = 32
_NUM_HASHES = 2


class BloomFilter:
    """A Bloom filter of the ``key`` values that occur in at least ``times`` rows of a table.

    Bits are counted in a space that scales with the row count and exists only during the shuffle.
    Bits that reach the threshold are folded into at most ``max_bytes``, bounding the broadcast
    size. An undersized filter produces more false positives, but never false negatives.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        times: int = 1,
        max_bytes: int = FILTER_BYTES,
    ):
        self._hash = F.xxhash64(*key)
        target_blocks = max(1, math.ceil(table.count() * _BITS_PER_ROW / _BLOCK_BITS))
        self._blocks = min(target_blocks, max(1, max_bytes * 8 // _BLOCK_BITS))
        unfolded_block = self._block(
            self._blocks * math.ceil(target_blocks / self._blocks)
        )
        self._bitmaps = materialize(
            table.select(
                unfolded_block.alias("block"),
                F.explode(F.array(*self._bits())).alias("bit"),
            )
            .groupBy("block", "bit")
            .count()
            .filter(F.col("count") >= times)
            .select((F.col("block") % self._blocks).alias("_block"), "bit")
            .repartition("_block")
            .groupBy("_block")
            .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key is definitely absent and those whose key may match."""

        def is_bit_set(bit: Column) -> Column:
            byte = F.conv(
                F.hex(F.substring("_bitmap", F.shiftright(bit, 3) + 1, 1)), 16, 10
            )
            return F.bit_get(byte.cast("int"), bit % 8).eqNullSafe(1)

        join_condition = self._block(self._blocks) == F.col("_block")
        joined_df = df.join(F.broadcast(self._bitmaps), join_condition, "left")
        might_contain = reduce(operator.and_, map(is_bit_set, self._bits()))
        return joined_df.filter(~might_contain).select(df.columns), joined_df.filter(
            might_contain
        ).select(df.columns)

    def _bits(self) -> list[Column]:
        hashes = (
            F.shiftrightunsigned(self._hash, i * _BIT_DIGITS)
            for i in range(_NUM_HASHES)
        )
        return [
            hash_value.bitwiseAND(_BLOCK_BITS - 1).cast("int") for hash_value in hashes
        ]

    def _block(self, num_blocks: int) -> Column:
        return F.shiftrightunsigned(self._hash, _NUM_HASHES * _BIT_DIGITS) % num_blocks

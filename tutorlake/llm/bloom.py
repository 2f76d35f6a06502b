"""A blocked Bloom filter made of DataFrame functions.

Each key sets four bits of one 64-bit block, so a test reads a single number.  There are two
forms.  ``possible_members`` joins rows with a table of blocks, as many as the keys need;
Spark sends the table to the rows while it is small.  ``possible_member`` is a test for use
inside other expressions: its blocks are an array literal in the plan, at most
``MOST_BLOCKS`` of them (512 kB).  With more keys than that serves, more other values pass,
never fewer keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_A_KEY = 16
MOST_BLOCKS = 1 << 16


def _block(key: Column, blocks: int) -> Column:
    return key.bitwiseAND(F.lit(blocks - 1)).cast("int")


def _bits(key: Column) -> Column:
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(key, at).bitwiseAND(F.lit(63)).cast("int"))
            for at in (20, 30, 40, 50)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def possible_member(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may be among those in column ``key`` (read twice, nulls left out)."""
    keys = keys.select(F.col(key).alias("key")).where("key is not null")
    blocks, bits = 64, BITS_A_KEY * keys.count()
    while blocks * 64 < bits and blocks < MOST_BLOCKS:
        blocks *= 2
    rows = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits")).collect()
    words = [0] * blocks
    for row in rows:
        words[row.block] = row.bits
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def test(value: Column) -> Column:
        return F.get(table, _block(value, blocks)).bitwiseAND(_bits(value)) == _bits(value)

    return test


def possible_members(rows: DataFrame, value: Column, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose 64-bit hash ``value`` may be among those in column ``key``; about 1 in 400 others pass."""
    keys = keys.select(F.col(key).alias("key")).where("key is not null")
    blocks = 1 << max(BITS_A_KEY * keys.count() // 64, 1).bit_length()
    table = keys.groupBy(_block(F.col("key"), blocks).alias("filter_block")).agg(F.bit_or(_bits(F.col("key"))).alias("filter_bits"))
    return rows.join(table, (_block(value, blocks) == F.col("filter_block")) & (F.col("filter_bits").bitwiseAND(_bits(value)) == _bits(value)), "left_semi")
